"""Turning routed text lines into order and product rows.

``parse_typed_lines`` is the left join job's reader: whitespace tokens, shape
by token count, int32 fields checked. ``split_text_fields`` is the inner join
job's reader: path-routed lines split at single spaces, every value kept as
text. Both keep malformed lines with a reason instead of failing on the first
one, so a run can quarantine them or refuse to continue, as the caller chooses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linejoin.functions.text import int32_or_null, space_fields, whitespace_tokens
from linejoin.operators.routing import path_kind, routing_column
from linejoin.schemas import ORDER_KIND, PRODUCT_KIND

# Reasons a line is unreadable for the left join job.
REASON_TOKEN_COUNT = "token_count"
REASON_NOT_INT = "not_int"

# Fields each kind needs in the inner join job.
FIELDS_NEEDED = {ORDER_KIND: 4, PRODUCT_KIND: 3}

ON_MALFORMED = ("fail", "drop")


class MalformedInputError(ValueError):
    """Raised in strict mode when any input line cannot be parsed."""


def check_on_malformed(on_malformed: str) -> None:
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, not {on_malformed!r}")


# Only the first four tokens can be int fields; later ones are not parsed.
_INT_TOKENS = 4


def parse_typed_lines(lines: DataFrame) -> DataFrame:
    """Parse every line by token count into one typed, labelled table.

    Adds ``n_tokens``, ``kind`` (``'product'``, ``'order'`` or null when
    malformed), ``reason`` (null, ``'token_count'`` or ``'not_int'``),
    ``pid_text`` (the pid token as written) and the typed fields ``pid``,
    ``id``, ``order_date``, ``num``, ``name``, ``price``; the other shape's
    fields are null. A product is ``pid name price`` and an order
    ``id order_date pid num``; pid, price, id and num must be int32.

    Each line is tokenized once, and its first four tokens are parsed as ints
    once. Both steps are generators that emit exactly one row per line, so
    filters on ``kind`` placed later cannot be pushed beneath them, which
    would repeat the regular expressions for every reference to ``kind``.
    """
    tokenized = lines.select("*", F.explode(F.array(whitespace_tokens("line"))).alias("_tok"))
    ints = F.struct(*[int32_or_null(F.get(F.col("_tok"), i)).alias(f"v{i}") for i in range(_INT_TOKENS)])
    tokenized = tokenized.select("*", F.explode(F.array(ints)).alias("_int"))
    n = F.size("_tok")

    def text(i: int):
        return F.get(F.col("_tok"), i)

    def value(i: int):
        return F.col(f"_int.v{i}")

    product_ok = (n == 3) & value(0).isNotNull() & value(2).isNotNull()
    order_ok = (n == 4) & value(0).isNotNull() & value(2).isNotNull() & value(3).isNotNull()
    kind = F.when(product_ok, F.lit(PRODUCT_KIND)).when(order_ok, F.lit(ORDER_KIND))
    reason = F.when(~n.isin(3, 4), F.lit(REASON_TOKEN_COUNT)).when(kind.isNull(), F.lit(REASON_NOT_INT))
    is_product = kind == PRODUCT_KIND
    is_order = kind == ORDER_KIND
    return tokenized.select(
        *[c for c in lines.columns],
        n.cast("int").alias("n_tokens"),
        kind.alias("kind"),
        reason.alias("reason"),
        F.when(n == 3, text(0)).when(n == 4, text(2)).alias("pid_text"),
        F.when(is_product, value(0)).when(is_order, value(2)).alias("pid"),
        F.when(is_order, value(0)).alias("id"),
        F.when(is_order, text(1)).alias("order_date"),
        F.when(is_order, value(3)).alias("num"),
        F.when(is_product, text(1)).alias("name"),
        F.when(is_product, value(2)).alias("price"),
    )


def typed_orders(parsed: DataFrame) -> DataFrame:
    """Well-formed order rows of :func:`parse_typed_lines`."""
    return parsed.where(F.col("kind") == ORDER_KIND)


def typed_products(parsed: DataFrame) -> DataFrame:
    """Well-formed product rows of :func:`parse_typed_lines`."""
    return parsed.where(F.col("kind") == PRODUCT_KIND)


def malformed_typed_lines(parsed: DataFrame) -> DataFrame:
    """The left join job's quarantine: every line it cannot parse, with why."""
    return parsed.where(F.col("kind").isNull()).select(
        "line_id", "file_path", "line_no", "line", "n_tokens", "reason"
    )


def split_text_fields(lines: DataFrame, match_on: str = "file_path", kind: str | None = None) -> DataFrame:
    """Route lines by path and split them at single spaces, keeping text.

    With ``kind`` given, every line is of that kind and paths play no part.
    Zero-length lines and lines of unrelated files are left out. Adds ``kind``,
    ``n_fields``, ``well_formed`` (enough fields for the kind) and the fields
    ``f0`` to ``f3`` (null where absent). Extra fields are ignored.
    """
    kind = F.lit(kind) if kind is not None else path_kind(routing_column(match_on))
    routed = lines.where(kind.isNotNull() & (F.col("line") != F.lit(""))).withColumn("kind", kind)
    split = routed.withColumn("_fields", space_fields("line"))
    n = F.size("_fields")
    needed = F.when(F.col("kind") == ORDER_KIND, F.lit(FIELDS_NEEDED[ORDER_KIND])).otherwise(
        F.lit(FIELDS_NEEDED[PRODUCT_KIND])
    )
    return split.select(
        *[c for c in lines.columns],
        "kind",
        n.cast("int").alias("n_fields"),
        (n >= needed).alias("well_formed"),
        *[F.get(F.col("_fields"), i).alias(f"f{i}") for i in range(4)],
    )


def text_orders(fields: DataFrame) -> DataFrame:
    """Well-formed order lines as text columns ``id, order_date, pid, num``."""
    return fields.where((F.col("kind") == ORDER_KIND) & F.col("well_formed")).select(
        "line_id",
        F.col("f0").alias("id"),
        F.col("f1").alias("order_date"),
        F.col("f2").alias("pid"),
        F.col("f3").alias("num"),
    )


def text_products(fields: DataFrame) -> DataFrame:
    """Well-formed product lines as text columns ``pid, name, price``."""
    return fields.where((F.col("kind") == PRODUCT_KIND) & F.col("well_formed")).select(
        "line_id",
        F.col("f0").alias("pid"),
        F.col("f1").alias("name"),
        F.col("f2").alias("price"),
    )


def malformed_text_lines(fields: DataFrame) -> DataFrame:
    """The inner join job's quarantine: routed lines with too few fields."""
    return fields.where(~F.col("well_formed")).select(
        "line_id", "file_path", "line_no", "line", "kind", "n_fields"
    )


def ingest_delimited(lines: DataFrame, columns: tuple[str, ...], on_malformed: str = "fail") -> DataFrame:
    """Load single-space-delimited lines as an all-text table of ``columns``.

    Extra fields are ignored. A line with fewer fields than ``columns`` makes
    the whole load fail, or with ``on_malformed='drop'`` is left out.
    """
    check_on_malformed(on_malformed)
    fields = lines.withColumn("_fields", space_fields("line"))
    ok = F.size("_fields") >= len(columns)
    if on_malformed == "fail":
        ok = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("too few fields in line: "), F.col("line")))
        )
    return fields.where(ok).select(*[F.get(F.col("_fields"), i).alias(c) for i, c in enumerate(columns)])
