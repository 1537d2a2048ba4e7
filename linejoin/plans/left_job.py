"""The left join job: orders enriched with one product each, from text lines.

Input is one folder of text lines (orders, products and unrelated notes mixed;
file names play no part). Each line is split into whitespace tokens: three
tokens make a product ``pid name price``, four an order
``id order_date pid num``; pid, price, id and num must be int32. Lines that fit
neither shape are malformed and are quarantined, or fail a strict run. Orders
with the sentinel id -1 are dropped. A pid with several products keeps the one
with the least name (by code point), then the least price. Every remaining
order line gives one output row with its product's name and price, or nulls.
The output is written as space-delimited text, ``NULL`` for a missing name and
price, ordered by numeric pid.

Plan, per run:

0. Lines are parsed once and the typed result is written as parquet under
   the checkpoint folder; every later step reads that copy.
1. A summary of the parsed lines holds the kept product of every pid and all
   line counts. It is as small as the product dimension and is checkpointed.
   Order lines are only counted for it.
2. Strict mode fails here, before anything is written.
3. The dimension is written once, measured, and broadcast when it fits; the
   orders are then joined where they lie, with no shuffle, and only the final
   range sort on the full output key moves them.
4. Matched and unmatched counts are read off the written output.

So the raw text is read and parsed once; the parsed copy is read three times
with only the columns each step needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linejoin.functions.text import plain_int_text
from linejoin.operators.joins import DEFAULT_BROADCAST_LIMIT, sized_join
from linejoin.operators.ordering import with_global_position
from linejoin.operators.parsing import (
    MalformedInputError,
    check_on_malformed,
    malformed_typed_lines,
    parse_typed_lines,
    typed_orders,
)
from linejoin.operators.routing import route_by_field_count
from linejoin.schemas import DETAIL_COLUMNS, ORDER_KIND, PRODUCT_KIND, SENTINEL_ID
from linejoin.session import fresh_dir, materialize_at, path_exists, remove_scratch
from linejoin.sinks.text import space_delimited_line, write_space_delimited
from linejoin.sources.lines import read_line_tables, read_space_delimited, with_provenance

# Output order of the job: numeric pid, then every other column, nulls first.
DETAIL_ORDER_COLUMNS = ("pid", "id", "order_date", "name", "price", "num")


def detail_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in DETAIL_ORDER_COLUMNS]


def key_summary(parsed: DataFrame) -> DataFrame:
    """Per product pid: its line count and kept product; one more row for all other lines.

    The summary is as small as the product dimension, however many distinct
    pids the orders name. Choosing a product compares names, which Spark does
    by sorting; only product lines take part in that. Order and malformed lines
    are merely counted, in a row without a pid.
    """
    kind, n = F.col("kind"), F.count(F.lit(1))
    products = parsed.where(kind == PRODUCT_KIND).groupBy("pid").agg(
        n.alias("n_lines"), n.alias("n_product_lines"), F.min(F.struct("name", "price")).alias("kept")
    )
    others = parsed.where(kind.isNull() | (kind != PRODUCT_KIND)).agg(
        n.alias("n_lines"),
        F.count_if((kind == ORDER_KIND) & (F.col("id") != SENTINEL_ID)).alias("n_orders"),
        F.count_if((kind == ORDER_KIND) & (F.col("id") == SENTINEL_ID)).alias("n_sentinel"),
        F.count_if(kind.isNull()).alias("n_malformed"),
    ).withColumn("n_product_lines", F.lit(0).cast("long"))
    return products.unionByName(others, allowMissingColumns=True)


def product_dimension(summary: DataFrame) -> DataFrame:
    """One product per pid, with the number of product lines it was chosen from."""
    return summary.where(F.col("n_product_lines") > 0).select(
        "pid",
        F.col("kept.name").alias("name"),
        F.col("kept.price").alias("price"),
        F.col("n_product_lines").alias("n_lines"),
    )


LINE_COUNTS = ("n_lines", "n_malformed", "n_products", "n_orders", "n_sentinel", "n_dup_pids")
MATCH_COUNTS = ("n_matched", "n_unmatched")


def line_counts(summary: DataFrame) -> DataFrame:
    """One row of line counts from :func:`key_summary`; ``n_orders`` includes sentinels."""
    return summary.agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_malformed").alias("n_malformed"),
        F.sum("n_product_lines").alias("n_products"),
        (F.sum("n_orders") + F.sum("n_sentinel")).alias("n_orders"),
        F.sum("n_sentinel").alias("n_sentinel"),
        F.count_if(F.col("n_product_lines") >= 2).alias("n_dup_pids"),
    )


def written_match_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Matched and unmatched lines of a written output: unmatched lines read ``NULL NULL``.

    A matched line always has an int price, so the check is exact even for a
    product named NULL.
    """
    fields = F.split(F.col("value"), " ", -1)
    unmatched = (F.get(fields, 3) == F.lit("NULL")) & (F.get(fields, 4) == F.lit("NULL"))
    return spark.read.format("text").load(output_path).agg(
        F.count_if(~unmatched).alias("n_matched"), F.count_if(unmatched).alias("n_unmatched")
    )


def one_pass_run_counts(parsed: DataFrame) -> DataFrame:
    """All run counts in one job: lines grouped by pid, then reduced to one row.

    Whether an order is matched depends on its pid having a product line
    anywhere in the input, so orders are counted per pid next to the pid's
    product lines. The per-pid counts are partial aggregates that exist only
    inside the shuffle and are reduced at once; nothing is materialized.
    """
    kind = F.col("kind")
    is_order = kind == ORDER_KIND
    per_pid = parsed.groupBy("pid").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kind == PRODUCT_KIND).alias("n_product_lines"),
        F.count_if(is_order & (F.col("id") != SENTINEL_ID)).alias("n_orders"),
        F.count_if(is_order & (F.col("id") == SENTINEL_ID)).alias("n_sentinel"),
        F.count_if(kind.isNull()).alias("n_malformed"),
    )
    has_product = F.col("n_product_lines") > 0
    counts = per_pid.agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_malformed").alias("n_malformed"),
        F.sum("n_product_lines").alias("n_products"),
        (F.sum("n_orders") + F.sum("n_sentinel")).alias("n_orders"),
        F.sum("n_sentinel").alias("n_sentinel"),
        F.sum(F.when(has_product, F.col("n_orders")).otherwise(0)).alias("n_matched"),
        F.sum(F.when(~has_product, F.col("n_orders")).otherwise(0)).alias("n_unmatched"),
        F.count_if(F.col("n_product_lines") >= 2).alias("n_dup_pids"),
    )
    names = LINE_COUNTS[:5] + MATCH_COUNTS + LINE_COUNTS[5:]
    return counts.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names],
        (F.coalesce(F.col("n_malformed"), F.lit(0)) > 0).alias("strict_fails"),
    )


def order_facts(parsed: DataFrame) -> DataFrame:
    """Typed order rows that are enriched: well-formed, sentinel id dropped."""
    return typed_orders(parsed).where(F.col("id") != SENTINEL_ID).select(
        "line_id", "id", "order_date", "pid", "num"
    )


def enrich(parsed: DataFrame, dimension: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Orders left-joined to the one-per-pid dimension, which is broadcast when it measures under ``limit``."""
    return sized_join(order_facts(parsed), dimension.select("pid", "name", "price"), "pid", "left", limit).select(*DETAIL_COLUMNS)


def left_join_detail(lines: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """The rows the left join job writes, as a typed DataFrame (malformed lines left out).

    The lines are parsed once (:func:`materialize_parsed`), since both the
    dimension and the orders are read from them.
    """
    parsed = materialize_parsed(lines)
    return enrich(parsed, product_dimension(key_summary(parsed)), limit)


def left_join_lines(detail: DataFrame) -> DataFrame:
    """Output text lines with their 1-based position in the written order."""
    positioned = with_global_position(detail, detail_order())
    return positioned.select("pos", space_delimited_line(DETAIL_COLUMNS).alias("line"))


def materialize_parsed(lines: DataFrame) -> DataFrame:
    """Parse the lines once and keep the typed result under the checkpoint folder.

    Every later step (summary, quarantine, join) reads this compressed,
    columnar copy instead of running the regular expressions over the text
    again. Only malformed lines keep their text, which is all the quarantine
    needs, so the copy is mostly small typed columns.
    """
    return parsed_copy(lines)[0]


def parsed_copy(lines: DataFrame) -> tuple[DataFrame, str]:
    """:func:`materialize_parsed`, also returning the copy's folder so its maker can remove it."""
    parsed = parse_typed_lines(lines)
    slim = parsed.withColumn("line", F.when(F.col("kind").isNull(), F.col("line")))
    return materialize_at(slim, "left-parsed")


@dataclass(frozen=True)
class LeftJoinRun:
    """What a run of the left join job wrote and counted."""

    output_path: str
    quarantine_path: str | None
    counts: dict


def run_left_join_job(
    spark: SparkSession,
    lines: DataFrame,
    output_path: str,
    quarantine_path: str | None = None,
    on_malformed: str = "fail",
    single_file: bool = False,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> LeftJoinRun:
    """Run the left join job from a lines DataFrame to a new text folder.

    ``on_malformed='fail'`` refuses to write anything if any line is
    malformed; ``'drop'`` leaves such lines out. With ``quarantine_path`` the
    malformed lines are written there as parquet, with file, line number and
    reason. The output folder must not exist yet.
    """
    check_on_malformed(on_malformed)
    if path_exists(spark, output_path):
        raise FileExistsError(f"output folder already exists: {output_path}")
    parsed, parsed_path = parsed_copy(lines)
    try:
        summary = key_summary(parsed).checkpoint(eager=True)
        counts = line_counts(summary).first().asDict()
        if on_malformed == "fail" and counts["n_malformed"]:
            raise MalformedInputError(f"{counts['n_malformed']} malformed input lines")
        if quarantine_path is not None:
            bad = malformed_typed_lines(parsed)
            if not counts["n_malformed"]:
                bad = spark.createDataFrame([], bad.schema)
            bad.write.mode("errorifexists").parquet(quarantine_path)
        detail = enrich(parsed, product_dimension(summary), broadcast_limit)
        write_space_delimited(detail, output_path, DETAIL_COLUMNS, detail_order(), "NULL", single_file)
    finally:
        # The parsed copy can be as large as the input; it is only needed during the run.
        remove_scratch(spark, parsed_path)
    counts.update(written_match_counts(spark, output_path).first().asDict())
    counts["strict_fails"] = counts["n_malformed"] > 0
    return LeftJoinRun(output_path, quarantine_path, counts)


# ---------------------------------------------------------------------------
# Queries over a folder of landed line tables (``<tables_dir>/<name>.parquet``).

# The written detail text read back: pid is an int here, NULL is null.
DETAIL_TEXT_COLUMNS = (
    ("id", "int"),
    ("order_date", "string"),
    ("pid", "int"),
    ("name", "string"),
    ("price", "int"),
    ("num", "int"),
)


def _job_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_tables(spark, tables_dir)


def left_join_job(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Run the left join job over the landed lines and read its text output back.

    Malformed lines are quarantined and left out. ``output_path`` and
    ``quarantine_path`` default to new folders under the session's checkpoint
    folder.
    """
    output_path = output_path or fresh_dir(spark, "left-detail")
    quarantine_path = quarantine_path or fresh_dir(spark, "left-quarantine")
    run_left_join_job(spark, _job_lines(spark, tables_dir), output_path, quarantine_path, on_malformed="drop")
    return read_details(spark, output_path)


def left_join_quarantine(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Run the left join job and read back the malformed lines it quarantined.

    This checks the quarantine as written, not a recomputation: the rows must
    equal :func:`left_line_validation`.
    """
    output_path = output_path or fresh_dir(spark, "left-detail")
    quarantine_path = quarantine_path or fresh_dir(spark, "left-quarantine")
    run = run_left_join_job(spark, _job_lines(spark, tables_dir), output_path, quarantine_path, on_malformed="drop")
    return spark.read.parquet(run.quarantine_path)


def left_join_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact lines the left join job writes, with their global position."""
    return left_join_lines(left_join_detail(_job_lines(spark, tables_dir)))


def left_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: every line the left join job cannot parse, with the reason."""
    return malformed_typed_lines(parse_typed_lines(_job_lines(spark, tables_dir)))


def malformed_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines read as orders, as products and as malformed."""
    parsed = parse_typed_lines(_job_lines(spark, tables_dir))
    kind = F.col("kind")
    return parsed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kind == ORDER_KIND).alias("n_orders"),
        F.count_if(kind == PRODUCT_KIND).alias("n_products"),
        F.count_if(kind.isNull()).alias("n_malformed"),
    )


def left_join_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row of a left join run, in one pass over the lines."""
    return one_pass_run_counts(parse_typed_lines(_job_lines(spark, tables_dir)))


def typed_line_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines of both shapes as one typed table with a kind column."""
    parsed = parse_typed_lines(_job_lines(spark, tables_dir))
    return parsed.where(F.col("kind").isNotNull()).select(
        "line_id", "kind", "pid", "id", "order_date", "num", "name", "price"
    )


def field_count_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line labelled product (3 tokens), order (4) or null by its token count."""
    return route_by_field_count(_job_lines(spark, tables_dir)).select("line_id", "n_tokens", "kind")


def noncanonical_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines whose pid token is not the plain text of its value."""
    parsed = parse_typed_lines(_job_lines(spark, tables_dir))
    return parsed.where(
        F.col("kind").isNotNull() & (F.col("pid_text") != plain_int_text("pid"))
    ).select("line_id", "kind", "pid_text", "pid")


def product_dimension_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row-per-pid product table the left join job builds."""
    return product_dimension(key_summary(parse_typed_lines(_job_lines(spark, tables_dir))))


def order_facts_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed order rows the left join job enriches."""
    return order_facts(parse_typed_lines(_job_lines(spark, tables_dir)))


def file_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the four line tables with its file's name and stem."""
    lines = read_line_tables(
        spark, tables_dir, ("order_file_lines", "product_file_lines", "other_file_lines", "detail_file_lines")
    )
    return with_provenance(lines)


def read_details(spark: SparkSession, path: str) -> DataFrame:
    """The text output of a left join run as typed rows.

    A matched price is always a number, so only a row whose price is missing
    and whose name reads NULL had no product; the word stays elsewhere.
    """
    rows = read_space_delimited(spark, path, DETAIL_TEXT_COLUMNS, null_token=None)
    return rows.withColumn("name", F.when(F.col("price").isNotNull() | (F.col("name") != "NULL"), F.col("name")))
