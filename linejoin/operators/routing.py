"""Deciding which relation a text line belongs to.

Two rules exist. *Path routing* looks at the file a line came from: a path
containing ``order`` holds orders, else one containing ``product`` holds
products, else the file is unrelated. *Field-count routing* ignores file names
and looks at the line itself: three tokens make a product, four an order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linejoin.functions.text import file_name, whitespace_tokens
from linejoin.schemas import ORDER_KIND, PRODUCT_KIND


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Drop zero-length lines; lines of only whitespace stay."""
    return lines.where(F.col("line") != F.lit(""))


def path_kind(path: Column, order_word: str = "order", product_word: str = "product") -> Column:
    """``'order'`` if ``path`` contains ``order_word``, else ``'product'`` if it
    contains ``product_word``, else null. Case-sensitive; the first rule wins."""
    return F.when(path.contains(order_word), F.lit(ORDER_KIND)).when(
        path.contains(product_word), F.lit(PRODUCT_KIND)
    )


def routing_column(match_on: str) -> Column:
    """The text that path routing matches: the whole path or only the file name."""
    if match_on == "file_path":
        return F.col("file_path")
    if match_on == "file_name":
        return file_name("file_path")
    raise ValueError(f"match_on must be 'file_path' or 'file_name', not {match_on!r}")


def route_by_path(lines: DataFrame, match_on: str = "file_path") -> DataFrame:
    """Label each non-empty line ``order`` or ``product`` by its file; drop the rest.

    The filter uses nothing but the file's path, so on a folder of text files
    Spark can skip unrelated files without reading them.
    """
    kind = path_kind(routing_column(match_on))
    return drop_empty_lines(lines.where(kind.isNotNull())).withColumn("kind", kind)


def field_count_kind(n_tokens: Column) -> Column:
    """``'product'`` for 3 tokens, ``'order'`` for 4, null otherwise."""
    return F.when(n_tokens == 3, F.lit(PRODUCT_KIND)).when(n_tokens == 4, F.lit(ORDER_KIND))


def route_by_field_count(lines: DataFrame) -> DataFrame:
    """Label every line by its number of whitespace-separated tokens.

    Adds ``n_tokens`` and ``kind`` (null for any count other than 3 or 4). File
    names play no part, so a three-word note is labelled a product. Values are
    not checked here; see :func:`linejoin.operators.parsing.parse_typed_lines`.
    """
    n = F.size(whitespace_tokens("line"))
    return lines.withColumn("n_tokens", n.cast("int")).withColumn("kind", field_count_kind(F.col("n_tokens")))
