"""Writers of delimited text and key-sharded exports.

Text is written with Spark's ``text`` writer, one line per row, with no header,
quoting or escaping. Null values are rendered as a token first, because
``concat_ws`` would otherwise skip them and shift later fields left.
Existing output folders are never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linejoin.functions.text import text_or_token
from linejoin.operators.ordering import total_sort


def space_delimited_line(columns: Sequence[str], null_token: str = "NULL") -> Column:
    """``columns`` as text joined by one space, nulls as ``null_token``."""
    return F.concat_ws(" ", *[text_or_token(c, null_token) for c in columns])


def key_tab_line(key: str, columns: Sequence[str], null_token: str = "NULL") -> Column:
    """``key``, a tab, then the other ``columns`` joined by one space."""
    return F.concat(text_or_token(key, null_token), F.lit("\t"), space_delimited_line(columns, null_token))


def _write_lines(ordered: DataFrame, line: Column, path: str, single_file: bool) -> None:
    out = ordered.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def write_space_delimited(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    order: Sequence[Column] | None = None,
    null_token: str = "NULL",
    single_file: bool = False,
) -> None:
    """Write one space-delimited line per row to a new folder ``path``.

    With ``order`` the rows are range-partitioned and sorted first, so part
    files read in name order give the global order. ``single_file`` funnels
    everything through one task and is meant for small outputs only.
    """
    columns = list(columns or df.columns)
    ordered = total_sort(df, order) if order else df
    _write_lines(ordered, space_delimited_line(columns, null_token), path, single_file)


def write_key_tab(
    df: DataFrame,
    key: str,
    path: str,
    columns: Sequence[str] | None = None,
    order: Sequence[Column] | None = None,
    null_token: str = "NULL",
    single_file: bool = False,
) -> None:
    """Write ``key``, a tab, then the remaining columns space-joined, per row."""
    rest = [c for c in (columns or df.columns) if c != key]
    ordered = total_sort(df, order) if order else df
    _write_lines(ordered, key_tab_line(key, rest, null_token), path, single_file)


def shard_of(key: str, n: int) -> Column:
    """Non-negative remainder of ``key`` divided by ``n`` (null for a null key)."""
    return F.pmod(F.col(key), F.lit(n)).cast("int")


def write_key_sharded(
    df: DataFrame,
    key: str,
    n: int,
    path: str,
    then_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    null_token: str = "NULL",
) -> None:
    """Export ``n`` shards, ``shard = key mod n``, each in its own folder.

    All rows of one key fall in one shard. Rows are range-sorted by
    ``(shard, key, then_by...)`` before the write, so within a shard folder the
    part files, read in name order, are ordered by key, and a hot key is spread
    over several files and tasks instead of one. ``fmt`` is ``'parquet'``
    (typed, exact) or ``'text'`` (space-delimited lines).
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    rest = [c for c in df.columns if c != key]
    then_by = list(then_by) if then_by is not None else rest
    ordered = total_sort(
        df.withColumn("shard", shard_of(key, n)),
        [F.col("shard").asc_nulls_first(), F.col(key).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in then_by]],
    )
    if fmt == "text":
        ordered = ordered.select("shard", space_delimited_line([key, *rest], null_token).alias("value"))
    elif fmt != "parquet":
        raise ValueError(f"fmt must be 'parquet' or 'text', not {fmt!r}")
    ordered.write.mode("errorifexists").partitionBy("shard").format(fmt).save(path)
