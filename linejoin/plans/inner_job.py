"""The inner join job: every order paired with every product of the same key text.

Input is one folder of text lines. Files are routed by path: a path containing
``order`` holds orders, else one containing ``product`` holds products, else
the file is ignored. Zero-length lines are skipped. Lines are split at single
spaces (trailing empty pieces removed) and every value stays text, so ``7``,
``007`` and ``+7`` are three different keys and a header line is ordinary
data. An order needs four fields and a product three; extra fields are
ignored, and a line with fewer is malformed: it is quarantined, or fails a
strict run. Each order pairs with every product of identical pid text (m x n
rows per key). The output is written as ``id``, a tab, then
``order_date pid name price num`` space-joined, ordered by the pid's bytes.

Plan: the products are bounded in size, so they are written once, measured
and broadcast; the orders are paired where they lie and only the final range
sort on (pid, line) moves them. Were the products too large, the join shuffles
both sides with the orders' hot keys split (see :mod:`linejoin.operators.skew`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linejoin.functions.text import space_fields
from linejoin.operators.joins import DEFAULT_BROADCAST_LIMIT, checked_broadcast, inner_join
from linejoin.operators.ordering import total_sort, with_global_position
from linejoin.operators.parsing import (
    FIELDS_NEEDED,
    MalformedInputError,
    check_on_malformed,
    malformed_text_lines,
    split_text_fields,
    text_orders,
    text_products,
)
from linejoin.operators.profiling import key_counts
from linejoin.operators.routing import path_kind, route_by_path, routing_column
from linejoin.schemas import DETAIL_COLUMNS, ORDER_KIND, PRODUCT_KIND
from linejoin.session import fresh_dir, materialize, path_exists
from linejoin.sinks.text import key_tab_line
from linejoin.sources.lines import read_line_tables


def inner_pairs(fields: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Every well-formed order paired with every well-formed product of equal pid text."""
    orders = text_orders(fields).drop("line_id")
    products = text_products(fields).drop("line_id")
    return inner_join(orders, products, "pid", select=DETAIL_COLUMNS, limit=limit)


def inner_line() -> Column:
    """The written form of a pair: id, a tab, the other fields space-joined, as text."""
    return key_tab_line("id", [c for c in DETAIL_COLUMNS if c != "id"])


def output_order() -> list[Column]:
    """pid by bytes, then the whole line by code point."""
    return [F.col("pid").asc_nulls_first(), F.col("line").asc_nulls_first()]


def inner_join_lines(pairs: DataFrame) -> DataFrame:
    """Output lines of the job with their 1-based position in the written order."""
    lined = pairs.select("pid", inner_line().alias("line"))
    return with_global_position(lined, output_order()).select("pos", "line")


def run_counts(lines: DataFrame, match_on: str = "file_path", limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """One row of run counts, the pair count included, without building a pair.

    The products' per-key line counts come first, from the product files
    alone (path routing lets the scan skip every other file); they are bounded
    and broadcast. One pass over all lines then counts every kind of line and
    adds, for each well-formed order, the number of products with its key:
    that sum is the pair count. Orders are never grouped by key.
    """
    per_product_key = checked_broadcast(
        key_counts(text_products(split_text_fields(lines, match_on)), "pid", "n_p"), limit
    )
    kind = path_kind(routing_column(match_on))
    labelled = lines.select(
        kind.alias("kind"), (F.col("line") == F.lit("")).alias("empty"), space_fields("line").alias("_f")
    )
    routed = F.col("kind").isNotNull() & ~F.col("empty")
    needed = F.when(F.col("kind") == ORDER_KIND, F.lit(FIELDS_NEEDED[ORDER_KIND])).otherwise(
        F.lit(FIELDS_NEEDED[PRODUCT_KIND])
    )
    ok = F.size("_f") >= needed
    is_order = routed & ok & (F.col("kind") == ORDER_KIND)
    probe = labelled.select(
        "kind", "empty", routed.alias("routed"), ok.alias("ok"), F.when(is_order, F.get(F.col("_f"), 2)).alias("pid")
    )
    joined = probe.join(per_product_key, "pid", "left")
    counts = joined.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind").isNotNull() & F.col("empty")).alias("n_empty"),
        F.count_if(F.col("kind").isNull()).alias("n_ignored"),
        F.count_if(F.col("routed") & F.col("ok") & (F.col("kind") == ORDER_KIND)).alias("n_orders"),
        F.count_if(F.col("routed") & F.col("ok") & (F.col("kind") == PRODUCT_KIND)).alias("n_products"),
        F.count_if(F.col("routed") & ~F.col("ok")).alias("n_malformed"),
        F.sum("n_p").alias("n_pairs"),
    )
    names = ("n_lines", "n_empty", "n_ignored", "n_orders", "n_products", "n_malformed", "n_pairs")
    return counts.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names],
        (F.coalesce(F.col("n_malformed"), F.lit(0)) > 0).alias("strict_fails"),
    )


@dataclass(frozen=True)
class InnerJoinRun:
    """What a run of the inner join job wrote, and its pairs as they were joined."""

    output_path: str
    quarantine_path: str | None
    n_malformed: int
    pairs: DataFrame


def run_inner_join_job(
    spark: SparkSession,
    lines: DataFrame,
    output_path: str,
    quarantine_path: str | None = None,
    on_malformed: str = "fail",
    match_on: str = "file_path",
    single_file: bool = False,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> InnerJoinRun:
    """Run the inner join job from a lines DataFrame to a new text folder.

    ``match_on='file_name'`` routes by the file's name only, so a folder named
    after orders cannot misroute product files. ``on_malformed='fail'``
    refuses to write any output if a routed line has too few fields; ``'drop'``
    leaves such lines out. Malformed lines go to ``quarantine_path`` as
    parquet when given, also when a strict run then fails. The output folder
    must not exist yet.
    """
    check_on_malformed(on_malformed)
    if path_exists(spark, output_path):
        raise FileExistsError(f"output folder already exists: {output_path}")
    fields = split_text_fields(lines, match_on)
    if quarantine_path is not None:
        # One pass writes the quarantine; counting the written rows is cheap.
        malformed_text_lines(fields).write.mode("errorifexists").parquet(quarantine_path)
        n_malformed = spark.read.parquet(quarantine_path).count()
    else:
        n_malformed = fields.where(~F.col("well_formed")).count()
    if on_malformed == "fail" and n_malformed:
        raise MalformedInputError(f"{n_malformed} routed lines have too few fields")
    # The sort samples its input before it reads it, and the caller gets the pairs too: join once for all three.
    pairs = materialize(inner_pairs(fields, broadcast_limit), "pairs")
    out = total_sort(pairs.select("pid", inner_line().alias("line")), output_order()).select(
        F.col("line").alias("value")
    )
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(output_path)
    return InnerJoinRun(output_path, quarantine_path, n_malformed, pairs)


# ---------------------------------------------------------------------------
# Queries over a folder of landed line tables (``<tables_dir>/<name>.parquet``).


def _job_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_tables(spark, tables_dir)


def _run(spark: SparkSession, tables_dir: str, match_on: str) -> DataFrame:
    run = run_inner_join_job(
        spark,
        _job_lines(spark, tables_dir),
        fresh_dir(spark, "inner-detail"),
        fresh_dir(spark, "inner-quarantine"),
        on_malformed="drop",
        match_on=match_on,
    )
    return run.pairs


def inner_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the inner join job (path routing) and return its pairs as text columns."""
    return _run(spark, tables_dir, "file_path")


def inner_join_job_by_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the inner join job routing by file name only and return its pairs."""
    return _run(spark, tables_dir, "file_name")


def inner_join_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the inner join job and read back the malformed lines it quarantined.

    The rows must equal :func:`inner_line_validation`.
    """
    run = run_inner_join_job(
        spark,
        _job_lines(spark, tables_dir),
        fresh_dir(spark, "inner-detail"),
        fresh_dir(spark, "inner-quarantine"),
        on_malformed="drop",
    )
    return spark.read.parquet(run.quarantine_path)


def inner_join_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact lines the inner join job writes, with their global position."""
    return inner_join_lines(inner_pairs(split_text_fields(_job_lines(spark, tables_dir))))


def inner_join_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row of an inner join run."""
    return run_counts(_job_lines(spark, tables_dir))


def inner_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: routed, non-empty lines with too few fields for their kind."""
    return malformed_text_lines(split_text_fields(_job_lines(spark, tables_dir)))


def order_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed order lines as four text columns."""
    return text_orders(split_text_fields(_job_lines(spark, tables_dir)))


def product_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed product lines as three text columns."""
    return text_products(split_text_fields(_job_lines(spark, tables_dir)))


def path_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty line of an order or product file, labelled by its path."""
    return route_by_path(_job_lines(spark, tables_dir)).select("line_id", "file_path", "line", "kind")
