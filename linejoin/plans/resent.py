"""Cleaning landed orders of lines that were sent more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linejoin.operators.joins import DEFAULT_BROADCAST_LIMIT, sized_join
from linejoin.operators.parsing import parse_typed_lines, typed_orders
from linejoin.schemas import ORDER_COLUMNS, SENTINEL_ID
from linejoin.session import fresh_dir, materialize_at, remove_scratch
from linejoin.sources.lines import read_line_tables


def run_resent_orders_job(
    spark: SparkSession, lines: DataFrame, clean_path: str, surplus_path: str, limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Write each order once to ``clean_path``, and its other copies with their places to ``surplus_path``.

    Lines are copies if their id, date as written, pid and num are equal. The
    first one by file and line number stays; ``n_copies`` and ``n_files`` say
    how often and in how many files the order was sent. Copies are counted in
    each task before any shuffle. Both folders must be new; the clean orders
    are returned.
    """
    order = F.struct(*ORDER_COLUMNS).alias("order")
    facts = typed_orders(parse_typed_lines(lines)).where(F.col("id") != SENTINEL_ID)
    sent, copy = materialize_at(facts.select(order, F.struct("file_path", "line_no", "line_id").alias("place")), "sent")
    try:
        sent.groupBy("order").agg(
            F.count(F.lit(1)).alias("n_copies"), F.size(F.collect_set("place.file_path")).cast("long").alias("n_files"), F.min("place").alias("first")
        ).select("order.*", "n_copies", "n_files", "first.*").write.mode("errorifexists").parquet(clean_path)
        clean = spark.read.parquet(clean_path)
        resent = clean.where("n_copies > 1").select(order, F.struct("file_path", "line_no", "line_id").alias("first"))
        surplus = sized_join(sent, resent, "order", "inner", limit).where(~F.col("place").eqNullSafe(F.col("first")))
        surplus.select("place.*", "order.*").write.mode("errorifexists").parquet(surplus_path)
    finally:
        remove_scratch(spark, copy)
    return clean.drop("line_id")


def resent_orders_job(spark: SparkSession, tables_dir: str, clean_path: str | None = None, surplus_path: str | None = None) -> DataFrame:
    """Clean the landed orders; folders that are not given are made anew."""
    return run_resent_orders_job(
        spark, read_line_tables(spark, tables_dir), clean_path or fresh_dir(spark, "clean"), surplus_path or fresh_dir(spark, "surplus")
    )
