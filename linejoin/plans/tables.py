"""The left join job's result as a table to query in SQL.

Either the job's text output is registered in place as a typed table, or its
rows are published as a table stored by month. Both tables stand in the
session's catalog under their names, so other sessions that share the catalog
can query them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linejoin.functions.text import day_or_null, month_of
from linejoin.plans.left_job import enrich, key_summary, parsed_copy, product_dimension, run_left_join_job
from linejoin.session import fresh_dir, remove_scratch
from linejoin.sinks.table import register_text_table, write_table_by
from linejoin.sources.lines import read_line_tables

# Columns of the table by month, beside the month itself.
MONTHLY_COLUMNS = ("id", "date_text", "order_date", "pid", "name", "price", "num")


def run_join_to_table(
    spark: SparkSession,
    lines: DataFrame,
    output_path: str,
    table: str,
    quarantine_path: str | None = None,
    on_malformed: str = "fail",
    null_token: str = r"\N",
) -> DataFrame:
    """Run the left join job into ``output_path`` and register it as ``table``.

    Columns: ``id int, order_date string, pid string, name string, price int,
    num int``. With the default null marker an unmatched order's name is the
    string ``'NULL'`` and its price null; ``null_token='NULL'`` makes both null.
    """
    run_left_join_job(spark, lines, output_path, quarantine_path, on_malformed=on_malformed)
    return register_text_table(spark, table, output_path, null_token=null_token)


def left_join_to_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the left join job over the landed lines, register its output, read the table."""
    table = f"order_detail_{uuid.uuid4().hex[:12]}"
    return run_join_to_table(
        spark,
        read_line_tables(spark, tables_dir),
        fresh_dir(spark, "left-detail"),
        table,
        quarantine_path=fresh_dir(spark, "left-quarantine"),
        on_malformed="drop",
    )


def publish_by_month(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Enrich the orders in ``lines`` as the left join job does, and publish them as ``table``, stored by month.

    ``date_text`` is an order's date as written, ``order_date`` the day that it
    names, if any, and ``month`` that day's month. Orders without a readable
    date stand in a part of their own. Malformed lines are left out. The rows
    go straight into the table; no text is written on the way.
    """
    parsed, copy = parsed_copy(lines)
    try:
        detail = enrich(parsed, product_dimension(key_summary(parsed))).withColumnRenamed("order_date", "date_text")
        dated = detail.withColumn("order_date", day_or_null("date_text"))
        return write_table_by(dated.select(*MONTHLY_COLUMNS, month_of("order_date").alias("month")), table, "month")
    finally:
        remove_scratch(spark, copy)


def monthly_detail_table_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Publish the landed orders as a lasting table by month and return it; without ``table`` it gets a new name."""
    return publish_by_month(spark, read_line_tables(spark, tables_dir), table or f"order_detail_by_month_{uuid.uuid4().hex[:12]}")
