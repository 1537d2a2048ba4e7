"""Audits of landed lines: orders that came late, and orders that the two join jobs treat differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linejoin.functions.text import day_or_null, plain_int_text, space_fields
from linejoin.operators.joins import DEFAULT_BROADCAST_LIMIT, sized_join
from linejoin.operators.parsing import FIELDS_NEEDED, parse_typed_lines, split_text_fields, text_products, typed_orders
from linejoin.operators.profiling import key_counts
from linejoin.operators.routing import path_kind
from linejoin.operators.running import DEFAULT_BLOCK, LATEST, with_earlier
from linejoin.plans.left_job import key_summary, product_dimension
from linejoin.schemas import DETAIL_COLUMNS, ORDER_KIND, SENTINEL_ID
from linejoin.session import materialize
from linejoin.sinks.text import space_delimited_line
from linejoin.sources.lines import read_line_table, read_line_tables


def late_lines(lines: DataFrame, lines_per_block: int = DEFAULT_BLOCK) -> DataFrame:
    """Order lines whose day lies before the latest day on an earlier line of the same file.

    Lines that are no orders, and orders without a readable date, are passed
    over. The latest day so far is found for blocks of lines first and then
    within each block, so a file of any size is worked on by many tasks.
    """
    day = day_or_null("order_date")
    dated = typed_orders(parse_typed_lines(lines)).select("line_id", "file_path", "line_no", day.alias("order_date")).where("order_date is not null")
    placed = with_earlier(materialize(dated, "dated"), "file_path", "line_no", {"latest_before": (LATEST, "order_date")}, lines_per_block)
    return placed.where("order_date < latest_before").withColumn("days_late", F.datediff("latest_before", "order_date"))


def late_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late lines of the landed order files."""
    return late_lines(read_line_table(spark, tables_dir, "order_file_lines"))


def disagreements(lines: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Lines that the left and the inner join job turn into different output.

    ``left_line`` is what the left job prints for a line as an order, or null.
    ``n_inner`` counts the rows that the inner job gives for it, and ``n_same``
    those that read like ``left_line``, but for the tab after the id. The jobs
    agree where both give nothing, or one row each that reads the same. Both
    numbers come from counts of product lines; no pair is built.
    """
    parsed = parse_typed_lines(lines)
    is_order = (F.col("kind") == ORDER_KIND) & (F.col("id") != SENTINEL_ID)
    fields = F.when((path_kind(F.col("file_path")) == ORDER_KIND) & (F.col("line") != ""), space_fields("line"))
    both = parsed.select(
        "line_id", "file_path", is_order.alias("in_left"), F.when(is_order, F.col("pid")).alias("pid"), "id", "order_date", "num",
        F.when(F.size(fields) >= FIELDS_NEEDED[ORDER_KIND], fields).alias("fields"),
    )
    kept = product_dimension(key_summary(parsed)).select("pid", "name", "price")
    left_line = F.when(F.col("in_left"), space_delimited_line(DETAIL_COLUMNS)).alias("left_line")
    product = space_delimited_line(("pid", "name", "price"))
    # Neither job prints a field with a space in it, so equal lines have equal fields.
    own_fields = [F.get("fields", i) for i in range(4)]
    same_fields = F.array(*own_fields) == F.array(plain_int_text("id"), F.col("order_date"), plain_int_text("pid"), plain_int_text("num"))
    printed = sized_join(both, kept, "pid", "left", limit).select(
        "line_id", "file_path", left_line, own_fields[2].alias("pid"), F.when(F.col("in_left") & same_fields, product).alias("product")
    )
    products = text_products(split_text_fields(lines)).select("pid", product.alias("product"))
    counted = sized_join(printed, key_counts(products, "pid", "n_inner"), "pid", "left", limit)
    counted = sized_join(counted, key_counts(products, "product", "n_same"), "product", "left", limit).fillna(0, ["n_inner", "n_same"])
    agree = (F.col("left_line").isNull() & (F.col("n_inner") == 0)) | ((F.col("n_inner") == 1) & (F.col("n_same") == 1))
    return counted.where(~agree).select("line_id", "file_path", "left_line", "n_inner", "n_same")


def join_job_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines on which the two join jobs disagree."""
    return disagreements(read_line_tables(spark, tables_dir))
