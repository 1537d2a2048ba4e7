"""Queries over typed order and product records.

Each function takes a Spark session and the folder holding the record tables
(``order_records.parquet`` and ``product_records.parquet``) and returns a
lazy DataFrame. Orders are the large, growing fact table; products are a
dimension that stays small, so joins replicate a measured copy of it and leave
the orders where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linejoin.operators.grouping import carry_first_in_group as carry_first
from linejoin.operators.grouping import cogroup_by_key as cogroup
from linejoin.operators.grouping import cogroup_in_blocks as cogroup_blocks
from linejoin.operators.grouping import orders_and_products
from linejoin.operators.joins import broadcast_join, checked_broadcast, inner_join, left_lookup_join, one_row_per_key
from linejoin.operators.ordering import secondary_sort_order, text_key_order, with_global_position
from linejoin.operators.profiling import (
    approx_heavy_hitters,
    duplicate_keys,
    join_fanout_per_key as fanout,
    top_keys,
)
from linejoin.schemas import DETAIL_COLUMNS, KEEP_ORDER, PRODUCT_COLUMNS, SENTINEL_ID, TAGGED_COLUMNS
from linejoin.session import fresh_dir
from linejoin.sinks.text import write_key_sharded
from linejoin.sources.lines import read_key_sharded_text
from linejoin.sources.records import read_orders, read_products

# Shards of the key-sharded export.
SHARDS = 4


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_orders(spark, tables_dir)


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_products(spark, tables_dir)


def drop_sentinel_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows whose id is not the sentinel -1 (null ids are kept)."""
    orders = _orders(spark, tables_dir)
    return orders.where(~F.col("id").eqNullSafe(F.lit(SENTINEL_ID)))


def product_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole product row per pid: least name, then least price, nulls last."""
    return one_row_per_key(_products(spark, tables_dir), "pid", KEEP_ORDER).select(*PRODUCT_COLUMNS)


def left_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row with its pid's kept product, or nulls; one row per order row."""
    return left_lookup_join(
        _orders(spark, tables_dir), _products(spark, tables_dir), "pid", KEEP_ORDER, select=DETAIL_COLUMNS
    )


def inner_join_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (order row, product row) pair with equal non-null pid, bag semantics."""
    return inner_join(_orders(spark, tables_dir), _products(spark, tables_dir), "pid", select=DETAIL_COLUMNS)


def broadcast_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inner join with the product table replicated; orders are never shuffled."""
    return broadcast_join(
        _orders(spark, tables_dir), _products(spark, tables_dir), "pid", "inner", select=DETAIL_COLUMNS
    )


def broadcast_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The left lookup with the one-per-key products replicated; orders never shuffled."""
    kept = one_row_per_key(_products(spark, tables_dir), "pid", KEEP_ORDER)
    return broadcast_join(_orders(spark, tables_dir), kept, "pid", "left", select=DETAIL_COLUMNS)


def tagged_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and products stacked into ``kind, pid, id, order_date, num, name, price``."""
    return orders_and_products(_orders(spark, tables_dir), _products(spark, tables_dir))


def cogroup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pid on either side: sorted arrays of its order and product rows, and their sizes."""
    return cogroup(tagged_union(spark, tables_dir)).select(
        "pid", "orders", "products", "n_orders", "n_products"
    )


def cogroup_in_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same arrays in blocks of at most 10,000 rows per pid, so a hot pid needs no row of its own size."""
    return cogroup_blocks(tagged_union(spark, tables_dir)).select("pid", "part", "orders", "products", "n_orders", "n_products")


def carry_first_in_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The left lookup computed in one window pass over the mixed table."""
    return carry_first(tagged_union(spark, tables_dir), "pid", KEEP_ORDER, KEEP_ORDER, DETAIL_COLUMNS)


def secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed table in numeric pid order, products first, with 1-based ``pos``."""
    return with_global_position(tagged_union(spark, tables_dir), secondary_sort_order("pid")).select(
        "pos", *TAGGED_COLUMNS
    )


def text_key_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join rows ordered by pid text byte-wise, then the other columns, with ``pos``."""
    rows = inner_join_records(spark, tables_dir)
    order = text_key_order("pid", ("id", "order_date", "name", "price", "num"))
    return with_global_position(rows, order).select("pos", *DETAIL_COLUMNS)


def sharded_export(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the left lookup as ``pid mod 4`` shards, one folder each, and read them back.

    ``output_path`` defaults to a new folder under the session's checkpoint
    folder. The rows come back with their ``shard``.
    """
    path = output_path or fresh_dir(spark, "shards")
    write_key_sharded(left_lookup(spark, tables_dir), "pid", SHARDS, path)
    return spark.read.parquet(path).select(*DETAIL_COLUMNS, F.col("shard").cast("int").alias("shard"))


def sharded_text_export(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the left lookup as ``pid mod 4`` text shards and read the lines back.

    Each line is ``pid id order_date name price num`` with ``NULL`` for a
    missing value, sorted within its shard by pid, then the other columns.
    The lines come back as written, with their shard and 1-based position
    within the shard, so both the text and its order are checked.
    """
    path = output_path or fresh_dir(spark, "text-shards")
    write_key_sharded(left_lookup(spark, tables_dir), "pid", SHARDS, path, fmt="text")
    return read_key_sharded_text(spark, path)


def join_fanout_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pid on both sides: order rows, product rows and inner-join pairs."""
    return fanout(_orders(spark, tables_dir), _products(spark, tables_dir), "pid")


def unmatched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows whose pid is null or names no product.

    The product keys are distinct-reduced, measured and broadcast, so the
    orders are filtered where they lie.
    """
    orders = _orders(spark, tables_dir)
    keys = checked_broadcast(_products(spark, tables_dir).select("pid").where(F.col("pid").isNotNull()).distinct())
    return orders.join(keys, "pid", "left_anti").select(*orders.columns)


def products_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows whose pid no order names.

    The ordered keys are found by semi-joining the orders' pids with the
    broadcast product keys, so only keys that exist as products are
    collected, and their number is bounded by the product table.
    """
    products = _products(spark, tables_dir)
    product_keys = checked_broadcast(products.select("pid").where(F.col("pid").isNotNull()).distinct())
    ordered = _orders(spark, tables_dir).select("pid").join(product_keys, "pid", "left_semi").distinct()
    return products.join(checked_broadcast(ordered), "pid", "left_anti").select(*products.columns)


def duplicate_product_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pids with two or more product rows, how many distinct, and the kept row."""
    return duplicate_keys(_products(spark, tables_dir), "pid", KEEP_ORDER).select(
        "pid", "n_rows", "n_distinct", "kept_name", "kept_price"
    )


def hot_pid_report(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` pids with the most order rows and their share of all order rows."""
    return top_keys(_orders(spark, tables_dir), "pid", k)


def approx_hot_pids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pids estimated to hold at least 1 % of order rows, in one bounded-memory pass."""
    return approx_heavy_hitters(_orders(spark, tables_dir), "pid", fraction=0.01)
