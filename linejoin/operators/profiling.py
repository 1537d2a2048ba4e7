"""Profiles that size a join and find its skew before it runs.

All counts are hash aggregates with map-side partial aggregation, so a hot key
is pre-counted inside every task and only one small row per key and task is
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linejoin.operators.joins import checked_broadcast, one_row_per_key


def key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per non-null ``key``, repeats counted."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def join_fanout_per_key(orders: DataFrame, products: DataFrame, key: str = "pid") -> DataFrame:
    """Per key present on both sides: ``n_orders``, ``n_products`` and their product ``n_pairs``.

    The sum of ``n_pairs`` is the inner join's row count, found without
    building a single pair. The product side's counts are bounded by the
    product table and broadcast; orders are matched against them where they
    lie, so only keys that have products are grouped, pre-aggregated per task.
    """
    p = checked_broadcast(key_counts(products, key, "n_products"))
    o = orders.select(key).join(p, key).groupBy(key, "n_products").agg(F.count(F.lit(1)).alias("n_orders"))
    return o.select(key, "n_orders", "n_products", (F.col("n_orders") * F.col("n_products")).alias("n_pairs"))


def duplicate_keys(
    df: DataFrame,
    key: str = "pid",
    order_by: Sequence[str] = ("name", "price"),
) -> DataFrame:
    """Keys with two or more rows: ``n_rows``, ``n_distinct`` value tuples and the kept row.

    The kept row is the one :func:`one_row_per_key` keeps (least ``order_by``,
    nulls last). Two aggregation levels: first per (key, values), where equal
    tuples (nulls equal) collapse, then per key.
    """
    values = [c for c in df.columns if c != key]
    per_tuple = df.groupBy(key, *values).agg(F.count(F.lit(1)).alias("_n"))
    stats = per_tuple.groupBy(key).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    ).where(F.col("n_rows") >= 2)
    kept = one_row_per_key(per_tuple.select(key, *values), key, order_by)
    return stats.join(kept, key).select(
        key,
        "n_rows",
        "n_distinct",
        *[F.col(c).alias(f"kept_{c}") for c in values],
    )


def top_keys(df: DataFrame, key: str = "pid", k: int = 20) -> DataFrame:
    """The ``k`` keys with the most rows (ties by smaller key) and their share of all rows.

    ``share`` divides by every row of ``df``, null keys included. Only the
    per-key counts are shuffled and only ``k`` rows reach the final ranking.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = key_counts(df, key, "n_orders")
    top = counts.orderBy(F.col("n_orders").desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_orders").desc(), F.col(key).asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        key,
        "n_orders",
        (F.col("n_orders").cast("double") / total.cast("double")).alias("share"),
    )


def approx_heavy_hitters(df: DataFrame, key: str = "pid", fraction: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Keys estimated to hold at least ``fraction`` of all rows, in one pass.

    Each task keeps a summary of at most ``tracked`` keys, so memory does not
    grow with the data and only the summaries are shuffled. Null keys are
    never reported but count as rows.
    """
    most = math.ceil(2 / fraction)
    found = df.agg(
        F.expr(f"approx_top_k(`{key}`, {most}, {tracked}) filter (where `{key}` is not null)").alias("top"), F.count(F.lit(1)).alias("n")
    )
    return found.select("n", F.explode("top").alias("top")).where(F.col("top.count") >= fraction * F.col("n")).select(
        F.col("top.item").alias(key), F.col("top.count").alias("est_orders")
    )
