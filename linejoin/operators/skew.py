"""Splitting hot keys so no key's rows have to meet in a single task.

A key that holds a large share of the fact rows (one product can carry a
tenth or a third of all orders) would put that share into one shuffle
partition of a join, a window or a grouping. The helpers here find such keys
exactly and cheaply, then spread their rows over several *buckets*:

* fact rows of a hot key get a bucket from a hash of the row and its
  position in the scan, so even many copies of one row are split evenly;
* dimension rows of a hot key are repeated once per bucket, so every bucket
  still meets all of its key's dimension rows.

Other keys keep bucket 0 and are not repeated. Only keys with more than
``rows_per_bucket`` rows are split, so the hot-key table has at most
``rows / rows_per_bucket`` entries: its size is bounded by construction and it
is broadcast after being measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linejoin.operators.joins import checked_broadcast
from linejoin.session import positionally_stable

# Rows of one key that one task is asked to handle before the key is split.
DEFAULT_ROWS_PER_BUCKET = 2_000_000

BUCKET = "_bucket"
_N_BUCKETS = "_n_buckets"


def hot_keys(df: DataFrame, key: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Keys of ``df`` with more than ``rows_per_bucket`` rows and their bucket count.

    Counting is a hash aggregate with map-side partial aggregation, so a hot
    key is pre-counted inside each task. Columns: ``key`` and ``_n_buckets``
    (at least 2). At most ``count(df) / rows_per_bucket`` rows. A null key
    is counted like any other, since rows without a key can be hot too.
    """
    if rows_per_bucket < 1:
        raise ValueError("rows_per_bucket must be at least 1")
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    n_buckets = F.ceil(F.col("_n") / F.lit(rows_per_bucket)).cast("int")
    return counts.where(F.col("_n") > rows_per_bucket).select(key, n_buckets.alias(_N_BUCKETS))


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(c) for c in df.columns], F.monotonically_increasing_id())


def _with_buckets(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``df`` with the bucket count of its key (null if not hot); null keys match."""
    small = checked_broadcast(hot).select(F.col(key).alias("_hot_key"), _N_BUCKETS)
    joined = df.join(small, F.col(key).eqNullSafe(F.col("_hot_key")), "left")
    return joined.drop("_hot_key")


def salt_facts(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Add ``_bucket``: a hash bucket for rows of hot keys, 0 for the rest.

    The bucket hashes the row's values and its position within its input
    partition, so copies of one row are spread too. Positions are taken where
    they are reproducible (see :func:`linejoin.session.positionally_stable`),
    so a re-run task gives every row the same bucket again.
    """
    spread = _with_buckets(positionally_stable(df, "salt-input"), key, hot)
    bucket = F.when(
        F.col(_N_BUCKETS).isNotNull(), F.pmod(_row_hash(df), F.col(_N_BUCKETS).cast("long"))
    ).otherwise(F.lit(0))
    return spread.select(*df.columns, bucket.cast("int").alias(BUCKET))


def salt_dimension(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Add ``_bucket``, repeating each row of a hot key once per bucket."""
    spread = _with_buckets(df, key, hot)
    buckets = F.when(
        F.col(_N_BUCKETS).isNotNull(), F.sequence(F.lit(0), F.col(_N_BUCKETS) - 1)
    ).otherwise(F.array(F.lit(0)))
    return spread.select(*df.columns, F.explode(buckets).alias(BUCKET))
