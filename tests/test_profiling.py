"""Profiles of join keys: approximate heavy hitters against exact counts."""

from __future__ import annotations

import random

from linejoin.operators.ordering import with_global_position
from linejoin.operators.profiling import approx_heavy_hitters, top_keys
from pyspark.sql import functions as F


def test_approx_heavy_hitters_meets_its_bounds(spark):
    rng = random.Random(7)
    keys = []
    keys += [17] * 3000  # a third of all rows
    keys += [5] * 110
    keys += [6] * 95
    keys += [None] * 400
    keys += [rng.randrange(100, 100_000) for _ in range(9000 - len(keys))]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "pid int").repartition(7)
    n = len(keys)
    found = {r["pid"]: r["est_orders"] for r in approx_heavy_hitters(df, "pid", fraction=0.01).collect()}
    exact = {k: keys.count(k) for k in set(keys) if k is not None}
    for key, count in exact.items():
        if count >= 0.011 * n:
            assert key in found
        if count < 0.009 * n:
            assert key not in found
    for key, est in found.items():
        assert abs(est - exact[key]) <= 0.001 * n
    assert None not in found
    assert 17 in found and 5 in found


def test_top_keys_ranks_by_count_then_smaller_key(spark):
    rows = [(1,)] * 3 + [(2,)] * 3 + [(3,)] * 5 + [(None,)] * 9 + [(4,)]
    df = spark.createDataFrame(rows, "pid int")
    top = [tuple(r) for r in top_keys(df, "pid", 3).collect()]
    assert top == [(1, 3, 5, 5 / 21), (2, 1, 3, 3 / 21), (3, 2, 3, 3 / 21)]


def test_global_position_numbers_rows_in_sort_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(9)
    rows = with_global_position(df, [F.col("v")]).collect()
    assert sorted((r["pos"], r["v"]) for r in rows) == [(i + 1, i) for i in range(5000)]


def test_total_sort_spreads_copies_of_one_row(spark):
    from linejoin.operators.ordering import total_sort

    copies = spark.createDataFrame([(7, "same")] * 5000 + [(i, "other") for i in range(50)], "k int, v string")
    # Tiny shuffles are otherwise merged into one partition, which would hide the split.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = total_sort(copies.repartition(8), [F.col("k"), F.col("v")]).withColumn("part", F.spark_partition_id())
        rows = ordered.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len({r["part"] for r in rows if r["k"] == 7 and r["v"] == "same"}) > 1
    assert [(r["k"], r["v"]) for r in rows] == sorted((r["k"], r["v"]) for r in rows)


def test_positions_after_a_shuffle_are_taken_over_a_written_copy(spark):
    from linejoin.session import has_shuffle, positionally_stable

    scanned = spark.range(0, 100)
    shuffled = scanned.repartition(5, "id")
    assert not has_shuffle(scanned) and has_shuffle(shuffled)
    assert positionally_stable(scanned, "t") is scanned
    stable = positionally_stable(shuffled, "t")
    assert not has_shuffle(stable)
    assert sorted(r["id"] for r in stable.collect()) == list(range(100))
