"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linejoin.session import materialize_at, remove_scratch


def local_components(n: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of ``n`` nodes over the edges ``u``-``v``."""
    label = np.arange(n)
    while len(u):
        low = np.minimum(label[u], label[v])
        before = label.copy()
        np.minimum.at(label, label[u], low)
        np.minimum.at(label, label[v], low)
        while (label[label] != label).any():
            label = label[label]
        if (label == before).all():
            break
        open_edges = label[u] != label[v]
        u, v = u[open_edges], v[open_edges]
    return label


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``u``, ``v``); a component is named by its smallest node.

    Large-star and small-star steps in turn hang every node below its smallest
    neighbour until only stars are left, in a number of steps that grows with
    the logarithm of the longest path. Each step's edges are written under the
    checkpoint folder, so a lost executor costs one step at most, and nothing
    but two sums per step reaches Spark's driver.
    """
    spark = edges.sparkSession
    larger, smaller = F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    current, path = materialize_at(edges.where("u <> v").select(larger, smaller).distinct(), "edges")
    state = _fingerprint(current)
    while state[0]:
        both = current.union(current.select(F.col("v"), F.col("u")))
        nearest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
        large = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(
            F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e")
        ).select("e.u", "e.v").where("u <> v").distinct()
        following, next_path = materialize_at(small, "edges")
        next_state = _fingerprint(following)
        remove_scratch(spark, path)
        current, path = following, next_path
        if next_state == state:
            break
        state = next_state
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], int(row[1] or 0)
