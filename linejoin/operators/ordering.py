"""Total orders and stable global positions.

Sorts use range partitioning on the full sort key, so a hot key's rows are
spread over several partitions by the tie-breaking columns instead of landing
in one task. Even identical rows are split: :func:`total_sort` appends each
row's position in its input partition as a last key, which cannot change the
result (identical rows are interchangeable) but gives the range partitioner
distinct values to cut between. :func:`with_global_position` numbers the rows
of a sorted DataFrame 1..N without a single-partition window over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linejoin.schemas import PRODUCT_KIND
from linejoin.session import materialize, positionally_stable

# Bits of monotonically_increasing_id that hold the row's index within its partition.
_ROW_BITS = 33


TIE = "_tie"


def total_sort(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` sorted by ``order``, with copies of one row spread over partitions.

    The extra last key is the row's position in its input partition. It is
    taken where that position is reproducible (see
    :func:`linejoin.session.positionally_stable`), so a re-run task sends
    every row to the same partition as before.
    """
    stable = positionally_stable(df, "sort-input")
    return stable.withColumn(TIE, F.monotonically_increasing_id()).orderBy(*order, F.col(TIE)).drop(TIE)


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Sort ``df`` by ``order`` and add the 1-based position of every row.

    The sorted rows are tagged with their partition and their index within it
    and written once as parquet under the checkpoint folder, so positions
    cannot change if a task is re-run and the copy is compressed. Row counts
    per partition (one row per partition) become offsets that are joined back
    as a broadcast; no step needs all rows in one task.
    """
    tagged = materialize(
        total_sort(df, order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id()),
        "positions",
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.col("_idx").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    pos = F.coalesce(F.col("_off"), F.lit(0)) + local + F.lit(1)
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(name, pos.cast("long"))
    return out.select(name, *df.columns)


# Neighbouring positions of one group that a join brings together in one task.
ROWS_PER_STRETCH = 1_000_000


def with_group_position(df: DataFrame, group: str, order: Sequence[Column], name: str = "place") -> DataFrame:
    """Number the rows of every group from 1 on, in the given order within the group.

    All rows are sorted together by ``group`` and ``order``, so a group of any
    size is spread over tasks; a row's place is its global position less that
    of its group's first row. That first position reaches the rows stretch by
    stretch, so no task has to join all rows of a hot group. A null group is a
    group like any other.
    """
    numbered = with_global_position(df, [F.col(group).asc_nulls_first(), *order], "_pos")
    first, last = (F.floor(edge("_pos") / ROWS_PER_STRETCH) for edge in (F.min, F.max))
    starts = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("_pos").alias("_start"), F.sequence(first, last).alias("_stretches"))
    starts = starts.select("_group", "_start", F.explode("_stretches").alias("_stretch"))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.floor(F.col("_pos") / ROWS_PER_STRETCH) == F.col("_stretch"))
    return numbered.join(starts, same).select(*df.columns, (F.col("_pos") - F.col("_start") + 1).alias(name))


def secondary_sort_order(
    key: str = "pid",
    product_fields: Sequence[str] = ("name", "price"),
    order_fields: Sequence[str] = ("id", "order_date", "num"),
) -> list[Column]:
    """Numeric key ascending (nulls first), products before orders, then fields."""
    cols = [F.col(key).asc_nulls_first(), F.when(F.col("kind") == PRODUCT_KIND, 0).otherwise(1)]
    cols += [F.col(c).asc_nulls_first() for c in (*product_fields, *order_fields)]
    return cols


def secondary_sort(tagged: DataFrame, key: str = "pid", then_by: Sequence[str] | None = None) -> DataFrame:
    """Sort a mixed table by numeric key, products first within a key.

    ``then_by`` defaults to the product fields, then the order fields.
    """
    if then_by is None:
        order = secondary_sort_order(key)
    else:
        order = [F.col(key).asc_nulls_first(), F.when(F.col("kind") == PRODUCT_KIND, 0).otherwise(1)]
        order += [F.col(c).asc_nulls_first() for c in then_by]
    return total_sort(tagged, order)


def text_key_order(key: str = "pid", then_by: Sequence[str] = ()) -> list[Column]:
    """The key's text compared as bytes ('10' before '2'), then ``then_by``."""
    return [F.col(key).cast("string").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in then_by]


def sort_by_text_key(df: DataFrame, key: str = "pid", then_by: Sequence[str] = ()) -> DataFrame:
    """Sort by the plain text of ``key`` byte-wise, then by ``then_by``."""
    return total_sort(df, text_key_order(key, then_by))
