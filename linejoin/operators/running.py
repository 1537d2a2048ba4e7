"""Running aggregates over groups of any size.

A plain window hands each group to one task, and a group may be a file or a key
with a third of all rows. Here a group is cut into blocks of neighbouring
positions. Each block's total is computed first, with map-side partial
aggregation; a window over these totals, one row per block, says what came
before each block; and a second window looks at the rows of one block only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Positions of one block, and so about the rows that one window holds.
DEFAULT_BLOCK = 100_000


@dataclass(frozen=True)
class Running:
    """An aggregate that can be taken of parts first; ``merge`` puts the results of two parts together."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


LATEST = Running(F.max, F.greatest)
TOTAL = Running(F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
XOR = Running(F.bit_xor, lambda a, b: F.coalesce(a, F.lit(0)).bitwiseXOR(F.coalesce(b, F.lit(0))))


def with_earlier(
    df: DataFrame, group: str, position: str, earlier: Mapping[str, tuple[Running, str]], block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Add columns that aggregate all rows of the same group at smaller positions.

    ``earlier`` maps a new column to its aggregate and the column that it is
    taken of. Rows at the same position don't see each other. The first rows of
    a group get null (a total or XOR: 0). ``position`` is an integer; rows
    without a group or position are left out. ``df`` is read twice.
    """
    blocks = df.withColumn("_block", F.floor(F.col(position) / F.lit(block)))
    totals = blocks.groupBy(group, "_block").agg(*[kind.aggregate(F.col(c)).alias(f"_of_{name}") for name, (kind, c) in earlier.items()])
    blocks_before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        group, "_block", *[kind.aggregate(F.col(f"_of_{name}")).over(blocks_before).alias(f"_before_{name}") for name, (kind, _) in earlier.items()]
    )
    within = Window.partitionBy(group, "_block").orderBy(position).rangeBetween(Window.unboundedPreceding, -1)
    return blocks.join(before, [group, "_block"]).select(
        *df.columns, *[kind.merge(F.col(f"_before_{name}"), kind.aggregate(F.col(c)).over(within)).alias(name) for name, (kind, c) in earlier.items()]
    )
