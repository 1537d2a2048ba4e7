"""Equi-joins of order facts with product dimensions.

* :func:`inner_join` pairs every fact row with every dimension row of the same
  key (bag semantics: m x n rows per key).
* :func:`left_lookup_join` gives every fact row exactly one dimension row or
  nulls; the dimension is first reduced to one row per key, so it never fans
  out.
* :func:`broadcast_join` replicates the dimension to every executor so the
  fact table is joined where it lies and never shuffled.

Broadcasting is only done behind a measured size: :func:`materialize_lookup`
writes the dimension to the checkpoint folder once, measures its bytes, and
reports whether it fits under the limit. Beyond the limit the inner and left
joins fall back to a shuffle join that splits the fact side's hot keys; the
map-side join replicates the dimension in parts, one after the other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from linejoin.session import checkpoint_dir, fresh_dir

# Largest dimension, in measured bytes, that is replicated to every executor.
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024

# Bytes charged per row and per fixed-width value when measuring a table.
_ROW_OVERHEAD = 24
_FIXED_WIDTH = 8

# Parts of a large dimension are planned this much smaller than the limit, as hashes don't deal evenly.
_PART_MARGIN = 1.25


@dataclass(frozen=True)
class Lookup:
    """A dimension written once to the checkpoint folder, with its measured size."""

    df: DataFrame
    rows: int
    bytes: int
    limit: int

    @property
    def broadcastable(self) -> bool:
        return self.bytes <= self.limit


def estimated_bytes(df: DataFrame) -> Column:
    """Aggregate expression: approximate in-memory bytes of ``df``'s rows."""
    total = F.lit(_ROW_OVERHEAD)
    for field in df.schema.fields:
        total = total + _value_bytes(F.col(field.name), field.dataType)
    return F.sum(total.cast("long"))


def _value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        return F.coalesce(F.octet_length(value), F.lit(0))
    total = F.lit(_FIXED_WIDTH)
    for field in kind.fields if isinstance(kind, StructType) else ():
        total = total + _value_bytes(value.getField(field.name), field.dataType)
    return total


def materialize_lookup(dim: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> Lookup:
    """Write ``dim`` to the checkpoint folder and measure it.

    The checkpoint cuts the dimension's lineage, so the scan that built it is
    not repeated by the join, and a lost executor re-reads the written copy.
    """
    checkpoint_dir(dim.sparkSession)
    written = dim.checkpoint(eager=True)
    row = written.agg(F.count(F.lit(1)).alias("rows"), estimated_bytes(written).alias("bytes")).first()
    return Lookup(written, int(row["rows"]), int(row["bytes"] or 0), limit)


def _select(joined: DataFrame, select: Sequence[str] | None) -> DataFrame:
    return joined if select is None else joined.select(*select)


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    how: str,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Shuffle equi-join in which the fact side's hot keys are split.

    Keys with more than ``rows_per_bucket`` fact rows are spread over several
    buckets and their dimension rows repeated into each bucket (see
    :mod:`linejoin.operators.skew`), so one key never has to be joined in one
    task. ``how`` is ``'inner'`` or ``'left'``; results equal the plain join.
    """
    from linejoin.operators import skew

    per_bucket = rows_per_bucket or skew.DEFAULT_ROWS_PER_BUCKET
    checkpoint_dir(fact.sparkSession)
    hot = skew.hot_keys(fact, on, per_bucket).checkpoint(eager=True)
    facts = skew.salt_facts(fact, on, hot)
    dims = skew.salt_dimension(dim, on, hot)
    return facts.join(dims, [on, skew.BUCKET], how).drop(skew.BUCKET)


def sized_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    how: str,
    limit: int = DEFAULT_BROADCAST_LIMIT,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Join ``fact`` where it lies if ``dim`` measures under ``limit``, else with its hot keys split."""
    lookup = materialize_lookup(dim, limit)
    if lookup.broadcastable:
        return fact.join(F.broadcast(lookup.df), on=on, how=how)
    return salted_join(fact, lookup.df, on, how, rows_per_bucket)


def inner_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    select: Sequence[str] | None = None,
    limit: int = DEFAULT_BROADCAST_LIMIT,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Inner equi-join on column ``on`` with bag semantics.

    m fact rows and n dimension rows of one key give m x n rows; rows of
    either side without a partner, and null keys, give none. The dimension is
    written once and measured: under ``limit`` it is broadcast and the fact
    side is joined where it lies; over it, both sides are shuffled with the
    fact side's hot keys split (:func:`salted_join`).
    """
    return _select(sized_join(fact, dim, on, "inner", limit, rows_per_bucket), select)


def one_row_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    nulls_last: bool = True,
) -> DataFrame:
    """Keep one whole row per ``key``: the least by ``order_by`` (ascending).

    Implemented as a hash aggregate of ``min(struct(...))`` so the choice is
    made map-side before any shuffle and a key with many rows never lands as a
    whole group in one task. The kept values always come from one row. With
    ``nulls_last`` a null sorts after every value in each ``order_by`` column.
    Text compares by code point (binary collation). Ties between identical
    rows are interchangeable.
    """
    others = [c for c in df.columns if c != key]
    parts = []
    for c in order_by:
        if nulls_last:
            parts.append(F.col(c).isNull().alias(f"_null_{c}"))
        parts.append(F.col(c).alias(f"_by_{c}"))
    payload = [F.col(c).alias(c) for c in others]
    best = F.min(F.struct(*parts, F.struct(*payload).alias("_row"))).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best._row.{c}").alias(c) for c in others])


def left_lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    order_by: Sequence[str],
    select: Sequence[str] | None = None,
    limit: int = DEFAULT_BROADCAST_LIMIT,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Left outer join that never fans out: one output row per fact row.

    The dimension is reduced to one row per key with :func:`one_row_per_key`,
    then joined; unmatched fact rows and null keys get nulls. The reduced
    dimension is broadcast when its measured size is under ``limit``,
    otherwise both sides are shuffled with hot keys split.
    """
    return _select(sized_join(fact, one_row_per_key(dim, on, order_by), on, "left", limit, rows_per_bucket), select)


def broadcast_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    how: str = "inner",
    select: Sequence[str] | None = None,
    limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Map-side join: replicate ``dim`` to every executor, leave ``fact`` in place.

    ``how`` is ``'inner'`` or ``'left'``. ``dim`` is written once and measured.
    Up to ``limit`` bytes it is replicated whole. A larger one is cut into parts
    under the limit, and ``fact`` is read once per part: the rows that a part
    gives are written under the checkpoint folder before the next part is
    replicated, so no executor ever holds more than one.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    lookup = materialize_lookup(dim, limit)
    if lookup.broadcastable:
        return _select(fact.join(F.broadcast(lookup.df), on=on, how=how), select)
    path = fresh_dir(fact.sparkSession, "map-side")
    for joined in joins_by_part(fact, lookup, on, how):
        _select(joined, select).write.mode("append").parquet(path)
    return fact.sparkSession.read.parquet(path)


def joins_by_part(fact: DataFrame, lookup: Lookup, on: str, how: str) -> list[DataFrame]:
    """Map-side joins with parts of a dimension that together give the join with all of it.

    For an inner join the dimension's rows are dealt out singly, so one key's
    many rows may fill several parts. A left join needs all rows of a key to
    know that there is none; each fact row is joined with its key's part only.
    """
    n_parts = math.ceil(lookup.bytes * _PART_MARGIN / lookup.limit)

    def part(value: Column | str) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(n_parts))

    if how == "inner":
        dealt = lookup.df.withColumn("_part", part(F.monotonically_increasing_id()))
        return [fact.join(F.broadcast(dealt.where(F.col("_part") == i).drop("_part")), on) for i in range(n_parts)]
    return [fact.where(part(on) == i).join(F.broadcast(lookup.df.where(part(on) == i)), on, "left") for i in range(n_parts)]


def checked_broadcast(dim: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``dim`` written once and marked for broadcast if its measured size fits."""
    lookup = materialize_lookup(dim, limit)
    return F.broadcast(lookup.df) if lookup.broadcastable else lookup.df
