"""Leaving out rows that can't find a partner before a join moves them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter; its table is at most BITS / 8 bytes however many keys there are.
BITS = 1 << 25
_BITS_PER_ROW = 1 << 15


def rows_with_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` may be among those of ``keys``.

    Every row with a partner stays, and a few without one. The filter is a bit
    per hash of a key, in a table of a fixed size that is copied to all
    executors, so ``df`` itself isn't shuffled. Rows with a null key go.
    """
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    bits = (
        keys.where(F.col(key).isNotNull())
        .groupBy(F.floor(place / _BITS_PER_ROW).alias("bits row"))
        .agg(F.expr(f"bitmap_construct_agg(pmod(xxhash64(`{key}`), {_BITS_PER_ROW}))").alias("bits"))
    )
    at = f"pmod(xxhash64(`{key}`), {_BITS_PER_ROW})"
    byte = f"cast(conv(hex(substring(bits, cast({at} div 8 as int) + 1, 1)), 16, 10) as int)"
    found = df.where(F.col(key).isNotNull()).withColumn("bits row", F.floor(place / _BITS_PER_ROW)).join(F.broadcast(bits), "bits row")
    return found.where(f"getbit({byte}, cast({at} % 8 as int)) = 1").select(df.columns)
