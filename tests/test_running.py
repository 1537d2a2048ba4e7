"""Running aggregates in blocks equal plain ones, whatever the size of a block."""

from __future__ import annotations

import random

import pytest

from linejoin.operators.running import LATEST, TOTAL, XOR, with_earlier


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_blocks_do_not_change_what_came_before(spark, block):
    draw = random.Random(3)
    rows = [(g, draw.randint(-20, 60), draw.choice([None, draw.randint(-9, 99)])) for g in "aab" for _ in range(60)]
    df = spark.createDataFrame(rows, "g string, at int, v long")
    found = with_earlier(df, "g", "at", {"latest": (LATEST, "v"), "total": (TOTAL, "v"), "xor": (XOR, "v")}, block)
    expected = []
    for g, at, v in rows:
        before = [w for h, a, w in rows if h == g and a < at and w is not None]
        xor = 0
        for w in before:
            xor ^= w
        expected.append((g, at, v, max(before, default=None), sum(before), xor))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
