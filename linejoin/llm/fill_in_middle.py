"""Fill-in-middle examples: a text is cut in three, and its middle moves to the end.

A model learns to write what stands between two given pieces. The cuts fall
between lines. Where a line ends is found in two steps: a Fenwick tree over
blocks of a fixed size holds how many lines end in each block and how many
characters it has, so a descent through the tree reaches the block of a cut,
and the characters before it, without reading the blocks on the way; only that
one block is then searched. A text of any length costs one pass to count and a
few steps per cut.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linejoin.llm.textbytes import map_text, text_slices

BLOCK_BYTES = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_LINE_END = 10


@dataclass(frozen=True)
class Shares:
    """Of 100 texts, how many are cut at all, and how many of those put the suffix first."""

    cut: int = 100
    suffix_first: int = 50


class LineTree:
    """Line ends and characters of a text's blocks, summed in a Fenwick tree."""

    def __init__(self, data: np.ndarray, block_bytes: int = BLOCK_BYTES):
        self._data, self._block_bytes = data, block_bytes
        blocks = np.arange(0, len(data), block_bytes)
        sums = np.zeros((len(blocks) + 1, 2), dtype=np.int64)
        if len(blocks):
            np.cumsum(np.add.reduceat(data == _LINE_END, blocks, dtype=np.int64), out=sums[1:, 0])
            np.cumsum(np.add.reduceat(_starts_character(data), blocks, dtype=np.int64), out=sums[1:, 1])
        node = np.arange(len(sums))
        self._ends, self._characters = (sums - sums[node & (node - 1)]).T.tolist()
        self._n_ends, self.n_characters = sums[-1].tolist()
        self.n_lines = self._n_ends + bool(len(data) and data[-1] != _LINE_END)

    def after_lines(self, n: int) -> tuple[int, int]:
        """The bytes and the characters of the first ``n`` lines."""
        if n <= 0:
            return 0, 0
        if n > self._n_ends:
            return len(self._data), self.n_characters
        block, characters, step = 0, 0, 1 << (len(self._ends) - 1).bit_length()
        while step:
            if block + step < len(self._ends) and self._ends[block + step] < n:
                block += step
                n -= self._ends[block]
                characters += self._characters[block]
            step >>= 1
        start = block * self._block_bytes
        inside = self._data[start : start + self._block_bytes]
        length = int(np.flatnonzero(inside == _LINE_END)[n - 1]) + 1
        return start + length, characters + int(np.count_nonzero(_starts_character(inside[:length])))


def _starts_character(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _rearrange(data: np.ndarray, draws: tuple[int, int, int, int], shares: Shares) -> tuple[int, str, int | None, int | None, bytes]:
    """Lines, form, characters of prefix and middle, and the output of one text."""
    tree, body = LineTree(data), data.tobytes()
    n = tree.n_lines
    if not body or draws[2] % 100 >= shares.cut or any(m.encode() in body for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, body
    first, last = sorted(x % (n + 1) for x in draws[:2])
    (start, before), (end, until) = tree.after_lines(first), tree.after_lines(last)
    prefix, suffix = PREFIX.encode() + body[:start], SUFFIX.encode() + body[end:]
    suffix_first = draws[3] % 100 < shares.suffix_first
    parts = (suffix, prefix) if suffix_first else (prefix, suffix)
    return n, "spm" if suffix_first else "psm", before, until - before, b"".join((*parts, MIDDLE.encode(), body[start:end]))


def fill_in_middle(
    docs: DataFrame, carry: list[str], key: str = "doc_id", text: str = "text", seed: int = 7, shares: Shares = Shares()
) -> DataFrame:
    """Every text of ``docs`` with its middle moved to the end, as ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` (unchanged): empty and null texts stay plain, and so do texts in
    which a marker already stands, since they could not be put together again.
    ``n`` counts lines; ``prefix_chars`` and ``middle_chars`` are null for plain
    texts. The cuts depend on ``seed`` and the row's ``key`` alone, so repeated
    rows are cut alike; a null key counts as an empty one. ``carry`` columns
    stay, unless a new column has their name.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    both = "text and draws"

    def compute(column: pa.StructArray) -> list[pa.Array]:
        texts, *drawn = column.flatten()
        drawn = list(zip(*(d.to_pylist() for d in drawn), strict=True))
        rows = [
            _rearrange(data[offsets[i] : offsets[i + 1]], drawn[first + i], shares)
            for first, offsets, data in text_slices(texts)
            for i in range(len(offsets) - 1)
        ]
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        return [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]

    packed = docs.select(*[F.col(f"`{c}`") for c in carry], F.struct(F.col(text), *draws).alias(both))
    return map_text(packed, compute, "n long, form string, prefix_chars long, middle_chars long, output string", carry, both)


def original_text(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The text that :func:`fill_in_middle` was given, put together from its output and form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    context, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def between(first: str, second: str) -> tuple[Column, Column]:
        return F.substring_index(F.substring_index(context, second, 1), first, -1), F.substring_index(context, second, -1)

    prefix, suffix = between(PREFIX, SUFFIX)
    late_suffix, late_prefix = between(SUFFIX, PREFIX)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(late_prefix, middle, late_suffix))
        .otherwise(output)
    )


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's cut, with digests of the output and of the text put together from it again."""
    made = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"])
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(original_text(), 256).alias("restored_sha256"),
    )
