"""Words and lines of many texts at once, as spans of their UTF-8 bytes.

Everything here is numpy over whole batches: no Python loop runs per word.
A run of neighbouring pieces is hashed from two entries of a running sum, so
five-word shingles, three-word windows and whole lines cost the same.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Intermediate arrays have up to eight bytes for each of a slice's, and several exist at once.
SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_END_OF_PIECE = np.uint64(0xD6E8FEB86659FD93)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def byte_set(chars: str) -> np.ndarray:
    """A 256-entry mask that is true at the bytes of these ASCII characters."""
    mask = np.zeros(256, dtype=bool)
    mask[list(chars.encode("ascii"))] = True
    return mask


WHITE_SPACE = byte_set(" \t\n\v\f\r")
NEW_LINE = byte_set("\n")
#: All of ASCII but letters and digits; every other character belongs to a word.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix((np.arange(1, 257, dtype=np.uint64)) * np.uint64(_BASE))
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            run = np.full(size, base, dtype=np.uint64)
            run[0] = 1
            both.append(np.cumprod(run, dtype=np.uint64))
        if size > 4 * SLICE_BYTES:  # one giant text: don't hold on to its tables
            return both[0], both[1]
        _powers = (both[0], both[1])
    return _powers


def release_memory() -> None:
    """Give the room of freed arrays back to the system.

    The C library keeps what lies below the last array in use, and Arrow's pool
    keeps its pages, so a process would hold on to the room of its largest batches.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(ctypes.c_size_t(0))


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, a function for ``mapInArrow``, with its memory given back at the end of each task.

    Spark keeps its Python workers for later tasks. They stand idle while the
    executor sorts and joins, which is when it needs the room itself.
    """

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            release_memory()

    return run_and_release


def text_slices(column: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column's texts in slices of about ``n_bytes``: first row, byte offsets, bytes. Null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    pa.default_memory_pool().release_unused()  # else each worker keeps the room of its largest batches
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + n_bytes, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


class Pieces:
    """The maximal runs of bytes outside ``separators`` in each text of a slice.

    ``starts`` and ``ends`` are byte positions, ``row`` the text each piece is
    in, ``first_of_row`` the index of each text's first piece (one more entry
    closes the last). With ``fold_case``, A-Z hash like a-z. ``breaks``, a mask
    over the bytes, marks places where a piece starts without a separator.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, fold_case: bool = False, breaks: np.ndarray | None = None
    ):
        text = data.tobytes()  # whose translate is faster than indexing
        inside = np.frombuffer(text.translate((~separators).tobytes()), bool)
        before = np.empty_like(inside)
        before[:1] = False
        before[1:] = inside[:-1]
        row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
        before[row_starts] = False
        after = np.empty_like(inside)
        after[-1:] = False
        after[:-1] = inside[1:]
        after[row_starts[1:] - 1] = False
        if breaks is not None:
            before[breaks] = False
            after[np.flatnonzero(breaks) - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first_of_row = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first_of_row)
        self.row = np.repeat(np.arange(len(offsets) - 1), self.counts)
        self._end = np.cumsum(self.ends - self.starts)
        self._start = self._end - (self.ends - self.starts)
        body = np.frombuffer(text.translate(_FOLD.tobytes() if fold_case else None, np.flatnonzero(separators).astype(np.uint8).tobytes()), np.uint8)
        values = _BYTE_VALUES.take(body)
        values[self._end - 1] *= _END_OF_PIECE
        power, self._inverse = _powers_up_to(len(body) + 1)
        self._sums = np.zeros(len(body) + 1, dtype=np.uint64)
        values *= power[: len(body)]
        np.cumsum(values, out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.starts)

    def hash_runs(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """64-bit hashes of the pieces ``first`` to ``last`` (inclusive), whatever separates them."""
        start = self._start[first]
        return mix((self._sums[self._end[last]] - self._sums[start]) * self._inverse[start])

    def hashes(self) -> np.ndarray:
        every = np.arange(len(self))
        return self.hash_runs(every, every)

    def prefixes(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the pieces longer than ``n_bytes``, and hashes of their first ``n_bytes``."""
        long = np.flatnonzero(self._end - self._start > n_bytes)
        start = self._start[long]
        return long, mix((self._sums[start + n_bytes] - self._sums[start]) * self._inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """Indexes of the pieces at which a window of ``length`` pieces of one text starts."""
        if len(self) < length:
            return np.zeros(0, dtype=np.int64)
        return np.flatnonzero(self.row[: len(self) - length + 1] == self.row[length - 1 :])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from each start to its end."""
    power, inverse = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def count_per_text(found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many true entries of a mask over a slice's bytes each of its texts holds."""
    sums = np.zeros(len(found) + 1, dtype=np.int64)
    np.cumsum(found, out=sums[1:])
    return np.diff(sums[offsets])


def keyed(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that differ from text to text, to count within each text with one sort."""
    return mix(hashes ^ ((row.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)))


def map_text(
    docs: DataFrame,
    compute: Callable[[pa.Array], list[pa.Array]],
    made: str,
    carry: list[str],
    text: str = "text",
) -> DataFrame:
    """``docs``' ``carry`` columns beside the columns that ``compute`` makes of each batch of texts.

    ``made`` names and types the new columns (``"n_words long, score double"``).
    A carried column of the same name gives way to the new one. ``text`` may
    name a field of a carried struct (``"document.text"``), which is then not
    sent to Python a second time.
    """
    new = StructType.fromDDL(made)
    carried = [c for c in carry if c.lower() not in {f.name.lower() for f in new}]
    schema = StructType([docs.schema[c] for c in carried] + list(new))
    types = [_arrow_types[f.dataType.simpleString()] for f in new]
    names = [f.name for f in schema]
    outer, _, inner = text.partition(".")
    within = carried.index(outer) if inner and outer in carried else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(carried)) if within is None else batch.column(within).field(inner)
            fresh = [a.cast(t) for a, t in zip(compute(column), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(carried))] + fresh, names)

    source = docs.select(*[docs[f"`{c}`"] for c in carried], *([docs[text].alias("text of this row")] if within is None else []))
    return source.mapInArrow(releasing(run), schema)


_arrow_types = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
}
