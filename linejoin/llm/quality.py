"""Quality rules: text that repeats itself or cannot be compressed is rejected.

Prose in any language shrinks to a predictable share of its size. Text that
shrinks far more repeats itself; text that hardly shrinks is noise, keys or
encoded data. The limits depend on length, because a compressor has little to
work with in a short text. Long texts are also compressed in chunks of a fixed
size, so that a bad stretch shows even between good ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linejoin.llm.textbytes import NEW_LINE, WHITE_SPACE, Pieces, byte_set, count_per_text, keyed, map_text, text_slices

SYMBOLS = byte_set("#*$%&|<>")


@dataclass(frozen=True)
class Band:
    """The compression ratios (compressed / plain bytes) allowed from a length in bytes on."""

    from_bytes: int
    lowest: float
    highest: float


#: The lowest ratios lie a little under those of the most compressible thousandth of good prose
#: in four languages; symbols between the words or tables already push a text below them.
#: Texts shorter than the first band are not judged by compression.
BANDS = (
    Band(256, 0.40, 0.95),
    Band(1024, 0.43, 0.75),
    Band(2048, 0.42, 0.68),
    Band(4096, 0.41, 0.62),
    Band(8192, 0.40, 0.60),
    Band(16384, 0.375, 0.58),
    Band(65536, 0.33, 0.58),
)
CHUNK_BYTES = 4096
#: A text goes when more than this share of its chunks lies outside the band of their length.
BAD_CHUNK_SHARE = 0.25


def measure_quality(
    docs: DataFrame,
    carry: list[str],
    text: str = "text",
    bands: tuple[Band, ...] = BANDS,
    chunk_bytes: int = CHUNK_BYTES,
    bad_chunk_share: float = BAD_CHUNK_SHARE,
) -> DataFrame:
    """Counts, compression ratios and a verdict for every whole text.

    A null or empty text has zero counts, ratio 1.0, and fails. ``base_failed``
    marks texts under 50 words and texts of which over half the words stand in
    three-word runs that occur twice or more; ``kept`` also needs ratios inside
    the bands. Repeated rows are each judged alike. ``carry`` columns stay,
    unless a new column has their name.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        parts = [_measure(data, offsets, bands, chunk_bytes) for _, offsets, data in text_slices(column)]
        joined = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0)] * 8
        return [pa.array(x) for x in joined]

    made = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        "compression_ratio double, bad_chunk_share double, in_band boolean"
    )
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        map_text(docs, compute, made, carry, text)
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & F.col("in_band") & (F.col("bad_chunk_share") <= bad_chunk_share))
    )


def _measure(data: np.ndarray, offsets: np.ndarray, bands: tuple[Band, ...], chunk_bytes: int) -> list[np.ndarray]:
    n = len(offsets) - 1
    words = Pieces(data, offsets, WHITE_SPACE)
    word_chars = count_per_text(((data & 0xC0) != 0x80) & ~WHITE_SPACE[data], offsets)

    lines = Pieces(data, offsets, NEW_LINE)
    blank = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(~WHITE_SPACE[data], out=blank[1:])
    with_word = np.flatnonzero(blank[lines.ends] > blank[lines.starts])
    _, first = np.unique(keyed(lines.row[with_word], lines.hashes()[with_word]), return_index=True)
    dup_lines = np.bincount(lines.row[with_word], minlength=n) - np.bincount(lines.row[with_word][first], minlength=n)

    start = words.windows(3)
    _, which, times = np.unique(keyed(words.row[start], words.hash_runs(start, start + 2)), return_inverse=True, return_counts=True)
    again = start[times[which] > 1]
    repeated = np.zeros(len(words) + 2, dtype=bool)
    for i in range(3):
        repeated[again + i] = True
    repeat_words = np.bincount(words.row[repeated[: len(words)]], minlength=n)

    ratio, bad_share, in_band = np.ones(n), np.zeros(n), np.ones(n, dtype=bool)
    compressor, plain = zstandard.ZstdCompressor(level=3), memoryview(data)
    for i in range(n):
        body = plain[offsets[i] : offsets[i + 1]]
        if len(body) >= bands[0].from_bytes:
            ratio[i] = len(compressor.compress(body)) / len(body)
            in_band[i] = _within(len(body), ratio[i], bands)
            chunks = [body[k : k + chunk_bytes] for k in range(0, len(body), chunk_bytes)] if len(body) > chunk_bytes else []
            chunks = [c for c in chunks if len(c) >= bands[0].from_bytes]
            if chunks:
                bad_share[i] = np.mean([not _within(len(c), len(compressor.compress(c)) / len(c), bands) for c in chunks])
    return [words.counts, word_chars, count_per_text(SYMBOLS[data], offsets), dup_lines, repeat_words, ratio, bad_share, in_band]


def _within(length: int, ratio: float, bands: tuple[Band, ...]) -> bool:
    band = [b for b in bands if b.from_bytes <= length][-1]
    return band.lowest <= ratio <= band.highest


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return measure_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"])
