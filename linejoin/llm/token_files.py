"""Token ids of a corpus as compact files, in the order of the documents.

Ids are held in 64-bit words after the Simple-8b scheme: the top four bits of a
word select how many ids share its other 60 bits, from sixty ids of one bit to
a single one. An id of more than 30 bits is an escape: it takes a word of its
own. A document starts at a word border, so words can be joined and cut there.

The files are Parquet tables with one row per block of documents. A block says
how many ids stand before it in its file, which documents it holds and how many
ids each has, so any block can be decoded by itself, in a few numpy steps for
all of its words at once.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linejoin.llm.textbytes import PUNCTUATION, WHITE_SPACE, Pieces, byte_set, text_slices
from linejoin.llm.token_ids import WordEncoder
from linejoin.session import fresh_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"

#: Ids in a word and bits of each, by selector.
PER_WORD = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
_COUNTS = np.array([count for count, _ in PER_WORD])
_SELECTOR_OF_COUNT = {count: selector for selector, (count, _) in enumerate(PER_WORD)}
_SELECTOR_SHIFT = np.uint64(60)
#: An id from the n-th of these on is too wide for the n-th selector.
_WIDTHS = np.array([1 << bits for _, bits in PER_WORD[:-1]], dtype=np.uint32)
_SELECTORS_OF_SHORT_IDS = np.searchsorted(_WIDTHS, np.arange(1 << 16), side="right").astype(np.uint8)

BLOCK_SCHEMA = "file int, start long, n_ids long, doc_ids array<long>, doc_tokens array<long>, words binary"


def byte_tokenizer_path() -> str:
    """The byte tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)


def pack_ids(ids: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Ids as 64-bit words; a new word starts at each of ``borders``, which begin with 0 and end with the number of ids."""
    n = len(ids)
    left = np.minimum(np.repeat(borders[1:].astype(np.int32), np.diff(borders)) - np.arange(n, dtype=np.int32), 60).astype(np.uint8)
    widest = _SELECTORS_OF_SHORT_IDS[np.minimum(ids, 0xFFFF)]  # the least selector for all of the next ``reach`` ids
    long = np.flatnonzero(ids > 0xFFFF)
    widest[long] = np.searchsorted(_WIDTHS, ids[long], side="right")
    count, reach = np.ones(n, dtype=np.uint8), 1
    for selector in range(len(PER_WORD) - 2, -1, -1):
        size = PER_WORD[selector][0]
        if size > n:
            break
        more = size - reach  # never over ``reach``, so two windows cover the larger one
        widest, reach = np.maximum(widest[: len(widest) - more], widest[more:]), size
        count[: len(widest)][(widest <= selector) & (left[: len(widest)] >= size)] = size
    steps, starts, at = count.tobytes(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    first = np.array(starts, dtype=np.int64)
    ids = ids.astype(np.uint64)
    words = np.zeros(len(first), dtype=np.uint64)
    for size in np.unique(count[first]):
        selector = _SELECTOR_OF_COUNT[size]
        own = np.flatnonzero(count[first] == size)
        words[own] = np.uint64(selector) << _SELECTOR_SHIFT
        for place in range(size):
            words[own] |= ids[first[own] + place] << np.uint64(place * PER_WORD[selector][1])
    return words


def unpack_ids(words: np.ndarray) -> np.ndarray:
    """The ids that :func:`pack_ids` put into these words."""
    selectors = (words >> _SELECTOR_SHIFT).astype(np.int64)
    ends = np.cumsum(_COUNTS[selectors])
    ids = np.zeros(ends[-1] if len(ends) else 0, dtype=np.uint32)
    for selector in np.unique(selectors):
        size, bits = PER_WORD[selector]
        own = np.flatnonzero(selectors == selector)
        shifts = np.arange(size, dtype=np.uint64) * np.uint64(bits)
        ids[(ends[own] - size)[:, None] + np.arange(size)] = (words[own, None] >> shifts) & np.uint64((1 << bits) - 1)
    return ids


_NO_SEPARATORS = byte_set("")
_STOPS = byte_set(".,;:!?")
_ASCII_LETTERS = ~PUNCTUATION & (np.arange(256) < 128) & ~byte_set("0123456789")


def _spaced_words(data: np.ndarray, offsets: np.ndarray) -> Pieces:
    """A slice's texts in pieces that the byte tokenizer never joins: white space with the word behind it, and stops.

    The tokenizer also knows white space beyond ASCII, and looks at a run of it
    as a whole. The last two bytes of such a character lie between 0x80 and
    0xAF, so no piece begins with white space right behind such a pair.
    """
    space = WHITE_SPACE[data]
    starts = space.copy()
    starts[:1] = False
    starts[1:] &= ~space[:-1]
    behind_wide = np.flatnonzero(starts[2:] & (data[1:-1] >= 0x80) & (data[1:-1] < 0xB0)) + 2
    earlier = data[behind_wide - 2]
    starts[behind_wide[((earlier >= 0x80) & (earlier < 0xB0)) | (earlier == 0xC2)]] = False
    starts[1:] |= _STOPS[data[1:]] & _ASCII_LETTERS[data[:-1]]
    return Pieces(data, offsets, _NO_SEPARATORS, breaks=starts)


class ByteEncoder(WordEncoder):
    """Encodes slices of texts with a byte-level tokenizer, which keeps white space."""

    #: The tokenizer cuts a text at this token before anything else.
    mark = border = "<|endoftext|>"
    split = staticmethod(_spaced_words)


@lru_cache(maxsize=1)
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder of this Python process; it keeps the words it knows from task to task."""
    return ByteEncoder(path)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) to a new folder, in ascending order of doc_id.

    Each text's ids are followed by ``end_id``; a null or empty text has that id
    alone. Rows without a doc_id come first. Rows that share a doc_id are all
    written, in an order that their texts decide. Other columns are left out.
    Texts are dealt out by ranges of doc_id, and each range becomes a file.
    """

    def run(batches):
        encoder, file, before = byte_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(1)):
                ids, borders = encoder.encode(offsets, data, end_id)
                n = len(offsets) - 1
                columns = [[file], [before], [len(ids)], [batch.column(0).slice(first, n).to_pylist()], [np.diff(borders)], [pack_ids(ids, borders).astype("<u8").tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _BLOCK_TYPES, strict=True)], _BLOCK_NAMES)
                before += len(ids)

    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("digest"))
    ordered = keyed.repartitionByRange("doc_id", "digest").sortWithinPartitions("doc_id", "digest").select("doc_id", "text")
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.parquet(path)


_BLOCK_NAMES = [column.split()[0] for column in BLOCK_SCHEMA.split(", ")]
_BLOCK_TYPES = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it, and ``ids`` holds the
    document's own as little-endian 32-bit numbers, the end id included. The
    table of how many ids each file holds has one row per file.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.groupBy("file").agg(F.sum("n_ids").alias("n")).select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(files), "file").select((F.col("before") + F.col("start")).alias("start"), "doc_ids", "doc_tokens", "words")

    def run(batches):
        for batch in batches:
            for row in range(len(batch)):
                start, doc_ids, tokens, words = (batch.column(i)[row] for i in range(4))
                borders = np.append(0, np.cumsum(tokens.values.to_numpy()))
                ids = unpack_ids(np.frombuffer(words.as_buffer(), "<u8"))
                body = pa.Array.from_buffers(pa.large_binary(), len(doc_ids), [None, pa.py_buffer(4 * borders), pa.py_buffer(ids.astype("<u4"))])
                columns = [doc_ids.values, pa.array(start.as_py() + borders[:-1]), tokens.values, body.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def documents_in_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents' ids to files, and read back where each document stands and a checksum of its ids."""
    path = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, byte_tokenizer_path())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
