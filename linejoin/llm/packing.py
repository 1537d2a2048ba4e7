"""Packing examples into training sequences under several limits at once.

A sequence may hold so many tokens, so many segments and so many tokens that
bear loss. Each sequence takes, again and again, the example whose demands
have the largest dot product with the room that is left, so scarce room goes
to the examples that use it. Once no whole example fits, a piece of one fills
the rest. Every task packs the examples it reads: nothing is shuffled, and a
task that runs again packs them alike.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linejoin.llm.textbytes import releasing, text_slices
from linejoin.llm.token_ids import word_encoder, word_tokenizer_path

END_ID = 2


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. Gaps shorter than ``smallest_cut`` are padded, not filled with a piece.

    As every example has a token at least, the default number of segments
    leaves no sequence unfilled, however short the examples are.
    """

    tokens: int = 4096
    segments: int = 4096
    loss_tokens: int = 4096
    smallest_cut: int = 32


def fill_sequence(tokens: np.ndarray, loss: np.ndarray, waiting: np.ndarray, limits: Limits) -> tuple[list[int], int]:
    """Choose examples for one sequence: their indexes, and how many tokens of the last one to take (0: all).

    ``waiting`` marks the examples that may be chosen; those chosen whole are unmarked.
    """
    room = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.float64)
    capacity = room.copy()
    chosen: list[int] = []
    left = np.flatnonzero(waiting)
    while len(left) and room.min() >= 1:
        left = left[(tokens[left] <= room[0]) & (loss[left] <= room[2])]
        if not len(left):
            break
        weight = room / capacity**2
        best = left[np.argmax(tokens[left] * weight[0] + weight[1] + loss[left] * weight[2])]
        chosen.append(int(best))
        waiting[best] = False
        left = left[left != best]
        room -= (tokens[best], 1, loss[best])
    gap = int(min(room[0], room[2]))
    if gap >= min(limits.smallest_cut, limits.tokens) and room[1] >= 1:
        longer = np.flatnonzero(waiting & (tokens > gap))
        if len(longer):
            chosen.append(int(longer[np.argmax(tokens[longer])]))
            return chosen, gap
    return chosen, 0


class _Packer:
    """Examples that wait for a sequence, as spans of token ids, and the pieces placed so far."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits = limits
        self.sequence = first_sequence
        self.documents: list[tuple] = []  # id, all token ids, tokens that bear loss are those from here on
        self.owner, self.start, self.tokens, self.loss = (np.zeros(0, np.int64) for _ in range(4))
        self.pieces: list[tuple] = []

    def add(self, examples: list[tuple]) -> None:
        """Add (id, token ids, index of the first token that bears loss); whole sequences of long ones are placed at once."""
        old = len(self.documents)
        self.documents += examples
        size = np.array([len(x[1]) for x in examples], dtype=np.int64)
        self.owner = np.concatenate([self.owner, old + np.arange(len(examples))])
        self.start = np.concatenate([self.start, np.zeros(len(examples), np.int64)])
        self.tokens = np.concatenate([self.tokens, size])
        self.loss = np.concatenate([self.loss, size - [min(x[2], len(x[1])) for x in examples]])
        block = min(self.limits.tokens, self.limits.loss_tokens)
        for i in np.flatnonzero(self.tokens >= block):
            while self.tokens[i] >= block:
                self._place(i, block, 0)
                self.sequence += 1

    def _place(self, i: int, length: int, offset: int) -> None:
        owner = self.documents[self.owner[i]]
        at = int(self.start[i])
        self.pieces.append((owner[0], at, owner[1][at : at + length], len(owner[1]), self.sequence, offset))
        self.start[i] += length
        self.tokens[i] -= length
        self.loss[i] = self.tokens[i] - max(0, min(owner[2], len(owner[1])) - int(self.start[i]))

    def pack(self, keep_tokens: int) -> None:
        """Fill sequences until at most ``keep_tokens`` wait; with 0, the last ones have lengths that are powers of two."""
        waiting = self.tokens > 0
        total = int(self.tokens.sum())
        while total > keep_tokens:
            limits = self.limits
            if total < limits.tokens:
                limits = replace(limits, tokens=1 << (total.bit_length() - 1), smallest_cut=1)
            chosen, cut = fill_sequence(self.tokens, self.loss, waiting, limits)
            offset = 0
            for n, i in enumerate(chosen, 1):
                length = cut if cut and n == len(chosen) else int(self.tokens[i])
                self._place(i, length, offset)
                offset += length
            total -= offset
            self.sequence += 1
        rest = np.flatnonzero(waiting)
        self.documents = [self.documents[i] for i in self.owner[rest]]
        self.owner = np.arange(len(rest))
        self.start, self.tokens, self.loss = self.start[rest], self.tokens[rest], self.loss[rest]

    def take(self) -> list[pa.Array]:
        """The pieces placed since the last call, as columns."""
        columns = [list(c) for c in zip(*self.pieces, strict=True)] or [[] for _ in range(6)]
        self.pieces = []
        ends = np.append(0, np.cumsum([4 * len(x) for x in columns[2]])).astype(np.int32)
        ids = np.concatenate([np.zeros(0, np.uint32), *columns[2]]).astype("<u4")
        binary = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(ids)])
        doc_id, start, _, doc_tokens, sequence, offset = (pa.array(c, pa.int64()) if i != 2 else None for i, c in enumerate(columns))
        return [doc_id, start, pa.array(np.diff(ends) // 4, pa.int64()), binary, doc_tokens, sequence, offset]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, limits: Limits = Limits(), end_id: int = END_ID, prompt_tokens: str | None = None
) -> DataFrame:
    """Every piece of every document of ``docs`` (``doc_id``, ``text``) with its sequence and its place there.

    A document's tokens are its text's ids and ``end_id``. The first of them bear
    no loss: as many as the column ``prompt_tokens`` says, or one where it is
    null or not given. ``ids`` holds a piece's ids as little-endian 32-bit numbers. A
    null or empty text is its end id alone; repeated rows are packed each; rows
    without a doc_id are packed under null. Sequences are filled to the token
    limit but for gaps under ``limits.smallest_cut``; the last ones of a task
    have lengths that are powers of two.
    """

    def run(batches):
        encoder = word_encoder(tokenizer_path)
        packer = _Packer(limits, TaskContext.get().partitionId() << 36)
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            keys, prompts = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for first, offsets, data in text_slices(batch.column(1)):
                ids, borders = encoder.encode(offsets, data, end_id)
                packer.add([(keys[first + i], ids[borders[i] : borders[i + 1]], prompts[first + i]) for i in range(len(borders) - 1)])
                packer.pack(keep_tokens=64 * limits.tokens)
                yield pa.RecordBatch.from_arrays(packer.take(), names)
        packer.pack(keep_tokens=0)
        yield pa.RecordBatch.from_arrays(packer.take(), names)

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    prompt = F.greatest(F.coalesce(F.col(prompt_tokens), F.lit(1)), F.lit(0)) if prompt_tokens else F.lit(1)
    return docs.select(F.col("doc_id").cast("long"), "text", prompt.cast("long").alias("prompt")).mapInArrow(releasing(run), schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), word_tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
