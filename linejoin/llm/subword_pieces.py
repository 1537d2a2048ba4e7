"""Subword pieces of texts of any length, and the texts back from them.

A text is cut into the pieces of a vocabulary with the highest sum of scores.
Giant texts are cut into chunks that many tasks work on. A piece may reach
over a border, so a chunk first yields a matrix: the best sum for every number
of characters that the chunk before has taken from it, and every number it
takes from the next. In max-plus algebra such matrices multiply associatively,
which gives the best sums at every border. From them each chunk finds where its
paths come from, which fixes the state at every border, and is then traced back
on its own. No piece goes on from the end of a word into the next space, so all
paths meet there, and the tokenizer library searches each distinct word once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from linejoin.llm.textbytes import Pieces, byte_set, text_slices
from linejoin.llm.token_ids import WordEncoder
from linejoin.session import materialize

PIECE_MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 32_768
_SPACE = "▁"
#: Score of a character without a piece. It has no other cut, so any score gives the same pieces.
_UNKNOWN = -1e6
_WORD_END = re.compile(f"[^{_SPACE}](?={_SPACE})")
#: The library adds scores in 32-bit floats. Scores are whole numbers, so sums over this many characters are exact.
_EXACT_CHARS = 400
#: The model file gives pieces of spaces alone a score of minus a billion, which would drown all others in such a float.
LOWEST_SCORE = -40_000.0
_ROWS = 256
_NOTHING, _SPACES = byte_set(""), byte_set(" ")


def piece_model_path() -> str:
    """The piece model's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _words(data: np.ndarray, offsets: np.ndarray) -> Pieces:
    """Words with the spaces before them; all ways to cut a text meet between them."""
    starts = _SPACES[data]
    starts[1:] &= ~_SPACES[data[:-1]]
    return Pieces(data, offsets, _NOTHING, breaks=starts)


class PieceVocabulary(WordEncoder):
    """Pieces with their scores. Of equal sums, the cut with the longest last piece wins, at every place from the end on."""

    split = staticmethod(_words)

    def __init__(self, path: str, max_known: int = 200_000):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM  # search for the highest sum
        model.normalizer_spec.add_dummy_prefix = False
        for piece in model.pieces:
            piece.score = max(piece.score, LOWEST_SCORE)
        self._library = library = SentencePieceProcessor(model_proto=model.SerializeToString())
        every = range(library.get_piece_size())
        plain = [i for i in every if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.scores = {library.id_to_piece(i): (library.get_score(i), i) for i in plain}
        self.longest = max(map(len, self.scores))
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        bytes_of = [b"" if library.is_control(i) else library.id_to_piece(i).replace(_SPACE, " ").encode() for i in every]
        for b, i in enumerate(self.byte_ids):
            bytes_of[i] = bytes([b])
        self._bytes_of = pa.array(bytes_of, pa.large_binary())
        self._max_known = max_known
        self._forget()

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self._library.encode([w if len(w) <= _EXACT_CHARS else "" for w in words], num_threads=1)
        for i, word in enumerate(words):
            if len(word) > _EXACT_CHARS:
                found[i] = self.cut(word.replace(" ", _SPACE))
        return np.array([len(x) for x in found]), np.array([i for x in found for i in x], dtype=np.uint32)

    def _options(self, text: str, at: int) -> list[tuple[int, float]]:
        """Where a piece that starts at ``at`` can end, and its score."""
        found = []
        for stop in range(at + 1, min(at + self.longest, len(text)) + 1):
            known = self.scores.get(text[at:stop])
            if known or stop == at + 1:
                found.append((stop, known[0] if known else _UNKNOWN))
        return found

    def cut(self, word: str) -> list[int]:
        """Ids of the pieces of a word of any length; characters without a piece become their bytes."""
        n = len(word)
        best, back = [0.0] + [-np.inf] * n, [0] * (n + 1)
        for at in range(n):
            for stop, score in self._options(word, at):
                if best[at] + score > best[stop]:
                    best[stop], back[stop] = best[at] + score, at
        found: list[int] = []
        while n > 0:
            piece = word[back[n] : n]
            found += [self.scores[piece][1]] if piece in self.scores else [self.byte_ids[b] for b in reversed(piece.encode())]
            n = back[n]
        return found[::-1]

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """Lists of the ids of texts whose first word has its space, or of parts that start where pieces meet."""
        lists = [pa.array([], pa.list_(pa.int32()))]
        for _, offsets, data in text_slices(pc.replace_substring(texts, _SPACE, " ")):
            ids, borders = self.encode(offsets, data, 0)
            ids = np.delete(ids, borders[1:] - 1).astype(np.int32)
            lists.append(pa.ListArray.from_arrays((borders - np.arange(len(borders))).astype(np.int32), ids))
        return pa.concat_arrays(lists)

    def decode(self, ids: pa.Array) -> str:
        """The text that ids stand for, without the space before the first word."""
        pieces = self._bytes_of.take(ids)
        _, ends, body = pieces.buffers()
        size = np.frombuffer(ends, np.int64)[len(pieces)] if len(pieces) else 0
        return str(memoryview(body)[:size], "utf-8", "replace")[1:] if size else ""

    def search(self, text: str, end: int, n_states: int) -> np.ndarray:
        """Best sums up to each character, one column per start state.

        In state s, the first s characters are already taken. Pieces start
        before ``end`` and may reach beyond it.
        """
        text = text[: end + self.longest - 1]
        n = len(text)
        best = np.full((n + 1, n_states), -np.inf)
        states = np.arange(min(n_states, n + 1))
        best[states, states] = 0
        for at in range(min(end, n)):
            for stop, score in self._options(text, at):
                np.maximum(best[stop], best[at] + score, out=best[stop])
        return best

    def transfer(self, text: str, end: int) -> np.ndarray:
        """Best sums over the first ``end`` characters of ``text``, from each state at their start to each at their end.

        All paths meet at the ends of words, so only the first and the last
        part are searched; what lies between adds the same to every path and
        is left out.
        """
        n = self.longest
        meetings = [m.end() for m in _WORD_END.finditer(text, 0, end + 1)]
        if meetings:
            into = self.search(text[: meetings[0]], meetings[0], n)[meetings[0]][:, None]
            text, end = text[meetings[-1] :], end - meetings[-1]
        else:
            into = np.zeros((1, 1))
        out = self.search(text, end, 1 if meetings else n)[end : end + n].T
        return into + np.pad(out, ((0, 0), (0, n - out.shape[1])), constant_values=-np.inf)

    def origins(self, text: str, end: int, sums: list[float]) -> np.ndarray:
        """For each state at the end of a chunk, the state at its start that the chosen path comes from.

        ``sums`` are the best sums of all text before, for each state at the start.
        """
        meeting = _WORD_END.search(text, 0, end + 1)
        stop = meeting.end() if meeting else end
        text = text[: stop if meeting else end + self.longest - 1]
        best = (list(sums) + [-np.inf] * len(text))[: len(text) + 1]
        origin = list(range(len(text) + 1))
        for at in range(stop):
            for to, score in self._options(text, at):
                if best[at] + score > best[to]:
                    best[to], origin[to] = best[at] + score, origin[at]
        if meeting:
            return np.full(self.longest, origin[stop])
        return np.array((origin[stop:] + [0] * self.longest)[: self.longest])


@lru_cache(maxsize=1)
def piece_vocabulary(path: str) -> PieceVocabulary:
    """The vocabulary of this Python process; it keeps the words it knows from task to task."""
    return PieceVocabulary(path)


def with_first_space(texts: pa.Array) -> pa.Array:
    """The vocabulary spells words with the space before them, so each text that isn't empty gets one for its first."""
    texts = texts.cast(pa.large_string()).fill_null("")
    return pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " ").cast(pa.large_string()), texts, pa.scalar("", pa.large_string()))


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus products of two rows of matrices."""
    return np.stack([(a[:, i, :, None] + b).max(axis=1) for i in range(a.shape[1])], axis=1)


def sums_before(matrices: np.ndarray) -> np.ndarray:
    """For each chunk the best sums of all chunks before it, one per state at its start, by a parallel scan."""
    up_to, step = matrices.copy(), 1
    while step < len(matrices):
        up_to[step:] = _then(up_to[:-step], up_to[step:])
        step *= 2
    first = np.full((1, matrices.shape[1]), -np.inf)
    first[0, 0] = 0
    return np.concatenate([first, up_to[:-1, 0]])


def border_states(origins: np.ndarray) -> np.ndarray:
    """The state at the start of each chunk and at the end of the last, followed back from the end."""
    states = np.zeros(len(origins) + 1, dtype=np.int64)
    for k in range(len(origins) - 1, -1, -1):
        states[k] = origins[k][states[k + 1]]
    return states


def encode_pieces(docs: DataFrame, model_path: str, carry: list[str], text: str = "text", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``carry`` columns with ``ids``, the piece ids of every whole text.

    Null and empty texts have no ids; repeated rows have the same. The ids
    don't depend on ``chunk_chars``. A carried column named ``ids`` gives way.
    """
    carry = [c for c in carry if c.lower() != "ids"]
    key = F.when(F.length(docs[text]) >= chunk_chars, F.sha2(docs[text], 256))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in carry]).alias("row"), docs[text].alias("text"), key.alias("key"))

    def run(batches):
        vocabulary = piece_vocabulary(model_path)
        for batch in batches:
            for k in range(0, len(batch), _ROWS):
                part = batch.slice(k, _ROWS)
                yield pa.RecordBatch.from_arrays([part.column(0), vocabulary.encode_column(with_first_space(part.column(1)))], ["row", "ids"])

    short = rows.where("key is null").select("row", "text").mapInArrow(run, rows.select("row").schema.add("ids", ArrayType(IntegerType())))
    giant = rows.where("key is not null")
    both = short.union(giant.select("row", "key").join(_encode_giants(giant.select("key", "text"), model_path, chunk_chars), "key").select("row", "ids"))
    return both.select(*[F.col(f"row.`{c}`") for c in carry], "ids")


def _encode_giants(texts: DataFrame, model_path: str, chunk_chars: int) -> DataFrame:
    """``key`` and ``ids`` of each distinct text, with its chunks spread over all tasks."""

    def cut(batches):
        reach = piece_vocabulary(model_path).longest - 1
        for batch in batches:
            for key, text in zip(*(batch.column(i) for i in range(2)), strict=True):
                whole = _SPACE + text.as_py().replace(" ", _SPACE)
                at = range(0, len(whole), chunk_chars)
                chunks = [whole[k : k + chunk_chars + reach] for k in at]
                yield pa.RecordBatch.from_pydict({"key": [key.as_py()] * len(at), "part": pa.array(range(len(at)), pa.int32()), "chunk": chunks})

    def transfer(batches):
        vocabulary = piece_vocabulary(model_path)
        for batch in batches:
            found = [vocabulary.transfer(c, min(len(c), chunk_chars)).ravel() for c in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.float64()))], ["key", "part", "matrix"])

    def combine(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("part")
        flat = np.stack(chunks["matrix"].to_list())
        size = int(np.sqrt(flat.shape[1]))
        return pd.DataFrame({"key": chunks["key"], "part": chunks["part"], "sums": list(sums_before(flat.reshape(-1, size, size)))})

    def follow(batches):
        vocabulary = piece_vocabulary(model_path)
        for batch in batches:
            chunks, sums = (batch.column(i).to_pylist() for i in (2, 3))
            found = [vocabulary.origins(c, min(len(c), chunk_chars), s) for c, s in zip(chunks, sums, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))], ["key", "part", "origins"])

    def choose(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("part")
        states = border_states(np.stack(chunks["origins"].to_list()))
        return pd.DataFrame({"key": chunks["key"], "part": chunks["part"], "taken": states[:-1], "takes": states[1:]})

    def trace(batches):
        vocabulary = piece_vocabulary(model_path)
        for batch in batches:
            chunks, taken, takes = (batch.column(i).to_pylist() for i in (2, 3, 4))
            own = [c[a : min(len(c), chunk_chars) + b] for c, a, b in zip(chunks, taken, takes, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), vocabulary.encode_column(pa.array(own, pa.large_string()))], ["key", "part", "ids"])

    chunks = materialize(texts.mapInArrow(cut, "key string, part int, chunk string").dropDuplicates(["key", "part"]), "chunks")
    place = ["key", "part"]
    matrices = chunks.mapInArrow(transfer, "key string, part int, matrix array<double>")
    sums = matrices.groupBy("key").applyInPandas(combine, "key string, part int, sums array<double>")
    origins = chunks.join(sums, place).select(*place, "chunk", "sums").mapInArrow(follow, "key string, part int, origins array<long>")
    states = origins.groupBy("key").applyInPandas(choose, "key string, part int, taken long, takes long")
    traced = chunks.join(states, place).select(*place, "chunk", "taken", "takes").mapInArrow(trace, "key string, part int, ids array<int>")
    parts = F.array_sort(F.collect_list(F.struct("part", "ids")))
    return traced.groupBy("key").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with ``text``, put together again from its ``ids``.

    Every text comes back exactly, but for the vocabulary's own mark for a
    space, which comes back as a space. Null ids and no ids give an empty text.
    Ids are taken from their row, so that they go to Python only once.
    """
    names = [c for c in encoded.columns if c.lower() != "text"]
    at = [c.lower() for c in names].index("ids")

    def run(batches):
        vocabulary = piece_vocabulary(model_path)
        for batch in batches:
            for k in range(0, len(batch), _ROWS):
                part = batch.slice(k, _ROWS)
                texts = [vocabulary.decode(ids.values) if ids.is_valid else "" for ids in part.column(0).field(at)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["row", "text"])

    rows = encoded.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    schema = rows.select("row").schema.add("text", "string")
    return rows.mapInArrow(run, schema).select("row.*", "text")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The piece ids of every document, and its text put together from them."""
    path = piece_model_path()
    encoded = encode_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, ["doc_id"])
    return decode_pieces(encoded.withColumn("n_pieces", F.size("ids").cast("long")), path)
