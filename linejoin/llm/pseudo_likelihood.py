"""Documents scored by how well each word fits between its neighbours.

A small network sees two words to the left and two to the right of a masked
word and predicts it. The sum of the logarithms of these predictions is the
document's pseudo-likelihood: unlike a left-to-right score it uses both sides.

The vocabulary is every word that occurs more than once in the documents, so
it grows with them. A word is predicted digit by digit: its number in the order
of frequency, written to the base ``DIGIT``. Each digit's chance starts from
the corpus counts of the words that it leads to, and the words around shift it.
So a seldom word has its own chance, and its fit counts like a common one's.

Every task trains on words from each of its documents, starting from common
weights, and the weights of all tasks are averaged; the next round starts from
the average. The rounds take turns over the words, so together they train on
every word of every document. Averages and the counts of the vocabulary reach
Spark's driver.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linejoin.llm.textbytes import PUNCTUATION, Pieces, map_text, text_slices
from linejoin.session import materialize

DIGIT = 64
#: Word vectors per place around the masked word: half for the commonest words, half shared by the others.
CONTEXTS = 1024
HIDDEN = 32
ROUNDS = 2
RATE = 2.0
BATCH = 256
#: Training shuffles the words of so much text at once.
SHUFFLED_BYTES = 1 << 20
#: Common words are looked up by so many bits of their hashes, in a table small enough for a processor's cache.
COMMON_BITS = 16
_AROUND = np.array([-2, -1, 1, 2])[:, None]
_RARE, _EDGE = 0, -1
_TABLES = CONTEXTS * np.arange(len(_AROUND))[:, None]
_EVERY_DIGIT = np.ones(DIGIT, np.float32)
_EVERY_WORD = np.ones(BATCH, np.float32)
#: Where each row of a table of vectors lies when two neighbouring numbers count as one complex, which halves the additions.
_PAIRS = np.arange(len(_AROUND) * CONTEXTS * HIDDEN // 2).reshape(-1, HIDDEN // 2)
#: While a digit's weights add up to no more, sums of exponentials neither overflow 32-bit floats nor vanish in them: shares take off up to 28.
_SAFE_WEIGHTS = 50


def _first_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COMMON_BITS)).astype(np.int64)


def _vectors(every: np.ndarray) -> np.ndarray:
    """Which vector of a table stands for each word."""
    half = CONTEXTS // 2
    return np.where(every + 1 < half, every + 1, half + (every + 1) % half)


def _add_rows(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to the row of ``table`` that ``at`` names, which may repeat."""
    np.add.at(table.reshape(-1).view(np.complex64), _PAIRS.take(at, axis=0).ravel(), rows.ravel().view(np.complex64))


@dataclass(frozen=True)
class WindowModel:
    """Known words (sorted hashes and their ids), the number of other words, the digits' chances by counts, and the weights."""

    hashes: np.ndarray
    ids: np.ndarray
    n_rare: int
    shares: tuple[np.ndarray, ...]  # per digit: logarithms of its chances after each row of digits before it
    neighbours: np.ndarray  # one table of word vectors per place around the masked word
    before: np.ndarray  # per digit: a vector for each digit before it
    output: np.ndarray  # per digit: hidden x digits, with a last row for the bias

    def word_ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a slice's words with two edge marks around each text, where the words are among them, and their texts."""
        words = Pieces(data, offsets, PUNCTUATION, fold_case=True)
        every = np.full(len(words) + 4 * (len(offsets) - 1), _EDGE)
        place = np.arange(len(words)) + 4 * words.row + 2
        every[place] = self._ids_of(words.hashes())
        return every, place, words.row

    @cached_property
    def _common(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and ids of common words by the first bits of the hash; of words that share these, the commonest."""
        known = np.flatnonzero(self.ids <= 1 << COMMON_BITS)
        known = known[np.argsort(-self.ids[known])]
        hashes, ids = np.zeros(1 << COMMON_BITS, np.uint64), np.full(1 << COMMON_BITS, _RARE)
        at = _first_bits(self.hashes[known])
        hashes[at], ids[at] = self.hashes[known], self.ids[known]
        return hashes, ids

    def _ids_of(self, words: np.ndarray) -> np.ndarray:
        """The id of each hash. Those not among the common ones are sought in ascending order, which keeps near memory."""
        hashes, ids = self._common
        at = _first_bits(words)
        found, others = ids[at], np.flatnonzero(hashes[at] != words)
        others = others[np.argsort(words[others])]
        sought = words[others]
        at = np.minimum(np.searchsorted(self.hashes, sought), max(len(self.hashes) - 1, 0))
        found[others] = np.where(self.hashes[at] == sought, self.ids[at], _RARE) if len(self.hashes) else _RARE
        return found

    def _around(self, vectors: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the word vectors around each place, in the tables laid end to end, and the sums of these vectors."""
        rows = vectors.take(at + _AROUND)
        rows += _TABLES
        a, b, c, d = self.neighbours.reshape(-1, HIDDEN).take(rows, axis=0)
        a += b
        c += d
        a += c
        return rows, a

    def _digits(self, word: np.ndarray, around: np.ndarray):
        """For each digit its place among all logits, the one before it, the vectors of these, the weights, the hidden layer, and the logits."""
        leading = previous = np.zeros_like(word)
        row = np.arange(len(word))
        for k, share in enumerate(self.shares):
            rest = word // DIGIT ** (len(self.shares) - 1 - k)
            digit = rest % DIGIT
            output = self.output[k, :, : share.shape[1]]
            hidden = self.before[k].take(previous, axis=0)
            hidden += around
            np.tanh(hidden, out=hidden)
            logits = hidden @ output[:-1]
            logits += output[-1]
            logits += share if len(share) == 1 else share.take(leading, axis=0)
            if np.abs(output).sum(axis=0).max() > _SAFE_WEIGHTS:
                logits -= logits.max(axis=1, keepdims=True)
            yield row * share.shape[1] + digit, previous, self.before[k], output, hidden, logits
            leading, previous = rest, digit

    def log_probabilities(self, every: np.ndarray, place: np.ndarray) -> np.ndarray:
        """For each place, the logarithm of the chance of its word given the words around it."""
        found, vectors = np.zeros(len(place)), _vectors(every)
        for start in range(0, len(place), 2 * BATCH):
            at = place[start : start + 2 * BATCH]
            word, part = every[at], found[start : start + 2 * BATCH]
            _, around = self._around(vectors, at)
            for chosen, _, _, _, _, logits in self._digits(word, around):
                part += logits.take(chosen)
                part -= np.log(np.exp(logits, out=logits) @ _EVERY_DIGIT[: logits.shape[1]])
            part[word == _RARE] -= np.log(max(self.n_rare, 1))
        return found

    def train(self, every: np.ndarray, place: np.ndarray, rate: float) -> None:
        """One pass of gradient descent over the masked places, changing the weights in place."""
        vectors = _vectors(every)
        for start in range(0, len(place), BATCH):
            at = place[start : start + BATCH]
            rows, around = self._around(vectors, at)
            step = np.float32(rate / len(at))
            total = np.zeros_like(around)
            for chosen, previous, before, output, hidden, logits in self._digits(every[at], around):
                error = np.exp(logits, out=logits)
                error *= (step / (error @ _EVERY_DIGIT[: error.shape[1]]))[:, None]
                error.reshape(-1)[chosen] -= step
                back = error @ output[:-1].T
                back *= hidden * hidden - 1
                output[:-1] -= hidden.T @ error
                output[-1] -= _EVERY_WORD[: len(at)] @ error
                _add_rows(before, previous, back)
                total += back
            _add_rows(self.neighbours.reshape(-1, HIDDEN), rows.ravel(), np.broadcast_to(total, (len(_AROUND), *total.shape)))


def _shares(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For words numbered from 0, the logarithm of each digit's share after the digits before it; of first digits only those in use."""
    levels = []
    while not levels or len(counts) > 1:
        counts = np.pad(counts, (0, -len(counts) % DIGIT)).reshape(-1, DIGIT) if len(counts) > DIGIT else counts[None]
        total = counts.sum(axis=1)
        levels.append(np.log(np.maximum(counts / np.maximum(total, 1)[:, None], 1e-12)).astype(np.float32))
        counts = total
    return tuple(reversed(levels))


def _start(counts: DataFrame) -> WindowModel:
    """Common starting weights; ``counts`` has every word's hash and number."""
    rows = counts.where("n > 1").toArrow()
    hashes, known = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    n_rare = counts.where("n = 1").count()
    ids = np.empty(len(known), np.int64)
    by_count = np.lexsort((hashes, -known))
    ids[by_count] = np.arange(1, len(known) + 1)
    shares = _shares(np.append(max(n_rare, 1), known[by_count]).astype(np.float64))
    order = np.argsort(hashes)
    random = np.random.default_rng(0)
    neighbours = random.normal(0, 0.1, (len(_AROUND), CONTEXTS, HIDDEN)).astype(np.float32)
    before = random.normal(0, 0.1, (len(shares), DIGIT, HIDDEN)).astype(np.float32)
    output = random.normal(0, 0.1, (len(shares), HIDDEN + 1, DIGIT)).astype(np.float32)
    output[:, -1] = 0
    return WindowModel(hashes[order], ids[order], n_rare, shares, neighbours, before, output)


def _word_counts(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            hashes = [Pieces(data, offsets, PUNCTUATION, fold_case=True).hashes() for _, offsets, data in text_slices(batch.column(0))]
            found, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _train_round(docs: DataFrame, model: WindowModel, rate: float, turn: int, rounds: int) -> WindowModel:
    """The average of the weights that all tasks reach from ``model``, weighed by the words they trained on: one in ``rounds``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        start = shared.value
        own = replace(start, neighbours=start.neighbours.copy(), before=start.before.copy(), output=start.output.copy())
        n = 0
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(0), SHUFFLED_BYTES):
                every, place, _ = own.word_ids(data, offsets)
                place = place[turn::rounds]
                own.train(every, np.random.default_rng(first).permutation(place), rate)
                n += len(place)
        if n:
            flat = np.concatenate([x.ravel() for x in (own.neighbours, own.before, own.output)]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * n), pa.array(np.full(len(flat), n))], ["i", "x", "n"])

    sums = docs.select("text").mapInArrow(run, "i long, x double, n long").groupBy("i").agg((F.sum("x") / F.sum("n")).alias("x")).toArrow()
    if len(sums) == 0:
        return model
    flat = np.zeros(len(sums), np.float32)
    flat[sums["i"].to_numpy()] = sums["x"].to_numpy()
    old = (model.neighbours, model.before, model.output)
    parts = np.split(flat, np.cumsum([x.size for x in old])[:-1])
    neighbours, before, output = (part.reshape(x.shape) for part, x in zip(parts, old, strict=True))
    return replace(model, neighbours=neighbours, before=before, output=output)


def train_window_model(docs: DataFrame, rounds: int = ROUNDS) -> WindowModel:
    """A model of the words of all of ``docs``' texts."""
    model = _start(materialize(_word_counts(docs), "words"))
    for turn in range(rounds):
        model = _train_round(docs, model, RATE / (turn + 1), turn, rounds)
    return model


def score_likelihood(docs: DataFrame, model: WindowModel, carry: list[str], text: str = "text") -> DataFrame:
    """``carry`` columns with ``n_words``, ``log_likelihood`` and its mean per word for every whole text.

    Words that the model's documents hold once or never share one chance evenly. A null or
    empty text, or one without words, scores 0; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        counts, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, offsets, data in text_slices(column):
            every, place, row = shared.value.word_ids(data, offsets)
            counts.append(np.bincount(row, minlength=len(offsets) - 1))
            sums.append(np.bincount(row, shared.value.log_probabilities(every, place), minlength=len(offsets) - 1))
        n, total = np.concatenate(counts), np.concatenate(sums)
        return [pa.array(n), pa.array(total), pa.array(total / np.maximum(n, 1))]

    return map_text(docs, compute, "n_words long, log_likelihood double, mean_log_likelihood double", carry, text)


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pseudo-likelihood of every document under a model of all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_likelihood(docs, train_window_model(docs), ["doc_id"])
