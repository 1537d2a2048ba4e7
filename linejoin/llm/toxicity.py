"""Toxicity scores from a linear classifier that is trained to ignore who a text is about.

A classifier that learns from insults also learns the names of the groups that
are insulted, and then flags neutral mentions of them. Here every labelled
text that names a group gets a copy in which the group is another one; the
training penalises any difference between the two scores, so a group's name
cannot carry weight while the insult beside it can.

Features are the words of the whole text and the first bytes of its words,
which carry over to inflected and compound forms. Labels are read from a
bounded sample of labelled rows; everything else covers all rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linejoin.llm.textbytes import PUNCTUATION, Pieces, keyed, map_text, releasing, text_slices

#: Groups of terms that may stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer"),
    ("black", "white", "asian", "latino", "arab"),
    ("africans", "europeans", "asians", "americans", "arabs"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("young", "old", "elderly"),
    ("disabled", "blind", "deaf"),
)
_NEXT_TERM = {t: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, t in enumerate(group)}
_ANY_TERM = re.compile(r"\b(" + "|".join(sorted(_NEXT_TERM)) + r")\b", re.IGNORECASE)

PREFIX_BYTES = (4, 6)
#: Labelled rows read at most, features kept at most, and toxic texts a feature must occur in.
MAX_LABELLED = 20_000
MAX_FEATURES = 4_096
MIN_TEXTS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes with their weights, and the score of a text with none of them."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def swap_identity_terms(text: str) -> str:
    """``text`` with each identity term replaced by the next one of its group."""
    return _ANY_TERM.sub(lambda m: _NEXT_TERM[m[0].lower()], text)


def _present(data: np.ndarray, offsets: np.ndarray, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of the distinct features of each text of a slice, if need be only those ``among`` a sorted list."""
    words = Pieces(data, offsets, PUNCTUATION, fold_case=True)
    rows, hashes = [words.row], [words.hashes()]
    for n_bytes in PREFIX_BYTES:
        longer, prefix = words.prefixes(n_bytes)
        rows.append(words.row[longer])
        hashes.append(prefix)
    row, feature = np.concatenate(rows), np.concatenate(hashes)
    if among is not None:
        likely = np.zeros(1 << 16, dtype=bool)
        likely[among & np.uint64(0xFFFF)] = True
        hit = likely[feature & np.uint64(0xFFFF)]
        row, feature = row[hit], feature[hit]
        hit = np.isin(feature, among)
        row, feature = row[hit], feature[hit]
    _, first = np.unique(keyed(row, feature), return_index=True)
    return row[first], feature[first]


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, max_rows: int = MAX_LABELLED) -> DataFrame:
    """At most ``max_rows`` of the labelled ``docs`` for which ``usable`` holds, chosen by a hash of doc_id.

    Labels that are null don't count; a doc_id labelled both ways is toxic.
    """
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = marks.where(usable).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")


def train_toxicity(sample: DataFrame, swap_penalty: float = 1.0, max_features: int = MAX_FEATURES) -> ToxicityModel:
    """Fit the classifier to ``sample`` (``toxic``, ``text``); a sample without both labels gives one constant score.

    ``swap_penalty`` weighs the squared change of the score's logit when
    identity terms are swapped; 0 trains an ordinary classifier.
    """
    counts = _label_counts(sample).groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = sample.agg(F.count("*"), F.coalesce(F.sum((F.col("toxic") > 0).cast("long")), F.lit(0))).first()
    n, n_toxic = totals[0], totals[1]
    empty = np.zeros(0)
    if n_toxic in (0, n):
        return ToxicityModel(empty.astype(np.uint64), empty, float(np.log((n_toxic + 0.5) / (n - n_toxic + 9.5))))
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic - F.col("toxic") + 0.5)) - F.log(
        (F.col("clean") + 0.5) / (n - n_toxic - F.col("clean") + 0.5)
    )
    spread = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    telling = (
        counts.where((F.col("toxic") >= MIN_TEXTS) & (odds >= 2) & (odds / spread >= 3)).orderBy(F.desc(odds / spread), "feature").limit(max_features)
    )
    features = np.sort(np.array([r.feature for r in telling.select("feature").collect()], dtype=np.int64).view(np.uint64))
    return _fit(_telling_features(sample, features).toArrow(), features, swap_penalty)


def _label_counts(sample: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            toxic = batch.column(0).to_numpy(zero_copy_only=False) > 0
            for first, offsets, data in text_slices(batch.column(1)):
                row, feature = _present(data, offsets)
                found, which = np.unique(feature, return_inverse=True)
                marked = np.bincount(which, toxic[first + row], minlength=len(found)).astype(np.int64)
                clean = np.bincount(which, minlength=len(found)) - marked
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(marked), pa.array(clean)], ["feature", "toxic", "clean"])

    return sample.select("toxic", "text").mapInArrow(releasing(run), "feature long, toxic long, clean long")


def _telling_features(sample: DataFrame, features: np.ndarray) -> DataFrame:
    """Per sampled text its label and the positions of its features, as it stands and with identity terms swapped."""

    def positions(texts: pa.Array) -> list[list[int]]:
        found: list[list[int]] = []
        for _, offsets, data in text_slices(texts):
            row, feature = _present(data, offsets, features)
            order = np.argsort(row, kind="stable")
            at = np.searchsorted(features, feature[order])
            found += [x.tolist() for x in np.split(at, np.searchsorted(row[order], np.arange(1, len(offsets) - 1)))]
        return found

    def run(batches):
        for batch in batches:
            swapped = pa.array([swap_identity_terms(t or "") for t in batch.column(1).to_pylist()], pa.large_string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int32()), pa.array(positions(batch.column(1)), pa.list_(pa.int32())), pa.array(positions(swapped), pa.list_(pa.int32()))],
                ["toxic", "found", "swapped"],
            )

    return sample.select("toxic", "text").mapInArrow(releasing(run), "toxic int, found array<int>, swapped array<int>")


def _fit(rows: pa.Table, features: np.ndarray, swap_penalty: float, steps: int = 400) -> ToxicityModel:
    """Gradient descent (Adam) on the log loss, the swap penalty and a small weight penalty."""
    target = (rows["toxic"].to_numpy() > 0).astype(np.float64)
    n = len(target)

    def entries(name: str) -> tuple[np.ndarray, np.ndarray]:
        lists = rows[name].combine_chunks()
        return np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()

    (row, col), (swap_row, swap_col) = entries("found"), entries("swapped")
    weights = np.zeros(len(features) + 1)
    weights[-1] = np.log(target.mean() / (1 - target.mean()))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        logit = np.bincount(row, weights[col], minlength=n) + weights[-1]
        change = logit - weights[-1] - np.bincount(swap_row, weights[swap_col], minlength=n)
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target
        gradient = np.append(np.bincount(col, (error + 2 * swap_penalty * change)[row], minlength=len(features)), error.sum())
        gradient[:-1] -= np.bincount(swap_col, 2 * swap_penalty * change[swap_row], minlength=len(features))
        gradient = gradient / n
        gradient[:-1] += 1e-5 * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, carry: list[str], text: str = "text") -> DataFrame:
    """``carry`` columns with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every whole text.

    A null or empty text has no features and gets the constant score; repeated rows score alike.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        scores = [np.zeros(0)]
        for _, offsets, data in text_slices(column):
            logit = np.full(len(offsets) - 1, model.intercept)
            if len(model.features):
                row, feature = _present(data, offsets, model.features)
                logit += np.bincount(row, model.weights[np.searchsorted(model.features, feature)], minlength=len(logit))
            scores.append(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
        score = np.concatenate(scores)
        return [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]

    return map_text(docs, compute, "score double, predicted int", carry, text)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a fifth of them, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def train_on_tables(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """The classifier fitted to the labelled documents that are not held out."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return train_toxicity(labelled_sample(docs, labels, ~held_out()))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier that never saw the labels of the held-out ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score_toxicity(docs, train_on_tables(spark, sf_dir), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
