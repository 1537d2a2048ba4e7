"""Documents that share most of their five-word shingles, found without comparing all pairs.

Two documents with a Jaccard similarity of at least the threshold share a known
number of shingles, T. The inverted lists of a document's common shingles are
long and those of its rare ones short. As in DivideSkip, only the short lists
are merged: a document that misses all of them can't reach T any more. Spark's
sorted shuffle is the merge. Most candidates found there share little else, and
small bitmaps of their sets are enough to rule them out. The texts of the others
are brought together and probed, by binary search, for the shingles of the long
lists, and kept if they reach T.

Documents with the same set of shingles are compared once, as one class. In a
large group of near copies, classes are first linked to a few common partners;
after that only pairs that would join two components are looked at, so the
work follows the number of texts and not of their pairs, and no link that
matters for a component is left out.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linejoin.llm.components import connected_components
from linejoin.llm.key_filter import rows_with_keys
from linejoin.llm.textbytes import WHITE_SPACE, Pieces, keyed, map_text, releasing, text_slices
from linejoin.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = Fraction(3, 4)
#: Common partners tried for each class before all pairs between components are.
PARTNERS = 4
#: Entries of the table of common shingles, which is copied to all executors. It only sets which
#: lists count as long; any choice gives the same links.
MAX_COMMON = 1_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct shingles of each text, row by row. A text with fewer words is one shingle."""
    words = Pieces(data, offsets, WHITE_SPACE, fold_case=True)
    start = words.windows(SHINGLE_WORDS)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    row = np.concatenate([words.row[start], short])
    hashes = np.concatenate(
        [words.hash_runs(start, start + SHINGLE_WORDS - 1), words.hash_runs(words.first_of_row[short], words.first_of_row[short + 1] - 1)]
    )
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def _set_keys(row: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set, and one number that stands for the set."""
    sizes = np.bincount(row, minlength=n)
    sums = np.append(np.uint64(0), np.cumsum(hashes, dtype=np.uint64))
    ends = np.cumsum(sizes)
    return sizes, keyed(sizes, sums[ends] - sums[ends - sizes])


def parity_bitmaps(row: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """For each set a bitmap in which every shingle has flipped one bit.

    Two sets differ in at least as many shingles as their bitmaps do in bits. A
    bitmap has two to four bits for each shingle, in a power of two, so that the
    halves of a longer one can be laid over each other to compare it with a shorter.
    """
    bits = np.where(sizes > 0, 1 << np.ceil(np.log2(np.maximum(2 * sizes, 64))).astype(np.int64), 0)
    ends = np.cumsum(bits)
    place = (ends - bits)[row] + (hashes & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    flipped = np.bincount(place, minlength=int(bits.sum())) & 1
    packed = np.packbits(flipped.astype(bool), bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(np.append(0, ends // 8).astype(np.int32)), pa.py_buffer(packed)])


def differing_bits(a: bytes, b: bytes) -> int:
    """How many bits two parity bitmaps differ in, at the length of the shorter."""
    x, y = int.from_bytes(a, "little"), int.from_bytes(b, "little")
    n, length = 4 * max(len(a), len(b)), 8 * min(len(a), len(b))
    while n >= length > 0:
        x, y = ((v >> n) ^ (v & ((1 << n) - 1)) for v in (x, y))
        n //= 2
    return (x ^ y).bit_count()


def _classes(docs: DataFrame) -> DataFrame:
    def compute(column: pa.Array) -> list[pa.Array]:
        sizes, keys, bitmaps = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [pa.array([], pa.binary())]
        for _, offsets, data in text_slices(column):
            row, hashes = shingle_sets(data, offsets)
            n, key = _set_keys(row, hashes, len(offsets) - 1)
            sizes.append(n)
            keys.append(key)
            bitmaps.append(parity_bitmaps(row, hashes, n))
        return [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(keys).view(np.int64)), pa.concat_arrays(bitmaps)]

    return map_text(docs, compute, "n_shingles long, class long, bitmap binary", ["doc_id"])


def _repeated(parts: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur ``least`` times or more in all ``parts``, with their counts; ``parts`` is emptied.

    Nearly all values occur once, so only the others are copied after the sort.
    """
    every = np.empty(sum(map(len, parts)), np.uint64)
    end = len(every)
    while parts:
        part = parts.pop()
        every[end - len(part) : end] = part
        end -= len(part)
    every.sort()
    first = np.flatnonzero(every[least - 1 :] == every[: len(every) - least + 1]) if len(every) >= least else np.zeros(0, np.int64)
    found = np.unique(every[first])
    return found, np.searchsorted(every, found, side="right") - np.searchsorted(every, found)


def _common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the commonest shingles, from those that occur three times or more in some batch."""

    def run(batches):
        for batch in batches:
            found, times = _repeated([shingle_sets(data, offsets)[1] for _, offsets, data in text_slices(batch.column(0))], 3)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["shingle", "n"])

    counts = docs.select("text").mapInArrow(releasing(run), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = counts.orderBy(F.desc("n"), "shingle").limit(MAX_COMMON).toArrow()
    hashes, times = table["shingle"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], times[order]


def _short_lists(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], similarity: Fraction) -> DataFrame:
    """For each class the entries of its short lists: its rarest shingles, with their rank from the rarest on."""
    known = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches):
        hashes, times = known.value
        seen: set[int] = set()
        for batch in batches:
            for _, offsets, data in text_slices(batch.column(0)):
                row, shingle = shingle_sets(data, offsets)
                sizes, keys = _set_keys(row, shingle, len(offsets) - 1)
                fresh = np.zeros(len(sizes), dtype=bool)
                for i, key in enumerate(keys.tolist()):
                    if key not in seen:
                        seen.add(key)
                        fresh[i] = True
                row, shingle = row[fresh[row]], shingle[fresh[row]]
                n_times = np.zeros(len(row), dtype=np.int64)
                if len(hashes):
                    at = np.minimum(np.searchsorted(hashes, shingle), len(hashes) - 1)
                    n_times = np.where(hashes[at] == shingle, times[at], 0)
                order = np.lexsort((shingle, n_times, row))
                row, shingle = row[order], shingle[order]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                needed = -(-sizes * similarity.numerator // similarity.denominator)
                short = rank <= (sizes - needed)[row]
                row, shingle, rank = row[short], shingle[short], rank[short]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingle.view(np.int64)), pa.array(keys[row].view(np.int64)), pa.array(sizes[row].astype(np.int32)), pa.array(rank.astype(np.int32))],
                    ["shingle", "class", "n", "rank"],
                )

    return docs.select("text").mapInArrow(releasing(run), "shingle long, class long, n int, rank int")


def _may_reach(a: str, b: str, similarity: Fraction) -> str:
    """SQL condition: with this as their first common shingle, two classes can still share enough of the later ones."""
    p, q = similarity.numerator, similarity.numerator + similarity.denominator
    need = f"{p} * ({a}.n + {b}.n)"
    return f"{q} * ({a}.n - {a}.rank) >= {need} and {q} * ({b}.n - {b}.rank) >= {need}"


def _not_ruled_out(pairs: DataFrame, classes: DataFrame, similarity: Fraction) -> DataFrame:
    """The ``pairs`` (``u``, ``v``: doc_ids) without those whose bitmaps differ in more bits than similar sets can."""
    p, q = similarity.denominator - similarity.numerator, similarity.denominator + similarity.numerator

    def run(batches):
        for batch in batches:
            n, a, b = (batch.column(i).to_pylist() for i in (2, 3, 4))
            near = pa.array([q * differing_bits(x, y) <= p * size for size, x, y in zip(n, a, b, strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(near), batch.column(1).filter(near)], ["u", "v"])

    needed = pairs.select(F.col("u").alias("doc_id")).union(pairs.select("v"))
    some = rows_with_keys(classes.where("n_shingles > 0"), needed, "doc_id").select("doc_id", "n_shingles", "bitmap").distinct()
    left, right = (some.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("bitmap").alias(f"bitmap_{c}")) for c in ("u", "v"))
    met = pairs.join(left, "u").join(right, "v").select("u", "v", F.expr("n_u + n_v"), "bitmap_u", "bitmap_v")
    return met.mapInArrow(releasing(run), "u long, v long").distinct()


def _linked(pairs: DataFrame, classes: DataFrame, texts: DataFrame, similarity: Fraction) -> DataFrame:
    """The ``pairs`` (``u``, ``v``: doc_ids) whose whole sets reach the similarity."""
    pairs = materialize(_not_ruled_out(materialize(pairs, "pairs"), classes, similarity), "pairs")

    def run(batches):
        for batch in batches:
            links = []
            for first in range(0, len(batch), 256):
                sets = []
                for column in (batch.column(2).slice(first, 256), batch.column(3).slice(first, 256)):
                    parts = [(first + at + row, h) for at, o, d in text_slices(column) for row, h in [shingle_sets(d, o)]]
                    sets.append([np.concatenate(x) for x in zip(*parts, strict=True)])
                (row, shingle), (other_row, other) = sets
                others = np.sort(keyed(other_row, other))
                probes = keyed(row, shingle)
                at = np.minimum(np.searchsorted(others, probes), max(len(others) - 1, 0))
                shared = np.bincount(row[others[at] == probes] - first, minlength=256)
                union = np.bincount(row - first, minlength=256) + np.bincount(other_row - first, minlength=256) - shared
                links.append(first + np.flatnonzero((similarity.denominator * shared >= similarity.numerator * union) & (union > 0)))
            chosen = pa.array(np.concatenate([np.zeros(0, np.int64), *links]))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(chosen), batch.column(1).take(chosen)], ["u", "v"])

    needed = pairs.select(F.col("u").alias("doc_id")).union(pairs.select("v"))
    some = rows_with_keys(texts, needed, "doc_id")
    left, right = (some.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in ("u", "v"))
    return pairs.join(left, "u").join(right, "v").select("u", "v", "text_u", "text_v").mapInArrow(releasing(run), "u long, v long")


def similar_documents(docs: DataFrame, similarity: Fraction = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents link when their sets' Jaccard similarity is at least
    ``similarity``; a component is named by its smallest doc_id. White space
    separates words and A-Z count as a-z. A null text, or one without words,
    has an empty set and links with nothing. Repeated rows come back each; rows
    of one doc_id with different texts belong together. Rows without a doc_id
    come back without a component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    classes = materialize(_classes(docs), "classes")
    filled = classes.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("class").agg(F.min("doc_id").alias("node"))
    texts = docs.where("doc_id is not null")

    by_shingle = Window.partitionBy("shingle")
    entries = _short_lists(texts, _common_shingles(texts), similarity)
    shared = materialize(
        entries.withColumn("low", F.min("class").over(by_shingle)).withColumn("high", F.max("class").over(by_shingle))
        .where("low <> high").select("shingle", "class", "n", "rank").distinct().join(first, "class").drop("class"),
        "shared",
    )
    links = materialize(_linked(_star_pairs(shared, similarity), classes, texts, similarity), "links")
    found = materialize(connected_components(links), "components")
    rest = materialize(_linked(_pairs_between(shared, found, similarity), classes, texts, similarity), "links")
    same_id = classes.join(first, "class").where("doc_id <> node").select(F.col("doc_id").alias("u"), F.col("node").alias("v"))
    several = same_id.join(filled.groupBy("doc_id").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a <> b").select(F.col("doc_id").alias("u")), "u")
    components = connected_components(links.union(rest).union(several.select("u", "v")))
    return (
        classes.join(first, "class", "left").join(components, "node", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def _star_pairs(shared: DataFrame, similarity: Fraction) -> DataFrame:
    """For each class up to ``PARTNERS`` others: of each list's partner, the one it meets in most lists."""
    partner = [
        F.min_by(F.struct("node", "n", "rank"), F.xxhash64("node", F.lit(salt))).alias(f"p{salt}") for salt in range(PARTNERS)
    ]
    lists = shared.groupBy("shingle").agg(*partner)
    tried = F.posexplode(F.array(*[f"p{salt}" for salt in range(PARTNERS)])).alias("salt", "b")
    met = (
        shared.join(lists, "shingle").select(F.struct("node", "n", "rank").alias("a"), tried)
        .where("a.node <> b.node").where(_may_reach("a", "b", similarity))
        .groupBy(F.col("a.node").alias("u"), "salt", F.col("b.node").alias("v")).count()
    )
    best = met.groupBy("u", "salt").agg(F.max_by("v", F.struct("count", "v")).alias("v"))
    return best.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def _pairs_between(shared: DataFrame, components: DataFrame, similarity: Fraction) -> DataFrame:
    """Every candidate pair whose classes aren't in one component yet."""
    placed = shared.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    open_lists = placed.join(parts.select("shingle"), "shingle")
    a, b = open_lists.alias("a"), open_lists.alias("b")
    met = a.join(b, F.expr("a.shingle = b.shingle and a.node < b.node and a.component <> b.component and " + _may_reach("a", "b", similarity)))
    return met.select(F.col("a.node").alias("u"), F.col("b.node").alias("v")).distinct()


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
