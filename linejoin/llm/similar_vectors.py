"""Near-duplicate vectors by product quantisation.

Vectors lie in inverted lists, one per coarse centroid. What a list's centroid
leaves over of a vector is stored as one code per subspace. A vector probes
every list that can hold a partner: those whose cell its ball of near
duplicates touches. There it is compared with the codes through a table of its
own products with all codewords. The stored coding error of each vector bounds
how far that estimate can be off, so no partner is missed; what passes is
ranked again by the exact cosine.

Neighbouring lists share a part of bounded size, and a large list spreads over
several parts. A vector travels once to each part that it probes, however many
lists it probes there. A part's own vectors are held while the others stream
past in chunks, and each chunk gives back one row per vector and not one per
link, so a large group of near copies neither meets in one task nor is written
out as pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linejoin.llm.components import connected_components, local_components
from linejoin.session import materialize

COSINE = 0.95
#: Vectors the index is fitted to; all vectors are indexed.
SAMPLE = 20_000
VECTORS_PER_LIST = 500
MAX_LISTS = 4_096
SUBSPACES = 8
CODEWORDS = 256
#: Numbers in the vectors of one part: a task holds one part at a time.
PART_VALUES = 1 << 18
#: Vectors compared with a part at a time.
CHUNK = 1_024
#: More than single precision can take from an estimate.
ROUNDING = 1e-5


@dataclass(frozen=True)
class Index:
    """Coarse centroids (lists x dimensions) and codewords (subspaces x codewords x part of the dimensions)."""

    centroids: np.ndarray
    codewords: np.ndarray

    def encode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each vector."""
        at = nearest(unit, self.centroids)
        parts = _parts(unit - self.centroids[at])
        codes = np.stack([nearest(p, words) for p, words in zip(parts, self.codewords, strict=True)], axis=1)
        left = sum(((p - words[c]) ** 2).sum(1) for p, words, c in zip(parts, self.codewords, codes.T, strict=True))
        return at, codes.astype(np.uint8), np.sqrt(left)

    def probes(self, unit: np.ndarray, at: np.ndarray, reach: float) -> np.ndarray:
        """Mask (vectors x lists) of the cells within ``reach`` of each vector, by the planes between the centroids."""
        square = (self.centroids**2).sum(1)
        apart = np.sqrt(np.maximum(square[:, None] + square - 2 * self.centroids @ self.centroids.T, 1e-12))
        closeness = unit @ self.centroids.T - square / 2
        behind = closeness[np.arange(len(at)), at][:, None] - closeness
        return behind <= reach * apart[at] + 1e-9

    def tables(self, unit: np.ndarray) -> list[np.ndarray]:
        """Per subspace, the products of vectors with all codewords."""
        return [(part @ words.T).astype(np.float32) for part, words in zip(_parts(unit), self.codewords, strict=True)]


def estimate(to_centroid: np.ndarray, tables: list[np.ndarray], codes: np.ndarray) -> np.ndarray:
    """Estimated products of vectors with the coded ones of a list, from their products with its centroid and their tables."""
    total = np.repeat(to_centroid.astype(np.float32)[:, None], len(codes), axis=1)
    for table, code in zip(tables, codes.T, strict=True):
        total += np.take(table, code, axis=1)
    return total


def _parts(x: np.ndarray) -> list[np.ndarray]:
    width = -(-x.shape[1] // SUBSPACES)
    padded = np.pad(x, ((0, 0), (0, width * SUBSPACES - x.shape[1])))
    return [padded[:, i * width : (i + 1) * width] for i in range(SUBSPACES)]


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(x @ centres.T - (centres**2).sum(1) / 2, axis=1)


def k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = x[np.random.default_rng(0).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        at = nearest(x, centres)
        count = np.bincount(at, minlength=len(centres))
        order = np.argsort(at, kind="stable")
        sums = np.add.reduceat(x[order], np.minimum(np.cumsum(count) - count, len(x) - 1))
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def fit_index(unit: np.ndarray, n_lists: int) -> Index:
    """An index with about ``n_lists`` lists for unit vectors like these."""
    centroids = k_means(unit, n_lists)
    rest = _parts(unit - centroids[nearest(unit, centroids)])
    words = [k_means(p, CODEWORDS) for p in rest]
    return Index(centroids, np.stack(words))


def _unit(flat: np.ndarray, dimensions: int) -> np.ndarray:
    x = flat.astype(np.float64).reshape(-1, dimensions)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Parts:
    """The first part of each list, and the number of parts that it spreads over."""

    first: np.ndarray
    spread: np.ndarray

    def home(self, node: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The part in which each vector is held."""
        mixed = node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        return self.first[at] + mixed.astype(np.int64) % self.spread[at]

    def reached(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vector and part, once each, for a mask (vectors x lists) of probes."""
        row, cell = np.nonzero(probes)
        times = self.spread[cell]
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        n_parts = int((self.first + self.spread).max())
        return np.divmod(np.unique(np.repeat(row * n_parts + self.first[cell], times) + step), n_parts)


def plan_parts(index: Index, sizes: np.ndarray, most: int) -> Parts:
    """Parts of about ``most`` vectors for lists of these sizes, neighbouring lists together."""
    first, spread = np.zeros(len(sizes), np.int64), np.maximum(1, -(-sizes // most))
    part, filled = 0, 0
    for cell in np.argsort(nearest(index.centroids, k_means(index.centroids, -(-len(sizes) // 8))), kind="stable"):
        if filled and filled + sizes[cell] > most:
            part, filled = part + 1, 0
        first[cell] = part
        filled += sizes[cell]
        if spread[cell] > 1:
            part, filled = part + spread[cell], 0
    return Parts(first, spread)


def _list_sizes(vectors: DataFrame, index: Index, dimensions: int) -> np.ndarray:
    known = vectors.sparkSession.sparkContext.broadcast(index.centroids)

    def run(batches):
        for batch in batches:
            at, n = np.unique(nearest(_unit(batch.column(0).flatten().to_numpy(), dimensions), known.value), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n)], ["list", "n"])

    rows = vectors.select("embedding").mapInArrow(run, "list long, n long").groupBy("list").agg(F.sum("n").alias("n")).toArrow()
    sizes = np.zeros(len(index.centroids), np.int64)
    sizes[rows["list"].to_numpy()] = rows["n"].to_numpy()
    return sizes


def _deal(vectors: DataFrame, index: Index, parts: Parts, dimensions: int, reach: float) -> DataFrame:
    """Every vector in its own part, and as a probing one in each later part that can hold a partner.

    Reach is symmetric, so of two partners in different parts the one in the
    earlier part always comes to the other.
    """
    known = vectors.sparkSession.sparkContext.broadcast((index, parts))

    def run(batches):
        index, parts = known.value
        for batch in batches:
            for k in range(0, len(batch), CHUNK):
                chunk = batch.slice(k, CHUNK)
                unit = _unit(chunk.column(2).flatten().to_numpy(), dimensions)
                at = nearest(unit, index.centroids)
                home = parts.home(chunk.column(0).to_numpy(), at)
                row, part = parts.reached(index.probes(unit, at, reach))
                row, part = row[part >= home[row]], part[part >= home[row]]
                columns = [chunk.column(i).take(pa.array(row)) for i in range(3)]
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(part > home[row]), *columns], ["part", "probing", "node", "copies", "embedding"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("node", "copies", "embedding").mapInArrow(run, f"part long, probing boolean, node long, copies long, embedding {kind}")


@dataclass(frozen=True)
class _Coded:
    """Vectors with their nodes, numbers of copies, lists, codes and coding errors."""

    node: np.ndarray
    copies: np.ndarray
    unit: np.ndarray
    at: np.ndarray
    codes: np.ndarray
    errors: np.ndarray

    def __add__(self, other: _Coded) -> _Coded:
        return _Coded(*[np.concatenate([x, y]) for x, y in zip(vars(self).values(), vars(other).values(), strict=True)])


def _linked(left: _Coded, right: _Coded, index: Index, reach: float, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``left`` and ``right`` of every two vectors that link."""
    probes, tables, to_centroids = index.probes(left.unit, left.at, reach), index.tables(left.unit), left.unit @ index.centroids.T
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for cell in np.unique(right.at):
        rows, members = np.flatnonzero(probes[:, cell]), np.flatnonzero(right.at == cell)
        estimated = estimate(to_centroids[rows, cell], [t[rows] for t in tables], right.codes[members])
        i, j = np.nonzero(estimated >= (cosine - right.errors[members] - ROUNDING).astype(np.float32))
        i, j = rows[i], members[j]
        for k in range(0, len(i), 65_536):
            u, v = i[k : k + 65_536], j[k : k + 65_536]
            close = np.einsum("ij,ij->i", left.unit[u], right.unit[v]) >= cosine
            found.append((u[close], v[close]))
    return np.concatenate([u for u, _ in found]), np.concatenate([v for _, v in found])


def _compare(dealt: DataFrame, index: Index, dimensions: int, reach: float, cosine: float) -> DataFrame:
    """Per vector and comparison: the number of vectors linked to it, and the smallest node of its component there."""
    known = dealt.sparkSession.sparkContext.broadcast(index)

    def run(batches):
        index, current, held = known.value, None, None
        for batch in batches:
            parts, probing = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((parts[1:] != parts[:-1]) | (probing[1:] != probing[:-1])) + 1
            for start, end in zip([0, *changes], [*changes, len(batch)], strict=True):
                for k in range(start, end, CHUNK):
                    chunk = batch.slice(k, min(CHUNK, end - k))
                    unit = _unit(chunk.column(4).flatten().to_numpy(), dimensions)
                    left = _Coded(chunk.column(2).to_numpy(), chunk.column(3).to_numpy(), unit, *index.encode(unit))
                    if parts[k] != current:
                        current, held = parts[k], None
                    n_before = len(held.node) if held else 0
                    if not probing[k]:
                        held = held + left if held else left
                    if held is None:
                        continue
                    i, j = _linked(left, held, index, reach, cosine)
                    if not probing[k]:
                        i, j = i[j < n_before + i], j[j < n_before + i]
                    if not len(i):
                        continue
                    every, place = np.unique(np.concatenate([left.node[i], held.node[j]]), return_inverse=True)
                    u, v = place[: len(i)], place[len(i) :]
                    n_links = np.bincount(u, held.copies[j], len(every)) + np.bincount(v, left.copies[i], len(every))
                    lowest = every[local_components(len(every), u, v)]
                    yield pa.RecordBatch.from_arrays([pa.array(every), pa.array(n_links.astype(np.int64)), pa.array(lowest)], ["node", "n_links", "low"])

    return dealt.repartition("part").sortWithinPartitions("part", "probing").mapInArrow(run, "node long, n_links long, low long")


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors link when their cosine, in double precision, is at least
    ``cosine``. Vectors that are null, zero, hold null or non-finite
    components, or have another length than most, link with nothing and are
    kept. Equal vectors are indexed once and counted as often as they occur.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    sound = F.expr(
        "embedding is not null and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    usable = vectors.where(sound)
    common = usable.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if common is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    dimensions = common["d"]
    distinct = materialize(
        usable.where(F.size("embedding") == dimensions).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "vectors",
    )
    n = distinct.count()
    sample = distinct.orderBy(F.xxhash64("node")).limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks()
    index = fit_index(_unit(sample.flatten().to_numpy(), dimensions), min(MAX_LISTS, max(1, n // VECTORS_PER_LIST)))
    parts = plan_parts(index, _list_sizes(distinct, index, dimensions), max(1, PART_VALUES // dimensions))
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    found = materialize(_compare(_deal(distinct, index, parts, dimensions, reach), index, dimensions, reach, cosine), "links")
    links = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    components = connected_components(found.select(F.col("node").alias("u"), F.col("low").alias("v")))
    nodes = distinct.join(links, "node", "left").join(components, "node", "left").select(
        "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    placed = vectors.join(nodes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return placed.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, group and verdict of every vector of the embeddings table."""
    return similar_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
