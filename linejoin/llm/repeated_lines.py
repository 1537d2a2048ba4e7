"""Removal of passages that occur in more than one place of a corpus.

A text is a row of lines; a line longer than one sentence counts as one line
per sentence. A rolling hash over each line and the next one chooses where
chunks start: at a line whose hash is the smaller one of two neighbours. The
choice depends on the lines around it alone, so a passage that stands in several
texts has the same chunks in all of them, wherever it begins. Every chunk keeps
its first place. At its other places its bytes are compared with the kept ones,
and so are the lines next to it; what is equal is cut out. Chunks are at most a
line apart, so together they cover a passage from its first whole line to its
last. The first place of a line always stays, as nothing equal stands before it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linejoin.llm.key_filter import rows_with_keys
from linejoin.llm.textbytes import NEW_LINE, WHITE_SPACE, Pieces, byte_set, releasing, span_hashes, text_slices
from linejoin.session import materialize, materialize_at, remove_scratch

#: Shorter chunks are phrases that many texts share by right, such as a licence line.
MIN_WORDS = 12
#: A single line counts as a passage from this length on.
LONG_LINE = 50
_STOPS = byte_set(".!?")
#: Two neighbouring lines with so many words are always a chunk, since a passage may have no third line.
LONG_PAIR = 40
_PLACE = ("doc_id", "version", "start", "back", "ahead")


def _line_borders(data: np.ndarray) -> np.ndarray:
    """A mask over the bytes between lines: line feeds, and white space after the end of a sentence."""
    after_stop = np.zeros(len(data), dtype=bool)
    after_stop[1:] = _STOPS[data[:-1]]
    return NEW_LINE[data] | (WHITE_SPACE[data] & after_stop)


def _starts(lines: Pieces, n_words: np.ndarray) -> np.ndarray:
    """A mask of the lines at which a chunk starts: of any two neighbouring ones, at least one."""
    two = lines.windows(2)
    rolling = np.full(len(lines) + 2, np.iinfo(np.uint64).max)  # with a neighbour at either end; lines that end a text have no successor
    rolling[two + 1] = lines.hash_runs(two, two + 1)
    chosen = np.zeros(len(lines), dtype=bool)
    chosen[two] = (rolling[two + 1] <= rolling[two + 2]) | (rolling[two + 1] <= rolling[two]) | (n_words[two] + n_words[two + 1] >= LONG_PAIR)
    return chosen


def _chunks(data: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Text, first byte, end and hash of every chunk, and the bytes of the line before and behind it.

    A chunk has at least two lines and ``min_words`` words, or is one line of ``LONG_LINE`` words.
    """
    lines = Pieces(np.where(_line_borders(data), np.uint8(10), data), offsets, NEW_LINE)
    n = len(lines)
    every = np.arange(n)
    word_starts = Pieces(data, offsets, WHITE_SPACE).starts
    before, after = np.searchsorted(word_starts, lines.starts), np.searchsorted(word_starts, lines.ends)
    long = after - before >= LONG_LINE
    last = np.maximum(np.searchsorted(after, before + min_words), every + 1)
    several = _starts(lines, after - before) & (last < n)
    first, last = np.concatenate([every[several], every[long]]), np.concatenate([last[several], every[long]])
    whole = lines.row[first] == lines.row[last]
    first, last = first[whole], last[whole]
    start, end = lines.starts[first], lines.ends[last]
    # A long line is a chunk itself, so its neighbours need not bring it along.
    row, long = np.append(lines.row, -1), np.append(long, True)
    back = np.where((row[first - 1] == row[first]) & ~long[first - 1], start - lines.starts[first - 1], 0)
    ahead = np.where((row[last + 1] == row[last]) & ~long[last + 1], np.append(lines.ends, 0)[last + 1] - end, 0)
    return row[first], start, end, span_hashes(data, start, end), back, ahead


def find_chunks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every chunk of ``docs`` (``doc_id``, ``version``, ``text``): its place in bytes, its hash and the bytes of the lines beside it."""

    def run(batches):
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(2)):
                row, start, end, hashes, back, ahead = _chunks(data, offsets, min_words)
                at = pa.array(first + row)
                found = (start - offsets[row], end - start, hashes.view(np.int64), back, ahead)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), *map(pa.array, found)], names)

    names = ["doc_id", "version", "start", "length", "hash", "back", "ahead"]
    return docs.select("doc_id", "version", "text").mapInArrow(releasing(run), ", ".join(f"{name} long" for name in names))


def remove_repeated_chunks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the later places of repeated chunks, with ``n_removed_chunks`` and ``n_removed_bytes``.

    Chunks that overlap are cut out, and counted, as one.

    Needs ``doc_id`` and ``text``; every other column stays (one named like a
    new column gives way). The place that stays is the first by doc_id and
    position. Rows that agree in doc_id and text are one document: they keep
    or lose the same chunks. Null and empty texts, and rows without a doc_id,
    come back as they are.
    """
    made = ("n_removed_chunks", "n_removed_bytes", "version", "cuts")
    docs = docs.drop(*made).withColumn("version", F.xxhash64("text"))
    every, path = materialize_at(find_chunks(docs.where("doc_id is not null"), min_words), "chunks")
    often = every.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    chunks = materialize(rows_with_keys(every, often, "hash"), "repeated-chunks")  # most chunks stand in one place only
    remove_scratch(docs.sparkSession, path)
    place = F.struct(*_PLACE)
    repeated = chunks.groupBy("hash", "length").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    wanted = repeated.select(*[F.col(f"first.{c}").alias(c) for c in _PLACE], "length", "hash")
    kept = materialize(wanted.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "length", "hash", "back", "ahead")).alias("spans")), "kept-chunks")
    bodies = (
        rows_with_keys(docs.select("doc_id", "version", "text"), kept, "doc_id")
        .join(kept, ["doc_id", "version"])
        .dropDuplicates(["doc_id", "version"])
        .select("doc_id", "version", F.explode("spans").alias("span"), F.encode("text", "UTF-8").alias("bytes"))
        .select("span.hash", "span.length", F.struct("doc_id", "version", "span.start").alias("first"), F.expr(_BODY_OF_SPAN).alias("kept"))
    )
    later = (
        chunks.join(bodies, ["hash", "length"]).where(F.struct("doc_id", "version", "start") != F.col("first"))
        .groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "length", "back", "ahead", "kept")).alias("cuts"))
    )
    marked = docs.join(later, ["doc_id", "version"], "left").withColumn("cuts", F.array_sort(F.expr(_CUTS_THAT_MATCH))).withColumn("cuts", F.expr(_MERGED_CUTS))
    return marked.select(
        *[F.expr(_TEXT_WITHOUT_CUTS).alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "version"],
        F.size("cuts").cast("long").alias("n_removed_chunks"),
        F.expr("aggregate(cuts, 0L, (n, c) -> n + c.end - c.start)").alias("n_removed_bytes"),
    )


#: The line before a kept chunk, the chunk, and the line behind it.
_BODY_OF_SPAN = """struct(
    substring(bytes, cast(span.start - span.back + 1 as int), cast(span.back as int)) as back,
    substring(bytes, cast(span.start + 1 as int), cast(span.length as int)) as body,
    substring(bytes, cast(span.start + span.length + 1 as int), cast(span.ahead as int)) as ahead)"""
_CUTS_THAT_MATCH = """transform(filter(coalesce(cuts, array()),
    c -> substring(cast(text as binary), cast(c.start + 1 as int), cast(c.length as int)) = c.kept.body),
    c -> struct(
        c.start - if(substring(cast(text as binary), cast(c.start - c.back + 1 as int), cast(c.back as int)) = c.kept.back, c.back, 0) as start,
        c.start + c.length
            + if(substring(cast(text as binary), cast(c.start + c.length + 1 as int), cast(c.ahead as int)) = c.kept.ahead, c.ahead, 0) as end))"""
_MERGED_CUTS = """aggregate(
    cuts,
    struct(cast(array() as array<struct<start:bigint,end:bigint>>) as done, -1L as start, -1L as end),
    (s, c) -> if(c.start <= s.end,
                 struct(s.done as done, s.start as start, greatest(s.end, c.end) as end),
                 struct(if(s.end < 0, s.done, concat(s.done, array(struct(s.start as start, s.end as end)))) as done, c.start as start, c.end as end)),
    s -> if(s.end < 0, s.done, concat(s.done, array(struct(s.start as start, s.end as end)))))"""
_TEXT_WITHOUT_CUTS = """if(size(cuts) = 0, text, cast(aggregate(
    cuts,
    struct(0 as at, cast('' as binary) as kept),
    (s, c) -> struct(cast(c.end as int) as at,
                     concat(s.kept, substring(cast(text as binary), s.at + 1, cast(c.start as int) - s.at)) as kept),
    s -> concat(s.kept, substring(cast(text as binary), s.at + 1))
) as string))"""


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its repeated passages cut out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_chunks(docs)
