"""Token totals for any context limit, from one histogram of document lengths.

Documents are counted by their exact length in tokens. Sums over the histogram
from the longest length down then answer, for every limit at once, how many
documents reach it, how many tokens there are, and how many are left when
longer documents are cut at the limit. No document is read twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linejoin.llm.textbytes import map_text, text_slices
from linejoin.llm.token_ids import word_encoder, word_tokenizer_path
from linejoin.session import materialize

#: Lengths are summed up in blocks, so no task needs the whole histogram.
BLOCK = 4096


def count_tokens(docs: DataFrame, tokenizer_path: str, carry: list[str], text: str = "text") -> DataFrame:
    """``carry`` columns with ``n_tokens``, the length of every whole text in tokens; null and empty texts have 0."""

    def compute(column: pa.Array) -> list[pa.Array]:
        counts = [word_encoder(tokenizer_path).count(offsets, data) for _, offsets, data in text_slices(column)]
        return [pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))]

    return map_text(docs, compute, "n_tokens long", carry, text)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens`` of ``lengths`` with what holds for a context of that many tokens.

    ``n_docs`` documents have the length, ``n_docs_from`` at least it, with
    ``tokens_from`` tokens in all; ``share_up_to`` is the part of all documents
    that are no longer (the quantile this length answers); ``truncated_tokens``
    is the corpus total when every longer document is cut to this length.
    An empty input gives no rows; null lengths are left out.
    """
    counts = materialize(lengths.where("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "lengths")
    counts = counts.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))  # read twice below, where the texts are not read again
    tokens = F.col("n_tokens") * F.col("n_docs")
    down = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        counts.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum(tokens).alias("block_tokens"))
        .withColumn("docs_above", F.coalesce(F.sum("block_docs").over(down), F.lit(0)))
        .withColumn("tokens_above", F.coalesce(F.sum("block_tokens").over(down), F.lit(0)))
        .withColumn("all_docs", F.sum("block_docs").over(Window.partitionBy()))
        .withColumn("all_tokens", F.sum("block_tokens").over(Window.partitionBy()))
    )
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    return (
        counts.join(blocks, "block")
        .withColumn("n_docs_from", F.col("docs_above") + F.sum("n_docs").over(within))
        .withColumn("tokens_from", F.col("tokens_above") + F.sum(tokens).over(within))
        .select(
            "n_tokens", "n_docs", "n_docs_from", "tokens_from",
            ((F.col("all_docs") - F.col("n_docs_from") + F.col("n_docs")) / F.col("all_docs")).alias("share_up_to"),
            (F.col("all_tokens") - F.col("tokens_from") + F.col("n_docs_from") * F.col("n_tokens")).alias("truncated_tokens"),
        )
    )


def document_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Totals, quantiles and truncated totals of all documents for every context limit."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return length_histogram(count_tokens(docs, word_tokenizer_path(), []))
