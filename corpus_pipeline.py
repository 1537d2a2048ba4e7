"""A corpus made ready for training: five stages, each over all that the one before has kept.

Toxic documents go, then those that fail the quality rules; repeated passages
are cut out; of each group of near copies one document stays; what is left is
packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linejoin.llm.packing import pack_documents
from linejoin.llm.quality import measure_quality
from linejoin.llm.repeated_lines import remove_repeated_chunks
from linejoin.llm.similar_documents import similar_documents
from linejoin.llm.token_ids import word_tokenizer_path
from linejoin.llm.toxicity import score_toxicity, train_on_tables
from linejoin.session import materialize_at, remove_scratch

WORD = r"[^\x20\x09-\x0D]"


def _with_whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with each row held in one column, so that no measure takes the name of a column of theirs."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity classifier lets pass; empty and null texts do."""
    scored = score_toxicity(_with_whole_rows(docs), train_on_tables(spark, sf_dir), ["document"], "document.text")
    return scored.where("predicted = 0").select("document.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules; empty and null texts fail."""
    return measure_quality(_with_whole_rows(docs), ["document"], "document.text").where("kept").select("document.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the later places of passages that several share; ``n_chars`` follows the text.

    A document of which nothing is left was a copy of earlier ones, and goes.
    """
    cut = remove_repeated_chunks(docs).where(~(F.col("n_removed_chunks") > 0) | F.col("text").rlike(WORD)).select(docs.columns)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest doc_id; documents without an id stay."""
    others = similar_documents(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document, with its training sequence and its place there."""
    return pack_documents(docs, word_tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents table, with each stage's result written before the next begins, and removed after it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    done = None
    for _, stage in STAGES[:-1]:
        docs, path = materialize_at(stage(spark, docs, sf_dir), "stage")
        if done:
            remove_scratch(spark, done)
        done = path
    return STAGES[-1][1](spark, docs, sf_dir)
