"""The corpus pipeline's stages on a small table with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, n_words int"


def vocabulary(n: int = 5000) -> list[str]:
    random, letters = np.random.default_rng(5), list("eeeeetttaaaooiinnsshrrdlucmfwypvbgk")
    return ["".join(random.choice(letters, random.integers(2, 10))) for _ in range(n)]


WORDS = vocabulary()


def sentences(seed: int, n: int) -> str:
    """Made-up prose in which some words are common, as in real prose."""
    random = np.random.default_rng(seed)
    return " ".join(" ".join(WORDS[int(len(WORDS) * x**2)] for x in random.random(random.integers(6, 14))).capitalize() + "." for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for the test: own ones, a passage that two share, copies, near copies, empty, null and repeated rows."""
    shared, base = sentences(900, 12), sentences(1, 60)
    texts = {i: sentences(i, 40) for i in range(1, 8)} | {1: base, 10: f"{sentences(10, 20)} {shared}", 11: f"{sentences(11, 20)} {shared}"}
    texts |= {20: base, 30: None, 31: "", 32: " \n ", 33: "same line\n" * 200, 40: sentences(40, 3000)}
    rows = [(k, t, "en", None, len(t or ""), 0.5, 1) for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[2]], COLUMNS)


def test_each_filter_keeps_clean_documents_and_their_columns(spark, docs, small_dir):
    clean = {*range(1, 8), 10, 11, 20, 40}
    for stage, gone in ((corpus_pipeline.drop_toxic, set()), (corpus_pipeline.drop_low_quality, {30, 31, 32, 33})):
        kept = stage(spark, docs, small_dir)
        assert kept.schema == docs.schema
        found = sorted(r["doc_id"] for r in kept.collect())
        assert clean <= set(found) and not gone & set(found) and found.count(3) == 2


def test_repeated_passages_and_copies_go_once(spark, docs, small_dir):
    cut = corpus_pipeline.drop_repeated_passages(spark, docs, small_dir)
    assert cut.columns == docs.columns
    found = {r["doc_id"]: r for r in cut.collect()}
    assert 20 not in found and found[10]["text"].endswith(sentences(900, 12)) and found[11]["text"].split() == sentences(11, 20).split()
    assert found[11]["n_chars"] == len(found[11]["text"]) and found[30]["text"] is None and found[31]["text"] == ""
    left = [r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, small_dir).collect()]
    assert 1 in left and 20 not in left and {2, 3, 10, 11, 30, 31, 40} <= set(left)


def test_every_stage_takes_an_empty_table(spark, docs, small_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small_dir).count() == 0


def test_the_whole_run_packs_each_document_once(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    ids = {r["doc_id"] for r in pieces}
    assert ids and all(sum(r["length"] for r in pieces if r["doc_id"] == i) == next(r["doc_tokens"] for r in pieces if r["doc_id"] == i) for i in ids)
