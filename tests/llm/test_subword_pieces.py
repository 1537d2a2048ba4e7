"""Piece ids agree with the tokenizer's own search, in one piece and in chunks, and give back every text."""

from __future__ import annotations

import re

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from linejoin.llm.subword_pieces import LOWEST_SCORE, border_states, decode_pieces, encode_pieces, piece_model_path, piece_vocabulary, sums_before

#: Made up for the test.
TEXTS = [
    None, "", " ", "  two  spaces ", "The quick brown fox jumps over the lazy dog.", "line one\nline two\ttab",
    "größer als 12345,67 €", "日本語のテキスト and English", "\x00\x01 control 🙂🙂", "a" * 300, "unbrokenword" * 40,
    "internationalization of understanding " * 30, "x", "own▁mark ▁ here", "ab" * 900 + " " * 700 + "tail",
]


def best_sum_tokenizer() -> sentencepiece.SentencePieceProcessor:
    """The library's own search for the highest sum of scores, over the same pieces."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(piece_model_path(), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = 1
    for piece in model.pieces:
        piece.score = max(piece.score, LOWEST_SCORE)
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


def frame(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "kept"), (None, TEXTS[11], None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_ids_are_those_of_the_highest_sum(spark):
    library = best_sum_tokenizer()
    expected = {i: library.encode(t or "") for i, t in enumerate(TEXTS) if len(t or "") < 400}
    found = {r["doc_id"]: r["ids"] for r in encode_pieces(frame(spark), piece_model_path(), ["doc_id"]).collect()}
    assert {i: found[i] for i in expected} == expected


def test_the_search_for_long_words_agrees_with_the_library():
    vocabulary, random = piece_vocabulary(piece_model_path()), np.random.default_rng(3)
    words = ["".join(random.choice(list("aabeinrst日🙂"), n)) for n in random.integers(1, 400, 300)]
    lengths, ids = vocabulary._encode_words(words)
    assert [vocabulary.cut(w) for w in words] == [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])]


def test_chunks_give_the_same_ids_and_every_text_comes_back(spark):
    docs = frame(spark)
    whole = encode_pieces(docs, piece_model_path(), ["doc_id", "ids"])
    assert whole.columns == ["doc_id", "ids"]
    by_id = {r["doc_id"]: r["ids"] for r in whole.collect()}
    for chunk_chars in (20, 33):
        rows = decode_pieces(encode_pieces(docs, piece_model_path(), ["doc_id"], chunk_chars=chunk_chars), piece_model_path()).collect()
        assert len(rows) == len(TEXTS) + 2
        for r in rows:
            text = TEXTS[11] if r["doc_id"] is None else TEXTS[r["doc_id"]]
            assert r["text"] == (text or "").replace("▁", " ")
            assert r["ids"] == by_id[r["doc_id"]]


def test_ids_go_to_decoding_once(spark):
    ids = spark.createDataFrame([(1, [5, 31_999]), (2, []), (3, None)], "doc_id long, ids array<int>")
    decoded = decode_pieces(ids, piece_model_path())
    assert re.search(r"Project \[struct\([^\]]*\) AS row#\d+\]", decoded._jdf.queryExecution().analyzed().toString())
    assert [(r["doc_id"], r["ids"], bool(r["text"])) for r in decoded.collect()] == [(1, [5, 31_999], True), (2, [], False), (3, None, False)]


def test_sums_before_each_chunk_follow_the_matrices():
    matrices = np.random.default_rng(1).integers(-9, 0, (7, 3, 3)).astype(float)
    best = np.array([0, -np.inf, -np.inf])
    for m, found in zip(matrices, sums_before(matrices), strict=True):
        assert found.tolist() == best.tolist()
        best = (best[:, None] + m).max(axis=0)


def test_border_states_are_followed_back_from_the_end():
    assert border_states(np.array([[0, 0, 0], [2, 0, 1], [1, 2, 0]])).tolist() == [0, 0, 1, 0]


def test_an_empty_table_gives_no_rows(spark):
    empty = frame(spark).where(F.lit(False))
    assert decode_pieces(encode_pieces(empty, piece_model_path(), ["doc_id"]), piece_model_path()).count() == 0
