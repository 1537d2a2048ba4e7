"""Token files: the coding's round trip, ids equal to the tokenizer's own, and documents in order."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linejoin.llm.token_files import byte_tokenizer_path, pack_ids, read_token_files, unpack_ids, write_token_files

#: Made up for the test: white space of all kinds, contractions, the tokenizer's own marker, scripts without spaces.
TEXTS = {
    3: "It's  a test,\n\n  isn't it?\t\tYes.No. x \n", 1: None, 2: "", 9: "a  b   c 　 d\u0085 e  f\x1c g", 7: "one<|endoftext|> two <|endoftext|>",
    12: "größe, naïveté; él. 漢字、かな。 한국어 слово. 😀😀 é x", -5: " leading and trailing  ", 20: "word " * 30_000, 21: "x" * 5_000, 22: "\r\n\v\f \n a'll b'LL 12.5,7 !?", 30: "ok",
}


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 70_000), st.integers(0, 2**32 - 1)), max_size=130), max_size=6))
def test_packed_ids_come_back_and_documents_start_words(documents):
    borders = np.append(0, np.cumsum([len(d) for d in documents])).astype(np.int64)
    ids = np.array([x for d in documents for x in d], dtype=np.uint32)
    words = pack_ids(ids, borders)
    assert (unpack_ids(words) == ids).all() and len(words) <= len(ids)
    alone = [pack_ids(np.array(d, np.uint32), np.array([0, len(d)])) for d in documents if d]
    assert (np.concatenate([np.zeros(0, np.uint64), *alone]) == words).all()


def test_small_ids_share_a_word():
    assert len(pack_ids(np.ones(60, np.uint32), np.array([0, 60]))) == 1
    assert len(pack_ids(np.full(60, 30_000, np.uint32), np.array([0, 60]))) == 15


@pytest.mark.parametrize("partitions", [1, 5])
def test_documents_come_back_in_order(spark, scratch_dir, partitions):
    rows = [(k, t, 1) for k, t in TEXTS.items()] + [(3, TEXTS[3], 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file int").repartition(partitions)
    path = os.path.join(scratch_dir, "ids")
    write_token_files(docs, path, byte_tokenizer_path())
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_file(byte_tokenizer_path())
    start = 0
    for r, (key, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (key, start, len(ids))
        assert zlib.crc32(r["ids"]) == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_an_empty_table_gives_no_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ids")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, byte_tokenizer_path())
    assert read_token_files(spark, path).count() == 0
