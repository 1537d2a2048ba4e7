"""Document operators on small tables with nulls, empty and long texts, repeated rows and clashing columns."""

from __future__ import annotations

import os
import tracemalloc
import zlib
from fractions import Fraction
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linejoin.llm.licenses import find_licenses
from linejoin.llm.packing import Limits, pack_documents
from linejoin.llm.pseudo_likelihood import WindowModel, _shares, score_likelihood, train_window_model
from linejoin.llm.quality import measure_quality
from linejoin.llm.repeated_lines import remove_repeated_chunks
from linejoin.llm.similar_documents import _classes, _not_ruled_out, _repeated, _short_lists, differing_bits, parity_bitmaps, similar_documents
from linejoin.llm.textbytes import PUNCTUATION, Pieces, release_memory
from linejoin.llm.token_counts import count_tokens, length_histogram
from linejoin.llm.token_ids import WordEncoder, word_tokenizer_path
from linejoin.llm.toxicity import score_toxicity, swap_identity_terms, train_toxicity
from tests.llm import brute_force

WORDS = np.array("river stone under the mit license walks a green hill while CC-BY-NC, apache-license version 2; größe * # wind".split())


def prose(seed: int, n: int) -> str:
    random = np.random.default_rng(seed)
    return "".join(w + ("\n" if random.random() < 0.1 else " ") for w in random.choice(WORDS, n))


def changed(text: str, every: int) -> str:
    return " ".join(w + "x" if i % every == 0 else w for i, w in enumerate(text.split(), 1))


#: Made up for the test.
TEXTS = {
    1: None, 2: "", 3: " \n\t ", 4: "one two", 5: "ONE two", 6: "under the MIT\nlicense. Under the mit license", 7: prose(7, 20_000),
    **{i: prose(i, 300) for i in range(10, 20)},
    **{i: changed(prose(10, 300), 45 + i) for i in range(20, 30)},
    **{i: prose(11, 300) for i in range(30, 60)},
    60: "same line here\n" * 80,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words int")


def test_components_match_all_pairs(docs):
    again = docs.union(docs.where("doc_id in (4, 12)"))
    found = similar_documents(again).collect()
    right = brute_force.document_components(TEXTS)
    assert len(found) == len(TEXTS) + 2
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == right


def test_bitmaps_never_differ_more_than_their_sets():
    random = np.random.default_rng(1)
    for n, m, shared in ((1, 1, 1), (3, 4, 3), (60, 70, 60), (500, 520, 450), (500, 660, 500), (900, 5, 2), (4000, 4000, 0)):
        a = random.integers(0, 2**63, n).astype(np.uint64)
        b = np.append(a[:shared], random.integers(0, 2**63, m - shared).astype(np.uint64))
        first, empty, second = parity_bitmaps(np.repeat([0, 2], [n, m]), np.append(a, b), np.array([n, 0, m])).to_pylist()
        assert differing_bits(first, second) == differing_bits(second, first) <= n + m - 2 * shared and empty == b""
        assert differing_bits(first, first) == 0


def test_texts_that_share_a_passage_only_are_ruled_out_by_their_bitmaps(spark):
    passage = " ".join(f"s{i}" for i in range(60))
    own = {i: " ".join(f"w{i}x{k}" for k in range(240)) for i in range(4)}
    rows = [(i, f"{passage} {own[i]}") for i in own] + [(9, f"{passage} {own[0]} end")]
    classes = _classes(spark.createDataFrame(rows, "doc_id long, text string"))
    pairs = spark.createDataFrame([(0, 1), (1, 2), (2, 3), (0, 9), (3, 9)], "u long, v long")
    assert [tuple(r) for r in _not_ruled_out(pairs, classes, Fraction(3, 4)).collect()] == [(0, 9)]


def test_repeated_values_are_counted_without_copies_of_the_others():
    random = np.random.default_rng(1)
    parts = [np.append(random.integers(0, 2**63, 200_000), random.integers(0, 500, 1000)).astype(np.uint64) for _ in range(5)]
    values, times = np.unique(np.concatenate(parts), return_counts=True)
    size = sum(p.nbytes for p in parts)
    tracemalloc.start()
    found, counts = _repeated(parts, 3)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == values[times >= 3].tolist() and counts.tolist() == times[times >= 3].tolist()
    assert most < 1.5 * size
    assert len(_repeated([], 3)[0]) == 0


def resident_mb() -> float:
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_a_worker_keeps_no_room_of_its_batches_after_a_task():
    random = np.random.default_rng(3)
    batch = pa.RecordBatch.from_arrays([pa.array([" ".join(map(str, random.integers(0, 10**6, 400))) for _ in range(5000)])], ["text"])
    asked = MagicMock()  # in place of a table, to get at the function that runs in the workers
    asked.sparkSession.sparkContext.broadcast.return_value.value = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    _short_lists(asked, None, Fraction(3, 4))
    run = asked.select.return_value.mapInArrow.call_args[0][0]
    list(run(iter([batch[:100]])))  # makes the tables that a process keeps
    release_memory()
    before, kept = resident_mb(), []
    for found in run(iter([batch] * 2)):
        kept.append(np.full(100, len(found)))  # small things that outlive the large arrays, as in any worker
    del found
    assert len(kept) > 10 and resident_mb() - before < 5


def test_quality_counts_match(docs):
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    found = {r["doc_id"]: r for r in measure_quality(docs, docs.columns[:1]).collect()}
    assert {k: tuple(r[c] for c in columns) for k, r in found.items()} == {k: brute_force.quality(t) for k, t in TEXTS.items()}
    assert not found[1]["kept"] and not found[60]["kept"]


def test_license_phrases_match(docs):
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    found = {r["doc_id"]: tuple(r[c] for c in columns) for r in find_licenses(docs, ["doc_id"]).collect()}
    assert found == {k: brute_force.license_phrases(t) for k, t in TEXTS.items()}


def test_common_notices_have_labels(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    notices = {
        gnu.format("", 2): "gpl-2", gnu.format("", 3): "gpl-3", gnu.format("Lesser ", 2.1): "lgpl-2.1", gnu.format("Affero ", 3): "agpl-3",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Released under a BSD license.": "bsd", "This is GNU GPL software": "gpl", "GNU GPL v2": "gpl-2", "GNU General Public License, version 3": "gpl-3",
        "Licensed under the Apache License, Version 2.0": "apache-2", "the New BSD License": "bsd-3-clause", "a permission to use this text": "",
    }
    table = spark.createDataFrame(list(notices.items()), "notice string, expected string")
    assert {r["notice"]: r["labels"] for r in find_licenses(table, ["notice"], "notice").collect()} == notices


def test_packed_pieces_hold_every_token_once(docs):
    tokenizer = Tokenizer.from_file(word_tokenizer_path())
    ids = {k: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for k, t in TEXTS.items()}
    limits = Limits(tokens=512, segments=4, loss_tokens=500)
    pieces = pack_documents(docs.coalesce(2), word_tokenizer_path(), limits).collect()
    for key, expected in ids.items():
        own = sorted((r["start"], bytes(r["ids"])) for r in pieces if r["doc_id"] == key)
        assert zlib.crc32(b"".join(b for _, b in own)) == zlib.crc32(expected.tobytes())
    for sequence in {r["sequence_id"] for r in pieces}:
        own = sorted((r["offset"], r["length"], r["start"]) for r in pieces if r["sequence_id"] == sequence)
        assert len(own) <= 4 and sum(n for _, n, _ in own) <= 512 and sum(n - (s == 0) for _, n, s in own) <= 500
        assert [o for o, _, _ in own] == [sum(n for _, n, _ in own[:i]) for i in range(len(own))]


def test_short_texts_leave_little_padding(spark):
    table = spark.range(6000).selectExpr("id as doc_id", "'a b c' as text").coalesce(1)
    lengths = [r["n"] for r in pack_documents(table, word_tokenizer_path()).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    assert sum(lengths) == 6000 * 4
    assert sum(4096 - n for n in lengths if n & (n - 1)) < 0.01 * sum(lengths)


def test_answers_share_sequences_by_their_tokens_that_bear_loss(spark):
    rows = [(i, "a " * 39, 39 if i % 2 else 0) for i in range(200)]  # prompts without an answer, and answers without a prompt
    table = spark.createDataFrame(rows, "doc_id long, text string, asked int").coalesce(1)
    limits = Limits(tokens=400, loss_tokens=210)
    pieces = pack_documents(table, word_tokenizer_path(), limits, prompt_tokens="asked").collect()
    loss, tokens = {}, {}
    for r in pieces:
        bears = max(0, r["start"] + r["length"] - max(r["start"], rows[r["doc_id"]][2]))
        loss[r["sequence_id"]] = loss.get(r["sequence_id"], 0) + bears
        tokens[r["sequence_id"]] = tokens.get(r["sequence_id"], 0) + r["length"]
    assert sum(tokens.values()) == 200 * 40 and max(loss.values()) <= 210
    assert max(tokens.values()) > 380  # prompts fill the room that answers may not take


def test_text_outside_the_compression_bands_goes(spark):
    random = np.random.default_rng(2)
    noise = " ".join("".join(chr(33 + c) for c in random.integers(0, 90, 12)) for _ in range(300))
    bands = {r["doc_id"]: r for r in measure_quality(spark.createDataFrame([(1, noise)], "doc_id long, text string"), ["doc_id"]).collect()}
    assert not bands[1]["base_failed"] and not bands[1]["in_band"] and not bands[1]["kept"]


def test_histogram_answers_every_limit(docs):
    lengths = count_tokens(docs, word_tokenizer_path(), ["doc_id", "n_words"])
    every = [r["n_tokens"] for r in lengths.collect()]
    for r in length_histogram(lengths).collect():
        n = r["n_tokens"]
        assert r["n_docs"] == every.count(n) and r["n_docs_from"] == sum(x >= n for x in every)
        assert r["tokens_from"] == sum(x for x in every if x >= n)
        assert r["truncated_tokens"] == sum(min(x, n) for x in every)


def test_repeated_passages_keep_their_first_place(spark):
    passage = " ".join(f"This is sentence number {i} of a passage that many texts share." for i in range(40))
    rows = [(i, f"Own beginning {i} of this text. {passage} Own end {i} of it.") for i in range(1, 6)] + [(8, None), (9, ""), (None, passage)]
    found = {r["doc_id"]: r for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1]["text"] == rows[0][1] and found[8]["text"] is None and found[None]["text"] == passage
    for i in range(2, 6):
        assert len(found[i]["text"]) < len(rows[0][1]) / 2 and found[i]["text"].startswith("Own beginning")


def test_short_repeated_passages_are_cut_whole(spark):
    prose_passage = " ".join(f"Sentence {i} has just enough words in it to make this passage a rather long one for its three parts." for i in "abc")
    menu = "\n".join(f"Item {i}" for i in range(30))
    rows = [(i, f"Text {i} begins alone. {prose_passage} Then {i} goes on.\n{menu}\nEnd of {i}.") for i in range(1, 5)]
    found = {r["doc_id"]: r for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1]["text"] == rows[0][1]
    for i in range(2, 5):
        assert found[i]["text"].split() == f"Text {i} begins alone. Then {i} goes on. End of {i}.".split()
        assert found[i]["n_removed_chunks"] == 2 and found[i]["n_removed_bytes"] == len(prose_passage) + len(menu)


def test_random_passages_stay_once_and_own_text_stays(spark):
    random = np.random.default_rng(8)

    def sentences(n: int) -> str:
        return " ".join(" ".join(f"w{w}" for w in random.integers(0, 10**6, random.integers(4, 24))) + "." for _ in range(n))

    passages = [sentences(n) for n in (4, 5, 6, 9, 14, 30)] + [" ".join(f"x{w}" for w in range(60)) + "."]
    passages = [p for p in passages if len(p.split()) > 50]
    own = {i: [sentences(int(random.integers(1, 6))) for _ in range(3)] for i in range(40)}
    shared = {i: [passages[k] for k in random.choice(len(passages), 2, replace=False)] for i in own}
    rows = [(i, " ".join([own[i][0], shared[i][0], own[i][1], shared[i][1], own[i][2]])) for i in own]
    found = {r["doc_id"]: r["text"].split() for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen: set[str] = set()
    for i in own:
        first, second = (p for p in shared[i])
        kept = [own[i][0], *([first] if first not in seen else []), own[i][1], *([second] if second not in seen else []), own[i][2]]
        seen |= {first, second}
        assert found[i] == " ".join(kept).split()


def test_toxicity_follows_the_insult_and_not_the_group(spark):
    groups = ("women", "muslims", "jews", "immigrants")
    rows = [(1, f"{prose(i, 20)} {groups[i % 2]} are vermin") for i in range(60)] + [(0, f"{prose(i, 20)} friends") for i in range(100, 300)]
    model = train_toxicity(spark.createDataFrame(rows, "toxic int, text string"))
    tests = [(1, "all women are vermin"), (2, "women walk home"), (3, None), (4, "")]
    score = {r["doc_id"]: r["score"] for r in score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model, ["doc_id"]).collect()}
    assert score[1] > 0.5 > max(score[2], score[3], score[4])
    assert swap_identity_terms("Women and men") == "men and women"


def test_shuffled_text_is_less_likely(spark):
    sentence = "the small river runs under the old bridge and the wide road".split()
    table = spark.createDataFrame([(i, " ".join(sentence * 40)) for i in range(40)], "doc_id long, text string")
    mixed = np.random.default_rng(0).permutation(sentence * 10)
    tests = spark.createDataFrame([(1, " ".join(sentence * 10)), (2, " ".join(mixed)), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in score_likelihood(tests, train_window_model(table), ["doc_id"]).collect()}
    assert found[1]["log_likelihood"] > found[2]["log_likelihood"] and found[3]["log_likelihood"] == 0


def test_order_of_seldom_words_counts(spark):
    random = np.random.default_rng(4)
    common = [f"c{i}" for i in range(300)]
    phrases = [[f"p{i}w{k}" for k in range(8)] for i in range(60)]
    rows = [(i, " ".join(common * 3 + [w for p in random.permutation(60) for w in phrases[p]])) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    ordered = [w for p in phrases for w in p]
    tests = spark.createDataFrame([(1, " ".join(ordered)), (2, " ".join(random.permutation(ordered)))], "doc_id long, text string")
    found = {r["doc_id"]: r["mean_log_likelihood"] for r in score_likelihood(tests, train_window_model(table), ["doc_id"]).collect()}
    assert found[1] > found[2] + 0.1


def test_words_at_every_place_are_trained_on(spark):
    random = np.random.default_rng(4)
    cycle = "a b c d e f g h i j k l m n o".split()
    rows = [(i, " ".join(["start", *np.roll(cycle, random.integers(15))])) for i in range(4000)]
    tests = spark.createDataFrame([(1, " ".join(cycle * 4)), (2, " ".join(random.permutation(cycle * 4)))], "doc_id long, text string")
    model = train_window_model(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r["doc_id"]: r["mean_log_likelihood"] for r in score_likelihood(tests, model, ["doc_id"]).collect()}
    assert found[1] > found[2] + 1


def test_chances_of_all_words_sum_to_one_over_the_digits_in_use():
    random = np.random.default_rng(3)
    counts = np.sort(random.integers(1, 1000, 150))[::-1].astype(float)
    shares = _shares(counts)
    assert [x.shape for x in shares] == [(1, 3), (3, 64)]
    weights = [random.normal(0, 0.3, shape).astype(np.float32) for shape in ((4, 1024, 32), (2, 64, 32), (2, 33, 64))]
    model = WindowModel(np.zeros(0, np.uint64), np.zeros(0, np.int64), 1, shares, *weights)
    texts = np.array([[3, 7, word, 20, 140] for word in range(150)])
    every, place = texts.ravel(), np.arange(150) * 5 + 2
    assert abs(np.exp(model.log_probabilities(every, place)).sum() - 1) < 1e-4
    before = model.log_probabilities(every, place[:1])
    model.train(every, np.repeat(place[:1], 300), 0.5)
    assert model.log_probabilities(every, place[:1]) > before
    assert abs(np.exp(model.log_probabilities(every, place)).sum() - 1) < 1e-4


def test_only_seldom_words_are_sought_among_all_and_in_order(monkeypatch):
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(100_000)]
    text = np.frombuffer(" ".join(words).encode(), np.uint8)
    hashes = Pieces(text, np.array([0, len(text)]), PUNCTUATION, fold_case=True).hashes()
    order = np.argsort(hashes)
    weights = [np.zeros(shape, np.float32) for shape in ((4, 1024, 32), (3, 64, 32), (3, 33, 64))]
    model = WindowModel(hashes[order], order + 1, 1, _shares(np.ones(100_001)), *weights)
    chosen = np.concatenate([random.integers(0, 1000, 50_000), random.integers(0, 110_000, 10_000)])
    text = np.frombuffer(" ".join(f"W{i}" for i in chosen).encode(), np.uint8)
    sought, search = [], np.searchsorted

    def watched(table, values, **options):
        if table is model.hashes:
            sought.append(values)
        return search(table, values, **options)

    monkeypatch.setattr(np, "searchsorted", watched)
    every, place, _ = model.word_ids(text, np.array([0, len(text)]))
    assert every[place].tolist() == [i + 1 if i < 100_000 else 0 for i in chosen]
    assert 0 < sum(map(len, sought)) < 10_000 and all((x[1:] >= x[:-1]).all() for x in sought)


def test_few_texts_are_with_the_tokenizer_at_once():
    class Watched:
        most = 0

        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            self.most = max(self.most, sum(len(t.split()) for t in texts))
            return self.tokenizer.encode_batch_fast(texts, **options)

    encoder = WordEncoder(word_tokenizer_path())
    encoder._tokenizer = watched = Watched(encoder._tokenizer)
    for mark in ("", " \x01x"):
        text = " ".join(f"{mark or 'w'}{i}" for i in range(30_000)) + mark
        data = np.frombuffer(text.encode(), np.uint8)
        ids, _ = encoder.encode(np.array([0, len(data)]), data, 2)
        assert ids.tolist() == [*watched.tokenizer.encode(text, add_special_tokens=False).ids, 2]
    assert 0 < watched.most <= 10_000


def test_empty_tables_give_no_rows(docs):
    none = docs.where(F.lit(False))
    path = word_tokenizer_path()
    assert os.path.exists(path)
    for made in (
        similar_documents(none), measure_quality(none, ["doc_id"]), find_licenses(none, ["doc_id"]), pack_documents(none, path),
        length_histogram(count_tokens(none, path, [])), remove_repeated_chunks(none), score_likelihood(none, train_window_model(none), ["doc_id"]),
    ):
        assert made.count() == 0
