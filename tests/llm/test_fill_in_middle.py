"""Fill-in-middle cuts against a plain restatement, and the way back to the text."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from linejoin.llm.fill_in_middle import LineTree, Shares, fill_in_middle, original_text

#: Made up for the test; some texts hold a marker, end without a line break or fill several blocks.
TEXTS = {
    1: None, 2: "", 3: "\n", 4: "one line", 5: "größe\nein <P> darin\n", 6: "a\n\n\nb", 7: "\n".join(f"línea {i} 😀" for i in range(3000)),
    8: "x" * 10_000 + "\n" + "é" * 9_000, 9: "<\n<S\n<M\n>P>\n", -3: "a\r\nb c\n", **{i: "l1\nl2\nl3\nl4 ä\nl5" for i in range(10, 60)},
}


def restated(key: int | None, text: str | None, cut: int = 100) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= cut:
        return len(lines), "plain", None, None, text
    first, last = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:first], lines[first:last], lines[last:]))
    if draws[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_match_and_texts_come_back(spark):
    rows = [(k, t, "kept", 5) for k, t in TEXTS.items()] + [(4, "one line", "kept", 5), (None, "no\nkey\n", "kept", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, note string, n int")
    for cut in (100, 40):
        found = fill_in_middle(docs, ["doc_id", "text", "note", "n"], shares=Shares(cut=cut)).withColumn("back", original_text()).collect()
        assert len(found) == len(rows)
        for r in found:
            assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == restated(r["doc_id"], r["text"], cut)
            assert r["back"] == (r["text"] or "") and r["note"] == "kept"
        assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_every_cut_of_a_text_in_small_blocks():
    text = "äb\n\n\nccc\n" * 20 + "end ü"
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    tree = LineTree(np.frombuffer(text.encode(), np.uint8), block_bytes=7)
    assert tree.n_lines == len(lines)
    for n in range(len(lines) + 1):
        head = "".join(lines[:n])
        assert tree.after_lines(n) == (len(head.encode()), len(head))


def test_an_empty_table_gives_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0
