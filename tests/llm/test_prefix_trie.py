"""The trie of conversation beginnings against a plain one built in memory."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from linejoin.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def restated(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every distinct beginning with its members, from the longest to the root."""
    members = defaultdict(list)
    for key, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    found = []
    for path in sorted(members, key=len, reverse=True):
        own = members[path]
        saved[path] += (len(own) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = leaves[path] or 1
        ends = ",".join(str(k) for k in own if len(conversations[k]) == len(path))
        parent = members[path[:-1]][0] if path else None
        found.append((own[0], len(path), parent, len(own), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
        if path:
            for sums, value in ((leaves, leaves[path]), (saved, saved[path]), (children, 1)):
                sums[path[:-1]] += value
    return sorted(found, key=lambda r: r[:2])


def made_up(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations made up for the test: copies, common beginnings of all lengths, empty ones and a long one."""
    draw = random.Random(seed)
    found = {0: [], 1: [("user", "")], 2: [("", "user")]}
    for key in range(3, 60):
        base = found[draw.randrange(key)]
        found[key] = base[: draw.randint(0, len(base))] + [(draw.choice(["user", "bot"]), draw.choice(["a b", "c", " x\ty z "])) for _ in range(draw.randint(0, 3))]
    found |= {k: found[7] for k in range(100, 130)} | {70_000: found[7], 200: [("user", f"turn {i // 2}") for i in range(45)]}
    return found | {201: found[200][:40] + [("bot", "other end")], 202: found[200][:16]}


@pytest.mark.parametrize(("seed", "block_turns"), [(2, 4), (3, 1)])
def test_nodes_match_a_plain_trie(spark, seed, block_turns):
    conversations = made_up(seed)
    rows = [(k, 10 * i if i else None, role or None, text or None) for k, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    ids = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "no id")], TURNS), ids, block_turns).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == restated(conversations)


def test_no_conversation_gives_no_rows(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_repeated_turns_count_each_and_other_columns_do_not_clash(spark):
    rows = [(1, 1, "user", "hi there", 5), (1, 1, "user", "hi there", 5), (2, 1, "user", "hi there", 5)]
    found = prefix_trie(spark.createDataFrame(rows, TURNS + ", depth int")).collect()
    assert sorted(map(tuple, found)) == restated({1: [("user", "hi there")] * 2, 2: [("user", "hi there")]})
