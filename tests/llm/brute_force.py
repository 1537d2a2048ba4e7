"""Plain restatements of what the document operators return, one text or pair at a time."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np

SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
NAME_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
_LOWER = {c: c + 32 for c in range(65, 91)}


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def reachable(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest node that each one reaches."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for u, v in links:
            low = min(label[u], label[v])
            if label[u] != low or label[v] != low:
                label[u] = label[v] = low
                changed = True
    return label


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = SPACE_WORDS.findall(lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def document_components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Size of each document's shingle set and its component."""
    sets = {k: shingles(t) for k, t in texts.items()}
    links = [
        (a, b) for a, b in combinations([k for k in sets if sets[k]], 2)
        if 4 * min(len(sets[a]), len(sets[b])) >= 3 * max(len(sets[a]), len(sets[b]))
        and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    label = reachable(list(sets), links)
    return {k: (len(sets[k]), label[k]) for k in sets}


def vector_components(vectors: dict[int, list[float] | None], cosine: float = 0.95) -> dict[int, tuple[int, int]]:
    """Number of links of each vector and its component."""
    sound = {}
    for k, v in vectors.items():
        if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            x = np.array(v, dtype=np.float64) / np.abs(v).max()
            sound[k] = x / np.sqrt((x * x).sum())
    keys = list(sound)
    unit = np.stack([sound[k] for k in keys])
    near = np.triu(unit @ unit.T >= cosine, 1)
    links = [(keys[i], keys[j]) for i, j in zip(*np.nonzero(near), strict=True)]
    n_links = Counter(x for link in links for x in link)
    label = reachable(list(vectors), links)
    return {k: (n_links[k], label[k]) for k in vectors}


def quality(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Words, their characters, symbols, repeated lines, words in repeated windows, and whether the base rules fail."""
    words = SPACE_WORDS.findall(text or "")
    lines = [x for x in (text or "").split("\n") if SPACE_WORDS.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(repeated), failed,
    )


def license_phrases(text: str | None) -> tuple[int, int, int | None, int | None, str]:
    """Words, places of the base phrases, the first and last of them, and their labels."""
    words = NAME_WORDS.findall(lower(text))
    found = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))
