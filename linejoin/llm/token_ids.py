"""Token ids of whole texts, with every distinct word of a batch encoded once.

The tokenizer lower-cases, drops white space and never joins characters across
it, so a text's ids are the ids of its white-space separated words in a row. A
stop or comma at the end of a word is a token of its own and counts as a word.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from linejoin.llm.textbytes import PUNCTUATION, WHITE_SPACE, Pieces, byte_set

WORD_TOKENIZER = "word_bpe_49k.json"


def word_tokenizer_path() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


_FINAL_STOPS = byte_set(".,;:!?")
_LETTERS_AND_DIGITS = ~PUNCTUATION & (np.arange(256) < 128)


def _words(data: np.ndarray, offsets: np.ndarray) -> Pieces:
    final = _FINAL_STOPS[data]
    final[:1] = False
    final[1:] &= _LETTERS_AND_DIGITS[data[:-1]]
    final[:-1] &= WHITE_SPACE[data[1:]]
    final[offsets[:-1][offsets[:-1] < len(data)]] = False
    return Pieces(data, offsets, WHITE_SPACE, fold_case=True, breaks=final)


class WordEncoder:
    """Encodes slices of texts; keeps the ids of words seen before, up to ``max_known`` of them."""

    #: A character that is a token of its own, and what stands between words that are encoded together.
    mark, border = "\x01", " \x01 "
    split = staticmethod(_words)

    def __init__(self, path: str, max_known: int = 500_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._mark_id = self._tokenizer.encode(self.mark, add_special_tokens=False).ids[0]
        self._max_known = max_known
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        lengths, ids = self._encode_words(words)
        every = np.concatenate([self._hashes, hashes])
        starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        order = np.argsort(every, kind="stable")
        self._hashes, self._starts = every[order], starts[order]
        self._lengths = np.concatenate([self._lengths, lengths])[order]
        self._ids = np.concatenate([self._ids, ids])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids per word and all ids in a row; words go to the tokenizer by the hundred, with a mark between them."""
        if any(self.mark in w for w in words):
            encoded = self._encode_texts(words, 4000)
            return np.array([len(x) for x in encoded]), np.concatenate(encoded)
        ids = np.concatenate(self._encode_texts([self.border.join([*words[i : i + 200], ""]) for i in range(0, len(words), 200)], 20))
        marks = np.flatnonzero(ids == self._mark_id)
        return np.diff(np.append(-1, marks)) - 1, np.delete(ids, marks)

    def _encode_texts(self, texts: list[str], at_once: int) -> list[np.ndarray]:
        """The ids of each text. The tokenizer's own results take a hundred times the room of the ids, so few exist at once."""
        parts = (self._tokenizer.encode_batch_fast(texts[i : i + at_once], add_special_tokens=False) for i in range(0, len(texts), at_once))
        return [np.array(x.ids, np.uint32) for part in parts for x in part]

    def _look_up(self, data: np.ndarray, words: Pieces) -> np.ndarray:
        """The place of each word among the known ones, after learning the new ones."""
        distinct, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self._hashes) > self._max_known:
            self._forget()
        at = np.searchsorted(self._hashes, distinct)
        new = np.append(self._hashes, np.uint64(0))[at] != distinct
        new |= at == len(self._hashes)
        if new.any():
            body = data.tobytes()
            self._learn(distinct[new], [body[words.starts[i] : words.ends[i]].decode() for i in first[new]])
        return np.searchsorted(self._hashes, distinct)[which]

    def count(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """How many ids each text of a slice has."""
        words = self.split(data, offsets)
        known = self._look_up(data, words)
        sums = np.append(0, np.cumsum(self._lengths[known]))
        return np.diff(sums[words.first_of_row]).astype(np.int64)

    def encode(self, offsets: np.ndarray, data: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a slice's texts in a row, ``end_id`` after each text, and the border of each text."""
        words = self.split(data, offsets)
        known = self._look_up(data, words)
        lengths = self._lengths[known]
        at = np.cumsum(lengths) - lengths + words.row  # each text before adds its end id
        total = int(lengths.sum())
        source = np.repeat(self._starts[known] - (np.cumsum(lengths) - lengths), lengths) + np.arange(total)
        target = np.repeat(at - (np.cumsum(lengths) - lengths), lengths) + np.arange(total)
        ids = np.full(total + len(offsets) - 1, end_id, dtype=np.uint32)
        ids[target] = self._ids[source]
        sums = np.append(0, np.cumsum(lengths))[words.first_of_row]
        return ids, sums + np.arange(len(offsets))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process; it keeps the words it knows from task to task."""
    return WordEncoder(path)
