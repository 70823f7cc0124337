"""Token ids of whole texts, each distinct word encoded once per worker."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import numpy as np

from cohortkit.llm.arrays import gather

# Byte-pair tokenizers start a new piece at every space that a visible character follows.
_BEFORE_WORD = re.compile(r" (?=\S)")
_LOOSE_SPACE = re.compile(r" (?:\s|$)")


def spaced_parts(text: str) -> list[str]:
    """``text`` cut at each space that starts a word; those spaces themselves are left out.

    The pieces of a byte-pair tokenizer never reach over such a cut, so the parts (all but
    the first with their space put back) can be encoded one by one.
    """
    return (_BEFORE_WORD.split(text) if _LOOSE_SPACE.search(text) else text.split(" "))


class WordIds:
    """Encodes texts through a table of words that grows up to ``most`` entries.

    ``encode`` takes a list of strings and returns their ids end to end and the number of
    ids of each. A full table is emptied and filled anew, so memory stays bounded and no
    word is left out.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 most: int = 400_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _learn(self, parts: list[str]) -> None:
        ids, lengths = self.encode([x[1:] if x[:1] == " " else " " + x for x in parts])
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.starts = np.concatenate([self.starts, starts])
        self.lengths = np.concatenate([self.lengths, lengths])

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start (one more entry)."""
        parts = []
        for text in texts:
            first, *rest = spaced_parts(text)
            # Only the first part has no space before it. No other begins with one, so a space
            # here tells it apart.
            parts.append([" " + first, *rest])
        if len(self.known) > self.most:
            self._clear()
        if new := list(set(chain.from_iterable(parts)).difference(self.known)):
            self._learn(new)
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        rows = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64,
                           int(counts.sum()))
        lengths = self.lengths[rows]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[gather(self.starts[rows], lengths)], offsets[bounds]
