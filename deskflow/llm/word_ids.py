"""Token ids of texts put together from the ids of their space-separated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class WordIds(dict):
    """Ids of words, encoded on first use: ``words[w]`` is their little-endian 32-bit form.

    Tokenizers that never merge across the start of a word give a text the ids of its words one
    after the other, and most words of a corpus repeat. A full table is set aside and a new one
    begun, to which words move as they occur again; the next time it is dropped. That bounds the
    memory, keeps frequent words and changes no result.
    """

    def __init__(self, encode: Callable[[str], list[int]], most: int = 100_000):
        super().__init__()
        self.encode, self.most, self.older = encode, most, {}

    def make_room(self, words: int = 1) -> None:
        if len(self) + words > self.most:
            self.older = dict(self)
            self.clear()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            self.make_room()
            ids = np.array(self.encode(word), "<u4").tobytes()
        self[word] = ids
        return ids
