"""Words of whole columns of texts as numpy arrays: spans, hashes and hashes of word windows."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word is a run of ASCII letters and digits and of any characters beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_bytes = np.arange(256)
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
IN_WORD = np.array([bool(WORD.match(bytes([b]))) for b in LOWER])
_KEPT = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, with eight bytes to spare, and the texts' offsets.
    Null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    out = np.zeros(at[-1] - at[0] + 8, np.uint8)
    if data is not None:
        out[:-8] = np.frombuffer(data, np.uint8)[at[0]:at[-1]]
    return out, at - at[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value's entropy over all of its bits."""
    h = (h ^ h >> np.uint64(32)) * _ODD
    h = (h ^ h >> np.uint64(29)) * _ODD
    return h ^ h >> np.uint64(32)


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, eight bytes a step. ``data`` has eight bytes to spare."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    out = lengths.astype(np.uint64)
    left, at, rows = lengths, starts, None
    while len(left):
        block = eight[at] & _KEPT[np.minimum(left, 8)]
        if rows is None:
            out = mixed(out * _ODD ^ block)
            rows = np.flatnonzero(left > 8)
            left, at = left[rows] - 8, at[rows] + 8
        else:
            out[rows] = mixed(out[rows] * _ODD ^ block)
            more = left > 8
            rows, left, at = rows[more], left[more] - 8, at[more] + 8
    return out


@dataclass
class Words:
    """All words of a column of texts. ``first[t]`` is the number of words before text t."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, offsets = text_bytes(texts)
        data = LOWER[data]
        inside = IN_WORD[data]
        inside[-8:] = False
        before = np.zeros(len(inside), bool)
        before[1:] = inside[:-1]
        before[offsets[:-1]] = False  # a word ends with its text
        starts = np.flatnonzero(inside & ~before)
        after = np.zeros(len(inside), bool)
        after[:-1] = inside[1:]
        after[offsets[offsets > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        return cls(data, offsets, np.searchsorted(starts, offsets), span_hashes(data, starts, ends - starts))

    def texts_of(self, text: int) -> list[bytes]:
        return WORD.findall(self.data[self.offsets[text]:self.offsets[text + 1]].tobytes())

    def window_minima(self, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all windows of ``window`` words within one text, and the least hash among
        each window's runs of ``gram`` words."""
        n = len(self.hashes)
        if n < window:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        grams = self.hashes[:n - gram + 1].copy()
        for j in range(1, gram):
            grams *= _ODD
            grams += self.hashes[j:n - gram + 1 + j]
        grams = mixed(grams)
        least = grams[:n - window + 1].copy()
        for j in range(1, window - gram + 1):
            np.minimum(least, grams[j:n - window + 1 + j], out=least)
        crosses = np.zeros(n + 1, np.int8)
        crosses[self.first[1:-1]] = 1  # windows that reach over a text's first word
        reach = np.concatenate([[0], np.cumsum(crosses, dtype=np.int64)])
        starts = np.arange(n - window + 1)
        whole = reach[starts + window] == reach[starts + 1]
        return starts[whole], least[whole]
