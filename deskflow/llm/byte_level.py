"""Ids of whole texts by byte-level tokenizers of the tokenizers library."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from tokenizers import pre_tokenizers

from deskflow.llm.word_ids import WordIds

UNKNOWN, LETTER, NUMBER, MARK, APOSTROPHE, SPACE, BREAK = range(7)
_LONG = 256


def character_classes() -> np.ndarray:
    """Class of each UTF-16 unit. Characters that newer Unicode versions added or moved, and those of
    two units, are unknown, since the library may see them otherwise."""
    old, kinds = unicodedata.ucd_3_2_0, {"L": LETTER, "N": NUMBER, "P": MARK, "S": MARK, "M": MARK}
    found = [(old.category(c)[0], unicodedata.category(c)[0]) for c in map(chr, range(1 << 16))]
    classes = np.array([kinds.get(a, UNKNOWN) if a == b else UNKNOWN for a, b in found], np.uint8)
    classes[[ord(c) for c in "\t\n\v\f\r"]] = BREAK
    classes[[ord("'"), ord(" ")]] = APOSTROPHE, SPACE
    return classes


def _starts_word(before: int, own: int, after: int) -> bool:
    """Whether the pattern of byte-level tokenizers surely starts a new match at a character.

    The last of several white characters before a word stands alone or, if a space, belongs to the
    word. An apostrophe may take letters after it."""
    solid = (LETTER, NUMBER, MARK, APOSTROPHE)
    if own in (SPACE, BREAK):
        return before in solid or after in solid
    if own not in solid or before not in (*solid, BREAK):
        return False
    return before != own and {before, own} != {MARK, APOSTROPHE} and (before, own) != (APOSTROPHE, LETTER)


class Encoder:
    """Ids of whole texts by a tokenizer file's content, without special tokens.

    A byte-level tokenizer that splits by its own pattern never merges across the pattern's matches.
    So texts are cut where a match surely starts, and each distinct word is encoded once.
    """

    def __init__(self, tokenizer: str):
        self.library = library = tokenizers.Tokenizer.from_str(tokenizer)
        self.size = library.get_vocab_size()
        splits, self.line_end = library.pre_tokenizer, self._encode("\n")
        self.by_word = (isinstance(splits, pre_tokenizers.ByteLevel) and splits.use_regex and not splits.add_prefix_space
                        and library.normalizer is None and library.truncation is None and library.padding is None and len(self.line_end) == 1)
        self.added = [t.content for t in library.get_added_tokens_decoder().values()]
        self.words = WordIds(self._encode, most=600_000)
        # The same model for words that are one match each, a line for each word.
        self.lines = tokenizers.Tokenizer.from_str(tokenizer)
        self.lines.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split("\n", "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.classes = character_classes()
        self.widths = np.repeat(np.array([1, 2, 3, 2, 3], np.uint8), [0x80, 0x780, 0xD000, 0x800, 0x2000])  # in UTF-8
        self.starts = np.array([_starts_word(i >> 6, i >> 3 & 7, i & 7) for i in range(512)])

    def _encode(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words that are made of letters after at most one space, or of spaces."""
        groups = [words[i:i + 64] for i in range(0, len(words), 64)]
        for some, encoding in zip(groups, self.lines.encode_batch_fast(["\n".join([*g, ""]) for g in groups], add_special_tokens=False)):
            ids = np.array(encoding.ids, "<u4")
            ends, flat = (4 * np.flatnonzero(ids == self.line_end[0])).tolist(), ids.tobytes()
            self.words.update(zip(some, [flat[a:b] for a, b in zip([0, *[e + 4 for e in ends]], ends)], strict=True))

    def _cut(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """The words of all texts, with a word of its own after each text; which of them ``_learn``
        takes; and the places of the words after the texts."""
        units = [t.encode("utf-16-le") for t in texts]
        ends = np.cumsum([len(u) // 2 + 1 for u in units]) - 1
        chars = np.frombuffer(b"\0\0".join([*units, b""]), "<u2")
        classes = self.classes[chars]
        classes[ends] = UNKNOWN
        joined = "\0".join([*texts, ""])
        if any(a in joined for a in self.added):  # the library looks for these first, so such a text is one word
            for text, start, end in zip(texts, [0, *(ends + 1).tolist()], ends.tolist()):
                if any(a in text for a in self.added):
                    classes[start:end] = UNKNOWN
        around = classes.astype(np.uint16) << 3
        around[1:] |= classes[:-1].astype(np.uint16) << 6
        around[:-1] |= classes[1:]
        starts = self.starts[around]
        starts[0] = starts[ends] = starts[ends[:-1] + 1] = True
        at, flat = np.flatnonzero(starts), joined.encode()
        places = at if len(flat) == len(chars) else (np.cumsum(self.widths[chars], dtype=np.int64) - self.widths[chars])[at]
        words = pa.StringArray.from_buffers(len(at), pa.py_buffer(np.append(places, len(flat)).astype(np.int32)), pa.py_buffer(flat))
        simple = ~np.logical_or.reduceat((classes != LETTER) & (classes != SPACE), at)
        return words.dictionary_encode(), simple, np.searchsorted(at, ends)

    def __call__(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the place after each text's last id."""
        if not self.by_word or not texts:
            ids = [np.array([*self._encode(t), end_id], "<u4") for t in texts]
            return np.concatenate([np.zeros(0, "<u4"), *ids]), np.cumsum([len(i) for i in ids], dtype=np.int64)
        words, simple, ends = self._cut(texts)
        codes, distinct = words.indices.to_numpy().astype(np.int64), words.dictionary.to_numpy(zero_copy_only=False)
        learnt = np.zeros(len(distinct), bool)
        learnt[codes] = simple
        new = set(distinct[learnt].tolist()).difference(self.words)
        self.words.make_room(len(new))
        self._learn(list(new.difference(self.words.older)))
        known = [*map(self.words.__getitem__, distinct.tolist()), np.array([end_id], "<u4").tobytes()]
        for word in words.dictionary.filter(pc.greater(pc.binary_length(words.dictionary), _LONG)).to_pylist():
            self.words.pop(word, None)  # long ones hardly repeat and would fill the memory
        codes[ends] = len(distinct)
        widths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        n = widths[codes]
        stops = np.cumsum(n)
        places = np.repeat((np.cumsum(widths) - widths)[codes] - stops + n, n) + np.arange(stops[-1])
        return np.frombuffer(b"".join(known), "<u4")[places], stops[ends]
