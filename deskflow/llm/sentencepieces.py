"""SentencePiece encoding that keeps each piece's place in the source text, and decoding.

SentencePiece normalises a text before it cuts it into pieces: the longest prefix found in the
model's compiled character map is replaced, white space is trimmed and marked. ``Normalizer``
does the same and notes for every normalised byte the source byte it comes from. Pieces lie end
to end in the normalised text, so their lengths and these notes give each piece's source span.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

from deskflow.llm.rows import pieces, read
from deskflow.llm.word_ids import WordIds

MARK = "▁"  # stands for a space in pieces
_MARK = MARK.encode()
OUTPUT = (StructField("n_tokens", IntegerType()), StructField("ids", BinaryType()),
          StructField("offsets", BinaryType()), StructField("decoded", StringType()))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protocol buffer message's fields."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (message[at] & 127) << shift
            shift += 7
            at += 1
            if message[at - 1] < 128:
                return value, at

    at = 0
    while at < len(message):
        key, at = varint(at)
        if key & 7 == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
            value, at = message[at:at + size], at + size
        yield key >> 3, value


class CharacterMap:
    """Replacements of a compiled character map: a double-array trie over source prefixes whose
    values point into a list of zero-terminated replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest prefix of ``text[at:]`` in the map."""
        units, found = self.units, None
        node = (units[0] >> 10) << ((units[0] & 512) >> 6)
        for i in range(at, len(text)):
            node ^= text[i]
            unit = units[node] if node < len(units) else 0
            if unit & 0x800000FF != text[i]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit & 256:
                found = i + 1 - at, units[node] & 0x7FFFFFFF
        return found and (found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])])


@dataclass
class Normalizer:
    """A model's normalisation, with the source position of every normalised byte."""

    character_map: CharacterMap | None = None
    add_dummy_prefix: bool = True
    remove_extra_whitespaces: bool = True
    escape_whitespaces: bool = True
    space_as_suffix: bool = False

    @classmethod
    def of_model(cls, model: bytes) -> Normalizer:
        parts = dict(_fields(model))
        spec, trainer = dict(_fields(parts.get(3, b""))), dict(_fields(parts.get(2, b"")))
        return cls(CharacterMap(spec[2]) if spec.get(2) else None, bool(spec.get(3, 1)), bool(spec.get(4, 1)),
                   bool(spec.get(5, 1)), bool(trainer.get(24, 0)))

    @property
    def keeps_text(self) -> bool:
        """Only marks spaces and puts one in front."""
        return (self.character_map is None and self.add_dummy_prefix and self.escape_whitespaces
                and not self.remove_extra_whitespaces and not self.space_as_suffix)

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and where in ``text`` each of its bytes and its end come from."""
        if not text:
            return b"", np.zeros(1, np.int32)
        if self.keeps_text:
            widths = np.where(np.frombuffer(text, np.uint8) == 32, 3, 1)
            source = np.repeat(np.arange(len(text), dtype=np.int32), widths)
            return _MARK + text.replace(b" ", _MARK), np.concatenate([np.zeros(3, np.int32), source, np.array([len(text)], np.int32)])
        return self._by_prefix(text)

    def _step(self, text: bytes, at: int) -> tuple[int, bytes]:
        found = self.character_map and self.character_map.longest(text, at)
        if found:
            return found
        size = 1 if text[at] < 0xC0 else 2 if text[at] < 0xE0 else 3 if text[at] < 0xF0 else 4
        return size, text[at:at + size]

    def _by_prefix(self, text: bytes) -> tuple[bytes, np.ndarray]:
        space = _MARK if self.escape_whitespaces else b" "
        out, source, at = bytearray(), [], 0

        def put(piece: bytes) -> None:
            out.extend(piece)
            source.extend([at] * len(piece))

        if self.remove_extra_whitespaces:
            while at < len(text) and (step := self._step(text, at))[1] == b" ":
                at += step[0]
            if at == len(text):
                return b"", np.zeros(1, np.int32)
        if self.add_dummy_prefix and not self.space_as_suffix:
            put(space)
        after_space = self.remove_extra_whitespaces
        while at < len(text):
            size, piece = self._step(text, at)
            if after_space:
                piece = piece.lstrip(b" ")
            if piece:
                put(piece.replace(b" ", space))
                after_space = self.remove_extra_whitespaces and piece.endswith(b" ")
            at += size
        if self.remove_extra_whitespaces:
            while out.endswith(space):
                at = source[len(out) - len(space)]
                del out[-len(space):], source[-len(space):]
        if self.add_dummy_prefix and self.space_as_suffix:
            put(space)
        return bytes(out), np.array([*source, at], np.int32)


class Encoder:
    """Encodes with a model's own library and projects the pieces onto the source bytes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalizer = Normalizer.of_model(model)
        size = self.library.vocab_size()
        spelled = [self.library.id_to_piece(i) for i in range(size)]
        self.widths = np.array([0 if self.library.is_control(i) else 1 if self.library.is_byte(i) else len(p.encode())
                                for i, p in enumerate(spelled)], np.int64)
        # Pieces that hold a space mark only in front can't reach from one word into the next.
        by_word = self.normalizer.keeps_text and not any(MARK in p.lstrip(MARK) for p in spelled)
        self.words = WordIds(self.library.encode) if by_word else None

    def ids(self, text: str) -> np.ndarray:
        if self.words is None or not text:
            return np.array(self.library.encode(text), np.uint32)
        if MARK in text or "  " in text or text[0] == " " or text[-1] == " ":
            # A word takes all space marks in front of it, of which the library adds one itself.
            words = [w.replace(MARK, " ")[1:] for w in re.findall(f"{MARK}+[^{MARK}]*", MARK + text.replace(" ", MARK))]
        else:
            words = text.split(" ")
        words = [self.words[w] if w else self._mark for w in words]
        return np.frombuffer(b"".join(words), "<u4")

    @property
    def _mark(self) -> bytes:
        """A lone space mark, which the library gives for no text: it adds none to an empty one."""
        return np.array([self.library.piece_to_id(MARK)], "<u4").tobytes()

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and the source byte at which each piece begins and the last one ends."""
        ids = self.ids(text)
        _, source = self.normalizer(text.encode("utf-8", "surrogatepass"))
        widths = self.widths[ids]
        if (ids == self.library.unk_id()).any():
            widths = np.array([len(p.encode()) for p in self.library.encode(text, out_type=str)], np.int64)
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(widths)])
        if ends[-1] != len(source) - 1:
            raise ValueError(f"pieces cover {ends[-1]} of {len(source) - 1} normalised bytes")
        return ids, source[ends]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that known words stay known."""
    return Encoder(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default that of ``piece_bpe_32k.model`` in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_texts(documents: DataFrame, model: bytes, text_col: str = "text", begin: bool = True, end: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Adds to the rows ``n_tokens``; ``ids``, the token ids as little-endian unsigned 32-bit
    integers, with the begin and end ids unless told otherwise; ``offsets``, one more little-endian
    signed 32-bit integers: token i comes from bytes ``offsets[i]`` to ``offsets[i + 1]`` of the
    UTF-8 text; and ``decoded``. A null text is encoded like an empty one. Columns of these four
    names are replaced; rows are independent of each other.
    """
    new = {f.name for f in OUTPUT}
    kept = [f for f in documents.schema if f.name not in new or f.name == text_col]
    schema = StructType([*kept, *OUTPUT])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        library = encoder.library
        first, last = [library.bos_id()] * begin, [library.eos_id()] * end
        for batch in pieces(batches, text_col, 2 << 20):
            rows = []
            for text in batch.column(text_col).to_pylist():
                ids, offsets = encoder(text or "")
                ids = np.concatenate([first, ids, last]).astype("<u4")
                offsets = np.concatenate([offsets[:1]] * begin + [offsets] + [offsets[-1:]] * end).astype("<i4")
                rows.append((len(ids), ids.tobytes(), offsets.tobytes(), library.decode(ids.tolist())))
            columns = [batch.column(f.name) for f in kept]
            columns += [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(encode, schema)


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts and checksums of every document's ids and decoded text."""
    tokens = encode_texts(read(spark, tables_dir, "documents").select("doc_id", "text"), read_model(model_path))
    return tokens.select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
