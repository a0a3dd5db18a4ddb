"""Language identification of whole texts, with spans of mixed-language text.

A model holds, for each language, how likely letter trigrams are in its words and which scripts
it is written in. A word's script leaves the languages written in it; the word's trigrams score
these. Viterbi decoding over a text's words, with a penalty for every switch, gives each word a
language, so that single odd words don't break a span.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from deskflow.llm.rows import pieces, read

UNKNOWN = "und"
BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
# Blocks of letters, by their first code point; what lies between two starts belongs to the first.
SCRIPTS = {
    "latin": (0x0, 0x1E00, 0x2C60, 0xA720, 0xAB30, 0xFB00, 0xFF21), "greek": (0x370, 0x1F00), "cyrillic": (0x400, 0x1C80, 0xA640),
    "armenian": (0x530,), "hebrew": (0x590, 0xFB1D), "arabic": (0x600, 0xFB50), "devanagari": (0x900,), "bengali": (0x980,),
    "gurmukhi": (0xA00,), "gujarati": (0xA80,), "tamil": (0xB80,), "telugu": (0xC00,), "kannada": (0xC80,), "malayalam": (0xD00,),
    "thai": (0xE00,), "lao": (0xE80,), "tibetan": (0xF00,), "georgian": (0x10A0,), "ethiopic": (0x1200,), "khmer": (0x1780,),
    "hangul": (0x1100, 0x3130, 0xAC00), "kana": (0x3040, 0xFF66), "han": (0x3100, 0x3400, 0xF900, 0x20000), "other": (0x13A0, 0x1D00, 0x2E80, 0xA000, 0xA4D0, 0x10000),
}
_STARTS = sorted((start, i) for i, starts in enumerate(SCRIPTS.values()) for start in starts)
_START_AT, _SCRIPT_OF = (np.array(x) for x in zip(*_STARTS))
SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("lang", StringType())]))


@cache
def _letters() -> np.ndarray:
    """By code point: 2 for letters, 1 for marks that stand on them, else 0."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.uint8)


@dataclass
class LetterWords:
    """Words (runs of letters and their marks) of several texts, and their letter trigrams."""

    first: np.ndarray  # words before each text
    starts: np.ndarray  # of each word, in characters from its text's start
    lengths: np.ndarray
    scripts: np.ndarray
    trigrams: np.ndarray  # of all words, one for each letter: it and its neighbours in the word
    trigram_at: np.ndarray  # first one of each word

    @classmethod
    def of(cls, texts: list[str | None]) -> LetterWords:
        text_at = np.cumsum([0, *[len(t or "") + 1 for t in texts]])
        joined = "\n".join([t or "" for t in texts]) + "\n"
        points = np.frombuffer(joined.lower().encode("utf-32-le", "replace"), np.uint32)
        if len(points) != text_at[-1]:  # a few capitals have longer small forms
            points = np.frombuffer("".join([c if len(c) == 1 else x for x, c in zip(joined, map(str.lower, joined))]).encode("utf-32-le", "replace"), np.uint32)
        inside = _letters()[points] > 0
        edge = np.diff(inside.view(np.int8), prepend=0)
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        real = np.add.reduceat(_letters()[points] == 2, starts, dtype=np.int64) > 0 if len(starts) else np.zeros(0, bool)
        c = np.where(inside, points, 0).astype(np.uint32)
        codes = c * np.uint32(0x9E3779B1)
        codes[1:] += c[:-1] * np.uint32(0x85EBCA6B)
        codes[:-1] += c[1:] * np.uint32(0xC2B2AE35)
        at = np.flatnonzero(inside)
        trigrams = (codes[at] ^ codes[at] >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
        lengths = ends - starts
        if not real.all():  # marks without a letter are no words
            trigrams = trigrams[np.repeat(real, lengths)]
            starts, lengths = starts[real], lengths[real]
        text = np.searchsorted(text_at, starts, "right") - 1
        scripts = _SCRIPT_OF[np.searchsorted(_START_AT, points[starts], "right") - 1]
        return cls(np.searchsorted(starts, text_at), starts - text_at[text], lengths, scripts, trigrams, np.cumsum(lengths) - lengths)


@dataclass
class LanguageModel:
    """``scores[l, b]``: log probability of trigram bucket b in language l against its mean over
    the languages; ``written[s, l]``: whether language l is written in script s."""

    languages: list[str]
    scores: np.ndarray
    written: np.ndarray

    def words(self, words: LetterWords) -> np.ndarray:
        """Score of each word (rows) in each language; languages of other scripts are far below."""
        out = np.empty((len(words.lengths), len(self.languages)), np.float32)
        if len(out):
            for i, scores in enumerate(self.scores):
                out[:, i] = np.add.reduceat(scores[words.trigrams], words.trigram_at)
            known = self.written.any(axis=1)[words.scripts]
            out[known] -= np.where(self.written[words.scripts[known]], 0, 1e3).astype(np.float32)
        return out

    def label(self, words: LetterWords, penalty: float) -> np.ndarray:
        """Language number of each word: the best path through each text's words, all texts of the
        batch a step at a time."""
        emitted = self.words(words)
        counts = np.diff(words.first)
        order = np.argsort(-counts, kind="stable")
        first, alive = words.first[:-1][order], np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), "left")
        back = np.zeros(emitted.shape, np.uint8 if len(self.languages) < 256 else np.uint16)
        own = np.arange(len(self.languages))
        total = np.zeros((len(order), len(own)), np.float32)
        for step, n in enumerate(alive.tolist()):
            now, at = total[:n], first[:n] + step
            best = now.argmax(axis=1)
            switch = now[np.arange(n), best][:, None] - penalty
            back[at] = np.where(now >= switch, own, best[:, None])
            now = np.maximum(now, switch) + emitted[at]
            total[:n] = now - now.max(axis=1, keepdims=True)
        labels = np.zeros(len(emitted), np.int64)
        state = total.argmax(axis=1)
        for step in range(len(alive) - 1, -1, -1):
            at = first[:alive[step]] + step
            labels[at] = state[:alive[step]]
            state[:alive[step]] = back[at, state[:alive[step]]]
        return labels


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the trigrams and scripts of all labelled texts. Rows with a null text or language are
    left out. The model's size is bounded by the number of languages times ``BUCKETS``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in pieces(batches, text_col):
            langs = np.array(batch.column(lang_col).to_pylist(), object)
            texts = np.array(batch.column(text_col).to_pylist(), object)
            for lang in set(langs):
                words = LetterWords.of(texts[langs == lang].tolist())
                own = counts.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                own[:BUCKETS] += np.bincount(words.trigrams, minlength=BUCKETS)
                own[BUCKETS:] += np.bincount(words.scripts, words.lengths, minlength=len(SCRIPTS)).astype(np.int64)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(own[seen])], names=["lang", "feature", "n"])

    rows = labelled.select(text_col, lang_col).dropna().mapInArrow(count, "lang string, feature int, n bigint")
    found = rows.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    langs = found["lang"].to_numpy()
    languages = sorted(set(langs))
    table = np.zeros((len(languages), BUCKETS + len(SCRIPTS)))
    table[np.searchsorted(languages, langs), found["feature"].to_numpy()] = found["n"].to_numpy()
    trigrams, scripts = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:]
    logs = np.log(trigrams / trigrams.sum(axis=1, keepdims=True)) if languages else trigrams
    written = scripts.T >= 0.01 * scripts.sum(axis=1)
    return LanguageModel(languages, (logs - logs.mean(axis=0, keepdims=True)).astype(np.float32) if languages else logs, written & (scripts.T > 0))


def identify(documents: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = SWITCH_PENALTY,
             keep_text: bool = False) -> DataFrame:
    """Label every text with the language that most of its letters are in.

    Replaces the text (or, with ``keep_text``, completes the row) by ``lang_pred``, ``score`` (that language's share of the letters) and
    ``lang_spans``: runs of words of one language with their first character and end. A text that
    is null or has no letters gets ``und``, score 0 and no spans; so does every text if the model
    knows no language. Of languages with equal shares, the first by name counts. Other columns
    stay, unless they have one of the new names.
    """
    new = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("lang_spans", SPANS)]
    kept = [f for f in documents.schema if f.name not in {n.name for n in new} and (keep_text or f.name != text_col)]
    schema = StructType([*kept, *new])
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in pieces(batches, text_col):
            n = batch.num_rows
            words = LetterWords.of(batch.column(text_col).to_pylist())
            if not model.languages:
                words = LetterWords.of([None] * n)
            labels = model.label(words, penalty) if model.languages else np.zeros(0, np.int64)
            text = np.repeat(np.arange(n), np.diff(words.first)[:n])
            letters = np.bincount(text * len(names) + labels, words.lengths, n * len(names)).reshape(n, -1)
            best, total = letters.argmax(axis=1), letters.sum(axis=1)
            best[total == 0] = len(names) - 1
            share = letters[np.arange(n), best] / np.maximum(total, 1)
            # A span begins at a text's first word and wherever the language changes.
            begins = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
            closes = np.append(begins[1:], len(text))[:len(begins)] - 1
            spans = pa.StructArray.from_arrays([pa.array(words.starts[begins], pa.int32()), pa.array((words.starts + words.lengths)[closes], pa.int32()),
                                                pa.array(names[labels[begins]], pa.string())], fields=list(span))
            offsets = pa.array(np.searchsorted(text[begins], np.arange(n + 1)), pa.int32())
            columns = [batch.column(f.name) for f in kept]
            columns += [pa.array(names[best], pa.string()), pa.array(share), pa.ListArray.from_arrays(offsets, spans)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    columns = dict.fromkeys([*[f.name for f in kept], text_col])
    return documents.select(*[f"`{c}`" for c in columns]).mapInArrow(label, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document. A quarter of the documents, chosen by a checksum of
    the id, is held out of the training and marked, so that accuracy can be measured on it."""
    documents = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(documents.where(F.coalesce(~held_out, F.lit(True))))
    found = identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
