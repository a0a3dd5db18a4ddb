"""Token operators: exact agreement with the tokenizers' own libraries, and exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from deskflow.llm import byte_level
from deskflow.llm.sentencepieces import Encoder, Normalizer, encode_texts, read_model
from deskflow.llm.token_archive import compress, read_archive, read_range, read_tokenizer, write_archive
from tests.llm.texts import documents, odd_rows, words

# Made-up fragments that meet the tokenizers' special cases.
PARTS = ["a", "the", " ", "  ", "\n", " \n", "▁", "é", "漢", "\t", "'s", " 's", "!", "x" * 30, "word", " ", "🙂", "\0", "é", "ﬁ", "①", "<|endoftext|>", "12"]


def mixtures(n: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(9))) for _ in range(n)]


def test_pieces_and_spans(spark):
    rows = odd_rows(random.Random(2)) + list(enumerate(mixtures(300)))
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    got = encode_texts(documents(spark, rows, "ids"), read_model()).collect()
    assert len(got) == len(rows)
    for r in got:
        ids, at = np.frombuffer(r.ids, "<u4").tolist(), np.frombuffer(r.offsets, "<i4").tolist()
        assert ids == library.encode(r.text or "", add_bos=True, add_eos=True) and r.decoded == library.decode(ids) and r.n_tokens == len(ids)
        source = (r.text or "").encode()
        assert at[0] == 0 and at[-1] == len(source) and at == sorted(at)
        for i, a, b in zip(ids[1:-1], at[1:], at[2:]):
            if not library.is_byte(i):
                assert source[a:b].decode().replace(" ", "▁") in (library.id_to_piece(i), library.id_to_piece(i)[1:])


@pytest.mark.parametrize("options", [{}, {"add_dummy_prefix": True, "remove_extra_whitespaces": True, "escape_whitespaces": True}])
def test_normaliser_follows_a_compiled_character_map(options):
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", **options)
    normalizer = Normalizer.of_model(library.serialized_model_proto())
    for text in mixtures(1500):
        want, places = library.normalize(text, with_offsets=True)
        got, source = normalizer(text.encode())
        at = np.cumsum([0, *[len(c.encode()) for c in want]])
        assert got.decode() == want and [len(text.encode()[:s].decode()) for s in source[at]] == list(places)


def test_spans_cover_a_text_of_marks():
    ids, at = Encoder(read_model())("▁ a▁")
    assert len(at) == len(ids) + 1 and at[-1] == len("▁ a▁".encode())


def test_byte_level_ids_equal_the_library_if_white_space_merges():
    rng = random.Random(6)
    # Made-up fragments: white space of all kinds, contractions and characters of every class.
    parts = [*PARTS, "\r", "\x1c", "\x85", "\u2028", "\u3000", "'", "'ll", "²", "٣", "-", "×", "ª", "\u0301", "ა", "Ⅷ"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(6000)]
    library = tokenizers.Tokenizer(tokenizers.models.BPE())
    library.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    library.train_from_iterator(texts, tokenizers.trainers.BpeTrainer(
        vocab_size=2000, special_tokens=["<|endoftext|>"], initial_alphabet=tokenizers.pre_tokenizers.ByteLevel.alphabet(), show_progress=False))
    encode = byte_level.Encoder(library.to_str())
    assert encode.by_word
    for some in (texts[:1], texts[1:3000], texts[3000:]):
        ids, ends = encode(some, 7)
        want = [[*library.encode(t, add_special_tokens=False).ids, 7] for t in some]
        assert [i.tolist() for i in np.split(ids, ends[:-1])] == want and ends[-1] == len(ids)


def test_a_word_is_encoded_once_whatever_follows_it():
    encode = byte_level.Encoder(read_tokenizer())
    encode([f"so {word}{mark}" for word in ("été", "hour", "слово") for mark in ("", ",", ".", "!", "\n", ".\nso", " so", "'s", "1")], 0)
    assert {w for w in encode.words if len(w) > 3} == {" été", " hour", " слово"}


@pytest.mark.parametrize("shard_bytes", [1 << 20, 500])
def test_archive_returns_every_id_in_order(spark, tmp_path, shard_bytes):
    rows = [r for r in odd_rows(random.Random(3)) if r[0] != 906] + list(enumerate(mixtures(400))) + [(-5, words(random.Random(4), 200))]
    write_archive(documents(spark, rows, "start"), str(tmp_path / "ids"), read_tokenizer(), shard_bytes=shard_bytes)
    library, start, want = tokenizers.Tokenizer.from_str(read_tokenizer()), 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((i, start, len(ids), ids))
        start += len(ids)
    got = [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in read_archive(spark, str(tmp_path / "ids")).orderBy("start").collect()]
    assert got == want
    every = [i for w in want for i in w[3]]
    for a, b in [(0, 1), (700, 1900), (start - 3, start + 50), (start, start + 9), (5, 5)]:
        found = read_range(spark, str(tmp_path / "ids"), a, b).orderBy("start").collect()
        assert [i for r in found for i in np.frombuffer(r.ids, "<u4").tolist()] == every[a:b] and (not found or found[0].start == a)


def test_archive_of_an_empty_table(spark, tmp_path):
    write_archive(documents(spark, [(1, "a")]).limit(0), str(tmp_path / "ids"), read_tokenizer())
    assert read_archive(spark, str(tmp_path / "ids")).count() == read_range(spark, str(tmp_path / "ids"), 0, 9).count() == 0


def test_grammar_expands_any_slice():
    rng = np.random.default_rng(5)
    ids = np.tile(rng.integers(0, 9, 40), 60)
    ids[rng.integers(0, len(ids), 90)] = 3
    last = np.zeros(len(ids), bool)
    last[[99, 100, 1500, -1]] = True
    grammar, symbols, left = compress(ids, last.copy(), 9, least=4)
    assert len(symbols) < len(ids) / 4 and left.sum() == 4
    assert (grammar.expand(symbols) == ids).all()
    assert np.cumsum(grammar.lengths_of(symbols))[left].tolist() == (np.flatnonzero(last) + 1).tolist()
    for a, b in [(0, 1), (5, 5), (100, 1300), (len(ids) - 2, len(ids))]:
        assert (grammar.slice(symbols, a, b) == ids[a:b]).all()


@pytest.mark.parametrize("first", [9, 70_000])
def test_no_frequent_pair_is_left(first):
    ids = np.random.default_rng(6).integers(0, 3, 5000)
    ids[:600] = 0
    last = np.zeros(len(ids), bool)
    last[[700, -1]] = True
    grammar, symbols, left = compress(ids, last.copy(), first, least=20)
    assert (grammar.expand(symbols) == ids).all()
    pairs = np.stack([symbols[:-1], symbols[1:]])[:, ~left[:-1]]
    assert np.unique(pairs, axis=1, return_counts=True)[1].max() < 20
