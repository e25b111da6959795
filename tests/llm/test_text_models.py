"""Tokenizers against the public libraries, toxicity on held-out documents. Texts are made up for the tests."""

import os
import random
import zlib

import pytest
import tiktoken
import tokenizers as hf

from ridestream.llm import byte_bpe, token_counts, toxicity
from tests.llm.conftest import ODD_TEXTS

PARTS = ["a", "b", "the", "ing", " ", "  ", "\n", "\t", "'s", "é", "ß", "漢", "🎉", "1", "23", ".", "!!", "\x1c", "\x85",
         "\xa0", "​", "　", "A", "zq", "xx", "_", "²", "́", "'ll", "\r\n"]


def _texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(14))) for _ in range(n)]


def test_byte_bpe_equals_the_library(tokenizers):
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken")))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=encoder.transducer.ranks, special_tokens={})
    for text in [*_texts(3000, 1), "a" * 5000, "<|endoftext|>"]:
        tokens = encoder.encode(text)
        assert tokens == library.encode_ordinary(text), text
        assert "".join(encoder.decode(tokens)) == text


def test_byte_bpe_reads_the_beginnings_of_parts_once(tokenizers, monkeypatch):
    words = [f"zqxantion{end}" for end in "abcdefghijklmnopqrstuvwxyz"]
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    encoder, read = byte_bpe.Encoder(ranks), []
    go_on = encoder.transducer._read
    monkeypatch.setattr(encoder.transducer, "_read", lambda at, data, ends: read.append(len(data)) or go_on(at, data, ends))
    tokens = encoder.encode(" ".join(["a", *words]))
    assert "".join(encoder.decode(tokens)) == " ".join(["a", *words])
    assert sum(read) == byte_bpe.BEGINNING + sum(len(" " + word) - byte_bpe.BEGINNING for word in words)


def test_byte_bpe_forgets_without_other_results(tokenizers, monkeypatch):
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    texts = [*_texts(500, 3), "zqx ab" * 900, "x" * 9000]
    expected = [byte_bpe.Encoder(ranks).encode(text) for text in texts[-3:]]
    for name in ("MAX_STATES", "MAX_MOVES", "MEMO_WORDS", "MEMO_PARTS"):
        monkeypatch.setattr(byte_bpe, name, 5)
    encoder = byte_bpe.Encoder(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=encoder.transducer.ranks, special_tokens={})
    got = [encoder.encode(text) for text in texts]
    assert got == [library.encode_ordinary(text) for text in texts] and got[-3:] == expected


def test_round_trip_of_odd_rows(tokenizers, documents):
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    got = {r.doc_id: r for r in byte_bpe.round_trip(documents(ODD_TEXTS), ranks).collect()}
    assert [got[i].n_tokens for i in range(3)][:2] == [0, 0] and got[4].ids_sha256 == got[5].ids_sha256
    assert got[0].decoded_sha256 == got[1].decoded_sha256


def test_token_counts_equal_the_library(tokenizers, documents):
    vocabulary = token_counts.read_vocabulary(os.path.join(tokenizers, "piece_bpe_32k.model"))
    counter = token_counts.Counter(vocabulary)
    bytes_ = [(f"<0x{i:02X}>", -2e9) for i in range(256)]
    library = hf.Tokenizer(hf.models.Unigram([("<unk>", -1e9), *vocabulary, *bytes_], unk_id=0, byte_fallback=True))
    for text in _texts(3000, 2):
        assert counter.count(text) == len(library.encode("▁" + text.replace(" ", "▁")).ids) * bool(text), text
    assert token_counts.count_tokens(documents(ODD_TEXTS), vocabulary).count() == len(ODD_TEXTS)


@pytest.fixture(scope="module")
def scorer(documents, spark):
    """Learned from made-up sentences, some with one of three insults."""
    rng = random.Random(6)
    plain = "the river runs past old mills and green fields while people walk home in light rain".split()
    texts, labels = [], []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(20)]
        if i % 4 == 0:
            words[rng.randrange(20)] = rng.choice(["idiot", "moron", "scum"])
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    docs = documents(texts)
    return toxicity.train(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")), docs, dict(labels)


def test_toxicity_of_held_out_documents(scorer):
    model, docs, labels = scorer
    rows = toxicity.score(docs, model).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.predicted == labels[r.doc_id] for r in held) >= 0.95 * len(held)


def test_disguised_words_are_restored(scorer):
    model = scorer[0]
    for word in ("idiooot", "i.d.i.o.t", "m0r0n", "$cum", "scum***"):
        assert model.scores([f"you {word} walk home"])[0] > 0.5, word
    assert model.scores(["you i d i o t walk home"])[0] > 0.5
    assert (model.scores(["", None, "the old river", "call 555 0199 in 2024"]) < 0.5).all()


def test_words_written_apart_are_told_from_their_neighbours(scorer):
    model = scorer[0]
    for insult in ("a i d i o t", "o l d m o r o n", "i\nd\ni\no\nt", "a s c u u u m", "old/m0r0n", "x" * 30 + "." + "y" * 30 + ".m0r0n"):
        assert model.scores([f"you are {insult} walk home"])[0] > 0.5, insult
    assert model.scores(["you a b c d e walk r i v e r home"])[0] < 0.5


def test_nothing_is_learned_without_labels(documents, spark):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.clean_documents(documents(ODD_TEXTS), labels).count() == len(ODD_TEXTS)
