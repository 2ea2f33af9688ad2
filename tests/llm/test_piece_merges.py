"""SentencePiece encoding against the library itself. Texts are made up for these tests."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from shelfwright.llm import piece_merges
from shelfwright.llm.piece_merges import PieceMerger, decode_ids, digest_round_trip, encode_texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


def odd_texts():
    rng = random.Random(5)
    alphabet = ["a", "b", "the", "ing", " ", "  ", "\n", "\t", "\r", "▁", "é", "ß", "漢", "字", "かな", "🙂", "\x00", "0", "12", "<s>", "</s>", "<0x0A>", "ﬁ", "​", "́", "َ"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.choice([1, 2, 5, 30, 200]))) for _ in range(1500)]
    letters = "".join(rng.choice("etaoinshrdlu") for _ in range(20_000))
    return ["", " ", "a", *texts, " " * 3001, "\n" * 3001 + "x", "ab" * 5000, letters, "x" + " " * 700 + "y", "漢" * 900]


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("long_word", [4, 256, 100_000])
def test_same_ids_and_texts_as_the_library(path, library, monkeypatch, long_word):
    monkeypatch.setattr(piece_merges, "LONG_WORD", long_word)
    with open(path, "rb") as file:
        machine = PieceMerger(file.read())
    texts = odd_texts()
    for text, ids in zip(texts, machine.encode_all(texts)):
        assert ids_of(ids) == library.encode(text)
        assert machine.decode(ids) == library.decode(library.encode(text))


def test_decodes_any_ids_as_the_library_does(path, library):
    with open(path, "rb") as file:
        machine = PieceMerger(file.read())
    rng = random.Random(6)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(260), rng.randrange(32000), rng.randrange(3), 28705, 259]) for _ in range(rng.randrange(6))]
        assert machine.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_small_batches_and_a_full_cache_change_nothing(path, library, monkeypatch):
    monkeypatch.setattr(piece_merges, "BATCH_LETTERS", 50)
    monkeypatch.setattr(piece_merges, "CACHED_WORDS", 20)
    with open(path, "rb") as file:
        machine = PieceMerger(file.read())
    texts = odd_texts()[:400]
    for start in range(0, 400, 40):
        some = texts[start : start + 40]
        assert [ids_of(ids) for ids in machine.encode_all(some)] == library.encode(some)


def test_tables(spark, path, library):
    texts = [None, "", "same", "same", *odd_texts()[:200], "word " * 200_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(2, "same", "y"), (None, "no id", "z")], "doc_id long, text string, ids string")
    got = {r["doc_id"]: r for r in digest_round_trip(docs.repartition(3), path).collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").replace("▁", " ").encode()).hexdigest()
    encoded = encode_texts(docs, path)
    assert encoded.count() == len(texts) + 2
    back = {r["doc_id"]: r["text"] for r in decode_ids(encoded, path).collect()}
    assert all(back[i] == (text or "").replace("▁", " ") for i, text in enumerate(texts))
    assert digest_round_trip(docs.limit(0), path).count() == 0
