"""The automaton against the tokenizers library. Texts are made up for these tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwright.llm.bpe_automaton import TokenAutomaton, decode_ids, digest_round_trip, encode_texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def machine(path):
    with open(path, encoding="utf-8") as file:
        return TokenAutomaton(file.read())


def made_up_texts():
    rng = random.Random(1)
    letters = ["a", "e", "th", "ing", "tion", " ", " ", "\n", "é", "ß", "ñ", "漢", "🙂", "1", "20", "!", "...", "'s", "\t", "Zu", "THE", " ", "\u0085", "\r"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 120))) for _ in range(3000)]
    for n in (1, 2, 3, 5, 17, 300, 3001):
        texts += ["a" * n, "aaab" * n, " " * n, "\n" * n + "x", "=" * n, "-_" * n, "ab" * n, "é" * n]
    return texts + ["", "one<|endoftext|> two<|endoftext|><|endoftext|>", "<|endoftext", "‍�\x00"]


def test_same_ids_and_text_as_the_library(machine, path):
    library = Tokenizer.from_file(path)
    for text in made_up_texts():
        want = library.encode(text, add_special_tokens=False).ids
        ids = machine.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert machine.decode(ids) == library.decode(want, skip_special_tokens=False) == text


def test_every_token_alone_is_one_arc(machine):
    words = [word for word in machine.ids if machine.encode_word(word) != [machine.ids[word]]]
    assert not words


def test_columns(spark, path):
    texts = [None, *made_up_texts()[-40:]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "x", 1)], "doc_id long, text string, ids int")
    encoded = encode_texts(docs, path)
    assert {r["doc_id"]: r["text"] for r in decode_ids(encoded, path).collect()} == dict(enumerate(t or "" for t in texts)) | {None: "x"}
    for row in digest_round_trip(docs, path).join(encoded, "doc_id").collect():
        text = texts[row["doc_id"]] or ""
        assert row["n_tokens"] == len(row["ids"]) // 4
        assert row["ids_sha256"] == hashlib.sha256(row["ids"]).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert digest_round_trip(docs.limit(0), path).count() == 0
