"""Streamed byte-pair tokens against the tokenizers library, and exact round trips.  All
texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from kestrel.llm import byte_pairs

PARTS = [" ", "  ", "\n", "\t", "\r\n", "\xa0", "\x1c", "'", "ll", "'s", "a", "1", "..", "é", "漢字", "🙂",
         "<|endoftext|>", "<|endof", "the end", "x" * 900, "=" * 300, " " * 200, "\n" * 90]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("piece", [1 << 16, 700, 50, 8])
def test_tokens_equal_the_library(vocabulary, monkeypatch, piece):
    monkeypatch.setattr(byte_pairs, "PIECE", piece)
    library, merges = Tokenizer.from_file(vocabulary), byte_pairs.MergeList(vocabulary)
    encoder, decoder, rng = byte_pairs.Encoder(merges), byte_pairs.Decoder(merges), random.Random(piece)
    symbols = [b.decode(errors="ignore") for b in merges.bytes.values()]
    for _ in range(150):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40)))
        # one unbroken word of many vocabulary entries, cut in other ways than they were joined
        text += "".join(rng.choice(symbols).strip() for _ in range(rng.choice([0, 30, 900])))
        ids = library.encode(text, add_special_tokens=False).ids
        tokens = encoder.encode(text)
        assert np.frombuffer(tokens, "<u4").tolist() == ids
        assert decoder.decode(tokens) == text == library.decode(ids, skip_special_tokens=False)


def test_pieces_of_any_size_give_the_same_tokens(vocabulary):
    merges = byte_pairs.MergeList(vocabulary)
    encoder, rng = byte_pairs.Encoder(merges), random.Random(2)
    text = "".join(rng.choice(PARTS) for _ in range(300))
    whole = encoder.encode(text)
    cuts = [0, *sorted(rng.sample(range(len(text)), 60)), len(text)]
    assert b"".join(encoder.feed(text[a:b], b == len(text)) for a, b in zip(cuts, cuts[1:])) == whole
    decoder = byte_pairs.Decoder(merges)
    assert "".join(decoder.feed(whole[i:i + 4], i + 4 == len(whole)) for i in range(0, len(whole), 4)) == text


def test_long_words_wait_for_the_lookahead_only(vocabulary):
    merges = byte_pairs.MergeList(vocabulary)
    word = bytearray(b"abcde" * 2000)
    merges.settled(word, False)
    assert merges.lookahead < merges.window and len(word) <= merges.window


def test_broken_characters_are_replaced(vocabulary):
    merges = byte_pairs.MergeList(vocabulary)
    ids = [merges.single[b] for b in "é".encode()[:1] + b"a" + "漢".encode()[:2]]
    assert byte_pairs.Decoder(merges).decode(np.array(ids, "<u4").tobytes()) == \
        Tokenizer.from_file(vocabulary).decode(ids)


def test_odd_documents(spark, vocabulary):
    rows = [(1, None, 1), (2, "", 1), (3, "Hello  world", 1), (3, "Hello  world", 1), (None, "one", 1),
            (4, "very long " * 40_000 + "y" * 200_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    got = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, vocabulary), vocabulary).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == sorted((i or 0, t or "") for i, t, _ in rows)
    assert {r["doc_id"]: r["n_tokens"] for r in got}[1] == 0
    assert byte_pairs.encode_texts(docs.limit(0), vocabulary).count() == 0
