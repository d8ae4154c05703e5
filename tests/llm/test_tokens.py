"""Token counts, stored ids and packing against the tokenizer library on whole texts."""

import os
import random
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from crease.llm import packing, token_counts, token_store
from crease.session import fresh_location

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

#: Made-up texts with what tokenizers treat specially.
ODD = [
    "", " ", "\n\n  a", "don't stop  we'll go on \t x", "a\x1cb\x85c d　e﻿", "<|endoftext|>", "x <|endoftext|><|endoftext|>  y ",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaa bbb" * 9, "é ́x Å ÅNGSTRÖM İstanbul İ. ΣΑΣ, É, café; ½.", "日本語のテキスト 12345 ½ ²", "🏏🏏 👨‍👩‍👧 !!!???", "trailing  ",
    "\r\n\r\n", "The<|startoftext|>END", "a" * 5000, "the quick brown fox " * 3000,
]


def random_texts(n):
    rng = random.Random(5)
    letters = "aaeehtionrs  \n\t'.,0279ÉßñΩж中🏏 ́"
    return ["".join(rng.choices(letters, k=rng.randrange(300))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, *ODD, *random_texts(60)]
    rows = [(k * 7 % 101, t, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(5)


def encoded(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in token_counts.count_tokens(docs, BYTE_BPE, limit=100).collect():
        want = len(encoded(BYTE_BPE, texts[r.doc_id]))
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (want, len((texts[r.doc_id] or "").encode()), want > 100), texts[r.doc_id]


def test_very_long_words_are_counted_in_seconds():
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshrdlu", k=k)) for k in (999, 1001, 1_000_000)] + ["a" * 300_000, "Ω中" * 2000]
    start = time.perf_counter()
    counts = token_counts.counter(BYTE_BPE).count(words)
    assert time.perf_counter() - start < 60
    assert counts == [len(encoded(BYTE_BPE, w)) for w in words]


def test_stored_ids_round_trip(spark, docs):
    path = fresh_location(spark, "tokens-test")
    token_store.write_tokens(docs, path, WORD_BPE, shard_tokens=500)
    assert spark.read.parquet(path).count() > 5
    start, want = 0, {}
    for key, text in sorted((r.doc_id, r.text) for r in docs.collect()):
        ids = [*encoded(WORD_BPE, text), 1]
        want[key] = (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    got = {r.doc_id: (r.start, r.n_tokens, bytes(r.ids)) for r in token_store.with_starts(token_store.read_tokens(spark, path), path).collect()}
    assert got == want
    some = {r.doc_id: bytes(r.ids) for r in token_store.read_tokens(spark, path, [7, 14, 5000, -3]).collect()}
    assert some == {7: want[7][2], 14: want[14][2]}


def test_stored_ids_with_null_and_repeated_keys(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "c"), (3, "c"), (3, None), (1, "d")], "doc_id long, text string")
    path = fresh_location(spark, "tokens-test")
    token_store.write_tokens(docs, path, WORD_BPE)
    got = sorted(((r.doc_id or 0, r.start, r.n_tokens) for r in token_store.with_starts(token_store.read_tokens(spark, path), path).collect()), key=lambda x: x[1])
    assert [x[0] for x in got] == [0, 1, 3, 3, 3]
    assert [x[1] for x in got] == list(np.cumsum([0] + [x[2] for x in got[:-1]]))


def test_key_index_finds_every_key_and_no_other():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 5000)
    index = token_store.KeyIndex.build(keys, np.arange(len(keys)))
    assert (index.find(keys) == np.arange(len(keys))).all()
    assert sorted(index.slot_of(keys)) == list(range(len(keys)))
    assert (index.find(keys + 1) >= 0).sum() <= 1


def check_places(rows, capacity):
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by)


def test_packing_is_gapless_and_tight(spark):
    rng = random.Random(3)
    lengths = [rng.choice([rng.randrange(1, 101), 7, 100, 51]) for _ in range(3000)]
    pieces = spark.createDataFrame([(k, n) for k, n in enumerate(lengths)], "doc_id long, length long").repartition(6)
    rows = packing.pack(pieces, 100).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
    open_ = []  # one document after another, each to the tightest gap that takes it
    for n in sorted(lengths, reverse=True):
        fits = [g for g in open_ if g >= n]
        gap = min(fits) if fits else 100
        if fits:
            open_.remove(gap)
        open_.append(gap - n)
    assert check_places(rows, 100) == len(open_)


def test_pieces_join_to_the_documents_ids(docs):
    rows = packing.pack(packing.token_pieces(docs, WORD_BPE, capacity=64), 64).collect()
    check_places(rows, 64)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for key, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.piece)
        assert [r.start for r in own] == [64 * k for k in range(len(own))]
        assert zlib.crc32(b"".join(bytes(r.ids) for r in own)) == zlib.crc32(np.array([*encoded(WORD_BPE, text), 1], "<u4").tobytes())


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    path = fresh_location(spark, "tokens-test")
    token_store.write_tokens(empty, path, WORD_BPE)
    assert token_store.read_tokens(spark, path).count() == 0
    assert token_counts.count_tokens(empty, BYTE_BPE).count() == 0
    assert packing.pack(packing.token_pieces(empty, WORD_BPE)).count() == 0
