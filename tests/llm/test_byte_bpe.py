"""Byte-level BPE against the tokenizer library: ids and decoded texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from crease.llm import byte_bpe
from tests.llm.test_tokens import ODD, random_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_ids_and_decoded_texts_equal_the_library(spark, library):
    texts = [None, *ODD, *random_texts(80), "same", "same"]
    docs = spark.createDataFrame([(k % 95, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(4)
    found = byte_bpe.encode_and_decode(docs, PATH).collect()
    got = sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.n_tokens, r.decoded) for r in found)
    encoded = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert got == sorted((k % 95, ids, len(ids), library.decode(ids, skip_special_tokens=False)) for k, ids in enumerate(encoded))


@pytest.mark.parametrize("letters", ["ab", " .-=_a", "etaoinshrdlu", "é中a🏏", "\n \t"])
def test_few_letters_give_many_wrong_guesses(library, letters):
    rng = random.Random(7)
    texts = ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(2000)] + [letters[0] * n for n in range(200)]
    got = [np.frombuffer(x, "<u4").tolist() for x in byte_bpe.vocabulary(PATH).encode(texts)]
    assert got == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


def test_a_very_long_word(library):
    word = "".join(random.Random(1).choices("etaoinshrdlu", k=200_000))
    assert np.frombuffer(byte_bpe.vocabulary(PATH).encode([word])[0], "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_ids_of_parts_of_characters_and_unknown_ids(library):
    half = library.encode("🏏", add_special_tokens=False).ids[:1]
    ids = [*half, *library.encode(" ok", add_special_tokens=False).ids, 50256, 4_000_000]
    assert byte_bpe.token_bytes(PATH).decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_an_empty_table(spark):
    assert byte_bpe.encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), PATH).isEmpty()


def test_one_worker_per_task_encodes_and_decodes(spark):
    found = byte_bpe.encode_and_decode(spark.createDataFrame([(1, "a text")], "doc_id long, text string"), PATH)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") + plan.count("EvalPython") == 1
