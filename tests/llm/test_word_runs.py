"""Runs of repeated words against a search through all periods."""

import hashlib
import random

import pytest

from crease.llm import word_runs


def all_runs(words):
    """Every run, found by comparing the text with itself at each distance."""
    size, found = len(words), {}
    for period in range(1, size // 4 + 1):
        at = 0
        while at + period < size:
            end = at
            while end + period < size and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(6, 4 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((at, length, period) for (at, length), period in found.items())


def looping_text(rng):
    words = []
    for _ in range(rng.randrange(6)):
        phrase = rng.choices(["a", "b", "C"][: rng.randrange(1, 4)], k=rng.randrange(1, 9))
        words += (phrase * 8)[: rng.randrange(len(phrase) * 7)]
    return words


@pytest.mark.parametrize("piece", [1, 3, 16, 1 << 16])
def test_runs_equal_a_full_search(monkeypatch, piece):
    monkeypatch.setattr(word_runs, "PIECE", piece)
    rng = random.Random(piece)
    for _ in range(300):
        texts = [looping_text(rng) for _ in range(rng.randrange(1, 5))]
        assert word_runs.text_runs([[w.encode() for w in text] for text in texts]) == [all_runs(text) for text in texts]


def test_texts_and_digests(spark):
    rng = random.Random(2)
    texts = [None, "", " \n ", "x " * 5, "x " * 6, "no no no no no no", "say it again " * 4, "say it again " * 3, "\x1c \x1c \x1c \x1c \x1c \x1c",
             *(rng.choice([" ", "\n", " \t"]).join(looping_text(rng)) for _ in range(60))]
    docs = spark.createDataFrame([(k // 2, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    want = []
    for k, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = " ".join(w for i, w in enumerate(words) if i not in dropped)
        most = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        lines = "".join("{},{},{}\n".format(*r) for r in runs)
        milli = 1000 * most[1] // most[2] if runs else None
        want.append((k // 2, len(runs), *most, milli, *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, left))))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in word_runs.run_digests(docs).collect())


def test_one_word_a_million_times():
    assert word_runs.text_runs([[b"so"] * 1_000_000]) == [[(0, 1_000_000, 1)]]


def test_an_empty_table(spark):
    assert word_runs.repeated_phrases(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
