"""The language of each word of a text, also where languages mix, by a linear-chain conditional random field.

A word's features are its letter trigrams, with marks at both ends so that they include its
prefix and suffix, and the word itself as a lexicon entry. Features are hashed into a table
of weights per language. Learned transitions tie neighbouring words together, and the
forward-backward algorithm gives each word's chances over its whole line. A text's language
is the one with the highest mean chance over its words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.shingles import BYTE_CODES, WHITE_SPACE, mix, text_slices, utf8_bytes

BITS = 18
#: Stands for a word's start and end among the bytes; it occurs in no UTF-8 text.
MARK = 0xFF
UNKNOWN = "und"
#: ASCII letters; all other characters from 128 on may be letters too.
LETTERS = np.array([*range(65, 91), *range(97, 123)], np.uint8)


class Words(NamedTuple):
    """The words of a batch: their hashed features, where each word's begin, and its line and row."""

    features: np.ndarray
    begins: np.ndarray
    lines: np.ndarray
    rows: np.ndarray


def words_of(texts: pa.Array) -> Words:
    data, starts = utf8_bytes(texts)
    # one white-space byte after each text keeps the last word of one from the first of the next
    row = np.repeat(np.arange(len(texts)), np.diff(starts))
    padded = np.full(len(data) + len(texts) + 1, ord("\n"), np.uint8)
    padded[np.arange(len(data)) + row + 1] = data
    row_of = np.zeros(len(padded), np.int64)
    row_of[np.arange(len(data)) + row + 1] = row
    blank = WHITE_SPACE[padded] | ((padded < 128) & ~np.isin(padded, LETTERS))
    lines = np.cumsum(padded == ord("\n"))
    marked = np.where(blank, np.uint8(MARK), padded)
    inside = np.flatnonzero(~blank)
    if not len(inside):
        return Words(*(np.zeros(0, np.int64) for _ in range(4)))
    codes = BYTE_CODES[marked]
    grams = mix(codes[inside - 1] * np.uint64(3) + codes[inside] * np.uint64(5) + codes[inside + 1] * np.uint64(7))
    first = np.flatnonzero(blank[inside - 1])
    length = np.diff(np.r_[first, len(inside)])
    place = np.arange(len(inside)) - np.repeat(first, length)
    whole = mix(np.add.reduceat(codes[inside] * (mix(place.astype(np.uint64)) | np.uint64(1)), first))
    # each word's own entry goes before its trigrams
    features = np.empty(len(inside) + len(first), np.uint64)
    begins = first + np.arange(len(first))
    features[begins] = whole
    features[np.arange(len(inside)) + np.repeat(np.arange(len(first)), length) + 1] = grams
    at = inside[first]
    return Words((features >> np.uint64(64 - BITS)).astype(np.int64), begins, lines[at], row_of[at])


def word_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """The summed weights of each word's features, one column for each language."""
    return np.stack([np.add.reduceat(w[words.features], words.begins) for w in weights], axis=1)


def chances(scores: np.ndarray, chain: np.ndarray, moves: np.ndarray, expected: np.ndarray | None = None) -> np.ndarray:
    """Forward-backward: each word's chance for each language, given all words of its chain.

    ``chain`` numbers the chains, in order. All chains advance together, the longest last.
    The expected number of each move from one language to the next is added to ``expected``.
    """
    starts = np.flatnonzero(np.r_[True, chain[1:] != chain[:-1]])
    lengths = np.diff(np.r_[starts, len(chain)])
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    factor = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(moves)
    ahead = factor / factor.sum(axis=1, keepdims=True)
    for k in range(1, lengths[0]):
        at = starts[: alive[k]] + k
        now = (ahead[at - 1] @ step) * factor[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    back = np.ones_like(factor)
    for k in range(lengths[0] - 1, 0, -1):
        at = starts[: alive[k]] + k
        now = (back[at] * factor[at]) @ step.T
        back[at - 1] = now / now.sum(axis=1, keepdims=True)
    if expected is not None:
        inner = np.flatnonzero(chain[1:] == chain[:-1])
        moved = ahead[inner][:, :, None] * step * (factor * back)[inner + 1][:, None, :]
        expected += (moved / moved.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    both = ahead * back
    return both / both.sum(axis=1, keepdims=True)


class LanguageModel(NamedTuple):
    """Languages, feature weights (language, feature) and transition weights (from, to)."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """The language of each text and its mean chance over the words; ``und`` and 0 without words."""
        total = np.zeros((len(texts), len(self.languages)))
        for a, b in text_slices(texts, 1 << 20):
            words = words_of(texts.slice(a, b - a))
            if len(words.rows) and self.languages:
                found = chances(word_scores(words, self.weights), words.lines, self.moves)
                for k in range(len(self.languages)):
                    total[a:b, k] += np.bincount(words.rows, found[:, k], b - a)
        number = total.sum(axis=1)
        best = total.argmax(axis=1) if self.languages else np.zeros(len(texts), np.int64)
        score = np.where(number > 0, total.max(axis=1, initial=0) / np.maximum(number, 1e-9), 0)
        return [self.languages[k] if n > 0 else UNKNOWN for k, n in zip(best, number, strict=True)], np.clip(score, 0, 1).tolist()


def train(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 2.0) -> LanguageModel:
    """Fit the field by stochastic gradient steps on the likelihood of the words' labels.

    A text's label holds for all its words. Lines are shuffled and chained in pairs, so that the
    chains also show changes of language.
    """
    languages = sorted(set(labels))
    names = np.array([languages.index(x) for x in labels], np.int64)
    weights = np.zeros((len(languages), 1 << BITS), np.float32)
    seen = np.full_like(weights, 1e-2)
    moves = np.zeros((len(languages), len(languages)))
    rng = np.random.default_rng(0)
    lines = [(line, name) for text, name in zip(texts, names.tolist(), strict=True) for line in text.split("\n") if line.strip()]
    for _ in range(epochs if len(languages) > 1 else 0):
        order = rng.permutation(len(lines))
        for some in np.array_split(order, max(1, len(lines) // 2000)):
            words = words_of(pa.array([lines[k][0] for k in some], pa.string()))
            if not len(words.rows):
                continue
            truth = np.array([lines[k][1] for k in some])[words.rows]
            chain = words.rows // 2
            expected = np.zeros_like(moves)
            error = -chances(word_scores(words, weights), chain, moves, expected)
            error[np.arange(len(truth)), truth] += 1
            spread = np.diff(np.r_[words.begins, len(words.features)])
            for k in range(len(languages)):
                slope = np.bincount(words.features, np.repeat(error[:, k], spread), 1 << BITS)
                seen[k] += slope**2
                weights[k] += 0.1 * slope / np.sqrt(seen[k])
            inner = np.flatnonzero(chain[1:] == chain[:-1])
            observed = np.zeros_like(moves)
            np.add.at(observed, (truth[inner], truth[inner + 1]), 1)
            moves += rate * (observed - expected) / max(len(inner), 1)
    return LanguageModel(languages, weights, moves)


def passages(text: Column, most: int) -> Column:
    """``most`` passages of ``text`` at most, of up to 1,000 characters each, as lines of one text.

    They are chosen by their hashes from the whole text, and end at white space unless there is none.
    """
    found = F.regexp_extract_all(text, F.lit(r"(?s).{1,999}(?:\s|$)|.{1,1000}"), F.lit(0))
    keyed = F.transform(found, lambda passage: F.struct(F.xxhash64(passage).alias("key"), passage.alias("passage")))
    return F.array_join(F.slice(F.sort_array(keyed), 1, most)["passage"], "\n")


def fit(labelled: DataFrame, rows: int = 500, most: int = 20) -> LanguageModel:
    """Train on ``rows`` different texts at most of each language in ``labelled`` (text, lang), the same ones each time.

    So a rare language is learned too, and copies of a text count once. Rows without text or label
    are left out. Of each text ``most`` passages from anywhere in it are used, which bounds what the
    driver holds for a language.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & (F.length("text") > 0)).select("text", "lang", F.xxhash64("text").alias("key"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = usable.select("lang", "key").distinct().withColumn("place", place).filter(F.col("place") <= rows).drop("place")
    some = usable.join(F.broadcast(chosen), ["lang", "key"]).select("lang", "key", passages(F.col("text"), most).alias("text"))
    found = some.dropDuplicates(["lang", "key"]).orderBy("key", "lang").collect()
    return train([r.text for r in found], [r.lang for r in found])


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred and score (0 to 1) for ``text``: ``und`` and 0 if it is null or has no letter."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    shared = SparkSession.active().sparkContext.broadcast(model)
    lettered = F.when(text.rlike("\\p{L}"), text)
    return predict(lettered)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict_languages(docs: DataFrame, rows: int = 500) -> DataFrame:
    """Learn from the labelled documents that aren't held out and predict every one's language.

    ``rows`` is the number of texts to learn each language from. Returns doc_id, held_out, lang_pred and score for each row.
    """
    model = fit(docs.filter(~held_out(F.col("doc_id"))), rows)
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
