"""Finding stretches of text that repeat themselves word for word, such as phrases that a model got stuck in.

Words arrive one after another. For each power of two, the last complete blocks of so many words act as
catchers: each window that a new word completes is compared with the block one to two lengths before it. If
they are equal, the text may repeat itself at that distance. The comparison goes on to both sides
from there, and what is found becomes a run, which later words prolong. Many words are appended at once,
so all windows of a length are compared in one step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.shingles import mix, text_slices

FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Words appended at once.
PIECE = 1 << 16
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class RunCatcher:
    """Finds the runs of a growing list of words, which are given as numbers.

    A run is a longest stretch in which each word equals the one ``period`` words before, at least ``times`` periods
    and ``least`` words long. ``times`` must be 4 or more: shorter runs can slip between the catchers.
    """

    def __init__(self, longest: int, times: int = 4, least: int = 6):
        self.words: list[int] = []
        self.times, self.least = times, least
        self.found: dict[tuple[int, int], int] = {}
        #: Runs that reach the last word: start, period and end.
        self.growing: list[tuple[int, int, int]] = []
        #: Start and period of a run that each word is known to lie in.
        self.start, self.period = np.zeros(0, np.int64), np.zeros(0, np.int64)
        #: For each block length, hashes of the latest windows and the number of the first of them.
        self.windows = [(0, np.zeros(0, np.uint64)) for _ in range(max(longest // times, 1).bit_length())]

    def append(self, words: list[int]) -> None:
        self.words += words
        self.start = np.concatenate([self.start, np.full(len(words), -1)])
        self.period = np.concatenate([self.period, np.ones(len(words), np.int64)])
        growing, self.growing = self.growing, []
        for start, period, end in growing:
            self.keep(start, period, self.end(end, period))
        fresh = mix(np.array(words, np.int64).view(np.uint64))
        for level, (first, held) in enumerate(self.windows):
            size, done = 1 << level, first + len(held)
            held = np.concatenate([held, fresh])
            window = np.arange(max(done, size), first + len(held))
            block = (window & -size) - size
            caught = held[window - first] == held[block - first]
            self.catch(block[caught], (window - block)[caught], size)
            # windows of twice the length
            ends = np.arange(max(done, size), first + len(held)) - first
            fresh = mix(held[ends - size] * FACTOR + held[ends])
            kept = max((first + len(held) & -size) - size, first)
            self.windows[level] = kept, held[kept - first :]

    def catch(self, blocks: np.ndarray, periods: np.ndarray, size: int) -> None:
        """Follow up blocks that return after ``periods`` words, except inside known runs."""
        def unknown(block: np.ndarray, period: np.ndarray) -> np.ndarray:
            start = self.start[block]
            return (start < 0) | (start != self.start[block + period + size - 1]) | (period % self.period[block] != 0)

        new = unknown(blocks, periods)
        for block, period in zip(blocks[new].tolist(), periods[new].tolist(), strict=True):
            if unknown(block, period):
                words, start = self.words, block
                while start and words[start - 1] == words[start - 1 + period]:
                    start -= 1
                self.keep(start, period, self.end(block + period, period))

    def end(self, at: int, period: int) -> int:
        """Where the words from ``at`` on stop to equal those ``period`` before."""
        words, size = self.words, len(self.words)
        while at < size and words[at] == words[at - period]:
            at += 1
        return at

    def keep(self, start: int, period: int, end: int) -> None:
        if end - start < 2 * period:
            return  # a later block catches it again if it goes on
        self.start[start:end], self.period[start:end] = start, period
        if end == len(self.words):
            self.growing.append((start, period, end))
        elif end - start >= max(self.times * period, self.least):
            self.found[start, end] = min(period, self.found.get((start, end), period))

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and smallest period of each run, by start and period."""
        self.append([-1])  # a word of no text ends what still grows
        return sorted((start, end - start, period) for (start, end), period in self.found.items())


def text_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text's words."""
    catcher, numbers, waiting, starts, size = RunCatcher(max(map(len, texts), default=0)), {}, [], [], 0
    for k, words in enumerate(texts):
        starts.append(size)
        waiting += [numbers.setdefault(w, len(numbers)) for w in words]
        waiting.append(-2 - k)  # differs from all words, so no run goes on into the next text
        size += len(words) + 1
        while len(waiting) >= PIECE or (waiting and k == len(texts) - 1):
            catcher.append(waiting[:PIECE])
            waiting = waiting[PIECE:]
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in catcher.runs():
        k = int(np.searchsorted(starts, start, side="right")) - 1
        runs[k].append((start - starts[k], length, period))
    return runs


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without all but the first period of each run, joined by single spaces."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def repetition(text: Column) -> Column:
    """A struct of runs and collapsed (see ``repeated_phrases``) for ``text``."""

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            runs, left = [], []
            for a, b in text_slices(texts):
                split = [(t or "").encode().split() for t in texts.slice(a, b - a).to_pylist()]
                found = text_runs(split)
                runs += [[dict(zip(("start", "length", "period"), run, strict=True)) for run in some] for some in found]
                left += map(collapsed, split, found)
            yield pa.StructArray.from_arrays([pa.array(runs, RUNS), pa.array(left, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return find(text)


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Find where each text repeats itself, and take the repeats out.

    Words are what ASCII white space separates. A run is a stretch of words in which every word equals the
    one ``period`` words before, for the smallest such period. It is as long as it can be, and at least four
    periods and six words. Returns for each row doc_id, runs (start in words, length and period, by start and
    period) and collapsed: the words left when each run keeps its first period only, joined by single
    spaces. A null text counts as empty and has no runs. Other columns are left out.
    """
    return docs.select("doc_id", repetition(F.col("text")).alias("found")).select("doc_id", "found.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, the number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Of equal runs the one that starts first counts, then the one with the shorter period. Without a run its four columns are null.
    """
    most = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    found = repeated_phrases(docs).withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.call_function("div", 1000 * F.col("most.length"), F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
