"""Finding benchmark items inside documents.

Each item is sketched by its smallest shingle hashes (bottom-k MinHash). Items are partitioned
by size: longer items have smaller sketch values, so each partition has a highest value of
its own, and a document's sketch for it is just the shingles up to that value. An item with
enough of its sketch in a document is a candidate, however long the document; the share of
all the item's shingles that the document holds then decides.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.shingles import distinct_per_row, shingle_hashes, text_slices, word_hashes
from crease.llm.stored import stored

#: Items searched for in one pass; a longer list takes several passes, so each stays small in memory.
ITEMS_PER_PASS = 50_000
#: Hashes in an item's sketch. An item at the threshold has fewer than a quarter of them in a
#: document with a chance of about 4 in a million.
SKETCH = 16


class SizeClass(NamedTuple):
    """The sketch values of items of similar length, sorted, each with its item's number."""

    values: np.ndarray
    items: np.ndarray


class Items:
    """Benchmark items prepared for searching documents."""

    def __init__(self, ids: list, texts: list[str | None], size: int = 5):
        hashes, rows = distinct_per_row(*shingle_hashes(pa.array(texts, pa.string()), size))
        cuts = np.searchsorted(rows, np.arange(len(ids) + 1))
        self.ids, self.size = ids, size
        n_words = np.diff(word_hashes(pa.array(texts, pa.string()))[1])
        #: Items with fewer than ``size`` words are one shingle of their own length.
        self.short = np.unique(n_words[(n_words > 0) & (n_words < size)]).tolist()
        self.short_hashes = hashes[np.isin(rows, np.flatnonzero(n_words < size))]
        self.sets = [hashes[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        lengths = np.diff(cuts)
        place = np.arange(len(hashes)) - cuts[rows]
        kept = place < SKETCH
        self.least = np.maximum(np.minimum(lengths, SKETCH) // 4, 1)
        kind = np.ceil(np.log2(np.maximum(lengths, 1)))[rows]
        self.classes = []
        for k in np.unique(kind[kept]):
            own = np.flatnonzero(kept & (kind == k))
            own = own[np.argsort(hashes[own], kind="stable")]
            self.classes.append(SizeClass(hashes[own], rows[own]))

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingles of each text, with its shorter word runs that are items."""
        found = [shingle_hashes(texts, self.size)]
        for size in self.short:
            hashes, rows = shingle_hashes(texts, size)
            wanted = np.isin(hashes, self.short_hashes)
            found.append((hashes[wanted], rows[wanted]))
        return distinct_per_row(*map(np.concatenate, zip(*found, strict=True)))

    def candidates(self, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Pairs of a text's row and an item's number (one row each) worth comparing."""
        pairs = []
        for values, items in self.classes:
            low = np.flatnonzero(hashes <= values[-1])
            first = np.searchsorted(values, hashes[low])
            hit = values[first] == hashes[low]
            low, first = low[hit], first[hit]
            number = np.searchsorted(values, hashes[low], side="right") - first
            at = np.repeat(first, number) + np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
            pairs.append(np.stack([np.repeat(rows[low], number), items[at]], axis=1))
        found, hits = np.unique(np.concatenate(pairs or [np.zeros((0, 2), np.int64)]), axis=0, return_counts=True)
        return found[hits >= self.least[found[:, 1]]]

    def inside(self, texts: pa.Array, share: float) -> list[list[dict]]:
        """For each text the items of which it holds ``share`` of the shingles or more."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        if not self.classes:
            return found
        for a, b in text_slices(texts):
            hashes, rows = self.shingles(texts.slice(a, b - a))
            for row, item in self.candidates(hashes, rows).tolist():
                own = hashes[np.searchsorted(rows, row) : np.searchsorted(rows, row, side="right")]
                held = float(np.isin(self.sets[item], own, assume_unique=True).mean())
                if held >= share:
                    found[a + row].append({"item_id": self.ids[item], "share": held})
        return found


def pass_count(benchmark: DataFrame) -> int:
    return max(-(-benchmark.count() // ITEMS_PER_PASS), 1)


def benchmark_items(text: Column, benchmark: DataFrame, share: float = 0.75, size: int = 5, part: int = 0, passes: int = 1) -> Column:
    """The benchmark items that ``text`` contains: an array of (item_id, share), empty if none.

    ``benchmark`` has the columns item_id and text; of ``passes`` parts of it, only number ``part``
    is searched for and held in memory. An item counts if ``share`` or more of its distinct
    ``size``-word shingles are in the text. An item with fewer words counts if they stand in the text
    one after another; one without words is never found. A null text contains nothing.
    """
    kind = f"array<struct<item_id: {benchmark.schema['item_id'].dataType.simpleString()}, share: double>>"
    some = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).select("item_id", "text").distinct().collect()
    return search(text, Items([r.item_id for r in some], [r.text for r in some], size), share, kind)


def search(text: Column, items: Items, share: float, kind: str) -> Column:
    """The items inside ``text``, as an array of type ``kind``."""
    item_type = pa.list_(pa.struct([("item_id", pa.array(items.ids).type), ("share", pa.float64())]))

    @F.arrow_udf(kind)
    def inside(texts: pa.Array) -> pa.Array:
        return pa.array(items.inside(texts, share), item_type)

    return inside(text)


def leaked_items(docs: DataFrame, benchmark: DataFrame, share: float = 0.75) -> DataFrame:
    """A row for each benchmark item found in each document: doc_id, item_id, share.

    A long benchmark is searched for in several passes. Each one's matches are written before the
    next one's items are collected.
    """
    passes = pass_count(benchmark)

    def matches(part: int) -> DataFrame:
        found = docs.select("doc_id", benchmark_items(F.col("text"), benchmark, share, part=part, passes=passes).alias("found"))
        return found.select("doc_id", F.explode("found").alias("found")).select("doc_id", "found.*")

    if passes == 1:
        return matches(0)
    return reduce(DataFrame.union, [stored(matches(part), "leaks") for part in range(passes)])


def without_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.75) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, unchanged."""
    if pass_count(benchmark) == 1:
        return docs.filter(F.size(benchmark_items(F.col("text"), benchmark, share)) == 0)
    # what a document contains depends on its text alone, so a hash of the text stands for it
    leaked = leaked_items(docs.select(F.xxhash64("text").alias("doc_id"), "text"), benchmark, share)
    leaked = leaked.select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["_leaked"], "left_anti")
