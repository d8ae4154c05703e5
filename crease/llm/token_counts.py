"""Counting a byte-level BPE tokenizer's tokens with array operations.

The texts of a batch are cut into pre-tokens. Pre-tokens not counted before are laid end
to end in one array of symbols. In each step every pre-token merges its lowest-ranked
pair, all of them at once, until no pair of theirs has a merge; what is left are the tokens. A very
long pre-token would need as many steps as it has different merges, so it is merged on its own.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.merging import merge_in_order

#: The pre-token pattern of the byte-level vocabulary.
PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NO_MERGE = np.iinfo(np.int64).max
#: Pre-tokens whose counts a Python worker remembers; beyond that it starts anew.
REMEMBERED = 500_000
#: Characters beyond which a pre-token is merged on its own.
LONG = 1000


def byte_symbols() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: printable bytes stand for
    themselves, the others for the characters from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenCounter:
    """Counts tokens under the vocabulary of a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        if len({a + b for a, b in merges}) < len(merges):
            raise ValueError(f"{path}: two merges make the same token, so their order inside a word matters")
        self.size = max(vocabulary.values()) + 1
        self.byte_ids = np.zeros(256, np.int64)
        for symbol, byte in byte_symbols().items():
            self.byte_ids[byte] = vocabulary[symbol]
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges] or [-1], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.made = np.array([vocabulary[a + b] for a, b in merges] or [0], np.int64)[order]
        special = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pre_token = regex.compile(PRE_TOKEN)
        self.known: dict[str, int] = {}

    @cached_property
    def merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """The rank and the token of each pair that can merge."""
        pairs = zip(*(x.tolist() for x in np.divmod(self.pairs, self.size)), strict=True)
        return dict(zip(pairs, zip(self.ranks.tolist(), self.made.tolist(), strict=True), strict=True))

    def long_count(self, word: bytes) -> int:
        return len(merge_in_order(self.byte_ids[np.frombuffer(word, np.uint8)].tolist(), self.merges))

    def merged_counts(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each pre-token."""
        encoded = [w.encode() for w in words]
        counts = np.array([len(w) for w in encoded], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        word = np.repeat(np.arange(len(words)), counts)
        while len(symbols) > 1:
            keys = symbols[:-1] * self.size + symbols[1:]
            found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            rank = np.full(len(symbols), NO_MERGE)
            rank[:-1] = np.where((self.pairs[found] == keys) & (word[1:] == word[:-1]), self.ranks[found], NO_MERGE)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(word)]))
            at = np.flatnonzero((rank == lowest) & (lowest < NO_MERGE))
            if not len(at):
                break
            # in a run of equal symbols (a a a) only every other pair can merge
            run = np.r_[True, np.diff(at) > 1]
            at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            symbols[at] = self.made[found[at]]
            counts -= np.bincount(word[at], minlength=len(counts))
            left = lowest < NO_MERGE
            left[at + 1] = False
            symbols, word = symbols[left], word[left]
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; a special token's string counts as one."""
        parts, extra = [], []
        for text in texts:
            cut = self.special.split(text) if self.special else [text]
            parts.append([w for part in cut for w in self.pre_token.findall(part)])
            extra.append(len(cut) - 1)
        new = list({w for words in parts for w in words if w not in self.known})
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list({w for words in parts for w in words})
        long = {w for w in new if len(w) > LONG}
        self.known.update({w: self.long_count(w.encode()) for w in long})
        short = [w for w in new if w not in long]
        if short:
            self.known.update(zip(short, self.merged_counts(short).tolist(), strict=True))
        return [sum(map(self.known.__getitem__, words)) + n for words, n in zip(parts, extra, strict=True)]


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter of a worker process, read from its file once."""
    return TokenCounter(path)


def in_slices(texts: pd.Series, max_chars: int = 1 << 21) -> Iterator[list[str]]:
    """The texts in lists of about ``max_chars`` characters, one text at least."""
    some, size = [], 0
    for text in texts:
        some.append(text or "")
        size += len(some[-1])
        if size >= max_chars:
            yield some
            some, size = [], 0
    if some:
        yield some


def token_count(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of ``text``; 0 where it is null or empty."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([n for some in in_slices(texts) for n in counter(tokenizer_path).count(some)], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, and over_limit where these are more than ``limit``.

    A null text counts as empty. Every row gives a row, whatever its id; other columns are left out.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
