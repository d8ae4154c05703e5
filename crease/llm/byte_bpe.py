"""Encoding texts with a byte-level BPE vocabulary, and decoding ids.

A word's tokens are guessed first: from the left, always the longest one that fits. The guess is right
if every two neighbours are compatible, that is if merging the bytes of both would never have joined
something across their border. This is checked for all neighbours of many words at once. Only
words that fail are merged step by step.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from crease.llm.merging import merge_in_order
from crease.llm.shingles import text_slices
from crease.llm.token_counts import PRE_TOKEN, byte_symbols

NEVER = np.iinfo(np.int64).max
#: Stands between words while tokens are guessed. Bytes are the characters up to 255 there, so no token has it.
BETWEEN = "Ā"
#: Words whose ids a Python worker remembers; beyond that it starts anew.
REMEMBERED = 600_000
#: Words that are learned at once: each needs a few kilobytes until its ids are known.
TOGETHER = 32_768


class TokenBytes(dict):
    """The bytes of each token id; ids that the vocabulary lacks have none."""

    def __init__(self, spec: dict):
        symbols, special = byte_symbols(), {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        super().__init__({i: bytes(map(symbols.__getitem__, token)) for token, i in spec["model"]["vocab"].items() if token not in special})
        self.update({i: token.encode() for token, i in special.items()})

    def __missing__(self, token: int) -> bytes:
        return b""

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class ByteBpe:
    """The vocabulary of a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, symbols = spec["model"]["vocab"], byte_symbols()
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.size = max([*vocabulary.values(), *special.values()]) + 1
        self.byte_ids = [0] * 256
        for symbol, byte in symbols.items():
            self.byte_ids[byte] = vocabulary[symbol]
        # how each token is made: the rank of its merge (-1 for a byte) and the two parts
        self.made, self.left, self.right = np.full(self.size, -1), np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            one, two, both = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if self.made[both] >= 0 or max(self.made[one], self.made[two]) >= rank:
                raise ValueError(f"{path}: merge {rank} makes a token again or out of parts that are made later")
            self.made[both], self.left[both], self.right[both] = rank, one, two
            self.merges[one, two] = rank, both
        keys = np.array([a * self.size + b for a, b in self.merges] or [-1])
        self.ranks = np.argsort(keys)
        self.pairs = keys[self.ranks]
        self.longest = self.proposals(TokenBytes(spec))
        self.special = {token: np.array([i], "<u4").tobytes() for token, i in special.items()}
        either = "|".join(map(regex.escape, sorted(special, key=len, reverse=True)))
        self.splitter = regex.compile(f"({either})") if special else None
        self.pre_token = regex.compile(PRE_TOKEN)
        self.known = dict(self.special)

    def proposals(self, texts: TokenBytes) -> ahocorasick.Automaton:
        """Finds the longest tokens of a text, among those that their own bytes are merged to."""
        made = np.argsort(self.made, kind="stable")
        made = made[self.made[made] >= 0]
        usable = np.zeros(self.size, bool)
        usable[self.byte_ids] = True
        whole = self.compatible(self.left[made], self.right[made], self.made[made])
        for token, fits in zip(made.tolist(), whole.tolist(), strict=True):
            usable[token] = fits and usable[self.left[token]] and usable[self.right[token]]
        automaton = ahocorasick.Automaton()
        for token in np.flatnonzero(usable).tolist():
            automaton.add_word(texts[token].decode("latin-1"), token)
        automaton.make_automaton()
        return automaton

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` stay apart when their bytes are merged together.

        Goes back in time: the later of the two last merges is undone, until only bytes are left. At each
        step the parts at the border must have no merge that would have come first. ``before`` limits
        the ranks that count.
        """
        apart, at = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), NEVER) if before is None else before
        while len(at):
            keys = a * self.size + b
            found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            joined = (self.pairs[found] == keys) & (self.ranks[found] < limit)
            apart[at[joined]] = False
            one, two = self.made[a], self.made[b]
            more = ~joined & ((one >= 0) | (two >= 0))
            a, b, at, one, two = a[more], b[more], at[more], one[more], two[more]
            # of equal merges the left one comes first, so a merge at the border would have come before the right one
            first = one > two
            limit = np.where(first, one, two + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return apart

    def learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``."""
        encoded = [word.encode() for word in words]
        found = np.array(list(self.longest.iter_long(BETWEEN.join([x.decode("latin-1") for x in encoded]))), np.int64).reshape(-1, 2)
        lengths = np.array([len(x) for x in encoded])
        ends = np.cumsum(lengths + 1)  # one past the sign after each word
        tokens, word = found[:, 1], np.searchsorted(ends, found[:, 0], side="right")
        inner = np.flatnonzero(word[1:] == word[:-1])
        wrong = np.zeros(len(words), bool)
        wrong[word[inner[~self.compatible(tokens[inner], tokens[inner + 1])]]] = True
        cuts, ids = (4 * np.searchsorted(word, np.arange(len(words) + 1))).tolist(), tokens.astype("<u4").tobytes()
        self.known.update((w, ids[a:b]) for w, a, b in zip(words, cuts[:-1], cuts[1:], strict=True))
        for k in np.flatnonzero(wrong).tolist():
            self.known[words[k]] = np.array(merge_in_order([self.byte_ids[x] for x in encoded[k]], self.merges), "<u4").tobytes()

    def words(self, text: str) -> list[str]:
        """The pieces of ``text`` that are encoded one by one; a special token's string is a piece of its own."""
        if not any(token in text for token in self.special):
            return self.pre_token.findall(text)
        parts = self.splitter.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self.pre_token.findall(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, little-endian, 32 bits each."""
        split = [self.words(text) for text in texts]
        new = set().union(*split) - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.known = dict(self.special)
            new = set().union(*split) - self.known.keys()
        new = list(new)
        for k in range(0, len(new), TOGETHER):
            self.learn(new[k : k + TOGETHER])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteBpe:
    """The vocabulary of a worker process, read from its file once."""
    return ByteBpe(path)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> TokenBytes:
    """The same for decoding, which needs less memory."""
    with open(path, encoding="utf-8") as file:
        return TokenBytes(json.load(file))


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, ids and decoded (the text that the ids stand for).

    The ids are bytes, 32 bits each, little-endian. A null text counts as empty. Rows with the same doc_id have
    a result each; other columns are left out. One Python worker does both for a slice of texts after the other, so
    a task holds one worker's vocabulary and the results of one slice.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, texts in batches:
            for a, b in text_slices(texts):
                ids = vocabulary(tokenizer_path).encode([t or "" for t in texts.slice(a, b - a).to_pylist()])
                sizes, decoded = pa.array([len(x) // 4 for x in ids], pa.int64()), map(token_bytes(tokenizer_path).decode, ids)
                columns = [docs.slice(a, b - a), sizes, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(convert, f"doc_id {doc_id}, n_tokens long, ids binary, decoded string")
