"""Encoding texts with a tokenizer whose tokens never span white space."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words whose ids a Python worker remembers; beyond that it starts anew.
REMEMBERED = 1_500_000
#: Words that the tokenizer gets as one text.
TOGETHER = 64
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: First UTF-8 bytes of combining accents, with which some small letters have a composed form and their capitals none.
ACCENTS = (b"\xcc", b"\xcd")
#: Marks after a letter or digit start a token of their own; an apostrophe may not.
MARKS = re.compile(rb"(?<=[A-Za-z0-9])[!-&(-/:-@[-`{-~]+")


class WordEncoder:
    """Encodes each different word once and joins the words' ids.

    That equals encoding the whole text for vocabularies that drop white space and mark the ends of
    words: there, no token and no special token reaches over a space. Ids are little-endian, 32 bits each.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        if not suffix or self.ids(["a b"]) != self.ids(["a", "b"]):
            raise ValueError(f"{path}: this vocabulary has tokens for white space")
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.lower = self.ids(["Ab"]) == self.ids(["ab"])
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def ids(self, texts: list[str]) -> list[int]:
        return [i for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) for i in x.ids]

    def words(self, text: str) -> list[bytes]:
        """The words of ``text``, in the plainest form with the same ids: marks after a word are words
        of their own, and capitals are small where the vocabulary knows small letters only."""
        data = text.encode()
        plain = data.translate(LOWER) if self.lower else data
        if any(x in plain for x in self.special):
            return data.split()
        return MARKS.sub(rb" \g<0>", data if any(x in data for x in ACCENTS) else plain).split()

    def learn(self, words: list[bytes]) -> None:
        """Remember the ids of ``words``. Those of letters only have one word end each, so many can go as one text."""
        letters = [w for w in words if w.isalpha()]
        some = [b" ".join(letters[k : k + TOGETHER]).decode() for k in range(0, len(letters), TOGETHER)]
        ids = np.array(self.ids(some), "<u4")
        cuts, data = [0, *(4 * np.flatnonzero(self.ends[ids]) + 4).tolist()], ids.tobytes()
        self.known.update((w, data[a:b]) for w, a, b in zip(letters, cuts[:-1], cuts[1:], strict=True))
        others = [w for w in words if not w.isalpha()]
        for w, x in zip(others, self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False), strict=True):
            self.known[w] = np.array(x.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        split = [self.words(text) for text in texts]
        new = set().union(*split)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
        self.learn([w for w in new if w not in self.known])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a worker process, read from its file once."""
    return WordEncoder(path)
