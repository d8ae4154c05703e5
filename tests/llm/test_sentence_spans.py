"""Sentences and their words, on made-up text, against one expression that defines them."""

import random
import re

from crease.llm import sentences

SENTENCE = re.compile(r"[^\n]+?(?:[.!?]+(?=\s)|$)", re.MULTILINE)


def test_spans_and_words_equal_their_definition():
    rng = random.Random(3)
    for _ in range(20_000):
        line = "".join(rng.choices("ab.!? \r\t_é́Σ\x1c\x85A1-", k=rng.randrange(1, 24)))
        spans = list(sentences.sentence_spans(f"x\n{line}\ny", 2, 2 + len(line)))
        assert spans == [(s.start() + 2, s.end() + 2) for s in SENTENCE.finditer(line)], line
        assert sentences.lower_words(line) == sentences.WORD.findall(line.lower()), line


def test_ascii_texts_need_no_expression_for_words(monkeypatch):
    monkeypatch.setattr(sentences, "WORD", None)
    assert sentences.lower_words("It's 4_5, NOT 45!") == ["it", "s", "4_5", "not", "45"]
