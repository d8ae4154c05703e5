"""Quality rules and site boilerplate against plain Python on made-up rows."""

import random
import re
from collections import Counter

import pytest

from crease.llm import boilerplate, quality


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    found = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {k + j for k in range(len(words) - 2) if found[tuple(words[k : k + 3])] > 1 for j in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    parts = ["the", "a", "of", "x#", "|", "é*", "\x1c", " ", "\n", "\n\n", "\t", "a b c d\n", "für"]
    made = [" ".join(rng.choices(parts[: rng.randrange(2, 13)], k=rng.randrange(0, 200))) for _ in range(120)]
    return [None, "", "\n", "one", "one two", "a b c", *made, "good plain words of the text " * 2000]


def test_measures(spark, texts):
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, found int")
    rows = quality.quality_report(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == by_hand(texts[r.doc_id]), texts[r.doc_id]
        assert not (r.kept and r.base_failed)


def test_rules_keep_prose_and_drop_symbols(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(90)]
    prose = " ".join(w if k % 4 else "the" for k, w in enumerate(words))
    docs = spark.createDataFrame([(1, prose), (2, prose.replace(" ", " ## ")), (3, None)], "doc_id long, text string")
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [1]


def test_quality_runs_without_python(spark):
    plan = quality.quality_report(spark.createDataFrame([(1, "a")], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_site_boilerplate(spark):
    rows = [(k, "big", f"menu\nown {k}\n menu ", "m") for k in range(40)] + [(100 + k, "big", f"own {k}\n\nrare", "m") for k in range(2)]
    rows += [(200, None, "menu\nx", "m"), (201, "small", "menu", None), (202, "big", None, "m"), (203, "big", "", "m"), (204, "big", "menu", "m")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, site string")
    got = {r.doc_id: (r.text, r.n_dropped_lines) for r in boilerplate.drop_boilerplate(docs).collect()}
    assert len(got) == len(rows)
    assert got[7] == ("own 7", 2) and got[100] == ("own 0\n\nrare", 0)
    assert got[200] == ("menu\nx", 0) and got[201] == ("menu", 0) and got[202] == (None, 0) and got[203] == ("", 0) and got[204] == ("", 1)
    assert boilerplate.drop_boilerplate(docs.limit(0)).count() == 0


def test_boilerplate_of_a_site_section(spark):
    rows = [(k, "big", f"own {k}\nsection menu" if k < 12 else f"own {k}\nby chance" if k < 20 else f"own {k}") for k in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in boilerplate.drop_boilerplate(docs).collect()}
    assert got == {k: text.removesuffix("\nsection menu") for k, _, text in rows}


def test_boilerplate_equals_plain_counting(spark):
    rng = random.Random(8)
    lines = [f"line {k}" for k in range(60)] + ["", "  ", "line 1 ", "\tline 2", "é"]
    rows = []
    for k in range(400):
        own = [rng.choice(lines[: rng.choice([5, 65])]) for _ in range(rng.randrange(6))]
        rows.append((k, rng.choice(["a", "a", "b", None]), rng.choice(["\n".join(own)] * 20 + [None])))
    pages = Counter(site for _, site, _ in rows)
    found = Counter((site, line) for _, site, text in rows for line in {x.strip() for x in (text or "").split("\n")} - {""})
    common = {key for key, n in found.items() if n >= 3 and n > 0.05 * pages[key[0]]}
    want = {k: text if text is None else "\n".join(x for x in text.split("\n") if (site, x.strip()) not in common) for k, site, text in rows}
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert {r.doc_id: r.text for r in boilerplate.drop_boilerplate(docs, ratio=0.05).collect()} == want
    assert 0 < len(common) < len(found)
