"""Source divergence against a plain version in Python, on made-up documents."""

import random
import re
from collections import Counter, defaultdict

from crease.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows, least, k):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [x.translate(SMALL) for x in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    result = []
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= least]
        sources = [s for x, s in groups if x == lang]

        def frequencies(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = frequencies(sum((groups[lang, s] for s in sources), Counter()))
        own = {s: frequencies(groups[lang, s]) for s in sources}
        for s in sources:
            pairs = sorted((-sum((own[s][t] - own[o][t]) ** 2 // (own[s][t] + own[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            more = [t for t in kept if groups[lang, s][t] and own[s][t] > whole[t]]
            terms = sorted((-((own[s][t] - whole[t]) ** 2 // (own[s][t] + whole[t])), t.encode()) for t in more)[:k]
            for part, ranked in (("pair", pairs), ("term", terms)):
                result += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(result)


def rows_of(found):
    return sorted(tuple(r) for r in found.collect())


def test_equals_a_plain_version(spark):
    rng = random.Random(3)
    words = ["Über", "über", "a", "B", "b", "the", "cat1dog", "x-y", "中文", "é", "\x7fz", "12", "ſ", *"cdefgh"]
    rows = []
    for k in range(400):
        lang, source = rng.choice(["en", "de", None, ""]), rng.choice(["one", "two", "three", "Ω", None])
        some = words[k % 3 :: 2] if source == "two" else words
        rows.append((" ".join(rng.choices(some, k=rng.randrange(12))) or None, lang, source, k))
    rows += [("never seen elsewhere", "fr", "one", 1), (None, "fr", "two", 2), ("the " * 5000, "en", "one", 3)] + rows[:30]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, n long").repartition(7)
    for least, k in ((10, 10), (20, 3)):
        assert rows_of(divergence.source_divergence(docs, least, k)) == plain_divergence([r[:3] for r in rows], least, k)


def test_counts_passed_on_early_add_up(spark):
    docs = spark.createDataFrame([("a b c", "en", "x"), ("a a d", "en", "x")] * 10, "text string, lang string, source string").select("lang", "source", "text")
    assert sorted(tuple(r) for r in divergence.term_counts(docs).collect()) == [
        ("en", "x", "a", 30, 20), ("en", "x", "b", 10, 10), ("en", "x", "c", 10, 10), ("en", "x", "d", 10, 10)]


def test_an_empty_table_gives_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()
