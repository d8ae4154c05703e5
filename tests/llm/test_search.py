"""Language prediction, benchmark search and near-duplicates on made-up rows, against brute force."""

import itertools
import random
import re

import numpy as np
import pytest

from crease.llm import contamination, language, near_duplicates


def words(rng, n, letters="abcdefghij"):
    return ["".join(rng.choices(letters, k=rng.randrange(2, 7))) for _ in range(n)]


def shingles(text, size=5):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, min(len(w), 1)))}


def test_benchmark_items_are_found_in_long_texts(spark):
    rng = random.Random(1)
    items = [(k, " ".join(words(rng, rng.choice([3, 14, 30, 60, 300])))) for k in range(40)] + [(90, None), (91, "  "), (5, "two words")]
    rows = [(0, None), (1, ""), (2, "two  WORDS")]
    for k in range(60):
        body = words(rng, rng.choice([20, 400, 9000]))
        item = items[k % 40][1].split(" ")
        if k % 3 == 0:  # some words of the item are changed
            item = [w if rng.random() > 0.03 else "zz" for w in item]
        rows.append((10 + k, " ".join([*body[:9], *item, *body[9:]]) if k % 4 else " ".join(body)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    got = {(r.doc_id, r.item_id): r.share for r in contamination.leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = {}
    for k, text in rows:
        runs = {size: shingles(text, size) for size in range(1, 6)}
        for item, body in items:
            need = shingles(body)
            own = runs[max(map(len, need), default=5)]
            if need and len(need & own) >= 0.75 * len(need):
                want[k, item] = len(need & own) / len(need)
    assert got == pytest.approx(want) and len(want) > 30
    assert contamination.without_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).count() == len(rows) - len({k for k, _ in want})
    assert contamination.leaked_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_short_benchmark_items_are_found_in_longer_texts(spark):
    docs = spark.createDataFrame([(1, "so what is the Capital of it then"), (2, "the capital is of it"), (3, "the capital")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "The capital of it"), (8, "then")], "item_id long, text string")
    assert sorted(tuple(r) for r in contamination.leaked_items(docs, items).collect()) == [(1, 7, 1.0), (1, 8, 1.0)]


def test_a_long_benchmark_takes_one_pass_after_another(spark, monkeypatch):
    steps, items_of, stored = [], contamination.Items, contamination.stored
    monkeypatch.setattr(contamination, "ITEMS_PER_PASS", 10)
    monkeypatch.setattr(contamination, "Items", lambda *a: steps.append("collect") or items_of(*a))
    monkeypatch.setattr(contamination, "stored", lambda *a: steps.append("write") or stored(*a))
    rng = random.Random(5)
    items = [(k, " ".join(words(rng, 12))) for k in range(30)]
    docs = spark.createDataFrame([(k, f"before {text} after") for k, text in items] + [(50, "nothing of it"), (51, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in contamination.leaked_items(docs, benchmark).collect()) == [(k, k) for k in range(30)]
    assert steps == ["collect", "write"] * 3
    assert sorted(r.doc_id for r in contamination.without_leaks(docs, benchmark).collect()) == [50, 51]


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 20)
    rng = random.Random(7)
    texts = [None, "", " \n", "one", "One", "a b c d e", "A  b c\nd e", "a b c d e f"]
    common = words(rng, 40)
    for _ in range(12):
        base = words(rng, rng.choice([30, 120, 500]))
        texts.append(" ".join(base))
        for _ in range(rng.choice([1, 3, 40])):
            change = rng.choice([0, 0.01, 0.03, 0.05, 0.08])
            texts.append(" ".join(w if rng.random() > change else "x" + w for w in base))
    texts += [" ".join([*common, *words(rng, 60)]) for _ in range(40)]
    rng.shuffle(texts)
    rows = [(3 * k + 1, t) for k, t in enumerate(texts)]
    sets = {k: shingles(t) for k, t in rows}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, hub string").repartition(7)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}
    assert {r.doc_id for r in near_duplicates.keep_one(docs).collect()} == {k for k in sets if group[k] == k}


def test_near_duplicates_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (6, "a b c d e f")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect())
    assert got == [(0, None, True), (4, 4, True), (4, 4, True), (6, 4, False)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


#: Made-up words in the manner of three languages.
MANNERS = {"aa": "aeiklmn", "bb": "aeoßürst", "cc": "aeéèçqux"}


def test_languages_on_held_out_and_mixed_text(spark):
    rng = random.Random(3)
    rows = []
    for k in range(240):
        name = list(MANNERS)[k % 3]
        lines = [" ".join(words(rng, 9, MANNERS[name])) + "." for _ in range(rng.randrange(1, 6))]
        rows.append((k, "\n".join(lines), name if k % 10 else None))
    rows += [(1000, None, "aa"), (1001, "12 34 --", "aa"), (1002, "", None), (None, "a", "bb"), (1003, "“” …", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.predict_languages(docs).collect()}
    assert len(got) == len(rows)
    held = [k for k in range(240) if got[k].held_out]
    assert 30 < len(held) < 90
    assert sum(got[k].lang_pred == list(MANNERS)[k % 3] for k in held) >= 0.97 * len(held)
    assert all(got[k].lang_pred == "und" and got[k].score == 0 for k in (1000, 1001, 1002, 1003))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language.predict_languages(docs.withColumn("lang", docs.text.substr(0, 0)).filter("1 = 0")).collect()} == set()


def test_rare_languages_are_learned_and_copies_count_once(spark, monkeypatch):
    monkeypatch.setattr(language, "train", lambda texts, labels: sorted(zip(labels, texts, strict=True)))
    long = " ".join(f"word{k}" for k in range(9000))
    rows = [(f"text {k}", "aa") for k in range(5000)] + [("copy", "bb")] * 500 + [("other", "bb"), (long, "cc"), (None, "dd")]
    got = language.fit(spark.createDataFrame(rows, "text string, lang string"), rows=20)
    assert sum(name == "aa" for name, _ in got) == 20
    assert [x for x in got if x[0] != "aa"][:2] == [("bb", "copy"), ("bb", "other")]
    (_, some), places = got[-1], [int(x[4:]) for x in got[-1][1].split()]
    assert 15_000 < len(some) <= 20_020 and len(set(places)) == len(places)
    assert min(places) < 2000 and max(places) > 7000  # passages from all over the text


def test_word_chances_equal_those_over_all_label_paths():
    rng = np.random.default_rng(5)
    chain, moves = np.repeat([0, 1, 2], [4, 1, 5]), rng.normal(size=(3, 3))
    scores, expected = 3 * rng.normal(size=(10, 3)), np.zeros((3, 3))
    got = language.chances(scores, chain, moves, expected)
    want, moved = np.zeros((10, 3)), np.zeros((3, 3))
    for number in range(3):
        at = np.flatnonzero(chain == number)
        paths = list(itertools.product(range(3), repeat=len(at)))
        weights = np.exp([scores[at, path].sum() + sum(moves[a, b] for a, b in itertools.pairwise(path)) for path in paths])
        for path, chance in zip(paths, weights / weights.sum(), strict=True):
            want[at, path] += chance
            for a, b in itertools.pairwise(path):
                moved[a, b] += chance
    assert np.allclose(got, want) and np.allclose(expected, moved)


def test_postings_are_not_sent_through_the_driver(spark):
    rows = [(k, 9, [k // 2 * 100 + x for x in range(near_duplicates.COORDINATES)]) for k in range(20)]
    signed = near_duplicates.stored(spark.createDataFrame(rows, "doc_id long, n_shingles long, signature array<int>"), "signatures")
    postings = near_duplicates.rare_postings(signed)
    for joined in (postings, near_duplicates.neighbourhoods(postings)):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {(r.hub, r.doc_id) for r in near_duplicates.neighbourhoods(postings).collect()} == {(k + 1, k) for k in range(0, 20, 2)}
