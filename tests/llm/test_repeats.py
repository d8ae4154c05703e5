"""Repeated strings and repeated sentences on made-up rows, against brute force."""

import random

import pytest

from crease.llm import jobs, repeats, sentences


def by_hand(rows):
    first = {}
    texts = [(k if k is not None else -(2**63), (t or "").encode()) for k, t in rows]
    for k, t in texts:
        for p in range(len(t) - 49):
            first[t[p : p + 50]] = min(first.get(t[p : p + 50], k), k)
    out = []
    for k, t in texts:
        gone = set()
        for p in range(len(t) - 49):
            if first[t[p : p + 50]] < k:
                gone.update(range(p, p + 50))
        runs = sum(p - 1 not in gone for p in gone)
        out.append((k, len(t), len(gone), runs, bytes(b for p, b in enumerate(t) if p not in gone)))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    letters = "abcdefgh éß 🏏\n"

    def text(n):
        return "".join(rng.choices(letters, k=n))

    shared = [text(n) for n in (49, 50, 51, 90, 300)]
    made = [None, "", "short", "a" * 300, "a" * 120, "ab" * 90, "ab" * 25]
    for _ in range(90):
        made.append("".join(rng.choice([text(rng.randrange(80)), rng.choice(shared), rng.choice(shared)[7:70]]) for _ in range(6)))
    made += [made[20]] * 12
    rng.shuffle(made)
    return [*((5 * k - 100, t) for k, t in enumerate(made)), (None, made[3]), (0, made[30]), (0, made[30])]


@pytest.mark.parametrize(("batch_bytes", "part_bytes", "frequent"), [(1 << 22, 1 << 24, 256), (3000, 5000, 256), (1000, 5000, 3)])
def test_repeated_strings_equal_brute_force(spark, rows, monkeypatch, batch_bytes, part_bytes, frequent):
    monkeypatch.setattr(repeats, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(repeats, "PART_BYTES", part_bytes)
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, batch string").repartition(5)
    got = [
        (r.doc_id if r.doc_id is not None else -(2**63), r.n_bytes, sum(s.length for s in r.spans), len(r.spans), bytes(r.left))
        for r in repeats.remove_repeats(docs).collect()
    ]
    assert sorted(got) == by_hand(rows)


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_with_one_key_are_told_apart_by_their_bytes(rows):
    np, seen, batches, expected = repeats.np, set(), [], []
    for k, text in enumerate(t.encode() for _, t in rows if t and len(t.encode()) >= 50):
        strings = [text[p : p + 50] for p in range(len(text) - 49)]
        texts = repeats.binaries(np.frombuffer(text, "u1"), np.array([len(text)]))
        asked = repeats.Texts(np.array([7 << 32], "u8"), np.array([0]), np.array([len(strings)]), texts)
        batches.append({"part": 0, "batch": k, "sent": repeats.sealed(asked, np.array([0]))})
        expected.append([x in seen for x in strings])
        seen.update(strings)
    for reply, known in zip(repeats.known_before(repeats.pa.Table.from_pylist(batches)).to_pylist(), expected, strict=True):
        assert np.unpackbits(np.frombuffer(reply["found"], "u1"), count=len(known)).astype(bool).tolist() == known


def test_levels_stay_few():
    levels = repeats.Levels()
    for k in range(200):
        levels.add(repeats.np.arange(100 * k, 100 * k + 100, dtype="u8"))
    assert len(levels.arrays) < 10 and levels.holds(repeats.np.array([0, 19_999, 20_000], "u8")).tolist() == [True, True, False]


def test_repeated_sentences(spark):
    rows = [
        (3, "One two three four five. Six!\nown words of the third text"),
        (1, "Before.  one TWO three, four five! After"),
        (2, None),
        (7, ""),
        (9, "one two three four five\none two three four five. Short one."),
        (None, "own words of the third text"),
    ]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    found = sentences.repeated_units(docs)
    got = sorted((r.doc_id, r.start, r.length, r.first_doc_id, r.first_start) for r in found.collect())
    assert got == [(3, 0, 24, 1, 7), (3, 30, 27, None, 0), (9, 0, 23, 1, 7), (9, 24, 24, 1, 7)]
    left = {r.doc_id: r.text for r in sentences.cut_out(docs, found).collect()}
    assert left == {3: " Six!\n", 1: rows[1][1], 2: None, 7: "", 9: "\n Short one.", None: rows[5][1]}
    assert sentences.repeated_units(docs.limit(0)).count() == 0


def test_repeated_lines_go_as_a_whole(spark):
    rows = [
        (1, "Read on\nThe first sentence has six words. So short.\n* * *\nकी"),
        (2, "read on!\nthe first sentence has six words.  So short.\n***\nका\n\nThe first sentence has six words. New end."),
        (3, "Own text"),
        (3, "READ ON\nown text, but longer"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted((r.doc_id, r.text) for r in sentences.cut_out(docs, sentences.repeated_units(docs)).collect())
    assert left == [rows[0], (2, "\n\n\nका\n\n New end."), (3, "\nown text, but longer"), (3, "Own text")]


def test_cleaned_documents_tell_what_was_removed(spark, scratch):
    rows = [(1, "One line\nowned", "a"), (2, "one line\nnew", "a"), (3, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.text, [tuple(x) for x in r.removed]) for r in jobs.repeated_sentences(spark, scratch).collect()}
    assert got == {1: ("One line\nowned", []), 2: ("\nnew", [(0, 8, 1, 0)]), 3: (None, [])}


def test_copies_of_one_string_in_neighbouring_documents(spark):
    text = "These are fifty bytes, no more and no fewer, yes. "
    docs = spark.createDataFrame([(1, text), (2, text), (3, text[:49])], "doc_id long, text string")
    got = {r.doc_id: [tuple(x) for x in r.spans] for r in repeats.remove_repeats(docs).collect()}
    assert got == {1: [], 2: [(0, 50)], 3: []}


def test_repeated_lines_and_sentences_equal_plain_search(spark):
    rng = random.Random(6)
    parts = [" ".join(rng.choices(["one", "Two", "three,", "é", "five"], k=rng.randrange(1, 8))) + rng.choice([".", "!", "?"]) for _ in range(60)]
    rows = [(k, "\n".join(" ".join(rng.choices(parts, k=rng.randrange(3))) for _ in range(rng.randrange(5)))) for k in range(80)]
    seen, want = {}, []
    for k, text in rows:
        places, at = [], 0
        for line in text.split("\n"):
            whole = [w.strip(".,!?") for w in line.lower().split()]
            if whole:
                places.append((at, len(line), tuple(whole)))
            begin, own = 0, []
            for end, sign in enumerate(line):
                if sign in ".!?":
                    own = [w.strip(".,!?") for w in line[begin : end + 1].lower().split()]
                    if 5 <= len(own) < len(whole):
                        places.append((at + begin, end + 1 - begin, tuple(own)))
                    begin = end + 1
            at += len(line) + 1
        for start, length, unit in sorted(places):
            first = seen.setdefault(unit, (k, start))
            if first != (k, start):
                want.append((k, start, length, *first))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.start, r.length, r.first_doc_id, r.first_start) for r in sentences.repeated_units(docs).collect()]
    assert sorted(got) == sorted(want) and want
