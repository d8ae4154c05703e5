"""Removing byte strings that an earlier document has, however they lie in the text.

Documents are taken in batches, in the order of their ids. A text's strings of ``LENGTH`` bytes
fall into stretches: neighbouring strings that share an anchor, the ``ANCHOR`` bytes in them with
the smallest hash. Equal strings have equal anchors. So a first pass exchanges one short key for
each anchor, and only stretches whose anchor occurs again go on, with their bytes, to the part of
the index that their anchor belongs to.

Each part takes the batches one after another. A stretch that an earlier batch has as a whole is
known at once. The strings of the others become a suffix array: sorted by their bytes, which is
the order of the suffixes that begin there. It is scanned along the arrays that the part holds, and
joins them as a new level. Levels of about the same size are merged, so there are few of them.
Hashes only choose what is compared; the bytes decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.shingles import mix, utf8_bytes

LENGTH = 50
ANCHOR = 24
BATCH_BYTES = 4 << 20
#: Bytes of text for each part of the index.
PART_BYTES = 16 << 20
#: Strings with an anchor that more batches have are dealt out one by one, as the anchor's part could overflow.
FREQUENT = 256
FACTOR = 0x9E3779B97F4A7C15
BYTES = mix(np.arange(1, 257, dtype=np.uint64))
#: What the index answers: whether another batch has an anchor, whether many have, whether an earlier document has a string.
ELSEWHERE, MANY, BEFORE = range(3)
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def string_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` codes from each place on, from hashes of halves of doubling length."""
    done, size, part, width = None, 0, codes, 1
    while True:
        if length & width:
            if done is None:
                done = part
            else:
                done = done[: len(codes) - size - width + 1] * np.uint64(pow(FACTOR, width, 1 << 64)) + part[size : len(codes) - width + 1]
            size += width
        if size == length:
            return done
        part = part[:-width] * np.uint64(pow(FACTOR, width, 1 << 64)) + part[width:]
        width *= 2


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each place on."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class Batch:
    """The strings of a batch of documents as stretches: where each begins, how many strings it has, and its anchor's key."""

    def __init__(self, table: pa.Table):
        ids = table["doc_id"].combine_chunks()
        ids = ids if isinstance(ids, pa.Array) else ids.chunk(0)
        order = np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable")
        table = table.take(pa.array(order)).combine_chunks()
        self.ids = np.asarray(table["doc_id"])
        texts = table["text"].combine_chunks()
        self.data, self.starts = utf8_bytes(texts if isinstance(texts, pa.Array) else texts.chunk(0))
        sizes = np.diff(self.starts)
        inside = np.zeros(max(len(self.data) - LENGTH + 1, 0), bool)
        for start, size in zip(self.starts[:-1], sizes, strict=True):
            inside[start : start + max(size - LENGTH + 1, 0)] = True
        self.places = np.flatnonzero(inside)
        self.documents = np.unique(self.ids, return_inverse=True)[1]
        if not len(self.places):
            self.codes = self.stretches = np.zeros(0, np.uint64)
            self.begins = self.counts = self.stretch = np.zeros(0, np.int64)
            return
        self.codes = BYTES[self.data]
        least = least_of(mix(string_hashes(self.codes, ANCHOR)), LENGTH - ANCHOR + 1)[self.places]
        # a stretch ends with its document: neighbours that are copies have it twice
        first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (np.diff(self.places) > 1)])
        self.begins, self.counts = self.places[first], np.diff(np.r_[first, len(self.places)])
        self.stretches, self.stretch = np.unique(mix(least[first]), return_inverse=True)

    def document_at(self, places: np.ndarray) -> np.ndarray:
        """The documents at ``places``, numbered by their ids."""
        return self.documents[np.searchsorted(self.starts, places, side="right") - 1]


class Texts(NamedTuple):
    """Different texts of a batch, each a run of ``counts`` strings, with the first document that has it."""

    keys: np.ndarray
    documents: np.ndarray
    counts: np.ndarray
    texts: pa.Array


class Candidates:
    """The strings of a batch that may occur in several documents.

    ``elsewhere`` tells for each anchor whether another batch has it, ``frequent`` whether many have.
    Only the first document with a stretch asks the index for it; later ones have it from that document.
    """

    def __init__(self, batch: Batch, elsewhere: np.ndarray, frequent: np.ndarray):
        again = elsewhere | (np.bincount(batch.stretch, minlength=len(batch.stretches)) > 1)
        picked = np.flatnonzero(again[batch.stretch])
        self.begins, self.counts = batch.begins[picked], batch.counts[picked]
        texts = cut(batch.data, self.begins, self.counts + LENGTH - 1)
        self.text, first = different(texts)
        self.late = later(batch.document_at(self.begins), self.text, first)
        self.first_counts = self.counts[first]
        anchor = batch.stretch[picked[first]]
        self.split = frequent[anchor]
        whole = first[~self.split]
        singles = spread(self.begins[first[self.split]], self.first_counts[self.split])
        strings = cut(batch.data, singles, np.full(len(singles), LENGTH))
        self.single, first_single = different(strings)
        self.late_single = later(batch.document_at(singles), self.single, first_single)
        asked = singles[first_single]
        hashes = mix(string_hashes(batch.codes, LENGTH)[asked]) if len(asked) else np.zeros(0, np.uint64)
        self.asked = Texts(
            np.r_[batch.stretches[anchor[~self.split]], hashes],
            batch.document_at(np.r_[self.begins[whole], asked]),
            np.r_[self.counts[whole], np.ones(len(asked), np.int64)],
            pa.concat_arrays([texts.take(pa.array(whole)), strings.take(pa.array(first_single))]),
        )

    def known(self, found: np.ndarray) -> np.ndarray:
        """Places of the strings that an earlier document has, from the index's answers for each string ``asked``."""
        split = np.repeat(self.split, self.first_counts)
        known = np.zeros(len(split), bool)
        whole = len(split) - np.count_nonzero(split)
        known[~split] = found[:whole]
        known[split] = found[whole:][self.single] | self.late_single
        offsets = np.cumsum(self.first_counts) - self.first_counts
        before = known[spread(offsets[self.text], self.counts)] | np.repeat(self.late, self.counts)
        return spread(self.begins, self.counts)[before]


def spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` consecutive numbers from each of ``begins``."""
    return np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def cut(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return binaries(data[spread(begins, sizes)], sizes)


def binaries(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """``data`` as consecutive values of ``sizes`` bytes."""
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def different(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers the different ``texts``: each one's number, and where each number comes first."""
    found = texts.dictionary_encode()
    number = found.indices.to_numpy().astype(np.int64)
    first = np.zeros(len(found.dictionary), np.int64)
    first[number[::-1]] = np.arange(len(number))[::-1]
    return number, first


def later(documents: np.ndarray, number: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each text's document comes after the first one with that text."""
    return documents > documents[first][number]


def by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings the keys of each part of the index together, and where each part's begin."""
    part = (keys % np.uint64(parts)).astype(np.min_scalar_type(parts))  # numpy sorts short numbers much faster
    return np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])


def dealt(batch: int, keys: np.ndarray, parts: int, content: Callable[[np.ndarray], bytes]) -> pa.Table:
    """One row for each part of the index, with the ``content`` for the keys that belong there."""
    order, cuts = by_part(keys, parts)
    full = np.flatnonzero(np.diff(cuts))
    rows = [content(order[cuts[p] : cuts[p + 1]]) for p in full]
    return pa.table({"part": pa.array(full, pa.int64()), "batch": pa.array([batch] * len(full), pa.int64()), "sent": pa.array(rows, pa.binary())})


def short(keys: np.ndarray) -> np.ndarray:
    """The upper half of each key, which is enough to tell most of a part's anchors apart."""
    return (keys >> np.uint64(32)).astype("<u4")


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as steps from one to the next, all first bytes together, then all second ones and
    so on: steps are small, so their leading bytes compress well."""
    steps = np.diff(keys, prepend=keys.dtype.type(0))
    return pa.compress(steps.view(np.uint8).reshape(len(keys), -1).T.tobytes(), codec="zstd", asbytes=True)


def decompressed(data: bytes) -> bytes:
    with pa.input_stream(pa.py_buffer(data), compression="zstd") as stream:
        return stream.read()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(decompressed(data), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype="<u4")


def sealed(asked: Texts, some: np.ndarray) -> bytes:
    """``some`` of the texts in one message: their number, then keys, documents, counts and bytes."""
    numbers = np.concatenate([[len(some)], short(asked.keys[some]), asked.documents[some], asked.counts[some]]).astype("<u4")
    texts = asked.texts.take(pa.array(some)).buffers()[2].slice(0, int((asked.counts[some] + LENGTH - 1).sum()))
    return pa.compress(numbers.tobytes() + texts.to_pybytes(), codec="zstd", asbytes=True)


def opened(message: bytes) -> Texts:
    data = decompressed(message)
    number = int(np.frombuffer(data, "<u4", 1)[0])
    keys, documents, counts = np.frombuffer(data, "<u4", 3 * number, 4).reshape(3, number)
    counts = counts.astype(np.int64)
    return Texts(keys, documents, counts, binaries(np.frombuffer(data, np.uint8, offset=4 + 12 * number), counts + LENGTH - 1))


def answers(replies: pa.Table, kind: int, keys: np.ndarray, parts: int, counts: np.ndarray | None = None) -> np.ndarray:
    """The index's answers for the ``keys`` that ``dealt`` sent, ``counts`` for each one (or one)."""
    counts = np.ones(len(keys), np.int64) if counts is None else counts
    offsets = np.cumsum(counts) - counts
    found = np.zeros(counts.sum(), bool)
    order, cuts = by_part(keys, parts)
    for row in replies.to_pylist():
        if row["kind"] == kind:
            own = order[cuts[row["part"]] : cuts[row["part"] + 1]]
            places = spread(offsets[own], counts[own])
            found[places] = np.unpackbits(np.frombuffer(row["found"], np.uint8), count=len(places)).astype(bool)
    return found


def holds(level: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` the sorted array ``level`` has."""
    return level[np.minimum(np.searchsorted(level, keys), len(level) - 1)] == keys


class Levels:
    """A family of suffix arrays without common strings, each over four times as long as the next.

    An array holds the first ``LENGTH`` bytes of its suffixes, in order.
    """

    def __init__(self) -> None:
        self.arrays: list[np.ndarray] = []

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for level in self.arrays:
            found |= holds(level, keys)
        return found

    def add(self, keys: np.ndarray) -> None:
        while self.arrays and len(self.arrays[-1]) <= 4 * len(keys):
            keys = np.sort(np.concatenate([self.arrays.pop(), keys]), kind="stable")  # merges the two sorted runs
        if len(keys):
            self.arrays.append(keys)

    def take(self, strings: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Add a batch's strings, and tell which of them an earlier batch or document has.

        Equal strings come in the order of their documents.
        """
        order = np.argsort(strings, kind="stable")
        suffixes, documents = strings[order], documents[order]
        begins = np.flatnonzero(np.r_[True, suffixes[1:] != suffixes[:-1]])
        sizes = np.diff(np.r_[begins, len(suffixes)])
        known = self.holds(suffixes[begins])
        self.add(suffixes[begins][~known])
        found = np.zeros(len(strings), bool)
        found[order] = np.repeat(known, sizes) | (documents > np.repeat(documents[begins], sizes))
        return found


def in_order(table: pa.Table) -> Iterator[dict]:
    yield from table.sort_by("batch").to_pylist()


def reply(rows: list[tuple[dict, np.ndarray]], kind: int) -> pa.Table:
    return pa.table(
        {
            "batch": pa.array([r["batch"] for r, _ in rows], pa.int64()),
            "kind": pa.array([kind] * len(rows), pa.int64()),
            "part": pa.array([r["part"] for r, _ in rows], pa.int64()),
            "found": pa.array([np.packbits(x).tobytes() for _, x in rows], pa.binary()),
        }
    )


def known_elsewhere(table: pa.Table, frequent: int) -> pa.Table:
    """For each batch's anchors in one part of the index, whether another batch has them, and whether over ``frequent`` have."""
    rows = [(row, unpacked(row["sent"])) for row in in_order(table)]
    keys, counts = np.unique(np.concatenate([np.unique(x) for _, x in rows]), return_counts=True)
    numbers = [(row, counts[np.searchsorted(keys, x)]) for row, x in rows]
    many = [(row, x > frequent) for row, x in numbers if x.max() > frequent]
    return pa.concat_tables([reply([(row, x > 1) for row, x in numbers], ELSEWHERE), reply(many, MANY)])


def known_before(table: pa.Table) -> pa.Table:
    """For each batch's strings in one part of the index, whether an earlier document has them."""
    rows = [(row, opened(row["sent"])) for row in in_order(table)]
    keys = np.concatenate([asked.keys for _, asked in rows])
    _, first = different(pa.concat_arrays([asked.texts for _, asked in rows]))
    new = np.zeros(len(keys), bool)
    new[first] = True
    # strings of different texts can only be equal if the texts have one anchor
    _, anchor, texts = np.unique(keys[first], return_inverse=True, return_counts=True)
    compared = np.zeros(len(keys), bool)
    compared[first] = texts[anchor] > 1
    levels, replies, done = Levels(), [], 0
    for row, asked in rows:
        own = slice(done, done + len(asked.keys))
        done = own.stop
        found = np.repeat(~new[own], asked.counts)
        some = compared[own]
        if some.any():
            data = np.frombuffer(asked.texts.buffers()[2], np.uint8)
            begins = np.frombuffer(asked.texts.buffers()[1], np.int64)[:-1]
            places = spread(begins[some], asked.counts[some])
            strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[places].view(f"S{LENGTH}").ravel()
            found[np.repeat(some, asked.counts)] = levels.take(strings, np.repeat(asked.documents[some], asked.counts[some]))
        replies.append((row, found))
    return reply(replies, BEFORE)


def candidates(batch: Batch, replies: pa.Table, parts: int) -> Candidates:
    return Candidates(batch, *(answers(replies, kind, batch.stretches, parts) for kind in (ELSEWHERE, MANY)))


def spans_of(batch: Batch, replies: pa.Table, parts: int) -> pa.Table:
    """Each document's removed spans and what is left of it."""
    some = candidates(batch, replies, parts)
    before = some.known(answers(replies, BEFORE, some.asked.keys, parts, some.asked.counts))
    starts = np.zeros(len(batch.data) + 1, np.int8)
    ends = np.zeros(len(batch.data) + 1, np.int8)
    starts[before], ends[before + LENGTH] = 1, 1
    removed = np.cumsum(starts[:-1] - ends[:-1], dtype=np.int32) > 0
    spans, left = [], []
    for a, b in zip(batch.starts, batch.starts[1:], strict=False):
        turns = np.flatnonzero(np.diff(np.r_[False, removed[a:b], False].astype(np.int8)))
        spans.append([{"start": int(s), "length": int(e - s)} for s, e in zip(turns[::2], turns[1::2], strict=True)])
        left.append(batch.data[a:b][~removed[a:b]].tobytes())
    ids = pa.array(batch.ids, mask=batch.ids == np.iinfo(np.int64).min)
    return pa.table({"doc_id": ids, "n_bytes": pa.array(np.diff(batch.starts)), "spans": pa.array(spans, SPANS), "left": pa.array(left, pa.binary())})


def batched(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, text and batch: consecutive ranges of ids with about ``BATCH_BYTES`` each, of ``size`` bytes in all.

    A text weighs as many rows as it has started units of 1/1000 of a batch, so ranges of long texts have fewer.
    """
    known = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).min)).alias("doc_id"), "text")
    number = -(-size // BATCH_BYTES)
    shares = [k / number for k in range(1, number)]
    units = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) * 1000 / BATCH_BYTES).cast("int")
    weighed = known.select("doc_id", F.explode(F.array_repeat(F.lit(0), F.greatest(units, F.lit(1)))))
    cuts = weighed.agg(F.percentile_approx("doc_id", shares, 100 * number)).first()[0] if shares else []
    splits = [-float("inf"), *sorted({float(x) for x in cuts or [0]}), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="id", outputCol="batch").transform(known.withColumn("id", F.col("doc_id").cast("double")))
    return cut.select("doc_id", "text", F.col("batch").cast("long").alias("batch"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each byte that lies in a string of ``LENGTH`` bytes which a document with a smaller doc_id has.

    Texts are UTF-8 bytes; strings are judged on the whole input and never reach over a document's
    end. Returns for each row doc_id, n_bytes, spans (start and length in bytes of each removed run)
    and left (the other bytes). A null text counts as empty. A null doc_id counts as the smallest;
    rows that share a doc_id remove nothing from each other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, frequent = 1 + size // PART_BYTES, FREQUENT
    by_batch, rows = batched(docs, size).groupBy("batch"), "part long, batch long, sent binary"

    def anchors(table: pa.Table) -> pa.Table:
        keys = Batch(table).stretches
        return dealt(table["batch"][0].as_py(), keys, parts, lambda some: packed(short(keys[some])))

    def strings(table: pa.Table, replies: pa.Table) -> pa.Table:
        asked = candidates(Batch(table), replies, parts).asked
        return dealt(table["batch"][0].as_py(), asked.keys, parts, lambda some: sealed(asked, some))

    def elsewhere_of(table: pa.Table) -> pa.Table:
        return known_elsewhere(table, frequent)

    def answered(sent: DataFrame, by: Callable[[pa.Table], pa.Table]) -> DataFrame:
        return sent.groupBy("part").applyInArrow(by, "batch long, kind long, part long, found binary")

    def cleaned(table: pa.Table, replies: pa.Table) -> pa.Table:
        return spans_of(Batch(table), replies, parts)

    elsewhere = answered(by_batch.applyInArrow(anchors, rows), elsewhere_of)
    before = answered(by_batch.cogroup(elsewhere.groupBy("batch")).applyInArrow(strings, rows), known_before)
    told = elsewhere.union(before).groupBy("batch")
    return by_batch.cogroup(told).applyInArrow(cleaned, "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, left binary")
