"""Token ids of documents in shards, with constant-time access by document key.

A stored corpus is a Parquet folder with one row for each shard. A shard holds the raw ids
of consecutive documents in ascending key order and a minimal perfect hash index over their
keys: a key's hash leads to its slot, the slot keeps a fingerprint of the key and the number
of its first document in the shard, and the document's offset leads to its ids. Parquet skips
all shards whose key range does not hold a wanted key.

The index has levels of bits. A key's hash picks one bit of a level; keys that are alone on
their bit are placed there, the rest go to the next level. A key's slot is the number of set
bits before its own, so n keys take the slots 0 to n-1.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.shingles import mix
from crease.llm.token_counts import in_slices
from crease.llm.tokens import encoder

#: Stands for a null key, which sorts before all others.
NULL_KEY = np.iinfo(np.int64).min
SHARD = (
    "part int, shard int, first_key long, last_key long, n_docs long, n_tokens long, "
    "keys array<long>, offsets array<long>, level_bits array<long>, bits binary, fingerprints binary, slots binary, ids binary"
)


def spots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit that each key has in a level of ``size`` bits."""
    return (mix(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ np.uint64(0xD1B54A32D192ED03)) >> np.uint64(32)).astype("<u4")


class KeyIndex:
    """A minimal perfect hash index from distinct integer keys to numbers."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, prints: np.ndarray, slots: np.ndarray):
        self.sizes, self.bits, self.prints, self.slots = sizes, bits, prints, slots
        self.bases = np.concatenate([[0], np.cumsum(sizes)])
        self.before = np.concatenate([[0], np.cumsum(bits)])

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> KeyIndex:
        sizes, levels, left = [], [], keys
        while len(left):
            sizes.append(2 * len(left))
            at = spots(left, len(levels), sizes[-1])
            alone = np.bincount(at, minlength=sizes[-1]) == 1
            levels.append(alone)
            left = left[~alone[at]]
        index = cls(np.array(sizes, np.int64), np.concatenate(levels or [np.zeros(0, bool)]), np.zeros(len(keys), "<u4"), np.zeros(len(keys), "<u4"))
        slot = index.slot_of(keys)
        index.prints[slot], index.slots[slot] = fingerprints(keys), values
        return index

    def slot_of(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 where no level has its bit set."""
        slot = np.full(len(keys), -1)
        for level, size in enumerate(self.sizes):
            open_ = np.flatnonzero(slot < 0)
            at = self.bases[level] + spots(keys[open_], level, size)
            hit = self.bits[at]
            slot[open_[hit]] = self.before[at[hit]]
        return slot

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number stored for each key, -1 for a key that the fingerprint shows to be another."""
        if not len(self.slots):
            return np.full(len(keys), -1)
        slot = self.slot_of(keys)
        return np.where((slot >= 0) & (self.prints[slot] == fingerprints(keys)), self.slots[slot].astype(np.int64), -1)


def shard_row(number: int, keys: list[int], encoded: list[bytes]) -> dict:
    values = np.array(keys, np.int64)
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    index = KeyIndex.build(values[first], first)
    offsets = np.cumsum([0] + [len(x) // 4 for x in encoded])
    return {
        "part": TaskContext.get().partitionId(), "shard": number, "first_key": keys[0], "last_key": keys[-1],
        "n_docs": len(keys), "n_tokens": int(offsets[-1]), "keys": keys, "offsets": offsets.tolist(),
        "level_bits": index.sizes.tolist(), "bits": np.packbits(index.bits).tobytes(),
        "fingerprints": index.prints.tobytes(), "slots": index.slots.tobytes(), "ids": b"".join(encoded),
    }


def arrow_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "array<long>": pa.list_(pa.int64()), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split(" ") for x in SHARD.split(", "))])


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, shard_tokens: int = 1 << 20) -> None:
    """Encode ``docs`` (doc_id, text) and store their ids at ``path``, which must not exist yet.

    Documents go in ascending doc_id order, each followed by ``end_id``; a shard ends once it has
    ``shard_tokens`` ids. A null text counts as empty. A null doc_id sorts first. Documents that
    share a doc_id are all stored, one after another.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = arrow_schema()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, keys, encoded, size = 0, [], [], 0
        for batch in batches:
            ids, at = batch.column(0).fill_null(NULL_KEY).to_pylist(), 0
            for some in in_slices(batch.column(1).to_pylist()):
                for x in encoder(tokenizer_path).encode(some):
                    keys.append(ids[at])
                    encoded.append(x + end)
                    at, size = at + 1, size + len(x) // 4 + 1
                    if size >= shard_tokens:
                        yield pa.RecordBatch.from_pylist([shard_row(number, keys, encoded)], schema)
                        number, keys, encoded, size = number + 1, [], [], 0
        if keys:
            yield pa.RecordBatch.from_pylist([shard_row(number, keys, encoded)], schema)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD).write.option("compression", "zstd").parquet(path)


def shard_starts(shards: DataFrame) -> DataFrame:
    """The number of ids before each shard, summed within parts and over the parts' totals."""
    def before(*by: str) -> Column:
        whole = Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n_tokens").over(whole), F.lit(0))

    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select("part", before("part").alias("part_start"))
    return shards.select("part", "shard", before("part", "shard").alias("shard_start")).join(parts, "part").select(
        "part", "shard", (F.col("part_start") + F.col("shard_start")).alias("shard_start")
    )


def documents_of(row: dict, wanted: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Key, offset in the shard and ids of the documents with the wanted keys, found by the index."""
    sizes = np.array(row["level_bits"], np.int64)
    bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
    index = KeyIndex(sizes, bits, np.frombuffer(row["fingerprints"], "<u4"), np.frombuffer(row["slots"], "<u4"))
    keys, offsets, ids = row["keys"], row["offsets"], memoryview(row["ids"])
    for key, at in zip(wanted.tolist(), index.find(wanted).tolist(), strict=True):
        while 0 <= at < len(keys) and keys[at] == key:  # documents that share a key lie together
            yield key, offsets[at], bytes(ids[4 * offsets[at] : 4 * offsets[at + 1]])
            at += 1


def read_tokens(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """The stored documents: doc_id, part and shard, offset (ids of the shard before it), n_tokens, ids.

    With ``keys``, a list small enough to write down, only the documents with these keys are
    read, and only from shards whose key range holds one of them.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    wanted = None if keys is None else np.unique(np.array(keys, np.int64))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                found = list(documents_of(row, np.unique(np.array(row["keys"], np.int64)) if wanted is None else wanted))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(found), pa.int32()),
                        pa.array([row["shard"]] * len(found), pa.int32()),
                        pa.array([None if x[0] == NULL_KEY else x[0] for x in found], pa.int64()),
                        pa.array([x[1] for x in found], pa.int64()),
                        pa.array([x[2] for x in found], pa.binary()),
                    ],
                    ["part", "shard", "doc_id", "offset", "ids"],
                )

    picked = shards
    if keys is not None:
        ranges = [(F.col("first_key") <= int(k)) & (F.col("last_key") >= int(k)) for k in wanted]
        picked = shards.filter(reduce(Column.__or__, ranges, F.lit(False)))
    read = picked.mapInArrow(documents, "part int, shard int, doc_id long, offset long, ids binary")
    return read.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def with_starts(found: DataFrame, path: str) -> DataFrame:
    """Add start, the number of ids of all documents before, to documents read from ``path``.

    The ids themselves needn't be among the columns; dropping them first saves moving them.
    """
    starts = shard_starts(found.sparkSession.read.schema(SHARD).parquet(path).select("part", "shard", "n_tokens"))
    return found.join(starts, ["part", "shard"]).withColumn("start", F.col("shard_start") + F.col("offset")).drop("shard_start")
