"""Near-duplicate documents: links by exact similarity of word shingles, found through MinHash.

Documents with the same shingles form one class, of which one member goes on. Each has a
signature of MinHash coordinates; two that are similar enough to be linked agree in
``MATCHES`` of them or more, all but surely. Documents are posted under each coordinate and its
value. Values that nobody shares drop out, and with them most documents. Of the rest a document
keeps only its rarest postings: if two documents agree often enough, one of these is common to
both, while the values of a widespread passage drop out.

Within a posting list nobody is compared with everybody. All are compared with its hub, the
document with most company in all lists; those it links need no comparison with each other.
The others are compared with the hub's whole neighbourhood, in tiles of bounded size.

A comparison first counts the coordinates in which two signatures agree. Only documents that agree with
another in ``MATCHES`` or more are read again, for the exact size of what their shingle sets share.

Spark counts a list as one value when it estimates a table's size, so it would send signatures and postings
whole to every executor, through the driver. Joins of these are hinted to sort and merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.components import components
from crease.llm.shingles import distinct_per_row, mix, shingle_hashes, text_slices
from crease.llm.stored import stored

COORDINATES = 64
#: Coordinates in which linked documents agree at least. At a similarity of 0.75 they agree
#: in 48 on average, and in fewer than this with a chance of about 1 in 100,000.
MATCHES = 32
FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
#: Documents and shingles in a block of a neighbourhood, about; a tile compares two blocks.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 500_000
SHARE = 75
#: Up to so many ids (8 bytes each) are sent to every executor to pick out documents; more are joined.
BROADCAST_IDS = 1_000_000


def signatures(docs: DataFrame, size: int = 5) -> DataFrame:
    """Per row: doc_id, n_shingles, set_id (a 128-bit sum over the set), signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                hashes, rows = distinct_per_row(*shingle_hashes(batch.column(1).slice(a, b - a), size))
                cuts = np.searchsorted(rows, np.arange(b - a + 1))
                full = np.flatnonzero(np.diff(cuts))
                sums = np.zeros((b - a, 2), np.uint64)
                least = np.zeros((b - a, COORDINATES), np.uint64)
                if len(full):
                    sums[full, 0] = np.add.reduceat(hashes, cuts[full])
                    sums[full, 1] = np.add.reduceat(mix(hashes), cuts[full])
                    for k, factor in enumerate(FACTORS):
                        least[full, k] = np.minimum.reduceat(hashes * factor, cuts[full])
                values = pa.array((least >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a),
                        pa.array(np.diff(cuts).astype(np.int64)),
                        pa.array([x.tobytes() for x in sums], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1, dtype=np.int32) * COORDINATES), values),
                    ],
                    ["doc_id", "n_shingles", "set_id", "signature"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n_shingles long, set_id binary, signature array<int>")


def rare_postings(signed: DataFrame) -> DataFrame:
    """The postings through which documents meet: key (coordinate and value), doc_id, company."""
    key = (F.col("at").cast("long") * F.lit(1 << 32) + F.col("value")).alias("key")
    posted = signed.select("doc_id", F.posexplode("signature").alias("at", "value")).select("doc_id", key)
    shared = posted.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    own = posted.join(shared.hint("merge"), "key").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
    # values without company are the rarest, so what they take of a document's share is gone already
    rare = F.slice("keys", F.lit(1), F.size("keys") - MATCHES + 1)
    company = F.aggregate("keys", F.lit(0).cast("long"), lambda total, x: total + x["n"])
    return own.filter(F.size("keys") >= MATCHES).select("doc_id", company.alias("company"), F.explode(F.transform(rare, lambda x: x["key"])).alias("key"))


def neighbourhoods(postings: DataFrame) -> DataFrame:
    """Pairs of each posting list's hub and its other members: hub, doc_id."""
    hubs = postings.groupBy("key").agg(F.max_by("doc_id", F.struct("company", "doc_id")).alias("hub"))
    return postings.join(hubs.hint("merge"), "key").filter("doc_id <> hub").select("hub", "doc_id").distinct()


def shingle_sets(docs: DataFrame, size: int = 5) -> DataFrame:
    """Per row: doc_id, n and shingles, the sorted distinct hashes as bytes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                hashes, rows = distinct_per_row(*shingle_hashes(batch.column(1).slice(a, b - a), size))
                cuts = np.searchsorted(rows, np.arange(b - a + 1))
                sets = [hashes[x:y].tobytes() for x, y in zip(cuts, cuts[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(np.diff(cuts)), pa.array(sets, pa.binary())], ["doc_id", "n", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id long, n long, shingles binary")


def similar(left: Column, right: Column) -> Column:
    """Whether two shingle sets are linked."""

    @F.arrow_udf("boolean")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right, strict=True):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            at = np.minimum(np.searchsorted(a, b), len(a) - 1)
            both = int((a[at] == b).sum())
            out.append(100 * both >= SHARE * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    return compare(left, right)


def agreeing(tile: pd.DataFrame) -> pd.DataFrame:
    """The documents of a tile whose signature agrees with another one's in ``MATCHES`` coordinates or more."""
    signatures = np.stack(tile["signature"])
    agreed = np.zeros((len(tile), len(tile)), np.int8)
    for values in signatures.T:
        agreed += values[:, None] == values
    np.fill_diagonal(agreed, 0)
    return tile.loc[(agreed >= MATCHES).any(axis=1), ["hub", "i", "j", "doc_id"]]


def linked_pairs(sets: list[bytes]) -> np.ndarray:
    """A matrix that tells which sets are linked, from the exact sizes of all their intersections."""
    sizes = np.array([len(x) // 8 for x in sets])
    _, column, count = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = count > 1
    number = np.cumsum(common) - 1
    row, column = row[common[column]], number[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[a:b], column[a:b] - first] = 1
        both += held @ held.T
    return 100 * both >= SHARE * (sizes[:, None] + sizes - both)


def tile_links(tile: pd.DataFrame) -> pd.DataFrame:
    """Links that join the linked documents of a tile, one fewer than documents at most."""
    ids, linked = tile["doc_id"].to_numpy(), linked_pairs(tile["shingles"].tolist())
    found, left = [], np.ones(len(ids), bool)
    for k in range(len(ids)):
        edge = [k] if left[k] else []
        left[k] = False
        while edge:
            at = edge.pop()
            new = np.flatnonzero(linked[at] & left)
            left[new] = False
            edge += new.tolist()
            found += [(ids[at], ids[x]) for x in new]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def tiles(near: DataFrame) -> DataFrame:
    """Deal each neighbourhood out to tiles, so that whoever its hub doesn't link meets everyone.

    ``near``: hub, doc_id, n (shingles), linked. Gives hub, doc_id, i, j (the tile's two blocks).
    Blocks of linked documents come first; no two of these meet.
    """
    def blocks(own: Column) -> Column:
        shingles = F.sum(F.when(own, F.col("n")).otherwise(0))
        return F.ceil(F.greatest(F.count_if(own) / BLOCK_DOCUMENTS, shingles / BLOCK_SHINGLES)).cast("int")

    sizes = near.groupBy("hub").agg(blocks(F.col("linked")).alias("done"), blocks(~F.col("linked")).alias("open"))
    dealt = near.join(sizes.filter("open > 0"), "hub")
    own = F.when(F.col("linked"), F.pmod(F.xxhash64("doc_id"), F.col("done"))).otherwise(F.col("done") + F.pmod(F.xxhash64("doc_id"), F.col("open")))
    dealt = dealt.withColumn("own", own.cast("int")).withColumn("all", F.col("done") + F.col("open"))
    first = F.when(F.col("linked"), F.col("done")).otherwise(0)
    others = F.when(F.col("all") == 1, F.array(F.lit(0))).otherwise(F.array_except(F.sequence(first, F.col("all") - 1), F.array("own")))
    met = dealt.select("hub", "doc_id", "own", F.explode(others).alias("other"))
    return met.select("hub", "doc_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def among(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids`` (or isn't, with 'left_anti')."""
    ids = stored(ids.select("doc_id").distinct(), "ids")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)


def links(docs: DataFrame, signed: DataFrame, size: int = 5) -> DataFrame:
    """Links between documents of ``signed`` that join all that are similar, directly or through others."""
    def sets_of(ids: DataFrame) -> DataFrame:
        texts = among(docs.select(F.col("doc_id").cast("long"), "text"), ids).dropDuplicates(["doc_id"])
        return stored(shingle_sets(texts, size).drop("n"), "shingles")

    def of_hub(values: DataFrame, value: str) -> DataFrame:
        return values.select(F.col("doc_id").alias("hub"), F.col(value).alias(f"hub_{value}"))

    near = neighbourhoods(stored(rare_postings(signed), "postings")).join(signed.hint("merge"), "doc_id").join(of_hub(signed, "signature").hint("merge"), "hub")
    agreed = F.aggregate(F.zip_with("signature", "hub_signature", lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    near = stored(near.select("hub", "doc_id", F.col("n_shingles").alias("n"), (agreed >= MATCHES).alias("likely")), "neighbourhoods")
    likely = near.filter("likely").select("hub", "doc_id")
    sets = sets_of(likely.select("doc_id").union(likely.select("hub")))
    compared = likely.join(sets, "doc_id").join(of_hub(sets, "shingles"), "hub")
    linked = stored(compared.filter(similar(F.col("shingles"), F.col("hub_shingles"))).select("hub", "doc_id"), "hub-links")
    judged = near.join(linked.withColumn("linked", F.lit(True)), ["hub", "doc_id"], "left").fillna(False)
    met = tiles(judged).join(signed.select("doc_id", "signature").hint("merge"), "doc_id").groupBy("hub", "i", "j")
    close = stored(met.applyInPandas(agreeing, "hub long, i int, j int, doc_id long"), "close")
    rest = close.join(sets_of(close), "doc_id").groupBy("hub", "i", "j").applyInPandas(tile_links, "a long, b long")
    return linked.union(rest)


def near_duplicates(docs: DataFrame, size: int = 5) -> DataFrame:
    """The group of similar documents that each one belongs to.

    Two documents are linked if their sets of ``size``-word shingles have 75 % or more of their
    union in common. Returns doc_id, n_shingles, component_id (the smallest doc_id that links lead
    to) and kept (doc_id is component_id) for each row. Null, empty and blank texts are linked with
    nothing. Rows that share a doc_id should be copies; they are kept or not together. A row without
    doc_id is kept and has no component_id.
    """
    signed = stored(signatures(docs, size), "signatures")
    usable = signed.filter("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("n_shingles", "set_id").agg(F.min("doc_id").alias("first"), F.any_value("signature").alias("signature"))
    classes = stored(classes, "classes")
    found = components(links(docs, classes.select(F.col("first").alias("doc_id"), "n_shingles", "signature"), size))
    groups = classes.join(found, F.col("first") == F.col("node"), "left").select("n_shingles", "set_id", F.coalesce("component", "first").alias("group"))
    named = signed.drop("signature").join(groups, ["n_shingles", "set_id"], "left")
    named = named.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")))
    return named.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def keep_one(docs: DataFrame, size: int = 5) -> DataFrame:
    """``docs`` without the documents that are near-duplicates of one with a smaller doc_id."""
    return among(docs, near_duplicates(docs, size).filter(~F.col("kept")), "left_anti").select(*docs.columns)
