"""Packing tokenized documents into training sequences of a fixed length, with little waste.

Documents are placed from the longest to the shortest. In each round all documents of one
length look for the tightest gap that takes them, share out the sequences with that gap by
their rank, and leave smaller gaps to the next round. Documents of one length are alike, and
so are gaps of one size, so a round works on sizes with counts. Its work and the plan it
yields are bounded by the sequence length, however many documents there are. Spark ranks
the documents and finds each one's place in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.stored import stored
from crease.llm.token_counts import in_slices
from crease.llm.tokens import encoder

#: Bits for a document's rank among those of its length.
RANK_BITS = 48


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Each document's token ids with an end id after them, cut into pieces of ``capacity``.

    Columns: doc_id, piece (from 0), start (ids of the document before it), length, and ids
    (little-endian, 32 bits each). A null text counts as empty and gives one piece, the end id.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, at = batch.column(0), batch.column(1), 0
            for some in in_slices(texts.to_pylist()):
                encoded = [x + end for x in encoder(tokenizer_path).encode(some)]
                rows = [(k, s) for k, x in enumerate(encoded) for s in range(0, len(x) // 4, capacity)]
                pieces = [encoded[k][4 * s : 4 * (s + capacity)] for k, s in rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array([at + k for k, _ in rows])),
                        pa.array([s // capacity for _, s in rows], pa.int32()),
                        pa.array([s for _, s in rows], pa.int64()),
                        pa.array([len(x) // 4 for x in pieces], pa.int64()),
                        pa.array(pieces, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )
                at += len(some)

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {doc_id}, piece int, start long, length long, ids binary")


def best_fit_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the documents of each length go, given how many there are.

    A row places the documents of ``length`` whose rank is ``rank`` or more, up to the next
    row's: ``each`` of them per sequence from ``sequence`` on, the first one at ``offset``.
    """
    sizes: list[int] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    rows, opened = [], 0

    def leave(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in gaps:
                insort(sizes, size)
            gaps.setdefault(size, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, number = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:
                size, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            each = size // length
            full = min(number, left // each)
            placed = full * each
            leave(size - each * length, first, full)
            if full < number and left > placed:
                leave(size - (left - placed) * length, first + full, 1)
                leave(size, first + full + 1, number - full - 1)
                placed = left
            else:
                leave(size, first + full, number - full)
            rows.append((length, rank, each, first, capacity - size))
            rank, left = rank + placed, left - placed
    return pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "offset"], dtype="int64")


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give each piece a place: adds sequence_id and offset to the columns of ``pieces``.

    ``pieces`` has a column length, from 1 to ``capacity``. Sequences have no gap between
    pieces. An empty table gives an empty one.
    """
    columns = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column(columns.index("length")).to_numpy()
            order = np.argsort(length, kind="stable")
            before = np.empty(len(length), np.int64)
            before[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order])
            task = np.full(len(length), TaskContext.get().partitionId())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(task), pa.array(before + seen[length])], [*columns, "_task", "_rank"])
            seen += np.bincount(length, minlength=capacity + 1)

    # ranks hold only within what each task wrote, so they are read back, never computed again
    written = stored(pieces.mapInArrow(ranked, f"{schema}, _task long, _rank long"), "pieces")
    counts = written.groupBy("length", "_task").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    totals = counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()  # a row for each length at most
    plan = best_fit_plan({r.length: r.n for r in totals}, capacity).sort_values(["length", "rank"])
    keys = (plan["length"].to_numpy() << RANK_BITS) + plan["rank"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << RANK_BITS) + rank.to_numpy(), side="right") - 1
        row = plan.iloc[at].set_index(length.index)
        past = rank - row["rank"]
        return pd.DataFrame({"sequence_id": row["sequence"] + past // row["each"], "offset": row["offset"] + past % row["each"] * length})

    placed = written.join(shifts, ["length", "_task"]).withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
    return placed.select(*columns, "_place.sequence_id", "_place.offset")
