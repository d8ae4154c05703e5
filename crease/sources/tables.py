"""Reading the feed tables and the de-duplicated event tables built from them."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crease.sources import paths
from crease.sources.schemas import DEDUP_KEYS, KEY, SCHEMAS

#: Bytes of the stored delivery table for which one task takes the events: about a million deliveries.
TASK_BYTES = 8 << 20


def table_location(spark: SparkSession, path: str, name: str) -> str:
    """Where table ``name`` lives under ``path``: ``<name>.parquet`` (a file or a folder
    of files) or, as the ingestion job writes them, a folder ``<name>``."""
    location = os.path.join(path, f"{name}.parquet")
    if not paths.exists(spark, location) and paths.is_directory(spark, os.path.join(path, name)):
        location = os.path.join(path, name)
    return location


def table_scan(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one feed table from ``path`` with its declared schema, which all its files must have."""
    check_schema(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(spark, path, name))


#: How Parquet files write down the types that the feed declares.
STORED_TYPES = {
    "bigint": r"int64( \(INTEGER\(64,true\)\))?",
    "int": r"int32( \(INTEGER\(32,true\)\))?",
    "string": r"binary \(STRING\)",
    "date": r"int32 \(DATE\)",
    "timestamp": r"int96|int64 \(TIMESTAMP\((MILLIS|MICROS),true\)\)",
}


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail if any file of the stored table lacks a declared column or has it with another type.

    Spark's reader would fill a missing column with NULLs and widen an integer without a word. Only
    the files' footers are read.
    """
    for file, columns in paths.parquet_columns(spark, table_location(spark, path, name)):
        for field in SCHEMAS[name]:
            found, declared = columns.get(field.name, "missing"), field.dataType.simpleString()
            if not re.fullmatch(STORED_TYPES[declared], found):
                raise ValueError(f"{name}.{field.name} is {found}, not {declared}, in {file}")


def stored_scan(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one feed table with the schema its files carry, to inspect what is stored."""
    return spark.read.parquet(table_location(spark, path, name))


class CricketTables(Mapping):
    """The twelve feed tables of one folder, plus de-duplicated event tables.

    ``t["ball_by_ball"]`` is the table as stored, repeats included.
    ``t.deliveries``, ``t.extras`` and ``t.dismissals`` keep one row per
    distinct event. Rows equal on the event key are copies in this feed, so
    de-duplicating on the key equals a full-row ``DISTINCT`` while letting the
    scan read only the columns a query uses. The key-hash partitioning the
    de-duplication leaves behind is what the delivery-key joins need, so those
    joins add no further shuffle.

    Rows are dealt out by key before anything is grouped. Hardly any event is repeated
    within a file, so grouping there first would only hold the whole file's rows in memory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, deduplicated: bool = False):
        self.spark = spark
        self.path = path
        self.deduplicated = deduplicated
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._tasks: int | None = None

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "CricketTables":
        return cls(spark, None, frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = table_scan(self.spark, self.path, name)
        return self._frames[name]

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    @property
    def tasks(self) -> int | None:
        """How many tasks the stored deliveries are worth; None if they aren't stored."""
        if self._tasks is None and self.path is not None:
            size = paths.stored_bytes(self.spark, table_location(self.spark, self.path, "ball_by_ball"))
            self._tasks = max(1, -(-size // TASK_BYTES), min(self.spark.sparkContext.defaultParallelism, size >> 20))
        return self._tasks

    def dealt(self, rows: DataFrame, *keys: str) -> DataFrame:
        """``rows`` of an event table dealt out by ``keys``, to more tasks the more deliveries are stored.

        All event tables go to equally many tasks, so that joins find them in place.
        """
        return rows.repartition(self.tasks, *keys) if self.tasks else rows.repartition(*keys)

    def distinct_rows(self, name: str, rows: DataFrame | None = None) -> DataFrame:
        """One row per distinct event of an event table, or of some ``rows`` of it.

        Rows with equal keys are copies, so a filter may come first: then only the rows it
        keeps are shuffled, which Spark doesn't arrange by itself.

        Tables already cleaned by the ingestion job (``deduplicated=True``) hold one
        row per event, so they are used as they are, without a shuffle.
        """
        if self.deduplicated:
            return self[name] if rows is None else rows
        return self.dealt(self[name] if rows is None else rows, *KEY).dropDuplicates(DEDUP_KEYS[name])

    @property
    def deliveries(self) -> DataFrame:
        return self.distinct_rows("ball_by_ball")

    @property
    def extras(self) -> DataFrame:
        return self.distinct_rows("extra_runs")

    @property
    def dismissals(self) -> DataFrame:
        return self.distinct_rows("wicket_taken")


def load_tables(spark: SparkSession, path: str, deduplicated: bool = False) -> CricketTables:
    """The feed tables stored under ``path``; ``deduplicated`` when they hold no repeated events."""
    return CricketTables(spark, path, deduplicated=deduplicated)
