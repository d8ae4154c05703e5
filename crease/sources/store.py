"""Storing results: named tables, table versions, season-partitioned deliveries and merges.

Parquet has no in-place UPDATE or MERGE, so changes are written as new files:
a correction becomes a new table version, and a merge rewrites only the
partitions its batch touches (dynamic partition overwrite), staged first so
a table is never overwritten while it is being read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crease.operators.relations import match_seasons
from crease.sources.paths import claim, hadoop_fs, list_files, read_text, write_text
from crease.sources.schemas import KEY

#: Rows that one task of a merge groups and sorts, about.
TASK_ROWS = 1_000_000


def create_table_as(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store ``df`` as the catalog table ``name`` with its files at ``path``; fail if the name exists.

    Returns the stored table as read back.
    """
    df.write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def update_where(df: DataFrame, cond: Column, values: dict[str, Column]) -> DataFrame:
    """``df`` with ``values`` set on the rows where ``cond`` holds; other rows unchanged.

    A NULL condition leaves the row unchanged. Write the result as a new version
    rather than over the table it was read from.
    """
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in values.items()})


def list_versions(spark: SparkSession, base: str) -> list[int]:
    """Version numbers stored under ``base`` (folders named ``v<number>``)."""
    fs, p = hadoop_fs(spark, base)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit())


def write_version(df: DataFrame, base: str) -> str:
    """Write ``df`` as the next version under ``base`` and return its path.

    Earlier versions stay as they are, so readers of an older version are unaffected.
    """
    versions = list_versions(df.sparkSession, base)
    path = f"{base.rstrip('/')}/v{(versions[-1] + 1) if versions else 1}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest_version(spark: SparkSession, base: str) -> DataFrame:
    versions = list_versions(spark, base)
    if not versions:
        raise FileNotFoundError(f"no table version under {base}")
    return spark.read.parquet(f"{base.rstrip('/')}/v{versions[-1]}")


def write_by_season(df: DataFrame, path: str, season_col: str = "season_year",
                    max_rows_per_file: int = 5_000_000, order: Sequence[str] = KEY, tasks: int | None = None) -> None:
    """Overwrite ``path`` with ``df`` laid out in one folder per season.

    Range-partitioning on (season, match) gives balanced write tasks that each
    cover a contiguous slice of one or two seasons: few files per season, no
    task holding a whole large season, and files sorted by ``order`` (match first) for row-group
    skipping on match_id. ``max_rows_per_file`` splits a large task's output into files of
    a few hundred megabytes at most. A task sorts its rows in memory, so a large ``df`` needs
    more ``tasks`` than the session's usual number.
    """
    n = max(tasks or 1, df.sparkSession.sparkContext.defaultParallelism,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    laid_out = df.repartitionByRange(n, season_col, "match_id").sortWithinPartitions(season_col, *order)
    claim(df.sparkSession, path)
    laid_out.write.mode("overwrite").option("maxRecordsPerFile", max_rows_per_file).partitionBy(
        season_col).parquet(path)


def is_one_of(column: str, values: Iterable) -> Column:
    """Whether ``column`` has one of ``values``, NULL being a value like others."""
    return reduce(Column.__or__, [F.col(column).eqNullSafe(F.lit(v)) for v in values], F.lit(False))


def holding_elsewhere(target: DataFrame, batch: DataFrame, key: list[str], partition_col: str) -> list:
    """The partitions of ``target`` that hold a key of ``batch``.

    Most batches share not even the first part of a key (such as the match) with partitions that they don't
    name. Only rows that do are compared by their whole keys. The batch isn't read if there are no rows to compare.
    """
    if target.isEmpty():
        return []
    shared = target.select(key[0]).distinct().join(batch.select(key[0]).distinct(), key[0], "left_semi")
    if shared.isEmpty():
        return []
    suspects = target.join(shared, key[0], "left_semi")
    return [r[0] for r in suspects.join(batch.select(*key), key, "left_semi").select(partition_col).distinct().collect()]


def merge_by_key(spark: SparkSession, target_path: str, batch: DataFrame, staging_path: str,
                 key: list[str] = KEY, partition_col: str = "season_year") -> bool:
    """Merge ``batch`` into the partitioned Parquet table at ``target_path`` by ``key``.

    A batch row replaces the stored row with its key, also one in another partition, and new keys
    are inserted. Repeated batch rows give one row; a batch with two versions of a key is refused
    with a ValueError. Only partitions that the batch names or that hold its keys are rewritten.
    Returns False, leaving the table's files alone, when the batch would change nothing (so a rerun
    is a no-op).

    The batch and the touched partitions' rows meet in one grouping by key, which yields the
    merged rows; changes are counted while these are staged. Only partition values and their numbers of
    rows come to the driver. A merge that breaks off is completed by the next one (see ``finish_merge``).

    Rows are dealt out in the order of the key before they are grouped: neighbours stay together, so
    they take less room on the way and in the staged files.
    """
    finish_merge(spark, target_path)
    target = spark.read.parquet(target_path)
    cols = target.columns
    batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in target.schema])
    first = F.col(key[0])
    spans = batch.groupBy(partition_col).agg(F.count("*"), F.min(first), F.max(first)).collect()
    named = {value: count for value, count, _, _ in spans}
    # files are sorted by key, so those of other matches than the batch's are skipped by their footers
    near = reduce(Column.__or__, [first.between(F.lit(low), F.lit(high)) for _, _, low, high in spans], F.lit(False))
    left = holding_elsewhere(target.filter(~is_one_of(partition_col, named) & near), batch, key, partition_col)
    stored = target.filter(is_one_of(partition_col, [*named, *left]))
    rows = sum(named.values()) + stored.count()
    tasks = max(1, -(-rows // TASK_ROWS), min(spark.sparkContext.defaultParallelism, rows // 100_000))

    row, none = F.struct(*[c for c in cols if c not in key]), F.lit(None)
    both = stored.select(*key, row.alias("_old"), none.alias("_new")).union(
        batch.select(*key, none.alias("_old"), row.alias("_new")))
    merged = both.repartitionByRange(tasks, *key).groupBy(*key).agg(
        F.min("_old").alias("_old"), F.count("_old").alias("_stored"), F.min("_new").alias("_new"), F.max("_new").alias("_other"))
    changed = F.col("_new").isNotNull() & ((F.col("_stored") != 1) | (F.col("_new") != F.col("_old")))
    seen = Observation()
    counted = merged.observe(seen, F.count_if(changed).alias("changed"),
                             F.count_if(F.col("_new") != F.col("_other")).alias("conflicts"))
    stage = f"{staging_path.rstrip('/')}/{uuid.uuid4().hex}"
    (counted.select(*key, F.coalesce("_new", "_old").alias("_row")).select(*key, "_row.*").select(*cols)
     .sortWithinPartitions(partition_col, *key).write.mode("errorifexists").partitionBy(partition_col).parquet(stage))
    if seen.get["conflicts"]:
        raise ValueError(f"{seen.get['conflicts']} keys have more than one version in the batch")
    if not seen.get["changed"]:
        return False

    claim(spark, target_path)
    swap = {"stage": stage, "schema": target.schema.jsonValue(), "partition_col": partition_col, "touched": sorted(left, key=str)}
    begun = note_swap(spark, target_path, uuid.uuid4().hex, swap)
    swap_partitions(spark, target_path, **swap)
    note_done(spark, begun)
    return True


def swap_partitions(spark: SparkSession, target_path: str, stage: str, schema: dict, partition_col: str, touched: list) -> None:
    """Replace partitions of the table by the staged rows. Doing it again changes nothing.

    ``touched`` has the partitions that rows may have moved away from. Every other one that the merge read has staged rows.
    """
    staged = spark.read.schema(StructType.fromJson(schema)).parquet(stage)
    # Spark overwrites only partitions that get rows, so those whose rows all moved away are emptied first.
    kept = {r[0] for r in staged.select(partition_col).distinct().collect()} if touched else set()
    for value in set(touched) - kept:
        folder = f"{partition_col}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        staged.drop(partition_col).limit(0).write.mode("overwrite").parquet(f"{target_path.rstrip('/')}/{folder}")
    (staged.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(target_path))


def note_swap(spark: SparkSession, target_path: str, name: str, swap: dict) -> str:
    """Write down, beside the table, what is about to replace its partitions; returns the note's path."""
    parent, _, table = target_path.rstrip("/").rpartition("/")
    path = f"{parent}/_{table}.merges/{name}"
    write_text(spark, f"{path}.begun", json.dumps(swap))
    return path


def note_done(spark: SparkSession, note: str) -> None:
    write_text(spark, f"{note}.done", "")


def finish_merge(spark: SparkSession, target_path: str) -> bool:
    """Complete a merge that broke off while the table's partitions were being replaced.

    Its staged rows are whole by then, so they are put in place once more. Returns whether there was one.
    Merges call this first; call it before reading a table whose last merge failed.
    """
    parent, _, table = target_path.rstrip("/").rpartition("/")
    notes = list_files(spark, f"{parent}/_{table}.merges")
    open_notes = [n.removesuffix(".begun") for n in notes if n.endswith(".begun") and n.removesuffix(".begun") + ".done" not in notes]
    finished = False
    for note in open_notes:
        swap = read_text(spark, f"{note}.begun")
        if swap.endswith("}"):  # a note that isn't whole was never acted on
            swap_partitions(spark, target_path, **json.loads(swap))
            finished = True
        note_done(spark, note)
    return finished


def season_deliveries(t) -> DataFrame:
    """The distinct deliveries of known matches with their season year.

    They are dealt out by match, which serves both the de-duplication and the join.
    """
    once = t["ball_by_ball"] if t.deduplicated else t.dealt(t["ball_by_ball"], "match_id").dropDuplicates(KEY)
    return once.join(match_seasons(t), "match_id").select(*t["ball_by_ball"].columns, "season_year")


def store_deliveries_by_season(t, path: str) -> DataFrame:
    """Store the distinct deliveries of known matches with their season year, one folder per
    season, replacing any earlier store at ``path``; returns the stored table as read back.

    Readers filtering on season_year then list and read only those seasons' folders.
    """
    write_by_season(season_deliveries(t), path, tasks=t.tasks)
    return t.spark.read.parquet(path)


STORE_DELIVERIES_BY_SEASON_SQL = """
SELECT b.*, s.season_year
FROM (SELECT DISTINCT * FROM ball_by_ball) b JOIN matches m ON b.match_id = m.match_id
JOIN season s ON m.season_id = s.season_id
"""
