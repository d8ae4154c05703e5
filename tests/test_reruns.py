"""Writes that broke off can be repeated; wrong schemas are refused."""

import os

import pytest

from crease.sources import paths, quality, store
from crease.sources.tables import load_tables
from crease.streaming import feeds
from tests.conftest import data_dir


def broken_off(path):
    """Leave ``path`` as a failed write leaves it: with part of the rows and without _SUCCESS."""
    os.remove(os.path.join(path, "_SUCCESS"))


def test_ingestion_runs_again_after_a_broken_write(spark, small, scratch):
    first = sorted(quality.ingest_cricket_feed(small, scratch).collect())
    broken_off(f"{scratch}/clean/matches")
    broken_off(f"{scratch}/quarantine/ball_by_ball")
    assert sorted(quality.ingest_cricket_feed(small, scratch).collect()) == first
    kept = {r.table_name: r.rows_kept for r in quality.ingest_cricket_feed(small, scratch).collect()}
    assert spark.read.parquet(f"{scratch}/clean/matches").count() == kept["matches"]


def test_a_stream_batch_replaces_what_a_broken_write_left(spark, scratch):
    write = feeds._changelog_writer(scratch)
    write(spark.range(5), 3)
    broken_off(f"{scratch}/batch_id=3")
    write(spark.range(7), 3)
    assert spark.read.parquet(scratch).count() == 7


def test_foreign_folders_are_left_alone(spark, scratch):
    os.makedirs(f"{scratch}/other")
    with pytest.raises(FileExistsError):
        paths.claim(spark, f"{scratch}/other")
    assert store.claim is paths.claim


def test_ingestion_refuses_a_wrong_type(spark, scratch):
    for name in os.listdir(data_dir("sf0.001")):
        table = name.removesuffix(".parquet")
        if table in quality.SCHEMAS:
            rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), name))
            rows = rows.withColumn("match_id", rows.match_id.cast("int")) if table == "matches" else rows
            rows.write.parquet(f"{scratch}/in/{name}")
    with pytest.raises(ValueError, match="matches.match_id is int"):
        quality.ingest_cricket_feed(load_tables(spark, f"{scratch}/in"), f"{scratch}/out")
