"""Stored tables: create-once names, versions, season layout and merges that only touch their partitions."""

import os

import pytest
from pyspark.sql import functions as F

from crease.operators.relations import match_seasons
from crease.plans import teams
from crease.session import unique_table_name
from crease.sources import quality, store


def test_create_table_fails_when_the_name_exists(small, scratch):
    record = teams.team_venue_record(small, "Harbourside Kestrels")
    name = unique_table_name("venue_record")
    stored = store.create_table_as(record, name, os.path.join(scratch, "a"))
    assert sorted(stored.collect()) == sorted(record.collect())
    with pytest.raises(Exception):
        store.create_table_as(record, name, os.path.join(scratch, "b"))


def test_versions_leave_earlier_versions_alone(spark, small, scratch):
    base = os.path.join(scratch, "team")
    first = store.write_version(small["team"], base)
    second = store.write_version(small["team"].withColumn("team_name", F.upper("team_name")), base)
    assert store.list_versions(spark, base) == [1, 2]
    assert sorted(spark.read.parquet(first).collect()) == sorted(small["team"].collect())
    assert store.read_latest_version(spark, base).count() == spark.read.parquet(second).count()


def test_season_layout_prunes_partitions(spark, small, scratch):
    path = os.path.join(scratch, "by_season")
    first = sorted(store.store_deliveries_by_season(small, path).collect())
    again = sorted(store.store_deliveries_by_season(small, path).collect())
    assert first == again and len(again) == small.deliveries.count()
    plan = spark.read.parquet(path).filter(F.col("season_year") == 2015)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season_year" in plan and "= 2015)" in plan


def test_merge_replaces_inserts_and_reruns_as_no_op(spark, small, scratch):
    cols = small["ball_by_ball"].columns
    seasons = match_seasons(small)
    target = small.deliveries.join(seasons, "match_id").filter(F.col("season_year") < 2020)
    # Batch: later seasons, with a changed run value on 2019 balls so replacement is visible.
    batch = small["ball_by_ball"].join(seasons, "match_id").filter(F.col("season_year") >= 2019).withColumn(
        "runs_scored", F.when(F.col("season_year") == 2019, F.col("runs_scored") + 100).otherwise(F.col("runs_scored")))
    path = os.path.join(scratch, "target")
    store.write_by_season(target.select(*cols, "season_year"), path)
    before = {r.season_year: r.n for r in spark.read.parquet(path).groupBy("season_year").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert store.merge_by_key(spark, path, batch.select(*cols, "season_year"), os.path.join(scratch, "stage"))
    merged = spark.read.parquet(path)
    assert merged.count() == small.deliveries.count()
    assert merged.filter("season_year = 2019 AND runs_scored < 100").isEmpty()
    assert merged.filter("season_year = 2018").count() == before[2018]
    assert not store.merge_by_key(spark, path, batch.select(*cols, "season_year"), os.path.join(scratch, "stage"))


def test_ingest_counts_add_up(small, scratch):
    rows = quality.ingest_cricket_feed(small, scratch).collect()
    assert len(rows) == 12
    for r in rows:
        assert r.rows_kept == r.rows_read - r.rows_repeated - r.rows_quarantined
    by_name = {r.table_name: r for r in rows}
    assert by_name["ball_by_ball"].rows_repeated > 0
    spark = small.spark
    for name in ("ball_by_ball", "wicket_taken", "matches"):
        clean = spark.read.parquet(os.path.join(scratch, "clean", name))
        quarantined = spark.read.parquet(os.path.join(scratch, "quarantine", name))
        assert clean.columns == small[name].columns
        assert clean.count() == by_name[name].rows_kept
        assert quarantined.count() == by_name[name].rows_quarantined
        assert quarantined.filter("failed_references = ''").isEmpty()
        assert clean.distinct().count() == clean.count()


def test_overwrite_refuses_a_folder_it_did_not_write(spark, small, scratch):
    keep = os.path.join(scratch, "notes")
    os.makedirs(keep)
    with open(os.path.join(keep, "readme.txt"), "w") as f:
        f.write("made up for the test")
    with pytest.raises(FileExistsError):
        store.store_deliveries_by_season(small, keep)
    assert os.listdir(keep) == ["readme.txt"]


def test_cluster_session_without_a_shared_checkpoint_folder_is_refused():
    from types import SimpleNamespace

    from crease.session import checkpoint_root

    # A stand-in for a cluster session with no spark.checkpoint.dir set.
    context = SimpleNamespace(master="spark://cluster:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
