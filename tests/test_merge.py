"""Merging by key: moved rows, conflicting versions and batches that change nothing. The rows are made up for the tests."""

import os

import pytest

from crease.sources import store

ROWS = "match_id long, innings_no int, over_id int, ball_id int, runs_scored int, season_year int"


def stored_files(path):
    return sorted(os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet"))


def test_a_match_moved_to_another_season_leaves_one_row_per_key(spark, scratch):
    path = f"{scratch}/target"
    balls = [(1, 1, 1, k, k, 2014) for k in range(5)] + [(2, 1, 1, 1, 6, 2015), (3, 1, 1, 1, 1, 2016)]
    store.write_by_season(spark.createDataFrame(balls, ROWS), path)
    moved = spark.createDataFrame([(1, 1, 1, k, k, 2015) for k in range(5)], ROWS)
    assert store.merge_by_key(spark, path, moved, f"{scratch}/stage")
    want = [(1, 1, 1, k, k, 2015) for k in range(5)] + [(2, 1, 1, 1, 6, 2015), (3, 1, 1, 1, 1, 2016)]
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == want
    files = stored_files(path)
    assert not store.merge_by_key(spark, path, moved.union(moved), f"{scratch}/stage")
    assert stored_files(path) == files


def test_two_versions_of_a_ball_in_one_batch_are_refused(spark, scratch):
    path = f"{scratch}/target"
    store.write_by_season(spark.createDataFrame([(1, 1, 1, 1, 0, 2014)], ROWS), path)
    batch = spark.createDataFrame([(1, 1, 1, 1, 4, 2014), (1, 1, 1, 1, None, 2014)], ROWS)
    with pytest.raises(ValueError, match="more than one version"):
        store.merge_by_key(spark, path, batch, f"{scratch}/stage")
    assert [r.runs_scored for r in spark.read.parquet(path).collect()] == [0]


def test_a_merge_that_broke_off_is_completed_by_the_next_one(spark, scratch, monkeypatch):
    path = f"{scratch}/target"
    store.write_by_season(spark.createDataFrame([(m, 1, 1, k, k, 2013 + m) for m in (1, 2, 3) for k in range(5)], ROWS), path)
    batch = spark.createDataFrame([(m, 1, 1, k, 6, 2013 + m) for m in (1, 2) for k in range(7)], ROWS)
    want = sorted([(m, 1, 1, k, 6, 2013 + m) for m in (1, 2) for k in range(7)] + [(3, 1, 1, k, k, 2016) for k in range(5)])

    def break_off(spark, target_path, **swap):
        # the old rows of one season are gone and nothing has taken their place
        spark.createDataFrame([], ROWS).drop("season_year").write.mode("overwrite").parquet(f"{target_path}/season_year=2014")
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as broken:
        broken.setattr(store, "swap_partitions", break_off)
        with pytest.raises(ConnectionError):
            store.merge_by_key(spark, path, batch, f"{scratch}/stage")
    assert spark.read.parquet(path).filter("season_year = 2014").isEmpty()
    assert not store.merge_by_key(spark, path, batch, f"{scratch}/stage")
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == want
    assert not store.finish_merge(spark, path)


def test_a_batch_of_new_matches_is_read_twice(spark, scratch):
    path, read = f"{scratch}/target", spark.sparkContext.accumulator(0)
    store.write_by_season(spark.createDataFrame([(m, 1, 1, k, 0, 2010 + m) for m in (1, 2, 3) for k in range(5)], ROWS), path)

    def counted(row):
        read.add(1)
        return row

    rows = [(m, 1, 1, k, 4, 2013) for m in (3, 4) for k in range(10)]
    assert store.merge_by_key(spark, path, spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(counted), ROWS), f"{scratch}/stage")
    assert read.value == 2 * len(rows)  # to see what it names, and to merge it
    assert sorted(map(tuple, spark.read.parquet(path).filter("season_year = 2013").collect())) == rows


def test_keys_without_a_match_and_partly_moved_seasons(spark, scratch):
    path = f"{scratch}/target"
    balls = [(None, 1, 1, 1, 0, 2014), (None, 1, 1, 2, 0, 2015), (1, 1, 1, 1, 0, 2014), (5, 1, 1, 1, 0, 2014), (9, 1, 1, 1, 0, None)]
    store.write_by_season(spark.createDataFrame(balls, ROWS), path)
    batch = [(None, 1, 1, 1, 6, 2015), (None, 1, 1, 2, 6, 2015), (5, 1, 1, 1, 6, 2015), (9, 1, 1, 1, 6, 2015), (4, 1, 1, 1, 6, 2016)]
    assert store.merge_by_key(spark, path, spark.createDataFrame(batch, ROWS), f"{scratch}/stage")
    # equal keys without a match are one key within the seasons read, but aren't looked for elsewhere
    want = [*batch, (1, 1, 1, 1, 0, 2014)]
    assert sorted(map(tuple, spark.read.parquet(path).collect()), key=str) == sorted(want, key=str)
    assert not store.merge_by_key(spark, path, spark.createDataFrame(batch, ROWS), f"{scratch}/stage")
    assert not store.merge_by_key(spark, path, spark.createDataFrame([], ROWS), f"{scratch}/stage")


def test_a_large_merge_is_dealt_out_in_the_order_of_the_key(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "TASK_ROWS", 25)
    path = f"{scratch}/target"
    store.write_by_season(spark.createDataFrame([(m, 1, 1, k, 0, 2014) for m in range(40) for k in range(5)], ROWS), path)
    assert store.merge_by_key(spark, path, spark.createDataFrame([(m, 1, 1, 0, 4, 2014) for m in range(40)], ROWS), f"{scratch}/stage")
    matches = [{r.match_id for r in spark.read.parquet(f).collect()} for f in stored_files(f"{scratch}/stage")]
    spans = sorted((min(m), max(m)) for m in matches)
    assert len(spans) > 4
    assert all(last <= first for (_, last), (first, _) in zip(spans, spans[1:]))
