"""Streams read a growing feed folder; a restart from the checkpoint neither loses nor double counts rows."""

import os

import pyarrow.parquet as pq
import pytest

from crease.sources.schemas import SCHEMAS
from crease.streaming import feeds
from tests.builders import ball
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_views


def _split_feed(src: str, dst: str, parts: int) -> list[list[str]]:
    """Copy each delivery-grain table into ``dst/<table>.parquet/`` as ``parts`` files."""
    staged = []
    for name in ("ball_by_ball", "extra_runs", "wicket_taken"):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        folder = os.path.join(dst, f"{name}.parquet")
        os.makedirs(folder)
        step = -(-table.num_rows // parts)
        files = []
        for i in range(parts):
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            pq.write_table(table.slice(i * step, step), path + ".tmp")
            files.append(path)
        staged.append(files)
    return staged


def _publish(staged: list[list[str]], index: int) -> None:
    for files in staged:
        os.rename(files[index] + ".tmp", files[index])


def test_streams_survive_a_restart(spark, scratch):
    src = data_dir("sf0.001")
    feed = os.path.join(scratch, "feed")
    staged = _split_feed(src, feed, 3)
    con = duckdb_views(src)
    runs = {
        "dedup": lambda: feeds.start_delivery_dedup(spark, feed, f"{scratch}/sink", f"{scratch}/cp1",
                                                    max_files_per_trigger=1),
        "tally": lambda: feeds.start_batter_tally(spark, feed, f"{scratch}/tally", f"{scratch}/cp2",
                                                  max_files_per_trigger=1),
        "board": lambda: feeds.start_innings_scoreboard(spark, feed, f"{scratch}/board", f"{scratch}/cp3",
                                                        max_files_per_trigger=1),
    }
    for index in range(3):
        _publish(staged, index)
        for start in runs.values():
            start().awaitTermination()
    assert_same_rows(spark.read.schema(SCHEMAS["ball_by_ball"]).parquet(f"{scratch}/sink"), con,
                     feeds.DELIVERY_FEED_DEDUP_STREAM_SQL)
    assert_same_rows(feeds.final_batter_tally(spark, f"{scratch}/tally"), con, feeds.LIVE_BATTER_TALLY_SQL)
    assert_same_rows(feeds.final_scoreboard(spark, f"{scratch}/board"), con, feeds.LIVE_INNINGS_SCOREBOARD_SQL)


@pytest.mark.parametrize("start", [feeds.start_delivery_dedup, feeds.start_batter_tally])
def test_state_has_no_entry_for_each_delivery(spark, scratch, start):
    stream = start(spark, data_dir("sf0.001"), f"{scratch}/out", f"{scratch}/cp")
    stream.awaitTermination()
    innings = spark.read.parquet(data_dir("sf0.001/ball_by_ball.parquet")).select("match_id", "innings_no").distinct().count()
    assert sum(operator["numRowsTotal"] for operator in stream.lastProgress["stateOperators"]) <= innings


def test_sink_takes_late_deliveries_once_and_nothing_of_a_broken_write(spark, scratch):
    """The deliveries are made up for the test."""
    def publish(*balls):
        rows = spark.createDataFrame(balls, SCHEMAS["ball_by_ball"]).coalesce(1)
        rows.write.mode("append").parquet(f"{scratch}/feed/ball_by_ball.parquet")

    def stored(checkpoint):
        feeds.start_delivery_dedup(spark, f"{scratch}/feed", f"{scratch}/sink", f"{scratch}/{checkpoint}").awaitTermination()
        return sorted(tuple(r)[:4] for r in spark.read.parquet(f"{scratch}/sink").collect())

    first, last, late = ball(1, 1, 1, 1, 7, 8, 4), ball(9, 1, 1, 1, 7, 8, 0), ball(1, 1, 1, 2, 7, 8, 6)
    publish(first, last, first)
    spark.createDataFrame([last], SCHEMAS["ball_by_ball"]).write.parquet(f"{scratch}/sink/_temporary/0/task_0")
    assert stored("cp") == [first[:4], last[:4]]
    publish(late, first, late)
    assert stored("cp") == [first[:4], late[:4], last[:4]]
    assert stored("replayed") == [first[:4], late[:4], last[:4]]
