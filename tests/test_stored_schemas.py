"""A feed table whose files don't all have the declared columns is refused."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from crease.plans import teams
from crease.sources import quality
from crease.sources.schemas import TABLE_NAMES
from crease.sources.tables import load_tables
from tests.conftest import data_dir


@pytest.fixture
def feed(spark, scratch):
    """A copy of the small feed in which deliveries are a folder of files."""
    for name in TABLE_NAMES:
        if name != "ball_by_ball":
            shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), scratch)
    balls = spark.read.parquet(os.path.join(data_dir("sf0.001"), "ball_by_ball.parquet"))
    balls.repartition(3).write.parquet(f"{scratch}/ball_by_ball.parquet")
    return scratch, balls.limit(5)


def test_several_files_are_read(spark, feed):
    assert not teams.team_boundary_reliance(load_tables(spark, feed[0])).isEmpty()


@pytest.mark.parametrize("change,message", [
    (lambda balls: balls.withColumn("match_id", F.col("match_id").cast("int")), "ball_by_ball.match_id is int32, not bigint"),
    (lambda balls: balls.drop("runs_scored"), "ball_by_ball.runs_scored is missing, not int"),
])
def test_one_file_with_other_columns_fails(spark, feed, scratch, change, message):
    path, some = feed
    change(some).write.mode("append").parquet(f"{path}/ball_by_ball.parquet")
    with pytest.raises(ValueError, match=message):
        teams.team_boundary_reliance(load_tables(spark, path))
    with pytest.raises(ValueError, match=message):
        quality.ingest_cricket_feed(load_tables(spark, path), f"{scratch}/ingested")
    assert not os.path.exists(f"{scratch}/ingested")
