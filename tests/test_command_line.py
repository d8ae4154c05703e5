"""The command-line runner lists the jobs and stores a job's result."""

import os

from crease.__main__ import job_names, main
from tests.conftest import data_dir


def test_lists_every_job():
    names = job_names()
    assert "points_table" in names and "live_innings_scoreboard" in names and "main" not in names


def test_runs_a_job_and_stores_its_result(spark, scratch):
    out = os.path.join(scratch, "toss")
    assert main(["toss_win_rate", data_dir("sf0.001"), "--output", out]) == 0
    stored = spark.read.parquet(out).collect()
    assert len(stored) == 1 and stored[0].total_matches > 0
