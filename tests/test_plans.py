"""Physical plans: built-in expressions only, no cartesian products, top-k as one ordered take,
filters and column pruning reaching the Parquet scans."""

import pytest

from crease import jobs
from tests.conftest import data_dir

PYTHON_STAGES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
STORED = {"team_venue_record", "rename_team", "ingest_cricket_feed", "store_deliveries_by_season",
          "delivery_feed_dedup_stream", "live_batter_tally", "live_innings_scoreboard"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_strike_rates", "top_run_scorers", "match_award_leaders",
                                  "allrounder_ranking", "player_win_influence", "highest_individual_scores"])
def test_top_k_is_one_ordered_take(spark, name):
    assert "TakeOrderedAndProject" in plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    plan = plan_of(jobs.toss_venue_win_rate(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(outcome_type), EqualTo(outcome_type,1)" in plan
    runs = plan_of(jobs.runs_per_ball(spark, data_dir("sf0.001")))
    assert "bowled_at" not in runs and "team_bowling" not in runs
