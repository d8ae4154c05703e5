"""Event tables are dealt out before they are grouped, to more tasks the more deliveries are stored."""

import re

import pytest

from crease.jobs import table_profile
from crease.operators.relations import innings_balls, player_match_roles
from crease.plans.selection import match_figures, player_match_stats
from crease.sources import quality, tables
from crease.sources.store import store_deliveries_by_season
from tests.conftest import data_dir


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


@pytest.fixture
def dealt_finely(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_BYTES", 4096)
    return tables.load_tables(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("balls", [lambda t: t.deliveries, innings_balls])
def test_tasks_grow_with_the_stored_deliveries(spark, dealt_finely, balls):
    size = tables.paths.stored_bytes(spark, data_dir("sf0.001/ball_by_ball.parquet"))
    assert balls(dealt_finely).rdd.getNumPartitions() == -(-size // 4096) > 4


@pytest.mark.parametrize("events", ["deliveries", "extras", "dismissals"])
def test_no_file_is_grouped_before_it_is_dealt_out(dealt_finely, events):
    plan = physical_plan(getattr(dealt_finely, events))
    exchange = next(k for k, line in enumerate(plan) if "Exchange" in line)
    assert not any("Aggregate" in line for line in plan[exchange:])


def test_a_profile_takes_the_values_of_dealt_out_rows(spark):
    plan = physical_plan(table_profile(spark, data_dir("sf0.001")))
    dealt = next(k for k, line in enumerate(plan) if "REPARTITION_BY" in line)
    assert any("Aggregate" in line for line in plan[:dealt])
    assert not any("Aggregate" in line for line in plan[dealt:])


@pytest.mark.parametrize("figures", [match_figures, player_match_roles])
def test_player_figures_move_balls_once_by_innings(dealt_finely, figures):
    exchanges = [line for line in physical_plan(figures(dealt_finely)) if "hashpartitioning" in line]
    assert sum("innings_no" in line for line in exchanges) == 1
    assert not any("ball_id" in line.split("hashpartitioning")[1].split(")")[0] for line in exchanges)


@pytest.mark.parametrize("events", ["extra_runs", "wicket_taken"])
def test_events_are_checked_against_overs_not_single_deliveries(small, events):
    exchanges = [line for line in physical_plan(quality._checked_rows(small, events)) if "hashpartitioning" in line]
    assert len(exchanges) == 2
    assert not any("ball_id" in line.split("hashpartitioning")[1].split(")")[0] for line in exchanges)


@pytest.mark.parametrize("store", [store_deliveries_by_season, player_match_stats])
def test_stored_tables_are_sorted_in_more_tasks_the_more_deliveries_are_stored(dealt_finely, tmp_path, store):
    files = store(dealt_finely, str(tmp_path / "stored")).inputFiles()
    assert len({re.search(r"part-\d+", f)[0] for f in files}) > 4
