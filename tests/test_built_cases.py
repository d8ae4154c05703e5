"""Hand-built inputs with odd rows for the analyses that have no check SQL."""

import datetime as dt

from pyspark.sql import functions as F

from crease.plans import inspect, teams
from crease.sources.store import update_where
from tests.builders import match, tables


def test_update_where_leaves_null_conditions_alone(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id long, name string")
    out = update_where(df, F.col("name") == "a", {"name": F.lit("z")})
    assert sorted(out.collect()) == [(1, "z"), (2, None), (3, "b")]


def test_team_season_run_rates_by_hand(spark):
    from crease.plans import teams
    from tests.builders import ball

    games = [match(1, 1, 2, season=1), match(2, 1, 3, season=2), match(3, 1, 2, season=9)]
    deliveries = [
        # Match 1, season 2014: team 1 bats 6 balls for 12 (one ball stored twice), team 2 bats 3 balls for 3.
        ball(1, 1, 1, 1, 10, 20, 4), ball(1, 1, 1, 1, 10, 20, 4), ball(1, 1, 1, 2, 10, 20, 0),
        ball(1, 1, 1, 3, 10, 20, 6), ball(1, 1, 1, 4, 10, 20, 1), ball(1, 1, 1, 5, 10, 20, 1),
        ball(1, 1, 1, 6, 10, 20, 0),
        ball(1, 2, 1, 1, 21, 11, 1, batting=2, bowling=1), ball(1, 2, 1, 2, 21, 11, 1, batting=2, bowling=1),
        ball(1, 2, 1, 3, 21, 11, 1, batting=2, bowling=1),
        # Match 2, season 2015: team 1 only bats against team 3, which has no team row.
        ball(2, 1, 1, 1, 10, 30, 2, bowling=3), ball(2, 1, 1, 2, 10, 30, 2, bowling=3),
        # Match 3 names a season with no season row, so it drops out.
        ball(3, 1, 1, 1, 10, 20, 6),
    ]
    extras = [
        (1, 1, 1, 2, "wides", 1), (1, 1, 1, 2, "wides", 1),  # one extra, stored twice
        (1, 2, 1, 3, "byes", 2),
        (1, 2, 1, 9, "legbyes", 5),  # no ball with this key: not counted
    ]
    t = tables(spark, matches=games, ball_by_ball=deliveries, extra_runs=extras)
    got = {(r.team_id, r.season_year): r.asDict() for r in teams.team_season_run_rates(t).collect()}
    assert set(got) == {(1, 2014), (2, 2014), (1, 2015), (3, 2015)}
    one = got[(1, 2014)]
    assert (one["runs_scored"], one["balls_faced"], one["runs_conceded"], one["balls_bowled"]) == (13, 6, 5, 3)
    assert (one["scored_per_over"], one["conceded_per_over"], one["net_run_rate"]) == (13.0, 10.0, 3.0)
    assert got[(2, 2014)]["net_run_rate"] == -3.0
    later = got[(1, 2015)]
    assert (later["runs_scored"], later["balls_faced"], later["balls_bowled"]) == (4, 2, 0)
    assert later["conceded_per_over"] is None and later["net_run_rate"] is None
    assert got[(3, 2015)]["scored_per_over"] is None


def test_table_profile_counts_every_column_type(spark):
    from crease.plans.inspect import table_profile

    rows = [
        (1, "a", dt.date(2014, 4, 1), True, dt.datetime(2014, 4, 1, 10, 0), 1.5),
        (1, "a", dt.date(2014, 4, 1), True, dt.datetime(2014, 4, 1, 10, 0), 1.5),   # exact repeat
        (2, "A", dt.date(2014, 4, 2), False, dt.datetime(2014, 4, 1, 10, 0, 0, 1), None),
        (None, None, None, None, None, 2.5),
        (3, "", dt.date(1969, 12, 31), None, dt.datetime(1969, 12, 31, 23, 59), 1.5),
    ]
    df = spark.createDataFrame(rows, "i int, s string, d date, b boolean, ts timestamp, x double")
    got = {r.column_name: (r.row_count, r.null_count, r.distinct_count) for r in table_profile(df).collect()}
    assert [r.column_name for r in table_profile(df).collect()] == ["i", "s", "d", "b", "ts", "x"]
    assert got == {"i": (5, 1, 3), "s": (5, 1, 3), "d": (5, 1, 3), "b": (5, 2, 2), "ts": (5, 1, 3),
                   "x": (5, 1, 2)}


def test_net_run_rate_is_rounded_once(spark):
    from tests.builders import ball

    games = [match(1, 1, 2, season=1)]
    # Team 1 scores 1 run from 7 balls and team 2 none: 0.857..., and 6/7 - 6/13 for the second pair.
    balls = [ball(1, 1, 1 + k // 6, 1 + k % 6, 10, 20, int(k == 0)) for k in range(7)]
    balls += [ball(1, 2, 1 + k // 6, 1 + k % 6, 20, 10, int(k == 0), batting=2, bowling=1) for k in range(13)]
    got = {r.team_id: r.net_run_rate for r in teams.team_season_run_rates(tables(spark, matches=games, ball_by_ball=balls)).collect()}
    assert got == {1: round(6 / 7 - 6 / 13, 2), 2: -round(6 / 7 - 6 / 13, 2)}


def test_profile_of_an_empty_table_has_a_row_per_column(spark):
    rows = inspect.table_profile(spark.createDataFrame([], "a int, b string")).collect()
    assert [tuple(r) for r in rows] == [("a", 0, 0, 0), ("b", 0, 0, 0)]


def test_schedule_strength_by_hand(spark):
    games = [match(1, 1, 2, winner=1), match(2, 1, 3, winner=1), match(3, 2, 3, winner=None), match(4, 1, 2, outcome=3, winner=1)]
    got = {r.team_id: (r.matches, r.win_rate_pct, r.opponents_win_rate_pct) for r in teams.team_schedule_strength(tables(spark, matches=games)).collect()}
    assert got == {1: (2, 100.0, 0.0), 2: (2, 0.0, 50.0), 3: (2, 0.0, 50.0)}
