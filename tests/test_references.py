"""Broken references, season ranks and team names, worked out by hand. All rows are made up for the tests."""

from crease.plans import inspect, teams
from crease.sources import quality
from tests.builders import ball, match, tables

PLAYERS = [(k, f"Player {k}", None, None, None, None) for k in (10, 20, 99)]


def broken_feed(spark):
    balls = [
        ball(1, 1, 1, 1, 10, 20, 4), ball(1, 1, 1, 1, 10, 20, 4),  # stored twice
        ball(1, 1, 1, 3, 10, 20, 0, non_striker=None),  # a missing reference isn't a broken one
        ball(1, 1, 1, 2, 11, 20, 0),  # unknown striker
        ball(7, 1, 1, 1, 10, 20, 0),  # unknown match
        ball(None, 1, 1, 1, 11, 20, 0),  # no match, and an unknown striker
    ]
    extras = [(1, 1, 1, 1, "wides", 1), (1, 1, 9, 9, "byes", 1)]  # the second has no delivery
    return tables(spark, matches=[match(1), match(2, team_2=5)], player=PLAYERS, ball_by_ball=balls, extra_runs=extras)


def test_ingestion_sets_broken_rows_aside(spark, scratch):
    got = {r.table_name: tuple(r)[1:] for r in quality.ingest_cricket_feed(broken_feed(spark), scratch).collect()}
    assert got["ball_by_ball"] == (6, 1, 3, 2)
    assert got["extra_runs"] == (2, 0, 1, 1)
    assert got["matches"] == (2, 0, 1, 1)
    assert got["wicket_taken"] == (0, 0, 0, 0)
    failed = spark.read.parquet(f"{scratch}/quarantine/ball_by_ball")
    assert {(r.match_id, r.ball_id, r.failed_references) for r in failed.collect()} == {
        (1, 2, "ball_by_ball.striker"), (7, 1, "ball_by_ball.match_id"), (None, 1, "ball_by_ball.striker")}
    assert spark.read.parquet(f"{scratch}/quarantine/extra_runs").first().failed_references == "extra_runs.delivery_key"
    assert sorted(r.ball_id for r in spark.read.parquet(f"{scratch}/clean/ball_by_ball").collect()) == [1, 3]


def test_events_are_looked_up_by_their_whole_key(spark, scratch):
    balls = [ball(m, 1, over, n, 10, 20, 0) for m, over, n in [(1, 1, 1), (1, 1, 2), (1, 2, 1), (1, None, 3), (2, 1, None)]]
    bowled, unsure = [(1, 1, 1, 2), (1, 1, 2, 1)], [(1, 1, None, 3), (2, 1, 1, None), (None, 1, 1, 1)]
    missing = [(1, 1, 2, 2), (1, 2, 1, 1), (2, 1, 1, 1)]  # the over is known, but not with this ball or innings
    outs = [(*key, 10, 1, None) for key in [*bowled, *bowled, *unsure, *missing]]
    t = tables(spark, matches=[match(1), match(2)], player=PLAYERS, ball_by_ball=balls + balls, wicket_taken=outs)
    got = {r.table_name: tuple(r)[1:] for r in quality.ingest_cricket_feed(t, scratch).collect()}
    assert got["wicket_taken"] == (10, 2, 3, 5)
    assert {tuple(r)[:4] for r in spark.read.parquet(f"{scratch}/clean/wicket_taken").collect()} == {*bowled, *unsure}
    assert {tuple(r)[:4] for r in spark.read.parquet(f"{scratch}/quarantine/wicket_taken").collect()} == {*missing}


def test_reference_report_counts_broken_references(spark):
    got = {r.reference: (r.rows_checked, r.orphans) for r in quality.referential_integrity_report(broken_feed(spark)).collect()}
    assert got["ball_by_ball.striker"] == (6, 2)
    assert got["ball_by_ball.non_striker"] == (5, 0)
    assert got["ball_by_ball.match_id"] == (5, 1)
    assert got["extra_runs.delivery_key"] == (2, 1)
    assert got["matches.team_2"] == (2, 1)
    assert got["wicket_taken.player_out"] == (0, 0)


def test_season_batting_rank_shares_ranks_on_ties(spark):
    balls = [ball(1, 1, 1, 1, 10, 20, 4), ball(1, 2, 1, 1, 20, 10, 4, batting=2, bowling=1), ball(2, 1, 1, 1, 30, 10, 6, batting=3, bowling=1),
             ball(2, 2, 1, 1, 40, 30, 1, batting=4, bowling=3)]
    t = tables(spark, matches=[match(1), match(2, 3, 4)], ball_by_ball=balls)
    assert {r.team_id: r.batting_rank for r in teams.season_batting_rank(t).collect()} == {3: 1, 1: 2, 2: 2, 4: 3}


def test_finding_and_replacing_team_names(spark):
    t = tables(spark, team=[(1, "North Capitals"), (2, "capitals XI"), (3, "Rivals"), (4, None)])
    assert sorted(r.team_id for r in inspect.find_teams(t, "%Capitals%").collect()) == [1, 2]
    replaced = inspect.replace_in_column(t["team"], "team_name", "Capitals", "Daredevils")
    assert {r.team_id: r.team_name for r in replaced.collect()} == {1: "North Daredevils", 2: "capitals XI", 3: "Rivals", 4: None}
