"""Relations that must hold between analyses, and independence from input partitioning."""

from pyspark.sql import functions as F

from crease.plans import inspect, teams, toss
from crease.sources.tables import CricketTables

TEAM = "Harbourside Kestrels"


def test_toss_decisions_sum_to_overall(small):
    overall = toss.toss_win_rate(small).collect()[0]
    per = toss.toss_decision_win_rate(small).agg(F.sum("total_matches"), F.sum("toss_winner_won")).collect()[0]
    assert (per[0], per[1]) == (overall.total_matches, overall.toss_winner_won)


def test_home_away_and_season_record_share_totals(small):
    a = teams.home_away_record(small, TEAM, "%Kestrel Park%").agg(F.sum("total_matches"), F.sum("matches_won"))
    b = teams.team_season_record(small, TEAM).agg(F.sum("matches_played"), F.sum("matches_won"))
    assert a.collect()[0] == b.collect()[0]


def test_wins_never_exceed_matches(small):
    played = teams.team_season_matches(small, TEAM, 2013).collect()[0].matches_played
    won = teams.team_season_wins(small, TEAM, 2013).collect()[0].matches_won
    assert 0 <= won <= played


def test_rename_is_idempotent(spark, small):
    old = small["team"].filter(F.col("team_id") == 100001).select("team_name").scalar()
    once = inspect.rename_team(small, old, "Corrected Name")
    twice = inspect.rename_team(CricketTables.from_frames(spark, {"team": once}), old, "Corrected Name")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert small["team"].filter(F.col("team_name") == "Corrected Name").isEmpty()


def test_year_over_year_runs_agree_with_team_totals(small):
    yoy = teams.team_year_over_year(small).groupBy("team_name").agg(
        F.sum("total_runs").alias("runs"), F.count(F.lit(1)).alias("seasons")).collect()
    totals = {r.team_name: r.total_runs for r in teams.team_boundary_reliance(small).collect()}
    seasons_batted = {r.team_name: r.n for r in small.deliveries.join(
        small["team"].withColumnRenamed("team_id", "team_batting"), "team_batting").join(
        small["matches"].select("match_id", "season_id"), "match_id").groupBy("team_name").agg(
        F.count_distinct("season_id").alias("n")).collect()}
    for r in yoy:
        # A season drops out of the year-over-year view only when the team took no dismissal in it.
        assert r.runs <= totals[r.team_name]
        if r.seasons == seasons_batted[r.team_name]:
            assert r.runs == totals[r.team_name]
