"""Hand-worked cases that pin the semantics the analyses must keep."""

import datetime as dt

from crease.plans import batting, players, teams, toss
from tests.builders import ball, match, tables


def test_repeated_rows_count_once_and_mean_rounds_half_up(spark):
    # 23 runs off 40 balls: 0.575 rounds half-up to 0.58; the repeated row changes nothing.
    balls = [ball(1, 1, 1 + i // 6, 1 + i % 6, 10, 20, 1 if i < 23 else 0) for i in range(40)]
    t = tables(spark, ball_by_ball=balls + balls[:3], player=[(10, "A Batter", None, "R", None, None)])
    row = batting.runs_per_ball(t).collect()[0]
    assert (row.player_name, row.avg_runs_per_ball) == ("A Batter", 0.58)


def test_completed_years_and_leap_day_birthday(spark):
    people = [(1, "Leap", dt.date(1988, 2, 29), "R", None, None), (2, "Young", dt.date(1990, 1, 1), "R", None, None),
              (3, "NoDob", None, "R", None, None)]
    games = [match(1, date=dt.date(2014, 2, 28)), match(2, date=dt.date(2014, 3, 1))]
    t_before = tables(spark, player=people, matches=games[:1], player_match=[(1, 1, 1, "Player"), (1, 3, 1, "Player")])
    t_after = tables(spark, player=people, matches=games, player_match=[(2, 1, 1, "Player"), (2, 2, 1, "Player")])
    assert players.players_over_age(t_before).collect()[0].older_than_25 == 0
    assert players.players_over_age(t_after).collect()[0].older_than_25 == 1


def test_year_over_year_verdicts(spark):
    games = [match(1, season=1), match(2, season=2), match(3, season=3)]
    balls = [ball(1, 1, 1, 1, 10, 20, 4), ball(1, 1, 1, 2, 10, 20, 0),
             ball(2, 1, 1, 1, 10, 20, 6), ball(2, 1, 1, 2, 10, 20, 0),
             ball(3, 1, 1, 1, 10, 20, 6), ball(3, 1, 1, 2, 10, 20, 0)]
    wickets = [(1, 1, 1, 2, 10, 2, None), (2, 1, 1, 2, 10, 3, None), (3, 1, 1, 2, 10, 1, None)]
    t = tables(spark, matches=games, ball_by_ball=balls, wicket_taken=wickets)
    rows = {(r.team_name, r.season_year): r.performance_review for r in teams.team_year_over_year(t).collect()}
    # Team 2 bowls; its wicket count goes 1, 0, 1 and it never bats, so it has no row.
    assert rows == {}
    t2 = tables(spark, matches=games, wicket_taken=wickets,
                ball_by_ball=balls + [ball(m, 2, 1, 1, 20, 10, 1, batting=2, bowling=1) for m in (1, 2, 3)])
    rows = {(r.team_name, r.season_year): r.performance_review for r in teams.team_year_over_year(t2).collect()}
    assert rows == {("Rivals XI", 2014): "First Season", ("Rivals XI", 2015): "Declined in Both",
                    ("Rivals XI", 2016): "Improved Bowling Only"}


def test_toss_rate_without_decided_matches(spark):
    t = tables(spark, matches=[match(1, outcome=2, winner=None)])
    row = toss.toss_win_rate(t).collect()[0]
    assert (row.total_matches, row.toss_winner_won, row.toss_win_pct) == (0, None, None)


def test_team_matches_count_either_side_and_wins_separately(spark):
    games = [match(1, team_1=1, team_2=2, winner=2, date=dt.date(2013, 5, 1), season=1),
             match(2, team_1=2, team_2=1, winner=1, date=dt.date(2013, 5, 2), season=1),
             match(3, team_1=2, team_2=1, outcome=2, winner=None, date=dt.date(2013, 5, 3), season=1)]
    t = tables(spark, matches=games, season=[(1, 2013)])
    assert teams.team_season_matches(t, "Harbourside Kestrels", 2013).collect()[0].matches_played == 3
    assert teams.team_season_wins(t, "Harbourside Kestrels", 2013).collect()[0].matches_won == 1
    record = {r.venue_name: (r.total_wins, r.total_losses) for r in
              teams.team_venue_record(t, "Harbourside Kestrels").collect()}
    assert record == {"Home Oval": (1, 1)}
    table = {(r.team_id): (r.played, r.won, r.lost, r.no_result, r.points) for r in teams.points_table(t).collect()}
    assert table == {1: (3, 1, 1, 1, 3), 2: (3, 1, 1, 1, 3)}
