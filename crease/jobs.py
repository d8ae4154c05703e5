"""Runnable jobs: each takes a session and the folder holding the feed tables.

These apply the analyses with the parameters a standard run uses (the focus
team, its home ground, the latest seasons, ...). Jobs that store results
write under ``spark.checkpoint.dir``, in a folder of their own per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans import (
    approx,
    audit,
    batting,
    bowling,
    chases,
    contests,
    form,
    influence,
    innings,
    inspect,
    names,
    players,
    pressure,
    selection,
    similar,
    teams,
    toss,
)
from crease.session import fresh_location, unique_table_name
from crease.sources import quality, store
from crease.sources.schemas import SCHEMAS
from crease.sources.tables import load_tables, stored_scan
from crease.streaming import feeds

# The focus team of the standard run, its home ground pattern and the batters
# whose venue splits are reported (given by player id).
FOCUS_TEAM = "Harbourside Kestrels"
FOCUS_HOME_PATTERN = "%Kestrel Park%"
SPLIT_PLAYER_IDS = (1001, 1002, 1003, 1004, 1005, 1006)


def top_strike_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return batting.top_strike_rates(load_tables(spark, sf_dir))


def runs_per_ball(spark: SparkSession, sf_dir: str) -> DataFrame:
    return batting.runs_per_ball(load_tables(spark, sf_dir))


def consistent_batters(spark: SparkSession, sf_dir: str) -> DataFrame:
    return batting.consistent_batters(load_tables(spark, sf_dir))


def batter_venue_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = load_tables(spark, sf_dir)
    names = t["player"].filter(F.col("player_id").isin(*SPLIT_PLAYER_IDS)).select("player_name")
    return batting.batter_venue_splits(t, names)


def top_run_scorers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return batting.top_run_scorers(load_tables(spark, sf_dir))


def phase_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return batting.phase_kpis(load_tables(spark, sf_dir))


def highest_individual_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return batting.highest_individual_scores(load_tables(spark, sf_dir))


def batting_milestones(spark: SparkSession, sf_dir: str) -> DataFrame:
    return batting.batting_milestones(load_tables(spark, sf_dir))


def season_top_run_scorers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return batting.season_top_run_scorers(load_tables(spark, sf_dir))


def batter_vs_bowler(spark: SparkSession, sf_dir: str) -> DataFrame:
    return batting.batter_vs_bowler(load_tables(spark, sf_dir))


def strike_rate_by_innings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return batting.strike_rate_by_innings(load_tables(spark, sf_dir))


def striker_boundary_reliance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return batting.striker_boundary_reliance(load_tables(spark, sf_dir))


def bowler_wicket_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bowling.bowler_wicket_average(load_tables(spark, sf_dir))


def wickets_per_match_bowled(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bowling.wickets_per_match_bowled(load_tables(spark, sf_dir))


def bowling_style_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bowling.bowling_style_impact(load_tables(spark, sf_dir))


def bowler_venue_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bowling.bowler_venue_rank(load_tables(spark, sf_dir))


def venue_specialists(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bowling.venue_specialists(load_tables(spark, sf_dir))


def season_top_wicket_takers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bowling.season_top_wicket_takers(load_tables(spark, sf_dir))


def dismissal_kind_credit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bowling.dismissal_kind_credit(load_tables(spark, sf_dir))


def bowler_strike_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bowling.bowler_strike_rate(load_tables(spark, sf_dir))


def bowler_dot_ball_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bowling.bowler_dot_ball_rate(load_tables(spark, sf_dir))


def extras_conceded(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bowling.extras_conceded(load_tables(spark, sf_dir))


def economy_by_over(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bowling.economy_by_over(load_tables(spark, sf_dir))


def players_over_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    return players.players_over_age(load_tables(spark, sf_dir))


def above_average_allrounders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return players.above_average_allrounders(load_tables(spark, sf_dir))


def allrounder_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    return players.allrounder_ranking(load_tables(spark, sf_dir))


def match_award_leaders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return players.match_award_leaders(load_tables(spark, sf_dir))


def player_win_influence(spark: SparkSession, sf_dir: str) -> DataFrame:
    return players.player_win_influence(load_tables(spark, sf_dir))


def player_season_allrounder_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    return players.player_season_allrounder_score(load_tables(spark, sf_dir))


def player_career_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return players.player_career_summary(load_tables(spark, sf_dir))


def player_season_form(spark: SparkSession, sf_dir: str) -> DataFrame:
    return players.player_season_form(load_tables(spark, sf_dir))


def team_season_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.team_season_runs(load_tables(spark, sf_dir), FOCUS_TEAM, season_id=1)


def team_season_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.team_season_matches(load_tables(spark, sf_dir), FOCUS_TEAM, year=2013)


def team_season_wins(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.team_season_wins(load_tables(spark, sf_dir), FOCUS_TEAM, year=2013)


def team_year_over_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.team_year_over_year(load_tables(spark, sf_dir))


def team_boundary_reliance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.team_boundary_reliance(load_tables(spark, sf_dir))


def team_dot_balls(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.team_dot_balls(load_tables(spark, sf_dir))


def home_away_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.home_away_record(load_tables(spark, sf_dir), FOCUS_TEAM, FOCUS_HOME_PATTERN)


def team_season_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.team_season_record(load_tables(spark, sf_dir), FOCUS_TEAM)


def team_season_runs_wickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.team_season_runs_wickets(load_tables(spark, sf_dir), FOCUS_TEAM)


def team_season_wickets_taken(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.team_season_wickets_taken(load_tables(spark, sf_dir), FOCUS_TEAM)


def season_batting_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.season_batting_rank(load_tables(spark, sf_dir))


def team_economy_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.team_economy_trend(load_tables(spark, sf_dir))


def head_to_head_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.head_to_head_record(load_tables(spark, sf_dir))


def points_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.points_table(load_tables(spark, sf_dir))


def team_win_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.team_win_rate(load_tables(spark, sf_dir))


def batting_team_runs_per_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.batting_team_runs_per_match(load_tables(spark, sf_dir))


def toss_win_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return toss.toss_win_rate(load_tables(spark, sf_dir))


def toss_decision_win_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return toss.toss_decision_win_rate(load_tables(spark, sf_dir))


def toss_venue_win_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return toss.toss_venue_win_rate(load_tables(spark, sf_dir))


def match_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    return innings.match_scorecard(load_tables(spark, sf_dir))


def innings_progression(spark: SparkSession, sf_dir: str) -> DataFrame:
    return innings.innings_progression(load_tables(spark, sf_dir))


def partnership_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return innings.partnership_runs(load_tables(spark, sf_dir))


def fall_of_wickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return innings.fall_of_wickets(load_tables(spark, sf_dir))


def high_scoring_venues(spark: SparkSession, sf_dir: str) -> DataFrame:
    return innings.high_scoring_venues(load_tables(spark, sf_dir))


def team_venue_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The focus team's venue record, stored as a new catalog table and read back."""
    record = teams.team_venue_record(load_tables(spark, sf_dir), FOCUS_TEAM)
    return store.create_table_as(record, unique_table_name("team_venue_record"),
                                 fresh_location(spark, "team_venue_record"))


def column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Column names and types of the delivery table as its files store them."""
    return inspect.column_types(stored_scan(spark, sf_dir, "ball_by_ball"))


def table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the delivery table, dealt out so that no task collects the values of a whole large file."""
    t = load_tables(spark, sf_dir)
    return inspect.table_profile(t.dealt(t["ball_by_ball"], "match_id", "innings_no"))


def find_teams(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inspect.find_teams(load_tables(spark, sf_dir), "%Capitals%")


def rename_team(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rename team 100001 to 'Corrected Name' in a new version of the team table."""
    t = load_tables(spark, sf_dir)
    old = t["team"].filter(F.col("team_id") == 100001).select("team_name").scalar()
    base = fresh_location(spark, "team")
    return spark.read.parquet(store.write_version(inspect.rename_team(t, old, "Corrected Name"), base))


def replace_in_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inspect.replace_in_column(load_tables(spark, sf_dir)["team"], "team_name", "Capitals", "Daredevils")


def ingest_cricket_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.ingest_cricket_feed(load_tables(spark, sf_dir), fresh_location(spark, "ingest"))


def referential_integrity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.referential_integrity_report(load_tables(spark, sf_dir))


def delivery_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.delivery_key_check(load_tables(spark, sf_dir))


def store_deliveries_by_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    return store.store_deliveries_by_season(load_tables(spark, sf_dir),
                                            fresh_location(spark, "deliveries_by_season"))


def approx_distinct_batters_by_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.approx_distinct_batters_by_season(load_tables(spark, sf_dir))


def innings_total_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.innings_total_quantiles(load_tables(spark, sf_dir))


def team_schedule_strength(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.team_schedule_strength(load_tables(spark, sf_dir))


def delivery_feed_dedup_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the de-duplicating feed stream over what the feed holds now and read its sink."""
    base = fresh_location(spark, "delivery_feed")
    feeds.start_delivery_dedup(spark, sf_dir, f"{base}/sink", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(SCHEMAS["ball_by_ball"]).parquet(f"{base}/sink")


def live_batter_tally(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = fresh_location(spark, "batter_tally")
    feeds.start_batter_tally(spark, sf_dir, f"{base}/changelog", f"{base}/checkpoint").awaitTermination()
    return feeds.final_batter_tally(spark, f"{base}/changelog")


def live_innings_scoreboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = fresh_location(spark, "scoreboard")
    feeds.start_innings_scoreboard(spark, sf_dir, f"{base}/changelog", f"{base}/checkpoint").awaitTermination()
    return feeds.final_scoreboard(spark, f"{base}/changelog")


def bowler_phase_economy(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bowling.bowler_phase_economy(load_tables(spark, sf_dir))


def team_chase_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.team_chase_record(load_tables(spark, sf_dir))


def team_season_run_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return teams.team_season_run_rates(load_tables(spark, sf_dir))


def bowler_vs_batting_hand(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bowling.bowler_vs_batting_hand(load_tables(spark, sf_dir))


def batter_score_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    return batting.batter_score_spread(load_tables(spark, sf_dir))


def evening_dew_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    return contests.evening_dew_effect(load_tables(spark, sf_dir))


def venue_par_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    return contests.venue_par_score(load_tables(spark, sf_dir))


def player_match_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return selection.player_match_stats(load_tables(spark, sf_dir), fresh_location(spark, "player_match_stats"))


def auction_shortlist(spark: SparkSession, sf_dir: str) -> DataFrame:
    return selection.auction_shortlist(load_tables(spark, sf_dir), FOCUS_TEAM)


def player_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return selection.player_roles(load_tables(spark, sf_dir), fresh_location(spark, "player_profiles"))


def chase_win_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    return chases.chase_win_probability(load_tables(spark, sf_dir), fresh_location(spark, "chase_model"))


def name_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    return names.name_corrections(load_tables(spark, sf_dir))


def toss_effect_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    return toss.toss_effect_interval(load_tables(spark, sf_dir))


def pressure_wickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pressure.pressure_wickets(load_tables(spark, sf_dir))


def form_before_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    return form.form_before_match(load_tables(spark, sf_dir))


def match_record_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.match_record_audit(load_tables(spark, sf_dir))


def player_run_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pressure.player_run_value(load_tables(spark, sf_dir), fresh_location(spark, "innings_states"))


def adjusted_player_influence(spark: SparkSession, sf_dir: str) -> DataFrame:
    return influence.adjusted_player_influence(load_tables(spark, sf_dir), fresh_location(spark, "line_ups"))


def similar_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    return similar.similar_players(load_tables(spark, sf_dir), fresh_location(spark, "player_cells"))
