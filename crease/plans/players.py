"""Player analyses: ages, all-rounders, awards, win influence, careers and form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.measures import (
    allrounder_score,
    batting_strike_rate,
    completed_years,
    count_when,
    economy_rate,
    percent,
    ratio,
)
from crease.operators.ranking import top_k
from crease.operators.relations import credited_dismissals, match_seasons, player_match_roles, with_player_name
from crease.plans.sqlparts import EVENTS, half_up
from crease.sources.tables import CricketTables


def players_over_age(t: CricketTables, year: int = 2014, age: int = 25) -> DataFrame:
    """Distinct players whose completed age exceeds ``age`` at a match they played in ``year``."""
    season_matches = t["matches"].select("match_id", "season_id", "match_date").join(
        F.broadcast(t["season"].filter(F.col("season_year") == year)), "season_id", "left_semi")
    appearances = t["player_match"].select("match_id", "player_id").join(season_matches, "match_id")
    aged = appearances.join(t["player"].select("player_id", "dob").filter(F.col("dob").isNotNull()), "player_id")
    older = aged.filter(completed_years("dob", "match_date") > age)
    return older.agg(F.count_distinct("player_id").alias("older_than_25"))


PLAYERS_OVER_AGE_SQL = """
SELECT count(DISTINCT pm.player_id) AS older_than_25
FROM player_match pm JOIN matches m ON pm.match_id = m.match_id JOIN season s ON m.season_id = s.season_id
JOIN player p ON pm.player_id = p.player_id
WHERE s.season_year = 2014 AND p.dob IS NOT NULL
  AND year(m.match_date) - year(p.dob)
      - CASE WHEN month(m.match_date) < month(p.dob)
               OR (month(m.match_date) = month(p.dob) AND day(m.match_date) < day(p.dob)) THEN 1 ELSE 0 END > 25
"""


def _per_player(t: CricketTables) -> DataFrame:
    """Per player id, from one pass over the deliveries: batting runs, balls and matches,
    and bowling balls, runs conceded, credited wickets and matches (0 for a side never played)."""
    bat, bowl = F.col("role") == "bat", F.col("role") == "bowl"
    return player_match_roles(t).groupBy("player_id").agg(
        F.sum(F.when(bat, F.col("runs")).otherwise(0)).cast("bigint").alias("runs"),
        F.sum(F.when(bat, F.col("balls")).otherwise(0)).cast("bigint").alias("balls_faced"),
        count_when(bat).alias("matches_batted"),
        F.sum(F.when(bowl, F.col("balls")).otherwise(0)).cast("bigint").alias("balls_bowled"),
        F.sum(F.when(bowl, F.col("runs")).otherwise(0)).cast("bigint").alias("runs_conceded"),
        F.sum(F.when(bowl, F.col("wickets")).otherwise(0)).cast("bigint").alias("wickets"),
        count_when(bowl).alias("matches_bowled"))


def above_average_allrounders(t: CricketTables) -> DataFrame:
    """Players above the league mean both in runs per ball faced and in credited wickets.

    The means are unweighted over players (every striker, every bowler, wicketless
    ones included) and enter the filter as scalar subqueries. Both sides come from
    one pass over the deliveries.
    """
    per = _per_player(t)
    batted, bowled = F.col("balls_faced") > 0, F.col("balls_bowled") > 0
    per = per.withColumn("avg_runs", F.when(batted, F.col("runs") / F.col("balls_faced")))
    # Both means come from one scalar subquery returning a struct (avg skips the NULLs of
    # the other side), so the per-player table is aggregated once for the thresholds.
    bars = per.agg(F.struct(F.avg(F.when(batted, F.col("avg_runs"))).alias("runs"),
                            F.avg(F.when(bowled, F.col("wickets"))).alias("wickets"))).scalar()
    runs_bar, wickets_bar = bars.getField("runs"), bars.getField("wickets")
    both = per.filter(batted & bowled & (F.col("avg_runs") > runs_bar) & (F.col("wickets") > wickets_bar))
    return with_player_name(both, t, "player_id").select(
        "player_name", ratio("runs", "balls_faced").alias("avg_runs"), F.col("wickets").alias("wicket_taken"))


ABOVE_AVERAGE_ALLROUNDERS_SQL = f"""
WITH {EVENTS},
bat AS (SELECT striker AS player_id, sum(runs_scored) AS runs, count(*) AS balls, avg(runs_scored) AS avg_runs
        FROM bb GROUP BY striker),
bowl AS (SELECT b.bowler AS player_id, count(*) FILTER (WHERE w.credited) AS wicket_taken
         FROM bb b LEFT JOIN wk w USING (match_id, innings_no, over_id, ball_id) GROUP BY b.bowler)
SELECT p.player_name, {half_up('bat.runs', 'bat.balls')} AS avg_runs, bowl.wicket_taken
FROM bat JOIN bowl ON bat.player_id = bowl.player_id LEFT JOIN player p ON bat.player_id = p.player_id
WHERE bat.avg_runs > (SELECT avg(avg_runs) FROM bat) AND bowl.wicket_taken > (SELECT avg(wicket_taken) FROM bowl)
"""


def allrounder_ranking(t: CricketTables, min_matches: int = 15, wicket_weight: int = 20, k: int = 10) -> DataFrame:
    """Top ``k`` player ids with at least ``min_matches`` matches batted and bowled,
    scored as runs plus ``wicket_weight`` per credited wicket."""
    both = _per_player(t).filter(
        (F.col("matches_batted") >= min_matches) & (F.col("matches_bowled") >= min_matches))
    scored = with_player_name(both, t, "player_id").select(
        "player_id", "player_name", F.col("runs").alias("total_runs"),
        batting_strike_rate("runs", "balls_faced").alias("strike_rate"),
        F.col("wickets").alias("total_wickets"),
        economy_rate("runs_conceded", "balls_bowled").alias("economy_rate"),
        allrounder_score("runs", "wickets", wicket_weight).alias("allrounder_score"))
    best = top_k(scored, [F.col("allrounder_score").desc(), F.col("player_name").asc_nulls_last(),
                          F.col("player_id").asc()], k)
    return best.drop("player_id")


ALLROUNDER_RANKING_SQL = f"""
WITH {EVENTS},
bat AS (SELECT striker AS player_id, sum(runs_scored) AS runs, count(*) AS balls, count(DISTINCT match_id) AS m
        FROM bb GROUP BY striker),
bowl AS (SELECT b.bowler AS player_id, count(*) AS balls, sum(b.runs_scored) AS runs,
                count(*) FILTER (WHERE w.credited) AS wickets, count(DISTINCT b.match_id) AS m
         FROM bb b LEFT JOIN wk w USING (match_id, innings_no, over_id, ball_id) GROUP BY b.bowler)
SELECT p.player_name, CAST(bat.runs AS BIGINT) AS total_runs, {half_up('bat.runs', 'bat.balls', 100)} AS strike_rate,
       bowl.wickets AS total_wickets, {half_up('bowl.runs', 'bowl.balls', 6)} AS economy_rate,
       CAST(bat.runs + 20 * bowl.wickets AS BIGINT) AS allrounder_score
FROM bat JOIN bowl ON bat.player_id = bowl.player_id LEFT JOIN player p ON bat.player_id = p.player_id
WHERE bat.m >= 15 AND bowl.m >= 15
ORDER BY allrounder_score DESC, p.player_name NULLS LAST, bat.player_id LIMIT 10
"""


def match_award_leaders(t: CricketTables, k: int = 10) -> DataFrame:
    """The ``k`` player names with the most player-of-the-match awards, over all matches."""
    awards = t["matches"].select(F.col("man_of_the_match").alias("player_id")).filter(
        F.col("player_id").isNotNull()).groupBy("player_id").agg(F.count(F.lit(1)).alias("n"))
    per_name = with_player_name(awards, t, "player_id", "inner").groupBy("player_name").agg(
        F.sum("n").cast("bigint").alias("man_of_match_count"))
    return top_k(per_name, [F.col("man_of_match_count").desc(), F.col("player_name").asc()], k)


MATCH_AWARD_LEADERS_SQL = """
SELECT p.player_name, count(*) AS man_of_match_count
FROM matches m JOIN player p ON m.man_of_the_match = p.player_id
GROUP BY p.player_name ORDER BY man_of_match_count DESC, p.player_name LIMIT 10
"""


def player_win_influence(t: CricketTables, min_matches: int = 30, k: int = 15) -> DataFrame:
    """Win rate of each player name's side in decided matches they played, with awards."""
    decided = t["matches"].filter(F.col("outcome_type") == 1).select("match_id", "match_winner", "man_of_the_match")
    rows = t["player_match"].select("match_id", "player_id", "team_id").join(decided, "match_id")
    per_match = rows.groupBy("player_id", "match_id").agg(
        count_when(F.col("team_id") == F.col("match_winner")).alias("won"),
        count_when(F.col("player_id") == F.col("man_of_the_match")).alias("mom"))
    named = with_player_name(per_match, t, "player_id", "inner")
    name_match = named.groupBy("player_name", "match_id").agg(F.sum("won").alias("won"), F.sum("mom").alias("mom"))
    per_name = name_match.groupBy("player_name").agg(
        F.count(F.lit(1)).alias("matches_played"), F.sum("won").cast("bigint").alias("matches_won"),
        F.sum("mom").cast("bigint").alias("mom_count")).filter(F.col("matches_played") >= min_matches)
    rated = per_name.select("player_name", "matches_played", "matches_won",
                            percent("matches_won", "matches_played").alias("win_rate_pct"), "mom_count")
    return top_k(rated, [F.col("win_rate_pct").desc_nulls_last(), F.col("player_name").asc()], k)


PLAYER_WIN_INFLUENCE_SQL = f"""
SELECT p.player_name, count(DISTINCT pm.match_id) AS matches_played,
       count(*) FILTER (WHERE pm.team_id = m.match_winner) AS matches_won,
       {half_up('count(*) FILTER (WHERE pm.team_id = m.match_winner)', 'count(DISTINCT pm.match_id)', 100)} AS win_rate_pct,
       count(*) FILTER (WHERE pm.player_id = m.man_of_the_match) AS mom_count
FROM player_match pm JOIN matches m ON pm.match_id = m.match_id JOIN player p ON pm.player_id = p.player_id
WHERE m.outcome_type = 1
GROUP BY p.player_name HAVING count(DISTINCT pm.match_id) >= 30
ORDER BY win_rate_pct DESC NULLS LAST, p.player_name LIMIT 15
"""


def player_season_allrounder_score(t: CricketTables, wicket_weight: int = 20) -> DataFrame:
    """Runs plus ``wicket_weight`` per credited wicket, per player id and season year."""
    per = player_match_roles(t).join(match_seasons(t), "match_id").groupBy("player_id", "season_year").agg(
        F.sum(F.when(F.col("role") == "bat", F.col("runs")).otherwise(0)).cast("bigint").alias("runs"),
        F.sum(F.when(F.col("role") == "bowl", F.col("wickets")).otherwise(0)).cast("bigint").alias("wickets"))
    return per.select("player_id", "season_year", "runs", "wickets",
                      allrounder_score("runs", "wickets", wicket_weight).alias("allrounder_score"))


PLAYER_SEASON_ALLROUNDER_SCORE_SQL = f"""
WITH {EVENTS},
bat AS (SELECT b.striker AS player_id, ms.season_year, sum(b.runs_scored) AS runs
        FROM bb b JOIN ms ON b.match_id = ms.match_id GROUP BY ALL),
bowl AS (SELECT b.bowler AS player_id, ms.season_year, count(*) FILTER (WHERE w.credited) AS wickets
         FROM bb b LEFT JOIN wk w USING (match_id, innings_no, over_id, ball_id) JOIN ms ON b.match_id = ms.match_id
         GROUP BY ALL)
SELECT coalesce(bat.player_id, bowl.player_id) AS player_id, coalesce(bat.season_year, bowl.season_year) AS season_year,
       CAST(coalesce(bat.runs, 0) AS BIGINT) AS runs, CAST(coalesce(bowl.wickets, 0) AS BIGINT) AS wickets,
       CAST(coalesce(bat.runs, 0) + 20 * coalesce(bowl.wickets, 0) AS BIGINT) AS allrounder_score
FROM bat FULL JOIN bowl ON bat.player_id = bowl.player_id AND bat.season_year = bowl.season_year
"""


def player_career_summary(t: CricketTables) -> DataFrame:
    """Career totals per player id: matches, batting, bowling and catches (0 when none)."""
    matches = t["player_match"].groupBy("player_id").agg(F.count_distinct("match_id").alias("matches"))
    play = _per_player(t).select("player_id", "runs", "balls_faced", "balls_bowled", "runs_conceded", "wickets")
    catches = credited_dismissals(t).filter(
        (F.lower(F.trim("out_name")) == "caught") & F.col("fielders").isNotNull()
    ).groupBy(F.col("fielders").alias("player_id")).agg(F.count(F.lit(1)).alias("catches"))
    out = t["player"].select("player_id", "player_name")
    for part in (matches, play, catches):
        out = out.join(part, "player_id", "left")
    counts = ["matches", "runs", "balls_faced", "balls_bowled", "runs_conceded", "wickets", "catches"]
    return out.select("player_id", "player_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


PLAYER_CAREER_SUMMARY_SQL = f"""
WITH {EVENTS},
pm AS (SELECT player_id, count(DISTINCT match_id) AS matches FROM player_match GROUP BY player_id),
bat AS (SELECT striker AS player_id, sum(runs_scored) AS runs, count(*) AS balls_faced FROM bb GROUP BY striker),
bowl AS (SELECT b.bowler AS player_id, count(*) AS balls_bowled, sum(b.runs_scored) AS runs_conceded,
                count(*) FILTER (WHERE w.credited) AS wickets
         FROM bb b LEFT JOIN wk w USING (match_id, innings_no, over_id, ball_id) GROUP BY b.bowler),
ct AS (SELECT w.fielders AS player_id, count(*) AS catches FROM wk w JOIN out_type o ON w.kind_out = o.out_id
       WHERE lower(trim(o.out_name)) = 'caught' AND w.fielders IS NOT NULL GROUP BY w.fielders)
SELECT p.player_id, p.player_name,
       CAST(coalesce(pm.matches, 0) AS BIGINT) AS matches, CAST(coalesce(bat.runs, 0) AS BIGINT) AS runs,
       CAST(coalesce(bat.balls_faced, 0) AS BIGINT) AS balls_faced,
       CAST(coalesce(bowl.balls_bowled, 0) AS BIGINT) AS balls_bowled,
       CAST(coalesce(bowl.runs_conceded, 0) AS BIGINT) AS runs_conceded,
       CAST(coalesce(bowl.wickets, 0) AS BIGINT) AS wickets, CAST(coalesce(ct.catches, 0) AS BIGINT) AS catches
FROM player p LEFT JOIN pm ON p.player_id = pm.player_id LEFT JOIN bat ON p.player_id = bat.player_id
LEFT JOIN bowl ON p.player_id = bowl.player_id LEFT JOIN ct ON p.player_id = ct.player_id
"""


def player_season_form(t: CricketTables) -> DataFrame:
    """Each striker id's runs per season year beside their previous batting season's runs."""
    per = t.deliveries.select("match_id", "striker", "runs_scored").groupBy(
        F.col("striker").alias("player_id"), "match_id").agg(F.sum("runs_scored").alias("runs"))
    season = per.join(match_seasons(t), "match_id").groupBy("player_id", "season_year").agg(
        F.sum("runs").cast("bigint").alias("runs"))
    prev = F.lag("runs").over(Window.partitionBy("player_id").orderBy("season_year"))
    return season.withColumn("prev_runs", prev).withColumn("change", F.col("runs") - F.col("prev_runs"))


PLAYER_SEASON_FORM_SQL = f"""
WITH {EVENTS},
s AS (SELECT b.striker AS player_id, ms.season_year, CAST(sum(b.runs_scored) AS BIGINT) AS runs
      FROM bb b JOIN ms ON b.match_id = ms.match_id GROUP BY ALL)
SELECT player_id, season_year, runs, lag(runs) OVER (PARTITION BY player_id ORDER BY season_year) AS prev_runs,
       runs - lag(runs) OVER (PARTITION BY player_id ORDER BY season_year) AS change
FROM s
"""
