"""Batting analyses: strike rates, run totals, venue splits, phases and milestones.

Name-grouped results first aggregate by striker id (and match where a
distinct match count is needed), then attach names and aggregate again:
sums and counts add up across ids, and the name join sees a few rows per
player and match instead of one row per ball.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.measures import batting_strike_rate, boundary_share, count_when, is_boundary, percent, ratio
from crease.operators.ranking import top_k, top_k_per_group
from crease.operators.relations import deliveries_with_dismissals, match_seasons, match_venues, with_player_name
from crease.plans.sqlparts import EVENTS, half_up
from crease.sources.tables import CricketTables


def _striker_match_totals(t: CricketTables, deliveries: DataFrame | None = None) -> DataFrame:
    """Per striker id and match: bat runs and deliveries faced."""
    d = t.deliveries if deliveries is None else deliveries
    return d.groupBy("striker", "match_id").agg(
        F.sum("runs_scored").cast("bigint").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
    )


def top_strike_rates(t: CricketTables, seasons: int = 4, min_balls: int = 20, k: int = 10) -> DataFrame:
    """Top ``k`` batter names by strike rate over the latest ``seasons`` season years,
    among names facing at least ``min_balls`` deliveries there."""
    season = t["season"]
    recent = season.filter(F.col("season_year") >= season.agg(F.max("season_year")).scalar() - (seasons - 1))
    recent_matches = t["matches"].select("match_id", "season_id").join(F.broadcast(recent), "season_id", "left_semi")
    recent_balls = t["ball_by_ball"].join(recent_matches, "match_id", "left_semi")
    d = t.distinct_rows("ball_by_ball", recent_balls).select("match_id", "striker", "runs_scored")
    per_id = d.groupBy("striker").agg(
        F.sum("runs_scored").cast("bigint").alias("runs"), F.count(F.lit(1)).alias("balls"))
    per_name = with_player_name(per_id, t, "striker", "inner").groupBy("player_name").agg(
        F.sum("runs").cast("bigint").alias("total_runs"), F.sum("balls").cast("bigint").alias("balls_faced"))
    rated = per_name.filter(F.col("balls_faced") >= min_balls).withColumn(
        "strike_rate", batting_strike_rate("total_runs", "balls_faced"))
    return top_k(rated, [F.col("strike_rate").desc_nulls_last(), F.col("player_name").asc()], k)


TOP_STRIKE_RATES_SQL = f"""
WITH {EVENTS},
recent AS (SELECT match_id FROM ms WHERE season_year >= (SELECT max(season_year) FROM season) - 3),
agg AS (
  SELECT p.player_name, sum(b.runs_scored) AS total_runs, count(*) AS balls_faced
  FROM bb b JOIN player p ON b.striker = p.player_id
  WHERE b.match_id IN (SELECT match_id FROM recent)
  GROUP BY p.player_name HAVING count(*) >= 20
)
SELECT player_name, CAST(total_runs AS BIGINT) AS total_runs, CAST(balls_faced AS BIGINT) AS balls_faced,
       {half_up('total_runs', 'balls_faced', 100)} AS strike_rate
FROM agg ORDER BY strike_rate DESC NULLS LAST, player_name LIMIT 10
"""


def runs_per_ball(t: CricketTables) -> DataFrame:
    """Mean bat runs per delivery faced, per batter name."""
    per_id = t.deliveries.groupBy("striker").agg(
        F.sum("runs_scored").cast("bigint").alias("runs"), F.count(F.lit(1)).alias("balls"))
    per_name = with_player_name(per_id, t, "striker", "inner").groupBy("player_name").agg(
        F.sum("runs").alias("runs"), F.sum("balls").alias("balls"))
    return per_name.select("player_name", ratio("runs", "balls").alias("avg_runs_per_ball"))


RUNS_PER_BALL_SQL = f"""
WITH {EVENTS}
SELECT p.player_name, {half_up('sum(b.runs_scored)', 'count(*)')} AS avg_runs_per_ball
FROM bb b JOIN player p ON b.striker = p.player_id GROUP BY p.player_name
"""


def consistent_batters(t: CricketTables, min_seasons: int = 3, min_runs: int = 1000) -> DataFrame:
    """Batter names with at least ``min_seasons`` season years and ``min_runs`` career runs."""
    per_match = with_player_name(_striker_match_totals(t), t, "striker", "inner").join(match_seasons(t), "match_id")
    name_match = per_match.groupBy("player_name", "match_id", "season_year").agg(F.sum("runs").alias("runs"))
    per_name = name_match.groupBy("player_name").agg(
        F.count_distinct("season_year").alias("total_seasons_played"),
        F.sum("runs").cast("bigint").alias("total_career_runs"),
        F.count(F.lit(1)).alias("matches"),
    )
    return per_name.filter(
        (F.col("total_seasons_played") >= min_seasons) & (F.col("total_career_runs") >= min_runs)
    ).select("player_name", "total_seasons_played", "total_career_runs",
             ratio("total_career_runs", "matches").alias("avg_runs_per_match"))


CONSISTENT_BATTERS_SQL = f"""
WITH {EVENTS}
SELECT p.player_name, count(DISTINCT ms.season_year) AS total_seasons_played,
       CAST(sum(b.runs_scored) AS BIGINT) AS total_career_runs,
       {half_up('sum(b.runs_scored)', 'count(DISTINCT b.match_id)')} AS avg_runs_per_match
FROM bb b JOIN player p ON b.striker = p.player_id JOIN ms ON b.match_id = ms.match_id
GROUP BY p.player_name
HAVING count(DISTINCT ms.season_year) >= 3 AND sum(b.runs_scored) >= 1000
"""


def batter_venue_splits(t: CricketTables, players: Sequence[str] | DataFrame, min_matches: int = 3) -> DataFrame:
    """For the listed batter names (exact), runs and strike rate per venue name where
    the name batted in at least ``min_matches`` matches.

    ``players`` is a list of names or a one-column DataFrame of names.
    """
    if isinstance(players, DataFrame):
        wanted = players.select(F.col(players.columns[0]).alias("player_name"))
    else:
        wanted = t.spark.createDataFrame([(p,) for p in players], "player_name string")
    ids = t["player"].select(F.col("player_id").alias("striker"), "player_name").join(
        wanted.distinct(), "player_name", "left_semi")
    faced = t["ball_by_ball"].join(ids, "striker", "left_semi")
    d = t.distinct_rows("ball_by_ball", faced).select("match_id", "striker", "runs_scored")
    per_match = _striker_match_totals(t, d).join(ids, "striker").join(match_venues(t), "match_id")
    name_match = per_match.groupBy("player_name", "venue_name", "match_id").agg(
        F.sum("runs").alias("runs"), F.sum("balls").alias("balls"))
    per_venue = name_match.groupBy("player_name", "venue_name").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum("runs").cast("bigint").alias("total_runs"),
        F.sum("balls").alias("balls"),
    )
    return (per_venue.filter(F.col("matches_played") >= min_matches)
            .select("player_name", "venue_name", "matches_played", "total_runs",
                    batting_strike_rate("total_runs", "balls").alias("strike_rate"))
            .orderBy("player_name", F.col("total_runs").desc()))


BATTER_VENUE_SPLITS_SQL = f"""
WITH {EVENTS}
SELECT p.player_name, v.venue_name, count(DISTINCT b.match_id) AS matches_played,
       CAST(sum(b.runs_scored) AS BIGINT) AS total_runs,
       {half_up('sum(b.runs_scored)', 'count(*)', 100)} AS strike_rate
FROM bb b JOIN player p ON b.striker = p.player_id
JOIN matches m ON b.match_id = m.match_id JOIN venue v ON m.venue_id = v.venue_id
WHERE p.player_name IN (SELECT player_name FROM player WHERE player_id BETWEEN 1001 AND 1006)
GROUP BY p.player_name, v.venue_name HAVING count(DISTINCT b.match_id) >= 3
ORDER BY p.player_name, total_runs DESC
"""


def top_run_scorers(t: CricketTables, min_matches: int = 20, k: int = 15) -> DataFrame:
    """The ``k`` highest-scoring batter names with at least ``min_matches`` matches batted."""
    per_match = with_player_name(_striker_match_totals(t), t, "striker", "inner")
    name_match = per_match.groupBy("player_name", "match_id").agg(
        F.sum("runs").alias("runs"), F.sum("balls").alias("balls"))
    per_name = name_match.groupBy("player_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("runs").cast("bigint").alias("total_runs"),
        F.sum("balls").alias("balls"),
    ).filter(F.col("matches") >= min_matches)
    scored = per_name.select("player_name", "matches", "total_runs",
                             ratio("total_runs", "matches").alias("batting_avg"),
                             batting_strike_rate("total_runs", "balls").alias("strike_rate"))
    return top_k(scored, [F.col("total_runs").desc(), F.col("player_name").asc()], k)


TOP_RUN_SCORERS_SQL = f"""
WITH {EVENTS}
SELECT p.player_name, count(DISTINCT b.match_id) AS matches, CAST(sum(b.runs_scored) AS BIGINT) AS total_runs,
       {half_up('sum(b.runs_scored)', 'count(DISTINCT b.match_id)')} AS batting_avg,
       {half_up('sum(b.runs_scored)', 'count(*)', 100)} AS strike_rate
FROM bb b JOIN player p ON b.striker = p.player_id
GROUP BY p.player_name HAVING count(DISTINCT b.match_id) >= 20
ORDER BY total_runs DESC, p.player_name LIMIT 15
"""


def phase_kpis(t: CricketTables, powerplay_end: int = 6, death_start: int = 16) -> DataFrame:
    """Strike rate, boundary share and dot-ball share per striker id and innings phase."""
    over = F.col("over_id")
    phase = (F.when(over <= powerplay_end, F.lit("powerplay"))
             .when(over >= death_start, F.lit("death")).otherwise(F.lit("middle")))
    runs = F.col("runs_scored")
    agg = t.deliveries.groupBy(F.col("striker").alias("player_id"), phase.alias("phase")).agg(
        F.count(F.lit(1)).alias("balls"),
        F.sum(runs).cast("bigint").alias("runs"),
        F.sum(F.when(is_boundary(runs), runs).otherwise(0)).cast("bigint").alias("boundary_runs"),
        count_when(runs == 0).alias("dots"),
    )
    return agg.select("player_id", "phase", "balls", "runs",
                      batting_strike_rate("runs", "balls").alias("strike_rate"),
                      boundary_share("boundary_runs", "runs").alias("boundary_pct"),
                      percent("dots", "balls").alias("dot_pct"))


PHASE_KPIS_SQL = f"""
WITH {EVENTS},
ph AS (SELECT striker, runs_scored,
              CASE WHEN over_id <= 6 THEN 'powerplay' WHEN over_id >= 16 THEN 'death' ELSE 'middle' END AS phase
       FROM bb)
SELECT striker AS player_id, phase, count(*) AS balls, CAST(sum(runs_scored) AS BIGINT) AS runs,
       {half_up('sum(runs_scored)', 'count(*)', 100)} AS strike_rate,
       {half_up('sum(CASE WHEN runs_scored IN (4, 6) THEN runs_scored ELSE 0 END)', 'sum(runs_scored)', 100)} AS boundary_pct,
       {half_up('count(*) FILTER (WHERE runs_scored = 0)', 'count(*)', 100)} AS dot_pct
FROM ph GROUP BY striker, phase
"""


def _batting_innings(t: CricketTables) -> DataFrame:
    """Per (match_id, innings_no, striker): runs and balls faced."""
    return t.deliveries.groupBy("match_id", "innings_no", "striker").agg(
        F.sum("runs_scored").cast("bigint").alias("runs"), F.count(F.lit(1)).alias("balls"))


def highest_individual_scores(t: CricketTables, k: int = 20) -> DataFrame:
    """The ``k`` highest individual innings scores, with balls faced."""
    innings = _batting_innings(t).withColumnRenamed("striker", "player_id")
    order = [F.col("runs").desc(), F.col("balls").asc(), F.col("match_id").asc(),
             F.col("innings_no").asc(), F.col("player_id").asc()]
    best = top_k(innings, order, k)
    return with_player_name(best, t, "player_id").select(
        "match_id", "innings_no", "player_id", "player_name", "runs", "balls").orderBy(*order)


HIGHEST_INDIVIDUAL_SCORES_SQL = f"""
WITH {EVENTS},
inn AS (SELECT match_id, innings_no, striker AS player_id, CAST(sum(runs_scored) AS BIGINT) AS runs, count(*) AS balls
        FROM bb GROUP BY match_id, innings_no, striker)
SELECT i.match_id, i.innings_no, i.player_id, p.player_name, i.runs, i.balls
FROM inn i LEFT JOIN player p ON i.player_id = p.player_id
ORDER BY i.runs DESC, i.balls, i.match_id, i.innings_no, i.player_id LIMIT 20
"""


def batter_score_spread(t: CricketTables) -> DataFrame:
    """How steadily each striker id scores: innings, mean score, its standard deviation, and that over the mean.

    The spread is NULL for a single innings; over a mean of 0 there is no relative spread.
    """
    spread = _batting_innings(t).groupBy(F.col("striker").alias("player_id")).agg(
        F.count(F.lit(1)).alias("innings"), F.avg("runs").alias("avg_score"), F.stddev_samp("runs").alias("score_spread"))
    return spread.withColumn("relative_spread", F.try_divide("score_spread", "avg_score"))


BATTER_SCORE_SPREAD_SQL = f"""
WITH {EVENTS},
inn AS (SELECT match_id, innings_no, striker, sum(runs_scored) AS runs FROM bb GROUP BY ALL)
SELECT striker AS player_id, count(*) AS innings, avg(runs) AS avg_score, stddev_samp(runs) AS score_spread,
       stddev_samp(runs) / nullif(avg(runs), 0) AS relative_spread
FROM inn GROUP BY striker
"""


def batting_milestones(t: CricketTables) -> DataFrame:
    """Per striker id: innings batted, fifties, hundreds and ducks (out for 0)."""
    outs = t.dismissals.select("match_id", "innings_no", F.col("player_out").alias("striker"),
                               F.lit(1).alias("out")).distinct()
    inn = _batting_innings(t).join(outs, ["match_id", "innings_no", "striker"], "left")
    r = F.col("runs")
    return inn.groupBy(F.col("striker").alias("player_id")).agg(
        F.count(F.lit(1)).alias("innings"),
        count_when((r >= 50) & (r <= 99)).alias("fifties"),
        count_when(r >= 100).alias("hundreds"),
        count_when((r == 0) & (F.col("out") == 1)).alias("ducks"),
    )


BATTING_MILESTONES_SQL = f"""
WITH {EVENTS},
inn AS (SELECT match_id, innings_no, striker, sum(runs_scored) AS runs FROM bb GROUP BY ALL),
outs AS (SELECT DISTINCT match_id, innings_no, player_out FROM wk)
SELECT i.striker AS player_id, count(*) AS innings,
       count(*) FILTER (WHERE runs BETWEEN 50 AND 99) AS fifties,
       count(*) FILTER (WHERE runs >= 100) AS hundreds,
       count(*) FILTER (WHERE runs = 0 AND o.player_out IS NOT NULL) AS ducks
FROM inn i LEFT JOIN outs o ON i.match_id = o.match_id AND i.innings_no = o.innings_no AND i.striker = o.player_out
GROUP BY i.striker
"""


def season_top_run_scorers(t: CricketTables, k: int = 3) -> DataFrame:
    """The ``k`` leading run scorers (striker ids) of each season year."""
    per = t.deliveries.select("match_id", "striker", "runs_scored").join(match_seasons(t), "match_id").groupBy(
        "season_year", F.col("striker").alias("player_id")).agg(F.sum("runs_scored").cast("bigint").alias("total_runs"))
    top = top_k_per_group(per, ["season_year"], [F.col("total_runs").desc(), F.col("player_id").asc()], k)
    return with_player_name(top, t, "player_id").select(
        "season_year", F.col("position").cast("int"), "player_id", "player_name", "total_runs")


SEASON_TOP_RUN_SCORERS_SQL = f"""
WITH {EVENTS},
per AS (SELECT ms.season_year, b.striker AS player_id, CAST(sum(b.runs_scored) AS BIGINT) AS total_runs
        FROM bb b JOIN ms ON b.match_id = ms.match_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY season_year ORDER BY total_runs DESC, player_id) AS position FROM per)
SELECT r.season_year, CAST(r.position AS INTEGER) AS position, r.player_id, p.player_name, r.total_runs
FROM r LEFT JOIN player p ON r.player_id = p.player_id WHERE r.position <= 3
"""


def batter_vs_bowler(t: CricketTables) -> DataFrame:
    """Every (striker, bowler) pair: balls, runs, credited dismissals of the striker, strike rate."""
    d = deliveries_with_dismissals(t, "striker", "bowler", "runs_scored")
    agg = d.groupBy("striker", "bowler").agg(
        F.count(F.lit(1)).alias("balls"),
        F.sum("runs_scored").cast("bigint").alias("runs"),
        count_when((F.col("credited") == 1) & (F.col("player_out") == F.col("striker"))).alias("dismissals"),
    )
    return agg.withColumn("strike_rate", batting_strike_rate("runs", "balls"))


BATTER_VS_BOWLER_SQL = f"""
WITH {EVENTS}
SELECT b.striker, b.bowler, count(*) AS balls, CAST(sum(b.runs_scored) AS BIGINT) AS runs,
       count(*) FILTER (WHERE w.credited AND w.player_out = b.striker) AS dismissals,
       {half_up('sum(b.runs_scored)', 'count(*)', 100)} AS strike_rate
FROM bb b LEFT JOIN wk w USING (match_id, innings_no, over_id, ball_id)
GROUP BY b.striker, b.bowler
"""


def strike_rate_by_innings(t: CricketTables) -> DataFrame:
    """Batting strike rate per innings number."""
    return t.deliveries.groupBy("innings_no").agg(
        F.sum("runs_scored").cast("bigint").alias("runs"), F.count(F.lit(1)).alias("balls")
    ).withColumn("strike_rate", batting_strike_rate("runs", "balls")).orderBy("innings_no")


STRIKE_RATE_BY_INNINGS_SQL = f"""
WITH {EVENTS}
SELECT innings_no, CAST(sum(runs_scored) AS BIGINT) AS runs, count(*) AS balls,
       {half_up('sum(runs_scored)', 'count(*)', 100)} AS strike_rate
FROM bb GROUP BY innings_no ORDER BY innings_no
"""


def striker_boundary_reliance(t: CricketTables) -> DataFrame:
    """Share of each striker id's runs scored in fours and sixes."""
    runs = F.col("runs_scored")
    return t.deliveries.groupBy("striker").agg(
        F.sum(runs).cast("bigint").alias("total_runs"),
        F.sum(F.when(is_boundary(runs), runs).otherwise(0)).cast("bigint").alias("boundary_runs"),
    ).withColumn("boundary_reliance_pct", boundary_share("boundary_runs", "total_runs"))


STRIKER_BOUNDARY_RELIANCE_SQL = f"""
WITH {EVENTS}
SELECT striker, CAST(sum(runs_scored) AS BIGINT) AS total_runs,
       CAST(sum(CASE WHEN runs_scored IN (4, 6) THEN runs_scored ELSE 0 END) AS BIGINT) AS boundary_runs,
       {half_up('sum(CASE WHEN runs_scored IN (4, 6) THEN runs_scored ELSE 0 END)', 'sum(runs_scored)', 100)} AS boundary_reliance_pct
FROM bb GROUP BY striker
"""
