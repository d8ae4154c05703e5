"""Team analyses: season totals, records, trends, standings and head-to-head results.

A team parameter is a name (every id whose name equals it, case and
surrounding white space ignored) or an id. "Either side is the team" is
answered by turning each match into one row per side and equi-joining,
so no disjunctive join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.measures import boundary_share, count_when, economy_rate, is_boundary, percent, ratio
from crease.operators.ranking import dense_rank_of_distinct
from crease.operators.relations import (
    deliveries_with_dismissals,
    deliveries_with_extras,
    match_seasons,
    match_sides,
    match_venues,
    team_ids,
    team_matches,
    with_team_name,
)
from crease.plans.sqlparts import EVENTS, half_up
from crease.sources.schemas import KEY
from crease.sources.tables import CricketTables

# Check SQL for the focus team of the standard run.
_TEAM = "lower(trim(team_name)) = 'harbourside kestrels'"
_TEAM_IDS = f"(SELECT team_id FROM team WHERE {_TEAM})"


def team_season_runs(t: CricketTables, team: str | int, season_id: int = 1) -> DataFrame:
    """Bat runs plus extras scored by the team while batting in one season (one row)."""
    in_season = t["matches"].filter(F.col("season_id") == season_id).select("match_id")
    own = t["ball_by_ball"].join(
        F.broadcast(team_ids(t, team).withColumnRenamed("team_id", "team_batting")), "team_batting", "left_semi")
    batting = t.distinct_rows("ball_by_ball", own.join(in_season, "match_id", "left_semi")).select(*KEY, "runs_scored")
    extras = t.extras.groupBy(*KEY).agg(F.sum("extra_runs").alias("extras"))
    with_extras = batting.join(extras, KEY, "left")
    return with_extras.agg(
        (F.sum("runs_scored") + F.coalesce(F.sum("extras"), F.lit(0))).cast("bigint").alias("total_runs"))


TEAM_SEASON_RUNS_SQL = f"""
WITH {EVENTS},
d AS (SELECT b.* FROM bb b JOIN matches m ON b.match_id = m.match_id
      WHERE m.season_id = 1 AND b.team_batting IN {_TEAM_IDS})
SELECT CAST(sum(d.runs_scored) + coalesce((SELECT sum(e.extra_runs) FROM ex e
       JOIN d USING (match_id, innings_no, over_id, ball_id)), 0) AS BIGINT) AS total_runs
FROM d
"""


def team_season_matches(t: CricketTables, team: str | int, year: int = 2013) -> DataFrame:
    """Matches the team played in the season year, whatever the outcome (one row)."""
    played = team_matches(t, team, "season_id").join(
        F.broadcast(t["season"].filter(F.col("season_year") == year)), "season_id", "left_semi")
    return played.agg(F.count(F.lit(1)).alias("matches_played"))


TEAM_SEASON_MATCHES_SQL = f"""
SELECT count(*) AS matches_played FROM matches m JOIN season s ON m.season_id = s.season_id
WHERE s.season_year = 2013 AND (m.team_1 IN {_TEAM_IDS} OR m.team_2 IN {_TEAM_IDS})
"""


def team_season_wins(t: CricketTables, team: str | int, year: int = 2013) -> DataFrame:
    """Matches the team won in the season year, tie-break wins included (one row)."""
    won = t["matches"].select("match_id", "season_id", "match_winner").join(
        team_ids(t, team).withColumnRenamed("team_id", "match_winner"), "match_winner", "left_semi"
    ).join(F.broadcast(t["season"].filter(F.col("season_year") == year)), "season_id", "left_semi")
    return won.agg(F.count(F.lit(1)).alias("matches_won"))


TEAM_SEASON_WINS_SQL = f"""
SELECT count(*) AS matches_won FROM matches m JOIN season s ON m.season_id = s.season_id
WHERE s.season_year = 2013 AND m.match_winner IN {_TEAM_IDS}
"""


def team_venue_record(t: CricketTables, team: str | int) -> DataFrame:
    """The team's wins and losses per venue name over matches with a recorded winner."""
    played = team_matches(t, team, "match_winner").filter(F.col("match_winner").isNotNull())
    ids = team_ids(t, team).select(F.col("team_id").alias("match_winner"), F.lit(1).alias("is_team"))
    rows = played.join(ids, "match_winner", "left").join(match_venues(t), "match_id")
    return rows.groupBy("venue_name").agg(
        count_when(F.col("is_team") == 1).alias("total_wins"),
        count_when(F.col("is_team").isNull()).alias("total_losses"),
    )


TEAM_VENUE_RECORD_SQL = f"""
SELECT v.venue_name, count(*) FILTER (WHERE m.match_winner IN {_TEAM_IDS}) AS total_wins,
       count(*) FILTER (WHERE m.match_winner NOT IN {_TEAM_IDS}) AS total_losses
FROM matches m JOIN venue v ON m.venue_id = v.venue_id
WHERE m.match_winner IS NOT NULL AND (m.team_1 IN {_TEAM_IDS} OR m.team_2 IN {_TEAM_IDS})
GROUP BY v.venue_name
"""


def team_year_over_year(t: CricketTables) -> DataFrame:
    """Runs and credited wickets per team name and season year against the previous season."""
    # One pass over the deliveries: each ball gives a batting row (its runs) and a bowling
    # row (its credited wicket; present only when the ball carries a dismissal row).
    d = deliveries_with_dismissals(t, "team_batting", "team_bowling", "runs_scored")
    sides = F.explode(F.array(
        F.struct(F.lit("bat").alias("role"), F.col("team_batting").alias("team_id"),
                 F.col("runs_scored").alias("runs"), F.lit(0).alias("wickets"), F.lit(1).alias("present")),
        F.struct(F.lit("bowl").alias("role"), F.col("team_bowling").alias("team_id"), F.lit(0).alias("runs"),
                 F.col("credited").alias("wickets"), F.col("dismissed").alias("present"))))
    per_match = d.select("match_id", sides.alias("s")).select("match_id", "s.*").filter(
        F.col("present") == 1).groupBy("role", "team_id", "match_id").agg(
        F.sum("runs").alias("runs"), F.sum("wickets").alias("wickets"))
    per_season = with_team_name(per_match, t, "team_id").join(match_seasons(t), "match_id").groupBy(
        "role", "team_name", "season_year").agg(
        F.sum("runs").cast("bigint").alias("total_runs"), F.sum("wickets").cast("bigint").alias("total_wickets"))
    bat = per_season.filter(F.col("role") == "bat").select("team_name", "season_year", "total_runs")
    bowl = per_season.filter(F.col("role") == "bowl").select("team_name", "season_year", "total_wickets")
    w = Window.partitionBy("team_name").orderBy("season_year")
    bat = bat.withColumn("prev_yr_runs", F.lag("total_runs").over(w))
    bowl = bowl.withColumn("prev_yr_wickets", F.lag("total_wickets").over(w))
    both = bat.join(bowl, ["team_name", "season_year"])
    runs_up = F.col("total_runs") > F.col("prev_yr_runs")
    wickets_up = F.coalesce(F.col("total_wickets") > F.col("prev_yr_wickets"), F.lit(False))
    review = (F.when(F.col("prev_yr_runs").isNull(), "First Season")
              .when(runs_up & wickets_up, "Improved in Both")
              .when(runs_up, "Improved Batting Only")
              .when(wickets_up, "Improved Bowling Only")
              .otherwise("Declined in Both"))
    return both.select("team_name", "season_year", "total_runs", "prev_yr_runs", "total_wickets",
                       "prev_yr_wickets", review.alias("performance_review")).orderBy("team_name", "season_year")


TEAM_YEAR_OVER_YEAR_SQL = f"""
WITH {EVENTS},
bat AS (SELECT t.team_name, ms.season_year, CAST(sum(b.runs_scored) AS BIGINT) AS total_runs
        FROM bb b JOIN team t ON b.team_batting = t.team_id JOIN ms ON b.match_id = ms.match_id GROUP BY ALL),
bowl AS (SELECT t.team_name, ms.season_year, CAST(count(*) FILTER (WHERE w.credited) AS BIGINT) AS total_wickets
         FROM bb b JOIN wk w USING (match_id, innings_no, over_id, ball_id)
         JOIN team t ON b.team_bowling = t.team_id JOIN ms ON b.match_id = ms.match_id GROUP BY ALL),
bl AS (SELECT *, lag(total_runs) OVER (PARTITION BY team_name ORDER BY season_year) AS prev_yr_runs FROM bat),
wl AS (SELECT *, lag(total_wickets) OVER (PARTITION BY team_name ORDER BY season_year) AS prev_yr_wickets FROM bowl)
SELECT bl.team_name, bl.season_year, bl.total_runs, bl.prev_yr_runs, wl.total_wickets, wl.prev_yr_wickets,
       CASE WHEN bl.prev_yr_runs IS NULL THEN 'First Season'
            WHEN bl.total_runs > bl.prev_yr_runs AND coalesce(wl.total_wickets > wl.prev_yr_wickets, false)
              THEN 'Improved in Both'
            WHEN bl.total_runs > bl.prev_yr_runs THEN 'Improved Batting Only'
            WHEN coalesce(wl.total_wickets > wl.prev_yr_wickets, false) THEN 'Improved Bowling Only'
            ELSE 'Declined in Both' END AS performance_review
FROM bl JOIN wl ON bl.team_name = wl.team_name AND bl.season_year = wl.season_year
ORDER BY bl.team_name, bl.season_year
"""


def team_boundary_reliance(t: CricketTables) -> DataFrame:
    """Share of each batting team name's bat runs that come from fours and sixes."""
    runs = F.col("runs_scored")
    per_id = t.deliveries.groupBy("team_batting").agg(
        F.sum(runs).alias("total_runs"),
        F.sum(F.when(is_boundary(runs), runs).otherwise(0)).alias("boundary_runs"))
    per_name = with_team_name(per_id, t, "team_batting").groupBy("team_name").agg(
        F.sum("total_runs").cast("bigint").alias("total_runs"),
        F.sum("boundary_runs").cast("bigint").alias("boundary_runs"))
    return per_name.withColumn("boundary_reliance_pct", boundary_share("boundary_runs", "total_runs")).orderBy(
        F.col("boundary_reliance_pct").desc_nulls_last(), "team_name")


TEAM_BOUNDARY_RELIANCE_SQL = f"""
WITH {EVENTS}
SELECT t.team_name, CAST(sum(b.runs_scored) AS BIGINT) AS total_runs,
       CAST(sum(CASE WHEN b.runs_scored IN (4, 6) THEN b.runs_scored ELSE 0 END) AS BIGINT) AS boundary_runs,
       {half_up('sum(CASE WHEN b.runs_scored IN (4, 6) THEN b.runs_scored ELSE 0 END)', 'sum(b.runs_scored)', 100)}
         AS boundary_reliance_pct
FROM bb b JOIN team t ON b.team_batting = t.team_id GROUP BY t.team_name
ORDER BY boundary_reliance_pct DESC NULLS LAST, t.team_name
"""


def team_dot_balls(t: CricketTables) -> DataFrame:
    """Share of deliveries with no bat run, per bowling team name."""
    per_id = t.deliveries.groupBy("team_bowling").agg(
        F.count(F.lit(1)).alias("balls"), count_when(F.col("runs_scored") == 0).alias("dots"))
    per_name = with_team_name(per_id, t, "team_bowling").groupBy("team_name").agg(
        F.sum("balls").cast("bigint").alias("total_balls_bowled"),
        F.sum("dots").cast("bigint").alias("total_dot_balls"))
    return per_name.withColumn("dot_ball_pct", percent("total_dot_balls", "total_balls_bowled")).orderBy(
        F.col("dot_ball_pct").desc_nulls_last(), "team_name")


TEAM_DOT_BALLS_SQL = f"""
WITH {EVENTS}
SELECT t.team_name, count(*) AS total_balls_bowled, count(*) FILTER (WHERE b.runs_scored = 0) AS total_dot_balls,
       {half_up('count(*) FILTER (WHERE b.runs_scored = 0)', 'count(*)', 100)} AS dot_ball_pct
FROM bb b JOIN team t ON b.team_bowling = t.team_id GROUP BY t.team_name
ORDER BY dot_ball_pct DESC NULLS LAST, t.team_name
"""


def _decided_team_matches(t: CricketTables, team: str | int, *columns: str) -> DataFrame:
    """The team's decided matches (outcome_type 1), one row each, with ``won`` 1 or 0."""
    rows = team_matches(t, team, "outcome_type", "match_winner", *columns).filter(F.col("outcome_type") == 1)
    ids = team_ids(t, team).select(F.col("team_id").alias("match_winner"), F.lit(1).alias("won"))
    return rows.join(ids, "match_winner", "left").fillna(0, subset=["won"])


def home_away_record(t: CricketTables, team: str | int, home_pattern: str) -> DataFrame:
    """The team's decided matches split into Home (venue name fits the LIKE pattern,
    case ignored) and Away, with win rates."""
    rows = _decided_team_matches(t, team).join(match_venues(t), "match_id")
    kind = F.when(F.col("venue_name").ilike(home_pattern), F.lit("Home")).otherwise(F.lit("Away"))
    return rows.groupBy(kind.alias("match_type")).agg(
        F.count(F.lit(1)).alias("total_matches"), F.sum("won").cast("bigint").alias("matches_won")
    ).withColumn("win_rate_pct", percent("matches_won", "total_matches"))


HOME_AWAY_RECORD_SQL = f"""
SELECT CASE WHEN v.venue_name ILIKE '%Kestrel Park%' THEN 'Home' ELSE 'Away' END AS match_type,
       count(*) AS total_matches, count(*) FILTER (WHERE m.match_winner IN {_TEAM_IDS}) AS matches_won,
       {half_up(f'count(*) FILTER (WHERE m.match_winner IN {_TEAM_IDS})', 'count(*)', 100)} AS win_rate_pct
FROM matches m JOIN venue v ON m.venue_id = v.venue_id
WHERE m.outcome_type = 1 AND (m.team_1 IN {_TEAM_IDS} OR m.team_2 IN {_TEAM_IDS})
GROUP BY 1
"""


def team_season_record(t: CricketTables, team: str | int) -> DataFrame:
    """The team's decided matches per season year: played, won, lost and win rate."""
    rows = _decided_team_matches(t, team).join(match_seasons(t), "match_id")
    per = rows.groupBy("season_year").agg(
        F.count(F.lit(1)).alias("matches_played"), F.sum("won").cast("bigint").alias("matches_won"))
    return per.select("season_year", "matches_played", "matches_won",
                      (F.col("matches_played") - F.col("matches_won")).alias("matches_lost"),
                      percent("matches_won", "matches_played").alias("win_rate_pct")).orderBy("season_year")


TEAM_SEASON_RECORD_SQL = f"""
SELECT ms.season_year, count(*) AS matches_played,
       count(*) FILTER (WHERE m.match_winner IN {_TEAM_IDS}) AS matches_won,
       count(*) - count(*) FILTER (WHERE m.match_winner IN {_TEAM_IDS}) AS matches_lost,
       {half_up(f'count(*) FILTER (WHERE m.match_winner IN {_TEAM_IDS})', 'count(*)', 100)} AS win_rate_pct
FROM matches m JOIN (SELECT m.match_id, s.season_year FROM matches m JOIN season s ON m.season_id = s.season_id) ms
  ON m.match_id = ms.match_id
WHERE m.outcome_type = 1 AND (m.team_1 IN {_TEAM_IDS} OR m.team_2 IN {_TEAM_IDS})
GROUP BY ms.season_year ORDER BY ms.season_year
"""


def _team_side_deliveries(t: CricketTables, team: str | int, side: str) -> DataFrame:
    ids = team_ids(t, team).withColumnRenamed("team_id", side)
    own = t["ball_by_ball"].join(F.broadcast(ids), side, "left_semi")  # one named team has a handful of ids
    d = t.distinct_rows("ball_by_ball", own).select(*KEY, side, "runs_scored")
    marks = t.dismissals.select(*KEY, F.lit(1).alias("dismissed"))
    return d.join(marks, KEY, "left").fillna(0, subset=["dismissed"])


def team_season_runs_wickets(t: CricketTables, team: str | int) -> DataFrame:
    """Per season year, the team's bat runs and the wickets (of every kind) it lost while batting."""
    d = _team_side_deliveries(t, team, "team_batting")
    per_match = d.groupBy("match_id").agg(F.sum("runs_scored").alias("runs"), F.sum("dismissed").alias("wk"))
    return per_match.join(match_seasons(t), "match_id").groupBy("season_year").agg(
        F.sum("runs").cast("bigint").alias("total_runs"), F.sum("wk").cast("bigint").alias("wickets_lost")
    ).orderBy("season_year")


TEAM_SEASON_RUNS_WICKETS_SQL = f"""
WITH {EVENTS}
SELECT ms.season_year, CAST(sum(b.runs_scored) AS BIGINT) AS total_runs, count(w.match_id) AS wickets_lost
FROM bb b LEFT JOIN wk w USING (match_id, innings_no, over_id, ball_id) JOIN ms ON b.match_id = ms.match_id
WHERE b.team_batting IN {_TEAM_IDS}
GROUP BY ms.season_year ORDER BY ms.season_year
"""


def team_season_wickets_taken(t: CricketTables, team: str | int) -> DataFrame:
    """Per season year, dismissals of every kind the team took while bowling."""
    d = _team_side_deliveries(t, team, "team_bowling")
    per_match = d.groupBy("match_id").agg(F.sum("dismissed").alias("wk"))
    return per_match.join(match_seasons(t), "match_id").groupBy("season_year").agg(
        F.sum("wk").cast("bigint").alias("wickets_taken")).orderBy("season_year")


TEAM_SEASON_WICKETS_TAKEN_SQL = f"""
WITH {EVENTS}
SELECT ms.season_year, count(w.match_id) AS wickets_taken
FROM bb b LEFT JOIN wk w USING (match_id, innings_no, over_id, ball_id) JOIN ms ON b.match_id = ms.match_id
WHERE b.team_bowling IN {_TEAM_IDS}
GROUP BY ms.season_year ORDER BY ms.season_year
"""


def season_batting_rank(t: CricketTables) -> DataFrame:
    """Each batting team id's dense rank per season year by runs scored, extras included."""
    per_match = deliveries_with_extras(t, "team_batting").groupBy("team_batting", "match_id").agg(
        F.sum("runs").alias("runs"))
    per = per_match.join(match_seasons(t), "match_id").groupBy(
        "season_year", F.col("team_batting").alias("team_id")).agg(F.sum("runs").cast("bigint").alias("total_runs"))
    ranked = dense_rank_of_distinct(per, "total_runs", "batting_rank", ["season_year"])
    return ranked.select("season_year", "team_id", "total_runs", F.col("batting_rank").cast("int").alias("batting_rank"))


SEASON_BATTING_RANK_SQL = f"""
WITH {EVENTS},
er AS (SELECT match_id, innings_no, over_id, ball_id, sum(extra_runs) AS extras FROM ex GROUP BY ALL),
per AS (SELECT ms.season_year, b.team_batting AS team_id,
               CAST(sum(b.runs_scored + coalesce(er.extras, 0)) AS BIGINT) AS total_runs
        FROM bb b LEFT JOIN er USING (match_id, innings_no, over_id, ball_id) JOIN ms ON b.match_id = ms.match_id
        GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY season_year ORDER BY total_runs DESC) AS INTEGER) AS batting_rank
FROM per
"""


def team_economy_trend(t: CricketTables) -> DataFrame:
    """Each bowling team id's economy rate per season year and its change on the previous season."""
    per_match = t.deliveries.groupBy("team_bowling", "match_id").agg(
        F.count(F.lit(1)).alias("balls"), F.sum("runs_scored").alias("runs"))
    per = per_match.join(match_seasons(t), "match_id").groupBy(
        F.col("team_bowling").alias("team_id"), "season_year").agg(
        F.sum("balls").alias("balls"), F.sum("runs").alias("runs"))
    rated = per.select("team_id", "season_year", economy_rate("runs", "balls").alias("economy_rate"))
    prev = F.lag("economy_rate").over(Window.partitionBy("team_id").orderBy("season_year"))
    return rated.withColumn("prev_economy", prev).withColumn(
        "change", F.round(F.col("economy_rate") - F.col("prev_economy"), 2))


TEAM_ECONOMY_TREND_SQL = f"""
WITH {EVENTS},
per AS (SELECT b.team_bowling AS team_id, ms.season_year,
               {half_up('sum(b.runs_scored)', 'count(*)', 6)} AS economy_rate
        FROM bb b JOIN ms ON b.match_id = ms.match_id GROUP BY ALL),
l AS (SELECT *, lag(economy_rate) OVER (PARTITION BY team_id ORDER BY season_year) AS prev_economy FROM per)
SELECT *, round(economy_rate - prev_economy, 2) AS change FROM l
"""


def head_to_head_record(t: CricketTables) -> DataFrame:
    """Results between every unordered pair of team ids that met (team_a the smaller id)."""
    m = t["matches"].select(F.least("team_1", "team_2").alias("team_a"),
                            F.greatest("team_1", "team_2").alias("team_b"), "match_winner")
    return m.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        count_when(F.col("match_winner") == F.col("team_a")).alias("team_a_wins"),
        count_when(F.col("match_winner") == F.col("team_b")).alias("team_b_wins"),
        count_when(F.col("match_winner").isNull()).alias("no_winner"),
    )


HEAD_TO_HEAD_RECORD_SQL = """
SELECT least(team_1, team_2) AS team_a, greatest(team_1, team_2) AS team_b, count(*) AS matches,
       count(*) FILTER (WHERE match_winner = least(team_1, team_2)) AS team_a_wins,
       count(*) FILTER (WHERE match_winner = greatest(team_1, team_2)) AS team_b_wins,
       count(*) FILTER (WHERE match_winner IS NULL) AS no_winner
FROM matches GROUP BY 1, 2
"""


def points_table(t: CricketTables) -> DataFrame:
    """Season standings per team id: played, won, lost, tied, no result and points
    (two per win, one per tie or no result)."""
    sides = match_sides(t["matches"], "season_id", "outcome_type", "match_winner").join(
        F.broadcast(t["season"]), "season_id")
    decided = F.col("outcome_type") == 1
    won = decided & (F.col("match_winner") == F.col("team_id"))
    per = sides.groupBy("season_year", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        count_when(won).alias("won"),
        count_when(decided & ~F.coalesce(F.col("match_winner") == F.col("team_id"), F.lit(False))).alias("lost"),
        count_when(F.col("outcome_type") == 3).alias("tied"),
        count_when(F.col("outcome_type") == 2).alias("no_result"),
    )
    return per.withColumn("points", (2 * F.col("won") + F.col("tied") + F.col("no_result")).cast("bigint"))


POINTS_TABLE_SQL = """
WITH sides AS (
  SELECT s.season_year, x.team_id, m.outcome_type, m.match_winner
  FROM matches m JOIN season s ON m.season_id = s.season_id,
       LATERAL (SELECT unnest([m.team_1, m.team_2]) AS team_id) x
)
SELECT season_year, team_id, count(*) AS played,
       count(*) FILTER (WHERE outcome_type = 1 AND match_winner = team_id) AS won,
       count(*) FILTER (WHERE outcome_type = 1 AND NOT coalesce(match_winner = team_id, false)) AS lost,
       count(*) FILTER (WHERE outcome_type = 3) AS tied,
       count(*) FILTER (WHERE outcome_type = 2) AS no_result,
       CAST(2 * count(*) FILTER (WHERE outcome_type = 1 AND match_winner = team_id)
            + count(*) FILTER (WHERE outcome_type IN (2, 3)) AS BIGINT) AS points
FROM sides GROUP BY season_year, team_id
"""


def team_win_rate(t: CricketTables) -> DataFrame:
    """Decided matches played and won per team id, with win rate."""
    sides = match_sides(t["matches"].filter(F.col("outcome_type") == 1), "match_winner")
    return sides.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches"), count_when(F.col("match_winner") == F.col("team_id")).alias("won")
    ).withColumn("win_rate_pct", percent("won", "matches"))


TEAM_WIN_RATE_SQL = f"""
WITH sides AS (
  SELECT x.team_id, m.match_winner FROM matches m, LATERAL (SELECT unnest([m.team_1, m.team_2]) AS team_id) x
  WHERE m.outcome_type = 1
)
SELECT team_id, count(*) AS matches, count(*) FILTER (WHERE match_winner = team_id) AS won,
       {half_up('count(*) FILTER (WHERE match_winner = team_id)', 'count(*)', 100)} AS win_rate_pct
FROM sides GROUP BY team_id
"""


def batting_team_runs_per_match(t: CricketTables) -> DataFrame:
    """Bat runs per match for each batting team id."""
    return t.deliveries.groupBy(F.col("team_batting").alias("team_id")).agg(
        F.sum("runs_scored").cast("bigint").alias("total_runs"), F.count_distinct("match_id").alias("matches")
    ).withColumn("runs_per_match", ratio("total_runs", "matches"))


BATTING_TEAM_RUNS_PER_MATCH_SQL = f"""
WITH {EVENTS}
SELECT team_batting AS team_id, CAST(sum(runs_scored) AS BIGINT) AS total_runs, count(DISTINCT match_id) AS matches,
       {half_up('sum(runs_scored)', 'count(DISTINCT match_id)')} AS runs_per_match
FROM bb GROUP BY team_batting
"""


def team_chase_record(t: CricketTables) -> DataFrame:
    """Per team id: decided matches won batting first and won chasing, with win rates.

    The side batting first is the batting team of the match's first innings; only
    decided matches with deliveries in the first innings count.
    """
    first = t.deliveries.filter(F.col("innings_no") == 1).groupBy("match_id").agg(
        F.min("team_batting").alias("first_batting"))
    decided = t["matches"].filter(F.col("outcome_type") == 1).select("match_id", "team_1", "team_2", "match_winner")
    sides = match_sides(decided, "match_winner").join(first, "match_id")
    batting_first = F.col("team_id") == F.col("first_batting")
    won = F.col("match_winner") == F.col("team_id")
    per = sides.groupBy("team_id").agg(
        count_when(batting_first).alias("batting_first"),
        count_when(batting_first & won).alias("won_batting_first"),
        count_when(~batting_first).alias("chasing"),
        count_when(~batting_first & won).alias("won_chasing"))
    return per.select("team_id", "batting_first", "won_batting_first",
                      percent("won_batting_first", "batting_first").alias("batting_first_win_pct"),
                      "chasing", "won_chasing", percent("won_chasing", "chasing").alias("chasing_win_pct"))


TEAM_CHASE_RECORD_SQL = f"""
WITH first AS (SELECT match_id, min(team_batting) AS first_batting FROM ball_by_ball WHERE innings_no = 1 GROUP BY match_id),
sides AS (
  SELECT x.team_id, m.match_winner, f.first_batting
  FROM matches m JOIN first f ON m.match_id = f.match_id, LATERAL (SELECT unnest([m.team_1, m.team_2]) AS team_id) x
  WHERE m.outcome_type = 1
)
SELECT team_id, count(*) FILTER (WHERE team_id = first_batting) AS batting_first,
       count(*) FILTER (WHERE team_id = first_batting AND match_winner = team_id) AS won_batting_first,
       {half_up('count(*) FILTER (WHERE team_id = first_batting AND match_winner = team_id)',
                'count(*) FILTER (WHERE team_id = first_batting)', 100)} AS batting_first_win_pct,
       count(*) FILTER (WHERE NOT coalesce(team_id = first_batting, false)) AS chasing,
       count(*) FILTER (WHERE NOT coalesce(team_id = first_batting, false) AND match_winner = team_id) AS won_chasing,
       {half_up('count(*) FILTER (WHERE NOT coalesce(team_id = first_batting, false) AND match_winner = team_id)',
                'count(*) FILTER (WHERE NOT coalesce(team_id = first_batting, false))', 100)} AS chasing_win_pct
FROM sides GROUP BY team_id
"""


def team_season_run_rates(t: CricketTables) -> DataFrame:
    """Per team id and season year: runs scored and conceded (extras included), balls faced
    and bowled, runs per over each way, and the net run rate (scored minus conceded per over).

    A side that outscores its opponents' rate wins more than it loses; a season in which
    both rates rise shows where the runs went. Deliveries are summed per innings first, so
    the shuffle to the season grouping carries one row per innings side, not per ball.
    """
    per_innings = deliveries_with_extras(t, "team_batting", "team_bowling").groupBy(
        "match_id", "team_batting", "team_bowling").agg(
        F.count(F.lit(1)).alias("balls"), F.sum("runs").cast("bigint").alias("runs"))
    zero = F.lit(0).cast("bigint")
    sides = per_innings.select("match_id", F.explode(F.array(
        F.struct(F.col("team_batting").alias("team_id"), F.col("runs").alias("scored"),
                 F.col("balls").alias("faced"), zero.alias("conceded"), zero.alias("bowled")),
        F.struct(F.col("team_bowling").alias("team_id"), zero.alias("scored"), zero.alias("faced"),
                 F.col("runs").alias("conceded"), F.col("balls").alias("bowled")))).alias("s")).select(
        "match_id", "s.*")
    per = sides.join(match_seasons(t), "match_id").groupBy("team_id", "season_year").agg(
        F.sum("scored").alias("runs_scored"), F.sum("faced").alias("balls_faced"),
        F.sum("conceded").alias("runs_conceded"), F.sum("bowled").alias("balls_bowled"))
    rated = per.withColumns({"scored_per_over": ratio("runs_scored", "balls_faced", 6),
                             "conceded_per_over": ratio("runs_conceded", "balls_bowled", 6)})
    # One exact fraction, so that the difference is rounded once.
    ahead = F.col("runs_scored") * F.col("balls_bowled") - F.col("runs_conceded") * F.col("balls_faced")
    return rated.withColumn("net_run_rate", ratio(ahead, F.col("balls_faced") * F.col("balls_bowled"), 6))


TEAM_SEASON_RUN_RATES_SQL = f"""
WITH {EVENTS},
er AS (SELECT match_id, innings_no, over_id, ball_id, sum(extra_runs) AS extras FROM ex GROUP BY ALL),
d AS (SELECT b.match_id, b.team_batting, b.team_bowling, b.runs_scored + coalesce(er.extras, 0) AS runs
      FROM bb b LEFT JOIN er USING (match_id, innings_no, over_id, ball_id)),
sides AS (SELECT match_id, team_batting AS team_id, runs AS scored, 1 AS faced, 0 AS conceded, 0 AS bowled FROM d
          UNION ALL
          SELECT match_id, team_bowling AS team_id, 0, 0, runs, 1 FROM d),
per AS (SELECT s.team_id, ms.season_year, CAST(sum(scored) AS BIGINT) AS runs_scored,
               CAST(sum(faced) AS BIGINT) AS balls_faced, CAST(sum(conceded) AS BIGINT) AS runs_conceded,
               CAST(sum(bowled) AS BIGINT) AS balls_bowled
        FROM sides s JOIN ms ON s.match_id = ms.match_id GROUP BY ALL),
r AS (SELECT *, {half_up('runs_scored', 'balls_faced', 6)} AS scored_per_over,
             {half_up('runs_conceded', 'balls_bowled', 6)} AS conceded_per_over FROM per)
SELECT *, sign(runs_scored * balls_bowled - runs_conceded * balls_faced)
          * {half_up('abs(runs_scored * balls_bowled - runs_conceded * balls_faced)', 'balls_faced * balls_bowled', 6)}
          AS net_run_rate FROM r
"""


def team_schedule_strength(t: CricketTables) -> DataFrame:
    """Per season year and team id: decided matches, the share won, and the mean share that the
    opponents of these matches won in the same season, to tell strong seasons from easy fixtures.

    Matches are summed per pair of teams before the opponents' shares are joined to them.
    """
    decided = t["matches"].filter(F.col("outcome_type") == 1).join(F.broadcast(t["season"]), "season_id")
    sides = decided.select("season_year", "match_winner", F.explode(F.array(
        F.struct(F.col("team_1").alias("team_id"), F.col("team_2").alias("opponent_id")),
        F.struct(F.col("team_2").alias("team_id"), F.col("team_1").alias("opponent_id")))).alias("s"))
    pairs = sides.select("season_year", "s.*", "match_winner").groupBy("season_year", "team_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("met"), count_when(F.col("match_winner") == F.col("team_id")).alias("won"))
    own = pairs.groupBy("season_year", "team_id").agg(
        F.sum("met").alias("matches"), (100 * F.sum("won") / F.sum("met")).alias("win_rate_pct"))
    against = pairs.join(own.select("season_year", F.col("team_id").alias("opponent_id"), "win_rate_pct"), ["season_year", "opponent_id"])
    faced = against.groupBy("season_year", "team_id").agg(
        (F.sum(F.col("met") * F.col("win_rate_pct")) / F.sum("met")).alias("opponents_win_rate_pct"))
    return own.join(faced, ["season_year", "team_id"])


TEAM_SCHEDULE_STRENGTH_SQL = """
WITH sides AS (
  SELECT s.season_year, m.match_winner, x.a AS team_id, x.b AS opponent_id
  FROM matches m JOIN season s USING (season_id),
       LATERAL (SELECT m.team_1 AS a, m.team_2 AS b UNION ALL SELECT m.team_2, m.team_1) x
  WHERE m.outcome_type = 1),
own AS (SELECT season_year, team_id, count(*) AS matches,
               100.0::DOUBLE * count(*) FILTER (WHERE match_winner = team_id) / count(*) AS win_rate_pct
        FROM sides GROUP BY ALL)
SELECT o.season_year, o.team_id, o.matches, o.win_rate_pct, avg(p.win_rate_pct) AS opponents_win_rate_pct
FROM own o JOIN sides s ON s.season_year = o.season_year AND s.team_id = o.team_id
JOIN own p ON p.season_year = s.season_year AND p.team_id = s.opponent_id
GROUP BY ALL
"""
