"""Choosing players: figures per match, players who fill a team's gaps, and playing roles."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.measures import count_when, flag
from crease.operators.ranking import top_k_per_group
from crease.operators.relations import innings_balls, match_seasons, name_matches, team_ids, with_player_name
from crease.plans.sqlparts import EVENTS, half_up
from crease.sources.store import write_by_season
from crease.sources.tables import CricketTables

FIGURES = ["runs", "balls_faced", "fours", "sixes", "dismissed", "balls_bowled", "runs_conceded", "wickets", "catches"]


def phase(over: str = "over_id") -> Column:
    """The part of an innings that an over belongs to."""
    return F.when(F.col(over) <= 6, "powerplay").when(F.col(over) >= 16, "death").otherwise("middle")


def match_figures(t: CricketTables) -> DataFrame:
    """Per match and player: season_year, team_id, and the player's batting, bowling and fielding figures.

    Has a row for everyone who was named for the match or took part in a ball of it. Each ball is
    turned into a row for each player involved, so the deliveries are read once. A task has whole
    innings, so only one row for each of their players is shuffled again.
    """
    def part(player: str, **figures: Column) -> Column:
        return F.struct(F.col(player).alias("player_id"), *(figures.get(f, F.lit(0)).cast("bigint").alias(f) for f in FIGURES))

    one, runs = F.lit(1), F.col("runs_scored")
    balls = innings_balls(t, "striker", "non_striker", "bowler", of_out={
        "player_out": F.col("player_out"), "fielders": F.col("fielders"), "caught": flag(name_matches(F.col("out_name"), "caught"))})
    parts = F.array(
        part("striker", runs=runs, balls_faced=one, fours=flag(runs == 4), sixes=flag(runs == 6)),
        part("non_striker"),
        part("bowler", balls_bowled=one, runs_conceded=runs, wickets=F.col("credited")),
        part("player_out", dismissed=one),
        part("fielders", catches=F.col("caught")))
    played = balls.select("match_id", F.explode(parts).alias("p")).select("match_id", F.lit(None).cast("bigint").alias("team_id"), "p.*")
    named = t["player_match"].select("match_id", "team_id", "player_id", *(F.lit(0).cast("bigint").alias(f) for f in FIGURES))
    totals = played.filter("player_id is not null").unionByName(named).groupBy("match_id", "player_id").agg(
        F.max("team_id").alias("team_id"), *(F.sum(f).alias(f) for f in FIGURES))
    return totals.join(match_seasons(t), "match_id", "left").select(
        "match_id", "player_id", "season_year", "team_id", *(F.col(f) if f != "dismissed" else (F.col(f) > 0).alias(f) for f in FIGURES))


def player_match_stats(t: CricketTables, path: str) -> DataFrame:
    """Store every player's figures in every match, one folder per season, replacing an earlier store at ``path``.

    Returns the stored table as read back.
    """
    figures = match_figures(t)
    write_by_season(figures, path, order=["match_id", "player_id"], tasks=t.tasks)
    return t.spark.read.schema(figures.schema).parquet(path).select(*figures.columns)


PLAYER_MATCH_STATS_SQL = f"""
WITH {EVENTS},
o AS (SELECT b.*, w.player_out, w.fielders, w.credited, lower(trim(k.out_name)) = 'caught' AS caught
      FROM bb b JOIN wk w USING (match_id, innings_no, over_id, ball_id) LEFT JOIN out_type k ON w.kind_out = k.out_id),
pl AS (SELECT match_id, striker AS player_id FROM bb UNION SELECT match_id, non_striker FROM bb UNION SELECT match_id, bowler FROM bb
       UNION SELECT match_id, player_out FROM o UNION SELECT match_id, fielders FROM o UNION SELECT match_id, player_id FROM player_match),
ba AS (SELECT match_id, striker AS player_id, sum(runs_scored) AS runs, count(*) AS balls,
              count(*) FILTER (WHERE runs_scored = 4) AS fours, count(*) FILTER (WHERE runs_scored = 6) AS sixes FROM bb GROUP BY ALL),
bo AS (SELECT match_id, bowler AS player_id, sum(runs_scored) AS runs, count(*) AS balls FROM bb GROUP BY ALL),
wi AS (SELECT match_id, bowler AS player_id, count(*) AS n FROM o WHERE credited GROUP BY ALL),
ca AS (SELECT match_id, fielders AS player_id, count(*) AS n FROM o WHERE caught GROUP BY ALL),
ou AS (SELECT DISTINCT match_id, player_out AS player_id FROM o),
tm AS (SELECT match_id, player_id, max(team_id) AS team_id FROM player_match GROUP BY ALL)
SELECT pl.match_id, pl.player_id, ms.season_year, tm.team_id, CAST(coalesce(ba.runs, 0) AS BIGINT) AS runs,
       coalesce(ba.balls, 0) AS balls_faced, coalesce(ba.fours, 0) AS fours, coalesce(ba.sixes, 0) AS sixes,
       ou.player_id IS NOT NULL AS dismissed, coalesce(bo.balls, 0) AS balls_bowled,
       CAST(coalesce(bo.runs, 0) AS BIGINT) AS runs_conceded, coalesce(wi.n, 0) AS wickets, coalesce(ca.n, 0) AS catches
FROM pl LEFT JOIN ms USING (match_id) LEFT JOIN tm USING (match_id, player_id) LEFT JOIN ba USING (match_id, player_id)
LEFT JOIN bo USING (match_id, player_id) LEFT JOIN wi USING (match_id, player_id) LEFT JOIN ca USING (match_id, player_id)
LEFT JOIN ou USING (match_id, player_id) WHERE pl.player_id IS NOT NULL
"""


def auction_shortlist(t: CricketTables, team: str | int, seasons: int = 4, min_balls: int = 20, k: int = 10) -> DataFrame:
    """The phases in which ``team`` bats or bowls worse than all others, each with the ``k`` best outside players.

    Looks at the latest ``seasons`` years. Batting is judged by runs per 100 balls, bowling by runs
    per six. Candidates have ``min_balls`` balls or more in that phase and weren't named for the
    team in those years. Equal rates go by more balls, then by the smaller id.
    """
    latest = t["season"].agg(F.max("season_year")).scalar()
    recent = match_seasons(t).filter(F.col("season_year") > latest - seasons).select("match_id")
    balls = t.distinct_rows("ball_by_ball", t["ball_by_ball"].join(recent, "match_id", "left_semi"))
    sides = F.explode(F.array(
        F.struct(F.lit("bat").alias("skill"), F.col("striker").alias("player_id"), F.col("team_batting").alias("team_id")),
        F.struct(F.lit("bowl").alias("skill"), F.col("bowler").alias("player_id"), F.col("team_bowling").alias("team_id"))))
    cell = ["phase", "skill"]
    figures = balls.select(phase().alias("phase"), "runs_scored", sides.alias("s")).groupBy("phase", "s.skill", "s.player_id", "s.team_id").agg(
        F.count("*").alias("balls"), F.sum("runs_scored").alias("runs"))

    def rate(runs: Column, balls: Column) -> Column:
        return F.try_divide(runs * F.when(F.col("skill") == "bat", 100).otherwise(6), balls)

    def rate_of(side: Column) -> Column:
        return rate(F.sum(F.when(side, F.col("runs"))), F.sum(F.when(side, F.col("balls"))))

    own = F.col("own").isNotNull()
    marked = figures.join(team_ids(t, team).withColumn("own", F.lit(True)), "team_id", "left")
    rates = marked.groupBy(*cell).agg(rate_of(own).alias("team_rate"), rate_of(~own).alias("others_rate"))
    behind = F.when(F.col("skill") == "bat", F.col("team_rate") < F.col("others_rate")).otherwise(F.col("team_rate") > F.col("others_rate"))
    squad = t["player_match"].join(team_ids(t, team), "team_id", "left_semi").join(recent, "match_id", "left_semi").select("player_id")
    players = figures.groupBy(*cell, "player_id").agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs")).filter(F.col("balls") >= min_balls)
    rated = players.join(squad, "player_id", "left_anti").withColumn("rate", rate(F.col("runs"), F.col("balls")))
    better = F.when(F.col("skill") == "bat", -F.col("rate")).otherwise(F.col("rate"))
    best = top_k_per_group(rated.join(rates.filter(behind), cell), cell, [better, F.col("balls").desc(), F.col("player_id")], k)
    return with_player_name(best, t, "player_id").select(
        *cell, "position", "player_id", "player_name", "balls", *(F.round(c, 2).alias(c) for c in ("rate", "team_rate", "others_rate")))


AUCTION_SHORTLIST_SQL = f"""
WITH {EVENTS},
rm AS (SELECT match_id FROM ms WHERE season_year > (SELECT max(season_year) - 4 FROM season)),
tid AS (SELECT team_id FROM team WHERE lower(trim(team_name)) = 'harbourside kestrels'),
d AS (SELECT *, CASE WHEN over_id <= 6 THEN 'powerplay' WHEN over_id >= 16 THEN 'death' ELSE 'middle' END AS phase
      FROM bb WHERE match_id IN (FROM rm)),
s AS (SELECT phase, 'bat' AS skill, 100 AS f, striker AS player_id, team_batting IN (FROM tid) AS own, runs_scored FROM d
      UNION ALL SELECT phase, 'bowl', 6, bowler, team_bowling IN (FROM tid), runs_scored FROM d),
g AS (SELECT phase, skill, f, sum(runs_scored) FILTER (WHERE own) AS r1, count(*) FILTER (WHERE own) AS b1,
             sum(runs_scored) FILTER (WHERE NOT own) AS r2, count(*) FILTER (WHERE NOT own) AS b2 FROM s GROUP BY ALL
      HAVING CASE WHEN skill = 'bat' THEN r1 * b2 < r2 * b1 ELSE r1 * b2 > r2 * b1 END),
p AS (SELECT phase, skill, player_id, count(*) AS balls, sum(runs_scored) AS runs FROM s
      WHERE player_id NOT IN (SELECT player_id FROM player_match WHERE team_id IN (FROM tid) AND match_id IN (FROM rm))
      GROUP BY ALL HAVING count(*) >= 20),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY phase, skill ORDER BY CASE WHEN skill = 'bat' THEN -runs / balls ELSE runs / balls END,
             balls DESC, player_id) AS INTEGER) AS position FROM p JOIN g USING (phase, skill))
SELECT phase, skill, position, r.player_id, player_name, balls, {half_up('runs * f', 'balls')} AS rate,
       {half_up('r1 * f', 'b1')} AS team_rate, {half_up('r2 * f', 'b2')} AS others_rate
FROM r LEFT JOIN player USING (player_id) WHERE position <= 10
"""

PROFILE = [f"{what}_{when}" for what in ("faced", "bowled") for when in ("powerplay", "middle", "death")]


def playing_profiles(t: CricketTables) -> DataFrame:
    """Per player named for a match: balls faced and bowled in each phase, per match named for."""
    sides = F.explode(F.array(F.struct(F.lit("faced_").alias("what"), F.col("striker").alias("player_id")),
                              F.struct(F.lit("bowled_").alias("what"), F.col("bowler").alias("player_id"))))
    balls = t.deliveries.select(phase().alias("phase"), sides.alias("s")).select("s.player_id", F.concat("s.what", "phase").alias("cell"))
    counts = balls.groupBy("player_id").agg(*(count_when(F.col("cell") == c).alias(c) for c in PROFILE))
    named = t["player_match"].groupBy("player_id").agg(F.count_distinct("match_id").alias("matches"))
    return named.join(counts, "player_id", "left").select(
        "player_id", *((F.coalesce(c, F.lit(0)) / F.col("matches")).alias(c) for c in PROFILE))


def player_roles(t: CricketTables, path: str, k: int = 6, starts: int = 8) -> DataFrame:
    """Group players into ``k`` roles with similar profiles by k-means; equal profiles share a role.

    The profiles are stored at ``path``, which must not exist yet, since the search reads them many
    times. Of ``starts`` searches the closest grouping counts, and its centres are moved until each role has players
    and each player the nearest role. With no more than ``k`` different profiles, each has its own role.
    """
    playing_profiles(t).write.parquet(path)
    profiles = t.spark.read.parquet(path)
    different = profiles.select(*PROFILE).distinct().limit(k + 1).collect()
    if len(different) <= k:
        own = t.spark.createDataFrame([(n, *row) for n, row in enumerate(sorted(different), 1)], f"role int, {', '.join(f'{c} double' for c in PROFILE)}")
        return profiles.join(F.broadcast(own), PROFILE).select("player_id", "role", *PROFILE)
    rows = VectorAssembler(inputCols=PROFILE, outputCol="profile").transform(profiles)
    found = [KMeans(k=k, featuresCol="profile", predictionCol="group", seed=s, maxIter=200, tol=1e-6).fit(rows) for s in range(starts)]
    best = min(found, key=lambda m: (sum(n == 0 for n in m.summary.clusterSizes) + k - m.summary.k, m.summary.trainingCost))
    centres = settled_centres(profiles, [tuple(map(float, c)) for c in best.clusterCenters()], k)
    return profiles.select("player_id", (nearest_centre(centres)["at"] + 1).alias("role"), *PROFILE)


def nearest_centre(centres: list[tuple[float, ...]]) -> Column:
    """A struct for a profile: away (squared distance to the nearest of ``centres``) and at (which one, from 0)."""
    def away(centre: tuple[float, ...]) -> Column:
        return reduce(Column.__add__, [(F.col(c) - F.lit(x)) ** 2 for c, x in zip(PROFILE, centre, strict=True)])

    return F.array_min(F.array(*(F.struct(away(c).alias("away"), F.lit(n).alias("at")) for n, c in enumerate(centres))))


def settled_centres(profiles: DataFrame, centres: list[tuple[float, ...]], k: int) -> list[tuple[float, ...]]:
    """``k`` centres, each the mean of the profiles nearest to it and none without any.

    The search can end with empty groups, where several of its centres met. Each of these moves to the profile
    that is farthest from all centres. The cost falls with each step, so this ends; there must be ``k``
    different profiles or more.
    """
    cost = None
    while True:
        grouped = profiles.withColumn("nearest", nearest_centre(centres)).groupBy("nearest.at").agg(
            F.sum("nearest.away").alias("cost"), *(F.avg(c).alias(c) for c in PROFILE),
            F.max(F.struct("nearest.away", *PROFILE)).alias("farthest")).collect()
        means = [tuple(r[c] for c in PROFILE) for r in sorted(grouped, key=lambda r: r["at"])]
        if len(means) < k:
            centres = [*means, tuple(max(r["farthest"] for r in grouped)[1:])]
            continue
        total = sum(r["cost"] for r in grouped)
        if cost is not None and total >= cost * (1 - 1e-9):
            return centres
        cost, centres = total, means
