"""Joins the analyses share: deliveries with their dismissals, extras, seasons and venues.

Fixed-size lookups (season, venue, out_type, bowling_style, toss_decision)
are broadcast: their row counts do not grow with the number of matches.
Joins against ``matches``, ``player`` and ``team`` are left to adaptive
execution, which broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.measures import flag, is_credited
from crease.sources.schemas import KEY
from crease.sources.tables import CricketTables


def match_seasons(t: CricketTables) -> DataFrame:
    """match_id with the season_year of its season."""
    return t["matches"].select("match_id", "season_id").join(
        F.broadcast(t["season"].select("season_id", "season_year")), "season_id"
    ).select("match_id", "season_year")


def match_venues(t: CricketTables) -> DataFrame:
    """match_id with the venue_name of its venue."""
    return t["matches"].select("match_id", "venue_id").join(
        F.broadcast(t["venue"].select("venue_id", "venue_name")), "venue_id"
    ).select("match_id", "venue_name")


def credited_dismissals(t: CricketTables) -> DataFrame:
    """Distinct dismissals with ``credited`` (1 when the kind counts for the bowler)."""
    kinds = F.broadcast(t["out_type"].select(F.col("out_id").alias("kind_out"), "out_name"))
    return (
        t.dismissals.join(kinds, "kind_out", "left")
        .withColumn("credited", flag(is_credited(F.col("out_name"))))
    )


def deliveries_with_dismissals(t: CricketTables, *columns: str) -> DataFrame:
    """Distinct deliveries left-joined to their dismissal on the delivery key.

    Adds ``dismissed`` (1 when a dismissal row of any kind is on the ball),
    ``credited`` (1 when it counts for the bowler) and ``player_out``.
    Only ``columns`` of the delivery are kept besides the key.
    """
    d = t.deliveries.select(*dict.fromkeys(KEY + list(columns)))
    w = credited_dismissals(t).select(*KEY, "player_out", "credited", F.lit(1).alias("dismissed"))
    return d.join(w, KEY, "left").fillna(0, subset=["credited", "dismissed"])


def extras_per_delivery(t: CricketTables) -> DataFrame:
    """Per delivery key: summed distinct extras, and whether a wide or no-ball was called."""
    kind = F.lower(F.trim(F.col("extra_type")))
    return t.extras.groupBy(*KEY).agg(
        F.sum("extra_runs").cast("bigint").alias("extras"),
        F.max(kind.isin("wides", "noballs").cast("int")).alias("illegal"),
    )


def deliveries_with_extras(t: CricketTables, *columns: str) -> DataFrame:
    """Distinct deliveries with ``extras`` (0 when none) and ``runs`` = bat runs + extras."""
    d = t.deliveries.select(*dict.fromkeys(KEY + ["runs_scored"] + list(columns)))
    return (
        d.join(extras_per_delivery(t), KEY, "left")
        .fillna(0, subset=["extras", "illegal"])
        .withColumn("runs", F.col("runs_scored").cast("bigint") + F.col("extras"))
    )


def name_matches(column: Column, name: str) -> Column:
    """Equality ignoring case and surrounding white space."""
    return F.lower(F.trim(column)) == F.lit(name.strip().lower())


def team_ids(t: CricketTables, team: str | int) -> DataFrame:
    """The ids a team parameter means: every id whose name equals it (case and
    surrounding white space ignored), or the id itself when given a number."""
    if isinstance(team, int):
        return t["team"].select("team_id").filter(F.col("team_id") == F.lit(team))
    return t["team"].filter(name_matches(F.col("team_name"), team)).select("team_id")


def match_sides(matches: DataFrame, *columns: str) -> DataFrame:
    """Two rows per match, one per side: ``team_id`` and ``opponent_id`` plus ``columns``.

    Turning the two team columns into rows lets "either side is the team"
    become an equi-join instead of a disjunctive (nested-loop) join.
    """
    cols = list(dict.fromkeys(["match_id"] + list(columns)))
    first = matches.select(*cols, F.col("team_1").alias("team_id"), F.col("team_2").alias("opponent_id"))
    second = matches.select(*cols, F.col("team_2").alias("team_id"), F.col("team_1").alias("opponent_id"))
    return first.unionByName(second)


def team_matches(t: CricketTables, team: str | int, *columns: str) -> DataFrame:
    """One row per match in which the team played (either side), with ``columns`` of ``matches``.

    ``team_id`` is the id the team played under; when namesakes meet, the match
    is kept once.
    """
    sides = match_sides(t["matches"], *columns).join(team_ids(t, team), "team_id", "left_semi")
    return sides.dropDuplicates(["match_id"])


def with_player_name(df: DataFrame, t: CricketTables, id_col: str, how: str = "left") -> DataFrame:
    """Attach ``player_name`` for the player id in ``id_col``."""
    names = t["player"].select(F.col("player_id").alias(id_col), "player_name")
    return df.join(names, id_col, how)


def with_team_name(df: DataFrame, t: CricketTables, id_col: str, how: str = "inner") -> DataFrame:
    """Attach ``team_name`` for the team id in ``id_col``."""
    names = t["team"].select(F.col("team_id").alias(id_col), "team_name")
    return df.join(names, id_col, how)


def player_roles(t: CricketTables) -> DataFrame:
    """Distinct deliveries with their dismissals, unpivoted into one batting and one bowling row.

    Columns: match_id, role ('bat' for the striker, 'bowl' for the bowler), player_id,
    runs_scored, credited (1 for a credited wicket on a bowling row, else 0) and
    player_out. Analyses that need both sides of a player read the delivery table and
    de-duplicate it once, instead of once per side. A task has whole innings, so sums per
    player and match leave few rows to shuffle.
    """
    d = innings_balls(t, "striker", "bowler", of_out={"player_out": F.col("player_out")})
    sides = F.explode(F.array(
        F.struct(F.lit("bat").alias("role"), F.col("striker").alias("player_id"), F.lit(0).alias("credited")),
        F.struct(F.lit("bowl").alias("role"), F.col("bowler").alias("player_id"), F.col("credited").alias("credited")),
    ))
    return d.select("match_id", "runs_scored", "player_out", sides.alias("s")).select(
        "match_id", "s.role", "s.player_id", "runs_scored", "s.credited", "player_out")


def player_match_roles(t: CricketTables) -> DataFrame:
    """Per player id, match and role: balls, bat runs and credited wickets (bowling rows)."""
    return player_roles(t).groupBy("player_id", "match_id", "role").agg(
        F.count(F.lit(1)).alias("balls"), F.sum("runs_scored").alias("runs"), F.sum("credited").alias("wickets"))


def innings_balls(t: CricketTables, *columns: str, of_out: dict[str, Column] | None = None) -> DataFrame:
    """Every delivery once, with what its extras and its dismissal add, all balls of an innings in one task.

    Adds ``runs`` (bat runs and extras), ``legal`` (1 unless a wide or no-ball was called), ``dismissed`` and
    ``credited`` (1 for a dismissal of any kind, and for one that counts for the bowler), and what
    ``of_out`` takes from the dismissal and its kind (NULL without one). The three event
    tables meet in one shuffle by innings, which is all that the de-duplication, the sums and later windows
    over an innings need.
    """
    kept, of_out = [c for c in dict.fromkeys(["runs_scored", *columns]) if c not in KEY], of_out or {}
    kinds = F.broadcast(t["out_type"].select(F.col("out_id").alias("kind_out"), "out_name"))
    balls = t["ball_by_ball"].select(*KEY, F.lit("ball").alias("event"), *kept)
    extras = t["extra_runs"].select(*KEY, F.concat(F.lit("extra "), F.lower(F.trim("extra_type"))).alias("event"), "extra_runs")
    outs = t["wicket_taken"].join(kinds, "kind_out", "left").select(*KEY, F.lit("out").alias("event"), flag(is_credited("out_name")).alias("credited"), *(c.alias(n) for n, c in of_out.items()))
    events = balls.unionByName(extras, allowMissingColumns=True).unionByName(outs, allowMissingColumns=True)
    # copies of an event are equal, so the largest value of each column is the value
    once = t.dealt(events, "match_id", "innings_no").groupBy(*KEY, "event").agg(*(F.max(c).alias(c) for c in [*kept, "extra_runs", "credited", *of_out]))
    event = F.col("event")
    merged = once.groupBy(*KEY).agg(
        *(F.max(c).alias(c) for c in kept), F.coalesce(F.sum("extra_runs"), F.lit(0)).alias("extras"),
        F.max(event == "ball").alias("bowled"), (1 - F.max(flag(event.isin("extra wides", "extra noballs")))).alias("legal"),
        F.max(flag(event == "out")).alias("dismissed"), F.coalesce(F.max("credited"), F.lit(0)).alias("credited"), *(F.max(c).alias(c) for c in of_out))
    runs = (F.col("runs_scored") + F.col("extras")).alias("runs")
    return merged.filter("bowled").select(*KEY, *kept, runs, "legal", "dismissed", "credited", *of_out)
