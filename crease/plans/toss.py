"""Toss analyses: how often the toss winner wins a decided match, overall, per decision and per venue."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.measures import count_when, percent
from crease.operators.relations import match_venues
from crease.sources.tables import CricketTables
from crease.plans.sqlparts import half_up


def _decided(t: CricketTables) -> DataFrame:
    return t["matches"].filter(F.col("outcome_type") == 1).withColumn(
        "toss_won_match", F.col("match_winner") == F.col("toss_winner"))


def toss_win_rate(t: CricketTables) -> DataFrame:
    """Share of decided matches won by the toss winner (one row)."""
    return _decided(t).agg(
        F.count(F.lit(1)).alias("total_matches"), count_when(F.col("toss_won_match")).alias("toss_winner_won")
    ).select("total_matches",
             F.when(F.col("total_matches") > 0, F.col("toss_winner_won")).alias("toss_winner_won"),
             percent("toss_winner_won", "total_matches").alias("toss_win_pct"))


TOSS_WIN_RATE_SQL = f"""
SELECT count(*) AS total_matches, sum(CASE WHEN match_winner = toss_winner THEN 1 ELSE 0 END) AS toss_winner_won,
       {half_up('count(*) FILTER (WHERE match_winner = toss_winner)', 'count(*)', 100)} AS toss_win_pct
FROM matches WHERE outcome_type = 1
"""


def toss_decision_win_rate(t: CricketTables) -> DataFrame:
    """The toss winner's success per toss decision name (bat or field)."""
    decisions = F.broadcast(t["toss_decision"].select(F.col("toss_id").alias("toss_decide"),
                                                      F.col("toss_name").alias("toss_decision")))
    return _decided(t).join(decisions, "toss_decide").groupBy("toss_decision").agg(
        F.count(F.lit(1)).alias("total_matches"), count_when(F.col("toss_won_match")).alias("toss_winner_won")
    ).withColumn("win_pct", percent("toss_winner_won", "total_matches"))


TOSS_DECISION_WIN_RATE_SQL = f"""
SELECT d.toss_name AS toss_decision, count(*) AS total_matches,
       count(*) FILTER (WHERE m.match_winner = m.toss_winner) AS toss_winner_won,
       {half_up('count(*) FILTER (WHERE m.match_winner = m.toss_winner)', 'count(*)', 100)} AS win_pct
FROM matches m JOIN toss_decision d ON m.toss_decide = d.toss_id WHERE m.outcome_type = 1
GROUP BY d.toss_name
"""


def toss_venue_win_rate(t: CricketTables, min_matches: int = 10) -> DataFrame:
    """The toss winner's success per venue name with at least ``min_matches`` decided matches."""
    venues = F.broadcast(t["venue"].select("venue_id", "venue_name"))
    return _decided(t).join(venues, "venue_id").groupBy("venue_name").agg(
        F.count(F.lit(1)).alias("total_matches"), count_when(F.col("toss_won_match")).alias("toss_winner_won")
    ).filter(F.col("total_matches") >= min_matches).withColumn(
        "toss_win_pct", percent("toss_winner_won", "total_matches")).orderBy(
        F.col("toss_win_pct").desc(), "venue_name")


TOSS_VENUE_WIN_RATE_SQL = f"""
SELECT v.venue_name, count(*) AS total_matches,
       count(*) FILTER (WHERE m.match_winner = m.toss_winner) AS toss_winner_won,
       {half_up('count(*) FILTER (WHERE m.match_winner = m.toss_winner)', 'count(*)', 100)} AS toss_win_pct
FROM matches m JOIN venue v ON m.venue_id = v.venue_id WHERE m.outcome_type = 1
GROUP BY v.venue_name HAVING count(*) >= 10
"""


def edge_bounds(bat_won: int, bat_lost: int, field_won: int, field_lost: int, draws: int, seed: int) -> tuple[float, float]:
    """The middle 95 % of the edges of fielding over batting first in ``draws`` samples of as many matches.

    Drawing matches with replacement only changes how many there are of the four kinds, so these numbers
    are drawn straight away, however many matches there are.
    """
    counts = np.array([bat_won, bat_lost, field_won, field_lost])
    won_bat, lost_bat, won_field, lost_field = np.random.default_rng(seed).multinomial(counts.sum(), counts / counts.sum(), draws).T
    both = (won_bat + lost_bat > 0) & (won_field + lost_field > 0)
    edges = won_field[both] / (won_field + lost_field)[both] - won_bat[both] / (won_bat + lost_bat)[both]
    low, high = np.quantile(100 * edges, [0.025, 0.975], method="inverted_cdf")
    return float(low), float(high)


def toss_effect_interval(t: CricketTables, min_matches: int = 10, draws: int = 20_000) -> DataFrame:
    """How much more often a toss winner who fields first wins than one who bats first, and what chance alone could do to that.

    One row for each venue name with ``min_matches`` decided matches or more, and one with venue_name NULL over
    all; only where both decisions occur. edge_pct is the difference of the two win rates in percentage
    points. low_pct and high_pct bound the middle 95 % of the edges in ``draws`` samples drawn from the
    row's own matches with replacement. Equal matches give equal bounds.
    """
    decision = F.lower(F.trim("toss_name")).alias("decision")
    decisions = F.broadcast(t["toss_decision"].select(F.col("toss_id").alias("toss_decide"), decision)).filter(F.col("decision").isin("bat", "field"))
    won = F.coalesce(F.col("toss_won_match"), F.lit(False))
    kinds = {f"{d}_{w}": count_when((F.col("decision") == d) & (won if w == "won" else ~won)) for d in ("bat", "field") for w in ("won", "lost")}
    venues = _decided(t).join(decisions, "toss_decide").join(match_venues(t), "match_id", "left").groupBy("venue_name").agg(*(c.alias(n) for n, c in kinds.items()))
    whole = venues.agg(F.lit(None).cast("string").alias("venue_name"), *(F.sum(n).alias(n) for n in kinds)).filter("bat_won is not null")
    large = venues.filter(F.col("venue_name").isNotNull() & (sum(map(F.col, kinds)) >= min_matches))
    rows = large.union(whole).filter("bat_won + bat_lost > 0 and field_won + field_lost > 0")

    @F.pandas_udf("low double, high double")
    def bounds(name: pd.Series, bat_won: pd.Series, bat_lost: pd.Series, field_won: pd.Series, field_lost: pd.Series) -> pd.DataFrame:
        counts = zip(bat_won, bat_lost, field_won, field_lost, strict=True)
        return pd.DataFrame([edge_bounds(*c, draws, crc32((n or "").encode())) for n, c in zip(name, counts, strict=True)], columns=["low", "high"])

    def rate(decision: str):
        return F.col(f"{decision}_won") / (F.col(f"{decision}_won") + F.col(f"{decision}_lost"))

    edge = 100 * (rate("field") - rate("bat"))
    return rows.withColumn("bounds", bounds("venue_name", *kinds)).select(
        "venue_name", sum(map(F.col, kinds)).alias("matches"), edge.alias("edge_pct"), F.col("bounds.low").alias("low_pct"), F.col("bounds.high").alias("high_pct"))
