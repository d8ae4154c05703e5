"""Approximate aggregates for dashboards over long histories: distinct batters and innings-total quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.relations import match_seasons, match_venues
from crease.plans.innings import innings_totals
from crease.sources.tables import CricketTables


def approx_distinct_batters_by_season(t: CricketTables, relative_error: float = 0.01) -> DataFrame:
    """Per season year: approximate distinct strikers (HyperLogLog++) and the exact count of deliveries."""
    per_match = t.deliveries.select("match_id", "striker").join(match_seasons(t), "match_id")
    return per_match.groupBy("season_year").agg(
        F.approx_count_distinct("striker", relative_error).alias("batters"),
        F.count(F.lit(1)).alias("deliveries")).orderBy("season_year")


def innings_total_quantiles(t: CricketTables, accuracy: int = 10000) -> DataFrame:
    """Per venue name: innings counted, and approximate median and 90th percentile of innings totals.

    ``percentile_approx`` keeps a bounded summary per group, so a venue with
    very many innings costs no more memory than a small one; its rank error is
    at most 1/``accuracy`` of the innings counted.
    """
    inn = innings_totals(t).join(match_venues(t), "match_id")
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return inn.groupBy("venue_name").agg(F.count(F.lit(1)).alias("innings"), q.alias("q")).select(
        "venue_name", "innings", F.col("q")[0].cast("bigint").alias("median_total"),
        F.col("q")[1].cast("bigint").alias("p90_total"))
