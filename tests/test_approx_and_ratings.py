"""Approximate aggregates within their stated error."""

import math

import pytest
from pyspark.sql import functions as F

from crease.operators.relations import match_seasons
from crease.plans import approx
from crease.sources.tables import load_tables
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def feed(request, spark):
    return load_tables(spark, data_dir(request.param))


def test_distinct_batters_within_five_percent(feed):
    got = {r.season_year: (r.batters, r.deliveries) for r in approx.approx_distinct_batters_by_season(feed).collect()}
    exact = feed.deliveries.join(match_seasons(feed), "match_id").groupBy("season_year").agg(
        F.count_distinct("striker").alias("b"), F.count(F.lit(1)).alias("d")).collect()
    assert len(got) == len(exact)
    for r in exact:
        batters, deliveries = got[r.season_year]
        assert deliveries == r.d
        assert abs(batters - r.b) <= 0.05 * r.b
