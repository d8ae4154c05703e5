"""The shared ratio rounds half-up exactly, and the other measures follow their definitions."""

import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F

from crease.functions.measures import completed_years, is_credited, ratio


def _half_up(n: int, d: int, scale: int) -> float | None:
    if d == 0:
        return None
    q = Fraction(scale * n, d) * 100
    return float((q + Fraction(1, 2)).__floor__()) / 100


def test_ratio_rounds_half_up_exactly(spark):
    # Every numerator up to 400 over every divisor up to 160, at the three scales in use.
    pairs = spark.range(0, 401 * 161).select((F.col("id") / 161).cast("long").alias("n"),
                                              (F.col("id") % 161).alias("d"))
    got = pairs.select("n", "d", ratio("n", "d").alias("r1"), ratio("n", "d", 6).alias("r6"),
                       ratio("n", "d", 100).alias("r100")).collect()
    for row in got:
        assert row.r1 == _half_up(row.n, row.d, 1), row
        assert row.r6 == _half_up(row.n, row.d, 6), row
        assert row.r100 == _half_up(row.n, row.d, 100), row


def test_credited_kinds(spark):
    names = ["Caught", " bowled", "LBW ", "Stumped", "Caught And Bowled", "Hit Wicket ", "Run Out",
             "Retired Hurt", "Obstructing the Field", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.c for r in df.select(is_credited("name").alias("c")).collect()]
    assert got == [True] * 6 + [False] * 4


def test_completed_years(spark):
    cases = [(dt.date(1988, 2, 29), dt.date(2014, 2, 28), 25), (dt.date(1988, 2, 29), dt.date(2014, 3, 1), 26),
             (dt.date(1988, 2, 29), dt.date(2016, 2, 29), 28), (dt.date(1990, 5, 10), dt.date(2014, 5, 10), 24),
             (dt.date(1990, 5, 10), dt.date(2014, 5, 9), 23)]
    df = spark.createDataFrame(cases, "born date, on date, want int")
    for r in df.select(completed_years("born", "on").alias("got"), "want").collect():
        assert r.got == r.want
