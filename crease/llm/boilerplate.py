"""Dropping lines that a site repeats on many of its pages, such as menus and licence notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.stored import stored

#: Up to so many boilerplate lines (8 bytes each) are sent to every executor; more are joined by site.
BROADCAST_LINES = 1_000_000
#: Sections of a site have menus and notes of their own, so boilerplate can stand on a small share of
#: its pages. Lines that authors happen to share stand on a few pages, however large the site.
RATIO = 0.01


def line_key(line: Column) -> Column:
    """A 64-bit key of a line without the white space around it; null for a blank line."""
    plain = F.trim(F.translate(line, "\t\x0b\x0c\r", "    "))
    return F.when(plain != "", F.xxhash64(plain))


def boilerplate_lines(docs: DataFrame, site: str = "source", ratio: float = RATIO, least: int = 3) -> DataFrame:
    """Per site, the keys of lines on more than ``ratio`` of its pages, and on ``least`` pages or more.

    Columns: site, line, n (pages with the line). A page counts once for each line. Lines are
    counted within each task before the shuffle, so a very large site is no hot spot. Rows
    without a site form one site of their own.
    """
    keys = F.array_distinct(F.transform(F.split("text", "\n"), line_key))
    lines = docs.select(F.col(site).alias("site"), F.explode(keys).alias("line")).filter(F.col("line").isNotNull())
    counts = lines.groupBy("site", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    pages = docs.groupBy(F.col(site).alias("site")).agg(F.count("*").alias("pages"))
    return counts.join(pages, counts["site"].eqNullSafe(pages["site"])).filter(F.col("n") > ratio * F.col("pages")).select(counts["site"], "line", "n")


def drop_boilerplate(docs: DataFrame, site: str = "source", ratio: float = RATIO, least: int = 3) -> DataFrame:
    """``docs`` with the boilerplate lines of each row's site taken out of its text.

    All rows and columns stay; a text can become empty, a null text stays null. Adds
    n_dropped_lines, which replaces a column of that name.
    """
    found = stored(boilerplate_lines(docs, site, ratio, least), "boilerplate")
    by_site = found.groupBy("site").agg(F.collect_set("line").alias("lines")).select(F.struct("site", "lines").alias("_boilerplate"))
    if found.count() <= BROADCAST_LINES:
        by_site = F.broadcast(by_site)
    joined = docs.join(by_site, docs[site].eqNullSafe(F.col("_boilerplate.site")), "left")
    lines = F.split(docs["text"], "\n")
    left = F.filter(lines, lambda line: ~F.coalesce(F.array_contains(F.col("_boilerplate.lines"), line_key(line)), F.lit(False)))
    text = F.when(F.col("_boilerplate").isNull(), docs["text"]).otherwise(F.array_join(left, "\n"))
    dropped = F.when(F.col("_boilerplate").isNull() | docs["text"].isNull(), 0).otherwise(F.size(lines) - F.size(left))
    kept = [docs[c] if c != "text" else text.alias("text") for c in docs.columns if c != "n_dropped_lines"]
    return joined.select(*kept, dropped.cast("long").alias("n_dropped_lines"))
