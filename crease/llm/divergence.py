"""How the sources of each language differ in their words, in exact whole numbers.

A term's frequency in a source is smoothed and scaled to ``SCALE``; two frequencies p and q differ by
(p - q)^2 / (p + q), rounded down. Most terms of a source share their two counts, in the source and in
the whole language, with many others. So terms are grouped into cells of equal counts, and the
difference is worked out for each cell. Cells are ranked by it, weighed with their number of terms, and
only those that reach the first ranks are expanded into terms again.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.stored import stored
from crease.operators.ranking import top_k_per_group

SCALE = 1_000_000_000
#: Bytes of terms: ASCII letters, made small, and all characters beyond ASCII. Others separate terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Different terms that a task counts before it passes the counts on.
COUNTED = 1_000_000
GROUP = ["lang", "source"]


def term_counts(docs: DataFrame) -> DataFrame:
    """Per language, source and term: n (occurrences) and docs (documents with it)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, documents = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in occurrences.items():
                size, within = len(found), documents[lang, source]
                columns = [pa.array([lang] * size), pa.array([source] * size), pa.array(list(found), pa.binary()).cast(pa.string())]
                numbers = [pa.array(list(found.values()), pa.int64()), pa.array([within[term] for term in found], pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, *numbers], [*GROUP, "term", "n", "docs"])
            occurrences.clear()
            documents.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                terms = text.encode().translate(TERM_BYTES).split()
                if terms:
                    found = occurrences[lang, source]
                    held -= len(found)
                    found.update(terms)
                    documents[lang, source].update(set(terms))
                    held += len(found)
                    if held >= COUNTED:
                        yield from counted()
                        held = 0
        yield from counted()

    parts = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return parts.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def frequency(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of ``n`` in ``total`` occurrences of ``terms`` different terms."""
    whole = F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)")
    return 1 + F.call_function("div", (n + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"), whole)


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def telling_terms(terms: DataFrame, k: int) -> DataFrame:
    """The ``k`` terms that set each source apart most from its language, among those it has more often.

    ``terms``: lang, source, term, n, n_lang, p and q (frequencies in the source and the language). Ties go
    by the term.
    """
    cells = terms.filter("p > q").groupBy(*GROUP, "p", "q").agg(F.count("*").alias("size"))
    cells = cells.withColumn("value", difference(F.col("p"), F.col("q")))
    merged = cells.groupBy(*GROUP, "value").agg(F.sum("size").alias("size"))
    best = top_k_per_group(merged, GROUP, [F.col("value").desc()], k)
    larger = Window.partitionBy(*GROUP).orderBy(F.col("value").desc()).rowsBetween(Window.unboundedPreceding, -1)
    reached = best.select(*GROUP, "value", F.coalesce(F.sum("size").over(larger), F.lit(0)).alias("before")).filter(F.col("before") < k)
    expanded = terms.join(cells.join(reached, [*GROUP, "value"]), [*GROUP, "p", "q"])
    first = top_k_per_group(expanded, [*GROUP, "value", "before"], [F.col("term")], k)
    rank = (F.col("before") + F.col("position")).cast("int")
    return first.select(*GROUP, F.col("term").alias("item"), "value", rank.alias("rank")).filter(F.col("rank") <= k)


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed difference of each source from each other source of its language, over all kept terms.

    ``groups``: lang, source, terms (kept in the language) and p0 (the frequency of a term that the
    source lacks). The result has a row for each two sources, but most terms are in few of them.
    So every pair starts as if no term were in both, which takes a source's cells and not its
    terms. Terms in both sources then correct the sum.
    """
    one = groups.select("lang", F.col("source").alias("a"), F.col("p0").alias("a0"), "terms")
    two = groups.select("lang", F.col("source").alias("b"), F.col("p0").alias("b0"))
    pair = ["lang", F.least("a", "b").alias("first"), F.greatest("a", "b").alias("second")]
    absent = difference(F.col("a0"), F.col("b0"))
    in_neither = one.join(two, "lang").filter("a < b").select(*pair, (F.col("terms") * absent).alias("value"))
    cells = terms.groupBy("lang", F.col("source").alias("a"), "p", F.col("p0").alias("a0")).agg(F.count("*").alias("size"))
    in_one = cells.join(two, "lang").filter("a <> b").select(*pair, (F.col("size") * (difference(F.col("p"), F.col("b0")) - absent)).alias("value"))
    left = terms.select("lang", "term", F.col("source").alias("a"), "p", F.col("p0").alias("a0"))
    right = terms.select("lang", "term", F.col("source").alias("b"), F.col("p").alias("q"), F.col("p0").alias("b0"))
    both = difference(F.col("p"), F.col("q")) - difference(F.col("p"), F.col("b0")) - difference(F.col("a0"), F.col("q")) + absent
    in_both = left.join(right, ["lang", "term"]).filter("a < b").select(*pair, both.alias("value"))
    sums = in_neither.union(in_one).union(in_both).groupBy("lang", "first", "second").agg(F.sum("value").alias("value"))
    ways = F.explode(F.array(F.struct(F.col("first").alias("source"), F.col("second").alias("item")), F.struct(F.col("second").alias("source"), F.col("first").alias("item"))))
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), "item"))
    return sums.select("lang", ways.alias("way"), "value").select("lang", "way.*", "value").withColumn("rank", rank)


def source_divergence(docs: DataFrame, least: int = 10, k: int = 10) -> DataFrame:
    """Compare the words of each source with those of its language and of the language's other sources.

    Terms are runs of letters and of any characters beyond ASCII; only A-Z are made small. A language keeps
    the terms in ``least`` of its documents or more. Returns lang, source, part, item, value and rank (from 1
    in each source and part, by falling value, then by item). Part 'pair' has every other source of the language,
    with the difference summed over all kept terms. Part 'term' has up to ``k`` terms that are more frequent in
    the source than in the language.

    Nulls in text, lang and source count as ''. Every row is a document, copies too. A source without
    terms still has its pairs; an only source has none. An empty table gives an empty one.
    """
    known = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in [*GROUP, "text"]))
    counts = stored(term_counts(known), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n_lang")).filter(F.col("docs") >= least)
    terms = stored(counts.select(*GROUP, "term", "n").join(kept.drop("docs"), ["lang", "term"]), "kept-terms")
    sizes = terms.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total_lang"))
    groups = known.select(*GROUP).distinct().join(sizes, GROUP, "left").join(languages, "lang", "left").fillna(0)
    groups = stored(groups.withColumn("p0", frequency(F.lit(0), F.col("total"), F.col("terms"))), "term-sources")
    rated = terms.join(groups, GROUP).select(
        *GROUP, "term", "p0", frequency(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        frequency(F.col("n_lang"), F.col("total_lang"), F.col("terms")).alias("q"))
    parts = {"pair": source_distances(rated, groups), "term": telling_terms(rated, k)}
    pairs, telling = (found.select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank") for part, found in parts.items())
    return pairs.union(telling)
