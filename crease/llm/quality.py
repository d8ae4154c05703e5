"""Quality rules for documents: a table of thresholds compiled into one projection.

All measures and rules are Spark's own expressions over one row, so a document is judged
where it is read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
WHITE_SPACE = "[\\x20\\x09-\\x0D]"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of languages in Latin script: English, French, German, Spanish, Italian, Portuguese, Dutch,
#: the Scandinavian languages, Polish, Czech, Croatian, Hungarian, Finnish, Romanian, Turkish, Indonesian, Vietnamese, Swahili, Tagalog.
STOP_WORDS = (
    "the and of to in is that it for be with a la le les de des et du que qui un une en der die das und ist "
    "nicht ein für von mit es den el los las y por para del con se no au pour par sur dans zu auf im lo una "
    "il di che non per è sono do da em um não os uma com het een van dat op te och att det som på er og av til "
    "na się nie że jest je su az és hogy egy nem ja on ei oli että și în nu este ve bir bu için yang dan untuk dengan "
    "và là của không có ya wa kwa ni ang ng sa mga"
).split()
#: First and last characters of the scripts beyond Latin. Many of their languages write function words and endings
#: together with other words, so each word counts as if it were or had one.
OTHER_SCRIPTS = (("\u0370", "\u1fff"), ("\u2e80", "\ud7ff"))


class Rule(NamedTuple):
    """A ratio of two measures and the range it must lie in; open where a limit is None."""

    name: str
    part: str
    whole: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("mean word length", "word_chars", "n_words", 2.5, 12),
    Rule("symbols per word", "n_symbols", "n_words", None, 0.1),
    Rule("stop-word share", "n_stop_words", "n_words", 0.03, None),
    Rule("share of repeated lines", "n_dup_lines", "n_lines", None, 0.4),
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and wherever ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """The number of words that lie in a window of three words found twice or more in ``words``.

    A window is one number: a hash of its words whose last bits give way to its place. Sorting
    brings equal windows side by side. Neighbours with close numbers are compared word by word,
    and each repeated window then counts its words up to the start of the next. Expressions on
    single array elements are slow in Spark, so the two that see every window are short.
    """

    def repeated(words: Column, bits: Column) -> Column:
        def close(found: Column) -> Column:
            near = F.zip_with(found, F.slice(found, F.lit(2), F.size(found)), lambda a, b: F.when(b - a < bits, F.struct(a.alias("a"), b.alias("b"))))
            return F.array_compact(near)

        def place(window: Column) -> Column:
            return window.bitwiseAND(bits - 1).cast("int")

        def same(one: Column, other: Column) -> Column:
            return F.slice(words, one + 1, F.lit(3)) == F.slice(words, other + 1, F.lit(3))

        pairs = F.transform(let(F.sort_array(windows(words, bits)), close), lambda x: F.array(place(x["a"]), place(x["b"])))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda x: same(F.get(x, F.lit(0)), F.get(x, F.lit(1)))))))

    def windows(words: Column, bits: Column) -> Column:
        hashed = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND((1 << 62) - bits) + i)
        return F.slice(hashed, F.lit(1), F.size(words) - 2)

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - at, F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    # the least power of two above the number of words
    room = F.pow(F.lit(2.0), F.length(F.bin(F.size(words)))).cast("long")
    counted = let(room, lambda bits: let(repeated(words, bits), covered))
    return F.when(F.size(words) >= 3, counted).otherwise(0).cast("long")


def is_stop_word(word: Column) -> Column:
    """Whether ``word`` is a function word, or in a script for which there is no list of them."""
    listed = word.isin(*STOP_WORDS, *map(str.title, STOP_WORDS))
    return reduce(Column.__or__, [word.between(first, last) for first, last in OTHER_SCRIPTS], listed)


def measures(text: Column) -> Column:
    """A struct of counts of one text; a null text counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.translate(line, " \t\x0b\x0c\r", "") != "")

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.char_length(whole) - F.char_length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(F.filter(words, is_stop_word)).cast("long").alias("n_stop_words"),
        )

    words = F.array_remove(F.split(whole, f"{WHITE_SPACE}+"), "")
    return let(words, lambda words: let(lines, lambda lines: counts(words, lines)))


def passes(rules: tuple[Rule, ...], found: Column) -> Column:
    """Whether the measures ``found`` keep every rule; a rule whose whole is 0 is broken."""
    def kept(rule: Rule) -> Column:
        part, whole = found[rule.part], found[rule.whole]
        limits = [whole > 0]
        if rule.least is not None:
            limits.append(part >= rule.least * whole)
        if rule.most is not None:
            limits.append(part <= rule.most * whole)
        return reduce(Column.__and__, limits)

    return reduce(Column.__and__, map(kept, rules), F.lit(True))


def judged(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The measures of ``text`` with base_failed (too short, or mostly repeated phrases) and kept."""
    def verdict(found: Column) -> Column:
        failed = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words"]
        return F.struct(*(found[n].alias(n) for n in names), failed.alias("base_failed"), (~failed & passes(rules, found)).alias("kept"))

    return let(measures(text), verdict)


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of ``docs``: doc_id, the measures of its text, base_failed and kept."""
    return docs.select("doc_id", judged(F.col("text"), rules).alias("found")).select("doc_id", "found.*")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes, unchanged. Null and empty texts don't pass."""
    return docs.filter(judged(F.col("text"), rules)["kept"])
