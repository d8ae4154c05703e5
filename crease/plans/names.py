"""Team and venue names that are probably misspelt, with the spelling to correct them to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.relations import match_sides
from crease.sources.tables import CricketTables

WHITE_SPACE = " \t\n\r\x0b\x0c"


def shortened(name: Column, letters: int) -> Column:
    """``name`` and everything that is left of it after taking out up to ``letters`` characters."""
    def without_one(text: Column) -> Column:
        rest = F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))
        return F.when(text != "", rest).otherwise(F.array().cast("array<string>"))

    def one_more(forms: Column, _: int) -> Column:
        return F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, without_one))))

    return reduce(one_more, range(letters), F.array(name))


def named_matches(t: CricketTables) -> DataFrame:
    """Every team and venue name as stored, with the number of matches played under it: kind, name, matches."""
    sides = match_sides(t["matches"]).select("match_id", "team_id")
    teams = t["team"].join(sides, "team_id", "left").select(F.lit("team").alias("kind"), F.col("team_name").alias("name"), "match_id")
    played = t["matches"].select("match_id", "venue_id")
    venues = t["venue"].join(played, "venue_id", "left").select(F.lit("venue").alias("kind"), F.col("venue_name").alias("name"), "match_id")
    return teams.union(venues).filter("name is not null").groupBy("kind", "name").agg(F.count_distinct("match_id").alias("matches"))


def name_corrections(t: CricketTables, max_edits: int = 2) -> DataFrame:
    """Names that differ in ``max_edits`` characters or fewer from one of the same kind with more matches.

    Case and outer white space don't count as differences; accents do. Of several such names the one with the
    fewest edits is proposed, then the one with more matches, then the first in code point order.

    Names so close to each other have a form in common once up to ``max_edits`` characters are taken
    out of each. So only names that share such a form are compared, not all with all.
    """
    names = named_matches(t).withColumn("plain", F.lower(F.trim("name", F.lit(WHITE_SPACE))))
    forms = names.select("kind", "name", "plain", "matches", F.explode(F.transform(shortened(F.col("plain"), max_edits), lambda form: F.xxhash64(form))).alias("form"))
    others = forms.select("kind", "form", F.col("name").alias("proposed_name"), F.col("plain").alias("proposed"), F.col("matches").alias("proposed_matches"))
    met = forms.join(others, ["kind", "form"]).filter("proposed_matches > matches").drop("form").distinct()
    edits = F.levenshtein("plain", "proposed").alias("edits")
    close = met.select("kind", "name", "matches", F.struct(edits, (-F.col("proposed_matches")).alias("fewer"), "proposed_name").alias("found"))
    best = close.filter(F.col("found.edits") <= max_edits).groupBy("kind", "name", "matches").agg(F.min("found").alias("found"))
    return best.select("kind", "name", "matches", "found.proposed_name", (-F.col("found.fewer")).alias("proposed_matches"), "found.edits")


NAME_CORRECTIONS_SQL = """
WITH n AS (
  SELECT 'team' AS kind, team_name AS name, count(DISTINCT match_id) AS matches
  FROM team t LEFT JOIN matches m ON t.team_id IN (m.team_1, m.team_2) GROUP BY team_name
  UNION ALL
  SELECT 'venue', venue_name, count(DISTINCT match_id) FROM venue LEFT JOIN matches USING (venue_id) GROUP BY venue_name),
p AS (SELECT a.kind, a.name, a.matches, b.name AS proposed_name, b.matches AS proposed_matches,
             CAST(levenshtein(lower(trim(a.name)), lower(trim(b.name))) AS INTEGER) AS edits
      FROM n a JOIN n b ON a.kind = b.kind AND b.matches > a.matches)
SELECT * FROM p WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY kind, name ORDER BY edits, proposed_matches DESC, proposed_name) = 1
"""
