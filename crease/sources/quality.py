"""Feed quality: repeated and conflicting delivery keys, broken references, and clean ingestion."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from crease.sources.paths import claim
from crease.sources.schemas import KEY, SCHEMAS
from crease.sources.tables import CricketTables

#: What the deliveries of an over have in common.
OVER = KEY[:-1]

# Every reference the feed carries: (table, column(s), target table, target column(s)).
# A multi-column reference is checked as one composite key.
REFERENCES: list[tuple[str, tuple[str, ...], str, tuple[str, ...]]] = [
    ("ball_by_ball", ("match_id",), "matches", ("match_id",)),
    ("ball_by_ball", ("striker",), "player", ("player_id",)),
    ("ball_by_ball", ("non_striker",), "player", ("player_id",)),
    ("ball_by_ball", ("bowler",), "player", ("player_id",)),
    ("ball_by_ball", ("team_batting",), "team", ("team_id",)),
    ("ball_by_ball", ("team_bowling",), "team", ("team_id",)),
    ("extra_runs", tuple(KEY), "ball_by_ball", tuple(KEY)),
    ("wicket_taken", tuple(KEY), "ball_by_ball", tuple(KEY)),
    ("wicket_taken", ("player_out",), "player", ("player_id",)),
    ("wicket_taken", ("fielders",), "player", ("player_id",)),
    ("wicket_taken", ("kind_out",), "out_type", ("out_id",)),
    ("matches", ("team_1",), "team", ("team_id",)),
    ("matches", ("team_2",), "team", ("team_id",)),
    ("matches", ("toss_winner",), "team", ("team_id",)),
    ("matches", ("match_winner",), "team", ("team_id",)),
    ("matches", ("man_of_the_match",), "player", ("player_id",)),
    ("matches", ("venue_id",), "venue", ("venue_id",)),
    ("matches", ("season_id",), "season", ("season_id",)),
    ("matches", ("toss_decide",), "toss_decision", ("toss_id",)),
    ("player_match", ("match_id",), "matches", ("match_id",)),
    ("player_match", ("player_id",), "player", ("player_id",)),
    ("player_match", ("team_id",), "team", ("team_id",)),
    ("player", ("bowling_skill",), "bowling_style", ("bowling_id",)),
]


def _reference_name(table: str, cols: tuple[str, ...]) -> str:
    return f"{table}.delivery_key" if list(cols) == KEY else f"{table}.{cols[0]}"


def _single_column_orphans(t: CricketTables) -> DataFrame:
    """Checked rows and orphans of every single-column reference, one scan per table.

    Each table's reference columns are unpivoted into (reference, target, value) rows
    and counted per distinct value first; one join against the union of all target
    keys then finds the values with no target row.
    """
    by_table: dict[str, list[tuple]] = {}
    for ref in REFERENCES:
        if len(ref[1]) == 1:
            by_table.setdefault(ref[0], []).append(ref)
    counted = []
    for table, refs in by_table.items():
        pairs = F.explode(F.array(*[
            F.struct(F.lit(_reference_name(table, cols)).alias("reference"), F.lit(target).alias("target"),
                     F.col(cols[0]).alias("value"))
            for (_, cols, target, _) in refs]))
        counted.append(t[table].select(pairs.alias("p")).select("p.*").filter(F.col("value").isNotNull())
                       .groupBy("reference", "target", "value").agg(F.count(F.lit(1)).alias("n")))
    targets = {(target, tcols[0]) for (_, cols, target, tcols) in REFERENCES if len(cols) == 1}
    known = reduce(DataFrame.unionByName, [
        t[target].select(F.lit(target).alias("target"), F.col(col).alias("value")) for target, col in sorted(targets)
    ]).distinct().withColumn("found", F.lit(True))
    return reduce(DataFrame.unionByName, counted).join(known, ["target", "value"], "left").groupBy("reference").agg(
        F.sum("n").cast("bigint").alias("rows_checked"),
        F.sum(F.when(F.col("found").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("orphans"))


def _key_orphans(t: CricketTables, table: str) -> DataFrame:
    """Checked rows and orphans of a delivery-key reference to ball_by_ball."""
    per_key = t[table].select(*KEY).dropna().groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    known = t["ball_by_ball"].select(*KEY).distinct().withColumn("found", F.lit(True))
    return per_key.join(known, KEY, "left").agg(
        F.lit(f"{table}.delivery_key").alias("reference"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n")).otherwise(0)), F.lit(0)).cast("bigint")
        .alias("orphans"))


def referential_integrity_report(t: CricketTables) -> DataFrame:
    """For every reference column: rows with a non-NULL reference, and those whose target row is missing."""
    parts = [_key_orphans(t, table) for table in ("extra_runs", "wicket_taken")]
    parts.append(_single_column_orphans(t))
    report = reduce(DataFrame.unionByName, parts)
    # References with no non-NULL value still get a row.
    names = t.spark.createDataFrame([(_reference_name(tb, c),) for tb, c, _, _ in REFERENCES], "reference string")
    return names.join(report, "reference", "left").select(
        "reference", F.coalesce("rows_checked", F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"))


def _orphan_sql(table: str, col: str, target: str, target_col: str) -> str:
    return (f"SELECT '{table}.{col}' AS reference, count({col}) AS rows_checked, "
            f"count({col}) FILTER (WHERE {col} NOT IN (SELECT {target_col} FROM {target})) AS orphans FROM {table}")


def _key_orphan_sql(table: str) -> str:
    return (f"SELECT '{table}.delivery_key' AS reference, count(*) AS rows_checked, "
            f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ball_by_ball b WHERE b.match_id = x.match_id "
            f"AND b.innings_no = x.innings_no AND b.over_id = x.over_id AND b.ball_id = x.ball_id)) AS orphans "
            f"FROM {table} x")


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    _key_orphan_sql(tb) if len(c) > 1 else _orphan_sql(tb, c[0], tg, tc[0]) for tb, c, tg, tc in REFERENCES)


def delivery_key_check(t: CricketTables) -> DataFrame:
    """Per delivery-grain table: stored rows, distinct rows, distinct delivery keys, and keys
    carrying two or more distinct rows.

    One aggregation chain per table: copies per distinct row, then versions per key,
    then the totals, so no step needs more than one shuffle on the row or the key.
    """
    parts = []
    for name in ("ball_by_ball", "extra_runs", "wicket_taken"):
        df = t[name]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_key = per_row.groupBy(*KEY).agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("copies"))
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.coalesce(F.sum(F.when(F.col("versions") >= 2, 1).otherwise(0)), F.lit(0)).cast("bigint")
            .alias("conflicting_keys")))
    return reduce(DataFrame.unionByName, parts)


DELIVERY_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT match_id, innings_no, over_id, ball_id FROM {n})) AS distinct_keys,
       (SELECT count(*) FROM (SELECT match_id, innings_no, over_id, ball_id FROM (SELECT DISTINCT * FROM {n})
          GROUP BY ALL HAVING count(*) >= 2)) AS conflicting_keys"""
    for n in ("ball_by_ball", "extra_runs", "wicket_taken"))


# References a row must satisfy to be kept at ingestion (NULL references never fail).
INGEST_CHECKS: dict[str, list[tuple[tuple[str, ...], str, tuple[str, ...]]]] = {
    # The deliveries' own checks run by match, in _checked_balls.
    "ball_by_ball": [(("match_id",), "matches", ("match_id",)), (("striker",), "player", ("player_id",)),
                     (("non_striker",), "player", ("player_id",)), (("bowler",), "player", ("player_id",))],
    "extra_runs": [(tuple(KEY), "ball_by_ball", tuple(KEY))],
    "wicket_taken": [(tuple(KEY), "ball_by_ball", tuple(KEY))],
    "matches": [(("team_1",), "team", ("team_id",)), (("team_2",), "team", ("team_id",)),
                (("toss_winner",), "team", ("team_id",)), (("match_winner",), "team", ("team_id",)),
                (("venue_id",), "venue", ("venue_id",)), (("season_id",), "season", ("season_id",)),
                (("toss_decide",), "toss_decision", ("toss_id",)), (("man_of_the_match",), "player", ("player_id",))],
    "player_match": [(("match_id",), "matches", ("match_id",)), (("player_id",), "player", ("player_id",))],
    "player": [(("bowling_skill",), "bowling_style", ("bowling_id",))],
}


def _with_delivery(t: CricketTables, rows: DataFrame, hit: str) -> DataFrame:
    """``rows`` of an event table with ``hit``: true if a delivery has their key, else NULL.

    An over's ball numbers are gathered before they are shuffled, so that overs move and not deliveries.
    """
    overs = t["ball_by_ball"].groupBy(*OVER).agg(F.collect_set("ball_id").alias("_balls"))
    return rows.join(overs, OVER, "left").withColumn(
        hit, F.when(F.array_contains("_balls", F.col("ball_id")), F.lit(True))).drop("_balls")


def _with_failed_references(t: CricketTables, name: str, rows: DataFrame) -> DataFrame:
    """Distinct rows of ``name`` with ``failed_references``: the names of references that fail."""
    failures: list[str] = []
    for i, (cols, target, target_cols) in enumerate(INGEST_CHECKS.get(name, [])):
        hit = f"_found_{i}"
        if list(cols) == KEY:
            rows = _with_delivery(t, rows, hit)
        else:
            known = t[target].select(*[F.col(tc).alias(f"_k{i}_{j}") for j, tc in enumerate(target_cols)]).distinct()
            known = known.withColumn(hit, F.lit(True))
            cond = reduce(lambda a, b: a & b, [rows[c] == known[f"_k{i}_{j}"] for j, c in enumerate(cols)])
            rows = rows.join(known, cond, "left").drop(*[f"_k{i}_{j}" for j in range(len(cols))])
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        label = "delivery_key" if list(cols) == KEY else cols[0]
        rows = rows.withColumn(f"_fail_{i}", F.when(not_null & F.col(hit).isNull(), F.lit(f"{name}.{label}")))
        rows = rows.drop(hit)
        failures.append(f"_fail_{i}")
    failed = F.concat_ws(",", *[F.col(f) for f in failures]) if failures else F.lit("")
    return rows.withColumn("failed_references", failed).drop(*failures)


def _checked_balls(t: CricketTables) -> DataFrame:
    """Distinct deliveries with ``_copies`` and ``failed_references``, each shuffled once, by match.

    Known matches and the unknown players that each match names are joined to the deliveries
    there, so regular players are no hot keys. An unknown player is unknown in every match, so
    deliveries without a match can share one list.
    """
    balls = t["ball_by_ball"]
    match = F.coalesce("match_id", F.lit(-1)).alias("_match")
    players = ["striker", "non_striker", "bowler"]
    named = balls.select(match, F.explode(F.array(*players)).alias("player_id")).distinct()
    unknown = named.join(t["player"], "player_id", "left_anti").groupBy("_match").agg(
        F.collect_set("player_id").alias("_unknown"))
    known = t["matches"].select(F.col("match_id").alias("_match")).distinct().withColumn("_found", F.lit(True))
    distinct = balls.select("*", match).repartition("_match").groupBy("_match", *balls.columns).agg(
        F.count(F.lit(1)).alias("_copies"))
    no_match = F.when(F.col("match_id").isNotNull() & F.col("_found").isNull(), F.lit("ball_by_ball.match_id"))
    no_player = [F.when(F.array_contains("_unknown", F.col(c)), F.lit(f"ball_by_ball.{c}")) for c in players]
    return distinct.join(known, "_match", "left").join(unknown, "_match", "left").select(
        *balls.columns, "_copies", F.concat_ws(",", no_match, *no_player).alias("failed_references"))


def _checked_rows(t: CricketTables, name: str) -> DataFrame:
    """Distinct rows of ``name`` with ``_copies`` (how often each was stored) and ``failed_references``."""
    if name == "ball_by_ball":
        return _checked_balls(t)
    raw = t[name]
    # Events are joined to their delivery where the over puts them, without another shuffle.
    placed = raw.repartition(*OVER) if name in ("extra_runs", "wicket_taken") else raw
    return _with_failed_references(t, name, placed.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies")))


def _ingest_table(t: CricketTables, name: str, out_path: str) -> DataFrame:
    """Check, split and store one table; return its one-row summary."""
    spark, cols = t.spark, t[name].columns
    clean_path = f"{out_path}/clean/{name}"
    quarantine_path = f"{out_path}/quarantine/{name}"
    claim(spark, clean_path)
    claim(spark, quarantine_path)
    checked = _checked_rows(t, name)
    ok = F.col("failed_references") == ""
    # Rows are counted while the clean table is written; only a table with broken references is checked again.
    seen = Observation()
    checked.observe(seen, F.coalesce(F.sum("_copies"), F.lit(0)).alias("read"), F.count(F.lit(1)).alias("unique"),
                    F.count_if(~ok).alias("quarantined")).filter(ok).select(*cols).write.mode("overwrite").parquet(clean_path)
    read, unique, quarantined = (seen.get[c] for c in ("read", "unique", "quarantined"))
    broken = checked.filter(~ok) if quarantined else checked.limit(0)
    broken.select(*cols, "failed_references").write.mode("overwrite").parquet(quarantine_path)
    return spark.range(1).select(
        F.lit(name).alias("table_name"), F.lit(read).cast("bigint").alias("rows_read"),
        F.lit(read - unique).cast("bigint").alias("rows_repeated"),
        F.lit(quarantined).cast("bigint").alias("rows_quarantined"),
        F.lit(unique - quarantined).cast("bigint").alias("rows_kept"))


def ingest_cricket_feed(t: CricketTables, out_path: str, parallel_tables: int = 4) -> DataFrame:
    """Read every feed table with its declared schema, drop exact repeats, set aside rows whose
    references fail, and store one clean table and one quarantine table per input.

    Clean tables land in ``out_path/clean/<table>``, set-aside rows (with the failing
    references named) in ``out_path/quarantine/<table>``; a rerun replaces both.
    Analyses can read the clean folder with ``load_tables(spark, path, deduplicated=True)``
    and skip their own de-duplication shuffle. Up to ``parallel_tables`` tables are
    processed as concurrent Spark jobs, so the small lookups do not wait behind the
    large event tables. Returns per table: rows read, repeated, quarantined and kept,
    counted from what was stored.
    """
    t = CricketTables.from_frames(t.spark, dict(t))  # a table with a wrong column fails here, before anything is written
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        summaries = list(pool.map(lambda name: _ingest_table(t, name, out_path), SCHEMAS))
    return reduce(DataFrame.unionByName, summaries)


def _ingest_sql() -> str:
    parts = []
    for name in SCHEMAS:
        conds = []
        for cols, target, target_cols in INGEST_CHECKS.get(name, []):
            if len(cols) > 1:
                conds.append("NOT EXISTS (SELECT 1 FROM ball_by_ball b WHERE " + " AND ".join(
                    f"b.{c} = x.{c}" for c in cols) + ")")
            else:
                conds.append(f"(x.{cols[0]} IS NOT NULL AND x.{cols[0]} NOT IN (SELECT {target_cols[0]} FROM {target}))")
        bad = " OR ".join(conds) if conds else "false"
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
            f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS rows_repeated, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) x WHERE {bad}) AS rows_quarantined, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) x WHERE NOT ({bad})) AS rows_kept")
    return "\nUNION ALL\n".join(parts)


INGEST_CRICKET_FEED_SQL = _ingest_sql()
