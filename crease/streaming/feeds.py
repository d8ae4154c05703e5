"""Streaming jobs over the delivery feed: a de-duplicated sink, batter tallies and live scoreboards.

The feed tables are read as file streams of Parquet with their declared
schemas. Late rows are never dropped, and a repeat arriving any time later is
still recognised: the de-duplicated sink is looked up for the deliveries it
holds, and tallies and scoreboards keep the distinct events of each innings as
state. That state is kept in RocksDB on executor disk (unless the session chose
another state store) and snapshotted to the checkpoint. A state entry for each
delivery would take most of a stream's time. Tallies and scores go to
append-only changelog tables through ``foreachBatch``; each micro-batch writes
a folder named by its batch id with overwrite, so a batch replayed after a
failure replaces its own output instead of adding to it, and a restart from
the checkpoint neither loses nor double counts rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crease.sources.paths import exists, is_directory
from crease.sources.schemas import KEY, SCHEMAS


def read_feed(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the feed as an unbounded stream of its Parquet files, in file order.

    ``path`` is the feed folder; the table is either a folder ``<name>.parquet``
    of Parquet files or a single file of that name in ``path``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = os.path.join(path, f"{name}.parquet")
    if is_directory(spark, location):
        return reader.parquet(location)
    # A table stored as one file beside the others: watch the folder for files of that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path)


STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint)
    unless the session already chose a state store.

    The state grows with every innings ever seen; on disk it
    is bounded by executor disk rather than executor memory. A restarted query
    keeps the provider recorded in its checkpoint.
    """
    if spark.conf.get(STATE_STORE_PROVIDER, None) is None:
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)


def _changelog_writer(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Batch folders are the stream's own: a replayed batch replaces what a broken write left.
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
    return write


def latest_rows(spark: SparkSession, changelog_path: str, key: list[str]) -> DataFrame:
    """The current value of every key of a changelog: its row from the latest batch."""
    log = spark.read.parquet(changelog_path)
    cols = [c for c in log.columns if c != "batch_id"]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
    return latest.select("r.*")


def _run(query_builder, checkpoint: str, available_now: bool) -> StreamingQuery:
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


# ---------------------------------------------------------------- de-duplicated delivery sink

#: Deliveries of a batch that one task de-duplicates, and the fewest worth a task of their own.
TASK_ROWS, FEWEST_ROWS = 500_000, 100_000


def new_deliveries(batch: DataFrame, sink_path: str) -> DataFrame:
    """One row for each delivery of ``batch`` that the sink doesn't hold yet.

    Of the sink, only the keys of matches between the batch's first and last are read. Rows are
    stored in match order, so Parquet's statistics lead to them.
    """
    spark = batch.sparkSession
    match = F.col("match_id")
    rows, first, last = batch.agg(F.count(F.lit(1)), F.min(match), F.max(match)).first()
    tasks = max(1, -(-rows // TASK_ROWS), min(spark.sparkContext.defaultParallelism, rows // FEWEST_ROWS))
    unique = batch.repartition(tasks, *KEY).dropDuplicates(KEY)
    if exists(spark, sink_path):
        stored = spark.read.schema(SCHEMAS["ball_by_ball"]).parquet(sink_path)
        stored = stored.filter(match.between(first, last) | match.isNull()).select(*KEY).alias("stored")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in KEY]
        unique = unique.alias("new").join(stored, same, "left_anti")
    return unique.sortWithinPartitions(*KEY)


def start_delivery_dedup(spark: SparkSession, feed_path: str, sink_path: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write each delivery of the feed exactly once to an append-only Parquet sink.

    The sink itself tells which deliveries were written. So a batch that is replayed after a
    failure adds only what its broken write left out, and a restart neither repeats nor loses rows.
    """
    if exists(spark, f"{sink_path}/_spark_metadata"):
        raise ValueError(f"{sink_path} has a log of its files, which would hide new ones; start a new sink and checkpoint")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Under a number of its own, a write doesn't commit files that a broken one left behind.
        attempt = uuid.uuid4().int % 2**31
        new_deliveries(batch, sink_path).write.mode("append").option(
            "mapreduce.job.application.attempt.id", attempt).parquet(sink_path)

    feed = read_feed(spark, feed_path, "ball_by_ball", max_files_per_trigger)
    return _run(feed.writeStream.foreachBatch(write), checkpoint, available_now)


# ---------------------------------------------------------------- batter tallies

def striker_totals(innings: DataFrame) -> DataFrame:
    """Balls, runs, fours and sixes of each striker in each innings, from its distinct balls."""
    runs = F.col("runs_scored")
    return innings.select("match_id", "innings_no", F.inline("balls")).groupBy("match_id", "innings_no", "striker").agg(
        F.count(F.lit(1)).alias("balls_faced"),
        F.sum(runs).cast("bigint").alias("runs"),
        F.sum(F.when(runs == 4, 1).otherwise(0)).cast("bigint").alias("fours"),
        F.sum(F.when(runs == 6, 1).otherwise(0)).cast("bigint").alias("sixes"))


def start_batter_tally(spark: SparkSession, feed_path: str, changelog_path: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running balls, runs, fours and sixes per striker and innings, each delivery counted once."""
    prefer_disk_state(spark)
    feed = read_feed(spark, feed_path, "ball_by_ball", max_files_per_trigger)
    balls = F.collect_set(F.struct("over_id", "ball_id", "striker", "runs_scored")).alias("balls")
    write = _changelog_writer(changelog_path)
    writer = feed.groupBy("match_id", "innings_no").agg(balls).writeStream.outputMode("update").foreachBatch(
        lambda innings, batch_id: write(striker_totals(innings), batch_id))
    return _run(writer, checkpoint, available_now)


# ---------------------------------------------------------------- innings scoreboard

SCOREBOARD = ["match_id", "innings_no", "balls", "bat_runs", "extras", "total_runs", "wickets", "last_bowled_at"]


def _events(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None) -> DataFrame:
    """The three delivery-grain streams as one stream of events on the delivery key."""
    balls = read_feed(spark, feed_path, "ball_by_ball", max_files_per_trigger).select(
        *KEY, F.lit("ball").alias("event"), F.lit(None).cast("string").alias("extra_type"),
        F.col("runs_scored").alias("runs"), "bowled_at")
    extras = read_feed(spark, feed_path, "extra_runs", max_files_per_trigger).select(
        *KEY, F.lit("extra").alias("event"), "extra_type", F.col("extra_runs").alias("runs"),
        F.lit(None).cast("timestamp").alias("bowled_at"))
    wickets = read_feed(spark, feed_path, "wicket_taken", max_files_per_trigger).select(
        *KEY, F.lit("wicket").alias("event"), F.lit(None).cast("string").alias("extra_type"),
        F.lit(0).alias("runs"), F.lit(None).cast("timestamp").alias("bowled_at"))
    return balls.unionByName(extras).unionByName(wickets)


def innings_scores(events: DataFrame) -> DataFrame:
    """The score of each innings from its distinct events, which the rules of the game bound.

    Keeping events rather than sums recognises repeats whenever they arrive, and counts extras
    and dismissals that come before their ball once that shows up. An innings without a ball has
    no score.
    """
    event = F.struct(F.struct("over_id", "ball_id").alias("place"), "event", "extra_type", "runs", "bowled_at")
    innings = events.groupBy("match_id", "innings_no").agg(F.collect_set(event).alias("events"))
    innings = innings.withColumn("bowled", F.filter("events", lambda e: e["event"] == "ball"))
    innings = innings.withColumn("places", F.transform("bowled", lambda e: e["place"]))

    def on_a_ball(kind: str) -> Column:
        return F.filter("events", lambda e: (e["event"] == kind) & F.array_contains("places", e["place"]))

    def runs(found: Column) -> Column:
        return F.aggregate(found, F.lit(0).cast("bigint"), lambda total, e: total + F.coalesce(e["runs"], F.lit(0)))

    scored = innings.filter(F.size("bowled") > 0).select(
        "match_id", "innings_no", F.size("bowled").cast("bigint").alias("balls"), runs(F.col("bowled")).alias("bat_runs"),
        runs(on_a_ball("extra")).alias("extras"), F.size(on_a_ball("wicket")).cast("bigint").alias("wickets"),
        F.array_max(F.transform("bowled", lambda e: e["bowled_at"])).alias("last_bowled_at"))
    return scored.withColumn("total_runs", F.col("bat_runs") + F.col("extras")).select(*SCOREBOARD)


def start_innings_scoreboard(spark: SparkSession, feed_path: str, changelog_path: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a running score per match innings from the three delivery-grain streams."""
    prefer_disk_state(spark)
    events = _events(spark, feed_path, max_files_per_trigger)
    writer = innings_scores(events).writeStream.outputMode("update").foreachBatch(_changelog_writer(changelog_path))
    return _run(writer, checkpoint, available_now)


def final_scoreboard(spark: SparkSession, changelog_path: str) -> DataFrame:
    return latest_rows(spark, changelog_path, ["match_id", "innings_no"]).select(*SCOREBOARD)


def final_batter_tally(spark: SparkSession, changelog_path: str) -> DataFrame:
    latest = latest_rows(spark, changelog_path, ["match_id", "innings_no", "striker"])
    return latest.groupBy("striker").agg(*[F.sum(c).alias(c) for c in ("balls_faced", "runs", "fours", "sixes")])


# Check SQL: what each stream's final result equals once the whole feed has been read.
DELIVERY_FEED_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM ball_by_ball"

LIVE_BATTER_TALLY_SQL = """
SELECT striker, count(*) AS balls_faced, CAST(sum(runs_scored) AS BIGINT) AS runs,
       count(*) FILTER (WHERE runs_scored = 4) AS fours, count(*) FILTER (WHERE runs_scored = 6) AS sixes
FROM (SELECT DISTINCT * FROM ball_by_ball) GROUP BY striker
"""

LIVE_INNINGS_SCOREBOARD_SQL = """
WITH bb AS (SELECT DISTINCT * FROM ball_by_ball),
er AS (SELECT match_id, innings_no, over_id, ball_id, sum(extra_runs) AS e
       FROM (SELECT DISTINCT * FROM extra_runs) GROUP BY ALL),
wk AS (SELECT DISTINCT match_id, innings_no, over_id, ball_id FROM wicket_taken)
SELECT b.match_id, b.innings_no, count(*) AS balls, CAST(sum(b.runs_scored) AS BIGINT) AS bat_runs,
       CAST(coalesce(sum(er.e), 0) AS BIGINT) AS extras,
       CAST(sum(b.runs_scored) + coalesce(sum(er.e), 0) AS BIGINT) AS total_runs,
       count(wk.match_id) AS wickets, max(b.bowled_at) AS last_bowled_at
FROM bb b LEFT JOIN er USING (match_id, innings_no, over_id, ball_id)
LEFT JOIN wk USING (match_id, innings_no, over_id, ball_id)
GROUP BY b.match_id, b.innings_no
"""
