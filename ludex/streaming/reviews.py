"""Streams over the review feed: ingest, daily counts, hourly trends, ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.operators.topk import top_k_per_group
from ludex.plans import ratings as rt
from ludex.session import new_run_dir
from ludex.sources.conform import conform_reviews
from ludex.sources.sinks import publish
from ludex.sources.store import RAW_SCHEMAS, Store, table_path
from ludex.streaming.runner import (batch_dir, compact_changes, current_changes, latest_batch,
                                    read_batches, read_stream, run_until_caught_up, snapshot_dir)

LATE_AFTER_DAYS = 30
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

CONFORMED_REVIEWS = T.StructType([
    f if f.name != "help_score" else T.StructField("help_score", T.DecimalType(3, 2))
    for f in RAW_SCHEMAS["reviews"].fields])


def utc_hour(ts: F.Column) -> F.Column:
    """Start of the UTC hour of ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def is_late(posted_time: F.Column, logged_at: F.Column) -> F.Column:
    """Captured more than 30 days after the start of the posting day (UTC)."""
    limit = (F.unix_date(posted_time) + LATE_AFTER_DAYS).cast("long") * SECONDS_PER_DAY
    return F.unix_micros(logged_at) > limit * 1_000_000


def ingest_reviews(spark: SparkSession, source: str, out_dir: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Append valid review rows to the reviews table, quarantine the rest.

    Every input row is written once: each batch's output is published under
    its batch id, and a replayed batch finds it there.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        result = conform_reviews(batch)
        publish(result.quarantine, batch_dir(f"{out_dir}/quarantine", batch_id))
        publish(result.valid, batch_dir(f"{out_dir}/reviews", batch_id))
        result.release()

    run_until_caught_up(read_stream(spark, source, "reviews", files_per_batch), handle, f"{out_dir}/_checkpoint")
    return read_batches(spark, f"{out_dir}/reviews", CONFORMED_REVIEWS)


def _write_changes(out_root: str):
    """A batch handler that publishes the changed keys under the batch id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        publish(batch.withColumn("batch_id", F.lit(batch_id).cast("long")),
                batch_dir(out_root, batch_id))
    return handle


def review_counts_daily(spark: SparkSession, source: str, out_dir: str,
                        compact_after: int = 20, files_per_batch: int | None = None) -> DataFrame:
    """On-time, late and recommending rows per game and posting day.

    A running aggregation whose state Spark keeps in the checkpoint; in update
    mode each batch writes only the (game, day) rows it changed.  Late rows
    are counted, never dropped, so no watermark is set.
    """
    stream = read_stream(spark, source, "reviews", files_per_batch).where(F.col("game_id").isNotNull())
    late = is_late(F.col("posted_time"), F.col("logged_at"))
    counts = stream.groupBy("game_id", F.col("posted_time").alias("day")).agg(
        F.count(F.when(~late, 1)).alias("on_time"), F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(F.col("recommend"), 1)).alias("recommended"))
    run_until_caught_up(counts, _write_changes(f"{out_dir}/counts"), f"{out_dir}/_checkpoint",
                        "update")
    compact_changes(spark, f"{out_dir}/counts", ["game_id", "day"], COUNTS_SCHEMA, compact_after)
    return current_changes(spark, f"{out_dir}/counts", ["game_id", "day"], COUNTS_SCHEMA)


def trending_games(spark: SparkSession, source: str, out_dir: str, k: int = 5,
                   compact_after: int = 20, files_per_batch: int | None = None) -> DataFrame:
    """Per UTC hour of capture, the k games with the most captured reviews."""
    stream = read_stream(spark, source, "reviews", files_per_batch).where(F.col("game_id").isNotNull())
    counts = stream.groupBy(utc_hour(F.col("logged_at")).alias("hour"), "game_id").agg(
        F.count("*").alias("reviews"))
    run_until_caught_up(counts, _write_changes(f"{out_dir}/hourly"), f"{out_dir}/_checkpoint",
                        "update")
    compact_changes(spark, f"{out_dir}/hourly", ["hour", "game_id"], HOURLY_SCHEMA, compact_after)
    current = current_changes(spark, f"{out_dir}/hourly", ["hour", "game_id"], HOURLY_SCHEMA)
    top = top_k_per_group(current, ["hour"], [F.col("reviews").desc(), F.col("game_id").asc()], k)
    return top.select("hour", F.col("rank").cast("int"), "game_id", "reviews")


COUNTS_SCHEMA = T.StructType([
    T.StructField("game_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("on_time", T.LongType()), T.StructField("late", T.LongType()),
    T.StructField("recommended", T.LongType()), T.StructField("batch_id", T.LongType())])

HOURLY_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampType()), T.StructField("game_id", T.StringType()),
    T.StructField("reviews", T.LongType()), T.StructField("batch_id", T.LongType())])


# Per-pair sums of every signal: with them and the global ranges, a pair's
# rating is sum over signals of (sum - count * min) / (range * rows), so a new
# extreme value rescales every rating without re-reading old reviews.
def _pair_sums(signals: DataFrame) -> DataFrame:
    keyed = signals.where(F.col("user_id").isNotNull() & F.col("game_id").isNotNull())
    aggs = [F.count("*").alias("rows")]
    for s in rt.SIGNALS:
        aggs += [F.sum(s).alias(f"{s}__sum"), F.count(s).alias(f"{s}__n")]
    return keyed.groupBy("user_id", "game_id").agg(*aggs)


def _ranges(signals: DataFrame) -> DataFrame:
    aggs = []
    for s in rt.SIGNALS:
        aggs += [F.min(s).alias(f"{s}__min"), F.max(s).alias(f"{s}__max")]
    return signals.agg(*aggs)


def _merge_sums(a: DataFrame, b: DataFrame) -> DataFrame:
    aggs = [F.sum("rows").alias("rows")]
    for s in rt.SIGNALS:
        aggs += [F.sum(f"{s}__sum").alias(f"{s}__sum"), F.sum(f"{s}__n").alias(f"{s}__n")]
    return a.unionByName(b).groupBy("user_id", "game_id").agg(*aggs)


def _merge_ranges(a: DataFrame, b: DataFrame) -> DataFrame:
    aggs = []
    for s in rt.SIGNALS:
        aggs += [F.min(f"{s}__min").alias(f"{s}__min"), F.max(f"{s}__max").alias(f"{s}__max")]
    return a.unionByName(b).agg(*aggs)


def ratings_from_sums(sums: DataFrame, ranges: DataFrame) -> DataFrame:
    return rt.ratings_from_stats(sums, ranges.first())


def ratings_refresh(spark: SparkSession, source: str, users: DataFrame, out_dir: str,
                    compact_after: int = 20, files_per_batch: int | None = None) -> DataFrame:
    """Keep the ratings equal to a full rebuild over the reviews seen so far.

    State per batch: the signal sums of the pairs it changed and the global
    signal ranges, merged with what earlier batches published.  A new extreme
    value rescales every rating, so such a batch writes them all as a new
    snapshot; any other batch writes only the ratings of its own pairs.
    """
    keys, sums_root, ratings_root = ["user_id", "game_id"], f"{out_dir}/pair_sums", f"{out_dir}/ratings"
    ratings_schema = "user_id string, game_id string, rating double, batch_id long"

    def handle(batch: DataFrame, batch_id: int) -> None:
        signals = rt.review_signals(batch, users)
        new, ranges = _pair_sums(signals), _ranges(signals)
        schema = new.withColumn("batch_id", F.lit(batch_id).cast("long")).schema
        earlier = current_changes(spark, sums_root, keys, schema, before=batch_id)
        published = latest_batch(spark, f"{out_dir}/ranges", before=batch_id)
        known = None
        if published is not None:
            known = spark.read.parquet(published)
            new = _merge_sums(earlier.join(new.select(keys), keys, "left_semi"), new)
            ranges = _merge_ranges(known, ranges)
        changed = publish(new.withColumn("batch_id", F.lit(batch_id).cast("long")),
                          batch_dir(sums_root, batch_id)).drop("batch_id")
        ranges = publish(ranges, batch_dir(f"{out_dir}/ranges", batch_id))
        stale, place = changed, batch_dir(ratings_root, batch_id)
        if known is None or known.first() != ranges.first():
            stale = earlier.join(changed.select(keys), keys, "left_anti").unionByName(changed)
            place = snapshot_dir(ratings_root, batch_id)
        publish(ratings_from_sums(stale, ranges).withColumn("batch_id", F.lit(batch_id).cast("long")), place)
        compact_changes(spark, sums_root, keys, schema, compact_after)
        compact_changes(spark, ratings_root, keys, ratings_schema, compact_after)

    run_until_caught_up(read_stream(spark, source, "reviews", files_per_batch), handle,
                        f"{out_dir}/_checkpoint")
    return current_changes(spark, ratings_root, keys, ratings_schema)


def stream_ingest_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_reviews(spark, table_path(tables_dir, "reviews"),
                          new_run_dir(spark, "stream_ingest_reviews"))


def stream_review_counts_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_counts_daily(spark, table_path(tables_dir, "reviews"),
                               new_run_dir(spark, "stream_review_counts"))


def stream_trending_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trending_games(spark, table_path(tables_dir, "reviews"),
                          new_run_dir(spark, "stream_trending"))


def stream_ratings_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_refresh(spark, table_path(tables_dir, "reviews"),
                           Store(spark, tables_dir).users, new_run_dir(spark, "stream_ratings"))


STREAM_REVIEW_COUNTS_DAILY_SQL = """
SELECT game_id, posted_time AS day,
       count(*) FILTER (WHERE NOT (epoch(logged_at) > (epoch(posted_time::TIMESTAMP) + 30 * 86400))) AS on_time,
       count(*) FILTER (WHERE epoch(logged_at) > (epoch(posted_time::TIMESTAMP) + 30 * 86400)) AS late,
       count(*) FILTER (WHERE recommend) AS recommended
FROM reviews WHERE game_id IS NOT NULL GROUP BY game_id, posted_time
"""

STREAM_TRENDING_GAMES_SQL = """
WITH c AS (SELECT date_trunc('hour', logged_at) AS hour, game_id, count(*) AS reviews
           FROM reviews WHERE game_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY reviews DESC, game_id) AS rank FROM c)
SELECT hour, CAST(rank AS INTEGER) AS rank, game_id, reviews FROM r WHERE rank <= 5
"""
