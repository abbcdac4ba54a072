"""Hourly search counts from the search stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.functions.text import strip_ws
from ludex.session import new_run_dir
from ludex.sources.sinks import publish
from ludex.sources.store import table_path
from ludex.streaming.reviews import utc_hour
from ludex.streaming.runner import (batch_dir, compact_changes, current_changes, read_stream,
                                    run_until_caught_up)


def search_term(text: F.Column) -> F.Column:
    """Text without surrounding white space, lower-cased."""
    return F.lower(strip_ws(text))


def search_counts(spark: SparkSession, source: str, out_dir: str,
                  compact_after: int = 20) -> DataFrame:
    """Searches and distinct signed-in users per (hour, term).

    The stream keeps one running count per (hour, term, user) and, in update
    mode, writes the changed ones per batch; distinct users are counted from
    the current values, since streaming aggregation has no distinct count.
    Late searches land in their own hour: no watermark drops them.
    """
    stream = read_stream(spark, source, "searches").where(F.col("text").isNotNull())
    per_user = stream.groupBy(utc_hour(F.col("asked_at")).alias("hour"),
                              search_term(F.col("text")).alias("term"), "user_id").agg(
        F.count("*").alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish(batch.withColumn("batch_id", F.lit(batch_id).cast("long")),
                batch_dir(f"{out_dir}/per_user", batch_id))

    run_until_caught_up(per_user, handle, f"{out_dir}/_checkpoint", "update")
    keys = ["hour", "term", "user_id"]
    compact_changes(spark, f"{out_dir}/per_user", keys, PER_USER_SCHEMA, compact_after)
    current = current_changes(spark, f"{out_dir}/per_user", keys, PER_USER_SCHEMA)
    return current.groupBy("hour", "term").agg(F.sum("n").alias("searches"),
                                               F.count("user_id").alias("users"))


PER_USER_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampType()), T.StructField("term", T.StringType()),
    T.StructField("user_id", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("batch_id", T.LongType())])


def stream_search_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_counts(spark, table_path(tables_dir, "searches"),
                         new_run_dir(spark, "stream_search_counts"))


STREAM_SEARCH_COUNTS_SQL = """
SELECT date_trunc('hour', asked_at) AS hour, lower(regexp_replace(text, '^\\s+|\\s+$', '', 'g')) AS term,
       count(*) AS searches, count(DISTINCT user_id) AS users
FROM searches WHERE text IS NOT NULL GROUP BY 1, 2
"""
