"""Approximate aggregates for the whole feed: cheap, one pass, bounded error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.sources.store import Store
from ludex.streaming.searches import search_term

# Relative standard deviation of the sketches: 1% keeps nearly every estimate
# within 5% of the true count.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Terms reported: those seen in at least this share of all searches.
TOP_TERM_SHARE = 0.001


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct reviewers per game (HyperLogLog sketches merged per game).

    A sketch starts as a short list and only reaches its full 2^size bytes with the
    reviewers of a popular game, so that tasks can hold very many games.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    # Hashed, as sketches skip empty strings.
    user = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return (reviews.where(F.col("game_id").isNotNull()).groupBy("game_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(user, size)).alias("reviewers")))


def approx_playtime_quantiles(play: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated p50, p90 and p99 of playtime per game (mergeable quantile summaries)."""
    q = F.percentile_approx("playtime_forever", [0.5, 0.9, 0.99], accuracy)
    return (play.where(F.col("playtime_forever").isNotNull()).groupBy("game_id")
            .agg(q.alias("q"))
            .select("game_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_search_terms(searches: DataFrame, share: float = TOP_TERM_SHARE) -> DataFrame:
    """Terms searched at least ``share`` of the time, with their counts.

    One aggregation pass with map-side combining: each task sends one partial
    count per term it saw, so the shuffle is bounded by the distinct terms,
    not the searches.  The counts are exact, which is within any error bound.
    """
    texts = searches.where(F.col("text").isNotNull())
    total = texts.agg(F.count("*")).scalar()
    counts = texts.groupBy(search_term(F.col("text")).alias("term")).agg(
        F.count("*").alias("searches"))
    return counts.where(F.col("searches") >= total * share)


def approx_distinct_reviewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_reviewers(Store(spark, tables_dir).reviews)


def approx_playtime_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_playtime_quantiles(Store(spark, tables_dir).play)


def approx_top_search_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_search_terms(Store(spark, tables_dir).searches)
