"""Personal lists that include ratings made after the model was fitted.

The game factors of a saved model stay fixed.  A user's own factors are then
the solution of a small least-squares problem over the games the user rated,
so that new users and new ratings get a list without another fit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators.products import highest_products
from ludex.plans import catalog, collaborative as cf, ratings as rt
from ludex.session import new_run_dir, reliable_checkpoint
from ludex.sources.sinks import publish
from ludex.sources.store import Store


def save_model_until(spark: SparkSession, tables_dir: str, until: dt.datetime,
                     out_dir: str | None = None) -> str:
    """Fit on the reviews logged up to ``until``; save the model, its dictionaries and the signal ranges."""
    out_dir = out_dir or new_run_dir(spark, "rating_model")
    s = Store(spark, tables_dir)
    stats = reliable_checkpoint(rt.pair_signal_stats(s.reviews.where(F.col("logged_at") <= until), s.users))
    ranges = publish(rt.stats_bounds(stats), f"{out_dir}/signal_ranges")
    ratings = publish(rt.ratings_from_stats(stats, ranges.first()), f"{out_dir}/ratings")
    cf.fit_from_ratings(ratings, out_dir)
    return out_dir


def fold_in(ratings: DataFrame, game_factors: DataFrame, reg_param: float = cf.REG_PARAM) -> DataFrame:
    """(user_id, features): the factors that fit each user's ratings best with fixed game factors.

    They minimise the squared errors plus ``reg_param`` x ratings x squared length.  The
    sums of the normal equations are plain aggregates, so a user with very many
    ratings is reduced before the shuffle; only the sums reach the solver.
    """
    known = ratings.join(game_factors.select("game_id", F.col("features").cast("array<double>").alias("q")), "game_id")
    first = game_factors.select(F.size("features")).first()
    rank = first[0] if first else 1
    sums = known.groupBy("user_id").agg(
        F.count("*").alias("n"),
        F.array(*(F.sum(F.col("q")[i] * F.col("q")[j]) for i in range(rank) for j in range(i, rank))).alias("squares"),
        F.array(*(F.sum(F.col("q")[i] * F.col("rating")) for i in range(rank))).alias("targets"))
    above = np.triu_indices(rank)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = np.zeros((batch.num_rows, rank, rank))
            matrix[:, above[0], above[1]] = matrix[:, above[1], above[0]] = np.array(batch.column(2).to_pylist())
            matrix += reg_param * batch.column(1).to_numpy()[:, None, None] * np.eye(rank)
            found = np.linalg.solve(matrix, np.array(batch.column(3).to_pylist())[:, :, None])[:, :, 0]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(found), pa.list_(pa.float64()))], names=["user_id", "features"])

    return sums.mapInArrow(solve, "user_id string, features array<double>")


def recommend_recent_raters(spark: SparkSession, model_dir: str, reviews: DataFrame, users: DataFrame,
                            games: DataFrame, since: dt.datetime, k: int = cf.TOP_K) -> DataFrame:
    """Lists of everyone with a review logged after ``since``, from the model saved in ``model_dir``.

    All their reviews count, scaled by the saved signal ranges.  Raters of none of
    the model's games get no rows; already rated games are listed too.
    """
    run = cf.load_rating_model(spark, model_dir)
    raters = reviews.where((F.col("logged_at") > since) & F.col("game_id").isNotNull()).select("user_id").distinct()
    stats = rt.pair_signal_stats(reviews.join(raters, "user_id", "left_semi"), users)
    ratings = rt.ratings_from_stats(stats, spark.read.parquet(f"{model_dir}/signal_ranges").first())
    factors = cf.named_factors(run.model.itemFactors, run.games, "game_idx", "game_id", "game_id")
    raters = fold_in(ratings, factors).withColumnRenamed("user_id", "owner")
    lists = highest_products(raters, factors.withColumnRenamed("game_id", "item"), k)
    return lists.withColumnsRenamed({"owner": "user_id", "item": "game_id"}).join(
        catalog.game_titles(games), "game_id", "left").select("user_id", "rank", "game_id", "app_name", "score")
