"""Scheduled end-to-end refresh of everything the front end serves.

Load and conform the raw tables, rebuild the ratings from the conformed
reviews, refit the model, rewrite the personal, popular and similar lists,
and only then swap the served version: a new pointer file, renamed into
place whole, names the folder of the current version, so readers never see
a mix of old and new tables.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.plans import catalog, collaborative, ratings
from ludex.plans.content import ContentModel
from ludex.plans.load import Loader
from ludex.session import new_run_dir
from ludex.sources.sinks import current_pointer, publish, swap_pointer

SERVED = ["popular_games", "personal_recommendations", "similar_games"]


def current_version(spark: SparkSession, serve_root: str) -> str | None:
    return current_pointer(spark, f"{serve_root.rstrip('/')}/pointers")


def served_table(spark: SparkSession, serve_root: str, name: str) -> DataFrame:
    """A table of the version currently served."""
    return spark.read.parquet(f"{current_version(spark, serve_root)}/{name}")


def catalogue_refresh(spark: SparkSession, tables_dir: str, serve_root: str) -> DataFrame:
    """Rebuild every served table into a new version, then make it current.

    Returns one row per served table with its row count and the version.
    """
    stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    version = f"{serve_root.rstrip('/')}/versions/{stamp}"
    loader = Loader(spark, tables_dir, f"{version}/store")
    loader.load_all()
    games = loader.table("games")

    def model_lists() -> None:
        rated = publish(ratings.build_ratings(loader.table("reviews"), loader.table("users")),
                        f"{version}/model/ratings")
        run = collaborative.fit_from_ratings(rated, f"{version}/model")
        publish(collaborative.personal_recommendations(run, games),
                f"{version}/personal_recommendations")

    def catalogue_lists() -> None:
        publish(catalog.popular_games(games).coalesce(1), f"{version}/popular_games")
        content = ContentModel(games, loader.table("tags"), loader.table("genres"),
                               loader.table("languages"), loader.table("developers"))
        publish(content.similar(), f"{version}/similar_games")

    # The neighbour and popular lists do not depend on the model: build both
    # branches as concurrent jobs, and switch readers only when both are done.
    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(model_lists), pool.submit(catalogue_lists)]:
            done.result()
    swap_pointer(spark, f"{serve_root.rstrip('/')}/pointers", stamp, version)
    summary = None
    for name in SERVED:
        one = spark.read.parquet(f"{version}/{name}").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(version).alias("version"))
        summary = one if summary is None else summary.unionByName(one)
    return summary


def catalogue_refresh_job(spark: SparkSession, tables_dir: str,
                          serve_root: str | None = None) -> DataFrame:
    return catalogue_refresh(spark, tables_dir, serve_root or new_run_dir(spark, "serving"))
