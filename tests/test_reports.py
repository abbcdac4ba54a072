import pytest
from pyspark.sql import functions as F

from ludex.plans import bundles


def test_linked_groups_follow_chains(spark):
    bg = spark.createDataFrame([("b1", "3"), ("b1", "2"), ("b2", "2"), ("b2", "9"),
                                ("b3", "5"), ("b4", "7"), ("b4", "7")],
                               "bundle_id string, game_id string")
    got = {r.game_id: (r.group_id, r.group_size)
           for r in bundles.bundle_linked_groups(bg).collect()}
    assert got == {"2": ("2", 3), "3": ("2", 3), "9": ("2", 3), "5": ("5", 1), "7": ("7", 1)}


def test_ranking_also_played_games_gets_tasks_by_pairs(spark, monkeypatch):
    monkeypatch.setattr(bundles, "ROWS_PER_TASK", 50)
    play = spark.range(900).select(F.concat(F.lit("u"), (F.col("id") % 60).cast("string")).alias("user_id"),
                                   (F.col("id") * 7 % 101).cast("string").alias("game_id"))
    got = bundles.also_played(play)
    assert got.rdd.getNumPartitions() >= 60 * 15 * 14 // 2 // 50
    assert got.groupBy("game_id").count().where("count = 10").count() == 101


def test_ranking_bundles_gets_tasks_by_joined_rows(spark, monkeypatch):
    monkeypatch.setattr(bundles, "ROWS_PER_TASK", 50)
    # One game is in every bundle and rated by everyone.
    ratings = spark.range(100).select(F.col("id").cast("string").alias("user_id"), F.lit("g").alias("game_id"),
                                      F.lit(3.0).alias("rating"))
    members = spark.range(20).select(F.format_string("b%02d", "id").alias("bundle_id"), F.lit("g").alias("game_id"))
    got = bundles.recommend_bundles(ratings, members.select("bundle_id"), members)
    assert got.rdd.getNumPartitions() >= 100 * 20 // 50
    assert {tuple(r) for r in got.select("rank", "bundle_id", "score").distinct().collect()} == {
        (n + 1, f"b{n:02}", 3.0) for n in range(10)}
