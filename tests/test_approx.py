import math

from pyspark.sql import functions as F

from ludex.plans import approx
from ludex.sources.store import Store


def test_distinct_reviewers_within_bounds(spark, sf001):
    reviews = Store(spark, sf001).reviews
    est = approx.approx_distinct_reviewers(reviews)
    exact = reviews.where("game_id is not null").groupBy("game_id").agg(
        F.countDistinct("user_id").alias("exact"))
    j = est.join(exact, "game_id", "full").toPandas()
    assert j.isna().sum().sum() == 0
    err = (j.reviewers - j.exact).abs() / j.exact.clip(lower=1)
    assert (err <= 0.05).mean() >= 0.95 and err.max() <= 0.15


def test_games_with_few_reviewers_take_little_memory(spark):
    reviews = spark.range(40_000).select(F.col("id").cast("string").alias("game_id"),
                                         F.when(F.col("id") % 3 > 0, F.lit("")).alias("user_id"))
    est = approx.approx_distinct_reviewers(reviews)
    assert est.groupBy("reviewers").count().sort("reviewers").collect() == [(0, 13_334), (1, 26_666)]
    # A fixed buffer for every game would be listed word by word.
    assert len(est._jdf.queryExecution().executedPlan().toString()) < 10_000
    assert "hll_sketch_agg" in est._jdf.queryExecution().executedPlan().toString()


def test_quantiles_are_values_of_the_right_rank(spark, sf001):
    play = Store(spark, sf001).play
    got = {r.game_id: r for r in approx.approx_playtime_quantiles(play).collect()}
    vals = play.where("playtime_forever is not null").groupBy("game_id").agg(
        F.sort_array(F.collect_list("playtime_forever")).alias("v")).collect()
    assert len(vals) == len(got)
    for row in vals:
        v, n = row.v, len(row.v)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            x = getattr(got[row.game_id], name)
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_top_terms_bounds(spark, sf001):
    s = Store(spark, sf001).searches
    got = {r.term: r.searches for r in approx.approx_top_search_terms(s).collect()}
    texts = s.where("text is not null")
    n = texts.count()
    exact = {r.t: r.c for r in texts.groupBy(
        F.lower(F.regexp_replace("text", r"^\s+|\s+$", "")).alias("t")).agg(
        F.count("*").alias("c")).collect()}
    for t, c in exact.items():
        if c >= 0.001 * n:
            assert t in got and abs(got[t] - c) <= 0.0005 * n
        if c < 0.0005 * n:
            assert t not in got
    assert math.isclose(sum(exact.values()), n)
