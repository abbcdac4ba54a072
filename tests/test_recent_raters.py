import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.plans import collaborative as cf, ratings as rt, recent_raters as rr
from ludex.sources.store import Store

LAST_FIT = dt.datetime(2026, 1, 1, tzinfo=dt.UTC)


def test_lists_of_new_raters_equal_the_direct_solution(spark, sf0001):
    model_dir = rr.save_model_until(spark, sf0001, LAST_FIT)
    s = Store(spark, sf0001)
    rows = rr.recommend_recent_raters(spark, model_dir, s.reviews, s.users, s.games, LAST_FIT).collect()
    run = cf.load_rating_model(spark, model_dir)
    names = {r.game_idx: r.game_id for r in run.games.collect()}
    games = {names[r.id]: np.array(r.features, float) for r in run.model.itemFactors.collect()}
    ranges = spark.read.parquet(f"{model_dir}/signal_ranges").first()
    rated = {}
    for r in rt.ratings_from_stats(rt.pair_signal_stats(s.reviews, s.users), ranges).collect():
        if r.game_id in games:
            rated.setdefault(r.user_id, []).append((games[r.game_id], r.rating))
    recent = {r.user_id for r in s.reviews.where(F.col("logged_at") > LAST_FIT).collect() if r.user_id and r.game_id}
    got = {}
    for r in sorted(rows, key=lambda r: r.rank):
        got.setdefault(r.user_id, []).append((r.game_id, r.score))
    assert got.keys() == recent & rated.keys()
    assert got.keys() - {r.user_id for r in run.users.collect()}
    order = sorted(games)
    vectors = np.stack([games[g] for g in order])
    for user, found in got.items():
        q, y = (np.array(x) for x in zip(*rated[user]))
        u = np.linalg.solve(q.T @ q + 0.01 * len(y) * np.eye(q.shape[1]), q.T @ y)
        scores = vectors @ u
        assert [s for _, s in found] == pytest.approx(sorted(scores, reverse=True)[:10], rel=1e-4, abs=1e-5)
        assert all(s == pytest.approx(scores[order.index(g)], rel=1e-4, abs=1e-5) for g, s in found)
