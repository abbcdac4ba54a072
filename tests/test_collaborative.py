import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.plans import collaborative as cf
from ludex.sources.sinks import publish


@pytest.fixture(scope="module")
def run(spark, sf001):
    return cf.train_rating_model(spark, sf001)


def _factors(run):
    f = cf.model_factors(run).toPandas()
    users = {r.id: np.array(r.factors, dtype=np.float64) for r in f.itertuples() if r.kind == "user"}
    games = {r.id: np.array(r.factors, dtype=np.float64) for r in f.itertuples() if r.kind == "game"}
    return users, games


def _plain_lists(owners, items, skip=(), k=10):
    names = sorted(items)
    vectors = np.stack([items[n] for n in names])
    lists = {}
    for owner, vector in owners.items():
        scores = (vectors @ vector).astype(np.float32)
        free = [i for i in np.lexsort((np.arange(len(names)), -scores)) if (owner, names[i]) not in skip]
        lists[owner] = [(names[i], float(scores[i])) for i in free[:k]]
    return lists


def _assert_lists(rows, owner, item, want):
    got = {}
    for r in rows.orderBy(owner, "rank").collect():
        got.setdefault(r[owner], []).append((r["rank"], r[item], r["score"]))
    assert got.keys() == {o for o, found in want.items() if found}
    for name, found in got.items():
        assert [r for r, *_ in found] == list(range(1, len(want[name]) + 1))
        assert [i for _, i, _ in found] == [i for i, _ in want[name]]
        assert [s for *_, s in found] == pytest.approx([s for _, s in want[name]], rel=1e-5, abs=1e-7)


def test_lists_of_all_users_are_the_true_top_k(spark, run, sf001):
    from ludex.sources.store import Store
    users, games = _factors(run)
    _assert_lists(cf.personal_recommendations(run, Store(spark, sf001).games), "user_id", "game_id",
                  _plain_lists(users, games))
    rated = {(r.user_id, r.game_id) for r in run.ratings.collect()}
    _assert_lists(cf.fresh_recommendations(run), "user_id", "game_id", _plain_lists(users, games, rated))


def test_lists_of_players_are_the_true_top_k(run):
    users, games = _factors(run)
    _assert_lists(cf.recommend_players_for_games(run), "game_id", "user_id", _plain_lists(games, users))


def test_numeric_ids_tie_as_strings(spark, tmp_path):
    # Made-up ratings: one user rated everything 0, so that all predicted scores are equal.
    rows = [(f"u{u}", str(g), 0.0 if u == 0 else float((u * g) % 6)) for u in range(12) for g in (
        1, 2, 3, 10, 11, 20, 100, 1000, 1001, 30, 40, 5)]
    ratings = publish(spark.createDataFrame(rows, "user_id string, game_id string, rating double"),
                      f"{tmp_path}/ratings")
    fitted = cf.fit_from_ratings(ratings, str(tmp_path), train_share=1.0)
    lists = cf.personal_lists(fitted).where("user_id = 'u0'").orderBy("rank").collect()
    assert [r.game_id for r in lists] == sorted({g for _, g, _ in rows})[:10]


def test_stored_lists_are_looked_up_for_searchers(spark):
    stored = spark.createDataFrame([("a", 1, "g", "G", 2.0), ("b", 1, "g", "G", 1.0)],
                                   "user_id string, rank int, game_id string, app_name string, score float")
    searches = spark.createDataFrame([("a",), ("a",), (None,), ("x",)], "user_id string")
    assert [tuple(r) for r in cf.recommendations_lookup(searches, stored).collect()] == [("a", 1, "g", "G", 2.0)]


def test_held_out_rows_and_evaluation(spark, run):
    pred = cf.predict_held_out(run)
    test = run.split.where("part = 'test'")
    assert pred.count() <= test.count()
    assert pred.join(test, ["user_id", "game_id"], "left_anti").count() == 0
    ev = cf.evaluate(pred, run.split).first()
    assert ev.n_rows == pred.count()


def test_planted_tastes_are_recovered(spark, tmp_path):
    rows = []
    for u in range(200):
        for g in range(40):
            if hash((u * 7919 + g * 104729) % 1000003) % 2 == 0:
                rows.append((f"u{u:03d}", str(1000 + g), 5.0 if (u < 100) == (g < 20) else 1.0))
    ratings = publish(spark.createDataFrame(rows, "user_id string, game_id string, rating double"),
                      f"{tmp_path}/ratings")
    run = cf.fit_from_ratings(ratings, str(tmp_path))
    ev = cf.evaluate(cf.predict_held_out(run), run.split).first()
    assert ev.rmse < ev.baseline_rmse
    recs = cf.personal_lists(run).toPandas()
    own = recs.apply(lambda r: (r.user_id < "u100") == (int(r.game_id) < 1020), axis=1)
    assert own.mean() > 0.8


def test_game_feed_gives_everyone_a_list(spark):
    searches = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "user_id string")
    personal = spark.createDataFrame([("a", 1, "g1"), ("a", 2, "g2")],
                                     "user_id string, rank int, game_id string")
    popular = spark.createDataFrame([(1, "p1"), (2, "p2"), (3, "p3")], "rank int, game_id string")
    got = sorted(cf.game_feed(searches, personal, popular).collect(),
                 key=lambda r: (r.user_id is None, r.user_id or "", r.rank))
    assert [(r.user_id, r.rank, r.game_id, r.source) for r in got] == [
        ("a", 1, "g1", "personal"), ("a", 2, "g2", "personal"),
        ("b", 1, "p1", "popular"), ("b", 2, "p2", "popular"), ("b", 3, "p3", "popular"),
        (None, 1, "p1", "popular"), (None, 2, "p2", "popular"), (None, 3, "p3", "popular")]


def test_playtime_model_recovers_groups(spark):
    import random
    rng = random.Random(7)
    rows = []
    for u in range(200):
        for g in range(60):
            same = (u < 100) == (g < 30)
            x = rng.random()
            if (same and x < 1 / 3) or (not same and x < 1 / 9):
                rows.append((f"u{u:03d}", f"{1000 + g}", 600 + (u * g) % 500 if same else 5, 0))
    play = spark.createDataFrame(rows, "user_id string, game_id string, playtime_forever bigint, "
                                       "playtime_2week bigint")
    recs = cf.playtime_recommendations(play).toPandas()
    owned = set((u, g) for u, g, _, _ in rows)
    assert not any((u, g) in owned for u, g in zip(recs.user_id, recs.game_id))
    own = recs.apply(lambda r: (r.user_id < "u100") == (int(r.game_id) < 1030), axis=1)
    assert own.mean() > 0.7
