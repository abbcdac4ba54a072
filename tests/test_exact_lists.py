"""Lists and draws that must be exact where scores tie or the catalogue is short."""

import datetime as dt

from pyspark.sql import functions as F

from ludex.operators.components import connected_components
from ludex.plans import collaborative
from ludex.streaming.reviews import is_late


def test_ties_are_resolved_for_all_users(spark, sf0001):
    run = collaborative.train_rating_model(spark, sf0001)
    games = {r.id: r.features for r in run.model.itemFactors.collect()}
    names = {r.game_idx: r.game_id for r in run.games.collect()}
    users = {r.user_id: r.user_idx for r in run.users.collect()}
    zero = {r.id for r in run.model.userFactors.collect() if not any(r.features)}
    rated = {}
    for r in run.ratings.collect():
        rated.setdefault(r.user_id, set()).add(r.game_id)
    every = sorted(names[i] for i in games)
    for rows, skip in ((collaborative.personal_lists(run), False),
                       (collaborative.fresh_recommendations(run), True)):
        lists = {}
        for r in rows.orderBy("user_id", "rank").collect():
            lists.setdefault(r.user_id, []).append((r.game_id, r.score))
        factors = {r.id for r in run.model.userFactors.collect()}
        assert lists.keys() == {u for u, i in users.items() if i in factors}
        for user, got in lists.items():
            free = [g for g in every if not (skip and g in rated[user])]
            assert len(got) == min(10, len(free))
            assert got == sorted(got, key=lambda x: (-x[1], x[0]))
            if users[user] in zero:
                assert [g for g, _ in got] == free[:10]


def test_long_chain_is_one_group(spark):
    chain = spark.range(300).select("id", F.explode(F.array("id", F.col("id") + 1)).alias("game"))
    groups = connected_components(chain, "id", "game")
    assert groups.count() == 301 and groups.select("component").distinct().collect()[0][0] == 0
    assert groups.select("component").distinct().count() == 1


def test_half_a_second_past_thirty_days_is_late(spark):
    day = dt.date(2026, 1, 1)
    rows = [(day, dt.datetime(2026, 1, 31)), (day, dt.datetime(2026, 1, 31, 0, 0, 0, 500_000))]
    df = spark.createDataFrame(rows, "posted date, logged timestamp")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    shown = df.select(is_late(F.col("posted"), F.to_timestamp(F.date_format("logged", "yyyy-MM-dd HH:mm:ss.SSS"))))
    assert [r[0] for r in shown.collect()] == [False, True]
