import pytest
from pyspark.sql import functions as F

from ludex.plans import ratings
from tests.compare import assert_same

CASES = [
    ("review_signals", ratings.review_signals_job, ratings.REVIEW_SIGNALS_SQL),
    ("review_signal_ranges", ratings.review_signal_ranges_job, ratings.REVIEW_SIGNAL_RANGES_SQL),
    ("review_row_ratings", ratings.review_row_ratings_job, ratings.REVIEW_ROW_RATINGS_SQL),
    ("build_ratings", ratings.build_ratings_job, ratings.BUILD_RATINGS_SQL),
    ("user_index", ratings.user_index_job, ratings.USER_INDEX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def _fixture(spark):
    users = spark.createDataFrame(
        [("a", 100, 0), ("b", 0, 0), ("idle", 9999, 50)],
        "user_id string, playtime_total_forever bigint, playtime_total_2week bigint")
    reviews = spark.createDataFrame(
        [("a", "10", "0", 0.0, 0, True), ("a", "10", "2", 1.0, 10, False),
         ("b", "20", None, 5.0, None, None), ("ghost", "20", "4", 0.5, 5, True),
         ("ghost", "30", None, None, None, None), (None, "10", None, None, 20, None)],
        "user_id string, game_id string, funny string, help_score double, help_num int, "
        "recommend boolean").withColumn("posted_time", F.lit(None).cast("date")) \
        .withColumn("help_score", F.col("help_score").cast("decimal(5,2)"))
    return reviews, users


def test_worked_example(spark):
    reviews, users = _fixture(spark)
    got = {(r.user_id, r.game_id): round(r.rating, 6)
           for r in ratings.build_ratings(reviews, users).collect()}
    assert got == {("a", "10"): 2.1, ("b", "20"): 1.0, ("ghost", "20"): 2.35, ("ghost", "30"): 0.0}


def test_funny_text_forms(spark):
    # Made-up vote texts covering the forms the feed carries.
    df = spark.createDataFrame([(" 3 ",), ("3 people",), ("",), ("NaN",), ("inf",), (None,),
                                ("1,204",), ("-",), ("12",), ("3d",)], "funny string")
    from ludex.functions.numbers import number_from_text
    got = [r[0] for r in df.select(number_from_text(F.col("funny"))).collect()]
    assert got == [3.0, None, None, None, None, None, None, None, 12.0, None]


def test_split_is_repeatable_and_complete(spark, sf001):
    r = ratings.build_ratings_job(spark, sf001)
    a = ratings.split_ratings(r)
    b = ratings.split_ratings(r.repartition(7))
    assert a.count() == r.count()
    diff = a.select("user_id", "game_id", "part").exceptAll(b.select("user_id", "game_id", "part"))
    assert diff.count() == 0
    share = a.where("part = 'train'").count() / a.count()
    assert 0.75 < share < 0.85


def test_pivot_unpivot_round_trip(spark, sf001):
    r = ratings.build_ratings_job(spark, sf001)
    games = [row.game_id for row in r.groupBy("game_id").count()
             .orderBy(F.desc("count"), "game_id").limit(5).collect()]
    back = ratings.unpivot_ratings(ratings.pivot_ratings(r, games), games)
    want = r.where(F.col("game_id").isin(games))
    assert back.exceptAll(want.select(back.columns)).count() == 0
    assert want.select(back.columns).exceptAll(back).count() == 0


def test_game_index_falls_back_for_non_numeric_ids(spark):
    r = spark.createDataFrame([("u", "007", 1.0), ("u", "7", 1.0), ("u", "x", 2.0)],
                              "user_id string, game_id string, rating double")
    got = {row.game_id: row.game_idx for row in ratings.game_index(r).collect()}
    assert got == {"007": 0, "7": 1, "x": 2}
    r2 = spark.createDataFrame([("u", "10", 1.0), ("u", "9", 1.0)],
                               "user_id string, game_id string, rating double")
    got = {row.game_id: row.game_idx for row in ratings.game_index(r2).collect()}
    assert got == {"10": 10, "9": 9}
