import pytest
from pyspark.sql import Row

from ludex.plans import catalog
from tests.compare import assert_same

CASES = [
    ("popular_games", catalog.popular_games_job, catalog.POPULAR_GAMES_SQL),
    ("weighted_top_games", catalog.weighted_top_games_job, catalog.WEIGHTED_TOP_GAMES_SQL),
    ("discount_report", catalog.discount_report_job, catalog.DISCOUNT_REPORT_SQL),
    ("price_band_summary", catalog.price_band_summary_job, catalog.PRICE_BAND_SUMMARY_SQL),
    ("games_by_genre", catalog.games_by_genre_job, catalog.GAMES_BY_GENRE_SQL),
    ("game_attribute_rows", catalog.game_attribute_rows_job, catalog.GAME_ATTRIBUTE_ROWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_popular_order_puts_unrated_first(spark):
    games = spark.createDataFrame(
        [("1", 10000, 99, "a"), ("2", 10001, 90, "b"), ("3", 50000, None, "c"),
         ("4", 20000, 90, "d"), ("5", None, 100, "e"), ("6", 30000, 95, "f")],
        "game_id string, all_reviews bigint, all_rating int, app_name string")
    got = [r.game_id for r in catalog.popular_games(games).orderBy("rank").collect()]
    assert got == ["3", "6", "2", "4"]
    got = [r.game_id for r in
           catalog.popular_games(games, nulls_first=False).orderBy("rank").collect()]
    assert got == ["6", "2", "4", "3"]


def test_popular_ids_sort_as_strings(spark):
    games = spark.createDataFrame(
        [("9", 20000, 80, "x"), ("10", 20000, 80, "y")],
        "game_id string, all_reviews bigint, all_rating int, app_name string")
    rows = catalog.popular_games(games).orderBy("rank").collect()
    assert [r.game_id for r in rows] == ["10", "9"]
    assert rows[0] == Row(rank=1, game_id="10", app_name="y", all_rating=80)
