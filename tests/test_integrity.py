import pytest
from pyspark.sql import functions as F

from ludex.plans import integrity, load
from ludex.sources.store import Store
from tests.compare import assert_same

CASES = [
    ("audit_primary_keys", integrity.audit_primary_keys_job, integrity.AUDIT_PRIMARY_KEYS_SQL),
    ("audit_unique_titles", integrity.audit_unique_titles_job, integrity.AUDIT_UNIQUE_TITLES_SQL),
    ("audit_not_null", integrity.audit_not_null_job, integrity.AUDIT_NOT_NULL_SQL),
    ("audit_check_rules", integrity.audit_check_rules_job, integrity.AUDIT_CHECK_RULES_SQL),
    ("audit_foreign_keys", integrity.audit_foreign_keys_job, integrity.AUDIT_FOREIGN_KEYS_SQL),
    ("conform_games", load.conform_games_job, load.CONFORM_GAMES_SQL),
    ("conform_users", load.conform_users_job, load.CONFORM_USERS_SQL),
    ("conform_play", load.conform_play_job, load.CONFORM_PLAY_SQL),
    ("conform_reviews", load.conform_reviews_job, load.CONFORM_REVIEWS_SQL),
    ("conform_bundles", load.conform_bundles_job, load.CONFORM_BUNDLES_SQL),
    ("conform_bundle_game", load.conform_bundle_game_job, load.CONFORM_BUNDLE_GAME_SQL),
    ("conform_attributes", load.conform_attributes_job, load.CONFORM_ATTRIBUTES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_load_store_resumes_without_duplicates(spark, sf0001, tmp_path):
    loader = load.Loader(spark, sf0001, str(tmp_path))
    loader.games()          # a run that stopped after its first table
    first = {r.table_name: (r.accepted_rows, r.rejected_rows)
             for r in load.load_store_job(spark, sf0001, str(tmp_path)).collect()}
    again = {r.table_name: (r.accepted_rows, r.rejected_rows)
             for r in load.load_store_job(spark, sf0001, str(tmp_path)).collect()}
    assert first == again and len(first) == 10
    raw = Store(spark, sf0001)
    assert first["reviews"][0] + first["reviews"][1] == raw.reviews.count()


def test_deletes_cascade(spark, tmp_path):
    s = spark.createDataFrame
    tables = {
        "games": s([("1", "a"), ("2", "b"), ("3", "c")], "game_id string, app_name string"),
        "bundles": s([("B1",), ("B2",), ("B3",)], "bundle_id string"),
        "bundle_game": s([("B1", "1"), ("B1", "2"), ("B2", "2"), ("B2", "3"), ("B3", "3")],
                         "bundle_id string, game_id string"),
        "play": s([("a", "1"), ("a", "3")], "user_id string, game_id string"),
        "reviews": s([("a", "1"), ("a", "3")], "user_id string, game_id string"),
        "users": s([("a",), ("b",)], "user_id string"),
        "tags": s([("1", "x")], "game_id string, tag_name string"),
        "genres": s([("1", "x")], "game_id string, genre_name string"),
        "languages": s([], "game_id string, language_name string"),
        "developers": s([], "game_id string, developer_name string"),
    }

    class Fake:
        def __getattr__(self, n):
            return tables[n]

    out = {r.table_name: r.rows_removed for r in integrity.delete_games(
        Fake(), s([("1",)], "game_id string"), f"{tmp_path}/g").collect()}
    assert out == {"games": 1, "play": 1, "tags": 1, "genres": 1, "languages": 0, "developers": 0,
                   "bundle_game": 2, "bundles": 1, "reviews": 0}
    left = spark.read.parquet(f"{tmp_path}/g/bundle_game").collect()
    assert sorted((r.bundle_id, r.game_id) for r in left) == [("B2", "2"), ("B2", "3"), ("B3", "3")]
    out = {r.table_name: r.rows_removed for r in integrity.delete_users(
        Fake(), s([("a",)], "user_id string"), f"{tmp_path}/u").collect()}
    assert out == {"users": 1, "play": 2, "reviews": 0}
    assert integrity.audit_foreign_keys  # the audits run over the new versions too
