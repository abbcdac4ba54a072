import pytest
from pyspark.sql import functions as F

from ludex.plans import ratings as rt
from ludex.sources.conform import conform_reviews
from ludex.sources.store import Store
from ludex.streaming import reviews as sr
from ludex.streaming import runner
from ludex.streaming import searches as ss
from tests.compare import assert_same


def _split_source(spark, df, folder, parts=3):
    """Write ``df`` as several files, which streams can take one by one."""
    df.repartition(parts).write.parquet(folder)
    return folder


@pytest.fixture(scope="module")
def feed(spark, sf001, tmp_path_factory):
    root = tmp_path_factory.mktemp("feed")
    s = Store(spark, sf001)
    return {"reviews": _split_source(spark, s.reviews, f"{root}/reviews"),
            "searches": _split_source(spark, s.searches, f"{root}/searches")}


def test_ingest_equals_batch_load_and_survives_restart(spark, sf001, feed, tmp_path):
    out = str(tmp_path)
    got = sr.ingest_reviews(spark, feed["reviews"], out, files_per_batch=1)
    again = sr.ingest_reviews(spark, feed["reviews"], out)      # restart: nothing new
    want = conform_reviews(Store(spark, sf001).reviews).valid
    assert got.count() == want.count() == again.count()
    assert got.exceptAll(want.select(got.columns)).count() == 0


def test_daily_counts_match_sql(spark, sf001, tmp_path):
    got = sr.review_counts_daily(spark, f"{sf001}/reviews.parquet", str(tmp_path))
    assert_same(got, sr.STREAM_REVIEW_COUNTS_DAILY_SQL, sf001)


def test_daily_counts_do_not_depend_on_batches(spark, sf001, feed, tmp_path):
    one = sr.review_counts_daily(spark, f"{sf001}/reviews.parquet", f"{tmp_path}/a")
    many = sr.review_counts_daily(spark, feed["reviews"], f"{tmp_path}/b", files_per_batch=1)
    assert one.exceptAll(many.select(one.columns)).count() == 0
    assert many.select(one.columns).exceptAll(one).count() == 0


def test_trending_matches_sql(spark, sf001, feed, tmp_path):
    got = sr.trending_games(spark, feed["reviews"], str(tmp_path), files_per_batch=1)
    assert_same(got, sr.STREAM_TRENDING_GAMES_SQL, sf001)


def test_search_counts_match_sql(spark, sf001, feed, tmp_path):
    got = ss.search_counts(spark, feed["searches"], str(tmp_path))
    assert_same(got, ss.STREAM_SEARCH_COUNTS_SQL, sf001)


@pytest.mark.parametrize("compact_after", [2, 20])
def test_ratings_refresh_equals_rebuild(spark, sf001, feed, tmp_path, compact_after):
    s = Store(spark, sf001)
    got = sr.ratings_refresh(spark, feed["reviews"], s.users, str(tmp_path), compact_after, files_per_batch=1)
    assert len(runner.published_batches(spark, f"{tmp_path}/pair_sums")) == 3
    want = rt.build_ratings(s.reviews, s.users)
    joined = want.join(got.withColumnRenamed("rating", "r2"), ["user_id", "game_id"], "full")
    assert joined.where(F.col("rating").isNull() | F.col("r2").isNull()).count() == 0
    assert joined.where(F.abs(F.col("rating") - F.col("r2")) > 1e-9).count() == 0


def test_only_new_extremes_rewrite_all_ratings(spark, sf001, tmp_path):
    s = Store(spark, sf001)
    src, out = f"{tmp_path}/src", f"{tmp_path}/out"

    def step(rows):
        rows.write.mode("append").parquet(src)
        got = sr.ratings_refresh(spark, src, s.users, out)
        want = rt.build_ratings(spark.read.parquet(src), s.users)
        joined = want.join(got.withColumnRenamed("rating", "r2"), ["user_id", "game_id"], "full")
        assert joined.where(~F.coalesce(F.abs(F.col("rating") - F.col("r2")) <= 1e-9, F.lit(False))).count() == 0
        return want.count()

    step(s.reviews)
    repeated = s.reviews.where("user_id IS NOT NULL AND game_id IS NOT NULL").limit(40).cache()
    total = step(repeated)  # known values only
    written = spark.read.parquet(runner.batch_dir(f"{out}/ratings", 1))
    assert written.count() == repeated.select("user_id", "game_id").distinct().count() < total
    assert runner._batch_ids(spark, f"{out}/ratings", "snapshot=") == [0]
    # A made-up vote count beyond all others.
    step(repeated.limit(1).withColumn("help_num", F.lit(1_000_000)))
    assert runner._batch_ids(spark, f"{out}/ratings", "snapshot=") == [0, 2]
    assert runner.published_batches(spark, f"{out}/ratings") == [1]


def test_streams_resume_after_new_files(spark, sf001, tmp_path):
    s = Store(spark, sf001)
    reviews = s.reviews.withColumn("_half", F.xxhash64("user_id", "game_id", "logged_at") % 2 == 0)
    src = f"{tmp_path}/src"
    reviews.where("_half").drop("_half").write.parquet(src)
    counts_dir, ratings_dir = f"{tmp_path}/counts", f"{tmp_path}/ratings"
    sr.review_counts_daily(spark, src, counts_dir)
    sr.ratings_refresh(spark, src, s.users, ratings_dir)
    reviews.where("not _half").drop("_half").write.mode("append").parquet(src)
    counts = sr.review_counts_daily(spark, src, counts_dir)
    assert_same(counts, sr.STREAM_REVIEW_COUNTS_DAILY_SQL, sf001)
    got = sr.ratings_refresh(spark, src, s.users, ratings_dir)
    want = rt.build_ratings(s.reviews, s.users)
    joined = want.join(got.withColumnRenamed("rating", "r2"), ["user_id", "game_id"], "full")
    assert joined.where(F.col("rating").isNull() | F.col("r2").isNull()).count() == 0
    assert joined.where(F.abs(F.col("rating") - F.col("r2")) > 1e-9).count() == 0


def test_compacted_outputs_read_the_same(spark, sf001, feed, tmp_path):
    s = Store(spark, sf001)
    src = f"{tmp_path}/src"
    half = F.xxhash64("query_id") % 2 == 0
    s.searches.where(half).repartition(3).write.parquet(src)
    out = f"{tmp_path}/out"
    ss.search_counts(spark, src, out, compact_after=1)
    assert runner._batch_ids(spark, f"{out}/per_user", "snapshot=")
    s.searches.where(~half).repartition(2).write.mode("append").parquet(src)
    got = ss.search_counts(spark, src, out, compact_after=1)
    assert_same(got, ss.STREAM_SEARCH_COUNTS_SQL, sf001)
    got = sr.review_counts_daily(spark, feed["reviews"], f"{tmp_path}/counts", compact_after=1)
    assert_same(got, sr.STREAM_REVIEW_COUNTS_DAILY_SQL, sf001)
