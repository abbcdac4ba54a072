"""Ratings derived from review signals: the input of the collaborative model.

Six signals per review row - funny votes (stored as text), the helpful share,
the helpful vote count, the recommend flag and the reviewer's two playtime
totals - are min-max scaled over all review rows and summed into a row
rating in [0, 6]; repeats of a (user, game) pair are averaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.numbers import number_from_text, unit_hash
from ludex.operators.indexing import dense_index
from ludex.session import new_run_dir, reliable_checkpoint
from ludex.sources.sinks import publish, register_view
from ludex.sources.store import Store

SIGNALS = ["funny", "help_score", "help_num", "recommend",
           "playtime_total_2week", "playtime_total_forever"]
# The signals that belong to the reviewer, not to the review.
PLAYER_SIGNALS = SIGNALS[4:]
SPLIT_SEED = 42
TRAIN_SHARE = 0.8


def vote_signals() -> list[F.Column]:
    """The four signals a review row holds itself, as doubles."""
    return [number_from_text(F.col("funny")).alias("funny"),
            F.col("help_score").cast("double").alias("help_score"),
            F.col("help_num").cast("double").alias("help_num"),
            F.col("recommend").cast("int").cast("double").alias("recommend")]


def review_signals(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """One row per review row (repeats and NULL ids kept) with six double signals."""
    players = users.select("user_id", "playtime_total_2week", "playtime_total_forever")
    joined = reviews.join(players, "user_id", "left")
    return joined.select(
        "user_id", "game_id", "posted_time", *vote_signals(),
        F.col("playtime_total_2week").cast("double").alias("playtime_total_2week"),
        F.col("playtime_total_forever").cast("double").alias("playtime_total_forever"))


def signal_ranges(signals: DataFrame) -> DataFrame:
    """Minimum, maximum and present-row count of each signal, one row per signal."""
    aggs = []
    for s in SIGNALS:
        aggs += [F.min(s).alias(f"{s}__min"), F.max(s).alias(f"{s}__max"),
                 F.count(s).alias(f"{s}__n")]
    wide = signals.agg(*aggs)
    stacked = ", ".join(f"'{s}', `{s}__min`, `{s}__max`, `{s}__n`" for s in SIGNALS)
    return wide.selectExpr(
        f"stack({len(SIGNALS)}, {stacked}) AS (signal, min_value, max_value, present_rows)")


def row_ratings(signals: DataFrame) -> DataFrame:
    """Adds ``row_rating``: the sum of the present min-max scaled signals.

    The twelve bounds come from one aggregation pass (partial min/max per
    task, one row at the end) and enter the row expression as constants.
    """
    extremes = signals.agg(*[f(s).alias(f"{s}__{f.__name__}")
                             for s in SIGNALS for f in (F.min, F.max)]).first()
    scaled = []
    for s in SIGNALS:
        lo, hi = extremes[f"{s}__min"], extremes[f"{s}__max"]
        if lo is None or hi is None or not hi > lo:
            continue
        part = (F.col(s) - F.lit(lo)) / F.lit(hi - lo)
        scaled.append(F.coalesce(part, F.lit(0.0)))
    total = F.lit(0.0)
    for part in scaled:
        total = total + part
    return signals.withColumn("row_rating", total)


def ratings_from_rows(rated_rows: DataFrame) -> DataFrame:
    """Drop rows with a NULL id and average the row ratings of each pair."""
    return (rated_rows.where(F.col("user_id").isNotNull() & F.col("game_id").isNotNull())
            .groupBy("user_id", "game_id")
            .agg(F.avg("row_rating").alias("rating")))


def pair_signal_stats(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Per (user_id, game_id) - NULL ids included - the row count and, per
    signal, the sum, count, minimum and maximum of its present values.

    Reviews are reduced to pairs before they meet ``users``.  The join then has
    plain shuffles on both sides, so that a user with very many pairs can be
    split.  A reviewer's playtimes are the same in all of a pair's rows.
    """
    aggs = [F.count("*").alias("rows")]
    for s in SIGNALS[:4]:
        aggs += [F.sum(s).alias(f"{s}__sum"), F.count(s).alias(f"{s}__n"),
                 F.min(s).alias(f"{s}__min"), F.max(s).alias(f"{s}__max")]
    pairs = reviews.select("user_id", "game_id", *vote_signals()).groupBy("user_id", "game_id").agg(*aggs)
    players = users.select("user_id", *[F.col(s).cast("double").alias(s) for s in PLAYER_SIGNALS])
    stats = pairs.join(players, "user_id", "left")
    for s in PLAYER_SIGNALS:
        stats = stats.withColumns({
            f"{s}__sum": F.col(s) * F.col("rows"),
            f"{s}__n": F.when(F.col(s).isNotNull(), F.col("rows")).otherwise(0),
            f"{s}__min": F.col(s), f"{s}__max": F.col(s)})
    return stats.drop(*PLAYER_SIGNALS)


def ratings_from_stats(stats: DataFrame, bounds) -> DataFrame:
    """Pair ratings from per-pair signal sums and the global bounds.

    The mean over a pair's rows of the summed scaled signals equals, per
    signal, (sum - count x min) / ((max - min) x rows), so the rows need not
    be scaled one by one.
    """
    total = F.lit(0.0)
    for s in SIGNALS:
        lo, hi = bounds[f"{s}__min"], bounds[f"{s}__max"]
        if lo is None or hi is None or not hi > lo:
            continue
        part = F.when(F.col(f"{s}__n") > 0,
                      (F.col(f"{s}__sum") - F.col(f"{s}__n") * F.lit(lo)) / F.lit(hi - lo))
        total = total + F.coalesce(part, F.lit(0.0))
    keyed = stats.where(F.col("user_id").isNotNull() & F.col("game_id").isNotNull())
    return keyed.select("user_id", "game_id", (total / F.col("rows")).alias("rating"))


def build_ratings(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """One rating per (user, game) from a single pass over reviews.

    The review rows are reduced to per-pair statistics in one aggregation
    (map-side partial sums, so a hot game or user is combined before the
    shuffle); the global bounds come from that much smaller table, and the
    ratings from the statistics.  The statistics are checkpointed because
    both steps read them.
    """
    stats = reliable_checkpoint(pair_signal_stats(reviews, users))
    return ratings_from_stats(stats, stats_bounds(stats).first())


def stats_bounds(stats: DataFrame) -> DataFrame:
    """One row with the minimum and maximum of every signal."""
    return stats.agg(*[F.min(f"{s}__min").alias(f"{s}__min") for s in SIGNALS],
                     *[F.max(f"{s}__max").alias(f"{s}__max") for s in SIGNALS])


def build_ratings_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the ratings and persist them for the model jobs."""
    out_dir = out_dir or new_run_dir(spark, "ratings")
    s = Store(spark, tables_dir)
    return publish(build_ratings(s.reviews, s.users), f"{out_dir}/ratings")


def game_rating_report(ratings: DataFrame, games: DataFrame, view: str = "ratings") -> DataFrame:
    """Raters and mean rating of every rated game.

    The ratings become a table that SQL in this session can query as ``view``;
    the report is such a query.
    """
    register_view(ratings.select("user_id", "game_id", "rating"), view)
    report = ratings.sparkSession.sql(
        "SELECT game_id, count(*) AS raters, avg(rating) AS mean_rating FROM IDENTIFIER(:view) GROUP BY game_id",
        args={"view": view})
    titles = games.groupBy("game_id").agg(F.min("app_name").alias("app_name"))
    return report.join(titles, "game_id", "left").select("game_id", "app_name", "raters", "mean_rating")


def game_rating_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_rating_report(build_ratings_job(spark, tables_dir), Store(spark, tables_dir).games)


def review_signals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return review_signals(s.reviews, s.users)


def review_signal_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return signal_ranges(review_signals(s.reviews, s.users))


def review_row_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return row_ratings(review_signals(s.reviews, s.users)).select(
        "user_id", "game_id", "posted_time", "row_rating")


def split_ratings(ratings: DataFrame, train: float = TRAIN_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Tag each rating 'train' (probability ``train``) or 'test' by a hash of
    the seed and the pair, so reruns and other layouts give the same split."""
    u = unit_hash(seed, F.col("user_id"), F.col("game_id"))
    return ratings.withColumn("part", F.when(u < train, F.lit("train")).otherwise(F.lit("test")))


def split_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_ratings(build_ratings_job(spark, tables_dir)).select(
        "user_id", "game_id", "rating", "part")


def user_index(ratings: DataFrame) -> DataFrame:
    """Rated users numbered 0..n-1 in ascending user_id order."""
    return dense_index(ratings, "user_id", "user_idx")


_INT32_DIGITS = r"^[0-9]+$"


def game_index(ratings: DataFrame) -> DataFrame:
    """Rated game ids mapped to 32-bit integers.

    When every id is ASCII digits fitting a signed 32-bit integer and no two
    ids share a value ('007' and '7' would), the id's own value is used, so
    model output reads naturally.  Otherwise games are numbered densely in
    ascending id order.
    """
    ids = ratings.select("game_id").where(F.col("game_id").isNotNull()).distinct()
    as_int = F.when(F.col("game_id").rlike(_INT32_DIGITS), F.col("game_id").try_cast("int"))
    check = ids.agg(F.count("*").alias("n"), F.count(as_int).alias("numeric"),
                    F.count_distinct(as_int).alias("values")).first()
    if check["n"] == check["numeric"] == check["values"]:
        return ids.select("game_id", as_int.alias("game_idx"))
    return dense_index(ids, "game_id", "game_idx")


def user_index_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number the rated users and save the dictionary."""
    out_dir = out_dir or new_run_dir(spark, "user_index")
    ratings = build_ratings_job(spark, tables_dir, out_dir)
    return publish(user_index(ratings), f"{out_dir}/user_index")


def game_index_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Map rated games to model ids and save the dictionary."""
    out_dir = out_dir or new_run_dir(spark, "game_index")
    ratings = build_ratings_job(spark, tables_dir, out_dir)
    return publish(game_index(ratings), f"{out_dir}/game_index")


def pivot_ratings(ratings: DataFrame, game_ids: list[str]) -> DataFrame:
    """User by game matrix for a bounded list of games (one column per game).

    Pivoting needs the column list up front, so the games are a parameter;
    a pivot over the whole catalogue would be a table as wide as the catalogue.
    """
    return (ratings.where(F.col("game_id").isin(game_ids))
            .groupBy("user_id").pivot("game_id", game_ids).agg(F.first("rating")))


def unpivot_ratings(matrix: DataFrame, game_ids: list[str]) -> DataFrame:
    """Back from the matrix to (user_id, game_id, rating), dropping empty cells."""
    long = matrix.unpivot("user_id", game_ids, "game_id", "rating")
    return long.where(F.col("rating").isNotNull())


# Reference SQL (DuckDB) for the ratings chain.

REVIEW_SIGNALS_SQL = """
SELECT r.user_id, r.game_id, r.posted_time,
       CASE WHEN regexp_matches(trim(r.funny), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                 AND isfinite(TRY_CAST(trim(r.funny) AS DOUBLE))
            THEN TRY_CAST(trim(r.funny) AS DOUBLE) END AS funny,
       r.help_score::DOUBLE AS help_score, r.help_num::DOUBLE AS help_num,
       CASE WHEN r.recommend THEN 1.0 WHEN NOT r.recommend THEN 0.0 END AS recommend,
       u.playtime_total_2week::DOUBLE AS playtime_total_2week,
       u.playtime_total_forever::DOUBLE AS playtime_total_forever
FROM reviews r LEFT JOIN users u ON r.user_id = u.user_id
"""

_RANGES_CTE = f"""
WITH s AS ({REVIEW_SIGNALS_SQL}),
x AS (SELECT min(funny) a1, max(funny) b1, min(help_score) a2, max(help_score) b2,
             min(help_num) a3, max(help_num) b3, min(recommend) a4, max(recommend) b4,
             min(playtime_total_2week) a5, max(playtime_total_2week) b5,
             min(playtime_total_forever) a6, max(playtime_total_forever) b6 FROM s),
rr AS (
  SELECT s.user_id, s.game_id, s.posted_time,
     coalesce(CASE WHEN b1 > a1 THEN (funny - a1) / (b1 - a1) END, 0)
   + coalesce(CASE WHEN b2 > a2 THEN (help_score - a2) / (b2 - a2) END, 0)
   + coalesce(CASE WHEN b3 > a3 THEN (help_num - a3) / (b3 - a3) END, 0)
   + coalesce(CASE WHEN b4 > a4 THEN (recommend - a4) / (b4 - a4) END, 0)
   + coalesce(CASE WHEN b5 > a5 THEN (playtime_total_2week - a5) / (b5 - a5) END, 0)
   + coalesce(CASE WHEN b6 > a6 THEN (playtime_total_forever - a6) / (b6 - a6) END, 0) AS row_rating
  FROM s, x)
"""

REVIEW_SIGNAL_RANGES_SQL = f"""
WITH s AS ({REVIEW_SIGNALS_SQL})
SELECT 'funny' AS signal, min(funny) AS min_value, max(funny) AS max_value, count(funny) AS present_rows FROM s
UNION ALL SELECT 'help_score', min(help_score), max(help_score), count(help_score) FROM s
UNION ALL SELECT 'help_num', min(help_num), max(help_num), count(help_num) FROM s
UNION ALL SELECT 'recommend', min(recommend), max(recommend), count(recommend) FROM s
UNION ALL SELECT 'playtime_total_2week', min(playtime_total_2week), max(playtime_total_2week),
                 count(playtime_total_2week) FROM s
UNION ALL SELECT 'playtime_total_forever', min(playtime_total_forever), max(playtime_total_forever),
                 count(playtime_total_forever) FROM s
"""

REVIEW_ROW_RATINGS_SQL = _RANGES_CTE + "SELECT user_id, game_id, posted_time, row_rating FROM rr"

BUILD_RATINGS_SQL = _RANGES_CTE + """
SELECT user_id, game_id, avg(row_rating) AS rating FROM rr
WHERE user_id IS NOT NULL AND game_id IS NOT NULL GROUP BY user_id, game_id
"""

GAME_RATING_REPORT_SQL = f"""
WITH r AS ({BUILD_RATINGS_SQL}),
t AS (SELECT game_id, min(app_name) AS app_name FROM games GROUP BY game_id)
SELECT r.game_id, any_value(t.app_name) AS app_name, count(*) AS raters, avg(rating) AS mean_rating
FROM r LEFT JOIN t ON r.game_id = t.game_id GROUP BY r.game_id
"""

USER_INDEX_SQL = f"""
WITH r AS ({BUILD_RATINGS_SQL})
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_idx
FROM (SELECT DISTINCT user_id FROM r)
"""
