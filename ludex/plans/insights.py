"""What attracts each user, how tastes move, and which words mark out a game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions.text import TOKEN_PATTERN, strip_ws
from ludex.operators.topk import top_k_per_group
from ludex.plans.catalog import PRICE_BAND_CASE, game_genres, price_band
from ludex.plans.ratings import BUILD_RATINGS_SQL, build_ratings_job
from ludex.session import reliable_checkpoint
from ludex.sources.store import Store

TOP_K = 10


def game_features(genres: DataFrame, developers: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct (game_id, kind, feature): genres, developers and the game's one price band."""
    made_by = (developers.select("game_id", strip_ws(F.col("developer_name")).alias("feature"))
               .where(F.col("feature") != "").distinct())
    bands = (games.groupBy("game_id").agg(F.min("price").alias("price"))
             .select("game_id", price_band(F.col("price")).alias("feature")))
    kinds = {"genre": game_genres(genres).withColumnRenamed("genre", "feature"),
             "developer": made_by, "price_band": bands}
    rows = [df.select("game_id", F.lit(kind).alias("kind"), "feature") for kind, df in kinds.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def user_feature_ranking(ratings: DataFrame, features: DataFrame) -> DataFrame:
    """Every feature of a user's rated games, ranked within its kind by the rating total.

    Totals are compared after rounding to 6 places; ties go to the smaller name.
    """
    totals = (ratings.join(features, "game_id").groupBy("user_id", "kind", "feature")
              .agg(F.sum("rating").alias("total"), F.count("*").alias("games")))
    best_first = Window.partitionBy("user_id", "kind").orderBy(F.round("total", 6).desc(), "feature")
    return totals.select("user_id", "kind", F.row_number().over(best_first).alias("rank"),
                         "feature", "total", "games")


def user_taste_drift(reviews: DataFrame, genres: DataFrame) -> DataFrame:
    """Genre shares of the games each user reviewed in a year, and their change.

    The change is taken against the user's latest earlier year that has games
    with a genre; it is NULL in the first one.  A genre that disappears keeps a
    row with share 0 in the following year.  Each year's shares are sent on to
    the user's next year and meet that year's own shares in one aggregation.
    """
    played = (reviews.where(F.col("user_id").isNotNull() & F.col("game_id").isNotNull())
              .select("user_id", F.year("posted_time").alias("year"), "game_id").distinct())
    per_game = game_genres(genres).groupBy("game_id").agg(F.collect_set("genre").alias("genres"))
    # The NULL genre stands for "any genre" and counts the games of the year.
    any_or_one = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.col("genres")))
    counts = (played.join(per_game, "game_id").select("user_id", "year", any_or_one.alias("genre"))
              .groupBy("user_id", "year", "genre").agg(F.count("*").alias("games")))
    year = Window.partitionBy("user_id", "year")
    years = Window.partitionBy("user_id").orderBy("year")
    shares = (counts
              .withColumn("_all", F.max(F.when(F.col("genre").isNull(), F.col("games"))).over(year))
              .withColumn("_next", F.min("year").over(years.rangeBetween(1, Window.unboundedFollowing)))
              .withColumn("_later", F.count("*").over(
                  years.rangeBetween(Window.unboundedPreceding, -1)) > 0)
              .where(F.col("genre").isNotNull())
              .withColumn("share", F.col("games") / F.col("_all")))
    now = F.struct("year", "games", "share", F.lit(0.0).alias("before"), "_later")
    then = F.struct(F.col("_next").alias("year"), F.lit(0).cast("long").alias("games"),
                    F.lit(0.0).alias("share"), F.col("share").alias("before"),
                    F.lit(True).alias("_later"))
    rows = (shares.select("user_id", "genre", F.explode(F.array(now, then)).alias("r"))
            .select("user_id", "genre", "r.*").where(F.col("year").isNotNull()))
    return (rows.groupBy("user_id", "year", "genre")
            .agg(F.max("games").alias("games"), F.max("share").alias("share"),
                 F.max("before").alias("_before"), F.max("_later").alias("_later"))
            .select("user_id", "year", "genre", "games", "share",
                    F.when(F.col("_later"), F.col("share") - F.col("_before")).alias("change")))


def review_keywords(reviews: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per game, the k words that set its review texts apart from other games'.

    A word scores the number of the game's distinct texts that hold it times
    ln(games with any word / games with this word), so a word used everywhere
    scores 0 and is left out.
    """
    texts = (reviews.where(F.col("game_id").isNotNull() & F.col("review").isNotNull())
             .select("game_id", "review").distinct())
    words = F.array_distinct(F.transform(
        F.regexp_extract_all("review", F.lit(TOKEN_PATTERN), 0), F.lower))
    counts = reliable_checkpoint(
        texts.select("game_id", F.explode(words).alias("word"))
        .groupBy("game_id", "word").agg(F.count("*").alias("reviews")))
    n_games = counts.agg(F.count_distinct("game_id")).scalar()
    spread = reliable_checkpoint(counts.groupBy("word").agg(F.count("*").alias("_df")))
    scored = (counts.join(spread, "word")
              .withColumn("score", F.col("reviews") * F.log(n_games / F.col("_df")))
              .where(F.round("score", 6) > 0))
    ranked = top_k_per_group(scored, ["game_id"], [F.round("score", 6).desc(), F.col("word")], k)
    return ranked.select("game_id", F.col("rank").cast("int"), "word", "reviews", "score")


def user_feature_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return user_feature_ranking(build_ratings_job(spark, tables_dir),
                                game_features(s.genres, s.developers, s.games))


def user_taste_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return user_taste_drift(s.reviews, s.genres)


def review_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_keywords(Store(spark, tables_dir).reviews)


_GENRES = """(SELECT DISTINCT game_id, lower(regexp_replace(genre_name, '^\\s+|\\s+$', '', 'g')) AS genre
              FROM genres WHERE regexp_replace(genre_name, '^\\s+|\\s+$', '', 'g') <> '')"""

USER_FEATURE_RANKING_SQL = f"""
WITH r AS ({BUILD_RATINGS_SQL}),
f AS (SELECT game_id, 'genre' AS kind, genre AS feature FROM {_GENRES}
      UNION ALL
      SELECT DISTINCT game_id, 'developer', regexp_replace(developer_name, '^\\s+|\\s+$', '', 'g')
      FROM developers WHERE regexp_replace(developer_name, '^\\s+|\\s+$', '', 'g') <> ''
      UNION ALL
      SELECT game_id, 'price_band', {PRICE_BAND_CASE}
      FROM (SELECT game_id, min(price) AS price FROM games GROUP BY game_id)),
t AS (SELECT user_id, kind, feature, sum(rating) AS total, count(*) AS games
      FROM r JOIN f USING (game_id) GROUP BY ALL)
SELECT user_id, kind, CAST(row_number() OVER (PARTITION BY user_id, kind
                           ORDER BY round(total, 6) DESC, feature) AS INTEGER) AS rank,
       feature, total, games FROM t
"""

USER_TASTE_DRIFT_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, year(posted_time) AS year, game_id FROM reviews
           WHERE user_id IS NOT NULL AND game_id IN (SELECT game_id FROM {_GENRES})),
y AS (SELECT user_id, year, count(*) AS n, lag(year) OVER (PARTITION BY user_id ORDER BY year) AS before
      FROM p GROUP BY user_id, year),
c AS (SELECT user_id, year, genre, count(*) AS games FROM p JOIN {_GENRES} USING (game_id) GROUP BY ALL),
s AS (SELECT c.*, games / n AS share FROM c JOIN y USING (user_id, year)),
k AS (SELECT user_id, year, genre FROM s
      UNION SELECT y.user_id, y.year, s.genre FROM y JOIN s ON s.user_id = y.user_id AND s.year = y.before)
SELECT k.user_id, k.year, k.genre, coalesce(a.games, 0) AS games, coalesce(a.share, 0) AS share,
       CASE WHEN y.before IS NOT NULL THEN coalesce(a.share, 0) - coalesce(b.share, 0) END AS change
FROM k JOIN y USING (user_id, year)
LEFT JOIN s a ON a.user_id = k.user_id AND a.year = k.year AND a.genre = k.genre
LEFT JOIN s b ON b.user_id = k.user_id AND b.year = y.before AND b.genre = k.genre
"""

REVIEW_KEYWORDS_SQL = """
WITH t AS (SELECT DISTINCT game_id, review FROM reviews WHERE game_id IS NOT NULL AND review IS NOT NULL),
w AS (SELECT game_id, unnest(list_distinct(list_transform(
        regexp_extract_all(review, '[\\p{L}\\p{N}_]{2,}'), lambda x: lower(x)))) AS word FROM t),
c AS (SELECT game_id, word, count(*) AS reviews FROM w GROUP BY ALL),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
s AS (SELECT c.*, reviews * ln((SELECT count(DISTINCT game_id) FROM c) / df) AS score FROM c JOIN d USING (word)),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY round(score, 6) DESC, word) AS rank
      FROM s WHERE round(score, 6) > 0)
SELECT game_id, CAST(rank AS INTEGER) AS rank, word, reviews, score FROM r WHERE rank <= 10
"""
