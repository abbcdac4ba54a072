"""Catalogue views: the popular list, weighted ranking, prices and browsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.text import normalised_name
from ludex.operators.topk import top_k
from ludex.session import new_run_dir
from ludex.sources.sinks import publish
from ludex.sources.store import Store

MIN_REVIEWS = 10000
TOP_K = 10


def game_titles(games: DataFrame) -> DataFrame:
    """One row per game_id with its smallest non-null title (NULL if none)."""
    return games.groupBy("game_id").agg(F.min("app_name").alias("app_name"))


def popular_candidates(games: DataFrame, min_reviews: int = MIN_REVIEWS,
                       nulls_first: bool = True) -> DataFrame:
    """Games with more than ``min_reviews`` reviews: game_id, app_name, all_rating.

    A game listed several times counts once, with its first row in the list's
    order (see ``popular_games``).
    """
    null_rank = F.col("all_rating").isNotNull() if nulls_first else F.col("all_rating").isNull()
    # First row per game in the list order, by a partial aggregate (no window).
    return (games.where(F.col("all_reviews") > min_reviews)
            .groupBy("game_id")
            .agg(F.min(F.struct(null_rank.alias("n"), (-F.col("all_rating")).alias("r"),
                                F.col("app_name").alias("a"))).alias("b"))
            .select("game_id", F.col("b.a").alias("app_name"),
                    (-F.col("b.r")).alias("all_rating")))


def popular_games(games: DataFrame, min_reviews: int = MIN_REVIEWS, k: int = TOP_K,
                  nulls_first: bool = True) -> DataFrame:
    """The k best-rated games among those with more than ``min_reviews`` reviews.

    Ordered by rating descending with unrated games first (the store's own
    ordering puts NULL ratings before numbers), then game_id as a string.
    """
    rating_order = (F.col("all_rating").desc_nulls_first() if nulls_first
                    else F.col("all_rating").desc_nulls_last())
    best = popular_candidates(games, min_reviews, nulls_first)
    ranked = top_k(best, [rating_order, F.col("game_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "game_id", "app_name",
                         F.col("all_rating").cast("int"))


def popular_games_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      min_reviews: int = MIN_REVIEWS, k: int = TOP_K) -> DataFrame:
    """Build the popular list and publish it for the front page."""
    out_dir = out_dir or new_run_dir(spark, "popular_games")
    result = popular_games(Store(spark, tables_dir).games, min_reviews, k)
    return publish(result.coalesce(1), f"{out_dir}/popular_games")


def weighted_top_games(games: DataFrame, m: int = MIN_REVIEWS, k: int = TOP_K) -> DataFrame:
    """Top k by the weighted mean (v*R + m*C) / (v + m).

    v is the review count, R the rating and C the mean rating over the
    catalogue, so thinly reviewed games are pulled toward the mean.
    """
    usable = games.where((F.col("all_reviews") >= 0) & F.col("all_rating").isNotNull())
    chosen = (usable.groupBy("game_id")
              .agg(F.min(F.struct((-F.col("all_reviews")).alias("v"),
                                  (-F.col("all_rating")).alias("r"),
                                  F.col("app_name").alias("a"))).alias("b"))
              .select("game_id", F.col("b.a").alias("app_name"),
                      (-F.col("b.v")).alias("v"), (-F.col("b.r")).alias("r")))
    mean_rating = chosen.agg(F.avg(F.col("r").cast("double"))).scalar()
    v = F.col("v").cast("double")
    r = F.col("r").cast("double")
    weighted = F.round((v * r + F.lit(float(m)) * mean_rating) / (v + F.lit(float(m))), 6)
    scored = chosen.select("game_id", "app_name", weighted.alias("weighted_rating"))
    ranked = top_k(scored, [F.col("weighted_rating").desc(), F.col("game_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "game_id", "app_name", "weighted_rating")


def discount_report(games: DataFrame) -> DataFrame:
    """Games sold below list price, with the discount in percent (2 places)."""
    rows = (games.select("game_id", "price", "discount_price").distinct()
            .where((F.col("price") > 0) & F.col("discount_price").isNotNull()
                   & (F.col("discount_price") < F.col("price"))))
    pct = F.round(F.lit(100) * (F.col("price") - F.col("discount_price")) / F.col("price"), 2)
    return rows.select("game_id", "price", "discount_price",
                       pct.cast("double").alias("discount_pct"))


PRICE_BANDS = [(5, "under_5"), (10, "under_10"), (20, "under_20"), (40, "under_40")]


def price_band(price) -> F.Column:
    band = F.when(price.isNull(), F.lit("unknown")).when(price == 0, F.lit("free"))
    for bound, name in PRICE_BANDS:
        band = band.when(price < bound, F.lit(name))
    return band.otherwise(F.lit("from_40"))


def price_band_summary(games: DataFrame) -> DataFrame:
    """Games, rated games and mean rating per price band.

    A game's price is its smallest listed price and its rating its largest.
    """
    per_game = games.groupBy("game_id").agg(F.min("price").alias("price"),
                                            F.max("all_rating").alias("rating"))
    return (per_game.groupBy(price_band(F.col("price")).alias("band"))
            .agg(F.count("*").alias("games"),
                 F.count("rating").alias("rated_games"),
                 F.avg(F.col("rating").cast("double")).alias("mean_rating")))


def game_genres(genres: DataFrame) -> DataFrame:
    """Distinct (game_id, genre) with the genre trimmed and lower-cased."""
    return (genres.select("game_id", normalised_name(F.col("genre_name")).alias("genre"))
            .where(F.col("genre").isNotNull()).distinct())


def games_by_genre(genres: DataFrame, games: DataFrame) -> DataFrame:
    """Every genre with the catalogue games filed under it."""
    titles = game_titles(games)
    pairs = game_genres(genres).join(titles, "game_id")
    counts = pairs.groupBy("genre").agg(F.count("*").alias("games_in_genre"))
    return pairs.join(counts, "genre").select("genre", "game_id", "app_name", "games_in_genre")


def resolve_titles(games: DataFrame, titles: DataFrame) -> DataFrame:
    """Games whose app_name equals a title exactly; unmatched titles get NULL."""
    wanted = titles.select("title").where(F.col("title").isNotNull()).distinct()
    pairs = games.select(F.col("app_name").alias("title"), "game_id").distinct()
    return wanted.join(pairs, "title", "left").select("title", "game_id")


def lookup_users(users: DataFrame, ids: DataFrame) -> DataFrame:
    """The users rows whose user_id equals one of ``ids`` exactly (case-sensitive)."""
    return users.join(ids.select("user_id").where(F.col("user_id").isNotNull()).distinct(),
                      "user_id", "left_semi")


def browse_games(profiles: DataFrame, attribute: DataFrame, name_col: str,
                 values: DataFrame) -> DataFrame:
    """Profiles of the games carrying any of ``values`` in one attribute table.

    ``attribute`` is a (game_id, name) table such as tags or developers;
    ``values`` has a ``value`` column.  Names match after trimming and
    lower-casing, so browsing is insensitive to the spelling variants.
    """
    wanted = values.select(normalised_name(F.col("value")).alias("v")).where(
        F.col("v").isNotNull()).distinct()
    hits = (attribute.select("game_id", normalised_name(F.col(name_col)).alias("v"))
            .join(wanted, "v").select("game_id").distinct())
    return profiles.join(hits, "game_id", "left_semi")


def game_attribute_rows(games: DataFrame, tags: DataFrame, genres: DataFrame,
                        languages: DataFrame) -> DataFrame:
    """Flat attribute view: each games row times its tag, genre and language rows."""
    return (games.select("game_id", "app_name")
            .join(tags.select("game_id", "tag_name"), "game_id", "left")
            .join(genres.select("game_id", "genre_name"), "game_id", "left")
            .join(languages.select("game_id", "language_name"), "game_id", "left")
            .select("game_id", "app_name", "tag_name", "genre_name", "language_name"))


def weighted_top_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weighted_top_games(Store(spark, tables_dir).games)


def discount_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discount_report(Store(spark, tables_dir).games)


def price_band_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_band_summary(Store(spark, tables_dir).games)


def games_by_genre_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return games_by_genre(s.genres, s.games)


def game_attribute_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return game_attribute_rows(s.games, s.tags, s.genres, s.languages)


# Reference SQL (DuckDB, over views named after the raw tables) stating what
# the jobs above return; the tests compare each job with it.

POPULAR_GAMES_SQL = """
WITH q AS (SELECT DISTINCT game_id, app_name, all_rating FROM games WHERE all_reviews > 10000),
f AS (SELECT *, row_number() OVER (PARTITION BY game_id
                                   ORDER BY all_rating DESC NULLS FIRST, app_name NULLS FIRST) AS rn
      FROM q)
SELECT CAST(row_number() OVER (ORDER BY all_rating DESC NULLS FIRST, game_id) AS INTEGER) AS rank,
       game_id, app_name, all_rating
FROM f WHERE rn = 1 ORDER BY rank LIMIT 10
"""

WEIGHTED_TOP_GAMES_SQL = """
WITH u AS (SELECT * FROM games WHERE all_reviews >= 0 AND all_rating IS NOT NULL),
c AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY all_reviews DESC, all_rating DESC,
                                   app_name NULLS FIRST) AS rn FROM u),
g AS (SELECT * FROM c WHERE rn = 1),
m AS (SELECT avg(all_rating::DOUBLE) AS c FROM g),
s AS (SELECT game_id, app_name,
             round((all_reviews::DOUBLE * all_rating + 10000.0 * m.c) / (all_reviews + 10000.0), 6) AS w
      FROM g, m)
SELECT CAST(row_number() OVER (ORDER BY w DESC, game_id) AS INTEGER) AS rank, game_id, app_name,
       w AS weighted_rating
FROM s ORDER BY rank LIMIT 10
"""

DISCOUNT_REPORT_SQL = """
SELECT game_id, price, discount_price,
       CAST(round(100 * (price - discount_price) / price, 2) AS DOUBLE) AS discount_pct
FROM (SELECT DISTINCT game_id, price, discount_price FROM games)
WHERE price > 0 AND discount_price IS NOT NULL AND discount_price < price
"""

PRICE_BAND_CASE = """CASE WHEN price IS NULL THEN 'unknown' WHEN price = 0 THEN 'free'
            WHEN price < 5 THEN 'under_5' WHEN price < 10 THEN 'under_10'
            WHEN price < 20 THEN 'under_20' WHEN price < 40 THEN 'under_40'
            ELSE 'from_40' END"""

PRICE_BAND_SUMMARY_SQL = f"""
WITH g AS (SELECT game_id, min(price) AS price, max(all_rating) AS rating FROM games GROUP BY game_id)
SELECT {PRICE_BAND_CASE} AS band,
       count(*) AS games, count(rating) AS rated_games, avg(rating::DOUBLE) AS mean_rating
FROM g GROUP BY 1
"""

GAMES_BY_GENRE_SQL = """
WITH gg AS (SELECT DISTINCT game_id, lower(regexp_replace(genre_name, '^\\s+|\\s+$', '', 'g')) AS genre
            FROM genres),
t AS (SELECT game_id, min(app_name) AS app_name FROM games GROUP BY game_id),
p AS (SELECT genre, game_id, app_name FROM gg JOIN t USING (game_id) WHERE genre <> '')
SELECT genre, game_id, app_name, count(*) OVER (PARTITION BY genre) AS games_in_genre FROM p
"""

GAME_ATTRIBUTE_ROWS_SQL = """
SELECT g.game_id, g.app_name, t.tag_name, ge.genre_name, l.language_name
FROM games g LEFT JOIN tags t ON g.game_id = t.game_id
LEFT JOIN genres ge ON g.game_id = ge.game_id
LEFT JOIN languages l ON g.game_id = l.game_id
"""
