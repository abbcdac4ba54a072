"""Loading the raw store into conformed tables, in dependency order.

games and users first (their conformed versions are the references of the
others), then play, reviews, bundles, bundle_game and the attribute tables.
Every table and its quarantine are published atomically; a rerun in the same
folder skips what is already published, so a stopped load can be resumed
without writing anything twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.session import new_run_dir
from ludex.sources import conform as cf
from ludex.sources.sinks import is_published, publish
from ludex.sources.store import ATTRIBUTE_TABLES, FEATURE_TABLES, Store

LOAD_ORDER = ["games", "users", "play", "reviews", "bundles", "bundle_game", *ATTRIBUTE_TABLES]


class Loader:
    """Conforms the raw tables of ``tables_dir`` into ``out_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str):
        self.spark = spark
        self.store = Store(spark, tables_dir)
        self.out_dir = out_dir.rstrip("/")

    def _write(self, name: str, result: cf.Conformed) -> DataFrame:
        publish(result.quarantine, f"{self.out_dir}/quarantine/{name}")
        written = publish(result.valid, f"{self.out_dir}/tables/{name}")
        result.release()
        return written

    def _reference(self, name: str) -> DataFrame:
        """A conformed reference table, loading it first if this run has not."""
        if is_published(self.spark, f"{self.out_dir}/tables/{name}"):
            return self.table(name)
        return getattr(self, name)()

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_dir}/tables/{name}")

    def quarantine(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_dir}/quarantine/{name}")

    def games(self) -> DataFrame:
        return self._write("games", cf.conform_games(self.store.games))

    def users(self) -> DataFrame:
        return self._write("users", cf.conform_users(self.store.users))

    def play(self) -> DataFrame:
        users, games = self._reference("users"), self._reference("games")
        return self._write("play", cf.conform_play(self.store.play, users, games))

    def reviews(self) -> DataFrame:
        return self._write("reviews", cf.conform_reviews(self.store.reviews))

    def bundles(self) -> DataFrame:
        return self._write("bundles", cf.conform_bundles(self.store.bundles))

    def bundle_game(self) -> DataFrame:
        return self._write("bundle_game", cf.conform_bundle_game(self.store.bundle_game,
                                                                  self._reference("games")))

    def attribute(self, table: str) -> DataFrame:
        return self._write(table, cf.conform_attribute(table, getattr(self.store, table),
                                                         self._reference("games")))

    def attributes(self) -> DataFrame:
        return cf.attributes_long({t: self.attribute(t) for t in ATTRIBUTE_TABLES})

    def publishers_and_specs(self) -> DataFrame:
        return cf.attributes_long({t: self.attribute(t) for t in FEATURE_TABLES})

    def _load(self, name: str) -> DataFrame:
        return self.attribute(name) if name in ATTRIBUTE_TABLES else getattr(self, name)()

    def load_all(self, concurrency: int = 4) -> DataFrame:
        """Conform every table; one row per table with accepted and rejected counts.

        The references (games, users) are loaded first; the tables that only
        depend on them are then loaded by concurrent jobs, which keeps the
        cluster busy while each small table's job finishes.
        """
        first, rest = LOAD_ORDER[:2], LOAD_ORDER[2:]
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            list(pool.map(self._load, first))
            list(pool.map(self._load, rest))
        rows = None
        for name in LOAD_ORDER:
            rejected = self.quarantine(name).agg(F.count("*")).scalar()
            one = self.table(name).agg(F.count("*").alias("accepted_rows")).select(
                F.lit(name).alias("table_name"), "accepted_rows",
                F.lit(rejected).cast("long").alias("rejected_rows"))
            rows = one if rows is None else rows.unionByName(one)
        return rows


def _loader(spark: SparkSession, tables_dir: str, job: str) -> Loader:
    return Loader(spark, tables_dir, new_run_dir(spark, job))


def conform_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loader(spark, tables_dir, "conform_games").games()


def conform_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loader(spark, tables_dir, "conform_users").users()


def conform_play_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loader(spark, tables_dir, "conform_play").play()


def conform_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loader(spark, tables_dir, "conform_reviews").reviews()


def conform_bundles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loader(spark, tables_dir, "conform_bundles").bundles()


def conform_bundle_game_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loader(spark, tables_dir, "conform_bundle_game").bundle_game()


def conform_attributes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loader(spark, tables_dir, "conform_attributes").attributes()


def load_publishers_specs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed publishers and specs of the conformed games."""
    return _loader(spark, tables_dir, "publishers_specs").publishers_and_specs()


def load_store_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "load_store")
    return Loader(spark, tables_dir, out_dir).load_all()


_FITS = "(({c}) IS NULL OR abs(round(({c})::DECIMAL(38,10), {s})) < 10 ** ({p} - {s}))"


def _fits(c: str, p: int, s: int) -> str:
    return _FITS.format(c=c, p=p, s=s)


CONFORM_GAMES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM games),
v AS (SELECT * FROM d WHERE game_id IS NOT NULL AND length(game_id) <= 15
      AND price IS NOT NULL AND {_fits('price', 5, 2)} AND discount_price IS NOT NULL
      AND {_fits('discount_price', 5, 2)} AND app_name IS NOT NULL AND length(app_name) <= 50
      AND {_fits('achievements', 2, 0)} AND {_fits('recent_reviews', 5, 0)}
      AND {_fits('recent_rating', 3, 1)} AND {_fits('all_reviews', 10, 0)} AND {_fits('all_rating', 3, 0)}
      AND round(price, 2) > round(discount_price, 2) AND round(discount_price, 2) >= 0),
bad_id AS (SELECT game_id FROM v GROUP BY game_id HAVING count(*) >= 2),
bad_name AS (SELECT app_name FROM v GROUP BY app_name HAVING count(DISTINCT game_id) >= 2)
SELECT game_id, CAST(price AS DECIMAL(5,2)) AS price, early_access,
       CAST(achievements AS DECIMAL(2,0)) AS achievements, app_name,
       CAST(discount_price AS DECIMAL(5,2)) AS discount_price, release_date,
       CAST(recent_reviews AS DECIMAL(5,0)) AS recent_reviews, CAST(recent_rating AS DECIMAL(3,1)) AS recent_rating,
       CAST(all_reviews AS DECIMAL(10,0)) AS all_reviews, CAST(all_rating AS DECIMAL(3,0)) AS all_rating
FROM v WHERE game_id NOT IN (SELECT game_id FROM bad_id) AND app_name NOT IN (SELECT app_name FROM bad_name)
"""

CONFORM_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM users),
v AS (SELECT * FROM d WHERE user_id IS NOT NULL AND length(user_id) <= 50
      AND {_fits('playtime_total_forever', 10, 0)} AND {_fits('playtime_total_2week', 10, 0)})
SELECT user_id, CAST(playtime_total_forever AS DECIMAL(10,0)) AS playtime_total_forever,
       CAST(playtime_total_2week AS DECIMAL(10,0)) AS playtime_total_2week
FROM v WHERE user_id IN (SELECT user_id FROM v GROUP BY user_id HAVING count(*) = 1)
"""

CONFORM_REVIEWS_SQL = f"""
SELECT user_id, game_id, funny, posted_time, last_edited_time, CAST(help_score AS DECIMAL(3,2)) AS help_score,
       help_num, recommend, review, logged_at
FROM reviews WHERE (user_id IS NULL OR length(user_id) <= 50) AND (game_id IS NULL OR length(game_id) <= 15)
  AND (funny IS NULL OR length(funny) <= 50) AND {_fits('help_score', 3, 2)}
"""

CONFORM_BUNDLES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM bundles),
v AS (SELECT * FROM d WHERE bundle_id IS NOT NULL AND length(bundle_id) <= 15
      AND (bundle_name IS NULL OR length(bundle_name) <= 100)
      AND {_fits('bundle_price', 6, 0)} AND {_fits('bundle_final_price', 6, 0)} AND {_fits('bundle_discount', 2, 2)}
      AND coalesce(round(bundle_price, 0) >= round(bundle_final_price, 0), true)
      AND coalesce(round(bundle_final_price, 0) >= 0, true)
      AND coalesce(round(bundle_discount, 2) >= 0, true) AND coalesce(round(bundle_discount, 2) <= 1, true))
SELECT bundle_id, bundle_name, CAST(bundle_price AS DECIMAL(6,0)) AS bundle_price,
       CAST(bundle_final_price AS DECIMAL(6,0)) AS bundle_final_price,
       CAST(bundle_discount AS DECIMAL(2,2)) AS bundle_discount
FROM v WHERE bundle_id IN (SELECT bundle_id FROM v GROUP BY bundle_id HAVING count(*) = 1)
"""

CONFORM_GAME_IDS_SQL = "(SELECT game_id FROM (" + CONFORM_GAMES_SQL + "))"

CONFORM_BUNDLE_GAME_SQL = f"""
SELECT DISTINCT bundle_id, game_id FROM bundle_game
WHERE bundle_id IS NOT NULL AND length(bundle_id) <= 15 AND game_id IS NOT NULL AND length(game_id) <= 15
  AND game_id IN {CONFORM_GAME_IDS_SQL}
"""

CONFORM_PLAY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM play),
v AS (SELECT * FROM d WHERE user_id IS NOT NULL AND length(user_id) <= 50
      AND user_id IN (SELECT user_id FROM ({CONFORM_USERS_SQL}))
      AND game_id IS NOT NULL AND length(game_id) <= 15 AND game_id IN {CONFORM_GAME_IDS_SQL}
      AND playtime_forever IS NOT NULL AND {_fits('playtime_forever', 12, 0)}
      AND playtime_2week IS NOT NULL AND {_fits('playtime_2week', 12, 0)})
SELECT user_id, game_id, CAST(playtime_forever AS DECIMAL(12,0)) AS playtime_forever,
       CAST(playtime_2week AS DECIMAL(12,0)) AS playtime_2week
FROM v WHERE (user_id, game_id) IN (SELECT (user_id, game_id) FROM v GROUP BY user_id, game_id HAVING count(*) = 1)
"""


def _attributes_sql(tables) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT DISTINCT '{kind}' AS kind, game_id, {name} AS name FROM {t}
            WHERE game_id IN {CONFORM_GAME_IDS_SQL} AND {name} IS NOT NULL AND length({name}) <= {limit}"""
        for t, (kind, name, limit) in cf.ATTRIBUTE_LIMITS.items() if t in tables)


CONFORM_ATTRIBUTES_SQL = _attributes_sql(ATTRIBUTE_TABLES)
PUBLISHERS_SPECS_SQL = _attributes_sql(FEATURE_TABLES)
