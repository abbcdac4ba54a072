"""Integrity audits and cascading deletes over the store tables.

The store's schema declares keys, NOT NULL columns, price checks and
references, but Parquet enforces none of them.  The audits find the rows
that break each rule in bulk; the deletes apply the declared cascades by
writing new table versions (never overwriting their input).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.session import new_run_dir
from ludex.sources.sinks import publish
from ludex.sources.store import ATTRIBUTE_TABLES, Store

PRIMARY_KEYS = {
    "users": ["user_id"], "games": ["game_id"], "play": ["user_id", "game_id"],
    "bundles": ["bundle_id"], "bundle_game": ["bundle_id", "game_id"],
    **{t: ["game_id", name] for t, name in ATTRIBUTE_TABLES.items()},
}

NOT_NULL = {
    "users": ["user_id"],
    "games": ["game_id", "price", "app_name", "discount_price"],
    "play": ["user_id", "game_id", "playtime_forever", "playtime_2week"],
    "bundles": ["bundle_id"],
    "bundle_game": ["bundle_id", "game_id"],
    **{t: ["game_id", name] for t, name in ATTRIBUTE_TABLES.items()},
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("play", "user_id", "users", "user_id"),
    ("play", "game_id", "games", "game_id"),
    ("bundle_game", "game_id", "games", "game_id"),
    *[(t, "game_id", "games", "game_id") for t in ATTRIBUTE_TABLES],
]

GAME_CHILDREN = ["play", "bundle_game", *ATTRIBUTE_TABLES]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def audit_primary_keys(store: Store) -> DataFrame:
    """Key values held by two or more rows, with row and distinct-row counts."""
    out = []
    for table, key in PRIMARY_KEYS.items():
        df = getattr(store, table)
        keyed = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
        versions = keyed.groupBy(*df.columns).agg(F.count("*").alias("n"))
        per_key = versions.groupBy(*key).agg(F.sum("n").alias("rows"),
                                             F.count("*").alias("versions"))
        out.append(per_key.where(F.col("rows") >= 2).select(
            F.lit(table).alias("table_name"), F.concat_ws("|", *key).alias("key_value"),
            "rows", "versions"))
    return _union(out)


def audit_unique_titles(games: DataFrame) -> DataFrame:
    """Titles held by two or more different game_ids."""
    pairs = games.select("app_name", "game_id").where(F.col("app_name").isNotNull()).distinct()
    return (pairs.groupBy("app_name")
            .agg(F.sort_array(F.collect_list("game_id")).alias("game_ids"),
                 F.count("*").alias("games"))
            .where(F.col("games") >= 2))


def audit_not_null(store: Store) -> DataFrame:
    """NULL count of every column declared NOT NULL (zero counts included)."""
    out = []
    for table, cols in NOT_NULL.items():
        df = getattr(store, table)
        counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
        out.append(counts.selectExpr(f"'{table}' AS table_name",
                                     f"stack({len(cols)}, {pairs}) AS (column_name, null_rows)"))
    return _union(out)


def audit_check_rules(games: DataFrame, bundles: DataFrame) -> DataFrame:
    """Rows breaking the declared checks; a NULL check result passes."""
    rules = [
        ("games", "price_over_discount", games, "game_id",
         (F.col("price") > F.col("discount_price")) & (F.col("discount_price") >= 0)),
        ("bundles", "final_within_price", bundles, "bundle_id",
         (F.col("bundle_price") >= F.col("bundle_final_price")) & (F.col("bundle_final_price") >= 0)),
        ("bundles", "discount_share", bundles, "bundle_id",
         (F.col("bundle_discount") >= 0) & (F.col("bundle_discount") <= 1)),
    ]
    out = []
    for table, rule, df, key, check in rules:
        failing = df.where(~check)
        out.append(failing.groupBy(F.col(key).alias("row_key")).agg(F.count("*").alias("rows"))
                   .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                           "row_key", "rows"))
    return _union(out)


def audit_foreign_keys(store: Store) -> DataFrame:
    """Child values missing from their parent table, with the child row counts."""
    out = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        counts = (getattr(store, child).where(F.col(col).isNotNull())
                  .groupBy(F.col(col).alias("v")).agg(F.count("*").alias("rows")))
        parents = getattr(store, parent).select(F.col(pcol).alias("v")).distinct()
        out.append(counts.join(parents, "v", "left_anti").select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
            F.col("v").alias("missing_value"), "rows"))
    return _union(out)


def _removed(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    remaining = after.agg(F.count("*")).scalar()
    return before.agg(F.count("*").alias("b")).select(
        F.lit(name).alias("table_name"), (F.col("b") - remaining).alias("rows_removed"))


def delete_games(store: Store, game_ids: DataFrame, out_dir: str) -> DataFrame:
    """Remove games with their dependent rows and the bundles that held them.

    Bundles to retire are found through bundle_game before anything is
    removed; their other membership rows go too.  Reviews stay (they declare
    no reference).  New versions are written under ``out_dir``.
    """
    doomed = game_ids.select("game_id").where(F.col("game_id").isNotNull()).distinct()
    retired_any = store.bundle_game.join(doomed, "game_id").select("bundle_id").distinct()
    retired_any = publish(retired_any, f"{out_dir}/_retired_bundles")
    doomed = publish(doomed, f"{out_dir}/_deleted_games")
    new = {}
    for t in ["games", "play", *ATTRIBUTE_TABLES]:
        new[t] = getattr(store, t).join(doomed, "game_id", "left_anti")
    new["bundle_game"] = (store.bundle_game.join(doomed, "game_id", "left_anti")
                          .join(retired_any, "bundle_id", "left_anti"))
    new["bundles"] = store.bundles.join(retired_any, "bundle_id", "left_anti")
    written = {t: publish(df, f"{out_dir}/{t}") for t, df in new.items()}
    written["reviews"] = store.reviews
    return _union([_removed(t, getattr(store, t), df) for t, df in written.items()])


def delete_users(store: Store, user_ids: DataFrame, out_dir: str) -> DataFrame:
    """Remove users and their library rows; reviews stay."""
    doomed = user_ids.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    doomed = publish(doomed, f"{out_dir}/_deleted_users")
    written = {t: publish(getattr(store, t).join(doomed, "user_id", "left_anti"), f"{out_dir}/{t}")
               for t in ["users", "play"]}
    written["reviews"] = store.reviews
    return _union([_removed(t, getattr(store, t), df) for t, df in written.items()])


def delete_games_job(spark: SparkSession, tables_dir: str, game_ids: DataFrame,
                     out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "delete_games")
    return delete_games(Store(spark, tables_dir), game_ids, out_dir)


def delete_users_job(spark: SparkSession, tables_dir: str, user_ids: DataFrame,
                     out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "delete_users")
    return delete_users(Store(spark, tables_dir), user_ids, out_dir)


def audit_primary_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_primary_keys(Store(spark, tables_dir))


def audit_unique_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_unique_titles(Store(spark, tables_dir).games)


def audit_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_not_null(Store(spark, tables_dir))


def audit_check_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return audit_check_rules(s.games, s.bundles)


def audit_foreign_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_foreign_keys(Store(spark, tables_dir))


def _pk_sql() -> str:
    parts = []
    cols = {"users": "user_id, playtime_total_forever, playtime_total_2week",
            "games": "*", "play": "*", "bundles": "*", "bundle_game": "*",
            **{t: "*" for t in ATTRIBUTE_TABLES}}
    for table, key in PRIMARY_KEYS.items():
        nn = " AND ".join(f"{k} IS NOT NULL" for k in key)
        kv = " || '|' || ".join(key)
        parts.append(f"""SELECT '{table}' AS table_name, {kv} AS key_value, sum(n) AS rows,
                         count(*) AS versions FROM (SELECT {cols[table]}, count(*) AS n FROM {table}
                         WHERE {nn} GROUP BY ALL) GROUP BY {', '.join(key)} HAVING sum(n) >= 2""")
    return "\nUNION ALL\n".join(parts)


AUDIT_PRIMARY_KEYS_SQL = _pk_sql()

AUDIT_UNIQUE_TITLES_SQL = """
SELECT app_name, list(game_id ORDER BY game_id) AS game_ids, count(*) AS games
FROM (SELECT DISTINCT app_name, game_id FROM games WHERE app_name IS NOT NULL)
GROUP BY app_name HAVING count(*) >= 2
"""

AUDIT_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, cols in NOT_NULL.items() for c in cols)

AUDIT_CHECK_RULES_SQL = """
SELECT 'games' AS table_name, 'price_over_discount' AS rule, game_id AS row_key, count(*) AS rows
FROM games WHERE NOT (price > discount_price AND discount_price >= 0) GROUP BY game_id
UNION ALL
SELECT 'bundles', 'final_within_price', bundle_id, count(*) FROM bundles
WHERE NOT (bundle_price >= bundle_final_price AND bundle_final_price >= 0) GROUP BY bundle_id
UNION ALL
SELECT 'bundles', 'discount_share', bundle_id, count(*) FROM bundles
WHERE NOT (bundle_discount >= 0 AND bundle_discount <= 1) GROUP BY bundle_id
"""

AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{col}' AS child_column, {col} AS missing_value, count(*) AS rows
        FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)
        GROUP BY {col}"""
    for c, col, p, pcol in FOREIGN_KEYS)
