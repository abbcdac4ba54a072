"""Conforming loaders: raw rows into the store's declared schema.

Each loader checks every row against the declared types (string lengths,
decimal precision), NOT NULL columns, checks, keys and references, keeps the
rows that pass, cast to the declared types, and sends every other row to a
quarantine with the first rule it failed.  A value fits decimal(p, s) when,
rounded half away from zero to s places, its absolute value is below
10^(p - s); lengths count Unicode characters as stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.numbers import fits_decimal, to_decimal


@dataclass
class Conformed:
    valid: DataFrame
    quarantine: DataFrame   # the raw columns plus ``rule``
    checked: DataFrame | None = None   # cached rows with their rule, read by both

    def release(self) -> None:
        """Drop the cached rows once both outputs are written."""
        if self.checked is not None:
            self.checked.unpersist()


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition holds, else NULL."""
    return F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in rules])


def _missing(c: str) -> Column:
    return F.col(c).isNull()


def _too_long(c: str, n: int) -> Column:
    return F.length(F.col(c)) > n


def _bad_decimal(c: str, p: int, s: int) -> Column:
    return ~fits_decimal(F.col(c), p, s)


def _split(checked: DataFrame, rule_col: str = "rule", cache: bool = True) -> Conformed:
    """Valid rows and quarantine from one checked table.

    With ``cache`` the checked rows (after de-duplication and reference joins)
    are kept between the two writes; without it each write recomputes them,
    which is cheaper when the rules are per-row checks over a large table.
    """
    if not cache:
        return Conformed(checked.where(F.col(rule_col).isNull()).drop(rule_col),
                         checked.where(F.col(rule_col).isNotNull()))
    checked = checked.cache()
    return Conformed(checked.where(F.col(rule_col).isNull()).drop(rule_col),
                     checked.where(F.col(rule_col).isNotNull()), checked)


def _repeated_key(valid_rows: DataFrame, key: list[str], name: str) -> DataFrame:
    """Flags keys held by two or more distinct valid rows."""
    return (valid_rows.groupBy(*key).agg(F.count("*").alias("_n"))
            .where(F.col("_n") >= 2).select(*key, F.lit(name).alias("_key_rule")))


def _apply_key_rule(checked: DataFrame, key: list[str], name: str) -> DataFrame:
    dup = _repeated_key(checked.where(F.col("rule").isNull()), key, name)
    out = checked.join(dup, key, "left")
    return out.withColumn("rule", F.coalesce("rule", F.when(F.col("rule").isNull(),
                                                               F.col("_key_rule")))).drop("_key_rule")


def conform_games(games: DataFrame) -> Conformed:
    rows = games.distinct()
    rules = [
        ("game_id_missing", _missing("game_id")),
        ("game_id_length", _too_long("game_id", 15)),
        ("price_missing", _missing("price")),
        ("price_type", _bad_decimal("price", 5, 2)),
        ("discount_price_missing", _missing("discount_price")),
        ("discount_price_type", _bad_decimal("discount_price", 5, 2)),
        ("app_name_missing", _missing("app_name")),
        ("app_name_length", _too_long("app_name", 50)),
        ("achievements_type", _bad_decimal("achievements", 2, 0)),
        ("recent_reviews_type", _bad_decimal("recent_reviews", 5, 0)),
        ("recent_rating_type", _bad_decimal("recent_rating", 3, 1)),
        ("all_reviews_type", _bad_decimal("all_reviews", 10, 0)),
        ("all_rating_type", _bad_decimal("all_rating", 3, 0)),
        ("price_check", ~((to_decimal(F.col("price"), 5, 2) > to_decimal(F.col("discount_price"), 5, 2))
                          & (to_decimal(F.col("discount_price"), 5, 2) >= 0))),
    ]
    checked = rows.withColumn("rule", first_failure(rules))
    # Both key rules look at the rows valid so far: a game_id held by two
    # distinct rows, or a title held by rows of different games, invalidates
    # all of those rows.
    titles = (checked.where(F.col("rule").isNull()).groupBy("app_name")
              .agg(F.count_distinct("game_id").alias("_g")).where(F.col("_g") >= 2)
              .select("app_name", F.lit("app_name_repeated").alias("_title_rule")))
    checked = _apply_key_rule(checked, ["game_id"], "game_id_repeated")
    checked = (checked.join(titles, "app_name", "left")
               .withColumn("rule", F.coalesce("rule", F.col("_title_rule")))
               .drop("_title_rule"))
    part = _split(checked.select(*games.columns, "rule"))
    valid = part.valid.select(
        "game_id", to_decimal(F.col("price"), 5, 2).alias("price"), "early_access",
        to_decimal(F.col("achievements"), 2, 0).alias("achievements"), "app_name",
        to_decimal(F.col("discount_price"), 5, 2).alias("discount_price"), "release_date",
        to_decimal(F.col("recent_reviews"), 5, 0).alias("recent_reviews"),
        to_decimal(F.col("recent_rating"), 3, 1).alias("recent_rating"),
        to_decimal(F.col("all_reviews"), 10, 0).alias("all_reviews"),
        to_decimal(F.col("all_rating"), 3, 0).alias("all_rating"))
    return Conformed(valid, part.quarantine, part.checked)


def conform_users(users: DataFrame) -> Conformed:
    rows = users.distinct()
    rules = [
        ("user_id_missing", _missing("user_id")),
        ("user_id_length", _too_long("user_id", 50)),
        ("playtime_total_forever_type", _bad_decimal("playtime_total_forever", 10, 0)),
        ("playtime_total_2week_type", _bad_decimal("playtime_total_2week", 10, 0)),
    ]
    checked = _apply_key_rule(rows.withColumn("rule", first_failure(rules)), ["user_id"],
                              "user_id_repeated")
    part = _split(checked.select(*users.columns, "rule"))
    valid = part.valid.select(
        "user_id", to_decimal(F.col("playtime_total_forever"), 10, 0).alias("playtime_total_forever"),
        to_decimal(F.col("playtime_total_2week"), 10, 0).alias("playtime_total_2week"))
    return Conformed(valid, part.quarantine, part.checked)


def _flag_known(df: DataFrame, parent: DataFrame, col: str, flag: str) -> DataFrame:
    ids = parent.select(col).distinct().withColumn(flag, F.lit(True))
    return df.join(ids, col, "left")


def conform_play(play: DataFrame, users: DataFrame, games: DataFrame) -> Conformed:
    """``users`` and ``games`` are the conformed tables (the references)."""
    rows = play.distinct()
    rows = _flag_known(_flag_known(rows, users, "user_id", "_user_ok"), games, "game_id", "_game_ok")
    rules = [
        ("user_id_missing", _missing("user_id")),
        ("user_id_length", _too_long("user_id", 50)),
        ("user_id_unknown", F.col("_user_ok").isNull()),
        ("game_id_missing", _missing("game_id")),
        ("game_id_length", _too_long("game_id", 15)),
        ("game_id_unknown", F.col("_game_ok").isNull()),
        ("playtime_forever_missing", _missing("playtime_forever")),
        ("playtime_forever_type", _bad_decimal("playtime_forever", 12, 0)),
        ("playtime_2week_missing", _missing("playtime_2week")),
        ("playtime_2week_type", _bad_decimal("playtime_2week", 12, 0)),
    ]
    checked = _apply_key_rule(rows.withColumn("rule", first_failure(rules)),
                              ["user_id", "game_id"], "key_repeated")
    part = _split(checked.select(*play.columns, "rule"))
    valid = part.valid.select(
        "user_id", "game_id",
        to_decimal(F.col("playtime_forever"), 12, 0).alias("playtime_forever"),
        to_decimal(F.col("playtime_2week"), 12, 0).alias("playtime_2week"))
    return Conformed(valid, part.quarantine, part.checked)


def review_rules() -> list[tuple[str, Column]]:
    return [
        ("user_id_length", _too_long("user_id", 50)),
        ("game_id_length", _too_long("game_id", 15)),
        ("funny_length", _too_long("funny", 50)),
        ("help_score_type", _bad_decimal("help_score", 3, 2)),
    ]


def conform_reviews(reviews: DataFrame) -> Conformed:
    """Reviews have no key and no reference: every valid row is kept, repeats too.

    The rules are per-row, so the feed is not cached between the two writes.
    """
    checked = reviews.withColumn("rule", first_failure(review_rules()))
    part = _split(checked, cache=False)
    valid = part.valid.withColumn("help_score", to_decimal(F.col("help_score"), 3, 2))
    return Conformed(valid, part.quarantine, part.checked)


def conform_bundles(bundles: DataFrame) -> Conformed:
    rows = bundles.distinct()
    bp = to_decimal(F.col("bundle_price"), 6, 0)
    bfp = to_decimal(F.col("bundle_final_price"), 6, 0)
    d = to_decimal(F.col("bundle_discount"), 2, 2)

    def fails(cond: Column) -> Column:
        return ~F.coalesce(cond, F.lit(True))

    rules = [
        ("bundle_id_missing", _missing("bundle_id")),
        ("bundle_id_length", _too_long("bundle_id", 15)),
        ("bundle_name_length", _too_long("bundle_name", 100)),
        ("bundle_price_type", _bad_decimal("bundle_price", 6, 0)),
        ("bundle_final_price_type", _bad_decimal("bundle_final_price", 6, 0)),
        ("bundle_discount_type", _bad_decimal("bundle_discount", 2, 2)),
        ("final_within_price", fails(bp >= bfp) | fails(bfp >= 0)),
        ("discount_share", fails(d >= 0) | fails(d <= 1)),
    ]
    checked = _apply_key_rule(rows.withColumn("rule", first_failure(rules)), ["bundle_id"],
                              "bundle_id_repeated")
    part = _split(checked.select(*bundles.columns, "rule"))
    valid = part.valid.select("bundle_id", "bundle_name", bp.alias("bundle_price"),
                              bfp.alias("bundle_final_price"), d.alias("bundle_discount"))
    return Conformed(valid, part.quarantine, part.checked)


def conform_bundle_game(bundle_game: DataFrame, games: DataFrame) -> Conformed:
    """Membership rows whose game is in the conformed catalogue; bundles are not checked."""
    # Every raw row is checked (an invalid row repeated is quarantined each
    # time); the valid pairs are kept once.
    rows = _flag_known(bundle_game, games, "game_id", "_game_ok")
    rules = [
        ("bundle_id_missing", _missing("bundle_id")),
        ("bundle_id_length", _too_long("bundle_id", 15)),
        ("game_id_missing", _missing("game_id")),
        ("game_id_length", _too_long("game_id", 15)),
        ("game_id_unknown", F.col("_game_ok").isNull()),
    ]
    part = _split(rows.withColumn("rule", first_failure(rules)).select(*bundle_game.columns, "rule"))
    return Conformed(part.valid.select("bundle_id", "game_id").distinct(), part.quarantine,
                     part.checked)


ATTRIBUTE_LIMITS = {"tags": ("tag", "tag_name", 50), "genres": ("genre", "genre_name", 50),
                    "languages": ("language", "language_name", 100),
                    "developers": ("developer", "developer_name", 100),
                    "publishers": ("publisher", "publisher_name", 50), "specs": ("spec", "spec_name", 50)}


def conform_attribute(table: str, rows: DataFrame, games: DataFrame) -> Conformed:
    kind, name, limit = ATTRIBUTE_LIMITS[table]
    flagged = _flag_known(rows, games, "game_id", "_game_ok")
    rules = [
        ("game_id_missing", _missing("game_id")),
        ("game_id_unknown", F.col("_game_ok").isNull()),
        (f"{name}_missing", _missing(name)),
        (f"{name}_length", _too_long(name, limit)),
    ]
    part = _split(flagged.withColumn("rule", first_failure(rules)).select(*rows.columns, "rule"))
    return Conformed(part.valid.select("game_id", name).distinct(), part.quarantine, part.checked)


def attributes_long(conformed: dict[str, DataFrame]) -> DataFrame:
    """(kind, game_id, name) over conformed attribute tables."""
    frames = [df.select(F.lit(ATTRIBUTE_LIMITS[t][0]).alias("kind"), "game_id",
                        F.col(ATTRIBUTE_LIMITS[t][1]).alias("name"))
              for t, df in conformed.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
