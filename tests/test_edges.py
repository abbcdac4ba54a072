"""Hand-built rows for the rules that the generated tables exercise only lightly."""

import datetime as dt
from decimal import Decimal

from ludex.plans import bundles
from ludex.sources import conform


def test_games_conform_rules(spark):
    d = Decimal
    rows = [
        ("1", d("10.00"), None, 5, "Alpha", d("5.00"), None, None, None, None, None),
        ("2", d("999.995"), None, 5, "Beta", d("5.00"), None, None, None, None, None),   # rounds to 1000.00
        ("3", d("10.00"), None, 100, "Gamma", d("5.00"), None, None, None, None, None),  # achievements
        ("4", d("10.00"), None, 5, "Delta", d("10.00"), None, None, None, None, None),   # price = discount
        ("5", d("10.00"), None, 5, "Same", d("5.00"), None, None, None, None, None),
        ("6", d("10.00"), None, 5, "Same", d("5.00"), None, None, None, None, None),     # title twice
        ("7", d("10.00"), None, 5, "Seven", d("5.00"), None, None, None, None, None),
        ("7", d("12.00"), None, 5, "Seven", d("5.00"), None, None, None, None, None),    # id twice
        ("8", d("10.00"), None, 5, "x" * 51, d("5.00"), None, None, None, None, None),   # title length
        ("1", d("10.00"), None, 5, "Alpha", d("5.00"), None, None, None, None, None),    # exact repeat
        ("9", d("0.00"), None, 5, "Free", d("0.00"), None, None, None, None, None),      # free: 0 > 0 fails
    ]
    games = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9], r[10]) for r in rows],
        "game_id string, price decimal(7,3), early_access boolean, achievements int, "
        "app_name string, discount_price decimal(7,2), release_date date, recent_reviews int, "
        "recent_rating decimal(5,1), all_reviews bigint, all_rating int")
    out = conform.conform_games(games)
    assert sorted(r.game_id for r in out.valid.collect()) == ["1"]
    rules = {(r.game_id, r.rule) for r in out.quarantine.collect()}
    assert rules == {("2", "price_type"), ("3", "achievements_type"), ("4", "price_check"),
                     ("5", "app_name_repeated"), ("6", "app_name_repeated"),
                     ("7", "game_id_repeated"), ("8", "app_name_length"), ("9", "price_check")}


def test_bundle_contents_with_unknown_and_unpriced_games(spark):
    bundles_df = spark.createDataFrame([("B1", Decimal("20.00")), ("B2", None), ("B3", Decimal("1"))],
                                       "bundle_id string, bundle_final_price decimal(8,2)")
    bg = spark.createDataFrame([("B1", "1"), ("B1", "2"), ("B1", "2"), ("B1", "zz"), ("B2", "3")],
                               "bundle_id string, game_id string")
    games = spark.createDataFrame([("1", Decimal("9.99")), ("1", Decimal("7.50")), ("2", Decimal("15.00")),
                                   ("3", None)], "game_id string, price decimal(7,2)")
    got = {r.bundle_id: r for r in bundles.bundle_contents(bundles_df, bg, games).collect()}
    assert got["B1"].games == ["1", "2"] and got["B1"].list_total == Decimal("22.50")
    assert got["B1"].savings == Decimal("2.50") and got["B1"].unknown_games == 1
    assert got["B2"].games == ["3"] and got["B2"].list_total is None and got["B2"].savings is None
    assert got["B3"].games == [] and got["B3"].unknown_games == 0
