from collections import Counter
from itertools import combinations

import pytest

from ludex.plans import bundles, insights
from ludex.sources.store import Store
from tests.compare import assert_same

CASES = [
    ("user_feature_ranking", insights.user_feature_ranking_job, insights.USER_FEATURE_RANKING_SQL),
    ("user_taste_drift", insights.user_taste_drift_job, insights.USER_TASTE_DRIFT_SQL),
    ("review_keywords", insights.review_keywords_job, insights.REVIEW_KEYWORDS_SQL),
    ("bundle_price_audit", bundles.bundle_price_audit_job, bundles.BUNDLE_PRICE_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_taste_drift_keeps_vanished_genres(spark):
    import datetime as dt
    reviews = spark.createDataFrame(
        [("u", "1", dt.date(2020, 5, 1)), ("u", "2", dt.date(2020, 6, 1)), ("u", "2", dt.date(2023, 1, 1)),
         ("u", "2", dt.date(2023, 2, 1)), ("u", "9", dt.date(2021, 1, 1)), (None, "1", dt.date(2020, 1, 1))],
        "user_id string, game_id string, posted_time date")
    genres = spark.createDataFrame([("1", " Action"), ("2", "indie"), ("2", "INDIE "), ("9", " ")],
                                   "game_id string, genre_name string")
    got = {(r.year, r.genre): (r.games, r.share, r.change)
           for r in insights.user_taste_drift(reviews, genres).collect()}
    assert got == {(2020, "action"): (1, 0.5, None), (2020, "indie"): (1, 0.5, None),
                   (2023, "action"): (0, 0.0, -0.5), (2023, "indie"): (1, 1.0, 0.5)}


def test_proposed_bundles_match_brute_force(spark):
    libraries = {f"u{u:03d}": {f"g{g}" for g in range(9) if (u * (g + 3)) % 7 < 3} for u in range(60)}
    libraries |= {f"v{u:03d}": {"unlisted", f"only{u}"} for u in range(30)}
    rows = [(u, g) for u, gs in libraries.items() for g in gs]
    play = spark.createDataFrame(rows + rows[:50], "user_id string, game_id string")
    games = spark.createDataFrame([(f"g{g}",) for g in range(9)], "game_id string")
    held = {"b1": {"g0", "g1", "g2", "x"}, "b2": {"g3"}}
    members = spark.createDataFrame([(b, g) for b, gs in held.items() for g in gs] + [("b1", "g0")],
                                    "bundle_id string, game_id string")
    owners = Counter()
    for gs in libraries.values():
        listed = sorted(g for g in gs if g.startswith("g"))
        owners.update(c for n in range(2, 10) for c in combinations(listed, n))
    want = {c: n for c, n in owners.items() if n >= 2 and 6 * n >= len(libraries)
            and not any(set(c) <= b for b in held.values())}
    got = bundles.propose_bundles(play, games, members, one_in=6).collect()
    assert want and {tuple(r.game_ids): r.owners for r in got} == want
    assert all(r.size == len(r.game_ids) for r in got) and len(got) == len(want)


def test_no_libraries_propose_nothing(spark, sf0001):
    s = Store(spark, sf0001)
    assert bundles.propose_bundles(s.play.where("false"), s.games, s.bundle_game).count() == 0
