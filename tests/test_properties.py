import random
import re

import pytest
from pyspark.sql import functions as F

from ludex.plans import integrity, ratings
from ludex.sources.store import Store


def _brute_like(text: str, title: str) -> bool:
    """Contains-match of ``text`` in ``title`` with %, _ and backslash escapes."""
    out, i = [], 0
    while i < len(text):
        c = text[i]
        if c == "\\":
            if i + 1 == len(text):
                return False
            out.append(re.escape(text[i + 1]))
            i += 2
            continue
        out.append(".*" if c == "%" else "." if c == "_" else re.escape(c))
        i += 1
    return re.search("".join(out), title.lower(), re.S) is not None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ratings_lie_in_range(spark, request, folder):
    s = Store(spark, request.getfixturevalue(folder))
    r = ratings.build_ratings(s.reviews, s.users)
    bad = r.where((F.col("rating") < 0) | (F.col("rating") > 6) | F.col("rating").isNull())
    assert bad.count() == 0


def test_no_reference_to_a_deleted_game_survives(spark, sf001, tmp_path):
    s = Store(spark, sf001)
    doomed = s.games.select("game_id").distinct().orderBy("game_id").limit(20)
    integrity.delete_games(s, doomed, str(tmp_path))
    ids = {r.game_id for r in doomed.collect()}
    for t in ["games", "play", "bundle_game", "tags", "genres", "languages", "developers"]:
        left = {r.game_id for r in spark.read.parquet(f"{tmp_path}/{t}").select("game_id").collect()}
        assert not (left & ids), t
