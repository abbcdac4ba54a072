import numpy as np
import pytest

from ludex.plans import collaborative as cf
from ludex.plans.ratings import split_ratings
from ludex.sources.store import Store


@pytest.fixture(scope="module")
def run(spark, sf0001, tmp_path_factory):
    return cf.train_rating_model(spark, sf0001, str(tmp_path_factory.mktemp("model")))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_saved_model_serves_without_fitting(spark, run, sf0001, monkeypatch):
    games = Store(spark, sf0001).games
    want = _rows(cf.personal_recommendations(run, games))
    monkeypatch.setattr(cf.ALS, "fit", None)
    users = sorted({r[0] for r in want})
    everyone = spark.createDataFrame([(u,) for u in users], "user_id string")
    assert _rows(cf.serve_saved_model(spark, run.out_dir, everyone, games)) == want
    few = spark.createDataFrame([(users[3],), (users[3],), (None,), ("nobody",)], "user_id string")
    assert _rows(cf.serve_saved_model(spark, run.out_dir, few, games)) == [
        r for r in want if r[0] == users[3]]
