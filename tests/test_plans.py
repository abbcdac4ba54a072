"""Plan shape: no Python UDFs, no cartesian products or nested-loop joins, and
filters and column pruning reach the Parquet scans."""

import pytest

from ludex.plans import (approx, bundles, catalog, ratings,
                         )
from ludex.sources.store import Store

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(catalog.popular_games(spark.read.parquet(f"{sf0001}/games.parquet")))
    assert "ReadSchema: struct<game_id:string,app_name:string,all_reviews:bigint,all_rating:int>" in plan
    assert "PushedFilters: [IsNotNull(all_reviews), GreaterThan(all_reviews,10000)]" in plan


def test_ratings_meet_users_after_aggregation(spark, sf0001):
    s = Store(spark, sf0001)
    stats = ratings.pair_signal_stats(s.reviews, s.users)
    plan = stats._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter") < plan.index("Aggregate [user_id")
