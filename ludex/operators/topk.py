"""Top-k rows per group.

``row_number() <= k`` over a per-group window is planned by Spark with a
``WindowGroupLimit`` before the shuffle, so each task keeps only k rows per
group it has seen; a hot group never travels whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``; number them 1..k.

    ``order`` must be total (end it with a unique key) so ties are repeatable.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def first_per_group(df: DataFrame, group_cols: Sequence[str],
                    order: Sequence[Column]) -> DataFrame:
    """The first row of each group in ``order`` (a total order), without a rank column."""
    tmp = "__first_rank"
    return top_k_per_group(df, group_cols, order, 1, tmp).drop(tmp)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k with a 1..k rank column.

    Spark plans ``orderBy().limit()`` as ``TakeOrderedAndProject``: each task
    keeps k rows and only k x tasks rows reach the final merge.
    """
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # The window runs over at most k rows (after the limit).
    return limited.withColumn(rank_col, F.row_number().over(w))
