"""Dense 0..n-1 numbering of distinct keys, in key order, without a global window.

A window without PARTITION BY would pull every key into one task.  Instead
the distinct keys are range-partitioned and sorted, the layout is fixed with a
reliable checkpoint (so every later read sees the same partitions), each row
gets its position inside its partition, and a table with one row per
partition supplies the offsets.  That table is as small as the partition
count, which is what makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import reliable_checkpoint

_POS_BITS = 33


def dense_index(df: DataFrame, key: str, index_col: str) -> DataFrame:
    """One row per distinct non-null ``key`` with ``index_col`` = its 0-based
    position in ascending order (strings by code point)."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    ordered = reliable_checkpoint(keys.orderBy(key)
                                  .withColumn("_mid", F.monotonically_increasing_id()))
    located = ordered.select(
        key,
        F.shiftright("_mid", _POS_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)).alias("_pos"))
    sizes = located.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    return (located.join(F.broadcast(offsets), "_part")
            .select(key, (F.col("_offset") + F.col("_pos")).cast("int").alias(index_col)))
