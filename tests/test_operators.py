from pyspark.sql import functions as F

from ludex.operators.indexing import dense_index
from ludex.operators.topk import top_k, top_k_per_group


def test_dense_index_is_contiguous_and_ordered(spark):
    ids = spark.range(5000).select(F.format_string("k%d", "id").alias("key")).repartition(7)
    ids = ids.unionByName(spark.createDataFrame([("Zed",), ("ann",), (None,), ("k1",)], "key string"))
    got = dense_index(ids, "key", "i").orderBy("i").collect()
    keys = sorted({r.key for r in ids.collect() if r.key is not None})
    assert [r.i for r in got] == list(range(len(keys)))
    assert [r.key for r in got] == keys                     # code point order: 'Zed' < 'ann'


def test_top_k_orders_and_ranks(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 3, "w"), ("a", 1, "z"), ("b", 2, "y")],
                               "g string, v int, id string")
    got = sorted(tuple(r) for r in top_k_per_group(
        df, ["g"], [F.col("v").desc(), F.col("id").asc()], 2).collect())
    assert got == [("a", 3, "w", 1), ("a", 3, "x", 2), ("b", 2, "y", 1)]
    assert [r.id for r in top_k(df, [F.col("v").desc(), F.col("id").asc()], 3)
            .orderBy("rank").collect()] == ["w", "x", "y"]
