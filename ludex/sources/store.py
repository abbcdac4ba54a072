"""Raw store tables: their schemas as delivered, and a reader.

Tables arrive as one Parquet dataset per name in a folder.  Reading with an
explicit schema keeps the plans stable (no inference pass) and lets Parquet
prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "games": T.StructType([
        T.StructField("game_id", S), T.StructField("price", T.DecimalType(7, 2)),
        T.StructField("early_access", T.BooleanType()),
        T.StructField("achievements", T.IntegerType()), T.StructField("app_name", S),
        T.StructField("discount_price", T.DecimalType(7, 2)),
        T.StructField("release_date", T.DateType()),
        T.StructField("recent_reviews", T.IntegerType()),
        T.StructField("recent_rating", T.DecimalType(5, 1)),
        T.StructField("all_reviews", T.LongType()),
        T.StructField("all_rating", T.IntegerType()),
    ]),
    "users": T.StructType([
        T.StructField("user_id", S),
        T.StructField("playtime_total_forever", T.LongType()),
        T.StructField("playtime_total_2week", T.LongType()),
    ]),
    "play": T.StructType([
        T.StructField("user_id", S), T.StructField("game_id", S),
        T.StructField("playtime_forever", T.LongType()),
        T.StructField("playtime_2week", T.LongType()),
    ]),
    "reviews": T.StructType([
        T.StructField("user_id", S), T.StructField("game_id", S),
        T.StructField("funny", S), T.StructField("posted_time", T.DateType()),
        T.StructField("last_edited_time", T.DateType()),
        T.StructField("help_score", T.DecimalType(5, 2)),
        T.StructField("help_num", T.IntegerType()),
        T.StructField("recommend", T.BooleanType()), T.StructField("review", S),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    "tags": T.StructType([T.StructField("game_id", S), T.StructField("tag_name", S)]),
    "genres": T.StructType([T.StructField("game_id", S), T.StructField("genre_name", S)]),
    "languages": T.StructType([T.StructField("game_id", S),
                               T.StructField("language_name", S)]),
    "developers": T.StructType([T.StructField("game_id", S),
                                T.StructField("developer_name", S)]),
    "publishers": T.StructType([T.StructField("game_id", S),
                                T.StructField("publisher_name", S)]),
    "specs": T.StructType([T.StructField("game_id", S), T.StructField("spec_name", S)]),
    "bundles": T.StructType([
        T.StructField("bundle_id", S), T.StructField("bundle_name", S),
        T.StructField("bundle_price", T.DecimalType(8, 2)),
        T.StructField("bundle_final_price", T.DecimalType(8, 2)),
        T.StructField("bundle_discount", T.DecimalType(4, 2)),
    ]),
    "bundle_game": T.StructType([T.StructField("bundle_id", S),
                                 T.StructField("game_id", S)]),
    "signups": T.StructType([
        T.StructField("signup_id", T.LongType()), T.StructField("user_id", S),
        T.StructField("answers", T.ArrayType(T.StructType([
            T.StructField("game_id", S), T.StructField("score", T.IntegerType())]))),
        T.StructField("submitted_at", T.TimestampType()),
    ]),
    "searches": T.StructType([
        T.StructField("query_id", T.LongType()), T.StructField("user_id", S),
        T.StructField("text", S), T.StructField("asked_at", T.TimestampType()),
    ]),
}

# The attribute tables and the name column each one carries.
ATTRIBUTE_TABLES = {
    "tags": "tag_name",
    "genres": "genre_name",
    "languages": "language_name",
    "developers": "developer_name",
}

# Two more of the same kind, which few deliveries hold; they are loaded on their own.
FEATURE_TABLES = {"publishers": "publisher_name", "specs": "spec_name"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Store:
    """Lazy access to the raw tables of one folder: ``Store(spark, d).games``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def read_database_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                        partition_column: str | None = None, lower_bound: int | None = None,
                        upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a store table from a database over JDBC.

    With a numeric ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries that run in parallel; without them the
    whole table comes through one connection, which only suits small tables.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound,
                           numPartitions=num_partitions or spark.sparkContext.defaultParallelism,
                           properties=properties)
