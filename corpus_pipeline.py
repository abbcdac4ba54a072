"""From raw documents to a mixed training corpus.

Documents that fail the quality rules go, one document of each group of near
duplicates stays, documents that quote a benchmark go, credentials in the rest
are blanked, and the sources are mixed to their target weights.  Each stage is
written as Parquet and read again by the next, so that a failure repeats one
stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.common import read_table, saved
from ludex.llm.compression_rules import compression_verdicts
from ludex.llm.decontamination import decontaminated
from ludex.llm.mixing import mixed_corpus
from ludex.llm.secrets import common_words, redacted, scan_secrets, starter_findings, train_filter
from ludex.llm.simhash_dedup import near_duplicate_groups


def keyed(docs: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """``docs`` with a key, and the same rows with the key as their doc_id.

    The key is the doc_id; documents without one are known by their content.
    """
    key = "_".join(("key", *docs.columns))  # no column of ``docs`` can have this name
    with_key = docs.withColumn(key, F.coalesce("doc_id", F.xxhash64(*docs.columns)))
    return with_key, with_key.withColumn("doc_id", F.col(key)).drop(key), key


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose counts and compression ratios are those of ordinary text; equal rows share their verdict."""
    with_key, named, key = keyed(docs)
    good = compression_verdicts(named).where("kept").select(F.col("doc_id").alias(key))
    return with_key.join(good, key, "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates, once if its row is repeated."""
    with_key, named, key = keyed(docs)
    groups = near_duplicate_groups(named, shingle_words=3, max_bits=2)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return with_key.join(first, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark; those without an id are judged like others."""
    return decontaminated(docs, read_table(spark, tables_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Secrets are blanked in place; every document stays, with its new length."""
    words = common_words(docs)
    forest = train_filter(starter_findings(spark), dictionary=words)
    with_key, named, key = keyed(docs)
    found = scan_secrets(named, forest, dictionary=words).withColumnRenamed("doc_id", key)
    clean = redacted(with_key, found, key=key)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The texts of the mix, in the slots of its output shards."""
    return mixed_corpus(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_quotes),
    ("secret scan", blank_secrets),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
