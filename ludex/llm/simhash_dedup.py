"""Near-duplicate groups by SimHash, found through a byte-position index.

Every document gets a 64-bit fingerprint of its word shingles.  Two
fingerprints that differ in at most ``max_bits`` bits share at least
``8 - max_bits`` of their eight positional bytes.  The index lists every
distinct fingerprint under combinations of positional bytes chosen so that any
such pair meets in one list; for each pair that meets, the shared bytes are
counted, pairs below the guaranteed minimum are dropped, and the bit distance
of the rest is verified.  Long lists are indexed again by further bytes, which
loses no pair, instead of being compared whole.

Copies share one fingerprint and enter the index once, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.common import read_table, saved
from ludex.operators.components import linked_components

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
#: Lists longer than this are indexed again by more bytes.
LONG_LIST = 200


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint; 0 for a text without words.

    ASCII letters are lower-cased.  A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    count = max(1, len(words) - shingle_words + 1)
    if count == 1:
        return digest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:count - 1] + 1))
    ones = np.zeros(64, np.int64)
    step = 1 << 16  # bounds the bit matrix of a very long text
    for at in range(0, count, step):
        spans = zip(starts[at:at + step].tolist(),
                    ends[shingle_words - 1:][at:at + step].tolist(), strict=True)
        hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print): the fingerprint of every document as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(prints.view(np.int64))],
                names=["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, print long")


def _mask(positions: tuple[int, ...]) -> int:
    value = sum(0xFF << (8 * p) for p in positions)
    return value - (1 << 64) if value >> 63 else value


def _index_keys(max_bits: int) -> list[tuple[int, ...]]:
    """Byte positions of each index key.

    The eight bytes form ``max_bits + 2`` chunks; at most ``max_bits`` of them
    differ, so two whole chunks agree.
    """
    chunks = np.array_split(np.arange(8), max_bits + 2)
    return [tuple(int(p) for c in pair for p in c) for pair in combinations(chunks, 2)]


def _listed(prints: DataFrame, keys: list[tuple[int, ...]]) -> DataFrame:
    return prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("key"), F.col("print").bitwiseAND(F.lit(_mask(k))).alias("bytes"))
        for i, k in enumerate(keys)])).alias("entry")).select("print", "entry.*")


def _meeting(listed: DataFrame, by: list[str]) -> DataFrame:
    other = listed.withColumnRenamed("print", "other")
    return listed.join(other, by).where(F.col("print") < F.col("other")).select("print", "other")


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS,
                  long_list: int = LONG_LIST) -> DataFrame:
    """Pairs (print, other) of distinct fingerprints at most ``max_bits`` bits apart."""
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be between 0 and 6")
    keys, least = _index_keys(max_bits), 8 - max_bits
    listed = _listed(prints.select("print").distinct(), keys)
    sizes = listed.groupBy("key", "bytes").count().where("count > 1")
    listed = saved(listed.join(sizes, ["key", "bytes"]), "byte-lists")
    pairs = _meeting(listed.where(F.col("count") <= long_list).drop("count"), ["key", "bytes"])
    long = listed.where(F.col("count") > long_list)
    # Members of a long list agree in its bytes; among the others, enough must agree as well.
    finer = F.lit(None).cast("array<bigint>")
    for i, key in enumerate(keys):
        rest = [p for p in range(8) if p not in key]
        masks = [_mask(c) for c in combinations(rest, max(0, least - len(key)))]
        finer = F.when(F.col("key") == i, F.array(*[F.lit(m) for m in masks]).cast(
            "array<bigint>")).otherwise(finer)
    long = long.withColumn("more", F.explode(finer)).select(
        "print", "key", "bytes", "more", F.col("print").bitwiseAND(F.col("more")).alias("finer"))
    pairs = pairs.unionByName(_meeting(long, ["key", "bytes", "more", "finer"]))
    differ = F.col("print").bitwiseXOR(F.col("other"))
    shared = sum(F.when(differ.bitwiseAND(F.lit(_mask((p,)))) == 0, 1).otherwise(0)
                 for p in range(8))
    return pairs.where((shared >= least) & (F.bit_count(differ) <= max_bits)).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id that can be reached over links of at
    most ``max_bits`` differing bits.  Texts that are null or without words
    have fingerprint zero and form a group like any other.  Only doc_id and
    text are read; other columns are ignored.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    links = linked_prints(prints, max_bits)
    groups = linked_components(links, "print", "other").withColumnsRenamed(
        {"node": "print", "component": "root"})
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first_doc"))
    rooted = first.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    placed = saved(rooted.join(lowest, "root").select("print", "component_id"), "print-groups")
    return prints.join(placed, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
