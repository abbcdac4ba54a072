"""Counting documents and tokens in flat token files that have no index.

A token file is a plain run of 16-bit numbers: token ids plus one, with a zero
after each document.  Files are read in records of equal size, whatever their
length.  Each record is searched for zeros in one vectorised step; documents
that cross record borders are put together by a prefix scan over the records'
last separators, so no task needs more than one record.
"""

from __future__ import annotations

import base64
import re
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.common import read_table, saved
from ludex.session import new_run_dir

RECORD_BYTES = 1 << 18
PADDING = 0xFFFF
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


_LONG_SPACE = re.compile(r"(\s{100000})")


def write_token_files(docs: DataFrame, ranks_file: str, path: str,
                      record_bytes: int = RECORD_BYTES) -> None:
    """Tokenise the texts into flat files under ``path``, one per task.

    ``ranks_file`` has a tokenizer's merge ranks (base64 token and rank on each
    line, under 65,534 of them).  Every file is padded to whole records.  Null
    and empty texts become documents of no tokens.  White space is encoded in
    parts where more than 100,000 characters of it stand together.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    if max(ranks.values()) + 1 >= PADDING:
        raise ValueError("token ids must fit 16 bits")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        written = 0
        for batch in batches:
            rows = []
            for text in batch.column(0):
                parts = _LONG_SPACE.split(text.as_py() or "")
                ids = np.array([i for part in parts if part for i in coder.encode_ordinary(part)], np.int64) + 1
                rows.append(ids.astype("<u2").tobytes())
                written += len(rows[-1]) + 2
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["value"])
        if written % record_bytes:
            rest = record_bytes - written % record_bytes - 2 or record_bytes
            yield pa.RecordBatch.from_arrays([pa.array([b"\xff" * rest], pa.binary())], names=["value"])

    # The writer puts its line separator, two zero bytes, after every document.
    docs.select("text").mapInArrow(run, "value binary").select(F.col("value").cast("string")).write.option(
        "lineSep", "\0\0").text(path)


def _separators(spark: SparkSession, path: str, record_bytes: int) -> DataFrame:
    """(part, record, size, padded, last, ends): where documents end in each record."""
    def scan(part: int, records: Iterator[bytes]) -> Iterator[tuple]:
        for number, record in enumerate(records):
            ids = np.frombuffer(record, "<u2")
            ends = np.flatnonzero(ids == 0)
            padded = bool(len(ends) and ends[-1] and ids[ends[-1] - 1] == PADDING)
            last = int(ends[-1]) if len(ends) else None
            yield part, number, len(ids), padded, last, ends.astype("<i4").tobytes()

    found = spark.sparkContext.binaryRecords(path, record_bytes).mapPartitionsWithIndex(scan)
    return spark.createDataFrame(
        found, "part int, record int, size long, padded boolean, last long, ends binary")


def count_tokens(spark: SparkSession, path: str, record_bytes: int = RECORD_BYTES) -> DataFrame:
    """One row per document of the token files: first_token and n_tokens.

    first_token is the document's place in all files read one after the other,
    separators included.  Padding is left out; a folder without documents gives
    no rows.
    """
    records = saved(_separators(spark, path, record_bytes), "token-records")
    # Prefix scan: sums place each record, maxima carry the last separator before it.  Both run
    # inside each file split first, then over one row for each split.
    before = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part").orderBy("record").rowsBetween(*before)
    placed = records.withColumn("at", F.coalesce(F.sum("size").over(inside), F.lit(0))).withColumn(
        "end", F.col("at") + F.col("last")).withColumn("open", F.max("end").over(inside))
    across = Window.orderBy("part").rowsBetween(*before)
    splits = records.groupBy("part").agg(F.sum("size").alias("split_size")).join(
        placed.groupBy("part").agg(F.max("end").alias("split_end")), "part")
    splits = splits.withColumn("offset", F.coalesce(F.sum("split_size").over(across), F.lit(0)))
    splits = splits.select("part", "offset", F.coalesce(F.max(
        F.col("offset") + F.col("split_end")).over(across), F.lit(-1)).alias("open_split"))
    stitched = placed.join(splits, "part").select(
        (F.col("offset") + F.col("at")).alias("start"),
        F.coalesce(F.col("offset") + F.col("open"), F.col("open_split")).alias("open"), "padded", "ends")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, opened, padded, ends in zip(*batch.columns, strict=True):
                ends = start.as_py() + np.frombuffer(ends.as_py(), "<i4").astype(np.int64)
                first = np.concatenate(([opened.as_py()], ends[:-1]))[:len(ends)] + 1
                size = len(ends) - padded.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first[:size]), pa.array((ends - first)[:size])],
                    names=["first_token", "n_tokens"])

    return stitched.mapInArrow(run, "first_token long, n_tokens long")


def count_tokens_job(spark: SparkSession, tables_dir: str,
                     ranks_file: str | None = None) -> DataFrame:
    """Tokenise all documents into flat files and count the tokens of each document there.

    Without ``ranks_file``, the folder in the environment variable
    TOKENIZER_DIR must hold byte_bpe_50k.tiktoken.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), ranks_file, path)
    return count_tokens(spark, path)
