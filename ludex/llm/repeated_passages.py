"""Removal of long passages that an earlier document already holds.

A passage of ``window`` consecutive words is a repeat when the same words also
occur in a document with a smaller doc_id.  Hashing every position of a corpus
is not needed to find repeats: short runs of words ("anchors") are hashed only
at positions whose remainder modulo a period lies in a difference cover.  Any
two equal windows, wherever they start, then share an anchor at the same place
inside the window.  Only windows around anchors that two different texts share
are extended to full length and compared by a 128-bit digest.

Exact copies of a whole text are recognised by one digest of the text and do
not make their anchors count as shared, so large groups of copies stay cheap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.common import read_table, saved, window_hashes, word_hashes

WINDOW = 50
#: Perfect difference sets: every remainder is a difference of two members.
COVERS = {7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}


def _cover(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least two fifths of the window."""
    fitting = [p for p in COVERS if 5 * (window - p + 1) >= 2 * window]
    return (max(fitting), COVERS[max(fitting)]) if fitting else (1, (0,))


def _digest(data: bytes) -> bytes:
    return xxhash.xxh3_128_digest(data)


def _bounds(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in the words joined by one space."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    return ends - lengths, ends


def _scan(docs: DataFrame, window: int) -> DataFrame:
    """Per document: words, digest of its words, and its anchors in text order."""
    period, cover = _cover(window)
    width = window - period + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                counts, digests, shas, anchors = [], [], [], []
                for text in part.column(1):
                    words = (text.as_py() or "").encode().split()
                    joined = b" ".join(words)
                    counts.append(len(words))
                    digests.append(_digest(joined))
                    shas.append(hashlib.sha256(joined).hexdigest())
                    found = np.empty(0, np.uint64)
                    if len(words) >= window:
                        found = window_hashes(word_hashes(words), width)
                        found = found[np.isin(np.arange(len(found)) % period, cover)]
                    anchors.append(found.view(np.int64))
                ends = np.concatenate(([0], np.cumsum([len(a) for a in anchors]))).astype(np.int32)
                flat = np.concatenate(anchors) if anchors else np.empty(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array(counts, pa.int64()),
                     pa.array(digests, pa.binary()), pa.array(shas),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                    names=["doc_id", "n_words", "digest", "whole_sha", "anchors"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, digest binary, whole_sha string, anchors array<long>")


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """(doc_id, start, passage): full windows that contain a shared anchor.

    ``texts`` has doc_id, text and ``shared``, the indexes of its shared anchors.
    """
    period, cover = _cover(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                words = batch.column(1)[at].as_py().encode().split()
                joined = b" ".join(words)
                starts, ends = _bounds(words)
                index = np.asarray(batch.column(2)[at].as_py(), np.int64)
                where = index // len(cover) * period + np.asarray(sorted(cover))[index % len(cover)]
                marks = np.zeros(len(words) + 1, np.int64)
                np.add.at(marks, np.maximum(where - period + 1, 0), 1)
                np.add.at(marks, where + 1, -1)
                chosen = np.flatnonzero(np.cumsum(marks)[:len(words) - window + 1] > 0)
                for k in range(0, len(chosen), 50_000):
                    some = chosen[k:k + 50_000]
                    passages = [_digest(joined[i:j]) for i, j in zip(
                        starts[some].tolist(), ends[some + window - 1].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), batch.column(0)[at].as_py(), np.int64)),
                         pa.array(some.astype(np.int32)), pa.array(passages, pa.binary())],
                        names=["doc_id", "start", "passage"])

    return texts.select("doc_id", "text", "shared").mapInArrow(
        run, "doc_id long, start int, passage binary")


def _cut(texts: DataFrame, window: int) -> DataFrame:
    """Remove the words covered by the windows that begin at ``starts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept_texts, shas = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2), strict=True):
                words = text.as_py().encode().split()
                marks = np.zeros(len(words) + 1, np.int64)
                at = np.asarray(starts.as_py(), np.int64)
                np.add.at(marks, at, 1)
                np.add.at(marks, at + window, -1)
                keep = np.cumsum(marks)[:-1] == 0
                kept = b" ".join([words[i] for i in np.flatnonzero(keep).tolist()])
                removed.append(len(words) - int(keep.sum()))
                kept_texts.append(kept.decode())
                shas.append(hashlib.sha256(kept).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()), pa.array(kept_texts, pa.string()),
                 pa.array(shas, pa.string())],
                names=["doc_id", "n_removed", "kept_text", "kept_sha"])

    return texts.select("doc_id", "text", "starts").mapInArrow(
        run, "doc_id long, n_removed long, kept_text string, kept_sha string")


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256, kept_text.

    Words are runs of characters other than ASCII white space.  kept_text has
    the words left, joined by one space; it is null where nothing was removed
    (the document's own text stands).  Null texts have no words.  Windows are
    judged on the input, so the result does not depend on any order of removal.
    Equal rows each get a row, and are no earlier copies of each other.
    Only doc_id and text are read; other columns are ignored.
    """
    scanned = saved(_scan(docs, window), "passage-anchors")
    copies = scanned.groupBy("digest").agg(F.min("doc_id").alias("first_doc"))
    anchors = scanned.select("doc_id", "digest", F.posexplode("anchors").alias("at", "anchor"))
    # Written tables join with plain shuffles, so that a very common passage can be split.
    shared = saved(anchors.groupBy("anchor")
              .agg(F.min(F.xxhash64("digest")).alias("low"), F.max(F.xxhash64("digest")).alias("high"))
              .where("low <> high").select("anchor"), "passage-shared")
    # The first of several copies stands for all of them.
    later = scanned.join(copies, "digest").where("doc_id > first_doc").select("doc_id")
    marked = (anchors.join(shared, "anchor").groupBy("doc_id")
              .agg(F.collect_list("at").alias("shared")).join(later, "doc_id", "left_anti"))
    texts = saved(docs.select("doc_id", "text").join(marked, "doc_id"), "passage-texts")
    windows = saved(_windows(texts, window), "passage-windows")
    first = saved(windows.groupBy("passage").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high"), "passage-first")
    repeats = (windows.join(first, "passage").where("doc_id > low")
               .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))
    cut = _cut(texts.join(repeats, "doc_id"), window).dropDuplicates(["doc_id"])
    whole_copy = (F.col("first_doc") < F.col("doc_id")) & (F.col("n_words") >= window)
    return (scanned.drop("anchors").join(copies, "digest").join(cut, "doc_id", "left")
            .select("doc_id", "n_words",
                    F.when(whole_copy, F.col("n_words")).otherwise(
                        F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(whole_copy, F.sha2(F.lit(""), 256))
                    .otherwise(F.coalesce("kept_sha", "whole_sha")).alias("kept_sha256"),
                    F.when(whole_copy, "").otherwise(F.col("kept_text")).alias("kept_text")))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed word counts and digests of the remaining text of all documents."""
    return repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept_text")
