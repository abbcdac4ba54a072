"""Finding and removing documents that quote benchmark texts.

Each task turns its share of the corpus into suffix arrays, one per shard of
bounded size, and binary-searches every suffix of every benchmark item in
them.  Equal neighbours in the array are all the places where the suffix
occurs; matches that continue one another are joined into the longest verbatim
match, reported with its place.

A suffix enters the array only if its first words occur in that order in some
benchmark item, since no other suffix can match.  Benchmark items are read in
blocks of bounded size, so that a benchmark of any size is searched.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.common import read_table, saved

WINDOW = 10
#: Bytes of text in one suffix array, and of benchmark text searched in one pass.
SHARD_BYTES = 8 << 20
BENCHMARK_BYTES = 2 << 20

#: Lower-cases ASCII letters and turns all ASCII but letters and digits into spaces.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

SCHEMA = ("doc_id long, n_words long, n_hit long, items array<string>, "
          "matches array<struct<item_id: string, word: long, n_words: long>>")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class BenchmarkSuffixes:
    """The windows that begin each suffix of the items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int) -> None:
        self.numbers: dict[bytes, int] = {}
        rows: dict[int, list] = defaultdict(list)
        places: dict[int, list] = defaultdict(list)
        self.ids = [i for i, _ in items]
        for item, (_, text) in enumerate(items):
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            size = min(window, len(ids))
            for at in range(len(ids) - size + 1 if ids else 0):
                rows[size].append(ids[at:at + size])
                places[size].append((item, at))
        self.by_size = {size: (np.array(r, np.int64), np.array(places[size], np.int64))
                        for size, r in rows.items()}

    def find(self, stream: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
        """Occurrences in a stream of word numbers: (place, item, item word) and the size."""
        base = len(self.numbers) + 1
        for size, (rows, places) in self.by_size.items():
            if len(stream) < size:
                continue
            lead = min(3, size)
            ends = len(stream) - size + 1
            start = np.flatnonzero(stream[:ends] > 0)
            key, wanted = stream[start], rows[:, 0]
            for k in range(1, lead):
                known = stream[start + k] > 0
                start, key = start[known], key[known]
                pairs, number = np.unique(wanted * base + rows[:, k], return_inverse=True)
                key = key * base + stream[start + k]
                slot = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
                met = pairs[slot] == key
                start, key, wanted = start[met], slot[met], number
            if not len(start):
                continue
            width = f"S{4 * size}"
            def text(a: np.ndarray, width: str = width) -> np.ndarray:
                return np.ascontiguousarray(a.astype(">u4")).view(width).ravel()
            suffixes = text(np.stack([stream[start + k] for k in range(size)], axis=1))
            order = np.argsort(suffixes, kind="stable")
            array, start = suffixes[order], start[order]
            low = np.searchsorted(array, text(rows), "left")
            high = np.searchsorted(array, text(rows), "right")
            count = high - low
            if count.sum():
                which = np.repeat(np.arange(len(rows)), count)
                offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                yield start[low[which] + offset], places[which, 0], places[which, 1], size


def _longest(at: np.ndarray, item: np.ndarray, word: np.ndarray, size: int) -> list[tuple]:
    """Join windows that continue one another into (place, item, length)."""
    order = np.lexsort((at, at - word, item))
    at, item, word = at[order], item[order], word[order]
    new = np.ones(len(at), bool)
    new[1:] = (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1) | (word[1:] != word[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return list(zip(at[first].tolist(), item[first].tolist(),
                    (at[last] - at[first] + size).tolist(), strict=True))


def _shard_rows(ids: list[int], texts: list[str | None], bench: BenchmarkSuffixes) -> pa.RecordBatch:
    lists = [words_of(t) for t in texts]
    sizes = np.array([len(w) for w in lists], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1  # one unmatched place divides documents
    get = bench.numbers.get
    stream = np.zeros(int((sizes + 1).sum()), np.int64)
    for at, words in zip(starts.tolist(), lists, strict=True):
        stream[at:at + len(words)] = [get(w, 0) for w in words]
    cover = np.zeros(len(stream) + 1, np.int64)
    found: list[list] = [[] for _ in ids]
    for at, item, word, size in bench.find(stream):
        np.add.at(cover, at, 1)
        np.add.at(cover, at + size, -1)
        for place, k, length in _longest(at, item, word, size):
            doc = int(np.searchsorted(starts, place, "right")) - 1
            found[doc].append((bench.ids[k], place - int(starts[doc]), length))
    hit = np.concatenate(([0], np.cumsum(np.cumsum(cover)[:-1] > 0)))
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array(sizes), pa.array(hit[starts + sizes] - hit[starts]),
        pa.array([sorted({m[0] for m in f if m[0] is not None}) for f in found],
                 pa.list_(pa.string())),
        pa.array([[{"item_id": i, "word": w, "n_words": n} for i, w, n in sorted(
            f, key=lambda m: (m[1], m[2], m[0] or ""))] for f in found],
            pa.list_(pa.struct([("item_id", pa.string()), ("word", pa.int64()),
                                ("n_words", pa.int64())])))],
        names=["doc_id", "n_words", "n_hit", "items", "matches"])


def _search(docs: DataFrame, shared: Broadcast[BenchmarkSuffixes]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids: list[int] = []
            texts: list[str | None] = []
            size = 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= SHARD_BYTES:
                    yield _shard_rows(ids, texts, shared.value)
                    ids, texts, size = [], [], 0
            if ids:
                yield _shard_rows(ids, texts, shared.value)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple]]:
    block: list[tuple] = []
    size = 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator()
    for item_id, text in rows:
        block.append((item_id, text))
        size += len(text or "")
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def _merged(parts: list[DataFrame]) -> DataFrame:
    """Join the findings of several benchmark blocks: covered words are counted once."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    grouped = rows.groupBy("doc_id").agg(
        F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.sort_array(F.flatten(F.collect_list(F.transform("matches", lambda m: F.struct(
            m["word"].alias("word"), m["n_words"].alias("n_words"),
            m["item_id"].alias("item_id")))))).alias("found"))
    # A match adds the words that lie beyond everything covered so far.
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))

    def add(acc, m):
        end = F.greatest(acc["end"], m["word"] + m["n_words"])
        return F.struct(end.alias("end"), (
            acc["hit"] + end - F.least(end, F.greatest(acc["end"], m["word"]))).alias("hit"))

    return grouped.select(
        "doc_id", "n_words", F.aggregate("found", start, add)["hit"].alias("n_hit"), "items",
        F.transform("found", lambda m: F.struct(m["item_id"].alias("item_id"), m["word"].alias(
            "word"), m["n_words"].alias("n_words"))).alias("matches"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      benchmark_bytes: int = BENCHMARK_BYTES) -> DataFrame:
    """One row per row of ``docs`` with the benchmark passages it quotes, also for repeated or null ids.

    A passage is ``window`` consecutive words of an item, or the whole of a
    shorter item.  n_hit counts the document's words inside such passages;
    ``items`` are the item ids found, as sorted strings; ``matches`` gives each
    longest verbatim match with its first word and length.  Null or empty texts
    quote nothing, items without words are never found, and repeated item ids
    count once.  Only doc_id, text and item_id are read.
    """
    share = docs.sparkSession.sparkContext.broadcast
    blocks = _blocks(benchmark, benchmark_bytes)
    first, second = next(blocks, []), next(blocks, None)
    if second is None:
        return _search(docs, share(BenchmarkSuffixes(first, window)))
    # Findings of several blocks are merged by a key of the row; saved, it is the same for every block.
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "benchmark-docs")
    keyed = rows.select(F.col("row").alias("doc_id"), "text")
    found = []
    for block in chain((first, second), blocks):  # one block is held at a time
        suffixes = share(BenchmarkSuffixes(block, window))
        found.append(saved(_search(keyed, suffixes), "benchmark-hits"))
        suffixes.destroy()
    merged = _merged(found)
    return merged.withColumnRenamed("doc_id", "row").join(rows.select("row", "doc_id"), "row").select(
        "doc_id", "n_words", "n_hit", "items", "matches")


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that quote no benchmark passage, with all their columns."""
    hits = benchmark_matches(docs, benchmark, window).where("n_hit > 0").select("doc_id")
    return docs.join(hits, "doc_id", "left_anti").select(docs.columns)


def benchmark_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages quoted by each document."""
    found = benchmark_matches(read_table(spark, tables_dir, "documents"),
                              read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
