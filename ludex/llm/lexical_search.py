"""Ranked word search over all documents, best first.

The words that the queries ask for are looked up in every document once and
saved with each document's length.  Tasks then search shards of these rows.  A shard keeps
one list of postings per word, in document order, and above it a sparse table
that gives the largest impact in any stretch of the list in two look-ups.

A query starts with one interval, the whole shard.  The sum of its words' largest
impacts there bounds every score inside.  The most promising intervals are split at
the document with the single largest impact; that document's own interval has
its exact score as its bound.  Intervals whose bound cannot reach the list are
dropped unseen.  All impacts are whole numbers, so scores are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.common import byte_table, read_table, saved
from ludex.operators.topk import top_k_per_group

TOP_DOCS = 10
#: Postings in one shard's index; its tables take about 100 bytes for each.
SHARD_POSTINGS = 400_000
#: Query text searched for at once; larger query sets take several passes over the documents.
QUERY_BYTES = 2_000_000
#: Intervals that one step splits together.
SPLITS = 256

_WORDS = byte_table(digits=True)


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters with A-Z in lower case."""
    return (text or b"").translate(_WORDS).split()


class Shard:
    """Postings of some documents with a range-maximum table over their impacts.

    ``words`` and ``docs`` give each posting's word number and document
    position; postings are sorted by both.
    """

    def __init__(self, words: np.ndarray, docs: np.ndarray, impacts: np.ndarray, size: int):
        self.size, self.docs, self.impacts = size, docs, impacts
        self.keys = words.astype(np.int64) * size + docs
        longest = int(np.bincount(words).max()) if len(words) else 1
        # tables[k][i] is the place of the largest impact among the 2**k postings from i on.
        self.tables = [np.arange(len(impacts), dtype=np.int32)]
        for k in range(1, longest.bit_length()):
            last = self.tables[-1]
            left, right = last[:-(1 << k - 1)], last[1 << k - 1:]
            self.tables.append(np.where(impacts[left] >= impacts[right], left, right))

    def bounds(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per interval [low, high) the summed largest impacts, and the document of the largest one."""
        base = words.astype(np.int64)[:, None] * self.size
        first = np.searchsorted(self.keys, base + low)
        last = np.searchsorted(self.keys, base + high)
        found = last > first
        start, count = first[found], (last - first)[found]
        level = np.frexp(count.astype(float))[1] - 1
        place = np.empty(len(start), np.int64)
        for k in np.unique(level):
            at = level == k
            left = self.tables[k][start[at]]
            right = self.tables[k][start[at] + count[at] - (1 << int(k))]
            place[at] = np.where(self.impacts[left] >= self.impacts[right], left, right)
        best, where = np.zeros(found.shape, np.int64), np.zeros(found.shape, np.int64)
        best[found], where[found] = self.impacts[place], self.docs[place]
        top = best.argmax(axis=0)
        return best.sum(axis=0), where[top, np.arange(len(low))]

    def search(self, words: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the documents that may be among the best ``k``.

        Every document that scores at least as much as the k-th best, and at
        least ``least``, is returned, so that ties can be settled later.
        """
        low, high = np.zeros(1, np.int64), np.full(1, self.size, np.int64)
        bound, split = self.bounds(words, low, high)
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        while True:
            alive = bound >= least
            low, high, bound, split = low[alive], high[alive], bound[alive], split[alive]
            if not len(low):
                return docs, scores
            order = np.argsort(-bound, kind="stable")
            now, later = order[:SPLITS], order[SPLITS:]
            middle = split[now]
            new_low = np.concatenate((low[now], middle, middle + 1))
            new_high = np.concatenate((middle, middle + 1, high[now]))
            some = new_high > new_low
            new_low, new_high = new_low[some], new_high[some]
            new_bound, new_split = self.bounds(words, new_low, new_high)
            single = new_high - new_low == 1
            docs = np.concatenate((docs, new_low[single]))
            scores = np.concatenate((scores, new_bound[single]))
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            docs, scores = docs[scores >= least], scores[scores >= least]
            low, high, bound, split = (np.concatenate((old[later], new[~single])) for old, new in (
                (low, new_low), (high, new_high), (bound, new_bound), (split, new_split)))


def find_words(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """(doc_id, n, terms, counts): every document with words, and which of ``words`` it has how often."""
    number = {word: i for i, word in enumerate(words)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, terms, counts = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = words_of(text)
                if found:
                    held = Counter(filter(number.__contains__, found))
                    ids.append(doc_id)
                    sizes.append(len(found))
                    terms.append([number[w] for w in held])
                    counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n long, terms array<int>, counts array<long>")


def _search_block(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """The best documents of a bounded set of queries (id, text)."""
    asked = [sorted(set(words_of(text.encode()))) for _, text in items]
    words = sorted(set().union(*asked))
    number = {word: i for i, word in enumerate(words)}
    found = saved(find_words(docs, words), "search-words")
    n_docs, n_words = found.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(words), np.int64)
    # At most one row for each word of the queries.
    for term, count in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[term] = count
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
    queries = [np.array([number[w] for w in query if held[number[w]]], np.int64) for query in asked]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in items]
        rows: list[pa.RecordBatch] = []

        def flush() -> None:
            table = pa.Table.from_batches(rows).combine_chunks()
            rows.clear()
            ids = table["doc_id"].to_pylist()
            lists = table["terms"].combine_chunks()
            terms = lists.flatten().to_numpy()
            if not len(terms):
                return
            counts = table["counts"].combine_chunks().flatten().to_numpy()
            places = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            damping = 10 + 90 * table["n"].to_numpy() * n_docs // n_words
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * damping[places]))
            order = np.lexsort((places, terms))
            shard = Shard(terms[order], places[order], impacts[order], len(ids))
            for i, query in enumerate(queries):
                if len(query):
                    least = best[i][-1][1] if len(best[i]) == k else 1
                    at, scores = shard.search(query, k, least)
                    best[i] += [(ids[d], s) for d, s in zip(at.tolist(), scores.tolist(), strict=True)]
                    best[i].sort(key=lambda r: (-r[1], r[0] is not None, r[0]))
                    del best[i][k:]

        postings = 0
        for batch in batches:
            rows.append(batch)
            postings += len(batch.column(2).values)
            if postings > SHARD_POSTINGS:
                flush()
                postings = 0
        if rows:
            flush()
        out = [(i, *row) for i, found in enumerate(best) for row in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in out], t) for c, t in enumerate(
            (pa.int32(), pa.int64(), pa.int64()))], names=["item", "doc_id", "score"])

    hits = found.mapInArrow(search, "item int, doc_id long, score long")
    ranked = top_k_per_group(hits, ["item"], [F.col("score").desc(), F.col("doc_id")], k)
    names = docs.sparkSession.createDataFrame(
        [(i, item[0]) for i, item in enumerate(items)], "item int, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = TOP_DOCS, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of every query, if they score above 0.

    A word's weight falls with the number of documents that have it; its
    impact grows with its count in a document and falls with the document's length.
    ``queries`` has item_id and text.  Null and empty texts match nothing.
    Equal scores rank by doc_id, null first; repeated rows rank one by one.
    Only doc_id and text are read.  The queries are taken in blocks of about
    ``query_bytes``, each with a pass of its own.
    """
    result, block, size = None, [], 0

    def with_block(result: DataFrame | None) -> DataFrame:
        part = saved(_search_block(docs, block, k), "search-results")
        return part if result is None else result.unionByName(part)

    for item_id, text in queries.select("item_id", F.coalesce("text", F.lit(""))).toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size > query_bytes:
            result = with_block(result)
            block, size = [], 0
    return with_block(result) if block or result is None else result


def search_benchmark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
