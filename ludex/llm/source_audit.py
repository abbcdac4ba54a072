"""How far the sources of each language differ in their words.

Every source of a language gets a smoothed share for each word that is common
in the language.  Two sources are compared by the sum of
(p - q)^2 / (p + q) over all words, with shares as whole billionths, so that the
result is exact.  A source's own standout words are those it uses more than its
language does, ranked by the same measure.

Word counts are kept as arrays of (word number, count), sorted by number and cut
into slices of a language's vocabulary, so that no array grows with the corpus.
For each pair of sources and each slice one row brings both arrays together.
Searching the shorter one in the longer splits the words into shared, one-sided
and absent ones; an absent word costs the same wherever it is, so those are
priced by their number alone.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.common import byte_table, read_table, saved
from ludex.operators.topk import top_k_per_group

SCALE = 1_000_000_000
#: A language's vocabulary has the words of at least this many of its documents.
MIN_DOCS = 10
TOP_TERMS = 10
#: Words of a language in one array of counts.
SLICE_WORDS = 20_000
#: Different (language, source, word) keys a task counts before it passes them on.
COUNTED_KEYS = 1_000_000

_LETTERS = byte_table(digits=False)


def count_words(docs: DataFrame, counted_keys: int = COUNTED_KEYS) -> DataFrame:
    """(lang, source, term, count, docs): partial counts of the words of ``docs``.

    Words are runs of letters and non-ASCII characters with A-Z in lower case.
    Null lang, source and text count as empty.  Every group also gives rows with a null term,
    so that groups without any word are known.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def flush() -> pa.RecordBatch:
            parts = [[], [], [], [], []]
            for (lang, source), (total, held) in counts.items():
                # The null term keeps groups without words.
                terms = [None, *total]
                columns = (pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)),
                           pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *total.values()], pa.int64()),
                           pa.array([0, *map(held.__getitem__, total)], pa.int64()))
                for part, column in zip(parts, columns, strict=True):
                    part.append(column)
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(part) for part in parts], names=["lang", "source", "term", "count", "docs"])

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total, held = counts.setdefault((lang, source), (Counter(), Counter()))
                words = text.translate(_LETTERS).split()
                total.update(words)
                held.update(set(words))
            if sum(len(total) for total, _ in counts.values()) > counted_keys:
                yield flush()
        if counts:
            yield flush()

    return docs.select(
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")),
        F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        run, "lang string, source string, term string, count long, docs long")


def shares(counts: np.ndarray, total: int, words: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 2) / (total + 2 * words)) by long division, which can't overflow."""
    whole = np.int64(total + 2 * words)
    rest, share = np.asarray(counts, np.int64) + 2, np.int64(0)
    for _ in range(3):
        high, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + high
    return share + 1


def _distance(p: np.ndarray, q: np.ndarray) -> int:
    return int(((p - q) ** 2 // (p + q)).sum())


def slice_distance(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int],
                   slice_words: int, words: int) -> int:
    """Summed distance of two sources over one slice of ``slice_words`` words.

    Each source is (sorted word numbers, their counts, its total count).
    """
    if len(a[0]) > len(b[0]):
        a, b = b, a
    at = np.searchsorted(b[0], a[0])
    shared = at < len(b[0])
    shared[shared] = b[0][at[shared]] == a[0][shared]
    both = at[shared]
    p, q = shares(a[1], a[2], words), shares(b[1], b[2], words)
    no_p, no_q = shares(np.zeros(1), a[2], words), shares(np.zeros(1), b[2], words)
    absent = slice_words - len(a[0]) - len(b[0]) + len(both)
    return (_distance(p[shared], q[both]) + _distance(p[~shared], no_q)
            + _distance(no_p, np.delete(q, both)) + absent * _distance(no_p, no_q))


def _lists(column: pa.Array) -> list[np.ndarray]:
    """The lists of an Arrow column as arrays on its own memory; a null is an empty list."""
    values, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return [values[ends[i]:ends[i + 1]] for i in range(len(column))]


def _pair_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (zip(_lists(batch.column(f"{name}_ids")), _lists(batch.column(f"{name}_counts")),
                    batch.column(f"{name}_total").to_pylist(), strict=True) for name in "ab")
        found = [slice_distance(p, q, size, words) if words else 0 for p, q, size, words in zip(
            a, b, batch.column("slice_words").to_pylist(), batch.column("words").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("lang", "a", "b")), pa.array(found, pa.int64())],
            names=["lang", "a", "b", "value"])


class WordCounts:
    """Saved counts of a corpus.

    ``words`` has lang, source, term, count, the term's count in the whole
    language, and its place: a slice of the language's vocabulary and a number
    in it.  ``groups`` has every source with its total, the language's total
    and the number of words that the language keeps; ``slices`` their number in each slice.
    """

    def __init__(self, docs: DataFrame, min_docs: int = MIN_DOCS, slice_words: int = SLICE_WORDS):
        counts = saved(count_words(docs).groupBy("lang", "source", "term").agg(
            F.sum("count").alias("count"), F.sum("docs").alias("docs")), "source-words")
        kept = saved(counts.where("term IS NOT NULL").groupBy("lang", "term").agg(
            F.sum("count").alias("lang_count"), F.sum("docs").alias("docs")).where(
            F.col("docs") >= min_docs).drop("docs"), "source-vocabulary")
        slices = max(1, math.ceil(kept.count() / slice_words))
        # Written, its size is known, and a small vocabulary can go to the counts instead of meeting them in a shuffle.
        numbered = saved(kept.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int")).withColumn(
            "id", F.row_number().over(Window.partitionBy("lang", "slice").orderBy("term"))), "source-numbers")
        self.words = saved(counts.drop("docs").join(numbered, ["lang", "term"]), "source-vocabulary-words")
        self.slices = numbered.groupBy("lang", "slice").agg(F.count("*").alias("slice_words"))
        langs = kept.groupBy("lang").agg(F.count("*").alias("words"), F.sum("lang_count").alias("lang_total"))
        totals = self.words.groupBy("lang", "source").agg(F.sum("count").alias("total"))
        self.groups = saved(
            counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left")
            .join(langs, "lang", "left").fillna(0, ["total", "words", "lang_total"]), "source-groups")


def source_distances(corpus: WordCounts) -> DataFrame:
    """(lang, source, other, value) for every two sources of a language, both ways."""
    arrays = corpus.words.groupBy("lang", "source", "slice").agg(
        F.array_sort(F.collect_list(F.struct("id", "count"))).alias("found"))
    # Every source has a row in every slice of its language, if only an empty one.
    full = saved(
        corpus.groups.join(corpus.slices, "lang", "left").join(arrays, ["lang", "source", "slice"], "left")
        .fillna(0, ["slice", "slice_words"]).select(
            "lang", "source", "slice", "slice_words", "words", "total",
            *(F.coalesce(F.col("found")[c].cast("array<long>"), F.array().cast("array<long>")).alias(f"{c}s")
              for c in ("id", "count"))), "source-arrays")
    a, b = (full.select("lang", "slice", *more, *(F.col(c).alias(f"{name}{end}") for c, end in (
        ("source", ""), ("total", "_total"), ("ids", "_ids"), ("counts", "_counts"))))
        for name, more in (("a", ["slice_words", "words"]), ("b", [])))
    one_way = a.join(b, ["lang", "slice"]).where("a < b").mapInArrow(
        _pair_distances, "lang string, a string, b string, value long").groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"))
    return one_way.select("lang", "value", F.explode(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("other")))).alias("pair")).select(
        "lang", "pair.*", "value")


def standout_terms(corpus: WordCounts, k: int = TOP_TERMS) -> DataFrame:
    """(lang, source, term, value, rank): the words that set a source apart from its language."""
    def share(count: str, total: str) -> Column:
        # Decimals keep the product exact where it doesn't fit a long; DIV gives a whole number.
        whole = f"({total} + 2 * words)"
        return F.expr(f"1 + CASE WHEN {count} < {SCALE} THEN ({SCALE} * ({count} + 2)) DIV {whole} ELSE "
                      f"(CAST({SCALE} AS DECIMAL(10, 0)) * CAST({count} + 2 AS DECIMAL(19, 0))) DIV {whole} END")

    priced = corpus.words.join(corpus.groups, ["lang", "source"]).select(
        "lang", "source", "term", share("count", "total").alias("p"), share("lang_count", "lang_total").alias("q"))
    scored = priced.where("p > q").select(
        "lang", "source", "term", F.expr("((p - q) * (p - q)) DIV (p + q)").alias("value"))
    return top_k_per_group(scored, ["lang", "source"], [F.col("value").desc(), F.col("term")], k)


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, k: int = TOP_TERMS) -> DataFrame:
    """One row per source and other source (part 'pair') or standout word (part 'term').

    Null lang, source and text count as empty.  Sources without words take
    part with smoothed shares; where a language keeps no word all distances are
    0.  An empty table gives no rows.  Only lang, source and text are read.
    """
    corpus = WordCounts(docs, min_docs)
    pairs = source_distances(corpus).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "other")))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value",
                        "rank").unionByName(standout_terms(corpus, k).select(
                            "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def audit_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances and standout words of the sources of all documents."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
