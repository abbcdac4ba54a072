"""The source audit and the ranked search against plain versions, toxicity on held-out labels."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.llm import lexical_search, source_audit, toxicity

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows, min_docs=10, k=10):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = []
    for lang in {lang for lang, _ in counts}:
        kept = [w for w, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count, kept=kept):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 2) // (total + 2 * len(kept)) for w in kept}

        def distance(p, q):
            return (p - q) ** 2 // (p + q)

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = sorted((-sum(distance(p[s][w], p[o][w]) for w in kept), o) for o in groups if o != s)
            terms = sorted((-distance(p[s][w], q[w]), w) for w in kept if groups[s][w] and p[s][w] > q[w])[:k]
            for part, items in (("pair", pairs), ("term", terms)):
                found += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(found)


def test_audit_equals_the_plain_version(spark, sf001, odd, odd_docs):
    for docs, min_docs in ((spark.read.parquet(f"{sf001}/documents.parquet"), 10),
                           (spark.read.parquet(f"{odd}/documents.parquet"), 10),
                           (odd_docs.withColumn("lang", F.when(F.col("doc_id") < 9, "en")), 2)):
        got = source_audit.audit_sources(docs, min_docs).collect()
        assert sorted(map(tuple, got)) == plain_audit([(r.text, r.lang, r.source) for r in docs.collect()], min_docs)


def test_audit_of_many_slices_and_of_nothing(spark, sf001, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    whole, cut = (sorted(map(tuple, source_audit.source_distances(
        source_audit.WordCounts(docs, slice_words=n)).collect())) for n in (10**6, 40))
    assert whole == cut and whole
    assert source_audit.audit_sources(no_docs.withColumn("lang", F.lit("en"))).count() == 0


def test_shares_of_huge_counts_are_exact():
    counts, total, words = [0, 7, 10**13], 3 * 10**13 + 1, 12_345
    assert source_audit.shares(np.array(counts), total, words).tolist() == [
        1 + 10**9 * (c + 2) // (total + 2 * words) for c in counts]


def plain_search(docs, queries, k=10):
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    texts = [(i, Counter(w.translate(LOWER) for w in re.findall(word, t or ""))) for i, t in docs]
    texts = [(i, c, c.total()) for i, c in texts if c]
    n_docs, n_words = len(texts), sum(n for *_, n in texts)
    held = Counter(w for _, c, _ in texts for w in c)
    found = []
    for item, text in queries:
        weights = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                   for w in {w.translate(LOWER) for w in re.findall(word, text or "")}}
        scores = []
        for i, c, n in texts:
            damping = 10 + 90 * n * n_docs // n_words
            score = sum(x * (10**9 * c[w] // (1000 * c[w] + 8 * damping)) for w, x in weights.items())
            scores += [(-score, i is not None, i)] if score else []
        found += [(item, place + 1, i, -s) for place, (s, _, i) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.mark.parametrize("postings", [lexical_search.SHARD_POSTINGS, 50])
def test_search_equals_scoring_every_document(spark, sf001, odd_docs, postings, monkeypatch):
    bench = spark.read.parquet(f"{sf001}/benchmark.parquet")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", postings)
    odd_queries = spark.createDataFrame([(1, "The GRAIN, the river"), (2, None), (3, "--"), (4, "x"), (5, "漢字 unknown")],
                                        "item_id long, text string")
    for rows, queries in ((docs, bench), (odd_docs.union(odd_docs.limit(2)), odd_queries)):
        want = plain_search([(r.doc_id, r.text) for r in rows.collect()], [(q.item_id, q.text) for q in queries.collect()])
        assert sorted(map(tuple, lexical_search.search(rows, queries).collect())) == want
    assert sorted(map(tuple, lexical_search.search(docs, bench, query_bytes=4000).collect())) == plain_search(
        [(r.doc_id, r.text) for r in docs.collect()], [(q.item_id, q.text) for q in bench.collect()])


def test_search_of_nothing(odd_docs, no_docs):
    queries = odd_docs.select(F.col("doc_id").alias("item_id"), "text")
    assert lexical_search.search(no_docs, queries).count() == 0
    assert lexical_search.search(odd_docs, queries.limit(0)).count() == 0


def test_most_documents_are_never_scored():
    rng = np.random.default_rng(1)
    size = 20_000
    rare = np.sort(rng.choice(size, 30, replace=False))
    words = np.concatenate((np.zeros(size, int), np.ones(30, int)))
    docs = np.concatenate((np.arange(size), rare))
    impacts = np.concatenate((rng.integers(1, 100, size), rng.integers(10_000, 20_000, 30)))
    shard, looked = lexical_search.Shard(words, docs, impacts, size), []
    bounds = shard.bounds
    shard.bounds = lambda w, low, high: looked.append(len(low)) or bounds(w, low, high)
    at, scores = shard.search(np.array([0, 1]), 10, 1)
    total = np.bincount(docs, impacts, size).astype(int)
    assert sorted(scores.tolist())[-10:] == sorted(total.tolist())[-10:] and (total[at] == scores).all()
    assert sum(looked) < size / 10


def test_toxicity_on_held_out_labels(spark, sf01):
    rows = toxicity.score_toxicity_job(spark, sf01).join(
        spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out AND toxic IS NOT NULL").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == label] for label in (1, 0))
    assert np.mean([s >= 0.5 for s in toxic]) > 0.9 and np.mean([s >= 0.5 for s in clean]) < 0.01
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_toxicity_of_odd_texts(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").join(
        spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    model = toxicity.train_toxicity(docs)
    rows = toxicity.score_toxicity(odd_docs.union(odd_docs), model).collect()
    assert len(rows) == 2 * odd_docs.count() and all(0 <= r.score < 0.5 for r in rows)
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    # Without examples of both classes there is nothing to learn from.
    assert toxicity.train_toxicity(docs.where("toxic = 0")) is None
    assert {r.score for r in toxicity.score_toxicity(odd_docs, None).collect()} == {0.0}
    assert toxicity._plain("1d!0t,") == ("idiot", True) or toxicity._plain("1d10t,") == ("idiot", True)
