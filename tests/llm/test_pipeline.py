import corpus_pipeline
from ludex.llm import decontamination, simhash_dedup


def test_each_decision_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    counts = [len(k) for k in kept.values()]
    assert counts == sorted(counts, reverse=True) and counts[-1] > 300
    groups = simhash_dedup.near_duplicate_groups(docs)
    assert groups.select("component_id").distinct().count() > 0.95 * counts[-1]
    bench = spark.read.parquet(f"{sf001}/benchmark.parquet")
    assert decontamination.benchmark_matches(docs, bench).where("n_hit > 0").count() == 0
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert {r.doc_id for r in mixed.select("doc_id").distinct().collect()} <= kept["secret scan"]


def test_odd_rows_and_empty_tables_pass_through(spark, sf001, odd_docs):
    odd = odd_docs.selectExpr("doc_id", "text", "'en' AS lang", "source", "CAST(NULL AS BIGINT) AS n_chars")
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, sf001).checkpoint()
        # Only the long ordinary texts pass the rules: the first of two copies, and the reversed one.
        assert {r.doc_id for r in docs.collect()} <= {1, 3, 10, 11, 12}


def test_rows_without_ids_copies_and_layout(spark, sf001):
    # A made-up code sample and made-up prose; one row has no id and one is repeated.
    words = [w for r in spark.read.parquet(f"{sf001}/documents.parquet").where("lang = 'en'").limit(60).collect()
             for w in r.text.split() if w.isalpha()]
    prose = [" ".join(words[k * 300:(k + 1) * 300]) for k in range(2)]
    code = "\n".join(f"def f{i}(x):\n    y = x + {i}\n\n    return {words[i]}({words[i + 70]}, y)  # {words[i + 200]}"
                     for i in range(60)) + "\n"
    rows = [(1, code), (2, prose[0]), (2, prose[0]), (None, prose[1])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, _secrets string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert sorted(r.text for r in docs.distinct().collect()) == sorted([code, *prose])
    assert docs.count() == 3
    spans = {}
    for r in corpus_pipeline.STAGES[-1][1](spark, docs, sf001).collect():
        spans.setdefault(r.doc_id, set()).add(r.text)
    assert len(spans) == 3 and all(part in code for part in spans[1]) and any("\n    y = x" in part for part in spans[1])
