"""Each operator against a plain version that looks at every document, word and pair."""

import hashlib
import re

import pytest
import xxhash

from ludex.llm import (compression_rules, decontamination, repeated_passages, simhash_dedup)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, sf001, name):
    return spark.read.parquet(f"{sf001}/{name}.parquet")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_groups(texts):
    prints = {}
    for i, text in texts.items():
        words = WORD.findall(lower(text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    by_print = {}
    for i, p in prints.items():
        by_print.setdefault(p, []).append(i)
    distinct = list(by_print)
    links = [(a, b) for k, a in enumerate(distinct) for b in distinct[k:] if (a ^ b).bit_count() <= 2]
    while changed:
        changed = False
        for a, b in links:
            members = by_print[a] + by_print[b]
            low = min(group[m] for m in members)
            for m in members:
                if group[m] != low:
                    group[m], changed = low, True
    return {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def plain_repeats(texts, size=50):
    first = {}
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k:k + size]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k:k + size])] < i:
                gone.update(range(k, k + size))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def plain_hits(texts, items, size=10):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        w = pattern.findall(lower(text))
        for k in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[k:k + size]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for i, text in texts.items():
        w = pattern.findall(lower(text))
        hit, found = set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        out[i] = (len(w), len(hit), sorted(found))
    return out


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    where = {}
    for k in range(len(words) - 2):
        where.setdefault(tuple(words[k:k + 3]), []).append(k)
    repeat = len({k + j for v in where.values() if len(v) > 1 for k in v for j in range(3)})
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), repeat, len(words) < 50 or 100 * repeat > 50 * len(words))


@pytest.fixture(params=["odd rows", "documents"])
def docs(request, spark, sf001, odd_docs):
    return odd_docs if request.param == "odd rows" else table(spark, sf001, "documents")


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


def test_near_duplicate_groups(docs):
    rows = simhash_dedup.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == plain_groups(texts_of(docs))
    assert len(rows) == docs.count()


def test_long_byte_lists_lose_no_pair(spark):
    prints = [(k * 7919 % 4096) ^ (k % 5 << 40) for k in range(600)]
    df = spark.createDataFrame([(p,) for p in set(prints)], "print long")
    want = {(a, b) for a in set(prints) for b in set(prints) if a < b and (a ^ b).bit_count() <= 2}
    for limit in (3, 10_000):
        got = simhash_dedup.linked_prints(df, long_list=limit).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_repeated_passages(docs):
    rows = repeated_passages.repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == plain_repeats(texts_of(docs))
    assert len(rows) == docs.count()


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_benchmark_matches(spark, sf001, docs, block):
    # Made-up items: short, empty, null, repeated and overlapping ones beside the table's own.
    items = [(r.item_id, r.text) for r in table(spark, sf001, "benchmark").collect()] + [
        (900, "small boats past"), (901, None), (902, ""), (903, "RAIN, that filled! every"),
        (903, "漢字"), (904, "river carried small boats past seven quiet mills while farmers counted sacks of")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.benchmark_matches(docs, bench, benchmark_bytes=block).collect()
    want = plain_hits(texts_of(docs), items)
    assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in rows} == want
    kept = decontamination.decontaminated(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if not w[1]}


def test_repeated_and_null_ids_keep_their_rows_for_any_benchmark_size(spark):
    # Made-up rows with one id twice and two without an id.
    docs = spark.createDataFrame([(1, "red boats sail home"), (1, "nothing"), (None, "two grey horses sleep"),
                                  (None, "other words here")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "boats sail"), (2, "grey horses")], "item_id long, text string")
    for size in (1 << 20, 5):
        rows = decontamination.benchmark_matches(docs, bench, benchmark_bytes=size).collect()
        assert sorted((r.doc_id or 0, r.n_words, r.n_hit, *r["items"]) for r in rows) == [
            (0, 3, 0), (0, 4, 2, "2"), (1, 1, 0), (1, 4, 2, "1")]


def test_longest_match_is_reported_once(spark, odd_docs):
    bench = spark.createDataFrame([(1, "river carried small boats past seven quiet mills while farmers "
                                       "counted sacks unlike")], "item_id long, text string")
    row = decontamination.benchmark_matches(odd_docs, bench).where("doc_id = 1").first()
    assert [tuple(m) for m in row.matches] == [("1", 1, 12)]


def test_compression_verdicts(docs):
    rows = compression_rules.compression_verdicts(docs).collect()
    texts = texts_of(docs)
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:7] == plain_counts(texts[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_compression_bands_reject_repetitive_and_random_text(spark, sf001):
    import random
    rng = random.Random(5)
    words = [w for r in table(spark, sf001, "documents").limit(40).collect() for w in r.text.split()]
    prose = " ".join(rng.choice(words) for _ in range(900))
    phrases = [" ".join(rng.sample(words, 2)) for _ in range(9)]
    boiler = " ".join(p for _ in range(90) for p in rng.sample(phrases, 9))
    noise = " ".join("".join(chr(rng.randrange(33, 0x2FFF)) for _ in range(9)) for _ in range(500))
    df = spark.createDataFrame([(1, prose), (2, boiler), (3, noise)], "doc_id long, text string")
    assert [r.kept for r in compression_rules.compression_verdicts(df).sort("doc_id").collect()] == [
        True, False, False]


def test_random_words_of_any_length_are_rejected(spark):
    import random
    import string
    rng = random.Random(8)
    printable = "".join(map(chr, range(33, 127)))
    texts = [" ".join("".join(rng.choices(signs, k=rng.randint(*size))) for _ in range(n))
             for signs in (string.ascii_letters + string.digits, printable)
             for size in ((2, 6), (5, 9), (9, 9)) for n in (60, 90, 200, 350, 900, 9000) for _ in range(5)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = compression_rules.compression_verdicts(df).collect()
    assert not any(r.base_failed or r.kept for r in rows)


def test_clean_prose_in_several_languages_is_kept(spark):
    # Short passages written for this test.
    texts = [
        "The mill stood by the river for a hundred years, and nobody in the village knew who had built it. In "
        "spring the children came to fish below the wheel, and in autumn the farmers brought their grain. When "
        "the last miller died, his daughter closed the gate, sold the horses and moved to the city, where she "
        "opened a small bakery that still bears the name of the river.",
        "Die Mühle stand seit hundert Jahren am Fluss, und niemand im Dorf wusste, wer sie gebaut hatte. Im "
        "Frühling kamen die Kinder zum Angeln, im Herbst brachten die Bauern ihr Korn. Als der letzte Müller "
        "starb, schloss seine Tochter das Tor, verkaufte die Pferde und zog in die Stadt, wo sie eine kleine "
        "Bäckerei eröffnete, die noch heute den Namen des Flusses trägt.",
        "Le moulin se dressait au bord de la rivière depuis cent ans, et personne au village ne savait qui "
        "l'avait construit. Au printemps, les enfants venaient pêcher sous la roue, et en automne les paysans "
        "apportaient leur grain. À la mort du dernier meunier, sa fille ferma la porte, vendit les chevaux et "
        "partit en ville, où elle ouvrit une petite boulangerie.",
        "El molino llevaba cien años junto al río, y nadie en el pueblo sabía quién lo había construido. En "
        "primavera los niños venían a pescar bajo la rueda, y en otoño los campesinos traían su grano. Cuando "
        "murió el último molinero, su hija cerró la puerta, vendió los caballos y se mudó a la ciudad, donde "
        "abrió una pequeña panadería que todavía lleva el nombre del río.",
        "Мельница стояла у реки уже сто лет, и никто в деревне не знал, кто её построил. Весной дети приходили "
        "ловить рыбу под колесом, а осенью крестьяне привозили зерно. Когда умер последний мельник, его дочь "
        "закрыла ворота, продала лошадей и уехала в город, где открыла маленькую пекарню, которая до сих пор "
        "носит имя этой реки, и каждое утро люди стоят там в очереди за тёплым хлебом."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.kept for r in compression_rules.compression_verdicts(df).collect())


def test_labelled_good_documents_are_kept(spark, sf001):
    verdicts = compression_rules.compression_verdicts(table(spark, sf001, "documents"))
    good = verdicts.join(table(spark, sf001, "labels").where("quality = 1"), "doc_id").where(
        "not base_failed")
    assert good.where("kept").count() == good.count() > 50


def test_empty_table(spark, no_docs):
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (simhash_dedup.near_duplicate_groups(no_docs), repeated_passages.repeated_passages(no_docs),
                   decontamination.benchmark_matches(no_docs, bench),
                   compression_rules.compression_verdicts(no_docs)):
        assert result.count() == 0


def test_equal_rows_each_keep_their_own_result(spark, odd_docs):
    once = {r.doc_id: r for r in repeated_passages.repeated_passages(odd_docs).collect()}
    twice = repeated_passages.repeated_passages(odd_docs.union(odd_docs)).collect()
    assert len(twice) == 2 * len(once) and all(r == once[r.doc_id] for r in twice)


def test_benchmark_blocks_agree_with_one(spark, sf001):
    docs, bench = table(spark, sf001, "documents").limit(200), table(spark, sf001, "benchmark")
    columns = ("doc_id", "n_words", "n_hit", "items")
    whole, parts = (sorted(map(tuple, decontamination.benchmark_matches(docs, bench, benchmark_bytes=n).select(
        *columns).collect())) for n in (2_000_000, 3000))
    assert whole == parts
