import base64
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from ludex.llm import html_extraction, licenses, token_counts

# Made-up page with every kind of boilerplate.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h2>Site name</h2><a href=/>Home</a></header><nav><ul><li><a href=/a>A b</a></li></ul></nav>
<div class="notice">We changed our terms today, read them.</div>
<div role="alert">The site is slow today, sorry for that.</div><ins class="adsbygoogle">Cheap flights for you.</ins>
<div class="gdpr-consent">Your choices are kept for a year.</div><article><header><h1>Big  &amp;amp; title</h1></header><p>First <b>bold</b> text&nbsp;here.<br>Same block.
<p>Be.<ul><li>one<li>two</ul><aside>Related: other things to read.</aside>
<form>Your mail <input name=x></form><div class="ad">Buy now, it is cheap.</div><p>a &lt;b&gt; c
<section class="comments"><article><p>Nice post, thank you for it.</p></article></section></article>
<div id="sidebar"><p>Popular posts of this week are here.</p></div><script>var a="</p>";</script>
<footer>&copy; 2026 Site. All rights reserved.</footer></body></html>"""


def test_article_without_boilerplate():
    text = html_extraction.main_text(PAGE, html_extraction.train_classifier([]))
    assert text.split("\n\n") == ["Big &amp; title", "First bold text here. Same block.", "Be.", "one", "two",
                                  "a <b> c"]


@pytest.mark.parametrize("icon", ["<svg-icon></svg-icon>", "<svg/>", '<svg class="i" />', "<button-group></button-group>",
                                  "<title-bar></title-bar>", "<svg><path d='M0'/><text>x</text></svg>"])
def test_icons_and_custom_elements_hide_no_text(icon):
    page = f"<article><p>Before the icon. {icon}After the icon.</p><p>The last paragraph.</p></article>"
    text = html_extraction.main_text(page, html_extraction.train_classifier([]))
    assert text == "Before the icon. After the icon.\n\nThe last paragraph."


@pytest.mark.parametrize("page", [
    '<article class="post has-sidebar">{}</article>', '<article class="post comments-open">{}</article>',
    '<article class="category-menu-design">{}</article>', '<article id="form-follows-function">{}</article>',
    '<div class="comments-enabled"><article>{}</article></div>', '<form id="aspnetForm"><article>{}</article></form>',
    '<form id="aspnetForm"><div class="content">{}</div></form>', '<main class="no-footer">{}</main>',
    '<div class="sidebar-layout"><div class="article-header">{}</div></div>'])
def test_names_that_only_mention_boilerplate_hide_no_article(page):
    # A made-up article in the page, with real boilerplate around it.
    blocks = ["The mill by the river", "The mill stood by the river for a hundred years, and nobody knew who built it.",
              "In the end it was sold, and the new owner had it painted white."]
    inner = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{b}</p>" for b in blocks[1:])
    page = ('<body><div class="site-footer"><p>All rights reserved by the owner.</p></div>' + page.format(inner)
            + '<ol class="comment-list"><li>Nice post, thank you for it.</li></ol></body>')
    assert html_extraction.main_text(page, html_extraction.train_classifier([])) == "\n\n".join(blocks)


def test_unnamed_layout_is_judged_by_its_words(spark, sf001):
    # Made-up page without any telling element.
    prose = "<p>" + "The mill stood by the river for a hundred years, and nobody knew who had built it. " * 3 + "</p>"
    page = "<div>" + "<a href=x>Menu item</a> " * 9 + "</div><div>" + prose * 3 + "<p>Nobody asked.</p>" + prose + "</div>"
    sample = [r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").where("html IS NOT NULL").collect()]
    text = html_extraction.main_text(page, html_extraction.train_classifier(sample))
    assert "Nobody asked." in text and "Menu" not in text


def test_pages_match_their_articles(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    rows = html_extraction.extract_main_text(pages).collect()
    import html
    source = {r.page_id: r.html for r in pages.collect()}
    assert len(rows) == len(source)
    for r in rows:
        article = re.search(r"<article>(.*?)</article>", source[r.page_id] or "", re.S)
        blocks = [" ".join(html.unescape(re.sub(r"</?b>|<br>", "", b)).split())
                  for b in re.split(r"</?(?:p|h1)>", article[1] if article else "")]
        assert r.text == "\n\n".join(b for b in blocks if b)
        assert r.n_chars == len(r.text)


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain words only, but quite a few of them in one long line."), (4, "<p"),
            (5, "<article>" + "<p>x y.</p>" * 20000 + "</article>"), (6, "<!-- open"), (7, '<article a="><p>x</p>')]
    df = spark.createDataFrame([(i, None, h, "t") for i, h in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in html_extraction.extract_main_text(df).collect()}
    assert [got[i] for i in (1, 2, 4, 6)] == [""] * 4
    assert got[5].count("x y.") == 20000
    assert html_extraction.extract_main_text(df.limit(0)).count() == 0


def test_minimum_cut_against_all_labellings():
    rng = random.Random(2)
    for _ in range(200):
        n = 7
        surplus = [rng.uniform(-3, 3) for _ in range(n)]
        pairs = {(i, j): rng.uniform(0, 2) for i in range(n) for j in range(i) if rng.random() < 0.4}
        edges = [{} for _ in range(n)]
        for (i, j), c in pairs.items():
            edges[i][j] = edges[j][i] = c

        def cost(content, surplus=surplus, pairs=pairs):
            return (sum(-s if i in content else 0 for i, s in enumerate(surplus))
                    + sum(c for (i, j), c in pairs.items() if (i in content) != (j in content)))

        best = min(cost({i for i in range(n) if m >> i & 1}) for m in range(1 << n))
        assert cost(html_extraction.minimum_cut(list(surplus), edges)) == pytest.approx(best)


def test_licences(spark, sf001, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    # The notices these documents hold.
    stated = {"Released under the MIT License.": "MIT", "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
              "This work is licensed under the GNU General Public License, version 3.": "GPL",
              "Licensed under the Apache License, Version 2.0.": "Apache-2.0"}
    got = {r.doc_id: r.families for r in licenses.find_licences(docs).collect()}
    want = {r.doc_id: sorted({f for s, f in stated.items() if s in r.text.split("\n")}) for r in docs.collect()}
    assert got == want and any(want.values())
    assert all(not r.families for r in licenses.find_licences(odd_docs).collect())
    assert licenses.find_licences(odd_docs.limit(0)).count() == 0


def test_notices_inside_long_lines(spark):
    # Made-up paragraphs on one line, with the usual notices inside.
    german = ("Die alte Mühle stand seit vielen Jahren am Fluss und niemand im Dorf wusste noch wer sie gebaut hatte "
              "oder warum das große Rad sich in jedem Winter von selbst zu drehen begann wenn der Schnee kam ") * 3
    english = ("The public is invited to read the terms of the new contract before the work is published by the city "
               "and to use the free library in the old mill under the hill as often as they want to do so ") * 3
    rows, want = [], {}
    for around in (german, english):
        want[len(rows)] = []
        rows.append((len(rows), around))
        for family, texts in licenses.TEMPLATES.items():
            for text in texts:
                want[len(rows)] = [family]
                rows.append((len(rows), f"{around}{text} {around}"))
    want[len(rows)] = ["Apache-2.0", "MIT"]
    rows.append((len(rows), f"{german}Released under the MIT License. {german}Licensed under the Apache License, Version 2.0."))
    model = licenses.train_licence_model([" ".join(german.split()[k:k + 9]) for k in range(90)] + [
        " ".join(english.split()[k:k + 9]) for k in range(90)])
    got = {r.doc_id: r.families for r in licenses.find_licences(
        spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert {i: (got[i], want[i], rows[i][1][-900:][300:600]) for i in want if got[i] != want[i]} == {}


def test_notices_in_lines_of_every_length_and_relatives(spark):
    # Made-up lines, and notices of licences that no family covers.
    words = ("Die alte Mühle stand seit vielen Jahren am Fluss und niemand im Dorf wusste noch wer sie gebaut hatte oder "
             "warum das große Rad sich in jedem Winter drehte").split() * 5
    rows = [("MIT", " ".join(words[:n // 2] + ["Released under the MIT License."] + words[:n - n // 2])) for n in range(95)]
    rows += [(family, text) for family, texts in licenses.TEMPLATES.items() for text in texts]
    rows += [(None, text) for text in (
        "Licensed under the European Union Public Licence, version 1.2.", "Released under the Zlib License.",
        "Licensed under the Common Development and Distribution License, version 1.0.",
        "Released under the Artistic License 2.0.", "SPDX-License-Identifier: OFL-1.1")]
    model = licenses.train_licence_model([" ".join(words[k:k + 9]) for k in range(90)])
    df = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.families for r in licenses.find_licences(df, model).collect()}
    assert {i: (got[i], row) for i, row in enumerate(rows) if got[i] != [row[0]] * (row[0] is not None)} == {}


def test_licence_model_on_held_out_examples():
    model = licenses.train_licence_model(["some plain words of a text", "the end of a story"] * 50)
    held = licenses._examples(["other words in another text", "a ship sailed away"] * 50, seed=99)
    right = sum(model.classify(line)[0] == family for line, family in held)
    assert right > 0.9 * len(held)
    assert model.classify("He lost his driver's license at MIT.")[0] == licenses.UNKNOWN


def test_very_long_white_space_is_counted(spark, scratch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([("a" + " " * 2_000_000 + "b",), ("a b",)], "text string")
    token_counts.write_token_files(docs, ranks, f"{scratch}/files")
    counts = sorted(r.n_tokens for r in token_counts.count_tokens(spark, f"{scratch}/files").collect())
    assert len(counts) == 2 and counts[0] == 2 and 2 < counts[1] <= 2_000_002


@pytest.mark.parametrize("record", [64, 4096, 1 << 18])
def test_token_counts(spark, odd_docs, scratch, record):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    token_counts.write_token_files(odd_docs.repartition(3), ranks, f"{scratch}/files", record)
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    coder = tiktoken.Encoding("own", pat_str=token_counts.PATTERN, mergeable_ranks=table, special_tokens={})
    want = sorted(len(coder.encode_ordinary(r.text or "")) for r in odd_docs.collect())
    rows = token_counts.count_tokens(spark, f"{scratch}/files", record).collect()
    assert sorted(r.n_tokens for r in rows) == want
    assert len({r.first_token for r in rows}) == len(rows)


def test_token_files_without_documents(spark, no_docs, scratch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    token_counts.write_token_files(no_docs, ranks, f"{scratch}/files")
    assert token_counts.count_tokens(spark, f"{scratch}/files").count() == 0
    assert np.uint16(token_counts.PADDING) == 0xFFFF
