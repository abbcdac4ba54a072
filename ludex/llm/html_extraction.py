"""Main text of web pages by a minimum cut.

A page becomes a row of text blocks.  A logistic classifier prices calling each
block content or boilerplate; these prices are its capacities to the two
terminals of a flow network.  Neighbouring blocks, and blocks with the same
parent element, are joined by smoothness edges, so that a doubtful block goes
with its surroundings.  The minimum cut separates content from boilerplate.

The classifier is trained here on a bounded sample of the pages themselves:
blocks in elements that say what they hold (article, nav, footer, ...) are its
labels.  In half of the examples that statement is hidden, so that it also
learns from link density, length and punctuation.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.common import read_table

SAMPLE_PAGES = 300
#: Cost of separating neighbours, and more for those with one parent element.
ADJACENT, SAME_PARENT = 0.4, 0.6

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*/>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|button|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[a-z/!?][^>]*+(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

BLOCKS = frozenset(("address article aside blockquote body center dd details dialog div dl dt fieldset "
                    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav "
                    "ol p pre section summary table tbody tfoot thead tr ul").split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BOILERPLATE_TAGS = frozenset("nav footer aside header menu dialog".split())
#: Words in class, id and role that name boilerplate, and those that name content.
BOILERPLATE_NAMES = re.compile(
    r"(ads?|adsby\w*|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|"
    r"contentinfo|cookies?|disqus|footer|form|gdpr|header|login|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|"
    r"repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|widgets?)")
#: Words that may follow in such a name, and words after which it only tells how the page is laid out.
PLACE_NAMES = frozenset(("area bar block body bottom box col column container content group holder inner item items "
                         "left link links list main outer page panel posts right row section text top wrap "
                         "wrapper").split())
STATE_NAMES = frozenset(("above after before below closed disabled enabled has hide is layout no not open show with "
                         "without").split())
CONTENT_NAMES = re.compile(r"(?i)(?<![a-z])(article|content|entry|main|post|story)(?![a-z])")
_COMMENTS = re.compile(r"comments?|disqus|repl(?:y|ies)")
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True)
class Block:
    text: str
    parent: int
    side: int  # 1: inside content, -1: inside boilerplate, 0: unsaid
    linked: int
    heading: bool
    form: int  # the outermost form around it, 0 if there is none


@lru_cache(maxsize=100_000)
def boilerplate_word(name: str) -> str:
    """The word by which a whole class, id or role names boilerplate; empty if it does not.

    'site-footer' and 'comment-list' do; 'has-sidebar', 'comments-open' and
    'footer-design' speak of something else, and 'article-header' holds a title.
    """
    parts = [part.lower() for part in _PARTS.findall(name)]
    if not STATE_NAMES.isdisjoint(parts):
        return ""
    while parts and parts[-1] in PLACE_NAMES:
        parts.pop()
    if not parts or not BOILERPLATE_NAMES.fullmatch(parts[-1]):
        return ""
    return "" if parts[-1] == "header" and CONTENT_NAMES.search(name) else parts[-1]


def _side(tag: str, names: str, above: tuple[int, bool, bool]) -> tuple[int, bool, bool]:
    """(side, whether it is final, whether inside an article) of a new element."""
    side, final, inside = above
    own = tag in ("article", "main")
    if tag in ("html", "body", "form") or (side < 0 and final):
        return above
    said = [word for word in map(boilerplate_word, names.split()) if word]
    comments = any(map(_COMMENTS.fullmatch, said))
    # An article's own name rules it out only if it is a reader's comment.
    if comments or (said and not own):
        return -1, final or comments, inside
    if tag in BOILERPLATE_TAGS and not (tag == "header" and inside):
        return -1, True, inside
    if own and not (inside and side < 0):
        return 1, False, True
    if side == 0 and names and CONTENT_NAMES.search(names):
        return 1, False, inside
    return above


def page_blocks(page: str) -> list[Block]:
    """Text blocks in page order, with references decoded and white space joined."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, tuple[int, bool, bool]]] = [("", 0, (0, False, False))]
    texts: list[str] = []
    linked = number = links = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(texts).split())
        if text:
            tag, _, state = stack[-1]
            home = next((e for e in reversed(stack) if e[0] in BLOCKS), stack[0])
            outer = next((e for e in reversed(stack) if e[0] in BLOCKS and e is not home), stack[0])
            blocks.append(Block(text, outer[1], state[0], linked, home[0][:1] == "h" and home[0][1:].isdigit(),
                                next((e[1] for e in stack if e[0] == "form"), 0)))
        texts.clear()
        linked = 0

    def close(tag: str) -> None:
        nonlocal links
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] == tag:
                links -= sum(e[0] == "a" for e in stack[k:])
                del stack[k:]
                return

    for match in _TOKEN.finditer(page):
        if match.start() > at:
            piece = html.unescape(page[at:match.start()])
            texts.append(piece)
            linked += len(piece) if links else 0
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            flush()
        elif tag in ("br", "td", "th"):
            texts.append(" ")
        if match[2]:
            close(tag)
        elif tag not in VOID:
            if tag in BLOCKS and any(e[0] == "p" for e in stack[-4:]):
                close("p")
            if tag in ("li", "a") and stack[-1][0] == tag:
                close(tag)
            number += 1
            links += tag == "a"
            names = " ".join(n.strip("\"'") for n in _NAMES.findall(match[4])) if match[4] else ""
            stack.append((tag, number, _side(tag, names, stack[-1][2])))
    if at < len(page):
        texts.append(html.unescape(page[at:]))
    flush()
    return _without_forms(blocks)


def _without_forms(blocks: list[Block]) -> list[Block]:
    """Blocks in forms are boilerplate, unless the form is wrapped around the page's text."""
    sizes = Counter()
    for block in blocks:
        if block.side >= 0:
            sizes[block.form] += len(block.text)
    for block in blocks:
        if block.form and 2 * sizes[block.form] <= sizes.total():
            block.side = -1
    return blocks


def _features(b: Block) -> tuple[float, ...]:
    words = b.text.count(" ") + 1
    return (1.0, float(b.side > 0), float(b.side < 0), min(1.0, b.linked / len(b.text)),
            math.log(words), float(b.text[-1] in ".!?\"'…。"), float(b.heading))


#: What the classifier assumes before it has seen any page.
PRIOR = np.array([-1.0, 5.0, -5.0, -3.0, 0.5, 0.5, 0.5])


def train_classifier(pages: list[str], strength: float = 5.0, rounds: int = 15) -> np.ndarray:
    """Weights by penalised logistic regression (Newton steps) around the prior."""
    rows, labels = [], []
    for page in pages:
        for block in page_blocks(page):
            if block.side:
                row = _features(block)
                rows += [row, (row[0], 0.0, 0.0, *row[3:])]
                labels += [block.side > 0] * 2
    weights = PRIOR.copy()
    if not rows:
        return weights
    x, y = np.array(rows), np.array(labels, float)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + strength * (weights - PRIOR)
        weights = weights - np.linalg.solve(
            (x.T * (p * (1 - p))) @ x + strength * np.eye(len(weights)), slope)
    return weights


def minimum_cut(surplus: list[float], edges: list[dict[int, float]]) -> set[int]:
    """Nodes on the source side of a minimum cut.

    ``surplus`` is each node's capacity from the source less that to the sink.
    Flow goes from nodes with surplus to the nearest ones with a deficit.
    Nodes that can reach no deficit are on the source side for good and are not
    searched again, which keeps long pages cheap.
    """
    settled: set[int] = set()
    for start in range(len(surplus)):
        while surplus[start] > 1e-9 and start not in settled:
            came = {start: start}
            queue, end = deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for other, room in edges[node].items():
                    if room > 1e-9 and other not in came and other not in settled:
                        came[other] = node
                        if surplus[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                settled |= came.keys()
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path[:-1], strict=True))
            flow = min(surplus[start], -surplus[end], *(edges[a][b] for a, b in steps))
            for a, b in steps:
                edges[a][b] -= flow
                edges[b][a] = edges[b].get(a, 0.0) + flow
            surplus[start] -= flow
            surplus[end] += flow
    return settled


def main_text(page: str | None, weights: np.ndarray) -> str:
    """The content blocks of a page, joined by an empty line; empty if there are none."""
    blocks = page_blocks(page or "")
    if not blocks:
        return ""
    # The capacities -log(1 - p) and -log(p) differ by exactly the classifier's log odds.
    surplus = (np.array([_features(b) for b in blocks]) @ weights).tolist()
    edges: list[dict[int, float]] = [{} for _ in blocks]
    latest: dict[int, int] = {}
    for i, block in enumerate(blocks):
        near = [(i - 1, ADJACENT)] if i else []
        if block.parent in latest:
            near.append((latest[block.parent], SAME_PARENT))
        for j, cost in near:
            edges[i][j] = edges[j][i] = edges[i].get(j, 0.0) + cost
        latest[block.parent] = i
    content = minimum_cut(surplus, edges)
    return "\n\n".join(b.text for i, b in enumerate(blocks) if i in content)


def extract_main_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """One row per page: page_id, url, text and its length in characters.

    Null and empty pages give an empty text.  The classifier learns from
    ``sample_pages`` pages chosen by a hash of page_id.  Only page_id, url and
    html are read; other columns are ignored.
    """
    chosen = [r[0] for r in pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(
        sample_pages).collect()]
    sample = pages.where(F.col("page_id").isin(chosen) & F.col("html").isNotNull()).select(
        "html").limit(sample_pages).collect() if chosen else []
    weights = train_classifier([r[0] for r in sample])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py(), weights) for p in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), batch.column(1).cast(pa.string()),
                 pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def extract_main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
