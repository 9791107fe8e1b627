"""The main text of web pages, found as the best-scoring stretch of each page.

A page is a sequence of words and tags. Words score above zero where articles
have them and tags below, with weights learned from pages whose markup says where
their article is. One pass finds the contiguous stretch with the largest sum. The
element that holds the stretch is the article; menus, adverts, comments and the
like inside it are left out. Elements that are named like these can also be the
wrapper of a whole page, so each is searched for a stretch of its own, which is
the article if it far outweighs the rest of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eolaudit.llm.batches import bound_batches
from eolaudit.llm.samples import sample_texts

#: Pages that the weights are learned from, at most.
TRAINING_PAGES = 2000
#: What the sum of a stretch counts in an element that is named like a menu, an advert or comments.
MARKED_SHARE = 0.1

# Comments, elements without readable content, tags (a quoted value may hold `>`), and a tag that the page's end cuts off.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|select|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>"""
    r"|<[/!?a-z][^<>]*(?:>|\Z)",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset(
    "article aside blockquote body details div dl fieldset figure footer form header main nav ol section table td th tr ul".split())
MAIN = frozenset({"article", "main"})
BOILERPLATE = frozenset("aside button footer form nav".split())
#: Parts of class, id and role names that mark menus, adverts, notices, comments and other additions.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notification "
    "pagination popup promo related replies search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())


@dataclass
class Page:
    """Texts between tags, each with its block and element, in page order among the tags."""

    tokens: list[tuple[str, int]] = field(default_factory=list)  # what it is, and its number of words
    texts: dict[int, tuple[str, int, int]] = field(default_factory=dict)  # by token: text, block, element
    parents: list[int] = field(default_factory=lambda: [-1])
    names: list[str] = field(default_factory=lambda: ["body"])  # by element
    inside: list[bool] = field(default_factory=list)  # by token: in an element that is marked as the article
    scopes: list[int] = field(default_factory=list)  # by token: the part of the page that it is searched with
    boilerplate: list[bool] = field(default_factory=lambda: [False])  # by scope: named like a menu, an advert or comments


def parse(html: str) -> Page:
    page = Page()
    stack = [("body", 0, False)]  # name, scope, within the article
    elements = [0]
    block, link, skipped, at = 0, False, False, 0

    def add_text(text: str) -> None:
        _, scope, article = stack[-1]
        if text.strip() and not skipped:
            page.texts[len(page.tokens)] = text, block, elements[-1]
            page.tokens.append(("link" if link else "word", len(text.split())))
            page.inside.append(article)
            page.scopes.append(scope)
        elif text and not skipped and page.texts:
            last = max(len(page.tokens) - 1, 0)
            if last in page.texts and page.texts[last][1] == block:
                page.texts[last] = (page.texts[last][0] + text, *page.texts[last][1:])

    for tag in _MARKUP.finditer(html):
        add_text(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            link = not tag[2]
        if name == "br" and page.texts:
            last = next(reversed(page.texts))
            page.texts[last] = (page.texts[last][0] + " ", *page.texts[last][1:])
        if name in INLINE:
            continue
        block, link, skipped = block + 1, False, False
        _, scope, article = stack[-1]
        page.tokens.append((name, 0))
        page.inside.append(article)
        page.scopes.append(scope)
        if tag[2]:
            if name in CONTAINERS and name in (names := [s[0] for s in stack[1:]]):
                keep = len(names) - names[::-1].index(name)
                del stack[keep:], elements[keep:]
            continue
        marked = name not in MAIN and name != "body" and _is_boilerplate(name, tag[4], article)
        # An article in a wrapper stands for itself, unless it is one of the comments.
        freed = name in MAIN and page.boilerplate[scope] and not _is_boilerplate(name, tag[4], True)
        if name in CONTAINERS and name != "body":
            page.parents.append(elements[-1])
            page.names.append(name)
            elements.append(len(page.parents) - 1)
            if marked or freed:
                page.boilerplate.append(marked)
                scope = len(page.boilerplate) - 1
            stack.append((name, scope, article or name in MAIN))
        else:
            skipped = marked
    add_text(html[at:])
    return page


def _is_boilerplate(name: str, attributes: str, article: bool) -> bool:
    if name in BOILERPLATE or name == "header" and not article:
        return True
    if "=" not in attributes:
        return False
    given = ["".join(value) for value in _NAMES.findall(attributes)]
    if name not in CONTAINERS:  # a paragraph named share-price is no share button
        return not BOILERPLATE_NAMES.isdisjoint(" ".join(given).lower().split())
    return not BOILERPLATE_NAMES.isdisjoint(part.lower() for value in given for part in _NAME_PART.findall(value))


#: Used as they are where no page marks its article.
WEIGHTS = {"word": 1.0, "link": -0.5}
TAG_WEIGHT = -0.2


def learn_weights(pages: DataFrame, html: str = "html", most: int = TRAINING_PAGES) -> dict[str, float]:
    """Log-odds of words and tags inside against outside the articles of marked pages.

    At most `most` pages with an article or main element are read. Words keep a
    weight above zero and tags one below, whatever the sample holds.
    """

    def count(texts: pa.Array) -> pa.Array:
        counts: Counter[tuple[str, bool]] = Counter()
        for text in texts:
            page = parse(text.as_py())
            for (kind, n), inside, scope in zip(page.tokens, page.inside, page.scopes):
                if page.boilerplate[scope]:
                    continue
                counts[kind if kind in WEIGHTS or kind in CONTAINERS or kind in {"p", "li", "h1", "h2", "h3"} else "other", inside] += n or 1
        rows = [[{"kind": k, "inside": i, "n": n} for (k, i), n in counts.items()]]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))
        return pa.array(rows + [[]] * (len(texts) - 1), kind)

    marked = sample_texts(pages.filter(F.col(html).rlike("(?i)<(article|main)[ >]")), html, most)
    counted = F.arrow_udf(count, "array<struct<kind:string,inside:boolean,n:bigint>>")
    rows = marked.select(F.inline(counted(html))).groupBy("kind", "inside").agg(F.sum("n").alias("n")).collect()
    if not rows:
        return dict(WEIGHTS)
    n = {(r["kind"], r["inside"]): r["n"] for r in rows}
    total = {i: sum(v for (_, inside), v in n.items() if inside == i) + 1 for i in (True, False)}

    def odds(kind: str) -> float:
        return log((n.get((kind, True), 0) + 1) / total[True]) - log((n.get((kind, False), 0) + 1) / total[False])

    weights = {kind: min(TAG_WEIGHT, max(odds(kind), -3.0)) for kind, _ in n if kind not in WEIGHTS}
    return weights | {"word": min(max(odds("word"), 0.5), 3.0), "link": min(max(odds("link"), -3.0), 0.5)}


def best_stretch(page: Page, weights: dict[str, float]) -> tuple[int, int, int]:
    """Scope, first and last token of the stretch of one scope with the largest sum of weights; (0, 0, -1) if none is above 0."""
    best, found = 0.0, (0, 0, -1)
    totals, starts = [0.0] * len(page.boilerplate), [0] * len(page.boilerplate)
    for i, ((kind, n), scope) in enumerate(zip(page.tokens, page.scopes)):
        if totals[scope] <= 0:
            totals[scope], starts[scope] = 0.0, i
        totals[scope] += weights.get(kind, TAG_WEIGHT) * (n or 1)
        total = totals[scope] * (MARKED_SHARE if page.boilerplate[scope] else 1)
        if total > best:
            best, found = total, (scope, starts[scope], i)
    return found


def _article(page: Page, held: list[tuple[int, int]]) -> int:
    """The element that is the article, given the elements of the best stretch and their numbers of words.

    It is the page's main element if that has a part in the stretch, and within it
    the outermost article with most of the words. Without such markup it is the least
    element that holds the whole stretch.
    """
    def path(element: int) -> list[int]:
        steps = []
        while element >= 0:
            steps.append(element)
            element = page.parents[element]
        return steps[::-1]

    paths = {element: path(element) for element, _ in held}
    words: Counter[int] = Counter()
    for element, n in held:
        words.update(dict.fromkeys(paths[element], n))
    main = max((e for e in words if page.names[e] == "main"), key=words.__getitem__, default=None)
    total = sum(n for _, n in held) if main is None else words[main]
    inside = [e for e in words if page.names[e] == "article" and 2 * words[e] > total and (main is None or main in path(e))]
    if inside:
        return min(inside)
    if main is not None:
        return main
    common = paths[held[0][0]]
    for other in paths.values():
        common = [a for a, b in zip(common, other) if a == b]
    return common[-1]


def main_text(html: str, weights: dict[str, float] = WEIGHTS) -> str:
    """The article's blocks in page order with an empty line between them."""
    page = parse(html)
    scope, first, last = best_stretch(page, weights)
    texts = {token: text for token, text in page.texts.items() if page.scopes[token] == scope}
    held = [(element, page.tokens[token][1]) for token, (_, _, element) in texts.items() if first <= token <= last]
    if not held:
        return ""
    root, parents = _article(page, held), page.parents
    within = [False] * len(parents)
    for element, parent in enumerate(parents):  # parents come before their children
        within[element] = element == root or parent >= 0 and within[parent]
    blocks: dict[int, list[str]] = {}
    for text, block, element in texts.values():
        if within[element]:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(filter(None, (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())))


def extract(html: str, weights: dict[str, float]) -> Column:
    """The main text of a column of pages; empty for null, empty and wordless pages."""

    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", weights) for p in pages], pa.string())

    return F.arrow_udf(run, "string")(F.col(html))


def extract_pages(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """pages with their main text in column `into`, which is replaced if it exists."""
    bound_batches(pages.sparkSession)
    return pages.withColumn(into, extract(html, learn_weights(pages, html)))
