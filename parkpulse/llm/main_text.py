"""Main text of web pages by maximum-scoring subsequence.

A page is read once as a row of words and tags.  Words score positive, tags
negative, with weights learned from labelled pages; one linear scan finds the
contiguous run with the highest total, which is the body of the article.  The
run is then widened to the element that holds it, and parts that are marked
as menus, notices, adverts, forms, comments and the like are left out.

Defined results: a null or empty page, and one without running text, gives an
empty string.  Unclosed and stray tags are tolerated; a cut-off page gives
the text up to the cut.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# All of a tag after its name: quotes hold a value together only right after an equals sign.
ATTRIBUTES = r"(?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+"
# A comment, an empty drawing, an element whose content is not text, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)(?=[\s/])" + ATTRIBUTES + r"(?<=/)>"
    r"|<(script|style|noscript|template|svg|math|iframe|object|textarea|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)(" + ATTRIBUTES + r")(?:>|\Z)", re.DOTALL | re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# An open paragraph ends where one of these begins.
ENDS_PARAGRAPH = frozenset("address article aside blockquote center details div dl fieldset figcaption figure footer "
                           "form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
CONTAINERS = frozenset(("html", "body"))
# Tags that may stand in a page's head; any other, and any text, begins its body.
IN_HEAD = frozenset("html head base basefont bgsound link meta title style script noscript template".split())
# Elements that never belong to an article.
FURNITURE = frozenset("nav aside footer form button select dialog menu input label fieldset".split())
# Words in class, id or role that mark such parts of a page.
FURNITURE_NAMES = frozenset(
    "ad ads adbox advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byads comment comments "
    "commentlist consent cookie cookies disqus footer form gdpr masthead menu modal nav navbar navigation newsletter "
    "notice notification overlay pagination pager popup promo promotion recommended related respond search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split())
# Words that may follow such a word in a name: "comment-list" is furniture, "share-price" is not.
PART_WORDS = frozenset(
    "area articles bar block body bottom box button buttons col column container content group header icons inner "
    "item items left links list module outer panel posts right section slot stories title top unit wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# What an article that lies open in its page consists of.
OPEN_TEXT = HEADINGS | INLINE | frozenset("p blockquote pre html".split())
# A name that begins so tells what a part has or lacks, not what it is.
LAYOUT = frozenset("has have no non not with without".split())
WRAPPER_WORDS = 20  # a marked part with fewer words never counts as the wrapper of a page
NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
MAIN = re.compile(r"\brole\s*=\s*[\"']?main\b|\bitemprop\s*=\s*[\"']?articleBody\b", re.IGNORECASE)


@dataclass
class Weights:
    """``word`` and ``linked`` are what a word outside and inside a link
    scores; a tag scores minus its weight.  The defaults hold without labels."""

    word: float = 1.0
    linked: float = 0.1
    tags: dict[str, float] = field(default_factory=dict)
    other: float = 1.5
    furniture: float = -2.0  # a word in a part marked as furniture


@dataclass(slots=True)
class Node:
    """An open or closed element: its name, parent, how it is marked as furniture
    (``tag``, ``form`` or ``name``), and whether it or a parent is furniture.

    Elements are numbered in page order, so those within an element have the
    numbers from its own to ``last``."""

    name: str
    parent: "Node | None"
    depth: int
    mark: str = ""
    number: int = 0
    last: int = 0
    furniture: bool = False
    linked: bool = False  # within a link
    labelled: bool = False  # within the part that the page labels as its article
    open_text: bool = True  # with all its parents of the kinds in OPEN_TEXT
    marked: "Node | None" = None  # the nearest marked element, or the page

    def __post_init__(self) -> None:
        up, self.last = self.parent, self.number
        if up:
            self.linked = self.name in INLINE and (self.name == "a" or up.linked)
            self.labelled = up.labelled
            self.open_text = up.open_text and self.name in OPEN_TEXT
        self.marked = self if self.mark or not up else up.marked


def _mark(name: str, attributes: str, parent: Node) -> str:
    if name in FURNITURE:
        return "form" if name in ("form", "fieldset") else "tag"
    if name == "header":  # an article's own header holds its title
        at = parent
        while at.parent and at.name not in ("article", "main"):
            at = at.parent
        return "" if at.name in ("article", "main") else "tag"
    if not attributes or name in CONTAINERS or name in ("article", "main"):
        return ""
    if name in HEADINGS:  # named after what they say
        return ""
    return "name" if _named_furniture(attributes) or "hidden" in attributes.split() else ""


def _named_furniture(attributes: str) -> bool:
    for groups in NAMES.findall(attributes):
        for whole in "".join(groups).split():
            parts = re.split(r"[^a-z0-9]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", whole).lower())
            if parts[0] in LAYOUT:
                continue
            while parts and parts[-1] not in FURNITURE_NAMES and (
                    parts[-1] in PART_WORDS or not parts[-1].isalpha()):
                parts.pop()
            if parts and parts[-1] in FURNITURE_NAMES:  # the last word says what a part is
                return True
    return False


def _settle_furniture(nodes: list[Node], items: list[tuple[Node, str, int]], articles: list[Node]) -> None:
    """Pass marks on to all that stands below them, except those of a wrapper
    around the page's text: a form or named part that holds the page's articles,
    or beside which there is next to no text."""
    words: dict[int, int] = {}  # unlinked words by the nearest marked element
    holds: dict[int, int] = {}  # articles below each marked element
    if any(n.mark in ("form", "name") for n in nodes):
        for node, text, block in items:
            if block >= 0 and not node.linked:
                words[id(node.marked)] = words.get(id(node.marked), 0) + len(text.split())
        for node in articles:
            while node:
                holds[id(node)] = holds.get(id(node), 0) + 1
                node = node.parent
    inside = dict(words)
    for node in reversed(nodes):
        if node.mark in ("form", "name") and id(node) in inside:
            up = node.parent.marked
            inside[id(up)] = inside.get(id(up), 0) + inside[id(node)]
    beside = words.get(id(nodes[0]), 0)
    for node in nodes[1:]:
        node.furniture = node.parent.furniture or bool(node.mark)
        if node.mark in ("form", "name") and not node.parent.furniture:
            within = inside.get(id(node), 0)
            most = within if node.mark == "form" else min(WRAPPER_WORDS, within / 10)
            if articles and holds.get(id(node)) == len(articles) or within >= WRAPPER_WORDS and beside < most:
                node.furniture = False
                beside += words.get(id(node), 0)


def read(page: str) -> list[tuple[Node, str, int]]:
    """Texts of a page as ``(element, text, block)``; the same block number joins
    texts that no block element parts.  Tags appear among the texts with block -1."""
    root = Node("html", None, 0)
    at, block, pos, items, nodes, articles = root, 0, 0, [], [root], []
    in_head = False
    for found in MARKUP.finditer(page):
        if found.start() > pos:
            in_head = in_head and page[pos:found.start()].isspace()
            if not in_head:
                items.append((at, page[pos:found.start()], block))
        pos = found.end()
        name = found[3]
        if name is None:
            continue
        name = name.lower()
        if name == "head":
            in_head = not found[2]
            continue
        if name not in IN_HEAD:
            in_head = False
        if name not in INLINE:
            block += 1
        elif name == "br":
            items.append((at, " ", block))
        items.append((at, name, -1))
        if found[2]:
            up = at
            while up.parent and up.name != name:
                up = up.parent
            if up.parent:
                at = up.parent
            continue
        if name in VOID or name in CONTAINERS:
            continue
        if name in ENDS_PARAGRAPH or name == "li":
            closes = ("li",) if name == "li" else ("p",)
            up = at
            while up.parent and (up.name in INLINE or up.name in closes):
                if up.name in closes:
                    at = up.parent
                    break
                up = up.parent
        attributes = found[4]
        at = Node(name, at, at.depth + 1, _mark(name, attributes, at), len(nodes))
        nodes.append(at)
        if name in ("article", "main") or "main" in attributes and MAIN.search(attributes):
            at.labelled = True
            if not _named_furniture(attributes):  # a comment may be an article too
                articles.append(at)
    if pos < len(page):
        rest = page[pos:]
        items.append((at, rest[:rest.index("<")] if re.search(r"<[a-zA-Z/!]", rest) else rest, block))
    for node in reversed(nodes[1:]):
        node.parent.last = max(node.parent.last, node.last)
    _settle_furniture(nodes, items, articles)
    return items


def best_run(scores: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous run with the highest sum, the first of equals; (0, 0) if none is positive."""
    top, bounds, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > top:
            top, bounds = total, (start, i + 1)
    return bounds


def _path(node: Node) -> list[Node]:
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path[::-1]


def extract(page: str | None, weights: Weights) -> str:
    """The main text of one page: blocks joined by an empty line."""
    if not page:
        return ""
    items = read(page)
    scores = []
    for node, text, block in items:
        if block < 0:
            scores.append(-weights.tags.get(text, weights.other))
        else:
            value = weights.furniture if node.furniture else weights.linked if node.linked else weights.word
            scores.append(len(text.split()) * value)
    start, end = best_run(scores)
    texts = [i for i in range(start, end) if items[i][2] >= 0 and not items[i][0].furniture and items[i][1].strip()]
    if not texts:
        return ""
    # The innermost element that holds the whole run, leaving out the marks inside a paragraph.
    held = [items[i][0] for i in texts]
    first, last = min(held, key=lambda n: n.number), max(held, key=lambda n: n.number)
    shared = [a for a, b in zip(_path(first), _path(last)) if a is b]
    while len(shared) > 1 and (shared[-1].name in INLINE or shared[-1].name == "p" or shared[-1].name[:1] == "h"):
        shared.pop()
    # A surrounding article holds all of the article, whatever part of it scored best.
    for k, node in enumerate(shared):
        if node.name in ("article", "main"):
            shared = shared[:k + 1]
    holder = shared[-1]
    if holder.parent:
        chosen = [i for i, (node, _, _) in enumerate(items) if holder.number <= node.number <= holder.last]
    else:  # the article lies open in the page: the run itself, and the paragraphs and headings next to it
        while start > 0 and items[start - 1][0].open_text:
            start -= 1
        while end < len(items) and items[end][0].open_text:
            end += 1
        chosen = range(start, end)
    blocks: dict[int, list[str]] = {}
    for i in chosen:
        node, text, block = items[i]
        if block >= 0 and not node.furniture:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(entities.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(line for line in lines if line)


def label_counts(page: str) -> dict[str, list[int]]:
    """How often each tag, and words in and out of links, occur outside and
    inside the part that the page itself labels as its article."""
    counts: dict[str, list[int]] = {}
    items = read(page)
    if not any(node.labelled for node, _, _ in items):
        return counts
    for node, text, block in items:
        inside = node.labelled and not node.furniture
        name = text if block < 0 else "word linked" if node.linked else "word"
        counts.setdefault(name, [0, 0])[inside] += 1 if block < 0 else len(text.split())
    return counts


def fit(pages: DataFrame, html: str = "html", sample_pages: int = 2000) -> Weights:
    """Weights from pages that label their own article with ``<article>``,
    ``<main>`` or ``articleBody``; the defaults where none does.

    The fit reads about ``sample_pages`` pages, chosen by a hash of the page.
    """
    total = pages.count()
    if not total:
        return Weights()
    share = int(min(1.0, sample_pages / total) * (1 << 30))
    sample = pages.select(F.col(html).alias("html")).where(
        F.col("html").isNotNull() & (F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < share))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(k, *v) for page in batch["html"] for k, v in label_counts(page).items() if len(k) <= 12]
            yield pd.DataFrame(rows, columns=["name", "outside", "inside"])

    counted = (sample.mapInPandas(count, "name string, outside long, inside long").groupBy("name")
               .agg(F.sum("outside").alias("outside"), F.sum("inside").alias("inside"))
               .orderBy(F.desc(F.col("outside") + F.col("inside")), "name").limit(200).collect())
    if not counted:
        return Weights()
    # Share of each name's occurrences outside articles, drawn towards one half while there are few.
    outside = {r.name: (r.outside + 5) / (r.outside + r.inside + 10) for r in counted}
    tags = {k: 0.25 + 5 * v for k, v in outside.items() if not k.startswith("word")}
    return Weights(word=max(0.25, 1.25 - outside.get("word", 0.5)), tags=tags,
                   linked=max(0.05, 0.5 - outside.get("word linked", 0.5)))


def main_text(html: Column | str, weights: Weights) -> Column:
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(lambda page: extract(page, weights))

    return run(html)


def extract_pages(pages: DataFrame, weights: Weights, page_id: str = "page_id", url: str = "url",
                  html: str = "html") -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` of every page."""
    return (pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                         main_text(F.col(html), weights).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
