"""Main text of web pages by the maximum-scoring subsequence of words and tags.

A page is read as a sequence of words, which score positive, and tags, which score
negative; the weights come from pages that mark their article. A single pass finds the
contiguous stretch with the highest sum: the content region. If it lies in an ``article`` or
``main`` element, all text of that element is kept. Elsewhere the region bounds the text: what stands
beside it in the same section stays only if it reads as content too (see ``beside``). Parts that are
never content (menus, adverts, forms, comments and so on) are set aside before. A form or a part
with a name like 'sidebar' may also be a wrapper of the whole article; then it stays.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.common import read

TOKEN = re.compile(
    r"<!--(?s:.*?)(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)")
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
RAW = re.compile(r"script|style|textarea|title|noscript|template|iframe|svg", re.I)

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
                   "time tt u var label".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER = frozenset("nav aside footer button select option dialog head menu object canvas audio video".split())
SECTIONS = frozenset("article main section div body html td".split())
# An element that starts while one of the same kind is open ends it.
IMPLIED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu".split())
NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "notices popup modal overlay newsletter subscribe subscription signup login sidebar comment comments disqus respond replies "
    "menu nav navbar navigation breadcrumb breadcrumbs pagination pager related recommended share sharing social widget footer "
    "masthead toolbar skip".split())
# Beside one of NAMES, these hint at a wrapper ('content has-sidebar'), but not for readers' comments, which can be long.
WRAPPERS = frozenset("content main article post entry story text body page site area wrapper wrap container layout column col row has no with without".split())
REPLIES = frozenset("comment comments disqus respond replies".split())


@dataclass
class Element:
    tag: str
    parent: Element | None
    out: bool                       # never content
    doubt: int = 0                  # set aside unless it holds the article: 1 if it may well do so, 2 if hardly
    words: float = 0.0              # with those of all elements inside
    linked: bool = False            # a link, or inside one


@dataclass
class Page:
    """Text pieces (text, element, block number), the sequence of (tag or None for text, number, element)
    and all elements that may be content, outer ones first."""
    pieces: list[tuple[str, Element, int]] = field(default_factory=list)
    sequence: list[tuple[str | None, int, Element]] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def _judge(tag: str, attrs: str, inside_article: bool) -> tuple[bool, int]:
    """Whether an element is never content, and the doubt about it."""
    if tag in NEVER or tag == "header" and not inside_article:
        return True, 0
    doubt, names = int(tag == "form"), set()
    for name, *values in ATTRIBUTE.findall(attrs) if attrs.strip() else ():
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "id") and tag not in ("body", "html", "article", "main"):
            names.update(re.split(r"[^a-z0-9]+", value))
        if name == "role" and value == "form":
            doubt = max(doubt, 1)
        if name == "role" and value in ROLES or name == "hidden" or name == "aria-hidden" and value == "true":
            return True, 0
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True, 0
    if names & NAMES:
        doubt = 1 if names & WRAPPERS and not names & REPLIES else 2
    return False, doubt


def parse(source: str) -> Page:
    """Read a page, however broken: unknown ends are ignored, open elements end with their parent."""
    page, at, block = Page(), 0, 0
    now = Element("html", None, False)
    page.elements.append(now)

    def text(until: int) -> None:
        if until > at and not now.out:
            page.sequence.append((None, len(page.pieces), now))
            page.pieces.append((html.unescape(source[at:until]), now, block))

    while found := TOKEN.search(source, at):
        text(found.start())
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and tag not in ("br", "wbr"):
            block += 1
        if found["end"]:
            x = now
            while x and x.tag != tag and not (x.tag in SECTIONS and tag not in SECTIONS and tag not in NEVER and tag not in ("header", "form")):
                x = x.parent
            if x and x.tag == tag and x.parent:
                now = x.parent
            if not now.out:
                page.sequence.append((tag, 0, now))
            continue
        if RAW.fullmatch(tag):
            close = re.compile(rf"</{tag}\b[^>]*+(?:>|\Z)", re.I).search(source, at)
            at = close.end() if close else len(source)
            continue
        if tag == "br":
            if not now.out:
                page.pieces.append((" ", now, block))
            continue
        if tag in IMPLIED or tag not in INLINE:
            x, ends = now, IMPLIED.get(tag, {"p"})
            while x and (x.tag in INLINE or x.tag in ends):
                if x.tag in ends:
                    now = x.parent
                x = x.parent
        if tag not in VOID:
            x, inside = now, False
            while x and not inside:
                inside, x = x.tag in ("article", "main"), x.parent
            never, doubt = (True, 0) if now.out else _judge(tag, found["attrs"], inside)
            now = Element(tag, now, never, doubt, linked=now.linked or tag == "a" and "href" in found["attrs"].lower())
            if not never:
                page.elements.append(now)
        if not now.out:
            page.sequence.append((tag, 0, now))
    text(len(source))
    return page


@dataclass(frozen=True)
class Weights:
    """A word's score, and a tag's (``other`` for tags that were not seen)."""
    word: float = 1.0
    other: float = -2.0
    tags: tuple[tuple[str, float], ...] = ()


def learn(sources: list[str]) -> Weights:
    """Weights from pages that mark their article: how much more often a word or tag stands inside
    than outside. Words stay positive and tags negative."""
    inside, outside = Counter(), Counter()
    for source in sources:
        start, end = re.search(r"<article\b", source, re.I), source.lower().rfind("</article")
        if not start or end < start.start():
            continue
        for part, count in ((source[start.start():end], inside), (source[:start.start()] + source[end:], outside)):
            at = 0
            for m in TOKEN.finditer(part):
                count[None] += len(part[at:m.start()].split())
                count[(m["tag"] or "!").lower()] += 1
                at = m.end()
    if not inside or not outside:
        return Weights()
    total = sum(inside.values()), sum(outside.values())
    odds = {t: math.log((inside[t] + 0.5) / total[0]) - math.log((outside[t] + 0.5) / total[1]) for t in {*inside, *outside}}
    tags = tuple(sorted((t, min(-0.1, max(-4.0, x))) for t, x in odds.items() if t))
    return Weights(max(0.1, odds.get(None, 1.0)), -2.0, tags)


def content_region(scores: Iterable[float]) -> tuple[int, int]:
    """First and last position of the stretch with the highest sum; (0, -1) without a positive score."""
    best, span, total, start = 0.0, (0, -1), 0.0, 0
    for k, score in enumerate(scores):
        total += score
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, span = total, (start, k)
    return span


def _above(x: Element | None) -> Iterator[Element]:
    while x:
        yield x
        x = x.parent


def _levels(page: Page) -> dict[int, int]:
    """The doubt about each element, together with that about all around it."""
    levels = {id(None): 0}
    for x in page.elements:
        levels[id(x)] = levels[id(x.parent)] + x.doubt
    return levels


def _count(page: Page, texts: Iterable[tuple[Element, float]]) -> None:
    """Set ``words`` of all elements from (element, words) of texts."""
    for x in page.elements:
        x.words = 0.0
    for x, words in texts:
        x.words += words
    for x in reversed(page.elements):
        if x.parent:
            x.parent.words += x.words


def set_aside(page: Page, scores: list[float]) -> list[int]:
    """Positions in the page's sequence that stay when doubtful elements are taken out. Those stay that hold
    the main element, the largest article unless it is a mere teaser, or most of the best-scoring region. For
    this choice, scores count a quarter for each degree of doubt, so that long comments don't outdo an article."""
    if not any(x.doubt for x in page.elements):
        return list(range(len(scores)))
    levels = _levels(page)
    texts = [(x, len(page.pieces[n][0].split())) for tag, n, x in page.sequence if tag is None]
    _count(page, texts)
    holders = [x for x in page.elements if x.tag == "main" and x.words]
    if articles := [x for x in page.elements if x.tag == "article"]:
        lead = max(articles, key=lambda x: x.words * 0.25 ** min(levels[id(x)], 9))
        sure = sum(words for x, words in texts if not levels[id(x)])
        if lead.words * (4 if all(x.doubt < 2 for x in _above(lead)) else 0.25) > sure:
            holders.append(lead)
    seen = set()
    for x in holders:
        while x and id(x) not in seen:
            seen.add(id(x))
            x.doubt, x = 0, x.parent

    levels = _levels(page)
    part = [0.25 ** min(levels[id(x)], 9) for _, _, x in page.sequence]
    first, last = content_region(s * p for s, p in zip(scores, part))
    _count(page, ((page.sequence[k][2], scores[k] * part[k]) for k in range(first, last + 1) if page.sequence[k][0] is None))
    for x in page.elements:
        if x.words * 2 > page.elements[0].words:
            x.doubt = 0
    levels = _levels(page)
    return [k for k, (_, _, x) in enumerate(page.sequence) if not levels[id(x)]]


def beside(page: Page, weights: Weights, region: set[int], holders: set[int], stay: list[int]) -> set[int]:
    """Blocks outside the region that read as content. They are judged by the largest element around them that
    holds nothing of the region (``holders`` are the elements that do). Most of its words must stand outside links. A
    paragraph, heading, list or table then stays; a mere container, or text without an element of its own, stays if
    its words outside links outweigh its tags. A main heading (h1) stays whatever it is wrapped in."""
    tags, tops = dict(weights.tags), {}

    def top(x: Element) -> Element | None:
        """The judged element around ``x``; None for text that stands straight in a holder."""
        path = []
        while id(x) not in tops and id(x) not in holders and x.parent:
            path.append(x)
            x = x.parent
        found = tops.get(id(x))
        for y in reversed(path):
            found = tops[id(y)] = found or (None if y.tag in INLINE else y)
        return found

    parts: dict[int | tuple[int], list] = {}           # score, words, words in links, blocks, container or not
    titles = set()
    for k in stay:
        tag, n, x = page.sequence[k]
        if tag is None and page.pieces[n][2] in region:
            continue
        y = top(x)
        if tag is not None:
            if y:
                parts.setdefault(id(y), [tags.get(y.tag, weights.other), 0, 0, set(), y.tag in SECTIONS or y.tag in ("form", "center")])[0] += tags.get(tag, weights.other)
            continue
        text, _, block = page.pieces[n]
        count = len(text.split())
        part = parts.setdefault(id(y) if y else (block,), [2 * tags.get("div", weights.other), 0, 0, set(), True])
        part[0] += 0 if x.linked else weights.word * count
        part[1] += count
        part[2] += count if x.linked else 0
        part[3].add(block)
        if not x.linked and any(z.tag == "h1" for z in islice(_above(x), 4)):
            titles.add(block)
    return titles.union(*(blocks for score, words, linked, blocks, container in parts.values()
                          if linked * 2 < words and (score > 0 or not container)))


def main_text(source: str | None, weights: Weights = Weights()) -> str:
    """The page's article: character references decoded, white space inside a block as one space,
    blocks joined by line breaks. Empty if the page has no text of its own."""
    page = parse(source or "")
    tags = dict(weights.tags)
    # words in links count little, as lists of links are no content
    scores = [tags.get(tag, weights.other) if tag else weights.word * len(page.pieces[n][0].split()) * (0.1 if x.linked else 1)
              for tag, n, x in page.sequence]
    stay = set_aside(page, scores)
    first, last = content_region(scores[k] for k in stay)
    region = [page.sequence[k] for k in stay[first:last + 1]]
    owners = [x for tag, n, x in region if tag is None and page.pieces[n][0].strip()]
    if not owners:
        return ""

    line = list(_above(owners[0]))
    for other in {id(o): o for o in owners}.values():
        theirs = {id(x) for x in _above(other)}
        line = [x for x in line if id(x) in theirs]
    marked = [x for x in line if x.tag in ("article", "main")]
    section = (marked or [x for x in line if x.tag in SECTIONS] or line[-1:])[0]
    blocks: dict[int, list[str]] = {}
    levels, inside, kept = _levels(page), {}, None
    if not marked:
        kept = {page.pieces[n][2] for tag, n, _ in region if tag is None and page.pieces[n][0].strip()}
        holders: set[int] = set()
        for x in owners:
            while x and id(x) not in holders:
                holders.add(id(x))
                x = x.parent
        kept |= beside(page, weights, kept, holders, stay)
    for text, owner, block in page.pieces:
        if kept is not None and block not in kept:
            continue
        if id(owner) not in inside:
            inside[id(owner)] = not levels[id(owner)] and any(x is section for x in _above(owner))
        if inside[id(owner)]:
            blocks.setdefault(block, []).append(text)
    return "\n".join(t for t in (" ".join("".join(b).split()) for b in blocks.values()) if t)


def extract(pages: DataFrame, weights: Weights | None = None, html_col: str = "html", text_col: str = "main_text",
            most: int = 200, longest: int = 200_000) -> DataFrame:
    """``pages`` with ``text_col``, the main text of ``html_col``. Null and empty pages have an empty one.
    All rows and other columns stay; a column named ``text_col`` is replaced. Without ``weights``, they are
    learnt from at most ``most`` pages that mark their article, picked by a hash of the page among those
    shorter than ``longest`` characters; the text is taken from every page, however long."""
    if weights is None:
        # the hashes are picked first, so that few pages travel, however many tasks there are and however often a page repeats
        marked = pages.select(F.col(html_col).alias("h"), F.xxhash64(html_col).alias("k")).where(
            F.contains("h", F.lit("<article")) & (F.length("h") < longest))
        picked = [r.k for r in marked.select("k").distinct().orderBy("k").limit(most).collect()]
        weights = learn([r.h for r in marked.where(F.col("k") <= max(picked, default=0)).groupBy("k").agg(F.min("h").alias("h")).orderBy("k").collect()])

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(x, weights) for x in batch.to_pylist()], pa.string())

    return pages.withColumn(text_col, F.arrow_udf(texts, "string", F.ArrowUDFType.SCALAR_ITER)(F.col(html_col).cast("string")))


def run_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = extract(read(spark, root, "pages"), text_col="text")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
