"""The main text of web pages by scoring the element tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import chain, islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.sources.tables import read_table

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>", re.S)
ATTRIBUTE = re.compile(r"([\w-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
# Elements whose content is not markup, or that never hold article text.
RAW = {"script", "style", "textarea", "title", "xmp", "noembed", "noframes"}
DROPPED = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog"}
# The same inside a line of text, which goes on after them.
DROPPED_INLINE = {"noscript", "template", "iframe", "object", "svg", "canvas", "button", "select", "audio", "video"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"html", "body", "main", "article", "section", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd",
          "blockquote", "pre", "figure", "figcaption", "address", "details", "summary", "fieldset", "center", "hgroup", "search",
          "table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th", "hr"} | DROPPED
NEAR = 32  # elements around a block that it passes points to
# What a start tag closes if it is still open, and the elements beyond which it does not look.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"tbody"}, {"table"})}
# Words in class, id or role that may mark what surrounds an article; wrappers of whole articles have them too.
AROUND = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner", "nav", "navbar",
          "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "masthead", "footer", "contentinfo", "sidebar", "complementary", "comment",
          "comments", "disqus", "replies", "cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "overlay", "newsletter", "subscribe",
          "signup", "login", "share", "sharing", "social", "related", "recommended", "pagination", "pager", "toolbar", "widget", "search"}


@dataclass
class Element:
    tag: str
    parent: Element | None
    dropped: bool
    around: str = ""
    score: float = 0.0
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    plain: int = 0
    kept: bool = False
    children: list[Element] = field(default_factory=list)

    def below(self) -> list[Element]:
        """This element and all in it, each after the one that holds it."""
        order = [self]
        for e in order:
            order += e.children
        return order

    def ancestors(self) -> Iterator[Element]:
        at = self.parent
        while at:
            yield at
            at = at.parent

    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    def worth(self) -> float:
        return self.score * (1 - self.link_density())


def _surrounds(tag: str, attributes: str) -> tuple[bool, str]:
    """Whether a start tag opens something that is never part of an article, and its names that say it may not be."""
    if tag in DROPPED:
        return True, ""
    if tag in ("html", "body") or not attributes.strip():
        return False, ""
    values = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
    names = re.split(r"[^a-z]+", " ".join(values.get(k, "") for k in ("class", "id", "role")).lower())
    hidden = (bool(re.search(r"(?:^|\s)hidden(?:\s|=|$)", attributes)) or values.get("aria-hidden") == "true"
              or "display:none" in values.get("style", "").replace(" ", "").lower())
    return hidden, "" if AROUND.isdisjoint(names) else " ".join(names)


def _drop_surroundings(root: Element, blocks: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """The blocks outside elements named like surroundings.

    Such an element stays if it holds an article, or if those of its name hold half
    of the text, links aside, of the article around them or of a page without one.
    """
    for element, text, link_chars in blocks:
        element.plain += len(text) - link_chars
    for e in reversed(root.below()[1:]):
        e.parent.plain += e.plain
    order = [(root, root)]  # with the article around each element, or else the root
    for e, within in order:
        order += [(c, e if e.tag == "article" else within) for c in e.children]
    holders: set[int] = set()
    for e, _ in order:
        if e.tag == "article" and not e.around and e.plain:
            for up in (e, *e.ancestors()):
                if id(up) in holders:
                    break
                holders.add(id(up))
    named: Counter[tuple[int, str]] = Counter()
    for e, within in order:
        if e.around:
            named[id(within), e.around] += e.plain
    for e, within in order[1:]:
        small = 2 * named[id(within), e.around] < within.plain or within is root and bool(holders)
        e.dropped = e.dropped or e.parent.dropped or bool(e.around) and small and id(e) not in holders
    return [b for b in blocks if not b[0].dropped]


@dataclass
class Skipped:
    """An element inside a line that is left out, with what is open inside it."""
    tag: str
    inside: Counter[str] = field(default_factory=Counter)

    def goes_on(self, closing: str, tag: str, around: Element) -> bool:
        """Whether it is still open after a tag; one that was never closed ends with the block ``around`` it."""
        if not closing:
            self.inside[tag] += 1
            return True
        if self.inside[tag]:
            self.inside[tag] -= 1
            return True
        return tag != self.tag and tag != around.tag and all(e.tag != tag for e in around.ancestors())


def parse(html: str) -> tuple[Element, list[tuple[Element, str, int]]]:
    """The tree of block elements, and ``(element, text, characters in links)`` for each block of text in page order."""
    root = at = Element("", None, False)
    blocks: list[tuple[Element, str, int]] = []
    parts: list[str] = []
    is_open: Counter[str] = Counter()
    link, link_chars, place = 0, 0, 0
    skipped: Skipped | None = None

    def end_block() -> None:
        nonlocal link_chars
        text = " ".join("".join(parts).split()) if parts else ""
        if text:
            blocks.append((at, text, min(len(text), link_chars)))
        parts.clear()
        link_chars = 0

    def add(piece: str) -> None:
        nonlocal link_chars
        if piece and not at.dropped and not skipped:
            piece = unescape(piece) if "&" in piece else piece
            parts.append(piece)
            if link:
                link_chars += len(piece.strip())

    def close(until: Element) -> None:
        """Leave every element below the parent of ``until``."""
        nonlocal at, link
        end_block()
        while at is not until.parent:
            is_open[at.tag] -= 1
            at = at.parent
        link = 0

    last = html.rfind(">") + 1  # no tag ends after it
    while place < last and (m := TAG.search(html, place, last)):
        add(html[place:m.start()])
        place = m.end()
        if m[0].startswith("<!--") and not m[0].endswith("-->"):
            place = len(html)
        closing, tag, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if tag is None:
            continue
        tag = tag.lower()
        if tag in RAW:
            if not closing:
                end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(html, place)
                place = end.start() if end else len(html)
            continue
        if skipped:
            if skipped.goes_on(closing, tag, at):
                continue
            ended, skipped = skipped, None
            if tag == ended.tag:
                continue
        if tag in DROPPED_INLINE:
            if not closing and not attributes.endswith("/"):
                skipped = Skipped(tag)
        elif tag == "a":
            link = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            if closing:
                opened = None if not is_open[tag] else at if at.tag == tag else next((e for e in at.ancestors() if e.tag == tag), None)
                if opened:
                    close(opened)
                else:
                    end_block()
                continue
            if at.tag == "p" or re.fullmatch("h[1-6]", at.tag) and re.fullmatch("h[1-6]", tag):
                close(at)
            if tag in CLOSES:
                same, within = CLOSES[tag]
                e = at
                while e.parent and e.tag not in same and e.tag not in within:
                    e = e.parent
                if e.tag in same:
                    close(e)
            end_block()
            if tag not in EMPTY:
                never, around = _surrounds(tag, attributes)
                child = Element(tag, at, at.dropped or never, around)
                at.children.append(child)
                at = child
                is_open[tag] += 1
    add(html[place:])
    end_block()
    return root, blocks


def main_text(html: str | None) -> str:
    """The article of a page: its blocks of text, white space made single, one per line.

    Every block passes points for its length and commas to the elements around
    it, fewer the farther they are, though an ``article`` element gets them whole.
    The element with the most points after its share of link text is taken off is
    in the article.  What stands beside it and beside the elements around it, up to
    an ``article`` element, is part of it too unless it is mostly links.
    """
    root, blocks = parse(html or "")
    blocks = _drop_surroundings(root, blocks)
    if not blocks:
        return ""
    for element, text, link_chars in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        holder = element if element.tag not in ("p", "pre", "blockquote") and not re.fullmatch("h[1-6]", element.tag) else element.parent
        element.chars += len(text)
        element.link_chars += link_chars
        element.points += points
        element.score += points if holder is not element else 0
        for distance, e in enumerate(islice(chain([holder], holder.ancestors()), NEAR), 1):
            e.score += points / distance
    order = root.below()
    for e in reversed(order[1:]):
        e.parent.chars += e.chars
        e.parent.link_chars += e.link_chars
        e.parent.points += e.points
    for e in order:
        e.score = e.points if e.tag == "article" else e.score
    best = at = max((e for e in order if e.chars and e.tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6")), key=Element.worth)
    best.kept = True
    path: set[int] = set()
    while at.parent:
        for other in at.parent.children:
            other.kept = other.kept or not other.dropped and other is not at and other.link_density() < 0.5
        if at.tag == "article":
            break
        at = at.parent
        path.add(id(at))
    for e in order[1:]:
        e.kept = e.kept or e.parent.kept
    return "\n".join(text for element, text, _ in blocks if element.kept or id(element) in path)


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of each page and its length in code points; a null page has an empty text."""

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(x) for x in html], dtype=object)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def extracted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(read_table(spark, data_dir, "pages"))
