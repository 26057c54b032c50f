"""The article text of web pages.

A page is read into a tree of its block elements. Each paragraph gives points
for its length and commas to the elements around it, less its share of links.
The element with most points is the article, and siblings with paragraphs,
headings or sentences that are no links belong to it. Elements whose tag marks them as something else, such as menus,
are left out from the start; those only named so, unless the article is in them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)

SENTENCE = re.compile(r"""[.!?…。！？]["'»”’)]*(?:\s|\Z)""")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is no markup.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var".split())
LEFT_OUT = frozenset("head nav footer aside noscript template select button dialog menu svg canvas object audio video".split())
#: Words in a class, id or role by which page builders name what is no article.
MARKS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices popup modal overlay "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar aside complementary footer contentinfo pagination pager search login signup "
    "comment comments disqus reply replies respond share sharing social related recommended newsletter subscribe subscription".split()
)
HEADER_MARKS = frozenset("header masthead topbar".split())
#: Marks that also stand in the names of elements around a whole page, or of an article's sections.
LAYOUT = HEADER_MARKS | frozenset("nav navbar navigation menu sidebar aside complementary footer banner overlay modal search login signup pagination pager social notice notices".split())
#: Last words of a name that leave its meaning to the word before: an ad-box is an ad, but social-policy a policy.
PARTS = frozenset("area articles bar block body box button buttons column container content form group icons inner item items left links list panel posts right root row section slot stories text title top unit widget widgets wrap wrapper".split())
#: First words of a name that tells what an element has or is about, not what it is.
ABOUT = frozenset("category has hide no tag type with without".split())
#: A header named after one of these is an article's.
OWN_HEADERS = frozenset("article content entry post section story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = ("article", "main")
#: How surely names mark an element: by a word in them, as part of the layout, or as other text than the article.
HINT, PLACE, OTHER = 1, 2, 3
PARAGRAPHS = frozenset("p pre h1 h2 h3 h4 h5 h6 li dt dd blockquote figcaption caption td th".split())
#: A start tag of the key ends open elements of the value, up to the next container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table div article section main body td th".split())
#: Only these matter to a start tag that may end others.
STOPS = frozenset({"p"}.union(SCOPES, *ENDS.values()))
#: So many elements around a text get points for it; further out they would hardly count.
REACH = 30


class Open(NamedTuple):
    """An open element: its block element, whether its text is left out, and what is around it."""

    tag: str
    node: int
    out: bool
    in_article: bool
    stop: int  # the place of the innermost element that a start tag may have to end, or that keeps it from more


class Page:
    """The block elements of a page by number, and its blocks of text in order."""

    def __init__(self, html: str):
        self.parent, self.tag, self.marked = [-1], ["body"], [0]
        self.blocks: list[tuple[int, str, int]] = []
        self.open = [Open("body", 0, False, False, 0)]
        self.count = Counter(["body"])
        self.held: list[str] = []
        self.links = self.link_chars = 0
        at = 0
        while found := TOKEN.search(html, at):
            self.add(html[at : found.start()])
            at = found.end()
            if name := (found[2] or "").lower():
                if found[1]:
                    self.end(name)
                elif name in RAW:
                    close = re.compile(f"</{name}(?![a-z0-9])[^>]*>", re.I).search(html, at)
                    at = close.end() if close else len(html)
                else:
                    self.start(name, found[3])
        self.add(html[at:])
        self.flush()

    def add(self, text: str) -> None:
        if text and not self.open[-1][2]:
            text = unescape(text)
            self.held.append(text)
            self.link_chars += len(text) if self.links else 0

    def flush(self) -> None:
        if text := " ".join("".join(self.held).split()):
            self.blocks.append((self.open[-1][1], text, min(self.link_chars, len(text))))
        self.held, self.link_chars = [], 0

    def start(self, name: str, attributes: str) -> None:
        if name in VOID:
            if not self.open[-1][2]:
                self.held.append(" " if name in ("br", "hr") else "")
            return
        if name in ("html", "body"):
            return
        if name not in INLINE:
            self.flush()
            self.close_implied(name)
        _, node, out, in_article, stop = self.open[-1]
        if name not in INLINE:
            self.parent.append(node)
            self.tag.append(name)
            self.marked.append(0)
            node = len(self.tag) - 1
        elif name == "a":
            self.links += 1
        out = out or name in LEFT_OUT or name == "header" and not in_article
        if (attributes or name == "form") and not out:
            given = {key.lower(): "".join(values) for key, *values in ATTRIBUTE.findall(attributes)}
            # Some sites put the whole page into a form.
            mark = max(marked(name, given, in_article), PLACE if name == "form" else 0)
            hidden = "hidden" in given or given.get("aria-hidden", "").lower() == "true" or NO_DISPLAY.search(given.get("style", ""))
            out = bool(hidden) or name in INLINE and mark > HINT
            if name not in INLINE:
                self.marked[node] = mark
        self.count[name] += 1
        self.open.append(Open(name, node, out, in_article or name in ARTICLES, len(self.open) if name in STOPS else stop))

    def close_implied(self, name: str) -> None:
        """Ends a paragraph, or list item or cell, that the new element cannot stand in."""
        depth = self.open[-1].stop
        while depth > 0:
            tag = self.open[depth].tag
            if tag == "p" or tag in ENDS.get(name, ()):
                self.cut(depth)
                if tag != "p":
                    return
            elif tag in SCOPES:
                return
            depth = self.open[depth - 1].stop

    def end(self, name: str) -> None:
        if not self.count[name]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == name:
                if name not in INLINE:
                    self.flush()
                self.cut(depth)
                return
            if name in INLINE and self.open[depth][0] not in INLINE:
                return

    def cut(self, depth: int) -> None:
        ended = Counter(element.tag for element in self.open[depth:])
        self.count -= ended
        self.links -= ended["a"]
        del self.open[depth:]

    def sizes(self) -> tuple[list[int], list[int]]:
        """Characters of text in each element, and how many of them are links."""
        chars, links = [0] * len(self.tag), [0] * len(self.tag)
        for node, text, linked in self.blocks:
            chars[node] += len(text)
            links[node] += linked
        for node in range(len(self.tag) - 1, 0, -1):
            chars[self.parent[node]] += chars[node]
            links[self.parent[node]] += links[node]
        return chars, links

    def leave_out_marked(self) -> None:
        """Drops the text of elements that their names mark, except where the article is in them.

        That is where an element holds most of the text in articles, or, on a
        page that declares none, most other text. Comments, advertisements and
        the like can be longer than the article; articles in them count only on
        a page without others, and if longer than all text that is not marked.
        """
        if not any(self.marked):
            return
        n = len(self.tag)
        chars, links = self.sizes()
        mark = [PLACE if m == HINT and 2 * links[k] > chars[k] else m if m > HINT else 0 for k, m in enumerate(self.marked)]
        articles, inside, other, out = [0] * n, [False] * n, [False] * n, [False] * n
        for k in range(1, n):
            out[k] = out[self.parent[k]] or mark[k] > 0
            other[k] = other[self.parent[k]] or mark[k] == OTHER
            inside[k] = inside[self.parent[k]] or self.tag[self.parent[k]] in ARTICLES
        found = [k for k in range(1, n) if self.tag[k] in ARTICLES and chars[k] and mark[k] != OTHER]
        for k in [k for k in found if not other[k]] or found:
            articles[k] = 0 if inside[k] else chars[k]
        own = [0] * n
        for k, text, _ in self.blocks:
            own[k] += 0 if other[k] else len(text)
        for k in range(n - 1, 0, -1):
            articles[self.parent[k]] += articles[k]
            own[self.parent[k]] += own[k]
        free = sum(len(text) for k, text, _ in self.blocks if not out[k])
        for k in range(1, n):
            holds = 2 * articles[k] > articles[0]
            if mark[k] == OTHER:
                holds = holds and articles[k] > free
            elif not holds:
                holds = 2 * own[k] > own[0] and (inside[k] or not articles[0])
            out[k] = out[self.parent[k]] or mark[k] > 0 and not holds
        self.blocks = [block for block in self.blocks if not out[block[0]]]


def marked(name: str, attributes: dict[str, str], in_article: bool) -> int:
    """How surely the class, id and role of an element mark it as no article; 0 if not at all."""
    marks = MARKS if in_article else MARKS | HEADER_MARKS
    if name in ARTICLES:
        marks = frozenset({"comment", "comments", "reply", "related", "ad", "sponsored", "promo"})
    mark = 0
    for key in ("class", "id", "role"):
        for value in attributes.get(key, "").lower().split():
            words = re.findall("[a-z]+", value)
            if marks.isdisjoint(words):
                continue
            mark = max(mark, HINT)
            while words[-1] in PARTS:
                words.pop()
            last = words[-1]
            if last not in marks or words[0] in ABOUT or last in HEADER_MARKS and not OWN_HEADERS.isdisjoint(words):
                continue
            # The ids of headings and sections are often made from a heading's text.
            if key == "id" and (name in HEADINGS or in_article and last in LAYOUT):
                continue
            mark = max(mark, PLACE if last in LAYOUT else OTHER)
    return mark


def main_text(html: str) -> str:
    """The text of the article in a page, its blocks joined by a space."""
    page = Page(html)
    page.leave_out_marked()
    n = len(page.tag)
    points, parents = [0.0] * n, set(page.parent)
    for node, text, linked in page.blocks:
        value = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        # Text gives to the element around its paragraph, and less further out.
        share, at = 1, node
        if (page.tag[node] in PARAGRAPHS or node not in parents) and node:
            at = page.parent[node]
        while at >= 0 and share <= REACH:
            points[at] += value / share
            share, at = share + 1, page.parent[at]
    if not page.blocks:
        return ""
    chars, links = page.sizes()
    density = [k / c if c else 0 for k, c in zip(links, chars, strict=True)]
    points = [p * (1 - d) for p, d in zip(points, density, strict=True)]
    best = max(range(n), key=points.__getitem__)
    around = best
    while around > 0 and page.tag[around] not in ARTICLES:
        around = page.parent[around]
    best = around if around > 0 else best
    declared = page.tag[best] in ARTICLES
    # What stands around the article stands around its outermost wrapper.
    while not declared and page.parent[best] > 0 and chars[page.parent[best]] == chars[best]:
        best = page.parent[best]
    prose, titled = [False] * n, [tag == "h1" for tag in page.tag]
    for node, text, _ in page.blocks:
        prose[node] = prose[node] or page.tag[node] in PARAGRAPHS or bool(SENTENCE.search(text))
    for node in range(n - 1, 0, -1):
        prose[page.parent[node]] |= prose[node]
        titled[page.parent[node]] |= titled[node]
    # A headline in front of a declared article belongs to it, with what is between them.
    before = [node for node in range(1, best) if page.parent[node] == page.parent[best]] if declared and not titled[best] else []
    headline = next((node for node in reversed(before) if titled[node]), best)

    def belongs(node: int) -> bool:
        if node == best:
            return True
        if page.parent[node] != page.parent[best]:
            return False
        if headline <= node < best:
            return density[node] < 0.25
        if declared and page.tag[node] != page.tag[best]:
            return False
        if page.tag[node] in PARAGRAPHS:
            return density[node] < 0.25
        return density[node] < 0.25 and (points[node] >= 0.2 * points[best] if declared else prose[node])

    kept = [belongs(0)]
    for node in range(1, n):
        kept.append(kept[page.parent[node]] or belongs(node))
    return " ".join([text for node, text, _ in page.blocks if kept[node]])


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of ``pages`` (``page_id``, ``url``, ``html``, ...).

    A null or empty page, or one without an article, has an empty text.
    Repeated rows stay; other columns are not read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h or "") for h in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id long, url string, text string, n_chars long")
