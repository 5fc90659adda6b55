"""The main text of web pages, by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. What a block's tags, class names, links and length say for or against
content is its capacity to the two terminals of a network. Blocks that follow each other or stand in one
container are joined by smoothness edges, heavier the closer they are in the document tree; blocks marked
as boilerplate by their elements have none, as the markup itself says where content ends. The minimum cut labels all blocks at once, so a short line inside an article stays with it.

Comments, notices, sidebars, adverts and forms are known by their names. They go wherever they stand and however
long they are, unless the element encloses the page's own article, as the form around a whole page does. Other
names are weaker signs: the text of an article can outweigh them, and a name that stands around nearly all text
of a page tells nothing about it. They join only blocks under the same names.

Pages are independent: there is no shuffle, and a task holds one Arrow batch.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.batches import free_name

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that hold no readable text.
SILENT = frozenset("script style title textarea noscript template iframe svg math object canvas audio video select".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup td th time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SPACED = frozenset("br td th".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset("article main".split())
#: Elements around a whole page or article, whose names tell what else it has.
WHOLE = ARTICLE | {"html", "body"}
BOILERPLATE = frozenset("nav footer aside menu dialog button header".split())
#: Parts of class names and ids of readers' comments.
COMMENT_NAMES = frozenset("comment comments commentform commentlist disqus reply replies".split())
#: Parts of class names and ids of other sections that are no part of an article.
SECTION_NAMES = COMMENT_NAMES | frozenset(
    "ad ads advert adverts advertisement alert breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog footer gdpr login menu "
    "modal nav navbar navigation newsletter notice notification pager pagination popup promo promotion recommended related sidebar signup sponsor "
    "sponsored subscribe".split())
#: Parts of names that stand around articles, too.
WEAK_NAMES = frozenset("banner hidden masthead search share sharing skip social toolbar widget".split())
ROLES = SECTION_NAMES | WEAK_NAMES
#: First parts of names that tell what a page has or is about, not what the element is.
ABOUT = frozenset("category has no tag with without".split())

# Costs of labelling a block against its evidence.
MARKED, NAMED, IN_ARTICLE, OUTSIDE, LINKS, LINKS_IN_ARTICLE, SHORT, PLAIN, BASE, LONGEST = 400, 90, 40, 30, 60, 20, 8, 20, 10, 60
NEXT_IN_CONTAINER, NEXT, SAME_CONTAINER = 12, 2, 6


@dataclass(frozen=True, slots=True)
class Element:
    """An open element, with what its enclosing elements say about its text."""

    tag: str = ""
    number: int = 0
    marked: bool = False  # as boilerplate, by tag, role or style
    article: int = 0  # number of the outermost article around it
    names: frozenset[str] = frozenset()  # weak names
    sections: frozenset[int] = frozenset()  # numbers of elements named as no part of an article


class Sections:
    """The elements of a page that are named as comments, notices, forms and the like, and what they enclose."""

    def __init__(self) -> None:
        self.kinds: dict[int, str] = {}
        self.size: Counter[int] = Counter()  # characters outside links
        self.articles: dict[int, frozenset[int]] = {}  # sections around each outermost article
        self.article_size: Counter[int] = Counter()
        self.whole: set[int] = set()  # sections around a main element, forms around navigation
        self.titled: set[int] = set()  # sections around a main heading

    def enter(self, element: Element) -> None:
        if element.tag == "main":
            self.whole |= element.sections
        elif element.tag in ("nav", "footer"):
            self.whole |= {s for s in element.sections if self.kinds[s] == "form"}
        elif element.tag == "h1" and not element.marked:
            self.titled |= element.sections
        if element.article == element.number:
            self.articles[element.number] = element.sections

    def add(self, element: Element, size: int) -> None:
        self.size.update(dict.fromkeys(element.sections, size))
        self.article_size[element.article] += size

    def around_article(self) -> set[int]:
        """Sections that enclose the page's own article, so that their names tell nothing about it."""
        half = self.article_size.total() / 2
        largest = max(self.articles, key=lambda a: self.article_size[a], default=0)
        return (self.whole | {s for s in self.titled if self.size[s] > half}
                | {s for s in self.articles.get(largest, ()) if self.kinds[s] != "comment"})


def page_blocks(html: str) -> list[tuple[str, int, int, int, frozenset[str]]]:
    """``(text, cost as boilerplate, cost as content, container, names against content)`` of each block in page order."""
    found: list[tuple[str, float, Element, int]] = []  # text, share in links, element, number of its container
    sections = Sections()
    stack = [Element()]
    text: list[str] = []
    linked = number = at = 0
    in_link = False

    def close_block() -> None:
        nonlocal linked
        words = " ".join(unescape("".join(text)).split())
        if words:
            share = min(1.0, linked / len(words))
            found.append((words, share, stack[-1], stack[-2].number if len(stack) > 1 else 0))
            if not stack[-1].marked:
                sections.add(stack[-1], int(len(words) * (1 - share)))
        text.clear()
        linked = 0

    while at < len(html):
        token = TOKEN.search(html, at)
        piece = html[at : token.start() if token else len(html)]
        if piece:
            text.append(piece)
            linked += len(piece) * in_link
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag in SILENT:
            if not token[1] and not token[0].endswith("/>"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag == "a":
            in_link = not token[1]
        if tag in SPACED:
            text.append(" ")
        if tag in INLINE:
            continue
        close_block()
        if token[1]:
            if any(s.tag == tag for s in stack):
                while stack.pop().tag != tag:
                    pass
        elif tag not in VOID:
            if stack[-1].tag == "p" or stack[-1].tag == tag == "li":
                stack.pop()
            outer = stack[-1]
            number += 1
            hidden, kind, names = _signs(tag, token[3])
            if kind:
                sections.kinds[number] = kind
            own_header = tag == "header" and outer.article
            element = Element(tag, number, outer.marked or hidden or tag in BOILERPLATE and not own_header,
                              outer.article or number * (tag in ARTICLE and kind != "comment"),
                              outer.names | names if names else outer.names, outer.sections | {number} if kind else outer.sections)
            sections.enter(element)
            stack.append(element)
    close_block()
    return _with_costs(found, sections)


def _with_costs(found: list[tuple[str, float, Element, int]], sections: Sections) -> list[tuple[str, int, int, int, frozenset[str]]]:
    around = sections.around_article()
    marked = [e.marked or not e.sections <= around for _, _, e, _ in found]
    plain: Counter[frozenset[str]] = Counter()  # characters outside links by weak names
    inside = 0
    for (words, share, e, _), out in zip(found, marked, strict=True):
        if not out:
            plain[e.names] += int(len(words) * (1 - share))
            inside += int(len(words) * (1 - share)) * bool(e.article)
    names = _name_costs(plain)
    outside = OUTSIDE * (2 * inside > plain.total())  # the page tells by its tags where its article is
    blocks = []
    for (words, share, e, container), out in zip(found, marked, strict=True):
        heading = e.tag in HEADINGS
        content = PLAIN + int(min(LONGEST, len(words) / 5) * (1 - share)) + IN_ARTICLE * bool(e.article)
        against = (BASE + int((LINKS_IN_ARTICLE if e.article else LINKS) * share) + SHORT * (len(words) < 60 and not heading) + MARKED * out
                   + outside * (not e.article) + max((names[n] for n in e.names), default=0) * (not out))
        blocks.append((words, content, against, container, e.names))
    return blocks


def _name_costs(plain: Counter[frozenset[str]]) -> dict[str, int]:
    """The cost of each name: full up to half of the page's text, then falling fast to 0 for a name around all of it."""
    under: Counter[str] = Counter()
    for names, size in plain.items():
        for name in names:
            under[name] += size
    whole = max(1, plain.total())
    return {name: int(NAMED * min(1.0, 2 * (1 - size / whole)) ** 2) for name, size in under.items()}


def _signs(tag: str, attributes: str) -> tuple[bool, str, set[str]]:
    """Whether an element is hidden or has a boilerplate role, the kind of section that it is named as, and its weak names."""
    kind, names = "form" if tag == "form" else "", set()
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True, kind, names
        if name == "role" and tag not in WHOLE and value.lower() in ROLES:
            return True, kind, names
        if name not in ("class", "id", "itemprop", "itemtype") or tag in ("html", "body", "main") or tag in HEADINGS:
            continue
        for word in value.split():
            parts = [part.lower() for part in NAME_PART.findall(word)]
            if not parts or parts[0] in ABOUT:
                continue
            if not COMMENT_NAMES.isdisjoint(parts):
                kind = "comment"
            elif tag != "article" and name in ("class", "id"):
                if not SECTION_NAMES.isdisjoint(parts):
                    kind = kind or "section"
                names |= WEAK_NAMES.intersection(parts)
    return False, kind, names


def minimum_cut(source: list[int], sink: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes lie on the source side of a minimum cut; ``edges`` carry flow both ways.

    Flow goes from nodes with source capacity left to the nearest node with sink capacity left. Nodes
    that reach none never will, so they are settled at once and long pages take linear time.
    """
    spare = [a - b for a, b in zip(source, sink, strict=True)]
    room: list[dict[int, int]] = [{} for _ in source]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    settled = [False] * len(source)
    for start in range(len(source)):
        while spare[start] > 0 and not settled[start]:
            came, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                node = queue.popleft()
                for to, capacity in room[node].items():
                    if capacity and to not in came and not settled[to]:
                        came[to] = node
                        if spare[to] < 0:
                            end = to
                            break
                        queue.append(to)
            if end < 0:
                for node in came:
                    settled[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((came[node], node))
                node = came[node]
            flow = min(spare[start], -spare[end], *(room[a][b] for a, b in path))
            spare[start] -= flow
            spare[end] += flow
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
    return settled


def main_text(html: str) -> str:
    """The content blocks of a page, one per line."""
    blocks = page_blocks(html)
    marked = [b[2] >= MARKED for b in blocks]
    edges, last = [], {}
    for i, (*_, container, names) in enumerate(blocks):
        if marked[i]:
            continue
        if i and not marked[i - 1] and blocks[i - 1][4] == names:
            edges.append((i - 1, i, NEXT_IN_CONTAINER if blocks[i - 1][3] == container else NEXT))
        if last.get((container, names), i - 1) != i - 1:
            edges.append((last[container, names], i, SAME_CONTAINER))
        last[container, names] = i
    content = minimum_cut([b[1] for b in blocks], [b[2] for b in blocks], edges)
    return "\n".join(b[0] for b, keep in zip(blocks, content, strict=True) if keep)


def page_text(html: Column) -> Column:
    """The main text of each page; empty for NULL."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return extract(html)


def with_page_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars``, its length in characters.

    Pages that are NULL, empty or without content have the empty text. Each row counts for itself. Broken
    and cut-off markup is read as far as it goes. A clashing column name gets a trailing underscore.
    """
    text, n_chars = free_name(pages, "text"), free_name(pages, "n_chars")
    return pages.withColumn(text, page_text(pages[html])).withColumn(n_chars, F.length(text).cast("long"))


def page_text_report(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return with_page_text(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")).drop("html")
