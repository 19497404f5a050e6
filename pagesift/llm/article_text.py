"""Extract the main text of web pages by composite text density.

Elements that announce themselves as something else (menus, site headers, footers,
sidebars, notices, adverts, forms, scripts, reader comments) are left out by tag, role,
class or id, unless they hold most of the text outside links in the page's articles, or in the
whole page if it marks none. For every other element the density is computed: characters per tag, lowered
by the share of text and tags in links. The element whose children have the largest sum of
densities holds the bulk of the article. From there the choice widens to each enclosing
element that is at least as dense as the page's body, so headings and short paragraphs next
to the bulk stay in. Blocks that are almost only links count as menus, unless they stand in an
article element or between two paragraphs of text, as a list of sources does.

Character references are decoded, white space within a block becomes one space, and blocks
are joined by line feeds. Null and empty pages, and pages without text, give an empty text.
Markup may be broken or cut off anywhere: what isn't a tag is text, and a tag that the page's end
cuts off is dropped.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from pagesift.session import read_table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)(?:((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|([^>]*+)>)""",
                    re.S)
CUT_OFF_TAG = re.compile(r"<[a-zA-Z/!?].*", re.S)
MARKS = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset("script style title textarea iframe noframes xmp".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby
    s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that a start tag closes if one of them is open, up to the nearest of its containers.
CLOSED_BY = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
             "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
             "option": (("option",), ("select",))}

#: What is never part of an article.
NO_TEXT_TAGS = frozenset("""head script style noscript template title textarea select button iframe noframes xmp object
    svg""".split())
#: What isn't part of an article unless it holds the article.
OTHER_TAGS = frozenset("nav footer aside form dialog menu".split())
OTHER_MARKS = frozenset("""ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent contentinfo complementary cookie cookies dialog disqus footer gdpr menu modal nav navbar navigation
    newsletter notice notices popup promo recommended related replies respond search share sharing sidebar social sponsor sponsored subscribe
    toolbar widget""".split())
#: A site's header is not part of an article, but an article may have a header of its own.
HEADER_MARKS = frozenset(("header", "masthead"))
#: What may stand before and after such marks in a class or id, joined by "-" or "_".
MARK_PREFIXES = "site page main global top bottom left right primary secondary mobile sticky blog post entry".split()
MARK_SUFFIXES = """area articles banner bar block body box button buttons container content form group inner item items links list posts section
    stories text thread title wrap wrapper""".split()
#: Elements that hold the article and are judged by density, whatever their class says.
CONTAINERS = frozenset(("html", "body", "main", "article"))
#: Share of characters in links from which a block with several links is a menu.
MENU_LINKS = 0.8


def compound(marks: frozenset[str]) -> re.Pattern:
    """Whole classes or ids that consist of marks and their usual companions."""
    mark = "|".join(sorted(marks))
    return re.compile(f"(?:(?:{'|'.join(MARK_PREFIXES)})[-_])*(?:{mark})(?:[-_](?:{mark}|{'|'.join(MARK_SUFFIXES)}|[0-9]+))*")


OTHER_NAME, HEADER_NAME = compound(OTHER_MARKS), compound(HEADER_MARKS)


class Page:
    """The elements of a page in order, each with its parent and own text."""

    def __init__(self, source: str):
        self.tag, self.parent, self.other = ["body"], [-1], [False]
        #: Elements marked as something else, and those that are or lie in an article or main element.
        self.marked, self.in_main = [False], [False]
        #: Text pieces (element, text) in page order; None as text marks the border of a block.
        self.pieces: list[tuple[int, str | None]] = []
        self.in_article = [False]
        self.open = [0]
        self.n_open: Counter[str] = Counter()
        at, end_of_tags = 0, source.rfind(">") + 1
        while found := MARKUP.search(source, at, end_of_tags):
            self.add_text(source[at:found.start()])
            at = found.end()
            if name := (found[2] or "").lower():
                if found[1]:
                    self.close(name)
                else:
                    self.start(name, found[3] or found[4] or "")
                    if name in RAW_TEXT:
                        end = re.compile(f"</{name}", re.I).search(source, at)
                        at = end.start() if end else len(source)
        self.add_text(CUT_OFF_TAG.sub("", source[at:]))
        self.leave_out_marked()

    def add_text(self, text: str) -> None:
        if text:
            self.pieces.append((self.open[-1], html.unescape(text)))

    def border(self, name: str) -> None:
        if name == "br":
            self.pieces.append((self.open[-1], " "))
        elif name not in INLINE:
            self.pieces.append((self.open[-1], None))

    def start(self, name: str, attributes: str) -> None:
        if name in ("html", "body"):
            return
        if name in CLOSED_BY:
            self.close_within(*CLOSED_BY[name])
        elif name not in INLINE:
            self.close_within(("p",), ("button", "table", "td", "th"))
        self.border(name)
        self.tag.append(name)
        self.parent.append(self.open[-1])
        self.other.append(self.other[self.open[-1]] or name in NO_TEXT_TAGS)
        marked = self.is_marked(name, attributes)
        self.marked.append(marked and name not in CONTAINERS)
        self.in_main.append(self.in_main[self.open[-1]] or name in ("article", "main") and not marked)
        self.in_article.append(self.in_article[self.open[-1]] or name == "article")
        if name not in VOID:
            self.open.append(len(self.tag) - 1)
            self.n_open[name] += 1

    def cut(self, depth: int) -> None:
        """Close the open elements from a depth on."""
        self.n_open.subtract(self.tag[node] for node in self.open[depth:])
        del self.open[depth:]

    def close_within(self, names: tuple[str, ...], containers: tuple[str, ...]) -> None:
        if not any(self.n_open[name] for name in names):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[depth]] in names:
                self.cut(depth)
                return
            if self.tag[self.open[depth]] in containers:
                return

    def close(self, name: str) -> None:
        if not self.n_open[name]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[depth]] == name:
                self.border(name)
                self.cut(depth)
                return

    def is_marked(self, name: str, attributes: str) -> bool:
        """Whether tag, role, class or id say that an element is something else than the article."""
        names = [name] if name == "header" else []
        for _, value in MARKS.findall(attributes):
            names += value.strip("\"'").lower().split()
        return (name in OTHER_TAGS or any(map(OTHER_NAME.fullmatch, names))
                or not self.in_article[self.open[-1]] and any(map(HEADER_NAME.fullmatch, names)))

    def leave_out_marked(self) -> None:
        """Leave out marked elements, but none that holds most of the text outside links."""
        n = len(self.tag)
        in_link = [False] * n
        for node in range(1, n):
            in_link[node] = in_link[self.parent[node]] or self.tag[node] == "a"
        plain, main = [0] * n, [0] * n
        for node, text in self.pieces:
            if text and not self.other[node] and not in_link[node]:
                size = len("".join(text.split()))
                plain[node] += size
                main[node] += size * self.in_main[node]
        for of in (plain, main):
            for node in range(n - 1, 0, -1):
                of[self.parent[node]] += of[node]
        held = main if main[0] else plain
        for node in range(1, n):
            self.other[node] = (self.other[node] or self.other[self.parent[node]]
                                or self.marked[node] and 2 * held[node] <= held[0])


def density(chars: int, tags: int, link_chars: int, link_tags: int, body_links: float) -> float:
    """Characters per tag, adjusted for links; ``body_links`` is the link share of the whole body."""
    if not chars:
        return 0.0
    base = math.log(chars / max(1, chars - link_chars) * link_chars + body_links * chars + math.e)
    plain = chars / max(1, link_chars) * max(1, tags) / max(1, link_tags)
    return chars / max(1, tags) * max(0.0, math.log(plain)) / max(1.0, math.log(base) + 1)


def article_text(source: str | None) -> str:
    """The main text of one page."""
    page = Page(source or "")
    n = len(page.tag)
    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    for node, text in page.pieces:
        if text and not page.other[node]:
            chars[node] += len(text) - text.count(" ") - text.count("\n")
    for node in range(n - 1, 0, -1):
        if page.other[node]:
            continue
        if page.tag[node] == "a":
            link_chars[node], link_tags[node] = chars[node], 1
        for of, own in ((chars, 0), (tags, 1), (link_chars, 0), (link_tags, 0)):
            of[page.parent[node]] += of[node] + own
    body_links = link_chars[0] / max(1, chars[0])
    dense = [density(*x, body_links) for x in zip(chars, tags, link_chars, link_tags)]
    sums = [0.0] * n
    for node in range(1, n):
        sums[page.parent[node]] += dense[node]
    root = max(range(n), key=sums.__getitem__)
    while root and dense[page.parent[root]] >= dense[0]:
        root = page.parent[root]
    paragraphs = [node for node in range(n) if page.tag[node] == "p" and not page.other[node]
                  and chars[node] - link_chars[node] > MENU_LINKS * chars[node]]
    first, last = (paragraphs[0], paragraphs[-1]) if paragraphs else (n, 0)
    inside = [False] * n
    for node in range(n):
        menu = (not page.in_article[node] and not first < node < last and link_tags[node] > 1 and page.tag[node] not in INLINE and page.tag[node] != "p"
                and link_chars[node] > MENU_LINKS * chars[node])
        inside[node] = (node == root or inside[page.parent[node]] and node > 0) and not page.other[node] and (
            node == root or not menu)
    blocks, block = [], []
    for node, text in [*page.pieces, (0, None)]:
        if text is None:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif inside[node]:
            block.append(text)
    return "\n".join(filter(None, blocks))


@F.arrow_udf(StringType())
def main_text(pages: pa.Array) -> pa.Array:
    return pa.array((article_text(page.as_py()) for page in pages), pa.string())


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, its main ``text`` and ``n_chars``."""
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return page_texts(read_table(spark, data_dir, "pages"))
