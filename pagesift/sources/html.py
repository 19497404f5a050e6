"""Record extraction from stored web pages, one parse per page.

Pages stay in their partitions; a single ``mapInArrow`` pass parses each page
with the standard library's tokenizer into a small element tree and emits, per
page, the record kinds asked for as nested arrays:

* ``tables``: every ``<table>`` in start-tag order, with its class attribute,
  the text of each ``<th>`` and, per ``<tr>`` after the first, its ``<td>`` texts;
* ``cards``: ``article.product_pod`` product cards;
* ``quotes``: elements with class token ``quote``;
* ``next_url``: the first ``li.next a[href]``, resolved against the page URL.

Spark then explodes and projects these arrays, so selection, joins and
aggregation stay in the JVM. Only the selectors the catalogue, quote and
ranking pages need are supported: tag, class token, descendant, attribute and
text. Void elements and common unclosed tags are tolerated.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection, Iterable, Iterator
from html import unescape
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks run this module's parsing code; shipping it by value means executors
# need only PySpark and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
# Tags whose start closes an open element of the same kind (HTML's implied end tags),
# unless one of the boundary tags opened in between.
IMPLIED_END = {
    "p": frozenset("p".split()),
    "li": frozenset("li".split()),
    "tr": frozenset("tr td th".split()),
    "td": frozenset("td th".split()),
    "th": frozenset("td th".split()),
    "option": frozenset("option".split()),
    "dt": frozenset("dt dd".split()),
    "dd": frozenset("dt dd".split()),
}
SCOPE_BOUNDARY = {
    "p": frozenset("div article section table ul ol li td th body button".split()),
    "li": frozenset("ul ol".split()),
    "tr": frozenset("table".split()),
    "td": frozenset("tr table".split()),
    "th": frozenset("tr table".split()),
    "option": frozenset("select".split()),
    "dt": frozenset("dl".split()),
    "dd": frozenset("dl".split()),
}
# Block starts that close an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol pre section table ul".split())
_MAY_CLOSE = CLOSES_P | IMPLIED_END.keys()
HIDDEN_TEXT = frozenset(("script", "style"))

KINDS = ("tables", "cards", "quotes", "next")


# An attribute of well-formed markup.
_ATTRIBUTE = r"""[a-zA-Z][-a-zA-Z0-9_:]*(?:="[^"]*"|='[^']*')?"""
_NAME_AND_VALUE = re.compile(r"""([a-zA-Z][-a-zA-Z0-9_:]*)(?:="([^"]*)"|='([^']*)')?""")


class Element:
    """A node of the page's tree.

    It doesn't know its parent, so a tree is freed as soon as its page is done. ``attrs`` may be
    given as well-formed markup, which is read when needed.
    """

    __slots__ = ("tag", "_attrs", "children", "_classes")

    def __init__(self, tag: str, attrs: dict | str):
        self.tag = tag
        self._attrs = attrs
        self.children: list = []
        self._classes = None

    @property
    def attrs(self) -> dict:
        if isinstance(self._attrs, str):
            found = _NAME_AND_VALUE.findall(self._attrs)
            if "&" in self._attrs:
                found = [(name, unescape(double), unescape(single)) for name, double, single in found]
            self._attrs = {name.lower(): double or single for name, double, single in found}
        return self._attrs

    @property
    def classes(self) -> list[str]:
        if self._classes is None:
            self._classes = (self.attrs.get("class") or "").split()
        return self._classes

    def has_class(self, cls: str) -> bool:
        unread = self._attrs
        if isinstance(unread, str) and cls not in unread and "&" not in unread:
            return False
        return cls in self.classes

    def descendants(self) -> list[Element]:
        """All elements below this one in document order."""
        found = []
        stack = self.children[::-1]
        while stack:
            el = stack.pop()
            if type(el) is Element:
                found.append(el)
                if el.children:
                    stack += el.children[::-1]
        return found

    def find_all(self, tag: str) -> list[Element]:
        return [el for el in self.descendants() if el.tag == tag]

    def text(self) -> str:
        """All descendant text joined with no separator (script and style left out)."""
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in HIDDEN_TEXT or node is self:
                stack.extend(reversed(node.children))
        return "".join(out)

    def direct_texts(self) -> list[str]:
        return [c for c in self.children if isinstance(c, str)]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def _close_implied(self, tag: str) -> None:
        if tag in CLOSES_P or tag == "p":
            self._pop_to("p", SCOPE_BOUNDARY["p"])
        if tag in IMPLIED_END and tag != "p":
            for same in IMPLIED_END[tag]:
                if self._pop_to(same, SCOPE_BOUNDARY[tag]):
                    break

    def _pop_to(self, tag: str, boundary: frozenset) -> bool:
        for i in range(len(self.stack) - 1, 0, -1):
            el = self.stack[i]
            if el.tag == tag:
                del self.stack[i:]
                return True
            if el.tag in boundary:
                return False
        return False

    def add(self, tag: str, attrs: dict | str, holds_more: bool) -> None:
        if tag in _MAY_CLOSE:
            self._close_implied(tag)
        el = Element(tag, attrs)
        self.stack[-1].children.append(el)
        if holds_more:
            self.stack.append(el)

    def handle_starttag(self, tag, attrs):
        self.add(tag, {k: (v if v is not None else "") for k, v in attrs}, tag not in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self.add(tag, {k: (v if v is not None else "") for k, v in attrs}, False)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


# Well-formed markup, which most pages consist of: scripts and styles, end tags, start tags with quoted
# attributes, plain comments and the document type, each with the text after it. All tokenizers agree on these.
_ATTRIBUTES = r"((?:[ \t\n\r\f]+" + _ATTRIBUTE + r")*+)[ \t\n\r\f]*"
_MARKUP = (r"<(?:(script|style)" + _ATTRIBUTES + r">((?:[^<]++|<(?!(?i:/?\s*(?:script|style)|!--)))*+)"
           r"|(?:/([a-zA-Z][a-zA-Z0-9]*)>|([a-zA-Z][a-zA-Z0-9]*)" + _ATTRIBUTES + r"(/?)>"
           r"|!--[^-<>]+(?:-[^-<>]+)*+-->|!(?:doctype|DOCTYPE)[^<>]*>)([^<]*+))")
_EACH_MARKUP = re.compile(_MARKUP)
# The same without groups, for a whole page.
_WELL_FORMED = re.compile("[^<]*+(?:" + re.sub(r"\((?!\?)", "(?:", _MARKUP) + ")*+")
# Elements that hold only text. Character references aren't decoded in scripts and styles.
_TEXT_ONLY = frozenset(("script", "style", "textarea", "title"))
# Tokenizers disagree on what is inside these.
_DISPUTED = frozenset("iframe noembed noframes plaintext xmp".split())


def _build_well_formed(html: str) -> Element | None:
    """The tree of a well-formed page, several times faster than by the tokenizer; None for other pages."""
    if not _WELL_FORMED.fullmatch(html):
        return None
    builder = _TreeBuilder()
    stack, text_only = builder.stack, None
    if before := html[:html.find("<")] if "<" in html else html:
        stack[-1].children.append(unescape(before))
    for script, script_attrs, code, end, start, attrs, closed, text in _EACH_MARKUP.findall(html):
        if text_only is not None and end.lower() != text_only:
            return None
        text_only = None
        if script:
            builder.add(script, script_attrs, True)
            text, text_only = code, script
        elif end:
            if stack[-1].tag == end:
                del stack[-1]
            else:
                builder.handle_endtag(end.lower())
        elif start:
            tag = start.lower()
            if tag in _DISPUTED:
                return None
            if tag in _MAY_CLOSE:
                builder._close_implied(tag)
            el = Element(tag, attrs)
            stack[-1].children.append(el)
            if not closed and tag not in VOID_TAGS:
                stack.append(el)
            if tag in _TEXT_ONLY and not closed:
                text_only = tag
        if text:
            stack[-1].children.append(unescape(text) if "&" in text and text_only not in HIDDEN_TEXT else text)
    return builder.root if text_only is None else None


_MARKED_SECTION = re.compile(r"<!\[[^>]*>?")


def parse_html(html: str) -> Element:
    root = _build_well_formed(html)
    if root is not None:
        return root
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except AssertionError:
        # The tokenizer gives up on broken marked sections such as <![x[y]]>. Browsers take
        # them for comments; without them the rest of the page parses.
        builder = _TreeBuilder()
        builder.feed(_MARKED_SECTION.sub("", html))
        builder.close()
    return builder.root


def rendered(el: Element | None) -> str | None:
    """Browser-like text: white space runs collapsed to one space, trimmed."""
    return None if el is None else " ".join(el.text().split())


def _tables(elements: list[Element]) -> list[dict]:
    out = []
    for table in elements:
        if table.tag != "table":
            continue
        inside = table.descendants()
        headers = [th.text().strip() for th in inside if th.tag == "th"]
        rows = [[td.text().strip() for td in tr.find_all("td")]
                for tr in [el for el in inside if el.tag == "tr"][1:]]
        out.append({"cls": table.attrs.get("class"), "headers": headers, "rows": rows})
    return out


def _first(elements: Iterable[Element], cls: str) -> Element | None:
    """The first of the elements that has the class."""
    for el in elements:
        if el.has_class(cls):
            return el
    return None


def _cards(elements: list[Element]) -> list[dict]:
    out = []
    for art in elements:
        if art.tag != "article" or not art.has_class("product_pod"):
            continue
        inside = art.descendants()
        link = next((a for h3 in inside if h3.tag == "h3" for a in h3.find_all("a")), None)
        paragraphs = [el for el in inside if el.tag == "p"]
        price_el = _first(paragraphs, "price_color")
        rating_el = _first(paragraphs, "star-rating")
        avail_el = _first(paragraphs, "availability")
        price = None
        if price_el is not None:
            texts = price_el.direct_texts()
            price = texts[0] if texts else None
        # Raw pieces only; rating words and availability text are derived from
        # them by column functions on the JVM side.
        out.append({
            "title": None if link is None else link.attrs.get("title"),
            "price": price,
            "rating_class": None if rating_el is None else rating_el.attrs.get("class") or "",
            "availability_parts": None if avail_el is None else avail_el.direct_texts(),
            "error": "no_rating" if rating_el is None else None,
        })
    return out


def _quotes(elements: list[Element]) -> list[dict]:
    out = []
    for block in elements:
        if not block.has_class("quote"):
            continue
        inside = block.descendants()
        quote = rendered(_first(inside, "text"))
        author = rendered(_first(inside, "author"))
        tags = [rendered(el) for el in inside if el.has_class("tag")]
        out.append({"quote": quote, "author": author, "tags": tags,
                    "error": "missing_field" if quote is None or author is None else None})
    return out


def _next_url(elements: list[Element], url: str) -> str | None:
    for li in elements:
        if li.tag != "li" or not li.has_class("next"):
            continue
        for a in li.find_all("a"):
            if "href" in a.attrs:
                try:
                    return urljoin(url, a.attrs["href"])
                except ValueError:  # a link that is no URL, such as //[x, leads nowhere
                    return None
    return None


TABLE_TYPE = pa.struct([("cls", pa.string()), ("headers", pa.list_(pa.string())),
                        ("rows", pa.list_(pa.list_(pa.string())))])
CARD_TYPE = pa.struct([("title", pa.string()), ("price", pa.string()),
                       ("rating_class", pa.string()), ("availability_parts", pa.list_(pa.string())),
                       ("error", pa.string())])
QUOTE_TYPE = pa.struct([("quote", pa.string()), ("author", pa.string()),
                        ("tags", pa.list_(pa.string())), ("error", pa.string())])

# Session setting: number of tasks that parse pages.
PARSE_PARTITIONS = "pagesift.parse.partitions"

SPARK_TYPES = {
    "tables": "array<struct<cls:string,headers:array<string>,rows:array<array<string>>>>",
    "cards": ("array<struct<title:string,price:string,rating_class:string,"
              "availability_parts:array<string>,error:string>>"),
    "quotes": "array<struct<quote:string,author:string,tags:array<string>,error:string>>",
    "next": "string",
}
ARROW_TYPES = {"tables": pa.list_(TABLE_TYPE), "cards": pa.list_(CARD_TYPE),
               "quotes": pa.list_(QUOTE_TYPE), "next": pa.string()}
OUTPUT_NAMES = {"tables": "tables", "cards": "cards", "quotes": "quotes", "next": "next_url"}


# Text a page must contain to hold records of a kind. A class token could also
# be written with character references, so pages whose class attributes
# contain '&' are always parsed.
_TABLE_TAG = re.compile(r"<table", re.IGNORECASE)
# The letters are spelled out because Python skips to a set of characters faster than it ignores case.
_ESCAPED_CLASS = re.compile(r"""[cC][lL][aA][sS][sS]\s*=\s*("[^"]*&|'[^']*&|[^\s>]*&)""")
_NEEDLES = {"cards": "product_pod", "quotes": "quote", "next": "next"}


def may_hold(html: str, kinds: Collection[str]) -> bool:
    """False only when the page certainly has no element of these kinds."""
    classes = [_NEEDLES[kind] for kind in kinds if kind != "tables"]
    return (any(cls in html for cls in classes)
            or "tables" in kinds and _TABLE_TAG.search(html) is not None
            or bool(classes) and _ESCAPED_CLASS.search(html) is not None)


_EMPTY = {"tables": [], "cards": [], "quotes": [], "next_url": None}


def extract_page(html: str, url: str, kinds: Collection[str]) -> dict:
    """All requested record kinds of one page (used per row inside the extractor).

    Pages that cannot hold any requested kind are not parsed at all.
    """
    out = {OUTPUT_NAMES[k]: _EMPTY[OUTPUT_NAMES[k]] for k in kinds}
    if not may_hold(html, kinds):
        return out
    elements = parse_html(html).descendants()
    for kind in kinds:
        if kind == "tables":
            out["tables"] = _tables(elements)
        elif kind == "cards":
            out["cards"] = _cards(elements)
        elif kind == "quotes":
            out["quotes"] = _quotes(elements)
        elif kind == "next":
            out["next_url"] = _next_url(elements, url)
    return out


# Pages whose records a task holds as Python objects at a time.
PAGES_AT_ONCE = 50


def few_at_once(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same pages in small batches, so that a task's memory doesn't grow with the batches Spark sends."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def extract(pages: DataFrame, kinds: Iterable[str], keep: Iterable[str] = ("page_id", "url")) -> DataFrame:
    """Parse each page once and attach the requested record kinds.

    ``pages`` needs ``html`` and ``url`` plus the ``keep`` columns; select and
    filter before calling, because Spark cannot prune through the Python step.
    """
    kinds = [k for k in KINDS if k in set(kinds)]
    keep = list(keep)
    cols = keep + (["url"] if "url" not in keep else []) + ["html"]
    selected = spread(pages.select(*cols))
    types = {f.name: f.dataType.simpleString() for f in selected.schema.fields}
    ddl = ", ".join([f"`{c}` {types[c]}" for c in keep]
                    + [f"{OUTPUT_NAMES[k]} {SPARK_TYPES[k]}" for k in kinds])
    arrow_fields = [(OUTPUT_NAMES[k], ARROW_TYPES[k]) for k in kinds]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages in few_at_once(batches):
            found = {name: [] for name, _ in arrow_fields}
            for html, url in zip(pages.column("html"), pages.column("url")):
                rec = extract_page(html.as_py() or "", url.as_py() or "", kinds)
                for name, _ in arrow_fields:
                    found[name].append(rec[name])
            arrays = [pages.column(c) for c in keep]
            arrays += [pa.array(found[name], type=t) for name, t in arrow_fields]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + [n for n, _ in arrow_fields])

    return selected.mapInArrow(run, ddl)


def spread(df: DataFrame) -> DataFrame:
    """Parse in as many tasks as the session setting :data:`PARSE_PARTITIONS` says.

    Without the setting, pages are parsed where they are read. Set it when few
    splits hold all pages: parsing costs far more than moving them once.
    """
    n = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(n)) if n else df


def ok_pages(web_pages: DataFrame) -> DataFrame:
    """Fetches that returned a page: status 200 with a body."""
    return web_pages.where((F.col("status") == 200) & F.col("html").isNotNull())
