"""Main text of web pages, with each site's template removed.

What a site repeats on many pages (menus, banners, notices) is its template.
Every element is hashed with all that it contains, Spark counts on how many
different pages of a host each hash occurs, and elements that recur are deleted.
Elements that the markup itself declares to be something else than the article
(navigation, forms, adverts, comments, ...) are deleted in any case, and if a
page marks its article, only that part is read. Paragraphs and headings of a
marked article stay even if another page of the site has the same ones.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlearn.session import materialize, new_work_path

RECURRING_PAGES = 5

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_QUOTES_ENDS = re.compile("""[>"']""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Class names, ids and roles that don't occur in an article.
OTHER_PARTS = {
    "ad", "ads", "advert", "advertisement", "sponsored", "banner", "nav", "navbar", "navigation", "menu", "breadcrumbs",
    "masthead", "sidebar", "cookie-banner", "cookie-notice", "newsletter", "comments", "disqus_thread", "contentinfo", "complementary",
}
RAW_TEXT = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
_RAW_ENDS = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in RAW_TEXT}
NOT_ARTICLE = RAW_TEXT | {"head", "nav", "header", "footer", "aside", "form", "button", "select", "svg", "dialog", "menu"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "td", "th", "dt", "dd", "figcaption"}


def tag_ends(source: str) -> tuple[list[int], list[int]]:
    """Places of ``>`` and quotes, and for each the ``>`` that ends a tag open there, or -1.

    Quoted text can't end a tag. Read from the end, each place is looked at once.
    """
    places = [match.start() for match in _QUOTES_ENDS.finditer(source)]
    ends, following = [-1] * (len(places) + 1), {}
    for i in range(len(places) - 1, -1, -1):
        mark = source[places[i]]
        if mark == ">":
            ends[i] = places[i]
        else:
            ends[i] = ends[following[mark] + 1] if mark in following else -1
            following[mark] = i
    return places, ends


def markup(source: str) -> Generator[tuple[int, str, bool, str, str], int | None]:
    """Text and tags in page order: position behind it, text, whether an end tag, tag name and attributes.

    Comments and declarations are left out. A ``<`` that opens nothing is text. The
    caller may send a position from which to go on.
    """
    places, ends = tag_ends(source)
    at, last_end = 0, source.rfind(">")
    while at < len(source):
        text, tag = "", None
        if source.startswith("<!--", at):
            stop = source.find("-->", at)
            at = stop + 3 if stop >= 0 else len(source)
            continue
        if source.startswith(("<!", "<?"), at) and at < last_end:
            at = source.find(">", at) + 1
            continue
        if source[at] == "<" and (tag := _TAG.match(source, at)):
            stop = ends[bisect_left(places, tag.end())]
            tag = tag if stop >= 0 else None
        if tag:
            found = stop + 1, "", bool(tag[1]), tag[2].lower(), source[tag.end() : stop]
        else:
            stop = source.find("<", at + 1)
            stop = at + 1 if source[at] == "<" else stop if stop >= 0 else len(source)
            found = stop, source[at:stop], False, "", ""
        at = (yield found) or found[0]


@dataclass
class Element:
    tag: str
    parent: Element | None
    names: str = ""
    content: list[str] = field(default_factory=list)
    in_article: bool = False
    holds_article: bool = False
    dropped: bool = False
    key: int = 0
    in_template: bool = False

    def __post_init__(self) -> None:
        # The block that an inline element stands in.
        self.block: Element = self.parent.block if self.parent and self.tag in INLINE else self

    def close(self) -> None:
        """Hash the element with all that it contains."""
        digest = xxhash.xxh64_intdigest(f"{self.tag}\0{self.names}\0" + "\0".join(self.content))
        self.key = digest - (1 << 64) if digest >> 63 else digest
        if self.parent:
            self.parent.content.append(str(self.key))

    def may_be_template(self) -> bool:
        """Whether the element goes if the site repeats it."""
        if not self.parent or not self.content or self.holds_article or self.tag in INLINE:
            return False
        return not (self.in_article and self.tag in TEXT_BLOCKS)


class Page:
    """Elements of a page and its blocks of text, each with the element it stands in."""

    def __init__(self, source: str) -> None:
        self.elements = [Element("", None)]
        self.blocks: list[tuple[Element, list[str]]] = []
        self.has_article = False
        self.open_tags = Counter[str]()
        open_element, fresh, skip = self.elements[0], True, None
        pieces = markup(source)
        while piece := next_piece(pieces, skip):
            at, text, ends, tag, attrs = piece
            skip = None
            if not tag:
                if fresh or self.blocks[-1][0] is not open_element.block:
                    self.blocks.append((open_element.block, []))
                    fresh = False
                self.blocks[-1][1].append(text)
                open_element.content.append(text)
                continue
            if tag == "br":
                if self.blocks and not fresh:
                    self.blocks[-1][1].append(" ")
                continue
            fresh = fresh or tag not in INLINE
            if ends:
                open_element = self.end(open_element, tag)
            elif tag not in EMPTY:
                open_element = self.start(open_element, tag, attrs)
                if tag in RAW_TEXT:
                    stop = _RAW_ENDS[tag].search(source, at)
                    skip = stop.start() if stop else len(source)
        while open_element:
            open_element.close()
            open_element = open_element.parent

    def start(self, parent: Element, tag: str, attrs: str) -> Element:
        if tag not in INLINE:
            # A new block ends an open paragraph, and an item the item before it.
            above = parent.block
            if above.tag == "p" or above.tag == tag == "li":
                parent = self.end(parent, above.tag)
        names = " ".join("".join(m) for m in _NAMES.findall(attrs)) if attrs else ""
        article = tag in ("article", "main")
        self.has_article |= article
        dropped = parent.dropped or tag in NOT_ARTICLE or (not article and not OTHER_PARTS.isdisjoint(names.lower().split()))
        element = Element(tag, parent, names, [], parent.in_article or article, article or tag in ("html", "body"), dropped)
        above = parent
        while article and above and not above.holds_article:
            above.holds_article = True
            above = above.parent
        self.elements.append(element)
        self.open_tags[tag] += 1
        return element

    def end(self, element: Element, tag: str) -> Element:
        """Close elements up to the innermost open ``tag``; an end without a start does nothing."""
        if not self.open_tags[tag]:
            return element
        while True:
            element.close()
            self.open_tags[element.tag] -= 1
            if element.tag == tag:
                return element.parent
            element = element.parent

    def template_keys(self) -> list[int]:
        """Hashes of the elements that could belong to the site's template."""
        return sorted({e.key for e in self.elements if not e.dropped and e.may_be_template()})

    def text(self, template: set[int]) -> str:
        """The article's blocks, one per line."""
        for element in self.elements[1:]:
            element.in_template = element.parent.in_template or (element.key in template and element.may_be_template())
        lines = []
        for element, parts in self.blocks:
            if element.dropped or (self.has_article and not element.in_article) or element.in_template:
                continue
            if line := " ".join(html.unescape("".join(parts)).split()):
                lines.append(line)
        return "\n".join(lines)


def next_piece(pieces: Generator, skip: int | None):
    """The next piece of markup, or None at the end; ``skip`` is where to go on, if not right behind the last one."""
    try:
        return next(pieces) if skip is None else pieces.send(skip)
    except StopIteration:
        return None


def host_of(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def _element_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, hosts, keys, contents = [], [], [], []
        for page, url, source in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            parsed = Page(source or "")
            found = parsed.template_keys()
            ids += [page] * len(found)
            hosts += [host_of(url)] * len(found)
            keys += found
            contents += [parsed.elements[0].key] * len(found)
        columns = {"host": pa.array(hosts, pa.string()), "key": pa.array(keys, pa.int64()), "content": pa.array(contents, pa.int64())}
        yield pa.record_batch({"id": pa.array(ids, batch.column(0).type), **columns})


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sources, templates = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        texts = [Page(source or "").text(set(template or ())) for source, template in zip(sources, templates, strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page.

    An element belongs to the template of its host if it recurs on at least
    ``RECURRING_PAGES`` pages with different content; copies of a page count once.
    Character references are decoded, white space inside a block becomes one
    space and blocks are joined by a line break. Returns one row per input row:
    the id, the url and ``text``, empty for null, empty and blank pages. Pages
    without a usable url count as one host. Other columns are not read.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = pages.schema["id"].dataType.simpleString()
    found = pages.mapInArrow(_element_keys, f"id {kind}, host string, key long, content long")
    found = materialize(found, new_work_path(pages.sparkSession, "page-elements"))
    # Copies of a page are dropped first, which spreads an element that a whole host shares.
    template = found.select("host", "key", "content").distinct().groupBy("host", "key").count().where(F.col("count") >= RECURRING_PAGES)
    marked = found.join(template, ["host", "key"]).groupBy(F.col("id").alias("marked")).agg(F.collect_set("key").alias("template"))
    return (
        pages.join(marked, F.col("id").eqNullSafe(F.col("marked")), "left")
        .select("id", "url", "html", "template")
        .mapInArrow(_texts, f"id {kind}, url string, text string")
        .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
    )
