"""Extract the main text of web pages by what the pages of a host have in common.

Pages of one host share a template.  Their texts are aligned by the elements around
them, and a text that stands in the same place on most pages of the host is template.
The content of a page is the innermost element around all its articles, or around
everything but menus and other asides.  A page gives the whole text of that element
without the boxes in it that hold nothing but template.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from hashlib import blake2b
from html import unescape
from itertools import chain
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.hosts import host_of
from supplylens.session import saved

# The value of an attribute ends at its closing quote; without one, as without an opening one, at white space or ">".
_VALUE = r"""=\s*(?:"[^"]*"|'[^']*'|[^\s>]*)"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)((?:[^>=]+|{_VALUE})*+)>|<[!?][^>]*>", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
# An opening tag of the key ends an open element of these names.
CLOSES = {"p": {"p", "svg"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SECTIONS = frozenset("article aside blockquote body div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
                     "main nav ol pre section table ul".split())
ASIDE_TAGS = frozenset("nav footer aside form button select dialog menu head svg".split())
# Only boxes are asides by a class, id or role; headings, paragraphs and tables are text whatever their names.
BOXES = frozenset("div section ul ol dl span".split())
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
                        "cookie cookies footer menu nav navbar navigation newsletter notice popup promo "
                        "related share sidebar social sponsored subscribe".split())
# Names of several parts are named for the last one, "site-footer", or for what a box of this kind holds, "comment-list".
_HOLDERS = frozenset("area bar block box container content list section widget widgets wrap wrapper".split())
_NEGATIONS = frozenset("has no non not with without".split())


def names_an_aside(name: str) -> bool:
    """Whether a class, id or role says that a box is no content."""
    parts = [p for p in re.split(r"[-_]+", name) if p]
    while len(parts) > 1 and parts[-1] in _HOLDERS:
        parts.pop()
    return bool(parts) and parts[-1] in ASIDE_NAMES and _NEGATIONS.isdisjoint(parts)


class Node:
    """An element, or a piece of text if it has no ``children``.

    ``filled`` says whether there is text in it outside of asides.
    """

    __slots__ = ("tag", "text", "children", "aside", "parent", "filled")

    def __init__(self, tag: str, parent: Node | None, text: str | None = None, aside: bool = False):
        self.tag, self.parent, self.text, self.aside, self.filled = tag, parent, text or "", aside, False
        self.children: list[Node] | None = [] if text is None else None
        if parent is not None:
            parent.children.append(self)

    def around(self) -> Iterator[Node]:
        """The elements around this one, innermost first."""
        node = self.parent
        while node is not None:
            yield node
            node = node.parent


def parse(html: str) -> Node:
    """Tolerant element tree of a page; scripts, styles, comments and the title are left out.

    Elements are asides by their tag or, if they are boxes, by a class, id or role.  Such a name does
    not count on elements around the content: around every article, main element and h1
    of the page, or around all its text.  Elements may be nested to any depth.
    """
    root = Node("page", None)
    nodes, here, at = [root], root, 0
    is_open: Counter[str] = Counter()
    open_asides: list[Node] = []
    named: set[Node] = set()
    # For each article, main element and h1 outside of asides by tag: the named asides around it.
    content: list[list[Node]] = []
    for match in _TOKEN.finditer(html):
        if match.start() > at:
            nodes.append(Node("#", here, html[at:match.start()]))
        at = match.end()
        if not (tag := match[3]):
            continue
        tag = tag.lower()
        ends = None
        if match[2]:
            if is_open[tag]:
                ends = next(n for n in chain([here], here.around()) if n.tag == tag)
        elif closed := CLOSES.get(tag, CLOSES["p"] if tag in SECTIONS else ()):
            for node in chain([here], here.around()):
                if node.tag in closed:
                    ends = node
                if ends or node.tag in SECTIONS or node.tag == "foreignobject":
                    break
        while ends is not None and here is not ends.parent:
            is_open[here.tag] -= 1
            if here.aside:
                open_asides.pop()
            here = here.parent
        if match[2]:
            continue
        aside = tag in ASIDE_TAGS or (tag == "header" and all(n.tag != "article" for n in chain([here], here.around())))
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(match[4])).lower() if "=" in match[4] else ""
        by_name = not aside and tag in BOXES and any(map(names_an_aside, names.split()))
        node = Node(tag, here, aside=aside or by_name)
        nodes.append(node)
        if by_name:
            named.add(node)
        if tag in ("article", "main", "h1") and named.issuperset(open_asides):
            content.append([*open_asides])
        if tag not in VOID and not match[4].endswith("/"):
            here = node
            is_open[tag] += 1
            if node.aside:
                open_asides.append(node)
    if at < len(html):
        nodes.append(Node("#", here, html[at:]))
    if content and all(content):
        for node in chain(*content):
            node.aside = False
    _mark_filled(nodes)
    if named and not root.filled:
        for node in named:
            node.aside = False
        _mark_filled(nodes)
    return root


def _mark_filled(nodes: list[Node]) -> None:
    """Set ``filled`` from the innermost elements outwards; ``nodes`` has parents before their children."""
    for node in reversed(nodes):
        if node.children is None:
            node.filled = not node.text.isspace()
        if node.filled and not node.aside and node.parent is not None:
            node.parent.filled = True


def blocks(element: Node, template: Collection[int] = ()) -> list[tuple[int, str, str]]:
    """(place, tag, text) of the blocks inside an element, in page order, without its asides.

    The place is a hash of the block elements around a text, the tag that of the innermost one.  Boxes inside the element are
    left out if every text in them is in ``template`` (see :func:`node_key`); a heading or
    paragraph that many pages share stays if its surroundings vary.
    """
    place = 0
    for node in reversed([*element.around()]):
        place = place if node.tag in INLINE else crc32(node.tag.encode(), place)
    out: list[tuple[int, str, str]] = []
    line: list[str] = []
    varying = 0

    def end_block(place: int, tag: str) -> None:
        nonlocal varying
        if text := " ".join(unescape("".join(line)).split()):
            out.append((place, tag, text))
            varying += not template or node_key(place, text) not in template
        line.clear()

    # Elements to enter, or to leave if it is known how many blocks and varying blocks came before them.
    todo: list[tuple[Node, int, str, tuple[int, int] | None]] = [(element, place, "", None)]
    while todo:
        node, place, tag, before = todo.pop()
        if before is not None:
            end_block(place, tag)
            if node is not element and node.tag in ("div", "section") and varying == before[1]:
                del out[before[0]:]
        elif node.children is None:
            line.append(node.text)
        elif not node.aside:
            if node.tag == "br":
                line.append(" ")
            if node.tag not in INLINE:
                end_block(place, tag)
                place, tag = crc32(node.tag.encode(), place), node.tag
                todo.append((node, place, tag, (len(out), varying)))
            todo.extend((child, place, tag, None) for child in reversed(node.children))
    end_block(place, tag)
    return out


def regions(root: Node) -> list[Node]:
    """The elements that may be a page's content.

    Articles and main elements if there are any; else the innermost element that holds
    everything but asides.
    """
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if node.tag in ("article", "main"):
            found.append(node)
        else:
            todo.extend(c for c in reversed(node.children) if c.children is not None and not c.aside)
    if found:
        return found
    node = root
    while True:
        filled = [c for c in node.children if c.filled and not c.aside]
        if len(filled) != 1 or not filled[0].children:
            return [node]
        node = filled[0]


def node_key(place: int, text: str) -> int:
    """Hash of a text and its place; pages with the same key have the same text there."""
    return int.from_bytes(blake2b(f"{place}\n{text}".encode(), digest_size=8).digest(), "little", signed=True)


def main_blocks(html: str, template: Collection[int] = ()) -> list[tuple[int, str, str]]:
    """The :func:`blocks` of the innermost element around all regions that have text of their own.

    Texts whose :func:`node_key` is in ``template`` are not a region's own.
    """
    found = regions(parse(html))
    if len(found) > 1:
        own = [r for r in found if any(node_key(place, text) not in template for place, _, text in blocks(r))]
        found = own or found[:0]
    if not found:
        return []
    content = found[0]
    for region in found[1:]:
        inside = {region, *region.around()}
        content = next(n for n in chain([content], content.around()) if n in inside)
    return blocks(content, template)


def text_below_heading(html: str) -> str:
    """The main text of a page after its first h1; all of it if there is none."""
    found = main_blocks(html)
    start = next((i + 1 for i, (_, tag, _) in enumerate(found) if tag == "h1"), 0)
    return "\n\n".join(text for _, _, text in found[start:])


def below_headings(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): what every page publishes below its heading.

    ``pages`` has page_id, url and html; other columns are ignored.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _with_text(batch, [text_below_heading(h.as_py() or "") for h in batch.column("html")])

    return pages.select("page_id", "url", "html").mapInArrow(read, _text_schema(pages))


def _with_text(batch: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                      ["page_id", "url", "text"])


def _text_schema(pages: DataFrame) -> str:
    return f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"


def templates(pages: DataFrame, least: int = 3, share: float = 0.8) -> DataFrame:
    """(host, template): keys of the texts that stand in one place on most pages of a host.

    ``pages`` has host and html.  Pages with equal main texts count once, so that an article
    is no template for having copies.  A text is template if it is on at least ``least``
    pages and on this ``share`` of the host's pages.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = [sorted({node_key(place, text) for place, _, text in main_blocks(h.as_py() or "")}) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(nodes, pa.list_(pa.int64()))],
                                             ["host", "nodes"])

    distinct = saved(pages.select("host", "html").mapInArrow(read, "host string, nodes array<bigint>")
                     .where(F.size("nodes") > 0).distinct(), "page-nodes")
    hosts = saved(distinct.groupBy("host").agg(F.count(F.lit(1)).alias("pages")), "host-pages")
    common = saved(distinct.select("host", F.explode("nodes").alias("node")).groupBy("host", "node")
                   .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least), "common-nodes")
    return common.join(hosts, "host").where(F.col("n") >= share * F.col("pages")) \
        .groupBy("host").agg(F.collect_list("node").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the main text of every page, its blocks joined by blank lines.

    ``pages`` has page_id, url and html; other columns are ignored.  The text of a null,
    empty or text-free page is empty.  Pages with a null url share one template; a
    repeated row comes back as often as it is given.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("html"), batch.column("template"), strict=True)
            yield _with_text(batch, ["\n\n".join(text for _, _, text in main_blocks(
                h.as_py() or "", frozenset(t.as_py() or ()))) for h, t in rows])

    keyed = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    known = saved(templates(keyed), "templates")
    return keyed.join(known, "host", "left").select("page_id", "url", "html", "template") \
        .mapInArrow(read, _text_schema(pages))
