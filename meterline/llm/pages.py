"""Visible text of web pages, laid out as a reader sees it.

A tree builder supplies the tags that HTML leaves out. Rendering walks the tree,
passes over what a browser doesn't show, and keeps blocks apart, list items
marked and the cells of tables aligned.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate, zip_longest
from textwrap import wrap

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.frames import table

SPACE = r"[ \t\n\f\r]"
#: A tag's name, and the end of a tag or one attribute with its value; a quote counts only right after ``=``.
NAME = re.compile(r"[a-zA-Z][^ \t\n\f\r/>]*+")
ATTRIBUTE = re.compile(rf"""(?:{SPACE}|/)*+(?:(>)|([^ \t\n\f\r/>][^ \t\n\f\r/>=]*+)(?:{SPACE}*+={SPACE}*+("[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^ \t\n\f\r>]*+))?+)""")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their content is text up to their end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
UNSEEN = frozenset("script style head title noscript iframe template object datalist".split())
#: Parts of a drawing that are not drawn where they stand.
UNDRAWN = frozenset("desc defs metadata symbol clippath mask marker pattern".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form header hgroup html legend li main menu nav ol option pre section summary table ul".split())
#: Blocks with an empty line around them.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 hr table ul ol dl blockquote pre".split())
#: A start tag ends these open elements, unless one of the limits stands between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "caption"}, {"table"})),
}
PARAGRAPH = ({"p"}, {"td", "th", "table", "button", "caption"})
#: Columns are at most this wide; longer cells go on below within their column.
COLUMN = 40


class Node:
    """An element: its tag, whether it takes part in the layout, whether its text is visible, and its children.

    Children are elements or texts. Where ``visible`` is None, that of the element above holds.
    """

    __slots__ = ("children", "seen", "tag", "visible")

    def __init__(self, tag: str, seen: bool = True, visible: bool | None = None):
        self.tag, self.seen, self.visible, self.children = tag, seen, visible, []


def tag_end(html: str, at: int) -> tuple[int, dict[str, str], bool]:
    """Where a tag ends, its attributes from ``at`` on, and whether a slash closes it; an unfinished tag takes the rest of the page."""
    attributes: dict[str, str] = {}
    while found := ATTRIBUTE.match(html, at):
        at = found.end()
        if found[1]:
            return at, attributes, found[0][-2:] == "/>"
        value = found[3] or ""
        attributes.setdefault(found[2].lower(), unescape(value.strip(value[:1]) if value[:1] in ("'", '"') else value))
    return len(html), attributes, False


def styled(attributes: dict[str, str]) -> tuple[bool, bool | None]:
    """Whether an element with these attributes takes part in the layout, and whether it is visible if its style says so."""
    shown, visible = "hidden" not in attributes, None
    for declaration in attributes.get("style", "").lower().split(";"):
        name, _, value = (part.strip() for part in declaration.partition(":"))
        if name == "display":
            shown = not value.startswith("none")
        elif name == "visibility":
            visible = value.startswith("visible")
    return shown, visible


def build(html: str) -> Node:
    """The tree of a page. Missing end tags are supplied, unmatched ones ignored."""
    root = Node("html")
    path, open_tags = [root], Counter()

    def close(tags: set[str], limits: set[str]) -> None:
        if not any(open_tags[tag] for tag in tags):
            return
        for depth in range(len(path) - 1, 0, -1):
            if path[depth].tag in tags:
                for node in path[depth:]:
                    open_tags[node.tag] -= 1
                del path[depth:]
                return
            if path[depth].tag in limits:
                return

    at = 0
    while at < len(html):
        if html[at] != "<":
            start, at = at, html.find("<", at)
            at = len(html) if at < 0 else at
            path[-1].children.append(html[start:at])
            continue
        end = html.startswith("/", at + 1)
        name = NAME.match(html, at + 1 + end)
        if not name:
            if html.startswith("<!--", at):
                stop = html.find("-->", at + 2)
                at = len(html) if stop < 0 else stop + 3
            elif html[at + 1:at + 2] in ("!", "?", "/") and len(html) > at + 2:
                at = html.find(">", at) + 1 or len(html)
            else:
                path[-1].children.append("<")
                at += 1
            continue
        tag = name[0]
        at, attributes, closed = tag_end(html, name.end())
        if at == len(html) and html[-1] != ">":
            break
        tag = tag.lower()
        if end:
            close({tag}, set() if tag in ("table", "body", "html") else {"table"} - {tag})
            continue
        if tag in ("html", "body"):
            continue
        if tag in BLOCKS or tag in SPACED:
            close(*PARAGRAPH)
        if tag in ENDS:
            close(*ENDS[tag])
        if tag not in ("head", "meta", "link", "title", "base", "script", "style", "noscript", "template") and open_tags["head"]:
            close({"head"}, set())
        shown, visible = styled(attributes) if attributes else (True, None)
        node = Node(tag, shown and tag not in UNSEEN and not (tag in UNDRAWN and open_tags["svg"]), visible)
        path[-1].children.append(node)
        if tag in RAW:
            stop = re.compile(rf"</{tag}(?=[ \t\n\f\r/>])", re.I).search(html, at)
            start, at = at, stop.start() if stop else len(html)
            node.children.append(html[start:at])
        elif tag not in VOID and not (closed and open_tags["svg"]):
            path.append(node)
            open_tags[tag] += 1
    return root


class Page:
    """Lines of text under construction; ``gap`` newlines are due before the next word."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap, self.blank = 0, False

    def write(self, text: str, exact: bool = False) -> None:
        text = unescape(text)
        words = text if exact else " ".join(text.split())
        if not words:
            self.blank |= bool(text)
            return
        if self.gap and self.parts:
            self.parts.append("\n" * self.gap)
        elif self.parts and (self.blank or text[0].isspace()) and not exact:
            self.parts.append(" ")
        self.parts.append(words)
        self.gap, self.blank = 0, text[-1].isspace() and not exact

    def part(self, gap: int) -> None:
        self.gap, self.blank = max(self.gap, gap), False

    def text(self) -> str:
        return "".join(self.parts)


def render(root: Node) -> str:
    """The visible text of a tree."""
    pages, tables, lists = [Page()], [], []
    steps: list[tuple[Node | str, bool]] = [(root, False)]
    exact, visible = 0, [True]
    while steps:
        node, leaving = steps.pop()
        page = pages[-1]
        if isinstance(node, str):
            if visible[-1]:
                page.write(node, exact > 0)
            continue
        tag = node.tag
        if not leaving:
            if not node.seen:
                continue
            steps.append((node, True))
            visible.append(visible[-1] if node.visible is None else node.visible)
            steps.extend((child, False) for child in reversed(node.children))
            if tag == "br":
                page.part(min(2, page.gap + 1))
            elif tag == "text":  # a label of a drawing
                page.blank = True
            elif tag in SPACED or tag in BLOCKS:
                page.part(2 if tag in SPACED and not (lists and tag in ("ul", "ol")) else 1)
            exact += tag == "pre"
            if tag in ("ul", "ol", "menu"):
                lists.append([tag, 0])
            elif tag == "li":
                if lists:
                    lists[-1][1] += 1
                ordered = bool(lists) and lists[-1][0] == "ol"
                if visible[-1]:
                    page.write("  " * max(0, len(lists) - 1) + (f"{lists[-1][1]}. " if ordered else "- "), exact=True)
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                pages.append(Page())
            continue
        visible.pop()
        if tag in ("td", "th") and tables:
            cell = " ".join(pages.pop().text().split())
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append(cell)
        elif tag == "table":
            write_table(page, tables.pop())
        elif tag in ("ul", "ol", "menu"):
            lists.pop()
        elif tag == "text":
            page.blank = True
        exact -= tag == "pre"
        if tag in SPACED or tag in BLOCKS:
            page.part(2 if tag in SPACED and not (lists and tag in ("ul", "ol")) else 1)
    return pages[0].text()


def write_table(page: Page, rows: list[list[str]]) -> None:
    """Rows as lines whose cells stand in columns; after a word wider than its column, the row goes on below."""
    widths = [0] * max(map(len, rows), default=0)
    for row in rows:
        for k, cell in enumerate(row):
            widths[k] = max(widths[k], min(COLUMN, len(cell)))
    places = list(accumulate((width + 2 for width in widths), initial=0))
    for row in rows:
        cells = [wrap(cell, max(1, width), break_long_words=False, break_on_hyphens=False) for cell, width in zip(row, widths, strict=False)]
        lines = []
        for pieces in zip_longest(*cells, fillvalue=""):
            lines.append("")
            for place, piece in zip(places, pieces, strict=False):
                if piece and len(lines[-1]) > max(0, place - 2):
                    lines.append("")
                if piece:
                    lines[-1] = lines[-1].ljust(place) + piece
        for line in lines:
            page.part(1)
            page.parts += ["\n" * page.gap] * bool(page.parts) + [line]
            page.gap = 0


def visible_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """One row (page_id, text) per page. A null page gives null, an empty one an empty text.

    Repeated rows come back as often as they came; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if html is None else render(build(html)) for html in (value.as_py() for value in batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(html_column).cast("string").alias("html")).mapInArrow(run, "page_id long, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return visible_text(table(spark, folder, "pages"))
