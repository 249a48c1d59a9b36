"""Visible text of web pages, laid out as a browser would stack it.

A page is parsed into a tree: tags that HTML implies are closed (a new ``<p>``
or ``<li>`` ends the one before), and what no reader sees is left out: scripts,
styles, the head, comments, hidden elements. The tree is then rendered: blocks
on lines of their own, paragraphs apart, list items behind marks and indented by
depth, table cells padded into columns.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import ship_package
from eventlens.sources.tables import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>""", re.S)
SPACES = re.compile(r"[ \t\r\n\f]+")
UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)""", re.I)
STYLE = re.compile(r"""(?:^|\s)style\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
NUMBER = {name: re.compile(rf"""(?:^|\s){name}\s*=\s*["']?(\d{{1,5}})""", re.I) for name in ("start", "colspan", "rowspan")}

# Elements by how HTML treats them.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp noembed noframes iframe".split())
UNSEEN = set("head script style title template noscript noembed noframes iframe object audio video canvas svg "
             "datalist".split())
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre hr figure".split())
BLOCKS = APART | set("html body div section article header footer nav main aside address form fieldset legend "
                     "figcaption details summary li dt dd tr td th caption thead tbody tfoot option center".split())
# An opening tag ends the elements named here, up to the nearest one in the second set.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"})),
}
# Blocks nested deeper than this are not indented or laid out within each other any more.
DEEPEST = 150
WIDEST, TALLEST = 1000, 65534  # the most columns and rows that HTML lets a cell span


@dataclass
class Element:
    tag: str
    attributes: str = ""
    children: list = field(default_factory=list)

    def number(self, name: str, default: int) -> int:
        found = NUMBER[name].search(self.attributes)
        return int(found[1]) if found else default

    def seen(self) -> bool:
        if self.tag in UNSEEN or HIDDEN.search(re.sub(r"\"[^\"]*\"|'[^']*'", '""', self.attributes)):
            return False
        style = STYLE.search(self.attributes) if "style" in self.attributes.lower() else None
        return not (style and UNSEEN_STYLE.search(style[1]))


class Path:
    """The elements open at a point of the page, from the root in."""

    def __init__(self, root: Element):
        self.elements, self.open = [root], Counter()

    def enter(self, element: Element) -> None:
        self.elements.append(element)
        self.open[element.tag] += 1

    def leave(self, depth: int) -> None:
        """End the element at ``depth`` and all inside it."""
        self.open.subtract(element.tag for element in self.elements[depth:])
        del self.elements[depth:]

    def close(self, tags: set[str], within: set[str]) -> None:
        """End the outermost open element of ``tags`` inside the nearest of ``within``."""
        if not any(self.open[tag] for tag in tags):
            return
        for depth in range(len(self.elements) - 1, 0, -1):
            if self.elements[depth].tag in within:
                break
            if self.elements[depth].tag in tags:
                while depth > 1 and self.elements[depth - 1].tag in tags:
                    depth -= 1
                self.leave(depth)
                return

    def close_tag(self, tag: str) -> None:
        """End the nearest open element of this name, but not one around a table."""
        if not self.open[tag]:
            return
        for depth in range(len(self.elements) - 1, 0, -1):
            if self.elements[depth].tag == tag:
                self.leave(depth)
                return
            if self.elements[depth].tag == "table" and tag not in ("body", "html"):
                return


def parse(page: str) -> Element:
    """The page as a tree. What is visible below the depth that layout keeps
    joins the deepest element kept, each block on a new line; what is hidden
    stays apart at any depth."""
    root = Element("html")
    path, at = Path(root), 0
    while (match := TAG.search(page, at)) is not None:
        if match.start() > at:
            path.elements[-1].children.append(unescape(page[at:match.start()]))
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            path.close_tag(tag)
            continue
        if tag == "html":
            continue
        if tag in ENDS:
            path.close(*ENDS[tag])
        elif tag in BLOCKS:
            path.close({"p"}, {"td", "th", "li", "div", "table", "blockquote"})
            if path.elements[-1].tag == "head":
                path.leave(len(path.elements) - 1)
        element, around = Element(tag, match[3]), path.elements[-1].children
        if len(path.elements) < DEEPEST or tag in VOID or not element.seen():
            around.append(element)
        else:
            element.children = around
            if tag in BLOCKS:
                around.append(Element("br"))
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            element.children.append(page[at:end.start() if end else len(page)])
            at = end.end() if end else len(page)
        elif tag not in VOID and not match[3].endswith("/"):
            path.enter(element)
    path.elements[-1].children.append(unescape(page[at:]))
    return root


def inline(element: Element):
    """Texts and blocks inside an element, with inline elements opened up."""
    for child in element.children:
        if isinstance(child, str) or child.tag in BLOCKS or child.tag == "br":
            yield child
        elif child.seen():
            yield from inline(child)


def lines(element: Element, kept: bool = False) -> list[str]:
    """An element's content as lines; ``""`` stands between blocks set apart.
    White space is kept inside ``<pre>``."""
    out: list[str] = []
    run: list[str] = []

    def flush() -> None:
        text = "".join(run)
        run.clear()
        for line in text.split("\n") if kept else [SPACES.sub(" ", text).strip()]:
            if line or kept and text.strip():
                out.append(line.rstrip())

    for child in inline(element):
        if isinstance(child, str):
            run.append(child)
        elif child.tag == "br":
            flush()
        elif child.seen():
            flush()
            block = rendered(child, kept)
            if block:
                apart = child.tag in APART
                if apart and out and out[-1]:
                    out.append("")
                out += block + [""] * apart
    flush()
    while out and not out[-1]:
        out.pop()
    return out


def rendered(element: Element, kept: bool) -> list[str]:
    if element.tag in ("ul", "ol"):
        return listed(element, kept)
    if element.tag == "table":
        return tabled(element, kept)
    found = lines(element, kept or element.tag == "pre")
    return [f"  {line}" if line else line for line in found] if element.tag in ("blockquote", "dd") else found


def listed(element: Element, kept: bool) -> list[str]:
    """Items behind a dash or their number, further lines indented to match."""
    out: list[str] = []
    number = element.number("start", 1)
    for item in element.children:
        if isinstance(item, str):
            if item.strip():
                out.append(SPACES.sub(" ", item).strip())
            continue
        if not item.seen():
            continue
        mark = f"{number}. " if element.tag == "ol" else "- "
        number += item.tag == "li"
        found = [line for line in (lines(item, kept) if item.tag == "li" else lines(Element("div", "", [item]), kept))
                 if line]
        if item.tag != "li":
            mark = "  "
        out += [(" " * len(mark) if i else mark) + line for i, line in enumerate(found)]
    return out


def tabled(table: Element, kept: bool) -> list[str]:
    """Rows with each column padded to its widest cell; other content goes first."""
    rows, other = [], []

    def gather(part: Element) -> None:
        held: Counter = Counter()  # rows that cells from above still cover, by column
        for child in part.children:
            if isinstance(child, str):
                other.append(child)
            elif not child.seen():
                continue
            elif child.tag in ("thead", "tbody", "tfoot"):
                gather(child)
            elif child.tag == "tr":
                rows.append(row_of(child, held))
            else:
                other.append(child)

    def row_of(row: Element, held: Counter) -> list[list[str]]:
        cells: list[list[str]] = []
        below = held - Counter(held.keys())
        for cell in row.children:
            if isinstance(cell, str) or cell.tag not in ("td", "th"):
                other.append(cell)
            elif cell.seen():
                while held[len(cells)] > 0:
                    cells.append([])
                across = max(1, min(cell.number("colspan", 1), WIDEST))
                down = cell.number("rowspan", 1) or TALLEST
                below.update({len(cells) + i: min(down, TALLEST) - 1 for i in range(across) if down > 1})
                cells += [lines(cell, kept)] + [[]] * (across - 1)
        held.clear()
        held.update(below)
        return cells

    gather(table)
    widths = [max((len(line) for cell in column for line in cell or [""]), default=0)
              for column in zip_longest(*rows, fillvalue=[])]
    out = lines(Element("div", "", other), kept)
    for cells in rows:
        for parts in zip_longest(*cells, fillvalue=""):
            out.append("  ".join(part.ljust(width) for part, width in zip(parts, widths)).rstrip())
    return out


def visible_text(page: str | None) -> str | None:
    """The text a reader of the page sees; null for null."""
    return None if page is None else "\n".join(lines(parse(page)))


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the visible text of ``html``, in its place.

    A null page gives null and one without visible text an empty string. Broken
    markup is read as a browser would, never refused. All rows and other columns
    are kept; a column named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def text_of(html):
        return html.map(visible_text, na_action=None)

    return pages.withColumn("text", text_of("html")).drop("html")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of all of ``pages``."""
    return extract(read_table(spark, folder, "pages", "page_id", "url", "html"))
