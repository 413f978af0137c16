"""The visible text of web pages, laid out as a reader sees it.

A tree builder closes the tags that HTML lets authors leave out, hidden elements are
dropped, and the rest is rendered: blocks on lines of their own, paragraphs apart, lists
with their marks, and table cells in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpelens.llm.columns import in_batches

VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head title script style template noscript datalist object iframe svg audio video".split())
#: Blocks with an empty line around them, and those without.
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = APART | set("html body div section article aside nav header footer main address form fieldset details summary li dt dd figcaption caption tr td th thead tbody tfoot option".split())
#: A start tag that ends an open element, and the elements within which it does so.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
#: What may stand in a head; anything else ends it.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
SECTIONS = {"thead", "tbody", "tfoot"}
#: Parts of a table, and the elements that hold them; others that are open in between end there.
HELD_BY = dict.fromkeys(("td", "th"), {"tr", "table"} | SECTIONS) | {"tr": {"table"} | SECTIONS} | dict.fromkeys(("caption", *SECTIONS), {"table"})
#: What is nested deeper is kept side by side at this depth.
DEEPEST = 150
#: An end tag ends elements up to this many levels out.
REACH = 200
#: A table column is padded to its widest cell, up to this width.
WIDEST = 40
GONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.IGNORECASE)
#: Rules of a style sheet, without those that hold only for some media.
MEDIA = re.compile(r"/\*.*?\*/|@[^{};]*(?:;|\{(?:[^{}]*\{[^{}]*\})*[^{}]*\})", re.DOTALL)
RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
#: Columns and rows that a cell may span, at most, as in browsers.
SPAN = 1000


class Element:
    """An element. ``shown`` says whether its own text is visible; only an element that is ``gone`` takes all in it along."""

    def __init__(self, tag: str, attrs: dict[str, str | None], style: str = "", within: Element | None = None):
        self.tag, self.attrs, self.children = tag, attrs, []
        visibility = VISIBILITY.findall(style)
        self.shown = visibility[-1].lower() == "visible" if visibility else within is None or within.shown
        hidden = tag in UNSEEN or "hidden" in attrs or (tag == "input" and attrs.get("type") == "hidden")
        self.gone = hidden or bool(GONE.search(style)) or (within is not None and within.gone)

    def seen(self) -> bool:
        return not self.gone

    def span(self, of: str) -> int:
        """How many rows or columns a cell takes."""
        given = self.attrs.get(of) or ""
        return max(1, min(SPAN, int(given))) if re.fullmatch("[0-9]{1,9}", given) else 1


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("html", {})]
        self.styles: dict[str, str] = {}

    def _add(self, tag: str, attrs: dict[str, str | None]) -> Element:
        """A new element within the innermost open one, styled by its class, id and own style."""
        names = [f".{name}" for name in (attrs.get("class") or "").split()] + [f"#{attrs.get('id')}"] if self.styles else []
        style = ";".join([*(self.styles.get(name, "") for name in (tag, *names) if self.styles), attrs.get("style") or ""])
        element = Element(tag, attrs, style, self.open[-1])
        self._put(element)
        return element

    def _put(self, child: Element | str) -> None:
        """Adds to the innermost open element. What lies too deep stands side by side instead, so text after an inner element goes on in a new one."""
        inner = self.open[-1]
        if len(self.open) > DEEPEST:
            level = self.open[DEEPEST - 1]
            if isinstance(child, str) and level.children[-1] is not inner:
                self.open[-1] = Element(inner.tag, {}, "", inner)
                level.children.append(self.open[-1])
            inner = level if isinstance(child, Element) else self.open[-1]
        inner.children.append(child)

    def _learn(self, sheet: str) -> None:
        """Keeps what simple rules of a style sheet hide or show: those for a tag, a class or an id alone."""
        for names, body in RULE.findall(MEDIA.sub(" ", sheet)):
            if GONE.search(body) or VISIBILITY.search(body):
                for name in names.split(","):
                    self.styles[name.strip()] = self.styles.get(name.strip(), "") + ";" + body

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Ends the innermost open element with one of the tags, and all inside it, unless ``within`` comes first."""
        for at in range(len(self.open) - 1, max(0, len(self.open) - REACH), -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                return
            if self.open[at].tag in within:
                return

    def _back_to_table(self, tag: str) -> None:
        """Ends what can't hold a part of a table, and opens the row that a cell implies."""
        at = next((k for k in range(len(self.open) - 1, max(0, len(self.open) - REACH), -1) if self.open[k].tag in HELD_BY[tag]), None)
        if at is None:
            return
        del self.open[at + 1 :]
        if tag in ("td", "th") and self.open[at].tag != "tr":
            self.open.append(self._add("tr", {}))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD and tag != "html":
            self.open.pop()
        if tag in ENDED_BY:
            self._end(*ENDED_BY[tag])
        if tag in BLOCKS:
            self._end({"p"}, {"table", "td", "th", "li", "blockquote", "div", "button"})
        if tag in HELD_BY:
            self._back_to_table(tag)
        if tag == "html":
            return
        element = self._add(tag, dict(attrs))
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, {"table"} if tag not in ("table", "body", "html") else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self.open.pop()
        if self.open[-1].tag == "style":
            self._learn(data)
        elif self.open[-1].shown and not self.open[-1].gone:
            self._put(data)


class _Grid:
    """Cells of a table by row and column, with those they span."""

    def __init__(self) -> None:
        self.rows: list[dict[int, tuple[list[str], int]]] = []
        self.below: dict[int, int] = {}  # rows that cells from above still take, by column
        self.taken: set[int] = set()

    def row(self) -> None:
        self.rows.append({})
        self.taken = set(self.below)
        self.below = {column: n - 1 for column, n in self.below.items() if n > 1}

    def cell(self, node: Element) -> None:
        at, wide, high = 0, node.span("colspan"), node.span("rowspan")
        while at in self.taken:
            at += 1
        self.rows[-1][at] = _lines(node), wide
        self.taken.update(range(at + wide))
        if high > 1:
            self.below |= dict.fromkeys(range(at, at + wide), high - 1)

    def lines(self) -> list[str]:
        """The rows with their cells in columns; a cell of several lines makes its row as high."""
        starts = sorted({at for row in self.rows for at in row})
        cells = [[(bisect_left(starts, at), bisect_left(starts, at + wide), text) for at, (text, wide) in sorted(row.items())] for row in self.rows]
        widths = [0] * len(starts)
        for first, after, text in sorted((c for row in cells for c in row), key=lambda c: c[1] - c[0]):
            needed = min(WIDEST, max(map(len, text), default=0)) - sum(widths[first:after]) - 2 * (after - first - 1)
            widths[after - 1] += max(0, needed)
        places = [0, *accumulate(width + 2 for width in widths)]
        out = []
        for row in cells:
            for k in range(max((len(text) for _, _, text in row), default=0)):
                line = ""
                for first, _, text in row:
                    line = (line + "  " * (first > 0)).ljust(places[first]) if k < len(text) else line
                    line += text[k] if k < len(text) else ""
                out.append(line.rstrip())
        return out


def _table(node: Element) -> list[str]:
    """The table's caption and rows.

    What stands in the table but in no cell or caption comes before it, as browsers show it.
    """
    grid, stray, lines = _Grid(), Element("div", {}), []

    def walk(part: Element) -> None:
        for child in part.children:
            if isinstance(child, str):
                stray.children.append(child)
            elif not child.seen():
                continue
            elif child.tag in ("td", "th"):
                if part.tag != "tr":
                    grid.row()
                grid.cell(child)
            elif child.tag == "tr" or child.tag in SECTIONS:
                if child.tag == "tr":
                    grid.row()
                walk(child)
            elif child.tag == "caption":
                lines.extend(_lines(child))
            else:
                stray.children.append(child)

    walk(node)
    before = _lines(stray)
    return [*before, *([""] if before else []), *lines, *grid.lines()]


def _lines(node: Element) -> list[str]:
    """The lines of an element; an empty one keeps blocks apart."""
    if node.tag == "table":
        return _table(node)
    lines: list[str] = []
    run: list[str] = []
    number = int(node.attrs.get("start") or 1) if node.tag == "ol" and re.fullmatch("[0-9]{1,9}", node.attrs.get("start") or "1") else 1

    def flush() -> None:
        text = "".join(run)
        found = text.strip("\n").split("\n") if node.tag == "pre" else [re.sub(r"[ \t\n\r\f]+", " ", text).strip(" ")]
        lines.extend(line for line in found if line or node.tag == "pre" and text.strip())
        run.clear()

    def walk(children: list) -> None:
        nonlocal number
        for child in children:
            if isinstance(child, str):
                run.append(child)
            elif not child.seen():
                continue
            elif child.tag == "br":
                flush()
            elif child.tag == "img":
                run.append((child.attrs.get("alt") or "") * child.shown)
            elif child.tag in BLOCKS:
                flush()
                inner = _lines(child)
                if child.tag == "li" and inner:
                    mark = f"{number}. " if node.tag == "ol" else "- "
                    number += 1
                    inner = [mark + inner[0], *[" " * len(mark) + line if line else line for line in inner[1:] if line]]
                gap = [""] if child.tag in APART and inner else []
                lines.extend([*gap, *inner, *gap])
            else:
                walk(child.children)

    walk(node.children)
    flush()
    return lines


def visible_text(html: str | None) -> str:
    """A page's visible text; a page without any, or a null one, gives the empty text."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    text = "\n".join(_lines(builder.open[0]))
    return re.sub(r"\n{3,}", "\n\n", text).strip("\n")


def extract(pages: DataFrame, html: str = "html", page_id: str = "page_id") -> DataFrame:
    """``(page_id, text)``: the visible text of every page, repeated rows too."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([visible_text(h.as_py()) for h in batch.column(1)], pa.string())], ["page_id", "text"])

    return in_batches(pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(html).cast("string").alias("html")), of, "page_id long, text string")
