"""The visible text of web pages, laid out as a reader sees it.

A small tree builder supplies the tags that HTML lets authors leave out, and the
renderer walks the tree without recursion, however deep it is. Hidden elements
give nothing. Paragraphs and headings stand apart, list items get their bullet or
number, preformatted text keeps its spaces, and a table's cells are padded so that
its columns line up, also where cells span several columns or rows. The text is never
more than a small multiple of the page: a table that would need far more padding than it
holds text has its cells one below the other.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A quote opens a value only right after the equals sign; elsewhere it is an ordinary character.
_NAME = r"[^\s/>][^\s/>=]*+"
_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>"'][^\s>]*+)"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_NAME}(?:\s*+=\s*+{_VALUE}?+)?+)*+)>?", re.S)
_ATTRIBUTE = re.compile(rf"({_NAME})(?:\s*+=\s*+({_VALUE}?+))?+")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: What may stand in a head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound html link meta noframes noscript script style template title".split())
UNSEEN = frozenset("head script style template title noscript iframe object audio video canvas datalist noembed noframes "
                   "annotation annotation-xml defs desc metadata".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
BLOCK = APART | frozenset("address article aside body center details dialog dd div dt fieldset figcaption footer form header hgroup hr html legend li main menu nav section summary caption option".split())
#: A start tag ends these open elements, up to the nearest of the containers.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
_SCOPE = frozenset("table td th caption button".split())
_TABLE = frozenset("table thead tbody tfoot tr".split())
_CELL = frozenset("td th caption".split())
#: Longer lines run over the columns to their right instead of moving them.
WIDEST = 80
#: Tables within more tables than this are written cell by cell.
DEEPEST = 12


class Node:
    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []

    def get(self, name: str) -> str | None:
        for key, value in _ATTRIBUTE.findall(self.attributes) if self.attributes else ():
            if key.lower() == name:
                return unescape(value[1:].removesuffix(value[0]) if value[:1] in ('"', "'") else value)
        return None

    def hidden(self) -> bool:
        """Whether neither the element nor anything in it is shown."""
        if self.tag in UNSEEN:
            return True
        if "hidden" not in (low := self.attributes.lower()) and "none" not in low:
            return False
        return self.get("hidden") is not None or bool(_NOT_DISPLAYED.search(self.get("style") or ""))

    def visible(self, inherited: bool) -> bool:
        """Whether the element's own text is shown; elements within may differ."""
        found = _VISIBILITY.search(self.get("style") or "") if "visibility" in self.attributes.lower() else None
        return found[1].lower() == "visible" if found else inherited

    def span(self, name: str, most: int) -> int:
        value = (self.get(name) or "1").strip() if name in self.attributes.lower() else "1"
        return min(int(value[:9]), most) if value.isascii() and value.isdigit() else 1


def parse_html(html: str) -> Node:
    """The page's tree; children are nodes and strings."""
    root = Node("html")
    stack, at = [root], 0
    depths: defaultdict[str, list[int]] = defaultdict(list)  # where each tag's open elements are in the stack

    def innermost(tags: frozenset[str] | set[str]) -> int:
        return max((depths[tag][-1] for tag in tags if depths[tag]), default=0)

    def close(tags: set[str], within: frozenset[str] | set[str]) -> bool:
        """Ends the innermost open element of ``tags``, unless one of ``within`` holds it back."""
        depth = innermost(tags)
        if not depth or depth < innermost(within):
            return False
        while len(stack) > depth:
            depths[stack.pop().tag].pop()
        return True

    def add_text(text: str) -> None:
        if stack[-1].tag == "head" and text.strip(" \t\n\f\r"):
            close({"head"}, set())
        stack[-1].children.append(text)

    while (found := _TOKEN.search(html, at)) is not None:
        if found.start() > at:
            add_text(unescape(html[at: found.start()]))
        at = max(found.end(), found.start() + 1)
        ending, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if ending:
            if tag in ("br", "p") and not depths[tag]:
                stack[-1].children.append(Node(tag))
            else:
                close({tag}, {"table"} - {tag} if tag in _TABLE else _SCOPE - {tag})
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            close({"head"}, set())
        if tag in ENDS:
            ended, within = ENDS[tag]
            while close(ended, within):
                pass
        elif tag in BLOCK:
            close({"p"}, _SCOPE)
        if tag == "html":
            continue
        node = Node(tag, attributes.rstrip("/ "))
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>]|\Z)[^>]*>?", re.I).search(html, at)
            raw = html[at: end.start() if end else len(html)]
            node.children.append(unescape(raw) if tag == "textarea" else raw)
            at = end.end() if end else len(html)
        elif tag not in VOID and not attributes.endswith("/"):
            depths[tag].append(len(stack))
            stack.append(node)
    if at < len(html):
        add_text(unescape(html[at:]))
    return root


class Lines:
    """Text under way: collapsed white space, line breaks and the gaps between blocks."""

    def __init__(self):
        self.done: list[str] = []
        self.line: list[str] = []
        self.mark = ""
        self._gap = self._spaced = False

    def text(self, text: str, keep: bool = False) -> None:
        if keep:
            first, *rest = text.split("\n")
            self._add(first)
            for line in rest:
                self.end_line(True)
                self._add(line)
            return
        words = " ".join(text.split())
        if text[:1].isspace() and self.line:
            self._spaced = True
        if words:
            self._add((" " if self._spaced and self.line else "") + words)
            self._spaced = text[-1:].isspace()

    def _add(self, text: str) -> None:
        if text:
            if self._gap and self.done:
                self.done.append("")
            self._gap = False
            if not self.line and self.mark:
                self.line.append(self.mark)
                self.mark = ""
            self.line.append(text)

    def end_line(self, empty: bool = False) -> None:
        if self.line or empty:
            self.done.append("".join(self.line).rstrip())
        self.line, self._spaced = [], False

    def gap(self) -> None:
        self.end_line()
        self._gap = True

    def lines(self) -> list[str]:
        self.end_line()
        return self.done


class Table:
    """The cells of a table as (column, column after it, lines), row by row."""

    def __init__(self):
        self.rows: list[list[tuple[int, int, list[str]]]] = []
        self._below: dict[int, tuple[int, int]] = {}  # first column of a cell -> column after it, row after it

    def add(self, cell: list[str], columns: int = 1, rows: int = 1) -> None:
        """Puts a cell in the row's next column that no cell from above reaches into."""
        if not self.rows:
            self.rows.append([])
        row, n = self.rows[-1], len(self.rows)
        at = row[-1][1] if row else 0
        while at in self._below and self._below[at][1] > n:
            at = self._below[at][0]
        row.append((at, at + columns, cell))
        if rows != 1 and len(self._below) < 1000:  # an entry for each column at most
            self._below[at] = (at + columns, n + rows if rows else 1 << 30)

    def caption(self, cell: list[str]) -> None:
        self.rows += [[(0, 1 << 30, cell)], []]

    def _starts(self) -> dict[int, int]:
        """Where each column starts: right of all that ends before it."""
        widths: dict[tuple[int, int], int] = {}
        for row in self.rows:
            for at, end, cell in row:
                widest = max((len(line) for line in cell if len(line) <= WIDEST), default=0)
                widths[at, end] = max(widths.get((at, end), 0), widest)
        ending = sorted(widths, key=lambda span: span[1])
        starts: dict[int, int] = {}
        done = right = 0
        for column in sorted({at for at, _ in widths}):
            while done < len(ending) and ending[done][1] <= column:
                right = max(right, starts[ending[done][0]] + widths[ending[done]] + 2)
                done += 1
            starts[column] = right
        return starts

    def lines(self) -> list[str]:
        starts = self._starts()
        letters = sum(len(line) - line.count(" ") for row in self.rows for *_, cell in row for line in cell)
        room = 10 * letters + 4000
        found = []
        for row in self.rows:
            height = max((len(cell) for *_, cell in row), default=0)
            room -= height * (starts[row[-1][0]] + len(row)) if row else 0
            if room < 0:
                return [line for row in self.rows for *_, cell in row for line in cell]
            for n in range(height):
                parts, length = [], 0
                for at, _, cell in row:
                    if n < len(cell) and cell[n]:
                        gap = max(starts[at] - length, 2 if length else 0)
                        parts += [" " * gap, cell[n]]
                        length += gap + len(cell[n])
                found.append("".join(parts).rstrip())
        return found


def visible_text(html: str | None) -> str:
    """What the page shows, as lines of text; empty for null."""
    out = [Lines()]
    tables: list[Table | None] = []  # None: written cell by cell
    lists: list[int | None] = []
    shown = [True]
    kept = 0
    todo: list[tuple[Node | str, bool]] = [(parse_html(html or ""), False)]
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            if shown[-1]:
                out[-1].text(node, kept > 0)
            continue
        tag = node.tag
        cell = tag in _CELL and bool(tables)
        if not leaving:
            if node.hidden():
                continue
            if tag == "br":
                out[-1].end_line(True)
                continue
            if tag == "input":
                if node.visible(shown[-1]) and (node.get("type") or "text").lower() in ("submit", "button", "reset", "text") and node.get("value"):
                    out[-1].text(f" {node.get('value')} ")
                continue
            shown.append(node.visible(shown[-1]))
            if cell and tables[-1]:
                out.append(Lines())
            elif cell:
                out[-1].end_line()
            elif tag in BLOCK:
                out[-1].gap() if tag in APART and not (lists and tag in ("ul", "ol")) else out[-1].end_line()
            if tag == "table":
                tables.append(Table() if len(tables) < DEEPEST else None)
            elif tag == "tr" and tables and tables[-1]:
                tables[-1].rows.append([])
            elif tag in ("ul", "ol", "menu"):
                lists.append(1 if tag == "ol" else None)
            elif tag == "li":
                number = lists[-1] if lists else None
                out[-1].mark = "  " * max(len(lists) - 1, 0) + ("- " if number is None else f"{number}. ")
                if number is not None:
                    lists[-1] = number + 1
            elif tag in ("pre", "textarea"):
                kept += 1
            todo.append((node, True))
            todo.extend((child, False) for child in reversed(node.children))
            continue
        shown.pop()
        if cell and tables[-1]:
            lines = out.pop().lines()
            if tag == "caption":
                tables[-1].caption(lines)
            else:
                tables[-1].add(lines, max(node.span("colspan", 1000), 1), node.span("rowspan", 65534))
        elif cell:
            out[-1].end_line()
        elif tag == "table":
            table = tables.pop()
            for line in table.lines() if table else ():
                out[-1].text(line, True)
                out[-1].end_line()
        elif tag in ("ul", "ol", "menu"):
            lists.pop()
        elif tag == "li":
            out[-1].mark = ""
        elif tag in ("pre", "textarea"):
            kept -= 1
        if tag in BLOCK:
            out[-1].gap() if tag in APART and not (lists and tag in ("ul", "ol")) else out[-1].end_line()
    return "\n".join(out[0].lines()).strip("\n")


def page_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Per page its id and ``text``; null and empty pages have an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(visible_text, part.column(1).to_pylist()), pa.string())], ["id", "text"])

    return (pages.select(F.col(id_col).cast("long").alias("id"), F.col(html_col).alias("html"))
            .mapInArrow(run, "id long, text string").withColumnRenamed("id", id_col))
