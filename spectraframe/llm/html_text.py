"""The visible text of web pages, laid out as a reader sees it.

The page's tags are built into open elements with the end tags that HTML implies.
Elements that are not shown are skipped.  Blocks start new lines, paragraphs and
headings stand apart, list items get their marks and indents, and the cells of a
table are aligned in columns.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style head title template noscript iframe object datalist desc defs metadata symbol".split())
#: What a head can hold; anything else ends it, as its own end tag and the body's start tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes script style template".split())
#: Blank lines around an element: 1 sets it on lines of its own, 2 adds an empty line.
BLOCKS = dict.fromkeys(
    "html body div section article header footer nav main aside form fieldset address li dt dd tr legend option figcaption details summary".split(), 1
) | dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split(), 2)
#: A new block ends an open paragraph, but not one around these.
HOLDERS = frozenset(BLOCKS) - {"p"} | {"td", "th", "caption"}
#: Start tags that end an open element, and the elements where the search for it stops.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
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
WIDEST = 60  # signs up to which a cell widens its column
MOST_PADDING = 8  # how many times longer than its text an aligned table may be
_not_shown = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I).search
_line_starts = re.compile(r"(?<=\n)(?=[^\n])")
_spaces = re.compile(r"[ \t\n\r\f]+")


class _Flow:
    """Text that is laid out line by line."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0  # line ends due before the next text
        self.space = False

    def gap(self, lines: int) -> None:
        self.breaks, self.space = max(self.breaks, lines), False

    def write(self, text: str, keep_spaces: bool = False) -> None:
        if not keep_spaces:
            text = _spaces.sub(" ", text)
            if text.startswith(" "):
                self.space, text = True, text[1:]
            trailing = text.endswith(" ")
            text = text.rstrip(" ")
        if not text:
            return
        if self.parts:
            self.parts.append("\n" * self.breaks if self.breaks else " " if self.space else "")
        self.parts.append(text)
        self.breaks, self.space = 0, not keep_spaces and trailing

    def text(self) -> str:
        return "".join(self.parts)


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.flow = _Flow()
        # Open elements: tag, whether it is hidden, the flow around it, and its rows, cells, spans or item count.
        self.open: list[tuple[str, bool, _Flow, list]] = []
        self.hidden = self.preformatted = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in IMPLIED_ENDS:
            self._end_within(*IMPLIED_ENDS[tag])
        elif tag in BLOCKS:
            self._end_within({"p"}, HOLDERS)
        if tag == "br":
            self.flow.gap(self.flow.breaks + 1)
        elif tag == "hr":
            self.flow.gap(2)
        elif tag == "img" and not self.hidden:
            self.flow.write(dict(attrs).get("alt") or "")
        if tag in VOID:
            return
        values = dict(attrs)
        hidden = tag in HIDDEN or "hidden" in values or bool(_not_shown(values.get("style") or ""))
        spans = [_span(values.get("colspan"), 1_000), _span(values.get("rowspan"), 65_534)] if tag in ("td", "th") else []
        self.open.append((tag, hidden, self.flow, spans))
        self.hidden += hidden
        self.preformatted += tag == "pre"
        if tag in BLOCKS:
            self.flow.gap(self._lines_around(tag))
        if tag in ("li", "td", "th", "table", "caption"):
            self.flow = _Flow()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        stop = {"td", "th", "table"} if tag not in ("table", "tr", "tbody", "thead", "tfoot", "td", "th") else {"table"}
        self._end_within({tag}, stop - {tag})

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._end_head()
        if not self.hidden:
            self.flow.write(data, keep_spaces=self.preformatted > 0)

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._close()

    def _end_within(self, tags: set[str], stops: set[str]) -> None:
        """Close the innermost open element of ``tags``, if none of ``stops`` is inside which it lies."""
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in tags:
                while len(self.open) > depth:
                    self._close()
                return
            if self.open[depth][0] in stops:
                return

    def _nearest(self, *tags: str) -> tuple[str, bool, _Flow, list] | None:
        return next((x for x in reversed(self.open) if x[0] in tags), None)

    def _close(self) -> None:
        tag, hidden, around, rows = self.open.pop()
        self.hidden -= hidden
        self.preformatted -= tag == "pre"
        if around is not self.flow:
            text, self.flow = self.flow.text(), around
            if tag == "li":
                home = self._nearest("ul", "ol")
                if home:
                    home[3].append(None)
                mark = f"{len(home[3])}. " if home and home[0] == "ol" else "- "
                if text:
                    around.write(mark + _line_starts.sub(" " * len(mark), text), keep_spaces=True)
            elif tag in ("td", "th"):
                row = self._nearest("tr", "table")
                if row and row[0] == "table":  # a cell without a row
                    row[3].append([(text, *rows)])
                elif row:
                    row[3].append((text, *rows))
                else:
                    around.write(text, keep_spaces=True)
            else:  # a table or its caption
                grid = _aligned(rows)
                around.write("\n".join(x for x in (text, grid) if x), keep_spaces=True)
        elif tag == "tr":
            if table := self._nearest("table"):
                table[3].append(rows)
            else:
                self.flow.write(_aligned([rows]), keep_spaces=True)
        if tag in BLOCKS:
            self.flow.gap(self._lines_around(tag))

    def _lines_around(self, tag: str) -> int:
        """Lists inside list items follow without an empty line."""
        return 1 if tag in ("ul", "ol") and self._nearest("li") else BLOCKS[tag]

    def finish(self) -> str:
        self.close()
        while self.open:
            self._close()
        return self.flow.text()


def _span(value: str | None, most: int) -> int:
    """How many columns or rows a cell takes; 0 means all that follow."""
    number = int(value) if value and value.strip().isdecimal() and len(value) < 9 else 1
    return min(number or most, most)


def _placed(rows: list[list[tuple[str, int, int]]]) -> list[dict[int, list[str]]]:
    """The lines of each row's cells by column, after the cells that reach into the row from above or before."""
    taken, placed = {}, []
    for row in rows:
        column, cells = 0, {}
        for text, wide, high in row:
            while taken.get(column):
                column += 1
            cells[column] = text.split("\n")
            taken.update(dict.fromkeys(range(column, column + wide), high))
            column += wide
        taken = {column: left - 1 for column, left in taken.items() if left > 1}
        placed.append(cells)
    # Columns in which no cell starts take no room.
    numbers = {column: i for i, column in enumerate(sorted({column for cells in placed for column in cells}))}
    return [{numbers[column]: lines for column, lines in cells.items()} for cells in placed]


def _aligned(rows: list[list[tuple[str, int, int]]]) -> str:
    """Rows of cells (text, columns and rows they take) as lines whose columns start at the same place.

    Cells of several lines keep them.  A cell wider than ``WIDEST`` pushes the rest of its own
    line only, and a table that would be mostly padding is written without any.
    """
    placed = _placed(rows)
    widths = [0] * (max((max(cells, default=-1) for cells in placed), default=-1) + 1)
    for cells in placed:
        for i, lines in cells.items():
            widths[i] = max(widths[i], *(len(line) for line in lines if len(line) <= WIDEST), 0)
    heights = [max(map(len, cells.values()), default=0) for cells in placed]
    length = sum(len(text) for row in rows for text, _, _ in row)
    if sum(heights) * (sum(widths) + 2 * len(widths)) > MOST_PADDING * (length + 1_000):
        return "\n".join(filter(None, ("  ".join(text for text, _, _ in row if text) for row in rows)))
    written = []
    for cells, height in zip(placed, heights):
        for k in range(height):
            line = [(cells[i][k] if i in cells and k < len(cells[i]) else "").ljust(width) for i, width in enumerate(widths)]
            written.append("  ".join(line).rstrip())
    return "\n".join(line for line in written if line)


def render_html(html: str) -> str:
    """The visible text of one page."""
    page = _Page()
    page.feed(html)
    return page.finish()


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the visible text of each whole page; null or empty pages give an empty text.

    Broken markup is read as far as it goes.  An input column named as ``text`` is
    replaced, all others stay, and so do repeated rows.  An empty table gives an empty table.
    """

    @F.arrow_udf("string")
    def render(values: pa.Array) -> pa.Array:
        return pa.array([render_html(value.as_py() or "") for value in values], pa.string())

    return pages.withColumn(text, render(F.col(html)))
