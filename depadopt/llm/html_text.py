"""Text of HTML pages as a reader sees it: visible text with paragraphs, lists and tables laid out.

Tags open and close elements on a stack, with the end tags that HTML lets
authors leave out. An element's lines are laid out when it closes and handed to
the element around it, so nesting of any depth needs no recursion.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depadopt.storage import table_path

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|[^<]+|<", re.DOTALL)
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)
STYLE = re.compile(r"\bstyle\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
HIDDEN_ATTRIBUTE = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.IGNORECASE)
QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
BREAK = "\0"
WIDEST_COLUMN = 40
#: Lists nested deeper than this keep their text and marks but are not indented further.
DEEPEST_INDENT = 20

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
INVISIBLE = frozenset("head script style template title noscript iframe object audio video canvas datalist noembed noframes".split())
IN_HEAD = frozenset("title meta link style script base noscript template head".split())
#: Blocks set off by an empty line, and blocks that only begin a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = SPACED | frozenset(
    "html body div section article aside header footer nav main address li dt dd tr td th thead tbody tfoot caption "
    "form fieldset legend details summary figcaption option center".split())
INDENTED = frozenset(("li", "dd"))
#: Open elements that a start tag closes, and the element beyond which it does not reach.
CELL, ROW = frozenset(("td", "th")), frozenset(("td", "th", "tr"))
PART = ROW | {"thead", "tbody", "tfoot", "caption"}
IMPLIED_ENDS = {
    "li": (frozenset(("li",)), ("ul", "ol")), "dt": (frozenset(("dt", "dd")), ("dl",)), "dd": (frozenset(("dt", "dd")), ("dl",)),
    "td": (CELL, ("table", "tr")), "th": (CELL, ("table", "tr")), "tr": (ROW, ("table",)), "option": (frozenset(("option",)), ("select",)),
    "thead": (PART, ("table",)), "tbody": (PART, ("table",)), "tfoot": (PART, ("table",)),
}


class Box:
    """Laid-out lines of an open block and the running text behind them."""

    def __init__(self, tag: str, preformatted: bool) -> None:
        self.tag, self.preformatted = tag, preformatted
        self.lines: list[str] = []
        self.text: list[str] = []
        self.rows: list[list[str]] = []
        self.items = 0

    def flush(self) -> None:
        if self.text:
            text = "".join(self.text)
            self.text = []
            if self.preformatted:
                self.lines += text.replace(BREAK, "\n").strip("\n").split("\n")
            elif text.strip(BREAK + " \t\n\r\f"):
                self.lines += [" ".join(part.split()) for part in text.strip(BREAK + " \t\n\r\f").split(BREAK)]

    def add(self, lines: list[str], spaced: bool) -> None:
        self.flush()
        if lines:
            if spaced and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines += lines
            if spaced:
                self.lines.append("")


def table_lines(rows: list[list[str]]) -> list[str]:
    """Rows with the cells of each column aligned; a very wide cell does not widen its column."""
    widths = [0] * max(map(len, rows), default=0)
    for row in rows:
        for i, cell in enumerate(row):
            if len(cell) <= WIDEST_COLUMN:
                widths[i] = max(widths[i], len(cell))
    return ["  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip() for row in rows if any(row)]


class Layout:
    """Builds the element stack of one page and lays out its visible text."""

    def __init__(self) -> None:
        self.page = Box("", False)
        #: Open elements: tag, whether it is invisible, and the box its text goes to.
        self.stack: list[tuple[str, bool, Box]] = [("", False, self.page)]
        #: How many open elements indent their lines.
        self.indents = 0

    def close(self) -> None:
        """Close the innermost element and hand its lines to the block around it."""
        tag, hidden, box = self.stack.pop()
        self.indents -= tag in INDENTED
        outer = self.stack[-1][2]
        if hidden or box is outer:
            return
        box.flush()
        while box.lines and not box.lines[-1]:
            box.lines.pop()
        lines = box.lines
        row = next((b for t, _, b in reversed(self.stack) if t in ("tr", "table")), None) if tag in CELL else None
        if row is not None:  # a cell outside any table is a block like others
            if not row.rows or row.tag == "table":
                row.rows.append([])
            row.rows[-1].append(" ".join(filter(None, lines)))
            return
        if tag == "tr":
            table = next((b for t, _, b in reversed(self.stack) if t == "table"), None)
            if table is not None:
                table.rows += box.rows
                table.lines += lines
                return
            lines = lines + table_lines(box.rows)
        elif tag == "table":
            lines = lines + table_lines(box.rows)
        elif tag == "li" and lines:
            lists = next((b for t, _, b in reversed(self.stack) if t in ("ul", "ol")), outer)
            lists.items += 1
            mark = f"{lists.items}. " if lists.tag == "ol" else "- "
            indent = " " * len(mark) if self.indents < DEEPEST_INDENT else ""
            lines = [mark + lines[0], *([indent + line if line else "" for line in lines[1:]] if indent else lines[1:])]
        elif tag == "dd" and self.indents < DEEPEST_INDENT:
            lines = ["  " + line if line else "" for line in lines]
        nested = tag in ("ul", "ol") and any(t == "li" for t, _, _ in self.stack)
        outer.add(lines, tag in SPACED and not nested)

    def close_through(self, tags: frozenset[str], barriers: tuple[str, ...]) -> None:
        """Close up to the outermost open element of ``tags`` that is inside the nearest barrier."""
        depth = 0
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] in barriers:
                break
            if self.stack[i][0] in tags:
                depth = i
        while depth and len(self.stack) > depth:
            self.close()

    def start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD and self.stack[-1][0] == "head":
            self.close()
        if tag in BLOCKS and tag not in ("html", "body"):
            self.close_through(frozenset(("p",)), ("table", "td", "th", "li", "div", "button"))
        if tag in IMPLIED_ENDS:
            self.close_through(*IMPLIED_ENDS[tag])
        _, hidden, box = self.stack[-1]
        if tag in VOID:
            if not hidden and tag in ("br", "hr"):
                box.text.append(BREAK)
            return
        if not hidden:
            hidden = tag in INVISIBLE or bool(attributes) and (
                bool(HIDDEN_ATTRIBUTE.search(QUOTED.sub("", attributes)))
                or any(INVISIBLE_STYLE.search(m[1]) for m in STYLE.finditer(attributes)))
            if tag in BLOCKS and not hidden:
                box.flush()
                box = Box(tag, box.preformatted or tag == "pre")
        self.stack.append((tag, hidden, box))
        self.indents += tag in INDENTED

    def end(self, tag: str) -> None:
        barriers = () if tag in ("table", "body", "html") else ("table",) if tag not in ("td", "th") else ("tr",)
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                while len(self.stack) > i:
                    self.close()
                return
            if self.stack[i][0] in barriers:
                return


def page_text(source: str | None) -> str:
    """All visible text of a page; empty for NULL and for pages without any."""
    source = (source or "").replace(BREAK, "�")
    layout, at = Layout(), 0
    while at < len(source):
        token = TOKEN.match(source, at)
        at = token.end()
        tag = token[2]
        if tag is None:
            text = token[0]
            if text[0] != "<" or len(text) == 1:
                _, hidden, box = layout.stack[-1]
                if not hidden:
                    box.text.append(html.unescape(text))
            continue
        tag = tag.lower()
        if token[1]:
            layout.end(tag)
            continue
        layout.start(tag, token[3])
        if tag in RAW:
            found = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(source, at)
            stop = found.start() if found else len(source)
            if tag in ("textarea", "xmp") and not layout.stack[-1][1]:
                layout.stack[-1][2].text.append(html.unescape(source[at:stop]))
            at = stop
    while len(layout.stack) > 1:
        layout.close()
    layout.page.flush()
    return "\n".join(layout.page.lines).strip("\n")


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the visible text of every whole ``html`` in ``text``, which is replaced if present.

    NULL pages and those without visible text give an empty one; other columns pass through.
    """
    return pages.withColumn("text", F.arrow_udf(
        lambda sources: pa.array([page_text(s.as_py()) for s in sources], pa.string()), "string")("html"))


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "html")
    return extract_text(pages).select("page_id", "text", F.length("text").alias("n_chars"))
