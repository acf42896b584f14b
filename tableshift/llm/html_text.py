"""Visible text of web pages, laid out as a browser would show it.

The parser's tags build a tree: a tag closes the elements that it ends by
implication, such as an open ``<p>`` before a ``<div>``. An element is laid out
when it closes, from the lines of its children, so nesting of any depth needs no
recursion. Hidden elements give nothing.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableshift.llm.tables import column, free_name, read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head title script style template noscript iframe object audio video canvas svg datalist".split())
# Blocks start on a line of their own; spaced ones also have a blank line around them.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = SPACED | set(
    "html body div section article aside header footer main nav form fieldset address center details "
    "summary dialog li dt dd tr td th thead tbody tfoot caption figcaption legend option".split()
)
# What a start tag closes by implication, and the elements that an implied end never crosses.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"},
    "thead": {"thead", "tbody", "tfoot"}, "tbody": {"thead", "tbody", "tfoot"}, "tfoot": {"thead", "tbody", "tfoot"},
    "body": {"head"},
}
# What may stand in a head; any other tag or text ends it.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
BARRIERS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}
INVISIBLE = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
SPACES = re.compile(r"[ \t\n\r\f]+")
WIDEST_PADDING = 60  # wider cells push the rest of their row instead of widening every row
MOST_COLUMNS = 1000  # the limit that browsers set for one cell's span


class _Element:
    __slots__ = ("tag", "hidden", "pre", "lines", "run", "lead", "gap", "rows", "number", "span")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: _Element | None):
        self.tag = tag
        self.hidden = bool(parent and parent.hidden) or tag in HIDDEN or "hidden" in attrs or bool(
            INVISIBLE.search(attrs.get("style") or "")
        )
        self.pre = tag in ("pre", "textarea") or bool(parent and parent.pre)
        self.lines: list[str] = []  # finished lines
        self.run: list[str] = []  # text of the line being written
        self.lead = False  # a blank line is due before the first line
        self.gap = False  # and before the next one
        self.rows: list[list[tuple[list[str], int]]] = []  # a table's rows, or a row's cells in the last one
        start = attrs.get("start") or ""
        self.number = int(start) if tag == "ol" and re.fullmatch(r"-?[0-9]{1,9}", start) else 1
        span = attrs.get("colspan") or ""
        self.span = min(int(span), MOST_COLUMNS) or 1 if re.fullmatch(r"[0-9]{1,9}", span) else 1

    def end_line(self) -> None:
        text = "".join(self.run)
        self.run = []
        new = text.split("\n") if self.pre else [SPACES.sub(" ", x).strip(" ") for x in text.split("\v")]
        if len(new) > 1 and not new[-1]:
            new.pop()  # a break at the end of a block shows nothing
        if any(new):
            self.add([x.rstrip() for x in new])

    def add(self, lines: list[str], before: bool = False, after: bool = False) -> None:
        """Append finished lines; ``before`` and ``after`` ask for a blank line there."""
        if not lines:
            return
        if not self.lines:
            self.lines, self.lead = lines, before
        else:
            self.lines += [""] * (before or self.gap) + lines
        self.gap = after


class _Layout(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("html", {}, None)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_last()
        if tag in BLOCKS:
            self.imply({"p"}, {"table", "td", "th", "caption", "button"})
        if tag in ENDS:
            self.imply(ENDS[tag], BARRIERS.get(tag, {"table"}))
        here = self.open[-1]
        if tag == "br":
            here.run.append("\n" if here.pre else "\v")
        elif tag == "hr":
            here.end_line()
            here.gap = True
        elif tag not in VOID:
            if tag in BLOCKS:
                here.end_line()
            self.open.append(_Element(tag, dict(attrs), here))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # the slash means nothing on HTML's own elements
            self.close_last()

    def handle_endtag(self, tag: str) -> None:
        self.imply({tag}, {"table"} if tag not in ("table", "html", "body") else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and SPACES.sub("", data):
            self.close_last()
        here = self.open[-1]
        if not here.hidden:
            here.run.append(data if here.pre else data.replace("\v", " "))

    def imply(self, tags: set[str], barriers: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all inside it, unless a barrier lies between."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.open[at].tag
            if tag in tags:
                while len(self.open) > at:
                    self.close_last()
                return
            if tag in barriers:
                return

    def close_last(self) -> None:
        child, parent = self.open.pop(), self.open[-1]
        if child.hidden:
            return
        if child.tag not in BLOCKS:
            if not child.lines:
                parent.run += child.run
                return
            child.end_line()
        child.end_line()
        lines = child.lines
        if child.tag in ("td", "th") and parent.tag == "tr":
            parent.rows = parent.rows or [[]]
            parent.rows[0].append((lines, child.span))
            return
        if child.tag in ("tr", "thead", "tbody", "tfoot") and parent.tag in ("table", "thead", "tbody", "tfoot"):
            parent.rows += child.rows
            parent.add(lines)
            return
        if child.rows:
            child.add(_aligned(child.rows))
            lines = child.lines
        if child.tag == "li":
            mark = f"{parent.number}. " if parent.tag == "ol" else "- "
            parent.number += 1
            lines = [(mark if i == 0 else " " * len(mark)) + x if x or i == 0 else x for i, x in enumerate(lines)]
        elif child.tag in ("dd", "blockquote"):
            lines = ["  " + x if x else x for x in lines]
        parent.end_line()
        spaced = child.tag in SPACED
        if child.tag in ("ul", "ol") and parent.tag == "li":
            parent.add(lines)
        else:
            parent.add(lines, spaced or child.lead, spaced or child.gap)


def _aligned(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    """Rows of ``(lines, span)`` cells as text lines, each column starting at the same place."""
    widths: dict[int, int] = {}
    for row in rows:
        at = 0
        for lines, span in row:
            if span == 1:
                widths[at] = max(widths.get(at, 0), min(WIDEST_PADDING, max(map(len, lines), default=0)))
            at += span
    out = []
    for row in rows:
        for i in range(max((len(lines) for lines, _ in row), default=0)):
            text, at = "", 0
            for lines, span in row:
                width = sum(widths.get(c, 0) for c in range(at, at + span)) + 2 * (span - 1)
                text += (lines[i] if i < len(lines) else "").ljust(width) + "  "
                at += span
            out.append(text.rstrip())
    return out


def visible_text(html: str) -> str:
    """The text of ``html`` that a reader sees, blocks on lines of their own."""
    page = _Layout()
    page.feed(html)
    page.close()
    while len(page.open) > 1:
        page.close_last()
    page.open[0].end_line()
    return "\n".join(page.open[0].lines)


@F.pandas_udf(T.StringType())
def _render(pages: pd.Series) -> pd.Series:
    return pages.map(lambda html: visible_text(html) if html else html)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with its visible text in place of the HTML.

    Paragraphs, headings, lists and tables have a blank line around them; list
    items have a dash or their number; table columns are aligned. Text that is
    not shown (scripts, styles, the head, ``hidden`` elements and those that a
    ``style`` attribute hides) is left out. NULL stays NULL, and a page without
    text gives an empty string. If another column is named ``text_col``, an
    underscore is appended to the new name.
    """
    rest = pages.drop(html_col)
    return pages.withColumn(free_name(rest, text_col), _render(column(pages, html_col))).select(
        *[f"`{c}`" for c in rest.columns], free_name(rest, text_col)
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visible text of all ``pages``."""
    return extract_text(read_table(spark, source_dir, "pages"))
