"""HTML text extraction.

``html_to_text`` parses markup with Python's standard ``html.parser`` inside an
Arrow-batched pandas UDF: one small parser per value, no data leaves the
executor.  Table rows (``html_table_rows``) and the text of a tagged element
(``html_value``) are found JVM-side with regular expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Elements that start a new block of text; their boundaries become one space.
BLOCK_TAGS = {
    "address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav",
    "ol", "p", "pre", "section", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
SKIPPED_TAGS = {"script", "style"}


class _TextCollector(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in SKIPPED_TAGS:
            self.skip += 1
        elif tag in BLOCK_TAGS:
            self.parts.append(" ")

    def handle_startendtag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.parts.append(" ")

    def handle_endtag(self, tag):
        if tag in SKIPPED_TAGS:
            self.skip = max(0, self.skip - 1)
        elif tag in BLOCK_TAGS:
            self.parts.append(" ")

    def handle_data(self, data):
        if not self.skip:
            self.parts.append(data)


def text_of(markup: str | None) -> str | None:
    """Visible text of an HTML fragment: scripts and styles dropped, entities decoded, spaces collapsed."""
    if markup is None:
        return None
    parser = _TextCollector()
    parser.feed(markup)
    parser.close()
    return " ".join("".join(parser.parts).split())


def _texts(values: pd.Series) -> pd.Series:
    return values.map(lambda v: text_of(v) if isinstance(v, str) else None)


_UDF = None


def html_to_text(col: str | Column) -> Column:
    """Column version of :func:`text_of`, run in Arrow batches on the executors."""
    global _UDF
    if _UDF is None:
        _UDF = pandas_udf(_texts, "string")
    return _UDF(F.col(col) if isinstance(col, str) else col)


def html_table_rows(col: str | Column, cells: int) -> Column:
    """Array of rows (each an array of cell texts) for <tr> rows with exactly ``cells`` <td> cells.

    Header rows (<th>) give nothing; tags inside cells are removed and cells trimmed.
    """
    c = F.col(col) if isinstance(col, str) else col
    rows = F.regexp_extract_all(c, F.lit(r"(?is)<tr[^>]*>(.*?)</tr>"), 1)
    as_cells = F.transform(rows, lambda r: F.transform(
        F.regexp_extract_all(r, F.lit(r"(?is)<td[^>]*>(.*?)</td>"), 1),
        lambda cell: F.trim(F.regexp_replace(cell, r"(?s)<[^>]*>", ""))))
    return F.filter(as_cells, lambda r: F.size(r) == cells)


_ATTRIBUTE = r"""[\s/]++[^\s"'>/=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++))?+"""


def html_value(col: str | Column, attribute: str, value: str) -> Column:
    """Text at the start of the first element that has ``attribute`` set to ``value``; NULL without one.

    Other attributes, their order, quotes and line breaks inside the tag don't matter, nor does what
    stands in comments or in the values of other attributes.  A tag may have 200 attributes on either side.
    """
    c = F.col(col) if isinstance(col, str) else col
    exact = rf"\Q{value}\E"
    wanted = rf"""[\s/]++(?i:\Q{attribute}\E)\s*+=\s*+(?:"{exact}"|'{exact}'|{exact}(?=[\s/>]))"""
    tag = rf"<[A-Za-z][^\s>/]*+(?:{_ATTRIBUTE}){{0,200}}?{wanted}(?:{_ATTRIBUTE}){{0,200}}+[\s/]*+>([^<]*+)"
    shown = F.regexp_replace(c, r"(?s)<!--.*?-->", "")
    return F.when(F.regexp_like(shown, F.lit(tag)), F.trim(F.regexp_extract(shown, tag, 1), F.lit(" \t\r\n\f")))
