"""Court listing pages: HTML tables of district courts scraped from a wiki.

The listing is one page, so the parse is small; it still runs inside a Spark
task (``mapInPandas``) because HTML needs a real tokenizer (nested tags,
entities, unclosed cells) and only the standard library's is available.
Everything after the raw cell texts (stripping, the state-name rule) is done
with Spark column expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens.functions.tasks import ship_with_tasks
from courtlens.functions.text import state_from_court, strip_unicode

LISTING_URL = "https://wiki.example.org/wiki/List_of_federal_district_courts"
TABLE_CLASS = "wikitable sortable"

RAW_ROWS_SCHEMA = "row_pos int, cells array<string>"
COURTS_RAW_SCHEMA = (
    "row_pos int, court_name string, citation string, appeals string, "
    "established_raw string, num_judges_raw string, derived_state string"
)


class _TableRows(HTMLParser):
    """Collects the ``td`` texts of every ``tr`` of the first matching table.

    A cell's text is all text inside it, nested tags included; entities are
    decoded by the parser. A new cell or row closes an open one of the same
    table, as HTML does for omitted end tags. Rows of a table inside a cell
    count as rows too, and its cells also as cells of the row around it.
    """

    def __init__(self, table_class: str):
        super().__init__(convert_charrefs=True)
        self.table_class = table_class
        self.done = False
        self.rows: list[list[list[str]]] = []
        # Open tables, rows and cells from the outside in, with what they hold.
        self.open: list[tuple[str, list]] = []

    def _close(self, *tags: str):
        """Close the innermost open element named in ``tags``, within the current table."""
        for at in reversed(range(len(self.open))):
            tag = self.open[at][0]
            if tag in tags:
                del self.open[at:]
            if tag in tags or tag == "table":
                return

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table" and (self.open or dict(attrs).get("class") == self.table_class):
            self.open.append((tag, []))
        elif tag == "tr" and self.open:
            self._close("tr")
            self.rows.append([])
            self.open.append((tag, self.rows[-1]))
        elif tag in ("td", "th") and self.open:
            self._close("td", "th")
            text: list[str] = []
            for outer, cells in self.open:
                if outer == "tr" and tag == "td":
                    cells.append(text)
            self.open.append((tag, text))

    def handle_endtag(self, tag):
        if self.open and tag in ("table", "tr", "td", "th"):
            self._close(tag)
            self.done = not self.open

    def handle_data(self, data):
        for tag, text in self.open:
            if tag == "td":
                text.append(data)


def table_rows(html: str | None, table_class: str = TABLE_CLASS) -> list[list[str]]:
    """Raw cell texts of each row of the first table with exactly ``table_class``."""
    if html is None:
        return []
    parser = _TableRows(table_class)
    parser.feed(html)
    parser.close()
    return [["".join(text) for text in row] for row in parser.rows]


def _rows_of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out_pos, out_cells = [], []
        for html in pdf["html"]:
            rows = table_rows(html)
            for pos, cells in enumerate(rows[1:], start=1):
                out_pos.append(pos)
                out_cells.append(cells)
        yield pd.DataFrame({"row_pos": pd.Series(out_pos, dtype="int32"), "cells": out_cells})


def listing_page(court_pages: DataFrame, url: str = LISTING_URL) -> DataFrame:
    """The earliest fetch of the listing URL (ties: lower page_id)."""
    return (
        court_pages.where(F.col("url") == F.lit(url))
        .orderBy(F.col("fetched_at").asc_nulls_last(), F.col("page_id").asc_nulls_last())
        .limit(1)
        .select("html")
    )


def extract_courts(court_pages: DataFrame, url: str = LISTING_URL) -> DataFrame:
    """One raw row per listed court with the state name derived from its name."""
    raw = listing_page(court_pages, url).mapInPandas(_rows_of_pages, RAW_ROWS_SCHEMA)
    def cell(i: int):
        return strip_unicode(F.try_element_at(F.col("cells"), F.lit(i)))

    named = raw.select(
        "row_pos",
        cell(1).alias("court_name"),
        cell(2).alias("citation"),
        cell(3).alias("appeals"),
        cell(4).alias("established_raw"),
        cell(5).alias("num_judges_raw"),
    )
    return named.withColumn("derived_state", state_from_court(F.col("court_name")))


ship_with_tasks(__name__)
