"""Stored index pages: the links they list, as a download manifest.

HTML needs a real tokenizer (comments, script text, character references),
so each page is tokenised by Python's standard HTML parser inside an
Arrow-batched map; the result is ordinary rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

LINKS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("href", T.StringType()),
])


class _AnchorCollector(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        for name, value in attrs:
            if name == "href":
                if value is not None:
                    self.hrefs.append(value)
                return

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)


def anchor_hrefs(html: str | None) -> list[str]:
    """href values of anchors in document order, character references decoded."""
    if not html:
        return []
    parser = _AnchorCollector()
    parser.feed(html)
    parser.close()
    return parser.hrefs


def _link_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        ids, positions, hrefs = [], [], []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for i, href in enumerate(anchor_hrefs(html), start=1):
                ids.append(int(page_id))
                positions.append(i)
                hrefs.append(href)
        yield pd.DataFrame({"page_id": pd.Series(ids, dtype="int64"), "position": pd.Series(positions, dtype="int32"),
                            "href": pd.Series(hrefs, dtype="object")})


def page_links(pages: DataFrame) -> DataFrame:
    """``(page_id, position, href)`` for every anchor with an href, 1-based position per page."""
    return pages.select("page_id", "html").mapInPandas(_link_batches, LINKS)
