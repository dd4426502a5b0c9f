"""Items of resource lists on fetched portal pages.

HTML is parsed with the standard library parser inside ``mapInPandas``, one
page at a time; pages are independent rows, so the work spreads over tasks
with the table.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship this module's code with each task, so Python workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESOURCE_LIST_CLASS = "resource-list"

ITEM_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("text", T.StringType(), True),
    T.StructField("href", T.StringType(), True),
])


class _ListItems(HTMLParser):
    """Collects the ``li`` items of the first ``ul`` carrying a class token."""

    def __init__(self, class_token: str):
        super().__init__(convert_charrefs=True)
        self.class_token = class_token
        self.state = "before"  # before -> inside -> done
        self.lists: list[str] = []  # tags of the open lists, the resource list first
        self.items: list[dict] = []
        self.open: list[tuple[int, int]] = []  # (item index, list depth it was opened at)

    def _close_items(self, min_depth: int) -> None:
        while self.open and self.open[-1][1] >= min_depth:
            self.open.pop()

    def handle_starttag(self, tag, attrs):
        if self.state == "done":
            return
        if self.state == "before":
            classes = (dict(attrs).get("class") or "").split()
            if tag == "ul" and self.class_token in classes:
                self.state, self.lists = "inside", [tag]
            return
        if tag in ("ul", "ol"):
            self.lists.append(tag)
            return
        if tag == "li":
            # An unclosed sibling item ends where the next one starts.
            self._close_items(len(self.lists))
            self.items.append({"parts": [], "href": None, "has_a": False})
            self.open.append((len(self.items) - 1, len(self.lists)))
        elif tag == "a":
            href = dict(attrs).get("href")
            for idx, _ in self.open:
                item = self.items[idx]
                if not item["has_a"]:
                    item["has_a"], item["href"] = True, href

    def handle_endtag(self, tag):
        if self.state != "inside":
            return
        if tag in self.lists:
            # Lists left open inside the closed one end with it.
            while self.lists.pop() != tag:
                pass
            self._close_items(len(self.lists) + 1)
            if not self.lists:
                self.state = "done"
        elif tag == "li":
            self._close_items(len(self.lists))

    def parse_marked_section(self, i, report=1):
        # Browsers read "<![...>" as a comment; the standard parser gives up on it.
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        if self.state == "inside":
            for idx, _ in self.open:
                self.items[idx]["parts"].append(data)


def list_items(html: str | None, class_token: str = RESOURCE_LIST_CLASS) -> list[tuple[int, str, str | None]]:
    """(position, text, href) of every item of the first list with the class
    token, nested items included, in document order."""
    if not html:
        return []
    parser = _ListItems(class_token)
    parser.feed(html)
    parser.close()
    return [(i + 1, " ".join("".join(it["parts"]).split()), it["href"]) for i, it in enumerate(parser.items)]


def extract_list_items(pages: DataFrame, class_token: str = RESOURCE_LIST_CLASS) -> DataFrame:
    """One row per list item of each page (``page_id``, ``html``)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(pid, pos, text, href)
                    for pid, html in zip(batch["page_id"], batch["html"])
                    for pos, text, href in list_items(html, class_token)]
            yield pd.DataFrame({
                "page_id": pd.Series([r[0] for r in rows], dtype="int64"),
                "position": pd.Series([r[1] for r in rows], dtype="int32"),
                "text": pd.Series([r[2] for r in rows], dtype=object),
                "href": pd.Series([r[3] for r in rows], dtype=object),
            })

    return pages.select("page_id", "html").mapInPandas(run, ITEM_SCHEMA)
