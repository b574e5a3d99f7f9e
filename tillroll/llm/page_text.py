"""Main text of web pages: what neither markup nor the neighbouring page marks as page furniture.

A page is read into lines, one per block of text (paragraph, heading, list item,
table row). Menus, page headers, footers, sidebars, forms, scripts, and blocks
whose class, id or role names adverts, notices or reader comments are left out.
Every page is then compared with another page of its site:

1. Pages are sorted by host and URL path. The one next to a page that shares the
   longer beginning of its path is its nearest page. Addresses that differ only
   in scheme, query, fragment, a last slash or ``.html`` count as one.
2. The lines of both are aligned by their longest common subsequence, and the
   shared lines are deleted.
3. A neighbour that shares ``COPY_SHARE`` or more of the page's characters is a
   copy of it, not another page of the site, and is passed over.

Articles quote each other, so the outcome is checked against the markup. If the
page has an ``article`` or ``main`` element with text, shared lines in it are
put back, and lines outside it go.

Sorting spreads even a single large host over all tasks. Null or empty HTML
gives an empty text. A page without a URL, or alone on its host, shares nothing.
Repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Hashable, Sequence
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import prefer_short_batches, slices, text_bytes, text_keys
from tillroll.workspace import cut_lineage

COPY_SHARE = 0.8
_SLICE = 4 << 20

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup td th time tt u var".split())
# Elements that never hold main text.
FURNITURE = frozenset("aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg template textarea title video".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in a class or id that name page furniture.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead menu modal "
    "nav navbar navigation newsletter notice notices paywall popup promo promotion related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_STATES = frozenset("has is no with without".split())  # "has-sidebar" describes the page around a sidebar


class _Lines(HTMLParser):
    """The text lines of a page in order, and whether each stands in an ``article`` or ``main`` element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.open: list[str] = []
        self.count: dict[str, int] = {}
        self.left_out: int | None = None  # depth of the element that is left out
        self.text: list[str] = []

    def _furniture(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag in FURNITURE or tag == "header" and not self._main():
            return True
        if tag in ("html", "body", "main"):
            return False
        for name, value in attributes:
            if name == "hidden" or name == "role" and value in ROLES:
                return True
            if name in ("class", "id") and value:
                for word in value.split():
                    parts = re.split(r"[-_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", word).lower())
                    if parts[0] not in _STATES and (parts[0] in NAMES or parts[-1] in NAMES) and not (tag == "article" and parts[-1] == "open"):
                        return True
        return False

    def _main(self) -> bool:
        return bool(self.count.get("article") or self.count.get("main"))

    def _end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, self._main()))
        self.text = []

    def _close(self, depth: int) -> None:
        for tag in self.open[depth:]:
            self.count[tag] -= 1
        del self.open[depth:]
        if self.left_out is not None and depth <= self.left_out:
            self.left_out = None

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._end_line()
            self.text.append(" ")
            return
        inline = tag in INLINE
        if not inline:
            self._end_line()
            if self.open and self.open[-1] == "p":  # a block ends an open paragraph
                self._close(len(self.open) - 1)
        elif tag in ("td", "th"):
            self.text.append(" ")
        starts = self.left_out is None and self._furniture(tag, attributes)
        if starts:
            self.left_out = len(self.open)
        if not inline or starts or self.left_out is not None and self.open[self.left_out] == tag:
            self.open.append(tag)
            self.count[tag] = self.count.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        if self.count.get(tag):
            self._close(len(self.open) - 1 - self.open[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        if self.left_out is None:
            self.text.append(data)


def page_lines(html: str) -> list[tuple[str, bool]]:
    """Lines of a page, and whether each stands in an ``article`` or ``main`` element."""
    page = _Lines()
    last = html.rfind("<")
    if last >= 0 and ">" not in html[last:] and re.match("[A-Za-z/!]", html[last + 1 :]):
        html = html[:last]  # the page breaks off within a tag
    page.feed(html)
    page.close()
    page._end_line()
    return page.lines


def _rows(a: Sequence[Hashable], b: Sequence[Hashable]):
    """After each item of ``a``, a number whose zero bits mark where the common subsequence with ``b`` grows."""
    places: dict[Hashable, int] = {}
    for j, item in enumerate(b):
        places[item] = places.get(item, 0) | 1 << j
    row = full = (1 << len(b)) - 1
    for item in a:
        found = row & places.get(item, 0)
        row = (row + found | row - found) & full
        yield row


def shared(a: Sequence[Hashable], b: Sequence[Hashable], most_bits: int = 1 << 30) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    Where the table of all rows would exceed ``most_bits``, ``a`` is halved and
    ``b`` cut where both halves together share most.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    common = [*range(start), *range(len(a) - end, len(a))]
    b = b[start : len(b) - end]
    both = set(b).intersection(a[start : len(a) - end])
    places = [i for i in range(start, len(a) - end) if a[i] in both]
    a, b = [a[i] for i in places], [x for x in b if x in both]
    if not both:
        return common
    if len(a) > 1 and len(a) * len(b) > most_bits:
        half = len(a) // 2

        def lengths(x, y):
            *_, last = _rows(x, y)
            bits = np.unpackbits(np.frombuffer(last.to_bytes(len(y) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(y)]
            return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])

        cut = int(np.argmax(lengths(a[:half], b) + lengths(a[half:][::-1], b[::-1])[::-1]))
        inner = shared(a[:half], b[:cut], most_bits) + [half + i for i in shared(a[half:], b[cut:], most_bits)]
    else:
        rows, inner = [*_rows(a, b)], []
        i, j = len(a), len(b)
        while i and j:
            if rows[i - 1] >> j - 1 & 1:
                j -= 1
            elif i > 1 and not rows[i - 2] >> j - 1 & 1:
                i -= 1
            else:
                i, j = i - 1, j - 1
                inner.append(i)
    return sorted(common + [places[i] for i in inner])


def repeated(lines: list[str], keys: list[int], neighbours: list[list[int]]) -> set[int]:
    """Places of the lines shared with the first neighbour that is no copy of the page."""
    size = sum(map(len, lines))
    for other in neighbours:
        places = set(shared(keys, other))
        if sum(len(lines[i]) for i in places) < COPY_SHARE * size:
            return places
    return set()


def main_lines(lines: list[str], inside: list[bool], places: set[int]) -> list[str]:
    """The lines left without the shared ones at ``places``, set right by the markup if it names the main text."""
    if any(inside):
        return [line for line, main in zip(lines, inside) if main]
    return [line for i, line in enumerate(lines) if i not in places]


def _read(pages: DataFrame) -> DataFrame:
    """Per page: its id, URL and address, its lines, whether markup names each as main text, and their hashes."""

    def run(batches):
        for batch in slices(batches, "html", _SLICE):
            read = [page_lines(html.decode("utf-8", "replace")) for html in batch.column("html").to_pylist()]
            lines = pa.array([[line for line, _ in page] for page in read], pa.list_(pa.string()))
            keys = pa.ListArray.from_arrays(lines.offsets, pa.array(text_keys(lines.values).view(np.int64)))
            inside = pa.array([[main for _, main in page] for page in read], pa.list_(pa.bool_()))
            texts = pa.array(["\n".join(line for line, _ in page).encode("utf-8", "replace") for page in read], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.select(["page_id", "url"]).columns, texts, inside, keys], names=["page_id", "url", "lines", "inside", "keys"])

    kind = pages.schema["page_id"].dataType.simpleString()
    read = pages.select("page_id", F.col("url").cast("string"), text_bytes("html").alias("html")).mapInArrow(run, f"page_id {kind}, url string, lines binary, inside array<boolean>, keys array<long>")
    host = F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:www\.)?([^/?#]+)([^?#]*)", 1)
    path = F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]+([^?#]*)", 1)
    read = read.withColumn("host", F.coalesce(F.lower(host), F.lit("")))
    # Pages without a host are spread by their lines.
    return read.withColumn("path", F.when(F.col("host") != "", F.regexp_replace(path, r"(\.html?|/)+$", "")).otherwise(F.xxhash64("keys").cast("string")))


def _beside(read: DataFrame) -> DataFrame:
    """For every address (``host``, ``path``), the addresses sorted before and after it on its host, with their lines."""
    address = F.struct("host", "path", "keys")
    # Of several pages at one address any will do; the smallest is the same on every run.
    each = read.where("host != ''").groupBy("host", "path").agg(F.min("keys").alias("keys"))
    each = cut_lineage(each.repartitionByRange("host", "path").withColumn("part", F.spark_partition_id()))
    within, parts = Window.partitionBy("part").orderBy("host", "path"), Window.orderBy("part")
    # One row per partition links its ends to the partitions around it.
    ends = each.groupBy("part").agg(F.min(address).alias("first"), F.max(address).alias("last"))
    ends = ends.select("part", F.lag("last").over(parts).alias("last"), F.lead("first").over(parts).alias("first"))
    near = each.withColumns({"before": F.lag(address).over(within), "after": F.lead(address).over(within)}).join(ends, "part")
    same_host = lambda side: F.when(side.host == F.col("host"), side)
    return near.select("host", "path", same_host(F.coalesce("before", "last")).alias("before"), same_host(F.coalesce("after", "first")).alias("after"))


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Columns ``page_id``, ``url``, ``text`` (one line per block), ``n_chars`` and
    ``n_repeated``: how many lines of the page its nearest page repeats.
    """
    prefer_short_batches(pages.sparkSession)

    def run(batches):
        for batch in slices(batches, "lines", _SLICE):
            texts, counts = [], []
            for page in batch.select(["path", "lines", "inside", "keys", "before", "after"]).to_pylist():
                lines = page["lines"].decode().split("\n") if page["keys"] else []
                beside = [x for x in (page["before"], page["after"]) if x]
                beside.sort(key=lambda x: -len(commonprefix([x["path"], page["path"]])))
                places = repeated(lines, page["keys"], [x["keys"] for x in beside])
                texts.append("\n".join(main_lines(lines, page["inside"], places)))
                counts.append(len(places))
            yield pa.RecordBatch.from_arrays([*batch.select(["page_id", "url"]).columns, pa.array(texts, pa.string()), pa.array(counts, pa.int64())], names=["page_id", "url", "text", "n_repeated"])

    # Pages are parsed twice, first for the hashes of their lines only: cheaper than storing all texts in between.
    read = _read(pages)
    near = read.join(_beside(read), ["host", "path"], "left").select("page_id", "url", "path", "lines", "inside", "keys", "before", "after")
    found = near.mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_repeated long")
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "n_repeated")
