"""Main text of web pages, found by comparing the pages of each site.

The pages of a host are merged into one style tree: elements with the same path
of tags and classes are one node. Two entropies over the host's pages say how
much a node matters. Its layouts score high if the node is built differently
from page to page, its contents if few pages share them. Menus and footers have
one layout and recurring contents, articles have neither.

A page loses every branch whose node matters too little on its site. Elements
that say themselves that they are no article text (``nav``, ``class="ad"``) go
too, which also covers sites with too few pages to compare. An ``article`` or
``main`` element adds to the importance of its branches; it doesn't decide by
itself, so a teaser can't replace the page it stands on. A page that holds only
what its site repeats has no text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import materialize

#: Elements that hold no article text.
SKIPPED = (
    "head script style template noscript svg math object iframe canvas form button select "
    "textarea nav footer aside menu dialog"
).split()
#: Elements that never have content.
VOID = "area base br col embed hr img input link meta param source track wbr".split()
#: Elements that stay within a line of text.
INLINE = (
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr"
).split()
#: Elements that a new block ends if they are still open.
UNCLOSED = "p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split()
#: Words in a class or id that mark what surrounds an article.
ASIDE_WORDS = (
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo related reply replies share sidebar signup social sponsor sponsored "
    "subscribe toolbar widget widgets"
).split()
MAIN = ["article", "main"]
#: What a main element adds to the importance of the branches around and in it.
MAIN_BONUS = 0.2

NODES = "host string, row long, page long, path string, layout long, content long"
TEXTS = "page_id long, url string, text string"


class Page(HTMLParser):
    """Collects the blocks of a page and the layout and contents of its branches.

    A branch is a block element that isn't a single line of text. ``blocks`` has
    (branches around it, text).
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool]] = []
        self.blocks: list[tuple[tuple[str, ...], str]] = []
        self.layouts: dict[str, int] = {}
        self.contents: dict[str, int] = {}
        self.with_main: set[str] = set()
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text and not any(skip for _, _, skip, _ in self.open):
            around = tuple(path for tag, path, _, _ in self.open if tag not in UNCLOSED)
            self.blocks.append((around, text))
            for path in around:
                self.contents[path] = crc32(text.encode(), self.contents.get(path, 0))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in INLINE or tag in VOID:
            return
        self.end_block()
        while tag in UNCLOSED and self.open and self.open[-1][0] in UNCLOSED:
            self.open.pop()
        given = {k: v or "" for k, v in attrs}
        style = " ".join([given.get("class", ""), given.get("id", ""), given.get("role", "")])
        words = set(re.split("[^a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", style).lower()))
        above = self.open[-1][1] if self.open else ""
        main = tag in MAIN or given.get("role") == "main"
        inside = any(m for *_, m in self.open)
        skip = (
            tag in SKIPPED
            or (tag == "header" and not inside)
            or (tag not in ["html", "body", *MAIN] and bool(words & {*ASIDE_WORDS}))
            or "hidden" in given
            or given.get("aria-hidden") == "true"
            or "display:none" in given.get("style", "").replace(" ", "")
        )
        path = f"{above}/{tag}.{given.get('class', '')}" if tag not in UNCLOSED else above
        self.layouts[above] = crc32(tag.encode(), self.layouts.get(above, 0))
        self.open.append((tag, path, skip, main))
        if main or inside:
            self.with_main.update(path for _, path, *_ in self.open)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in VOID:
            return
        self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def hash_of(html: str) -> int:
    return int.from_bytes(blake2b(html.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for host, row, html in zip(batch["host"], batch["row"], batch["html"]):
            page, key = Page(html), hash_of(html)
            rows += [(host, row, key, p, page.layouts.get(p, 0), c) for p, c in page.contents.items()]
        yield pd.DataFrame(rows, columns=["host", "row", "page", "path", "layout", "content"])


def node_importance(branches: DataFrame, weight: float = 0.5) -> DataFrame:
    """(host, path, pages, importance) of every branch in the hosts' style trees.

    Importance is the weighted mean of two entropies, each as a share of the
    largest possible: that of the branch's layouts over the pages that have it,
    and that of its contents. Copies of a page count once.
    """
    nodes = branches.drop("row").distinct()
    pairs = nodes.groupBy("host", "path", "layout", "content").agg(F.count(F.lit(1)).alias("n"))

    def entropy(of: str) -> DataFrame:
        counts = pairs.groupBy("host", "path", of).agg(F.sum("n").alias("n"))
        total = F.sum("n")
        bits = F.ln(total) - F.sum(F.col("n") * F.ln("n")) / total
        return counts.groupBy("host", "path").agg(
            total.alias("pages"),
            F.coalesce(bits / F.nullif(F.ln(total), F.lit(0.0)), F.lit(1.0)).alias(of),
        )

    return (
        entropy("layout")
        .join(entropy("content").drop("pages"), ["host", "path"])
        .select(
            "host",
            "path",
            "pages",
            (F.col("layout") * weight + F.col("content") * (1 - weight)).alias("importance"),
        )
    )


def _main_text(min_importance: float):
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for html, paths, importance in zip(batch["html"], batch["paths"], batch["importance"]):
                page = Page(html)
                gone = set()
                if paths is not None:
                    gone = {
                        path
                        for path, value in zip(paths, importance)
                        if value + MAIN_BONUS * (path in page.with_main) < min_importance
                    }
                texts.append(" ".join(text for around, text in page.blocks if gone.isdisjoint(around)))
            yield batch[["page_id", "url"]].assign(text=texts)

    return extract


def main_text(pages: DataFrame, min_pages: int = 3, min_importance: float = 0.4) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    ``pages`` has page_id, url and html. White space in a block becomes one
    space and blocks are joined by one. A branch is dropped if ``min_pages`` of
    its host have it and its importance, with that of a main element added, is
    below ``min_importance``. A null or
    empty page, and one without article text, gives an empty text. Pages
    without a readable url share one host. Repeated rows are treated one by one.
    """
    rows = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce(F.lower(F.regexp_extract("url", "^\\w+://([^/?#]*)", 1)), F.lit("")).alias("host"),
        F.coalesce("html", F.lit("")).alias("html"),
        F.xxhash64("page_id", "url", "html").alias("row"),
    )
    branches = materialize(rows.select("host", "row", "html").mapInPandas(_nodes, NODES), "page-branches")
    unimportant = (F.col("pages") >= min_pages) & (F.col("importance") < min_importance)
    dropped = materialize(node_importance(branches).where(unimportant), "site-branches")
    own = (
        branches.select("host", "path", "row")
        .join(dropped.select("host", "path", "importance"), ["host", "path"])
        .groupBy("row")
        .agg(F.collect_set(F.struct("path", "importance")).alias("dropped"))
        .select("row", F.col("dropped.path").alias("paths"), F.col("dropped.importance").alias("importance"))
    )
    found = rows.join(own.hint("shuffle_hash"), "row", "left")
    texts = found.select("page_id", "url", "html", "paths", "importance").mapInPandas(
        _main_text(min_importance), TEXTS
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
