"""Main text of web pages by text density.

The standard library's streaming parser turns a page into lines, one per
block-level element.  A line's density is its text length over the number of
tags in it; a Gaussian filter smooths the densities along the page, and lines
at or above the standard deviation of the smoothed values form the dense
cluster.  Whatever container holds dense lines is content as a whole, so a
short paragraph inside an article stays.  Navigation, forms, notices, adverts
and reader comments are recognised by element or by class, id and role.  These
names also describe layouts and topics, so an article stays whatever it and the
elements around it are called, unless they are comments, adverts or related ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr img".split())
CONTAINERS = frozenset("article body div main section td blockquote".split())
DROPPED = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object option script select style svg template textarea title".split())
#: Words of a class, id or role that mark an element as something other than the article.
BOILERPLATE = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disclaimer disqus dialog footer form gdpr masthead menu modal nav navbar navigation newsletter notice
    overlay pagination popup promo promoted promotion related respond search share sharing sidebar signup social sponsor sponsored
    subscribe subscription toolbar widget""".split())
#: First words of a class, id or role that mark articles other than the page's own.
OTHERS = frozenset("ad ads advert advertisement comment comments disqus promo promoted related respond sponsor sponsored".split())
_CHUNK = 1 << 16


class _Lines(HTMLParser):
    """Collects ``(text, tags, container)`` for each line outside dropped elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.parent: dict[int, int] = {0: 0}  # of each container; an article or main is its own root
        self._open: list[tuple[str, bool, bool, int]] = []  # tag, left out, left out with its articles, container
        self._depth: dict[str, int] = {}
        self._text: list[str] = []
        self._tags = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.lines.append((text, self._tags, self._open[-1][3] if self._open else 0))
        self._text.clear()
        self._tags = 0

    def _dropped(self) -> bool:
        return bool(self._open) and self._open[-1][1]

    def _pop(self) -> None:
        tag = self._open.pop()[0]
        self._depth[tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag not in INLINE:
            self.end_line()
            if self._open and self._open[-1][0] in ("p", "li") and (self._open[-1][0] == "p" or tag == "li"):
                self._pop()  # closed by the next block
        if tag in VOID:
            return
        _, left_out, closed, inside = self._open[-1] if self._open else ("", False, False, 0)
        names = [name for key, value in attrs if key in ("class", "id", "role") for name in (value or "").lower().split()]
        named = {word for name in names for word in re.split(r"[^a-z]+", name)}
        header = (tag == "header" or "header" in named) and not self._depth.get("article") and not self._depth.get("main")
        hidden = any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)
        other = tag not in ("html", "body", "main") and any(re.split(r"[^a-z]+", name)[0] in OTHERS for name in names)
        closed = closed or hidden or other or (tag in DROPPED and tag != "form")
        if tag in ("article", "main"):
            drop = closed
        else:
            drop = left_out or closed or tag == "form" or header or (tag not in ("html", "body") and bool(named & BOILERPLATE))
        if drop or tag in CONTAINERS:
            if tag in CONTAINERS:
                self.parent[len(self.parent)] = inside
                inside = len(self.parent) - 1
            self._open.append((tag, drop, closed, inside))
            self._depth[tag] = self._depth.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag not in INLINE:
            self.end_line()
        if self._depth.get(tag):
            while self._open[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if not self._dropped():
            self._text.append(data)


def dense(lines: list[tuple[str, int, int]], sigma: float) -> np.ndarray:
    """Whether each line belongs to the dense cluster."""
    density = np.array([len(text) / max(tags, 1) for text, tags, _ in lines], float)
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    kernel /= kernel.sum()
    padded = np.pad(density, reach, mode="edge")
    smooth = np.convolve(padded, kernel, mode="valid")
    return smooth >= smooth.std()


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The article's blocks in page order, joined by one space; empty if the page has no text."""
    parser = _Lines()
    for start in range(0, len(html or ""), _CHUNK):
        parser.feed(html[start:start + _CHUNK])
    parser.close()
    parser.end_line()
    if not parser.lines:
        return ""
    content = {container for (_, _, container), kept in zip(parser.lines, dense(parser.lines, sigma)) if kept}
    inside: dict[int, bool] = {}
    for container, parent in parser.parent.items():  # parents come first
        inside[container] = container in content or (container != parent and inside[parent])
    return " ".join(text for text, _, container in parser.lines if inside[container])


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``; NULL html gives an empty text.

    A repeated row gives its text again, and an empty table none.
    """
    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html, sigma) for html in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    key = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(extracted, f"page_id {key}, url string, text string, n_chars bigint")
