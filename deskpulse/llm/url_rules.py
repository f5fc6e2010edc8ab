"""Allow and block lists for URLs, matched by a bit-parallel wildcard automaton.

A rule is a domain and a path prefix.  It becomes two glob patterns over the
canonical URL (host, end mark, path): the domain itself, and ``*.`` with the
domain for its subdomains.  All patterns lie side by side in 64-bit words, one
bit per literal character, and one shift-and step per URL character advances
every pattern on every URL of a slice at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

_END = b"\x03"  # ends the host, so that a wildcard for subdomains cannot run into the path
_SLICE_BYTES = 1 << 21


class Rule(NamedTuple):
    verdict: str
    domain: str
    path: str

    @property
    def text(self) -> str:
        return self.domain + self.path


class Automaton:
    """Shift-and masks for all rules."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        globs = [(rule, star, (b"." if star else b"") + r.domain.encode() + _END + r.path.encode())
                 for rule, r in enumerate(rules) for star in (False, True)]
        size = -(-sum(len(body) for _, _, body in globs) // 64) * 64
        accepts = np.zeros((256, size), bool)
        first, anywhere = np.zeros(size, bool), np.zeros(size, bool)
        self.n_rules, self.ends, bit = len(rules), [], 0
        for rule, star, body in globs:
            first[bit], anywhere[bit] = True, star
            accepts[np.frombuffer(body, np.uint8), np.arange(bit, bit + len(body))] = True
            bit += len(body)
            self.ends.append((rule, bit - 1))
        self.accepts, self.first, self.anywhere = _packed(accepts), _packed(first), _packed(anywhere)
        self.longest_path = max((len(r.path.encode()) for r in rules), default=0)

    def fits(self, urls: Sequence[bytes]) -> np.ndarray:
        """Which rules fit each URL: a boolean array, URLs by rules."""
        out = np.zeros((len(urls), self.n_rules), bool)
        lengths = np.fromiter(map(len, urls), np.int64, len(urls))
        order = np.argsort(lengths, kind="stable")
        while len(order):
            n = max(1, int(np.searchsorted(lengths[order] * np.arange(1, len(order) + 1), _SLICE_BYTES)))
            some, order = order[:n], order[n:]
            width = int(lengths[some[-1]])
            letters = np.frombuffer(b"".join(urls[i].ljust(width, b"\0") for i in some), np.uint8).reshape(n, width)
            out[some] = self._run(letters)
        return out

    def _run(self, letters: np.ndarray) -> np.ndarray:
        n = len(letters)
        state = np.zeros((n, len(self.first)), np.uint64)
        seen = np.zeros_like(state)
        one, top = np.uint64(1), np.uint64(63)
        for at, column in enumerate(letters.T):
            moved = state << one
            moved[:, 1:] |= state[:, :-1] >> top
            moved = (moved & ~self.first) | (self.anywhere if at else self.first)
            state = moved & self.accepts[column]
            seen |= state
        fits = np.zeros((n, self.n_rules), bool)
        for rule, end in self.ends:
            fits[:, rule] |= (seen[:, end // 64] >> np.uint64(end % 64) & one).astype(bool)
        return fits


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    The longest fitting rule decides, the first listed among equals;
    ``default`` holds where none fits.  A NULL url, or one without ``://``,
    has an empty host and path and so fits no rule.
    """
    automaton, rules = Automaton(rules), list(rules)
    preference = sorted(range(len(rules)), key=lambda rule: -len(rules[rule].text))
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    parts = pages.select("page_id", rest.alias("rest")).select(
        "page_id",
        F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = automaton.fits([host.encode() + _END + path.encode()[:automaton.longest_path]
                                   for host, path in zip(batch["host"], batch["path"])])[:, preference]
            best = [preference[at] if hit else None for at, hit in zip(fits.argmax(axis=1), fits.any(axis=1))] if rules else [None] * len(batch)
            yield batch.assign(rule=[None if at is None else rules[at].text for at in best],
                               verdict=[default if at is None else rules[at].verdict for at in best])

    key = pages.schema["page_id"].dataType.simpleString()
    return parts.mapInPandas(judged, f"page_id {key}, host string, path string, rule string, verdict string")
