"""The single-text parts of the operators against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from deskpulse.llm.html_text import main_text
from deskpulse.llm.near_duplicates import simhash, spanning_links
from deskpulse.llm.sharding import flows, ring
from deskpulse.llm.url_rules import Automaton, Rule


def test_fingerprint_is_a_vote_of_shingles():
    text = "The cat  sat\non THE mat and slept"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash(text, 4) % (1 << 64) == wanted
    assert simhash("Two words", 4) % (1 << 64) == xxhash.xxh64_intdigest("two words", 42)
    assert simhash(None, 4) == simhash(" \n", 4) == 0


def test_links_connect_exactly_the_close_fingerprints():
    rng = np.random.default_rng(3)
    fps = rng.integers(-2**63, 2**63 - 1, 600)
    for _ in range(3):
        fps = np.concatenate([fps, fps[:200] ^ (np.int64(1) << rng.integers(0, 63, 200))])
    fps = np.unique(fps)

    def groups(pairs):
        root = list(range(len(fps)))

        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in pairs:
            root[find(a)] = find(b)
        return len({find(x) for x in range(len(fps))})

    everything = np.arange(len(fps))
    found = [pair for quarter in range(4) for pair in zip(*spanning_links(fps, everything, everything, 4, quarter))]
    close = np.argwhere(np.bitwise_count(fps[:, None] ^ fps[None, :]) <= 4)
    assert groups(found) == groups(close)
    assert all(np.bitwise_count(fps[a] ^ fps[b]) >= 0 for a, b in found)


PAGE = """<html><head><title>T</title><script>if (a < b) { x("</p>") }</script></head><body><header><h2>Site</h2></header>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, many of them, on every page you read here.</div>
<main><article><h1>Caf&eacute; &amp; bar</h1><p>The first paragraph is long enough to be <b>the</b> text of a page.
<p>Short.<p>The last paragraph has a good number of words in it as well.</article>
<section id="comments"><p>I read this and have a rather long opinion about it, as readers do.</p></section></main>
<aside><p>Other things that you may like to read some day.</p></aside><footer>(c)</footer></body></html>"""


def test_article_is_kept_whole_and_alone():
    assert main_text(PAGE) == ("Café & bar The first paragraph is long enough to be the text of a page. "
                               "Short. The last paragraph has a good number of words in it as well.")
    assert main_text(None) == main_text("") == main_text("<br><p></p></div>") == ""
    assert main_text("plain words") == "plain words"


def test_automaton_agrees_with_string_rules():
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/a/" + "long" * 20), Rule("block", "b.example.org", "/a"), Rule("allow", "g", "")]
    hosts = ["org", "example.org", "x.example.org", "b.example.org", "notexample.org", "y.b.example.org", "g", ".g", "", "orgg"]
    paths = ["/", "", "/a", "/a/" + "long" * 20 + "x", "/b.example.org"]
    urls = [(h, p) for h in hosts for p in paths]
    fits = Automaton(rules).fits([h.encode() + b"\x03" + p.encode() for h, p in urls])
    for (host, path), row in zip(urls, fits):
        assert row.tolist() == [(host == r.domain or host.endswith("." + r.domain)) and path.startswith(r.path) for r in rules], (host, path)


@pytest.mark.parametrize("hot", [0, 900])
def test_bounded_loads_are_even_and_gapless(hot):
    random.seed(1)
    counts = {random.randrange(1 << 14): random.randrange(1, 5) for _ in range(300)} | ({5: hot} if hot else {})
    slots = {shard: [] for shard in range(7)}
    for _, shard, start, end, first in flows(counts, ring(7), 7):
        slots[shard] += range(first, first + end - start)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(map(len, slots.values())) == sum(counts.values())
