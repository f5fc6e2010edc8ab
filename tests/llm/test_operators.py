"""The operators on small tables with odd rows: NULLs, empty texts, repeated rows and clashing columns."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deskpulse.llm.components import connected_components
from deskpulse.llm.decontamination import find_leaks
from deskpulse.llm.html_text import extract_main_text, main_text
from deskpulse.llm.licenses import find_licenses
from deskpulse.llm.near_duplicates import near_duplicate_groups
from deskpulse.llm.quality_model import Shapes, keep_good, learn_quality, votes
from deskpulse.llm.quality_rules import judge_quality, text_statistics
from deskpulse.llm.queries import document_toxicity
from deskpulse.llm.sharding import shard_rows
from deskpulse.llm.toxicity import learn_toxicity, score_toxicity
from deskpulse.llm.url_rules import Rule, judge_urls

LONG = " ".join(f"w{i % 977}x{i}" for i in range(30_000))
ODD = [(1, "one two three four five six", "en", "s"), (2, "one two three four five six", "en", None), (3, None, None, "s"), (4, "", "en", "s"),
       (4, "", "en", "s"), (None, "Released under the MIT License.\nmore", "de", "s"), (6, LONG, "en", "s")]


@pytest.fixture(scope="module")
def odd(spark):
    rows = spark.createDataFrame(ODD, "doc_id bigint, text string, lang string, source string")
    return rows.withColumns({name: F.lit("x") for name in ("fp", "shard", "size", "cell", "rank", "node", "root", "_words", "n_words")})


def test_components(spark):
    edges = [(1, 2), (3, 2), (9, 8), (8, 7), (7, 6), (5, 5), (None, 1)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 9: 6, 8: 6, 7: 6, 6: 6}


def test_near_duplicates(odd):
    got = Counter((r.doc_id, r.component_id) for r in near_duplicate_groups(odd).collect())
    assert got == Counter({(1, 1): 1, (2, 1): 1, (3, 3): 1, (4, 3): 2, (None, None): 1, (6, 6): 1})
    assert near_duplicate_groups(odd.where("false")).count() == 0


def test_text_statistics(spark, odd):
    repeated = " ".join(["a b c d e f g h i"] * 2) + " tail\n x | y \n x | y \n\n"
    rows = odd.unionByName(spark.createDataFrame([(7, repeated, "en", "s")], "doc_id bigint, text string, lang string, source string"), allowMissingColumns=True)
    texts = dict(sorted({(i or 0): t or "" for i, t, _, _ in ODD}.items())) | {7: repeated}
    for row in text_statistics(rows, "doc_id").collect():
        text = texts[row.doc_id or 0]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert row[1:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def _written(first: int, n: int, lang: str, end: str = "") -> list[tuple[int, str, str, str]]:
    """Made-up texts; with an ``end`` at every word they stand for damaged ones."""
    return [(i, " ".join("abcdefghij"[:2 + (i * 7 + k * k) % 7] + str(k) + end for k in range(80 + i % 50)), lang, "s") for i in range(first, first + n)]


def test_junk_is_an_outlier_also_where_it_is_a_third_of_a_source(spark):
    rows = spark.createDataFrame(_written(0, 200, "en") + _written(1000, 100, "en", "$$$"), "doc_id bigint, text string, lang string, source string")
    assert {r.doc_id for r in judge_quality(rows).where("kept").collect()} == set(range(200))


def test_documents_of_rare_languages_are_compared_with_all(spark):
    texts = _written(0, 150, "en") + _written(500, 9, "es") + _written(1000, 1, "es", "$$$") + _written(1001, 1, None, "$$$")
    rows = spark.createDataFrame(texts, "doc_id bigint, text string, lang string, source string")
    assert {r.doc_id for r in judge_quality(rows).where("NOT kept").collect()} == {1000, 1001}


def test_licenses(odd):
    assert [tuple(r) for r in find_licenses(odd).collect()] == [(None, "MIT", 1.0)]


def test_short_license_notices(spark):
    texts = [(1, "Some text. All rights reserved."), (2, "all RIGHTS reserved"), (3, "all rights are reserved"), (4, "Seen under WTFPL"), (5, "rights reserved")]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string")
    assert sorted(tuple(r) for r in find_licenses(rows).collect()) == [(1, "All-Rights-Reserved", 1.0), (2, "All-Rights-Reserved", 1.0)]
    assert [tuple(r) for r in find_licenses(rows, {"WTFPL": ["WTFPL"], "none": ["..."]}).collect()] == [(4, "WTFPL", 1.0)]


def test_licenses_with_shared_text_are_told_apart(spark):
    shared = "Redistribution and use in source and binary forms, with or without modification,\nare permitted provided that the following conditions are met:\n1. Keep it."
    third = " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from\nthis software without specific prior written permission."
    gnu = "under the terms of the GNU {} as published by the Free Software Foundation, either version 3 of the License, or later"
    texts = {"BSD": shared, "BSD-3-Clause": shared + third, "AGPL-3.0": "change it " + gnu.format("Affero General Public License"), "GPL-3.0": "change it " + gnu.format("General Public License"),
             "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that"}
    rows = spark.createDataFrame(list(enumerate(texts.values())), "doc_id bigint, text string")
    assert sorted((r.doc_id, r.license) for r in find_licenses(rows).collect()) == list(enumerate(texts))
    assert find_licenses(rows.where("false")).count() == 0


def test_shards(odd):
    rows = shard_rows(odd, 3).collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [2, 2, 3]
    assert sorted(r.size for r in rows)[:3] == [8, 8, 8]
    assert shard_rows(odd.where("false"), 3).count() == 0


def test_leaks(spark, odd):
    item = " ".join(LONG.split()[500:530])
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, "one two")], "item_id bigint, text string")
    assert sorted(tuple(r)[:2] for r in find_leaks(odd, benchmark).collect()) == [(1, 12), (2, 12), (6, 10)]
    assert find_leaks(odd, benchmark.where("false")).count() == 0


def test_quality_classifier_keeps_columns_and_good_texts(spark):
    good = [(i, f"This is sentence number {i}, and it is fine. " * 3 + "Here is another one.") for i in range(60)]
    bad = [(100 + i, " ".join(f"word{i}$$$ the### of&&&" for _ in range(20))) for i in range(15)]
    docs = spark.createDataFrame([*good, *bad, (None, None)], "doc_id bigint, text string").withColumn("quality", F.lit(1))
    kept = keep_good(docs, learn_quality(docs))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in good}


def test_texts_without_spaces_are_judged_whole():
    clean = "今天的天气很好，我们去公园散步。" * 40
    damaged = clean[:100] + "$$$###%%%" * 60  # made up
    (n, counts), (m, found) = (Shapes().of(text) for text in (clean, damaged))
    assert 1 not in votes(n, counts) and 1 in votes(m, found)


def test_toxicity_of_odd_tables(spark, odd):
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id bigint, toxic int")
    for docs, known in ((odd, labels.where("false")), (odd.where("false"), labels), (odd, labels)):
        scores = score_toxicity(docs, learn_toxicity(docs, known)).collect()
        assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)


def test_toxicity_on_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = [r for r in document_toxicity(spark, tables).collect() if r.held_out and r.doc_id in labels]
    hits = sum(r.predicted and labels[r.doc_id] for r in rows)
    assert hits >= 0.8 * sum(labels[r.doc_id] for r in rows) and hits >= 0.8 * sum(r.predicted for r in rows)


@pytest.mark.parametrize("page", [
    '<div class="site has-sidebar">{}</div>', '<form action="/">{}</form>', '<section class="search-results">{}</section>',
    '<div class="share">{}<div class="comments"><article class="comment">Nice!</article></div></div>'])
def test_articles_stay_whatever_is_around_them(page):
    parts = ["A heading", "First words &amp; more of them, long enough to read.", "Short.", "The last paragraph of this made-up article ends here."]
    article = '<article class="post category-social">' + "".join(f"<p>{part}</p>" for part in parts) + '<div class="share"><a>Share</a></div></article>'
    html = f"<html><body><nav><a>Home</a></nav>{page.format(article)}<footer>Imprint</footer></body></html>"
    assert main_text(html) == " ".join(parts).replace("&amp;", "&")


def test_pages_of_any_length_and_none(spark):
    html = "<article>" + "<p>Some words of a long page.</p>" * 20_000 + "</article>"
    pages = spark.createDataFrame([(1, "u", html), (1, "u", html), (2, "u", "")], "page_id bigint, url string, html string").withColumn("text", F.lit(1))
    assert Counter(r.n_chars for r in extract_main_text(pages).collect()) == {20_000 * 27 - 1: 2, 0: 1}
    assert extract_main_text(pages.where("false")).count() == 0


def test_pages_and_urls(spark):
    pages = spark.createDataFrame([(1, "HTTP://A.Example.ORG/x?y", "<p>text"), (2, None, None), (3, "no scheme", "")], "page_id bigint, url string, html string")
    assert [(r.text, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()] == [("text", 4), ("", 0), ("", 0)]
    got = judge_urls(pages, [Rule("block", "example.org", "/")]).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [("a.example.org", "/x", "example.org/", "block"), ("", "", None, "allow"), ("", "", None, "allow")]
