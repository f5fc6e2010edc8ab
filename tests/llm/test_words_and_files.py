"""Spelling groups, token files and the manifest against plain versions on small rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskpulse.llm.manifest import document_manifest, folded_root, proof_digest, record_digest
from deskpulse.llm.running_totals import with_start
from deskpulse.llm.spelling import spelling_forms, text_words
from deskpulse.llm.token_files import Codes, WordEncoder, pack, token_offsets

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_forms_equal_all_pairs(spark):
    draw = random.Random(5)
    counts = {"".join(draw.choices("abé", k=draw.randint(3, 6))): draw.choice([1, 2, 3, 4, 12, 60, 400]) for _ in range(150)}
    counts |= {"x" * 300: 2, "x" * 299: 40, "aaaaaa": 7, "aaaaa": 900}
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,)], "word string").withColumn("n", F.lit("clash"))
    kept = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    near = {w: [v for v in kept if _near(w, v)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v)) for w in kept if near[w]}
    forms = {w: v for w, v in best.items() if kept[v] >= 5 * kept[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    got = sorted(map(tuple, spelling_forms(words, min_letters=4, min_count=2).collect()))
    assert got == sorted((w, forms.get(w), root(w), n, len(near[w]), kept.get(forms.get(w))) for w, n in kept.items())
    assert any(root(w) != forms.get(w, w) for w in kept)
    assert spelling_forms(words.where("false")).count() == 0


def test_text_words(spark):
    docs = spark.createDataFrame([(1, "Élan ÉLAN don't_Go 3x\nß"), (2, None), (3, ""), (None, "A"), (None, "A")], "doc_id bigint, text string").withColumn("word", F.lit(1))
    words = ["Élan", "Élan", "don", "t", "go", "x", "ß"]
    assert sorted(map(tuple, text_words(docs.where("doc_id = 1")).collect())) == sorted((1, w) for w in words)
    assert text_words(docs.where("doc_id IS NULL OR doc_id > 1")).collect() == [(None, "a")] * 2


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def test_any_tokens_can_be_read_alone():
    draw = np.random.default_rng(3)
    for size, top in ((0, 1), (1, 1 << 32), (5000, 300), (5000, 1 << 32), (1025, 200)):
        ids = draw.integers(0, top, size, dtype=np.uint32)
        codes = Codes(pack(ids))
        for start, end in [(0, size), *(sorted(draw.integers(0, size + 1, 2).tolist()) for _ in range(100))]:
            assert (codes.read(start, end) == ids[start:end]).all()


def test_words_encode_like_whole_texts(tokenizer):
    encoder, plain, draw = WordEncoder(tokenizer), Tokenizer.from_str(tokenizer), random.Random(1)
    parts = [*"     \n\n\t　 \x1c\x85ab1é'.!中²_", "<|endoftext|>", "'s", "  "]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(20_000)]
    ids, lengths = encoder.encode(texts)
    ends = np.cumsum(lengths)
    assert [ids[end - n:end].tolist() for end, n in zip(ends, lengths)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files(spark, tokenizer):
    giant = " ".join(f"word{i}" for i in range(400_000))
    rows = [(5, "b c"), (2, None), (9, giant), (3, ""), (None, "no id"), (7, "same"), (7, "same"), (-4, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).withColumns({"start": F.lit("x"), "part": F.lit("y")})
    plain, at, expected = Tokenizer.from_str(tokenizer), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, at, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, token_offsets(docs, tokenizer, end_id=2).collect()), key=lambda r: r[1]) == expected
    assert token_offsets(docs.where("false"), tokenizer, end_id=2).count() == 0


def test_running_totals(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"), F.lit(3).alias("n"))
    assert all(r.start == 3 * r.k for r in with_start(rows, ["k"], "n").collect())


def _digest(*values) -> str:
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()


def _climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree and, for each of its leaves, the siblings on the way there."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, place in zip(ways, places):
            way += [n for i, n in enumerate(nodes) if i // 3 == place // 3 and i != place]
        places = [place // 3 for place in places]
        nodes = [sha256("".join(nodes[i:i + 3]).encode()).hexdigest() for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def test_manifest_equals_a_plain_tree(spark):
    rows = [(i * 37 - 5000, f"text {i}", "en", "hot", i) for i in range(1500)] + [(i, "t", None, f"s{i % 9}", None) for i in range(40)]
    rows += [(None, None, None, None, None), (None, "é", "en", None, 1), (8, "twice", "en", "", 5), (8, "twice", "en", "", 5), (8, "other", "en", "", 5), (1 << 62, "x", "en", "", 5)]
    docs = spark.createDataFrame(rows, DOCS).repartition(4).withColumns({"tree": F.lit(1), "leaf": F.lit(2), "place": F.lit(3)})
    trees = defaultdict(list)
    for doc_id, text, lang, source, n_chars in rows:
        trees[source].append((doc_id is not None, doc_id or 0, _digest(doc_id, source, lang, n_chars, text)))
    tops = {source: _climb([leaf[2] for leaf in sorted(leaves)]) for source, leaves in trees.items()}
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    root, ways = _climb([tops[source][0] for source in order])
    expected = Counter((leaf, tops[source][0], root, sha256("".join(way + above).encode()).hexdigest())
                       for source, above in zip(order, ways) for (_, _, leaf), way in zip(sorted(trees[source]), tops[source][1]))
    found = document_manifest(docs.withColumn("changed", record_digest(F.lit("another"))), keep=["changed", "place"]).cache()
    assert Counter(map(tuple, found.select("leaf", "subroot", "root", proof_digest()).collect())) == expected
    assert found.where(folded_root("leaf") != F.col("root")).isEmpty()
    assert found.where(folded_root("changed") == F.col("root")).isEmpty()
    assert document_manifest(docs.where("false")).count() == 0


def test_manifest_of_a_source_with_half_a_million_documents(spark):
    n = 3 ** 12 + 2
    docs = spark.range(n, numPartitions=8).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("en").alias("lang"), F.lit("hot").alias("source"), F.lit(1).alias("n_chars"))
    nodes = [_digest(i, "hot", "en", 1, "t") for i in range(n)]
    while len(nodes) > 1:
        nodes = [sha256("".join(nodes[i:i + 3]).encode()).hexdigest() for i in range(0, len(nodes), 3)]
    checked = document_manifest(docs).select("doc_id", "subroot", "root", (folded_root("leaf") == F.col("root")).alias("fits"))
    assert checked.groupBy("subroot", "root", "fits").agg(F.count_distinct("doc_id")).collect() == [(nodes[0], nodes[0], True, n)]
