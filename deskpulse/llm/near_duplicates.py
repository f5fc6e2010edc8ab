"""Near-duplicate documents by SimHash, searched with vantage-point trees.

A document's fingerprint is 64 bits voted on by the hashes of its word
shingles, so texts that share most shingles differ in few bits.  Pairs within
a small Hamming distance are found without comparing all pairs:

1. Equal fingerprints are one item from the start, however many copies exist.
2. Two fingerprints within ``max_bits`` differ in at most a quarter of that in
   one of their four 16-bit quarters, so each quarter is searched on its own,
   with a small radius, and hits are checked on all 64 bits.
3. A vantage-point tree for each quarter, built on a bounded sample, divides
   the items into shards: each node holds a value and a distance, near ones go
   left and far ones right.  The sample only shapes the tree.
4. An item lies in one shard per quarter and also queries each shard that its
   search ball may overlap by the triangle inequality, so no pair is missed.
5. Shards are joined independently by the same kind of tree and return a
   spanning forest of their links, never all pairs of a dense group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from deskpulse.llm.components import connected_components
from deskpulse.session import shared_dir

SHARD_ITEMS = 150_000
SAMPLE_ITEMS = 20_000
PARTS = 32
_BLOCK = 1 << 16
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8).reshape(-1, 1), axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    spans = zip([0, *(end + 1 for end in ends)], ends[min(shingle_words, len(words)) - 1:])
    hashes = (xxhash.xxh64_intdigest(joined[start:end], 42) for start, end in spans)
    ones, total = np.zeros(64, np.int64), 0
    while part := list(islice(hashes, 1 << 16)):
        columns = np.array(part, "<u8").view(np.uint8).reshape(-1, 8).T
        ones += np.concatenate([np.bincount(column, minlength=256) @ _BITS_OF_BYTE for column in columns])
        total += len(part)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs(doc_id, text)``."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fp": np.array([simhash(t, shingle_words) for t in batch["text"]], np.int64)})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(hashed, f"doc_id {key}, fp bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Texts without words share fingerprint 0 and are linked like any others.
    Repeated rows stay and get the same result; a component without any
    ``doc_id`` has NULL as its id.
    """
    shared_dir(docs.sparkSession)
    hashed = fingerprints(docs, shingle_words).checkpoint()
    items = hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(_links(items.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    # A component may hold a large share of all fingerprints, so its id reaches them in equal parts.
    linked = items.join(roots, "fp").withColumn("part", F.pmod(F.xxhash64("fp"), F.lit(PARTS)))
    smallest = (linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
                .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(PARTS - 1).cast("bigint")))))
    named = (linked.join(smallest, ["root", "part"]).select("fp", "component_id")
             .unionByName(items.join(roots, "fp", "left_anti").withColumnRenamed("first_id", "component_id")))
    return hashed.join(named, "fp").select("doc_id", "fp", "component_id")


# -- shards ---------------------------------------------------------------

def _quarter(fps: np.ndarray, quarter: int) -> np.ndarray:
    return (fps >> np.int64(16 * quarter)).astype(np.uint16)


def _tree(sample: np.ndarray, depth: int, number: int = 1) -> tuple | int:
    """``(vantage, cut, near, far)``, or a shard's number where it ends."""
    if depth == 0 or len(sample) < 2:
        return number
    vantage = sample[0]
    away = np.bitwise_count(sample ^ vantage).astype(np.int16)
    cut = int(np.median(away))
    return vantage, cut, _tree(sample[away <= cut][1:], depth - 1, 2 * number), _tree(sample[away > cut], depth - 1, 2 * number + 1)


def _shards(tree: tuple | int, values: np.ndarray, rows: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the rows whose ball of radius ``reach`` may overlap it."""
    if not len(rows):
        return
    if not isinstance(tree, tuple):
        yield tree, rows
        return
    vantage, cut, near, far = tree
    away = np.bitwise_count(values[rows] ^ vantage).astype(np.int16)
    yield from _shards(near, values, rows[away <= cut + reach], reach)
    yield from _shards(far, values, rows[away > cut - reach], reach)


def _links(items: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits``; ``items(fp)`` are distinct."""
    sample = np.array([row["fp"] for row in items.orderBy(F.xxhash64("fp"), "fp").limit(SAMPLE_ITEMS).collect()], np.int64)
    depth = int(np.ceil(np.log2(max(items.count() / SHARD_ITEMS, 1))))
    trees = [_tree(_quarter(sample, quarter), depth) for quarter in range(4)]

    def homes(fps: np.ndarray, quarter: int) -> np.ndarray:
        own = np.zeros(len(fps), np.int64)
        for shard, rows in _shards(trees[quarter], _quarter(fps, quarter), np.arange(len(fps)), 0):
            own[rows] = shard
        return own

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for quarter in range(4):
                shards, n = np.unique(homes(batch["fp"].to_numpy(np.int64), quarter), return_counts=True)
                yield pd.DataFrame({"quarter": quarter, "shard": shards, "n": n})

    sizes = items.mapInPandas(count, "quarter int, shard bigint, n bigint").groupBy("quarter", "shard").agg(F.sum("n").alias("n"))
    # A dense group cannot be divided by distance; its shard is searched in equal parts instead.
    parts = {(row["quarter"], row["shard"]): -(-row["n"] // (2 * SHARD_ITEMS)) for row in sizes.collect()}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = batch["fp"].to_numpy(np.int64)
            for quarter in range(4):
                own = homes(fps, quarter)
                for shard, rows in _shards(trees[quarter], _quarter(fps, quarter), np.arange(len(fps)), max_bits // 4):
                    rows = rows[own[rows] <= shard]  # the other shard of a pair needn't ask back
                    n = parts.get((quarter, shard), 0)
                    for part in range(n):
                        lies, asks = own[rows] == shard, fps[rows] % n == part
                        some = asks | lies
                        yield pd.DataFrame({"quarter": quarter, "shard": shard, "part": part, "fp": fps[rows][some],
                                            "asks": asks[some], "lies": lies[some]})

    def join(group: pd.DataFrame) -> pd.DataFrame:
        fps = group["fp"].to_numpy(np.int64)
        a, b = spanning_links(fps, np.flatnonzero(group["lies"]), np.flatnonzero(group["asks"]), max_bits, group["quarter"].iloc[0])
        return pd.DataFrame({"a": fps[a], "b": fps[b]})

    dealt = items.mapInPandas(deal, "quarter int, shard bigint, part bigint, fp bigint, asks boolean, lies boolean")
    return dealt.groupBy("quarter", "shard", "part").applyInPandas(join, "a bigint, b bigint")


# -- one shard ------------------------------------------------------------

def spanning_links(fps: np.ndarray, points: np.ndarray, queries: np.ndarray, max_bits: int, quarter: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect whatever is connected by close pairs of ``queries`` x ``points``.

    Sees the pairs that are close in one quarter; the other quarters find the rest.
    """
    root = np.arange(len(fps))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0

    def merge() -> None:
        nonlocal root, held
        if not found:
            return
        a, b = (np.concatenate(side) for side in zip(*found))
        found.clear()
        held = 0
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root != (jumped := root[root])).any():
                root = jumped

    for asking, lying in _near_blocks(_quarter(fps, quarter), points, queries, max_bits // 4):
        near = np.bitwise_count(fps[asking][:, None] ^ fps[lying][None, :]) <= max_bits
        ask, hit = np.divmod(np.flatnonzero(near), len(lying))
        if len(ask) > 4 * (len(asking) + len(lying)):  # a dense group: keep only what isn't connected yet
            merge()
            new = root[asking[ask]] != root[lying[hit]]
            ask, hit = ask[new], hit[new]
        if len(ask):
            found.append((asking[ask], lying[hit]))
            held += len(ask)
            if held > 1 << 21:
                merge()
    merge()
    child = np.flatnonzero(root != np.arange(len(fps)))
    return child, root[child]


def _near_blocks(values: np.ndarray, points: np.ndarray, queries: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of queries and points that hold every close pair; the triangle bound rules out the rest."""
    if not len(points) or not len(queries):
        return
    if len(points) > 24:
        vantage = values[points[len(points) // 2]]
        away = np.bitwise_count(values[points] ^ vantage).astype(np.int16)
        cut = int(np.median(away))
        cut -= cut == away.max()
        if cut >= away.min():
            asked = np.bitwise_count(values[queries] ^ vantage).astype(np.int16)
            yield from _near_blocks(values, points[away <= cut], queries[asked <= cut + reach], reach)
            yield from _near_blocks(values, points[away > cut], queries[asked > cut - reach], reach)
            return
    for left in range(0, len(points), 1 << 12):
        lying = points[left:left + (1 << 12)]
        step = max(1, _BLOCK // len(lying))
        for top in range(0, len(queries), step):
            yield queries[top:top + step], lying
