"""Random forest (Breiman, 2001) for a 0/1 label over any number of rows.

- Each tree learns from its own bootstrap sample: a row counts Poisson(1) times,
  drawn from a hash of the row, so the forest doesn't depend on how Spark split
  the input.  Exact copies of a row are drawn together.
- A split takes the best Gini gain among ``sqrt`` of the features, drawn anew for
  each node, and cuts between ``max_bins`` quantile bins.
- Rows are kept as one byte per feature.  Nodes with many rows are split from
  counts that all tasks add up; nodes with at most ``task_rows`` rows are finished
  in one task, many nodes at once.  Either way a row is dropped from a tree as
  soon as its node holds one label only, which most rows reach after a few levels.
- Sister leaves that predict the same label are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

NODE = np.dtype([("feature", "i8"), ("cut", "i8"), ("left", "i8"), ("depth", "i8"), ("rows", "f8"), ("ones", "f8"), ("gain", "f8")])
SPLIT = np.dtype([("feature", "i8"), ("cut", "i8"), ("rows", "f8"), ("ones", "f8"), ("gain", "f8")])
CHUNK_ROWS, PARTITION_ROWS, TASK_ROWS = 125_000, 1_000_000, 500_000
#: Smaller nodes are split many at once.
FEW_ROWS, NODES_AT_ONCE = 4_000, 512
#: A code holds a value's bin and the row's label: 2 * bin + label.
CODES = 256
LEAST_GAIN = 1e-12
#: Nodes with a smaller share of the rows list them, others mark them.
MARKED_SHARE = 1 / 32
BATCHES_AT_ONCE = 25
#: How often a row counts, by 16 random bits.
POISSON = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)]), (np.arange(65_536) + 0.5) / 65_536).astype("u1")


def even_partitions(n: int, cores: int) -> int:
    """Partitions of at most ``PARTITION_ROWS`` rows, as many for each core."""
    return cores * max(1, -(-n // (cores * PARTITION_ROWS)))


def bin_edges(features: DataFrame, columns: list[str], max_bins: int) -> list[np.ndarray]:
    """Per column the upper limits of all bins but the last: between all values if they are few, else quantiles."""
    steps = F.array(*[F.lit(i / max_bins) for i in range(1, max_bins)])
    row = features.agg(*[F.percentile(c, steps).alias(c) for c in columns], *[F.approx_count_distinct(c).alias(f"n_{c}") for c in columns]).first()
    edges = {c: np.unique(row[c]) for c in columns}
    few = [c for c in columns if row[f"n_{c}"] <= 0.8 * max_bins]
    if few:
        for c, values in features.agg(*[F.collect_set(c).alias(c) for c in few]).first().asDict().items():
            values = np.sort(values)
            if len(values) <= max_bins:
                edges[c] = (values[:-1] + values[1:]) / 2
    return [edges[c] for c in columns]


def _codes(values: list[np.ndarray], edges: list[np.ndarray]) -> np.ndarray:
    """Each value's bin, as a byte; a value above an edge is in a later bin."""
    return np.stack([np.searchsorted(e, v).astype("u1") for v, e in zip(values, edges)])


def _histogram(codes: np.ndarray, rows: np.ndarray, weights: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """Weighted rows of one node by drawn feature, bin and label; ``weights`` are those of ``rows``."""
    weights = weights.astype("f8")
    return np.stack([np.bincount(codes[f].take(rows), weights, CODES) for f in drawn]).reshape(-1, CODES // 2, 2)


def _histograms(codes: np.ndarray, rows: np.ndarray, weights: np.ndarray, slots: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """The same for many nodes; ``slots`` are the rows' places among them."""
    flat, weights, first = codes.ravel(), weights.take(rows), slots * CODES
    return np.stack([np.bincount(first + flat.take(drawn[slots, j] * codes.shape[1] + rows), weights, len(drawn) * CODES).reshape(-1, CODES // 2, 2)
                     for j in range(drawn.shape[1])], axis=1)


def _best_splits(counts: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """Each node's split with the highest Gini gain, from its histogram."""
    below = counts.cumsum(axis=2)
    total = below[:, :, -1:]
    n = total[:, 0, 0].sum(axis=-1)

    def purity(side):
        return (side ** 2).sum(axis=-1) / np.maximum(side.sum(axis=-1), 1)

    gains = (purity(below) + purity(total - below) - purity(total)).reshape(len(counts), -1)
    best, node = gains.argmax(axis=1), np.arange(len(counts))
    place, cut = np.divmod(best, counts.shape[2])
    out = np.zeros(len(counts), SPLIT)
    out["feature"], out["cut"], out["gain"] = drawn[node, place], cut, gains[node, best] / n
    out["rows"], out["ones"] = below[node, place, cut].sum(axis=-1), below[node, place, cut, 1]
    return out


def _split(nodes: np.ndarray, ids: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """The tree with two children under each node that gains by its split."""
    ids, splits = ids[splits["gain"] > LEAST_GAIN], splits[splits["gain"] > LEAST_GAIN]
    children = np.zeros(2 * len(ids), NODE)
    children["feature"], children["depth"] = -1, np.repeat(nodes["depth"][ids] + 1, 2)
    for name in ("rows", "ones"):
        children[name][::2], children[name][1::2] = splits[name], nodes[name][ids] - splits[name]
    for name in ("feature", "cut", "gain"):
        nodes[name][ids] = splits[name]
    nodes["left"][ids] = len(nodes) + 2 * np.arange(len(ids))
    return np.concatenate([nodes, children])


def _open(nodes: np.ndarray, first: int, max_depth: int) -> np.ndarray:
    """Nodes from ``first`` on that hold both labels and may be split."""
    new = nodes[first:]
    return first + np.flatnonzero((new["ones"] > 0) & (new["ones"] < new["rows"]) & (new["depth"] < max_depth))


def _draw_features(rng: np.random.Generator, nodes: int, features: int) -> np.ndarray:
    return rng.random((nodes, features)).argsort(axis=1)[:, :math.ceil(math.sqrt(features))]


def _merged(nodes: np.ndarray, roots: int = 1) -> np.ndarray:
    """The tree without sister leaves that predict the same label."""
    says_one = nodes["ones"] * 2 > nodes["rows"]
    levels = range(nodes["depth"].min(), nodes["depth"].max() + 1)
    for depth in reversed(levels):
        ids = np.flatnonzero((nodes["depth"] == depth) & (nodes["feature"] >= 0))
        left = nodes["left"][ids]
        same = (nodes["feature"][left] < 0) & (nodes["feature"][left + 1] < 0) & (says_one[left] == says_one[left + 1])
        nodes["feature"][ids[same]] = -1
    kept = np.arange(len(nodes)) < roots
    for depth in levels:
        left = nodes["left"][(nodes["depth"] == depth) & (nodes["feature"] >= 0) & kept]
        kept[left] = kept[left + 1] = True
    nodes["left"] = np.where(nodes["feature"] >= 0, (np.cumsum(kept) - 1)[nodes["left"]], 0)
    return nodes[kept]


def _finish(nodes: np.ndarray, codes: np.ndarray, weights: np.ndarray, node: np.ndarray, max_depth: int, rng: np.random.Generator) -> np.ndarray:
    """Grows the subtrees under ``nodes`` to their end; ``node`` is each row's place among them."""
    roots, order = len(nodes), np.argsort(node, kind="stable")
    waiting = list(enumerate(np.split(order, np.searchsorted(node[order], np.arange(1, roots)))))
    few = []
    while waiting:
        i, rows = waiting.pop()
        if len(rows) < FEW_ROWS:
            few.append((i, rows))
        elif len(_open(nodes[i:i + 1], 0, max_depth)):
            drawn, left = _draw_features(rng, 1, len(codes)), len(nodes)
            nodes = _split(nodes, np.array([i]), _best_splits(_histogram(codes, rows, weights.take(rows), drawn[0])[None], drawn))
            if len(nodes) > left:
                above = codes[nodes["feature"][i]].take(rows) > 2 * nodes["cut"][i] + 1
                waiting += [(left, rows.compress(~above)), (left + 1, rows.compress(above))]
    if few:
        ids = np.array([i for i, _ in few])
        rows, node = np.concatenate([r for _, r in few]), np.repeat(ids, [len(r) for _, r in few])
        ids = ids[np.isin(ids, _open(nodes, 0, max_depth))]
        while len(ids):
            slots = _places(nodes, ids)[node]
            kept = np.flatnonzero(slots >= 0)
            kept = kept[np.argsort(slots[kept], kind="stable")]
            rows, node, slots = rows[kept], node[kept], slots[kept]
            drawn, splits = _draw_features(rng, len(ids), len(codes)), []
            for first in range(0, len(ids), NODES_AT_ONCE):
                part, some = slice(*np.searchsorted(slots, [first, first + NODES_AT_ONCE])), drawn[first:first + NODES_AT_ONCE]
                splits.append(_best_splits(_histograms(codes, rows[part], weights, slots[part] - first, some), some))
            before = len(nodes)
            nodes = _split(nodes, ids, np.concatenate(splits))
            inner = nodes["feature"][node] >= 0
            rows, node = rows[inner], node[inner]
            node = nodes["left"][node] + (codes[nodes["feature"][node], rows] > 2 * nodes["cut"][node] + 1)
            ids = _open(nodes, before, max_depth)
    return _merged(nodes, roots)


def _reach(columns: np.ndarray, rows: np.ndarray, root: int, feature: list, limit: list, left: list, wanted: list) -> Iterator[tuple[int, np.ndarray]]:
    """Each wanted node with those of ``rows`` that reach it; other nodes without a wanted one below are passed over."""
    waiting = [(root, rows)]
    while waiting:
        i, rows = waiting.pop()
        if len(rows):
            if feature[i] < 0:
                yield i, rows
            else:
                above = columns[feature[i]].take(rows) > limit[i]
                waiting += [(child, rows.compress(side)) for child, side in ((left[i], ~above), (left[i] + 1, above)) if wanted[child]]


def _reach_from_all(columns: np.ndarray, root: int, feature: list, limit: list, left: list, wanted: list) -> Iterator[tuple[int, np.ndarray]]:
    """:func:`_reach` for all rows: whole columns are compared until few rows are left."""
    waiting = [(root, np.ones(columns.shape[1], bool))]
    while waiting:
        i, held = waiting.pop()
        if feature[i] < 0 or np.count_nonzero(held) < MARKED_SHARE * len(held):
            yield from _reach(columns, np.flatnonzero(held), i, feature, limit, left, wanted)
        else:
            above = columns[feature[i]] > limit[i]
            waiting += [(child, held & side) for child, side in ((left[i], ~above), (left[i] + 1, above)) if wanted[child]]


def _ways(nodes: np.ndarray, ids: np.ndarray) -> list[list]:
    """What :func:`_reach` needs to find the leaves ``ids`` of a tree."""
    wanted = np.isin(np.arange(len(nodes)), ids)
    for depth in reversed(range(nodes["depth"].max())):
        above = np.flatnonzero((nodes["depth"] == depth) & (nodes["feature"] >= 0))
        wanted[above] = wanted[nodes["left"][above]] | wanted[nodes["left"][above] + 1]
    return [x.tolist() for x in (nodes["feature"], 2 * nodes["cut"] + 1, nodes["left"], wanted)]


class Forest:
    """Trees as one table of nodes: ``feature`` (-1 in a leaf), ``threshold``, ``left`` (``right`` is next), ``share`` of ones, ``gain``."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by("node")
        self.nodes = {c: self.table[c].to_numpy() for c in table.column_names}

    def importances(self, features: int) -> np.ndarray:
        """Gain times rows per feature, each tree and the sum scaled to 1."""
        n = self.nodes
        inner = n["feature"] >= 0
        tree, gain = n["tree"][inner], (n["gain"] * n["rows"])[inner]
        total = np.bincount(n["feature"][inner], gain / np.bincount(tree, gain)[tree], features)
        return total / max(total.sum(), LEAST_GAIN)

    def probability(self, spark: SparkSession, columns: list[str]) -> Column:
        """Mean share of ones in the leaves that a row reaches."""
        feature, threshold = self.nodes["feature"], self.nodes["threshold"]
        edges = [np.unique(threshold[feature == f]) for f in range(len(columns))]
        cut = np.zeros(len(feature), "i8")
        for f, e in enumerate(edges):
            cut[feature == f] = np.searchsorted(e, threshold[feature == f])
        roots = np.flatnonzero(np.diff(self.nodes["tree"], prepend=-1))
        shared = spark.sparkContext.broadcast((feature, cut, self.nodes["left"], self.nodes["share"], roots, edges))

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            *ways, share, roots, edges = shared.value
            ways, share = [w.tolist() for w in (*ways, share > 0)], share.tolist()  # below a node without ones, no leaf adds to a score
            while held := [_codes([b[c].to_numpy("f8") for c in b], edges) for b in islice(batches, BATCHES_AT_ONCE)]:
                codes = np.concatenate(held, axis=1)
                total = np.zeros(codes.shape[1])
                for root in roots.tolist():
                    for leaf, reached in _reach_from_all(codes, root, *ways):
                        total[reached] += share[leaf]
                yield pd.Series(total / len(roots))

        return score(F.struct(*columns))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        return cls(spark.read.parquet(path).toArrow())


def fit_forest(features: DataFrame, columns: list[str], label: str, keys: list[str], n: int, trees: int, max_depth: int,
               max_bins: int = 128, seed: int = 42, task_rows: int = TASK_ROWS) -> Forest:
    """Trains on all ``n`` rows of ``features``; ``keys`` tell rows with equal values apart."""
    if max_bins > CODES // 2:
        raise ValueError(f"at most {CODES // 2} bins fit in a byte with the label")
    sc = features.sparkSession.sparkContext
    edges, width = bin_edges(features, columns, max_bins), len(columns)
    cores = sc.defaultParallelism
    chunk_rows = min(CHUNK_ROWS, n // (2 * cores) + 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows as bytes, many to a record."""
        held, size = [], 0

        def record():
            codes, draws = (np.concatenate(x, axis=-1) for x in zip(*held))
            return pa.RecordBatch.from_pydict({"codes": [codes.tobytes()], "draws": [draws.tobytes()]})

        for batch in batches:
            bins = _codes([batch.column(c).to_numpy(zero_copy_only=False) for c in columns], edges)
            held.append((2 * bins + batch.column(label).to_numpy().astype("u1"), batch.column("draws").to_numpy()))
            size += len(batch)
            if size >= chunk_rows:
                yield record()
                held, size = [], 0
        if size:
            yield record()

    draws = F.xxhash64(*keys, label, *[F.col(c).cast("float") for c in columns])  # floats: the last digits of a sum may differ between runs
    packed = (features.select(*columns, label, draws.alias("draws")).mapInArrow(pack, "codes binary, draws binary")
              .repartition(even_partitions(n, cores)).persist(StorageLevel.MEMORY_AND_DISK))
    chunks = packed.rdd.map(lambda r: (np.frombuffer(r.codes, "u1").reshape(width, -1), np.frombuffer(r.draws, "u8")))
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 2 ** 63, trees, dtype="u8") * np.uint64(2) + np.uint64(1)

    def sample(draws: np.ndarray, tree: int) -> np.ndarray:
        return POISSON.take((draws * factors[tree]) >> np.uint64(48), mode="clip")

    def drawn_rows(codes: np.ndarray, draws: np.ndarray, tree: int, ways: list[list]):
        """Each wanted node with its rows in the tree's sample and how often they count; only rows that reach such a node are drawn."""
        for i, rows in _reach_from_all(codes, 0, *ways):
            weights = sample(draws.take(rows), tree)
            drawn = weights > 0
            yield i, rows.compress(drawn), weights.compress(drawn)

    def root_counts(part):
        for codes, draws in part:
            ones = np.flatnonzero(codes[0] & 1 > 0)
            yield np.array([(w.sum(), w.take(ones).sum()) for w in (sample(draws, t) for t in range(trees))], "f8")

    def large_counts(part):
        part = list(part)
        for t, (nodes, ids, drawn) in enumerate(shared.value):
            if len(ids):
                ways, place, counts = _ways(nodes, ids), dict(zip(ids.tolist(), drawn)), {}
                for codes, draws in part:
                    for i, rows, weights in drawn_rows(codes, draws, t, ways):
                        counts[t, i] = counts.get((t, i), 0) + _histogram(codes, rows, weights, place[i])
                yield from counts.items()

    def best_split(item):
        (t, i), counts = item
        _, ids, drawn = shared.value[t]
        return (t, i), _best_splits(counts[None], drawn[ids == i])[0]

    def small_rows(part):
        part = list(part)
        for t, (nodes, ids, group) in enumerate(shared.value):
            if len(ids):
                ways, place = _ways(nodes, ids), _places(nodes, ids)
                for codes, draws in part:
                    found = {}
                    for i, rows, weights in drawn_rows(codes, draws, t, ways):
                        found.setdefault(int(group[place[i]]), []).append((place[i], rows, weights))
                    for g, nodes_rows in found.items():
                        places, rows, weights = zip(*nodes_rows)
                        yield (t, g), (codes.take(np.concatenate(rows), axis=1), np.concatenate(weights), np.repeat(places, [len(r) for r in rows]).astype("i4"))

    def finished(item):
        (t, g), parts = item
        nodes, ids, group = shared.value[t]
        codes, weights, places = (np.concatenate(x, axis=-1) for x in zip(*parts))
        ids = ids[group == g]
        return t, ids, _finish(nodes[ids], codes, weights.astype("f8"), places - np.searchsorted(group, g), max_depth, np.random.default_rng([seed, t, g]))

    try:
        forest = [np.array([(-1, 0, 0, 0, rows, ones, 0)], NODE) for rows, ones in chunks.mapPartitions(root_counts).sum()]
        small, fresh = [[] for _ in forest], [0] * trees
        while True:
            large = []
            for t, nodes in enumerate(forest):
                ids = _open(nodes, fresh[t], max_depth)
                big = nodes["rows"][ids] > task_rows
                small[t].append(ids[~big])
                large.append((nodes, ids[big], _draw_features(rng, big.sum(), width)))
            if not any(len(ids) for _, ids, _ in large):
                break
            shared = sc.broadcast(large)
            splits = [np.zeros(len(ids), SPLIT) for _, ids, _ in large]
            for (t, i), split in (chunks.mapPartitions(large_counts).reduceByKey(np.add, 2 * cores)
                                  .map(best_split).collect()):
                splits[t][np.searchsorted(large[t][1], i)] = split
            fresh = [len(nodes) for nodes in forest]
            forest = [_split(nodes, ids, s) for (nodes, ids, _), s in zip(large, splits)]
        ends = [np.concatenate(ids) for ids in small]
        shared = sc.broadcast([(nodes, ids, (np.cumsum(nodes["rows"][ids]) // task_rows).astype("i8")) for nodes, ids in zip(forest, ends)])
        for t, ids, grown in chunks.mapPartitions(small_rows).groupByKey(4 * cores).map(finished).collect():
            grown["left"][grown["feature"] >= 0] += len(forest[t]) - len(ids)
            forest[t][ids] = grown[:len(ids)]
            forest[t] = np.concatenate([forest[t], grown[len(ids):]])
    finally:
        packed.unpersist()
    return _as_forest([_merged(nodes) for nodes in forest], edges)


def _places(nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Each node's place in ``ids``, -1 for others."""
    slot = np.full(len(nodes), -1)
    slot[ids] = np.arange(len(ids))
    return slot


def _as_forest(trees: list[np.ndarray], edges: list[np.ndarray]) -> Forest:
    nodes = np.concatenate(trees)
    sizes = [len(t) for t in trees]
    inner = nodes["feature"] >= 0
    limits = np.zeros((len(edges), max(map(len, edges)) + 1))
    for i, e in enumerate(edges):
        limits[i, :len(e)] = e
    return Forest(pa.table({
        "node": np.arange(len(nodes)), "tree": np.repeat(np.arange(len(trees)), sizes), "feature": nodes["feature"],
        "threshold": np.where(inner, limits[nodes["feature"], np.where(inner, nodes["cut"], 0)], 0.0),
        "left": np.where(inner, nodes["left"] + np.repeat(np.cumsum(sizes) - sizes, sizes), 0),
        "share": nodes["ones"] / np.maximum(nodes["rows"], 1), "rows": nodes["rows"], "gain": nodes["gain"]}))
