"""Finds benchmark passages in training texts, also where some words differ.

Fixed masks pick some tokens of a short span and ignore the others; the picked
tokens are hashed together.  A changed word leaves the hashes whole whose mask
ignores it.  The masks are chosen so that one of them ignores the changed words
wherever they are, as long as enough tokens agree, so a training text that
repeats a benchmark item always shares a hash with it.

The hashes of items and texts are joined.  Around each shared hash both token
sequences are laid side by side, and the item counts as found where enough
tokens agree.  So that the texts' hashes need not all be shuffled, a bit table
of fixed size, filled from the items' hashes, first drops nearly all that no
item has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from deskpulse.session import new_work_dir

#: Longest span for which masks are searched; a longer overlap is divided.
SPAN = 13
#: Texts meet items in blocks of so many tokens.
BLOCK_TOKENS = 1024
#: A hash or an item that very many texts hold is joined in so many parts.
PARTS = 16
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
_SIEVE_BITS = 26


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the words, without case or ASCII punctuation."""
    return np.fromiter(map(crc32, _WORD.findall((text or "").lower().encode())), np.uint64)


@cache
def masks(width: int, agreement: float) -> tuple[str, ...]:
    """Masks, 1 for a token that counts and 0 for one that is ignored, for overlaps of ``width`` tokens.

    However the changed tokens lie, if the share ``agreement`` is equal, one of
    the masks fits into the overlap and ignores them all.
    """
    changes = max(n for n in range(width + 1) if width - n >= agreement * width)
    parts = -(-width // SPAN)  # one of them has no more than its share of the changes
    width, changes = width // parts, changes // parts
    picked = max(1, min(round(0.6 * width), width - changes)) if changes else width
    left = {sum(1 << at for at in some) for some in combinations(range(width), min(changes, width - 1))}
    ignored = {}
    for rest in combinations(range(1, width), picked - 1):
        mask = sum(1 << at for at in (0, *rest))
        shifted = [mask << by for by in range(width - max(rest, default=0))]
        ignored[mask] = {changed for changed in left if any(not changed & m for m in shifted)}
    out = []
    while left:
        best = max(ignored, key=lambda mask: len(ignored[mask] & left))
        out.append(f"{best:b}"[::-1])
        left -= ignored[best]
    return tuple(out)


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the picked tokens at each position of the mask."""
    n = len(words) - len(mask) + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out = np.full(n, len(mask), np.uint64)
    for at, picked in enumerate(mask):
        if picked == "1":
            out += words[at:at + n] * _FACTORS[at]
    return (out ^ out >> np.uint64(29)) * _FACTORS[-1]


def _cells(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for each hash in the bit table."""
    return hashes >> np.uint64(64 - _SIEVE_BITS), hashes >> np.uint64(12) & np.uint64((1 << _SIEVE_BITS) - 1)


def _maybe_known(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that an item may have."""
    places = np.arange(len(hashes))
    for cells in _cells(hashes):
        cells = cells[places]
        places = places[table[cells >> np.uint64(6)] >> (cells & np.uint64(63)) & np.uint64(1) == 1]
    return places


def _hashed_items(benchmark: DataFrame, overlap: int, agreement: float) -> DataFrame:
    """``(item, item_id, n_tokens, item_tokens, seeds)`` for each row of the benchmark that has tokens."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, item_id, text in zip(batch["item"], batch["item_id"], batch["text"]):
                words = tokens(text)
                if len(words):
                    found = [seeds(words, mask) for mask in masks(min(overlap, len(words)), agreement)]
                    rows.append((item, item_id, len(words), words.astype(np.uint32).tobytes(),
                                 [{"hash": h, "at": at} for some in found for at, h in enumerate(some.view(np.int64).tolist())]))
            yield pd.DataFrame(rows, columns=["item", "item_id", "n_tokens", "item_tokens", "seeds"])

    key = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id", "text").mapInPandas(
        hashed, f"item bigint, item_id {key}, n_tokens int, item_tokens binary, seeds array<struct<hash:bigint,at:int>>")


def _bit_table(items: DataFrame) -> np.ndarray:
    """The items' hashes as a table of 2^26 bits (8 MB), whatever their number."""
    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = np.concatenate(_cells(batch["hash"].to_numpy(np.int64).view(np.uint64)))
            yield pd.DataFrame({"word": (both >> np.uint64(6)).astype(np.int64), "bits": (np.uint64(1) << (both & np.uint64(63))).view(np.int64)})

    hashes = items.select(F.explode("seeds.hash").alias("hash"))
    words = hashes.mapInPandas(cells, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(1 << _SIEVE_BITS - 6, np.uint64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def _hashed_texts(docs: DataFrame, table: np.ndarray, all_masks: list[str], overlap: int) -> DataFrame:
    """``(row, doc_id, block, tokens, seeds)``: the texts that may share a hash with an item, in blocks of tokens.

    A block also holds the first tokens of the next one, so that each overlap lies whole in the block where it begins.
    """
    known = docs.sparkSession.sparkContext.broadcast(table)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                words = tokens(text)
                blocks: dict[int, list[dict[str, int]]] = {}
                for mask in all_masks:
                    hashes = seeds(words, mask)
                    places = _maybe_known(known.value, hashes)
                    for at, h in zip(places.tolist(), hashes[places].view(np.int64).tolist()):
                        blocks.setdefault(at // BLOCK_TOKENS, []).append({"hash": h, "at": at})
                if blocks:
                    short = words.astype(np.uint32)
                    rows += [(row, doc_id, start // BLOCK_TOKENS, short[start:start + BLOCK_TOKENS + overlap - 1].tobytes(),
                              blocks.get(start // BLOCK_TOKENS, [])) for start in range(0, len(words), BLOCK_TOKENS)]
            yield pd.DataFrame(rows, columns=["row", "doc_id", "block", "tokens", "seeds"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInPandas(
        hashed, f"row bigint, doc_id {key}, block int, tokens binary, seeds array<struct<hash:bigint,at:int>>")


def _agreement(pairs: DataFrame, overlap: int) -> DataFrame:
    """For each block of a text laid beside an item, ``n_same`` equal tokens and at most ``best`` in one overlap."""
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for block, offset, n_tokens, text, item in zip(*(batch[name] for name in ("block", "offset", "n_tokens", "tokens", "item_tokens"))):
                words, passage = np.frombuffer(text, np.uint32), np.frombuffer(item, np.uint32)
                start = max(0, offset - block * BLOCK_TOKENS)
                size, width = min(len(words) - start, len(passage)), min(overlap, n_tokens)
                same = words[start:start + size] == passage[:size]
                sums = np.concatenate([[0], np.cumsum(same)])
                out.append((int(sums[min(size, BLOCK_TOKENS - start)]), int((sums[width:] - sums[:-width]).max()) if size >= width else 0))
            yield batch[["row", "doc_id", "item", "item_id", "n_tokens", "offset"]].assign(n_same=[n for n, _ in out], best=[b for _, b in out])

    keys = {name: pairs.schema[name].dataType.simpleString() for name in ("doc_id", "item_id")}
    return pairs.mapInPandas(compared, f"row bigint, doc_id {keys['doc_id']}, item bigint, item_id {keys['item_id']}, n_tokens int, offset int, n_same int, best int")


def _part(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(PARTS)).cast("int").alias("part")


def find_leaks(docs: DataFrame, benchmark: DataFrame, overlap: int = 13, agreement: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, n_tokens, n_same)`` for each text of ``docs`` that repeats an item of ``benchmark(item_id, text)``.

    An item is found where, in some ``overlap`` successive tokens (all of a
    shorter item's), at least the share ``agreement`` is equal.  An item of a few
    common words is thus found in many texts.  NULL and empty texts and items
    are never found.  Repeated rows each give their own result.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "leaks")
    _hashed_items(benchmark, overlap, agreement).write.parquet(folder + "/items")
    items = spark.read.parquet(folder + "/items")
    widths = [row[0] for row in items.select(F.least("n_tokens", F.lit(overlap))).distinct().collect()]  # at most ``overlap``
    all_masks = sorted({mask for width in widths for mask in masks(width, agreement)})
    _hashed_texts(docs, _bit_table(items), all_masks, overlap).write.parquet(folder + "/texts")
    texts = spark.read.parquet(folder + "/texts")

    every_part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    in_texts = texts.select("row", F.explode("seeds").alias("seed")).select("row", "seed.hash", F.col("seed.at").alias("place"), _part("row"))
    in_items = items.select("item", "n_tokens", F.explode("seeds").alias("seed")).select("item", "n_tokens", "seed.*", every_part)
    laid = in_texts.join(in_items, ["hash", "part"]).select("row", "item", "n_tokens", (F.col("place") - F.col("at")).alias("offset")).distinct()
    size = F.lit(BLOCK_TOKENS)
    first = F.floor(F.greatest("offset", F.lit(0)) / size).cast("int")
    last = F.floor((F.col("offset") + F.col("n_tokens") - 1) / size).cast("int")
    pairs = (laid.select("row", "item", "offset", F.explode(F.sequence(first, last)).alias("block"), _part("row"))
             .join(texts.drop("seeds"), ["row", "block"])
             .join(items.select("item", "item_id", "n_tokens", "item_tokens", every_part), ["item", "part"]))
    begin = F.greatest(F.lit(0), F.col("block") * size - F.col("offset"))
    beside = pairs.withColumn("item_tokens", F.substring("item_tokens", begin * 4 + 1, F.lit(4 * (BLOCK_TOKENS + overlap))))
    row = ["row", "doc_id", "item", "item_id", "n_tokens"]
    return (_agreement(beside, overlap).groupBy(*row, "offset").agg(F.sum("n_same").cast("int").alias("n_same"), F.max("best").alias("best"))
            .where(F.col("best") >= agreement * F.least("n_tokens", F.lit(overlap)))
            .groupBy(*row).agg(F.max("n_same").alias("n_same")).select("doc_id", "item_id", "n_tokens", "n_same"))
