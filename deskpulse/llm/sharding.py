"""Deals rows out to shards on a consistent-hash ring with bounded loads.

The ring has a fixed number of cells.  Every shard owns many points on it, and
a row belongs to the first point clockwise of its key's cell.  A shard takes
no more rows than its bound - the mean, rounded up or down - and what is over
continues clockwise to the next shard with room.  So counts differ by at most
one, and most rows stay where their key alone would put them.

Rows of one cell all take the same way, so where they go is settled on the
counts of the cells, whose number does not depend on the data.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window, functions as F

POINTS_PER_SHARD = 128
CELLS = 1 << 14


def ring(shards: int) -> list[int]:
    """The shard that owns each cell."""
    points = sorted((int.from_bytes(hashlib.sha256(f"{shard}/{point}".encode()).digest()[:8], "big") % CELLS, shard)
                    for shard in range(shards) for point in range(POINTS_PER_SHARD))
    return [points[bisect_left(points, (cell, -1)) % len(points)][1] for cell in range(CELLS)]


def flows(counts: dict[int, int], owners: list[int], shards: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``(cell, shard, first rank, end rank, first slot)`` for every run of a cell's rows."""
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    over = []
    for cell, n in sorted(counts.items()):
        own = owners[cell]
        taken = min(n, room[own] - filled[own])
        if taken:
            yield cell, own, 0, taken, filled[own]
            filled[own] += taken
        if taken < n:
            over.append((cell, taken, n))
    for cell, start, end in over:
        at = cell
        while start < end:
            at = (at + 1) % len(owners)
            shard = owners[at]
            if taken := min(end - start, room[shard] - filled[shard]):
                yield cell, shard, start, start + taken, filled[shard]
                filled[shard] += taken
                start += taken


def shard_rows(docs: DataFrame, shards: int) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs(doc_id, text)``.

    ``size`` is the text's UTF-8 length plus 8 (8 for NULL); ``slot`` is a
    row's place in its shard, from 0 without gaps.  Rows with an equal or NULL
    key share a cell and are told apart by checksum and size; rows equal in
    all of these take adjacent places.
    """
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), cell.alias("cell"))
    counts = {row["cell"]: row["count"] for row in docs.groupBy(cell.alias("cell")).count().collect()}
    ways = docs.sparkSession.createDataFrame(list(flows(counts, ring(shards), shards)),
                                             "cell int, shard int, start bigint, end bigint, first_slot bigint")
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")) - 1
    # As many rows as cells and shards at most.
    return (rows.withColumn("rank", rank).join(F.broadcast(ways), "cell").where("rank >= start AND rank < end")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("start")).alias("slot")))
