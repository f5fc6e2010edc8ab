"""A Merkle manifest of a document table: one digest per source, one for all, and each document's proof.

A document's place among its source's leaves is read from a bitmap of that
source's ids: non-empty 64-bit words, each with the number of leaves before it.
The place is that number plus the bits set below the document's own, so the
documents are never sorted.  The tree is built from keyed blocks: each node goes
to its slot in an array of 3**6, and one task reduces the six levels above it.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from deskpulse.llm.running_totals import with_start
from deskpulse.session import new_work_dir

WIDTH, LEVELS = 3, 6
BLOCK = WIDTH ** LEVELS
NO_ID = -(1 << 57) - 1  # the word of NULL ids, below those of all others
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def record_digest(*values: Column | str) -> Column:
    """The hex SHA-256 of a record: each value as its UTF-8 length, a colon and the value, or ``-`` if NULL."""
    texts = [F.col(v).cast("string") if isinstance(v, str) else v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def leaf_places(leaves: DataFrame) -> DataFrame:
    """``leaves(doc_id, tree, leaf, ...)`` with ``place``, from 0 within each tree by ascending doc_id, NULL first, and the tree's ``size``.

    Leaves that share an id stand in the order of their digests.
    """
    at = F.coalesce(F.col("doc_id").bitwiseAND(63), F.lit(0)).cast("int")
    rows = leaves.withColumns({"_word": F.coalesce(F.shiftright("doc_id", 6), F.lit(NO_ID)), "_at": at})
    words = rows.groupBy("tree", "_word").agg(F.bit_or(F.expr("shiftleft(1L, _at)")).alias("_bits"), F.count("*").alias("_leaves"))
    words = with_start(words, ["tree", "_word"], "_leaves")
    trees = words.groupBy("tree").agg(F.min("start").alias("_first"), F.sum("_leaves").alias("size"))
    found = rows.join(words.join(trees, "tree"), ["tree", "_word"])
    below = F.bit_count(F.expr("_bits & ~shiftleft(-1L, _at)"))
    single = F.bit_count("_bits") == F.col("_leaves")
    by_digest = F.row_number().over(Window.partitionBy("tree", "_word").orderBy("doc_id", "leaf")) - 1
    placed = found.where(single).withColumn("_in_word", below).unionByName(found.where(~single).withColumn("_in_word", by_digest))
    return placed.select(*leaves.columns, (F.col("start") - F.col("_first") + F.col("_in_word")).alias("place"), "size")


def _reduce_block(nodes: pd.DataFrame) -> pd.DataFrame:
    """Adds to each node of a block what stands beside it on every level, and the block's digest."""
    level = [""] * len(nodes)
    slots = (nodes["place"] % BLOCK).tolist()
    for slot, digest in zip(slots, nodes["digest"]):
        level[slot] = digest
    before, after = [[] for _ in slots], [[] for _ in slots]
    whole, span = nodes["size"].iloc[0] <= BLOCK, 1
    for _ in range(LEVELS):
        if whole and len(level) == 1:
            break
        for i, slot in enumerate(slots):
            at = slot // span
            run = at - at % WIDTH
            before[i].append("".join(level[run:at]))
            after[i].append("".join(level[at + 1:run + WIDTH]))
        level = [sha256("".join(level[i:i + WIDTH]).encode()).hexdigest() for i in range(0, len(level), WIDTH)]
        span *= WIDTH
    return nodes.assign(before=before, after=after, top=level[0])


def _reduced(nodes: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """``nodes(tree, place, size, digest, ...)`` with the way to their block's digest, and the blocks as the next nodes."""
    added = {"before": F.array(F.lit("")), "after": F.array(F.lit("")), "top": F.lit("")}
    keyed = nodes.withColumn("_block", F.expr(f"place div {BLOCK}"))
    keyed.groupBy("tree", "_block").applyInPandas(_reduce_block, keyed.withColumns(added).schema).write.parquet(path)
    done = nodes.sparkSession.read.parquet(path)
    blocks = done.where(F.col("place") % BLOCK == 0).select("tree", F.col("_block").alias("place"), F.expr(f"(size - 1) div {BLOCK} + 1").alias("size"), F.col("top").alias("digest"))
    return done, blocks


def _continued(nodes: DataFrame, above: DataFrame, *tops: str) -> DataFrame:
    """Reduced ``nodes`` whose way goes on as that of their block in ``above(tree, place, before, after, ...)``."""
    upper = above.select("tree", F.col("place").alias("_block"), F.col("before").alias("_before"), F.col("after").alias("_after"), *[F.col(t).alias("_" + t) for t in tops])
    return nodes.join(upper, ["tree", "_block"]).withColumns(
        {"before": F.concat("before", "_before"), "after": F.concat("after", "_after")} | {t: F.col("_" + t) for t in tops}
    ).drop("_before", "_after", *["_" + t for t in tops])


def climb(nodes: DataFrame, folder: str) -> DataFrame:
    """``nodes(tree, place, size, digest, ...)`` with the tree's digest as ``top`` and the way to it.

    ``before`` and ``after`` hold, level by level, the digests left and right of
    the node's own within its run of three.  Places count from 0 to ``size``.
    """
    done, blocks = _reduced(nodes, folder)
    if done.where(F.col("size") > BLOCK).isEmpty():
        return done
    return _continued(done, climb(blocks, folder + "-up"), "top")


def document_manifest(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(doc_id, leaf, subroot, root, before, after)`` for every row of ``docs``, and the columns in ``keep``.

    A leaf is the digest of the five columns of documents.  Each source has its
    own tree with ``subroot`` on top; these, with the NULL source first, lead to
    ``root``.  Every row is a leaf, repeated ones and those without an id too.
    No documents give no rows.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "manifest")
    # "=" keeps the empty source apart from the missing one, which comes first.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    kept = {name: f"_kept{i}" for i, name in enumerate(keep or [])}
    (docs.select("doc_id", tree.alias("tree"), record_digest(*FIELDS).alias("leaf"), *[F.col(name).alias(own) for name, own in kept.items()])
     .write.parquet(f"{folder}/leaves"))
    leaves, blocks = _reduced(leaf_places(spark.read.parquet(f"{folder}/leaves")).withColumnRenamed("leaf", "digest"), f"{folder}/blocks")
    inner = climb(blocks, f"{folder}/inner")
    subroots = with_start(inner.where("place = 0").select(F.col("tree").alias("_source"), F.col("top").alias("digest"), F.lit(1).alias("_one")), ["_source"], "_one")
    outer = climb(subroots.select("_source", F.lit("").alias("tree"), F.col("start").alias("place"), F.lit(subroots.count()).cast("bigint").alias("size"), "digest"),
                  f"{folder}/outer")
    roots = outer.select(F.col("_source").alias("tree"), F.col("before").alias("_before"), F.col("after").alias("_after"), F.col("top").alias("root"))
    above = (inner.withColumnRenamed("top", "subroot").join(roots, "tree")
             .withColumns({"before": F.concat("before", "_before"), "after": F.concat("after", "_after")}).drop("_before", "_after"))
    leaves = leaves.withColumns({"subroot": F.lit(""), "root": F.lit("")})
    return _continued(leaves, above, "subroot", "root").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "before", "after", *[F.col(own).alias(name) for name, own in kept.items()])


def proof_digest() -> Column:
    """The digest of all siblings on a manifest row's way to the root, level by level and left to right."""
    return F.sha2(F.array_join(F.zip_with("before", "after", lambda left, right: F.concat(left, right)), ""), 256)


def folded_root(leaf: Column | str) -> Column:
    """The root that ``leaf`` leads to with a manifest row's siblings; equal to ``root`` if the record is unchanged."""
    steps = F.arrays_zip("before", "after")
    return F.aggregate(steps, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
