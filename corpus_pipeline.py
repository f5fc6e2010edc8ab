"""Turns raw documents into training tokens, one stage after another.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps; its
result is written before the next stage reads it.  Documents are told apart by
``doc_id``: a stage that judges whole groups or tables cannot drop a row
without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from deskpulse.llm.decontamination import find_leaks
from deskpulse.llm.near_duplicates import near_duplicate_groups
from deskpulse.llm.quality_model import keep_good, learn_quality
from deskpulse.llm.quality_rules import judge_quality
from deskpulse.llm.queries import piece_model, table
from deskpulse.llm.sentence_pieces import encode_texts
from deskpulse.session import new_work_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def well_written(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier finds badly written."""
    return keep_good(docs, learn_quality(docs))


def usual(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops very short and repetitive documents, and outliers of their language and source."""
    return _without(docs, judge_quality(docs).where("NOT kept"))


def unique(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates, and one of equal rows."""
    groups = near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    return _without(docs, groups.where("doc_id != component_id")).dropDuplicates(["doc_id", "text"])


def unseen_in_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat a benchmark item."""
    return _without(docs, find_leaks(docs, table(spark, sf_dir, "benchmark")))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of what is left."""
    return encode_texts(docs, piece_model()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", well_written),
    ("quality rules", usual),
    ("near-duplicates", unique),
    ("benchmark decontamination", unseen_in_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
