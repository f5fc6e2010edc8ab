"""Each operator applied to a folder of tables, as a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from deskpulse.llm.decontamination import find_leaks
from deskpulse.llm.html_text import extract_main_text
from deskpulse.llm.licenses import find_licenses
from deskpulse.llm.near_duplicates import near_duplicate_groups
from deskpulse.llm.quality_model import learn_quality, score_quality
from deskpulse.llm.quality_rules import judge_quality
from deskpulse.llm.sentence_pieces import check_round_trip
from deskpulse.llm.sharding import shard_rows
from deskpulse.llm.token_files import token_offsets
from deskpulse.llm.toxicity import learn_toxicity, score_toxicity
from deskpulse.llm.url_rules import Rule, judge_urls

URL_RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates, to keep one text of each group."""
    groups = near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each crawled page as plain text."""
    return extract_main_text(table(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, which would spoil an evaluation."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An even split of the documents over 24 output shards."""
    rows = shard_rows(table(spark, tables_dir, "documents"), shards=24)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed by the crawl's rules, and by which one."""
    return judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each document and whether it is usual for its language and source."""
    return judge_quality(table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents name, for those who may use only some of them."""
    return find_licenses(table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document; one labelled document in five is held out to measure it."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each document is written, and whether it is good enough to train on."""
    docs = table(spark, tables_dir, "documents")
    return score_quality(docs, learn_quality(docs)).withColumn("kept", F.col("quality") >= 0.5)


def piece_model(folder: str | None = None) -> bytes:
    """The 32,000-piece model in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text again."""
    docs, model = table(spark, tables_dir, "documents").select("doc_id", "text"), piece_model()
    return check_round_trip(docs, model).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "same_text")


def token_file_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in the token files, read back from them."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    return token_offsets(table(spark, tables_dir, "documents"), tokenizer, end_id=2)
