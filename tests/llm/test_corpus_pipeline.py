"""The whole pipeline on a made-up collection in which each stage has something to drop."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from deskpulse.llm.queries import piece_model
from deskpulse.llm.sentence_pieces import Codec

WORDS = ("the a of and in to that with for from river house winter letter garden music doctor village paper market summer window "
         "travel answer morning story teacher simple quiet early small green follow carry open learn build write listen remember").split()


def _text(rng: random.Random, sentences: int = 12) -> str:
    return " ".join(" ".join(rng.choices(WORDS, k=rng.randint(7, 14))).capitalize() + "." for _ in range(sentences))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")
def test_each_stage_drops_exactly_its_faults(spark, scratch):
    rng = random.Random(5)
    texts = {i: _text(rng) for i in range(300)}
    item = " ".join(f"question{i}" if i % 3 == 0 else rng.choice(WORDS) for i in range(25))
    faults = {
        "quality classifier": {1000 + i: " ".join(f"{w}$$$ ###{w}&&&" for w in rng.choices(WORDS, k=80)) for i in range(20)},
        "quality rules": {2000: "A few words only, in one good sentence.", 2001: "We learn to listen to the music of the quiet village. " * 12},
        "near-duplicates": {3000: texts[5], 3001: texts[6].upper()},
        "benchmark decontamination": {4000: f"{_text(rng, 6)} {item} {_text(rng, 6)}"},
    }
    every = texts | {i: text for some in faults.values() for i, text in some.items()}
    rows = [(i, text, "en", "web") for i, text in every.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), set(every)
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        kept = spark.read.parquet(f"{scratch}/{number}")
        assert kept.columns == docs.columns
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert left - ids == set(faults[name]), name
        docs, left = kept, ids

    library = Codec(piece_model()).model
    assert {r.doc_id: r.ids for r in corpus_pipeline.run(spark, scratch).collect()} == {i: library.encode(text) for i, text in texts.items()}
