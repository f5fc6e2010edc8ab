"""Token ids of whole and divided texts against the tokenizer library's own."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deskpulse.llm.queries import piece_model
from deskpulse.llm.sentence_pieces import Codec, check_round_trip, decode_texts, encode_texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")
PARTS = ["a", " ", "the", "ing", "é", "\n", "日", "😀", "  ", "er", "12", "tion", "http://"]


def _texts(n, longest):
    random.seed(2)
    return ["".join(random.choices(PARTS, k=random.randint(0, longest))) for _ in range(n)]


def test_encoding_equals_the_library():
    codec = Codec(piece_model())
    for text in _texts(300, 40):
        ids = codec.encode(text)
        assert ids.tolist() == codec.model.encode(text)
        assert codec.decode(ids) == text
    assert codec.decode(codec.encode("a▁b")) == "a▁b"


@pytest.mark.parametrize("chunk_chars", [1, 2, 5, 17, 1000])
def test_divided_texts_equal_the_library(spark, chunk_chars):
    model = piece_model()
    library = Codec(model).model
    texts = [*_texts(60, 40), "international" * 30, " " * 50, "", None, "the same", "the same"]
    rows = [(i // 2 or None, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({name: F.lit("x") for name in ("row", "chunk", "ids")})
    got = check_round_trip(docs, model, chunk_chars).collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == Counter((i, tuple(library.encode(text or ""))) for i, text in rows)
    assert all(r.same_text for r in got)


def test_back_to_texts_and_empty_tables(spark):
    model, texts = piece_model(), _texts(20, 60)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    back = decode_texts(encode_texts(docs, model, 20), model)
    assert {r.doc_id: r.text for r in back.collect()} == dict(enumerate(texts))
    assert encode_texts(docs.where("false"), model).count() == 0
