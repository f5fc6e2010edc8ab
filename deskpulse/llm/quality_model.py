"""A quality classifier without hand-made labels.

Heuristic labellers look at how a text is written - symbols, capitals, loose
marks, repetition, sentence ends - and call it good, bad or neither.  The label
model finds out how far each can be trusted, and a linear scorer over hashed
word shapes learns the result.  Shapes are the same in every language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deskpulse.llm.label_model import LinearModel, fit_linear, posterior

SIZE = 1 << 12
_CACHE = 200_000
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")
LONGEST = 64
_PIECE = re.compile(".{1,8}")
_RUN = re.compile(r"([^\w\s])\1+")
AGAIN = "<again>"


class Shapes(dict):
    """The shape of each word: ``Xx`` for Word, ``X`` for WORD, ``x`` for word, ``9`` for digits, marks as they are."""

    def __missing__(self, word: str) -> str:
        if len(self) >= _CACHE:
            self.clear()
        letters = _LETTERS.sub(lambda m: "x" if m[0].islower() else "X" if len(m[0]) > 1 and m[0].isupper() else "Xx", word)
        self[word] = out = _RUN.sub(r"\1\1", _DIGITS.sub("9", letters))
        return out

    def of(self, text: str | None) -> tuple[int, Counter]:
        """The number of words and how often each shape occurs; words equal to the one before count once more.

        Scripts without spaces have no such words: what is longer than any word counts in pieces.
        """
        words = (text or "").split()
        if len(max(words, key=len, default="")) > LONGEST:
            words = [part for word in words for part in (_PIECE.findall(word) if len(word) > LONGEST else [word])]
        counts = Counter(map(self.__getitem__, words))
        counts[AGAIN] = sum(map(eq, words, words[1:]))
        return len(words), counts


#: What each labeller looks at, the share of words at which it votes bad, and that up to which it votes good.
LABELLERS = (
    (lambda shape: any(c in "#$%&*|<>{}~^=+\\" for c in shape), 0.25, 0.03),
    (lambda shape: shape[:1] == "X" and shape[:2] != "Xx", 0.5, 0.1),
    (lambda shape: "!!" in shape or "??" in shape, 0.2, 0.02),
    (lambda shape: shape != AGAIN and not re.search(r"[xX9]", shape), 0.2, 0.03),
    (lambda shape: shape == AGAIN, 0.25, 0.05),
    (lambda shape: "9" in shape, 0.5, 0.1),
)
_SENTENCE_END = re.compile(r"[xX9][\"')]*[.!?;:,…。，、！？；：]$")


def votes(n: int, counts: Counter) -> list[int]:
    """1 for bad, -1 for good, 0 for no opinion; a text without words is bad to all."""
    if not n:
        return [1] * (len(LABELLERS) + 1)
    shares = [sum(count for shape, count in counts.items() if looks(shape)) / n for looks, _, _ in LABELLERS]
    ends = sum(count for shape, count in counts.items() if _SENTENCE_END.search(shape)) / n
    return ([1 if share >= bad else -1 if share <= good else 0 for share, (_, bad, good) in zip(shares, LABELLERS)]
            + [0 if n < 30 else 1 if ends < 0.01 else -1 if ends < 0.4 else 0])


def features(n: int, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shapes and their shares."""
    shares: dict[int, float] = {}
    for shape, count in counts.items():
        at = crc32(shape.encode()) % SIZE
        shares[at] = shares.get(at, 0.0) + count / max(n, 1)
    return np.fromiter(shares, np.int64, len(shares)), np.fromiter(shares.values(), float, len(shares))


def learn_quality(docs: DataFrame, sample_rows: int = 8000) -> LinearModel:
    """A scorer for bad texts, fitted on at most ``sample_rows`` rows of ``docs(doc_id, text)`` that a hash of the id chooses."""
    chosen = docs.where("doc_id IS NOT NULL").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).distinct()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shapes = Shapes()
        for batch in batches:
            seen = [shapes.of(text) for text in batch["text"]]
            found = [features(*x) for x in seen]
            yield pd.DataFrame({"votes": [votes(*x) for x in seen], "features": [f for f, _ in found], "shares": [v for _, v in found]})

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInPandas(
        read, "votes array<int>, features array<int>, shares array<double>").toPandas()
    if rows.empty:
        return LinearModel(np.zeros(SIZE), -1.0)
    ballots = np.stack(rows["votes"])
    start = np.where((ballots == 1).any(axis=1), 0.9, 0.1)
    soft = posterior(ballots, start, trust=100)
    return fit_linear([(np.asarray(f, np.int64), np.asarray(v)) for f, v in zip(rows["features"], rows["shares"])], soft, SIZE)


def badness(texts: list[str | None], model: LinearModel, shapes: Shapes) -> np.ndarray:
    """From 0 to 1; a text without words is as bad as can be."""
    seen = map(shapes.of, texts)
    return np.array([model.score(*features(n, counts)) if n else 1.0 for n, counts in seen], float)


def score_quality(docs: DataFrame, model: LinearModel) -> DataFrame:
    """``(doc_id, quality)`` for every row of ``docs(doc_id, text)``: from 0, bad, to 1, good."""
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shapes = Shapes()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": 1 - badness(batch["text"].tolist(), model, shapes)})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scored, f"doc_id {key}, quality double")


def keep_good(docs: DataFrame, model: LinearModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text has at least that quality, with all their columns."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = Shapes()
        for batch in batches:
            yield batch.filter(pa.array(1 - badness(batch.column("text").to_pylist(), model, shapes) >= threshold))

    return docs.mapInArrow(kept, docs.schema)
