"""Toxicity scores from a lexicon that weak supervision builds.

Terms - words and their first letters, which inflected forms share - that
occur mostly in texts labelled toxic become voters of their own, beside voters
for patterns such as shouting.  A generative label model weighs them up, and a
linear classifier over hashed terms learns its posteriors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from deskpulse.llm.label_model import LinearModel, fit_linear, posterior, sigmoid

SIZE = 1 << 20
_WORD = re.compile(r"[^\W\d_]+")
_CACHE = 200_000
#: Patterns that vote toxic: their names are hashed like terms.
PATTERNS = {"<shouting>": re.compile(r"\b[A-Z]{4,}!"), "<exclaiming>": re.compile(r"!!"), "<masked>": re.compile(r"\w[*@#$]+\w"),
            "<insisting>": re.compile(r"\b(\w{3,}) \1 \1\b")}


def _hash(term: str) -> int:
    return crc32(term.encode()) % SIZE


class Terms(dict):
    """The features of each word: itself and its first four to six letters.  Forgets all when full."""

    def __init__(self, known: frozenset[int] | None = None) -> None:
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= _CACHE:
            self.clear()
        found = {_hash(word), *(_hash(word[:n] + "-") for n in (4, 5, 6) if len(word) >= n)}
        self[word] = out = tuple(sorted(found if self.known is None else found & self.known))
        return out

    def of(self, text: str | None) -> np.ndarray:
        """The distinct features of a text; none for NULL."""
        text = text or ""
        out = {name for word in set(_WORD.findall(text.lower())) for name in self[word]}
        out.update(_hash(name) for name, pattern in PATTERNS.items()
                   if (self.known is None or _hash(name) in self.known) and pattern.search(text))
        return np.fromiter(sorted(out), np.int64, len(out))


def _unlike(features: list[np.ndarray]) -> list[int]:
    """The texts without near copies of earlier ones, which would make all of a text's words look toxic or harmless.

    Copies share most of their rare terms and so, in one of two orders, the first two of these.
    """
    rare = np.bincount(np.concatenate(features), minlength=SIZE) <= max(3, len(features) // 100)
    seen: set[tuple[int, ...]] = set()
    kept = []
    for text, found in enumerate(features):
        keys = {(order, *np.sort(found[rare[found]] * order % 4294967291)[:2].tolist()) for order in (2654435761, 2246822519)}
        if not keys & seen or min(map(len, keys)) < 3:
            kept.append(text)
        seen |= keys
    return kept


def _distinct_terms(ranked: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    """All terms without those that nearly always come with a more frequent one, such as a word with its stem."""
    place = np.full(SIZE, -1)
    place[ranked] = np.arange(len(ranked))
    texts: list[set[int]] = [set() for _ in ranked]
    for text, found in enumerate(features):
        for at in place[found][place[found] >= 0]:
            texts[at].add(text)
    chosen: list[int] = []
    for at, own in enumerate(texts):
        if all(len(own & texts[other]) < 0.9 * len(own) for other in chosen):
            chosen.append(at)
    return ranked[chosen]


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> LinearModel:
    """A classifier from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    It is fitted on at most ``sample_rows`` labelled rows, chosen by a hash of
    the id; NULL labels and ids are left out, and a repeated row counts again.
    Without toxic texts in the sample, as in an empty table, it scores everything 0.
    """
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = Terms()
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "features": [terms.of(text) for text in batch["text"]]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(read, "toxic int, features array<int>").toPandas())
    if not rows["toxic"].any():
        return LinearModel(np.zeros(SIZE), -40.0)
    return fit_lexicon([np.asarray(f, np.int64) for f in rows["features"]], rows["toxic"].to_numpy(int))


def fit_lexicon(features: list[np.ndarray], toxic: np.ndarray, min_precision: float = 0.85, certainty: float = 0.7) -> LinearModel:
    """The classifier from each text's features and label; some are toxic.

    A term enters the lexicon if at least ``min_precision`` of its texts are
    toxic, and more of them than chance explains by ``certainty``.
    """
    unlike = _unlike(features)
    features, toxic = [features[i] for i in unlike], toxic[unlike]
    if not toxic.any():
        return LinearModel(np.zeros(SIZE), -40.0)
    hits, all_ = (np.bincount(np.concatenate(some), minlength=SIZE) for some in ([f for f, t in zip(features, toxic) if t], features))
    precision = hits / (all_ + 1)
    # So many hits that not one of all the hashed terms is expected to have them by chance.
    surprise = hits * np.log(np.maximum(precision, 1e-9) / toxic.mean())
    lexicon = np.flatnonzero((precision >= min_precision) & (surprise > certainty * np.log(SIZE)))
    lexicon = _distinct_terms(lexicon[np.argsort(-hits[lexicon], kind="stable")], features)
    voters = np.concatenate([lexicon, [_hash(name) for name in PATTERNS]]).astype(np.int64)
    place = np.full(SIZE, -1)
    place[voters] = np.arange(len(voters))
    votes = np.zeros((len(features), len(voters) + 2), np.int8)
    for vote, found in zip(votes, features):
        at = place[found]
        vote[at[at >= 0]] = 1
    votes[:, -2] = np.where(votes[:, :len(lexicon)].any(axis=1), 0, -1)  # no term of the lexicon at all
    votes[:, -1] = 2 * toxic - 1  # who labelled the sample may err as well
    soft = posterior(votes, start=toxic * 0.98 + 0.01)
    known = np.zeros(SIZE, bool)
    known[voters] = True
    kept = [f[known[f]] for f in features]
    return fit_linear([(f, np.ones(len(f))) for f in kept], soft, SIZE)


def score_toxicity(docs: DataFrame, model: LinearModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``, from 0 to 1; NULL scores like an empty text."""
    known = np.flatnonzero(model.weights)
    weights, bias = dict(zip(known.tolist(), model.weights[known].tolist())), model.bias

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = Terms(frozenset(weights))
        for batch in batches:
            sums = [bias + sum(weights[name] for name in terms.of(text).tolist()) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": sigmoid(np.array(sums, float))})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scored, f"doc_id {key}, score double")
