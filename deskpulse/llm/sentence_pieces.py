"""SentencePiece token ids for texts of any length, and back.

The model's pieces never reach past a word's start, so words are encoded one
by one and remembered.  A giant text is cut into chunks of equal length, which
may cut words.  What a chunk does depends on the rest of the text only by the
piece that lies across each cut; so every chunk yields a matrix in the
max-plus sense, from the piece at its left cut to the piece at its right one,
whose entries are impossible (minus infinity) or possible (zero).  Each chunk
is a row of its own: Spark computes the matrices side by side, combines them
associatively into the one path through all cuts of a text, and then each chunk
finds its pieces between its two cuts by itself.

A byte-pair model's choice is such a path: a row of pieces is its encoding
exactly if every two neighbours are the encoding of their own joint text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from deskpulse.session import new_work_dir

CHUNK_CHARS = 1 << 16
PART_ROWS = 1000
_CACHE = 200_000
#: At a cut: the first character and the id of the piece that began last before it; None where a word begins.
State = tuple[int, int] | None
Matrix = dict[State, dict[State, tuple[tuple[int, ...], ...]]]


class Codec:
    """Encoder and decoder of a byte-pair model with byte fallback."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        size = self.model.vocab_size()
        names = [self.model.id_to_piece(i).replace("▁", " ") for i in range(size)]
        self.bytes = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i) else name.encode()
                      for i, name in enumerate(names)]
        self.byte_ids = {self.bytes[i][0]: i for i in range(size) if self.model.is_byte(i)}
        self.pieces = {name: i for i, name in enumerate(names)
                       if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))}
        self.names = names
        self.longest = max(map(len, self.pieces))
        letters = "".join(map(re.escape, sorted({c for name in self.pieces for c in name} - {" ", "\n"})))
        self.letter = re.compile(f"[{letters}]")
        self.word = re.compile(f" +[{letters}]*|[{letters}]+|[^{letters} ]", re.DOTALL)
        self.lead = self.model.encode("\n")
        self.words: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def _word(self, word: str) -> tuple[int, ...]:
        if len(word) == 1 and word not in self.pieces:
            return tuple(self.byte_ids[b] for b in word.encode())
        return tuple(self.model.encode("\n" + word)[len(self.lead):])

    def _encoded(self, words: list[str]) -> tuple[int, ...]:
        if len(self.words) >= _CACHE:
            self.words.clear()
        for word in set(words).difference(self.words):
            self.words[word] = self._word(word)
        return tuple(chain.from_iterable(map(self.words.__getitem__, words)))

    def _begins(self, text: str, at: int) -> bool:
        """Whether no piece can lie across this place."""
        if at <= 0 or at >= len(text):
            return True
        before, after = text[at - 1], text[at]
        if after == " ":
            return before != " "
        return not self.letter.match(after) or (before != " " and not self.letter.match(before))

    def _fit(self, left: int, right: int) -> bool:
        pair = left, right
        if pair not in self.pairs:
            if len(self.pairs) >= _CACHE:
                self.pairs.clear()
            self.pairs[pair] = self.model.encode("\n" + self.names[left] + self.names[right])[len(self.lead):] == [left, right]
        return self.pairs[pair]

    def _across(self, text: str, cut: int) -> list[State]:
        """All pieces that begin before the cut and end at or after it."""
        if self._begins(text, cut):
            return [None]
        return [(start, self.pieces[text[start:end]]) for start in range(max(0, cut - self.longest), cut)
                for end in range(cut, min(len(text), start + self.longest) + 1) if text[start:end] in self.pieces]

    def _paths(self, text: str, state: State, start: int, stop: int) -> dict[int, tuple[int, int]]:
        """From a state, the last piece of the path to each place, with its first character; pieces begin before ``stop``."""
        at, before = (start, -1) if state is None else (state[0] + len(self.names[state[1]]), state[1])
        found = {at: (before, -1)}
        for place in range(at, stop):
            if place in found:
                last = found[place][0]
                for end in range(place + 1, min(len(text), place + self.longest) + 1):
                    piece = self.pieces.get(text[place:end])
                    if piece is not None and (last < 0 or self._fit(last, piece)):
                        found[end] = piece, place
        return found

    @staticmethod
    def _back(found: dict[int, tuple[int, int]], end: int) -> tuple[int, ...]:
        ids = []
        while found[end][1] >= 0:
            piece, end = found[end]
            ids.append(piece)
        return tuple(reversed(ids))

    def matrix(self, text: str, left: int, right: int, inner: bool = True) -> Matrix:
        """The pieces that begin in a chunk, for each pair of states at its cuts that goes together.

        Without ``inner``, only those near the cuts, which is enough to tell the pairs.
        """
        first = next((at for at in range(left, right) if self._begins(text, at)), None)
        last = next((at for at in range(right, left, -1) if self._begins(text, at)), first)

        def leave(found: dict[int, tuple[int, int]]) -> dict[State, tuple[int, ...]]:
            if self._begins(text, right):
                return {None: self._back(found, right)} if right in found else {}
            return {(place, piece): self._back(found, end) for end, (piece, place) in found.items() if end >= right and 0 <= place < right}

        out: Matrix = {}
        if first is None:  # within one word
            for state in self._across(text, left):
                found = self._paths(text, state, left, right)
                ways = {exit_: (ids,) for exit_, ids in leave(found).items()}
                if state is not None and state[0] + len(self.names[state[1]]) >= right:
                    ways[None if self._begins(text, right) else state] = ((),)
                out[state] = ways
            return out
        middle = self._encoded(self.word.findall(text[first:last])) if inner else ()
        tails = {None: ()} if last == right else leave(self._paths(text, None, last, right))
        for state in self._across(text, left):
            found = self._paths(text, state, left, first)
            if first in found:
                out[state] = {exit_: (self._back(found, first), middle, tail) for exit_, tail in tails.items()}
        return out

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids; none for NULL or an empty text."""
        if not text:
            return np.empty(0, np.int32)
        return np.fromiter(chain.from_iterable(self.matrix(" " + text, 0, len(text) + 1)[None][None]), np.int32)

    def bytes_of(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        return self.bytes_of(ids).decode(errors="replace")[1:]


def chunks(text: str, size: int, margin: int) -> Iterator[tuple[int, str, int, int]]:
    """Each chunk's number, its text with a margin on both sides, and its two cuts in that text."""
    text = " " + text
    for chunk, left in enumerate(range(0, len(text), size)):
        start = max(0, left - margin)
        yield chunk, text[start:left + size + margin], left - start, min(left + size, len(text)) - start


def _joined(left: Matrix, right: Matrix) -> Matrix:
    """The max-plus product: for each outer pair of states, the way through a state that both sides allow."""
    return {start: {end: ways + more for state, ways in row.items() for end, more in right.get(state, {}).items()}
            for start, row in left.items()}


def path(matrices: list[Matrix]) -> list[State]:
    """The states at the right cuts of successive chunks, each of whose matrices holds the state it leads to."""
    while len(matrices) > 1:
        pairs = [_joined(*pair) for pair in zip(matrices[::2], matrices[1::2])]
        matrices = pairs + matrices[2 * len(pairs):]
    return [state for state, in matrices[0][None][None]]


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in parts of few rows, since a text's ids take more room than the text."""
    for batch in batches:
        for start in range(0, len(batch), PART_ROWS):
            yield batch.iloc[start:start + PART_ROWS]


def _encode_giants(docs: DataFrame, model: bytes, chunk_chars: int, check: bool) -> DataFrame:
    """``(doc_id, ids, same_text)`` of texts longer than a chunk.

    A state travels as its first character's distance from the cut and its piece; piece -1 is a word's start.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "chunks")
    key = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        margin = Codec(model).longest + 1
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                for chunk, part, left, right in chunks(text, chunk_chars, margin):
                    yield pd.DataFrame({"row": [row], "doc_id": [doc_id], "chunk": chunk, "part": part, "left": left, "right": right})

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(model)
        for batch in batches:
            out = []
            for row, chunk, part, left, right in zip(*(batch[name] for name in ("row", "chunk", "part", "left", "right"))):
                for begin, ends in codec.matrix(part, left, right, inner=False).items():
                    out += [(row, chunk, *_packed(begin, left), *_packed(end, right)) for end in ends]
            yield pd.DataFrame(out, columns=["row", "chunk", "from_at", "from_piece", "to_at", "to_piece"])

    def joined(links: pd.DataFrame) -> pd.DataFrame:
        matrices: list[Matrix] = [{} for _ in range(links["chunk"].max() + 1)]
        for _, chunk, from_at, from_piece, to_at, to_piece in links.itertuples(index=False):
            end = _state(to_at, to_piece, 0)
            matrices[chunk].setdefault(_state(from_at, from_piece, 0), {})[end] = ((end,),)
        ends = path(matrices)
        states = [_packed(state, 0) for state in [None, *ends]]
        return pd.DataFrame([(links["row"].iloc[0], chunk, *pair[0], *pair[1]) for chunk, pair in enumerate(zip(states, states[1:]))],
                            columns=["row", "chunk", "from_at", "from_piece", "to_at", "to_piece"])

    def traced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(model)
        for batch in batches:
            ids, same = [], []
            for part, left, right, from_at, from_piece, to_at, to_piece in zip(*(batch[name] for name in (
                    "part", "left", "right", "from_at", "from_piece", "to_at", "to_piece"))):
                begin, end = _state(from_at, from_piece, left), _state(to_at, to_piece, right)
                ids.append(np.fromiter(chain.from_iterable(codec.matrix(part, left, right)[begin][end]), np.int32))
                start, stop = (cut if state is None else state[0] + len(codec.names[state[1]]) for state, cut in ((begin, left), (end, right)))
                same.append(not check or codec.bytes_of(ids[-1]) == part[start:stop].encode())
            yield batch[["row", "doc_id", "chunk"]].assign(ids=ids, same_text=same)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    (numbered.mapInPandas(cut, f"row bigint, doc_id {key}, chunk int, part string, left int, right int")
     .repartition("row", "chunk").write.parquet(folder))
    parts = spark.read.parquet(folder)
    states = "row bigint, chunk int, from_at int, from_piece int, to_at int, to_piece int"
    ways = parts.drop("doc_id").mapInPandas(linked, states).groupBy("row").applyInPandas(joined, states)
    ids = parts.join(ways, ["row", "chunk"]).mapInPandas(traced, f"row bigint, doc_id {key}, chunk int, ids array<int>, same_text boolean")
    return (ids.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("all"), F.min("same_text").alias("same_text"))
            .select("doc_id", F.flatten("all.ids").alias("ids"), "same_text"))


def _packed(state: State, cut: int) -> tuple[int, int]:
    return (0, -1) if state is None else (state[0] - cut, state[1])


def _state(at: int, piece: int, cut: int) -> State:
    return None if piece < 0 else (at + cut, piece)


def _encode(docs: DataFrame, model: bytes, chunk_chars: int, check: bool) -> DataFrame:
    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(model)
        for batch in _parts(batches):
            ids = [codec.encode(text) for text in batch["text"]]
            same = [not check or codec.decode(i) == (t or "") for i, t in zip(ids, batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "same_text": same})

    giant = F.coalesce(F.length("text") >= chunk_chars, F.lit(False))
    rows = docs.select("doc_id", "text")
    short = rows.where(~giant).mapInPandas(encoded, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, same_text boolean")
    return short.unionByName(_encode_giants(rows.where(giant), model, chunk_chars, check))


def encode_texts(docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``; ``model`` is the content of a model file.

    NULL and empty texts have no ids; repeated rows each give their own result.
    """
    return _encode(docs, model, chunk_chars, check=False).drop("same_text")


def check_round_trip(docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``(doc_id, ids, same_text)``: each text encoded, and whether its ids decode to it; NULL counts as empty."""
    return _encode(docs, model, chunk_chars, check=True)


def decode_texts(tokens: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, ids, text)`` for every row of ``tokens(doc_id, ids)``; NULL ids give an empty text."""
    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(model)
        for batch in batches:
            yield batch.assign(text=["" if ids is None else codec.decode(np.asarray(ids)) for ids in batch["ids"]])

    return tokens.select("doc_id", "ids").mapInPandas(decoded, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
