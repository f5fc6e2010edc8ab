"""Token files with random access: a corpus's token ids as directly addressable codes.

An id is split into bytes, lowest first.  The first level holds every id's lowest
byte and a bitmap of the ids that go on; the next level holds the following byte
of those alone, and so on.  A directory counts the bitmap's ones before every
512th bit, so the bytes of any one token are found without decoding others.

The files are Parquet, as Spark can write to any store and drops what a lost
task left behind; each row is a segment of about a million tokens with its codes
as bytes, and the segments follow one another by document id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from deskpulse.llm.running_totals import with_start
from deskpulse.session import new_work_dir

SEGMENT_TOKENS = 1 << 20
BATCH_BYTES = 1 << 21
STEP = 512
WORDS = 500
KNOWN_WORDS = 300_000
SEGMENT = "part int, number int, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, codes binary"
#: White space, a space, and white space or the end: only there may a token of several spaces reach past a space's start.
WIDE_SPACE = re.compile(r"\s (?:\s|$)")
SPACE_FIRST = r"^(?:$|[\t-\r\x1c-\x1f\x{85}\p{Z}])"


def pack(ids: np.ndarray) -> bytes:
    """The codes of ``ids`` (unsigned integers under 2**32)."""
    levels = []
    while len(ids):
        more = ids > 255
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), STEP // 8), dtype=np.uint32)
        directory = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u4")
        levels.append((len(ids), directory.tobytes() + bits.tobytes() + ids.astype(np.uint8).tobytes()))
        ids = ids[more] >> 8
    return np.array([len(levels), *[n for n, _ in levels]], "<u4").tobytes() + b"".join(data for _, data in levels)


class Codes:
    """Reads any tokens of packed ones."""

    def __init__(self, data: bytes) -> None:
        count = int(np.frombuffer(data, "<u4", 1)[0])
        at, self.levels = 4 * (count + 1), []
        for n in np.frombuffer(data, "<u4", count, 4).tolist():
            n_bits, n_steps = -(-n // 8), -(-n // STEP)
            self.levels.append((np.frombuffer(data, "<u4", n_steps, at), np.frombuffer(data, np.uint8, n_bits, at + 4 * n_steps),
                                np.frombuffer(data, np.uint8, n, at + 4 * n_steps + n_bits)))
            at += 4 * n_steps + n_bits + n

    def read(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """The ids from ``start`` up to ``end``."""
        if start == end:
            return np.empty(0, np.uint32)
        directory, bits, values = self.levels[level]
        ids = values[start:end].astype(np.uint32)
        first = start // STEP * STEP
        flags = np.unpackbits(bits[first // 8:-(-end // 8)], count=end - first, bitorder="little")
        more = flags[start - first:].astype(bool)
        if more.any():
            onward = int(directory[start // STEP]) + int(flags[:start - first].sum())
            ids[more] |= self.read(onward, onward + int(more.sum()), level + 1) << 8
        return ids


def _strings(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, remembering the ids of words.

    Its tokens never reach from a word into the space after it, so a text's ids
    are those of its words, each with the space before it.  Texts with wide
    spaces are encoded whole.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()  # its names have one character per byte
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        """Known words with their rows, the ids of all rows one after another, and each row's length."""
        self.rows: dict[str, int] = {}
        self.ids, self.lengths = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each has."""
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)

    def _joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words with a space before each; they are encoded many at a time and told apart by their bytes."""
        names = _strings(words)
        ids, _ = self._each([" " + " ".join(names[i:i + WORDS]) for i in range(0, len(names), WORDS)])
        ends = np.cumsum(pc.binary_length(words).to_numpy() + 1)
        return ids, np.diff(np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1, prepend=0)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """The rows of all ``words``, after adding those that are new."""
        if len(self.rows) > KNOWN_WORDS:
            self._forget()
        names = _strings(words)
        new = words.filter(pa.array([name not in self.rows for name in names], pa.bool_()))
        # White space at a word's start could merge with that at the end of the word before.
        spaced = pc.match_substring_regex(new, SPACE_FIRST)
        plain, apart = new.filter(pc.invert(spaced)), new.filter(spaced)
        for added, (ids, lengths) in ((plain, self._joined(plain)), (apart, self._each([" " + word for word in _strings(apart)]))):
            self.rows.update(zip(_strings(added), range(len(self.rows), len(self.rows) + len(added))))
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        return np.fromiter(map(self.rows.__getitem__, names), np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        wide = [WIDE_SPACE.search(text) is not None for text in texts]
        split = pc.split_pattern(pa.array(["" if w else t for w, t in zip(wide, texts)], pa.large_string()), " ")
        starts, parts = split.offsets.to_numpy()[:-1], split.values
        first = np.zeros(len(parts), bool)
        first[starts] = True
        later = parts.filter(pa.array(~first)).dictionary_encode()
        rows = self._learn(later.dictionary)
        opening, opening_lengths = self._each([t if w else o for w, t, o in zip(wide, texts, _strings(parts.take(pa.array(starts))))])
        ids, lengths = np.concatenate([self.ids, opening]), np.concatenate([self.lengths, opening_lengths])
        take = np.empty(len(parts), np.int64)
        take[~first] = rows[later.indices.to_numpy()]
        take[first] = len(self.lengths) + np.arange(len(texts))
        sizes = lengths[take]
        shift = (np.cumsum(lengths) - lengths)[take] - (np.cumsum(sizes) - sizes)
        return ids[np.arange(int(sizes.sum())) + np.repeat(shift, sizes)], np.add.reduceat(sizes, starts) if texts else sizes


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of a Python worker, kept from task to task."""
    return WordEncoder(tokenizer)


def _segments(doc_ids: list, ids: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, list, np.ndarray, bytes]]:
    """Runs of whole documents, each run with about a million tokens or one document with more."""
    ends = np.cumsum(lengths)
    cuts = np.flatnonzero(np.diff(ends // SEGMENT_TOKENS, prepend=0))
    for first, last in zip([0, *(cuts + 1)], [*(cuts + 1), len(lengths)]):
        if first < last:
            codes = pack(ids[ends[first] - lengths[first]:ends[last - 1]])
            yield int(lengths[first:last].sum()), doc_ids[first:last], lengths[first:last], codes


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Writes the ids of ``docs(doc_id, text)`` to ``path``, by ascending doc_id (NULL first) and with ``end_id`` after each document.

    ``tokenizer`` is the content of a byte-level tokenizer's file.  A NULL text
    counts as empty; each repeated row is written.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            groups = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)) // BATCH_BYTES
            for group in np.unique(groups):
                first, last = np.searchsorted(groups, [group, group + 1])
                rows = batch.slice(first, last - first)
                ids, lengths = encoder.encode([text or "" for text in _strings(rows["text"])])
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                for n_tokens, *columns in _segments(rows["doc_id"].to_pylist(), ids, lengths + 1):
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (part, number, n_tokens, *columns)))], schema)
                    number += 1

    schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("codes", pa.binary())])
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(packed, SEGMENT).write.parquet(path))


def read_token_files(segments: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` for every document of token files.

    ``start`` counts the tokens of all documents before it; the checksum is that
    of its ids as little-endian 32-bit integers.
    """
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for segment in batch.itertuples():
                codes, ends = Codes(segment.codes), np.cumsum(segment.lengths)
                sums = [crc32(codes.read(end - n, end).astype("<u4")) for end, n in zip(ends.tolist(), segment.lengths.tolist())]
                yield pd.DataFrame({"doc_id": pd.array(segment.doc_ids, "Int64"), "start": segment.start + ends - segment.lengths, "n_tokens": segment.lengths, "ids_crc32": sums})

    return segments.mapInPandas(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_offsets(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Writes the token files of ``docs`` and returns what :func:`read_token_files` finds in them."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "tokens")
    write_token_files(docs, tokenizer, f"{path}/files", end_id)
    files = spark.read.schema(SEGMENT).parquet(f"{path}/files")
    starts = with_start(files.select("part", "number", "n_tokens"), ["part", "number"], "n_tokens").select("part", "number", "start")
    return read_token_files(files.join(starts, ["part", "number"]))
