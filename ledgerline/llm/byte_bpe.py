"""Byte-level BPE encoding and decoding.

A text is cut by the split pattern, and each distinct word of a task is encoded
once: its bytes start as single pieces, and the adjacent pair with the lowest
rank is merged until no pair has a rank.  Decoding looks up each id's bytes and
joins them.  Both are map-only: nothing is shuffled, and the rank table (one
entry per vocabulary item) is all that tasks receive.

Token ids travel as one binary value per document, packed as little-endian
unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tables

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Unicode white space, as the tokenizer libraries define it.
SPACE = r"\t-\r \x85\xa0  -     　"
#: The split pattern of the rank files, with white space written out.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: White space and what follows it.  The split pattern never joins a character
#: to white space behind it, so these stretches are split independently.
STRETCH = rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"

#: Distinct stretches that a task remembers before it starts afresh.
REMEMBERED = 500_000
#: Bytes from which a word is merged pass by pass.
LONG_WORD = 500


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: the adjacent pair with the lowest rank merges, time and again."""
    if len(word) > LONG_WORD:
        return merge_long(word, ranks)
    parts, none = [word[i : i + 1] for i in range(len(word))], len(ranks)
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (lowest := min(pairs)) < none:
        at = pairs.index(lowest)
        parts[at] += parts.pop(at + 1)
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
    return [ranks[part] for part in parts]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for long words: all occurrences of the lowest pair merge in one pass.

    The result is the same, because a trained vocabulary ranks every piece after
    the pieces it is made of: no merge makes a pair of a lower rank.
    """
    parts, none = [word[i : i + 1] for i in range(len(word))], len(ranks)
    while True:
        pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])] + [none]
        lowest = min(pairs)
        if lowest == none:
            return [ranks[part] for part in parts]
        merged, at = [], 0
        while at < len(parts):
            step = 2 if pairs[at] == lowest else 1
            merged.append(b"".join(parts[at : at + step]))
            at += step
        parts = merged


class Encoder(dict):
    """Packed ids of every stretch of text seen so far."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.words = functools.lru_cache(REMEMBERED)(lambda word: merge(word.encode(), ranks))
        self.split = regex.compile(SPLIT).findall
        self.stretches = re.compile(STRETCH).findall

    def __missing__(self, stretch: str) -> bytes:
        ids = [i for word in self.split(stretch) for i in self.words(word)]
        packed = self[stretch] = np.array(ids, "<u4").tobytes()
        return packed

    def encode(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, self.stretches(text or "")))


def decoder(ranks: dict[bytes, int]) -> Callable[[bytes | None], bytes]:
    """Turns packed ids into the bytes that they stand for."""
    piece = {rank: piece for piece, rank in ranks.items()}.__getitem__
    return lambda ids: b"".join(map(piece, np.frombuffer(ids or b"", "<u4").tolist()))


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, token_ids, decoded``: :func:`encode`, then :func:`decode`, in one Python process."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoded = Encoder(shared.value), decoder(shared.value)
        for batch in batches:
            ids = [encoder.encode(text.as_py()) for text in batch.column("text")]
            texts = pa.array(map(decoded, ids), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), texts], ["doc_id", "token_ids", "decoded"]
            )
            # The process outlives its task, beside those of the next stage.
            pa.default_memory_pool().release_unused()

    tables.send_few_rows(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, token_ids binary, decoded binary")


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``docs`` (``doc_id, text``).

    A null text counts as empty and has no tokens.  Repeated rows and null ids
    are kept as they are; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            ids = [encoder.encode(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "token_ids"]
            )
            # The process outlives its task, beside those of the next stage.
            pa.default_memory_pool().release_unused()

    tables.send_few_rows(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, token_ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, token_ids, decoded``: the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded = decoder(shared.value)
        for batch in batches:
            texts = [decoded(ids.as_py()) for ids in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "token_ids", "decoded"]
            )
            pa.default_memory_pool().release_unused()

    rows = encoded.select("doc_id", "token_ids")
    return rows.mapInArrow(run, "doc_id long, token_ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded ids."""
    return round_trip(docs, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every whole text of ``documents``."""
    ranks = read_ranks(tables.tokenizer_file(RANK_FILE))
    return token_digests(tables.read(spark, data_dir, "documents"), ranks)
