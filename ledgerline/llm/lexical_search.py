"""Ranked search for the documents that share the most telling words with an item.

One pass over the texts counts their terms and keeps how often each document holds
the terms that items ask for.  Documents are then scored in blocks.  For an item, each
document of a block gets a bit mask of the item's terms it holds, and documents with the
same mask form a group.  The rarest each term is, and the most it can add in the block,
give the highest score a mask allows.  Groups are scored from the highest such bound down,
until no further group can reach the documents already found.

Each task keeps only the best documents of each item, and these are ranked in the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import tables

#: Items are searched together until their texts take about so many bytes.
ITEM_BYTES = 16_000_000
#: Long texts are counted in pieces of about so many bytes.
PIECE = 1_000_000
#: Documents whose groups are scored first; each later step takes twice as many.
FIRST_STEP = 64

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest are blanks.
TERM_BYTES = bytes(x if x > 127 or chr(x).isalnum() else 32 for x in range(256)).lower()


def term_counts(text: bytes | None) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    plain, start, counts = (text or b"").translate(TERM_BYTES), 0, Counter()
    while start < len(plain):
        end = plain.find(b" ", start + PIECE)
        end = len(plain) if end < 0 else end
        counts.update(plain[start:end].split())
        start = end
    return counts


def matches(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, times`` for each document that has a term.

    ``n`` counts all its terms; ``terms`` are the ``numbers`` of those it holds, ``times`` how often.
    """
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch.column("text"):
                counts = term_counts(text.as_py())
                asked = [x for x in counts if x in known]
                lengths.append(counts.total())
                terms.append([known[x] for x in asked])
                times.append([counts[x] for x in asked])
            columns = [pa.array(lengths), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "terms", "times"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    schema = "doc_id long, n long, terms array<int>, times array<int>"
    return tables.stored(rows.mapInArrow(run, schema).where("n > 0"), "term-counts")


class Block:
    """Documents with the terms they hold, term by term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, length: int):
        terms = batch.column("terms")
        order = np.argsort(terms.flatten().to_numpy(), kind="stable")
        term = terms.flatten().to_numpy()[order]
        times = batch.column("times").flatten().to_numpy()[order].astype(np.int64)
        n = batch.column("n").to_numpy()
        damping = 100 - 25 + 25 * n * documents // length
        self.ids = batch.column("doc_id").to_numpy()
        self.rows = np.repeat(np.arange(len(n)), terms.value_lengths().to_numpy())[order]
        self.points = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * damping[self.rows]))
        self.starts = np.searchsorted(term, np.arange(len(weights) + 1))

    def holding(self, term: int) -> slice:
        return slice(self.starts[term], self.starts[term + 1])

    def masks(self, terms: list[int]) -> np.ndarray:
        """Which of ``terms`` each document holds, as bits."""
        bits = np.zeros((len(self.ids), -(-len(terms) // 8)), np.uint8)
        for i, term in enumerate(terms):
            bits[self.rows[self.holding(term)], i // 8] |= np.uint8(1 << i % 8)
        return bits

    def scores(self, rows: np.ndarray, item: dict[int, int]) -> np.ndarray:
        """Scores of the documents in ``rows``, which ascend."""
        total = np.zeros(len(rows), np.int64)
        for term, repeats in item.items():
            held = self.rows[self.holding(term)]
            if len(held):
                at = np.minimum(np.searchsorted(held, rows), len(held) - 1)
                total += np.where(held[at] == rows, repeats * self.points[self.holding(term)][at], 0)
        return total


class Best:
    """The ``limit`` best documents of an item so far, the best first."""

    def __init__(self, limit: int):
        self.limit, self.scores, self.ids = limit, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """What a document must score to be among them."""
        return max(self.scores[-1], 1) if len(self.scores) == self.limit else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.limit]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]

    def search(self, block: Block, item: dict[int, int]) -> None:
        masks = block.masks(list(item))
        groups, group_of = np.unique(masks.view(f"V{masks.shape[1]}").ravel(), return_inverse=True)
        most = [repeats * block.points[block.holding(term)].max(initial=0) for term, repeats in item.items()]
        held = np.unpackbits(groups.view(np.uint8).reshape(len(groups), -1), axis=1, count=len(item), bitorder="little")
        bounds = (held @ np.array(most, np.int64))[group_of]
        order, start, step = np.argsort(-bounds, kind="stable"), 0, FIRST_STEP
        while start < len(order) and bounds[order[start]] >= self.least():
            # Whole groups: all documents with the mask of the last one in this step.
            end = np.searchsorted(-bounds[order], -bounds[order[min(start + step, len(order)) - 1]], "right")
            rows = np.sort(order[start:end])
            self.add(block.scores(rows, item), block.ids[rows])
            start, step = end, 2 * step


def best_documents(docs: DataFrame, items: list[tuple[int, dict[bytes, int]]], limit: int) -> DataFrame:
    """``item_id, item, doc_id, score``: the best documents of each task for each of ``items``."""
    numbers = {term: i for i, term in enumerate(dict.fromkeys(x for _, terms in items for x in terms))}
    found = matches(docs, numbers)
    documents, length = found.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(numbers), np.int64)
    # One row for each term that is asked for, whatever the number of documents.
    counted = found.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[counted["term"].to_numpy()] = counted["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * x + 1))) for x in holding.tolist()], np.int64)
    wanted = [(item_id, {numbers[term]: repeats for term, repeats in terms.items()}) for item_id, terms in items]
    shared = docs.sparkSession.sparkContext.broadcast((weights, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = shared.value
        best = [Best(limit) for _ in wanted]
        for batch in batches:
            if batch.num_rows:
                block = Block(batch, weights, documents, length)
                for item, (_, terms) in zip(best, wanted):
                    item.search(block, terms)
        for number, (item, (item_id, _)) in enumerate(zip(best, wanted)):
            rows = len(item.ids)
            columns = [pa.array([x] * rows, pa.int64()) for x in (item_id, number)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(item.ids), pa.array(item.scores)], ["item_id", "item", "doc_id", "score"]
            )

    schema = "item_id long, item long, doc_id long, score long"
    return found.where("doc_id is not null").mapInArrow(run, schema)


def search(docs: DataFrame, items: DataFrame, limit: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``limit`` best of ``docs`` for each row of ``items``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.  A
    document scores for each term of an item, again where the item repeats it: more for rare
    terms and for those it holds often, less if it is long.  Equal scores go by ascending ``doc_id``;
    documents that score nothing are left out.

    Texts that are null or have no terms find nothing and are not found.  Rows without a
    ``doc_id`` count towards how common a term is, but can't be named and are not ranked.
    Rows that repeat an id are ranked on their own, in ``items`` as in ``docs``.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // ITEM_BYTES) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    ranked = []
    for i in range(parts):
        rows = items.where(part == i).collect()
        wanted = [(row["item_id"], term_counts((row["text"] or "").encode())) for row in rows]
        ranked.append(best_documents(docs, [x for x in wanted if x[1]], limit))
    best_first = Window.partitionBy("part", "item").orderBy(F.desc("score"), "doc_id")
    return (
        reduce(DataFrame.union, (found.withColumn("part", F.lit(i)) for i, found in enumerate(ranked)))
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= limit)
        .select("item_id", "rank", "doc_id", "score")
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best of all ``documents`` for each item of ``benchmark``."""
    return search(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
