"""Near duplicates: a Jaccard join on word n-grams, and its linked groups.

A document is the set of its n-grams of words.  Documents with the same set
form one class.  Classes are compared only if they share an n-gram among their
rarest ones (the prefix): classes as similar as asked for must.  Three more
bounds drop pairs before their texts are read: the sizes of the sets, the
position of the shared n-gram, and how the n-grams spread over hash ranges
(the suffix).  What passes is verified once, on the texts.

Only the groups of linked documents are returned, so pairs within a group that
is already linked need no check.  First, every class is compared with two
classes for each n-gram of its prefix.  That links most of even a very large
group, with as many comparisons as it has members.  Then all remaining
candidates between different groups are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tables
from ledgerline.llm.components import components

#: N-gram frequencies are counted in this many hash ranges, a table of 1 MB at any scale.
FREQUENCY_BITS = 18
#: Counts of n-grams in so many hash ranges (64) bound the overlap of two sets.
SPREAD_BITS = 6
#: Base of the polynomials that hash words; any large odd number will do.
BASE = 0xD6E8FEB86659FD93

DESCRIBED = ["doc_id", "text_key", "set", "size", "spread", "frequency"]
FREQUENCY = pa.list_(pa.struct([("at", pa.int64()), ("n", pa.int64())]))


def byte_codes() -> np.ndarray:
    """A random number for every byte: the same for A-Z as for a-z, 0 for ASCII white space."""
    return np.array(
        [0 if x.isspace() else xxhash.xxh3_64_intdigest(x.lower()) for x in (bytes([i]) for i in range(256))], np.uint64
    )


class Ngrams:
    """Hashed word n-grams of texts.

    A word's hash is a polynomial over its bytes.  Those of all words come from
    one running sum over the text, so no word becomes an object of its own.
    """

    def __init__(self, size: int):
        self.size, self.codes = size, byte_codes()
        self.powers = self.inverse = np.zeros(0, np.uint64)

    def words(self, text: np.ndarray) -> np.ndarray:
        if len(text) > len(self.powers):
            self.powers, self.inverse = (
                np.cumprod(np.full(2 * len(text), base, np.uint64)) for base in (BASE, pow(BASE, -1, 2**64))
            )
        codes = self.codes[text]
        edges = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.cumsum(codes * self.powers[: len(text)])[ends - 1]
        return np.diff(sums, prepend=np.uint64(0)) * self.inverse[starts]

    def of(self, text: pa.Buffer | bytes | None) -> np.ndarray:
        """Sorted distinct n-grams of UTF-8; a shorter text is one n-gram, no words are none."""
        hashes = self.words(np.frombuffer(text or b"", np.uint8))
        size = min(self.size, len(hashes)) or 1
        total = np.full(max(len(hashes) - size + 1, 0), size, np.uint64)
        for at in range(size):
            total = (total ^ hashes[at : at + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        total.sort()
        return total[np.diff(total, prepend=~total[:1]) != 0]


def ranges(ngrams: np.ndarray, bits: int) -> np.ndarray:
    return (ngrams >> np.uint64(64 - bits)).astype(np.int64)


def set_id(ngrams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(ngrams.tobytes()) - 2**63


def spreads(found: list[np.ndarray]) -> pa.Array:
    """For each set, how many of its n-grams lie in each of the hash ranges."""
    width = 1 << SPREAD_BITS
    counts = np.zeros((len(found), width), np.int32)
    for row, ngrams in zip(counts, found):
        row[:] = np.bincount(ranges(ngrams, SPREAD_BITS), minlength=width)
    offsets = np.arange(0, counts.size + 1, width, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(counts.ravel()))


def describe(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, text_key, set, size, spread``; no set for texts without words.

    Each task adds a last row that holds only ``frequency``: in how many of its
    documents the n-grams of each hash range occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams, counts = Ngrams(size), np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            found = [ngrams.of(text.as_buffer()) for text in batch.column("text")]
            if found:
                counts += np.bincount(ranges(np.concatenate(found), FREQUENCY_BITS), minlength=len(counts))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array([set_id(x) if len(x) else None for x in found], pa.int64()),
                    pa.array([len(x) for x in found], pa.int64()),
                    spreads(found),
                    pa.nulls(len(found), FREQUENCY),
                ],
                DESCRIBED,
            )
        used = np.flatnonzero(counts)
        frequency = pa.array([[{"at": at, "n": n} for at, n in zip(used.tolist(), counts[used].tolist())]], FREQUENCY)
        kinds = [pa.int64()] * 4 + [pa.list_(pa.int32())]
        yield pa.RecordBatch.from_arrays([*(pa.nulls(1, kind) for kind in kinds), frequency], DESCRIBED)

    tables.send_few_rows(docs.sparkSession)
    return docs.mapInArrow(
        run,
        "doc_id long, text_key long, set long, size long, spread array<int>, frequency array<struct<at:long,n:long>>",
    )


def frequencies(described: DataFrame) -> np.ndarray:
    """Documents that hold the n-grams of each hash range, over all that were described."""
    total = np.zeros(1 << FREQUENCY_BITS, np.int64)
    counted = described.where("frequency is not null").select(F.inline("frequency"))
    summed = counted.groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total[summed["at"].to_numpy()] = summed["n"].to_numpy()
    return total


def prefixes(docs: DataFrame, size: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """``set, size, prefix``: the rarest n-grams of every document, rarest first."""
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams, frequency = Ngrams(size), shared.value
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = ngrams.of(text.as_buffer())
                count = len(found)
                if count:
                    # Linked sets share at least percent / 100 of either one's n-grams.
                    length = count - -(-percent * count // 100) + 1
                    rarest = np.lexsort((found, frequency[ranges(found, FREQUENCY_BITS)]))[:length]
                    rows.append((set_id(found), count, found[rarest].view(np.int64)))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64())]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["set", "size", "prefix"])

    return docs.select("text").mapInArrow(run, "set long, size long, prefix array<long>")


def enough(common: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets that have at most ``common`` n-grams in common can be similar enough."""
    return common * (100 + percent) >= percent * (a["size"] + b["size"])


def may_link(a: Column, b: Column, percent: int) -> Column:
    """Length and suffix filter: in each hash range, sets share at most the smaller count."""
    least = F.zip_with(a["spread"], b["spread"], lambda x, y: F.least(x, y))
    return enough(F.least(a["size"], b["size"]), a, b, percent) & enough(
        F.aggregate(least, F.lit(0), lambda total, n: total + n), a, b, percent
    )


def may_meet_first(a: Column, b: Column, percent: int) -> Column:
    """Position filter for two prefix rows with one n-gram.

    Two sets share nothing before the first n-gram they share, so from there on
    the shorter rest must hold all that they have to share.  Pairs that meet at
    a later n-gram only have met at the first one, too.
    """
    return enough(F.least(a["size"] - a["at"], b["size"] - b["at"]), a, b, percent)


def packed(texts: DataFrame) -> DataFrame:
    """``set, packed`` from ``set, text``: compressed, since texts travel once for each pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            texts = pa.array([pack(text.as_buffer()) for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("set"), texts], ["set", "packed"])

    return texts.select("set", "text").mapInArrow(run, "set long, packed binary")


def linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) that are similar enough, by their texts."""
    pairs = tables.stored(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct().join(sets, "set")
    wanted = tables.broadcast_if_small(wanted.select("set", "source"))
    same = (F.col("text_key") == F.col("source.text_key")) & F.col("doc_id").eqNullSafe(F.col("source.doc_id"))
    texts = tables.stored(packed(docs.join(wanted, same)), "texts")
    # Only rows that repeat both id and text give a set more than one text.
    if texts.count() > texts.select("set").distinct().count():
        texts = texts.dropDuplicates(["set"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams, last, first = Ngrams(size), None, None
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            similar = []
            for a, a_text, b_text in zip(*(batch.column(x) for x in ("a", "a_text", "b_text"))):
                if a != last:
                    last, first = a, ngrams.of(unpack(a_text.as_buffer()))
                second = ngrams.of(unpack(b_text.as_buffer()))
                common = len(np.intersect1d(first, second, assume_unique=True))
                similar.append(100 * common >= percent * (len(first) + len(second) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    with_texts = pairs.join(texts.select(F.col("set").alias("b"), F.col("packed").alias("b_text")), "b").join(
        texts.select(F.col("set").alias("a"), F.col("packed").alias("a_text")), "a"
    )
    return tables.stored(with_texts.select("a", "b", "a_text", "b_text").mapInArrow(run, "a long, b long"), "similar")


def ordered(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def linked_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, text_key, size, group`` for every row of ``docs``; no group for texts without words."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    described = tables.stored(describe(docs, size), "sets")
    rows = described.where("frequency is null")
    sets = rows.where("set is not null").groupBy("set").agg(
        F.min(F.struct("text_key", "doc_id")).alias("source"),
        F.first("size").alias("size"),
        F.first("spread").alias("spread"),
    )

    prefix = tables.stored(prefixes(docs, size, percent, frequencies(described)), "prefixes")
    prefix = prefix.select("set", "size", F.posexplode("prefix").alias("at", "ngram"))
    ends = prefix.groupBy(F.col("ngram").alias("n")).agg(F.min("set").alias("low"), F.max("set").alias("high"))
    shared = tables.stored(
        prefix.join(ends.where("low <> high"), F.col("ngram") == F.col("n"))
        .select("ngram", "set", "at", "low")
        .distinct(),
        "shared",
    )

    # Every set against two others for each n-gram it shares: any one, and the one with the fewest
    # rarer n-grams.  Of edited copies that is the least edited one, which most others resemble.
    centres = shared.groupBy(F.col("ngram").alias("n")).agg(F.min_by("set", F.struct("at", "set")).alias("centre"))
    described_set = F.struct("set", "size", "spread")
    x, y = (sets.select(described_set.alias(name)) for name in "xy")
    stars = tables.stored(
        shared.join(centres, F.col("ngram") == F.col("n"))
        .select("set", F.explode(F.array("low", "centre")).alias("end"))
        .where("set <> end")
        .select(*ordered(F.col("set"), F.col("end")))
        .distinct()
        .join(x, F.col("a") == F.col("x.set"))
        .join(y, (F.col("b") == F.col("y.set")) & may_link(F.col("x"), F.col("y"), percent))
        .select("a", "b"),
        "stars",
    )
    labels = components(linked(stars, sets, docs, size, percent))

    # What is left: sets outside the first group of an n-gram against all others that hold it.
    labelled = shared.join(labels, F.col("set") == F.col("node"), "left").select(
        "ngram", "set", "at", F.coalesce("label", "set").alias("group")
    )
    labelled = tables.stored(labelled, "labelled")
    groups = labelled.groupBy(F.col("ngram").alias("n")).agg(F.min("group").alias("main"), F.max("group").alias("last"))
    mixed = tables.stored(
        labelled.join(groups.where("main <> last"), F.col("ngram") == F.col("n"))
        .join(sets, "set")
        .select("ngram", "main", "group", F.struct("set", "size", "at", "spread").alias("row")),
        "mixed",
    )
    left = mixed.where(F.col("group") != F.col("main")).select(
        F.col("ngram").alias("n"), F.col("row").alias("x"), F.col("group").alias("x_group")
    )
    x, row = F.col("x"), F.col("row")
    once = (F.col("group") == F.col("main")) | (x["set"] < row["set"])
    rest = (
        left.join(
            mixed,
            (F.col("n") == F.col("ngram"))
            & (F.col("group") != F.col("x_group"))
            & once
            & may_meet_first(x, row, percent)
            & may_link(x, row, percent),
        )
        .select(*ordered(x["set"], row["set"]))
        .distinct()
        .join(stars, ["a", "b"], "left_anti")
    )
    more = linked(rest, sets, docs, size, percent)
    for x in "ab":
        name = labels.select(F.col("node").alias(f"{x}_node"), F.col("label").alias(f"{x}_label"))
        more = more.join(name, F.col(x) == F.col(f"{x}_node"), "left")
    merged = components(
        more.select(F.coalesce("a_label", "a").alias("a"), F.coalesce("b_label", "b").alias("b"))
    ).select(F.col("node").alias("group"), F.col("label").alias("merged"))

    return (
        rows.select("doc_id", "text_key", "size", "set")
        .join(labels, F.col("set") == F.col("node"), "left")
        .withColumn("group", F.coalesce("label", "set"))
        .join(merged, "group", "left")
        .select("doc_id", "text_key", "size", F.coalesce("merged", "group").alias("group"))
    )


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, text_key`` for every row of ``docs`` (``doc_id, text``).

    Two documents link if their sets of ``size``-word n-grams have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    id that links reach, and ``text_key`` a hash of the text.  Words are compared with A-Z in lower case.  A shorter
    text is one n-gram.  Texts that are null or without words have none and
    link with nothing.  Repeated rows are each returned.
    """
    placed = linked_groups(docs, size, percent)
    smallest = placed.groupBy(F.col("group").alias("g")).agg(F.min("doc_id").alias("first"))
    return placed.join(smallest, F.col("group") == F.col("g"), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"), "text_key"
    )


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of ``docs``, with the smallest id in it, and all rows without words.

    All columns are returned.  A row with a null id stays only if its whole group has none.
    """
    placed = linked_groups(docs, size, percent).where("group is not null")
    kept = placed.groupBy(F.col("group").alias("g")).agg(
        F.min("doc_id").alias("first"),
        F.coalesce(F.min_by("text_key", "doc_id"), F.min("text_key")).alias("first_key"),
        F.count("*").alias("members"),
    )
    members = placed.join(kept.where("members > 1"), F.col("group") == F.col("g")).select(
        F.col("doc_id").alias("id"),
        F.col("text_key").alias("key"),
        (F.col("doc_id").eqNullSafe(F.col("first")) & (F.col("text_key") == F.col("first_key"))).alias("stays_once"),
    )
    members = tables.stored(members, "near-copies")
    # A row that stays and is not repeated need not be dropped first.
    repeated = members.where("stays_once").groupBy("id", "key", "stays_once").count().where("count > 1").drop("count")
    dropped = members.where("not stays_once").union(repeated)
    return tables.without_rows(docs, F.xxhash64(F.col("text").cast("string")), dropped)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` linked by 85 % of their 4-word n-grams."""
    return near_duplicates(tables.read(spark, data_dir, "documents"), size=4, percent=85)
