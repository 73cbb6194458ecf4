"""Exact duplicates by a tree merge of digest runs.

Every text is reduced to a digest.  The digests of each input partition form a
sorted run.  Runs then merge in rounds, ``FAN_IN`` at a time, and each merge keeps
one row per digest: the smallest or largest document id, one row that has it, and
the number of copies.  A run is spread over many tasks by digest.
However many copies a text has, a merged run holds it once, so no task ever
gathers a group of copies.  Two texts are taken as equal only if their length
and both of two independent digests agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tables

#: Runs at the start, and how many of them merge into one in each round.
RUNS = 64
FAN_IN = 8

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_ascii(text):
    """Lower-case A-Z only; ``lower`` does just that, and faster, where all is ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, proof, row``, where ``row`` tells rows apart that repeat id and text."""
    text = fold_ascii(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.struct(F.octet_length("text").alias("bytes"), F.xxhash64("text").alias("hash")).alias("proof"),
        F.monotonically_increasing_id().alias("row"),
    )


def merge_runs(rows: DataFrame, keep: str = "smallest") -> DataFrame:
    """``digest, proof, keep_id, keep_row, group_size``: one row per distinct text."""
    # A structure cannot be updated in a hash table, so Spark sorts both sides of each exchange
    # by digest and merges neighbours.  Null ids come last, so they stay only if there is no other.
    doc_id = F.col("doc_id")
    best, rank = (F.min, doc_id.isNull()) if keep == "smallest" else (F.max, doc_id.isNotNull())
    merged = rows.select(
        F.pmod(F.spark_partition_id(), F.lit(RUNS)).alias("run"),
        "digest",
        "proof",
        F.struct(rank.alias("rank"), doc_id.alias("id"), "row").alias("kept"),
        F.lit(1).cast("long").alias("group_size"),
    )
    left = RUNS
    while left > 1:
        left = -(-left // FAN_IN)
        run = F.pmod("run", F.lit(left)).alias("run")
        merged = merged.groupBy(run, "digest", "proof").agg(
            best("kept").alias("kept"), F.sum("group_size").alias("group_size")
        )
    return merged.select(
        "digest", "proof", F.col("kept.id").alias("keep_id"), F.col("kept.row").alias("keep_row"), "group_size"
    )


def duplicate_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Which copy of each text stays, for every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Texts are equal
    when identical after lower-casing A-Z; a null text counts as empty.  A row
    with a null id never stays if a copy has one.  Rows that repeat a document
    id count as copies, so exactly one row of each text is ``kept``.
    """
    rows = tables.stored(digests(docs), "digests")
    copied = merge_runs(rows, keep).where("group_size > 1").select(
        F.col("digest").alias("d"), F.col("proof").alias("p"), "keep_id", "keep_row", "group_size"
    )
    joined = rows.join(copied, (F.col("digest") == F.col("d")) & (F.col("proof") == F.col("p")), "left")
    keep_id = F.when(F.col("d").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("d").isNull() | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` whose text no other kept row has, with all their columns."""
    copies = duplicate_groups(docs, keep).where("not kept").select(
        F.col("doc_id").alias("id"),
        F.unhex("text_sha256").alias("key"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("stays_once"),
    )
    digest = F.unhex(F.sha2(fold_ascii(F.coalesce(F.col("text").cast("string"), F.lit(""))), 256))
    return tables.without_rows(docs, digest, tables.stored(copies, "copies"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among all ``documents``; of equal texts the largest id stays."""
    return duplicate_groups(tables.read(spark, data_dir, "documents"), keep="largest")
