"""Lines that many documents share, such as menus, notices and licence headers.

Every line is normalised and hashed, and only its hash is shuffled to count the
documents that hold it.  A line found in too many stays in one document and is
dropped from the others, whose remaining lines are put together again in order.
Only decisions travel back to the texts: the position of each dropped line.

A few lines may occur in most documents.  Lines that make up more than one in
``HOT_LINES`` of all repeated ones, of which there are fewer than ``HOT_LINES``, are
therefore looked up in a broadcast table, so no task gathers one line's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tables
from ledgerline.llm.exact_dedup import fold_ascii

BLANKS = " \t\n\x0b\x0c\r"
HOT_LINES = 1000


def whole_text(text: Column | str = "text") -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("string")


def version(text: Column) -> Column:
    """Tells texts apart that share a document id."""
    return F.xxhash64(text)


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, version, position, a, b`` for each line of at least ``min_chars`` characters.

    The pair ``a, b`` is the 128-bit hash of the line without blanks at its ends, in lower case.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        version(whole_text()).alias("version"),
        F.posexplode(F.split(fold_ascii(whole_text()), "\n", -1)).alias("position", "line"),
    )
    keys = lines.withColumn("line", F.btrim("line", F.lit(BLANKS))).where(F.char_length("line") >= min_chars)
    return keys.select(
        "doc_id", "version", "position", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")
    )


def dropped_positions(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``id, v, dropped``: the positions of the lines that a document loses."""
    lines = tables.stored(hashed_lines(docs, min_chars), "lines")
    repeated = tables.stored(
        lines.groupBy("a", "b")
        .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keep_id"))
        .where(F.col("n") >= min_docs),
        "repeated-lines",
    )
    total = repeated.agg(F.sum("n")).first()[0] or 0
    is_hot = F.col("n") * HOT_LINES > total
    hot = F.broadcast(repeated.where(is_hot))
    found = lines.join(hot, ["a", "b"]).unionByName(
        lines.join(hot, ["a", "b"], "left_anti").join(repeated.where(~is_hot), ["a", "b"])
    )
    return (
        found.where("doc_id <> keep_id")
        .groupBy(F.col("doc_id").alias("id"), F.col("version").alias("v"))
        .agg(F.collect_set("position").alias("dropped"))
    )


def join_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the positions in ``dropped``."""
    # The lambda's variable holds the split text, which is thus split once and not for each line.
    parts = F.struct(F.split(text, "\n", -1).alias("lines"), dropped.alias("dropped"))

    def rest(x: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(x["lines"]) - 1), x["dropped"])
        return F.array_join(F.transform(kept, lambda i: F.get(x["lines"], i)), "\n")

    return F.transform(F.array(parts), rest)[0]


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``row, kept_text, n_lines, n_dropped`` for every row of ``docs``; ``row`` holds all its columns.

    Lines end at ``\\n``.  Two are equal when identical without blanks at their
    ends and after lower-casing A-Z.  A line of at least ``min_chars`` characters
    found in at least ``min_docs`` documents stays only in the one with the largest
    ``doc_id``, there as often as it occurs.

    A null text is one empty line.  Rows that repeat a ``doc_id`` are one document,
    and all of them keep a line that stays in it.  Rows without a ``doc_id`` keep all
    their lines and count for none.
    """
    text = whole_text(F.col("row.text"))
    drops = dropped_positions(docs, min_chars, min_docs)
    same = (F.col("row.doc_id").cast("long") == F.col("id")) & (version(text) == F.col("v"))
    return (
        docs.select(F.struct("*").alias("row"))
        .join(drops, same, "left")
        .select(
            "row",
            F.when(F.col("dropped").isNull(), text).otherwise(join_lines(text, F.col("dropped"))).alias("kept_text"),
            (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"))) + 1).cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with all its columns, where ``text`` has lost its repeated lines."""
    kept = drop_repeated_lines(docs, min_chars, min_docs)
    return kept.select(F.col("row").withField("text", F.col("kept_text")).alias("row")).select("row.*")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all ``documents`` keep without the lines that three or more of them share."""
    kept = drop_repeated_lines(tables.read(spark, data_dir, "documents"))
    return kept.select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )
