"""Token counts of documents, kept in a cache of digests.

A stored table holds the token count of every text counted so far, under the
digest of the text and the digest of the tokenizer file.  A run joins its
documents to that table, encodes only the distinct texts that are missing, and
appends their counts.  Counting a grown corpus again costs its new texts only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tables
from ledgerline.session import new_run_dir

TOKENIZER = "word_bpe_49k.json"
CACHE = "tokenizer string, digest binary, n_tokens long"

#: Distinct words whose counts a task remembers before it starts afresh.
REMEMBERED = 500_000


class WordCounts(dict):
    """Token count of every word seen so far.

    The tokenizer drops white space and never joins what it separates, so a
    text has as many tokens as its words have, special strings included.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.encode = Tokenizer.from_str(tokenizer).encode
        self.words = re.compile(r"[^ \t\r\n]+").findall

    def __missing__(self, word: str) -> int:
        count = self[word] = len(self.encode(word, add_special_tokens=False).ids)
        return count

    def count(self, text: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, self.words(text)))


def count_texts(texts: DataFrame, tokenizer: str) -> DataFrame:
    """``digest, n_tokens`` of every row of ``texts`` (``digest, text``)."""
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(shared.value)
        for batch in batches:
            found = [counts.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(found, pa.int64())], ["digest", "n_tokens"]
            )

    return texts.select("digest", "text").mapInArrow(run, "digest binary, n_tokens long")


def token_counts(docs: DataFrame, tokenizer_path: str, cache_path: str, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``cache_path`` is a folder of Parquet files, made if absent, that gains the
    texts it lacks.  Texts are compared with their line ends as ``\\n`` and
    without outer blanks, neither of which the tokenizer counts.  A null text
    counts as empty, with no bytes and no tokens.  Repeated rows are each
    returned.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    version = hashlib.sha256(tokenizer.encode()).hexdigest()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    normal = F.trim(F.replace(text, F.lit("\r\n"), F.lit("\n")))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        normal.alias("text"),
        F.unhex(F.sha2(normal, 256)).alias("digest"),
    )

    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache_path)
    cache = spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
    misses = rows.join(cache, "digest", "left_anti").dropDuplicates(["digest"])
    count_texts(misses, tokenizer).select(
        F.lit(version).alias("tokenizer"), "digest", "n_tokens"
    ).write.mode("append").parquet(cache_path)

    # Read anew for the appended files; runs at the same time may add a text twice.
    cache = spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
    counts = cache.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.drop("text").join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every whole text of ``documents``, against a limit of 2,048.

    Counts are kept in the folder that ``ledgerline.token_counts.cache`` names, in
    storage that all executors share, or in a new one for this run if it is unset.
    """
    return token_counts(
        tables.read(spark, data_dir, "documents"),
        tables.tokenizer_file(TOKENIZER),
        spark.conf.get("ledgerline.token_counts.cache", None) or new_run_dir(spark, "token-counts"),
        limit=2048,
    )
