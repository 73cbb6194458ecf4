"""Reading the corpus tables, storing intermediate results, sizing broadcasts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir

#: A table of at most this many short rows may be broadcast.
BROADCAST_ROWS = 100_000
#: Rows that are sent to Python at once, as each may hold a long text.
PYTHON_ROWS = 2000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage: later stages read files that outlive any executor.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only if ``df`` has at most ``rows`` rows.

    Beyond that Spark shuffles both sides, and adaptive execution splits
    partitions that hold a frequent key.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def without_rows(docs: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` and ``key`` are in ``dropped``.

    ``dropped`` has ``id, key, stays_once``.  Where ``stays_once`` is true, rows
    repeat both id and key, and one of them stays.
    """
    rows = docs.select(F.struct("*").alias("row"), key.alias("row_key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("key"))
    rest = rows.join(broadcast_if_small(dropped), same, "left_anti").select("row.*")
    repeated = dropped.where("stays_once").select("id", "key").distinct()
    if repeated.isEmpty():
        return rest
    one = (
        rows.join(broadcast_if_small(repeated), same, "left_semi")
        .groupBy(F.col("row.doc_id").alias("id"), "row_key")
        .agg(F.first("row").alias("row"))
    )
    return rest.union(one.select("row.*"))


def send_few_rows(spark: SparkSession) -> None:
    """Send at most ``PYTHON_ROWS`` rows to Python at once, unless the session has its own limit.

    Both sides hold a whole batch in memory, for each task that runs.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, PYTHON_ROWS)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
