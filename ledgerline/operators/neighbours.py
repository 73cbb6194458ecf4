"""Previous / next row within a key, without putting a whole key in one task.

``lag``/``lead`` over ``Window.partitionBy(key)`` sends every row of a key
to one task.  Here rows are range-partitioned by (key, order), so a key with
a huge number of rows spans several partitions; the neighbour is taken
inside each (partition, key) slice, and the rows at the start (or end) of a
partition take it from the last (or first) row of the adjacent partition -
a table of one row per partition, broadcast to all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    direction: str = "previous",
    prefix: str = "prev_",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``<prefix><col>`` from the previous (or next) row of the same key.

    Rows are ordered by ``order`` within a key (it should be unique per key);
    the first (or last) row of a key gets NULLs.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys, cols = list(keys), list(cols)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, *keys, order)
        .withColumn("_p", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    previous = direction == "previous"
    w = Window.partitionBy("_p", *keys).orderBy(F.col(order) if previous else F.col(order).desc())
    local = ranged.select(
        "*",
        *[F.lag(c).over(w).alias(f"_n_{c}") for c in cols],
        (F.row_number().over(w) == 1).alias("_edge"),
    )
    # The row of each partition that may continue into the adjacent one.
    pick = F.max if previous else F.min
    edges = ranged.groupBy("_p").agg(pick(F.struct(*keys, order, *cols)).alias("_e"))
    edges = edges.select(
        (F.col("_p") + (1 if previous else -1)).alias("_ep"),
        *[F.col(f"_e.{k}").alias(f"_ek_{k}") for k in keys],
        *[F.col(f"_e.{c}").alias(f"_ec_{c}") for c in cols],
    )
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"_ek_{k}"))
    joined = local.join(F.broadcast(edges), (F.col("_p") == F.col("_ep")) & F.col("_edge") & same_key, "left")
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col("_edge"), F.col(f"_ec_{c}")).otherwise(F.col(f"_n_{c}")).alias(f"{prefix}{c}")
            for c in cols
        ],
    )
    return out
