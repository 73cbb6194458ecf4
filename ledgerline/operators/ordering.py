"""Dense 1..n positions over a global sort, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by Spark, each row is
tagged with its partition and its index inside it
(``monotonically_increasing_id`` encodes both), the tagged rows are
checkpointed so later reads see exactly the same partitions, and a tiny table
of per-partition offsets (one row per partition, a proven bound) is broadcast
to turn local indexes into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

_INDEX_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    mid = F.monotonically_increasing_id()
    tagged = (
        df.orderBy(*order)
        .withColumn("_mid", mid)
        .withColumn("_part", F.shiftrightunsigned(F.col("_mid"), _INDEX_BITS))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("bigint"))
        .drop("_part", "_idx", "_offset")
    )
