"""Joins that stay balanced when a few keys carry a large share of the rows.

A clearing account can hold a third of all movements.  A plain shuffle join
sends every row of such a key to one task.  Here the keys that would fill a
task on their own are counted on a seeded sample (there can be no more of them
than tasks), their rows are spread over ``salt_buckets`` tasks by a deterministic salt, and the matching rows of
the other side are replicated once per bucket.  Everything else joins normally.  The salt is a hash of the
row, so a retried task sends every row to the same place again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SAMPLE_FRACTION = 0.02


def heavy_keys(
    df: DataFrame,
    key: str,
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
    tasks: int | None = None,
    seed: int = 7,
) -> list:
    """Keys with more rows than a task of a shuffle join should get in all.

    ``tasks`` defaults to the session's number of shuffle partitions.

    One aggregation over a seeded sample counts its rows and keeps a
    frequent-items sketch (``approx_top_k``) of the key, merged map-side; at
    most ``tasks`` keys come back to the driver, whatever the data size, and a re-run finds the same keys.
    """
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = df.select(key).where(F.col(key).isNotNull()).sample(
        withReplacement=False, fraction=sample_fraction, seed=seed
    )
    top = F.call_function("approx_top_k", F.col(key), F.lit(tasks), F.lit(max(1000, 10 * tasks)))
    row = sample.agg(F.count(F.lit(1)).alias("n"), top.alias("top")).first()
    if row is None or not row["n"]:
        return []
    threshold = max(1.0, row["n"] / tasks)
    return sorted(t["item"] for t in row["top"] if t["count"] >= threshold)


def broadcast_if_few(keys: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``keys`` (a stored or checkpointed list of ids), sent to every task of a join if no longer than ``most``.

    Spark can't tell how short a checkpointed list is, and would shuffle all rows of the other side to meet it.
    A longer list is shuffled, so memory stays bounded.
    """
    return F.broadcast(keys) if keys.count() <= most else keys


def _salt(cols: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets))


def join_isolating_hot_keys(
    big: DataFrame,
    small: DataFrame,
    key: str,
    hot: Sequence | None,
    how: str = "inner",
    salt_buckets: int = 64,
    salt_cols: Sequence[str] | None = None,
) -> DataFrame:
    """``big.join(small, key, how)`` with the ``hot`` keys of ``big`` salted.

    Rows of ``big`` with a hot key get a salt from a hash of ``salt_cols``
    (all other rows get salt 0); rows of ``small`` with a hot key are
    replicated once per salt value.  One scan and one shuffle join on
    ``(key, salt)`` then spread each hot key over ``salt_buckets`` tasks.
    Supports ``inner``, ``left``, ``left_semi`` and ``left_anti``: every row
    of ``big`` meets exactly one copy of each matching row of ``small``.
    """
    if not hot:
        return big.join(small, key, how)
    hot = list(hot)
    salt_cols = list(salt_cols or big.columns)
    is_hot = F.col(key).isin(hot)
    big_salted = big.withColumn(
        "_salt", F.when(is_hot, _salt(salt_cols, salt_buckets)).otherwise(F.lit(0)).cast("int")
    )
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    small_salted = small.withColumn("_salt", F.explode(copies))
    return big_salted.join(small_salted, [key, "_salt"], how).drop("_salt")
