"""Gold layer: one summary row per customer, and reports over it.

Gold groups silver by ``(customer_id, full_name, city)``; a NULL name or city
is a group value of its own, and values differing in case or spaces are
different groups.  ``transaction_count`` counts silver rows (stored as INT, a
count beyond the INT range fails the job), ``total_amount`` sums non-NULL
amounts of every type (NULL if none) and ``avg_amount`` is their mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.bands import activity_band, ticket_band, value_segment
from ledgerline.operators.ordering import with_position
from ledgerline.operators.silver import silver_activity

GOLD_KEYS = ["customer_id", "full_name", "city"]
GOLD_COLUMNS = GOLD_KEYS + ["transaction_count", "total_amount", "avg_amount"]
INT_MAX = 2**31 - 1


def _checked_int(count_col):
    """Cast a count to INT, failing the job (not wrapping) when it overflows."""
    return F.when(
        count_col > INT_MAX,
        F.raise_error(F.lit("transaction_count exceeds the INT range")),
    ).otherwise(count_col.cast("int"))


def summarize_activity(activity: DataFrame, keys=GOLD_KEYS) -> DataFrame:
    """Gold from pre-aggregated silver (:func:`silver_activity`)."""
    agg = activity.groupBy(*keys).agg(
        F.sum("rows").alias("_rows"),
        money.total_of_parts("amt").alias("total_amount"),
        F.sum("amount_n").alias("_amount_n"),
    )
    return agg.select(
        *keys,
        _checked_int(F.col("_rows")).alias("transaction_count"),
        "total_amount",
        F.when(F.col("_amount_n") > 0, F.col("total_amount") / F.col("_amount_n")).alias(
            "avg_amount"
        ),
    )


def customer_summary(silver: DataFrame) -> DataFrame:
    """Gold from row-level silver rows (e.g. a stored silver table)."""
    agg = silver.groupBy(*GOLD_KEYS).agg(
        F.count("transaction_id").alias("_rows"),
        money.exact_sum("amount").alias("total_amount"),
        F.count("amount").alias("_amount_n"),
    )
    return agg.select(
        *GOLD_KEYS,
        _checked_int(F.col("_rows")).alias("transaction_count"),
        "total_amount",
        F.when(F.col("_amount_n") > 0, F.col("total_amount") / F.col("_amount_n")).alias(
            "avg_amount"
        ),
    )


def customer_summary_from_sources(
    movements: DataFrame, accounts: DataFrame, holders: DataFrame
) -> DataFrame:
    """Gold straight from the raw roles, aggregating movements before the join."""
    return summarize_activity(silver_activity(movements, accounts, holders))


def customer_segments(gold: DataFrame) -> DataFrame:
    """Gold rows with their value segment, activity band and ticket band."""
    return gold.select(
        *GOLD_COLUMNS,
        value_segment("total_amount").alias("value_segment"),
        activity_band("transaction_count").alias("activity_band"),
        ticket_band("avg_amount").alias("ticket_band"),
    )


def report_order():
    """Highest total first, NULL totals last, then customer id, name, city."""
    return [
        F.col("total_amount").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("full_name").asc_nulls_last(),
        F.col("city").asc_nulls_last(),
    ]


def gold_sorted(gold: DataFrame) -> DataFrame:
    """Every gold row with its 1-based ``position`` in report order.

    Highest total first, NULL totals last, then customer id, name and city.
    Positions are assigned with a distributed sort (no single-task window).
    The rows stay in their range-ordered partitions (the offsets are joined
    by broadcast, which keeps partitions), so sorting inside each partition
    returns them in position order without a second shuffle.
    """
    ranked = with_position(gold, report_order(), "position")
    return ranked.select("position", *GOLD_COLUMNS).sortWithinPartitions("position")


def customer_ranking(gold: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` gold rows by transaction count, then total amount.

    Ties on (count, total) share a rank, with gaps after them; customer id,
    name and city decide which tied rows make the cut.  The top ``n`` are
    found with a per-partition bounded sort (``TakeOrderedAndProject``), so
    only ``n`` rows per partition move; the rank window runs on ``n`` rows.
    """
    order = [
        F.col("transaction_count").desc_nulls_last(),
        F.col("total_amount").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("full_name").asc_nulls_last(),
        F.col("city").asc_nulls_last(),
    ]
    top = gold.orderBy(*order).limit(n)
    w = Window.orderBy(
        F.col("transaction_count").desc_nulls_last(), F.col("total_amount").desc_nulls_last()
    )
    return top.select(*GOLD_COLUMNS, F.rank().over(w).cast("int").alias("rank"))


def top_customers_per_city(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` gold rows with the highest total amount in each exact city value.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so even a city holding most customers moves only
    ``k`` rows per input partition.
    """
    w = Window.partitionBy("city").orderBy(
        F.col("total_amount").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("full_name").asc_nulls_last(),
    )
    return (
        gold.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select(
            "city",
            F.col("position").cast("int").alias("position"),
            "customer_id",
            "full_name",
            "total_amount",
            "transaction_count",
        )
    )


class UnbalancedRefreshError(RuntimeError):
    """Raised when gold does not add up to silver after a refresh."""


def refresh_reconciliation(silver: DataFrame, gold: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """One row comparing silver and gold row counts and amounts.

    Both sides are reduced to one row each; they are combined by a union and
    a second aggregation, so no join (and no cross product) is needed.
    """
    s = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        money.exact_sum("amount").alias("silver_amount"),
    )
    g = gold.agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.coalesce(F.sum("transaction_count").cast("bigint"), F.lit(0)).cast("bigint").alias(
            "gold_transactions"
        ),
        money.exact_sum("total_amount").alias("gold_amount"),
    )
    cols = ["silver_rows", "gold_rows", "gold_transactions", "silver_amount", "gold_amount"]
    both = s.unionByName(g, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in cols])
    sa, ga = F.col("silver_amount"), F.col("gold_amount")
    amounts_equal = (sa.isNull() & ga.isNull()) | (
        sa.isNotNull()
        & ga.isNotNull()
        & (F.abs(sa - ga) <= F.lit(rel_tol) * F.greatest(F.abs(sa), F.abs(ga)))
    )
    balanced = (F.col("gold_transactions") == F.col("silver_rows")) & amounts_equal
    return both.select(*cols, F.coalesce(balanced, F.lit(False)).alias("balanced"))


def assert_balanced(report: DataFrame) -> None:
    """Fail when the one-row reconciliation report is not balanced."""
    row = report.first()
    if row is None or not row.balanced:
        raise UnbalancedRefreshError(f"gold does not add up to silver: {row}")
