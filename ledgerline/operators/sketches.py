"""Approximate aggregates that stay cheap on every refresh.

Both use mergeable sketches, so partial sketches are built on each partition
and merged after the shuffle; no group's rows are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import city_key, month_key
from ledgerline.operators.silver import silver_activity


def approx_amount_quantiles(
    silver: DataFrame, percents=(50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Approximate amount percentiles per folded city, with the exact row count.

    ``percentile_approx`` (a Greenwald-Khanna summary) returns values taken
    from the data with rank error at most ``1 / accuracy`` of the group size;
    1000 keeps it at 0.1%.
    """
    qs = [p / 100 for p in percents]
    agg = (
        silver.where(F.col("amount").isNotNull())
        .groupBy(city_key("city").alias("city_key"))
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.percentile_approx("amount", qs, accuracy).alias("_q"),
        )
    )
    return agg.select(
        "city_key", "movements", *[F.col("_q")[i].alias(f"p{p}") for i, p in enumerate(percents)]
    )


def approx_distinct_customers_by_city(
    movements: DataFrame, accounts: DataFrame, holders: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct active customers per (folded city, month).

    Movements are first reduced to (account, month) pairs, then joined to
    their owners; an HLL sketch (``hll_sketch_agg``) counts customers.  The
    sketch keeps exact coupon lists while a group is small, so small counts
    are exact, and with ``2^14`` registers the relative error of large ones
    is under 1%.
    """
    dated = movements.where(F.col("transaction_date").isNotNull())
    act = silver_activity(dated, accounts, holders, by=[month_key("transaction_date").alias("month")])
    agg = act.groupBy(city_key("city").alias("city_key"), "month").agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("_s")
    )
    return agg.select(
        "city_key", "month", F.round(F.hll_sketch_estimate("_s")).cast("bigint").alias("customers_approx")
    )
