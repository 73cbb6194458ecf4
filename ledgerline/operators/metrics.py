"""Dashboard measures and breakdowns over gold.

The dashboard defines five measures and six dimensions over the gold table.
Here a measure is a named aggregate ``Column`` and a dimension a named
grouping ``Column``; :func:`metric_query` combines any of them in one
``groupBy().agg()`` pass.  The fixed charts and counters are thin
compositions of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.bands import activity_band, ticket_band, value_segment
from ledgerline.functions.text import city_key


def _customers() -> Column:
    return F.count_distinct("customer_id")


def _total_amount() -> Column:
    return money.exact_sum("total_amount")


def _transactions() -> Column:
    return F.sum("transaction_count").cast("bigint")


def _amount_per_customer() -> Column:
    # Divided after aggregating; NULL when there are no customers.
    return F.try_divide(money.exact_sum("total_amount"), F.count_distinct("customer_id"))


def _avg_ticket() -> Column:
    # Unweighted mean of each gold row's mean (a mean of means).
    return F.avg("avg_amount")


MEASURES = {
    "customers": _customers,
    "total_amount": _total_amount,
    "transactions": _transactions,
    "amount_per_customer": _amount_per_customer,
    "avg_ticket": _avg_ticket,
}

DIMENSIONS = {
    "customer_id": lambda: F.col("customer_id"),
    "full_name": lambda: F.col("full_name"),
    "city": lambda: F.col("city"),
    "value_segment": lambda: value_segment("total_amount"),
    "activity_band": lambda: activity_band("transaction_count"),
    "ticket_band": lambda: ticket_band("avg_amount"),
}


def metric_query(
    gold: DataFrame, dimensions: Sequence[str] = (), measures: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Any measures by any dimensions, in one aggregation over gold."""
    dims = [DIMENSIONS[d]().alias(d) for d in dimensions]
    aggs = [MEASURES[m]().alias(m) for m in measures]
    if dims:
        return gold.groupBy(*dims).agg(*aggs)
    return gold.agg(*aggs)


def dashboard_counters(gold: DataFrame) -> DataFrame:
    """Customers, total amount, transactions and amount per customer (one row)."""
    return metric_query(
        gold, (), ("customers", "total_amount", "transactions", "amount_per_customer")
    )


def avg_ticket_overall(gold: DataFrame) -> DataFrame:
    return metric_query(gold, (), ("avg_ticket",))


def customers_by_city(gold: DataFrame) -> DataFrame:
    return metric_query(gold, ("city",), ("customers",))


def amount_by_city(gold: DataFrame) -> DataFrame:
    return metric_query(gold, ("city",), ("total_amount",))


def amount_by_value_segment(gold: DataFrame) -> DataFrame:
    return metric_query(gold, ("value_segment",), ("total_amount",))


def transactions_by_activity_band(gold: DataFrame) -> DataFrame:
    return metric_query(gold, ("activity_band",), ("transactions",))


def avg_ticket_by_band(gold: DataFrame) -> DataFrame:
    return metric_query(gold, ("ticket_band",), ("avg_ticket",))


def metric_cube(gold: DataFrame, dimensions: Sequence[str] = tuple(DIMENSIONS)) -> DataFrame:
    """All measures for every value of each dimension, as one long result.

    One ``GROUPING SETS`` aggregation: each dimension is its own set, and
    ``grouping_id`` tells which dimension a row belongs to (so a NULL value
    of the data stays distinct from the rolled-up NULL).
    """
    dims = list(dimensions)
    prepared = gold.select(
        "customer_id",
        "total_amount",
        "transaction_count",
        "avg_amount",
        *[DIMENSIONS[d]().cast("string").alias(f"_d_{d}") for d in dims],
    )
    dim_cols = [f"_d_{d}" for d in dims]
    grouped = prepared.groupingSets([[c] for c in dim_cols], *dim_cols).agg(
        F.grouping_id(*dim_cols).alias("_gid"),
        *[MEASURES[m]().alias(m) for m in MEASURES],
    )
    n = len(dims)
    # grouping_id has bit (n-1-i) cleared for the dimension that is grouped.
    dimension = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        own = F.lit(((1 << n) - 1) ^ (1 << (n - 1 - i)))
        dimension = F.when(F.col("_gid") == own, F.lit(d)).otherwise(dimension)
        value = F.when(F.col("_gid") == own, F.col(f"_d_{d}")).otherwise(value)
    return grouped.select(
        dimension.alias("dimension"), value.alias("value"), *MEASURES.keys()
    )


def city_segment_rollup(gold: DataFrame) -> DataFrame:
    """Amount and customers by (city, value segment), per city and in total.

    ``ROLLUP`` in one pass; ``level`` is ``detail``, ``city`` or ``total``,
    so a NULL city of the data is not mistaken for a subtotal.
    """
    prepared = gold.select(
        "customer_id", "total_amount", "city", value_segment("total_amount").alias("value_segment")
    )
    grouped = prepared.rollup("city", "value_segment").agg(
        F.grouping_id("city", "value_segment").alias("_gid"),
        F.count_distinct("customer_id").alias("customers"),
        money.exact_sum("total_amount").alias("total_amount"),
    )
    level = (
        F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "city").otherwise("total")
    )
    return grouped.select(
        level.alias("level"), "city", "value_segment", "customers", "total_amount"
    )


def normalized_city_breakdown(gold: DataFrame) -> DataFrame:
    """Customers, transactions and amount per city folded for case and spaces."""
    return gold.groupBy(city_key("city").alias("city_key")).agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("transaction_count").cast("bigint").alias("transactions"),
        money.exact_sum("total_amount").alias("total_amount"),
    )


#: Dimension and measure of each bar chart.
CHARTS = {
    "customers_by_city": ("city", "customers"),
    "amount_by_city": ("city", "total_amount"),
    "amount_by_value_segment": ("value_segment", "total_amount"),
    "transactions_by_activity_band": ("activity_band", "transactions"),
    "avg_ticket_by_band": ("ticket_band", "avg_ticket"),
}
COUNTERS = ("customers", "total_amount", "transactions", "amount_per_customer")


def dashboard(gold: DataFrame) -> DataFrame:
    """The whole dashboard as ``widget, category, value``: four counters and every bar of five charts.

    One aggregation gives the counters and one all charts.  Counters have no category and
    remain when gold is empty.
    """

    def widget(name: str, value: str, dimension: str | None = None) -> Column:
        return F.struct(
            F.lit(name).alias("widget"), F.lit(dimension).cast("string").alias("of"), F.col(value).cast("double").alias("value")
        )

    counters = metric_query(gold, (), COUNTERS).select(F.inline(F.array(*[widget(x, x) for x in COUNTERS])))
    bars = metric_cube(gold, tuple(dict.fromkeys(dimension for dimension, _ in CHARTS.values())))
    bars = bars.select(
        "dimension",
        F.col("value").alias("category"),
        F.inline(F.array(*[widget(name, measure, dimension) for name, (dimension, measure) in CHARTS.items()])),
    )
    return counters.select("widget", F.lit(None).cast("string").alias("category"), "value").unionByName(
        bars.where(F.col("dimension") == F.col("of")).select("widget", "category", "value")
    )
