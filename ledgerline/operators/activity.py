"""Customer and city activity over time, computed from pre-aggregated silver.

Every report here reads :func:`ledgerline.operators.silver.silver_activity`
keyed by the time grain it needs (day, month or year), so movements are
combined per account and grain before the owner join, and windows see at
most one row per customer (or city) and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.bands import value_segment
from ledgerline.functions.text import city_key, month_key, type_key
from ledgerline.operators.silver import account_owners, clean_movements, silver_activity
from ledgerline.operators.skew import heavy_keys, join_isolating_hot_keys


def _dated(movements: DataFrame) -> DataFrame:
    return movements.where(F.col("transaction_date").isNotNull())


def _month_index(month_col: str) -> F.Column:
    # yyyy-MM -> months since year 0, for calendar-month arithmetic.
    return F.substring(month_col, 1, 4).cast("int") * 12 + F.substring(month_col, 6, 2).cast("int") - 1


def daily_active_customers(movements, accounts, holders) -> DataFrame:
    act = silver_activity(_dated(movements), accounts, holders, by=["transaction_date"])
    return act.groupBy("transaction_date").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("rows").alias("transactions"),
        money.total_of_parts("amt").alias("total_amount"),
    )


def monthly_customer_activity(movements, accounts, holders) -> DataFrame:
    act = silver_activity(
        _dated(movements), accounts, holders, by=[month_key("transaction_date").alias("month")]
    )
    return act.groupBy("customer_id", "month").agg(
        F.sum("rows").alias("transactions"),
        money.total_of_parts("amt").alias("total_amount"),
        F.count_distinct("account_id").alias("accounts_used"),
    )


def monthly_city_amounts(movements, accounts, holders) -> DataFrame:
    """Monthly amount per folded city, with the previous calendar month's."""
    act = silver_activity(
        _dated(movements), accounts, holders, by=[month_key("transaction_date").alias("month")]
    )
    monthly = act.groupBy(city_key("city").alias("city_key"), "month").agg(
        F.sum("rows").alias("transactions"), money.total_of_parts("amt").alias("total_amount")
    )
    w = Window.partitionBy("city_key").orderBy("_m")
    with_prev = monthly.withColumn("_m", _month_index("month")).select(
        "city_key",
        "month",
        "transactions",
        "total_amount",
        F.when(F.lag("_m").over(w) == F.col("_m") - 1, F.lag("total_amount").over(w)).alias(
            "prev_total"
        ),
    )
    change = F.when(
        F.col("prev_total") != 0,
        F.lit(100.0) * (F.col("total_amount") - F.col("prev_total")) / F.col("prev_total"),
    )
    return with_prev.withColumn("change_pct", change)


def rolling_30_day_amount(movements, accounts, holders, days: int = 30) -> DataFrame:
    """Per customer and active day: that day's amount and the trailing window's."""
    act = silver_activity(_dated(movements), accounts, holders, by=["transaction_date"])
    daily = act.groupBy("customer_id", "transaction_date").agg(
        money.total_of_parts("amt").alias("day_amount"), F.sum("rows").alias("_rows")
    )
    w = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "customer_id",
        "transaction_date",
        "day_amount",
        F.sum("day_amount").over(w).alias("rolling_amount"),
        F.sum("_rows").over(w).cast("bigint").alias("rolling_count"),
    )


def cohort_retention(movements, accounts, holders) -> DataFrame:
    """Customers by month of first transaction, and how many return each month."""
    act = silver_activity(
        _dated(movements), accounts, holders, by=[month_key("transaction_date").alias("month")]
    )
    active = act.select("customer_id", "month").distinct().withColumn("_m", _month_index("month"))
    w = Window.partitionBy("customer_id")
    with_cohort = active.select(
        "customer_id",
        "_m",
        F.min("_m").over(w).alias("_c"),
        F.min("month").over(w).alias("cohort_month"),
    )
    counts = with_cohort.groupBy("cohort_month", (F.col("_m") - F.col("_c")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = counts.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size"
    )


def segment_migration(movements, accounts, holders, first_year: int = 2023, second_year: int = 2024) -> DataFrame:
    """Customers per (segment in ``first_year``, segment in ``second_year``)."""
    year = F.year("transaction_date")
    dated = _dated(movements).where(year.isin(first_year, second_year))
    act = silver_activity(dated, accounts, holders, by=[year.alias("year")])
    def in_year(c: str, y: int):
        return F.sum(F.when(F.col("year") == y, F.col(c)))

    per_customer = act.groupBy("customer_id").agg(
        in_year("rows", first_year).alias("_r1"),
        in_year("rows", second_year).alias("_r2"),
        *[in_year(f"amt_{s}", first_year).alias(f"t1_{s}") for s in money.PARTS],
        *[in_year(f"amt_{s}", second_year).alias(f"t2_{s}") for s in money.PARTS],
    )
    seg1 = F.when(F.col("_r1") > 0, value_segment(money.total("t1")))
    seg2 = F.when(F.col("_r2") > 0, value_segment(money.total("t2")))
    return (
        per_customer.select(seg1.alias(f"segment_{first_year}"), seg2.alias(f"segment_{second_year}"))
        .groupBy(f"segment_{first_year}", f"segment_{second_year}")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def type_pivot_by_customer(movements, accounts, holders) -> DataFrame:
    """Per customer: deposits, withdrawals, transfers and other codes side by side."""
    kind = (
        F.when(type_key("transaction_type") == "DEPOSITO", "deposit")
        .when(type_key("transaction_type") == "RETIRO", "withdrawal")
        .when(type_key("transaction_type") == "TRANSFERENCIA", "transfer")
        .otherwise("other")
    )
    act = silver_activity(movements, accounts, holders, by=[kind.alias("kind")])
    kinds = ["deposit", "withdrawal", "transfer", "other"]
    parts = []
    for k in kinds:
        parts += [
            F.sum(F.when(F.col("kind") == k, F.col(f"amt_{s}"))).alias(f"{k}_{s}") for s in money.PARTS
        ]
    per_customer = act.groupBy("customer_id").agg(*parts)
    return per_customer.select(
        "customer_id",
        *[F.coalesce(money.total(k), F.lit(0.0)).alias(f"{k}_amount") for k in kinds],
    )


def customers_without_movements(movements, accounts, holders) -> DataFrame:
    """Known holders with no silver row, and how many accounts they hold."""
    active = silver_activity(movements, accounts, holders).select("customer_id").distinct()
    known = holders.where(F.col("holder_id").isNotNull()).select("holder_id").distinct()
    idle = known.join(active, known.holder_id == active.customer_id, "left_anti")
    owned = (
        accounts.where(F.col("account_id").isNotNull() & F.col("holder_id").isNotNull())
        .groupBy("holder_id")
        .agg(F.count_distinct("account_id").alias("accounts"))
    )
    return idle.join(owned, "holder_id", "left").select(
        "holder_id", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts")
    )


def customer_360(movements, accounts, holders) -> DataFrame:
    """One wide row per known holder: accounts, balances, activity and dates."""
    known = holders.where(F.col("holder_id").isNotNull()).select("holder_id").distinct()
    acct = accounts.where(F.col("account_id").isNotNull()).distinct()
    balance = F.when(~F.isnan("balance"), F.col("balance"))
    owned = acct.groupBy("holder_id").agg(
        F.count_distinct("account_id").alias("accounts"),
        money.exact_sum(balance).alias("total_balance"),
    )
    per_account = clean_movements(movements).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *money.sum_parts("amount", "amt"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    activity = (
        per_account.join(account_owners(accounts, holders), "account_id")
        .groupBy("customer_id")
        .agg(
            F.sum("rows").alias("transactions"),
            money.total_of_parts("amt").alias("total_amount"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    return (
        known.join(owned, "holder_id", "left")
        .join(activity, known.holder_id == activity.customer_id, "left")
        .select(
            "holder_id",
            F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
            "total_balance",
            F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
            "total_amount",
            "first_date",
            "last_date",
        )
    )


def late_movement_rows(movements, accounts, holders, close_after_days: int = 7) -> DataFrame:
    """Joined movement rows that a daily report closing after ``close_after_days``
    days sets aside: no transaction date (``no_date``), or arrived at or after
    midnight UTC ``close_after_days + 1`` days after it (``late``), with the delay.

    Rows join to their owners as silver does (no de-duplication), so these
    are exactly the rows to reprocess into closed days.
    """
    arrived_day = F.floor(F.unix_micros("arrived_at") / 86_400_000_000).cast("int")
    delay = arrived_day - F.unix_date("transaction_date")
    reason = F.when(F.col("transaction_date").isNull(), "no_date").when(
        delay >= close_after_days + 1, "late"
    )
    late = clean_movements(movements).where(reason.isNotNull())
    rows = join_isolating_hot_keys(
        late, account_owners(accounts, holders), "account_id", heavy_keys(late, "account_id"), salt_cols=["movement_id", "arrived_at"]
    )
    return rows.select(
        "movement_id",
        "account_id",
        "customer_id",
        city_key("city").alias("city_key"),
        "transaction_date",
        "amount",
        "file_name",
        "arrived_at",
        delay.alias("delay_days"),
        reason.alias("reason"),
    )


def churned_customers(movements, accounts, holders, inactive_months: int = 3) -> DataFrame:
    """Customers whose last transaction month lies ``inactive_months`` or more
    calendar months before the latest month with any transaction.

    Months come from pre-aggregated silver (one row per customer and month);
    the latest month is a scalar subquery, so no row-level data is gathered.
    """
    act = silver_activity(
        _dated(movements), accounts, holders, by=[month_key("transaction_date").alias("month")]
    )
    per_customer = act.groupBy("customer_id").agg(F.max("month").alias("last_active_month"))
    end = per_customer.select(F.max(_month_index("last_active_month"))).scalar()
    gap = (end - _month_index("last_active_month")).cast("int")
    return per_customer.select(
        "customer_id", "last_active_month", gap.alias("months_inactive")
    ).where(F.col("months_inactive") >= inactive_months)
