"""Operators over the movement feed itself (no owner join needed).

The feed re-delivers rows: exact repeats (a file loaded twice), re-sent copies
and later corrections of a movement.  :func:`dedupe_movements` keeps the
latest delivered version of each movement id; most reports here start from it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.text import type_key
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.tables import MOVEMENT_COLUMNS

MICROS_PER_DAY = 86_400_000_000

# Tie-break order of delivered versions of one movement: latest arrival, then
# the greatest file name, then the greatest values (NULL lowest).
VERSION_ORDER = ["arrived_at", "file_name", "transaction_date", "account_id", "amount", "transaction_type"]


def latest_version(df: DataFrame, key: str = "movement_id") -> DataFrame:
    """Keep, per ``key``, the row that is greatest in :data:`VERSION_ORDER`.

    ``max`` over a struct compares field by field with NULL lowest.  It is a
    plain aggregate with map-side combining, so repeats collapse before the
    shuffle, and it is associative: applying it to batches one after another
    gives the same rows as applying it once (the basis of streaming upserts).
    """
    others = [c for c in df.columns if c != key and c not in VERSION_ORDER]
    latest = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(*VERSION_ORDER, *others)).alias("_v")
    )
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in VERSION_ORDER + others])


def dedupe_movements(movements: DataFrame) -> DataFrame:
    """One row per movement id: the latest delivered version, seven columns."""
    return latest_version(movements.select(*MOVEMENT_COLUMNS)).select(*MOVEMENT_COLUMNS)


def daily_amounts_by_type(deduped: DataFrame) -> DataFrame:
    """Rows, total and mean amount per (transaction date, folded type)."""
    return (
        deduped.where(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date", type_key("transaction_type").alias("type_key"))
        .agg(
            F.count(F.lit(1)).alias("movements"),
            money.exact_sum("amount").alias("total_amount"),
            F.count("amount").alias("_n"),
        )
        .withColumn("avg_amount", F.when(F.col("_n") > 0, F.col("total_amount") / F.col("_n")))
        .drop("_n")
    )


def amount_bucket(amount: Column | str) -> Column:
    """``negative``, ``zero``, ``<1`` or the power of ten at or below the amount.

    NaN and positive infinity have no power of ten and get a NULL bucket.
    """
    x = F.col(amount) if isinstance(amount, str) else amount
    k = F.floor(F.log10(x))
    # Guard against rounding of log10 near exact powers of ten.
    k = F.when(F.pow(F.lit(10.0), k + 1) <= x, k + 1).otherwise(k)
    k = F.when(F.pow(F.lit(10.0), k) > x, k - 1).otherwise(k)
    power = F.pow(F.lit(10.0), k).cast("decimal(38,0)").cast("string")
    return (
        F.when(F.isnan(x) | (x == float("inf")), F.lit(None).cast("string"))
        .when(x < 0, "negative")
        .when(x == 0, "zero")
        .when(x < 1, "<1")
        .otherwise(power)
    )


def amount_histogram(deduped: DataFrame) -> DataFrame:
    """Movements and amount per (folded type, power-of-ten bucket)."""
    return (
        deduped.where(F.col("amount").isNotNull())
        .groupBy(type_key("transaction_type").alias("type_key"), amount_bucket("amount").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("movements"), money.exact_sum("amount").alias("total_amount"))
    )


def _rank_needed(n: Column, percent: int) -> Column:
    # ceil(percent / 100 * n) in integer arithmetic, at least 1.
    return F.greatest(F.lit(1), F.floor((n * percent + 99) / 100).cast("bigint"))


def exact_quantiles(
    df: DataFrame, group: str, value: str, percents=(50, 90, 99), partitions: int | None = None
) -> DataFrame:
    """Exact inverse-CDF quantiles per group (no interpolation).

    The q-quantile is the smallest value whose 1-based position among the
    group's sorted values is at least ``q * n``.  A few groups may hold most
    rows, so no step sorts a whole group in one task:

    1. values are counted per (group, value), combining map-side;
    2. the counts are range-partitioned by (group, value), so a large group
       spans many partitions, and checkpointed so partition ids are stable;
    3. running counts are computed inside each (partition, group) slice,
       and a small table of per-slice totals (partitions x groups rows)
       gives each slice its offset within its group;
    4. the value whose cumulative count first reaches ``ceil(q * n)`` is
       picked per group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = (
        counts.repartitionByRange(n_parts, group, value)
        .withColumn("_p", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    slices = ranged.groupBy("_p", group).agg(F.sum("_c").alias("_s"))
    w_groups = Window.partitionBy(group).orderBy("_p")
    offsets = slices.select(
        "_p",
        group,
        F.coalesce(
            F.sum("_s").over(w_groups.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
        F.sum("_s").over(Window.partitionBy(group)).alias("_n"),
    )
    w_run = Window.partitionBy("_p", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    run = ranged.withColumn("_run", F.sum("_c").over(w_run)).alias("r")
    off = F.broadcast(offsets.withColumnRenamed("_p", "_op").withColumnRenamed(group, "_og"))
    # A NULL group is a group of its own, so the groups are matched null-safely.
    cum = run.join(
        off, (F.col("_p") == F.col("_op")) & F.col(f"r.{group}").eqNullSafe(F.col("_og"))
    ).select(
        F.col(f"r.{group}").alias(group),
        value,
        "_n",
        (F.col("_off") + F.col("_run")).alias("_cum"),
        (F.col("_off") + F.col("_run") - F.col("_c")).alias("_before"),
    )
    picks = []
    for p in percents:
        need = _rank_needed(F.col("_n"), p)
        hit = (F.col("_before") < need) & (F.col("_cum") >= need)
        picks.append(F.max(F.when(hit, F.col(value))).alias(f"p{p}"))
    return cum.groupBy(group).agg(
        F.max("_n").alias("movements"),
        *picks,
        F.min(value).alias("min_amount"),
        F.max(value).alias("max_amount"),
    )


def amount_quantiles_by_type(deduped: DataFrame) -> DataFrame:
    prepared = deduped.where(F.col("amount").isNotNull()).select(
        type_key("transaction_type").alias("type_key"), "amount"
    )
    return exact_quantiles(prepared, "type_key", "amount").select(
        "type_key", "movements", "p50", "p90", "p99", "min_amount", "max_amount"
    )


def account_running_total(deduped: DataFrame) -> DataFrame:
    """Per account and date: the day's amount and the running turnover.

    Movements are summed per (account, day) first, so even the clearing
    account reaches the window as one row per day.
    """
    daily = (
        deduped.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("account_id", "transaction_date")
        .agg(F.coalesce(money.exact_sum("amount"), F.lit(0.0)).alias("day_amount"))
    )
    w = (
        Window.partitionBy("account_id")
        .orderBy("transaction_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily.select(
        "account_id", "transaction_date", "day_amount", F.sum("day_amount").over(w).alias("running_amount")
    )


def utc_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp's calendar date in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int")


def late_arrivals_report(movements: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per landing file: rows, rows later than ``late_after_days``, worst delay."""
    delay = utc_day("arrived_at") - F.unix_date("transaction_date")
    return (
        movements.select("file_name", "arrived_at", delay.alias("delay_days"))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("delay_days") > late_after_days, 1)).alias("late_rows"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def approx_top_accounts(
    movements: DataFrame,
    min_share: float = 0.005,
    report_share: float = 0.0045,
    max_tracked: int = 20_000,
) -> DataFrame:
    """Accounts with at least ``min_share`` of the movement rows, in one pass.

    A frequent-items sketch (``approx_top_k``) is built with map-side
    merging, together with the row count N.  With ``max_tracked`` slots the
    count error is a small fraction of N (well under 0.1%), so reporting
    estimates at or above ``report_share`` returns every account above
    ``min_share`` and none far below it.
    """
    k = int(1 / report_share) + 1
    top = F.call_function(
        "approx_top_k", F.col("account_id"), F.lit(k), F.lit(max_tracked)
    )
    summary = movements.where(F.col("account_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("_n"), top.alias("_top")
    )
    return (
        summary.select("_n", F.explode("_top").alias("_t"))
        .select(
            F.col("_t.item").cast("bigint").alias("account_id"),
            F.col("_t.count").cast("bigint").alias("movements_approx"),
            "_n",
        )
        .where(F.col("movements_approx") >= F.col("_n") * report_share)
        .select("account_id", "movements_approx")
    )


def dormant_accounts(accounts: DataFrame, movements: DataFrame, idle_days: int = 90) -> DataFrame:
    """Accounts without a movement in the ``idle_days`` before the latest movement date.

    The reference date is a scalar subquery over the movements (one value),
    and each account's last movement date comes from an aggregation with
    map-side combining, so the clearing account is one row before any join.
    """
    as_of = movements.select(F.max("transaction_date")).scalar()
    last = (
        movements.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max("transaction_date").alias("last_date"))
    )
    known = accounts.where(F.col("account_id").isNotNull()).select("account_id").distinct()
    joined = known.join(last, "account_id", "left")
    idle = F.col("last_date").isNull() | (F.col("last_date") < F.date_sub(as_of, idle_days))
    return joined.where(idle).select(
        "account_id", "last_date", F.datediff(as_of, F.col("last_date")).cast("int").alias("days_idle")
    )


def unusual_movements(
    movements: DataFrame, days: int = 90, at_least: int = 10, factor: float = 5.0
) -> DataFrame:
    """Movements above ``factor`` times what their account moved on average in the ``days`` before.

    Movements of the same day don't count as earlier ones, and at least ``at_least`` of them are
    needed.  Earlier movements are summed per account and day first, so the window of a busy
    account holds one row per day.
    """
    m = dedupe_movements(movements).where(
        F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull() & F.col("amount").isNotNull()
    )
    by_day = m.groupBy("account_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), *money.sum_parts("amount", "amt")
    )
    before = Window.partitionBy("account_id").orderBy(F.unix_date("transaction_date")).rangeBetween(-days, -1)
    parts = [f"amt_{part}" for part in money.PARTS]
    usual = (
        by_day.select(
            "account_id",
            "transaction_date",
            F.sum("n").over(before).alias("earlier_movements"),
            *[F.sum(part).over(before).alias(part) for part in parts],
        )
        .where(F.col("earlier_movements") >= at_least)
        .withColumn("usual_amount", money.total("amt") / F.col("earlier_movements"))
        .where(F.col("usual_amount") > 0)
    )
    return (
        m.join(usual, ["account_id", "transaction_date"])
        .where(F.col("amount") > factor * F.col("usual_amount"))
        .select(
            "movement_id",
            "account_id",
            "transaction_date",
            "amount",
            "earlier_movements",
            "usual_amount",
            (F.col("amount") / F.col("usual_amount")).alias("ratio"),
        )
    )


def movement_corrections(movements: DataFrame) -> DataFrame:
    """Movements whose latest delivery has other values than the first, with what changed.

    Copies and values that were changed back are left out.
    """
    values = ["account_id", "transaction_date", "transaction_type", "amount"]
    version = F.struct(*VERSION_ORDER)
    both = (
        movements.where(F.col("movement_id").isNotNull())
        .select(*MOVEMENT_COLUMNS)
        .distinct()
        .groupBy("movement_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min(version).alias("old"), F.max(version).alias("new"))
    )
    changed = {c: ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in values}
    return both.where(reduce(or_, changed.values())).select(
        "movement_id",
        "deliveries",
        F.col("old.amount").alias("old_amount"),
        F.col("new.amount").alias("new_amount"),
        changed["account_id"].alias("account_changed"),
        changed["transaction_date"].alias("date_changed"),
        changed["transaction_type"].alias("type_changed"),
        F.col("new.arrived_at").alias("corrected_at"),
    )
