"""Account balances over time: monthly statements, and a check of stored balances.

Both start from an account's latest opening balance and the movements booked after
that day.  Movements are first summed per account, day and type, so a clearing
account with a third of all movements is a few rows per day before it meets its opening
balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.text import type_key
from ledgerline.operators.movements import dedupe_movements

#: What a movement of each type (folded) does to the balance.
SIGNS = {"DEPOSITO": 1, "RETIRO": -1, "TRANSFERENCIA": -1}


def latest_openings(openings: DataFrame) -> DataFrame:
    """Per account, the opening balance of the latest day that has one."""
    latest = F.max(F.struct("balance_date", "opening_balance"))
    return openings.groupBy("account_id").agg(latest.alias("o")).select("account_id", "o.*")


def daily_sums(movements: DataFrame) -> DataFrame:
    """``account_id, day, type, amount, unclear`` of the latest version of each movement.

    ``unclear`` counts movements that have no amount or none of the known types.
    """
    kind = type_key("transaction_type")
    known = F.col("amount").isNotNull() & F.coalesce(kind.isin(*SIGNS), F.lit(False))
    return (
        dedupe_movements(movements)
        .where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("account_id", F.col("transaction_date").alias("day"), F.when(known, kind).alias("type"))
        .agg(money.exact_sum(F.when(known, F.col("amount"))).alias("amount"), F.count_if(~known).alias("unclear"))
    )


def _cents(amount: Column) -> Column:
    # Adding 0 turns a negative zero into a plain one.
    return F.round(amount, 2) + F.lit(0.0)


def account_statements(openings: DataFrame, movements: DataFrame) -> DataFrame:
    """One row per account and month, from its opening balance to the latest movement of all.

    Months without movements are included and carry the balance forward.  Accounts whose
    latest opening balance is NULL have no statement.  Movements of unknown types, or without
    an amount, don't count.
    """
    opening = latest_openings(openings).where(F.col("opening_balance").isNotNull())
    last = movements.select(F.max("transaction_date").alias("last"))
    first_month, last_month = F.trunc("balance_date", "month"), F.trunc("last", "month")
    months = F.when(first_month <= last_month, F.sequence(first_month, last_month, F.expr("interval 1 month")))
    # ``last`` is a single row.
    calendar = opening.join(F.broadcast(last), how="cross").select(
        "account_id", "opening_balance", F.explode(months).alias("month")
    )

    def total(kind: str) -> Column:
        return _cents(F.coalesce(F.sum(F.when(F.col("type") == kind, F.col("amount"))), F.lit(0.0)))

    booked = (
        daily_sums(movements)
        .join(opening, "account_id")
        .where(F.col("day") > F.col("balance_date"))
        .groupBy("account_id", F.trunc("day", "month").alias("month"))
        .agg(total("DEPOSITO").alias("deposits"), total("RETIRO").alias("withdrawals"), total("TRANSFERENCIA").alias("transfers"))
    )
    net = F.col("deposits") - F.col("withdrawals") - F.col("transfers")
    by_month = Window.partitionBy("account_id").orderBy("month")
    return (
        calendar.join(booked, ["account_id", "month"], "left")
        .na.fill(0.0, ["deposits", "withdrawals", "transfers"])
        .withColumn("closing_balance", _cents(F.col("opening_balance") + F.sum(net).over(by_month)))
        .select(
            "account_id",
            "month",
            F.lag("closing_balance", 1).over(by_month).alias("before"),
            "opening_balance",
            "deposits",
            "withdrawals",
            "transfers",
            "closing_balance",
        )
        .withColumn("opening_balance", F.coalesce("before", _cents(F.col("opening_balance"))))
        .drop("before")
    )


def balance_reconciliation(accounts: DataFrame, openings: DataFrame, movements: DataFrame) -> DataFrame:
    """Each stored balance against the opening balance plus what was booked since.

    One row per distinct account and balance.  Movements of unknown types, or without an
    amount, add nothing and are counted as unclear.
    """
    balance = F.when(~F.isnan("balance"), F.col("balance")).alias("balance")
    stored = accounts.where(F.col("account_id").isNotNull()).select("account_id", balance).distinct()
    opening = latest_openings(openings)
    sign = F.coalesce(*[F.when(F.col("type") == kind, F.lit(sign)) for kind, sign in SIGNS.items()])
    booked = (
        daily_sums(movements)
        .join(opening.select("account_id", "balance_date"), "account_id")
        .where(F.col("day") > F.col("balance_date"))
        .groupBy("account_id")
        .agg(money.exact_sum(sign * F.col("amount")).alias("net"), F.sum("unclear").alias("unclear"))
    )
    has_opening = F.col("balance_date").isNotNull()
    return (
        stored.join(opening, "account_id", "left")
        .join(booked, "account_id", "left")
        .withColumn("net_amount", F.when(has_opening, _cents(F.coalesce("net", F.lit(0.0)))))
        .withColumn("expected_balance", _cents(F.col("opening_balance") + F.col("net_amount")))
        .withColumn("difference", _cents(F.col("balance") - F.col("expected_balance")))
        .select(
            "account_id",
            "balance",
            "balance_date",
            "opening_balance",
            "net_amount",
            F.coalesce("unclear", F.lit(0)).cast("bigint").alias("unclear_movements"),
            "expected_balance",
            "difference",
            F.when(F.col("opening_balance").isNull(), "no_opening")
            .when(F.col("balance").isNull(), "no_balance")
            .when(F.col("difference") == 0, "matched")
            .otherwise("differs")
            .alias("status"),
        )
    )


def overdraft_periods(openings: DataFrame, movements: DataFrame) -> DataFrame:
    """Every unbroken run of days on which an account's balance was below zero.

    Balances start and move as in :func:`account_statements`, and run to the latest movement
    of all.  ``interest_base`` adds up the overdrawn amount of each day.

    A balance holds from the day it changes to the day before the next change, so a period is
    put together from its changes and days without movements are never listed.
    """
    opening = latest_openings(openings).where(F.col("opening_balance").isNotNull())
    last = movements.select(F.max("transaction_date").alias("last"))
    sign = F.coalesce(*[F.when(F.col("type") == kind, F.lit(sign)) for kind, sign in SIGNS.items()])
    booked = (
        daily_sums(movements)
        .where(F.col("type").isNotNull())
        .join(opening.select("account_id", "balance_date"), "account_id")
        .where(F.col("day") > F.col("balance_date"))
        .groupBy("account_id", "day")
        .agg(money.exact_sum(sign * F.col("amount")).alias("net"))
    )
    first = opening.select("account_id", F.col("balance_date").alias("day"), F.col("opening_balance").alias("net"))
    by_day = Window.partitionBy("account_id").orderBy("day")
    next_day = F.lead("day").over(by_day)
    # ``last`` is a single row.
    balances = (
        first.union(booked)
        .join(F.broadcast(last), F.col("day") <= F.col("last"))
        .withColumn("balance", _cents(F.sum("net").over(by_day)))
        .withColumn("until", F.coalesce(F.date_sub(next_day, 1), "last"))
        # All changes of one period have the same number of days in credit before them.
        .withColumn("period", F.count_if(F.col("balance") >= 0).over(by_day))
    )
    days = F.date_diff("until", "day") + 1
    return (
        balances.where(F.col("balance") < 0)
        .groupBy("account_id", "period")
        .agg(
            F.min("day").alias("start_date"),
            F.max("until").alias("end_date"),
            F.sum(days).alias("days"),
            F.min("balance").alias("lowest_balance"),
            _cents(money.exact_sum(-F.col("balance") * days)).alias("interest_base"),
            F.max(F.col("until") == F.col("last")).alias("is_open"),
        )
        .drop("period")
    )
