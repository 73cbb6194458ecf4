"""Transfers matched with the deposits they became.

A transfer doesn't name the receiving account.  A deposit of the same amount in another
account, on the same day or shortly after, is a candidate.

Round amounts occur on very many transfers and deposits, so they are never paired one by one.
Windows count them: the candidates of a transfer are all deposits of its amount and days less those
in its own account.  The XOR of the ids is kept along with each count.  Taking one XOR from the
other leaves the id itself where a single deposit remains.

All windows look at the movements of one amount and one period of days, so rows are shuffled once
for all of them, and a frequent amount is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import type_key
from ledgerline.operators.movements import dedupe_movements


def _by_period(movements: DataFrame, within_days: int) -> DataFrame:
    """``movements`` with the ``period`` of their ``day``, and ``is_home``.

    Those at the edge of a period are in reach of its neighbour, and get a second row there (not
    ``is_home``).  A period is long enough for about a quarter of second rows, and never a third.
    """

    def period(day: Column) -> Column:
        return F.floor(day / (7 * within_days + 1))

    day, step = F.col("day"), F.col("step")
    steps = movements.sparkSession.range(-1, 2, numPartitions=1).toDF("step")
    in_reach = (period(day) + step).between(period(day - within_days), period(day + within_days))
    return movements.join(F.broadcast(steps), in_reach).select(
        *movements.columns, (period(day) + step).alias("period"), (step == 0).alias("is_home")
    )


def transfer_counterparties(movements: DataFrame, within_days: int = 2) -> DataFrame:
    """Each transfer with its number of candidate deposits, and the deposit if there is no doubt.

    There is none if the transfer has one candidate, and that deposit is a candidate of no other transfer.
    """
    kind, is_transfer = type_key("transaction_type"), F.col("transfer_id").isNotNull()
    known = (
        dedupe_movements(movements)
        .where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull() & (F.col("amount") > 0))
        .where(kind.isin("TRANSFERENCIA", "DEPOSITO"))
        .select(
            F.when(kind == "TRANSFERENCIA", F.col("movement_id")).alias("transfer_id"),
            F.when(kind == "DEPOSITO", F.col("movement_id")).alias("deposit_id"),
            "account_id",
            F.unix_date("transaction_date").alias("day"),
            "amount",
        )
    )

    def in_reach(*by: str) -> tuple[Column, Column]:
        """Number and XOR of the deposits in reach of a transfer; number of the transfers in reach of a deposit."""
        days = Window.partitionBy("amount", "period", *by).orderBy("day")
        later, before = days.rangeBetween(0, within_days), days.rangeBetween(-within_days, 0)
        number = F.when(is_transfer, F.count("deposit_id").over(later)).otherwise(F.count("transfer_id").over(before))
        return number, F.coalesce(F.bit_xor("deposit_id").over(later), F.lit(0))

    number, ids = in_reach()
    own_number, own_ids = in_reach("account_id")
    others = (
        _by_period(known, within_days)
        .withColumns({"number": number, "ids": ids})
        .where(is_transfer | (F.col("number") > 0))
        .withColumns({"number": F.col("number") - own_number, "ids": F.col("ids").bitwiseXOR(own_ids)})
        # Of the deposits, only those that are a candidate of one transfer can be told for sure.
        .where((is_transfer & F.col("is_home")) | (~is_transfer & (F.col("number") == 1)))
        .withColumn("deposit_id", F.when(~is_transfer, F.col("deposit_id")).when(F.col("number") == 1, F.col("ids")))
    )
    # A transfer and its only candidate now have the same deposit_id.
    same_deposit = Window.partitionBy("amount", "period", "deposit_id")
    receiver = F.max(F.when(~is_transfer, F.col("account_id"))).over(same_deposit)
    return (
        others.withColumn("deposit_account_id", receiver)
        .where(is_transfer)
        .select(
            F.col("transfer_id").alias("movement_id"),
            "account_id",
            F.date_from_unix_date("day").alias("transaction_date"),
            "amount",
            F.col("number").alias("candidates"),
            F.when(F.col("deposit_account_id").isNotNull(), F.col("deposit_id")).alias("deposit_id"),
            "deposit_account_id",
        )
    )
