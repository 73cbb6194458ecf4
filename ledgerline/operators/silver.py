"""Silver layer: each movement joined to its account and the account's holder.

Two forms are offered:

* :func:`silver_transactions` – the ten-column, row-level silver table.
  Movements are joined once to the *account owners* bridge
  (accounts joined to holders), which is far smaller than the movements, and
  hot accounts are salted (:mod:`ledgerline.operators.skew`).
* :func:`silver_activity` – silver pre-aggregated per account (and any extra
  movement keys such as a date) *before* the join.  Counts, sums and means of
  silver rows per customer, day or month are exact from it, because every
  silver row of an account carries the same owner columns.  Map-side
  combining collapses a hot account to one row per key before any shuffle, so
  reports built on it never move the movement rows themselves.

Cleaning rules: movements with NULL ``movement_id``, accounts with NULL
``account_id`` and holders with NULL ``holder_id`` are dropped; the joins are
inner, so orphans and NULL references vanish; nothing is de-duplicated, so a
movement matching two account rows (or an account matching two holder rows)
yields one row per match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.text import full_name
from ledgerline.operators.skew import heavy_keys, join_isolating_hot_keys

SILVER_COLUMNS = [
    "transaction_id",
    "customer_id",
    "full_name",
    "national_id",
    "account_id",
    "account_type",
    "transaction_date",
    "transaction_type",
    "amount",
    "city",
]

OWNER_COLUMNS = ["account_id", "customer_id", "full_name", "national_id", "account_type", "city"]


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Rows with at least one value that is neither NULL nor NaN.

    Reads every column, so when a key is required anyway prefer
    :func:`require_key`, which implies it and lets the scan prune columns.
    """
    return df.na.drop(how="all")


def require_key(df: DataFrame, key: str) -> DataFrame:
    """Rows whose own key is not NULL (this also removes all-NULL rows)."""
    return df.where(F.col(key).isNotNull())


def account_owners(accounts: DataFrame, holders: DataFrame) -> DataFrame:
    """One row per (account row, holder row) match, with the owner's columns."""
    a = require_key(accounts, "account_id").select("account_id", "holder_id", "account_type")
    h = require_key(holders, "holder_id").select(
        "holder_id",
        full_name("first_name", "last_name").alias("full_name"),
        "national_id",
        "city",
    )
    return a.join(h, "holder_id").select(
        "account_id",
        F.col("holder_id").alias("customer_id"),
        "full_name",
        "national_id",
        "account_type",
        "city",
    )


def clean_movements(movements: DataFrame) -> DataFrame:
    return movements.where(F.col("movement_id").isNotNull() & F.col("account_id").isNotNull())


def silver_transactions(
    movements: DataFrame,
    accounts: DataFrame,
    holders: DataFrame,
    hot_accounts: Sequence | None = None,
) -> DataFrame:
    """The row-level silver table.

    ``hot_accounts`` lists accounts to salt; when None they are estimated on a
    sample of the movements (one extra pass over the account column).  Pass
    an empty list to skip salting, e.g. for small micro-batches.
    """
    m = clean_movements(movements).select(
        "movement_id", "account_id", "transaction_date", "transaction_type", "amount"
    )
    if hot_accounts is None:
        hot_accounts = heavy_keys(m, "account_id")
    joined = join_isolating_hot_keys(
        m,
        account_owners(accounts, holders),
        "account_id",
        hot_accounts,
        salt_cols=["movement_id", "transaction_date", "amount"],
    )
    return joined.select(
        F.col("movement_id").alias("transaction_id"),
        "customer_id",
        "full_name",
        "national_id",
        "account_id",
        "account_type",
        "transaction_date",
        "transaction_type",
        "amount",
        "city",
    )


def account_activity(movements: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Movement rows, exact amount-sum parts and non-NULL amount count per account."""
    return (
        clean_movements(movements)
        .groupBy("account_id", *by)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *money.sum_parts("amount", "amt"),
            F.count("amount").alias("amount_n"),
        )
    )


def silver_activity(
    movements: DataFrame,
    accounts: DataFrame,
    holders: DataFrame,
    by: Sequence[str | Column] = (),
) -> DataFrame:
    """Silver rows pre-aggregated per account owner row and ``by``.

    Columns: the owner columns, the ``by`` columns, ``rows`` (silver rows),
    ``amt_i``/``amt_f``/``amt_r`` (exact sum parts of the amounts, see
    :mod:`ledgerline.functions.money`) and ``amount_n`` (non-NULL amounts).
    Summing these over any grouping of owner and ``by`` columns equals
    aggregating the silver rows themselves.
    """
    return account_activity(movements, by).join(account_owners(accounts, holders), "account_id")
