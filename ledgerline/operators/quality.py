"""Data-quality checks, orphans and national-id validation.

Delivered tables enforce nothing, so these jobs measure what the silver join
silently drops (orphans, NULL keys) and what would distort the reports
(repeated keys and rows, unknown codes, malformed national ids).
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.bands import balance_category
from ledgerline.functions.text import (
    account_type_key,
    city_key,
    is_known_type,
    national_id_is_valid,
    repaired_national_id,
)
from ledgerline.operators.skew import heavy_keys, join_isolating_hot_keys
from ledgerline.tables import ACCOUNT_COLUMNS, MOVEMENT_COLUMNS


def _distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(F.col(key).alias(alias or key)).distinct()


def orphan_movements(movements: DataFrame, accounts: DataFrame, hot_accounts=None) -> DataFrame:
    """Movements whose account is NULL or unknown, each repeated row listed."""
    m = movements.where(F.col("movement_id").isNotNull()).select(*MOVEMENT_COLUMNS)
    if hot_accounts is None:
        hot_accounts = heavy_keys(m, "account_id")
    known = _distinct_keys(accounts, "account_id")
    # Rows without an account match nothing; joined, they would all meet in one task.
    homeless = m.where(F.col("account_id").isNull())
    m = m.where(F.col("account_id").isNotNull())
    orphans = join_isolating_hot_keys(
        m, known, "account_id", hot_accounts, how="left_anti",
        salt_cols=["movement_id", "arrived_at", "file_name"],
    )
    reason = F.when(F.col("account_id").isNull(), "null_account").otherwise("unknown_account")
    return orphans.select(*MOVEMENT_COLUMNS).union(homeless).select("*", reason.alias("reason"))


def orphan_accounts(accounts: DataFrame, holders: DataFrame, movements: DataFrame) -> DataFrame:
    """Accounts whose holder is NULL or unknown, with their movement counts."""
    a = accounts.where(F.col("account_id").isNotNull()).select(*ACCOUNT_COLUMNS)
    known = _distinct_keys(holders, "holder_id")
    orphans = a.join(known, "holder_id", "left_anti")
    counts = (
        movements.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("movements"))
    )
    reason = F.when(F.col("holder_id").isNull(), "null_holder").otherwise("unknown_holder")
    return orphans.join(counts, "account_id", "left").select(
        "account_id",
        "holder_id",
        "account_type",
        "opened_date",
        "balance",
        reason.alias("reason"),
        F.coalesce("movements", F.lit(0)).cast("bigint").alias("movements"),
    )


def national_id_check(holders: DataFrame) -> DataFrame:
    """Each distinct (holder, national id) with validity and a repaired form."""
    return (
        holders.where(F.col("holder_id").isNotNull())
        .select("holder_id", "national_id")
        .distinct()
        .select(
            "holder_id",
            "national_id",
            national_id_is_valid("national_id").alias("is_valid"),
            repaired_national_id("national_id").alias("repaired"),
        )
    )


def repaired_id_pairs(holders: DataFrame) -> DataFrame:
    """Distinct (repaired national id, holder id) pairs; invalid ids are dropped."""
    return (
        holders.where(F.col("holder_id").isNotNull())
        .select(repaired_national_id("national_id").alias("national_id"), "holder_id")
        .where(F.col("national_id").isNotNull())
        .distinct()
    )


def duplicate_national_ids(holders: DataFrame) -> DataFrame:
    """Repaired national ids held by two or more distinct holder ids."""
    return (
        repaired_id_pairs(holders)
        .groupBy("national_id")
        .agg(
            F.count(F.lit(1)).alias("holders"),
            F.sort_array(F.collect_list("holder_id")).alias("holder_ids"),
        )
        .where(F.col("holders") >= 2)
    )


def balance_categories(accounts: DataFrame) -> DataFrame:
    """Every account row with a key, plus its balance category."""
    return accounts.where(F.col("account_id").isNotNull()).select(
        *ACCOUNT_COLUMNS, balance_category("balance").alias("balance_category")
    )


def _distinct_holders(holders: DataFrame) -> DataFrame:
    return holders.where(F.col("holder_id").isNotNull()).distinct()


def balance_category_by_city(accounts: DataFrame, holders: DataFrame) -> DataFrame:
    cats = balance_categories(accounts).distinct()
    h = _distinct_holders(holders).select("holder_id", city_key("city").alias("city_key"))
    return (
        cats.join(h, "holder_id")
        .groupBy("city_key", "balance_category")
        .agg(F.count_distinct("account_id").alias("accounts"))
    )


def account_type_mix_by_city(accounts: DataFrame, holders: DataFrame) -> DataFrame:
    a = accounts.where(F.col("account_id").isNotNull()).select(*ACCOUNT_COLUMNS).distinct()
    h = _distinct_holders(holders).select("holder_id", city_key("city").alias("city_key"))
    balance = F.when(~F.isnan("balance"), F.col("balance"))
    return (
        a.join(h, "holder_id")
        .groupBy("city_key", account_type_key("account_type").alias("type_key"))
        .agg(
            F.count_distinct("account_id").alias("accounts"),
            money.exact_sum(balance).alias("total_balance"),
        )
    )


def _table_rule_counts(
    df: DataFrame,
    table: str,
    key: str,
    extra: Mapping[str, F.Column],
    orphan: tuple[str, str, DataFrame] | None = None,
) -> DataFrame:
    """All checks of one table from a single scan of it.

    Rows are first grouped by all columns (``_n`` copies each, combined
    map-side), which gives the exact repeats and lets every other count be a
    weighted sum over the distinct rows: row-level checks in one aggregation,
    repeated keys by grouping the distinct rows by key, and the orphan check
    (``(check name, foreign key, parent keys)``) by an anti join of them.
    The one-row partial results are combined with a union and a final
    aggregation (no cross join).
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    parts = [
        rows.agg(
            F.sum("_n").alias("total_rows"),
            F.sum(F.when(F.col(key).isNull(), F.col("_n"))).alias("null_key"),
            F.sum(F.col("_n") - 1).alias("exact_repeat"),
            *[F.sum(F.when(cond, F.col("_n"))).alias(name) for name, cond in extra.items()],
        ),
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("_n").alias("_k"))
        .agg(F.sum(F.when(F.col("_k") > 1, F.col("_k"))).alias("repeated_key")),
    ]
    names = ["null_key", "repeated_key", "exact_repeat", *extra]
    if orphan is not None:
        check, fk, parent_keys = orphan
        parts.append(
            rows.where(F.col(fk).isNotNull())
            .join(parent_keys, fk, "left_anti")
            .agg(F.sum("_n").alias(check))
        )
        names.append(check)
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p, allowMissingColumns=True)
    both = both.agg(*[F.max(c).alias(c) for c in ["total_rows", *names]])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("bad_rows")) for n in names])
    )
    return both.select(F.col("total_rows"), stacked.alias("_c")).select(
        F.lit(table).alias("table_name"),
        "_c.check_name",
        F.coalesce("_c.bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
    )


def data_quality_report(holders: DataFrame, accounts: DataFrame, movements: DataFrame) -> DataFrame:
    """One row per (table, check): rows failing it and the table's row count."""
    checks = [
        _table_rule_counts(holders, "account_holders", "holder_id", {}),
        _table_rule_counts(
            accounts,
            "accounts",
            "account_id",
            {},
            ("orphan_holder", "holder_id", _distinct_keys(holders, "holder_id")),
        ),
        _table_rule_counts(
            movements,
            "movements",
            "movement_id",
            {
                "null_amount": F.col("amount").isNull(),
                "negative_amount": F.col("amount") < 0,
                "unknown_type": F.col("transaction_type").isNotNull()
                & ~is_known_type("transaction_type"),
            },
            ("orphan_account", "account_id", _distinct_keys(accounts, "account_id")),
        ),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


class DataQualityError(RuntimeError):
    """Raised when a check's share of bad rows exceeds its configured limit."""


def enforce_quality(report: DataFrame, max_share: Mapping[tuple[str, str], float], action: str = "fail") -> list[str]:
    """Fail (or warn) when a check exceeds its allowed share of bad rows.

    ``max_share`` maps ``(table_name, check_name)`` to the largest allowed
    ``bad_rows / total_rows``.  The report has a fixed, small number of rows,
    so it is collected to the driver.
    """
    problems = []
    for row in report.collect():
        limit = max_share.get((row.table_name, row.check_name))
        if limit is None or not row.total_rows:
            continue
        share = row.bad_rows / row.total_rows
        if share > limit:
            problems.append(
                f"{row.table_name}.{row.check_name}: {row.bad_rows}/{row.total_rows} "
                f"({share:.4%}) exceeds {limit:.4%}"
            )
    if problems and action == "fail":
        raise DataQualityError("; ".join(problems))
    for p in problems:
        warnings.warn(p, stacklevel=2)
    return problems
