"""Report jobs: read the input tables from ``data_dir`` and run one operator.

Each job is a function ``(spark, data_dir) -> DataFrame`` that returns a lazy
plan; nothing is collected.  Jobs over gold build it from the raw roles with
:func:`ledgerline.operators.gold.customer_summary_from_sources`, which
aggregates movements per account before joining them to their owners.
"""

from __future__ import annotations

import datetime as _dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.operators import activity, audit, balances, changes, clustering, extract, graph, quality, sketches, transfers
from ledgerline.operators import movements as mv
from ledgerline.operators import gold as gold_ops
from ledgerline.operators import metrics
from ledgerline.operators.silver import silver_transactions
from ledgerline.sources import landing

# Default audit instants for the "as of" reports.
GRANTS_AS_OF = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)


def _roles(spark: SparkSession, data_dir: str):
    return (
        tables.movements(spark, data_dir),
        tables.accounts(spark, data_dir),
        tables.holders(spark, data_dir),
    )


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-column silver transactions joined from movements, accounts and holders."""
    return silver_transactions(*_roles(spark, data_dir))


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer transaction count, total and mean amount."""
    return gold_ops.customer_summary_from_sources(*_roles(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_ops.customer_segments(gold(spark, data_dir))


def gold_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_ops.gold_sorted(gold(spark, data_dir))


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_ops.customer_ranking(gold(spark, data_dir), n=100)


def top_customers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_ops.top_customers_per_city(gold(spark, data_dir), k=10)


def dashboard_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.dashboard_counters(gold(spark, data_dir))


def avg_ticket_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.avg_ticket_overall(gold(spark, data_dir))


def customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.customers_by_city(gold(spark, data_dir))


def amount_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.amount_by_city(gold(spark, data_dir))


def amount_by_value_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.amount_by_value_segment(gold(spark, data_dir))


def transactions_by_activity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.transactions_by_activity_band(gold(spark, data_dir))


def avg_ticket_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.avg_ticket_by_band(gold(spark, data_dir))


def metric_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_cube(gold(spark, data_dir))


def city_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.city_segment_rollup(gold(spark, data_dir))


def normalized_city_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.normalized_city_breakdown(gold(spark, data_dir))


def refresh_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level silver against pre-aggregated gold: two independent paths."""
    return gold_ops.refresh_reconciliation(silver(spark, data_dir), gold(spark, data_dir))


def large_movements(spark: SparkSession, data_dir: str, threshold: float = 10000.0) -> DataFrame:
    """Silver rows at or above ``threshold``; the filter reaches the movement scan."""
    return silver(spark, data_dir).where(F.col("amount") >= threshold).select(
        "transaction_id",
        "customer_id",
        "account_id",
        "transaction_date",
        "transaction_type",
        "amount",
        "city",
    )


# -- movements ------------------------------------------------------------


def dedupe_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.dedupe_movements(tables.movements(spark, data_dir))


def daily_amounts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.daily_amounts_by_type(dedupe_movements(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.amount_histogram(dedupe_movements(spark, data_dir))


def amount_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.amount_quantiles_by_type(dedupe_movements(spark, data_dir))


def account_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.account_running_total(dedupe_movements(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.late_arrivals_report(tables.movements(spark, data_dir))


def approx_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.approx_top_accounts(tables.movements(spark, data_dir))


def dormant_accounts(spark: SparkSession, data_dir: str, idle_days: int = 90) -> DataFrame:
    return mv.dormant_accounts(tables.accounts(spark, data_dir), tables.movements(spark, data_dir), idle_days)


# -- silver activity ----------------------------------------------------------


def daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_customers(*_roles(spark, data_dir))


def monthly_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_customer_activity(*_roles(spark, data_dir))


def monthly_city_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_city_amounts(*_roles(spark, data_dir))


def rolling_30_day_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.rolling_30_day_amount(*_roles(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.cohort_retention(*_roles(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.segment_migration(*_roles(spark, data_dir))


def type_pivot_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.type_pivot_by_customer(*_roles(spark, data_dir))


def customers_without_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.customers_without_movements(*_roles(spark, data_dir))


def late_movement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.late_movement_rows(*_roles(spark, data_dir))


def churned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.churned_customers(*_roles(spark, data_dir))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.customer_360(*_roles(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_amount_quantiles(silver(spark, data_dir))


def approx_distinct_customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_city(*_roles(spark, data_dir))


# -- data quality ---------------------------------------------------------------


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_report(
        tables.holders(spark, data_dir), tables.accounts(spark, data_dir), tables.movements(spark, data_dir)
    )


def orphan_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_movements(tables.movements(spark, data_dir), tables.accounts(spark, data_dir))


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_accounts(
        tables.accounts(spark, data_dir), tables.holders(spark, data_dir), tables.movements(spark, data_dir)
    )


def national_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.national_id_check(tables.holders(spark, data_dir))


def duplicate_national_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_national_ids(tables.holders(spark, data_dir))


def balance_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.balance_categories(tables.accounts(spark, data_dir))


def balance_category_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.balance_category_by_city(tables.accounts(spark, data_dir), tables.holders(spark, data_dir))


def account_type_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.account_type_mix_by_city(tables.accounts(spark, data_dir), tables.holders(spark, data_dir))


# -- access audit ------------------------------------------------------------


def current_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.current_grants(tables.grant_log(spark, data_dir))


def grants_as_of(spark: SparkSession, data_dir: str, instant=GRANTS_AS_OF) -> DataFrame:
    return audit.grants_as_of(tables.grant_log(spark, data_dir), instant)


def grants_on_object(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.grants_on_object(current_grants(spark, data_dir))


def user_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.user_entitlements(
        current_grants(spark, data_dir),
        tables.group_members(spark, data_dir),
        tables.directory_users(spark, data_dir),
    )


def users_without_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.users_without_access(
        current_grants(spark, data_dir),
        tables.group_members(spark, data_dir),
        tables.directory_users(spark, data_dir),
    )


def revoke_stale_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.revoke_stale_access(
        current_grants(spark, data_dir),
        tables.group_members(spark, data_dir),
        tables.directory_users(spark, data_dir),
    )


def redundant_grant_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.redundant_grant_statements(tables.grant_log(spark, data_dir))


def unknown_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.unknown_principals(
        tables.grant_log(spark, data_dir),
        current_grants(spark, data_dir),
        tables.group_members(spark, data_dir),
        tables.directory_users(spark, data_dir),
    )


def group_membership_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.group_membership_report(
        tables.group_members(spark, data_dir), tables.directory_users(spark, data_dir)
    )


# -- landing files -----------------------------------------------------------------


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.ingest_customers(tables.landing_lines(spark, data_dir))


def ingest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.ingest_accounts(tables.landing_lines(spark, data_dir))


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.ingest_transactions(tables.landing_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.quarantine_bad_lines(tables.landing_lines(spark, data_dir))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_file_audit(tables.landing_lines(spark, data_dir))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction drop files read as one CSV dataset with inferred types."""
    return landing.csv_scan_inferred(tables.landing_lines(spark, data_dir), landing.TRANSACTIONS.prefix)


# -- segments and links --------------------------------------------------------


def kmeans_customer_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Gold customers clustered into ``k`` behavioural segments."""
    return clustering.kmeans_customer_segments(gold(spark, data_dir), k=k)


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.linked_customer_groups(tables.holders(spark, data_dir))


# -- balances, corrections and extracts ---------------------------------------------


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.account_statements(tables.opening_balances(spark, data_dir), tables.movements(spark, data_dir))


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.balance_reconciliation(
        tables.accounts(spark, data_dir), tables.opening_balances(spark, data_dir), tables.movements(spark, data_dir)
    )


def overdraft_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.overdraft_periods(tables.opening_balances(spark, data_dir), tables.movements(spark, data_dir))


def transfer_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    return transfers.transfer_counterparties(tables.movements(spark, data_dir))


def unusual_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.unusual_movements(tables.movements(spark, data_dir))


def movement_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.movement_corrections(tables.movements(spark, data_dir))


def city_at_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.city_at_transaction(*_roles(spark, data_dir), tables.holder_updates(spark, data_dir))


def analyst_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver without identities, under the secret in ``ledgerline.extract.secret``.

    Without that setting the secret is random, and tokens match within this extract only.
    """
    secret = spark.conf.get("ledgerline.extract.secret", None) or secrets.token_hex(32)
    return extract.analyst_extract(silver(spark, data_dir), secret)
