"""Every job with reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from ledgerline.oracles import oracle_queries
from ledgerline.plans import refresh, reports
from ledgerline.streaming import jobs as streams
from tests.oracle_check import compare

JOBS = {
    "silver_transactions": refresh.silver_transactions_job,
    "gold_customer_summary": refresh.gold_customer_summary_job,
    "customer_segments": reports.customer_segments,
    "dashboard_counters": reports.dashboard_counters,
    "avg_ticket_overall": reports.avg_ticket_overall,
    "customers_by_city": reports.customers_by_city,
    "amount_by_city": reports.amount_by_city,
    "amount_by_value_segment": reports.amount_by_value_segment,
    "transactions_by_activity_band": reports.transactions_by_activity_band,
    "avg_ticket_by_band": reports.avg_ticket_by_band,
    "metric_cube": reports.metric_cube,
    "city_segment_rollup": reports.city_segment_rollup,
    "customer_ranking": reports.customer_ranking,
    "gold_sorted": reports.gold_sorted,
    "top_customers_per_city": reports.top_customers_per_city,
    "normalized_city_breakdown": reports.normalized_city_breakdown,
    "large_movements": reports.large_movements,
    "refresh_reconciliation": reports.refresh_reconciliation,
    "type_pivot_by_customer": reports.type_pivot_by_customer,
    "dedupe_movements": reports.dedupe_movements,
    "daily_amounts_by_type": reports.daily_amounts_by_type,
    "amount_histogram": reports.amount_histogram,
    "amount_quantiles_by_type": reports.amount_quantiles_by_type,
    "account_running_total": reports.account_running_total,
    "late_arrivals_report": reports.late_arrivals_report,
    "dormant_accounts": reports.dormant_accounts,
    "daily_active_customers": reports.daily_active_customers,
    "monthly_customer_activity": reports.monthly_customer_activity,
    "monthly_city_amounts": reports.monthly_city_amounts,
    "rolling_30_day_amount": reports.rolling_30_day_amount,
    "cohort_retention": reports.cohort_retention,
    "segment_migration": reports.segment_migration,
    "customers_without_movements": reports.customers_without_movements,
    "customer_360": reports.customer_360,
    "late_movement_rows": reports.late_movement_rows,
    "churned_customers": reports.churned_customers,
    "account_statements": reports.account_statements,
    "balance_reconciliation": reports.balance_reconciliation,
    "overdraft_periods": reports.overdraft_periods,
    "transfer_counterparties": reports.transfer_counterparties,
    "revoke_stale_access": reports.revoke_stale_access,
    "unusual_movements": reports.unusual_movements,
    "movement_corrections": reports.movement_corrections,
    "city_at_transaction": reports.city_at_transaction,
    "orphan_movements": reports.orphan_movements,
    "orphan_accounts": reports.orphan_accounts,
    "national_id_check": reports.national_id_check,
    "duplicate_national_ids": reports.duplicate_national_ids,
    "balance_category": reports.balance_category,
    "balance_category_by_city": reports.balance_category_by_city,
    "account_type_mix_by_city": reports.account_type_mix_by_city,
    "current_grants": reports.current_grants,
    "grants_as_of": reports.grants_as_of,
    "grants_on_object": reports.grants_on_object,
    "user_entitlements": reports.user_entitlements,
    "users_without_access": reports.users_without_access,
    "redundant_grant_statements": reports.redundant_grant_statements,
    "unknown_principals": reports.unknown_principals,
    "group_membership_report": reports.group_membership_report,
    "upsert_holders": refresh.upsert_holders_job,
    "holders_as_of": refresh.holders_as_of,
    "holder_history": refresh.holder_history_job,
    "data_quality_report": reports.data_quality_report,
    "linked_customer_groups": reports.linked_customer_groups,
    "ingest_customers": reports.ingest_customers,
    "ingest_accounts": reports.ingest_accounts,
    "ingest_transactions": reports.ingest_transactions,
    "quarantine_bad_lines": reports.quarantine_bad_lines,
    "landing_file_audit": reports.landing_file_audit,
    "merge_landing_transactions": refresh.merge_landing_transactions_job,
    "incremental_gold": refresh.incremental_gold_job,
    "full_refresh": refresh.full_refresh_job,
    "apply_delivery": refresh.apply_delivery_job,
    "silver_partitioned_write": refresh.silver_partitioned_write_job,
    "stream_ingest_movements": streams.stream_ingest_movements_job,
    "stream_customer_summary": streams.stream_customer_summary_job,
    "stream_grant_state": streams.stream_grant_state_job,
    "stream_holder_changes": streams.stream_holder_changes_job,
    "stream_landing_files": streams.stream_landing_files_job,
    "stream_daily_city_amounts": streams.stream_daily_city_amounts_job,
    "reprocess_late_movements": streams.reprocess_late_movements_job,
    "closed_daily_city_amounts": streams.closed_daily_city_amounts_job,
}

SQL = oracle_queries()


def test_every_reference_query_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    compare(JOBS[name](spark, data_dir), data_dir, SQL[name])
