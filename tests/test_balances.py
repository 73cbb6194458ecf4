"""Balances, extracts and corrections worked out by hand on a few invented rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import audit, balances, changes, extract, metrics, movements, transfers
from ledgerline.plans import layers, refresh

MOVEMENT = "movement_id long, account_id long, transaction_date date, transaction_type string, amount double, file_name string, arrived_at timestamp"


def day(text):
    return dt.date.fromisoformat(text)


def moved(spark, *rows):
    arrived = dt.datetime(2024, 6, 1)
    full = [(i, account, day(on), kind, amount, "f", arrived) for i, (account, on, kind, amount) in enumerate(rows)]
    return spark.createDataFrame(full, MOVEMENT)


def test_statements_carry_balances_over_empty_months(spark):
    openings = spark.createDataFrame(
        [(1, day("2023-12-31"), 5.0), (1, day("2024-01-10"), 100.0), (2, day("2024-03-31"), None), (3, day("2024-04-02"), 1.0)],
        "account_id long, balance_date date, opening_balance double",
    )
    m = moved(
        spark,
        (1, "2024-01-10", "Deposito", 999.0),  # booked on the day of the opening balance
        (1, "2024-01-11", " deposito ", 10.1),
        (1, "2024-01-12", "Retiro", 0.2),
        (1, "2024-03-01", "Transferencia", 9.9),
        (1, "2024-03-02", "Ajuste", 500.0),
        (9, "2024-04-30", "Retiro", 1.0),
    )
    found = sorted(tuple(r) for r in balances.account_statements(openings, m).collect())
    assert found == [
        (1, day("2024-01-01"), 100.0, 10.1, 0.2, 0.0, 109.9),
        (1, day("2024-02-01"), 109.9, 0.0, 0.0, 0.0, 109.9),
        (1, day("2024-03-01"), 109.9, 0.0, 0.0, 9.9, 100.0),
        (1, day("2024-04-01"), 100.0, 0.0, 0.0, 0.0, 100.0),
        (3, day("2024-04-01"), 1.0, 0.0, 0.0, 0.0, 1.0),
    ]
    accounts = spark.createDataFrame(
        [(1, 100.0), (1, 100.0), (1, float("nan")), (1, 99.0), (2, 7.0), (4, 7.0)], "account_id long, balance double"
    )
    checked = balances.balance_reconciliation(accounts, openings, m).orderBy("account_id", "balance").collect()
    assert [(r.account_id, r.net_amount, r.unclear_movements, r.difference, r.status) for r in checked] == [
        (1, 0.0, 1, None, "no_balance"),
        (1, 0.0, 1, -1.0, "differs"),
        (1, 0.0, 1, 0.0, "matched"),
        (2, 0.0, 0, None, "no_opening"),
        (4, None, 0, None, "no_opening"),
    ]


def test_overdrafts_end_at_zero_and_outlast_days_without_movements(spark):
    openings = spark.createDataFrame(
        [(1, day("2024-01-01"), -5.0), (2, day("2024-01-01"), 1.0), (3, day("2024-02-01"), -1.0)],
        "account_id long, balance_date date, opening_balance double",
    )
    m = moved(
        spark,
        (1, "2024-01-03", "Deposito", 5.0),
        (1, "2024-01-05", "Retiro", 0.1),
        (1, "2024-01-06", "Retiro", 0.2),
        (1, "2024-01-07", "Deposito", 9.0),
        (2, "2024-01-09", "Transferencia", 3.0),
        (2, "2024-01-10", "Ajuste", 9.0),
    )
    found = sorted(tuple(r) for r in balances.overdraft_periods(openings, m).collect())
    assert found == [
        (1, day("2024-01-01"), day("2024-01-02"), 2, -5.0, 10.0, False),
        (1, day("2024-01-05"), day("2024-01-06"), 2, -0.3, 0.4, False),
        (2, day("2024-01-09"), day("2024-01-10"), 2, -2.0, 4.0, True),
    ]


def test_a_transfer_is_matched_only_without_doubt(spark):
    m = moved(
        spark,
        (1, "2024-01-01", "Transferencia", 10.0),  # 0: becomes movement 1
        (2, "2024-01-03", "Deposito", 10.0),
        (1, "2024-01-03", "Deposito", 10.0),  # own account
        (1, "2024-02-01", "Transferencia", 20.0),  # 3 and 4 share one deposit
        (3, "2024-02-02", "Transferencia", 20.0),
        (2, "2024-02-02", "Deposito", 20.0),
        (1, "2024-03-01", "Transferencia", 30.0),  # 6: two candidates
        (2, "2024-03-01", "Deposito", 30.0),
        (2, "2024-03-01", "Deposito", 30.0),
        (1, "2024-04-01", "Transferencia", 40.0),  # 9: the deposit comes too late
        (2, "2024-04-04", "Deposito", 40.0),
    )
    found = transfers.transfer_counterparties(m).orderBy("movement_id").collect()
    assert [(r.movement_id, r.candidates, r.deposit_id, r.deposit_account_id) for r in found] == [
        (0, 1, 1, 2), (3, 1, None, None), (4, 1, None, None), (6, 2, None, None), (9, 0, None, None)
    ]


def test_movements_are_not_repeated_for_each_day_a_transfer_may_take(spark, capsys):
    transfers.transfer_counterparties(moved(spark, (1, "2024-01-01", "Transferencia", 10.0))).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Generate" not in plan


@pytest.mark.parametrize("within_days", [0, 2])
def test_transfers_are_matched_as_by_comparing_all_pairs(spark, within_days):
    rng = random.Random(4)
    # Made-up movements of few accounts and amounts over two months, some without an account or a day.
    rows = [
        (rng.choice([1, 2, 3, 4, None]), f"{start + dt.timedelta(rng.randrange(60))}", rng.choice(["Transferencia", " deposito", "Retiro", None]), rng.choice([5.0, 7.5, 9.0, 0.0, None]))
        for start in (day("1969-12-01"), day("2024-01-01"))
        for _ in range(400)
    ]
    m = moved(spark, *rows).withColumn("transaction_date", F.expr("if(movement_id % 50 = 0, NULL, transaction_date)"))
    known = [(i, account, day(on), kind, amount) for i, (account, on, kind, amount) in enumerate(rows) if account and amount and i % 50]
    sent, received = ([r for r in known if r[3] == kind] for kind in ("Transferencia", " deposito"))
    reach = {t[0]: [d for d in received if d[1] != t[1] and d[4] == t[4] and 0 <= (d[2] - t[2]).days <= within_days] for t in sent}
    wanted = Counter(d[0] for found in reach.values() for d in found)
    expected = set()
    for t in sent:
        sure = len(reach[t[0]]) == 1 and wanted[reach[t[0]][0][0]] == 1
        expected.add((t[0], t[1], t[2], t[4], len(reach[t[0]]), *(reach[t[0]][0][:2] if sure else (None, None))))
    assert len({e[5] for e in expected}) > 5
    # Repeated rows count once.
    assert sorted(map(tuple, transfers.transfer_counterparties(m.union(m), within_days).collect())) == sorted(expected)


def test_transfers_and_deposits_are_shuffled_once_to_be_matched(spark, capsys):
    transfers.transfer_counterparties(moved(spark, (1, "2024-01-01", "Transferencia", 10.0))).explain()
    # The latest versions of movements, and those of one amount.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_names_in_revoking_statements_are_quoted(spark):
    grants = spark.createDataFrame(
        [("a`b", "SELECT", "TABLE", "t"), ("gone", "READ FILES", "EXTERNAL LOCATION", "x y"), ("team", "SELECT", "TABLE", "t"), ("ana", "SELECT", "TABLE", "t")],
        "principal string, privilege string, object_type string, object_name string",
    )
    members = spark.createDataFrame([("team", "gone"), ("team", "gone"), ("team", "ana")], "group_name string, user_name string")
    users = spark.createDataFrame([("gone", False), ("ana", True)], "user_name string, active boolean")
    found = audit.revoke_stale_access(grants, members, users).collect()
    assert sorted((r.reason, r.statement) for r in found) == [
        ("inactive", "ALTER GROUP `team` DROP USER `gone`"),
        ("inactive", "REVOKE READ FILES ON EXTERNAL LOCATION `x y` FROM `gone`"),
        ("unknown", "REVOKE SELECT ON TABLE t FROM `a``b`"),
    ]


def test_unusual_movements_leave_out_the_same_day(spark):
    usual = [(1, f"2024-01-{d:02}", "Retiro", 10.0) for d in range(1, 11)]
    m = moved(spark, *usual, (1, "2024-02-01", "Deposito", 50.0), (1, "2024-02-01", "Deposito", 51.0), (2, "2024-02-01", "Retiro", 9e9))
    (row,) = movements.unusual_movements(m).collect()
    assert (row.amount, row.earlier_movements, row.usual_amount, row.ratio) == (51.0, 10, 10.0, 5.1)


def test_corrections_that_were_changed_back_are_absent(spark):
    def delivered(movement_id, hour, amount, kind="Retiro"):
        return (movement_id, 7, day("2024-01-01"), kind, amount, "f", dt.datetime(2024, 1, 2, hour))

    rows = [delivered(1, 1, 5.0), delivered(1, 2, 6.0), delivered(1, 2, 6.0), delivered(2, 1, 5.0), delivered(2, 2, 6.0), delivered(2, 3, 5.0)]
    rows += [delivered(3, 1, None), delivered(3, 2, None, None), delivered(None, 1, 1.0), delivered(None, 2, 2.0)]
    found = movements.movement_corrections(spark.createDataFrame(rows, MOVEMENT)).orderBy("movement_id").collect()
    assert [tuple(r)[:7] for r in found] == [(1, 2, 5.0, 6.0, False, False, False), (3, 2, None, None, False, False, True)]


def test_city_follows_the_latest_change_before_the_end_of_the_day(spark):
    m = moved(spark, *[(1, on, "Retiro", 1.0) for on in ("2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04")])
    accounts = spark.createDataFrame([(1, 5), (1, 5), (1, None)], "account_id long, holder_id long")
    holders = spark.createDataFrame([(5, "Lima"), (5, None)], "holder_id long, city string")
    changed = [(5, "U", "Cusco", dt.datetime(2024, 1, 2, 23, 59), 8), (5, "U", "Tacna", dt.datetime(2024, 1, 3), 7), (5, "D", "Puno", dt.datetime(2024, 1, 4), 9)]
    updates = spark.createDataFrame(changed, "holder_id long, op string, city string, changed_at timestamp, change_seq long")
    found = changes.city_at_transaction(m, accounts, holders, updates).orderBy("transaction_date").collect()
    assert [(r.city, r.change_seq) for r in found] == [("Lima", None), ("Cusco", 8), ("Cusco", 8), (None, 9)]


@pytest.mark.parametrize("secret", ["s", "long " * 30])
def test_tokens_are_keyed_digests(spark, secret):
    row = spark.range(7, 8).select(extract.token(secret, "account", F.col("id")), extract.token(secret, "x", F.lit(None))).first()
    assert tuple(row) == (hmac.new(secret.encode(), b"account:7", hashlib.sha256).hexdigest(), None)


def test_dashboard_of_empty_gold_keeps_its_counters(spark):
    found = metrics.dashboard(spark.createDataFrame([], layers.GOLD_CUSTOMER_SUMMARY)).collect()
    assert {(r.widget, r.category, r.value) for r in found} == {
        ("customers", None, 0.0), ("total_amount", None, None), ("transactions", None, None), ("amount_per_customer", None, None)
    }


@pytest.fixture()
def filled(spark, scratch):
    """A warehouse filled from CSV files, with a line break, quotes and blanks in its fields."""
    folder = Path(scratch) / "files"
    folder.mkdir()
    files = {
        "customers_1.csv": 'id,a,b,n,d,c\n100," Ana ","Pérez\n""Q"", x\\",0001,2000-01-02,""\n7,Luis,Gil,2,,Lima\n,,,,,\n',
        "accounts_1.csv": "id,c,t,o,b\n1,100,Ahorros,2020-01-01,1.1\n2,100,Ahorros,,\n2,7,Ahorros,,\n",
        "transactions_1.csv": "id,a,d,t,m\n1,1,2024-01-01,Retiro,0.1\n2,2,2024-01-01,Retiro,0.30000000000000004\n3,,,,\n",
    }
    for name, text in files.items():
        (folder / name).write_text(text, newline="")
    wh = layers.Warehouse(root=f"{scratch}/wh", prefix=f"t_{uuid.uuid4().hex[:8]}")
    for _ in range(2):
        refresh.refresh_from_files(spark, wh, str(folder))
    return wh


def test_values_come_through_files_unchanged(spark, filled):
    (ana,) = spark.table(filled.table("bronze", "customers")).where("customer_id = 100").collect()
    assert tuple(ana) == (100, " Ana ", 'Pérez\n"Q", x\\', "0001", day("2000-01-02"), None)
    assert spark.table(filled.table("bronze", "customers")).count() == 3
    gold = spark.table(filled.table("gold", "customer_summary")).orderBy("customer_id").collect()
    assert [(r.customer_id, r.transaction_count) for r in gold] == [(7, 1), (100, 2)]


def test_erasing_can_be_finished_after_a_stop(spark, filled, monkeypatch):
    ids = spark.createDataFrame([(100,), (None,)], "customer_id long")
    overwrite = refresh.safe_overwrite

    def stop(spark, table, df):
        if table.endswith("accounts"):
            raise RuntimeError("stopped")
        overwrite(spark, table, df)

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "safe_overwrite", stop)
        with pytest.raises(RuntimeError):
            refresh.erase_customers(spark, filled, ids)
    refresh.erase_customers(spark, filled, ids)
    after = {(r.layer, r.table_name): r.rows_after for r in refresh.erase_customers(spark, filled, ids).collect()}
    assert after == {
        ("bronze", "customers"): 2, ("bronze", "accounts"): 1, ("bronze", "transactions"): 2,
        ("silver", "transactions"): 1, ("gold", "customer_summary"): 1,
    }
    kept = spark.read.parquet(*{str(p.parent) for p in Path(filled.root).rglob("customers*/*.parquet")})
    assert kept.where("customer_id = 100").count() == 0
