"""Warehouse lifecycle: setup, safe overwrite, rollback, reset and refresh."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.plans import layers, refresh


def _wh(scratch: str) -> layers.Warehouse:
    return layers.Warehouse(root=f"{scratch}/wh", prefix=f"t_{uuid.uuid4().hex[:8]}")


def _state(df):
    return {(r.layer, r.table_name): (r.exists, r.row_count) for r in df.collect()}


def test_create_layers_is_idempotent(spark, scratch):
    wh = _wh(scratch)
    first = _state(layers.create_layers(spark, wh))
    assert all(v == (True, 0) for v in first.values()) and len(first) == 5
    rows = spark.createDataFrame([(1, 2, None, "Retiro", 1.0)], "a bigint, b bigint, c date, d string, e double")
    layers.safe_overwrite(spark, wh.table("bronze", "transactions"), rows)
    again = _state(layers.create_layers(spark, wh))
    assert again[("bronze", "transactions")] == (True, 1)


def test_safe_overwrite_binds_by_position_and_keeps_rows_on_failure(spark, scratch):
    wh = _wh(scratch)
    layers.create_layers(spark, wh)
    gold = wh.table("gold", "customer_summary")
    good = spark.createDataFrame(
        [(1, "A B", "Lima", 3, 10.0, 3.3)], "x bigint, y string, z string, n bigint, t double, a double"
    )
    layers.safe_overwrite(spark, gold, good)
    assert spark.table(gold).count() == 1
    too_big = spark.createDataFrame(
        [(2, "C D", "Lima", 2**31, 1.0, 1.0)], "x bigint, y string, z string, n bigint, t double, a double"
    )
    with pytest.raises(layers.SafeOverwriteError):
        layers.safe_overwrite(spark, gold, too_big)
    with pytest.raises(layers.SafeOverwriteError):
        layers.safe_overwrite(spark, gold, good.drop("a"))
    assert [tuple(r) for r in spark.table(gold).collect()] == [(1, "A B", "Lima", 3, 10.0, 3.3)]
    layers.safe_overwrite(spark, gold, good.limit(0))
    assert spark.table(gold).count() == 0


def test_tables_stay_compressed_with_zstandard_when_overwritten(spark, scratch):
    wh = _wh(scratch)
    layers.create_layers(spark, wh)
    for n in (1, 2):
        layers.safe_overwrite(
            spark,
            wh.table("bronze", "transactions"),
            spark.range(n).selectExpr("id", "id", "date '2024-01-01'", "'Retiro'", "1.0D"),
        )
        files = [p.name for p in Path(scratch).rglob("*.parquet") if p.is_file()]
        assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_a_stopped_overwrite_leaves_a_readable_table(spark, scratch, monkeypatch):
    wh = _wh(scratch)
    layers.create_layers(spark, wh)
    table = wh.table("bronze", "transactions")

    def rows(n):
        return spark.range(n).selectExpr("id", "id", "date '2024-01-01'", "'Retiro'", "1.0D")

    def files():
        return {p.parent.name for p in Path(scratch).rglob("*.parquet") if "transactions" in str(p)}

    layers.safe_overwrite(spark, table, rows(1))
    sql = type(spark).sql
    for stage, count in (("SET LOCATION", 1), ("REFRESH", 3), ("DROP TABLE", 4)):

        def stop(session, query, *args, **kwargs):
            if stage in query:
                raise RuntimeError("stopped")
            return sql(session, query, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(type(spark), "sql", stop)
            with pytest.raises(RuntimeError):
                layers.safe_overwrite(spark, table, rows(max(count, 2)))
        spark.catalog.refreshTable(table)
        assert spark.table(table).count() == count
        assert len(files()) > 1
        layers.drop_other_versions(spark, table)
        assert spark.table(table).count() == count and len(files()) == 1
    layers.safe_overwrite(spark, table, spark.table(table).where("transaction_id < 2"))
    assert spark.table(table).count() == 2 and len(files()) == 1


def test_rollback_and_reset_are_repeatable(spark, scratch):
    wh = _wh(scratch)
    layers.create_layers(spark, wh)
    for _ in range(2):
        state = _state(layers.rollback_tables(spark, wh, ("silver", "gold")))
        assert state[("silver", "transactions")] == (False, None)
        assert state[("bronze", "customers")] == (True, 0)
    for _ in range(2):
        reset = layers.reset_layers(spark, wh)
        assert {r.exists for r in reset.collect()} == {False}
    assert _state(layers.create_layers(spark, wh))[("bronze", "accounts")] == (True, 0)


def test_full_refresh_twice_gives_the_same_tables(spark, scratch, sf001):
    wh = _wh(scratch)
    lines = tables.landing_lines(spark, sf001)
    first = sorted(tuple(r) for r in refresh.full_refresh(spark, wh, lines).collect())
    bronze = spark.table(wh.table("bronze", "transactions")).count()
    second = sorted(tuple(r) for r in refresh.full_refresh(spark, wh, lines).collect())
    assert first == second
    assert spark.table(wh.table("bronze", "transactions")).count() == bronze > 0
    silver = spark.table(wh.table("silver", "transactions"))
    gold = spark.table(wh.table("gold", "customer_summary"))
    assert gold.agg(F.sum("transaction_count")).first()[0] == silver.count()


def test_delivery_survives_a_stop_and_a_repeat(spark, scratch, monkeypatch):
    wh = _wh(scratch)
    layers.create_layers(spark, wh)
    stored = {
        # The second customer is stored twice, with two cities.
        "customers": [(1, "Ana", "Paz", "1", None, "Lima"), (2, "Luis", "Rey", "2", None, "Quito"), (2, "Luis", "Rey", "2", None, "Cali")],
        "accounts": [(10, 1, "Ahorros", None, 5.0), (20, 2, "Ahorros", None, 5.0)],
        "transactions": [(100, 10, None, "Retiro", 1.0), (101, 20, None, "Retiro", 2.0), (None, 10, None, "Retiro", 9.0)],
    }
    for name, rows in stored.items():
        table = wh.table("bronze", name)
        layers.safe_overwrite(spark, table, spark.createDataFrame(rows, spark.table(table).schema))
    # Made-up files: a move to another city, a new account owner, an amount taken back, and a line with a bad key.
    files = {
        "customers_1.csv": ["1,Ana,Paz,1,,Cusco", "x,Bad,Key,9,,Lima"],
        "customers_2.csv": ["1,Ana,Paz,1,,Piura"],
        "accounts_1.csv": ["20,1,Ahorros,,5.0", "30,2,Ahorros,,0.0"],
        "transactions_drop_1.csv": ["100,10,,Retiro,", "102,30,,Retiro,4.0"],
    }
    lines = spark.createDataFrame(
        [(f, i, line) for f, data in files.items() for i, line in enumerate(["header", *data], 1)],
        "file_name string, line_no int, line string",
    )
    expected = [
        (1, "Ana Paz", "Piura", 2, 2.0, 2.0),
        (2, "Luis Rey", "Cali", 1, 4.0, 4.0),
        (2, "Luis Rey", "Quito", 1, 4.0, 4.0),
    ]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "refresh_gold", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.apply_delivery(spark, wh, lines)
    for _ in range(2):
        assert sorted(tuple(r) for r in refresh.apply_delivery(spark, wh, lines).collect()) == expected
        assert spark.table(wh.table("bronze", "transactions")).count() == 4
        rejected = spark.table(wh.table("bronze", "quarantined_lines")).collect()
        assert [(r.file_name, r.line_no, r.reason) for r in rejected] == [("customers_1.csv", 3, "bad_integer")]


def test_partitioned_write_replaces_only_present_months(spark, scratch):
    schema = layers.SILVER_TRANSACTIONS

    def rows(month_day, amount, n):
        return [
            (i, 1, "A B", "1", 10, "Ahorros", month_day, "Retiro", amount, "Lima") for i in range(n)
        ]

    path, staging = f"{scratch}/by_month", f"{scratch}/staging"
    jan, feb = dt.date(2024, 1, 5), dt.date(2024, 2, 5)
    first = spark.createDataFrame(rows(jan, 1.0, 2) + rows(feb, 2.0, 3) + rows(None, 3.0, 1), schema)
    refresh.write_silver_by_month(spark, first, path, staging)
    again = spark.createDataFrame(rows(feb, 5.0, 1), schema)
    out = refresh.write_silver_by_month(spark, again, path, staging)
    got = sorted(((r.month or ""), r.amount) for r in out.collect())
    assert got == [("", 3.0), ("2024-01", 1.0), ("2024-01", 1.0), ("2024-02", 5.0)]
