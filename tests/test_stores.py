"""Stores that absorb change feeds: idempotent, order-independent merges."""

from __future__ import annotations

import datetime as dt

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.operators import audit, changes
from ledgerline.plans import layers, refresh
from ledgerline.plans.buckets import BucketedTable
from ledgerline.plans.stores import EVENT_COLUMNS, CustomerStore, GrantStateStore, HistoryStore
from ledgerline.streaming import jobs
from ledgerline.streaming.jobs import movement_store, upsert_movements


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_customer_store_is_idempotent_and_order_free(spark, scratch, sf0001):
    holders, updates = tables.holders(spark, sf0001), tables.holder_updates(spark, sf0001)
    store = CustomerStore(spark, f"{scratch}/c", holders, updates.schema)
    newer = updates.where(F.col("change_seq") % 2 == 0)
    older = updates.where(F.col("change_seq") % 2 == 1)
    store.apply(newer)
    store.apply(older)
    store.apply(updates)
    assert _rows(store.read()) == _rows(changes.upsert_holders(holders, updates))


def test_history_store_closes_versions_across_batches(spark, scratch, sf0001):
    updates = tables.holder_updates(spark, sf0001)
    store = HistoryStore(spark, f"{scratch}/h", updates.select(*EVENT_COLUMNS).schema)
    store.apply(updates.where(F.col("change_seq") % 3 == 0))
    store.apply(updates)
    assert _rows(store.read()) == _rows(changes.holder_history(updates))


def test_grant_store_in_seq_order_with_replay(spark, scratch, sf0001):
    log = tables.grant_log(spark, sf0001)
    store = GrantStateStore(spark, f"{scratch}/g")
    cut = log.agg(F.percentile_approx("seq", 0.5)).first()[0]
    first, second = log.where(F.col("seq") <= cut), log.where(F.col("seq") > cut)
    store.apply(first)
    store.apply(first)
    store.apply(second)
    store.apply(log)
    assert _rows(store.current()) == _rows(audit.current_grants(log))


def test_movement_store_moves_corrected_rows_between_months(spark, scratch):
    schema = "movement_id bigint, account_id bigint, transaction_date date, transaction_type string, amount double, file_name string, arrived_at timestamp"
    t0 = dt.datetime(2024, 1, 6, 12, tzinfo=dt.timezone.utc)
    first = spark.createDataFrame(
        [
            (1, 10, dt.date(2024, 1, 5), "Retiro", 5.0, "a.csv", t0),
            (2, 10, dt.date(2024, 1, 5), "Retiro", 7.0, "a.csv", t0 + dt.timedelta(days=3)),
            (3, 11, None, None, None, "a.csv", t0),
        ],
        schema,
    )
    # Made-up re-deliveries: id 1 corrected into March, id 2 re-sent with an older arrival.
    second = spark.createDataFrame(
        [
            (1, 10, dt.date(2024, 3, 10), "Retiro", 6.0, "b.csv", t0 + dt.timedelta(days=1)),
            (2, 10, dt.date(2024, 2, 1), "Retiro", 9.0, "b.csv", t0),
        ],
        schema,
    )
    store = movement_store(spark, f"{scratch}/m", first.schema)
    store.write_all(spark.createDataFrame([], first.schema))
    upsert_movements(store, first)
    changed = {r.account_id for r in upsert_movements(store, second).collect()}
    got = {r.movement_id: (r.transaction_date, r.amount) for r in store.read().collect()}
    assert got == {1: (dt.date(2024, 3, 10), 6.0), 2: (dt.date(2024, 1, 5), 7.0), 3: (None, None)}
    assert changed == {10}
    assert store.read().count() == 3


def test_delivery_and_affected_customers_are_worked_out_once_for_gold(spark, sf0001, monkeypatch, capsys):
    def explained(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    merge, replace, plans = refresh.merge_into_movements, BucketedTable.replace_buckets, []

    def merge_source(session, table, source, earlier):
        plans.append(explained(source))
        return merge(session, table, source, earlier)

    def replace_touched(table, new_rows, touched):
        plans.append(explained(touched))
        replace(table, new_rows, touched)

    monkeypatch.setattr(refresh, "merge_into_movements", merge_source)
    monkeypatch.setattr(BucketedTable, "replace_buckets", replace_touched)
    assert not refresh.incremental_gold_job(spark, sf0001).isEmpty()
    # Both were stored: neither the delivered lines nor the accounts are read again.
    assert len(plans) == 2 and not [plan for plan in plans if "FileScan" in plan]


def test_whole_movements_are_shuffled_twice_per_batch(spark, scratch, monkeypatch, capsys):
    rows = spark.range(20).selectExpr(
        "id movement_id", "id % 3 account_id", "DATE'2024-01-05' transaction_date", "'Retiro' transaction_type",
        "1D amount", "'a.csv' file_name", "TIMESTAMP'2024-01-06 00:00:00' arrived_at",
    )
    store = movement_store(spark, f"{scratch}/m", rows.schema)
    store.write_all(rows.limit(0))
    grouped, put_in = [], layers._put_in
    latest_version = jobs.latest_version

    def group(df):
        grouped.append(df)
        return latest_version(df)

    def put(rows, path, partition_cols):
        capsys.readouterr()
        rows.explain()
        assert "Exchange" not in capsys.readouterr().out
        put_in(rows, path, partition_cols)

    monkeypatch.setattr(jobs, "latest_version", group)
    monkeypatch.setattr(layers, "_put_in", put)
    assert {r.account_id for r in upsert_movements(store, rows).collect()} == {0, 1, 2}
    assert len(grouped) == 1 and store.read().count() == 20


def _stop_half_way(table, rows):
    """Ends like a job killed while it moved its files into place."""
    BucketedTable.write_all(table, rows.where("movement_id < 7"))
    raise RuntimeError("stopped")


def test_first_batch_of_movements_is_written_once(spark, scratch, monkeypatch, capsys):
    rows = spark.range(20).selectExpr(
        "id movement_id", "id % 3 account_id", "DATE'2024-01-05' transaction_date", "'Retiro' transaction_type",
        "1D amount", "'a.csv' file_name", "TIMESTAMP'2024-01-06 00:00:00' arrived_at",
    )
    store = movement_store(spark, f"{scratch}/m", rows.schema)
    store.write_all(rows.limit(0))
    put_in, puts = layers._put_in, []

    def put(rows, path, partition_cols):
        capsys.readouterr()
        rows.explain()
        puts.append("Exchange" in capsys.readouterr().out)
        put_in(rows, path, partition_cols)

    monkeypatch.setattr(layers, "_put_in", put)
    with monkeypatch.context() as patch:
        patch.setattr(store, "write_all", lambda rows: _stop_half_way(store, rows))
        with pytest.raises(RuntimeError):
            upsert_movements(store, rows, f"{scratch}/changed")
    assert store.read().count() == 7 and not puts
    assert {r.account_id for r in upsert_movements(store, rows, f"{scratch}/changed").collect()} == {0, 1, 2}
    assert store.read().count() == 20 and puts == [False]

    other = movement_store(spark, f"{scratch}/other", rows.schema)
    other.write_all(rows.limit(0))
    upsert_movements(other, rows)
    assert other.read().count() == 20 and len(puts) == 1


def test_merge_shuffles_stored_movements_once(spark, scratch, monkeypatch, capsys):
    columns = "movement_id bigint, account_id bigint, transaction_date date, transaction_type string, amount double"
    january, march = dt.date(2024, 1, 5), dt.date(2024, 3, 10)
    stored = spark.createDataFrame([(i, i % 3, january, "Retiro", 1.0) for i in range(1, 6)], columns).selectExpr(
        "*", "'a.csv' file_name", "TIMESTAMP'2024-01-06 00:00:00' arrived_at"
    )
    # Made-up deliveries: id 1 moves to March and another account, id 2 gets another amount, id 9 is new.
    source = spark.createDataFrame(
        [(1, 7, march, "Retiro", 1.0), (2, 2, january, "Retiro", 8.0), (9, 8, None, None, None)], columns
    )
    table = refresh.stored_movements(spark, f"{scratch}/m", stored)
    plans, searches, stored_once, locate = [], [], layers.stored_once, table.locate

    def store(df, *args):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return stored_once(df, *args)

    monkeypatch.setattr(layers, "stored_once", store)
    monkeypatch.setattr(table, "locate", lambda *args: searches.append(args[1:]) or locate(*args))
    # As for a source that is too large to be sent to every task.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        earlier = refresh.earlier_versions(table, source, "account_id")
        for _ in range(2):
            merged = refresh.merge_into_movements(spark, table, source, earlier)
            assert _rows(merged.select("movement_id", "account_id", "transaction_date", "amount", "origin")) == [
                (1, 7, march, 1.0, "landing"),
                (2, 2, january, 8.0, "landing"),
                (3, 0, january, 1.0, "movements"),
                (4, 1, january, 1.0, "movements"),
                (5, 2, january, 1.0, "movements"),
                (9, 8, None, None, "landing"),
            ]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r.account_id for r in earlier.collect()} == {1, 2} and len(searches) == 1
    assert [plan.count("Exchange ") for plan in plans] == [1, 1]


@pytest.fixture()
def table(spark, scratch):
    rows = spark.range(100).withColumn("v", F.lit(1))
    stored = BucketedTable(spark, f"{scratch}/t", ["id"], 4, schema=rows.schema)
    stored.write_all(rows)
    return stored


def _set_value(table, value):
    touched = table.read().where("id < 3").select(table.bucket_of().alias("_bucket")).distinct()
    table.replace_buckets(table.rows_in_buckets(touched).withColumn("v", F.lit(value)), touched)


def _reopened(spark, table):
    return BucketedTable(spark, table.path, ["id"], 4, schema=table.schema).read()


def _stop(rows, path, partition_cols):
    """Ends like a job killed during the overwrite, with some partitions gone."""
    for folder in Path(path).glob("_bucket=*"):
        folder.rename(Path(path).parent / f"lost-{folder.name}")
    raise RuntimeError("stopped")


def test_old_rows_stay_away_after_a_failed_and_repeated_replacement(spark, table, monkeypatch):
    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(layers, "_put_in", fail)
        with pytest.raises(RuntimeError):
            _set_value(table, 2)
    _set_value(table, 2)
    _set_value(table, 3)
    assert {r.v for r in _reopened(spark, table).where("id < 3").collect()} == {3}
    assert _reopened(spark, table).count() == 100


def test_a_repeated_batch_restores_partitions_that_a_stopped_one_removed(spark, table, monkeypatch):
    changed = table.read().withColumn("v", F.lit(2)).withColumn("_bucket", table.bucket_of())
    touched = changed.select("_bucket").distinct().checkpoint()
    table.batch = "7"
    with monkeypatch.context() as patch:
        patch.setattr(layers, "_put_in", _stop)
        with pytest.raises(RuntimeError):
            table.replace_buckets(changed, touched)
    nothing = spark.createDataFrame([], changed.schema)
    table.replace_buckets(nothing, touched)
    assert _reopened(spark, table).where("v = 2").count() == 100
