"""Duplicate customers, previews of deliveries and refreshes that are undone."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.operators.gold import customer_summary_from_sources
from ledgerline.operators.movements import dedupe_movements
from ledgerline.operators.similar import similar_customers
from ledgerline.plans import layers, refresh

HOLDER = "holder_id long, first_name string, last_name string, national_id string, birth_date date, city string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    born = [dt.date(1980, 1, 1), dt.date(1980, 1, 2), dt.date(1900, 1, 1), None]
    # Made-up names over three letters, so that many are one or two edits apart.
    rows = [
        (rng.randrange(60), "".join(rng.choices("aÑ😀", k=rng.randrange(4))), "".join(rng.choices("ab ", k=rng.randrange(5))), rng.choice(born))
        for _ in range(150)
    ]
    long = "xyz" * 300
    rows += [(100, long, "b", born[0]), (101, "q" + long[:-1], "B ", born[0]), (102, long, "bcde", born[0]), (None, "a", "a", born[0]), (103, None, "a", born[0])]
    found = similar_customers(
        spark.createDataFrame([(i, a, b, None, day, None) for i, a, b, day in rows], HOLDER)
    )
    records = {(i, day, f"{a.lower().strip()} {b.lower().strip()}") for i, a, b, day in rows if None not in (i, a, b) and day in born[:2]}
    expected: dict[tuple[int, int], int] = {}
    for i, day, name in records:
        for j, other_day, other in records:
            if i < j and day == other_day and (n := edits(name, other)) <= 2:
                expected[i, j] = min(n, expected.get((i, j), 2))
    assert expected[100, 101] == 2 and len(expected) > 100
    assert {(r.holder_a, r.holder_b): r.edits for r in found.collect()} == expected


def test_names_meet_wherever_their_two_edits_are(spark):
    rng = random.Random(8)
    rows = []
    for day in range(600):
        # Made-up names: one on each day, and the same after two edits.
        name = rng.choices("abcdefghijkl", k=rng.randrange(2, 14))
        edited = list(name)
        for _ in range(2):
            at = rng.randrange(len(edited) + 1)
            edited[at : at + rng.randrange(2)] = rng.choice(["", "z"])
        born = dt.date(1950, 1, 1) + dt.timedelta(day)
        rows += [(2 * day, "Ana", "".join(name), None, born, None), (2 * day + 1, "Ana", "".join(edited), None, born, None)]
    found = {(r.holder_a, r.holder_b): r.edits for r in similar_customers(spark.createDataFrame(rows, HOLDER)).collect()}
    assert found == {(a[0], b[0]): edits(f"ana {a[2]}", f"ana {b[2]}") for a, b in zip(rows[::2], rows[1::2])}


def test_pieces_of_names_are_shuffled_once(spark, capsys):
    born = dt.date(1980, 1, 1)
    # A made-up customer who is listed twice, one with a shorter name, and one unlike both.
    rows = [(1, "Ana", "Gil", None, born, None)] * 2 + [(2, "Ana", "Gi", None, born, None), (3, "Maria Fernanda", "Rodriguez", None, born, None)]
    found = similar_customers(spark.createDataFrame(rows, HOLDER))
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1)]
    found.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    # Distinct records, their pieces, and the pairs.
    assert plan.count("- Exchange hashpartitioning") == 3


def test_pieces_of_names_are_never_gathered_in_the_driver(spark, capsys):
    similar_customers(spark.createDataFrame([(1, "Ana", "Gil", None, dt.date(1980, 1, 1), None)], HOLDER)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.fixture()
def warehouse(spark, scratch):
    """Three ids of one person and one of another, with made-up records."""
    wh = layers.Warehouse(root=f"{scratch}/wh", prefix=f"t_{uuid.uuid4().hex[:8]}")
    layers.create_layers(spark, wh)
    born = dt.date(1980, 1, 1)
    holders = [
        (5, "Ana", None, "11111111", None, "Lima"),
        (5, "Ana", "Gil", "2222-2222", born, None),
        (9, "Ana", "Gil", "22222222", born, "Cusco"),
        (7, "Anna", "Gil", "11111111", born, "Tacna"),
        (8, "Luis", "Paz", None, born, "Lima"),
        (None, "Eva", "Sol", "11111111", born, "Lima"),
    ]
    accounts = [(1, 9, None, None, None), (1, 7, None, None, None), (2, 8, None, None, None), (3, 99, None, None, None), (4, None, None, None, None)]
    moves = [(i, account, dt.date(2024, 1, i), "Retiro", float(i)) for i, account in enumerate((1, 1, 2, 3, 4), 1)]
    schemas = {name: schema for layer, name, schema in layers.TABLES if layer == "bronze"}
    for name, rows in (("customers", holders), ("accounts", accounts), ("transactions", moves)):
        layers.safe_overwrite(spark, wh.table("bronze", name), spark.createDataFrame(rows, schemas[name]))
    refresh.rebuild_from_bronze(spark, wh)
    return wh


def contents(spark, wh):
    return {(layer, name): Counter(map(tuple, spark.table(wh.table(layer, name)).collect())) for layer, name, _ in layers.TABLES}


def stop_at(monkeypatch, table_end: str) -> None:
    overwrite = refresh.safe_overwrite

    def stop(spark, table, df):
        if table.endswith(table_end):
            raise RuntimeError("stopped")
        overwrite(spark, table, df)

    monkeypatch.setattr(refresh, "safe_overwrite", stop)


@pytest.mark.parametrize("stopped_at", [None, "bronze.customers", "silver.transactions", "customer_summary"])
def test_merged_customers_keep_their_fullest_record(spark, warehouse, monkeypatch, stopped_at):
    if stopped_at:
        with monkeypatch.context() as patch:
            stop_at(patch, stopped_at)
            with pytest.raises(RuntimeError, match="stopped"):
                refresh.merge_duplicate_customers(spark, warehouse)
    gold = refresh.merge_duplicate_customers(spark, warehouse).orderBy("customer_id").collect()
    # Account 1 belonged to two ids of the person, so its two movements count twice.
    assert [tuple(r)[:5] for r in gold] == [(5, "Anna Gil", "Tacna", 4, 6.0), (8, "Luis Paz", "Lima", 1, 3.0)]
    merged = contents(spark, warehouse)
    assert sorted(r[0] or 0 for r in merged["bronze", "customers"]) == [0, 5, 8]
    assert sorted((r[0], r[1]) for r in merged["bronze", "accounts"].elements() if r[1]) == [(1, 5), (1, 5), (2, 8), (3, 99)]
    refresh.merge_duplicate_customers(spark, warehouse)
    assert contents(spark, warehouse) == merged


@pytest.mark.parametrize("refresh_stops", [False, True])
def test_undo_gives_back_every_row(spark, warehouse, monkeypatch, refresh_stops):
    before = contents(spark, warehouse)
    lines = spark.createDataFrame([("customers_1.csv", 1, "id"), ("customers_1.csv", 2, "1,A,B,1,2000-01-01,X")], "file_name string, line_no long, line string")
    if refresh_stops:
        with monkeypatch.context() as patch:
            stop_at(patch, "silver.transactions")
            with pytest.raises(RuntimeError, match="stopped"):
                refresh.full_refresh(spark, warehouse, lines, keep_as="monday")
    # Started again under its name, the refresh keeps the rows from before its first start.
    refresh.full_refresh(spark, warehouse, lines, keep_as="monday")
    assert contents(spark, warehouse)["bronze", "customers"].total() == 1
    with monkeypatch.context() as patch:
        stop_at(patch, "customer_summary")
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.undo_refresh(spark, warehouse, "monday")
    for _ in range(2):
        counts = refresh.undo_refresh(spark, warehouse, "monday").collect()
        assert contents(spark, warehouse) == before
        assert {(r.layer, r.table_name): r.restored_rows for r in counts} == {k: rows.total() for k, rows in before.items()}


def test_erased_customers_are_in_no_kept_copy(spark, warehouse):
    refresh.keep_tables(spark, warehouse, "monday")
    refresh.erase_customers(spark, warehouse, spark.createDataFrame([(8,)], "customer_id long"))
    for layer in ("bronze", "silver", "gold"):
        names = [r.tableName for r in spark.sql(f"SHOW TABLES IN {warehouse.schema(layer)}").collect()]
        assert not [name for name in names if "before" in name]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_preview_shows_what_the_delivery_changes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    def figures(gold):
        return {tuple(r)[:3]: (r.transaction_count, r.cents) for r in gold.withColumn("cents", F.round("total_amount", 2)).collect()}

    roles = dedupe_movements(tables.movements(spark, data_dir)), tables.accounts(spark, data_dir), tables.holders(spark, data_dir)
    old, new = figures(customer_summary_from_sources(*roles)), figures(refresh.apply_delivery_job(spark, data_dir))
    expected = {}
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            change = "added" if key not in old else "removed" if key not in new else "changed"
            expected[key] = (change, old.get(key), new.get(key))
    preview = refresh.delivery_preview(spark, data_dir).withColumns({c: F.round(c, 2) for c in ("old_amount", "new_amount")}).collect()
    found = {
        tuple(r)[:3]: (r.change, r.old_count and (r.old_count, r.old_amount), r.new_count and (r.new_count, r.new_amount)) for r in preview
    }
    assert len(found) == len(preview) and found == expected and expected
