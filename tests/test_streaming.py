"""Streams equal their batch jobs, whatever the batches, restarts and re-deliveries."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

from ledgerline import tables
from ledgerline.operators import activity, audit, changes, gold
from ledgerline.operators.movements import dedupe_movements
from ledgerline.sources import landing
from ledgerline.streaming import jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _deliver(src: Path, table, sort_key: str | None, pieces: int, start: int = 0) -> list[Path]:
    """Write ``table`` as ``pieces`` files (in ``sort_key`` order) into ``src``."""
    if sort_key:
        table = table.take(pc.sort_indices(table, sort_keys=[(sort_key, "ascending")]))
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        p = src / f"part-{start + i:04d}.parquet"
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def _stream(spark, src: Path, name: str, data_dir: str):
    schema = tables.read_table(spark, data_dir, name).schema
    return jobs.stream_files(spark, f"{src}/*.parquet", schema)


def test_movement_stream_with_restart_and_redelivery(spark, scratch, sf0001):
    src = Path(scratch) / "src"
    src.mkdir()
    table = pq.read_table(tables.table_path(sf0001, "movements"))
    half = table.num_rows // 2
    _deliver(src, table.slice(0, half), "arrived_at", 3)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    jobs.ingest_movements_stream(spark, _stream(spark, src, "movements", sf0001), out, ckpt)
    # Restart: the rest arrives, and one earlier file is delivered again.
    _deliver(src, table.slice(half), "arrived_at", 2, start=10)
    pq.write_table(pq.read_table(src / "part-0000.parquet"), src / "part-0099.parquet")
    result = jobs.ingest_movements_stream(spark, _stream(spark, src, "movements", sf0001), out, ckpt)
    assert _rows(result.select(*tables.MOVEMENT_COLUMNS)) == _rows(dedupe_movements(tables.movements(spark, sf0001)))


def test_customer_summary_stream_equals_batch(spark, scratch, sf0001):
    src = Path(scratch) / "src"
    src.mkdir()
    _deliver(src, pq.read_table(tables.table_path(sf0001, "movements")), "arrived_at", 4)
    a, h = tables.accounts(spark, sf0001), tables.holders(spark, sf0001)
    got = jobs.customer_summary_stream(spark, _stream(spark, src, "movements", sf0001), a, h, f"{scratch}/run")
    want = gold.customer_summary_from_sources(dedupe_movements(tables.movements(spark, sf0001)), a, h)
    assert _rows(got) == _rows(want)


def test_replay_after_a_stopped_write_finds_the_changed_accounts(spark, scratch, sf0001):
    jobs.ensure_checkpoint_dir(spark)
    batch = tables.movements(spark, sf0001).select(*tables.MOVEMENT_COLUMNS).limit(50)
    store = jobs.movement_store(spark, f"{scratch}/movements", batch.schema)
    store.write_all(batch.limit(0))
    want = {r.account_id for r in batch.where("account_id is not null").collect()}
    # What a stopped write leaves: the folder with unfinished files only.
    (Path(scratch) / "changed/0/_temporary").mkdir(parents=True)
    for _ in range(2):
        got = jobs.upsert_movements(store, batch, f"{scratch}/changed/0")
        assert {r.account_id for r in got.collect()} == want != set()
    # Once stored, the accounts are reused, even if the replay itself would find none.
    assert {r.account_id for r in jobs.upsert_movements(store, batch.limit(0), f"{scratch}/changed/0").collect()} == want


def test_daily_city_stream_is_batch_independent(spark, scratch, sf0001):
    a, h = tables.accounts(spark, sf0001), tables.holders(spark, sf0001)
    table = pq.read_table(tables.table_path(sf0001, "movements"))
    results = []
    for pieces in (1, 5):
        src = Path(scratch) / f"src{pieces}"
        src.mkdir()
        _deliver(src, table, "arrived_at", pieces)
        out = jobs.daily_city_amounts_stream(spark, _stream(spark, src, "movements", sf0001), a, h, f"{scratch}/run{pieces}")
        results.append(_rows(out))
    assert results[0] == results[1] and results[0]


def test_holder_change_stream_out_of_order(spark, scratch, sf0001):
    src = Path(scratch) / "src"
    src.mkdir()
    feed = pq.read_table(tables.table_path(sf0001, "holder_updates"))
    # Deliver newest changes first, so older events arrive late.
    feed = feed.take(pc.sort_indices(feed, sort_keys=[("change_seq", "descending")]))
    _deliver(src, feed, None, 3)
    h = tables.holders(spark, sf0001)
    got = jobs.holder_changes_stream(spark, _stream(spark, src, "holder_updates", sf0001), h, f"{scratch}/run")
    want = changes.upsert_holders(h, tables.holder_updates(spark, sf0001))
    assert _rows(got) == _rows(want)


def test_grant_stream_equals_current_grants(spark, scratch, sf0001):
    src = Path(scratch) / "src"
    src.mkdir()
    _deliver(src, pq.read_table(tables.table_path(sf0001, "grant_log")), "seq", 4)
    got = jobs.grant_state_stream(spark, _stream(spark, src, "grant_log", sf0001), f"{scratch}/run")
    assert _rows(got) == _rows(audit.current_grants(tables.grant_log(spark, sf0001)))


def test_landing_stream_appends_each_file_once(spark, scratch, sf0001):
    src = Path(scratch) / "src"
    src.mkdir()
    lines = pq.read_table(tables.table_path(sf0001, "landing_lines"))
    _deliver(src, lines, "file_name", 3)
    pq.write_table(pq.read_table(src / "part-0001.parquet"), src / "part-0050.parquet")
    out = jobs.landing_files_stream(spark, _stream(spark, src, "landing_lines", sf0001), f"{scratch}/run")
    all_lines = tables.landing_lines(spark, sf0001)
    assert _rows(out["transactions"].read()) == _rows(landing.ingest_transactions(all_lines))
    assert _rows(out["quarantine"].read()) == _rows(landing.quarantine_bad_lines(all_lines))


def test_closed_days_only_include_days_past_their_window(spark, scratch, sf0001):
    src = Path(scratch) / "src"
    src.mkdir()
    table = pq.read_table(tables.table_path(sf0001, "movements"))
    # Rows are stored in arrival order: deliver only the first half, in 3 files.
    delivered = table.slice(0, table.num_rows // 2)
    _deliver(src, delivered, "arrived_at", 3)
    a, h = tables.accounts(spark, sf0001), tables.holders(spark, sf0001)
    root = f"{scratch}/run"
    all_days = jobs.daily_city_amounts_stream(spark, _stream(spark, src, "movements", sf0001), a, h, root)
    closed = jobs.closed_daily_city_amounts(spark, root)
    latest = pc.max(delivered["arrived_at"]).as_py().astimezone(dt.timezone.utc).date()
    rows = closed.collect()
    assert rows and len(rows) < all_days.count()
    assert all(r.transaction_date + dt.timedelta(days=8) <= latest for r in rows)
    # Each closed day is emitted once, with the same totals as the final result.
    assert closed.count() == closed.select("transaction_date", "city_key").distinct().count()
    final = {(r.transaction_date, r.city_key): tuple(r) for r in all_days.collect()}
    assert all(final[(r.transaction_date, r.city_key)] == tuple(r) for r in rows)


def test_late_rows_are_added_once_even_if_more_arrive(spark, scratch, sf0001):
    src = Path(scratch) / "src"
    src.mkdir()
    table = pq.read_table(tables.table_path(sf0001, "movements"))
    a, h = tables.accounts(spark, sf0001), tables.holders(spark, sf0001)
    half = table.num_rows // 2
    for part, rows in enumerate((table.slice(0, half), table.slice(half))):
        pq.write_table(rows, src / f"part-{part}.parquet")
        on_time = jobs.daily_city_amounts_stream(spark, _stream(spark, src, "movements", sf0001), a, h, f"{scratch}/run")
        first = _rows(jobs.add_late_movements(spark, f"{scratch}/run"))
        complete = jobs.add_late_movements(spark, f"{scratch}/run")
        assert _rows(complete) == first
    late = activity.late_movement_rows(tables.movements(spark, sf0001), a, h).where("reason = 'late'").count()
    totals = complete.selectExpr("sum(transactions)", "sum(late_transactions)").first()
    assert totals[1] == late > 0 and totals[0] == late + on_time.selectExpr("sum(transactions)").first()[0]
