"""Run one job by name and write its result.

    python -m ledgerline.run gold --data-dir /data/bank --out /data/out/gold
    python -m ledgerline.run --list
    python -m ledgerline.run refresh_from_files --data-dir /landing/today --warehouse /data/wh
    python -m ledgerline.run undo_refresh --refresh monday --warehouse /data/wh
    python -m ledgerline.run rollback_tables --layers silver gold --warehouse /data/wh

Jobs are the ``(spark, data_dir)`` functions of :mod:`ledgerline.plans.reports`
(read-only reports), :mod:`ledgerline.plans.refresh` and
:mod:`ledgerline.streaming.jobs` (jobs that store tables), named without
their ``_job`` suffix.  The result is written as Parquet (or any format Spark can write)
with ``--out``, or counted when no output is given.

``setup_layers``, ``rollback_tables``, ``reset_layers``, ``refresh_from_files``, ``undo_refresh`` and
``merge_duplicate_customers`` work on the warehouse named by ``--warehouse`` and ``--prefix``.  Its tables are known to later runs if Spark is
set up with a lasting catalog, such as a Hive metastore.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import refresh, reports
from ledgerline.plans.layers import LAYERS, Warehouse, create_layers, reset_layers, rollback_tables
from ledgerline.session import build_session
from ledgerline.streaming import jobs as streams


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function, for every public ``(spark, data_dir)`` function."""
    out: dict[str, Callable] = {}
    for module in (reports, refresh, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                out[name.removesuffix("_job")] = fn
    return dict(sorted(out.items()))


def warehouse_jobs(
    layers: list[str], refresh_name: str | None = None
) -> dict[str, Callable[[SparkSession, Warehouse, str], DataFrame]]:
    """Jobs on a whole warehouse: name -> function of session, warehouse and data folder."""
    return {
        "setup_layers": lambda spark, wh, _: create_layers(spark, wh),
        "rollback_tables": lambda spark, wh, _: rollback_tables(spark, wh, layers),
        "reset_layers": lambda spark, wh, _: reset_layers(spark, wh),
        "refresh_from_files": lambda spark, wh, folder: refresh.refresh_from_files(spark, wh, folder, keep_as=refresh_name),
        "undo_refresh": lambda spark, wh, _: refresh.undo_refresh(spark, wh, refresh_name),
        "merge_duplicate_customers": lambda spark, wh, _: refresh.merge_duplicate_customers(spark, wh),
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--data-dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="where to write the result (omit to only count rows)")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; defaults to the environment's")
    parser.add_argument("--shuffle-partitions", type=int, help="spark.sql.shuffle.partitions")
    parser.add_argument("--warehouse", help="folder of a lasting warehouse that jobs update in place")
    parser.add_argument("--prefix", default="bank", help="schema prefix of that warehouse (default bank)")
    stored = [layer for layer in LAYERS if layer != "raw"]
    parser.add_argument("--layers", nargs="+", choices=stored, default=stored, help="layers that rollback_tables drops")
    parser.add_argument("--refresh", help="name of a refresh: refresh_from_files keeps the rows before it for undo_refresh")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    jobs, on_warehouse = available_jobs(), warehouse_jobs(args.layers, args.refresh)
    if args.list or not args.job:
        print("\n".join(sorted([*jobs, *on_warehouse])))
        return
    if args.job not in jobs and args.job not in on_warehouse:
        parser.error(f"unknown job {args.job!r}; use --list")
    if args.job in on_warehouse and not args.warehouse:
        parser.error(f"{args.job} needs --warehouse")
    if not args.data_dir and (args.job in jobs or args.job == "refresh_from_files"):
        parser.error("--data-dir is required")
    if args.job == "undo_refresh" and not args.refresh:
        parser.error("--refresh is required")
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.warehouse:
        spark.conf.set("ledgerline.warehouse.root", args.warehouse)
        spark.conf.set("ledgerline.warehouse.prefix", args.prefix)
    if args.job in on_warehouse:
        result = on_warehouse[args.job](spark, Warehouse(args.warehouse, args.prefix), args.data_dir)
    else:
        result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
        print(f"{args.job}: written to {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
