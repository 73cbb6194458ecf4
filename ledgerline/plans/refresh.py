"""Jobs that store layers: refresh, silver/gold writes, merges and incremental gold.

Each ``*_job(spark, data_dir)`` function runs the job against a fresh
warehouse below the shared folder named by ``spark.checkpoint.dir`` (see
:func:`ledgerline.session.new_run_dir`) and returns the stored table read
back.  The lower-level functions take a :class:`~ledgerline.plans.layers.Warehouse`
or a table path so a deployment can point them at its own storage.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import tables
from ledgerline.functions.text import month_key
from ledgerline.operators import changes
from ledgerline.operators.gold import (
    GOLD_COLUMNS,
    GOLD_KEYS,
    assert_balanced,
    customer_summary,
    customer_summary_from_sources,
    refresh_reconciliation,
    summarize_activity,
)
from ledgerline.operators.graph import linked_customer_groups
from ledgerline.operators.metrics import dashboard
from ledgerline.operators.movements import dedupe_movements
from ledgerline.operators.quality import data_quality_report, enforce_quality
from ledgerline.operators.silver import SILVER_COLUMNS, account_activity, account_owners, silver_transactions
from ledgerline.operators.skew import broadcast_if_few
from ledgerline.plans.buckets import BucketedTable, month_layout
from ledgerline.plans.stores import EVENT_COLUMNS, CustomerStore, HistoryStore
from ledgerline.plans.layers import (
    BRONZE_ACCOUNTS,
    BRONZE_CUSTOMERS,
    BRONZE_TRANSACTIONS,
    SILVER_TRANSACTIONS,
    TABLES,
    Warehouse,
    create_layers,
    drop_kept_tables,
    drop_other_versions,
    layer_state,
    replace_partitions,
    safe_overwrite,
    table_exists,
)
from ledgerline.session import ensure_checkpoint_dir, new_run_dir
from ledgerline.sources import csv_files, landing

HOLDERS_AS_OF = _dt.datetime(2024, 7, 1, tzinfo=_dt.timezone.utc)


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """The warehouse named by ``ledgerline.warehouse.root`` and ``.prefix``.

    Without these settings, a new root and schema prefix for one run.
    """
    root = spark.conf.get("ledgerline.warehouse.root", None)
    if root:
        return Warehouse(root=root, prefix=spark.conf.get("ledgerline.warehouse.prefix", "bank"))
    return Warehouse(root=new_run_dir(spark, label), prefix=f"bank_{uuid.uuid4().hex[:10]}")


def _bronze(spark: SparkSession, wh: Warehouse):
    return (
        spark.table(wh.table("bronze", "customers")),
        spark.table(wh.table("bronze", "accounts")),
        spark.table(wh.table("bronze", "transactions")),
    )


BRONZE_KINDS = (
    (landing.CUSTOMERS, "customers"),
    (landing.ACCOUNTS, "accounts"),
    (landing.TRANSACTIONS, "transactions"),
)


def ingest_landing(spark: SparkSession, wh: Warehouse, lines: DataFrame) -> None:
    """Parse the delivered files of each kind and overwrite the bronze tables."""
    for kind, name in BRONZE_KINDS:
        rows = landing.parse_kind(lines, kind).drop("file_name", "line_no")
        safe_overwrite(spark, wh.table("bronze", name), rows)


def _ingest_job(spark: SparkSession, data_dir: str, kind: landing.FileKind, name: str) -> DataFrame:
    """Overwrite one bronze table with its delivered rows; returns them with their file and line."""
    wh = fresh_warehouse(spark, f"ingest-{name}")
    create_layers(spark, wh)
    rows = landing.parse_kind(tables.landing_lines(spark, data_dir), kind)
    safe_overwrite(spark, wh.table("bronze", name), rows.drop("file_name", "line_no"))
    return rows


def ingest_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_job(spark, data_dir, landing.CUSTOMERS, "customers")


def ingest_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_job(spark, data_dir, landing.ACCOUNTS, "accounts")


def ingest_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_job(spark, data_dir, landing.TRANSACTIONS, "transactions")


def quarantine_bad_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rejected lines, with the first reason each, in a quarantine table of their own."""
    wh = fresh_warehouse(spark, "quarantine")
    create_layers(spark, wh)
    table = wh.table("bronze", "quarantined_lines")
    landing.quarantine_bad_lines(tables.landing_lines(spark, data_dir)).write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


def refresh_silver(spark: SparkSession, wh: Warehouse, movements, accounts, holders) -> DataFrame:
    safe_overwrite(spark, wh.table("silver", "transactions"), silver_transactions(movements, accounts, holders))
    return spark.table(wh.table("silver", "transactions"))


def refresh_gold(spark: SparkSession, wh: Warehouse, gold: DataFrame) -> DataFrame:
    safe_overwrite(spark, wh.table("gold", "customer_summary"), gold.select(*GOLD_COLUMNS))
    return spark.table(wh.table("gold", "customer_summary"))


def full_refresh(spark: SparkSession, wh: Warehouse, lines: DataFrame, keep_as: str | None = None) -> DataFrame:
    """Rebuild every layer from the delivered files; returns the stored gold.

    Stages run in order and a failing stage stops the later ones; each write
    replaces its table whole, so repeating the refresh leaves the same rows.
    With a name in ``keep_as``, :func:`undo_refresh` can undo it.
    """
    create_layers(spark, wh)
    if keep_as:
        keep_tables(spark, wh, keep_as)
    ingest_landing(spark, wh, lines)
    return rebuild_from_bronze(spark, wh)


def keep_tables(spark: SparkSession, wh: Warehouse, refresh: str) -> None:
    """Copy the rows of all five stored tables, to undo the named ``refresh`` that follows.

    Repeating it for the same refresh keeps the first copies, so a refresh that failed half way
    can be started again and still be undone.
    """
    for layer, name, _ in TABLES:
        table, kept = wh.table(layer, name), wh.kept_table(layer, name, refresh)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {kept} LIKE {table}")
        if spark.sql(f"SHOW TBLPROPERTIES {kept}").where("key = 'complete'").isEmpty():
            safe_overwrite(spark, kept, spark.table(table))
            spark.sql(f"ALTER TABLE {kept} SET TBLPROPERTIES ('complete' = 'true')")


def undo_refresh(spark: SparkSession, wh: Warehouse, refresh: str) -> DataFrame:
    """Give all five stored tables the rows that :func:`keep_tables` copied before ``refresh``.

    Returns ``layer, table_name, refreshed_rows, restored_rows``.  The copies stay, so a stopped
    undo is finished by the same call, and a repeated one changes nothing.
    """
    refreshed = layer_state(spark, wh).select("layer", "table_name", F.col("row_count").alias("refreshed_rows"))
    for layer, name, _ in TABLES:
        safe_overwrite(spark, wh.table(layer, name), spark.table(wh.kept_table(layer, name, refresh)))
    restored = layer_state(spark, wh).select("layer", "table_name", F.col("row_count").alias("restored_rows"))
    return refreshed.join(restored, ["layer", "table_name"])


def rebuild_from_bronze(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rebuild silver and gold from the stored bronze tables; returns the stored gold.

    Gold is checked against silver before it is stored.
    """
    ensure_checkpoint_dir(spark)
    holders, accounts, movements = tables.bronze_as_roles(*_bronze(spark, wh))
    silver = refresh_silver(spark, wh, movements, accounts, holders)
    gold = customer_summary(silver).checkpoint()
    assert_balanced(refresh_reconciliation(silver, gold))
    return refresh_gold(spark, wh, gold)


def refresh_from_files(
    spark: SparkSession,
    wh: Warehouse,
    folder: str,
    max_bad_share: Mapping[tuple[str, str], float] | None = None,
    action: str = "fail",
    keep_as: str | None = None,
) -> DataFrame:
    """Rebuild every layer from a folder of CSV files; returns the stored gold.

    The folder holds files or folders whose names start with ``customers``, ``accounts``
    and ``transactions``.  Their rows replace those of the bronze tables.  With ``max_bad_share``
    (see :func:`~ledgerline.operators.quality.enforce_quality`) too many bad rows end the
    refresh before silver and gold change, or give a warning.  With a name in ``keep_as``,
    :func:`undo_refresh` can undo it.
    """
    create_layers(spark, wh)
    if keep_as:
        keep_tables(spark, wh, keep_as)
    for kind, name in BRONZE_KINDS:
        rows = csv_files.ingest_files(spark, f"{folder.rstrip('/')}/{name}*", kind)
        safe_overwrite(spark, wh.table("bronze", name), rows)
    if max_bad_share:
        enforce_quality(data_quality_report(*tables.bronze_as_roles(*_bronze(spark, wh))), max_bad_share, action)
    return rebuild_from_bronze(spark, wh)


def apply_delivery(spark: SparkSession, wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Apply one delivery of files to the stored tables; returns the stored gold.

    For each id the accepted line delivered last (greatest file, line) replaces all its
    stored rows, NULLs included; other ids keep theirs.  Rejected lines go to the
    quarantine table, in place of those that an earlier delivery of the same file left there.
    Silver and gold follow from the three tables, and gold is checked against silver before it is stored.

    Every table changes in one step and no step depends on what the stored rows were, so
    after a stop the same call finishes the delivery, and a repeated one changes nothing.
    """
    quarantine, rejected = wh.table("bronze", "quarantined_lines"), landing.quarantine_bad_lines(lines)
    if not table_exists(spark, quarantine):
        rejected.limit(0).write.saveAsTable(quarantine)
    earlier = spark.table(quarantine).join(lines.select("file_name").distinct(), "file_name", "left_anti")
    safe_overwrite(spark, quarantine, earlier.select(rejected.columns).union(rejected))

    accepted = landing.accepted_lines(lines)
    for kind, name in BRONZE_KINDS:
        table = wh.table("bronze", name)
        safe_overwrite(spark, table, with_delivered_rows(spark.table(table), accepted, kind))
    return rebuild_from_bronze(spark, wh)


def with_delivered_rows(stored: DataFrame, accepted: DataFrame, kind: landing.FileKind) -> DataFrame:
    """``stored`` with the rows of every delivered id replaced by its accepted line delivered last."""
    key, *values = stored.columns
    last = landing.parse_kind(accepted, kind).groupBy(key).agg(
        F.max(F.struct("file_name", "line_no", *values)).alias("last")
    )
    last = last.select(key, *(F.col(f"last.{value}") for value in values))
    return stored.join(last, key, "left_anti").select(stored.columns).union(last)


def preview_delivery(customers: DataFrame, accounts: DataFrame, transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """What :func:`apply_delivery` of ``lines`` would change in gold; nothing is stored.

    The first three are bronze tables.  One row per customer, name and city whose count or
    total (in cents) differs: ``added``, ``removed`` or ``changed``, with the figures before and after.
    """
    accepted = landing.accepted_lines(lines)
    bronze = customers, accounts, transactions
    delivered = [with_delivered_rows(rows, accepted, kind) for rows, (kind, _) in zip(bronze, BRONZE_KINDS)]

    def gold(tables_: Sequence[DataFrame], side: str) -> DataFrame:
        holders, owned, movements = tables.bronze_as_roles(*tables_)
        figures = F.struct("transaction_count", F.round("total_amount", 2).alias("cents"), "total_amount")
        return customer_summary_from_sources(movements, owned, holders).select(
            *GOLD_KEYS, *[(figures if name == side else F.lit(None)).alias(name) for name in ("old", "new")]
        )

    # Gold has one row per key, so each side gives a group one row at most.
    both = gold(bronze, "old").unionByName(gold(delivered, "new")).groupBy(*GOLD_KEYS).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    same = F.col("old.transaction_count").eqNullSafe(F.col("new.transaction_count")) & F.col("old.cents").eqNullSafe(
        F.col("new.cents")
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~same).select(
        *GOLD_KEYS,
        change.alias("change"),
        F.col("old.transaction_count").alias("old_count"),
        F.col("old.total_amount").alias("old_amount"),
        F.col("new.transaction_count").alias("new_count"),
        F.col("new.total_amount").alias("new_amount"),
    )


def merge_duplicate_customers(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Make one customer of all ids linked by shared national ids; returns the stored gold.

    The smallest id of a group stays.  Its record is the group's fullest one, and all accounts
    move to it.  Silver and gold are rebuilt.

    Accounts change first, as the customers tell which ids belong together: after a stop, the
    same call finishes the job, and a repeated one changes nothing.
    """
    ensure_checkpoint_dir(spark)
    customers, accounts, _ = _bronze(spark, wh)
    holders = customers.withColumnRenamed("customer_id", "holder_id")
    groups = linked_customer_groups(holders).select(F.col("holder_id").alias("customer_id"), "group_id").checkpoint()
    moved = accounts.join(groups, "customer_id", "left").withColumn("customer_id", F.coalesce("group_id", "customer_id"))
    safe_overwrite(spark, wh.table("bronze", "accounts"), moved.select(accounts.columns))

    def nulls_last(column: str) -> list[Column]:
        return [F.col(column).isNull().alias(f"no_{column}"), F.col(column)]

    values = customers.columns[1:]
    missing = sum((F.col(value).isNull().cast("int") for value in values), F.lit(0))
    order = ["last_name", "first_name", "national_id", "birth_date", "city"]
    fullest = F.struct(missing.alias("missing"), "customer_id", *(c for name in order for c in nulls_last(name)))
    merged = customers.join(groups, "customer_id").groupBy("group_id").agg(F.min(fullest).alias("record"))
    merged = merged.select("group_id", *(F.col(f"record.{value}") for value in values))
    safe_overwrite(spark, wh.table("bronze", "customers"), customers.where("customer_id IS NULL").union(merged))
    return rebuild_from_bronze(spark, wh)


def stored_dashboard(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The dashboard's counters and charts from the stored gold table alone."""
    return dashboard(spark.table(wh.table("gold", "customer_summary")))


def erase_customers(spark: SparkSession, wh: Warehouse, requested: DataFrame) -> DataFrame:
    """Remove the customers in ``requested`` (``customer_id``) from all five stored tables.

    With them go their accounts, and the transactions of accounts that no remaining
    customer shares.  Returns ``layer, table_name, rows_before, rows_after``.

    Bronze accounts and customers come last, as they tell what belongs to whom: after a
    stop, the same call finishes the job.  No earlier version of a table keeps erased rows, so
    refreshes before it can't be undone any more.
    """
    ensure_checkpoint_dir(spark)
    # The requests may come from the very tables that are about to change.
    ids = requested.select("customer_id").dropna().distinct().checkpoint()
    accounts = spark.table(wh.table("bronze", "accounts"))
    shared = accounts.join(ids, "customer_id", "left_anti").select("account_id")
    orphaned = accounts.join(ids, "customer_id", "left_semi").select("account_id").dropna().distinct()
    orphaned = orphaned.join(shared, "account_id", "left_anti").checkpoint()
    ids, orphaned = broadcast_if_few(ids), broadcast_if_few(orphaned)
    before = layer_state(spark, wh)
    drop_kept_tables(spark, wh)
    for layer, name, gone in (
        ("gold", "customer_summary", ids),
        ("silver", "transactions", ids),
        ("bronze", "transactions", orphaned),
        ("bronze", "accounts", ids),
        ("bronze", "customers", ids),
    ):
        table = wh.table(layer, name)
        drop_other_versions(spark, table)
        rows, key = spark.table(table), gone.columns[0]
        if not rows.join(gone, key, "left_semi").isEmpty():
            safe_overwrite(spark, table, rows.join(gone, key, "left_anti").select(rows.columns))
    after = layer_state(spark, wh).select("layer", "table_name", F.col("row_count").alias("rows_after"))
    return before.join(after, ["layer", "table_name"]).select(
        "layer", "table_name", F.col("row_count").alias("rows_before"), "rows_after"
    )


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_refresh(spark, fresh_warehouse(spark, "refresh"), tables.landing_lines(spark, data_dir))


def delivery_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the delivered lines would change in gold over the latest version of each movement."""
    return preview_delivery(*_delivered_tables(spark, data_dir), tables.landing_lines(spark, data_dir))


def _delivered_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The given customers, accounts and latest movements under the names of the bronze tables."""
    movements = dedupe_movements(tables.movements(spark, data_dir)).select(tables.MOVEMENT_COLUMNS[:5])
    return (
        tables.holders(spark, data_dir).select(tables.HOLDER_COLUMNS).toDF(*BRONZE_CUSTOMERS.names),
        tables.accounts(spark, data_dir).select(tables.ACCOUNT_COLUMNS).toDF(*BRONZE_ACCOUNTS.names),
        movements.toDF(*BRONZE_TRANSACTIONS.names),
    )


def apply_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the given customers, accounts and latest movements, then apply the delivered lines to them."""
    wh = fresh_warehouse(spark, "delivery")
    create_layers(spark, wh)
    for (_, name), rows in zip(BRONZE_KINDS, _delivered_tables(spark, data_dir)):
        safe_overwrite(spark, wh.table("bronze", name), rows)
    return apply_delivery(spark, wh, tables.landing_lines(spark, data_dir))


def silver_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the delivered tables and store it in the silver layer."""
    wh = fresh_warehouse(spark, "silver")
    create_layers(spark, wh)
    return refresh_silver(
        spark, wh, tables.movements(spark, data_dir), tables.accounts(spark, data_dir), tables.holders(spark, data_dir)
    )


def gold_customer_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold (movements aggregated per account before the owner join) and store it."""
    wh = fresh_warehouse(spark, "gold")
    create_layers(spark, wh)
    gold = customer_summary_from_sources(
        tables.movements(spark, data_dir), tables.accounts(spark, data_dir), tables.holders(spark, data_dir)
    )
    return refresh_gold(spark, wh, gold)


def write_silver_by_month(spark: SparkSession, silver: DataFrame, path: str, staging_root: str) -> DataFrame:
    """Store silver partitioned by ``yyyy-MM`` month, replacing only months present.

    Returns the stored rows read back (ten silver columns plus ``month``).
    """
    rows = silver.select(*SILVER_COLUMNS, month_key("transaction_date").alias("month"))
    replace_partitions(spark, rows, path, ["month"], staging_root)
    schema = T.StructType([*SILVER_TRANSACTIONS.fields, T.StructField("month", T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*SILVER_COLUMNS, "month")


def silver_partitioned_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "silver-by-month")
    silver = silver_transactions(
        tables.movements(spark, data_dir), tables.accounts(spark, data_dir), tables.holders(spark, data_dir)
    )
    return write_silver_by_month(spark, silver, f"{run}/silver_by_month", f"{run}/staging")


# -- merges ------------------------------------------------------------------


def landing_transaction_updates(lines: DataFrame) -> DataFrame:
    """Valid delivered transaction lines, the last delivery per id winning."""
    ok = landing.accepted_lines(lines)
    parsed = landing.ingest_transactions(ok)
    return changes.latest_delivered_lines(parsed)


def earlier_versions(table: BucketedTable, source: DataFrame, *columns: str) -> DataFrame:
    """Partition, id and ``columns`` of the stored movements whose ids are in ``source``, kept beyond a merge."""
    ensure_checkpoint_dir(table.spark)
    return table.locate(source.select("movement_id"), "movement_id", *columns).checkpoint(eager=True)


def merge_into_movements(
    spark: SparkSession, table: BucketedTable, source: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Upsert ``source`` into the stored movements, rewriting only touched partitions.

    Touched are the partitions the source rows belong to and those holding
    earlier versions of their ids (``earlier``, see :func:`earlier_versions`).  Returns the merged table read back.

    Only ids are compared across partitions.  Whole rows are shuffled once, to the partition they are stored in.
    """
    earlier = earlier_versions(table, source) if earlier is None else earlier
    src = source.withColumn("_bucket", table.bucket_of())
    replaced = earlier.select("_bucket", "movement_id")
    touched = src.select("_bucket").unionByName(replaced.select("_bucket"))
    table.put_gathered(changes.merge_transactions(table.rows_in_buckets(touched), src, replaced))
    return table.read()


def stored_movements(spark: SparkSession, path: str, movements: DataFrame) -> BucketedTable:
    """Store de-duplicated movements as the merge target (origin ``movements``).

    The table is laid out by transaction month, so merging recent
    deliveries rewrites recent months only.
    """
    t = BucketedTable(spark, path, ["movement_id"], layout=month_layout("transaction_date", "movement_id"))
    deduped = dedupe_movements(movements).select(
        *changes.MERGED_COLUMNS[:-1], F.lit("movements").alias("origin")
    )
    t.write_all(deduped)
    return t


def merge_landing_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "merge")
    target = stored_movements(spark, f"{run}/movements", tables.movements(spark, data_dir))
    source = landing_transaction_updates(tables.landing_lines(spark, data_dir))
    return merge_into_movements(spark, target, source)


def refresh_gold_incrementally(
    spark: SparkSession,
    gold: BucketedTable,
    movements_after: DataFrame,
    accounts: DataFrame,
    holders: DataFrame,
    changed_accounts: DataFrame,
) -> DataFrame:
    """Rewrite the gold rows of customers owning a changed account.

    Only those customers are recomputed (from all of their accounts), and
    only the buckets holding them are rewritten; other rows stay as stored.
    The result equals a full rebuild over ``movements_after``.
    """
    ensure_checkpoint_dir(spark)
    owners = account_owners(accounts, holders)
    # Every step below needs these ids.
    affected = (
        owners.join(changed_accounts.select("account_id").distinct(), "account_id", "left_semi")
        .select("customer_id")
        .distinct()
        .checkpoint(eager=True)
    )
    their_accounts = owners.join(affected, "customer_id", "left_semi")
    # Only movements of the affected customers' accounts are aggregated.
    relevant = movements_after.join(their_accounts.select("account_id").distinct(), "account_id", "left_semi")
    fresh = summarize_activity(account_activity(relevant).join(their_accounts, "account_id"))
    touched = affected.select(gold.bucket_of().alias("_bucket")).distinct()
    kept = gold.rows_in_buckets(touched).join(affected, "customer_id", "left_anti")
    new_rows = kept.unionByName(fresh.withColumn("_bucket", gold.bucket_of()))
    gold.replace_buckets(new_rows, touched)
    return gold.read()


def incremental_gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold kept current after merging delivered transaction lines.

    Gold is first built over the de-duplicated movements; the delivered lines
    are merged into the stored movements, and only customers whose accounts
    gained or lost a movement are recomputed.
    """
    run = new_run_dir(spark, "incremental-gold")
    accounts = tables.accounts(spark, data_dir)
    holders = tables.holders(spark, data_dir)
    target = stored_movements(spark, f"{run}/movements", tables.movements(spark, data_dir))
    gold = BucketedTable(spark, f"{run}/gold", ["customer_id"])
    before = target.read()
    gold.write_all(customer_summary_from_sources(before, accounts, holders))

    # The lines are parsed once for all steps of the merge.
    ensure_checkpoint_dir(spark)
    source = landing_transaction_updates(tables.landing_lines(spark, data_dir)).checkpoint(eager=True)
    # The accounts that lose a movement are known only before the merge.
    earlier = earlier_versions(target, source, "account_id")
    changed = earlier.select("account_id").unionByName(source.select("account_id"))
    changed = changed.where(F.col("account_id").isNotNull()).distinct().checkpoint(eager=True)
    after = merge_into_movements(spark, target, source, earlier)
    return refresh_gold_incrementally(spark, gold, after, accounts, holders, changed).select(*GOLD_COLUMNS)


# -- customer change feed ------------------------------------------------------------


def upsert_holders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a stored customer table (idempotent)."""
    updates = tables.holder_updates(spark, data_dir)
    store = CustomerStore(spark, new_run_dir(spark, "holders"), tables.holders(spark, data_dir), updates.schema)
    store.apply(updates)
    return store.read()


def holder_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's versions to a stored history table, closing old ones."""
    updates = tables.holder_updates(spark, data_dir)
    store = HistoryStore(spark, new_run_dir(spark, "holder-history"), updates.select(*EVENT_COLUMNS).schema)
    store.apply(updates)
    return store.read()


def holders_as_of(spark: SparkSession, data_dir: str, instant=HOLDERS_AS_OF) -> DataFrame:
    return changes.holders_as_of(tables.holder_updates(spark, data_dir), instant)
