"""Structured Streaming versions of the ingest, summary and audit jobs.

Every stream uses ``foreachBatch`` with a checkpoint location, and each
micro-batch is merged into stored tables by an *idempotent* rule:

* movements keep the greatest delivered version per id (a struct maximum),
* customer events keep the greatest ``change_seq`` per holder,
* landing lines are keyed by (file, line), permission statements by ``seq``.

A batch replayed after a failure or restart therefore leaves the tables as
they were, and the final tables do not depend on how the stream was cut into
batches.  Only the hash buckets a batch touches are rewritten
(:class:`~ledgerline.plans.buckets.BucketedTable`), so a small batch costs
little however large the tables grow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import tables
from ledgerline.functions import money
from ledgerline.functions.text import city_key
from ledgerline.operators.gold import GOLD_COLUMNS
from ledgerline.operators.movements import latest_version, utc_day
from ledgerline.operators.silver import account_activity, account_owners, clean_movements
from ledgerline.plans.buckets import BucketedTable, month_layout
from ledgerline.plans.layers import GOLD_CUSTOMER_SUMMARY, stored_once
from ledgerline.plans.refresh import refresh_gold_incrementally
from ledgerline.plans.stores import EVENT_COLUMNS, CustomerStore, GrantStateStore
from ledgerline.session import ensure_checkpoint_dir, new_run_dir
from ledgerline.sources import landing
from ledgerline.tables import MOVEMENT_COLUMNS


def stream_files(spark: SparkSession, pattern: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files matching ``pattern`` (folder or glob).

    A batch takes all files there are, unless ``max_files_per_trigger`` limits it.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the delivered files of one input table (``<name>*.parquet``)."""
    schema = tables.read_table(spark, data_dir, name).schema
    return stream_files(spark, f"{data_dir.rstrip('/')}/{name}*.parquet", schema)


def run_to_completion(stream: DataFrame, batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, checkpointing progress, then stop.

    Restarting with the same checkpoint resumes after the last committed
    batch; a batch that was running when the job stopped is replayed.
    """
    query = (
        stream.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def batch_name(df: DataFrame, epoch: int) -> str | None:
    """The same in every run of a batch, and never that of another stream's batch."""
    query = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query}-{epoch}" if query else None


# -- movements -------------------------------------------------------------


def _empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def movement_store(spark: SparkSession, path: str, schema: T.StructType) -> BucketedTable:
    """De-duplicated movements laid out by transaction month (see ``month_layout``)."""
    return BucketedTable(
        spark, path, ["movement_id"], schema=schema, layout=month_layout("transaction_date", "movement_id")
    )


def upsert_movements(table: BucketedTable, batch: DataFrame, changes_path: str | None = None) -> DataFrame:
    """Merge a batch into the de-duplicated movements; returns the accounts it may have changed.

    These account ids, which lost or gained movements, are stored before the
    merge rewrites the buckets.  With ``changes_path`` they outlive a restart:
    once the merge has happened, a replay could no longer tell which account a
    corrected movement was taken from.

    Buckets and accounts of every delivered version count as touched.  This takes no shuffle of whole
    rows, so these move only twice: to find the latest version of each id, and to be stored.

    The first batch has no stored rows to look up or to lose, so it is written straight to its place.  Should
    that stop half way, a replay merges the batch with what it has stored.
    """
    incoming = batch.select(*MOVEMENT_COLUMNS).where(F.col("movement_id").isNotNull())
    changed_accounts, versions, first = incoming.select("account_id"), incoming, table.is_unused()
    if not first:
        earlier = table.locate(incoming.select("movement_id"), "account_id").checkpoint(eager=True)
        touched = (
            incoming.select(table.bucket_of().alias("_bucket"))
            .unionByName(earlier.select("_bucket"))
            .distinct()
            .checkpoint(eager=True)
        )
        changed_accounts = earlier.select("account_id").unionByName(changed_accounts)
        versions = table.rows_in_buckets(touched).select(*MOVEMENT_COLUMNS).unionByName(incoming)
    changed_accounts = changed_accounts.where(F.col("account_id").isNotNull()).distinct()
    changed_accounts = (
        stored_once(changed_accounts, changes_path)[0] if changes_path else changed_accounts.checkpoint(eager=True)
    )
    merged = latest_version(versions).select(*MOVEMENT_COLUMNS)
    if first:
        table.write_all(merged)
    else:
        table.replace_buckets(merged.withColumn("_bucket", table.bucket_of()), touched)
    return changed_accounts


def ingest_movements_stream(
    spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str
) -> DataFrame:
    """Keep a de-duplicated movements table current from a movement stream."""
    ensure_checkpoint_dir(spark)
    table = movement_store(spark, table_path, stream.select(*MOVEMENT_COLUMNS).schema)
    if not table.exists():
        table.write_all(_empty_like(spark, stream.select(*MOVEMENT_COLUMNS).schema))

    def batch(df: DataFrame, epoch: int) -> None:
        table.batch = batch_name(df, epoch)
        upsert_movements(table, df)

    run_to_completion(stream, batch, checkpoint)
    return table.read()


def stream_ingest_movements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-movements")
    return ingest_movements_stream(
        spark, table_stream(spark, data_dir, "movements"), f"{run}/movements", f"{run}/checkpoint"
    )


def customer_summary_stream(
    spark: SparkSession,
    stream: DataFrame,
    accounts: DataFrame,
    holders: DataFrame,
    root: str,
) -> DataFrame:
    """Keep gold current from a movement stream (corrections replace amounts).

    Each batch is merged into the de-duplicated movements, then only the
    customers owning an account whose movements changed are recomputed.
    """
    ensure_checkpoint_dir(spark)
    moves = movement_store(spark, f"{root}/movements", stream.select(*MOVEMENT_COLUMNS).schema)
    gold = BucketedTable(spark, f"{root}/gold", ["customer_id"], schema=GOLD_CUSTOMER_SUMMARY)
    if not moves.exists():
        moves.write_all(_empty_like(spark, stream.select(*MOVEMENT_COLUMNS).schema))
    if not gold.exists():
        gold.write_all(_empty_like(spark, GOLD_CUSTOMER_SUMMARY))

    def batch(df: DataFrame, epoch: int) -> None:
        moves.batch = gold.batch = batch_name(df, epoch)
        changed = upsert_movements(moves, df, f"{root}/changed-accounts/{epoch}")
        refresh_gold_incrementally(spark, gold, moves.read(), accounts, holders, changed)

    run_to_completion(stream, batch, f"{root}/checkpoint")
    return gold.read().select(*GOLD_COLUMNS)


def stream_customer_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-gold")
    return customer_summary_stream(
        spark,
        table_stream(spark, data_dir, "movements"),
        tables.accounts(spark, data_dir),
        tables.holders(spark, data_dir),
        run,
    )


def daily_city_amounts_stream(
    spark: SparkSession,
    stream: DataFrame,
    accounts: DataFrame,
    holders: DataFrame,
    root: str,
    close_after_days: int = 7,
) -> DataFrame:
    """Daily on-time amount per folded city; late rows go to a side table.

    A row is late when it arrives at or after midnight UTC
    ``close_after_days + 1`` days after its transaction date; such rows and
    rows without a date are written to ``<root>/late``.  Each micro-batch
    writes, under its own epoch folder (so a replayed batch overwrites its
    own output):

    * its partial counts and exact amount-sum parts per (day, city);
    * the latest arrival it saw (the stream's clock);
    * the days that closed during it - whose deadline lies after the
      previous clock and not after the new one - with their final totals
      (``<root>/closed``, read by :func:`closed_daily_city_amounts`).

    Movements arrive in arrival order, so every on-time row of a day is in
    by the time the day closes.  The returned result sums all partials,
    whatever the batch sizes.
    """
    owners = account_owners(accounts, holders)
    days_open = close_after_days + 1
    deadline_day = F.unix_date("transaction_date") + days_open

    def batch(df: DataFrame, epoch: int) -> None:
        late = F.col("transaction_date").isNull() | (utc_day("arrived_at") >= deadline_day)
        clean_movements(df).where(late).join(owners, "account_id").write.mode("overwrite").parquet(
            f"{root}/late/epoch={epoch}"
        )
        # Summed per account first, so that a busy account is a few rows in the join.
        partial = (
            account_activity(df.where(~late), ["transaction_date"])
            .join(owners, "account_id")
            .groupBy("transaction_date", city_key("city").alias("city_key"))
            .agg(F.sum("rows").alias("transactions"), *[F.sum(f"amt_{part}").alias(f"amt_{part}") for part in money.PARTS])
        )
        partial.write.mode("overwrite").parquet(f"{root}/partials/epoch={epoch}")
        clocks = spark.read.parquet(f"{root}/clock") if epoch > 0 else None
        before = (
            clocks.where(F.col("epoch") < epoch).select(F.max("clock")).first()[0]
            if clocks is not None
            else None
        )
        df.agg(F.max("arrived_at").alias("clock")).write.mode("overwrite").parquet(
            f"{root}/clock/epoch={epoch}"
        )
        now = spark.read.parquet(f"{root}/clock").where(F.col("epoch") <= epoch).select(
            F.max("clock")
        ).first()[0]
        if now is None:
            return
        closes = deadline_day <= utc_day(F.lit(now))
        if before is not None:
            closes = closes & (deadline_day > utc_day(F.lit(before)))
        settled = _sum_partials(
            spark.read.parquet(f"{root}/partials").where(F.col("epoch") <= epoch).where(closes)
        )
        settled.write.mode("overwrite").parquet(f"{root}/closed/epoch={epoch}")

    run_to_completion(stream, batch, f"{root}/checkpoint")
    return daily_city_amounts(spark, root)


def _sum_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("transaction_date", "city_key").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        money.total_of_parts("amt").alias("total_amount"),
    )


def daily_city_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Per (day, city): all on-time rows seen so far, closed or not."""
    return _sum_partials(spark.read.parquet(f"{root}/partials"))


def closed_daily_city_amounts(spark: SparkSession, root: str) -> DataFrame:
    """The days emitted as closed so far, with their final totals."""
    return spark.read.parquet(f"{root}/closed").drop("epoch")


def add_late_movements(spark: SparkSession, root: str) -> DataFrame:
    """Add the rows that the daily stream set aside to the days they belong to.

    Each batch's late rows are summed into partial results of their own, next to the on-time ones.
    They replace those of an earlier run, so a repeated or stopped run neither loses nor
    doubles rows, and rows set aside since then come in.  Rows without a date belong to no day.
    Returns :func:`complete_daily_city_amounts`.
    """
    late = spark.read.parquet(f"{root}/late").where(F.col("transaction_date").isNotNull())
    partial = late.groupBy("epoch", "transaction_date", city_key("city").alias("city_key")).agg(
        F.count(F.lit(1)).alias("transactions"), *money.sum_parts("amount", "amt")
    )
    partial.write.mode("overwrite").parquet(f"{root}/late_partials")
    return complete_daily_city_amounts(spark, root)


def complete_daily_city_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Per (day, city): on-time rows and the late rows added so far, with the number of late ones."""
    on_time = spark.read.parquet(f"{root}/partials").withColumn("late", F.lit(0))
    late = spark.read.parquet(f"{root}/late_partials").withColumn("late", F.col("transactions"))
    return on_time.unionByName(late).groupBy("transaction_date", "city_key").agg(
        F.sum("transactions").alias("transactions"),
        money.total_of_parts("amt").alias("total_amount"),
        F.sum("late").alias("late_transactions"),
    )


def reprocess_late_movements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily city stream, then add what it set aside."""
    run = new_run_dir(spark, "stream-late-rows")
    daily_city_amounts_stream(
        spark,
        table_stream(spark, data_dir, "movements"),
        tables.accounts(spark, data_dir),
        tables.holders(spark, data_dir),
        run,
    )
    return add_late_movements(spark, run)


def stream_daily_city_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-daily-city")
    return daily_city_amounts_stream(
        spark,
        table_stream(spark, data_dir, "movements"),
        tables.accounts(spark, data_dir),
        tables.holders(spark, data_dir),
        run,
    )


def closed_daily_city_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily city stream and return the days it emitted as closed."""
    run = new_run_dir(spark, "stream-closed-days")
    daily_city_amounts_stream(
        spark,
        table_stream(spark, data_dir, "movements"),
        tables.accounts(spark, data_dir),
        tables.holders(spark, data_dir),
        run,
    )
    return closed_daily_city_amounts(spark, run)


# -- landing files ------------------------------------------------------------


def landing_files_stream(spark: SparkSession, stream: DataFrame, root: str) -> dict[str, BucketedTable]:
    """Parse landing lines as they arrive into three bronze tables and a quarantine.

    Rows are keyed by (file, line): a file delivered again, or a batch
    replayed after a restart, rewrites the same rows instead of appending.
    """
    ensure_checkpoint_dir(spark)
    def parsed(lines: DataFrame) -> dict[str, DataFrame]:
        out = {k.name: landing.parse_kind(lines, k) for k in landing.KINDS}
        out["quarantine"] = landing.quarantine_bad_lines(lines)
        return out

    empty = parsed(_empty_like(spark, stream.schema))
    outputs = {
        name: BucketedTable(spark, f"{root}/{name}", ["file_name"], schema=df.schema)
        for name, df in empty.items()
    }
    for name, df in empty.items():
        if not outputs[name].exists():
            outputs[name].write_all(df)

    def batch(df: DataFrame, epoch: int) -> None:
        lines = df.dropDuplicates(["file_name", "line_no"]).checkpoint(eager=True)
        for name, rows in parsed(lines).items():
            t = outputs[name]
            t.batch = batch_name(df, epoch)
            rows = rows.withColumn("_bucket", t.bucket_of())
            touched = rows.select("_bucket").distinct()
            current = t.rows_in_buckets(touched)
            merged = current.unionByName(rows).dropDuplicates(["file_name", "line_no"])
            t.replace_buckets(merged, touched)

    run_to_completion(stream, batch, f"{root}/checkpoint")
    return outputs


def stream_landing_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-landing")
    outputs = landing_files_stream(spark, table_stream(spark, data_dir, "landing_lines"), run)
    return outputs["transactions"].read()


# -- customer change feed ----------------------------------------------------------


def holder_changes_stream(spark: SparkSession, stream: DataFrame, holders: DataFrame, root: str) -> DataFrame:
    """Apply a customer change stream; an older event never overwrites a newer one.

    Each micro-batch is merged into a :class:`~ledgerline.plans.stores.CustomerStore`
    starting from ``holders``; only the buckets of holders a batch names are
    rewritten.
    """
    store = CustomerStore(spark, root, holders, stream.select(*EVENT_COLUMNS).schema)

    def batch(df: DataFrame, epoch: int) -> None:
        store.apply(df, batch_name(df, epoch))

    run_to_completion(stream, batch, f"{root}/checkpoint")
    return store.read()


def stream_holder_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-holders")
    return holder_changes_stream(
        spark, table_stream(spark, data_dir, "holder_updates"), tables.holders(spark, data_dir), run
    )


# -- permission statements --------------------------------------------------------


def grant_state_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Maintain the current grants as permission statements arrive in ``seq`` order.

    The stream keeps only the latest action per grant (with its last revoke
    and the start of the current holding) in a
    :class:`~ledgerline.plans.stores.GrantStateStore`.
    """
    store = GrantStateStore(spark, root)

    def batch(df: DataFrame, epoch: int) -> None:
        store.apply(df, batch_name(df, epoch))

    run_to_completion(stream, batch, f"{root}/checkpoint")
    return store.current()


def stream_grant_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-grants")
    return grant_state_stream(spark, table_stream(spark, data_dir, "grant_log"), run)


__all__ = [
    "stream_ingest_movements_job",
    "stream_customer_summary_job",
    "stream_daily_city_amounts_job",
    "stream_landing_files_job",
    "stream_holder_changes_job",
    "stream_grant_state_job",
]
