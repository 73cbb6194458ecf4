"""Applying change feeds: customer upserts and history, transaction merges.

Every merge here picks, per key, the greatest version by a total order
(``change_seq`` for customer events, delivery position for transaction
lines).  Taking a maximum is associative and commutative, so applying a feed
twice, in pieces, or out of order gives the same table - the property the
streaming jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.movements import dedupe_movements
from ledgerline.operators.neighbours import with_neighbour
from ledgerline.tables import HOLDER_COLUMNS

HOLDER_VALUES = HOLDER_COLUMNS[1:]


def latest_events(updates: DataFrame) -> DataFrame:
    """Per holder, the event with the greatest ``change_seq`` (arrival order ignored)."""
    latest = updates.where(F.col("holder_id").isNotNull()).groupBy("holder_id").agg(
        F.max(F.struct("change_seq", "op", "changed_at", *HOLDER_VALUES)).alias("_e")
    )
    return latest.select(
        "holder_id",
        *[F.col(f"_e.{c}").alias(c) for c in ["change_seq", "op", "changed_at", *HOLDER_VALUES]],
    )


def apply_holder_events(base: DataFrame, latest: DataFrame) -> DataFrame:
    """Customer table after the latest event per holder: ``U`` replaces, ``D`` removes.

    ``base`` rows are distinct holder rows with a key; holders without an
    event keep theirs (origin ``base``), holders only in the feed are added.
    """
    kept = base.join(latest.select("holder_id"), "holder_id", "left_anti").select(
        *HOLDER_COLUMNS, F.lit("base").alias("origin")
    )
    changed = latest.where(F.col("op") == "U").select(*HOLDER_COLUMNS, F.lit("change").alias("origin"))
    return kept.unionByName(changed)


def upsert_holders(holders: DataFrame, updates: DataFrame) -> DataFrame:
    base = holders.where(F.col("holder_id").isNotNull()).select(*HOLDER_COLUMNS).distinct()
    return apply_holder_events(base, latest_events(updates))


def holders_as_of(updates: DataFrame, instant) -> DataFrame:
    """Each holder's record at ``instant``: its latest event by then, if an update."""
    latest = latest_events(updates.where(F.col("changed_at") <= F.lit(instant)))
    return latest.where(F.col("op") == "U").select(*HOLDER_COLUMNS, "change_seq")


def holder_history(updates: DataFrame) -> DataFrame:
    """One version per update event, valid until the holder's next event.

    Exact repeats are dropped first; each event's successor is found over a
    range-partitioned sort, so even a holder with a huge number of events is
    spread over several tasks.
    """
    events = updates.where(F.col("holder_id").isNotNull()).distinct()
    events = with_neighbour(events, ["holder_id"], "change_seq", ["changed_at"], "next", "next_")
    versions = events.select(
        "holder_id",
        "change_seq",
        "op",
        *HOLDER_VALUES,
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
    )
    return versions.where(F.col("op") == "U").select(
        "holder_id",
        "change_seq",
        *HOLDER_VALUES,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


MERGED_COLUMNS = ["movement_id", "account_id", "transaction_date", "transaction_type", "amount", "origin"]


def latest_delivered_lines(transactions: DataFrame) -> DataFrame:
    """Per transaction id, the parsed line delivered last (greatest file, line)."""
    latest = transactions.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.max(
            F.struct("file_name", "line_no", "account_id", "transaction_date", "transaction_type", "amount")
        ).alias("_l")
    )
    return latest.select(
        F.col("transaction_id").alias("movement_id"),
        *[F.col(f"_l.{c}").alias(c) for c in ["account_id", "transaction_date", "transaction_type", "amount"]],
    )


def merge_transactions(target: DataFrame, source: DataFrame, replaced: DataFrame | None = None) -> DataFrame:
    """Upsert ``source`` (one row per id) into ``target`` by movement id.

    An id in the source takes the source's values (origin ``landing``); other
    ids keep the target's (origin ``movements``).  Applying the same source
    again changes nothing.

    For a target stored in partitions, ``replaced`` lists the partition and ``movement_id`` of its rows whose
    ids are in the source, and all three have the partition's column.  Rows are then shuffled once, by
    partition, and lie ready to be stored.  The result gets a column ``_live``: false marks the place that
    a movement has left for another partition.
    """
    cols = ["account_id", "transaction_date", "transaction_type", "amount"]
    by = ["movement_id"] if replaced is None else replaced.columns
    origin = F.col("origin") if "origin" in target.columns else F.lit("movements")
    rows = target.select(*by, *cols, origin.alias("origin"), F.lit(0).alias("_rank")).unionByName(
        source.select(*by, *cols, F.lit("landing").alias("origin"), F.lit(2).alias("_rank"))
    )
    if replaced is not None:
        left = replaced.withColumn("_rank", F.lit(1))
        rows = rows.unionByName(left, allowMissingColumns=True).repartition(*[c for c in by if c != "movement_id"])
    highest = F.max("_rank").over(Window.partitionBy(*by))
    merged = rows.withColumn("_highest", highest).where("_rank = _highest OR movement_id IS NULL")
    if replaced is None:
        return merged.select(*MERGED_COLUMNS)
    return merged.select(*MERGED_COLUMNS, (F.col("_rank") != 1).alias("_live"), *[c for c in by if c != "movement_id"])


def city_at_transaction(
    movements: DataFrame, accounts: DataFrame, holders: DataFrame, updates: DataFrame
) -> DataFrame:
    """Each movement with the city where its customer lived on that day.

    The latest change (greatest ``change_seq``) before the end of the day counts; a deleted
    customer has no city.  Before the first change it is the city in ``holders``, unless
    their rows disagree.  Movements and changes are first reduced to one row per customer
    and day.  The result is joined back by account and day, so a busy account is spread over
    many tasks.
    """
    m = dedupe_movements(movements).where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
    owners = accounts.select("account_id", "holder_id").dropna().distinct()
    account_days = m.select("account_id", F.col("transaction_date").alias("day")).distinct().join(owners, "account_id")

    changes_by_day = (
        updates.where(F.col("holder_id").isNotNull())
        .groupBy("holder_id", F.to_date("changed_at").alias("day"))
        .agg(F.max(F.struct("change_seq", "op", "city")).alias("change"))
    )
    days = account_days.select("holder_id", "day").distinct().join(changes_by_day, ["holder_id", "day"], "full")
    until = Window.partitionBy("holder_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    latest = days.select("holder_id", "day", F.max("change").over(until).alias("change"))

    delivered = holders.groupBy("holder_id").agg(F.min("city").alias("least"), F.max("city").alias("greatest"))
    delivered = delivered.select(
        "holder_id", F.when(F.col("least") == F.col("greatest"), F.col("least")).alias("delivered_city")
    )
    city = F.when(F.col("change").isNull(), F.col("delivered_city")).when(F.col("change.op") != "D", F.col("change.city"))
    lived = (
        account_days.join(latest, ["holder_id", "day"])
        .join(delivered, "holder_id", "left")
        .select(
            "account_id",
            F.col("day").alias("transaction_date"),
            "holder_id",
            city.alias("city"),
            F.col("change.change_seq").alias("change_seq"),
        )
    )
    return m.join(lived, ["account_id", "transaction_date"]).select(
        "movement_id", "holder_id", "transaction_date", "amount", "city", "change_seq"
    )
