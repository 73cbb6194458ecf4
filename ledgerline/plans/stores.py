"""Stored tables that absorb change feeds in place, batch after batch.

Each store keeps its state in :class:`~ledgerline.plans.buckets.BucketedTable`
tables and applies a batch by rewriting only the hash buckets the batch
touches.  The same ``apply`` serves a one-off batch job and every micro-batch
of a stream, and applying a batch twice leaves the store unchanged.  Name the batch if
it is applied again after a failure (see :func:`~ledgerline.plans.layers.replace_partitions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import normalized_action
from ledgerline.operators import audit, changes
from ledgerline.plans.buckets import BucketedTable
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.tables import HOLDER_COLUMNS

EVENT_COLUMNS = ["holder_id", "change_seq", "op", "changed_at", *changes.HOLDER_VALUES]


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class CustomerStore:
    """The customer table kept current from the change feed.

    Alongside the customers it stores the latest applied event per holder,
    so an event older than the applied one never overwrites it, whatever
    order events arrive in.  ``base`` is the starting customer table
    (distinct rows with a key are kept).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: DataFrame,
        event_schema: T.StructType,
        buckets: int = 64,
    ):
        self.spark = spark
        self.base = base.where(F.col("holder_id").isNotNull()).select(*HOLDER_COLUMNS).distinct()
        self.events = BucketedTable(spark, f"{root}/events", ["holder_id"], buckets, schema=event_schema)
        customer_schema = self.base.withColumn("origin", F.lit("base")).schema
        self.customers = BucketedTable(
            spark, f"{root}/customers", ["holder_id"], buckets, schema=customer_schema
        )
        ensure_checkpoint_dir(spark)
        if not self.events.exists():
            self.events.write_all(_empty(spark, event_schema))
        if not self.customers.exists():
            self.customers.write_all(self.base.withColumn("origin", F.lit("base")))

    def apply(self, updates: DataFrame, batch: str | None = None) -> None:
        self.events.batch = self.customers.batch = batch
        incoming = changes.latest_events(updates.select(*EVENT_COLUMNS))
        incoming = incoming.withColumn("_bucket", self.events.bucket_of())
        touched = incoming.select("_bucket").distinct().checkpoint(eager=True)
        applied = self.events.rows_in_buckets(touched).drop("_bucket")
        latest = changes.latest_events(applied.unionByName(incoming.drop("_bucket"))).checkpoint(eager=True)
        self.events.replace_buckets(latest.withColumn("_bucket", self.events.bucket_of()), touched)
        in_buckets = self.base.join(touched, self.events.bucket_of() == touched["_bucket"], "left_semi")
        rebuilt = changes.apply_holder_events(in_buckets, latest)
        self.customers.replace_buckets(rebuilt.withColumn("_bucket", self.customers.bucket_of()), touched)

    def read(self) -> DataFrame:
        return self.customers.read().select(*HOLDER_COLUMNS, "origin")


class HistoryStore:
    """Customer version history: new versions appended, open ones closed.

    Every distinct event is kept (per holder bucket); a batch recomputes the
    versions of the holders in the buckets it touches, which closes a
    version when a later update or delete arrives - also when events come
    out of order.
    """

    def __init__(self, spark: SparkSession, root: str, event_schema: T.StructType, buckets: int = 64):
        self.spark = spark
        self.events = BucketedTable(spark, f"{root}/events", ["holder_id"], buckets, schema=event_schema)
        history_schema = changes.holder_history(_empty(spark, event_schema)).schema
        self.history = BucketedTable(
            spark, f"{root}/history", ["holder_id"], buckets, schema=history_schema
        )
        ensure_checkpoint_dir(spark)
        if not self.events.exists():
            self.events.write_all(_empty(spark, event_schema))
        if not self.history.exists():
            self.history.write_all(_empty(spark, history_schema))

    def apply(self, updates: DataFrame, batch: str | None = None) -> None:
        self.events.batch = self.history.batch = batch
        incoming = updates.select(*EVENT_COLUMNS).where(F.col("holder_id").isNotNull())
        incoming = incoming.withColumn("_bucket", self.events.bucket_of())
        touched = incoming.select("_bucket").distinct().checkpoint(eager=True)
        events = (
            self.events.rows_in_buckets(touched).unionByName(incoming).distinct().checkpoint(eager=True)
        )
        self.events.replace_buckets(events, touched)
        versions = changes.holder_history(events.drop("_bucket"))
        self.history.replace_buckets(versions.withColumn("_bucket", self.history.bucket_of()), touched)

    def read(self) -> DataFrame:
        return self.history.read()


GRANT_STATE_COLUMNS = [
    *audit.GRANT_KEY,
    "last_seq",
    "last_action",
    "last_revoke",
    "granted_seq",
    "granted_at",
]


class GrantStateStore:
    """The latest action per grant, kept from permission statements in ``seq`` order.

    Per grant it stores the last statement (seq and verb), the last revoke and
    the start of the current holding.  A batch's statements at or below a
    grant's stored ``last_seq`` were applied already and are skipped, so a
    replayed batch changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        schema = T.StructType(
            [T.StructField(c, T.StringType()) for c in audit.GRANT_KEY]
            + [
                T.StructField("last_seq", T.LongType()),
                T.StructField("last_action", T.StringType()),
                T.StructField("last_revoke", T.LongType()),
                T.StructField("granted_seq", T.LongType()),
                T.StructField("granted_at", T.TimestampType()),
            ]
        )
        self.state = BucketedTable(spark, f"{root}/grant_state", audit.GRANT_KEY, buckets, schema=schema)
        ensure_checkpoint_dir(spark)
        if not self.state.exists():
            self.state.write_all(_empty(spark, schema))

    def apply(self, statements: DataFrame, batch: str | None = None) -> None:
        self.state.batch = batch
        key = audit.GRANT_KEY
        st = statements.select(
            "seq", normalized_action("action").alias("action"), *key, "logged_at"
        ).withColumn("_bucket", self.state.bucket_of())
        touched = st.select("_bucket").distinct().checkpoint(eager=True)
        stored = self.state.rows_in_buckets(touched).checkpoint(eager=True)
        fresh = (
            st.join(stored.select(*key, "last_seq"), key, "left")
            .where(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
            .drop("last_seq", "_bucket")
        )
        batch_state = fresh.groupBy(*key).agg(
            F.max("seq").alias("b_last_seq"),
            F.max_by("action", "seq").alias("b_last_action"),
            F.max(F.when(F.col("action") == "REVOKE", F.col("seq"))).alias("b_last_revoke"),
        )
        first_grant = (
            fresh.join(batch_state.select(*key, "b_last_revoke"), key)
            .where(
                (F.col("action") == "GRANT")
                & (F.col("b_last_revoke").isNull() | (F.col("seq") > F.col("b_last_revoke")))
            )
            .groupBy(*key)
            .agg(F.min(F.struct("seq", "logged_at")).alias("b_first"))
        )
        batch_state = batch_state.join(first_grant, key, "left")
        merged = stored.drop("_bucket").join(batch_state, key, "full")
        has_batch = F.col("b_last_seq").isNotNull()
        keeps_holding = F.col("b_last_revoke").isNull() & (F.col("last_action") == "GRANT")
        new_granted = F.when(keeps_holding, F.struct(F.col("granted_seq").alias("seq"), F.col("granted_at").alias("logged_at"))).otherwise(F.col("b_first"))
        out = merged.select(
            *key,
            F.when(has_batch, F.col("b_last_seq")).otherwise(F.col("last_seq")).alias("last_seq"),
            F.when(has_batch, F.col("b_last_action")).otherwise(F.col("last_action")).alias("last_action"),
            F.coalesce("b_last_revoke", "last_revoke").alias("last_revoke"),
            F.when(has_batch, new_granted.seq).otherwise(F.col("granted_seq")).alias("granted_seq"),
            F.when(has_batch, new_granted.logged_at).otherwise(F.col("granted_at")).alias("granted_at"),
        )
        self.state.replace_buckets(out.withColumn("_bucket", self.state.bucket_of()), touched)

    def current(self) -> DataFrame:
        """Grants whose latest statement is a GRANT."""
        return (
            self.state.read()
            .where(F.col("last_action") == "GRANT")
            .select(*audit.GRANT_KEY, "granted_seq", "granted_at")
        )
