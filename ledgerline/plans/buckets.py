"""Parquet tables that can rewrite a few hash buckets instead of the whole table.

Rows are partitioned by ``_bucket = pmod(xxhash64(key...), n)``.  An upsert
reads only the buckets its new rows fall into (partition pruning), merges them
and rewrites just those partitions with a dynamic partition overwrite.  Size
``n`` so a bucket stays around a few hundred MB: a batch touching k buckets
rewrites k buckets, so with uniformly spread keys a batch larger than ``n``
rows rewrites the whole table.  Each
rewritten bucket also gets one marker row (``_live = false``): a bucket whose
rows all disappeared is then still rewritten, and readers skip markers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans.layers import COMPRESSION, path_exists, replace_partitions


class BucketedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        buckets: int = 64,
        staging_root: str | None = None,
        schema: T.StructType | None = None,
        layout: Callable[[], Column] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.buckets = buckets
        self.staging_root = staging_root or f"{self.path}__staging"
        self.schema = schema
        self.layout = layout
        #: Name of the batch being applied, if it is applied again after a failure.
        self.batch: str | None = None

    def _stored_schema(self) -> T.StructType | None:
        if self.schema is None:
            return None
        return (
            T.StructType([f for f in self.schema.fields if f.name not in ("_bucket", "_live")])
            .add("_live", T.BooleanType())
            .add("_bucket", T.IntegerType())
        )

    def bucket_of(self, df: DataFrame | None = None) -> Column:
        """The partition of a row: the layout's, or a hash of the key."""
        if self.layout is not None:
            return self.layout().cast("int")
        cols = [F.col(k) for k in self.key]
        return F.pmod(F.xxhash64(*cols), F.lit(self.buckets)).cast("int")

    def locate(self, keys: DataFrame, *columns: str) -> DataFrame:
        """Partitions (``_bucket``) that hold live rows with the given keys, and ``columns`` of these rows.

        With the default hash layout partitions are computed from the keys alone.
        With a custom layout a row may sit anywhere, so the stored key
        column is searched; for a single numeric key the search is first
        narrowed to the keys' range, which lets Parquet skip row groups
        whose key range lies outside it.
        """
        if self.layout is None and not columns:
            return keys.select(self.bucket_of().alias("_bucket")).distinct()
        found = ["_bucket", *columns]
        stored = self._raw().where(F.col("_live")).select(*dict.fromkeys([*self.key, *found]))
        if len(self.key) == 1:
            k = self.key[0]
            lo, hi = keys.agg(F.min(k), F.max(k)).first()
            if lo is None:
                return stored.select(*found).limit(0)
            stored = stored.where(F.col(k).between(lo, hi))
        return stored.join(keys.select(*self.key).distinct(), self.key, "left_semi").select(*found).distinct()

    def exists(self) -> bool:
        try:
            self._raw().limit(0).collect()
            return True
        except Exception:
            return False

    def is_unused(self) -> bool:
        """Whether the table has no rows, and no replacement was ever begun that may have removed some."""
        return not path_exists(self.spark, self.staging_root) and self.read().isEmpty()

    def _raw(self) -> DataFrame:
        stored = self._stored_schema()
        reader = self.spark.read if stored is None else self.spark.read.schema(stored)
        return reader.parquet(self.path)

    def read(self) -> DataFrame:
        """The live rows, without the bucket and marker columns."""
        return self._raw().where(F.col("_live")).drop("_bucket", "_live")

    def write_all(self, df: DataFrame) -> None:
        """Replace the whole table with ``df``."""
        self.schema = self.schema or df.schema
        rows = df.withColumn("_bucket", self.bucket_of()).withColumn("_live", F.lit(True))
        writer = rows.hint("rebalance", F.col("_bucket")).write.mode("overwrite").partitionBy("_bucket")
        writer.parquet(self.path, compression=COMPRESSION)

    def rows_in_buckets(self, touched: DataFrame) -> DataFrame:
        """Live rows of the buckets listed in ``touched`` (column ``_bucket``).

        The list is no longer than the table has partitions.  As literals it
        lets the scan skip all others.
        """
        listed = [row[0] for row in touched.select("_bucket").distinct().collect()]
        return self._raw().where(F.col("_bucket").isin(listed) & F.col("_live")).drop("_live")

    def replace_buckets(self, new_rows: DataFrame, touched: DataFrame) -> None:
        """Make the buckets in ``touched`` hold exactly ``new_rows`` (others untouched).

        ``new_rows`` has the data columns plus ``_bucket``.
        """
        data_cols = [c for c in new_rows.columns if c != "_bucket"]
        live = new_rows.withColumn("_live", F.lit(True))
        schema = {f.name: f.dataType for f in new_rows.schema.fields}
        markers = touched.select("_bucket").distinct().select(
            *[F.lit(None).cast(schema[c]).alias(c) for c in data_cols],
            "_bucket",
            F.lit(False).alias("_live"),
        )
        content = live.select(*data_cols, "_bucket", "_live").unionByName(markers)
        replace_partitions(self.spark, content, self.path, ["_bucket"], self.staging_root, self.batch)

    def put_gathered(self, content: DataFrame) -> None:
        """Make all buckets that occur in ``content`` hold exactly its rows.

        It has the data columns, ``_live`` and ``_bucket``, and the rows of each bucket lie together in one task.
        """
        replace_partitions(self.spark, content, self.path, ["_bucket"], self.staging_root, self.batch, gathered=True)


def month_layout(date_col: str, key: str, slices: int = 8) -> Callable[[], Column]:
    """Partition rows by calendar month of ``date_col`` and a hash of ``key``.

    New and corrected movements mostly fall in recent months, so a batch
    rewrites only those months' partitions instead of every hash bucket.
    Rows without a date share partition 0..slices-1.
    """

    def layout() -> Column:
        month = F.coalesce(F.year(date_col) * 12 + F.month(date_col), F.lit(0))
        return month * slices + F.pmod(F.xxhash64(F.col(key)), F.lit(slices))

    return layout
