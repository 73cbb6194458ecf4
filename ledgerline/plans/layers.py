"""The warehouse: raw, bronze, silver and gold schemas and their five tables.

A :class:`Warehouse` names a root folder and a schema prefix; each layer is a
schema ``<prefix>_<layer>`` located at ``<root>/<layer>``, and its tables are
managed tables inside it, so dropping a table or schema also removes its
files.  Raw files must live outside every schema location.

Writes go through :func:`safe_overwrite`: rows are bound to the target by
position, cast to its types with any failed cast failing the job, written to a
new folder, and only then does the catalog point the table at that folder.  This one
change is atomic: readers and later jobs find the old rows or the new ones, also after
a crash.  One job at a time may write a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("raw", "bronze", "silver", "gold")

# Of all stored files.  Zstandard takes clearly less space than Spark's default.
COMPRESSION = "zstd"

BRONZE_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("national_id", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("city", T.StringType()),
    ]
)
BRONZE_ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("opened_date", T.DateType()),
        T.StructField("balance", T.DoubleType()),
    ]
)
BRONZE_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)
SILVER_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("national_id", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("city", T.StringType()),
    ]
)
GOLD_CUSTOMER_SUMMARY = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("transaction_count", T.IntegerType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("avg_amount", T.DoubleType()),
    ]
)

# (layer, table name, schema) of every table the warehouse defines.
TABLES = (
    ("bronze", "customers", BRONZE_CUSTOMERS),
    ("bronze", "accounts", BRONZE_ACCOUNTS),
    ("bronze", "transactions", BRONZE_TRANSACTIONS),
    ("silver", "transactions", SILVER_TRANSACTIONS),
    ("gold", "customer_summary", GOLD_CUSTOMER_SUMMARY),
)


@dataclass(frozen=True)
class Warehouse:
    """Where the layers live: a root folder, a schema prefix and a table format."""

    root: str
    prefix: str
    fmt: str = "parquet"

    def schema(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.schema(layer)}.{name}"

    def kept_table(self, layer: str, name: str, refresh: str) -> str:
        """The copy of a table from before the named refresh."""
        return f"{self.table(layer, name)}__before_{refresh}"

    def location(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"


class SafeOverwriteError(RuntimeError):
    """A write was refused or failed; the target still holds its previous rows."""


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_layers(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Create the four schemas and the five typed tables where absent.

    Existing tables are never dropped or emptied, so running it again changes
    nothing.  Returns the state of every table (see :func:`layer_state`).
    """
    for layer in LAYERS:
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {wh.schema(layer)} LOCATION '{wh.location(layer)}'"
        )
    for layer, name, schema in TABLES:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {wh.table(layer, name)} ({_ddl(schema)}) USING {wh.fmt} "
            f"OPTIONS (compression '{COMPRESSION}')"
        )
    return layer_state(spark, wh)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def layer_state(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per defined table: layer, table_name, exists, row_count.

    This is catalog metadata for five tables, so it is gathered on the
    driver; each row count is a Spark count of that table.
    """
    rows = []
    for layer, name, _ in TABLES:
        full = wh.table(layer, name)
        exists = table_exists(spark, full)
        count = spark.table(full).count() if exists else None
        rows.append((layer, name, exists, count))
    schema = "layer string, table_name string, exists boolean, row_count bigint"
    return spark.createDataFrame(rows, schema)


def reset_layers(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Drop every layer schema of the prefix, with its tables and files.

    Raw files outside the schema locations and other prefixes are untouched;
    running it when nothing exists is not an error.
    """
    for layer in LAYERS:
        spark.sql(f"DROP SCHEMA IF EXISTS {wh.schema(layer)} CASCADE")
    return layer_state(spark, wh).select("layer", "table_name", "exists")


def rollback_tables(
    spark: SparkSession, wh: Warehouse, layers=("bronze", "silver", "gold")
) -> DataFrame:
    """Drop the tables of the chosen layers and their files; schemas stay."""
    for layer, name, _ in TABLES:
        if layer in layers:
            spark.sql(f"DROP TABLE IF EXISTS {wh.table(layer, name)}")
    return layer_state(spark, wh)


def bind_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to ``schema`` by position, casting each column.

    A value that does not convert to the target type (an overflowing count,
    an unparsable date) fails the job instead of becoming NULL, whatever the
    session's ANSI setting.
    """
    if len(df.columns) != len(schema.fields):
        raise SafeOverwriteError(
            f"expected {len(schema.fields)} columns, got {len(df.columns)}: {df.columns}"
        )
    cols = []
    for src_name, field in zip(df.columns, schema.fields):
        src = F.col(f"`{src_name}`")
        if df.schema[src_name].dataType == field.dataType:
            cols.append(src.alias(field.name))
            continue
        cast = src.try_cast(field.dataType)
        checked = F.when(
            src.isNotNull() & cast.isNull(),
            F.raise_error(F.lit(f"value out of range for {field.name} {field.dataType.simpleString()}")),
        ).otherwise(cast)
        cols.append(checked.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _location(spark: SparkSession, table: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return details.first()["data_type"]


def safe_overwrite(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Replace all rows of ``table`` with ``df``, keeping the old rows on failure.

    The new rows are written to a version table created ``LIKE`` the target, and
    the target then takes over its folder.
    """
    bound = bind_to_schema(df, spark.table(table).schema)
    version = f"{table}__version_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE TABLE {version} LIKE {table}")
    try:
        bound.write.insertInto(version, overwrite=True)
    except Exception as exc:
        spark.sql(f"DROP TABLE IF EXISTS {version}")
        raise SafeOverwriteError(f"write to {table} failed; previous rows kept") from exc
    spark.sql(f"ALTER TABLE {version} SET TBLPROPERTIES ('replaces' = '{_location(spark, table)}')")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{_location(spark, version)}'")
    spark.sql(f"REFRESH TABLE {table}")
    drop_other_versions(spark, table)


def drop_other_versions(spark: SparkSession, table: str) -> None:
    """Drop the rows that ``table`` no longer shows, also those left by an overwrite that was stopped."""
    schema, name = table.split(".")
    for row in spark.sql(f"SHOW TABLES IN {schema} LIKE '{name}__version_*'").collect():
        version = f"{schema}.{row['tableName']}"
        if _location(spark, version) == _location(spark, table):
            # The table has taken over this folder.  Dropping the version must remove the one before.
            properties = spark.sql(f"SHOW TBLPROPERTIES {version}").where("key = 'replaces'")
            spark.sql(f"ALTER TABLE {version} SET LOCATION '{properties.first()['value']}'")
        spark.sql(f"DROP TABLE {version}")


def drop_kept_tables(spark: SparkSession, wh: Warehouse, refresh: str = "*") -> None:
    """Drop the copies from before the named refresh, or before every refresh."""
    for layer, name, _ in TABLES:
        pattern = wh.kept_table(layer, name, refresh).split(".")[1]
        for row in spark.sql(f"SHOW TABLES IN {wh.schema(layer)} LIKE '{pattern}'").collect():
            spark.sql(f"DROP TABLE {wh.schema(layer)}.{row['tableName']}")


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def stored_once(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> tuple[DataFrame, str | None]:
    """``df`` as first stored in full at ``path``, and the folder if this call wrote it.

    A repeated call finds the earlier rows, whatever ``df`` would be by now.  A write that
    was stopped leaves a folder without ``_SUCCESS``.  It stays as it is, and the rows go to the
    next free folder beside it.
    """
    spark = df.sparkSession
    folder, attempt = path, 0
    while path_exists(spark, folder) and not path_exists(spark, f"{folder}/_SUCCESS"):
        attempt += 1
        folder = f"{path}-{attempt}"
    new = not path_exists(spark, folder)
    if new:
        df.write.partitionBy(*partition_cols).parquet(folder, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(folder).select(*df.columns), folder if new else None


def _put_in(rows: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(path, compression=COMPRESSION)


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    staging_root: str,
    batch: str | None = None,
    gathered: bool = False,
) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` has rows for.

    The new rows are first stored below ``staging_root``, so ``df`` may itself read
    from ``path``; then a dynamic partition overwrite puts them in.  Partitions without
    new rows keep their files.

    Give each ``batch`` a name of its own if it is run again after a failure.  Should the
    overwrite stop half way, the next run of the batch puts in the same stored rows; it needs
    nothing from partitions that the stopped one may have removed.

    With ``gathered``, the rows of each partition already lie together in one task and are not shuffled again.
    """
    keys = [F.col(c) for c in partition_cols]
    name = batch or f"staging-{uuid.uuid4().hex[:12]}"
    staged, own_folder = stored_once(
        df if gathered else df.hint("rebalance", *keys), f"{staging_root.rstrip('/')}/{name}", partition_cols
    )
    # The stored files hold one partition each, so they are put in as they are, without a shuffle.
    _put_in(staged, path, partition_cols)
    if own_folder:
        _remove_own_folder(spark, own_folder)


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder this module created (Hadoop file system API)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
