"""Delivered CSV files read straight from storage with Spark's CSV reader.

:mod:`ledgerline.sources.landing` works on the text lines of deliveries;
this module reads the files themselves (any path or glob Spark can read,
e.g. an object-store folder), which is how a refresh picks up files that
have just landed.

The typed read binds columns by position under a declared schema: the
header line is skipped whatever its names, a field that does not parse is
NULL and its row is kept (``PERMISSIVE`` mode), short rows are padded with
NULL and extra fields are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.landing import FileKind

_SPARK_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "date": T.DateType(), "double": T.DoubleType()}


def kind_schema(kind: FileKind) -> T.StructType:
    """The declared schema of one kind of delivered file."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t]) for n, t in kind.columns])


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Read CSV files under a declared schema, binding fields by position."""
    reader = spark.read.schema(schema).options(
        header=True,
        mode="PERMISSIVE",
        dateFormat="yyyy-MM-dd",
        escape='"',
        enforceSchema=True,
    )
    return reader.options(**options).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read CSV files taking names from the header and types from the data.

    Spark makes an extra pass over the files to infer the types, so prefer
    :func:`read_csv_typed` for regular loads.
    """
    return spark.read.options(header=True, inferSchema=True, escape='"').options(**options).csv(path)


def ingest_files(spark: SparkSession, path: str, kind: FileKind, **options) -> DataFrame:
    """Typed rows of delivered files of one kind (customers, accounts, transactions).

    Quoted fields may hold line breaks, so each file is read by one task: deliver large
    tables as several files.  An empty text becomes NULL, quoted or not.
    """
    rows = read_csv_typed(spark, path, kind_schema(kind), **{"multiLine": True, **options})
    texts = [name for name, kind_of in rows.dtypes if kind_of == "string"]
    return rows.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in texts})
