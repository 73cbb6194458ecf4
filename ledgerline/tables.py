"""Input tables and the roles they play in the jobs.

Raw data arrives as Parquet tables, one folder (``data_dir``) holding one
``<name>.parquet`` per table:

* ``account_holders`` – delivered customer records (holder role)
* ``accounts`` – delivered account records (account role)
* ``movements`` – delivered transaction records (movement role)
* ``opening_balances`` – delivered balances to start from
* ``landing_lines`` – text lines of newly delivered CSV files
* ``holder_updates`` – customer change feed
* ``directory_users``, ``group_members``, ``grant_log`` – access data

Nothing is enforced on the raw data: keys may be NULL or repeated and
references may dangle, so every operator states how it treats such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HOLDER_COLUMNS = ["holder_id", "first_name", "last_name", "national_id", "birth_date", "city"]
ACCOUNT_COLUMNS = ["account_id", "holder_id", "account_type", "opened_date", "balance"]
MOVEMENT_COLUMNS = [
    "movement_id",
    "account_id",
    "transaction_date",
    "transaction_type",
    "amount",
    "file_name",
    "arrived_at",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_holders")


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movements")


def opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "opening_balances")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def holder_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holder_updates")


def directory_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "directory_users")


def group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "group_members")


def grant_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grant_log")


def bronze_as_roles(customers: DataFrame, accounts_df: DataFrame, transactions: DataFrame):
    """Give bronze tables (customer/transaction naming) the holder/movement roles.

    Bronze tables use the names of the delivered files (``customer_id``,
    ``transaction_id``); the silver and gold operators read the holder,
    account and movement roles.
    """
    h = customers.withColumnsRenamed({"customer_id": "holder_id"})
    a = accounts_df.withColumnsRenamed({"customer_id": "holder_id"})
    m = transactions.withColumnsRenamed({"transaction_id": "movement_id"})
    return h, a, m
