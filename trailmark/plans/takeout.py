"""Answers to data-access requests: everything that the tables hold about an account."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark import configure
from trailmark.plans.workspace import new_run_dir
from trailmark.sources.tables import read_table

# Tables whose rows carry the account's id, and those that carry display names, by column.
BY_ACCOUNT = ["accounts", "usernames", "username_changes", "upload_manifest"]
BY_NAME = {
    "timeline_data": ["username"],
    "follows": ["follower_username", "followed_username"],
    "follow_actions": ["actor_username", "target_username"],
    "view_requests": ["viewer", "target"],
}


def exclusive_names(usernames: DataFrame) -> DataFrame:
    """(name, account) of non-empty names that one account alone holds.

    A name that a second account, or a row without an account, also holds
    belongs to nobody here, so that no one receives another person's data.
    """
    holders = usernames.where(F.col("username") != "").groupBy(F.col("username").alias("_name")).agg(
        F.min("user_id").alias("_account"), F.max("user_id").alias("_other"), F.count_if(F.col("user_id").isNull()).alias("_nobody"))
    return holders.where((F.col("_account") == F.col("_other")) & (F.col("_nobody") == 0)).select("_name", "_account")


def rows_of_names(rows: DataFrame, columns: list[str], names: DataFrame) -> DataFrame:
    """Each row once for every account that holds a name in one of ``columns``."""
    for i, column in enumerate(columns):
        holder = names.select(F.col("_name").alias(f"_name{i}"), F.col("_account").alias(f"_account{i}"))
        rows = rows.join(holder, F.col(column) == F.col(f"_name{i}"), "left").drop(f"_name{i}")
    found = [f"_account{i}" for i in range(len(columns))]
    accounts = F.array_distinct(F.array_compact(F.array(*found)))
    return rows.withColumn("account", F.explode(accounts)).drop(*found)


def account_takeout(spark: SparkSession, tables_dir: str, user_id: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write each account's records of every table, and count them per account and table.

    A table's records are written to ``<out_dir>/<table>`` with all columns
    unchanged after a first column ``account``.  They are sorted by it, so
    reading one account's records (``where account = ...``) skips the rest; an
    account with very many rows is spread over several files.  ``user_id``
    limits the takeout to one account.
    """
    configure(spark)
    out = out_dir or new_run_dir(spark, "account_takeout")
    accounts = read_table(spark, tables_dir, "accounts").select(F.col("user_id").alias("account")).distinct()
    if user_id is not None:
        accounts = accounts.where(F.col("account") == user_id)
    usernames = read_table(spark, tables_dir, "usernames")
    names = exclusive_names(usernames).join(accounts, F.col("_account") == F.col("account"), "left_semi")

    records = {}
    for table in BY_ACCOUNT:
        rows = read_table(spark, tables_dir, table)
        records[table] = rows.withColumn("account", F.col("user_id")).join(accounts, "account", "left_semi")
    uploads = records["upload_manifest"].select("account", F.col("path").alias("_path")).distinct()
    files = read_table(spark, tables_dir, "export_files")
    records["export_files"] = files.join(uploads, F.col("path") == F.col("_path")).drop("_path")
    for table, columns in BY_NAME.items():
        records[table] = rows_of_names(read_table(spark, tables_dir, table), columns, names)

    counts = []
    for table, rows in records.items():
        columns = [c for c in rows.columns if c != "account"]
        spread = F.xxhash64(*columns)
        rows.select("account", *columns).repartitionByRange("account", spread).sortWithinPartitions("account").write.mode(
            "errorifexists").parquet(f"{out}/{table}")
        written = spark.read.parquet(f"{out}/{table}")
        counts.append(written.groupBy(F.col("account").alias("user_id"), F.lit(table).alias("table_name")).agg(
            F.count("*").alias("records")))
    return reduce(DataFrame.unionByName, counts)


# The same result in SQL (DuckDB dialect, tables registered as views by name), used by the tests --------

ACCOUNT_TAKEOUT_SQL = """
WITH names AS (
  SELECT username AS name, any_value(user_id) AS u FROM usernames WHERE username <> '' GROUP BY username
  HAVING count(DISTINCT user_id) = 1 AND count(*) = count(user_id)),
ends AS (
  SELECT 'timeline_data' AS t, id::VARCHAR AS r, username AS a, NULL AS b FROM timeline_data
  UNION ALL SELECT 'follows', row_number() OVER ()::VARCHAR, follower_username, followed_username FROM follows
  UNION ALL SELECT 'follow_actions', row_number() OVER ()::VARCHAR, actor_username, target_username FROM follow_actions
  UNION ALL SELECT 'view_requests', row_number() OVER ()::VARCHAR, viewer, target FROM view_requests),
found AS (
  SELECT user_id AS u, 'accounts' AS t FROM accounts
  UNION ALL SELECT user_id, 'usernames' FROM usernames
  UNION ALL SELECT user_id, 'username_changes' FROM username_changes
  UNION ALL SELECT user_id, 'upload_manifest' FROM upload_manifest
  UNION ALL SELECT m.user_id, 'export_files' FROM export_files f
    JOIN (SELECT DISTINCT path, user_id FROM upload_manifest) m ON m.path = f.path
  UNION ALL SELECT u, t FROM (
    SELECT DISTINCT t, r, u FROM (
      SELECT t, r, u FROM ends JOIN names ON a = name UNION ALL SELECT t, r, u FROM ends JOIN names ON b = name)))
SELECT u AS user_id, t AS table_name, count(*) AS records FROM found WHERE u IN (SELECT user_id FROM accounts) GROUP BY ALL
"""
