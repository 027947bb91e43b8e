"""Appends and rewrites of Parquet tables.

A write goes through Spark's file commit protocol: task output is staged and
only a successful job makes files visible, so a failed append leaves the
table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append(df: DataFrame, table_path: str) -> None:
    df.write.mode("append").parquet(table_path)


def write_new(df: DataFrame, table_path: str) -> None:
    """Write a table to a folder that must not exist yet."""
    df.write.mode("errorifexists").parquet(table_path)


def read_back(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path)
