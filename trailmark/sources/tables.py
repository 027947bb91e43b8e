"""Access to the stored Parquet tables.

A table lives at ``<tables_dir>/<name>.parquet`` (a file or a directory of
files).  Readers never infer a schema for the timeline table: it is read
through the current 21-column schema so that columns missing from an older
table come back as nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmark.schema import FOLLOWS_SCHEMA, TIMELINE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    if name == "timeline_data":
        return read_timeline(spark, tables_dir)
    return spark.read.parquet(table_path(tables_dir, name))


def read_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read timeline_data through the current schema (missing columns are null)."""
    return spark.read.schema(TIMELINE_SCHEMA).parquet(table_path(tables_dir, "timeline_data"))


def read_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(FOLLOWS_SCHEMA).parquet(table_path(tables_dir, "follows"))
