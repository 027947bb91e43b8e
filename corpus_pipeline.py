"""Turns raw documents into packed training sequences.

Each stage takes the documents that the one before it kept and returns those
it keeps, so stages can be run, inspected and repeated one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmark.llm.mixing import mixed_documents
from trailmark.llm.near_duplicates import without_near_duplicates
from trailmark.llm.packing import pack
from trailmark.llm.personal_data import without_personal_data
from trailmark.llm.quality_rules import without_rejected
from trailmark.llm.scratch import written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return without_rejected(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that shares 80 % of its five-word runs."""
    return without_near_duplicates(docs, words=5, percent=80)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data."""
    return without_personal_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut sources to their target weights, and shuffle."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
