"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by checksum of its id is kept for testing and never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def training_rows(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``(doc_id, text, target)`` of at most ``limit`` labelled documents, chosen by a hash of their ids.

    A document labelled both ways counts as 1; an id that several rows share gives one of them.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("target"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``limit`` small rows
            .groupBy("doc_id").agg(F.max("text").alias("text"), F.first("target").alias("target")))
