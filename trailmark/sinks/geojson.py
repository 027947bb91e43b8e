"""GeoJSON FeatureCollection sinks.

A collection is one JSON document, which cannot be written in parallel or
held by one task when it is large.  Features are therefore written as
numbered chunks of at most ``max_features`` features, each a valid
FeatureCollection on its own, plus a manifest with the totals.  Chunks are
built per chunk number with a grouped aggregation, so each chunk's text is
assembled in one task but no task ever holds more than one chunk.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trailmark.functions.text import hash_name
from trailmark.sources.files import file_system


def collection_text(features_json_array: Column, metadata_json: Column | None = None) -> Column:
    head = F.lit('{"type":"FeatureCollection",')
    meta = F.concat(F.lit('"metadata":'), metadata_json, F.lit(",")) if metadata_json is not None else F.lit("")
    return F.concat(head, meta, F.lit('"features":['), features_json_array, F.lit("]}"))


def write_files(texts: DataFrame, out_dir: str) -> None:
    """Write the last column of every row as a file of its own, below a folder for each other column.

    The other columns must tell the rows apart and be fit for file names.  On
    a local or mounted disk, Hadoop starts a process for every new file and
    folder to set its mode, which takes far longer than writing a small
    file; there, tasks write the files themselves.
    """
    keys = texts.columns[:-1]
    path, fs = file_system(texts.sparkSession, out_dir)
    if fs.getScheme() != "file":
        texts.write.mode("errorifexists").partitionBy(*keys).text(out_dir)
        return
    root = fs.makeQualified(path).toUri().getPath()
    os.makedirs(root)

    def write(rows: Iterator[Row]) -> None:
        for *names, text in rows:
            folder = os.path.join(root, *(f"{key}={name}" for key, name in zip(keys, names)))
            os.makedirs(folder, exist_ok=True)
            begun = os.path.join(folder, f".{uuid.uuid4().hex}")
            with open(begun, "w", encoding="utf-8", newline="") as file:
                file.write(f"{text}\n")
            os.replace(begun, os.path.join(folder, "part-00000.txt"))  # a repeated task leaves one file, and a whole one

    texts.foreachPartition(write)


def _write_chunks(features: DataFrame, out_dir: str, max_features: int, keys: list[str],
                  folders: list[Column], metadata: Column | None) -> DataFrame:
    """Write one document per chunk of each ``keys`` group, below ``folders``; ``metadata`` may use the keys."""
    chunked = features.withColumn("chunk", F.floor(F.col("position") / max_features).cast("int"))
    groups = chunked.groupBy(*keys, "chunk")
    ordered = F.sort_array(F.collect_list(F.struct("position", "feature")))
    body = F.array_join(F.transform("_features", lambda x: x["feature"]), ",")
    texts = groups.agg(ordered.alias("_features")).select(*folders, "chunk", collection_text(body, metadata).alias("value"))
    write_files(texts, out_dir)
    counts = groups.agg(
        F.min("position").alias("first_position"),
        F.count(F.lit(1)).alias("features"),
        F.sum(F.octet_length("feature")).alias("_text"),
    )
    commas = F.col("features") - 1
    size = F.col("_text") + commas + F.octet_length(collection_text(F.lit(""), metadata))
    stats = counts.select(*keys, *folders, "chunk", "first_position", "features", size.cast("bigint").alias("bytes"))
    stats.write.mode("errorifexists").parquet(f"{out_dir}/_chunks")
    return features.sparkSession.read.parquet(f"{out_dir}/_chunks")


def write_chunks(features: DataFrame, out_dir: str, max_features: int = 10000,
                 metadata: dict | None = None) -> DataFrame:
    """Write ``(position, feature)`` rows as chunk files; returns one row per chunk.

    Chunk c holds positions c*max_features .. (c+1)*max_features-1 in order.
    Each chunk is written as ``chunk=<c>/part-*.txt`` holding one line, the
    chunk's FeatureCollection.  Returned columns: chunk, first_position,
    features, bytes.
    """
    meta = json.dumps(metadata, ensure_ascii=False, separators=(",", ":")) if metadata else None
    return _write_chunks(features, out_dir, max_features, [], [], F.lit(meta) if meta else None)


def write_user_chunks(features: DataFrame, out_dir: str, export_time: str, max_features: int = 10000) -> DataFrame:
    """Write every user's ``(username, total_features, position, feature)`` rows as files of their own.

    A file is ``folder=<hash_name>-<digest>/chunk=<c>/part-*.txt``, a valid
    FeatureCollection with the user's metadata.  A user with more than
    ``max_features`` features gets several, numbered in order; the digest
    tells apart users who share a hash name.  Returned columns: username,
    total_features, folder, chunk, first_position, features, bytes.
    """
    name = F.col("username")
    folder = F.concat(hash_name(name), F.lit("-"), F.substring(F.sha2(name, 256), 1, 16)).alias("folder")
    metadata = F.to_json(F.struct(name, F.lit(export_time).alias("export_time"), F.col("total_features")))
    return _write_chunks(features, out_dir, max_features, ["username", "total_features"], [folder], metadata)


def write_empty_chunk(spark: SparkSession, out_dir: str, metadata: dict | None = None) -> DataFrame:
    meta = json.dumps(metadata, ensure_ascii=False, separators=(",", ":")) if metadata else None
    df = spark.range(1).select(F.lit(0).alias("chunk"), collection_text(F.lit(""), F.lit(meta) if meta else None).alias("value"))
    df.write.mode("errorifexists").partitionBy("chunk").text(out_dir)
    stats = df.select("chunk", F.lit(0).cast("bigint").alias("first_position"), F.lit(0).cast("bigint").alias("features"),
                      F.octet_length("value").cast("bigint").alias("bytes"))
    stats.write.mode("errorifexists").parquet(f"{out_dir}/_chunks")
    return spark.read.parquet(f"{out_dir}/_chunks")


def write_collections(features: DataFrame, out_dir: str, max_features: int = 10000,
                      metadata: dict | None = None) -> DataFrame:
    """Chunks as by ``write_chunks``; one valid, empty collection if there are no features."""
    if features.isEmpty():
        return write_empty_chunk(features.sparkSession, out_dir, metadata)
    return write_chunks(features, out_dir, max_features, metadata)


def write_manifest(spark: SparkSession, chunks: DataFrame, out_dir: str) -> DataFrame:
    """One-row manifest: chunk count, total features and total size in MiB."""
    manifest = chunks.agg(
        F.count(F.lit(1)).alias("chunks"),
        F.sum("features").alias("total_features"),
        F.round(F.sum("bytes") / F.lit(1048576.0), 3).alias("size_mb"),
    )
    manifest.coalesce(1).write.mode("errorifexists").json(out_dir)
    return manifest
