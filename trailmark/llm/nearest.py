"""Nearest neighbours by multi-index hashing of learnt binary codes.

A rotation learnt from a bounded sample turns vectors into 64-bit codes whose
Hamming distance follows the distance of the vectors.  Every block of vectors
indexes the eight bytes of its codes separately: two codes within a radius
must agree closely in at least one byte, so probing the near values of each
byte retrieves every code within the radius.  Those candidates are ranked by
the distance of the original vectors.

The queries are a stated share of the rows, so they meet all rows in blocks,
both of bounded size.  Every vector is indexed; none is dropped for being one
of many copies.

Defined results: vectors that are null, empty, all zero or hold null or
non-finite components take no part, nor do rows without an id or of another
length than most; an id that occurs repeatedly counts once.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE = 20_000
BITS, ROUNDS = 64, 30
RADIUS_SHARE = 0.45  # of the bits; holds over 95 % of true neighbours even among unclustered vectors
VECTOR_BLOCK, QUERY_BLOCK = 1 << 18, 1 << 14
NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class Coder(NamedTuple):
    """Centre and rotation that turn vectors into codes."""

    centre: np.ndarray
    rotation: np.ndarray

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        signs = (vectors - self.centre) @ self.rotation > 0
        packed = np.zeros((len(vectors), BITS // 8), np.uint8)
        packed[:, :-(-signs.shape[1] // 8)] = np.packbits(signs, axis=1)
        return packed


def learn(sample: np.ndarray) -> Coder:
    """Principal directions, then the rotation under which signs lose least."""
    centre = sample.mean(axis=0)
    directions = np.linalg.svd(sample - centre, full_matrices=False)[2][:BITS].T
    flat = (sample - centre) @ directions
    rotation = np.linalg.qr(np.random.default_rng(11).standard_normal((flat.shape[1],) * 2))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(np.sign(flat @ rotation).T @ flat)
        rotation = (left @ right).T
    return Coder(centre, directions @ rotation)


class CodeIndex:
    """Rows of a block by the value of each byte of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes.view(np.uint64)[:, 0]
        self.order = np.argsort(codes, axis=0, kind="stable").T
        self.bounds = [np.searchsorted(codes[rows, i], np.arange(257)) for i, rows in enumerate(self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        share, rest = divmod(radius, len(code))
        seen = np.zeros(len(self.codes), bool)
        for i, value in enumerate(code):
            # If the first bytes all differ by more than share and the others by share or more, so do the codes from radius.
            for near in np.flatnonzero(NEAR[value] <= share - (i > rest)):
                seen[self.order[i][self.bounds[i][near]:self.bounds[i][near + 1]]] = True
        rows = np.flatnonzero(seen)
        return rows[np.bitwise_count(self.codes[rows] ^ code.view(np.uint64)[0]) <= radius]


def nearest_in_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                     coder: Coder, k: int) -> list[tuple[int, int, float]]:
    """``(query, neighbour, distance)`` of the best ``k`` of one block; the radius grows until there are ``k``."""
    index, found = CodeIndex(coder.codes(vectors)), []
    start = round(RADIUS_SHARE * min(BITS, coder.rotation.shape[1]))
    for query, query_id, code in zip(queries, query_ids, coder.codes(queries)):
        for radius in (*range(start, BITS, 8), BITS):
            rows = index.within(code, radius)
            rows = rows[ids[rows] != query_id]
            if len(rows) >= k:
                break
        distance = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[rows], distance))[:k]
        found += [(int(query_id), int(ids[rows[i]]), float(distance[i])) for i in best]
    return found


def usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest other rows for every row where ``is_query`` holds."""
    spark = vectors.sparkSession
    rows = (vectors.where(F.col("vec_id").isNotNull() & usable("embedding"))
            .groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min("embedding").alias("embedding")))
    sample = [r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()]
    if not sample:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    length = Counter(map(len, sample)).most_common(1)[0][0]
    coder = learn(np.array([v for v in sample if len(v) == length], np.float64))
    rows = rows.where(F.size("embedding") == length)
    total, asked = rows.select(F.count("*"), F.count(F.when(is_query, 1))).first()
    blocks = max(math.ceil(total / VECTOR_BLOCK), min(spark.sparkContext.defaultParallelism, math.ceil(total / 1024)))
    query_blocks = max(1, math.ceil(asked / QUERY_BLOCK))

    def dealt(name: str, seed: int, count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(count)).cast("int").alias(name)

    def every(name: str, count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    pairs = (rows.select("vec_id", "embedding", F.lit(False).alias("asks"), dealt("block", 1, blocks), every("queries", query_blocks))
             .union(rows.where(is_query).select("vec_id", "embedding", F.lit(True), every("block", blocks),
                                                dealt("queries", 2, query_blocks))))

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids = table.column("vec_id").to_numpy()
        flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        both = flat.astype(np.float64).reshape(len(ids), length)
        found = [] if asks.all() or not asks.any() else nearest_in_block(both[~asks], ids[~asks], both[asks], ids[asks], coder, k)
        columns = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    best = pairs.groupBy("block", "queries").applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
