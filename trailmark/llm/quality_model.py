"""Quality classifier: gradient-boosted trees over statistics of whole texts.

Trees are grown on histograms of binned features and stored as complete
binary trees in flat arrays, so a batch of documents walks all trees at once
with a few numpy steps.

Defined results: a null text counts as empty and is scored as such; repeated
rows score alike; without labelled rows every score is 0.5.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trailmark.llm.labelled import held_out, training_rows
from trailmark.llm.quality_rules import STOP_WORDS

SAMPLE = 20_000
TREES, DEPTH, BINS, RATE, SMOOTHING = 80, 4, 64, 0.15, 2.0
THRESHOLD = 0.3

_STOP = frozenset(STOP_WORDS)
_ALL = bytes(range(256))
# Byte classes whose shares are features.
CLASSES = {
    "digits": b"0123456789", "capitals": bytes(range(65, 91)), "symbols": b"#*$%&|<>=_{}[]\\^~@/", "marks": b"!?",
    "stops": b".,;:", "quotes": b"\"'()", "lines": b"\n", "beyond_ascii": bytes(range(128, 256)),
}


def statistics(text: str | None) -> list[float]:
    """The features of one whole text."""
    data = (text or "").encode()
    words = (text or "").split()
    lines = [line for line in (text or "").split("\n") if line.strip()]
    size, n = max(1, len(data)), max(1, len(words))
    shares = [(len(data) - len(data.translate(None, members))) / size for members in CLASSES.values()]
    return shares + [
        np.log1p(len(words)), sum(map(len, words)) / n, len(set(words)) / n, len(set(zip(words, words[1:]))) / n,
        sum(map(_STOP.__contains__, words)) / n, max(map(len, words), default=0), len(set(lines)) / max(1, len(lines)),
        n / max(1, len(lines)), len(zlib.compress(data, 1)) / size]


class Trees(NamedTuple):
    """Complete binary trees: split feature and threshold per inner node, value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        trees, node = np.arange(len(self.features)), np.zeros((len(rows), len(self.features)), np.int64)
        each = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[each, self.features[trees, node]] > self.thresholds[trees, node])
        leaves = self.values[trees, node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-(self.base + leaves.sum(axis=1))))


def grow_tree(binned: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One tree of the given depth: split features, split bins, leaf values, and every row's leaf."""
    rows, columns = binned.shape
    features, bins = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, BINS)
    node = np.zeros(rows, np.int64)
    for depth in range(DEPTH):
        first, width = 2**depth - 1, 2**depth
        cell = ((node - first)[:, None] * columns + np.arange(columns)) * BINS + binned
        sums = [np.bincount(cell.ravel(), np.repeat(w, columns), width * columns * BINS).reshape(width, columns, BINS)
                for w in (gradient, curvature)]
        left_g, left_h = (s.cumsum(axis=2) for s in sums)
        all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
        gain = (left_g**2 / (left_h + SMOOTHING) + (all_g - left_g)**2 / (all_h - left_h + SMOOTHING)
                - all_g**2 / (all_h + SMOOTHING)).reshape(width, -1)
        best = gain.argmax(axis=1)
        useful = gain[np.arange(width), best] > 1e-6
        features[first:first + width] = np.where(useful, best // BINS, 0)
        bins[first:first + width] = np.where(useful, best % BINS, BINS)
        node = 2 * node + 1 + (binned[np.arange(rows), features[node]] > bins[node])
    leaf = node - (2**DEPTH - 1)
    g, h = (np.bincount(leaf, w, 2**DEPTH) for w in (gradient, curvature))
    return features, bins, RATE * g / (h + SMOOTHING), leaf


def train(rows: np.ndarray, target: np.ndarray) -> Trees:
    """Boosted trees for the logistic loss."""
    if not len(rows):
        return Trees(np.zeros((1, 2**DEPTH - 1), np.int64), np.zeros((1, 2**DEPTH - 1)), np.zeros((1, 2**DEPTH)), 0.0)
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, i], rows[:, i]) for i in range(rows.shape[1])], axis=1)
    share = (target.sum() + 1) / (len(target) + 2)
    base = float(np.log(share / (1 - share)))
    margin, grown = np.full(len(rows), base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        features, bins, values, leaf = grow_tree(binned, target - p, p * (1 - p))
        margin += values[leaf]
        limits = np.vstack([edges, np.full((2, rows.shape[1]), np.inf)])  # the last bins have no upper edge
        grown.append((features, limits[bins, features], values))
    return Trees(*map(np.stack, zip(*grown)), base)


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Learn ``quality`` from at most ``sample`` labelled documents; only their statistics reach the driver."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [list(map(float, statistics(t.as_py()))) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"x": pa.array(rows, pa.list_(pa.float64())), "target": batch.column("target"),
                                              "doc_id": batch.column("doc_id").cast(pa.int64())})

    found = (training_rows(documents, labels, "quality", sample)
             .mapInArrow(measured, "x array<double>, target double, doc_id bigint").collect())
    found.sort(key=lambda r: r.doc_id)  # the same trees whatever the order of arrival
    return train(np.array([r.x for r in found]), np.array([r.target for r in found]))


def score(documents: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every whole text."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = trees.score(np.array([statistics(t.as_py()) for t in batch.column("text")]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").cast(pa.int64()), "held_out": batch.column("held_out"),
                    "score": pa.array(scores), "predicted": pa.array((scores >= THRESHOLD).astype(np.int32))})

    return documents.select("doc_id", "text", held_out().alias("held_out")).mapInArrow(
        scored, "doc_id bigint, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    documents, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score(documents, fit(documents, labels))
