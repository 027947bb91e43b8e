"""Ranks documents by the terms they share with each of many short texts, without an index.

All terms of the items form one Aho-Corasick automaton, in which every term
carries a blank on both sides, so it only matches whole terms.  Tasks run the
documents' text through it and read off how often each term occurs; a term
leads to the items that hold it.  A first scan gathers the document counts
that weights need, a second one scores.  A task keeps only the best documents
of each item.  Many items are taken in blocks of bounded size.

Defined results: a null or empty text has no terms, and an item without terms
finds nothing; items that share an id count as one item with all their
different texts; repeated documents are ranked each on its own; documents
without an id count in the statistics but are not listed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.llm.scratch import written

ITEM_BLOCK_BYTES = 4 << 20
SCORES_AT_ONCE = 2_000_000
# Digits, letters and everything beyond ASCII make up terms; all other characters part them.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def folded(text: str | None) -> str:
    """Lower-case terms between blanks; each character stands for one byte of UTF-8."""
    return f" {(text or '').encode().translate(FOLDED).decode('latin-1')} "


class Items(NamedTuple):
    """Terms of the items; those of term ``t`` are ``items[first[t]:first[t + 1]]``, each ``times`` over."""

    automaton: ahocorasick.Automaton
    first: np.ndarray
    items: np.ndarray
    times: np.ndarray
    n_items: int


def compiled(texts: list[str]) -> Items:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    holders: dict[str, list[tuple[int, int]]] = {}
    for item, text in enumerate(texts):
        for term, times in Counter(folded(text).split(" ")).items():
            if term:
                holders.setdefault(term, []).append((item, times))
    for number, term in enumerate(holders):
        automaton.add_word(f" {term} ", number)
    automaton.make_automaton()
    pairs = np.array([pair for found in holders.values() for pair in found], np.int64).reshape(-1, 2)
    first = np.concatenate([[0], np.cumsum([len(found) for found in holders.values()])]).astype(np.int64)
    return Items(automaton, first, pairs[:, 0], pairs[:, 1], len(texts))


def term_counts(items: Items, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the item terms in a folded text, and how often each occurs."""
    found = Counter(map(itemgetter(1), items.automaton.iter(text)))
    return np.fromiter(found, np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))


def n_terms(text: str) -> int:
    inside = np.frombuffer(text.encode("latin-1"), np.uint8) != 32
    return int(np.count_nonzero(inside[1:] & ~inside[:-1]))


def statistics(documents: DataFrame, items) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and per item term the documents that hold it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(items.value.first), np.int64)  # the last place counts the documents
        words = 0
        for batch in batches:
            for text in batch.column("text"):
                text = folded(text.as_py())
                length = n_terms(text)
                held[-1] += length > 0
                words += length
                held[term_counts(items.value, text)[0]] += 1
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": pa.array(some), "documents": pa.array(held[some]),
                                          "words": pa.array(np.where(some == len(held) - 1, words, 0))})

    sums = (documents.select("text").mapInArrow(counted, "term bigint, documents bigint, words bigint")
            .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))).toArrow()
    held = np.zeros(len(items.value.first), np.int64)
    held[sums["term"].to_numpy()] = sums["documents"].to_numpy()
    return int(held[-1]), int(sums["words"].to_numpy().sum()), held[:-1]


def best_of(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Per column the ``top`` highest scores and their ids, equal scores by ascending id."""
    order = np.lexsort((ids, -scores), axis=0)[:top]
    return np.take_along_axis(scores, order, 0), np.take_along_axis(ids, order, 0)


def best_documents(documents: DataFrame, items, top: int) -> DataFrame:
    """``(item, doc_id, score)``: the best documents of every item, by its number, in every task."""
    n_documents, n_words, holding = statistics(documents, items)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in holding.tolist()],
                       np.int64)

    def row_of_scores(text: str | None) -> np.ndarray:
        first, holders, times, n_items = items.value[1:]
        text = folded(text)
        terms, counts = term_counts(items.value, text)
        length = 25 + 75 * n_terms(text) * n_documents // max(n_words, 1)
        gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length))
        sizes = first[terms + 1] - first[terms]
        at = np.repeat(first[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        row = np.zeros(n_items, np.int64)
        np.add.at(row, holders[at], times[at] * np.repeat(gains, sizes))
        return row

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_items = items.value.n_items
        scores, ids = np.zeros((0, n_items), np.int64), np.zeros((0, n_items), np.int64)
        for batch in batches:
            step = max(SCORES_AT_ONCE // n_items, 1)
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                rows = np.stack([row_of_scores(text.as_py()) for text in part.column("text")])
                doc_ids = np.broadcast_to(part.column("doc_id").to_numpy()[:, None], rows.shape)
                scores, ids = best_of(np.concatenate([scores, rows]), np.concatenate([ids, doc_ids]), top)
        place, item = np.nonzero(scores)
        yield pa.RecordBatch.from_pydict({"item": pa.array(item), "doc_id": pa.array(ids[place, item]),
                                          "score": pa.array(scores[place, item])})

    return (documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(ranked, "item bigint, doc_id bigint, score bigint"))


def search(documents: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents per ``item_id`` by shared terms, weighted by rarity and document length."""
    items = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    items = written(items.where("text <> ''"), "items")
    spark, id_type = items.sparkSession, items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {id_type}, doc_id bigint, score bigint")
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BLOCK_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        shared = compiled([row.text for row in rows])
        if len(shared.items):
            ids = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"item bigint, item_id {id_type}")
            best = best_documents(documents, spark.sparkContext.broadcast(shared), top)
            found = found.union(best.join(F.broadcast(ids), "item").select("item_id", "doc_id", "score"))  # one block of ids
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each text of ``benchmark``."""
    return search(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                  spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
