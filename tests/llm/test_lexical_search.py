"""Lexical search against a plain evaluation of its formula; all texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from trailmark.llm import lexical_search


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(documents, items, top):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    n_documents = sum(1 for _, c in counts if c)
    n_words = sum(c.total() for _, c in counts)
    result = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            score = 0
            for term in terms(text):
                if c[term]:
                    df = sum(1 for _, other in counts if term in other)
                    w = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
                    m = 100 - 75 + 75 * c.total() * n_documents // n_words
                    score += w * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * m))
            if score and doc_id is not None:
                scored.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(2)
    words = ["Red", "red", "green", "blue", "x1", "ÄÖ", "äö", "日本語", "it", "it", "it"]

    def text(n):
        return "".join(rng.choice(words) + rng.choice([" ", ", ", "-", "\n", "\0", "\x7f", "\xa0", "_"]) for _ in range(n))

    documents = [(i, text(rng.randrange(40))) for i in range(120)]
    documents += [(200, None), (201, ""), (202, "..."), (None, "red blue"), (5, documents[5][1]), (203, "it " * 5000)]
    items = [(i, text(rng.randrange(1, 8))) for i in range(15)] + [(90, None), (91, "--"), (92, "unknown")]
    return documents, items


@pytest.mark.parametrize("block_bytes", [lexical_search.ITEM_BLOCK_BYTES, 60])
def test_equals_plain_formula(spark, monkeypatch, tables, block_bytes):
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK_BYTES", block_bytes)
    documents, items = tables
    found = lexical_search.search(spark.createDataFrame(documents, "doc_id int, text string").repartition(5),
                                  spark.createDataFrame(items + items[:3], "item_id int, text string"), top=10)
    assert sorted(map(tuple, found.collect())) == plain_search(documents, items, 10)


def test_empty_tables(spark, tables):
    documents = spark.createDataFrame(tables[0], "doc_id int, text string")
    items = spark.createDataFrame(tables[1], "item_id int, text string")
    assert lexical_search.search(documents.limit(0), items).isEmpty()
    assert lexical_search.search(documents, items.limit(0)).isEmpty()
