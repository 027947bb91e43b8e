"""Phrase mining against a plain count of every word run; all texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailmark.llm import phrases


def plain_collocations(rows, longest, min_count, cover_percent, top):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            for n in range(1, longest + 1):
                counts.update((lang, tuple(found[i:i + n])) for i in range(len(found) - n + 1))
    frequent = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    covered = set()
    for (lang, phrase), longer in frequent.items():
        for n in range(2, len(phrase)):
            for i in range(len(phrase) - n + 1):
                if 100 * longer >= cover_percent * counts[lang, phrase[i:i + n]]:
                    covered.add((lang, phrase[i:i + n]))
    result = []
    for lang in sorted(words):
        found = []
        for key, a in frequent.items():
            if key[0] == lang and key not in covered:
                cuts = [(counts[lang, key[1][:k]], counts[lang, key[1][k:]]) for k in range(1, len(key[1]))]
                score, _, (left, right) = min((2_000_000 * a // (x + y), k, (x, y)) for k, (x, y) in enumerate(cuts))
                found.append((-score, -a, " ".join(key[1]).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return result


def made_up_rows():
    rng = random.Random(5)
    words = ["Alpha", "beta", "gämma", "ÄÖ", "x", "the", "the", "the", "of", "日本"]
    rows = [("en", None), ("en", ""), (None, "."), ("fr", " \t "), ("de", "lone")]
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\xa0"])
                       for _ in range(rng.randrange(1, 60)))
        rows.append((rng.choice(["en", "en", "de", None]), text + rng.choice(["", "once upon a time", "new york city"])))
    return rows + rows[-20:]


@pytest.mark.parametrize("top", [2000, 7])
def test_equals_plain_counts(spark, monkeypatch, top):
    rows = made_up_rows()
    documents = spark.createDataFrame([(i, *r, "extra") for i, r in enumerate(rows)],
                                      "doc_id int, lang string, text string, phrase string")
    found = phrases.collocations(documents, min_count=10, top=top)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 4, 10, 80, top)


def test_shared_fingerprints_and_lost_pointers_are_recounted(spark, monkeypatch):
    """Half of the fingerprints are made to look shared, and others to point nowhere."""
    rows = made_up_rows()
    documents = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, lang string, text string")
    counted = phrases.frequent_runs

    def doubtful(*arguments):
        return counted(*arguments).withColumn("high", F.expr("if(print % 2 = 0, low + 1, high)")).withColumn(
            "part", F.expr("if(print % 3 = 0, 999, part)"))

    monkeypatch.setattr(phrases, "frequent_runs", doubtful)
    found = phrases.collocations(documents, min_count=10)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 4, 10, 80, 2000)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()


def test_phrases_that_share_a_fingerprint_are_told_apart():
    text = b"aa bb aa cc bb aa"
    starts = np.array([0, 3, 6, 9, 12, 15])
    assert phrases.count_texts(text, starts, starts + 2, np.zeros(6, np.int64)) == {b"aa": 3, b"bb": 2, b"cc": 1}


def test_long_texts_are_cut_between_pieces():
    text = "one two\n" * 400_000
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    parts = [part for _, part in phrases.stretches([batch])]
    assert len(parts) == 4 or len(parts) == 3
    assert b"\n".join(parts).split() == text.encode().split()
