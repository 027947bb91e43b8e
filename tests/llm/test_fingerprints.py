"""Edit-tolerant fingerprints against plain walks and all pairs; all texts are made up for the test."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from trailmark.llm import fingerprints as prints


def plain_fingerprint(text):
    """The walk written out step by step, then sampled."""
    walk = prints.shared_walk()
    written, step = [], 0
    for letter in ((ord(c) & 255) ^ (31 * (ord(c) >> 8 & 255)) & 255 for c in text):
        stay = int(walk.stay[step % prints.PERIOD * 256 + letter])
        written += [letter] * stay
        step += stay
    places = [max(p for p in row if p < step) for row in walk.places.tolist()] if text else []
    return "".join(f"{walk.bits[slot, written[p]]:x}" for slot, p in enumerate(places)) or prints.EMPTY


def test_equals_plain_walk(monkeypatch):
    monkeypatch.setattr(prints, "LANE", 50)
    monkeypatch.setattr(prints, "CHARACTERS_AT_ONCE", 300)
    rng = random.Random(1)
    texts = ["", "a", "aaaaaaaa" * 100, "日本語 text", *("".join(rng.choices("abcdeé 日", k=rng.randrange(900))) for _ in range(20))]
    assert prints.fingerprints(texts) == [plain_fingerprint(text) for text in texts]


def test_few_edits_keep_most_places():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefghijklmnop ", k=3000)) for _ in range(40)]
    changed = [text[:500] + "inserted" + text[500:2000] + text[2003:] for text in texts]
    assert np.median(prints.likeness(prints.fingerprints(texts), prints.fingerprints(changed))) > 0.8
    assert prints.likeness(prints.fingerprints(texts), prints.fingerprints(texts[1:] + texts[:1])).max() < 0.4


@pytest.mark.parametrize("range_bytes", [prints.RANGE_BYTES, 500])
def test_every_document_meets_the_next(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(prints, "RANGE_BYTES", range_bytes)
    rng = random.Random(3)
    rows = [(7 * i, "".join(rng.choices("abc é日", k=rng.randrange(60)))) for i in range(80)] + [(3, None), (4, "")]
    found = {r.doc_id: r for r in prints.with_next(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert len(found) == len(rows)
    rows.sort()
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following, row = text or "", following or "", found[doc_id]
        half = len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        ours, theirs, after = map(plain_fingerprint, (text, changed, following))
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (ours, theirs)
        assert (row.near_edited, row.near_next) == (prints.likeness([ours], [theirs])[0], prints.likeness([ours], [after])[0])


@pytest.mark.parametrize("rows", [[], [(1, "alone")], [(None, "x"), (None, "y")], [(1, "a"), (1, "b"), (None, "c")]])
def test_few_documents(spark, rows):
    found = prints.with_next(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(found) == len(rows)


@pytest.mark.parametrize("part_members", [prints.PART_MEMBERS, 3])
def test_groups_equal_all_pairs(spark, monkeypatch, part_members):
    monkeypatch.setattr(prints, "PART_MEMBERS", part_members)
    rng = random.Random(6)
    rows = []
    for _ in range(12):
        base = rng.choices("0123456789abcdef", k=prints.SLOTS)
        for _ in range(8):
            rows.append((len(rows), "".join(base)))
            for place in rng.sample(range(prints.SLOTS), rng.choice([0, 5, 40])):
                base[place] = rng.choice("0123456789abcdef")
    table = prints.digits(pa.array([text for _, text in rows]))
    group = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            near = np.flatnonzero((table == table[i]).mean(axis=1) >= 0.9)
            lowest = min(group[j] for j in near)
            for j in near:
                group[j] = min(group[j], lowest)
    found = prints.like_groups(spark.createDataFrame(rows, "doc_id bigint, fingerprint string"))
    known = {r.doc_id: r.group_id for r in found.collect()}
    first = {}
    for doc_id, text in rows:
        first.setdefault(text, doc_id)
    assert [known.get(first[text], first[text]) for _, text in rows] == group
