"""Fingerprints of texts that differ in few places when the texts differ by few edits.

All texts are read by the same random walk.  At every step the walk writes down
the character it stands on, and a coin shared by all texts decides by step and
character whether it moves on.  After an insertion, a deletion or a change two walks soon fall
into step again, so edits become few differing places.  A
fingerprint samples ``SLOTS`` places of what the walk wrote, spread evenly over
the whole text, and keeps a few bits of each.  Texts of different lengths still
share most places, as a longer text only replaces some of them.

Texts with like fingerprints are found by bands: a band is a few of the
sampled places, and texts that agree on all of them meet and are compared on
the whole fingerprint.  Every member of a bucket is first compared with its
smallest document; only the few that are unlike it meet the others.

Defined results: a null text is an empty one; all empty texts share one
fingerprint, which is unlike any other.  Documents without an id follow all
others.  Of documents with equal ids, the smaller text comes first.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.components import components
from trailmark.llm.scratch import written

SLOTS = 256
PERIOD = 128  # the coins repeat after so many steps
LANE = 4096
CHARACTERS_AT_ONCE = 4 << 20
RANGE_BYTES = 64 << 20
LONGEST = 1 << 45
BANDS, BAND_SLOTS, BAND_STEP = 21, 16, 12  # long enough that texts hardly ever meet by chance
PART_MEMBERS = 4096
EMPTY = "-" * SLOTS


class Walk:
    """Shared randomness: coins per step and character, and places and bits to sample."""

    def __init__(self):
        rng = np.random.default_rng(13)
        coins = rng.random((PERIOD, 256)) < 0.5
        coins[0] = True  # no walk stands still for a whole period
        stay = np.empty((PERIOD, 256), np.int64)
        wait = np.zeros(256, np.int64)
        for step in range(2 * PERIOD - 1, -1, -1):
            wait = np.where(coins[step % PERIOD], 1, wait + 1)
            stay[step % PERIOD] = wait
        self.stay = stay.ravel()  # steps on a letter that is reached at a step, at 256 * step + letter
        # Rising places per slot, so drawn that for any length the last one below it may be any place alike.
        places = [np.zeros(SLOTS)]
        while places[-1].min() < LONGEST:
            places.append(np.minimum(np.ceil((places[-1] + 1) / rng.random(SLOTS)) - 1, LONGEST))
        self.places = np.stack(places, axis=1).astype(np.int64)
        self.bits = rng.integers(0, 16, (SLOTS, 256), np.uint8)


@functools.cache
def shared_walk() -> Walk:
    return Walk()


def stays(letters: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many steps the walk stays on every letter of the texts joined in ``letters``.

    Texts are cut into lanes that walk side by side.  A lane starts where the
    one before it ended, which is a guess at first; lanes that guessed wrong
    walk again.  Walks meet quickly, so few do so more than once.
    """
    stay = shared_walk().stay
    lanes = -(-lengths // LANE)
    within = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    begin = np.repeat(first, lanes) + within * LANE
    size = np.minimum(np.repeat(first + lengths, lanes) - begin, LANE)
    entry, end = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int64)
    found = np.empty(len(letters), np.uint8)
    todo = np.arange(len(begin))
    while len(todo):
        todo = todo[np.argsort(-size[todo], kind="stable")]
        at, now = begin[todo], entry[todo]
        for walking in np.searchsorted(-size[todo], -np.arange(size[todo[0]]), side="left"):
            at, here = at[:walking], now[:walking]
            waits = stay[(here << 8) + letters[at]]
            found[at] = waits
            here += waits
            here &= PERIOD - 1
            at += 1
        end[todo] = now
        todo = np.sort(todo) + 1
        todo = todo[todo < len(begin)]
        todo = todo[(within[todo] > 0) & (entry[todo] != end[todo - 1])]
        entry[todo] = end[todo - 1]
    return found


def fingerprints(texts: list[str]) -> list[str]:
    """``SLOTS`` hexadecimal digits per text."""
    walk, slots = shared_walk(), np.arange(SLOTS)
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint8).reshape(-1, 4)
    letters = points[:, 0] ^ points[:, 1] * np.uint8(31)
    lengths = np.array([len(text) for text in texts], np.int64)
    first = np.cumsum(lengths) - lengths
    waits = stays(letters, first, lengths)
    found = []
    for start, length in zip(first.tolist(), lengths.tolist()):
        digits, time = np.zeros(SLOTS, np.uint8), 0
        for at in range(start, start + length, CHARACTERS_AT_ONCE):
            part = slice(at, min(at + CHARACTERS_AT_ONCE, start + length))
            left = time + np.cumsum(waits[part], dtype=np.int64)  # when the walk leaves each letter
            place = walk.places[slots, np.count_nonzero(walk.places < left[-1], axis=1) - 1]
            new = np.flatnonzero(place >= time)
            digits[new] = walk.bits[new, letters[part][np.searchsorted(left, place[new], side="right")]]
            time = int(left[-1])
        found.append(digits.tobytes().translate(b"0123456789abcdef" + bytes(240)).decode() if length else EMPTY)
    return found


def digits(column: pa.Array) -> np.ndarray:
    """One row of ``SLOTS`` bytes per fingerprint."""
    return np.frombuffer("".join(column.to_pylist()).encode(), np.uint8).reshape(-1, SLOTS)


def likeness(ours: list[str], theirs: list[str]) -> np.ndarray:
    """Share of equal places per pair of fingerprints, from 0 to 1."""
    return (digits(pa.array(ours, pa.string())) == digits(pa.array(theirs, pa.string()))).mean(axis=1)


def edited(text: str, following: str) -> str:
    """The text, its last half overwritten by the start of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def in_ranges(documents: DataFrame) -> DataFrame:
    """``(range, guest, doc_id, text)``: documents dealt by ranges of their ids.

    Every range also gets the first document of the next one as a guest, and
    the last range the very first document, so each document meets its successor.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = math.ceil(size / RANGE_BYTES)
    cuts = [i / ranges for i in range(1, ranges)]
    bounds = np.unique(documents.agg(F.percentile_approx("doc_id", cuts, 10 * ranges)).first()[0] or []
                       if cuts else []).astype(np.int64)

    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.fill_null(np.iinfo(np.int64).max)), pa.int32())

    place = F.arrow_udf(range_of, "int")(F.col("doc_id").cast("long"))
    firsts = dict(documents.select("doc_id").withColumn("range", place).groupBy("range").agg(F.min("doc_id")).collect())
    filled = sorted(firsts)
    hosts = {firsts[place]: filled[i - 1] for i, place in enumerate(filled)}  # one entry a range

    def targets(ids: pa.Array) -> pa.Array:
        return pa.array([[2 * place] + ([2 * hosts[i] + 1] if i in hosts and i is not None else [])
                         for i, place in zip(ids.to_pylist(), range_of(ids).to_pylist())], pa.list_(pa.int32()))

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .select(F.explode(F.arrow_udf(targets, "array<int>")("doc_id")).alias("target"), "doc_id", "text")
            .select(F.expr("target div 2").cast("int").alias("range"), (F.col("target") % 2).alias("guest"), "doc_id", "text"))


def with_next(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and their likeness to each other and to the next document."""

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        """Lists of ``(doc_id, text, next text)`` of bounded length."""
        found, size, waiting, first = [], 0, None, None
        for batch in batches:
            for place, guest, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("range", "guest", "doc_id")),
                                                  batch.column("text")):
                text = text.as_py()
                if waiting and waiting[0] == place:
                    found.append((*waiting[1:], text))
                    size += len(text)
                elif waiting:  # a single range of documents without ids has no guest
                    found.append((*waiting[1:], first))
                if not waiting or waiting[0] != place:
                    first = text
                waiting = None if guest else (place, doc_id, text)
                if size > CHARACTERS_AT_ONCE:
                    yield found
                    found, size = [], 0
        if waiting:
            found.append((*waiting[1:], first))
        if found:
            yield found

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in neighbours(batches):
            ids, texts, following = zip(*rows)
            changed = [edited(*pair) for pair in zip(texts, following)]
            ours, theirs = fingerprints(list(texts)), fingerprints(changed)
            after = ours[1:] + fingerprints([following[-1]])
            for i in range(len(rows) - 1):
                if following[i] is not texts[i + 1]:  # the next row starts another range
                    after[i] = fingerprints([following[i]])[0]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()),
                "n_chars": pa.array([len(text) for text in texts], pa.int64()),
                "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in changed],
                "fingerprint": ours,
                "edited_fingerprint": theirs,
                "near_edited": likeness(ours, theirs),
                "near_next": likeness(ours, after),
            })

    return (in_ranges(documents).repartition("range").sortWithinPartitions("range", "guest", F.asc_nulls_last("doc_id"), "text")
            .mapInArrow(printed, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double"))


def like_pairs(members: DataFrame, least: float) -> DataFrame:
    """``(leader, doc_id, print, near)``: whether each member's fingerprint is like its leader's."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = (digits(batch.column("print")) == digits(batch.column("leader_print"))).mean(axis=1) >= least
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(near)], names=["leader", "doc_id", "print", "near"])

    return members.select("leader", "doc_id", "print", "leader_print").mapInArrow(
        compared, "leader bigint, doc_id bigint, print string, near boolean")


def links_of_visitors(rows: DataFrame, least: float) -> DataFrame:
    """Links of visiting members with like ones of each ``(leader, part)``; one link joins whole groups."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, hosts, links = None, [], []
        for batch in batches:
            for leader, part, visits, doc_id, near, text in zip(*(column.to_pylist() for column in batch.columns)):
                if key != (leader, part):
                    key, hosts, table = (leader, part), [], None
                if not visits:
                    hosts.append((doc_id, near, text))
                    continue
                if table is None:
                    ids = np.array([host[0] for host in hosts])
                    group = np.where([host[1] for host in hosts], -1, np.arange(len(hosts)))
                    table = digits(pa.array([host[2] for host in hosts]))
                found = np.flatnonzero((table == np.frombuffer(text.encode(), np.uint8)).mean(axis=1) >= least)
                groups, one_of_each = np.unique(group[found], return_index=True)
                links += [(doc_id, int(other)) for other in ids[found[one_of_each]]]
                group[np.isin(group, groups[1:])] = groups[0] if len(groups) else 0
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links if a != b],
                                             pa.schema([("a", pa.int64()), ("b", pa.int64())]))
            links = []

    return (rows.select("leader", "part", "visits", "doc_id", "near", "print").repartition("leader", "part")
            .sortWithinPartitions("leader", "part", "visits").mapInArrow(checked, "a bigint, b bigint"))


def like_groups(prints: DataFrame, least: float = 0.9) -> DataFrame:
    """``(doc_id, group_id)`` of all fingerprints in ``prints(doc_id, fingerprint)`` that are like another, smaller one.

    ``doc_id`` is the smallest document with that fingerprint.

    ``group_id`` is the smallest document that can be reached over likenesses of ``least`` or more.
    """
    prints = prints.withColumnRenamed("fingerprint", "print")
    sets = written(prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("doc_id")), "prints")
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                        lambda i: F.xxhash64(i, F.substring("print", i * BAND_STEP + 1, F.lit(BAND_SLOTS))))
    placed = sets.select("doc_id", F.explode(bands).alias("bucket"))
    leaders = placed.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    attached = placed.join(leaders, "bucket").where("doc_id <> leader").select("leader", "doc_id").distinct()
    members = written(like_pairs(
        attached.join(sets, "doc_id").join(sets.toDF("leader_print", "leader"), "leader"), least), "members")
    alone = members.where("not near")
    parts = members.groupBy("leader").agg(F.count("*").alias("n"), F.expr("count_if(not near)").alias("alone")).where(
        "alone > 0").select("leader", F.ceil(F.col("n") / PART_MEMBERS).cast("int").alias("parts"))
    hosts = members.join(parts, "leader").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    visitors = alone.join(parts, "leader").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    visits = hosts.withColumn("visits", F.lit(False)).unionByName(visitors.withColumn("visits", F.lit(True)))
    links = members.where("near").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    return components(links.union(links_of_visitors(visits, least))).toDF("doc_id", "group_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, how they react to edits, and the group of like documents each belongs to."""
    found = written(with_next(spark.read.parquet(f"{tables_dir}/documents.parquet")), "fingerprints")
    name = F.unhex(F.md5("fingerprint")).alias("name")
    first = found.groupBy(name).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    groups = like_groups(found.select("doc_id", "fingerprint")).toDF("first_id", "group_id")
    known = first.join(groups, "first_id", "left").where("n > 1 or group_id is not null").select(
        "name", F.coalesce("group_id", "first_id").alias("group_id"))
    return found.withColumn("name", name).join(known, "name", "left").select(
        *found.columns, F.coalesce("group_id", "doc_id").alias("group_id"))
