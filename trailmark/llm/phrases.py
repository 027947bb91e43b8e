"""Mines phrases whose words occur together far more often than apart.

The text is read as bytes.  One prefix polynomial over a stretch of text gives
the Rabin-Karp fingerprint of every run of words in it by a subtraction and a
multiplication.  Tasks count fingerprints, the shuffle adds them up, and only
runs whose shorter parts are all frequent are counted at all.

With its count, every fingerprint carries a pointer to the part of the table
where it occurs first, and the range of a second, unrelated sum over its
letters.  In the last pass only the part that the pointer names writes a
frequent phrase out.  Fingerprints whose occurrences differ in the second sum
belong to several phrases; these are counted as text, and so are those that
their pointer no longer finds.

Defined results: a null or empty text has no words; a null language counts as
``und``; every repeated row counts again; an empty table gives no phrases.
"""

from __future__ import annotations

import functools
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.llm.bit_filter import bit_filter, may_hold
from trailmark.llm.scratch import written

STRETCH_BYTES = 1 << 20
COUNTED_AT_ONCE = 4_000_000
BASE = 0x9E3779B97F4A7C15
POINTER = 0x2545F4914F  # parts times this fit 64 bits
FOLDED = bytes(ord("\n") if chr(b) in ".,;:!?\n\v\f\r" else ord(" ") if b == 9 else b + 32 if 65 <= b <= 90 else b
               for b in range(256))
LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
WEIGHTS = np.random.default_rng(12).integers(1, 1 << 31, 256, np.int64)


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """``(language, text)`` in lower case, one line a piece and one blank between words.

    Texts of a language are joined up to about ``STRETCH_BYTES``; longer ones are cut between pieces.
    """
    def folded(texts: list[bytes]) -> Iterator[bytes]:
        text = re.sub(rb" {2,}", b" ", b"\n".join(texts).translate(FOLDED))
        start = 0
        while start < len(text):
            end = text.find(b"\n", start + STRETCH_BYTES)
            end = len(text) if end < 0 else end
            yield text[start:end]
            start = end + 1

    for batch in batches:
        waiting, sizes = defaultdict(list), Counter()
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            if text.is_valid:
                waiting[lang].append(text.as_py().encode())
                sizes[lang] += len(waiting[lang][-1])
                if sizes[lang] >= STRETCH_BYTES:
                    yield from ((lang, part) for part in folded(waiting.pop(lang)))
                    sizes[lang] = 0
        for lang, texts in waiting.items():
            yield from ((lang, part) for part in folded(texts))


@functools.lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    def row(base: int) -> np.ndarray:
        return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]), dtype=np.uint64)

    return row(BASE), row(pow(BASE, -1, 1 << 64))


class Runs:
    """Word runs of one stretch of text and their fingerprints."""

    def __init__(self, lang: str, text: bytes):
        self.codes = np.frombuffer(text, np.uint8)
        cut = self.codes == 10
        inside = np.concatenate([[False], ~(cut | (self.codes == 32)), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(cut)[self.starts] if len(text) else self.starts
        self.power, self.inverse = powers(1 << max(len(text), STRETCH_BYTES).bit_length())
        self.prefix = np.concatenate([np.zeros(1, np.uint64),
                                      np.cumsum(LETTERS[self.codes] * self.power[:len(text)], dtype=np.uint64)])
        self.sums = np.concatenate([[0], np.cumsum(WEIGHTS[self.codes])])
        self.salt = np.uint64(int.from_bytes(lang.encode().ljust(8, b"\0")[:8], "little") * BASE % (1 << 64))

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.prefix[ends] - self.prefix[starts]) * self.inverse[starts] + self.salt
        value = (value ^ (value >> np.uint64(32))) * np.uint64(BASE)
        return (value ^ (value >> np.uint64(29))).view(np.int64)

    def checks(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A second sum over the letters of each run, cut to 15 bits."""
        return ((self.sums[ends] - self.sums[starts]) >> 5 & 0x7FFF).astype(np.int16)

    def frequent(self, longest: int, known: int, masks: np.ndarray | None) -> Iterator[tuple]:
        """Per length: start, end and fingerprint of all runs that may be frequent.

        ``masks`` holds the frequent fingerprints of runs up to ``known`` words.
        """
        alive = np.ones(len(self.starts), bool)
        for n in range(1, longest + 1):
            if n > 1:
                alive = alive[:-1] & alive[1:]
                if n == 2:
                    alive &= self.piece[:-1] == self.piece[1:]
            first = np.flatnonzero(alive)
            starts, ends = self.starts[first], self.ends[first + n - 1]
            prints = self.fingerprints(starts, ends)
            if n <= known:
                held = may_hold(masks, prints)
                alive[first[~held]] = False
                starts, ends, prints = starts[held], ends[held], prints[held]
            yield n, starts, ends, prints


def same_text(codes: np.ndarray, starts: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the ``sizes`` (above 0) bytes from each of ``starts`` equal those from ``others``."""
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    step = np.arange(sizes.sum()) - np.repeat(first, sizes)
    ours = np.repeat(starts, sizes) + step
    theirs = np.minimum(np.repeat(others, sizes) + step, len(codes) - 1)
    return np.logical_and.reduceat(codes[ours] == codes[theirs], first)


def count_texts(text: bytes, starts: np.ndarray, ends: np.ndarray, prints: np.ndarray) -> Counter:
    """Occurrences per phrase text: those of a fingerprint are compared with the first of them."""
    counts: Counter = Counter()
    if not len(starts):
        return counts
    _, pointer, group = np.unique(prints, return_index=True, return_inverse=True)
    sizes, leader = ends - starts, pointer[group]
    same = same_text(np.frombuffer(text, np.uint8), starts, starts[leader], sizes) & (sizes == sizes[leader])
    for at, n in zip(pointer, np.bincount(group[same], minlength=len(pointer)).tolist()):
        counts[text[starts[at]:ends[at]]] += n
    for at in np.flatnonzero(~same):  # another phrase with the same fingerprint
        counts[text[starts[at]:ends[at]]] += 1
    return counts


def frequent_runs(texts: DataFrame, shortest: int, longest: int, min_count: int, masks=None) -> DataFrame:
    """Fingerprints that occur ``min_count`` times or more among runs of ``shortest`` to ``longest`` words.

    ``part`` points to the first part of the table that holds one, and ``low`` and ``high`` bound its second sum.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for lang, text in stretches(batches):
            runs = Runs(lang, text)
            for n, starts, ends, prints in runs.frequent(longest, shortest - 1, masks and masks.value):
                if n >= shortest:
                    found.append((prints, runs.checks(starts, ends)))
                    waiting += len(prints)
            if waiting > COUNTED_AT_ONCE:
                yield totals(found)
                found, waiting = [], 0
        if waiting:
            yield totals(found)

    def totals(found: list[tuple]) -> pa.RecordBatch:
        prints, checks = map(np.concatenate, zip(*found))
        order = np.argsort(prints)
        prints, checks = prints[order], checks[order]
        first = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
        columns = {"print": prints[first], "count": np.diff(np.append(first, len(prints))),
                   "part": np.full(len(first), TaskContext.get().partitionId(), np.int32),
                   "low": np.minimum.reduceat(checks, first), "high": np.maximum.reduceat(checks, first)}
        return pa.RecordBatch.from_pydict({name: pa.array(column) for name, column in columns.items()})

    counts = texts.mapInArrow(counted, "print bigint, count bigint, part int, low smallint, high smallint")
    return counts.groupBy("print").agg(F.sum("count").alias("count"), F.min("part").alias("part"), F.min("low").alias("low"),
                                       F.max("high").alias("high")).where(F.col("count") >= min_count)


PHRASES = "print bigint, lang string, words int, phrase string, count bigint"


def phrase_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((),) * 5
    kinds = (pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.int64())
    arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
    arrays[3] = arrays[3].cast(pa.string())
    return pa.RecordBatch.from_arrays(arrays, names=["print", "lang", "words", "phrase", "count"])


def spelled_out(texts: DataFrame, frequent: DataFrame, longest: int) -> DataFrame:
    """The phrase of every fingerprint, from the part it points to; with a null phrase, how many words a language has."""
    masks = bit_filter(frequent.select("print"))
    pointers = bit_filter(frequent.select(F.expr(f"print ^ (part * {POINTER}L)")))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, words, here = set(), Counter(), np.int64(TaskContext.get().partitionId() * POINTER)
        for lang, text in stretches(batches):
            runs, rows = Runs(lang, text), []
            words[lang] += len(runs.starts)
            for n, starts, ends, prints in runs.frequent(longest, longest, masks.value):
                prints, at = np.unique(prints, return_index=True)
                pointed = may_hold(pointers.value, prints ^ here)
                for value, start, end in zip(prints[pointed].tolist(), starts[at[pointed]].tolist(), ends[at[pointed]].tolist()):
                    if value not in known:
                        known.add(value)
                        rows.append((value, lang, n, text[start:end], 0))
            yield phrase_rows(rows)
        yield phrase_rows([(None, lang, 0, None, count) for lang, count in words.items()])

    return texts.mapInArrow(spelled, PHRASES)


def counted_as_text(texts: DataFrame, doubtful: DataFrame, longest: int, frequent: DataFrame) -> DataFrame:
    """Phrases of ``doubtful`` fingerprints, told apart and counted by their text."""
    masks, wanted = bit_filter(frequent.select("print")), bit_filter(doubtful.select("print"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in stretches(batches):
            runs, rows = Runs(lang, text), []
            for n, starts, ends, prints in runs.frequent(longest, longest, masks.value):
                held = may_hold(wanted.value, prints)
                counts = count_texts(text, starts[held], ends[held], prints[held])
                if counts:
                    one = Runs(lang, b"\n".join(counts))
                    cuts = np.cumsum([len(phrase) + 1 for phrase in counts])
                    values = one.fingerprints(np.append(0, cuts[:-1]), cuts - 1).tolist()
                    rows += [(value, lang, n, phrase, count) for value, (phrase, count) in zip(values, counts.items())]
            yield phrase_rows(rows)

    return (texts.mapInArrow(counted, PHRASES).join(doubtful.select("print"), "print", "left_semi")
            .groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")))


def frequent_phrases(documents: DataFrame, longest: int, min_count: int) -> DataFrame:
    """``(lang, phrase, words, count)`` of all frequent runs; with a null phrase, all words of the language."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    known, masks, frequent = 0, None, None
    for upto in sorted({1, min(2, longest), longest}):
        level = written(frequent_runs(texts, known + 1, upto, min_count, masks), "frequent")
        frequent = level if frequent is None else frequent.union(level)
        known, masks = upto, bit_filter(frequent.select("print"))
    spelled = written(spelled_out(texts, frequent, longest), "spelled")
    sure = frequent.where("low = high").select("print", F.col("count").alias("total"))
    found = spelled.where("phrase is not null").join(sure, "print")
    columns = ["lang", "phrase", "words"]
    phrases = found.groupBy("print").agg(*[F.first(c).alias(c) for c in columns], F.first("total").alias("count"))
    words = spelled.where("phrase is null").groupBy(*columns).agg(F.sum("count").alias("count"))
    result = phrases.select(*words.columns).union(words)
    doubtful = written(frequent.join(phrases.select("print"), "print", "left_anti"), "doubtful")
    if not doubtful.isEmpty():
        recounted = counted_as_text(texts, doubtful, longest, frequent).where(F.col("count") >= min_count)
        result = result.union(recounted.select(*words.columns))
    return result


def part(first: Column | int, size: Column | int) -> Column:
    """``size`` words of the phrase from the ``first`` on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(documents: DataFrame, longest: int = 4, min_count: int = 30, cover_percent: int = 80,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases per language by how seldom their parts occur without each other.

    A phrase scores two million times its count, divided by the counts of its
    two parts, at the cut that scores lowest.  Phrases that mostly occur inside
    a longer frequent one are left out.
    """
    phrases = written(frequent_phrases(documents, longest, min_count), "phrases")
    counts = phrases.where("phrase is not null").select("lang", "phrase", "count")
    candidates = phrases.where("words > 1").withColumnRenamed("count", "a")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"),
        part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    cuts = (cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"])
            .join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (l + r)")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda first: part(first, size))))
    covers = (candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(covers, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < cover_percent * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    words = phrases.where("phrase is null").select("lang", F.col("count").alias("n"))
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language in ``documents``."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
