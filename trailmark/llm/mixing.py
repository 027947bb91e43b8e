"""Mixes sources to target weights and deals the result out to shards.

The documents of a source are laid end to end in a permuted order, and that
line is cut into blocks of equal word counts.  A splitting tree halves the
shards again and again and draws, by a multivariate hypergeometric law, how
many blocks of every source go to either half; so shares are exact overall
and as mixed within each shard as one global shuffle would make them.  As the
line is permuted already, each shard takes its blocks as one stretch of it.
Only a document that lies across the end of a stretch is cut, and every shard
gets exactly the words it was dealt.  The documents of a shard are shuffled
locally.  A source whose target exceeds its size is read a second time from
the start of its line.

Positions come from word sums per slot of a source, so no task sees more of
a source than one slot.  Only one row per source reaches the driver.

Defined results: a null source is a source of its own, after all others; a
text without words, or null, has size 0 and is never taken; repeated rows
count as often as they occur; an empty table gives none.  Rerunning gives
the same mix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.llm.scratch import written

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
WEIGHTS = (3, 1, 2)
VOLUME = 1.5
MOST_REPEATS = 2
SHARDS = 64
BLOCK_WORDS = 1024
SLOTS = 4096
SEED = 20240101
MOST_BLOCKS = 10**8  # beyond it blocks grow, as the draws are limited to 10**9 blocks


def targets(sizes: list[int], weights=WEIGHTS, volume: float = VOLUME) -> list[float]:
    """Words wanted of each source, by repeating weights; none above ``MOST_REPEATS`` times its size."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    wanted, capped = [0.0] * len(sizes), set()
    while len(capped) < len(sizes):
        left = volume * sum(sizes) - sum(MOST_REPEATS * sizes[i] for i in capped)
        shared = sum(w for i, w in enumerate(weight) if i not in capped)
        wanted = [float(MOST_REPEATS * sizes[i]) if i in capped else left * w / shared for i, w in enumerate(weight)]
        above = {i for i, w in enumerate(wanted) if i not in capped and w > MOST_REPEATS * sizes[i]}
        if not above:
            break
        capped |= above
    return [min(w, float(MOST_REPEATS * s)) for w, s in zip(wanted, sizes)]


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of every source (columns) for every shard (rows); each column sums to the source's quota."""
    if shards == 1 or not quotas.sum():
        return np.repeat(quotas[None, :], shards, axis=0)
    half = shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.vstack([split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)])


def plan_sources(totals: list[tuple[str, int]], weights, volume: float, shards: int, seed: int) -> list[tuple]:
    """One row per source: size, target, words to take, and where on its line each shard's stretch ends."""
    totals = sorted(totals, key=lambda t: (t[0] == "", t[0]))
    sizes = [size for _, size in totals]
    wanted = targets(sizes, weights, volume)
    words = [min(round(t), MOST_REPEATS * s) for t, s in zip(wanted, sizes)]
    block = max(BLOCK_WORDS, sum(words) // MOST_BLOCKS)
    quotas = np.array([-(-w // block) for w in words], np.int64)
    rng = np.random.default_rng(seed)
    dealt = split_quotas(quotas, shards, rng).cumsum(axis=0)
    return [(key, size, wanted[i], words[i], [int(n) * words[i] // max(1, int(quotas[i])) for n in dealt[:, i]])
            for i, (key, size) in enumerate(totals)]


PLAN = "source_key string, source_size bigint, target double, source_words bigint, ends array<bigint>"


def word_count(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("bigint")


def mix(documents: DataFrame, columns: list[str] | None = None, weights=WEIGHTS, volume: float = VOLUME,
        shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target``, ``taken`` and their ``draws``.

    ``draws`` lists the parts taken of a document, by reading and place: the
    shard that a part goes to, the words before it, and its own words.  Other
    columns of these names are replaced; ``columns`` names those of the
    documents to carry along.
    """
    spark = documents.sparkSession
    columns = columns or documents.columns
    order = F.xxhash64(F.lit(seed), "doc_id", "source", "text")
    placed = written(documents.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"), word_count(F.col("text")).alias("size"),
        order.alias("order"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
        F.pmod(order, F.lit(SLOTS)).alias("slot")), "mixing")
    slots = placed.groupBy("source_key", "slot").agg(F.sum("size").alias("words"))
    totals = [tuple(r) for r in slots.groupBy("source_key").agg(F.sum("words")).collect()]
    plan = spark.createDataFrame(plan_sources(totals, weights, volume, shards, seed), PLAN)
    earlier = Window.partitionBy("source_key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slots.select("source_key", "slot", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("slot_start"))
    before = Window.partitionBy("source_key", "slot").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    lined = (placed.join(starts, ["source_key", "slot"])
             .withColumn("start", F.col("slot_start") + F.coalesce(F.sum("size").over(before), F.lit(0)))
             .join(plan, "source_key"))

    def shard_at(place: Column) -> Column:
        return F.size(F.filter("ends", lambda end: end <= place))

    def parts(reading: Column) -> Column:
        start = F.col("start") + reading * F.col("source_size")
        stop = F.least(start + F.col("size"), F.col("source_words"))

        def part(shard: Column) -> Column:
            first = F.greatest(start, F.when(shard > 0, F.get("ends", shard - 1)).otherwise(0))
            return F.struct(shard.alias("shard"), (first - start).alias("skipped"),
                            (F.least(stop, F.get("ends", shard)) - first).alias("words"))

        return F.when(start < stop, F.transform(F.sequence(shard_at(start), shard_at(stop - 1)), part))

    readings = F.array(*[F.coalesce(parts(F.lit(i)), F.array()) for i in range(MOST_REPEATS)])
    draws = F.filter(F.flatten(readings), lambda d: d["words"] > 0)
    taken = F.aggregate("draws", F.lit(0).cast("bigint"), lambda total, d: total + d["words"])
    added = ("size", "source_size", "target", "taken", "draws")
    kept = [F.col(f"document.`{c}`") for c in columns if c not in added]
    return lined.withColumn("draws", draws).select(*kept, "size", "source_size", "target", taken.alias("taken"), "draws")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: a row of ``documents`` for every part taken, by shard and shuffled within it."""
    columns = documents.columns
    drawn = mix(documents, **options).select("*", F.explode("draws").alias("draw"))
    own_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)),
                                     (F.col("draw.skipped") + 1).cast("int"), F.col("draw.words").cast("int")), "")
    text = F.when(F.col("draw.words") < F.col("size"), own_words).otherwise(F.col("text"))
    cut = {"text": text} | ({"n_chars": F.length("text").cast(documents.schema["n_chars"].dataType)}
                            if "n_chars" in columns else {})
    return (drawn.withColumn("text", cut.pop("text")).withColumns(cut)
            .withColumn("place", F.xxhash64("doc_id", "text", "draw.shard"))
            .repartitionByRange("draw.shard", "place").sortWithinPartitions("draw.shard", "place").select(*columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document goes into the mix of all sources, and to which shards."""
    mixed = mix(spark.read.parquet(f"{tables_dir}/documents.parquet"), columns=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "draws")
