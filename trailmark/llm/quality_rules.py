"""Rule-based quality filter: a threshold table compiled into one projection.

Every measure is a built-in Spark expression over the whole text, so the
filter runs inside the scan: no shuffle and no Python.

Stop words are recognised whatever their case and the punctuation around
them.  Their share decides only over texts long enough to be expected to hold
some, in languages whose stop words are known: not over texts mainly in other
than Latin letters, nor over those whose ``lang``, if there is such a column,
names another language.

Defined results: a null or blank text has no words and fails; repeated rows
are judged alike; columns besides ``doc_id``, ``text`` and ``lang`` are never
read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
_BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "“”„‘’‚«»‹›…–—¿¡"

# Clean prose has a stop word in every four or five; of 50 words, one text in 10,000 or fewer has none.
STOP_WORD_TEXT = 50
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it with as was on be by this from at or are an "
    "le la les de des du et un une est que qui dans pour par sur au pas avec ce "
    "der die das und zu den von mit ein eine ist im auf nicht als auch für dem "
    "el los las del y en por con para se su al lo como más no"
).split()

# Measure, lowest and highest accepted value (None: open).
THRESHOLDS: tuple[tuple[str, float | None, float | None], ...] = (
    ("mean_word_length", 2.0, 14.0),
    ("symbols_per_word", None, 0.3),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also when lambdas inside refer to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for null and blank texts."""
    return let(F.btrim(text, F.lit(_BLANKS)), lambda t: F.when(F.length(t) > 0, F.split(t, WORD_GAP)).otherwise(
        F.array().cast("array<string>")))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words lying in a run of ``window`` words that the text holds more than once."""

    def covered(hashes: Column) -> Column:
        # Equal windows become neighbours once sorted; their starts, sorted again, give the covered length.
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(p: Column) -> Column:
            def same(i: Column, j: Column) -> Column:
                return F.coalesce(F.get(p, i)["h"] == F.get(p, j)["h"], F.lit(False))

            marked = F.filter(p, lambda x, i: (F.when(i > 0, same(i, i - 1)).otherwise(False)) | same(i, i + 1))
            return F.sort_array(F.transform(marked, lambda x: x["i"]))

        def length(s: Column) -> Column:
            steps = F.transform(s, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - x, F.lit(window))))
            return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, x: a + x)

        return let(let(placed, starts), length)

    def windows(h: Column) -> Column:
        parts = lambda i: [F.get(h, i + k) for k in range(window)]
        return F.transform(F.sequence(F.lit(0), F.size(h) - window), lambda i: F.xxhash64(*parts(i)))

    per_window = let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return F.when(F.size(words) <= window, F.lit(0).cast("bigint")).otherwise(let(
        per_window,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")).otherwise(covered(h))))


def verdict(thresholds=THRESHOLDS) -> Column:
    """One boolean expression that holds when every measure that applies lies within its bounds."""
    passed = F.lit(True)
    for name, low, high in thresholds:
        within = F.lit(True)
        if low is not None:
            within = within & (F.col(name) >= low)
        if high is not None:
            within = within & (F.col(name) <= high)
        passed = passed & (within | ~F.col("expects_stop_words") if name == "stop_word_share" else within)
    return passed


def expects_stop_words(text: Column, words: Column, language: Column) -> Column:
    """Whether a clean text of this length, script and language would hold known stop words."""
    known = F.coalesce(F.substring_index(F.lower(F.translate(language, "_", "-")), "-", 1).isin(*STOP_WORD_LANGUAGES), F.lit(True))
    latin = F.octet_length(text) < 1.5 * F.length(text)  # letters of other scripts take two bytes or more
    return (F.size(words) >= STOP_WORD_TEXT) & known & latin


def measure(documents: DataFrame, thresholds=THRESHOLDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per document: the counted measures, ``base_failed`` and ``kept``, after the columns named by ``carry``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    language = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None).cast("string")

    def stop_words(words: Column) -> Column:
        return F.size(F.filter(words, lambda w: F.btrim(F.lower(w), F.lit(PUNCTUATION)).isin(STOP_WORDS)))

    def measures(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(_BLANKS))) > 0)
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("lines"), F.size(F.array_distinct(x)).alias("distinct"))).alias("l"),
            repeated_words(words).alias("n_repeat_words"),
            stop_words(words).alias("stop_words"),
            expects_stop_words(text, words, language).alias("expects_stop_words"),
        )

    one = F.greatest(F.col("n_words"), F.lit(1))
    counted = documents.select("doc_id", *carry, let(words_of(text), measures).alias("m")).select(
        "doc_id", *carry, "m.n_words", "m.word_chars", "m.n_symbols",
        (F.col("m.l.lines") - F.col("m.l.distinct")).cast("bigint").alias("n_dup_lines"),
        "m.n_repeat_words", "m.stop_words", "m.expects_stop_words", F.col("m.l.lines").alias("n_lines"))
    rated = counted.select(
        "*",
        (F.col("word_chars") / one).alias("mean_word_length"),
        (F.col("n_symbols") / one).alias("symbols_per_word"),
        (F.col("stop_words") / one).alias("stop_word_share"),
        (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))).alias("duplicate_line_share"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return rated.select(
        *carry, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(thresholds)).alias("kept"),
        *[F.col(name) for name, _, _ in THRESHOLDS])


def without_rejected(documents: DataFrame) -> DataFrame:
    """The documents that pass all rules, unchanged."""
    read = [c for c in ("doc_id", "text", "lang") if c in documents.columns]
    whole = documents.select(*read, F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    return measure(whole, carry=("document",)).where("kept").select("document.*")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return measure(spark.read.parquet(f"{tables_dir}/documents.parquet"))
