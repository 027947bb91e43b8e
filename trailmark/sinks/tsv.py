"""The bulk-load text format: headerless tab-separated fields, null as empty.

Times are ISO 8601 with a ``+00:00`` offset and doubles use the shortest
round-trip text.  A field holding a tab, quote or line break is quoted with
doubled inner quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmark.functions.numbers import float_text
from trailmark.functions.times import iso_text
from trailmark.schema import RECORD_FIELDS

LOAD_FIELDS = [name for name, _ in RECORD_FIELDS] + ["geom"]
_TYPES = dict(RECORD_FIELDS, geom=T.StringType())


def field_text(name: str) -> Column:
    c = F.col(name)
    dtype = _TYPES[name]
    if isinstance(dtype, T.TimestampType):
        return iso_text(c)
    if isinstance(dtype, T.DoubleType):
        return float_text(c)
    return c.cast("string")


def quote_field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[\t"\n\r]'), quoted).otherwise(text)


def load_line() -> Column:
    """One bulk-load line for a row holding the 18 record fields and geom."""
    return F.concat_ws("\t", *[F.coalesce(quote_field(field_text(n)), F.lit("")) for n in LOAD_FIELDS])


def write_lines(rows: DataFrame, out_dir: str) -> None:
    """Write the 19 fields of each row as tab-separated text without a header."""
    fields = rows.select(*[field_text(n).alias(n) for n in LOAD_FIELDS])
    (
        fields.write.mode("errorifexists")
        .option("sep", "\t")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out_dir)
    )


def read_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read written files back and render each record as its line text."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in LOAD_FIELDS])
    fields = (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("lineSep", "\n")
        .csv(out_dir)
    )
    return fields.select(
        F.concat_ws("\t", *[F.coalesce(quote_field(F.col(n)), F.lit("")) for n in LOAD_FIELDS]).alias("line")
    )
