"""GeoJSON Point features rendered as JSON text per row.

Features are built with ``to_json`` over structs, which drops null fields.
Where some keys must be written even when null and others only when set,
two objects are rendered (one keeping nulls, one dropping them) and their
members are spliced into one object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.numbers import round6
from trailmark.functions.text import epoch_seconds
from trailmark.functions.times import iso_text
from trailmark.schema import RECORD_FIELDS

_TIME_COLUMNS = {"start_time", "end_time", "point_time"}


def _geometry(lat: Column, lng: Column) -> Column:
    return F.struct(F.lit("Point").alias("type"), F.array(lng, lat).alias("coordinates"))


def _merge_objects(always: Column, optional: Column) -> Column:
    """Splice the members of JSON object text ``optional`` into ``always``."""
    body = F.substr(optional, F.lit(2), F.length(optional) - 2)
    return F.when(optional == "{}", always).otherwise(
        F.concat(F.substr(always, F.lit(1), F.length(always) - 1), F.lit(","), body, F.lit("}"))
    )


def _feature(geometry: Column, properties: Column) -> Column:
    """Feature JSON text with ``properties`` given as JSON object text."""
    shell = F.to_json(F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry")))
    return F.concat(F.substr(shell, F.lit(1), F.length(shell) - 1), F.lit(',"properties":'), properties, F.lit("}"))


def _splice(obj: Column, members: Column) -> Column:
    """Insert raw ``"key":value`` members (comma-joined, possibly empty) into object text."""
    body_empty = obj == "{}"
    return F.when(members == "", obj).when(
        body_empty, F.concat(F.lit("{"), members, F.lit("}"))
    ).otherwise(F.concat(F.substr(obj, F.lit(1), F.length(obj) - 1), F.lit(","), members, F.lit("}")))


def _nan_members(names: list[str], condition=None) -> Column:
    """Raw members ``"name":NaN`` for double columns holding NaN.

    Spark's JSON writer quotes NaN; features write it as the bare literal
    that JSON readers with NaN support return as a number.
    """
    parts = []
    for name in names:
        hit = F.isnan(F.col(name))
        if condition is not None:
            hit = hit & condition(name)
        parts.append(F.when(hit, F.lit(f'"{name}":NaN')))
    return F.concat_ws(",", *parts)


_DOUBLES = [n for n, t in RECORD_FIELDS if t.typeName() == "double"]


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def full_properties() -> Column:
    """The 18 record fields plus id, null fields omitted, times as ISO text."""
    cols = [F.col("id").alias("id")]
    for name, _ in RECORD_FIELDS:
        c = F.col(name)
        if name in _TIME_COLUMNS:
            c = iso_text(c)
        elif name in _DOUBLES:
            c = _finite(c)
        cols.append(c.alias(name))
    return _splice(F.to_json(F.struct(*cols)), _nan_members(_DOUBLES))


def full_feature() -> Column:
    return _feature(_geometry(F.col("latitude"), F.col("longitude")), full_properties())


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def slim_feature() -> Column:
    """Fixed keys (nulls written) plus semantic/activity details when present."""
    always = F.to_json(
        F.struct(
            F.col("type"),
            iso_text(F.col("start_time")).alias("start_time"),
            iso_text(F.col("end_time")).alias("end_time"),
            F.col("username"),
        ),
        {"ignoreNullFields": "false"},
    )
    has_visit = _non_empty(F.col("visit_semantictype"))
    has_activity = _non_empty(F.col("activity_type"))
    optional = F.to_json(
        F.struct(
            F.when(has_visit, F.col("visit_semantictype")).alias("visit_semantictype"),
            F.when(has_visit & (F.col("visit_probability") != 0), _finite(F.col("visit_probability"))).alias(
                "visit_probability"
            ),
            F.when(has_activity, F.col("activity_type")).alias("activity_type"),
            F.when(has_activity & (F.col("activity_probability") != 0), _finite(F.col("activity_probability"))).alias(
                "activity_probability"
            ),
        )
    )
    shown = {"visit_probability": has_visit, "activity_probability": has_activity}
    nan = _nan_members(list(shown), lambda name: shown[name])
    return _feature(_geometry(F.col("latitude"), F.col("longitude")), _splice(_merge_objects(always, optional), nan))


def compact_feature() -> Column:
    """Short keys: u, t, ts always; v and a when non-empty; 6-decimal coordinates."""
    always = F.to_json(
        F.struct(
            F.col("username").alias("u"),
            F.col("type").alias("t"),
            epoch_seconds(F.col("start_time")).alias("ts"),
        ),
        {"ignoreNullFields": "false"},
    )
    optional = F.to_json(
        F.struct(
            F.when(_non_empty(F.col("visit_semantictype")), F.col("visit_semantictype")).alias("v"),
            F.when(_non_empty(F.col("activity_type")), F.col("activity_type")).alias("a"),
        )
    )
    geometry = _geometry(round6(F.col("latitude")), round6(F.col("longitude")))
    return _feature(geometry, _merge_objects(always, optional))


def geojson_features(rows: DataFrame) -> DataFrame:
    return rows.select("id", full_feature().alias("feature"))
