"""Flattening of export documents into candidate timeline rows.

A document is read once, in the task that holds it: a small Arrow function
lists its records (type, texts and numbers as the document gives them) as one
array per file, numbered by a single ``posexplode``.  Times, numbers and
coordinates are then parsed from plain text columns.  Parsing never shuffles.

Order inside a segment: path elements, visit, activity_start, activity_end.
A file with any misshapen segment yields no rows at all.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions.coords import degree_texts, geo_texts, pair, parse_geo_uri
from trailmark.functions.numbers import to_number
from trailmark.functions.times import full_time_utc, time_fields, utc_from_fields
from trailmark.sources.exports import fence

_TEXTS = ["type", "start", "end", "point", "start_other", "end_other", "point_other", "location",
          "place", "semantic", "activity", "probability_text", "distance_text"]
_NUMBERS = ["probability", "distance"]
_RECORD = pa.struct([(name, pa.string()) for name in _TEXTS] + [(name, pa.float64()) for name in _NUMBERS])
_FACTS = {"format": pa.string(), "errors": pa.int32(), "warnings": pa.int32(), "misshapen": pa.bool_()}
_BATCH_RECORDS = 20_000


class _Fraction(float):
    """A JSON number that is no plain integer, with its spelling."""

    def __new__(cls, text: str):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _text(value) -> str | None:
    """A string's content, or the JSON text of another value."""
    if value is None or isinstance(value, str):
        return value
    if not isinstance(value, _Fraction):
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    if "e" in value.text.lower():
        return float.__repr__(value)
    whole, point, digits = value.text.partition(".")
    return f"{whole}.{digits.rstrip('0') or '0'}" if point else whole


def _string(value) -> str | None:
    return value if isinstance(value, str) else None


def _other(value) -> str | None:
    return None if isinstance(value, str) else _text(value)


def _number(value) -> float | None:
    """The value of a JSON number or boolean; numeric text is parsed later."""
    try:
        return float(value) if isinstance(value, (int, float)) else None
    except OverflowError:
        return float("inf") if value > 0 else float("-inf")


def _has_other(owner: dict | None, key: str, kind: type) -> bool:
    """Whether the key is there with a value of another kind, null included."""
    return owner is not None and key in owner and not isinstance(owner[key], kind)


def _misshapen(segment, android: bool) -> bool:
    if not isinstance(segment, dict) or _has_other(segment, "visit", dict) or _has_other(segment, "activity", dict):
        return True
    visit, activity = segment.get("visit"), segment.get("activity")
    if _has_other(visit, "topCandidate", dict) or _has_other(activity, "topCandidate", dict):
        return True
    if visit and _has_other(visit.get("topCandidate"), "placeLocation", dict if android else str):
        return True
    return android and (
        _has_other(activity, "start", dict) or _has_other(activity, "end", dict) or _has_other(segment, "timelinePath", list)
        or not all(isinstance(element, dict) for element in segment.get("timelinePath", ())))


def _segment_records(segment: dict, android: bool) -> Iterator[tuple]:
    """The records of a well-shaped segment, in row order, with the fields of ``_RECORD``."""
    start, end = segment.get("startTime"), segment.get("endTime")
    times, others = (_string(start), _string(end)), (_other(start), _other(end))
    for element in segment.get("timelinePath", ()) if android else ():
        point = element.get("time")
        yield ("timelinePath", *times, _string(point), *others, _other(point), _string(element.get("point")),
               None, None, None, None, None, None, None)
    if "visit" in segment:
        visit = segment["visit"]
        top, chance = visit.get("topCandidate", {}), visit.get("probability")
        place = top.get("placeLocation")
        yield ("visit", *times, None, *others, None, _string(place.get("latLng") if android and place else place),
               _text(top.get("placeId" if android else "placeID")), _text(top.get("semanticType")), None,
               _text(chance), None, _number(chance), None)
    activity = segment.get("activity", {})
    top, distance = activity.get("topCandidate", {}), activity.get("distanceMeters")
    for key in ("start", "end"):
        place = activity.get(key)
        if android and (place is None or "latLng" not in place):
            continue
        chance = top.get("probability")
        yield (f"activity_{key}", *times, None, *others, None, _string(place["latLng"] if android else place),
               None, None, _text(top.get("type")), _text(chance), _text(distance), _number(chance), _number(distance))


def _read_document(doc: str | None) -> tuple[tuple, list[tuple]]:
    """A document's format, errors, warnings and whether a segment is misshapen, and the records of all other segments."""
    try:
        root = json.loads(doc or "", parse_float=_Fraction, parse_constant=_Fraction)
    except (ValueError, RecursionError):
        return ("malformed", 0, 0, False), []
    android = isinstance(root, dict) and "semanticSegments" in root
    if not android and not (isinstance(root, list) and root and all(isinstance(s, dict) for s in root[:3]) and "startTime" in root[0]):
        return ("none", 1, 0, False), []
    segments = root["semanticSegments"] if android else root
    if not isinstance(segments, list):
        return ("android", 1, 0, False), []
    good = [segment for segment in segments if not _misshapen(segment, android)]
    facts = ("android" if android else "iphone", 0, int(not segments), len(good) < len(segments))
    return facts, [record for segment in good for record in _segment_records(segment, android)]


def _strings(values: tuple) -> pa.Array:
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:  # half of a surrogate pair, which has no UTF-8 form
        return pa.array([v and v.encode("utf-8", "replace").decode() for v in values], pa.string())


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the column ``doc`` by the document's facts and its records."""
    for batch in batches:
        docs, carried = batch.column("doc"), batch.drop_columns("doc")
        facts, records, offsets, begun = [], [], [0], 0
        for i in range(batch.num_rows):
            fact, found = _read_document(docs[i].as_py())
            facts.append(fact)
            records += found
            offsets.append(len(records))
            if len(records) < _BATCH_RECORDS and i + 1 < batch.num_rows:
                continue
            columns = list(zip(*records)) or [()] * len(_RECORD)
            arrays = [_strings(c) if f.type == pa.string() else pa.array(c, f.type) for c, f in zip(columns, _RECORD)]
            nested = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(arrays, fields=list(_RECORD)))
            known = [pa.array(values, kind) for values, kind in zip(zip(*facts), _FACTS.values())]
            yield pa.RecordBatch.from_arrays(
                [*carried.slice(begun, len(facts)).columns, *known, nested], [*carried.schema.names, *_FACTS, "records"])
            facts, records, offsets, begun = [], [], [0], i + 1


def read_documents(documents: DataFrame) -> DataFrame:
    """Per document: json_ok, format, errors, warnings, is_valid, misshapen and its ``records``, instead of ``doc``.

    ``records`` leaves out misshapen segments.
    """
    record = ", ".join([f"{name}: string" for name in _TEXTS] + [f"{name}: double" for name in _NUMBERS])
    carried = ", ".join(f"{name} string" for name in documents.columns if name != "doc")
    read = documents.mapInArrow(
        _read_batches,
        f"{carried}, format string, errors int, warnings int, misshapen boolean, records array<struct<{record}>>")
    return read.withColumns({"json_ok": F.col("format") != "malformed", "is_valid": F.col("errors") == 0})


def _iphone_end_usable(text: Column) -> Column:
    c = parse_geo_uri(text, paired=False)
    return F.coalesce((c["latitude"] != 0) & (c["longitude"] != 0), F.lit(False))


def _gateway_key():
    from pyspark import SparkContext

    return id(SparkContext._gateway)


@functools.lru_cache(maxsize=None)
def _read_columns(keep: tuple, with_raw: bool, gateway: int) -> list:
    r = F.col("r")
    raw = [
        F.coalesce(r["start"], r["start_other"]).alias("start_raw"),
        F.coalesce(r["end"], r["end_other"]).alias("end_raw"),
        F.coalesce(r["point"], r["point_other"]).alias("point_raw"),
        r["probability_text"].alias("prob_raw"),
        r["distance_text"].alias("distance_raw"),
    ] if with_raw else []
    return [
        F.col("path"), *[F.col(k) for k in keep], F.col("seq"), F.col("format"), r["type"].alias("type"),
        r["start"].alias("_st"), r["end"].alias("_et"), r["point"].alias("_pt"),
        r["location"].alias("_loc"),
        F.coalesce(r["probability"], to_number(r["probability_text"])).alias("_prob"),
        r["place"].alias("visit_placeid"),
        r["semantic"].alias("visit_semantictype"),
        F.coalesce(r["distance"], to_number(r["distance_text"])).alias("_dist"),
        r["activity"].alias("activity_type"),
        *raw,
    ]


_TIMES = {"_st": "start_time", "_et": "end_time", "_pt": "point_time"}


def _finish_rows(read: DataFrame, keep: list[str], with_raw: bool) -> DataFrame:
    """Parse times and coordinates in steps, so that no text is taken apart more than once."""
    *steps, final = _finish_columns(tuple(keep), with_raw, _gateway_key())
    for columns in steps:
        read = read.select("*", *columns)
    return fence(read.select(*final))


@functools.lru_cache(maxsize=None)
def _finish_columns(keep: tuple, with_raw: bool, gateway: int) -> tuple[list, list, list]:
    place = F.when(F.col("format") == "android", degree_texts(F.col("_loc"))).otherwise(geo_texts(F.col("_loc")))
    first = [full_time_utc(F.col(text)).alias(f"{text}_full") for text in _TIMES] + [place.alias("_place")]
    second = [F.when(F.col(f"{text}_full").isNull(), time_fields(F.col(text))).alias(f"{text}_fields") for text in _TIMES]
    second.append(F.struct(*[to_number(F.col("_place")[name]).alias(name) for name in ("latitude", "longitude")]).alias("_c"))
    c = pair(F.col("_c"))
    is_visit = F.col("type") == "visit"
    is_activity = F.col("type").startswith("activity")
    final = [
        "path", *keep, "seq", "type",
        *[F.coalesce(f"{text}_full", utc_from_fields(F.col(f"{text}_fields"))).alias(name) for text, name in _TIMES.items()],
        c["latitude"].alias("latitude"), c["longitude"].alias("longitude"),
        F.when(is_visit, F.col("_prob")).alias("visit_probability"),
        "visit_placeid", "visit_semantictype",
        F.when(is_activity, F.col("_dist")).alias("activity_distancemeters"),
        "activity_type",
        F.when(is_activity, F.col("_prob")).alias("activity_probability"),
        *(["start_raw", "end_raw", "point_raw", "prob_raw", "distance_raw"] if with_raw else []),
    ]
    return first, second, final


def candidate_rows(documents: DataFrame, keep: list[str] | None = None, with_raw: bool = False,
                   every_file: bool = False, skip_misshapen: bool = False) -> DataFrame:
    """Explode readable files of ``read_documents`` into candidate rows numbered by ``seq``.

    ``keep`` names per-file columns to carry along (``path`` always is);
    ``with_raw`` adds the raw time and number texts behind each value.
    With ``every_file`` a file without candidate rows still yields one row
    with a null ``seq``, so per-file facts can travel in the same table.
    By default a misshapen segment empties its whole file (the file is then
    reported with an error); ``skip_misshapen`` drops just those segments.
    """
    keep = keep or []
    carried = [k for k in keep if k != "format"]
    records = F.col("records")
    # Of an iPhone activity, only ends with usable coordinates count.
    usable = F.filter(records, lambda r: ~F.startswith(r["type"], F.lit("activity")) | _iphone_end_usable(r["location"]))
    found = F.when(F.col("format") == "iphone", usable).otherwise(records)
    if not skip_misshapen:
        found = F.when(~F.col("misshapen"), found)
    explode = F.posexplode_outer if every_file else F.posexplode
    exploded = documents.select("path", *carried, "format", explode(found).alias("seq", "r"))
    exploded = exploded.withColumn("seq", F.col("seq").cast("int"))
    return _finish_rows(exploded.select(*_read_columns(tuple(carried), with_raw, _gateway_key())), keep, with_raw)
