"""Column lists and schemas of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

RECORD_FIELDS = [
    ("type", T.StringType()),
    ("start_time", T.TimestampType()),
    ("end_time", T.TimestampType()),
    ("point_time", T.TimestampType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("visit_probability", T.DoubleType()),
    ("visit_placeid", T.StringType()),
    ("visit_semantictype", T.StringType()),
    ("activity_distancemeters", T.DoubleType()),
    ("activity_type", T.StringType()),
    ("activity_probability", T.DoubleType()),
    ("username", T.StringType()),
    ("_gpx_data_source", T.StringType()),
    ("_gpx_track_name", T.StringType()),
    ("_gpx_elevation", T.DoubleType()),
    ("_gpx_speed", T.DoubleType()),
    ("_gpx_point_sequence", T.IntegerType()),
]

# The 18 fields of one flattened record, in load order.
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]

# id plus the 18 record fields: the columns queries return.
QUERY_COLUMNS = ["id"] + RECORD_COLUMNS

TIMELINE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(name, dtype) for name, dtype in RECORD_FIELDS]
    + [T.StructField("created_at", T.TimestampType()), T.StructField("geom", T.StringType())]
)

TIMELINE_COLUMNS = [f.name for f in TIMELINE_SCHEMA.fields]

FOLLOWS_SCHEMA = T.StructType(
    [
        T.StructField("follower_username", T.StringType()),
        T.StructField("followed_username", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

USERNAMES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

STRING_RECORD_COLUMNS = [n for n, t in RECORD_FIELDS if isinstance(t, T.StringType)]
DOUBLE_RECORD_COLUMNS = [n for n, t in RECORD_FIELDS if isinstance(t, T.DoubleType)]

# Candidate rows produced by parsing, before an owner is attached.
CANDIDATE_COLUMNS = ["path", "seq"] + RECORD_COLUMNS[:13]
