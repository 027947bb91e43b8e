"""Constants and session settings shared by every job."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Time zone assumed for timestamps written without an offset.
INPUT_TIMEZONE = "Asia/Tokyo"

# Validation bounds (inclusive).
LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)
PROBABILITY_RANGE = (0.0, 1.0)
MAX_DISTANCE_METERS = 1_000_000.0

# Upload admission.
MAX_UPLOAD_BYTES = 100 * 1024 * 1024
ALLOWED_EXTENSIONS = (".json", ".gpx")
ALLOWED_CONTENT_TYPES = ("application/json", "text/plain", "application/gpx+xml", "application/xml")

# Export sizing: bytes assumed per compact feature, and the size budget in MiB.
COMPACT_FEATURE_BYTES = 150
EXPORT_SIZE_LIMIT_MB = 300.0

# Producer tag written into export metadata.
PRODUCER_TAG = "trailmark"

# Small tables up to this many rows may be broadcast after a count.
BROADCAST_ROW_LIMIT = 2_000_000

_REQUIRED = {
    # Parsed JSON keeps the last of repeated object keys instead of failing.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Instants are rendered and bucketed in UTC.
    "spark.sql.session.timeZone": "UTC",
    # The JVM never compiles methods of more than 8,000 bytes; steps that would need one run as smaller methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the operators rely on and return the session."""
    for key, value in _REQUIRED.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark
