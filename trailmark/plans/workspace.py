"""Where jobs write the tables they produce.

Output goes to ``trailmark.output.dir`` when the session sets it, otherwise
to ``<spark.sql.warehouse.dir>/trailmark``.  Each run takes a new folder so
that concurrent or repeated runs never overwrite each other.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get("trailmark.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/trailmark"


def new_run_dir(spark: SparkSession, job: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:12]}"
