"""Fixed-size filters that let tasks skip rows which cannot take part in a later exact step."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 16, 28
BITS_PER_VALUE = 32
MIX = np.uint64(0xD6E8FEB86659FD93)


def may_hold(masks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """True for every 64-bit value that the filter was built from, and for few others."""
    slots = (values.view(np.uint64) * MIX) >> np.uint64(64 - int(len(masks) * 64).bit_length() + 1)
    return (masks[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) != 0


def bit_filter(values: DataFrame) -> Broadcast:
    """Broadcast filter over the single ``bigint`` column of ``values``; nulls are left out.

    It takes 32 bits a value but never over 32 MB.  A fuller filter lets more
    other values through and never loses one of its own, so results that an
    exact step confirms don't depend on its size.
    """
    values = values.toDF("value").where("value is not null")
    bits = min(max((values.count() * BITS_PER_VALUE).bit_length(), LEAST_BITS), MOST_BITS)

    def slots(batches):
        for batch in batches:
            found = np.asarray(batch.column(0)).view(np.uint64) * MIX >> np.uint64(64 - bits)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(found).view(np.int64))], names=["slot"])

    bit: Column = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    rows = (values.mapInArrow(slots, "slot bigint")
            .groupBy(F.expr("slot >> 6").alias("place")).agg(F.bit_or(bit).alias("mask")).toArrow())
    masks = np.zeros(1 << (bits - 6), np.uint64)
    masks[rows["place"].to_numpy()] = rows["mask"].to_numpy().view(np.uint64)
    return values.sparkSession.sparkContext.broadcast(masks)


def held(masks: Broadcast, column: str) -> Column:
    """Whether an integer column's value may be in the filter; true for nulls."""

    def looked_up(values: pa.Array) -> pa.Array:
        found = may_hold(masks.value, values.fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array(found | values.is_null().to_numpy(zero_copy_only=False))

    return F.arrow_udf(looked_up, "boolean")(F.col(column).cast("long"))
