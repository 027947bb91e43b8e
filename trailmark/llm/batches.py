"""Arrow batches of texts in parts of bounded length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def portions(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in smaller parts: what is noted about the texts of a part is freed before the next one."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
