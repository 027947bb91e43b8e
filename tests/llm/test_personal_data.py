import pyarrow as pa

from trailmark.llm.personal_data import portions


def test_portions_hold_all_rows_in_order():
    batch = pa.RecordBatch.from_pydict({"n": list(range(1200))})
    parts = list(portions([batch]))
    assert [part.num_rows for part in parts] == [500, 500, 200]
    assert [n for part in parts for n in part.column("n").to_pylist()] == list(range(1200))
