"""Which texts count as one complete JSON document; all texts are made up for the test."""

import pytest
from trailmark.operators.social import search_users

CASES = [
    ('{"a":1}', "1"),
    (" " * 5000 + '{"a":1}' + "\n" * 5000, "1"),
    ('{"a":1,"a":2}', "2"),
    ('{"a":NaN,"b":"x, NaN, y"}', "NaN"),
    ('{"a":' + " " * 80 + "-Infinity}", "-Infinity"),
    ('{"a":1}{}', None),
    ('{"a":1},{"b":2}', None),
    ('{"a":1} {"b":2}', None),
    ('{"a":1}],["', None),
    ('{"a":1', None),
    ("", None),
    (None, None),
]


def test_a_backslash_in_a_name_search_stands_for_itself(spark):
    names = spark.createDataFrame([("a\\b",), ("ab",)], "username string")
    assert [r.username for r in search_users(names, "a\\b").collect()] == ["a\\b"]
