import pytest

from trailmark.llm.packing import TokenIds
from trailmark.llm.tokens import TokenCounter, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def test_no_words_are_kept_between_texts(vocabulary):
    ids, counter = TokenIds(vocabulary), TokenCounter(vocabulary)
    for text in ("", "It's  a test,\n\nof 12 words ü世 ", "x" * 5000):
        assert ids.encode(text) == counter.encode(text)
    assert len(ids) == 0


def test_a_million_spaces_in_a_row(vocabulary):
    text = "one" + " " * 1_200_000 + "two"
    assert TokenIds(vocabulary).encode(text) == TokenCounter(vocabulary).encode(text)
