"""Exact token counts of a byte-level BPE vocabulary at every prefix of a text.

A word's encoding is found by dynamic programming over its prefixes: the last
token of a prefix is the one vocabulary entry that BPE would leave standing
next to the last token of the shorter prefix.  So one pass yields the exact
token count at every prefix, and questions about budgets and truncation need
no further encoding.  Words recur, so each worker remembers the ones it met.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

# How the vocabulary's byte-level splitter cuts a text into words; the second form means the same on PLAIN
# texts (ASCII and Latin letters) and is read by the faster of two regular expression libraries.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PLAIN_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
PLAIN = frozenset(map(chr, [9, 10, 13, *range(32, 127), *range(0xC0, 0x250)]))
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
REMEMBERED_WORDS = 1_000_000
REMEMBERED_PREFIXES = 3_000_000
RECURRING_BYTES = 48  # longer words hardly recur and are not remembered


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in character of each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenCounter(dict):
    """Maps a word to its ids as little-endian 32-bit bytes; encodes words on first sight."""

    def __init__(self, vocabulary_json: str):
        super().__init__()
        model = json.loads(vocabulary_json)
        letters = byte_alphabet()
        added = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special = {text: array("I", [i]).tobytes() for text, i in added.items()}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        vocabulary = model["model"]["vocab"]
        raw = {text: bytes(letters[c] for c in text) for text in vocabulary if text not in added}
        # Tokens are numbered by age: the single bytes, then the merges in their order.
        self.age = {bytes([b]): b for b in range(256)}
        self.joined: dict[tuple[int, int], int] = {}
        self.halves: list[tuple[int, int]] = [(b, b) for b in range(256)]
        for merge in model["model"]["merges"]:
            left, right = (raw[part] for part in (merge.split(" ") if isinstance(merge, str) else merge))
            pair = self.age[left], self.age[right]
            self.joined[pair] = self.age.setdefault(left + right, len(self.halves))
            self.halves.append(pair)
        self.ids = {self.age[data]: vocabulary[text] for text, data in raw.items() if data in self.age}
        # The lengths of all tokens that end in the same two bytes, longest first; a single byte is always a token.
        self.lengths: dict[bytes, list[int]] = {}
        for size, ending in sorted({(len(data), data[-2:]) for data in self.age if len(data) > 1}, reverse=True):
            self.lengths.setdefault(ending, []).append(size)
        for sizes in self.lengths.values():
            sizes.append(1)
        self.prefixes: dict[bytes, tuple[int, int, int]] = {}
        self.split_any = regex.compile(WORD_PATTERN).findall
        self.split_plain = re.compile(PLAIN_WORD_PATTERN).findall

    def split(self, text: str) -> list[str]:
        return self.split_plain(text) if PLAIN.issuperset(text) else self.split_any(text)

    def _stand(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens as they are when they meet.

        The merges that built them are undone, youngest first; a merge across
        the border that is older than the one just undone would have come first.
        """
        youngest = len(self.halves)
        while True:
            if self.joined.get((left, right), youngest) < youngest:
                return False
            if left < 256 and right < 256:
                return True
            if left > right:
                youngest, left = left, self.halves[left][1]
            else:  # of two equal pairs the left one is merged first
                youngest, right = right + 1, self.halves[right][0]

    def word_prefixes(self, data: bytes) -> list[tuple[int, int, int]]:
        """Token count, last token and its start for every byte prefix of one word."""
        found, known, age, lengths = [(0, -1, 0)], self.prefixes, self.age, self.lengths
        if len(known) >= REMEMBERED_PREFIXES:
            known.clear()
        for end in range(1, len(data) + 1):
            entry = known.get(data[:end]) if end <= RECURRING_BYTES else None
            if entry is None:
                for size in lengths.get(data[max(0, end - 2):end], (1,)):
                    if size > end:
                        continue
                    start = end - size
                    token = age.get(data[start:end])
                    if token is not None and (not start or self._stand(found[start][1], token)):
                        entry = (found[start][0] + 1, token, start)
                        break
                if end <= RECURRING_BYTES:
                    known[data[:end]] = entry
            found.append(entry)
        return found

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        prefixes = self.word_prefixes(data)
        ids, end = [], len(data)
        while end:
            _, token, end = prefixes[end]
            ids.append(self.ids[token])
        packed = array("I", ids[::-1]).tobytes()
        if len(data) <= RECURRING_BYTES:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """All ids of a text as little-endian 32-bit bytes."""
        if self.at_special and self.at_special.search(text):
            return b"".join(self.special.get(part) or self.encode(part) for part in self.at_special.split(text) if part)
        return b"".join(map(self.__getitem__, self.split(text)))

    def count(self, text: str) -> int:
        return len(self.encode(text)) // 4

    def prefix_counts(self, text: str) -> np.ndarray:
        """Token count of ``text[:i]`` for every i from 0 to the length of the text."""
        counts, base = [0], 0
        parts = self.at_special.split(text) if self.at_special else [text]
        for i in range(0, len(parts), 2):
            special = parts[i + 1] if i + 1 < len(parts) else ""
            counts += [base + n for n in self._plain_prefixes(parts[i] + special[:-1])[1:]]
            if special:
                base += self.count(parts[i]) + 1
                counts.append(base)
        return np.array(counts)

    def _plain_prefixes(self, text: str) -> list[int]:
        counts, base, before = [0], 0, ""
        for word in self.split(text):
            by_byte = [count for count, _, _ in self.word_prefixes(word.encode())]
            ends = np.cumsum([len(c.encode()) for c in word])
            own = [base + by_byte[e] for e in ends]
            if before.isspace() and word[0].isspace():  # cut here, the spaces would form one word
                own[0] = base - len(self[before]) // 4 + len(self[before + word[0]]) // 4
            if word in LONG_CONTRACTIONS:  # cut here, the quote would stand alone
                own[1] = base + 2
            counts += own
            base, before = base + by_byte[-1], word
        return counts

    def fit(self, text: str, budget: int) -> int:
        """Length of the longest prefix with at most ``budget`` tokens."""
        return self.measure(text, budget)[1]

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """The text's token count and the length of its longest prefix within ``budget``."""
        if self.at_special and self.at_special.search(text):
            return self.count(text), int(np.flatnonzero(self.prefix_counts(text) <= budget)[-1])
        words = self.split(text)
        sizes = [len(packed) // 4 for packed in map(self.__getitem__, words)]
        total = sum(sizes)
        if total <= budget:
            return total, len(text)
        # Only the words next to the one that crosses the budget can hold the border.
        crossing, base = 0, 0
        while base + sizes[crossing] <= budget:
            base += sizes[crossing]
            crossing += 1
        first = max(0, crossing - 1)
        base -= sizes[first] if first < crossing else 0
        near = self._plain_prefixes("".join(words[first:crossing + 2]))
        fitting = max(i for i, n in enumerate(near) if base + n <= budget)
        return total, sum(map(len, words[:first])) + fitting


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file, by default that of $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def remembered(kind: type[TokenCounter], vocabulary_json: str) -> TokenCounter:
    """This worker's counter for a vocabulary, kept between tasks with the words it has met."""
    return kind(vocabulary_json)


def count_tokens(documents: DataFrame, limit: int = 512, vocabulary: str | None = None) -> DataFrame:
    """Token count of every whole text, and how many characters fit into ``limit`` tokens.

    A null text counts as empty; repeated rows are counted alike; columns
    besides ``doc_id`` and ``text`` are never read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean, fit_chars bigint"

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = remembered(TokenCounter, shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            counts, fitting = zip(*(counter.measure(t, limit) for t in texts)) if texts else ((), ())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array(counts, pa.int64()),
                "over_limit": pa.array([n > limit for n in counts], pa.bool_()),
                "fit_chars": pa.array(fitting, pa.int64()),
            })

    return documents.select("doc_id", "text").mapInArrow(counted, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"))
