"""Packs tokenised documents into training sequences of one length.

A document longer than a sequence first fills whole sequences; what is left
joins the open window for which the sum of squared counts of windows at each
fill level grows least.  That rule keeps the fill levels varied, so a later
piece finds a window that it completes.  Each task packs its own rows in one
pass and holds a bounded number of open windows; when these are closed, the
emptiest are cut to top up the fullest.

Defined results: a null text counts as empty and yields its end mark alone;
repeated rows are packed as often as they occur; an empty table gives none.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from trailmark.llm.batches import portions
from trailmark.llm.tokens import WORD_PATTERN, TokenCounter, read_vocabulary, remembered

ID_BYTES = 4
OPEN_WINDOWS = 4096
LONG_TEXT = 500_000
SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class TokenIds(TokenCounter):
    """A counter that needs no prefix counts: a compiled encoder takes whole texts, so no words are remembered.

    That encoder fails on a million spaces in a row, so long texts are cut
    into words first, and a word as long as that is encoded here.
    """

    def __init__(self, vocabulary_json: str):
        super().__init__(vocabulary_json)
        self.encoder = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=self.age, special_tokens={})
        self.by_age = np.array([self.ids.get(age, 0) for age in range(len(self.halves))], "<u4")

    def split(self, text: str) -> list[str]:
        return [text] if len(text) < LONG_TEXT else super().split(text)

    def __missing__(self, text: str) -> bytes:
        if len(text) >= LONG_TEXT:
            return super().__missing__(text)
        return self.by_age[self.encoder.encode_ordinary(text)].tobytes()


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:at * ID_BYTES], self.doc_tokens),
                Piece(self.doc_id, self.start + at, self.ids[at * ID_BYTES:], self.doc_tokens))


def length_of(pieces: list[Piece]) -> int:
    return sum(len(p.ids) for p in pieces) // ID_BYTES


class Packer:
    """Windows being filled, by fill level; ``counts`` is the level array that decides where a piece goes."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.open = 0

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Place one document; yields every sequence that becomes full."""
        while len(document.ids) >= self.size * ID_BYTES:
            whole, document = document.cut(self.size)
            yield [whole]
        if not document.ids:
            return
        length = len(document.ids) // ID_BYTES
        level = self.best_level(length)
        window = self.windows[level].pop() if level else []
        self.counts[level] -= bool(level)
        self.open += not level
        window.append(document)
        if level + length == self.size:
            self.open -= 1
            yield window
            return
        self.windows[level + length].append(window)
        self.counts[level + length] += 1
        if self.open > OPEN_WINDOWS:
            yield from self.close()

    def best_level(self, length: int) -> int:
        """The level whose window should take the piece; 0 opens a new window."""
        before, after = self.counts[:self.size - length + 1], self.counts[length:]
        growth = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        growth[-1] -= 1  # a full window leaves the array
        growth[0] = 2 * after[0] + 1
        return int(growth.argmin())

    def close(self) -> Iterator[list[Piece]]:
        """Yield all open windows: filled up from the emptiest, the last rest cut at powers of two."""
        rest = deque(window for level in reversed(self.windows) for window in level)
        self.__init__(self.size)
        while rest:
            window = rest.popleft()
            room = self.size - length_of(window)
            while room and rest:
                piece = rest[-1].pop()
                if len(piece.ids) > room * ID_BYTES:
                    piece, left = piece.cut(room)
                    rest[-1].append(left)
                if not rest[-1]:
                    rest.pop()
                window.append(piece)
                room -= len(piece.ids) // ID_BYTES
            yield from [window] if not room else powers_of_two(window)


def powers_of_two(window: list[Piece]) -> Iterator[list[Piece]]:
    """Cut a window into sequences whose lengths are powers of two, which need no padding."""
    pieces, total = deque(window), length_of(window)
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        part = []
        while room:
            piece = pieces.popleft()
            if len(piece.ids) > room * ID_BYTES:
                piece, left = piece.cut(room)
                pieces.appendleft(left)
            part.append(piece)
            room -= len(piece.ids) // ID_BYTES
        yield part


def pack(documents: DataFrame, size: int = 1024, end_id: int = 0, vocabulary: str | None = None,
         with_ids: bool = True) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    ``ids`` (little-endian 32-bit) holds the tokens themselves unless
    ``with_ids`` is false.  Sequence ids carry the task's number in their
    upper half, so tasks need not agree on them.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    schema = SCHEMA + ", ids binary" * with_ids
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = [pa.int64()] * 7 + [pa.binary()] * with_ids
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = remembered(TokenIds, shared.value).encode
        packer, sequence = Packer(size), TaskContext.get().partitionId() << 32

        def rows(sequences: Iterator[list[Piece]]) -> list[tuple]:
            nonlocal sequence
            out = []
            for pieces in sequences:
                offset = 0
                for doc_id, start, ids, doc_tokens in pieces:
                    length = len(ids) // ID_BYTES
                    out.append((doc_id, start, length, zlib.crc32(ids), doc_tokens, sequence, offset)
                               + (ids,) * with_ids)
                    offset += length
                sequence += 1
            return out

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)

        for batch in portions(batches):
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "") + end
                found += rows(packer.add(Piece(doc_id, 0, ids, len(ids) // ID_BYTES)))
            if found:
                yield batch_of(found)
        if found := rows(packer.close()):
            yield batch_of(found)

    return documents.select("doc_id", "text").mapInArrow(packed, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1,024 tokens."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), with_ids=False)
