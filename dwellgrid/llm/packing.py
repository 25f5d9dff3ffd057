"""Packing of tokenised documents into training sequences by minimum bin slack."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from dwellgrid.llm.wordcache import word_cache

#: Remainders of documents held back at once, from which each sequence takes its fill.
WAITING = 8192


def best_fill(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, each at most as often as ``counts`` has it, whose sum comes closest to ``room`` from below.

    Bit s of ``reached`` says that some choice sums to s. Each length joins as
    often as it is there, the longest first, until the room is filled exactly;
    the choice is then found by walking back through the bits before each step.
    """
    inside = (1 << room + 1) - 1
    reached, steps = 1, []
    for length in sorted((n for n in counts if 0 < n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = (reached | reached << length) & inside
            if more == reached:
                break
            steps.append((length, reached))
            reached = more
        if reached >> room & 1:
            break
    at = reached.bit_length() - 1
    chosen = []
    for length, before in reversed(steps):
        if not before >> at & 1:
            chosen.append(length)
            at -= length
    return chosen


class _Waiting:
    """Pieces shorter than a sequence, by length."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.pieces: dict[int, list] = defaultdict(list)
        self.counts: dict[int, int] = {}
        self.size = 0

    def add(self, length: int, piece: tuple) -> None:
        self.pieces[length].append(piece)
        self.counts[length] = len(self.pieces[length])
        self.size += 1

    def _take(self, length: int) -> tuple:
        piece = self.pieces[length].pop()
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.counts[length]
        self.size -= 1
        return piece

    def sequences(self, leave: int) -> Iterator[list[tuple]]:
        """Sequences filled around the longest piece left, until ``leave`` pieces remain."""
        while self.size > leave:
            longest = max(self.counts)
            pieces = [self._take(longest)]
            pieces += [self._take(n) for n in best_fill(self.counts, self.capacity - longest)]
            yield pieces


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents placed in sequences of at most ``capacity`` ids, one row per piece.

    Every text is encoded whole by the vocabulary file ``tokenizer`` and closed
    by ``end_id``. Documents longer than a sequence are cut at multiples of the
    capacity; what remains of each is packed with others by minimum bin slack.
    Columns: the document's id, ``start`` (its ids before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.

    A task packs the documents it reads, so nothing is shuffled; it holds at
    most a few thousand remainders, and leaves one or two sequences part empty.
    A null or empty text is its end id alone. Null and repeated ids are kept as
    they are, other columns ignored, and an empty table gives no pieces. Sequence
    ids are unique, not consecutive.
    """
    id_type = docs.schema[doc_id].dataType
    longs = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([StructField(doc_id, id_type), *(StructField(n, LongType()) for n in longs), StructField("ids", BinaryType())])
    arrow = pa.schema([(doc_id, to_arrow_type(id_type)), *((n, pa.int64()) for n in longs), ("ids", pa.binary())])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(tokenizer)
        waiting = _Waiting(capacity)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def place(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for key, start, total, ids in pieces:
                rows.append((key, start, len(ids) // 4, total, sequence, offset, ids))
                offset += len(ids) // 4
            sequence += 1

        def full() -> Iterator[pa.RecordBatch]:
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)], schema=arrow)
                rows.clear()

        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), cache.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                whole = len(ids) - len(ids) % capacity
                for start in range(0, whole, capacity):
                    place([(key, start, len(ids), ids[start : start + capacity].tobytes())])
                if whole < len(ids):
                    waiting.add(len(ids) - whole, (key, whole, len(ids), ids[whole:].tobytes()))
                if waiting.size >= WAITING:
                    for pieces in waiting.sequences(WAITING // 2):
                        place(pieces)
                if len(rows) >= 2000:
                    yield from full()
        for pieces in waiting.sequences(0):
            place(pieces)
            if len(rows) >= 2000:
                yield from full()
        yield from full()

    return docs.select(F.col(doc_id), F.col(text).cast("string")).mapInArrow(packed, schema)
