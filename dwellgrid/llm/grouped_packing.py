"""Packing of tokenised documents into few training sequences by linear grouping and best fit."""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from dwellgrid.llm.wordcache import word_cache

#: Pieces shorter than a sequence that are packed together; bounds a task's memory.
WINDOW = 8192
#: Sizes left of the large pieces of a window after rounding.
GROUPS = 40
#: A piece is large above this share of a sequence.
LARGE = 1 / 3


def _best_configuration(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size, within ``capacity``, for the highest sum of prices."""
    rounds = capacity // int(sizes.min())
    worth = np.zeros(capacity + 1)
    choices = []
    reach = np.maximum(np.arange(capacity + 1) - sizes[:, None], -1)
    for _ in range(rounds):
        more = np.where(reach >= 0, worth[reach] + prices[:, None], 0.0)
        pick = more.argmax(axis=0)
        most = more[pick, np.arange(capacity + 1)]
        gains = most > worth + 1e-12
        if not gains.any():
            break
        choices.append(np.where(gains, pick, -1))
        worth = np.maximum(worth, most)
    counts, room = np.zeros(len(sizes), np.int64), capacity
    for pick in reversed(choices):
        if pick[room] >= 0:
            counts[pick[room]] += 1
            room -= int(sizes[pick[room]])
    return counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns of counts per size, and how many sequences to fill by each, for the fewest sequences in all.

    This is the linear relaxation of bin packing with few sizes, solved by column
    generation: prices of the sizes follow from the columns in use, and the
    column of highest price joins as long as it is worth more than a sequence.
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(50 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = _best_configuration(sizes, prices, capacity)
        if prices @ column <= 1 + 1e-7:
            break
        uses = np.linalg.solve(basis, np.c_[demand, column])
        ratio = np.where(uses[:, 1] > 1e-9, uses[:, 0] / np.maximum(uses[:, 1], 1e-9), np.inf)
        basis[:, int(ratio.argmin())] = column
    return basis.astype(np.int64), np.linalg.solve(basis, demand)


class _Sequences:
    """Sequences being filled, found by the room they have left."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.content: list[list[int]] = []
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r: some sequence has room for exactly r more

    def open(self, pieces: list[int], filled: int) -> None:
        self.content.append(pieces)
        self._file(len(self.content) - 1, self.capacity - filled)

    def _file(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self.rooms |= 1 << room

    def best_fit(self, piece: int, length: int) -> None:
        """Puts a piece where it leaves the least room, or into a new sequence."""
        fitting = self.rooms >> length
        if not fitting:
            self.open([piece], length)
            return
        room = length + (fitting & -fitting).bit_length() - 1
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        self.content[sequence].append(piece)
        self._file(sequence, room - length)


class _Left:
    """Large pieces not yet placed."""

    def __init__(self, lengths: np.ndarray, pieces: np.ndarray):
        self.pieces = pieces[::-1].tolist()
        self.lengths = lengths[pieces[::-1]].tolist()

    def take(self, size: int) -> int | None:
        """The longest piece of at most ``size``."""
        at = bisect.bisect_right(self.lengths, size) - 1
        if at < 0:
            return None
        self.lengths.pop(at)
        return self.pieces.pop(at)


def group_pack(lengths: np.ndarray, capacity: int, groups: int = GROUPS) -> list[list[int]]:
    """Sequences of piece numbers that hold every piece once and at most ``capacity`` tokens each.

    Large pieces, the longest first, fall into groups of equal cardinality whose
    members count as long as their longest. Configurations of these few sizes are
    optimised and filled with real pieces. What is left, and then the small
    pieces, go where they fit best, the longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    large = order[: int((lengths > capacity * LARGE).sum())]
    sequences = _Sequences(capacity)
    placed = np.zeros(len(lengths), bool)
    if len(large):
        parts = np.array_split(large, min(groups, len(large)))
        sizes = np.array([lengths[part[0]] for part in parts])
        columns, uses = configurations(sizes, np.array([len(part) for part in parts], float), capacity)
        left = _Left(lengths, large)
        for column, times in zip(columns.T, np.floor(uses + 1e-7).astype(int).tolist()):
            slots = np.repeat(sizes, column).tolist()
            for _ in range(times):
                pieces, room = [], capacity
                for number, size in enumerate(slots, 1):
                    # The last place takes all the room that the others' rounding has left.
                    piece = left.take(room if number == len(slots) else size)
                    if piece is not None:
                        pieces.append(piece)
                        room -= int(lengths[piece])
                if pieces:
                    placed[pieces] = True
                    sequences.open(pieces, capacity - room)
    for piece in order[~placed[order]].tolist():
        sequences.best_fit(piece, int(lengths[piece]))
    return sequences.content


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: whole sequences behind a first piece that may be shorter."""
    first = length - (length - 1) // capacity * capacity
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def pack_grouped(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents placed in as few sequences of at most ``capacity`` ids as the method finds.

    Every text is encoded whole by the vocabulary file ``tokenizer`` and closed by
    ``end_id``. Only a document longer than a sequence is cut. Columns: the
    document's id, ``piece`` (from 0), ``start`` (its ids before the piece),
    ``length``, ``sequence_id``, ``offset`` in the sequence and ``ids``
    (little-endian unsigned 32-bit).

    A task packs the documents it reads, a few thousand pieces at a time, so
    nothing is shuffled. Sequences with much room left wait for the next pieces;
    only a task's last ones can stay part empty. A null or empty text is its end
    id alone. Null and repeated ids are kept as they are, other columns ignored,
    and an empty table gives no pieces. Sequence ids are unique, not consecutive.
    """
    id_type = docs.schema[doc_id].dataType
    fields = [("piece", IntegerType()), *((n, LongType()) for n in ("start", "length", "sequence_id", "offset")), ("ids", BinaryType())]
    schema = StructType([StructField(doc_id, id_type), *(StructField(n, t) for n, t in fields)])
    arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []
        rows: list[tuple] = []

        def place(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for key, piece, start, ids in pieces:
                rows.append((key, piece, start, len(ids) // 4, sequence, offset, ids))
                offset += len(ids) // 4
            sequence += 1

        def pack_waiting(last: bool) -> None:
            nonlocal waiting
            lengths = np.array([len(ids) // 4 for *_, ids in waiting])
            chosen = group_pack(lengths, capacity)
            loose = [pieces for pieces in chosen if lengths[pieces].sum() < capacity * 0.99]
            if last or sum(map(len, loose)) > WINDOW // 2:  # others will not fill up so many
                loose = []
            held = {piece for pieces in loose for piece in pieces}
            for pieces in chosen:
                if pieces[0] not in held:
                    place([waiting[piece] for piece in pieces])
            waiting = [waiting[piece] for piece in sorted(held)]

        def full(least: int) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(rows) if len(rows) >= least else 0, 2000):
                some = zip(*rows[at : at + 2000])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(some, arrow.types)], schema=arrow)
            if len(rows) >= least:
                rows.clear()

        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), cache.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    part = (key, piece, start, ids[start : start + length].tobytes())
                    if length == capacity:
                        place([part])
                    else:
                        waiting.append(part)
                if len(waiting) >= WINDOW:
                    pack_waiting(last=False)
                yield from full(2000)
        if waiting:
            pack_waiting(last=True)
        yield from full(1)

    return docs.select(F.col(doc_id), F.col(text).cast("string")).mapInArrow(packed, schema)
