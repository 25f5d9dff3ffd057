"""Sampled segmentation of texts into SentencePiece pieces, and lossless decoding.

Forward filtering sums, for each place in a text, the weights of all ways to
get there by pieces; backward sampling then draws one whole segmentation in
proportion to its weight. Draws depend on the row's key alone, so a row gets
the same pieces in every run and on every cluster.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellgrid.llm.wordcache import Slots

_SPACE = "▁"  # stands for a space in pieces
_LITERAL = "\udc81"  # stands, while encoding, for that sign itself; no valid text holds it
#: A piece never holds a space behind another character, so the lattice falls apart into these.
_CHUNKS = re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+").findall
#: Nodes held before the lattices start afresh, and bytes of text sampled at once; both bound a worker's memory.
MAX_NODES = 700_000
BATCH_BYTES = 500_000
#: Characters of a chunk that are filtered side by side with other chunks; what follows in a longer one goes alone.
SIDE_BY_SIDE = 64
#: Chunks left in a turn of drawing below which each goes alone.
FEW = 16


class Lattices:
    """Lattices of all distinct chunks seen, as one graph whose edges lead from each node towards its chunk's start.

    ``sharpness`` scales log weights. The vocabulary ranks its pieces, and by
    Zipf's law the log probability of rank r is about -log r; a higher sharpness
    favours frequent and long pieces, zero draws all segmentations alike.
    """

    def __init__(self, model_file: str, sharpness: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ranks = {i: r for r, i in enumerate(sorted(plain, key=lambda i: (-model.get_score(i), i)), 1)}
        self.byte = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.weight = np.zeros(size)
        self.weight[list(ranks)] = [-sharpness * math.log(r + 1) for r in ranks.values()]
        self.rare = -sharpness * math.log(size + 1)
        # Beginnings of pieces are states; a state and the next character's code, as one number, lead to the next state.
        states, moves = {"": 0}, {}
        pieces = {model.id_to_piece(i): i for i in plain}
        for piece in pieces:
            for n in range(1, len(piece) + 1):
                state = states.setdefault(piece[:n], len(states))
                moves[states[piece[: n - 1]] << 21 | ord(piece[n - 1])] = state
        self.moves = np.array(sorted(moves), np.int64)
        self.to = np.array([moves[m] for m in self.moves.tolist()])
        self.piece_at = np.array([pieces.get(text, -1) for text in states])
        self._clear()

    def _clear(self) -> None:
        self.slots = Slots()
        self.last = np.zeros(0, np.int32)  # of each chunk, the node at its end
        self.first = np.zeros(1, np.int32)  # of each node, its first edge; node 0 is every chunk's start
        self.share = np.full(1, 2.0, np.float32)  # of each edge, the probability that it or one before it is drawn
        self.back = np.zeros(1, np.int32)
        self.ids = np.zeros(1, np.int32)

    def _edges(self, codes: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in a row of characters: place of the first character, number of characters, id."""
        places, state, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        length = 0
        while len(places):
            key = state << 21 | codes[places + length]
            at = np.minimum(np.searchsorted(self.moves, key), len(self.moves) - 1)
            goes = self.moves[at] == key
            places, state = places[goes], self.to[at[goes]]
            length += 1
            piece = self.piece_at[state]
            found.append((places[piece >= 0], np.full((piece >= 0).sum(), length), piece[piece >= 0]))
            more = room[places] > length
            places, state = places[more], state[more]
        return tuple(np.concatenate(column) for column in zip(*found))

    def _add(self, chunks: list[str]) -> None:
        """Forward filtering over new chunks, all of them a character further at each turn."""
        text = "".join(chunks)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        ends = np.cumsum(sizes)
        inside = np.arange(len(codes)) - np.repeat(ends - sizes, sizes)  # characters before each in its chunk
        start, length, piece = self._edges(codes, np.repeat(sizes, sizes) - inside)
        base, n_edges = len(self.first), len(self.ids)
        node_before = np.where(inside > 0, base + np.arange(len(codes)) - 1, 0)
        weight, back = self.weight[piece], node_before[start]
        # A character without a piece of its own is its bytes, one node behind the other.
        alone = np.ones(len(codes), bool)
        alone[start[length == 1]] = False
        extra = []  # node before, byte's id
        rare = []
        for k in np.flatnonzero(alone).tolist():
            data, node = text[k].replace(_LITERAL, _SPACE).encode(), node_before[k]
            for byte in data[:-1]:
                extra.append((node, self.byte[byte]))
                node = base + len(codes) + len(extra) - 1
            rare.append((k, 1, self.byte[data[-1]], self.rare * len(data), node))
        if rare:
            more = [np.array(column) for column in zip(*rare)]
            start, length, piece, weight, back = (np.concatenate(x) for x in zip((start, length, piece, weight, back), more))
        end = start + length - 1
        order = np.lexsort((end, inside[end]))
        start, end, piece, weight, back = (x[order] for x in (start, end, piece, weight, back))
        heads = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])  # first edge of each node
        first = np.zeros(len(codes), np.int64)
        first[end[heads]] = n_edges + heads
        share, sums = np.zeros(len(end), np.float64), np.zeros(len(codes) + 1)
        before = np.where(inside[start] > 0, start - 1, len(codes))  # of each edge, a place in sums; the last entry of sums is a chunk's start
        turns = np.searchsorted(inside[end[heads]], np.arange(min(inside.max() + 2, SIDE_BY_SIDE + 1)))
        for a, b in zip(turns[:-1], turns[1:]):
            edges = slice(heads[a], heads[b] if b < len(heads) else len(end))
            group = heads[a:b] - heads[a]
            count = np.diff(np.r_[group, edges.stop - edges.start])
            ways = sums[before[edges]] + weight[edges]
            top = np.maximum.reduceat(ways, group)
            ways = np.exp(ways - np.repeat(top, count))
            total = np.add.reduceat(ways, group)
            sums[end[heads[a:b]]] = top + np.log(total)
            so_far = np.cumsum(ways / np.repeat(total, count))
            share[edges] = so_far - np.repeat(np.arange(len(group)), count)
        if turns[-1] < len(heads):
            self._filter_alone(np.r_[heads[turns[-1] :], len(end)], before, weight, end, sums, share)
        share[np.r_[heads[1:], len(end)] - 1] = 2.0
        behind = np.array(extra, np.int64).reshape(-1, 2)
        self.first = np.concatenate([self.first, first, n_edges + len(end) + np.arange(len(behind))]).astype(np.int32)
        self.share = np.concatenate([self.share, share, np.full(len(behind), 2.0)]).astype(np.float32)
        self.back = np.concatenate([self.back, back, behind[:, 0]]).astype(np.int32)
        self.ids = np.concatenate([self.ids, piece, behind[:, 1]]).astype(np.int32)
        self.last = np.concatenate([self.last, base + ends - 1]).astype(np.int32)

    @staticmethod
    def _filter_alone(heads, before, weight, end, sums, share) -> None:
        """Forward filtering node by node, for chunks so long that few others keep them company."""
        first, so_far = int(heads[0]), sums.tolist()
        before, weight, node = before[first:].tolist(), weight[first:].tolist(), end[heads[:-1]].tolist()
        shares: list[float] = []
        for k, (a, b) in enumerate(itertools.pairwise((heads - first).tolist())):
            ways = [so_far[before[e]] + weight[e] for e in range(a, b)]
            top = max(ways)
            ways = [math.exp(way - top) for way in ways]
            total = sum(ways)
            so_far[node[k]] = top + math.log(total)
            shares += (way / total for way in itertools.accumulate(ways))
        share[first:] = shares

    def sample(self, texts: list[str | None], seeds: np.ndarray) -> list[np.ndarray]:
        """Piece ids of one segmentation of each text, drawn by its seed."""
        if len(self.first) > MAX_NODES:
            self._clear()
        look_up, rows = self.slots.__getitem__, []
        for text in texts:
            chunks = _CHUNKS(_SPACE + text.replace(_SPACE, _LITERAL).replace(" ", _SPACE)) if text else []
            rows.append(np.fromiter(map(look_up, chunks), np.int64, len(chunks)))
        new, self.slots.new = self.slots.new, []
        if new:
            self._add(new)
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        starts = np.cumsum(sizes) - sizes
        number = np.arange(sizes.sum()) - np.repeat(starts, sizes)  # of each chunk in its text
        ids, owner = self._draw(self.last[np.concatenate(rows)], np.repeat(seeds, sizes) + number.astype(np.uint64) * _CHUNK_STEP)
        return np.split(ids, np.searchsorted(owner, starts[1:]))

    def _draw(self, node: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward sampling of all chunks of a batch side by side: piece ids in order, and the chunk of each."""
        chunk = np.arange(len(node))
        drawn, owner = [], []
        step = 0
        while len(node) > FEW:
            chance = _uniform(seed, step)
            edge = self.first[node]
            short = np.flatnonzero(chance >= self.share[edge])
            while len(short):
                edge[short] += 1
                short = short[chance[short] >= self.share[edge[short]]]
            drawn.append(self.ids[edge])
            owner.append(chunk)
            node = self.back[edge]
            more = node > 0
            chunk, node, seed, step = chunk[more], node[more], seed[more], step + 1
        for at, place, start in zip(node.tolist(), chunk.tolist(), seed.tolist()):
            path, turn = [], step
            while at > 0 or not path:
                chance, edge = _uniform_one(start, turn), int(self.first[at])
                while chance >= self.share[edge]:
                    edge += 1
                path.append(self.ids[edge])
                at, turn = int(self.back[edge]), turn + 1
            drawn.append(np.array(path, np.int32))
            owner.append(np.full(len(path), place))
        if not drawn:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        # Later steps lie nearer to a chunk's start.
        owner = np.concatenate([o[::-1] for o in owner[::-1]])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([d[::-1] for d in drawn[::-1]])[order].astype(np.uint32), owner[order]


#: Constants of splitmix64, and odd steps between the seeds of a text's chunks and of a chunk's draws.
_MIX = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
_CHUNK_STEP = np.uint64(0x9E3779B97F4A7C15)
_DRAW_STEP = 0xD1B54A32D192ED03


def _uniform(seed: np.ndarray, step: int) -> np.ndarray:
    """Numbers in [0, 1) from a hash (splitmix64) of each chunk's seed and the step."""
    x = seed + np.uint64(step * _DRAW_STEP % 2**64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(_MIX[0])
    x = (x ^ x >> np.uint64(27)) * np.uint64(_MIX[1])
    return ((x ^ x >> np.uint64(31)) >> np.uint64(11)).astype(np.float64) / 2**53


def _uniform_one(seed: int, step: int) -> float:
    """The same for one chunk."""
    x = (seed + step * _DRAW_STEP) % 2**64
    x = (x ^ x >> 30) * _MIX[0] % 2**64
    x = (x ^ x >> 27) * _MIX[1] % 2**64
    return ((x ^ x >> 31) >> 11) / 2**53


@functools.lru_cache(maxsize=1)
def _lattices(model_file: str, sharpness: float) -> Lattices:
    return Lattices(model_file, sharpness)


@functools.lru_cache(maxsize=1)
def _contents(model_file: str) -> list[bytes]:
    """What each piece stands for."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(_SPACE, " ").encode()
        for i in range(model.get_piece_size())
    ]


def _decoded(ids: np.ndarray, contents: list[bytes]) -> bytes:
    return b"".join(map(contents.__getitem__, ids.tolist()))[1:]  # the first space is not the text's


def _sampled(texts: pa.Array, seeds: pa.Array, lattices: Lattices) -> Iterator[tuple[str | None, np.ndarray]]:
    """Each text with its piece ids, some texts at a time."""
    keys = seeds.to_numpy().view(np.uint64)
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BATCH_BYTES)))
        some = texts[at:to].to_pylist()
        yield from zip(some, lattices.sample(some, keys[at:to]))
        at = to


def sample_pieces(text: str | Column, key: str | Column, model_file: str, sharpness: float = 1.0) -> Column:
    """Piece ids (binary, little-endian unsigned 32-bit) of a sampled segmentation, seeded by ``key``.

    Rows with equal keys and texts get equal pieces; a null key is a key like
    any other. Null and empty texts have no pieces. Very long texts are sampled
    whole, with or without spaces.
    """

    def sampled(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        lattices = _lattices(model_file, sharpness)
        return pa.array([ids.astype("<u4").tobytes() for _, ids in _sampled(texts, seeds, lattices)], pa.binary())

    return F.arrow_udf(sampled, "binary")(text, F.xxhash64(key))


def decode_pieces(ids: str | Column, model_file: str) -> Column:
    """The text that any segmentation of it stands for, exactly as it was."""

    def decoded(rows: pa.Array) -> pa.Array:
        contents = _contents(model_file)
        return pa.array([_decoded(np.frombuffer(r.as_py() or b"", "<u4"), contents).decode() for r in rows], pa.string())

    return F.arrow_udf(decoded, "string")(ids)


def sample_checked_pieces(text: str | Column, key: str | Column, model_file: str, sharpness: float = 1.0) -> Column:
    """``ids`` as ``sample_pieces`` gives them, and ``lossless``: whether they decode to the very same text.

    Both steps share one worker process, which saves passing on the texts again. A
    null text counts as empty.
    """

    def checked(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        lattices, contents = _lattices(model_file, sharpness), _contents(model_file)
        ids, same = [], []
        for body, drawn in _sampled(texts, seeds, lattices):
            ids.append(drawn.astype("<u4").tobytes())
            same.append(_decoded(drawn, contents) == (body or "").encode())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(same, pa.bool_())], ["ids", "lossless"])

    return F.arrow_udf(checked, "ids binary, lossless boolean")(text, F.xxhash64(key))
