"""Acyclic automata that map phrases to counts.

A phrase is a row of word labels (unsigned 64-bit), closed by zeros if shorter
than the widest. Arcs carry a label and the count of the phrase that ends
there, so a phrase's beginnings are counted along its own path.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ARC = np.dtype([("label", "<u8"), ("count", "<u8"), ("to", "<u4")])


def summed(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases in order of their labels, with the sums of their counts."""
    if not len(phrases):
        return phrases, counts
    order = np.lexsort(phrases.T[::-1])
    phrases = phrases[order]
    first = np.flatnonzero(np.r_[True, (phrases[1:] != phrases[:-1]).any(axis=1)])
    return phrases[first], np.add.reduceat(counts[order], first)


@dataclass
class CountAutomaton:
    """States by depth: state s of a depth owns the arcs ``first[s]`` to ``first[s + 1]``, in order of their labels."""

    first: list[np.ndarray]
    arcs: list[np.ndarray]

    @classmethod
    def build(cls, phrases: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        """From distinct phrases in order of their labels.

        In that order a state is complete as soon as the words before it change.
        States with one arc or none, which are most, are then merged with equal ones.
        """
        width = phrases.shape[1]
        length = (phrases != 0).sum(axis=1)
        new = np.ones(len(phrases), bool)
        rows, owners = [], []
        differs = np.zeros(len(phrases), bool)
        for depth in range(width):
            owners.append(np.cumsum(new) - 1)  # arc of the depth before, or the root
            differs[0:1] = True
            differs[1:] |= phrases[1:, depth] != phrases[:-1, depth]
            new = differs & (length > depth)
            rows.append(np.flatnonzero(new))
        first, arcs = [], []
        targets = None
        for depth in reversed(range(width)):
            at = rows[depth]
            some = np.zeros(len(at), _ARC)
            some["label"] = phrases[at, depth]
            some["count"] = np.where(length[at] == depth + 1, counts[at], 0)
            if targets is not None:
                some["to"] = targets
            parents = len(rows[depth - 1]) if depth else 1
            size = np.bincount(owners[depth][at], minlength=parents) if depth else np.array([len(at)])
            begin = np.cumsum(size) - size
            state = np.arange(parents)
            if depth:
                single = np.flatnonzero(size == 1)
                _, keep, same = np.unique(some[begin[single]], return_index=True, return_inverse=True)
                state[single] = single[keep][same.reshape(-1)]
                empty = np.flatnonzero(size == 0)
                state[empty] = empty[:1]
            kept = np.flatnonzero(state == np.arange(parents))
            number = np.zeros(parents, np.int64)
            number[kept] = np.arange(len(kept))
            targets = number[state]
            some = some[np.repeat(state == np.arange(parents), size)]
            first.append(np.r_[0, np.cumsum(size[kept])].astype("<u4"))
            arcs.append(some)
        return cls(first[::-1], arcs[::-1])

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases with a count, in order of their labels, and the counts."""
        width = len(self.arcs)
        state, prefix = np.zeros(1, np.int64), np.zeros((1, width), np.uint64)
        found, counts = [], []
        for depth, (first, arcs) in enumerate(zip(self.first, self.arcs)):
            size = first[state + 1].astype(np.int64) - first[state]
            arc = np.repeat(first[state] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            prefix = np.repeat(prefix, size, axis=0)
            taken = arcs[arc]
            prefix[:, depth] = taken["label"]
            found.append(prefix[taken["count"] > 0])
            counts.append(taken["count"][taken["count"] > 0])
            state = taken["to"].astype(np.int64)
        return summed(np.concatenate(found), np.concatenate(counts))

    def compose(self, phrases: np.ndarray) -> np.ndarray:
        """The counts of the given phrases; zero for unknown ones."""
        state, counts = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.uint64)
        live = np.ones(len(phrases), bool)
        for depth, (first, arcs) in enumerate(zip(self.first, self.arcs)):
            label = phrases[:, depth]
            live &= label != 0
            if not len(arcs) or not live.any():
                counts[live] = 0
                break
            low, high = first[state].astype(np.int64), first[state + 1].astype(np.int64)
            end = high.copy()
            while (low < high).any():  # all phrases halve their state's arcs together
                middle = (low + high) // 2
                before = (low < high) & (arcs["label"][np.minimum(middle, len(arcs) - 1)] < label)
                low, high = np.where(before, middle + 1, low), np.where(before, high, np.minimum(middle, high))
            arc = arcs[np.minimum(low, len(arcs) - 1)]
            known = live & (low < end) & (arc["label"] == label)
            counts[live] = np.where(known, arc["count"], 0)[live]
            live = known
            state = np.where(known, arc["to"], 0).astype(np.int64)
        return counts

    def to_bytes(self) -> bytes:
        head = np.array([len(self.arcs), *map(len, self.first), *map(len, self.arcs)], "<u4")
        return b"".join([head.tobytes(), *(x.tobytes() for x in self.first), *(x.tobytes() for x in self.arcs)])

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        width = int(np.frombuffer(data, "<u4", 1)[0])
        sizes = np.frombuffer(data, "<u4", 2 * width, 4).tolist()
        at, parts = 4 + 8 * width, []
        for dtype, size in zip([np.dtype("<u4")] * width + [_ARC] * width, sizes):
            parts.append(np.frombuffer(data, dtype, size, at))
            at += size * dtype.itemsize
        return cls(parts[:width], parts[width:])


def union(automata: list[CountAutomaton], least: int = 1, width: int = 0) -> CountAutomaton:
    """One automaton whose counts are the sums of the others', without phrases below ``least``, for phrases of up to ``width`` words."""
    widest = max(len(a.arcs) for a in automata)
    phrases, counts = zip(*(a.phrases() for a in automata))
    padded = (np.pad(p, ((0, 0), (0, widest - p.shape[1]))) if p.shape[1] < widest else p for p in phrases)
    phrases, counts = summed(np.concatenate(list(padded)), np.concatenate(counts))
    often = counts >= least
    return CountAutomaton.build(np.pad(phrases[often], ((0, 0), (0, max(0, width - widest)))), counts[often])
