"""Periodic runs of words: passages that repeat over and over without a break.

Repetition is caught while a text grows, by dyadic squares. Whenever a block of
2, 4, 8, ... words is complete, it stays on watch for as long as a square (a
passage that directly follows itself) can start in it: a block of b words looks
out for periods of 2b - 1 to 4b - 2 words. Each appended word closes one suffix
per block size, which is compared with the two or three blocks then on watch. An
equal one is a catch; the words around it tell whether a whole square stands
there, and squares of one period that overlap merge into a run. All words of a
batch of texts take a comparison side by side, so a text of n words costs
O(n log n) array steps however repetitive it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text searched at once; a longer text is searched whole.
SLICE_BYTES = 4 << 20

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _paired(names: np.ndarray, size: int) -> np.ndarray:
    """Names of all stretches twice as long; equal stretches get equal names."""
    name = names[:-size] * _MIX[0]
    name ^= name >> np.uint64(29)
    name += names[size:]
    name *= _MIX[1]
    name ^= name >> np.uint64(32)
    return name


def _mismatch(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading elements are equal."""
    at, step = 0, 16
    while at < len(one):
        differs = one[at : at + step] != other[at : at + step]
        first = int(differs.argmax())
        if differs[first]:
            return at + first
        at += step
        step *= 2
    return len(one)


def _catches(names: np.ndarray, size: int, periods: range) -> tuple[np.ndarray, np.ndarray]:
    """Starts of watching blocks and the distances at which a suffix equals them."""
    blocks = np.repeat(names[::size], size)
    starts, gaps = [], []
    for behind in range(periods[0] // size, periods[-1] // size + 1):
        suffixes = names[behind * size :]
        equal = np.flatnonzero(suffixes == blocks[: len(suffixes)])
        gap = equal % size + behind * size
        fits = (gap >= periods[0]) & (gap <= periods[-1])
        starts.append((equal - equal % size)[fits])
        gaps.append(gap[fits])
    return np.concatenate(starts), np.concatenate(gaps)


def find_runs(words: np.ndarray, lengths: np.ndarray, least: int = 12) -> Iterator[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least ``least`` words and two periods.

    ``words`` holds word numbers of several texts, one text behind the other and
    the longest first, each closed by a number of its own; ``lengths`` are their
    sizes. Starts count from the first text's start. ``least`` is 12 or more.
    """
    if least < 12:
        raise ValueError("runs shorter than 12 words are not looked for")
    ends = np.cumsum(lengths)
    names = words.astype(np.uint64)
    names = _paired(names, 1)
    reach = np.zeros(len(words), np.int64)  # how far a run of a short period leads from a word
    found: set[tuple[int, int]] = set()
    waiting: list[tuple[int, int, int]] = []
    size = 2
    while True:
        periods = range(1, 7) if size == 2 else range(2 * size - 1, 4 * size - 1)
        large = int(np.searchsorted(-lengths, -2 * periods[0], side="right"))  # texts that hold two such periods
        if not large:
            return
        words, names = words[: ends[large - 1]], names[: ends[large - 1]]
        starts, gaps = _catches(names, size, periods)
        # Inside a run of a short period, blocks come back at its multiples: nothing new.
        new = reach[starts] < starts + gaps + size
        order = np.lexsort((starts[new], gaps[new]))
        last, upto = 0, 0
        for start, period in zip(starts[new][order].tolist(), gaps[new][order].tolist()):
            if period == last and start < upto:
                continue
            last = period
            upto = start + _mismatch(words[start:-period], words[start + period :])
            first = start - _mismatch(words[:start][::-1], words[period : start + period][::-1])
            end = upto + period
            upto = max(upto, start + 1)
            # A multiple of a run's period has the same bounds and comes later.
            if end - first >= max(least, 2 * period) and (first, end) not in found:
                found.add((first, end))
                waiting.append((period, first, end))
                yield first, end - first, period
        # Only one run whose period is half a block or less can hold a whole block, so the one that leads farthest counts.
        for period, first, end in waiting:
            if period <= size:
                np.maximum(reach[first:end], end, out=reach[first:end])
        waiting = [run for run in waiting if run[0] > size]
        names = _paired(names, size)
        size *= 2


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs and the text left of them, for some texts."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    count = np.where(pc.binary_length(split.values.take(split.offsets[:-1])).to_numpy() > 0, np.diff(split.offsets), 0)
    begin = split.offsets.to_numpy()[:-1]
    codes = split.values.dictionary_encode().indices.to_numpy().astype(np.int64)
    order = np.argsort(-count, kind="stable")
    sizes = count[order] + 1
    after = np.cumsum(sizes)
    place = np.repeat(begin[order] - (after - sizes), sizes) + np.arange(after[-1])
    line = codes[np.minimum(place, len(codes) - 1)]
    line[after - 1] = -1 - np.arange(len(order))
    drop = np.zeros(len(codes), bool)
    rows: list[list[dict]] = [[] for _ in order]
    for start, length, period in find_runs(line, sizes):
        text = int(np.searchsorted(after, start, side="right"))
        at = start - int(after[text] - sizes[text])
        rows[order[text]].append({"start": at, "length": length, "period": period})
        first = begin[order[text]] + at
        drop[first + period : first + length] = True
    for row in rows:
        row.sort(key=lambda run: (run["start"], run["period"]))
    kept = np.r_[0, np.cumsum(~drop)]
    offsets = kept[split.offsets.to_numpy()].astype(np.int32)
    values = split.values.filter(pa.array(~drop)) if drop.any() else split.values
    return pa.array(rows, _RUNS), pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), values), " ")


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def search_texts(texts: pa.Array) -> pa.Array:
    """Runs and collapsed form of each text, a slice of texts at a time."""
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy())
    runs, collapsed, at = [], [], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES)))
        some = _search(texts.slice(at, to - at))
        runs.append(some[0])
        collapsed.append(some[1])
        at = to
    return pa.StructArray.from_arrays([pa.concat_arrays(runs), pa.concat_arrays(collapsed)], ["runs", "collapsed"])


def periodic_runs(text: str | Column) -> Column:
    """Runs in each whole text, and the text with one period left of each: ``runs``, ``collapsed``.

    A run is a longest stretch of at least 12 words, and at least two periods,
    in which words one period apart are equal; its period is the smallest such
    distance. ``start``, ``length`` and ``period`` count words, which white
    space (tab to carriage return, and space) separates; case matters. Runs are
    in order of start and period. ``collapsed`` drops the words that some run
    holds after its first period and joins the others by single spaces. Null and
    empty texts have no runs and collapse to an empty text.
    """
    returns = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return F.arrow_udf(search_texts, returns)(text)


def run_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its number of runs, the longest of them, and digests of all runs and of the collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (a thousand times the
    number of periods) describe the run of most words, the first by start and
    period among equals; they are null without one. ``runs_sha256`` digests a line
    ``start,length,period`` for every run, ``collapsed_sha256`` the text left.
    Null or repeated ids are kept as they are, and an empty table gives no rows.
    """
    found = docs.select(F.col(doc_id), periodic_runs(text).alias("found")).select(doc_id, "found.runs", "found.collapsed")
    rank = F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = found.withColumn("best", F.array_max(rank))
    length, period = F.col("best.length"), -F.col("best.period")
    return best.select(
        doc_id,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
