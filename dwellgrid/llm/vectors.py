"""Near-duplicate vectors by a join over blocks of few dimensions.

Vectors are turned at random and cut into blocks. Of two vectors within a squared
distance, at least one block is within its proportional share of it (pigeonhole).
Each block is therefore cut into ranges a little wider than its share, and vectors
that fall into the same ranges of some block are compared whole. A pair can lie
across a border of ranges in a block, so that several blocks and turns are tried.
The few pairs that no block brings together are found by a last comparison of all
parts of the table, which can be left out.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.operators.components import connected_components
from dwellgrid.session import checkpoint_root

#: Blocks of a vector and dimensions of each; shorter vectors have fewer blocks.
BLOCKS, BLOCK_DIMS = 8, 8
#: Blocks tried for each vector, over all turns.
TRIES = 16
#: Width of a range, in shares of the distance. At a cosine right at the limit 16 blocks find 92 % of pairs, and nearly all closer ones.
WIDTH = 1.27
#: Vectors that a task compares at once; cells with more are split.
PART_ROWS = 4096
#: The same for the last comparison of all parts.
WHOLE_PART_ROWS = 16384
#: Split cells that are sent to all tasks; with more, vectors are shuffled to them.
BROADCAST_CELLS = 1_000_000


def _units(vectors: list) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of those that have a direction, and their places."""
    rows, places = [], []
    for place, vector in enumerate(vectors):
        if vector is None or len(vector) == 0:
            continue
        v = np.array([np.nan if x is None else x for x in vector], np.float64) if not isinstance(vector, np.ndarray) else vector.astype(np.float64)
        size = np.abs(v).max()
        if np.isfinite(v).all() and size > 0:
            v = v / size
            rows.append(v / np.sqrt(v @ v))
            places.append(place)
    return np.array(rows), np.array(places, np.int64)


@functools.lru_cache(maxsize=8)
def _turn(size: int, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation, random borders of ranges, and factors that mix the ranges of a block into one number."""
    rng = np.random.default_rng([size, turn])
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
    return rotation, rng.random(size), rng.integers(0, 2**63, min(size, BLOCK_DIMS)) * 2 + 1


def block_cells(units: np.ndarray, cosine: float) -> np.ndarray:
    """A number for the cell of ranges that each unit vector has in each of its blocks, over all turns."""
    size = units.shape[1]
    dims = min(size, BLOCK_DIMS)
    blocks = min(BLOCKS, size // dims)
    width = max(WIDTH * math.sqrt(max(2 - 2 * cosine, 0.0) / blocks), 1e-6)
    cells = []
    for turn in range(math.ceil(TRIES / blocks)):
        rotation, shift, factors = _turn(size, turn)
        # Of long vectors a part of the dimensions stands for all.
        turned = units @ rotation[:, : blocks * dims] * math.sqrt(size / (blocks * dims))
        ranges = np.floor(turned / width + shift[: blocks * dims]).astype(np.int64).reshape(len(units), blocks, dims)
        cells.append(((ranges * factors).sum(axis=2) >> 32).astype(np.int32))
    return np.concatenate(cells, axis=1)[:, :TRIES]


def _with_cells(vectors: DataFrame, embedding: str, cosine: float, exact: bool) -> DataFrame:
    """Place, size, unit vector in double and in half precision, and cells of every vector with a direction."""

    def scaled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            by_size: dict[int, list[int]] = {}
            for k, v in enumerate(batch["vector"]):
                by_size.setdefault(0 if v is None else len(v), []).append(k)
            for size, members in by_size.items():
                units, places = _units([batch["vector"].iloc[k] for k in members])
                if len(units):
                    cells = block_cells(units, cosine)
                    if exact:  # one more cell that all vectors share
                        cells = np.c_[cells, np.zeros(len(cells), np.int32)]
                    yield pd.DataFrame(
                        {
                            "place": batch["place"].to_numpy()[members][places],
                            "size": size,
                            "unit": [u.tobytes() for u in units],
                            "half": [u.tobytes() for u in units.astype(np.float16)],
                            "cells": list(cells),
                        }
                    )

    rows = vectors.select("place", F.col(embedding).alias("vector"))
    return rows.mapInPandas(scaled, "place long, size int, unit binary, half binary, cells array<int>")


def _compare(cosine: float):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        """Links of each vector inside its cell, and the smallest place it reaches by them.

        A pair that shares an earlier cell too was found there. Pairs too close to
        the limit for half precision come back with null links, to be checked.
        """
        group = group.sort_values(["cell", "place"])
        units = np.frombuffer(b"".join(group["half"]), np.float16).reshape(len(group), -1).astype(np.float32)
        cells, turn = np.stack(group["cells"].to_list()), int(group["turn"].iloc[0])
        places, part, copies = (group[c].to_numpy() for c in ("place", "part", "copies"))
        first, second = group["one"].iloc[0], group["other"].iloc[0]
        unsure = 2.0**-10 + 2e-7 * units.shape[1]
        count, root, doubts = np.zeros(len(group), np.int64), np.arange(len(group)), []
        borders = np.flatnonzero(np.diff(group["cell"].to_numpy(), prepend=np.iinfo(np.int64).min, append=np.iinfo(np.int64).max))
        for start, end in zip(borders[:-1], borders[1:]):
            if end - start < 2:
                continue
            one, other = (start + np.flatnonzero(part[start:end] == side) for side in (first, second))
            for at in range(0, len(one), 64):
                near = units[one[at : at + 64]] @ units[other].T
                a, b = np.nonzero(near >= cosine - unsure)
                value, a, b = near[a, b], one[at + a], other[b]
                new = (a < b) if first == second else np.ones(len(a), bool)
                new[new] = ~(cells[a[new], :turn] == cells[b[new], :turn]).any(axis=1)
                sure = new & (value >= cosine + unsure)
                doubts.append(np.c_[places[a[new & ~sure]], places[b[new & ~sure]]])
                a, b = a[sure], b[sure]
                np.add.at(count, a, copies[b])
                np.add.at(count, b, copies[a])
                for row, ends in zip(*np.unique(a, return_index=True)):
                    roots = np.unique(np.append(root[b[ends : np.searchsorted(a, row, "right")]], root[row]))
                    if len(roots) > 1:
                        root[np.isin(root, roots)] = roots[0]
        linked, doubt = count > 0, np.concatenate(doubts or [np.zeros((0, 2), np.int64)])
        found = pd.DataFrame({"place": places[linked], "links": pd.array(count[linked], "Int64"), "root": places[root[linked]]})
        return pd.concat([found, pd.DataFrame({"place": doubt[:, 0], "links": pd.array([None] * len(doubt), "Int64"), "root": doubt[:, 1]})])

    return links


def _checked(doubts: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """The links among doubtful pairs (place, root), by cosines in double precision."""

    def cosines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            right = [np.frombuffer(a) @ np.frombuffer(b) >= cosine for a, b in zip(batch["unit_a"], batch["unit_b"])]
            yield batch.loc[right, ["a", "b", "copies_a", "copies_b"]]

    one, other = (vectors.select(F.col("place").alias(n), F.col("unit").alias(f"unit_{n}"), F.col("copies").alias(f"copies_{n}")) for n in "ab")
    pairs = doubts.select(F.col("place").alias("a"), F.col("root").alias("b")).join(one, "a").join(other, "b")
    right = pairs.select("a", "b", "unit_a", "unit_b", "copies_a", "copies_b").mapInPandas(cosines, "a long, b long, copies_a long, copies_b long")
    return right.select(F.inline(F.array(*(F.struct(F.col(n).alias("place"), F.col(f"copies_{m}").alias("links"), F.least("a", "b").alias("root")) for n, m in ("ab", "ba")))))


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding", exact: bool = True
) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their cosine in double precision is at least ``cosine``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable by links, and ``kept`` marks the row with that id. Vectors that are null, zero, or hold null or non-finite
    components link with nothing; vectors of different lengths never link. Rows
    that share an id are vectors of their own; an empty table gives no rows.

    With ``exact`` every link is found: after the blocks, all parts of the table are
    compared for pairs that no block brought together, at a cost that grows with the
    square of the table. Without it, about 92 % of pairs right at the limit are
    found, and nearly all that are closer, for a hundredth of the comparisons.
    ``vectors`` must be read from stored files.
    """
    checkpoint_root(vectors.sparkSession)
    placed = vectors.select(F.col(vec_id).alias("id"), F.monotonically_increasing_id().alias("place"), embedding)
    units = _with_cells(placed, embedding, cosine, exact).withColumn("same", F.md5("unit")).checkpoint()
    # Equal vectors are compared as one.
    leaders = units.groupBy("same").agg(F.min("place").alias("leader"), F.count("*").alias("copies"))
    distinct = units.join(leaders.select(F.col("leader").alias("place"), "copies"), "place").drop("same").checkpoint()
    buckets = math.ceil(distinct.count() / PART_ROWS) or 1

    cells = distinct.select("place", "size", "copies", "half", "cells", F.posexplode("cells").alias("turn", "cell"))
    shared = F.col("turn") == F.size("cells") - 1 if exact else F.lit(False)
    rows = F.when(F.first(shared), WHOLE_PART_ROWS).otherwise(PART_ROWS)
    full = cells.groupBy("size", "turn", "cell").agg(F.ceil(F.count("*") / rows).cast("int").alias("parts")).where("parts > 1").checkpoint()
    few = full.count() <= BROADCAST_CELLS
    dealt = cells.join(F.broadcast(full) if few else full, ["size", "turn", "cell"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("place"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumns({"one": F.least("part", "with"), "other": F.greatest("part", "with")})
    bucket = F.when(F.col("parts") > 1, F.col("cell")).otherwise(F.pmod("cell", F.lit(buckets)))
    found = dealt.groupBy("size", "turn", bucket.alias("bucket"), "one", "other").applyInPandas(_compare(cosine), "place long, links long, root long").checkpoint()
    found = found.where("links is not null").unionByName(_checked(found.where("links is null"), distinct, cosine)).checkpoint()

    links = found.groupBy(F.col("place").alias("leader")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("place", "root")).select(F.col("node").alias("leader"), "root")
    repeated = units.select("place", "same").join(leaders.where("copies > 1"), "same").select("place", "leader", "copies")
    rows = placed.select("id", "place").join(repeated, "place", "left").withColumn("leader", F.coalesce("leader", "place"))
    rows = rows.join(links, "leader", "left").join(roots, "leader", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"), F.coalesce("root", "leader").alias("root")
    )
    least = rows.groupBy("root").agg(F.min("id").alias("component_id"))
    return rows.join(least, "root").select(
        F.col("id").alias(vec_id), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")
    )
