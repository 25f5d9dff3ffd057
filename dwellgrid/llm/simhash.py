"""Near-duplicate texts by SimHash fingerprints and a pigeonring search.

A fingerprint has one bit for each bit position that more than half of a
text's shingle hashes set. Texts whose fingerprints differ in few bits are
copies of each other.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.operators.components import connected_components
from dwellgrid.session import checkpoint_root

SEED = 42
#: Consecutive segments of eight bits that a fingerprint's ring consists of.
SEGMENTS = 8
_WIDTH = 64 // SEGMENTS
_ALL = (1 << 64) - 1


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = text.encode().lower().split() if text else []  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = max(1, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, shingles, 50_000):
        part = words[at : min(at + 50_000, shingles) + size - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(part[k:] for k in range(size)))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > shingles, bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash of a text column as a signed long.

    A-Z are lower-cased, words are separated by ASCII white space, shingles are
    ``shingle_words`` words joined by spaces and hashed by XXH64. A shorter text
    is one shingle; a text without words, or null, has fingerprint zero.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def hex_digits(value: str) -> Column:
    """A fingerprint as sixteen lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask)


def similar_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints (column ``print``) that differ in at most ``max_distance`` bits.

    If two rings of m segments differ in d bits in total, then from some segment
    on, every chain of the next l segments differs in at most l * d / m bits.
    The first segments of such a chain have a budget below one bit, so they are
    equal, and among the following ones with a budget of one bit either half is
    equal too. Those bits are the join's key; the join itself then checks every
    chain's budget, the last of which is the Hamming distance.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be between 0 and {SEGMENTS - 1}")
    budget = [length * max_distance // SEGMENTS for length in range(SEGMENTS + 1)]
    equal = max(n for n in range(SEGMENTS + 1) if budget[n] == 0)
    one = max(n for n in range(SEGMENTS + 1) if budget[n] <= 1)
    first = (1 << equal * _WIDTH) - 1
    half = math.ceil((one - equal) * _WIDTH / 2)
    low = ((1 << half) - 1) << equal * _WIDTH
    high = (((1 << one * _WIDTH) - 1) & ~first) & ~low
    keys = []
    for start in range(SEGMENTS):
        turn = start * _WIDTH
        ring = F.col("print")
        if turn:
            ring = F.shiftrightunsigned("print", turn).bitwiseOR(F.shiftleft("print", 64 - turn))
        for k, extra in enumerate(dict.fromkeys((low, high))):
            keys.append(
                F.struct(
                    F.lit(2 * start + k).alias("chain"), ring.bitwiseAND(_signed((first | extra) & _ALL)).alias("key"), ring.alias("ring")
                )
            )
    rows = prints.select("print", F.explode(F.array(*keys)).alias("at")).select("print", "at.*")
    left, right = rows.alias("l"), rows.alias("r")
    differ = F.col("l.ring").bitwiseXOR(F.col("r.ring"))
    within = F.col("l.print") < F.col("r.print")
    for length in range(1, SEGMENTS + 1):
        if length == SEGMENTS or budget[length] < budget[length + 1]:  # a longer chain with the same budget says more
            chain = (1 << length * _WIDTH) - 1
            within &= F.bit_count(differ.bitwiseAND(_signed(chain))) <= budget[length]
    same = (F.col("l.chain") == F.col("r.chain")) & (F.col("l.key") == F.col("r.key"))
    return left.join(right, same & within).select(F.col("l.print").alias("a"), F.col("r.print").alias("b"))


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (long) and ``component_id``.

    Texts are linked if their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id reachable by links. Equal texts
    meet as one fingerprint before any search, so thousands of copies cost one
    row. Texts without words share fingerprint zero and are linked through it.
    Null ids are kept but never are the smallest; a group of nothing else has a
    null component. Repeated rows stay, other columns are ignored, and an empty
    table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(doc_id).alias("id"), fingerprint(text, shingle_words).alias("print")).checkpoint()
    groups = prints.groupBy("print").agg(F.min("id").alias("least"))
    roots = connected_components(similar_fingerprints(groups.select("print"), max_distance))
    rooted = groups.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    components = rooted.join(least, "root").select("print", "component_id")
    return prints.join(components, "print").select(F.col("id").alias(doc_id), F.col("print").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, text: str = "text", shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates, all columns as they were.

    ``docs`` must be read from stored files: its rows are told apart by their
    place in them, so rows that repeat an id, or have none, are handled too.
    """
    place = "row place in the files"
    placed = docs.withColumn(place, F.monotonically_increasing_id())
    groups = near_duplicates(placed, place, text, shingle_words, max_distance)
    kept = groups.where(F.col(place) == F.col("component_id")).select(place)
    return placed.join(kept, place, "left_semi").select(*[placed[c] for c in docs.columns])
