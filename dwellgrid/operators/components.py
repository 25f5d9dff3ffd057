"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node each node can reach: ``node``, ``root``; a root itself has no row.

    ``edges`` holds two integer columns, in any order and with repeats; pairs of
    a node with itself or null say nothing. Every round points each node's
    larger neighbours, then each node and its smaller neighbours, at the
    smallest node around (large and small stars). The number of rounds grows
    with the logarithm of the longest chain. Each round's edges are
    checkpointed, so that neither plans nor repeated work pile up.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    stars = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while (state := _fingerprint(stars)) != seen:
        seen = state
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        large = _pointed(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("root"))
        small = _pointed(large.distinct())
        stars = (
            small.select(F.col("other").alias("node"), F.col("least").alias("root"))
            .unionByName(small.select("node", F.col("least").alias("root")))
            .where("node != root")
            .distinct()
            .checkpoint()
        )
    return stars


def _pointed(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest node among its node and all the node's neighbours."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    return edges.join(least, "node").select("node", F.col("root").alias("other"), F.least("node", "least").alias("least"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
