"""The Getis-Ord Gi* z-score as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gi_star_z(lag: Column, w1: Column, w2: Column, n: Column, mean: Column, stddev: Column) -> Column:
    """z = (lag - mean*w1) / (stddev * sqrt((n*w2 - w1^2) / (n - 1))).

    NULL, never NaN or infinite, when the statistic is undefined: no variance
    (stddev = 0), a one-cell grid (n = 1) or a neighbourhood that covers the
    whole grid with equal weights (n*w2 - w1^2 <= 0).
    """
    nd = n.cast("double")
    spread = nd * w2 - w1 * w1
    defined = (stddev > 0) & (n > 1) & (spread > 0)
    denom = stddev * F.sqrt(spread / (nd - F.lit(1.0)))
    return F.when(defined, (lag - mean * w1) / denom).cast("double")
