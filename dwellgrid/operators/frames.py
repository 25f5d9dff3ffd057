"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialized(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once here.

    Catalyst folds projections into one another and pushes filters below
    them by substituting each alias with its expression, so a costly column
    (the tokens of a line, closed-form weight sums) used in a later filter or
    several later expressions is evaluated once per use. Passing the row
    through a generator (one output row per input row) keeps the computed
    values as plain columns for everything downstream.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted rows as tables that part no group: rows with equal ``keys``, never null, stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        before = [held[-1].slice(len(held[-1]) - 1)] if held else []
        rows = pa.Table.from_batches([*before, batch]).select(keys).combine_chunks()
        starts = np.zeros(len(rows) - 1, bool)
        for column in rows.columns if len(rows) > 1 else []:
            starts |= pc.not_equal(column[1:], column[:-1]).to_numpy()
        if starts.any():
            last = int(np.flatnonzero(starts)[-1]) + 1 - len(before)
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, batch = [], batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
