"""Column expressions for the space-time grid.

Everything here builds a ``Column`` from grid constants passed as Python
literals, so each expression stays inside whole-stage code generation and
needs no join against a grid table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _num(value, kind: str = "double") -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast(kind)


def cell_index(value: Column, origin, step, size=None) -> Column:
    """Index of the segment holding ``value``: floor((value - origin) / step).

    The order subtract, divide, floor is kept so results equal any other
    engine evaluating the same IEEE double operations. With ``size`` the index
    is clamped to ``size - 1`` so a value at the upper end of the range falls
    into the last segment rather than past the grid. ``origin``, ``step`` and
    ``size`` are numbers or columns.
    """
    origin_c = _num(float(origin)) if not isinstance(origin, Column) else origin.cast("double")
    step_c = _num(float(step)) if not isinstance(step, Column) else step.cast("double")
    idx = F.floor((value.cast("double") - origin_c) / step_c).cast("bigint")
    if size is not None:
        idx = F.least(idx, _num(size, "bigint") - F.lit(1))
    return idx


def linear_id(x: Column, y: Column, t: Column, nx, ny) -> Column:
    """Linear cell id x + y*nx + t*nx*ny as BIGINT; sizes are numbers or columns."""
    nx_c, ny_c = _num(nx, "bigint"), _num(ny, "bigint")
    if not isinstance(nx, Column) and not isinstance(ny, Column):
        return x + y * F.lit(int(nx)) + t * F.lit(int(nx) * int(ny))
    return x + y * nx_c + t * nx_c * ny_c


def int_div(column: str, divisor: int) -> Column:
    """Exact BIGINT integer division of a named column (no double rounding)."""
    return F.expr(f"`{column}` div {int(divisor)}")


def decode_id(column: str, nx: int, ny: int) -> tuple[Column, Column, Column]:
    """x, y, t of a linear cell id held in ``column``."""
    c = F.col(column)
    x = c % F.lit(int(nx))
    y = int_div(column, nx) % F.lit(int(ny))
    t = int_div(column, int(nx) * int(ny))
    return x, y, t


def decay_weight(distance: int, decay: float) -> float:
    """Weight of a neighbour at Chebyshev ``distance``: decay^-(max(d - 1, 0)).

    Distances 0 and 1 both weigh 1; each further ring is ``decay`` times
    lighter.
    """
    return float(decay) ** -max(int(distance) - 1, 0)


def weight_column(distance: Column, radius: int, decay: float) -> Column:
    """``decay_weight`` of a distance column, as a CASE over the few rings."""
    expr = F.lit(1.0)
    for d in range(int(radius), 1, -1):
        expr = F.when(distance == d, F.lit(decay_weight(d, decay))).otherwise(expr)
    return expr


def _axis_span(c: Column, d: int, size: int) -> Column:
    # Number of in-range indexes within d of c on one axis (0 if none).
    lo = F.greatest(c - F.lit(d), F.lit(0))
    hi = F.least(c + F.lit(d), F.lit(int(size) - 1))
    return F.greatest(hi - lo + F.lit(1), F.lit(0))


def box_count(x: Column, y: Column, t: Column, d: int, nx: int, ny: int, nt: int) -> Column:
    """Number of in-grid cells within Chebyshev distance ``d`` of (x, y, t)."""
    return _axis_span(x, d, nx) * _axis_span(y, d, ny) * _axis_span(t, d, nt)


def weight_sums(
    x: Column, y: Column, t: Column, nx: int, ny: int, nt: int, radius: int, decay: float
) -> tuple[Column, Column]:
    """Edge-corrected W1 = sum of weights and W2 = sum of squared weights.

    Summed over every in-grid cell within ``radius`` of (x, y, t), occupied or
    not, the centre included when it lies in the grid. Closed form: with B(d)
    the in-grid box count at distance d, the ring at distance d holds
    B(d) - B(d - 1) cells, all of the same weight.
    """
    boxes = [box_count(x, y, t, d, nx, ny, nt) for d in range(1, int(radius) + 1)]
    w1 = boxes[0].cast("double")
    w2 = boxes[0].cast("double")
    for d in range(2, int(radius) + 1):
        ring = (boxes[d - 1] - boxes[d - 2]).cast("double")
        w = decay_weight(d, decay)
        w1 = w1 + F.lit(w) * ring
        w2 = w2 + F.lit(w * w) * ring
    return w1, w2
