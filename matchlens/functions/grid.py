"""Column expressions for the game clock, map normalisation and grid binning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import safe_div

TICKS_PER_SECOND = 30
GRID_SIZE = 10
MIN_EXPOSURE = 60


def game_seconds(tick: Column, start_tick: Column, ticks_per_second: float = TICKS_PER_SECOND) -> Column:
    """Seconds from the horn: ``(tick - start_tick) / ticks_per_second``; negative before it."""
    return (tick - start_tick) / F.lit(float(ticks_per_second))


def normalized(v: Column, lo: float, hi: float) -> Column:
    """``(v - lo) / (hi - lo)``; null when the span is empty."""
    return safe_div(v - F.lit(float(lo)), F.lit(float(hi)) - F.lit(float(lo)))


def grid_cell(n: Column, size: int = GRID_SIZE) -> Column:
    """Cell of a normalised value: ``floor(n * size)`` limited to ``0 .. size - 1``."""
    return F.least(F.lit(size - 1), F.greatest(F.lit(0), F.floor(n * F.lit(float(size))))).cast("int")


def histogram_cell(v: Column, size: int = GRID_SIZE) -> Column:
    """Histogram cell of a value in [0, 1]: the number of interior edges ``i * (1.0 / size)``
    (``i = 1 .. size - 1``, computed in double) that are ``<= v``.

    ``floor(v * size)`` is at most one cell away from that count, so it is corrected
    against the two neighbouring edges. This keeps the expression constant in size
    for any grid while matching edge-by-edge comparison exactly: 1.0 falls in the
    last cell and 0.3 in cell 2, because ``3 * 0.1`` exceeds 0.3 in double.
    """
    width = 1.0 / size
    c0 = F.least(F.lit(size - 1), F.greatest(F.lit(0), F.floor(v * F.lit(float(size))))).cast("int")
    lower_edge = c0.cast("double") * F.lit(width)
    upper_edge = (c0 + 1).cast("double") * F.lit(width)
    down = F.when((c0 >= 1) & (v < lower_edge), 1).otherwise(0)
    up = F.when((c0 <= size - 2) & (v >= upper_edge), 1).otherwise(0)
    return (c0 - down + up).cast("int")
