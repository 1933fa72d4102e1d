"""Reusable column expressions (rounding, clock, grid binning, zone geometry)."""

from .grid import GRID_SIZE, MIN_EXPOSURE, TICKS_PER_SECOND, game_seconds, grid_cell, histogram_cell, normalized
from .numeric import h2, non_negative, r2, r4, safe_div
from .zones import centre_distance, inside_ellipse

__all__ = [
    "GRID_SIZE", "MIN_EXPOSURE", "TICKS_PER_SECOND", "game_seconds", "grid_cell", "histogram_cell",
    "normalized", "h2", "non_negative", "r2", "r4", "safe_div", "centre_distance", "inside_ellipse",
]
