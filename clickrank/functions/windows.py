"""Epoch-aligned window arithmetic on integer epoch seconds.

Windows are half-open, ``[s, s + size)``, and start at every multiple of
``slide`` seconds from the epoch, negative times included.  All arithmetic is
done on 64-bit integers so that odd event times (zero, milliseconds, far
future) are placed exactly, without a detour through timestamps.

Sliding counts are built from panes (Li et al., "No Pane, No Gain", SIGMOD
Record 2005): a pane is a tumbling slice ``gcd(size, slide)`` seconds long,
so every pane lies wholly inside or wholly outside each window.  Counting per
pane first keeps the expensive shuffle at one row per (pane, key) instead of
one row per (event, window).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults of the hot-items query: one-hour windows every five minutes.
DEFAULT_SIZE_S = 3600
DEFAULT_SLIDE_S = 300


def check_window(size_s: int, slide_s: int) -> None:
    """Reject window settings before any data is read."""
    for name, v in (("size_s", size_s), ("slide_s", slide_s)):
        if isinstance(v, bool) or not isinstance(v, int):
            raise ValueError(f"{name} must be a whole number of seconds, got {v!r}")
    if slide_s <= 0 or size_s <= 0:
        raise ValueError("window size and slide must be positive")
    if slide_s > size_s:
        raise ValueError("slide must not exceed the window size")


def floor_div(c: Column, d: int) -> Column:
    """Integer division rounding toward negative infinity, exact on BIGINT."""
    lit = F.lit(int(d)).cast("long")
    return F.call_function("div", c.cast("long") - F.pmod(c.cast("long"), lit), lit)


def pane_length(size_s: int, slide_s: int) -> int:
    """Length of the pane that tiles every window exactly."""
    return math.gcd(size_s, slide_s)


def pane_index(ts_s: Column, pane_s: int) -> Column:
    """Index q of the pane ``[q * pane_s, (q + 1) * pane_s)`` holding ``ts_s``."""
    return floor_div(ts_s, pane_s)


def window_range_of_pane(q: Column, pane_s: int, size_s: int, slide_s: int) -> tuple[Column, Column]:
    """First and last start index k (start = k * slide) of the windows that hold pane q.

    A pane ``[q*g, q*g + g)`` lies in window ``[k*slide, k*slide + size)`` when
    ``k*slide <= q*g`` and ``q*g + g <= k*slide + size``.
    """
    start = q * F.lit(pane_s)
    return -floor_div(F.lit(size_s) - start - F.lit(pane_s), slide_s), floor_div(start, slide_s)


def window_starts_of_pane(q: Column, pane_s: int, size_s: int, slide_s: int) -> Column:
    """Array of the start indexes of all windows that hold pane q."""
    return F.sequence(*window_range_of_pane(q, pane_s, size_s, slide_s))


def window_end_ms(k: Column, size_s: int, slide_s: int) -> Column:
    """Window end in epoch milliseconds for window start index k."""
    return ((k * F.lit(slide_s) + F.lit(size_s)) * F.lit(1000)).cast("long")


def tumbling_start_s(ts_s: Column, length_s: int) -> Column:
    """Start, in epoch seconds, of the tumbling window of ``length_s`` holding ``ts_s``."""
    return floor_div(ts_s, length_s) * F.lit(length_s)
