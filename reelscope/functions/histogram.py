"""Equal-width histogram bins with exact edge semantics.

With ``m`` and ``M`` the range and ``k`` bins, the edges are
``e_i = m + i*(M-m)/k`` in double precision.  Bin ``i`` holds ``e_i <= v <
e_(i+1)`` and the last bin also holds ``M``.  A first guess from scaling is
corrected by one step against the edges themselves, so every value lands in
the bin its edges say, even where rounding puts the guess one bin off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def edge(i: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Edge ``e_i = lo + i*(hi-lo)/bins`` evaluated left to right in doubles."""
    return lo + (i.cast("double") * (hi - lo)) / F.lit(float(bins))


def bin_guess(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """First guess of the bin index by scaling, clamped to 0..bins-1."""
    guess = F.floor((v - lo) / (hi - lo) * F.lit(float(bins))).cast("int")
    return F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))


def bin_step_down(v: Column, guess: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Move the guess one bin down when ``v`` lies below its lower edge."""
    return F.when((guess > 0) & (v < edge(guess, lo, hi, bins)), guess - 1).otherwise(guess)


def bin_step_up(v: Column, guess: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Move the guess one bin up when ``v`` reaches the next bin's lower edge."""
    return F.when((guess < bins - 1) & (v >= edge(guess + 1, lo, hi, bins)), guess + 1).otherwise(guess)


def edge_value(i: int, lo: float, hi: float, bins: int) -> float:
    """The same edge as ``edge`` computed in Python doubles."""
    return lo + (float(i) * (hi - lo)) / float(bins)


def histogram_range(vmin: float | None, vmax: float | None) -> tuple[float, float]:
    """Range of the bins: 0 to 1 with no values, v-0.5 to v+0.5 for a constant."""
    if vmin is None or vmax is None:
        return 0.0, 1.0
    if vmin == vmax:
        return float(vmin) - 0.5, float(vmax) + 0.5
    return float(vmin), float(vmax)
