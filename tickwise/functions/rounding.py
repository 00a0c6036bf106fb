"""Half-up rounding of a double's exact binary value.

``1.0005`` is stored as 1.000499999999999989..., so rounding its exact value
to three places gives 1.0, while Spark's ``round`` (which rounds the shortest
decimal text) gives 1.001. The expression below rounds the exact value using
only double arithmetic, so it stays inside whole-stage code generation:

* ``p = |x| * 10^d`` is the rounded product; its rounding error ``err`` is
  recovered exactly with Dekker's product splitting (1971).
* ``frac = p mod 1`` is exact. The exact product is ``p + err``, so it lies
  above the midpoint when ``frac > 0.5``, or when ``frac == 0.5`` and
  ``err >= 0``; once ``p >= 2^52`` only ``err`` can carry it past one half.
* The integer count of units is exact below 2^53, and dividing it by 10^d
  gives the nearest double to the decimal result.

Above ``2^53 / 10^d`` doubles are spaced wider than one unit of the last
place, so the nearest double to the rounded value is ``x`` itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = float(2 ** 27 + 1)  # Dekker's splitter for 53-bit doubles


def round_half_up(x: Column, digits: int = 3) -> Column:
    """``x`` rounded to ``digits`` places, ties away from zero, as a double.

    Pass a plain column reference: ``x`` is used many times.
    """
    if not 0 <= digits <= 7:
        raise ValueError("digits must be between 0 and 7")
    scale = float(10 ** digits)
    limit = 2.0 ** 53 / scale
    a = F.abs(x)
    p = a * F.lit(scale)
    c = a * F.lit(_SPLITTER)
    hi = c - (c - a)
    err = (hi * F.lit(scale) - p) + (a - hi) * F.lit(scale)
    frac = p % F.lit(1.0)
    whole = p - frac
    step = (F.when((frac > 0.5) | ((frac == 0.5) & (err >= 0.0)) | ((frac == 0.0) & (err >= 0.5)), 1.0)
            .when((frac == 0.0) & (err < -0.5), -1.0)
            .otherwise(0.0))
    units = whole + step
    return (F.when(F.isnan(x) | (a == float("inf")) | (a >= F.lit(limit)), x)
            .when(units == 0.0, F.lit(0.0))
            .otherwise(F.signum(x) * units / F.lit(scale)))


def round_price(x: Column) -> Column:
    """Prices and mean prices are published with three decimals."""
    return round_half_up(x, 3)
