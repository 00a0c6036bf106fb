"""Doubles written as the JVM's ``Double.toString`` writes them.

The published mean is followed by its text in log lines and cache values:
``10.667``, ``100.0``, ``0.0``, and from 10^7 up scientific form ``1.5E8``.
The text must be the shortest digits that read back to the same double.

A value that is an exact multiple of 0.001 (every rounded mean) is written
from its integer count of thousandths, which is exact on every JVM. Above that
count's range the text with the fewest digits that reads back is chosen. Other
values use Spark's cast, the JVM's own formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_LOW = 1e-3   # below this the JVM switches to scientific form
_PLAIN_HIGH = 1e7   # from this up as well


def _strip_zeros(s: Column) -> Column:
    return F.regexp_replace(s, "0+$", "")


def _shortest_scientific(x: Column) -> Column:
    """The scientific form with the fewest of 15, 16 or 17 digits that reads back to ``x``; trailing zeros go."""
    fifteen, sixteen, seventeen = (F.format_string(f"%.{places}e", x) for places in (14, 15, 16))
    # the JVM rounds its own 17 digits to 16, so a last 5 may go up wrongly; cut off, it is right
    forms = [fifteen, sixteen, F.regexp_replace(seventeen, "[0-9]e", "e"), seventeen]
    text = F.coalesce(*[F.when(f.cast("double") == x, f) for f in forms], forms[-1])
    digits = _strip_zeros(F.substring_index(text, "e", 1))
    exponent = F.substring_index(text, "e", -1).cast("int").cast("string")
    return F.concat(digits, F.when(digits.endswith("."), F.lit("0")).otherwise(F.lit("")), F.lit("E"), exponent)


def jvm_double_text(x: Column) -> Column:
    """Text of a double in the JVM's form; pass a plain column reference."""
    thousandths = F.round(x * F.lit(1000.0))
    exact = (F.abs(thousandths) < F.lit(1e15)) & (thousandths / F.lit(1000.0) == x) & (x != 0.0)
    units = F.abs(thousandths).cast("bigint").cast("string")
    digits = F.lpad(units, F.greatest(F.length(units), F.lit(4)), "0")
    n = F.length(digits)
    int_part = digits.substr(F.lit(1), n - 3)
    frac3 = digits.substr(n - 2, F.lit(3))
    frac = _strip_zeros(frac3)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    plain = F.concat(sign, int_part, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
    tail = _strip_zeros(F.concat(int_part.substr(F.lit(2), n), frac3))
    scientific = F.concat(sign, int_part.substr(1, 1), F.lit("."),
                          F.when(tail == "", F.lit("0")).otherwise(tail),
                          F.lit("E"), (F.length(int_part) - 1).cast("string"))
    a = F.abs(x)
    return (F.when(exact & (a >= _PLAIN_LOW) & (a < _PLAIN_HIGH), plain)
            .when(exact & (a >= _PLAIN_HIGH), scientific)
            .when((a >= _PLAIN_HIGH) & (a < float("inf")), _shortest_scientific(x))
            .otherwise(x.cast("string")))
