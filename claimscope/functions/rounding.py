"""Exact decimal rounding as Spark column expressions.

Report measures are ratios of integers (cents over a count, readmissions
over discharges).  Rounding the double quotient can land on the wrong side
of a half, and the answer could then depend on the engine or on partition
order.  Every rounded measure is therefore computed as an integer quotient:
``round_units(n, d)`` is ``n / d`` rounded to the nearest integer with halves
away from zero, using only decimal(38, 0) arithmetic and Spark's integral
``div``.  The caller picks the unit (cents, hundredths of a percent, ...)
by scaling ``n`` and divides the result by that unit at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _wide(c: Column | int) -> Column:
    if isinstance(c, int):
        return F.lit(c).cast(WIDE)
    return c.cast(WIDE)


def round_units(num: Column, den: Column | int) -> Column:
    """``num / den`` rounded half away from zero to a whole number (long).

    Both operands must hold whole numbers.  Null when ``den`` is 0 or null,
    or when ``num`` is null.
    """
    n = _wide(num)
    d = _wide(den)
    # Move the sign onto the numerator so the divisor is positive.
    n = F.when(d < 0, -n).otherwise(n)
    d = F.abs(d)
    two_d = d * 2
    up = F.call_function("div", n * 2 + d, two_d)
    down = F.call_function("div", n * 2 - d, two_d)
    return F.when(d != 0, F.when(n >= 0, up).otherwise(down))


def ratio_to_double(num: Column, den: Column | int, places: int = 2) -> Column:
    """Exact ``num / den`` rounded to ``places`` decimals, as a double.

    ``num`` and ``den`` hold whole numbers.  The quotient is scaled by
    ``10**places`` before the integer rounding, so the result is the double
    nearest to the exactly rounded decimal.
    """
    scale = 10**places
    return round_units(_wide(num) * scale, den).cast("double") / scale


def hundredths(value: Column, places: int = 2) -> Column:
    """A double already rounded to ``places`` decimals, as a whole number of units."""
    return F.round(value * (10**places), 0).cast("long")


def cents(money: Column) -> Column:
    """A decimal(p, 2) amount as whole cents in decimal(38, 0)."""
    return (money * 100).cast(WIDE)
