"""Aggregate measures shared by the reports.

Each function returns an aggregate expression for ``DataFrame.agg``.  Money
means are unweighted means of the per-discharge averages, taken exactly as
sum of cents over the non-null count; rates are pooled (a ratio of sums, not
a mean of row rates).  Every rounded value goes through ``round_units`` so it
is identical on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimscope.functions.rounding import WIDE, ratio_to_double, round_units

MILLION = 1_000_000


def money_cents_sum(col: str) -> Column:
    """Exact sum of a decimal(12, 2) money column, in whole cents."""
    return (F.sum(F.col(col)) * 100).cast(WIDE)


def mean_money(col: str) -> Column:
    """Unweighted mean of a money column over its non-null values, to the cent."""
    return round_units(money_cents_sum(col), F.count(F.col(col))).cast("double") / 100


def cost_gap(billed: str = "avg_covered_charges", paid: str = "avg_medicare_payment") -> Column:
    """Exact mean of ``billed`` minus exact mean of ``paid``, rounded once to the cent.

    Each mean skips its own nulls, so the two means are put over a common
    denominator before the single rounding.  Null if either mean is empty.
    """
    nb, np_ = F.count(F.col(billed)), F.count(F.col(paid))
    num = money_cents_sum(billed) * np_.cast(WIDE) - money_cents_sum(paid) * nb.cast(WIDE)
    den = nb.cast(WIDE) * np_.cast(WIDE)
    return round_units(num, den).cast("double") / 100


def rate_pct(readmissions: Column, discharges: Column) -> Column:
    """100 * readmissions / discharges to 2 places; null when discharges is 0."""
    return ratio_to_double(readmissions.cast(WIDE) * 100, discharges, 2)


def readmission_rate() -> Column:
    """Pooled 30-day readmission rate of the group, in percent to 2 places."""
    return rate_pct(F.sum("readmitted_30day"), F.sum("total_discharges"))


def spend_cents(payment: str = "avg_total_payments") -> Column:
    """Exact total spend (per-discharge payment times discharges) in cents.

    Rows with a null payment are skipped; null when no row has one.
    """
    return (F.sum(F.col(payment) * F.col("total_discharges")) * 100).cast(WIDE)


def millions(cents_total: Column) -> Column:
    """A whole-cent total expressed in millions of dollars, to 2 places."""
    return round_units(cents_total, MILLION).cast("double") / 100


def total_payments_m() -> Column:
    """Total payments of the group in millions: sum of payment times discharges."""
    return millions(spend_cents("avg_total_payments"))


def share_pct(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole rounded to ``places``; null when ``whole`` is 0 or null."""
    return ratio_to_double(part.cast(WIDE) * 100, whole, places)


def wilson_interval(successes: Column, trials: Column, z: float) -> tuple[Column, Column]:
    """Wilson score interval ``(low, high)`` for the proportion ``successes / trials``.

    ``(p + z²/2n ± z·sqrt(p(1-p)/n + z²/4n²)) / (1 + z²/n)`` with ``p = s / n``;
    it stays inside [0, 1] and keeps its coverage for small ``n``.  Both
    bounds are null unless ``0 <= successes <= trials`` and ``trials > 0``.
    """
    n, r = trials, successes
    valid = (n > 0) & (r >= 0) & (r <= n)
    p = r / n
    z2n = F.lit(z) * F.lit(z) / n
    centre = (p + z2n / 2) / (1 + z2n)
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + z2n / (4 * n)) / (1 + z2n)
    return F.when(valid, centre - half), F.when(valid, centre + half)
