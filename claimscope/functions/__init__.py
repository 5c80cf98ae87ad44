"""Column expressions shared by every job: exact rounding, measures, labels."""

from claimscope.functions.rounding import (
    hundredths,
    ratio_to_double,
    round_units,
)

__all__ = ["hundredths", "ratio_to_double", "round_units"]
