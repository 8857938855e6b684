"""Rounding rules and ratios.

Three rounding rules are in use on the platform and must not be mixed:
dashboard rates round half-to-even, UI percentages round half-up
(``floor(x + 0.5)``), and integer casts of exact numbers round halves away
from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_half_even(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 * part / whole rounded half-to-even, 0 when whole is 0."""
    return F.when(whole == 0, F.lit(0.0)).otherwise(
        F.bround(F.lit(100.0) * part / whole, scale)
    )


def pct_half_up(part: Column, whole: Column) -> Column:
    """floor(part / whole * 10000 + 0.5) / 100, 0 when whole is 0."""
    return F.when(whole == 0, F.lit(0.0)).otherwise(
        F.floor(part.cast("double") / whole * 10000 + 0.5) / 100.0
    )


def round_half_up_int(x: Column) -> Column:
    """floor(x + 0.5) as an integer."""
    return F.floor(x + 0.5).cast("int")


def duration_ms(start: Column, end: Column) -> Column:
    """Whole milliseconds from start to end, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, F.floor(micros / 1000)).otherwise(F.ceil(micros / 1000)).cast("long")
