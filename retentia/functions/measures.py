"""Ratios, rounding and money helpers shared by every report.

Money stays ``decimal`` so sums are exact and independent of the order in
which partial aggregates arrive; ratios are computed in ``double`` from those
exact sums.  Division never raises: an empty denominator gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentia.schema import MONEY_SUM


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den in double; null when den is 0 or null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def pct(num: Column | str, den: Column | str) -> Column:
    """100 * num / den in double; null when den is 0 or null."""
    return F.try_divide(col_(num).cast("double") * F.lit(100.0), col_(den).cast("double"))


def mean(c: Column | str) -> Column:
    """Mean of the non-null values in double, from an exact sum."""
    x = col_(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col_(c)), F.lit(0)).cast(MONEY_SUM)


def count_if(cond: Column) -> Column:
    """Number of rows where cond is true (null counts as false); 0 over no rows."""
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero at ``digits`` places, exactly.

    Going through decimal avoids the binary-fraction surprises of rounding a
    double directly (1.005 stored as 1.00499...).
    """
    x = col_(c)
    return F.round(x.cast("decimal(38,12)"), digits)


def twelve_times(c: Column | str) -> Column:
    """Annualise a monthly money amount, exactly."""
    return (col_(c) * F.lit(12)).cast(MONEY_SUM)
