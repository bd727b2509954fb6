"""Banding: map a number to a named band (and its sort rank) with ``when`` chains.

A band spec is a list of ``(label, low, high)`` with inclusive bounds, or of
``(label, threshold)`` for the cascading "at least" form.  The generated
expressions are plain CASE WHEN columns, so Catalyst folds and code-generates
them like any other projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentia.schema import TENURE_BANDS, UNKNOWN_BAND


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def closed_bands(col: Column | str, spec: Sequence[tuple[str, float, float]], other: str | None = None) -> Column:
    """Label of the first ``low <= x <= high`` band, else ``other`` (null allowed)."""
    x = _c(col)
    expr = None
    for label, low, high in spec:
        cond = (x >= F.lit(low)) & (x <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other).cast("string"))


def closed_band_order(col: Column | str, spec: Sequence[tuple[str, float, float]]) -> Column:
    """1-based position of the matching closed band, else null."""
    x = _c(col)
    expr = None
    for pos, (_, low, high) in enumerate(spec, start=1):
        cond = (x >= F.lit(low)) & (x <= F.lit(high))
        expr = F.when(cond, F.lit(pos)) if expr is None else expr.when(cond, F.lit(pos))
    return expr.otherwise(F.lit(None).cast("int"))


def right_closed_bands(col: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the ``(edges[i], edges[i+1]]`` bin; outside every bin is null."""
    x = _c(col)
    expr = None
    for label, low, high in zip(labels, edges[:-1], edges[1:]):
        cond = (x > F.lit(low)) & (x <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def right_closed_order(col: Column | str, edges: Sequence[float]) -> Column:
    x = _c(col)
    expr = None
    for pos, (low, high) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        cond = (x > F.lit(low)) & (x <= F.lit(high))
        expr = F.when(cond, F.lit(pos)) if expr is None else expr.when(cond, F.lit(pos))
    return expr.otherwise(F.lit(None).cast("int"))


def threshold_bands(col: Column | str, spec: Sequence[tuple[str, float]], otherwise: str) -> Column:
    """Cascading "at least": first ``x >= threshold`` wins, else ``otherwise``.

    A null input falls to ``otherwise``.
    """
    x = _c(col)
    expr = None
    for label, threshold in spec:
        cond = x >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def upper_bound_bands(col: Column | str, spec: Sequence[tuple[str, float]], otherwise: str) -> Column:
    """Cascading "at most": first ``x <= bound`` wins, else ``otherwise`` (null too)."""
    x = _c(col)
    expr = None
    for label, bound in spec:
        cond = x <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


# Tenure bands of the clean table: closed month ranges, anything else Unknown.
TENURE_BAND_SPEC = [
    (TENURE_BANDS[0], 0, 12),
    (TENURE_BANDS[1], 13, 24),
    (TENURE_BANDS[2], 25, 48),
    (TENURE_BANDS[3], 49, 72),
]


def tenure_band(col: Column | str = "tenure") -> Column:
    return closed_bands(col, TENURE_BAND_SPEC, other=UNKNOWN_BAND)


def tenure_band_order(col: Column | str = "tenure_band") -> Column:
    """Sort rank of a tenure band label; Unknown sorts last."""
    x = _c(col)
    expr = None
    for pos, label in enumerate(TENURE_BANDS, start=1):
        expr = F.when(x == label, F.lit(pos)) if expr is None else expr.when(x == label, F.lit(pos))
    return expr.otherwise(F.lit(len(TENURE_BANDS) + 1))


# Customer lifecycle stages by tenure month, with their sort order.
LIFECYCLE_STAGE_SPEC = [
    ("NEW (0-3 months)", 0, 3),
    ("DEVELOPING (4-12 months)", 4, 12),
    ("GROWING (13-24 months)", 13, 24),
    ("MATURING (25-48 months)", 25, 48),
    ("LOYAL (49-72 months)", 49, 72),
]

# Right-closed tenure groups of the exploratory binning: (-1,12], (12,24], (24,48], (48,72].
TENURE_GROUP_EDGES = [-1, 12, 24, 48, 72]
TENURE_GROUP_LABELS = ["0-12 Months", "13-24 Months", "25-48 Months", "49-72 Months"]

# Monthly bill tiers of the revenue concentration view (strictly above 70 is high).
CHARGE_TIER_HIGH = "High (> $70/month)"
CHARGE_TIER_MID = "Mid ($35-$70/month)"
CHARGE_TIER_LOW = "Low (< $35/month)"


def charge_tier(col: Column | str = "MonthlyCharges") -> Column:
    x = _c(col)
    return (
        F.when(x > F.lit(70), F.lit(CHARGE_TIER_HIGH))
        .when(x >= F.lit(35), F.lit(CHARGE_TIER_MID))
        .otherwise(F.lit(CHARGE_TIER_LOW))
    )
