"""Row-level derivations used by targeting and service reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentia.schema import PROTECTIVE_ADDONS

# Points a contract type adds to the rule-based risk score.
CONTRACT_POINTS = {"Month-to-month": 35, "One year": 15, "Two year": 5}
TENURE_POINTS_CAP = 30  # max(30 - tenure, 0)
BILL_POINTS_CAP = 25  # min(round(bill / 5), 25)
BILL_POINTS_DIVISOR = 5
SENIOR_POINTS = 10


def addon_count(cols: Sequence[str], value: str = "Yes") -> Column:
    """How many of ``cols`` equal ``value`` (a null cell counts as not held)."""
    terms = [F.when(F.col(c) == value, F.lit(1)).otherwise(F.lit(0)) for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def protection_tier(cols: Sequence[str] = PROTECTIVE_ADDONS, at_least: int = 2) -> Column:
    held = addon_count(cols)
    return F.when(held >= at_least, F.lit(f"{at_least}+ Protective")).otherwise(F.lit(f"0-{at_least - 1} Protective"))


def risk_score(
    contract: str = "Contract",
    tenure: str = "tenure",
    bill: str = "MonthlyCharges",
    senior: str = "SeniorCitizen",
    contract_points: dict[str, int] = CONTRACT_POINTS,
) -> Column:
    """Rule-based churn risk score, 0-100.

    contract points + max(30 - tenure, 0) + min(round_half_up(bill / 5), 25)
    + 10 for seniors.  An unknown contract, tenure or bill gives null.
    """
    c = F.col(contract)
    points = None
    for name, p in contract_points.items():
        points = F.when(c == name, F.lit(p)) if points is None else points.when(c == name, F.lit(p))
    points = points.otherwise(F.lit(None).cast("int"))
    t = F.col(tenure)
    tenure_pts = F.when(t.isNotNull(), F.greatest(F.lit(TENURE_POINTS_CAP) - t, F.lit(0)))
    b = F.col(bill)
    bill_pts = F.when(
        b.isNotNull(),
        F.least(F.round(b.cast("decimal(20,6)") / F.lit(BILL_POINTS_DIVISOR), 0), F.lit(BILL_POINTS_CAP)),
    )
    senior_pts = F.when(F.col(senior) == "Yes", F.lit(SENIOR_POINTS)).otherwise(F.lit(0))
    return F.round(points + tenure_pts + bill_pts + senior_pts, 0).cast("int")
