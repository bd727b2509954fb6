"""Attach value tiers from a rule table of any size.

The rules, in order, become one array that a scalar subquery hands to the scan,
so accounts are tiered in its projection: no join, no shuffle, and nothing is
read while a query is being built.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_first(df: DataFrame, tiers: DataFrame, fits: Callable[[Column], Column], column: str, name: str) -> DataFrame:
    """``df`` with ``column`` of the first tier, by tier_order, for which ``fits`` holds; else null."""
    rule = F.struct("tier_order", "lower_bound", "tier", "cost_per_contact")
    rules = tiers.agg(F.sort_array(F.collect_list(rule)).alias("rules")).scalar()
    return df.withColumn("_rules", rules).withColumn(name, F.get(F.filter("_rules", fits), 0)[column]).drop("_rules")


def with_value_tier(df: DataFrame, tiers: DataFrame, bill: str = "MonthlyCharges") -> DataFrame:
    """``df`` with value_tier: the first tier, by tier_order, whose lower_bound the bill reaches.

    A null lower_bound is always reached, so a null bill falls to the tier
    without a bound.  No matching tier gives null.
    """
    return _with_first(df, tiers, lambda r: r["lower_bound"].isNull() | (F.col(bill) >= r["lower_bound"]), "tier", "value_tier")


def with_tier_cost(df: DataFrame, tiers: DataFrame, tier_col: str = "value_tier") -> DataFrame:
    """``df`` with cost_per_contact, the cost of one contact for the tier named in ``tier_col``."""
    return _with_first(df, tiers, lambda r: r["tier"] == F.col(tier_col), "cost_per_contact", "cost_per_contact")
