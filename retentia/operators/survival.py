"""How long accounts stay: life tables by signup month and by contract.

Accounts are first counted per group and tenure month, at most 73 numbers per
group, so everything after that one aggregation is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentia.functions.dates import utc_month

LONGEST_TENURE = 72
#: Stands for the month of accounts without a usable tenure.
NO_MONTH = -1


def life_table(accounts: DataFrame, group: str) -> DataFrame:
    """(group, month, ended, churned) for every month up to the group's longest tenure.

    ``accounts`` has ``month``, the account's tenure; ``ended`` counts the
    accounts with exactly that tenure.
    """
    counts = accounts.groupBy(group, "month").agg(F.count("*").alias("ended"), F.count_if(F.col("Churn_Binary") == 1).alias("churned"))
    entry = F.struct("month", F.struct("ended", "churned"))
    tables = counts.groupBy(group).agg(F.map_from_entries(F.collect_list(entry)).alias("found"), F.max("month").alias("longest"))
    months = F.sequence(F.least(F.lit(0), "longest"), F.col("longest"))
    rows = tables.select(group, "found", F.explode(months).alias("month")).withColumn("found", F.try_element_at("found", F.col("month")))
    return rows.select(group, "month", *[F.coalesce(F.col("found")[c], F.lit(0)).alias(c) for c in ("ended", "churned")])


def signup_cohort_retention(accounts: DataFrame) -> DataFrame:
    """Share of each signup month's accounts still there after each month of life.

    Accounts whose tenure is missing or over 72 months share one row without months.
    """
    known = F.coalesce(F.col("tenure").between(0, LONGEST_TENURE), F.lit(False))
    signup = F.when(known, F.add_months(utc_month("extracted_at"), -F.col("tenure")))
    placed = accounts.select("Churn_Binary", signup.alias("signup_month"), F.when(known, F.col("tenure")).otherwise(NO_MONTH).alias("month"))
    cohort = Window.partitionBy("signup_month")
    onwards = cohort.orderBy("month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = cohort.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed_month = F.when(F.col("month") != NO_MONTH, F.col("month"))
    rows = life_table(placed, "signup_month").select(
        "signup_month",
        placed_month.alias("months_since_signup"),
        F.sum("ended").over(cohort).alias("accounts"),
        F.when(placed_month.isNull(), F.lit(0)).otherwise(F.sum("ended").over(onwards)).alias("observed"),
        "churned",
        F.sum("churned").over(so_far).alias("churned_to_date"),
    )
    return rows.withColumn("retention_pct", 100.0 * (F.col("accounts") - F.col("churned_to_date")) / F.col("accounts"))


def contract_survival(accounts: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long accounts of each contract type stay.

    Accounts still active count as at risk up to their tenure; those with a
    missing tenure or one over 72 months are left out.
    """
    seen = accounts.filter(F.col("tenure").between(0, LONGEST_TENURE)).select("Contract", "Churn_Binary", F.col("tenure").alias("month"))
    order = Window.partitionBy("Contract").orderBy("month")
    at_risk = F.sum("ended").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = life_table(seen, "Contract").select("Contract", "month", at_risk.alias("at_risk"), "churned")
    rows = rows.withColumn("hazard", F.col("churned") / F.col("at_risk")).withColumn("stay", 1 - F.col("hazard"))
    rows = rows.withColumn("survival", F.product("stay").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    earlier = F.sum("survival").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("expected_months", F.coalesce(earlier, F.lit(0.0))).drop("stay")
