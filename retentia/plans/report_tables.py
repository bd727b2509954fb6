"""Reports run straight from the raw tables.

Each query takes a session and the folder holding the tables
(``account_extract.parquet`` and, where needed, ``value_tiers.parquet`` or
``retention_scenarios.parquet``), builds the clean accounts in the same plan
and returns the report of the same name as a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from retentia.operators import offers, survival
from retentia.operators.clean import clean_accounts
from retentia.plans import reports
from retentia.sources.tables import read_extract, read_scenarios, read_value_tiers

Query = Callable[[SparkSession, str], DataFrame]


def accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean current state of every account of the folder's raw extract."""
    return clean_accounts(read_extract(spark, source_dir))


def from_raw(report: Callable[..., DataFrame], *readers: Query) -> Query:
    """``report`` over the raw extract and the further tables that ``readers`` read."""

    @wraps(report)
    def query(spark: SparkSession, source_dir: str) -> DataFrame:
        return report(accounts(spark, source_dir), *[read(spark, source_dir) for read in readers])

    return query


kpi_headline = from_raw(reports.kpi_headline)
profile_churned_vs_retained = from_raw(reports.profile_churned_vs_retained)
churn_by_tenure_band = from_raw(reports.churn_by_tenure_band)
churn_by_contract = from_raw(reports.churn_by_contract)
churn_by_senior = from_raw(reports.churn_by_senior)
churn_by_payment = from_raw(reports.churn_by_payment)
churn_by_paperless = from_raw(reports.churn_by_paperless)
flexible_vs_committed = from_raw(reports.flexible_vs_committed)
multi_segment_profile = from_raw(reports.multi_segment_profile)
rollup_profile = from_raw(reports.rollup_profile)
revenue_summary = from_raw(reports.revenue_summary)
revenue_by_contract = from_raw(reports.revenue_by_contract)
revenue_by_internet = from_raw(reports.revenue_by_internet)
clv_contract_x_churn = from_raw(reports.clv_contract_x_churn)
revenue_concentration = from_raw(reports.revenue_concentration)
retention_roi_scenarios = from_raw(reports.retention_roi_scenarios, read_scenarios)
revenue_matrix = from_raw(reports.revenue_matrix)
contract_financials = from_raw(reports.contract_financials)
contract_x_tenure = from_raw(reports.contract_x_tenure)
contract_x_payment = from_raw(reports.contract_x_payment)
contract_conversion_value = from_raw(reports.contract_conversion_value)
contract_conversion_roi = from_raw(reports.contract_conversion_roi, read_scenarios)
active_m2m_risk_tiers = from_raw(reports.active_m2m_risk_tiers)
tenure_band_revenue = from_raw(reports.tenure_band_revenue)
early_month_curve = from_raw(reports.early_month_curve)
lifecycle_stage_profile = from_raw(reports.lifecycle_stage_profile)
tenure_x_contract = from_raw(reports.tenure_x_contract)
tenure_x_internet = from_raw(reports.tenure_x_internet)
survival_threshold = from_raw(reports.survival_threshold)
internet_profile = from_raw(reports.internet_profile)
protective_addon_effect = from_raw(reports.protective_addon_effect)
streaming_matrix = from_raw(reports.streaming_matrix)
protective_count_effect = from_raw(reports.protective_count_effect)
bundle_depth_effect = from_raw(reports.bundle_depth_effect)
service_risk_combos = from_raw(reports.service_risk_combos)
retention_anchor_profiles = from_raw(reports.retention_anchor_profiles)
demo_gender = from_raw(reports.demo_gender)
demo_senior = from_raw(reports.demo_senior)
demo_partner = from_raw(reports.demo_partner)
demo_dependents = from_raw(reports.demo_dependents)
demo_senior_x_partner = from_raw(reports.demo_senior_x_partner)
demo_household = from_raw(reports.demo_household)
demo_senior_x_contract = from_raw(reports.demo_senior_x_contract)
demo_risk_matrix = from_raw(reports.demo_risk_matrix)
demo_impact_summary = from_raw(reports.demo_impact_summary)
value_tier_distribution = from_raw(reports.value_tier_distribution, read_value_tiers)
hv_by_contract = from_raw(reports.hv_by_contract)
hv_by_tenure = from_raw(reports.hv_by_tenure)
triple_risk = from_raw(reports.triple_risk)
retention_priority_matrix = from_raw(reports.retention_priority_matrix, read_value_tiers)
account_risk_scores = from_raw(reports.account_risk_scores)
call_list = from_raw(reports.call_list)
best_retention_offer = from_raw(offers.best_retention_offer)
outreach_summary = from_raw(reports.outreach_summary)
top_accounts = from_raw(reports.top_accounts)
roi_by_value_tier = from_raw(reports.roi_by_value_tier, read_value_tiers)
clv_portfolio = from_raw(reports.clv_portfolio)
clv_by_contract = from_raw(reports.clv_by_contract)
clv_destroyed_by_contract = from_raw(reports.clv_destroyed_by_contract)
cohort_revenue = from_raw(reports.cohort_revenue)
clv_growth_curve = from_raw(reports.clv_growth_curve)
cohort_matrix = from_raw(reports.cohort_matrix)
forward_risk_12mo = from_raw(reports.forward_risk_12mo)
clv_uplift_scenarios = from_raw(reports.clv_uplift_scenarios)
scorecard = from_raw(reports.scorecard)
signup_cohort_retention = from_raw(survival.signup_cohort_retention)
contract_survival = from_raw(survival.contract_survival)


def budget_call_list(spark: SparkSession, source_dir: str, budget: Decimal | None = None) -> DataFrame:
    """The active accounts to contact, riskiest first, as far as the budget reaches."""
    return reports.budget_call_list(accounts(spark, source_dir), read_value_tiers(spark, source_dir), budget)
