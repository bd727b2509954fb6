"""The churn, revenue and lifetime-value reports, as functions of the clean accounts.

Each report takes the clean accounts DataFrame (see
:func:`retentia.operators.clean.clean_accounts`) and, where it needs them,
the small parameter tables, and returns a lazy DataFrame.  Every report is a
single aggregation pass over the accounts followed by projections over the
aggregated rows; constants that are really results (baseline rates, expected
lifetimes, tier rates) are computed from the data in the same pass.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.functions.bands import (
    LIFECYCLE_STAGE_SPEC,
    charge_tier,
    closed_band_order,
    closed_bands,
    threshold_bands,
    upper_bound_bands,
)
from retentia.functions.measures import count_if, mean, money_sum, pct, ratio, round_half_up, twelve_times
from retentia.functions.scoring import addon_count, protection_tier, risk_score
from retentia.operators.ranking import global_rank
from retentia.operators.segments import (
    baseline_value,
    baseline_value_within,
    churned_value,
    is_churned,
    is_retained,
    kpi_summary,
    multi_segment_profile as _multi_segment_profile,
    retained_value,
    rollup_profile as _rollup_profile,
    segment_profile,
    unpivot_profile,
)
from retentia.operators.tiers import with_tier_cost, with_value_tier
from retentia.schema import ALL_ADDONS, MONEY_SUM, PROTECTIVE_ADDONS

MONTH_TO_MONTH = "Month-to-month"
HIGH_VALUE_BILL = 65.00  # a monthly bill at or above this is high value
SAVE_RATE = 0.25  # share of contacted churners a campaign wins back
RETENTION_SPEND_SHARE = 0.85  # share of retained value worth spending to keep it


def _whole(c: Column | str) -> Column:
    return F.sum(F.col(c) if isinstance(c, str) else c).over(Window.partitionBy())


def _dbl(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _with_scalars(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach every column of a global aggregate (at most one row) to ``rows``.

    Each column becomes a scalar subquery; Spark merges subqueries over the
    same plan, so the aggregate still runs once, and an empty ``totals``
    yields nulls instead of dropping ``rows``.
    """
    return rows.select("*", *[totals.select(c).scalar().alias(c) for c in totals.columns])


# --------------------------------------------------------------------------
# Headline and single-factor profiles
# --------------------------------------------------------------------------


def kpi_headline(accounts: DataFrame) -> DataFrame:
    """Total, churned and retained accounts with churn and retention rates."""
    agg = kpi_summary(
        accounts,
        {
            "total_customers": F.count(F.lit(1)),
            "churned": count_if(is_churned()),
            "retained": count_if(is_retained()),
        },
    )
    return agg.select(
        "total_customers",
        "churned",
        "retained",
        pct("churned", "total_customers").alias("churn_rate_pct"),
        pct(F.col("total_customers") - F.col("churned"), "total_customers").alias("retention_rate_pct"),
    )


def profile_churned_vs_retained(accounts: DataFrame) -> DataFrame:
    """Churned versus retained accounts: bills, tenure and household make-up."""
    return segment_profile(
        accounts,
        ["Churn"],
        aggregates={
            "min_monthly": F.min("MonthlyCharges"),
            "max_monthly": F.max("MonthlyCharges"),
            "min_tenure": F.min("tenure"),
            "max_tenure": F.max("tenure"),
            "_senior": count_if(F.col("SeniorCitizen") == "Yes"),
            "_partner": count_if(F.col("Partner") == "Yes"),
            "_dependents": count_if(F.col("Dependents") == "Yes"),
        },
        derived={
            "pct_senior": pct("_senior", "n"),
            "pct_partner": pct("_partner", "n"),
            "pct_dependents": pct("_dependents", "n"),
        },
    ).drop("_senior", "_partner", "_dependents")


def churn_by_tenure_band(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["tenure_band"])


def churn_by_contract(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["Contract"])


def churn_by_senior(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["SeniorCitizen"])


def churn_by_payment(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["PaymentMethod"])


def churn_by_paperless(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["PaperlessBilling"])


def contract_group() -> Column:
    c = F.col("Contract")
    return (
        F.when(c == MONTH_TO_MONTH, F.lit("Flexible"))
        .when(c.isin("One year", "Two year"), F.lit("Committed"))
        .otherwise(F.lit(None).cast("string"))
    )


def flexible_vs_committed(accounts: DataFrame) -> DataFrame:
    """Month-to-month against term contracts, with a lifetime value proxy."""
    return segment_profile(
        accounts,
        [contract_group().alias("contract_group")],
        derived={"clv_proxy": F.col("avg_monthly") * F.col("avg_tenure")},
    )


SEGMENT_DIMENSIONS = [
    "gender",
    "SeniorCitizen",
    "Partner",
    "Dependents",
    "Contract",
    "PaymentMethod",
    "PaperlessBilling",
    "InternetService",
    "tenure_band",
]


def multi_segment_profile(accounts: DataFrame) -> DataFrame:
    """Every single-factor segment profile in one grouping-sets pass."""
    return _multi_segment_profile(accounts, SEGMENT_DIMENSIONS)


def rollup_profile(accounts: DataFrame) -> DataFrame:
    """Contract x tenure band with per-contract subtotals and a grand total."""
    return _rollup_profile(accounts, "Contract", "tenure_band")


# --------------------------------------------------------------------------
# Revenue impact
# --------------------------------------------------------------------------


def revenue_summary(accounts: DataFrame) -> DataFrame:
    agg = kpi_summary(
        accounts,
        {
            "total_mrr": money_sum("MonthlyCharges"),
            "churned_mrr": money_sum(churned_value("MonthlyCharges")),
            "retained_mrr": money_sum(retained_value("MonthlyCharges")),
            "avg_monthly_all": mean("MonthlyCharges"),
            "avg_monthly_churned": mean(churned_value("MonthlyCharges")),
            "avg_monthly_retained": mean(retained_value("MonthlyCharges")),
            "avg_total_charges_churned": mean(churned_value("TotalCharges")),
        },
    )
    return agg.select(
        "total_mrr",
        "churned_mrr",
        "retained_mrr",
        twelve_times("churned_mrr").alias("annual_revenue_at_risk"),
        pct("churned_mrr", "total_mrr").alias("pct_mrr_lost"),
        "avg_monthly_all",
        "avg_monthly_churned",
        "avg_monthly_retained",
        "avg_total_charges_churned",
    )


def revenue_by_contract(accounts: DataFrame) -> DataFrame:
    return segment_profile(
        accounts,
        ["Contract"],
        derived={
            "pct_segment_mrr_lost": pct("churned_mrr", "segment_mrr"),
            "avg_charge_per_churner": ratio("churned_mrr", "churned"),
        },
    )


def revenue_by_internet(accounts: DataFrame) -> DataFrame:
    return segment_profile(
        accounts,
        ["InternetService"],
        derived={"pct_segment_mrr_lost": pct("churned_mrr", "segment_mrr")},
    )


def _retained_tenure_partials() -> dict[str, Column]:
    """Partials of H, the mean tenure of retained accounts (expected lifetime)."""
    return {
        "_h_sum": F.sum(retained_value("tenure")),
        "_h_cnt": F.count(retained_value("tenure")),
    }


def _expected_lifetime() -> Column:
    """H over the whole base, from per-group partials."""
    return F.try_divide(_whole("_h_sum").cast("double"), _whole("_h_cnt").cast("double"))


def clv_contract_x_churn(accounts: DataFrame) -> DataFrame:
    """Realised and projected lifetime value by contract and churn status."""
    g = accounts.groupBy("Contract", "Churn").agg(
        F.count(F.lit(1)).alias("n"),
        mean("MonthlyCharges").alias("avg_monthly"),
        mean("tenure").alias("avg_tenure"),
        F.min("TotalCharges").alias("min_total"),
        F.max("TotalCharges").alias("max_total"),
        F.sum("TotalCharges").cast(MONEY_SUM).alias("sum_total"),
        *[v.alias(k) for k, v in _retained_tenure_partials().items()],
    )
    return g.select(
        "Contract",
        "Churn",
        "n",
        "avg_monthly",
        "avg_tenure",
        "min_total",
        "max_total",
        "sum_total",
        (F.col("avg_monthly") * _expected_lifetime()).alias("projected_clv"),
    )


def revenue_concentration(accounts: DataFrame) -> DataFrame:
    """How churned revenue splits across low, mid and high monthly bills."""
    g = accounts.filter(is_churned()).groupBy(charge_tier().alias("charge_tier")).agg(
        F.count(F.lit(1)).alias("churned_customers"),
        F.sum("MonthlyCharges").cast(MONEY_SUM).alias("churned_mrr"),
        mean("MonthlyCharges").alias("avg_monthly_charge"),
        mean("tenure").alias("avg_tenure_months"),
    )
    return g.select(
        "charge_tier",
        "churned_customers",
        pct("churned_customers", _whole("churned_customers")).alias("pct_of_churned_customers"),
        "churned_mrr",
        pct("churned_mrr", _whole("churned_mrr")).alias("pct_of_churned_mrr"),
        "avg_monthly_charge",
        "avg_tenure_months",
    )


def retention_roi_scenarios(accounts: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Win-back campaign return for churned accounts under each recovery scenario.

    The churn figures are one global aggregate (exactly one row), attached
    to every scenario as scalar subqueries.
    """
    base = accounts.agg(
        count_if(is_churned()).alias("_c"),
        F.coalesce(F.sum(churned_value("MonthlyCharges")), F.lit(0)).cast(MONEY_SUM).alias("_m"),
    )
    s = scenarios.filter(F.col("scenario_kind") == "recovery").select("scenario", "rate", "cost_per_account")
    j = _with_scalars(s, base)
    r = _dbl("rate")
    k = _dbl("cost_per_account")
    c = _dbl("_c")
    m = _dbl("_m")
    return j.select(
        "scenario",
        (r * 100.0).alias("recovery_rate_pct"),
        (c * r).alias("customers_targeted"),
        (m * r).alias("monthly_revenue_recovered"),
        (m * r * 12.0).alias("annual_revenue_recovered"),
        (c * r * k).alias("programme_cost"),
        (m * r * 12.0 - c * r * k).alias("net_annual_benefit"),
        F.try_divide(m * r * 12.0, c * r * k).alias("roi_ratio"),
    )


def revenue_matrix(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["Contract", "InternetService"])


# --------------------------------------------------------------------------
# Contracts
# --------------------------------------------------------------------------


def contract_financials(accounts: DataFrame) -> DataFrame:
    return segment_profile(
        accounts,
        ["Contract"],
        aggregates={"retained_mrr": money_sum(retained_value("MonthlyCharges"))},
        derived={"pct_of_total_mrr_lost": pct("churned_mrr", "total_mrr")},
    )


def contract_x_tenure(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["Contract", "tenure_band"])


def contract_x_payment(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["Contract", "PaymentMethod"])


def contract_conversion_value(accounts: DataFrame) -> DataFrame:
    """Realised value per contract as a multiple of and gap to month-to-month."""
    g = accounts.groupBy("Contract").agg(
        F.count(F.lit(1)).alias("customers"),
        mean("tenure").alias("avg_tenure_months"),
        mean("MonthlyCharges").alias("avg_monthly_charge"),
        mean("TotalCharges").alias("avg_realised_clv"),
        F.max("TotalCharges").alias("max_realised_clv"),
        F.sum("TotalCharges").cast(MONEY_SUM).alias("total_portfolio_clv"),
    )
    b = baseline_value("avg_realised_clv", "Contract", MONTH_TO_MONTH)
    return g.select(
        "Contract",
        "customers",
        "avg_tenure_months",
        "avg_monthly_charge",
        "avg_realised_clv",
        "max_realised_clv",
        F.try_divide(F.col("avg_realised_clv"), b).alias("clv_multiple_vs_m2m"),
        (F.col("avg_realised_clv") - b).alias("avg_clv_gap_vs_m2m"),
        "total_portfolio_clv",
    )


def contract_conversion_roi(accounts: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Return on moving month-to-month accounts to one-year contracts."""
    m2m = F.col("Contract") == MONTH_TO_MONTH
    one = F.col("Contract") == "One year"
    base = accounts.agg(
        count_if(m2m).alias("_n"),
        mean(F.when(m2m, F.col("MonthlyCharges"))).alias("_a"),
        count_if(m2m & is_churned()).alias("_m2m_churned"),
        count_if(one).alias("_one_n"),
        count_if(one & is_churned()).alias("_one_churned"),
    ).select(
        "_n",
        "_a",
        (ratio("_m2m_churned", "_n") - ratio("_one_churned", "_one_n")).alias("_delta"),
    )
    s = scenarios.filter(F.col("scenario_kind") == "conversion").select("scenario", "rate", "cost_per_account")
    j = _with_scalars(s, base)
    n, r, k, d, a = _dbl("_n"), _dbl("rate"), _dbl("cost_per_account"), F.col("_delta"), F.col("_a")
    saved_monthly = n * r * d * a
    cost = n * r * k
    return j.select(
        "scenario",
        (n * r).alias("customers_targeted"),
        cost.alias("programme_cost"),
        (n * r * d).alias("churn_events_prevented"),
        saved_monthly.alias("monthly_revenue_saved"),
        (saved_monthly * 12.0).alias("annual_revenue_saved"),
        (saved_monthly * 12.0 - cost).alias("net_annual_benefit"),
        F.try_divide(saved_monthly * 12.0, cost).alias("roi_ratio"),
    )


M2M_RISK_TIERS = [
    ("CRITICAL — 0 to 12 months", 0, 12),
    ("HIGH — 13 to 24 months", 13, 24),
]
M2M_RISK_OTHER = "MODERATE — 25+ months"


def active_m2m_risk_tiers(accounts: DataFrame) -> DataFrame:
    """Expected churners among still-active month-to-month accounts per tenure tier.

    The tier's churn rate comes from all month-to-month accounts of the tier,
    in the same aggregation as the active-account figures.
    """
    m2m = accounts.filter(F.col("Contract") == MONTH_TO_MONTH)
    tier = closed_bands("tenure", M2M_RISK_TIERS, other=M2M_RISK_OTHER)
    g = m2m.groupBy(tier.alias("risk_tier")).agg(
        F.count(F.lit(1)).alias("_all"),
        count_if(is_churned()).alias("_churned"),
        count_if(is_retained()).alias("active_m2m_customers"),
        mean(retained_value("MonthlyCharges")).alias("avg_monthly_charge"),
        F.sum(retained_value("MonthlyCharges")).cast(MONEY_SUM).alias("total_mrr_at_risk"),
        mean(retained_value("tenure")).alias("avg_tenure_months"),
    )
    rate = ratio("_churned", "_all")
    return g.filter(F.col("active_m2m_customers") > 0).select(
        "risk_tier",
        "active_m2m_customers",
        "avg_monthly_charge",
        "total_mrr_at_risk",
        twelve_times("total_mrr_at_risk").alias("annualised_mrr_at_risk"),
        "avg_tenure_months",
        rate.alias("tier_rate"),
        (_dbl("active_m2m_customers") * rate).alias("estimated_churners"),
        (F.col("avg_monthly_charge") * _dbl("active_m2m_customers") * rate).alias("estimated_mrr_loss"),
    )


# --------------------------------------------------------------------------
# Tenure
# --------------------------------------------------------------------------


def tenure_band_revenue(accounts: DataFrame) -> DataFrame:
    return segment_profile(
        accounts,
        ["tenure_band"],
        aggregates={
            "avg_clv_churned": mean(churned_value("TotalCharges")),
            "avg_clv_retained": mean(retained_value("TotalCharges")),
        },
    )


EARLY_RISK_FLAGS = [("CRITICAL", 0.50), ("HIGH", 0.35), ("MODERATE", 0.20)]


def early_month_curve(accounts: DataFrame) -> DataFrame:
    """Churn month by month over the first two years, with a risk flag."""
    g = accounts.filter(F.col("tenure").between(1, 24)).groupBy("tenure").agg(
        F.count(F.lit(1)).alias("customers_at_tenure"),
        count_if(is_churned()).alias("churned_at_tenure"),
        mean("MonthlyCharges").alias("avg_monthly_charge"),
        money_sum(churned_value("MonthlyCharges")).alias("mrr_lost"),
    )
    rate = ratio("churned_at_tenure", "customers_at_tenure")
    return g.select(
        "tenure",
        "customers_at_tenure",
        "churned_at_tenure",
        pct("churned_at_tenure", "customers_at_tenure").alias("churn_rate_pct"),
        "avg_monthly_charge",
        "mrr_lost",
        threshold_bands(rate, EARLY_RISK_FLAGS, "LOW").alias("risk_flag"),
    )


def lifecycle_stage_profile(accounts: DataFrame) -> DataFrame:
    stage = closed_bands("tenure", LIFECYCLE_STAGE_SPEC, other=None)
    order = closed_band_order("tenure", LIFECYCLE_STAGE_SPEC)
    out = segment_profile(
        accounts,
        [stage.alias("lifecycle_stage"), order.alias("stage_order")],
        aggregates={
            "_senior": count_if(F.col("SeniorCitizen") == "Yes"),
            "_m2m": count_if(F.col("Contract") == MONTH_TO_MONTH),
        },
        derived={"pct_senior": pct("_senior", "n"), "pct_m2m": pct("_m2m", "n")},
    )
    return out.select(
        "lifecycle_stage",
        *[c for c in out.columns if c not in ("lifecycle_stage", "stage_order", "_senior", "_m2m", "pct_senior", "pct_m2m")],
        "stage_order",
        "pct_senior",
        "pct_m2m",
    )


def tenure_x_contract(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["tenure_band", "Contract"])


def tenure_x_internet(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["tenure_band", "InternetService"])


INTERVENTION_LEVELS = [
    ("CRISIS — Immediate intervention", 0.40),
    ("ELEVATED — Proactive outreach", 0.25),
    ("MODERATE — Monitor and nurture", 0.15),
]
INTERVENTION_OTHER = "STABLE — Loyalty reinforcement"


def survival_threshold(accounts: DataFrame) -> DataFrame:
    """Churn, value and intervention priority at each tenure month 1-72."""
    g = accounts.filter(F.col("tenure").between(1, 72)).groupBy("tenure").agg(
        F.count(F.lit(1)).alias("customers"),
        count_if(is_churned()).alias("churned"),
        mean("MonthlyCharges").alias("avg_monthly_charge"),
        money_sum(churned_value("MonthlyCharges")).alias("mrr_lost_at_month"),
    )
    return g.select(
        "tenure",
        "customers",
        "churned",
        pct("churned", "customers").alias("churn_rate_pct"),
        "avg_monthly_charge",
        (F.col("avg_monthly_charge") * _dbl("tenure")).alias("estimated_clv_at_tenure"),
        "mrr_lost_at_month",
        threshold_bands(ratio("churned", "customers"), INTERVENTION_LEVELS, INTERVENTION_OTHER).alias(
            "intervention_priority"
        ),
    )


# --------------------------------------------------------------------------
# Services
# --------------------------------------------------------------------------


def internet_profile(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["InternetService"])


def protective_addon_effect(accounts: DataFrame) -> DataFrame:
    """Churn with and without each protective add-on, unpivoted in one scan."""
    g = unpivot_profile(
        accounts,
        PROTECTIVE_ADDONS,
        ["Yes", "No"],
        {
            "customers": F.count(F.lit(1)),
            "churned": count_if(is_churned()),
            "avg_monthly_charge": mean("MonthlyCharges"),
        },
    )
    rate = pct("churned", "customers")
    g = g.withColumn("churn_rate_pct", rate)
    no_rate = baseline_value_within("churn_rate_pct", "has_service", "No", ["service_name"])
    yes_rate = baseline_value_within("churn_rate_pct", "has_service", "Yes", ["service_name"])
    return g.select(
        "service_name",
        "has_service",
        "customers",
        "churned",
        "churn_rate_pct",
        "avg_monthly_charge",
        (F.col("churn_rate_pct") - no_rate).alias("delta_vs_no_service_pp"),
        F.when(F.col("has_service") == "No", F.try_divide(F.col("churn_rate_pct"), yes_rate)).alias(
            "risk_multiplier_without_service"
        ),
    )


def streaming_matrix(accounts: DataFrame) -> DataFrame:
    return segment_profile(
        accounts, ["StreamingTV", "StreamingMovies"], where=F.col("InternetService") != "No"
    )


def protective_count_effect(accounts: DataFrame) -> DataFrame:
    out = segment_profile(accounts, [addon_count(PROTECTIVE_ADDONS).alias("protective_count")])
    zero = baseline_value("churn_rate_pct", "protective_count", 0)
    return out.withColumn("delta_vs_zero_pp", F.col("churn_rate_pct") - zero)


def bundle_depth_effect(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, [addon_count(ALL_ADDONS).alias("addon_count")])


def service_risk_combos(accounts: DataFrame, min_size: int = 30) -> DataFrame:
    """Internet x security x support x contract cells large enough to trust."""
    where = (
        (F.col("InternetService") != "No")
        & (F.col("OnlineSecurity") != "No internet service")
        & (F.col("TechSupport") != "No internet service")
    )
    return segment_profile(
        accounts,
        ["InternetService", "OnlineSecurity", "TechSupport", "Contract"],
        where=where,
        min_size=min_size,
        derived={"annual_revenue_at_risk": twelve_times("churned_mrr")},
    )


def retention_anchor_profiles(accounts: DataFrame, min_size: int = 20, k: int = 15) -> DataFrame:
    """The k contract x internet x protection cells with the lowest churn."""
    g = accounts.groupBy("Contract", "InternetService", protection_tier().alias("protection_tier")).agg(
        F.count(F.lit(1)).alias("customers"),
        count_if(is_churned()).alias("churned"),
        mean("MonthlyCharges").alias("avg_monthly_charge"),
        mean("TotalCharges").alias("avg_clv"),
        mean("tenure").alias("avg_tenure_months"),
        money_sum("MonthlyCharges").alias("segment_mrr"),
    )
    g = g.filter(F.col("customers") >= min_size).withColumn("churn_rate_pct", pct("churned", "customers"))
    top = g.orderBy(
        F.col("churn_rate_pct").asc_nulls_last(),
        F.col("Contract").asc_nulls_first(),
        F.col("InternetService").asc_nulls_first(),
        F.col("protection_tier").asc_nulls_first(),
    ).limit(k)
    return top.select(
        "Contract",
        "InternetService",
        "protection_tier",
        "customers",
        "churned",
        "churn_rate_pct",
        "avg_monthly_charge",
        "avg_clv",
        "avg_tenure_months",
        "segment_mrr",
    )


# --------------------------------------------------------------------------
# Demographics
# --------------------------------------------------------------------------


def demo_gender(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["gender"])


def demo_senior(accounts: DataFrame) -> DataFrame:
    return segment_profile(
        accounts, ["SeniorCitizen"], derived={"pct_of_total_mrr_lost": pct("churned_mrr", "total_mrr")}
    )


def demo_partner(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["Partner"])


def demo_dependents(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["Dependents"])


def demo_senior_x_partner(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["SeniorCitizen", "Partner"])


def demo_household(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["Partner", "Dependents"])


def demo_senior_x_contract(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["SeniorCitizen", "Contract"])


def demo_risk_matrix(accounts: DataFrame, min_size: int = 50) -> DataFrame:
    return segment_profile(accounts, ["SeniorCitizen", "Partner", "Dependents", "Contract"], min_size=min_size)


# Overlapping demographic segments: (label, column, value).
IMPACT_SEGMENTS = [
    ("SeniorCitizen = Yes", "SeniorCitizen", "Yes"),
    ("Partner = No", "Partner", "No"),
    ("Dependents = No", "Dependents", "No"),
    ("Gender = Female", "gender", "Female"),
    ("Gender = Male", "gender", "Male"),
]


def demo_impact_summary(accounts: DataFrame) -> DataFrame:
    """Five overlapping segments side by side.

    One global aggregate with conditional partials per segment, then a
    stack into one row per segment: an account counts in every segment it
    matches, and empty segments still get their row.
    """
    aggs = []
    for i, (_, col, value) in enumerate(IMPACT_SEGMENTS):
        member = F.col(col) == value
        aggs += [
            count_if(member).alias(f"c{i}"),
            count_if(member & is_churned()).alias(f"h{i}"),
            money_sum(F.when(member & is_churned(), F.col("MonthlyCharges"))).alias(f"m{i}"),
        ]
    wide = accounts.agg(*aggs)
    pieces = ", ".join(f"'{label}', c{i}, h{i}, m{i}" for i, (label, _, _) in enumerate(IMPACT_SEGMENTS))
    long = wide.selectExpr(
        f"stack({len(IMPACT_SEGMENTS)}, {pieces}) as (demographic_segment, customers, churned, churned_mrr)"
    )
    return long.select(
        "demographic_segment",
        "customers",
        "churned",
        pct("churned", "customers").alias("churn_rate_pct"),
        "churned_mrr",
        twelve_times("churned_mrr").alias("annual_at_risk"),
    )


# --------------------------------------------------------------------------
# High-value accounts and targeting
# --------------------------------------------------------------------------


def high_value() -> Column:
    return F.col("MonthlyCharges") >= F.lit(HIGH_VALUE_BILL)


def value_tier_distribution(accounts: DataFrame, tiers: DataFrame) -> DataFrame:
    return segment_profile(with_value_tier(accounts, tiers), [F.col("value_tier")])


def hv_by_contract(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["Contract"], where=high_value())


def hv_by_tenure(accounts: DataFrame) -> DataFrame:
    return segment_profile(accounts, ["tenure_band"], where=high_value())


TRIPLE_RISK_LABEL = "HV + Month-to-month + Tenure 0-12mo"


def triple_risk(accounts: DataFrame) -> DataFrame:
    """High bill, month-to-month and first year: the riskiest segment, one row."""
    where = high_value() & (F.col("Contract") == MONTH_TO_MONTH) & (F.col("tenure") <= 12)
    agg = kpi_summary(
        accounts,
        {
            "customers": F.count(F.lit(1)),
            "already_churned": count_if(is_churned()),
            "avg_monthly_charge": mean("MonthlyCharges"),
            "churned_mrr": money_sum(churned_value("MonthlyCharges")),
            "active_mrr_still_at_risk": money_sum(retained_value("MonthlyCharges")),
        },
        where=where,
    )
    return agg.select(
        F.lit(TRIPLE_RISK_LABEL).alias("risk_combination"),
        "customers",
        "already_churned",
        (F.col("customers") - F.col("already_churned")).alias("still_active"),
        pct("already_churned", "customers").alias("churn_rate_pct"),
        "avg_monthly_charge",
        "churned_mrr",
        twelve_times("churned_mrr").alias("annual_revenue_lost"),
        "active_mrr_still_at_risk",
    )


PRIORITY_LEVELS = [("1 — CRITICAL", 50), ("2 — HIGH", 35), ("3 — MODERATE", 20)]
PRIORITY_OTHER = "4 — MONITOR"


def retention_priority_matrix(accounts: DataFrame, tiers: DataFrame, min_size: int = 30) -> DataFrame:
    """Priority per value tier x contract x tenure band, from rounded rate and bill."""
    g = with_value_tier(accounts, tiers).groupBy("value_tier", "Contract", "tenure_band").agg(
        F.count(F.lit(1)).alias("customers"),
        count_if(is_churned()).alias("churned"),
        mean("MonthlyCharges").alias("avg_monthly"),
        money_sum("MonthlyCharges").alias("seg_mrr"),
        money_sum(churned_value("MonthlyCharges")).alias("_churned_mrr"),
    )
    g = g.filter(F.col("customers") >= min_size).withColumn("churn_rate_pct", pct("churned", "customers"))
    r = round_half_up("churn_rate_pct", 2)
    a = round_half_up("avg_monthly", 2)
    priority = None
    for label, threshold in PRIORITY_LEVELS:
        cond = (r >= F.lit(threshold)) & (a >= F.lit(HIGH_VALUE_BILL))
        priority = F.when(cond, F.lit(label)) if priority is None else priority.when(cond, F.lit(label))
    return g.select(
        "value_tier",
        "Contract",
        "tenure_band",
        "customers",
        "churned",
        "churn_rate_pct",
        "avg_monthly",
        "seg_mrr",
        twelve_times("_churned_mrr").alias("annual_at_risk"),
        priority.otherwise(F.lit(PRIORITY_OTHER)).alias("retention_priority"),
    )


CALL_PRIORITY = [("CRITICAL — Contact within 48 hours", 12), ("HIGH — Contact this week", 24)]
CALL_PRIORITY_OTHER = "MODERATE — Include in next campaign"


def account_risk_scores(accounts: DataFrame) -> DataFrame:
    """Rule-based churn risk score (0-100) for every account."""
    return accounts.select("customerID", "Contract", "tenure", "MonthlyCharges", "SeniorCitizen", risk_score().alias("risk_score"))


BUDGET_SHARE = Decimal("0.1")


def budget_call_list(accounts: DataFrame, tiers: DataFrame, budget: Decimal | None = None) -> DataFrame:
    """The active accounts to contact, riskiest first, as far as a campaign budget reaches.

    The default budget is a tenth of what contacting all of them would cost.  The
    list ends before the first account that the rest of the budget doesn't cover.
    """
    scored = account_risk_scores(accounts.filter(is_retained())).filter("risk_score is not null")
    candidates = with_tier_cost(with_value_tier(scored, tiers), tiers)
    # A row for each score: those below the one where the budget ends needn't be put in order.
    costs = candidates.groupBy("risk_score").agg(F.sum("cost_per_contact").alias("cost"))
    limit = F.lit(budget).cast("decimal(30,6)") if budget is not None else costs.agg((F.sum("cost") * F.lit(BUDGET_SHARE)).cast("decimal(30,6)")).scalar()
    riskier = F.coalesce(F.sum("cost").over(Window.orderBy(F.desc("risk_score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    least = costs.withColumn("before", riskier).filter(F.col("before") <= limit).agg(F.min("risk_score")).scalar()
    order = [F.desc("risk_score"), F.desc("MonthlyCharges"), F.asc("customerID")]
    listed = global_rank(candidates.filter(F.col("risk_score") >= least), order, "position", running={"cost_to_date": "cost_per_contact"})
    cost = F.col("cost_to_date").cast(MONEY_SUM).alias("cost_to_date")
    return listed.filter(F.col("cost_to_date") <= limit).select("position", "customerID", "risk_score", "MonthlyCharges", "value_tier", "cost_per_contact", cost)


def call_list(accounts: DataFrame, k: int = 50) -> DataFrame:
    """The k active high-bill month-to-month accounts most worth calling first.

    A top-k with a total order (score, bill, then account key), planned as
    TakeOrderedAndProject: each task keeps its own k best, never the whole set.
    """
    where = is_retained() & (F.col("Contract") == MONTH_TO_MONTH) & high_value()
    scored = accounts.filter(where).select(
        "customerID",
        "tenure",
        "Contract",
        "MonthlyCharges",
        "TotalCharges",
        "PaymentMethod",
        "PaperlessBilling",
        risk_score().alias("risk_score"),
        upper_bound_bands("tenure", CALL_PRIORITY, CALL_PRIORITY_OTHER).alias("outreach_priority"),
        (F.col("MonthlyCharges") * F.lit(12)).cast("decimal(12,2)").alias("annual_value"),
    )
    return scored.orderBy(
        F.col("risk_score").desc_nulls_last(), F.col("MonthlyCharges").desc_nulls_last(), F.col("customerID").asc()
    ).limit(k)


OUTREACH_LEVELS = [
    ("1 — CRITICAL (contact 48h)", 12),
    ("2 — HIGH (contact this week)", 24),
]
OUTREACH_M2M_OTHER = "3 — MODERATE (next campaign)"
OUTREACH_STANDARD = "4 — STANDARD (automated nurture)"


def outreach_priority() -> Column:
    m2m = F.col("Contract") == MONTH_TO_MONTH
    t = F.col("tenure")
    expr = None
    for label, bound in OUTREACH_LEVELS:
        cond = m2m & (t <= F.lit(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(m2m, F.lit(OUTREACH_M2M_OTHER)).otherwise(F.lit(OUTREACH_STANDARD))


def outreach_summary(accounts: DataFrame) -> DataFrame:
    """Active high-bill accounts per outreach priority, with recoverable revenue."""
    g = accounts.filter(high_value()).groupBy(outreach_priority().alias("outreach_priority")).agg(
        F.count(F.lit(1)).alias("_all"),
        count_if(is_churned()).alias("_churned"),
        count_if(is_retained()).alias("active_customers"),
        mean(retained_value("MonthlyCharges")).alias("avg_monthly_charge"),
        F.sum(retained_value("MonthlyCharges")).cast(MONEY_SUM).alias("total_mrr"),
    )
    rate = ratio("_churned", "_all")
    est = _dbl("active_customers") * rate
    return g.filter(F.col("active_customers") > 0).select(
        "outreach_priority",
        "active_customers",
        "avg_monthly_charge",
        "total_mrr",
        rate.alias("tier_rate"),
        est.alias("estimated_churners"),
        (F.lit(SAVE_RATE) * est * F.col("avg_monthly_charge")).alias("mrr_recoverable"),
    )


TOP_ACCOUNT_STAGES = [
    ("NEW — highest churn probability", 6),
    ("EARLY — elevated churn risk", 12),
    ("DEVELOPING — moderate risk", 24),
]
TOP_ACCOUNT_OTHER = "MATURING — lower risk but high value"


def top_accounts(accounts: DataFrame, k: int = 20) -> DataFrame:
    """The k highest-billing active month-to-month accounts."""
    where = is_retained() & (F.col("Contract") == MONTH_TO_MONTH)
    rows = accounts.filter(where).select(
        "customerID",
        "tenure",
        "tenure_band",
        "SeniorCitizen",
        "Partner",
        "Contract",
        "InternetService",
        "MonthlyCharges",
        F.col("TotalCharges").alias("lifetime_revenue_so_far"),
        (F.col("MonthlyCharges") * F.lit(12)).cast("decimal(12,2)").alias("annual_value"),
        "PaymentMethod",
        upper_bound_bands("tenure", TOP_ACCOUNT_STAGES, TOP_ACCOUNT_OTHER).alias("lifecycle_stage"),
    )
    return rows.orderBy(F.col("MonthlyCharges").desc_nulls_last(), F.col("customerID").asc()).limit(k)


def roi_by_value_tier(accounts: DataFrame, tiers: DataFrame) -> DataFrame:
    """Cost and return of contacting churned accounts per value tier."""
    g = with_value_tier(accounts.filter(is_churned()), tiers).groupBy("value_tier").agg(
        F.count(F.lit(1)).alias("churned_customers"),
        F.sum("MonthlyCharges").cast(MONEY_SUM).alias("churned_mrr"),
    )
    g = with_tier_cost(g, tiers)
    annual = twelve_times("churned_mrr")
    contact_cost = _dbl("churned_customers") * _dbl("cost_per_contact")
    saved = F.lit(SAVE_RATE) * annual.cast("double")
    return g.select(
        "value_tier",
        "churned_customers",
        "cost_per_contact",
        "churned_mrr",
        annual.alias("annual_revenue_lost"),
        contact_cost.alias("contact_cost"),
        saved.alias("revenue_saved"),
        (saved - contact_cost).alias("net_benefit"),
        F.try_divide(saved, contact_cost).alias("roi_ratio"),
    )


# --------------------------------------------------------------------------
# Lifetime value and cohorts
# --------------------------------------------------------------------------


def clv_portfolio(accounts: DataFrame) -> DataFrame:
    """Portfolio value, value lost with churners and their value had they stayed."""
    agg = accounts.agg(
        F.sum("TotalCharges").cast(MONEY_SUM).alias("total_portfolio_clv"),
        F.sum(churned_value("TotalCharges")).cast(MONEY_SUM).alias("total_clv_of_churners"),
        F.sum(retained_value("TotalCharges")).cast(MONEY_SUM).alias("_clv_retained"),
        count_if(is_churned()).alias("total_churned_customers"),
        F.count(F.lit(1)).alias("total_customers"),
        mean(retained_value("tenure")).alias("_h"),
        mean(churned_value("MonthlyCharges")).alias("_a"),
    )
    per_churner = ratio("total_clv_of_churners", "total_churned_customers")
    projected = _dbl("total_churned_customers") * F.col("_a") * F.col("_h")
    return agg.select(
        "total_portfolio_clv",
        "total_clv_of_churners",
        per_churner.alias("avg_clv_per_churner"),
        ratio("_clv_retained", F.col("total_customers") - F.col("total_churned_customers")).alias(
            "avg_clv_per_retained_customer"
        ),
        projected.alias("projected_clv_if_churners_stayed"),
        (projected - _dbl("total_clv_of_churners")).alias("total_clv_destroyed"),
        (F.col("_a") * F.col("_h") - per_churner).alias("clv_gap_per_churner"),
        "total_churned_customers",
        "total_customers",
        pct("total_churned_customers", "total_customers").alias("churn_rate_pct"),
    )


def clv_by_contract(accounts: DataFrame) -> DataFrame:
    g = accounts.groupBy("Contract").agg(
        F.count(F.lit(1)).alias("customers"),
        mean("TotalCharges").alias("avg_clv"),
        mean(churned_value("TotalCharges")).alias("avg_clv_churned"),
        mean(retained_value("TotalCharges")).alias("avg_clv_retained"),
        mean("MonthlyCharges").alias("avg_monthly"),
        mean("tenure").alias("avg_tenure"),
    )
    b = baseline_value("avg_clv", "Contract", MONTH_TO_MONTH)
    return g.select(
        "*",
        F.try_divide(F.col("avg_clv"), b).alias("clv_multiple"),
        (F.col("avg_clv") - b).alias("clv_uplift"),
    )


def clv_destroyed_by_contract(accounts: DataFrame) -> DataFrame:
    """Value lost per contract: churners' projected value had they stayed, minus what they paid."""
    g = accounts.groupBy("Contract").agg(
        count_if(is_churned()).alias("churned_customers"),
        mean(churned_value("MonthlyCharges")).alias("avg_monthly_churned"),
        mean(churned_value("TotalCharges")).alias("avg_clv_at_churn"),
        *[v.alias(k) for k, v in _retained_tenure_partials().items()],
    )
    projected = F.col("avg_monthly_churned") * _expected_lifetime()
    gap = projected - F.col("avg_clv_at_churn")
    return g.select(
        "Contract",
        "churned_customers",
        "avg_monthly_churned",
        "avg_clv_at_churn",
        projected.alias("projected_clv_if_retained"),
        gap.alias("clv_gap_per_churner"),
        (_dbl("churned_customers") * gap).alias("total_clv_destroyed"),
    )


def cohort_revenue(accounts: DataFrame) -> DataFrame:
    return segment_profile(
        accounts,
        ["tenure_band"],
        aggregates={
            "total_clv": F.sum("TotalCharges").cast(MONEY_SUM),
            "churned_clv": F.sum(churned_value("TotalCharges")).cast(MONEY_SUM),
            "retained_clv": F.sum(retained_value("TotalCharges")).cast(MONEY_SUM),
        },
        derived={"pct_of_portfolio_clv": pct("total_clv", _whole("total_clv"))},
    ).select(
        "tenure_band",
        "n",
        "churned",
        "retained",
        "churn_rate_pct",
        "avg_monthly",
        "avg_tenure",
        "segment_mrr",
        "churned_mrr",
        "pct_of_base",
        "share_of_churn",
        "pct_of_churned_mrr",
        "total_clv",
        "pct_of_portfolio_clv",
        "churned_clv",
        "retained_clv",
    )


def clv_growth_curve(accounts: DataFrame, min_size: int = 20) -> DataFrame:
    """Realised value by tenure month against month one."""
    g = accounts.filter(F.col("tenure") >= 1).groupBy("tenure").agg(
        F.count(F.lit(1)).alias("customers"),
        mean("TotalCharges").alias("avg_clv"),
        mean("MonthlyCharges").alias("avg_monthly"),
        count_if(is_churned()).alias("_churned"),
    )
    g = g.filter(F.col("customers") >= min_size)
    month1 = F.max(F.when(F.col("tenure") == 1, F.col("avg_clv"))).over(Window.partitionBy())
    return g.select(
        "tenure",
        "customers",
        "avg_clv",
        "avg_monthly",
        pct("_churned", "customers").alias("churn_rate_pct"),
        (F.col("avg_clv") - month1).alias("uplift_vs_month1"),
        F.try_divide(F.col("avg_clv"), month1).alias("multiple_vs_month1"),
    )


def cohort_matrix(accounts: DataFrame) -> DataFrame:
    return segment_profile(
        accounts,
        ["Contract", "tenure_band"],
        aggregates={"avg_clv": mean("TotalCharges"), "total_clv": F.sum("TotalCharges").cast(MONEY_SUM)},
    )


def _band_churn_rate(all_col: str, churned_col: str) -> Column:
    """Observed churn rate of a band, rounded half up to 4 places."""
    return F.round(F.col(churned_col).cast("decimal(20,0)") / F.col(all_col).cast("decimal(20,0)"), 4).cast("decimal(6,4)")


def _active_mean_bill(sum_col: str, cnt_col: str) -> Column:
    """Mean bill of a band's active accounts, rounded half up to 2 places."""
    return F.round(F.try_divide(F.col(sum_col), F.col(cnt_col).cast("decimal(20,0)")), 2).cast("decimal(10,2)")


def forward_risk_12mo(accounts: DataFrame) -> DataFrame:
    """Expected churners and revenue loss over the next year per tenure band.

    The observed band rate (4 places) and the active accounts' mean bill (2
    places) are rounded half up before they enter the products, which are
    then computed exactly in decimal.
    """
    g = accounts.groupBy("tenure_band").agg(
        F.count(F.lit(1)).alias("_all"),
        count_if(is_churned()).alias("_churned"),
        count_if(is_retained()).alias("active_customers"),
        F.sum(retained_value("MonthlyCharges")).alias("_active_sum"),
        F.count(retained_value("MonthlyCharges")).alias("_active_cnt"),
    )
    g = g.filter(F.col("active_customers") > 0).select(
        "tenure_band", "active_customers", _active_mean_bill("_active_sum", "_active_cnt").alias("avg_monthly_active"),
        F.col("_active_sum").cast(MONEY_SUM).alias("active_mrr"), _band_churn_rate("_all", "_churned").alias("observed_churn_rate"),
    )
    expected = F.col("active_customers").cast("decimal(20,0)") * F.col("observed_churn_rate")
    monthly = expected * F.col("avg_monthly_active")
    return g.select(
        "tenure_band",
        "active_customers",
        "avg_monthly_active",
        "active_mrr",
        "observed_churn_rate",
        (F.col("observed_churn_rate") * F.lit(100)).cast("double").alias("historical_churn_rate_pct"),
        expected.cast("double").alias("expected_churners_12mo"),
        monthly.cast("double").alias("projected_mrr_loss_monthly"),
        (monthly * F.lit(12)).cast("double").alias("projected_annual_revenue_loss"),
        (monthly * F.lit(6)).cast("double").alias("savings_if_churn_halved"),
    )


UPLIFT_MONTHS = [3, 6, 12]


def clv_uplift_scenarios(accounts: DataFrame) -> DataFrame:
    """Value gained per contract if churners stayed 3, 6 or 12 more months."""
    g = accounts.groupBy("Contract").agg(
        count_if(is_churned()).alias("churned_customers"),
        mean(churned_value("MonthlyCharges")).alias("avg_monthly_churned"),
        mean(churned_value("TotalCharges")).alias("avg_clv_at_churn"),
    )
    a = F.col("avg_monthly_churned")
    cols = []
    for m in UPLIFT_MONTHS:
        cols += [
            (a * F.lit(float(m))).alias(f"clv_uplift_per_churner_{m}mo"),
            (_dbl("churned_customers") * a * F.lit(float(m))).alias(f"total_clv_uplift_{m}mo"),
        ]
    return g.select(
        "Contract",
        "churned_customers",
        "avg_monthly_churned",
        "avg_clv_at_churn",
        *cols,
        (F.lit(RETENTION_SPEND_SHARE) * a * F.lit(6.0)).alias("max_cost_per_customer_for_6mo_retention"),
    )


def _money_text(c: Column) -> Column:
    return F.concat(F.lit("$"), F.format_number(F.round(c.cast("decimal(38,6)"), 2), 2))


SERVICE_CELL = ["InternetService", "OnlineSecurity", "TechSupport", "Contract"]


def scorecard(accounts: DataFrame) -> DataFrame:
    """Fourteen headline metrics as (position, metric, value) text rows.

    Every figure is computed from the accounts in one scan: a single
    grouping-sets aggregation yields the whole-base totals, the service cells
    of :func:`service_risk_combos` (the highest-risk one is named) and the
    tenure bands of :func:`forward_risk_12mo` (their 12-month loss is
    summed).  That aggregate has at most one row per cell and band, so the
    ranking of cells and the final one-row roll-up run over a bounded frame.
    """
    per_set = accounts.groupingSets([SERVICE_CELL, ["tenure_band"], []], *SERVICE_CELL, "tenure_band").agg(
        F.grouping("Contract").alias("_no_cell"),
        F.grouping("tenure_band").alias("_no_band"),
        F.count(F.lit(1)).alias("n"),
        count_if(is_churned()).alias("churned"),
        count_if(is_retained()).alias("retained"),
        F.sum(churned_value("MonthlyCharges")).alias("churned_mrr"),
        F.sum(retained_value("MonthlyCharges")).alias("active_sum"),
        F.count(retained_value("MonthlyCharges")).alias("active_cnt"),
        F.sum(churned_value("TotalCharges")).alias("churned_clv"),
        F.sum(retained_value("TotalCharges")).alias("retained_clv"),
        F.sum("TotalCharges").alias("portfolio_clv"),
        mean(retained_value("tenure")).alias("h"),
        mean(churned_value("MonthlyCharges")).alias("a"),
    )
    is_total = (F.col("_no_cell") == 1) & (F.col("_no_band") == 1)
    is_band = (F.col("_no_cell") == 1) & (F.col("_no_band") == 0)
    # Service cells that qualify for service_risk_combos (same filter and size floor).
    is_cell = (
        (F.col("_no_cell") == 0)
        & (F.col("InternetService") != "No")
        & (F.col("OnlineSecurity") != "No internet service")
        & (F.col("TechSupport") != "No internet service")
        & (F.col("n") >= F.lit(30))
    )
    rate = pct("churned", "n")
    cell_order = Window.partitionBy(is_cell).orderBy(
        rate.desc_nulls_last(),
        F.col("n").desc(),
        *[F.col(c).asc_nulls_first() for c in SERVICE_CELL],
    )
    label = F.concat_ws(
        " + ",
        F.coalesce(F.col("InternetService"), F.lit("null")),
        F.concat(F.lit("Security "), F.coalesce(F.col("OnlineSecurity"), F.lit("null"))),
        F.concat(F.lit("TechSupport "), F.coalesce(F.col("TechSupport"), F.lit("null"))),
        F.coalesce(F.col("Contract"), F.lit("null")),
    )
    expected = F.col("retained").cast("decimal(20,0)") * _band_churn_rate("n", "churned")
    band_annual_loss = (expected * _active_mean_bill("active_sum", "active_cnt") * F.lit(12)).cast("double")
    ranked = per_set.select("*", (is_cell & (F.row_number().over(cell_order) == 1)).alias("_top"))
    top = F.col("_top")
    row = ranked.agg(
        F.coalesce(F.max(F.when(is_total, F.col("n"))), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.max(F.when(is_total, F.col("churned"))), F.lit(0)).cast("bigint").alias("churned"),
        *[
            F.coalesce(F.max(F.when(is_total, F.col(c))), F.lit(0)).cast(MONEY_SUM).alias(c)
            for c in ["churned_mrr", "churned_clv", "retained_clv", "portfolio_clv"]
        ],
        F.max(F.when(is_total, F.col("h"))).alias("h"),
        F.max(F.when(is_total, F.col("a"))).alias("a"),
        F.max(F.when(top, rate)).alias("top_rate"),
        F.max(F.when(top, twelve_times(F.coalesce(F.col("churned_mrr"), F.lit(0))))).alias("top_annual"),
        F.max(F.when(top, label)).alias("top_label"),
        F.sum(F.when(is_band & (F.col("retained") > 0), band_annual_loss)).alias("fwd_loss"),
    )
    projected = _dbl("churned") * F.col("a") * F.col("h") - _dbl("churned_clv")
    metrics = [
        ("Total customers in portfolio", F.col("total").cast("string")),
        ("Customers who have churned", F.col("churned").cast("string")),
        ("Overall churn rate", F.concat(F.format_number(round_half_up(pct("churned", "total"), 2), 2), F.lit("%"))),
        ("Monthly revenue lost to churn (MRR)", _money_text(F.col("churned_mrr"))),
        ("Annual revenue at risk (MRR x 12)", _money_text(F.col("churned_mrr") * 12)),
        ("Total CLV realised from churners", _money_text(F.col("churned_clv"))),
        ("Total projected CLV destroyed", _money_text(projected)),
        ("Avg CLV per churner (at churn point)", _money_text(ratio("churned_clv", "churned"))),
        ("Avg CLV per retained customer", _money_text(ratio("retained_clv", F.col("total") - F.col("churned")))),
        ("Total historical portfolio revenue", _money_text(F.col("portfolio_clv"))),
        (
            "Highest-risk segment churn rate",
            F.concat(F.format_number(round_half_up("top_rate", 2), 2), F.lit("% ("), F.col("top_label"), F.lit(")")),
        ),
        (
            "Annual MRR at risk (highest segment)",
            F.concat(_money_text(F.col("top_annual")), F.lit(" ("), F.col("top_label"), F.lit(")")),
        ),
        ("Projected 12-month portfolio MRR loss", _money_text(F.col("fwd_loss"))),
        ("12-month savings if churn halved", _money_text(F.col("fwd_loss") / 2)),
    ]
    structs = [
        F.struct(F.lit(i).alias("position"), F.lit(name).alias("metric"), value.alias("value"))
        for i, (name, value) in enumerate(metrics, start=1)
    ]
    return row.select(F.explode(F.array(*structs)).alias("m")).select("m.position", "m.metric", "m.value")
