"""Conservation laws and edge cases of the segment operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retentia.plans import report_tables, reports
from retentia.schema import CLEAN_SCHEMA


@pytest.fixture(scope="module")
def accounts(spark, medium_dir):
    return report_tables.accounts(spark, medium_dir).cache()


def test_segment_counts_add_up_to_the_base(accounts):
    kpi = reports.kpi_headline(accounts).first()
    for report in (reports.churn_by_contract, reports.churn_by_tenure_band, reports.revenue_matrix, reports.demo_household):
        rows = report(accounts).collect()
        assert sum(r["n"] for r in rows) == kpi["total_customers"]
        assert sum(r["churned"] for r in rows) == kpi["churned"]
        assert sum(r["pct_of_base"] for r in rows) == pytest.approx(100.0)
        assert sum(r["share_of_churn"] for r in rows) == pytest.approx(100.0)
    summary = reports.revenue_summary(accounts).first()
    by_contract = reports.churn_by_contract(accounts).collect()
    assert sum(r["churned_mrr"] for r in by_contract) == summary["churned_mrr"]
    assert sum(r["segment_mrr"] for r in by_contract) == summary["total_mrr"]


def test_rollup_subtotals_equal_detail_sums(accounts):
    rows = reports.rollup_profile(accounts).collect()
    detail = [r for r in rows if r["Contract"] != "TOTAL" and r["tenure_band"] != "TOTAL"]
    subtotal = {r["Contract"]: r for r in rows if r["tenure_band"] == "TOTAL" and r["Contract"] != "TOTAL"}
    grand = [r for r in rows if r["Contract"] == "TOTAL" and r["tenure_band"] == "TOTAL"]
    assert len(grand) == 1
    for contract, sub in subtotal.items():
        parts = [r for r in detail if r["Contract"] == contract]
        assert sub["n"] == sum(r["n"] for r in parts)
        assert sub["churned_mrr"] == sum(r["churned_mrr"] for r in parts)
    assert grand[0]["n"] == sum(r["n"] for r in detail)


def test_multi_segment_profile_matches_single_profiles(accounts):
    multi = reports.multi_segment_profile(accounts).collect()
    total = accounts.count()
    for dim in reports.SEGMENT_DIMENSIONS:
        rows = [r for r in multi if r["dimension"] == dim]
        assert sum(r["n"] for r in rows) == total
        single = {r[0]: r["n"] for r in accounts.groupBy(dim).agg(F.count(F.lit(1)).alias("n")).collect()}
        assert {r["value"]: r["n"] for r in rows} == single


def test_overlapping_segments_are_not_deduplicated(accounts):
    rows = {r["demographic_segment"]: r for r in reports.demo_impact_summary(accounts).collect()}
    female, male = rows["Gender = Female"]["customers"], rows["Gender = Male"]["customers"]
    assert female + male == accounts.filter(F.col("gender").isin("Female", "Male")).count()
    assert rows["Partner = No"]["customers"] == accounts.filter(F.col("Partner") == "No").count()


def test_min_size_drops_groups_after_totals(accounts):
    full = reports.service_risk_combos(accounts, min_size=1).collect()
    strict = reports.service_risk_combos(accounts, min_size=400).collect()
    assert 0 < len(strict) < len(full)
    shares = {tuple(r[:4]): r["pct_of_base"] for r in full}
    for r in strict:
        assert r["n"] >= 400
        assert r["pct_of_base"] == pytest.approx(shares[tuple(r[:4])])


def test_unpivot_keeps_one_row_per_account_and_service(accounts):
    rows = reports.protective_addon_effect(accounts).collect()
    for service in ("OnlineSecurity", "TechSupport"):
        held = sum(r["customers"] for r in rows if r["service_name"] == service)
        assert held == accounts.filter(F.col(service).isin("Yes", "No")).count()


def _one_account(spark, **values):
    """A single made-up clean account."""
    row = {f.name: None for f in CLEAN_SCHEMA.fields}
    row.update(customerID="x", tenure_band="Unknown", extracted_at=dt.datetime(2024, 1, 1))
    row.update(values)
    return spark.createDataFrame([tuple(row[f.name] for f in CLEAN_SCHEMA.fields)], CLEAN_SCHEMA)


def test_empty_and_zero_denominators(spark):
    empty = spark.createDataFrame([], CLEAN_SCHEMA)
    kpi = reports.kpi_headline(empty).first()
    assert kpi["total_customers"] == 0 and kpi["churn_rate_pct"] is None
    triple = reports.triple_risk(empty).first()
    assert triple["customers"] == 0 and triple["churned_mrr"] == Decimal("0.00") and triple["churn_rate_pct"] is None
    assert reports.churn_by_contract(empty).count() == 0
    impact = reports.demo_impact_summary(empty).collect()
    assert len(impact) == 5 and all(r["customers"] == 0 and r["churn_rate_pct"] is None for r in impact)
    lone = _one_account(spark, Contract="One year", Churn="No", Churn_Binary=0, MonthlyCharges=Decimal("20.00"))
    row = reports.churn_by_contract(lone).first()
    assert row["share_of_churn"] is None and row["pct_of_churned_mrr"] is None and row["pct_of_base"] == 100.0
    value = reports.contract_conversion_value(lone).first()
    assert value["clv_multiple_vs_m2m"] is None


def test_risk_score_rules(spark):
    cases = [
        (dict(Contract="Month-to-month", tenure=0, MonthlyCharges=Decimal("118.75"), SeniorCitizen="Yes"), 99),
        (dict(Contract="Two year", tenure=72, MonthlyCharges=Decimal("18.25"), SeniorCitizen="No"), 9),
        (dict(Contract="One year", tenure=10, MonthlyCharges=Decimal("62.50"), SeniorCitizen="No"), 48),
        (dict(Contract=None, tenure=10, MonthlyCharges=Decimal("60.00"), SeniorCitizen="No"), None),
        (dict(Contract="One year", tenure=None, MonthlyCharges=Decimal("60.00"), SeniorCitizen="No"), None),
    ]
    for values, expected in cases:
        assert reports.account_risk_scores(_one_account(spark, **values)).first()["risk_score"] == expected


def test_top_k_reports_are_totally_ordered(accounts):
    first = [r["customerID"] for r in reports.call_list(accounts).collect()]
    again = [r["customerID"] for r in reports.call_list(accounts.repartition(3)).collect()]
    assert first == again and len(first) == 50
    rows = reports.top_accounts(accounts).collect()
    bills = [r["MonthlyCharges"] for r in rows]
    assert bills == sorted(bills, reverse=True)


def test_scorecard_agrees_with_the_reports_it_summarises(accounts):
    rows = {r["position"]: r["value"] for r in reports.scorecard(accounts).collect()}
    assert sorted(rows) == list(range(1, 15))
    assert rows[1] == str(accounts.count())
    assert rows[2] == str(accounts.filter(F.col("Churn_Binary") == 1).count())
    combos = reports.service_risk_combos(accounts).orderBy(
        F.col("churn_rate_pct").desc_nulls_last(), F.col("n").desc(),
        *[F.col(c).asc_nulls_first() for c in ["InternetService", "OnlineSecurity", "TechSupport", "Contract"]],
    ).first()
    assert rows[11].startswith(f"{Decimal(repr(combos['churn_rate_pct'])).quantize(Decimal('0.01'), 'ROUND_HALF_UP'):,}% (")
    assert rows[11].endswith(f"{combos['Contract']})")
    loss = reports.forward_risk_12mo(accounts).agg(F.sum("projected_annual_revenue_loss")).first()[0]
    assert rows[13] == "${:,.2f}".format(Decimal(repr(loss)).quantize(Decimal("0.01"), "ROUND_HALF_UP"))


def test_scorecard_of_no_accounts_is_fourteen_rows(spark):
    empty = spark.createDataFrame([], CLEAN_SCHEMA)
    rows = reports.scorecard(empty).collect()
    assert [r["position"] for r in rows] == list(range(1, 15))
    assert rows[0]["value"] == "0"
