"""Reports over five made-up accounts, with every figure worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from retentia.operators.survival import contract_survival, signup_cohort_retention
from retentia.plans import reports


@pytest.fixture(scope="module")
def accounts(spark):
    rows = [
        ("Month-to-month", 2, "0-12 months", "10.00", "20", 1),
        ("Month-to-month", 4, "0-12 months", "20.00", "80", 0),
        ("Month-to-month", 6, "0-12 months", "30.01", "180", 0),
        ("One year", 14, "13-24 months", "50.00", "700", 0),
        ("One year", 20, "13-24 months", "70.00", "1400", 1),
    ]
    text = spark.createDataFrame(rows, "Contract string, tenure int, tenure_band string, MonthlyCharges string, TotalCharges string, Churn_Binary int")
    return text.withColumns({c: text[c].cast("decimal(10,2)") for c in ("MonthlyCharges", "TotalCharges")})


def figures(row, *skip):
    return [float(v) for k, v in row.asDict().items() if k not in skip]


def test_forward_risk(accounts):
    first, second = reports.forward_risk_12mo(accounts).orderBy("tenure_band").collect()
    # One of three churned: 0.3333; the mean bill 25.005 rounds up.
    assert figures(first, "tenure_band") == pytest.approx([2, 25.01, 50.01, 0.3333, 33.33, 0.6666, 16.671666, 200.059992, 100.029996])
    assert figures(second, "tenure_band") == pytest.approx([1, 50, 50, 0.5, 50, 0.5, 25, 300, 150])


def test_portfolio_value(accounts):
    # Kept accounts last 8 months on average and churned ones paid 40 a month.
    assert figures(reports.clv_portfolio(accounts).first()) == pytest.approx([2380, 1420, 710, 320, 640, -780, -390, 2, 5, 40])


def test_conversion_return(spark, accounts):
    scenarios = spark.createDataFrame(
        [(1, "conversion", "half", 0.5, 4.0), (2, "something else", "ignored", 0.1, 1.0)],
        "scenario_id int, scenario_kind string, scenario string, rate double, cost_per_account double",
    )
    (row,) = reports.contract_conversion_roi(accounts, scenarios).collect()
    # One-year accounts churn more here (1/2 against 1/3), so converting loses money.
    assert row["scenario"] == "half"
    assert figures(row, "scenario") == pytest.approx([1.5, 6, -0.25, -60.01 / 12, -60.01, -66.01, -60.01 / 6])


def test_survival_of_four_accounts(spark):
    rows = [("A", 1, 1), ("A", 2, 0), ("A", 3, 1), ("A", 3, None), ("A", 99, 1), ("A", None, 0)]
    found = contract_survival(spark.createDataFrame(rows, "Contract string, tenure int, Churn_Binary int")).orderBy("month").collect()
    assert [(r["month"], r["at_risk"], r["churned"], r["hazard"], r["survival"], r["expected_months"]) for r in found] == [
        (0, 4, 0, 0.0, 1.0, 0.0), (1, 4, 1, 0.25, 0.75, 1.0), (2, 3, 0, 0.0, 0.75, 1.75), (3, 2, 1, 0.5, 0.375, 2.5),
    ]


def test_life_of_one_signup_month(spark):
    # Both signed up in April: one left after a month, the other was still there in July.
    rows = [(dt.datetime(2024, 5, 10), 1, 1), (dt.datetime(2024, 7, 2), 3, 0), (dt.datetime(2024, 7, 2), None, 1)]
    found = signup_cohort_retention(spark.createDataFrame(rows, "extracted_at timestamp, tenure int, Churn_Binary int"))
    april = found.filter("signup_month is not null").orderBy("months_since_signup").collect()
    assert {r["signup_month"] for r in april} == {dt.date(2024, 4, 1)}
    assert [tuple(r)[1:] for r in april] == [(0, 2, 2, 0, 0, 100.0), (1, 2, 2, 1, 1, 50.0), (2, 2, 1, 0, 1, 50.0), (3, 2, 1, 0, 1, 50.0)]
    assert [tuple(r) for r in found.filter("signup_month is null").collect()] == [(None, None, 1, 0, 1, 1, 0.0)]
