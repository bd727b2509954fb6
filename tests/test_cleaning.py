"""Cleaning rules on small hand-made extract rows, odd spellings included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from retentia.operators.clean import clean_accounts, compact, expand, standardize
from retentia.schema import CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def raw_row(key, extracted, loaded=None, **overrides):
    """A tidy account export with selected cells overridden (values made up for the test)."""
    base = {
        "customerID": key,
        "gender": "Female",
        "SeniorCitizen": "0",
        "Partner": "Yes",
        "Dependents": "No",
        "tenure": "5",
        "PhoneService": "Yes",
        "MultipleLines": "No",
        "InternetService": "DSL",
        "OnlineSecurity": "No",
        "OnlineBackup": "Yes",
        "DeviceProtection": "No",
        "TechSupport": "No",
        "StreamingTV": "No",
        "StreamingMovies": "No",
        "Contract": "Month-to-month",
        "PaperlessBilling": "Yes",
        "PaymentMethod": "Electronic check",
        "MonthlyCharges": "50.00",
        "TotalCharges": "250.00",
        "Churn": "No",
    }
    base.update(overrides)
    return tuple(base[c] for c in RAW_COLUMNS) + (extracted, loaded or extracted + dt.timedelta(hours=1))


def clean_by_key(spark, rows):
    out = clean_accounts(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    return {r["customerID"]: r for r in out}


def test_clean_schema_and_types(spark):
    df = clean_accounts(spark.createDataFrame([raw_row("0001-AAAAA", T0)], RAW_SCHEMA))
    assert [f.name for f in df.schema.fields] == [f.name for f in CLEAN_SCHEMA.fields]
    assert [f.dataType for f in df.schema.fields] == [f.dataType for f in CLEAN_SCHEMA.fields]


def test_latest_state_wins_and_key_is_trimmed(spark):
    rows = [
        raw_row("0001-AAAAA", T0, tenure="1"),
        raw_row(" 0001-AAAAA ", T0 + dt.timedelta(days=30), tenure="2"),
        raw_row("0001-AAAAA", T0 + dt.timedelta(days=30), loaded=T0 + dt.timedelta(days=40), tenure="3"),
        raw_row("0001-AAAAA", T0 + dt.timedelta(days=10), loaded=T0 + dt.timedelta(days=90), tenure="4"),
    ]
    out = clean_by_key(spark, rows)
    assert list(out) == ["0001-AAAAA"]
    assert out["0001-AAAAA"]["tenure"] == 3
    assert out["0001-AAAAA"]["extracted_at"] == T0 + dt.timedelta(days=30)


def test_hot_key_with_many_copies(spark):
    rows = [raw_row("0000-HOUSE", T0 + dt.timedelta(minutes=i), tenure=str(i % 70)) for i in range(3000)]
    rows += [raw_row("0000-HOUSE", T0 + dt.timedelta(minutes=2999), tenure=str(2999 % 70))] * 5  # exact copies of the last state
    rows += [raw_row(f"1{i:03d}-BBBBB", T0) for i in range(50)]
    out = clean_by_key(spark, rows)
    assert len(out) == 51
    assert out["0000-HOUSE"]["tenure"] == 2999 % 70


def test_labels_matched_ignoring_case_and_blanks(spark):
    rows = [
        raw_row("a", T0, Contract="month-to-month", InternetService="Fiber Optic", Churn="Yes\r", gender=" male "),
        raw_row("b", T0, Contract="Month to month", Churn="Maybe", gender=None, PaymentMethod="mailed CHECK"),
        raw_row("c", T0, SeniorCitizen="1", Partner="yes"),
        raw_row("d", T0, SeniorCitizen="No", Partner=""),
        raw_row("e", T0, SeniorCitizen="Yes", Churn=" no"),
    ]
    out = clean_by_key(spark, rows)
    assert (out["a"]["Contract"], out["a"]["InternetService"], out["a"]["Churn"], out["a"]["gender"]) == (
        "Month-to-month",
        "Fiber optic",
        "Yes",
        "Male",
    )
    assert out["a"]["Churn_Binary"] == 1
    assert out["b"]["Contract"] is None and out["b"]["Churn"] is None and out["b"]["Churn_Binary"] is None
    assert out["b"]["gender"] is None and out["b"]["PaymentMethod"] == "Mailed check"
    assert (out["c"]["SeniorCitizen"], out["c"]["Partner"]) == ("Yes", "Yes")
    assert (out["d"]["SeniorCitizen"], out["d"]["Partner"]) == ("No", None)
    assert (out["e"]["SeniorCitizen"], out["e"]["Churn_Binary"]) == ("Yes", 0)


def test_numbers_and_bands(spark):
    rows = [
        raw_row("t1", T0, tenure="12.0", MonthlyCharges="$74.60", TotalCharges=" "),
        raw_row("t2", T0, tenure=" 7", MonthlyCharges="", TotalCharges="n/a"),
        raw_row("t3", T0, tenure="99", TotalCharges="1,394.38"),
        raw_row("t4", T0, tenure="-1", MonthlyCharges=" 18.25 "),
        raw_row("t5", T0, tenure="", TotalCharges=None),
        raw_row("t6", T0, tenure="12.5"),
        raw_row("t7", T0, tenure="13"),
        raw_row("t8", T0, tenure="72"),
        raw_row("t9", T0, tenure="0"),
    ]
    out = clean_by_key(spark, rows)
    assert (out["t1"]["tenure"], out["t1"]["tenure_band"]) == (12, "0-12 months")
    assert out["t1"]["MonthlyCharges"] is None and out["t1"]["TotalCharges"] == Decimal("0.00")
    assert (out["t2"]["tenure"], out["t2"]["MonthlyCharges"], out["t2"]["TotalCharges"]) == (7, None, None)
    assert (out["t3"]["tenure"], out["t3"]["tenure_band"], out["t3"]["TotalCharges"]) == (99, "Unknown", None)
    assert (out["t4"]["tenure"], out["t4"]["tenure_band"], out["t4"]["MonthlyCharges"]) == (-1, "Unknown", Decimal("18.25"))
    assert (out["t5"]["tenure"], out["t5"]["tenure_band"], out["t5"]["TotalCharges"]) == (None, "Unknown", None)
    assert out["t6"]["tenure"] is None
    assert out["t7"]["tenure_band"] == "13-24 months"
    assert out["t8"]["tenure_band"] == "49-72 months"
    assert out["t9"]["tenure_band"] == "0-12 months"


def test_empty_extract_gives_empty_table(spark):
    assert clean_accounts(spark.createDataFrame([], RAW_SCHEMA)).count() == 0


def test_rows_are_cleaned_and_packed_before_they_are_sorted(spark):
    rows = [
        raw_row("a", T0, Contract="month-to-month", InternetService="Fiber Optic", Churn="Yes\r", gender=" male ", tenure="12.0"),
        raw_row("b ", T0, Contract="Month to month", gender=None, PaymentMethod="mailed CHECK", TotalCharges=" ", SeniorCitizen="1"),
        raw_row("c", T0, StreamingMovies="No internet service", MonthlyCharges="$1", SeniorCitizen="yes", Churn="maybe", tenure="-1"),
    ]
    extract = spark.createDataFrame(rows, RAW_SCHEMA)
    assert expand(compact(extract)).collect() == standardize(extract).collect()
    plan = clean_accounts(extract, whole=True)._jdf.queryExecution().executedPlan().toString()
    before_sort = plan[plan.rindex("Sort [") :]
    assert "gender" not in plan[: plan.rindex("Sort [")].split("SortAggregate", 1)[1] and "gender" in before_sort
