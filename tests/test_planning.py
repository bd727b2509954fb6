"""Forecast, budget list, offers and period counts against values worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from retentia.functions.scoring import risk_score
from retentia.operators.forecast import churn_chances, churn_forecast, monthly_moves
from retentia.operators.offers import best_retention_offer
from retentia.operators.clean import clean_accounts
from retentia.operators.periods import distinct_by_period, month_summaries
from retentia.plans import data_tables, report_tables, reports
from retentia.schema import RAW_COLUMNS, RAW_SCHEMA
from retentia.sources.tables import read_extract, read_value_tiers

M2M, YEAR = "Month-to-month", "One year"


def exported(key, month, contract=M2M, churn="No", bill="10.00", late=0):
    row = dict.fromkeys(RAW_COLUMNS, "No") | {"customerID": key, "Contract": contract, "Churn": churn, "MonthlyCharges": bill, "tenure": "3"}
    when = dt.datetime(2024, month, 10)
    return (*(row[c] for c in RAW_COLUMNS), when, when + dt.timedelta(days=late))


def test_chances_follow_the_chain():
    active, gone = (False, M2M), (True, None)
    assert [round(p, 6) for c, _, p in churn_chances([(active, active, 90), (active, gone, 10)], 3)] == [0.1, 0.19, 0.271]
    # Half of the churned come back: 0.1, then 0.9 * 0.1 + 0.1 * 0.5.
    back = churn_chances([(active, active, 90), (active, gone, 10), (gone, active, 1), (gone, gone, 1)], 2)
    assert [round(p, 6) for _, _, p in back] == [0.1, 0.14]


def test_forecast_of_a_hand_made_history(spark):
    # January to May: a stays, b leaves in March, c moves to a year's contract in April, d joins in May without a contract.
    rows = [exported("a", 1), exported("a", 4, bill="30.00"), exported("b", 1), exported("b", 3, churn="Yes"), exported("c", 2), exported("c", 4, YEAR), exported("d", 5, "?", bill="x")]
    extract = spark.createDataFrame(rows + rows[:2], RAW_SCHEMA)
    moves = {((r["from"]["gone"], r["from"]["contract"]), (r["to"]["gone"], r["to"]["contract"])): r["n"] for r in monthly_moves(extract).collect()}
    active, gone, year = (False, M2M), (True, None), (False, YEAR)
    assert moves == {(active, active): 6, (active, gone): 1, (active, year): 1, (gone, gone): 2, (year, year): 1}
    found = {(r["Contract"], r["months_ahead"]): (r["active_accounts"], r["expected_churned"], r["expected_mrr_lost"]) for r in churn_forecast(extract, clean_accounts(extract), 2).collect()}
    assert found[M2M, 1] == (1, pytest.approx(1 / 8), pytest.approx(30 / 8))
    assert found[M2M, 2] == (1, pytest.approx(1 / 8 + 6 / 8 / 8), pytest.approx(30 * (1 / 8 + 6 / 64)))
    assert found[YEAR, 2] == (1, 0, 0) and found[None, 2] == (1, 0, None) and len(found) == 6


@pytest.mark.parametrize("budget", [None, Decimal("0"), Decimal("1234.56"), Decimal("100000000")])
def test_budget_list_equals_a_running_total(spark, medium_dir, budget):
    accounts, tiers = report_tables.accounts(spark, medium_dir), read_value_tiers(spark, medium_dir)
    rules = [(r["lower_bound"], r["tier"], r["cost_per_contact"]) for r in tiers.orderBy("tier_order").collect()]
    scored = accounts.filter("Churn_Binary = 0").select("customerID", "MonthlyCharges", risk_score().alias("score")).filter("score is not null").collect()
    rows = []
    for r in sorted(scored, key=lambda r: (-r["score"], -r["MonthlyCharges"], r["customerID"])):
        _, tier, cost = next(rule for rule in rules if rule[0] is None or r["MonthlyCharges"] >= rule[0])
        rows.append((len(rows) + 1, r["customerID"], r["score"], r["MonthlyCharges"], tier, cost, cost + (rows[-1][-1] if rows else 0)))
    limit = budget if budget is not None else rows[-1][-1] * Decimal("0.1")
    found = reports.budget_call_list(accounts, tiers, budget)
    assert sorted(map(tuple, found.collect())) == [r for r in rows if r[-1] <= limit]


def test_best_offer_equals_brute_force(spark):
    # Made-up accounts whose churn depends on what they have.
    choose = random.Random(6)
    values = {"Contract": [M2M, YEAR, None], "InternetService": ["Fiber optic", "DSL"], "OnlineSecurity": ["Yes", "No"], "TechSupport": ["Yes", "No"], "PaymentMethod": ["Electronic check", "Mailed check", "Credit card (automatic)", None]}
    rows = []
    for i in range(4000):
        row = {c: choose.choice(v) for c, v in values.items()}
        risk = 0.2 + 0.3 * (row["Contract"] == M2M) + 0.2 * (row["TechSupport"] == "No") + 0.2 * (row["PaymentMethod"] == "Electronic check")
        rows.append({"customerID": f"{i:04}", **row, "MonthlyCharges": choose.choice([None, Decimal("0.00"), Decimal("20.50"), Decimal("99.90")]), "Churn_Binary": None if i % 50 == 0 else int(choose.random() < risk)})
    schema = "customerID string, " + ", ".join(f"{c} string" for c in values) + ", MonthlyCharges decimal(10,2), Churn_Binary int"

    def peers(row):
        payment = "automatic" if "automatic" in (row["PaymentMethod"] or "") else row["PaymentMethod"]
        return {"Contract": row["Contract"], "InternetService": row["InternetService"], "OnlineSecurity": row["OnlineSecurity"], "TechSupport": row["TechSupport"], "payment": payment}

    groups = defaultdict(list)
    for row in rows:
        groups[tuple(peers(row).values())].append(row["Churn_Binary"] == 1)
    rates = {key: sum(gone) / len(gone) for key, gone in groups.items()}
    expected = {}
    for row in (r for r in rows if r["Churn_Binary"] == 0):
        own = peers(row)
        rate, best = rates[tuple(own.values())], ("None", rates[tuple(own.values())], 0.0)
        for name, fits, changes in (
            ("Annual contract", own["Contract"] == M2M, {"Contract": YEAR}),
            ("Security and support", own["InternetService"] == "Fiber optic", {"OnlineSecurity": "Yes", "TechSupport": "Yes"}),
            ("Automatic payment", own["payment"] == "Electronic check", {"payment": "automatic"}),
        ):
            target = tuple((own | changes).values())
            saving = 12 * float(row["MonthlyCharges"] or 0) * (rate - rates.get(target, 1))
            if fits and len(groups[target]) >= 30 and saving > best[2]:
                best = (name, rates[target], saving)
        expected[row["customerID"]] = (rate, *best)
    found = best_retention_offer(spark.createDataFrame([tuple(r.values()) for r in rows], schema)).collect()
    assert len({offer for _, offer, *_ in expected.values()}) == 4
    assert {r["customerID"]: (r["current_rate"], r["offer"], r["offer_rate"], r["saving"]) for r in found} == expected


def test_period_counts_within_their_error_and_kept_up_to_date(spark, medium_dir, scratch):
    extract = read_extract(spark, medium_dir)
    seen, rows = defaultdict(set), defaultdict(int)
    for key, when in extract.select("customerID", "extracted_at").collect():
        seen[when.date().replace(day=1)].add(key.strip())
        rows[when.date().replace(day=1)] += 1
    months = sorted(seen)

    def check(found):
        found = {(r["from_month"], r["to_month"]): r for r in found.collect()}
        assert sorted(found) == [(a, b) for a in months for b in months if a <= b]
        for (start, end), r in found.items():
            inside = [m for m in months if start <= m <= end]
            exact = len(set().union(*[seen[m] for m in inside]))
            assert r["rows"] == sum(rows[m] for m in inside) and abs(r["distinct_accounts"] - exact) <= 0.02 * exact

    check(data_tables.distinct_accounts_by_period(spark, medium_dir, scratch))
    # Nothing new: answered from what was kept.  Summaries made at different times add up.
    check(data_tables.distinct_accounts_by_period(spark, medium_dir, scratch))
    assert len(os.listdir(scratch)) == 1
    parts = [month_summaries(extract.filter(condition)) for condition in ("day(loaded_at) < 12", "day(loaded_at) >= 12")]
    check(distinct_by_period(parts[0].unionByName(parts[1])))
