"""Segments of accounts: what every grouping promises, and odd tables."""

from __future__ import annotations

import numpy as np

from retentia.operators import clusters
from retentia.operators.clusters import FEATURES, assign_segments, find_segments
from retentia.schema import ALL_ADDONS


def made_up(spark, rows):
    table = spark.createDataFrame(rows, "customerID string, tenure int, MonthlyCharges double, TotalCharges double, Churn_Binary int")
    return table.selectExpr("*", *[f"'No' {c}" for c in ALL_ADDONS])


def test_few_equal_or_no_accounts(spark):
    for count in (0, 1, 3, 5, 8):
        rows = [(f"{i}{twin}", i * i, 10.0 * i, None if i == 2 else 100.0, 0) for i in range(count) for twin in "ab"]
        accounts = made_up(spark, rows)
        found = assign_segments(accounts, find_segments(accounts)).select("customerID", "segment").collect()
        segments = {r["customerID"]: r["segment"] for r in found}
        assert len(segments) == 2 * count and len(set(segments.values())) == min(count, 5)
        assert all(segments[f"{i}a"] == segments[f"{i}b"] for i in range(count))


def test_many_points_are_searched_by_cells(spark, monkeypatch):
    random = np.random.default_rng(1)
    rows = [(str(i), int(t), float(b), float(t * b), 0) for i, (t, b) in enumerate(zip(random.integers(0, 73, 6000), random.uniform(18, 120, 6000)))]
    accounts = made_up(spark, rows)
    searched = []
    fit = clusters._fit_centres
    monkeypatch.setattr(clusters, "_fit_centres", lambda points, *more: searched.append(points.count()) or fit(points, *more))
    monkeypatch.setattr(clusters, "FEW_POINTS", 1000)
    monkeypatch.setattr(clusters, "MIN_CELLS", 100)
    found = {r["customerID"]: r["segment"] for r in assign_segments(accounts, find_segments(accounts)).collect()}
    assert searched[0] < 1500  # however many accounts differ
    values = np.array([row[1:4] for row in rows])
    points, segment = (values - values.mean(0)) / values.std(0), np.array([found[row[0]] for row in rows])
    distances = ((points[:, None] - np.array([points[segment == s].mean(0) for s in range(1, 6)])) ** 2).sum(2)
    assert (distances[np.arange(len(points)), segment - 1] <= distances.min(1) + 1e-9).mean() >= 0.99
