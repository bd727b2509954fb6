"""Deliveries applied one by one give what a full run over the same rows gives."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from retentia.operators.clean import clean_accounts
from retentia.plans.reports import multi_segment_profile
from retentia.plans.scheduled_refresh import RefreshedAccounts, monthly_deliveries, scheduled_refresh
from retentia.schema import RAW_COLUMNS, RAW_SCHEMA
from retentia.sources.tables import read_extract

SUMS = ["dimension", "value", "n", "churned", "segment_mrr", "churned_mrr"]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def equals_full_run(table, delivered, delivery):
    full = clean_accounts(delivered)
    assert rows_of(table.accounts()) == rows_of(full)
    assert rows_of(table.profiles().filter(F.col("delivery") == delivery).select(*SUMS)) == rows_of(multi_segment_profile(full).select(*SUMS))


def test_each_delivery_equals_a_full_run(spark, odd_dir, scratch):
    extract = read_extract(spark, odd_dir)
    table = RefreshedAccounts(spark, scratch, parts=5)
    months = []
    for month, rows in monthly_deliveries(extract, None):
        months.append(month)
        assert table.apply(month, rows)
        if len(months) % 4 == 1:
            after = (dt.date.fromisoformat(month) + dt.timedelta(days=31)).replace(day=1)
            equals_full_run(table, extract.filter(F.col("loaded_at") < F.lit(after.isoformat()).cast("timestamp")), month)
    equals_full_run(table, extract, months[-1])
    assert not table.apply(months[0], extract) and table.deliveries() == months


def account(key, extracted, loaded, **values):
    row = dict.fromkeys(RAW_COLUMNS, "No") | {"customerID": key, "MonthlyCharges": "10.00", "tenure": "3"} | values
    return (*(row[c] for c in RAW_COLUMNS), dt.datetime(2024, 1, extracted), dt.datetime(2024, 1, loaded))


def test_later_runs_read_only_new_months(spark, small_dir, scratch):
    extract = read_extract(spark, small_dir)
    months = [month for month, _ in monthly_deliveries(extract, None)]
    assert [month for month, _ in monthly_deliveries(extract, months[2])] == months[3:]
    whole = scheduled_refresh(spark, small_dir, os.path.join(scratch, "table"))
    assert whole.columns == ["month", *SUMS]
    assert rows_of(whole) == rows_of(scheduled_refresh(spark, small_dir, os.path.join(scratch, "table")))


def test_accounts_that_a_delivery_leaves_alone_are_written_once(spark, scratch):
    table = RefreshedAccounts(spark, scratch, parts=1)
    table.apply("1", spark.createDataFrame([account("a", 1, 1), account("b", 1, 1, Contract="One year")], RAW_SCHEMA))
    table.apply("2", spark.createDataFrame([account("b", 2, 2, Contract="Two year")], RAW_SCHEMA))
    (path,) = [path for (kind, _), path in table.current().items() if kind == "part"]
    assert [tuple(r) for r in spark.read.parquet(path).selectExpr("customerID", "Contract", "before is null").orderBy("customerID").collect()] == [
        ("a", None, True),
        ("b", "Two year", False),
    ]
