"""Account histories, revenue movements and gated releases on made-up exports."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from retentia.plans import data_tables
from retentia.schema import CLEAN_COLUMNS, RAW_COLUMNS, RAW_SCHEMA


def exports(spark, *rows):
    """Rows of (account, day, bill, churn); a row given later was loaded later."""
    cells = []
    for i, (key, day, bill, churn) in enumerate(rows):
        when = dt.datetime.fromisoformat(day)
        made_up = {**dict.fromkeys(RAW_COLUMNS, "No"), "customerID": key, "tenure": str(i), "MonthlyCharges": bill, "TotalCharges": "1", "Churn": churn}
        cells.append((*made_up.values(), when, when + dt.timedelta(minutes=i)))
    return spark.createDataFrame(cells, RAW_SCHEMA)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_current_periods_are_the_clean_accounts(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    current = data_tables.account_history(spark, source_dir).filter("valid_to is null").select(*CLEAN_COLUMNS)
    clean = data_tables.clean_accounts(spark, source_dir)
    assert current.exceptAll(clean).count() == 0 and clean.exceptAll(current).count() == 0
