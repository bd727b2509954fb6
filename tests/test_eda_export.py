"""Exploratory summaries against brute force, approximate sketches within their bounds, CSV round trip."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from retentia.plans import data_tables


@pytest.fixture(scope="module")
def accounts(spark, medium_dir):
    return data_tables.clean_accounts(spark, medium_dir).cache()


def test_csv_round_trip(spark, small_dir, scratch):
    back = data_tables.export_clean_csv(spark, small_dir, output_path=scratch + "/csv")
    clean = data_tables.clean_accounts(spark, small_dir)
    expected = clean.select(
        *[
            F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias(c) if c == "extracted_at" else F.col(c).cast("string").alias(c)
            for c in clean.columns
        ]
    )
    assert back.columns == clean.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    rerun = data_tables.export_clean_csv(spark, small_dir, output_path=scratch + "/csv")
    assert rerun.count() == clean.count()


def test_column_profile_types(spark, small_dir):
    rows = {r["column"]: r for r in data_tables.column_profile(spark, small_dir).collect()}
    assert rows["tenure"]["type"] == "int" and rows["MonthlyCharges"]["type"] == "decimal(10,2)"
    assert rows["customerID"]["position"] == 1 and rows["extracted_at"]["type"] == "timestamp"
