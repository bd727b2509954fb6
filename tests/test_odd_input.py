"""Legal but unusual input: each case has one right answer worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from retentia.functions.text import parse_whole_number
from retentia.operators.quality import numeric_ranges, raw_quality_report
from retentia.operators.tiers import with_tier_cost, with_value_tier
from retentia.schema import RAW_COLUMNS, RAW_SCHEMA
from retentia.sources.feed import feed_quarantine, ingest_feed_files


@pytest.mark.parametrize("fields, good", [(20, False), (21, True), (22, False)])
def test_lines_with_an_empty_first_field(spark, fields, good):
    line = "," + ",".join(f"v{i}" for i in range(1, fields))
    lines = spark.createDataFrame([("f.csv", 2, line)], "file_name string, line_no int, line string").withColumn("received_at", F.current_timestamp())
    rows, bad = ingest_feed_files(lines).collect(), feed_quarantine(lines).collect()
    assert (len(rows), [r["field_count"] for r in bad]) == ((1, []) if good else (0, [fields]))
    if good:
        assert [rows[0][c] for c in RAW_COLUMNS] == ["", *(f"v{i}" for i in range(1, 21))]


def test_a_tenure_with_an_odd_line_end_is_null(spark):
    cells = spark.createDataFrame([("7\u0085",), ("7\u2028",), ("7",), ("12.0",)], "t string")
    assert [r[0] for r in cells.select(parse_whole_number("t")).collect()] == [None, None, 7, 12]


def extract(spark, **cells):
    when = datetime.datetime(2024, 1, 1, 1, tzinfo=datetime.timezone.utc)
    row = {**dict.fromkeys(RAW_COLUMNS, "x"), "extracted_at": when, "loaded_at": when, **cells}
    return spark.createDataFrame([tuple(row[f.name] for f in RAW_SCHEMA)], RAW_SCHEMA)


def test_counts_of_an_empty_extract_are_zero(spark):
    assert {r["observed"] for r in raw_quality_report(extract(spark).limit(0)).collect()} == {0}


def test_huge_plain_numbers_are_counted(spark):
    found = {r["column"]: r["parsed"] for r in numeric_ranges(extract(spark, MonthlyCharges="123456789012345")).collect()}
    assert found["MonthlyCharges"] == 1


def test_a_hundred_tiers(spark):
    tiers = spark.range(100).selectExpr(
        "cast(100 - id as int) tier_order", "if(id = 0, null, cast(id as decimal(10,2))) lower_bound", "concat('t', id) tier", "cast(id as decimal(10,2)) cost_per_contact"
    )
    bills = spark.createDataFrame([(None,), (0.5,), (1.0,), (98.9,), (500.0,)], "b double").select(F.col("b").cast("decimal(10,2)").alias("MonthlyCharges"))
    found = with_tier_cost(with_value_tier(bills, tiers), tiers).collect()
    assert [(r["value_tier"], int(r["cost_per_contact"])) for r in found] == [("t0", 0), ("t0", 0), ("t1", 1), ("t98", 98), ("t99", 99)]
