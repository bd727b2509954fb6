"""Declared checks on made-up tables: measures, refusals and blocked publication."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from retentia.operators.checks import duplicates, rows, total, write_checked

ROWS = [("a", 1, Decimal("0.10")), ("a", None, Decimal("0.20")), ("b", 3, None), (None, 3, Decimal("5.00")), (None, -4, None)]
DECLARED = [
    rows("all"),
    rows("positive", "n > 0", 3),
    rows("negative", "n < 0", 0),
    duplicates("repeated", "name", 1),
    duplicates("repeated_n", "n", 0),
    total("sum_n", "n", 3),
    total("money", "paid", Decimal("5.3")),
]


def outcome(written):
    return {r["check"]: (None if r["observed"] is None else float(r["observed"]), r["status"]) for r in written.report.collect()}


@pytest.mark.parametrize("declared", [[rows("n"), total("n", "id")], [total("n", "missing")], [rows("n", "missing > 0")]])
def test_unusable_lists_are_refused_before_writing(spark, scratch, declared):
    with pytest.raises(ValueError):
        write_checked(spark.range(3), scratch + "/table", declared)
    assert not os.path.exists(scratch + "/table")


def test_an_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "name string, n int, paid decimal(10,2)")
    assert set(outcome(write_checked(empty, scratch, DECLARED, must_pass=False)).values()) <= {(0, "INFO"), (0, "PASS"), (0, "FAIL")}
