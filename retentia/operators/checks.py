"""Checks that a caller declares for a table, made on the rows just written.

Counts and totals are compiled into one aggregate over the new release, which reads
only the columns that the checks name.  Readers see the release once its checks
allow it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.schema import MONEY_SUM
from retentia.sources import releases

INFO, PASS, FAIL = "INFO", "PASS", "FAIL"
REPORT_SCHEMA = "check string, observed decimal(20,2), expected decimal(20,2), status string"


@dataclass(frozen=True)
class Check:
    """One number to measure and, unless ``expected`` is None, to compare.

    Made by :func:`rows`, :func:`duplicates` or :func:`total`.
    """

    name: str
    measure: str
    of: str
    expected: int | Decimal | None = None

    def observed(self) -> Column:
        found = {
            "rows": lambda: F.count_if(F.expr(self.of)),
            "duplicates": lambda: F.count(self.of) - F.count_distinct(self.of),
            "total": lambda: F.sum(self.of),
        }[self.measure]()
        return F.coalesce(found, F.lit(0)).cast(MONEY_SUM).alias(self.name)


def rows(name: str, condition: str = "true", expected: int | None = None) -> Check:
    """Rows that meet an SQL condition; one that is null isn't met."""
    return Check(name, "rows", condition, expected)


def duplicates(name: str, column: str, expected: int | None = None) -> Check:
    """Non-null values of a column beyond the distinct ones."""
    return Check(name, "duplicates", column, expected)


def total(name: str, column: str, expected: int | Decimal | None = None) -> Check:
    """Exact sum of a column's non-null values, 0 if there are none."""
    return Check(name, "total", column, expected)


@dataclass(frozen=True)
class CheckedWrite:
    """What :func:`write_checked` found: ``report`` has a row for each check, ``path`` is the new release."""

    path: str
    report: DataFrame
    passed: bool
    published: bool


def refuse_unusable(df: DataFrame, checks: Sequence[Check]) -> None:
    repeated = [name for name, n in Counter(check.name for check in checks).items() if n > 1]
    if repeated:
        raise ValueError(f"checks with the same name: {', '.join(repeated)}")
    for check in checks:
        try:
            df.select(F.expr(check.of) if check.measure == "rows" else F.col(check.of))
        except AnalysisException as error:
            raise ValueError(f"check {check.name} can't be measured on this table: {error}") from error


def write_checked(df: DataFrame, root: str, checks: Sequence[Check], must_pass: bool = True) -> CheckedWrite:
    """Write ``df`` as a release of the table under ``root`` and check the rows written.

    With ``must_pass`` a failed check leaves readers with the earlier release.
    Raises ValueError before anything is written if names repeat or a check
    doesn't fit the table.
    """
    refuse_unusable(df, checks)
    spark = df.sparkSession
    release = releases.write_release(df, root)
    written = spark.read.schema(df.schema).parquet(release)
    # Repeated values are counted apart: next to a distinct count, the others would be shuffled for every value.
    counted = [check.observed() for check in checks if check.measure != "duplicates"]
    found = written.agg(*counted).first().asDict() if counted else {}
    for check in checks:
        if check.measure == "duplicates":
            found |= written.agg(check.observed()).first().asDict()

    report = []
    for check in checks:
        observed, expected = found[check.name], None if check.expected is None else Decimal(check.expected)
        report.append((check.name, observed, expected, INFO if expected is None else PASS if observed == expected else FAIL))
    passed = all(status != FAIL for *_, status in report)
    if passed or not must_pass:
        releases.mark_release(spark, release)
    return CheckedWrite(release, spark.createDataFrame(report, REPORT_SCHEMA), passed, passed or not must_pass)
