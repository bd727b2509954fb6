"""Every query with a reference statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from compare import diff, duck_rows
from retentia.plans import data_tables, report_tables
from retentia.plans.reference_sql import all_reference_sql

STATEMENTS = all_reference_sql()


def query_function(name):
    fn = vars(data_tables).get(name)
    if fn is not None and getattr(fn, "__module__", "") == data_tables.__name__:
        return fn
    return getattr(report_tables, name)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference(spark, request, folder, name):
    source_dir = request.getfixturevalue(folder)
    df = query_function(name)(spark, source_dir)
    cols, rows = duck_rows(STATEMENTS[name], source_dir)
    problem = diff(df.columns, [tuple(r) for r in df.collect()], cols, rows)
    assert problem is None, problem
