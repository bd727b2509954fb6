"""Account analytics stay on the JVM path, and depend on no optional part."""

from __future__ import annotations

import pathlib
import re

LIBRARY = pathlib.Path(__file__).resolve().parent.parent / "retentia"
# Driver-side reads of bounded things: quality reports, listing files.
COLLECT_ALLOWED = {"operators/quality.py", "plans/data_tables.py"}


# Corpus operators are an optional part with rules of its own.
OPTIONAL = LIBRARY / "llm"


def library_files():
    return [p for p in LIBRARY.rglob("*.py") if OPTIONAL not in p.parents]


def test_nothing_imports_the_optional_part():
    for path in library_files():
        assert "retentia.llm" not in path.read_text(), path


def test_no_python_udfs_or_pandas_round_trips():
    for path in library_files():
        text = path.read_text()
        assert not re.search(r"\budf\(|pandas_udf|toPandas\(|\.rdd\b", text), path


def test_collect_only_where_bounded():
    for path in library_files():
        rel = path.relative_to(LIBRARY).as_posix()
        if ".collect()" in path.read_text():
            assert rel in COLLECT_ALLOWED, rel


def test_library_does_not_import_the_entry_or_check_modules():
    for path in library_files():
        text = path.read_text()
        assert not re.search(r"__spark_entry__|^\s*(from|import)\s+_checks\b", text, re.M), path
