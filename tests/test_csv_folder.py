"""Lines of delivered files keep their numbers however the files are cut into blocks."""

from __future__ import annotations

import os
import pathlib
from decimal import Decimal

import pytest

from retentia.schema import FEED_LINE_SCHEMA, RAW_COLUMNS
from retentia.sources.feed import feed_quarantine, ingest_feed_files, read_csv_lines
from retentia.sources.feed_headers import MISSING_COLUMN, OTHER_LENGTH, header_quarantine, ingest_by_header
from retentia.sources.typed_feed import with_types


def test_line_numbers_across_blocks_and_files(spark, scratch):
    # Made-up lines: their number is their text.
    wanted = {}
    for name, count in (("a b.csv", 3000), ("c.csv", 1), ("empty.csv", 0), ("d.csv", 700)):
        lines = [f"{name}:{i}" + "\r" * (i % 2) for i in range(1, count + 1)]
        pathlib.Path(scratch, name).write_bytes("".join(x + "\n" for x in lines).encode())
        wanted |= {(name, i): x for i, x in enumerate(lines, 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_csv_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(wanted) and {(r["file_name"], r["line_no"]): r["line"] for r in rows} == wanted


def test_a_folder_of_files_is_parsed_like_stored_lines(spark, scratch):
    good = "," + ",".join(f"v{i}" for i in range(1, 21))  # an empty first field
    pathlib.Path(scratch, "f.csv").write_text("\n".join([",".join(RAW_COLUMNS), "", good, "cut,off", good]) + "\n")
    lines = read_csv_lines(spark, scratch)
    rows = ingest_feed_files(lines).orderBy("line_no").collect()
    assert [(r["file_name"], r["line_no"], r["customerID"], r["Churn"]) for r in rows] == [("f.csv", 3, "", "v20"), ("f.csv", 5, "", "v20")]
    assert rows[0]["received_at"].timestamp() > os.path.getmtime(scratch) - 60
    assert [(r["line_no"], r["field_count"]) for r in feed_quarantine(lines).collect()] == [(4, 2)]


def test_hidden_files_are_refused(spark, scratch):
    pathlib.Path(scratch, "a.csv").write_text("x\n")
    pathlib.Path(scratch, "_b.csv").write_text("x\n")
    with pytest.raises(ValueError, match="_b.csv"):
        read_csv_lines(spark, scratch)


def test_files_are_read_by_their_headers(spark):
    names = [RAW_COLUMNS[20], "note", *RAW_COLUMNS[:20]]
    good = ['"left, gone"', "n", *[f"v{i}" for i in range(20)]]
    lines = {
        "moved.csv": ["﻿" + ",".join(names) + "\r", ",".join(good) + "\r", "", ",".join(names), ",".join(good[:9]), ",".join([*good, "more"])],
        "short.csv": [",".join(RAW_COLUMNS[:20]), ",".join(good[2:])],
        "plain.csv": [",".join(f'"{c}"' for c in RAW_COLUMNS), ",".join(f"p{i}" for i in range(21))],
    }
    rows = [(0, name, i, line, None) for name, text in lines.items() for i, line in enumerate(text, 1)]
    table = spark.createDataFrame(rows, FEED_LINE_SCHEMA)
    found = {(r["file_name"], r["line_no"]): list(r)[3:] for r in ingest_by_header(table).collect()}
    assert found == {("moved.csv", 2): [*good[2:], "left, gone"], ("plain.csv", 2): [f"p{i}" for i in range(21)]}
    bad = {(r["file_name"], r["line_no"]): r["problem"] for r in header_quarantine(table).collect()}
    assert bad == {("moved.csv", 5): OTHER_LENGTH, ("moved.csv", 6): OTHER_LENGTH, ("short.csv", 2): MISSING_COLUMN}


def test_cells_that_do_not_fit_their_type_are_named(spark):
    texts = ["12", " 12.0\r", "12.5", "+7", "-1", "", " ", "abc", "1,000", "$5", "99999999999", "0.005", "2.345", "1e3", None, "12.00000000000000000001"]
    table = spark.createDataFrame([(t, t, t, "x ") for t in texts], "n string, paid string, since string, other string")
    found = with_types(table, {"paid": "decimal(10,2)", "n": "int", "since": "date"}).collect()
    whole = {"12": 12, " 12.0\r": 12, "+7": 7, "-1": -1}
    paid = {"12": "12", " 12.0\r": "12", "12.5": "12.5", "+7": "7", "-1": "-1", "0.005": "0.01", "2.345": "2.35", "12.00000000000000000001": "12"}
    for text, row in zip(texts, found):
        bad = [c for c, values in (("n", whole), ("paid", paid)) if (text or "").strip() and text not in values]
        assert (row["n"], row["paid"]) == (whole.get(text), Decimal(paid[text]) if text in paid else None), text
        assert [c for c in row["unreadable"] if c != "since"] == bad and row["other"] == "x ", text
    assert with_types(table, {}).first()["unreadable"] == []
    with pytest.raises(ValueError):
        with_types(table, {"missing": "int"})
