"""Read delivered files by their own headers, whatever the order of their columns.

Each file's first line says where its columns are.  That becomes one small row per
file, which is joined to the file's lines, so lines of one file may lie in any
number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.schema import RAW_COLUMNS
from retentia.sources.feed import FIELD_PATTERN, prepared_line, unquoted

MISSING_COLUMN, OTHER_LENGTH = "header lacks a column", "line doesn't fit its header"


def _fields(text: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def _matched(feed_lines: DataFrame) -> DataFrame:
    """Content lines with their fields, the places of the known columns and what is wrong, if anything."""
    lines = feed_lines.select("file_name", "line_no", "received_at", "line", prepared_line().alias("text"))
    headers = lines.groupBy("file_name").agg(F.min_by("text", "line_no").alias("header"))
    names = F.transform(_fields(F.col("header")), unquoted)
    headers = headers.select("file_name", "header", F.size(names).alias("width"), F.array(*[F.array_position(names, F.lit(c)).cast("int") for c in RAW_COLUMNS]).alias("places"))
    content = lines.join(headers, "file_name").filter((F.col("text") != "") & (F.col("text") != F.col("header")))
    content = content.withColumn("fields", _fields(F.col("text")))
    problem = F.when(F.array_contains("places", 0), MISSING_COLUMN).when(F.size("fields") != F.col("width"), OTHER_LENGTH)
    return content.withColumn("problem", problem)


def ingest_by_header(feed_lines: DataFrame) -> DataFrame:
    """Raw account rows (all text, unchanged) of files whose first line names the 21 columns.

    Needs file_name, line_no, line and received_at.  Columns may stand in any order,
    and others among them are ignored; of columns with the same name the first counts.
    """
    rows = _matched(feed_lines).filter("problem is null")
    values = [unquoted(F.get("fields", F.col("places")[i] - 1)).alias(c) for i, c in enumerate(RAW_COLUMNS)]
    return rows.select("file_name", "line_no", "received_at", *values)


def header_quarantine(feed_lines: DataFrame) -> DataFrame:
    """Lines that :func:`ingest_by_header` can't read, as delivered, and why.

    A file whose header lacks a column is here with all its content lines.
    """
    return _matched(feed_lines).filter("problem is not null").select("file_name", "line_no", "line", "problem")
