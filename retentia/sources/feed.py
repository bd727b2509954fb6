"""Parse delivered partner CSV files, stored one physical line per row.

The lines are rows of (file_name, line_no, line, received_at), from a table or
from a folder of files, so parsing is a projection over lines: no file is ever read whole by one task, and a
file's lines may be spread over any number of partitions.  Fields are
cut with one built-in regular-expression extraction per line (JVM side, no
Python), which keeps commas inside double-quoted fields together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming.readwriter import DataStreamReader

from retentia.schema import RAW_COLUMNS

HEADER_LINE = ",".join(RAW_COLUMNS)
BYTE_ORDER_MARK = "\ufeff"

# One field with the comma before it: a double-quoted run (to its closing quote,
# or to the end of a cut line) or anything up to the next comma.  The first field
# gets a comma too, so that an empty one is a match like any other.
FIELD_PATTERN = r',("[^"]*(?:"|\z)|[^,]*)'


def _text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Lines of a folder's files with where they stand; only a line feed ends a line."""
    return reader.option("lineSep", "\n").text(folder).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def number_lines(text: DataFrame) -> DataFrame:
    """Lines of whole files with their numbers, from 1.

    Large files are read in blocks by many tasks: a line's number is its place in
    its block plus the lines of the blocks before it.
    """
    text = text.withColumn("place", F.monotonically_increasing_id())
    blocks = text.groupBy("path", "block").agg(F.count("*").alias("lines"), F.min("place").alias("first"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    line_no = (F.col("before") + F.col("place") - F.col("first") + 1).cast("int")
    return text.join(blocks, ["path", "block"]).select("file_name", line_no.alias("line_no"), "line", "received_at")


def refuse_hidden_files(spark: SparkSession, folder: str) -> None:
    """Raise ValueError if Spark's readers would skip a file of the folder because of its name."""
    hidden = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "[_.]*")
    found = hidden.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hidden)
    names = [status.getPath().getName() for status in found or [] if status.isFile()]
    skipped = [name for name in names if name != "_SUCCESS" and not name.endswith(".crc")]
    if skipped:
        raise ValueError(f"files whose names start with _ or . can't be read: {', '.join(sorted(skipped))}")


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a folder of delivered CSV files, ready for parsing or quarantine.

    Returns file_name, line_no (from 1), line and received_at (the file's
    modification time).  Raises ValueError if a file would be left out.
    """
    refuse_hidden_files(spark, folder)
    return number_lines(_text(spark.read, folder))


def stream_csv_text(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """The same files as a stream, whole files at a time, ready for :func:`number_lines` in each batch.

    Files whose names start with ``_`` or ``.`` are taken as still being delivered.
    """
    return _text(spark.readStream.option("maxFilesPerTrigger", files_per_batch), folder)


def prepared_line() -> Column:
    """The line without one trailing carriage return and a leading byte order mark."""
    no_cr = F.regexp_replace(F.col("line"), r"\r\z", "")
    return F.regexp_replace(no_cr, "^" + BYTE_ORDER_MARK, "")


def split_lines(feed_lines: DataFrame) -> DataFrame:
    """Prepared, non-empty, non-header lines with their fields and field count."""
    prepared = feed_lines.select("file_name", "line_no", "received_at", "line", prepared_line().alias("_text"))
    content = prepared.filter((F.col("_text") != "") & (F.col("_text") != HEADER_LINE))
    fields = F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(FIELD_PATTERN), 1)
    return content.select("file_name", "line_no", "received_at", "line", fields.alias("_fields")).withColumn(
        "field_count", F.size("_fields")
    )


def unquoted(c: Column) -> Column:
    # DOTALL and \z: a quoted value may itself end in a carriage return.
    return F.regexp_replace(c, r'(?s)^"(.*)"\z', "$1")


def ingest_feed_files(feed_lines: DataFrame) -> DataFrame:
    """Raw account rows (all text, unchanged) from lines with exactly 21 fields."""
    split = split_lines(feed_lines).filter(F.col("field_count") == len(RAW_COLUMNS))
    return split.select(
        "file_name",
        "line_no",
        "received_at",
        *[unquoted(F.get(F.col("_fields"), i)).alias(c) for i, c in enumerate(RAW_COLUMNS)],
    )


def feed_quarantine(feed_lines: DataFrame) -> DataFrame:
    """Lines that cannot be read as account rows, with their field count, for repair."""
    split = split_lines(feed_lines).filter(F.col("field_count") != len(RAW_COLUMNS))
    return split.select("file_name", "line_no", "line", F.col("field_count").cast("int").alias("field_count"))
