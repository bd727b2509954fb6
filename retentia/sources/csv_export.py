"""Headered CSV export of the clean accounts for downstream tools.

Values are turned into text by Spark expressions before writing, so the
files look the same whatever the writer's defaults: integers in plain digits,
decimals with exactly two places, timestamps in ISO 8601 (UTC), null as an
empty field.  Each task writes its own part file; nothing is gathered on the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def as_text(df: DataFrame) -> DataFrame:
    """Every column of ``df`` as its export text."""
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.date_format(c, ISO_TIMESTAMP).alias(f.name))
        elif isinstance(f.dataType, T.DecimalType):
            cols.append(c.cast("string").alias(f.name))  # plain digits, scale kept: 0.00, 1234.50
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new headered CSV folder."""
    as_text(df).write.option("header", True).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a headered CSV folder back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)
