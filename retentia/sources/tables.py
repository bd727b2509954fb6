"""Readers for the account tables.

Every reader declares its schema instead of inferring it, projects only the
columns it is asked for (Parquet column pruning) and leaves filters to
Catalyst, which pushes them into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retentia.schema import FEED_LINE_SCHEMA, RAW_SCHEMA


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir.rstrip("/"), f"{name}.parquet")


def read_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw account export rows: 21 text columns plus extraction and load times."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(source_dir, "account_extract"))


def read_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Physical lines of the delivered partner CSV files."""
    return spark.read.schema(FEED_LINE_SCHEMA).parquet(table_path(source_dir, "account_feed_lines"))


def read_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention campaign scenarios (a handful of fixed rows)."""
    return spark.read.parquet(table_path(source_dir, "retention_scenarios"))


def read_value_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly bill value tiers (a handful of fixed rows)."""
    return spark.read.parquet(table_path(source_dir, "value_tiers"))
