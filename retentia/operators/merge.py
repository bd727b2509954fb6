"""Upsert account states from feed files into the accounts table.

An account's state is chosen by a total order: latest extracted_at (a feed
row's extracted_at is its file's arrival time), then a feed state over an
extract state, then the later file name, then the larger line number (and,
among extract rows, the later load time).  Because "keep the greatest" is
associative and commutative, merging in any batch split gives the same
table as one merge over everything, and re-applying a file changes nothing.

The stored table keeps the ordering keys as hidden ``_``-prefixed columns so
a later upsert can compare new states with stored ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.operators.clean import compact, expand, latest_row, packed_labels
from retentia.schema import CLEAN_COLUMNS, KEY, NUMERIC_TEXT_COLUMNS

SOURCE_EXTRACT = "extract"
SOURCE_FEED = "feed"
ORDER_COLUMNS = ["extracted_at", "_source_rank", "_file_name", "_line_no", "_loaded_at"]
HIDDEN_COLUMNS = ["_source_rank", "_file_name", "_line_no", "_loaded_at"]
MERGED_COLUMNS = CLEAN_COLUMNS + ["source"]
STORED_COLUMNS = MERGED_COLUMNS + HIDDEN_COLUMNS


def _stored(states: DataFrame) -> DataFrame:
    """Winner rows with their clean columns, the source label and the ordering keys."""
    source = F.when(F.col("_source_rank") == 1, F.lit(SOURCE_FEED)).otherwise(F.lit(SOURCE_EXTRACT))
    return expand(states, ("extracted_at", *HIDDEN_COLUMNS)).select(*CLEAN_COLUMNS, source.alias("source"), *HIDDEN_COLUMNS)


def extract_candidates(extract: DataFrame) -> DataFrame:
    """Compact extract rows tagged with their ordering keys."""
    order = {
        "_source_rank": F.lit(0),
        "_file_name": F.lit(None).cast("string"),
        "_line_no": F.lit(None).cast("int"),
        "_loaded_at": F.col("loaded_at"),
    }
    return compact(extract.withColumns(order), ORDER_COLUMNS)


def feed_candidates(feed_rows: DataFrame) -> DataFrame:
    """Compact rows of parsed feed files tagged with their ordering keys (time = arrival)."""
    order = {
        "extracted_at": F.col("received_at"),
        "_source_rank": F.lit(1),
        "_file_name": F.col("file_name"),
        "_line_no": F.col("line_no"),
        "_loaded_at": F.lit(None).cast("timestamp"),
    }
    return compact(feed_rows.withColumns(order), ORDER_COLUMNS)


def extract_states(extract: DataFrame) -> DataFrame:
    """The latest extract state per account, in stored form."""
    return _stored(latest_row(extract_candidates(extract), KEY, ORDER_COLUMNS))


def feed_states(feed_rows: DataFrame) -> DataFrame:
    """The latest feed state per account from parsed feed rows, in stored form."""
    return _stored(latest_row(feed_candidates(feed_rows), KEY, ORDER_COLUMNS))


def merged_states(extract: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Extract and feed states upserted in one pass: one dedupe over both candidate sets."""
    both = extract_candidates(extract).unionByName(feed_candidates(feed_rows))
    return _stored(latest_row(both, KEY, ORDER_COLUMNS))


def upsert(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored accounts after applying ``incoming`` states: one row per account.

    Accounts only in ``incoming`` are added; none is removed.  The rows are sorted
    and shuffled in the compact form, which all stored labels fit.
    """
    compacted = [KEY, packed_labels().alias("labels"), *NUMERIC_TEXT_COLUMNS, *ORDER_COLUMNS]
    both = current.select(*compacted).unionByName(incoming.select(*compacted))
    return _stored(latest_row(both, KEY, ORDER_COLUMNS))


def visible(stored: DataFrame) -> DataFrame:
    """The merged accounts table as readers see it (hidden ordering keys dropped)."""
    return stored.select(*MERGED_COLUMNS)
