"""Tell rows apart by doc_id and text, for operators that drop some of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.llm.storage import stored


def row_key() -> Column:
    """doc_id and a digest of the text, as one value that orders by doc_id first; null counts as empty."""
    return F.struct("doc_id", F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("digest"))


def rows_that_stay(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` without the dropped rows, and with one of several rows of the same key.

    ``decisions`` has key (see ``row_key``) and stays, a row for each row of
    ``docs`` that may have to go.
    """
    repeated = decisions.filter("stays").groupBy("key").count().filter("count > 1").select("key")
    repeated = stored(repeated, "repeated-rows")
    dropped = decisions.filter("not stays").select("key")
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    if repeated.isEmpty():
        return rows.join(dropped, "key", "left_anti").select("row.*")
    single = rows.join(dropped.union(repeated), "key", "left_anti").select("row")
    first = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    return single.union(rows.join(repeated, "key").groupBy("key").agg(first).select("row")).select("row.*")
