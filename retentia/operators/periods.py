"""Distinct accounts of any period, from a mergeable sketch kept for each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentia.functions.dates import utc_month
from retentia.functions.text import strip
from retentia.schema import KEY

#: Sketches of 2^15 cells: a standard error of about 0.6 %.
SKETCH_BITS = 15


def month_summaries(extract: DataFrame) -> DataFrame:
    """month (of extraction), rows, and a sketch of the accounts seen in it."""
    sketch = F.hll_sketch_agg(strip(KEY), SKETCH_BITS).alias("accounts")
    return extract.groupBy(utc_month("extracted_at").alias("month")).agg(F.count("*").alias("rows"), sketch)


def distinct_by_period(summaries: DataFrame) -> DataFrame:
    """rows (exact) and distinct_accounts (estimated) for every pair of months in ``summaries``.

    A month may have several summaries, for rows that were read at different times.
    """
    months = summaries.groupBy("month").agg(F.sum("rows").alias("rows"), F.hll_union_agg("accounts").alias("accounts"))
    # From here on there is a row for each period.
    starts = months.withColumn("starts", F.collect_list("month").over(Window.orderBy("month")))
    starts = starts.select("rows", "accounts", F.col("month").alias("to_month"), F.explode("starts").alias("from_month"))
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.select("from_month", "to_month", F.sum("rows").over(so_far).alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("accounts").over(so_far)).alias("distinct_accounts"))
