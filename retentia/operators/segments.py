"""Segment profiles: churn counts, rates, revenue and shares per group.

Every segment report is the same two-stage plan:

1. one grouped aggregation of additive partials (counts, exact decimal sums,
   non-null counts), which Spark combines map-side before the shuffle, so
   the data collapses to at most (groups x map tasks) rows whatever the
   input size or skew;
2. a projection deriving rates, means and shares from those partials.

Shares of a total ("percent of base") are taken over the aggregated rows
with a window spanning the whole (tiny) result, instead of a second scan of
the accounts joined back as a one-row total.  Totals are taken before any
minimum-size filter, so the shares of surviving groups still refer to the
whole filtered base.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.functions.measures import count_if, mean, money_sum, pct

STANDARD_MEASURES = [
    "n",
    "churned",
    "retained",
    "churn_rate_pct",
    "avg_monthly",
    "avg_tenure",
    "segment_mrr",
    "churned_mrr",
    "pct_of_base",
    "share_of_churn",
    "pct_of_churned_mrr",
]

def is_churned() -> Column:
    return F.col("Churn_Binary") == 1


def is_retained() -> Column:
    return F.col("Churn_Binary") == 0


def churned_value(c: str) -> Column:
    """The column's value on churned accounts, null elsewhere."""
    return F.when(is_churned(), F.col(c))


def retained_value(c: str) -> Column:
    return F.when(is_retained(), F.col(c))


def standard_aggregates() -> dict[str, Column]:
    return {
        "n": F.count(F.lit(1)),
        "churned": count_if(is_churned()),
        "retained": count_if(is_retained()),
        "avg_monthly": mean("MonthlyCharges"),
        "avg_tenure": mean("tenure"),
        "segment_mrr": money_sum("MonthlyCharges"),
        "churned_mrr": money_sum(churned_value("MonthlyCharges")),
    }


def _whole(frame_col: str) -> Column:
    return F.sum(F.col(frame_col)).over(Window.partitionBy())


def segment_profile(
    accounts: DataFrame,
    dims: Sequence[str | Column],
    *,
    aggregates: Mapping[str, Column] | None = None,
    derived: Mapping[str, Column] | None = None,
    where: Column | None = None,
    min_size: int | None = None,
    measures: Sequence[str] = STANDARD_MEASURES,
) -> DataFrame:
    """Group ``accounts`` by ``dims`` and return the standard churn measures.

    ``aggregates`` adds further aggregate columns, ``derived`` adds columns
    computed after aggregation; both may use the whole-base totals
    ``total_n``, ``total_churned``, ``total_churned_mrr`` and ``total_mrr``
    (derived only).  ``where`` filters accounts before grouping (totals are
    over the filtered base); ``min_size`` drops groups with fewer accounts
    after totals are taken.  Null dimension values form their own group.
    """
    base = accounts if where is None else accounts.filter(where)
    dim_cols = [F.col(d) if isinstance(d, str) else d for d in dims]
    aggs = {**standard_aggregates(), **(aggregates or {})}
    grouped = base.groupBy(*dim_cols).agg(*[expr.alias(name) for name, expr in aggs.items()])
    dim_names = [c for c in grouped.columns if c not in aggs]
    with_totals = grouped.select(
        "*",
        _whole("n").alias("total_n"),
        _whole("churned").alias("total_churned"),
        _whole("churned_mrr").alias("total_churned_mrr"),
        _whole("segment_mrr").alias("total_mrr"),
    )
    shaped = with_totals.select(
        "*",
        pct("churned", "n").alias("churn_rate_pct"),
        pct("n", "total_n").alias("pct_of_base"),
        pct("churned", "total_churned").alias("share_of_churn"),
        pct("churned_mrr", "total_churned_mrr").alias("pct_of_churned_mrr"),
    )
    for name, expr in (derived or {}).items():
        shaped = shaped.withColumn(name, expr)
    if min_size is not None:
        shaped = shaped.filter(F.col("n") >= F.lit(min_size))
    extra = [c for c in list((aggregates or {}).keys()) + list((derived or {}).keys()) if c not in measures]
    return shaped.select(*dim_names, *measures, *extra)


def kpi_summary(accounts: DataFrame, aggregates: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """One-row summary of the whole (filtered) base: a global aggregate."""
    base = accounts if where is None else accounts.filter(where)
    return base.agg(*[expr.alias(name) for name, expr in aggregates.items()])


def baseline_value(value_col: str, key_col: str, baseline: str) -> Column:
    """The value of ``value_col`` on the row whose ``key_col`` is ``baseline``.

    Evaluated over the whole (small, aggregated) frame; null when the
    baseline row is absent.
    """
    return F.max(F.when(F.col(key_col) == F.lit(baseline), F.col(value_col))).over(Window.partitionBy())


def baseline_value_within(value_col: str, key_col: str, baseline: str, partition: Sequence[str]) -> Column:
    """Like :func:`baseline_value`, per ``partition`` group of rows."""
    return F.max(F.when(F.col(key_col) == F.lit(baseline), F.col(value_col))).over(Window.partitionBy(*partition))


def multi_segment_profile(accounts: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Profiles for every single-factor segment in one grouping-sets job.

    One ``Expand`` + one partial/final aggregation replaces one scan per
    dimension.  ``grouping_id`` tells which dimension a row belongs to, so a
    null segment value stays distinct from "not grouped by this dimension".
    """
    dim_cols = [F.col(d) for d in dims]
    aggs = standard_aggregates()
    grouped = accounts.groupingSets([[c] for c in dim_cols], *dim_cols).agg(
        F.grouping_id().alias("_gid"),
        *[aggs[m].alias(m) for m in ("n", "churned", "segment_mrr", "churned_mrr")],
    )
    k = len(dims)
    dimension = None
    value = None
    for pos, d in enumerate(dims):
        gid = (1 << k) - 1 - (1 << (k - 1 - pos))  # every column but d is aggregated away
        is_d = F.col("_gid") == F.lit(gid)
        dimension = F.when(is_d, F.lit(d)) if dimension is None else dimension.when(is_d, F.lit(d))
        value = F.when(is_d, F.col(d).cast("string")) if value is None else value.when(is_d, F.col(d).cast("string"))
    total_n = F.sum(F.col("n")).over(Window.partitionBy("dimension"))
    return grouped.select(dimension.alias("dimension"), value.alias("value"), "n", "churned", "segment_mrr", "churned_mrr").select(
        "dimension",
        "value",
        "n",
        "churned",
        pct("churned", "n").alias("churn_rate_pct"),
        "segment_mrr",
        "churned_mrr",
        pct(F.col("n"), total_n).alias("pct_of_base"),
    )


PROFILE_SUMS = ["n", "churned", "segment_mrr", "churned_mrr"]


def profile_changes(changed: DataFrame, dims: Sequence[str]) -> DataFrame:
    """What changed accounts add to and take from the sums of every single-factor segment.

    ``changed`` has the accounts as they are now, and in ``before`` as they were
    (null for new ones).  Returns dimension, value, n, churned, segment_mrr and
    churned_mrr, any of which may be negative.
    """

    def signed(sign: int, of: str) -> Column:
        bill = F.coalesce(F.col(f"{of}MonthlyCharges"), F.lit(0)) * sign
        gone = F.coalesce(F.col(f"{of}Churn_Binary") == 1, F.lit(False))
        sums = [F.lit(sign).alias("n"), F.when(gone, sign).otherwise(0).alias("churned"), bill.alias("segment_mrr"), F.when(gone, bill).otherwise(0).alias("churned_mrr")]
        segments = [F.struct(F.lit(d).alias("dimension"), F.col(f"{of}{d}").cast("string").alias("value")) for d in dims]
        return F.struct(*sums, F.array(*segments).alias("segments"))

    states = F.array_compact(F.array(signed(1, ""), F.when(F.col("before").isNotNull(), signed(-1, "before."))))
    rows = changed.select(F.explode(states).alias("state")).select("state.*").withColumn("segment", F.explode("segments"))
    return add_profiles(rows.select("segment.*", *PROFILE_SUMS), keep_empty=True)


def add_profiles(*profiles: DataFrame, keep_empty: bool = False) -> DataFrame:
    """The sums of segment profiles and their changes; segments without accounts go unless ``keep_empty``."""
    rows = reduce(DataFrame.unionByName, profiles)
    counts, money = PROFILE_SUMS[:2], PROFILE_SUMS[2:]
    sums = [F.sum(c).cast("bigint").alias(c) for c in counts] + [money_sum(c).alias(c) for c in money]
    total = rows.groupBy("dimension", "value").agg(*sums)
    return total if keep_empty else total.filter("n > 0")


TOTAL_LABEL = "TOTAL"


def rollup_profile(accounts: DataFrame, outer: str, inner: str) -> DataFrame:
    """Detail rows per (outer, inner), a subtotal per outer and a grand total.

    Subtotal and total rows carry 'TOTAL' in the rolled-up columns; a real
    null label stays null (``grouping()`` tells them apart).
    """
    grouped = accounts.rollup(outer, inner).agg(
        F.grouping(outer).alias("_g_outer"),
        F.grouping(inner).alias("_g_inner"),
        F.count(F.lit(1)).alias("n"),
        count_if(is_churned()).alias("churned"),
        money_sum(churned_value("MonthlyCharges")).alias("churned_mrr"),
    )
    return grouped.select(
        F.when(F.col("_g_outer") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col(outer)).alias(outer),
        F.when(F.col("_g_inner") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col(inner)).alias(inner),
        "n",
        "churned",
        "churned_mrr",
        pct("churned", "n").alias("churn_rate_pct"),
    )


def unpivot_profile(
    accounts: DataFrame,
    columns: Sequence[str],
    keep_values: Sequence[str],
    aggregates: Mapping[str, Column],
    name_col: str = "service_name",
    value_col: str = "has_service",
) -> DataFrame:
    """Turn ``columns`` into (name, value) rows in one scan, then aggregate.

    Each account appears once per column; values outside ``keep_values`` are
    left out.  Only the columns needed by ``aggregates`` travel through the
    unpivot.
    """
    needed = ["Churn_Binary", "MonthlyCharges", "tenure", "TotalCharges"]
    long = accounts.unpivot(needed, list(columns), name_col, value_col)
    long = long.filter(F.col(value_col).isin(list(keep_values)))
    return long.groupBy(name_col, value_col).agg(*[expr.alias(name) for name, expr in aggregates.items()])
