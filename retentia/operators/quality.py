"""Data-quality reports of the raw extract and of the clean accounts.

Checks are expressed as aggregates so a whole report is one or two passes
over the data, never a loop of count() actions on the driver:

* the raw report counts every per-column problem straight from the scan; only
  a digest of each row is shuffled, to find exact copies;
* the clean report is one global aggregate.

Results come back in long form, one row per (check, column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.functions.bands import TENURE_GROUP_EDGES, TENURE_GROUP_LABELS, right_closed_bands, right_closed_order
from retentia.functions.measures import pct
from retentia.functions.text import is_blank, is_plain_number, strip
from retentia.schema import CLEAN_COLUMNS, KEY, LABEL_COLUMNS, NUMERIC_TEXT_COLUMNS, RAW_COLUMNS, RAW_DOMAINS, UNKNOWN_BAND


def _stack(wide: DataFrame, entries: list[tuple[str, str, str]], value_type: str = "bigint") -> DataFrame:
    """Turn named columns of a one-row frame into (check, column, observed) rows."""
    structs = [
        F.struct(F.lit(check).alias("check"), F.lit(column).alias("column"), F.col(src).cast(value_type).alias("observed"))
        for check, column, src in entries
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.check", "r.column", "r.observed")


def raw_quality_report(extract: DataFrame) -> DataFrame:
    """Counts of data-quality problems of the raw extract, per check and column.

    row_count, distinct_keys (trimmed customerID), duplicate_keys,
    exact_copies (rows beyond the first of identical rows, nulls equal),
    null_cells and blank_cells per text column, out_of_domain per label
    column (exact spelling) and not_numeric per numeric text column.
    """
    cols = RAW_COLUMNS + ["extracted_at", "loaded_at"]
    # Nulls are left out of the text, so they differ from empty cells.
    whole = F.to_json(F.struct(*[F.unix_micros(c).alias(c) if c not in RAW_COLUMNS else F.col(c) for c in cols]))
    distinct_rows = extract.select(F.unhex(F.sha2(whole, 256)).alias("row")).agg(F.count_distinct("row").alias("n"))
    # Each distinct count is a query of its own: next to the other counters, these would be shuffled for every account.
    distinct_keys = extract.agg(F.count_distinct(strip(KEY)).alias("n"))
    aggs = [F.count("*").alias("row_count")]
    entries = [("row_count", "*", "row_count"), ("distinct_keys", KEY, "distinct_keys"), ("duplicate_keys", KEY, "duplicate_keys"), ("exact_copies", "*", "exact_copies")]
    for i, c in enumerate(RAW_COLUMNS):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{i}"))
        aggs.append(F.count_if(is_blank(c)).alias(f"blank_{i}"))
        entries.append(("null_cells", c, f"null_{i}"))
        entries.append(("blank_cells", c, f"blank_{i}"))
    for i, c in enumerate(LABEL_COLUMNS):
        bad = F.col(c).isNotNull() & ~is_blank(c) & ~F.col(c).isin(RAW_DOMAINS[c])
        aggs.append(F.count_if(bad).alias(f"domain_{i}"))
        entries.append(("out_of_domain", c, f"domain_{i}"))
    for i, c in enumerate(NUMERIC_TEXT_COLUMNS):
        bad = F.col(c).isNotNull() & ~is_blank(c) & ~is_plain_number(c)
        aggs.append(F.count_if(bad).alias(f"numeric_{i}"))
        entries.append(("not_numeric", c, f"numeric_{i}"))
    wide = extract.agg(*aggs).withColumn("distinct_keys", distinct_keys.scalar())
    wide = wide.select(
        "*",
        (F.col("row_count") - F.col("distinct_keys")).alias("duplicate_keys"),
        (F.col("row_count") - distinct_rows.scalar()).alias("exact_copies"),
    )
    return _stack(wide, entries)


def clean_quality_report(clean: DataFrame) -> DataFrame:
    """Post-cleaning checks with PASS/FAIL status (row_count is INFO)."""
    aggs = [
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(F.col("tenure_band") == UNKNOWN_BAND, 1).otherwise(0)).alias("unknown_band"),
        F.sum(F.when(F.col("Churn_Binary").isNull(), 1).otherwise(0)).alias("unlabeled"),
    ]
    entries = [("row_count", "*", "row_count"), ("duplicate_keys", KEY, "duplicate_keys")]
    for i, c in enumerate(CLEAN_COLUMNS):
        aggs.append(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"null_{i}"))
        entries.append(("null_cells", c, f"null_{i}"))
    entries += [("unknown_band", "tenure_band", "unknown_band"), ("unlabeled", "Churn_Binary", "unlabeled")]
    distinct_keys = clean.agg(F.count_distinct(KEY)).scalar()
    wide = clean.agg(*aggs).withColumn("duplicate_keys", F.col("row_count") - distinct_keys)
    long = _stack(wide, entries).fillna(0, subset=["observed"])
    status = (
        F.when(F.col("check") == "row_count", F.lit("INFO"))
        .when(F.col("observed") == 0, F.lit("PASS"))
        .otherwise(F.lit("FAIL"))
    )
    return long.withColumn("status", status)


def key_integrity(extract: DataFrame) -> DataFrame:
    """Whether raw account keys are present and unique, as one PASS/FAIL row."""
    agg = extract.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(strip(KEY)).alias("distinct_ids"),
        F.sum(F.when(F.col(KEY).isNull() | is_blank(KEY), 1).otherwise(0)).cast("bigint").alias("null_ids"),
    )
    agg = agg.select(
        "total_rows",
        "distinct_ids",
        (F.col("total_rows") - F.col("distinct_ids")).alias("duplicate_rows"),
        F.coalesce(F.col("null_ids"), F.lit(0)).cast("bigint").alias("null_ids"),
    )
    ok = (F.col("duplicate_rows") == 0) & (F.col("null_ids") == 0)
    return agg.withColumn("status", F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")))


BLANK_CHARGES_NOTE = "blank TotalCharges"


def blank_charges_finder(extract: DataFrame) -> DataFrame:
    """Raw rows whose TotalCharges is blank (copies included), as stored."""
    return extract.filter(is_blank("TotalCharges")).select(
        KEY, "tenure", "MonthlyCharges", "TotalCharges", "extracted_at", F.lit(BLANK_CHARGES_NOTE).alias("note")
    )


def raw_value_counts(extract: DataFrame) -> DataFrame:
    """Count of every stored value of every label column (null is a value)."""
    long = extract.select(*LABEL_COLUMNS).unpivot([], LABEL_COLUMNS, "column", "value")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def numeric_ranges(extract: DataFrame) -> DataFrame:
    """How many cells are plain numbers, and the least and greatest, per numeric text column.

    A number too large for decimal(12,2) counts but can't be the least or greatest.
    """
    aggs = []
    for i, c in enumerate(NUMERIC_TEXT_COLUMNS):
        value = F.when(is_plain_number(c), strip(c).try_cast("decimal(12,2)"))
        aggs += [F.count_if(is_plain_number(c)).alias(f"p{i}"), F.min(value).alias(f"lo{i}"), F.max(value).alias(f"hi{i}")]
    wide = extract.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"p{i}").alias("parsed"),
            F.col(f"lo{i}").cast("decimal(12,2)").alias("min_value"),
            F.col(f"hi{i}").cast("decimal(12,2)").alias("max_value"),
        )
        for i, c in enumerate(NUMERIC_TEXT_COLUMNS)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def raw_label_share(extract: DataFrame) -> DataFrame:
    """Each stored churn label (exact spelling, null a value) with its share of rows."""
    g = extract.groupBy("Churn").agg(F.count(F.lit(1)).alias("n"))
    return g.select("Churn", "n", pct(F.col("n"), F.sum("n").over(Window.partitionBy())).alias("pct_of_total"))


def column_profile(clean: DataFrame) -> DataFrame:
    """Each column's position, Spark type, non-null count and the row count."""
    fields = clean.schema.fields
    wide = clean.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    structs = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col(f"c{i}").alias("non_null"),
            F.col("_rows").alias("rows"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def tenure_group_counts(clean: DataFrame) -> DataFrame:
    """Accounts per right-closed tenure group; out-of-range tenure is the null group."""
    group = right_closed_bands("tenure", TENURE_GROUP_EDGES, TENURE_GROUP_LABELS)
    order = right_closed_order("tenure", TENURE_GROUP_EDGES)
    return clean.groupBy(group.alias("tenure_group"), order.alias("group_order")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("Churn_Binary") == 1, 1).otherwise(0)).cast("bigint").alias("churned"),
    )


def control_totals(extract: DataFrame) -> DataFrame:
    """accounts and churned_accounts of a raw extract, in one row, to compare its clean table with."""
    latest = extract.groupBy(strip(KEY)).agg(F.max_by("Churn", F.struct("extracted_at", "loaded_at")).alias("Churn"))
    return latest.agg(F.count("*").alias("accounts"), F.count_if(F.lower(strip("Churn")) == "yes").alias("churned_accounts"))
