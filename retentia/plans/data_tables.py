"""Cleaning, quality, exploratory, feed and model jobs run straight from the raw tables.

Each query function takes a session and the folder holding the tables and
returns a lazy DataFrame.  The ``write_*`` jobs publish tables to a location
given by the caller and return the quality reports they ran.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.operators import checks, clusters, eda, forecast, history, model, periods, quality
from retentia.operators.clean import clean_accounts as _clean_accounts
from retentia.operators.merge import feed_states, upsert, visible
from retentia.operators.merge import merged_states as _merged_states
from retentia.operators.ranking import global_rank
from retentia.schema import CLEAN_COLUMNS, KEY, UNKNOWN_BAND
from retentia.session import shared_scratch
from retentia.sources import csv_export, feed, feed_headers, releases, typed_feed
from retentia.sources.tables import read_extract, read_feed_lines

# --------------------------------------------------------------------------
# Clean accounts table
# --------------------------------------------------------------------------


def clean_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current clean state of every account of the raw extract."""
    return _clean_accounts(read_extract(spark, source_dir), whole=True)


def some_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """``clean_accounts`` for jobs that read a few of its columns: the others aren't even scanned."""
    return _clean_accounts(read_extract(spark, source_dir))


def write_clean_accounts(
    spark: SparkSession,
    source_dir: str,
    output_path: str | None = None,
    row_count: int | None = None,
    churned_customers: int | None = None,
) -> DataFrame:
    """Publish the clean accounts table if its release checks pass, and return the checks.

    If one fails, readers keep the earlier release.  ``row_count`` and
    ``churned_customers`` are control totals that replace those counted in the
    extract.  Quality reports of the extract and of the written table go to
    ``quality/raw`` and ``quality/clean`` beside the releases.  Without
    ``output_path`` everything goes to a fresh folder under the session's
    checkpoint location.
    """
    root = output_path or shared_scratch(spark, "clean-accounts")
    extract = read_extract(spark, source_dir)
    releases.publish(quality.raw_quality_report(extract), f"{root}/quality/raw")
    totals = quality.control_totals(extract).first()
    written = checks.write_checked(
        clean_accounts(spark, source_dir),
        root,
        [
            checks.rows("row_count", expected=totals["accounts"] if row_count is None else row_count),
            checks.rows("null_total_charges", "TotalCharges is null", 0),
            checks.rows("churned_customers", "Churn_Binary = 1", totals["churned_accounts"] if churned_customers is None else churned_customers),
            checks.rows("senior_citizen", "SeniorCitizen is null or SeniorCitizen not in ('Yes', 'No')", 0),
            checks.rows("unknown_band", f"tenure_band = '{UNKNOWN_BAND}'", 0),
        ],
    )
    releases.publish(quality.clean_quality_report(spark.read.parquet(written.path)), f"{root}/quality/clean")
    counts = [F.col(c).cast("bigint").alias(c) for c in ("observed", "expected")]
    return written.report.select("check", *counts, "status", F.lit(written.published).alias("published"))


#: What to look at whenever the clean accounts table is written.
CLEAN_TABLE_CHECKS = [
    checks.rows("accounts"),
    checks.duplicates("duplicate_ids", KEY, 0),
    checks.rows("null_total_charges", "TotalCharges is null", 0),
    checks.rows("tenure_out_of_range", "tenure < 0 or tenure > 72", 0),
    checks.rows("new_but_billed", "tenure = 0 and TotalCharges > 0", 0),
    checks.total("churned_customers", "Churn_Binary"),
    checks.total("monthly_revenue", "MonthlyCharges"),
]


def run_checks(
    spark: SparkSession,
    source_dir: str,
    output_path: str | None = None,
    declared: Sequence[checks.Check] = CLEAN_TABLE_CHECKS,
    must_pass: bool = False,
) -> DataFrame:
    """Write the clean accounts table and return what the declared checks found in it.

    With ``must_pass`` readers keep the earlier release if a check fails.
    """
    root = output_path or shared_scratch(spark, "checked-accounts")
    return checks.write_checked(clean_accounts(spark, source_dir), root, declared, must_pass).report


def account_history(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Write what held for each account from when to when, and return the written table."""
    changes = history.account_history(read_extract(spark, source_dir))
    return releases.publish(changes, output_path or shared_scratch(spark, "account-history"))


def revenue_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's change in recurring revenue, by cause."""
    return history.revenue_movement(read_extract(spark, source_dir))


def churn_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected churn and lost revenue for each of the next twelve months."""
    return forecast.churn_forecast(read_extract(spark, source_dir), some_columns(spark, source_dir))


def distinct_accounts_by_period(spark: SparkSession, source_dir: str, summaries_path: str | None = None) -> DataFrame:
    """About how many accounts were seen in any period of months.

    Keeps summaries per month under ``summaries_path`` (by default a fresh folder under
    the session's checkpoint location).  A later run reads only rows loaded since,
    whatever month they were extracted in.
    """
    root = summaries_path or shared_scratch(spark, "month-summaries")
    extract = read_extract(spark, source_dir)
    try:
        held = releases.read_release(spark, root)
        new = extract.filter(F.col("loaded_at") > F.lit(held.agg(F.max("loaded_until")).first()[0]))
    except FileNotFoundError:
        held, new = None, extract
    found = periods.month_summaries(new).withColumn("loaded_until", new.agg(F.max("loaded_at")).scalar())
    if held is None or not new.isEmpty():
        held = releases.publish(found if held is None else held.unionByName(found), root)
    return periods.distinct_by_period(held)


# --------------------------------------------------------------------------
# Quality
# --------------------------------------------------------------------------


def raw_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_quality_report(read_extract(spark, source_dir))


def clean_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.clean_quality_report(clean_accounts(spark, source_dir))


def key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.key_integrity(read_extract(spark, source_dir))


def blank_charges_finder(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.blank_charges_finder(read_extract(spark, source_dir))


def raw_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_value_counts(read_extract(spark, source_dir))


def numeric_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.numeric_ranges(read_extract(spark, source_dir))


def raw_label_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_label_share(read_extract(spark, source_dir))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.column_profile(clean_accounts(spark, source_dir))


def tenure_group_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.tenure_group_counts(some_columns(spark, source_dir))


# --------------------------------------------------------------------------
# Exploratory summaries
# --------------------------------------------------------------------------


def eda_describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return eda.describe_numeric(some_columns(spark, source_dir))


def eda_describe_categorical(spark: SparkSession, source_dir: str) -> DataFrame:
    return eda.describe_categorical(clean_accounts(spark, source_dir))


def eda_value_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return eda.value_share(clean_accounts(spark, source_dir))


def eda_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    return eda.churn_crosstab(some_columns(spark, source_dir))


def eda_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return eda.histogram(some_columns(spark, source_dir))


def eda_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return eda.box_stats(some_columns(spark, source_dir))


def eda_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return eda.correlation(some_columns(spark, source_dir))


def approx_numeric_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return eda.approx_quantiles(some_columns(spark, source_dir))


def approx_distinct_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return eda.approx_distinct_accounts(read_extract(spark, source_dir))


# --------------------------------------------------------------------------
# Feed files
# --------------------------------------------------------------------------


def ingest_feed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.ingest_feed_files(read_feed_lines(spark, source_dir))


def feed_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.feed_quarantine(read_feed_lines(spark, source_dir))


def read_csv_folder(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Account rows of a folder of delivered CSV files.

    Malformed lines are published to ``quarantine_path``, or else under the session's
    checkpoint location.
    """
    lines = feed.read_csv_lines(spark, folder)
    releases.publish(feed.feed_quarantine(lines), quarantine_path or shared_scratch(spark, "feed-quarantine"))
    return feed.ingest_feed_files(lines)


def ingest_by_header(spark: SparkSession, feed_lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Account rows of delivered lines, each file read by its own header.

    What can't be read is published to ``quarantine_path``, or else under the session's
    checkpoint location.
    """
    releases.publish(feed_headers.header_quarantine(feed_lines), quarantine_path or shared_scratch(spark, "header-quarantine"))
    return feed_headers.ingest_by_header(feed_lines)


def read_typed_feed(spark: SparkSession, source_dir: str, types: Mapping[str, str] = typed_feed.FEED_TYPES) -> DataFrame:
    """Delivered account rows with the given column types, and the names of cells that don't fit them."""
    return typed_feed.with_types(ingest_feed_files(spark, source_dir), types)


def merged_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored form (with ordering keys) of the extract accounts upserted with every feed file."""
    return _merged_states(read_extract(spark, source_dir), feed.ingest_feed_files(read_feed_lines(spark, source_dir)))


def merge_feed_into_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts after upserting every delivered feed state, with the winning source."""
    return visible(merged_states(spark, source_dir))


def write_merged_accounts(spark: SparkSession, source_dir: str, output_path: str, quarantine_path: str) -> None:
    """Publish the merged accounts table (with its ordering keys) and the quarantined lines.

    Re-running with the same files publishes the same rows: the upsert keeps the
    greatest state per account under a total order.
    """
    releases.publish(feed.feed_quarantine(read_feed_lines(spark, source_dir)), quarantine_path)
    releases.publish(merged_states(spark, source_dir), output_path)


def apply_feed_files(spark: SparkSession, table_path: str, feed_lines: DataFrame) -> None:
    """Upsert further feed lines into a published merged table, as its next release."""
    current = releases.read_release(spark, table_path)
    releases.publish(upsert(current, feed_states(feed.ingest_feed_files(feed_lines))), table_path)


# --------------------------------------------------------------------------
# CSV export
# --------------------------------------------------------------------------


def export_clean_csv(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the clean accounts as a headered CSV folder and read it back as text.

    Each export is a release of its own under ``output_path``, or else under the
    session's checkpoint location.
    """
    path = releases.new_release(output_path or shared_scratch(spark, "clean-accounts-csv"))
    csv_export.write_csv(clean_accounts(spark, source_dir), path)
    releases.mark_release(spark, path)
    return csv_export.read_csv_text(spark, path, CLEAN_COLUMNS)


# --------------------------------------------------------------------------
# Churn models
# --------------------------------------------------------------------------

_fitted: dict[tuple, dict[str, PipelineModel]] = {}


def trained_models(spark: SparkSession, source_dir: str) -> dict[str, PipelineModel]:
    """Fit and save the three churn models, once per application and state of the extract's files."""
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    state = read_extract(spark, source_dir).agg(F.count("*"), F.min(file), F.max(file), F.sum(F.xxhash64(file) % 1_000_003)).first()
    key = (spark.sparkContext.applicationId, source_dir, str(state))
    if key not in _fitted:
        _fitted[key] = model.train_models(clean_accounts(spark, source_dir))
        model.save_models(_fitted[key], shared_scratch(spark, "churn-models"))
    return _fitted[key]


def churn_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.churn_features(clean_accounts(spark, source_dir))


def churn_model_train(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test-set predictions of the logistic, tree and forest churn models."""
    return model.predict_test(trained_models(spark, source_dir), clean_accounts(spark, source_dir))


def model_accuracy_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.accuracy_table(churn_model_train(spark, source_dir))


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.confusion(churn_model_train(spark, source_dir))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.classification_report(churn_model_train(spark, source_dir))


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.feature_importance(spark, trained_models(spark, source_dir)["forest"])


def early_churn_warning(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Churn predicted for held-out accounts from their state before the last one.

    Also saves the model and publishes the risk of every account active now to
    ``output_path``, or else under the session's checkpoint location.
    """
    examples = history.states_before_last(read_extract(spark, source_dir))
    warning = model.train_early_warning(examples)
    warning.write().save(shared_scratch(spark, "early-warning-model"))
    releases.publish(model.score_active(warning, clean_accounts(spark, source_dir)), output_path or shared_scratch(spark, "early-warnings"))
    return model.early_warnings(warning, examples)


def score_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active accounts ranked by the forest's churn probability (1 = likeliest leaver)."""
    scored = model.score_active(trained_models(spark, source_dir)["forest"], clean_accounts(spark, source_dir))
    # Ranking reads its rows twice, so they are scored before it.
    scored = releases.publish(scored, shared_scratch(spark, "scored-accounts"))
    ranked = global_rank(scored, [F.col("churn_probability").desc(), F.col(KEY).asc()])
    return ranked.select(KEY, "churn_probability", "rank", "MonthlyCharges", "annual_value")


def account_clusters(spark: SparkSession, source_dir: str, output_path: str | None = None, segments: int = clusters.SEGMENTS) -> DataFrame:
    """Each account's segment of similar customers.

    Publishes ``centres``, to assign further accounts with
    :func:`retentia.operators.clusters.assign_segments`, the ``assigned`` accounts
    with their features, and ``profiles`` of the segments under ``output_path``,
    or else under the session's checkpoint location.
    """
    root = output_path or shared_scratch(spark, "account-clusters")
    centres = releases.publish(clusters.find_segments(some_columns(spark, source_dir), segments), f"{root}/centres")
    assigned = clusters.assign_segments(clean_accounts(spark, source_dir), centres).select(KEY, "segment", "Churn_Binary", *clusters.FEATURES)
    assigned = releases.publish(assigned, f"{root}/assigned")
    releases.publish(clusters.describe_segments(assigned), f"{root}/profiles")
    return assigned.select(KEY, "segment")
