"""The tables behind the dashboard's pages, refreshed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentia.functions.bands import tenure_band_order
from retentia.operators.clean import clean_accounts
from retentia.plans import reports
from retentia.session import shared_scratch
from retentia.sources import releases
from retentia.sources.tables import read_extract, read_value_tiers


def sortable_tenure_bands(accounts: DataFrame) -> DataFrame:
    """Churn by tenure band with a column to sort the bands by."""
    return reports.churn_by_tenure_band(accounts).withColumn("band_order", tenure_band_order())


def dashboard_refresh(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the clean accounts once and every dashboard table from them; rows written per page and report.

    All tables of a refresh form one release under ``output_path`` (by default a
    fresh folder under the session's checkpoint location), each in a folder of
    its name, so readers never see reports of different states of the accounts.
    """
    release = releases.new_release(output_path or shared_scratch(spark, "dashboard"))
    clean_accounts(read_extract(spark, source_dir), whole=True).write.parquet(f"{release}/clean_accounts")
    accounts = spark.read.parquet(f"{release}/clean_accounts")
    tables = {
        "kpi_headline": reports.kpi_headline(accounts),
        "revenue_summary": reports.revenue_summary(accounts),
        "churn_by_contract": reports.churn_by_contract(accounts),
        "scorecard": reports.scorecard(accounts),
        "churn_by_payment": reports.churn_by_payment(accounts),
        "internet_profile": reports.internet_profile(accounts),
        "churn_by_tenure_band": sortable_tenure_bands(accounts),
        "protective_addon_effect": reports.protective_addon_effect(accounts),
        "account_risk_scores": reports.account_risk_scores(accounts),
        "value_tier_distribution": reports.value_tier_distribution(accounts, read_value_tiers(spark, source_dir)),
        "service_risk_combos": reports.service_risk_combos(accounts),
        "call_list": reports.call_list(accounts),
    }
    pages = {
        "Executive Overview": ["kpi_headline", "revenue_summary", "churn_by_contract", "scorecard"],
        "Churn Driver Analysis": ["churn_by_contract", "churn_by_payment", "internet_profile", "churn_by_tenure_band", "protective_addon_effect"],
        "At-Risk Customer Analysis": ["account_risk_scores", "value_tier_distribution", "service_risk_combos", "call_list"],
    }
    rows = {}
    for name, table in tables.items():
        table.write.parquet(f"{release}/{name}")
        rows[name] = spark.read.schema(table.schema).parquet(f"{release}/{name}").count()
    releases.mark_release(spark, release)
    return spark.createDataFrame([(page, name, rows[name]) for page, names in pages.items() for name in names], "page string, report string, rows bigint")
