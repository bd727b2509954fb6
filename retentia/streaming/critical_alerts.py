"""Alert as soon as an active account becomes critical, whatever order its states arrive in.

A late or corrected state can add an alert, move it to an earlier state or withdraw
it.  Each micro-batch therefore works out the alerts of the accounts it touches
twice, from their states before it and with it, and publishes the difference::

    <root>/states/batch=<id>/   what a batch says about its accounts' states
    <root>/changes/batch=<id>/  alerts that a batch raises (1) or withdraws (-1)

The alerts in force are those whose changes add up to one.  A batch that runs again
after a stop looks at the same earlier batches and replaces its own output, so no
alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retentia.operators.clean import standardize
from retentia.schema import KEY, RAW_SCHEMA
from retentia.sources.releases import batch_name, batch_releases, publish, read_batches

BILL, TENURE, HOURS_TO_CONTACT = 65, 12, 48
STATE_SCHEMA = f"{KEY} string, extracted_at timestamp, loaded_at timestamp, critical boolean, tenure int, MonthlyCharges decimal(10,2)"
ALERT_SCHEMA = f"{KEY} string, since timestamp, contact_by timestamp, tenure int, MonthlyCharges decimal(10,2), annual_value decimal(12,2)"
CHANGE_SCHEMA = f"{ALERT_SCHEMA}, change int"


def read_states(extract: DataFrame) -> DataFrame:
    """Each account's state at each export time, and whether it is critical."""
    clean = standardize(extract, keep=("extracted_at", "loaded_at"))
    critical = (F.col("Churn_Binary") == 0) & (F.col("Contract") == "Month-to-month") & (F.col("MonthlyCharges") >= BILL) & (F.col("tenure") <= TENURE)
    return last_loaded(clean.withColumn("critical", F.coalesce(critical, F.lit(False))))


def last_loaded(states: DataFrame) -> DataFrame:
    """Of states with the same export time the one loaded last."""
    last = F.max_by(F.struct("critical", "tenure", "MonthlyCharges"), "loaded_at").alias("state")
    return states.groupBy(KEY, "extracted_at").agg(F.max("loaded_at").alias("loaded_at"), last).select(KEY, "extracted_at", "loaded_at", "state.*")


def find_alerts(states: DataFrame) -> DataFrame:
    """Critical states that are their account's first or follow one that isn't critical."""
    before = F.lag("critical", 1, False).over(Window.partitionBy(KEY).orderBy("extracted_at"))
    found = last_loaded(states).withColumn("before", before).filter("critical and not before")
    contact_by = F.col("extracted_at") + F.make_interval(hours=F.lit(HOURS_TO_CONTACT))
    value = (F.col("MonthlyCharges") * 12).cast("decimal(12,2)")
    return found.select(KEY, F.col("extracted_at").alias("since"), contact_by.alias("contact_by"), "tenure", "MonthlyCharges", value.alias("annual_value"))


def apply_batch(spark: SparkSession, extract: DataFrame, batch_id: int, root: str) -> None:
    """Publish a batch's states and what it changes about the alerts."""
    new = publish(read_states(extract), f"{root}/states/{batch_name('batch', batch_id)}")
    earlier = [path for batch, path in batch_releases(spark, f"{root}/states", "batch").items() if batch < batch_id]
    raised = find_alerts(new)
    changes = raised.withColumn("change", F.lit(1))
    if earlier:
        known = spark.read.schema(STATE_SCHEMA).parquet(*earlier).join(new.select(KEY).distinct(), KEY, "left_semi")
        both = find_alerts(known.unionByName(new)).withColumn("change", F.lit(1)).unionByName(find_alerts(known).withColumn("change", F.lit(-1)))
        changes = add_up(both).filter("change != 0")
    publish(changes, f"{root}/changes/{batch_name('batch', batch_id)}")


def add_up(changes: DataFrame) -> DataFrame:
    columns = [c for c in changes.columns if c != "change"]
    return changes.groupBy(*columns).agg(F.sum("change").cast("int").alias("change"))


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts in force."""
    changes = read_batches(spark, f"{root}/changes", spark.createDataFrame([], CHANGE_SCHEMA).schema)
    return add_up(changes).filter("change > 0").drop("change")


def start_critical_alerts(
    spark: SparkSession, extract_dir: str, root: str, checkpoint_dir: str, files_per_batch: int = 100, processing_time: str | None = None
) -> StreamingQuery:
    """Follow the extract files that arrive in ``extract_dir`` and keep the alerts under ``root``.

    Applies what is there and stops, unless ``processing_time`` says how often to look
    for more.
    """
    rows = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(extract_dir)
    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(lambda batch, batch_id: apply_batch(spark, batch, batch_id, root))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
