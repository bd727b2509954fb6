"""Keep the clean accounts table and its segment profiles current with each delivery.

The table lies in parts by account key.  A delivery rewrites only the parts that
hold its accounts; the others keep their files.  Segment profiles are sums, so
they are brought up to date from the changed accounts alone: what an account was
before leaves its old segments, what it is now enters the new ones.

What counts as current is one small list of folders, published last::

    <root>/parts/<release>/part=<n>/   accounts of one part, as of the delivery that changed them
    <root>/profiles/<release>/         segment profiles after one delivery
    <root>/current/<release>/          which of these folders count, and which deliveries they hold

A run that stops early has changed nothing that readers see; the next one applies
the delivery again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.functions.dates import utc_month
from retentia.functions.text import strip
from retentia.operators.clean import ORDER, compact, expand, latest_row, packed_labels
from retentia.operators.segments import add_profiles, profile_changes
from retentia.plans.reports import SEGMENT_DIMENSIONS
from retentia.schema import CLEAN_COLUMNS, KEY
from retentia.session import shared_scratch
from retentia.sources import releases
from retentia.sources.tables import read_extract

#: Parts of the table; each should be small enough for one task.  Spark lists up to 32 folders without a job of its own.
PARTS = 32
PART, PROFILE = "part", "profile"
CURRENT_SCHEMA = "kind string, id string, path string"


def with_clean_before(changed: DataFrame) -> DataFrame:
    """``changed`` with the clean columns of the compact state in ``before``."""
    now = F.struct(*[c for c in changed.columns if c != "before"]).alias("now")
    before = expand(changed.select(KEY, now, F.col("before").isNotNull().alias("known"), "before.*"), keep=("extracted_at", "now", "known"))
    return before.select("now.*", F.when(F.col("known"), F.struct(*CLEAN_COLUMNS)).alias("before"))


class RefreshedAccounts:
    """A clean accounts table under ``root`` that deliveries are applied to."""

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS, dimensions: Sequence[str] = SEGMENT_DIMENSIONS):
        """``parts`` and ``dimensions`` must stay the same over the table's life."""
        self.spark, self.root, self.parts, self.dimensions = spark, root.rstrip("/"), parts, list(dimensions)

    def current(self) -> dict[tuple[str, str], str]:
        """Folders that count now: (part, number) and (profile, delivery) to path."""
        try:
            listed = releases.read_release(self.spark, f"{self.root}/current")
        except FileNotFoundError:
            return {}
        return {(kind, name): path for kind, name, path in listed.toLocalIterator()}

    def deliveries(self) -> list[str]:
        return sorted(name for kind, name in self.current() if kind == PROFILE)

    def accounts(self) -> DataFrame:
        """The clean accounts after the last delivery."""
        paths = [path for (kind, _), path in self.current().items() if kind == PART]
        return self.spark.read.parquet(*paths).select(*CLEAN_COLUMNS)

    def profiles(self) -> DataFrame:
        """delivery, dimension, value and sums after each delivery."""
        paths = [path for (kind, _), path in self.current().items() if kind == PROFILE]
        return self.spark.read.parquet(*paths)

    def apply(self, delivery: str, rows: DataFrame) -> bool:
        """Bring table and profiles up to date with raw rows.

        Returns False, and changes nothing, if this delivery has been applied before or has no rows.
        """
        current = self.current()
        if (PROFILE, delivery) in current:
            return False
        part = F.pmod(F.xxhash64(KEY), F.lit(self.parts)).cast("int").alias(PART)
        touched = {str(row[PART]) for row in rows.select(strip(KEY).alias(KEY)).select(part).distinct().toLocalIterator()}  # at most ``parts`` rows
        if not touched:
            return False
        latest = latest_row(compact(rows, ORDER), KEY, ORDER)
        schema = expand(latest, keep=ORDER).schema
        now = F.struct(*[c for c in latest.columns if c != KEY]).alias("state")
        both = latest.select(KEY, part, now, F.lit(True).alias("delivered"))
        held = [path for (kind, name), path in current.items() if kind == PART and name in touched]
        if held:
            # Accounts travel as compact as the raw rows: most of what a delivery moves is accounts it doesn't change.
            stored = self.spark.read.schema(schema).parquet(*held).withColumn("labels", packed_labels())
            both = both.unionAll(stored.select(KEY, part, now, F.lit(False).alias("delivered")))

        # One task for each part, which also writes one file for it.
        order = F.struct("state.extracted_at", "state.loaded_at")
        merged = both.repartition(PART).groupBy(PART, KEY).agg(
            F.max_by("state", order).alias("state"), F.max(F.when(~F.col("delivered"), F.col("state"))).alias("before"), F.max("delivered").alias("delivered")
        )
        path = releases.new_release(f"{self.root}/parts")
        about = (PART, "before", "delivered")
        # What an account was before is kept only for those delivered, which the profiles are brought up to date from.
        merged = merged.withColumn("before", F.when(F.col("delivered"), F.col("before")))
        written = expand(merged.select(KEY, "state.*", *about), keep=(*ORDER, *about))
        written.write.partitionBy(PART).option("compression", "zstd").parquet(path)

        changed = self.spark.read.schema(written.schema).parquet(path).filter("delivered")
        profiles = [profile_changes(with_clean_before(changed), self.dimensions)]
        earlier = max((name for kind, name in current if kind == PROFILE), default=None)
        if earlier is not None:
            profiles.append(self.spark.read.parquet(current[PROFILE, earlier]).drop("delivery"))
        profile = releases.write_release(add_profiles(*profiles).select(F.lit(delivery).alias("delivery"), "*"), f"{self.root}/profiles")

        current |= {(PART, name): f"{path}/{PART}={name}" for name in touched} | {(PROFILE, delivery): profile}
        releases.publish(self.spark.createDataFrame([(*key, folder) for key, folder in current.items()], CURRENT_SCHEMA).coalesce(1), f"{self.root}/current")
        return True


def monthly_deliveries(extract: DataFrame, after: str | None) -> Iterator[tuple[str, DataFrame]]:
    """The extract's rows by UTC month of loading, from the month after ``after`` on."""
    loaded = F.col("loaded_at")

    def start(month: dt.date) -> Column:
        return F.timestamp_micros(F.lit(int(dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000))

    def following(month: dt.date) -> dt.date:
        return (month.replace(day=1) + dt.timedelta(days=31)).replace(day=1)

    new = extract if after is None else extract.filter(loaded >= start(following(dt.date.fromisoformat(after))))
    for (month,) in new.select(utc_month(loaded).alias("month")).distinct().orderBy("month").toLocalIterator():
        yield month.isoformat(), extract.filter((loaded >= start(month)) & (loaded < start(following(month))))


def scheduled_refresh(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Apply every month of the extract that ``output_path`` doesn't hold yet; segment profiles after each month.

    Without ``output_path`` all months go to a fresh folder under the session's
    checkpoint location.
    """
    table = RefreshedAccounts(spark, output_path or shared_scratch(spark, "refreshed-accounts"))
    for month, rows in monthly_deliveries(read_extract(spark, source_dir), max(table.deliveries(), default=None)):
        table.apply(month, rows)
    return table.profiles().select(F.to_date("delivery").alias("month"), "dimension", "value", "n", "churned", "segment_mrr", "churned_mrr")
