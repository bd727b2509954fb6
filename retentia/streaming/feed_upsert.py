"""Apply partner feed files to the accounts table continuously, as they arrive.

A Structured Streaming file source reads the delivered line files; every
micro-batch is parsed, its malformed lines are quarantined, and its account
states are upserted into the table with ``foreachBatch``.

The table is a base plus change sets, so a micro-batch costs as much as its
own files, not as much as the table::

    <table_root>/base=start/                stored states before any feed file
    <table_root>/base=<batch id>/           every state up to that batch (compaction)
    <table_root>/changes/batch=<batch id>/  the latest state per account of one batch

Each of these holds releases (see :mod:`retentia.sources.releases`), of which
the newest finished one counts.  Readers take the newest complete base and every complete change set after it
and keep the greatest state per account (the same one-pass dedupe the extract
goes through).  Every ``compact_every`` batches the batch also writes a new
base, which bounds how many change sets a read merges.  So:

* a restart re-runs the last unfinished batch with exactly the same files
  (the source's offset log in the checkpoint pins them) and writes that
  batch's releases anew: no file is lost or applied twice;
* readers never see a half-written change set or base, and nothing is ever
  overwritten or deleted.

The upsert keeps the greatest state per account under a total order, so the
table is the same whatever the batch boundaries and compaction points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retentia.operators.merge import STORED_COLUMNS, feed_states, upsert, visible
from retentia.schema import FEED_LINE_SCHEMA
from retentia.sources.feed import feed_quarantine, ingest_feed_files
from retentia.sources.releases import batch_name, batch_releases, publish

START_FOLDER = "base=start"
CHANGES_FOLDER = "changes"
DEFAULT_COMPACT_EVERY = 16


def stored_table(spark: SparkSession, table_root: str, upto: int | None = None) -> DataFrame:
    """Stored states (ordering keys included) as of batch ``upto`` (default: latest)."""
    root = table_root.rstrip("/")
    bases = {i: path for i, path in batch_releases(spark, root, "base").items() if upto is None or i <= upto}
    if not bases:
        raise FileNotFoundError(f"no complete base under {table_root}")
    since = max(bases)
    changes = [
        path
        for i, path in sorted(batch_releases(spark, f"{root}/{CHANGES_FOLDER}", "batch").items())
        if i > since and (upto is None or i <= upto)
    ]
    current = spark.read.parquet(bases[since])
    if not changes:
        return current.select(*STORED_COLUMNS)
    return upsert(current, spark.read.schema(current.schema).parquet(*changes))


def read_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current accounts table (hidden ordering keys dropped)."""
    return visible(stored_table(spark, table_root))


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """The malformed lines of every batch so far."""
    return spark.read.parquet(*batch_releases(spark, quarantine_root.rstrip("/"), "batch").values())


def ensure_base(spark: SparkSession, base_states: DataFrame, table_root: str) -> None:
    """Write the starting table (the stored extract states) once."""
    root = table_root.rstrip("/")
    if -1 not in batch_releases(spark, root, "base"):
        publish(base_states.select(*STORED_COLUMNS), f"{root}/{START_FOLDER}")


def apply_batch(
    spark: SparkSession,
    lines: DataFrame,
    batch_id: int,
    table_root: str,
    quarantine_root: str,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> None:
    """Quarantine a batch's bad lines, store its states, and compact when due."""
    root = table_root.rstrip("/")
    publish(feed_quarantine(lines), f"{quarantine_root.rstrip('/')}/{batch_name('batch', batch_id)}")
    states = feed_states(ingest_feed_files(lines)).select(*STORED_COLUMNS)
    publish(states, f"{root}/{CHANGES_FOLDER}/{batch_name('batch', batch_id)}")
    due = compact_every > 0 and (batch_id + 1) % compact_every == 0
    # A re-run batch whose base was already written finds it complete and keeps it.
    if due and batch_id not in batch_releases(spark, root, "base"):
        publish(stored_table(spark, root, upto=batch_id), f"{root}/{batch_name('base', batch_id)}")


def start_feed_upsert(
    spark: SparkSession,
    feed_dir: str,
    base_states: DataFrame,
    table_root: str,
    quarantine_root: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> StreamingQuery:
    """Start the streaming upsert of feed line files found under ``feed_dir``.

    ``base_states`` is the stored form of the accounts before any feed file
    (see :func:`retentia.operators.merge.extract_states`).  With
    ``available_now`` the query applies every file present and stops;
    otherwise it keeps polling at ``processing_time``.  Every
    ``compact_every`` batches a new base is written (0 never compacts).
    """
    ensure_base(spark, base_states, table_root)
    lines = (
        spark.readStream.schema(FEED_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(feed_dir)
    )
    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: apply_batch(spark, batch, batch_id, table_root, quarantine_root, compact_every)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
