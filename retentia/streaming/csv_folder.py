"""Read a folder of delivered CSV files continuously, as they arrive.

Each micro-batch holds whole files, so lines get the same numbers as in a batch
read.  A batch's rows and its malformed lines are published as releases of their
own; a batch that runs again after a stop publishes the same files anew, and only
its newest release counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retentia.sources.feed import feed_quarantine, ingest_feed_files, number_lines, stream_csv_text
from retentia.sources.releases import batch_name, publish


def start_csv_folder(
    spark: SparkSession,
    folder: str,
    rows_root: str,
    quarantine_root: str,
    checkpoint_dir: str,
    files_per_batch: int = 1000,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publish the account rows of the folder's files under ``rows_root``, and bad lines under ``quarantine_root``.

    Reads what is there and stops, unless ``processing_time`` says how often to
    look for more.  Both are read with
    :func:`retentia.sources.releases.read_batches`.
    """

    def apply(text: DataFrame, batch_id: int) -> None:
        lines = number_lines(text)
        publish(feed_quarantine(lines), f"{quarantine_root}/{batch_name('batch', batch_id)}")
        publish(ingest_feed_files(lines), f"{rows_root}/{batch_name('batch', batch_id)}")

    writer = stream_csv_text(spark, folder, files_per_batch).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(apply)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
