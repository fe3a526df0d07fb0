"""Streaming upkeep of the current panel table from appended records.

Each micro-batch is written to a folder named by its id, under the batch clean-up's rules (latest
``received_at`` wins, ties to the larger record id, repeats counted once, records without a year set aside).
Lateness never drops a record: the fold keeps every record id and compares ordering fields, not arrival order.
A batch replayed after a restart replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelfit.plans.merge import PANEL, current_from_batches
from panelfit.session import new_shared_dir
from panelfit.sources.files import table_stream
from panelfit.sources.tables import read_table


def start_merge(spark: SparkSession, records_stream: DataFrame, root: str, available_now: bool = True):
    """Start the upsert stream keeping its batches and checkpoint below ``root``."""
    writer = (records_stream.writeStream.foreachBatch(lambda batch, batch_id: PANEL.write_batch(batch, f"{root}/table", batch_id))
              .option("checkpointLocation", f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_merge_panel(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Read the records table as a stream, upsert every micro-batch, return the current table."""
    root = root or new_shared_dir(spark, "panel_stream")
    q = start_merge(spark, table_stream(spark, data_dir, "area_years"), root)
    q.awaitTermination()
    return current_from_batches(spark, f"{root}/table", read_table(spark, data_dir, "countries"))
