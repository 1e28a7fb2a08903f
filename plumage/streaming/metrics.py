"""Running confusion counts and metrics over a stream of predictions.

The stream keeps one state row per (model, split, label, prediction) - at
most groups * classes^2 rows - so state stays small however long the stream
runs.  Each micro-batch emits the complete table as a new version of the output
(``read_latest`` reads it); metrics are derived exactly as in the batch report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumage.operators import evaluation as ev
from plumage.streaming.common import batch_writer, read_table_stream, run


def _start(stream: DataFrame, table: str, checkpoint: str, transform, wait: bool):
    counts = ev.confusion_counts(stream)
    query = (counts.writeStream.outputMode("complete")
             .foreachBatch(batch_writer(table, transform))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run(query) if wait else query


def confusion_counts_stream(spark: SparkSession, path: str, schema: StructType, table: str,
                            checkpoint: str,
                            max_files_per_trigger: int | None = None, wait: bool = True):
    """Keep ``table`` equal to the confusion counts of all predictions so far."""
    stream = read_table_stream(spark, path, schema, max_files_per_trigger)
    return _start(stream, table, checkpoint, lambda batch: batch, wait)


def model_report_stream(spark: SparkSession, path: str, schema: StructType, table: str,
                        checkpoint: str,
                        max_files_per_trigger: int | None = None, wait: bool = True):
    """Keep ``table`` equal to the metrics report of all predictions so far."""
    stream = read_table_stream(spark, path, schema, max_files_per_trigger)
    return _start(stream, table, checkpoint, ev.metrics_from_confusion, wait)
