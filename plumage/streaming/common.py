"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plumage.session import file_system

#: The file source skips files that are older than the newest one by more than this.  No
#: file is, so late deliveries are read whatever their time stamps.
ANY_AGE = "1000000d"


def read_table_stream(spark: SparkSession, path: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table at ``path``, one file or a folder of files, as a stream."""
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The source takes a single file only where it is the match of a pattern.
    return reader.parquet(f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]")


def batch_writer(table: str, transform: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """A ``foreachBatch`` function writing ``transform(batch)`` to ``table/batch_id=N``.

    A replayed batch id overwrites its own partition only, so output is
    exactly once whatever the restarts.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return write


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest finished batch of a table whose every batch is the whole result.

    Readers always find one, also while the stream writes the next.
    """
    files, pattern = file_system(spark, f"{table}/batch_id=*/_SUCCESS")
    done = [int(f.getPath().getParent().getName().split("=")[1]) for f in files.globStatus(pattern)]
    return spark.read.parquet(f"{table}/batch_id={max(done)}")


def read_newest_rows(spark: SparkSession, table: str, key: str) -> DataFrame:
    """The rows that each key's newest batch holds, of a table whose batches hold only the keys they touch."""
    rows = spark.read.parquet(table)
    newest = rows.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, [key, "batch_id"], "left_semi").drop("batch_id")


def run(query: StreamingQuery, timeout: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination(timeout)
    if query.exception():
        raise query.exception()
    return query
