"""Export files arriving in a watched folder.

The stream carries only the paths of new files; each batch reads their lines
with the batch scan, which splits large files over tasks, then repairs and -
for the cleaning job - parses and cleans them.  A file is complete when it is
listed: the writer must move or link finished files into the folder, as usual
for file sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumage.plans.export import clean_parsed
from plumage.sources import csv as csvs
from plumage.sources.repair import repair_records
from plumage.sources.scan import read_lines
from plumage.streaming.common import ANY_AGE, batch_writer, run


def watch_files(spark: SparkSession, folder: str, glob: str | None = "*.csv",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``(path)``: one row per new file under ``folder``; no content is read."""
    reader = (spark.readStream.format("binaryFile")
              .schema("path string, modificationTime timestamp, length long, content binary")
              .option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select("path")


def new_lines(batch: DataFrame, folder: str) -> DataFrame:
    """``(file, line_no, line)`` of a batch of paths."""
    return read_lines(batch.sparkSession, folder, files=[r.path for r in batch.collect()])


def repaired(lines: DataFrame) -> DataFrame:
    return repair_records(lines)


def cleaned(lines: DataFrame) -> DataFrame:
    return clean_parsed(csvs.parse_records(repair_records(lines, with_header=True)))


def _start(spark, folder, table, checkpoint, glob, transform, wait):
    query = (watch_files(spark, folder, glob).writeStream
             .foreachBatch(batch_writer(table, lambda batch: transform(new_lines(batch, folder))))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run(query) if wait else query


def repair_export_stream(spark: SparkSession, folder: str, table: str, checkpoint: str,
                         glob: str | None = "*.csv", wait: bool = True):
    """Append the repaired records of every new file to ``table``."""
    return _start(spark, folder, table, checkpoint, glob, repaired, wait)


def clean_export_stream(spark: SparkSession, folder: str, table: str, checkpoint: str,
                        glob: str | None = "*.csv", wait: bool = True):
    """Append the cleaned profile rows of every new file to ``table``."""
    return _start(spark, folder, table, checkpoint, glob, cleaned, wait)
