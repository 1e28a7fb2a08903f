"""Writers of repaired records and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_records(records: DataFrame, path: str, column: str = "record") -> DataFrame:
    """Write one record per line as text at ``path``, replacing its earlier content.

    Returns the folder read back, one row per record.
    """
    records.select(column).write.mode("overwrite").option("lineSep", "\n").text(path)
    return records.sparkSession.read.option("lineSep", "\n").text(path) \
        .withColumnRenamed("value", column)
