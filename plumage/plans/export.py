"""Jobs that start from a folder of raw export files.

``repair_and_clean_export``: read the files as ordered lines, rejoin quoted
line breaks, parse with each file's header, clean.

``export_to_model_report``: the whole job - repair, write the repaired
records (replacing earlier output), read them back as CSV with the header's
all-string schema, clean, featurise, split, train both models and report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.functions.values import whole_integer
from plumage.operators.cleaning import clean_profiles, loss_reason
from plumage.operators.features import FeatureSpec
from plumage.plans import jobs
from plumage.schema import KEY, RECORD_WIDTH
from plumage.session import write_table
from plumage.sources import csv as csvs
from plumage.sources.repair import repair_records, repair_records_compat
from plumage.sources.scan import read_lines
from plumage.sources.sinks import write_records


def clean_parsed(parsed: DataFrame, compat: bool = False) -> DataFrame:
    """Clean parsed all-string export rows; ``unit_id`` must be a whole integer."""
    return clean_profiles(parsed.withColumn(KEY, whole_integer(KEY)), compat=compat)


def parse_export(spark: SparkSession, folder: str) -> DataFrame:
    """``file, first_line`` and the 26 export columns of every repaired record."""
    return csvs.parse_records(repair_records(read_lines(spark, folder), with_header=True))


def repair_and_clean_export(spark: SparkSession, folder: str, work_dir: str) -> DataFrame:
    """The cleaned profile table of an export folder, written under ``work_dir``."""
    return write_table(clean_parsed(parse_export(spark, folder)), f"{work_dir}/clean")


def audit_export(lines: DataFrame, work_dir: str) -> DataFrame:
    """What became of every record of every export file: one row per file of ``(file, line_no, line)``.

    ``lines`` are physical lines, ``records`` those that the repair makes of
    them, of which ``joined`` take several lines; ``too_short`` and
    ``too_long`` have fewer or more fields than the header's width.  Each
    record has one outcome: ``bad_label``, ``incomplete`` or ``cleaned``.  Lost
    records are written to ``work_dir/lost`` with their place, reason and text.
    """
    records = repair_records(lines, with_header=True, with_lines=True).withColumn("fields", csvs.count_fields("record"))
    parsed = csvs.parse_records(records, keep=("file", "first_line", "lines", "fields", "record"))
    reason = loss_reason()
    judged = write_table(parsed.select("file", "first_line", "lines", "fields", reason.alias("reason"),
                                       F.when(reason.isNotNull(), F.col("record")).alias("record")), f"{work_dir}/records")
    write_table(judged.where("reason is not null").select("file", "first_line", "reason", "record"), f"{work_dir}/lost")
    counts = {
        "records": F.lit(True), "joined": F.col("lines") > 1,
        "too_short": F.col("fields") < RECORD_WIDTH, "too_long": F.col("fields") > RECORD_WIDTH,
        "bad_label": F.coalesce(F.col("reason") == "bad_label", F.lit(False)),
        "incomplete": F.coalesce(F.col("reason") != "bad_label", F.lit(False)), "cleaned": F.col("reason").isNull()}
    found = judged.groupBy("file").agg(*[F.count_if(c).alias(name) for name, c in counts.items()])
    files = lines.groupBy("file").agg(F.count("*").alias("lines"))
    return files.join(found, "file", "left").na.fill(0, list(counts))


def shared_header(lines: DataFrame) -> list[str]:
    """The one header all files share (checked), as column names."""
    headers = csvs.header_names(lines)
    csvs.check_headers(headers)
    names = [r.names for r in headers.select("names").distinct().limit(2).collect()]
    if len(names) != 1:
        raise ValueError("export files disagree on their header")
    return list(names[0])


def export_to_model_report(spark: SparkSession, folder: str, work_dir: str,
                           compat: bool = False) -> DataFrame:
    """Metrics per model and split, from raw export files to a written report.

    ``compat`` gives the historic run: field-count repair, lenient dates,
    features fitted on all rows, and the split by the key's text as it stands.
    That repair fuses some records, whose fragments then stand as time zones.
    The more records, the more such levels; all are kept, and the trees get
    more than 160 bins where there are more levels than that.
    """
    lines = read_lines(spark, folder)
    names = shared_header(lines)
    records = repair_records_compat(lines).where("first_line > 1") if compat else repair_records(lines)
    repaired = f"{work_dir}/repaired"
    write_records(records, repaired)
    parsed = csvs.read_records(spark, repaired, names)
    if compat:
        clean = clean_profiles(parsed.withColumn(KEY, F.coalesce(KEY, F.lit(""))), compat=True)
    else:
        clean = clean_parsed(parsed)
    return jobs.train_and_compare(clean, work_dir, FeatureSpec(every_level=compat), fit_on_all=compat)
