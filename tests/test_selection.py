"""Audit of an export, choice of settings and suspect labels."""

import os

import pytest

from plumage.operators.cleaning import clean_profiles, loss_reason
from plumage.plans.export import audit_export, clean_parsed, parse_export
from plumage.schema import EXPORT_COLUMNS
from plumage.session import run_folder
from plumage.sources.scan import read_lines
from tests.conftest import data_dir


def record(**values) -> str:
    """A made-up export line that passes the cleaning rules, but for ``values``."""
    own = {"unit_id": "1", "gender": "male", "text": "hello", "description": "me", "created": "1/2/15 3:04",
           "tweet_created": "10/26/15 12:40", "fav_number": "1", "tweet_count": "2"} | values
    return ",".join(own.get(c, "") for c in EXPORT_COLUMNS)


#: A record whose text holds a line break, and which ends after it.
TWO_LINES = [record(text='"two').split('"two')[0] + '"two', 'lines",' + "," * 6]


def test_audit_gives_every_record_one_outcome(spark, scratch):
    header = ",".join(EXPORT_COLUMNS)
    files = {
        "a.csv": [header, record(), "", record(gender="Male"), *TWO_LINES,
                  record(fav_number="n/a"), record(description=""), record() + ",extra"],
        "b.csv": [header],
    }
    for name, lines in files.items():
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write("".join(line + "\n" for line in lines))
    work = run_folder(spark, "audit-test")
    rows = {r.file: r.asDict() for r in audit_export(read_lines(spark, scratch), work).collect()}
    assert list(rows["b.csv"].values()) == ["b.csv", 1, 0, 0, 0, 0, 0, 0, 0]
    a = rows["a.csv"]
    assert (a["lines"], a["records"], a["joined"], a["too_long"]) == (9, 6, 1, 1)
    assert (a["bad_label"], a["incomplete"], a["cleaned"]) == (1, 3, 2)
    lost = {r.first_line: r.reason for r in spark.read.parquet(f"{work}/lost").collect()}
    assert lost == {4: "bad_label", 5: "incomplete: tweet_created, tweet_count", 7: "incomplete: fav_number", 8: "incomplete: description"}
    assert clean_parsed(parse_export(spark, scratch)).count() == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reasons_agree_with_the_cleaning_rules(spark, folder):
    records = spark.read.parquet(os.path.join(data_dir(), folder, "profile_records.parquet"))
    kept = clean_profiles(records.where(loss_reason().isNull()))
    assert kept.count() == records.where(loss_reason().isNull()).count() == clean_profiles(records).count()
