"""From export files to a report; all records are made up."""

import os

import pytest

from plumage.plans.export import export_to_model_report
from plumage.schema import CLASSES, EXPORT_COLUMNS


def test_report_with_more_time_zones_than_bins(spark, scratch):
    known = {"created": "1/2/14 3:04", "tweet_created": "10/26/15 5:06", "fav_number": "1", "tweet_count": "2",
             "link_color": "0084B4", "sidebar_color": "C0DEED", "text": "good day", "description": "made up"}
    records = [known | {"unit_id": str(i), "gender": CLASSES[i % 3], "user_timezone": f"zone {i % 200}"} for i in range(600)]
    os.mkdir(f"{scratch}/files")
    with open(f"{scratch}/files/export.csv", "w") as file:
        file.write(",".join(EXPORT_COLUMNS) + "\n")
        file.writelines(",".join(r.get(c, "") for c in EXPORT_COLUMNS) + "\n" for r in records)

    report = export_to_model_report(spark, f"{scratch}/files", f"{scratch}/compat", compat=True).collect()
    assert sorted((r.model, r.split) for r in report) == [
        (m, s) for m in ("decision_tree", "random_forest") for s in ("test", "train")]
    assert sum(r.rows for r in report) == 2 * len(records)
    with pytest.raises(ValueError, match="bin limit"):
        export_to_model_report(spark, f"{scratch}/files", f"{scratch}/strict")
