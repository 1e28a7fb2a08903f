"""Line scan, field counts and both record repairs, including split invariance."""

import os

import pytest
from pyspark.sql import functions as F

from plumage.sources import repair, scan

CASES = {
    "quoted_comma": (['1,"a,b",c'], ['1,"a,b",c']),
    "extra_and_empty": (['1,a,b,c', 'a,,'], ['1,a,b,c', 'a,,']),
    "one_break": (['1,"a', 'b",c'], ['1,"a<br>b",c']),
    "blank_inside": (['1,"a', '', 'b",c'], ['1,"a<br><br>b",c']),
    "blank_before": (['', '1,"a', 'b",c'], ['<br>1,"a<br>b",c']),
    "whole_line_discards": (['1,"a', '2,x,y'], ['2,x,y']),
    "fragment_at_end": (['1,a'], []),
    "short_records_fuse": (['1,a', '2,b', '3,c', '4,d'], ['1,a<br>2,b', '3,c<br>4,d']),
    "commas_in_open_quote": (['1,"a,b,c', 'd",e'], ['1,"a,b,c']),
}


def _lines(spark, cases):
    rows = [(k, i + 1, line) for k, (ls, _) in cases.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def _by_file(df, col="record"):
    out = {}
    for r in df.orderBy("file", "first_line").collect():
        out.setdefault(r.file, []).append(r[col])
    return out


def test_compat_repair_cases(spark):
    got = _by_file(repair.repair_records_compat(_lines(spark, CASES), min_fields=3))
    assert {k: got.get(k, []) for k in CASES} == {k: v for k, (_, v) in CASES.items()}


def test_rejects_account_for_every_line(spark):
    lines = _lines(spark, CASES)
    rejects = repair.repair_rejects(lines, min_fields=3).collect()
    reasons = {(r.file, r.first_line): r.reason for r in rejects}
    assert reasons[("whole_line_discards", 1)] == "complete_line"
    assert reasons[("fragment_at_end", 1)] == "end_of_file"
    assert reasons[("commas_in_open_quote", 2)] == "end_of_file"
    kept = repair.repair_records_compat(lines, min_fields=3)
    n_kept = sum(r.record.count("<br>") + 1 for r in kept.collect())
    n_lost = sum(r.last_line - r.first_line + 1 for r in rejects)
    assert n_kept + n_lost == lines.count()


def test_default_repair_loses_no_line(spark):
    lines = _lines(spark, CASES)
    got = _by_file(repair.repair_records(lines, skip_header=False))
    assert got["one_break"] == ['1,"a<br>b",c']
    assert got["blank_before"] == ['1,"a<br>b",c']
    assert got["whole_line_discards"] == ['1,"a<br>2,x,y']
    assert got["short_records_fuse"] == ['1,a', '2,b', '3,c', '4,d']
    non_blank = lines.where(F.col("line") != "").count()
    records = repair.repair_records(lines, skip_header=False).collect()
    assert sum(r.record.count("<br>") + 1 for r in records) >= non_blank


def test_field_count(spark):
    df = spark.createDataFrame([('1,"a,b",c',), ('1,"a,b,c',), ('a,,',), ('',), ('x',)], "line string")
    assert [r.n for r in df.select(scan.field_count("line").alias("n")).collect()] == [3, 3, 3, 1, 1]


@pytest.mark.parametrize("fn", [repair.repair_records, repair.repair_records_compat,
                                repair.repair_rejects])
@pytest.mark.parametrize("chunk", [2, 3, 7, 64])
def test_repair_ignores_chunking(spark, sf001, fn, chunk):
    lines = spark.read.parquet(os.path.join(sf001, "export_lines.parquet"))
    base = fn(lines)
    chunked = fn(lines, chunk=chunk)
    assert base.exceptAll(chunked).count() == 0 and chunked.exceptAll(base).count() == 0


@pytest.mark.parametrize("chunk", [1, 2, 3])
def test_small_cases_ignore_chunking(spark, chunk):
    lines = _lines(spark, CASES)
    for fn, kw in ((repair.repair_records_compat, {"min_fields": 3}),
                   (repair.repair_rejects, {"min_fields": 3}),
                   (repair.repair_records, {"skip_header": False})):
        a, b = fn(lines, **kw), fn(lines, chunk=chunk, **kw)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, fn.__name__


def test_read_lines_ignores_file_splitting(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(os.path.join(folder, "a"))
    texts = {"a/one.csv": [f"line {i}," * (i % 5) for i in range(300)] + ["", "last"],
             "two.csv": ["x", "", "y\r", "z"]}
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    want = {(n, i + 1, line) for n, ls in texts.items() for i, line in enumerate(ls)}
    whole = {tuple(r) for r in scan.read_lines(spark, folder).collect()}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        split = {tuple(r) for r in scan.read_lines(spark, folder).collect()}
        parts = spark.read.text(folder + "/a").rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert parts > 1
    assert whole == want and split == want


def test_read_lines_survives_new_splits_before_the_read(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    want = {("one.csv", i + 1, f"line {i}") for i in range(3000)}
    with open(os.path.join(folder, "one.csv"), "w") as fh:
        fh.write("".join(f"line {i}\n" for i in range(3000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for before, after in ((old, "2048"), ("2048", "5000"), ("2048", old)):
        try:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
            lines = scan.read_lines(spark, folder)
            spark.conf.set("spark.sql.files.maxPartitionBytes", after)
            rows = [tuple(r) for r in lines.collect()]
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        assert len(rows) == len(want) and set(rows) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_line_accounted_once(spark, folder):
    from tests.conftest import data_dir
    lines = spark.read.parquet(os.path.join(data_dir(), folder, "export_lines.parquet"))
    per_file = {r.file: r.n for r in lines.groupBy("file").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = repair.repair_records_compat(lines)
    lost = repair.repair_rejects(lines)
    pieces = F.size(F.split(F.col("record"), "<br>", -1))
    kept_n = {r.file: r.n for r in kept.groupBy("file").agg(F.sum(pieces).alias("n")).collect()}
    lost_n = {r.file: r.n for r in lost.groupBy("file").agg(
        F.sum(F.col("last_line") - F.col("first_line") + 1).alias("n")).collect()}
    for f, n in per_file.items():
        assert kept_n.get(f, 0) + lost_n.get(f, 0) == n, f
    assert lost.where(~F.col("reason").isin("complete_line", "end_of_file")).count() == 0
    records = repair.repair_records(lines)
    body = lines.where((F.col("line_no") > 1))
    non_blank = body.where(F.col("line") != "").count()
    joined = records.agg(F.sum(pieces)).first()[0]
    blank_inside = joined - non_blank
    assert 0 <= blank_inside <= body.where(F.col("line") == "").count()
    assert records.select("file", "first_line").distinct().count() == records.count()


def test_record_sink_replaces_earlier_content(spark, scratch):
    from plumage.sources.sinks import write_records
    lines = _lines(spark, CASES)
    records = repair.repair_records_compat(lines, min_fields=3)
    target = os.path.join(scratch, "records")
    write_records(records, target)
    again = write_records(records, target)
    assert again.count() == records.count()
    assert again.exceptAll(records.select("record")).count() == 0


def test_parse_by_header_names(spark):
    from plumage.sources import csv as csvs
    # Made-up records: two files whose headers order the columns differently.
    rows = [("a", 2, '1,"x, y",male', "unit_id,text,gender"),
            ("b", 2, 'female,2,"z ""q"""', "gender,unit_id,text"),
            ("b", 3, 'male,3', "gender,unit_id,text")]
    df = spark.createDataFrame(rows, "file string, first_line bigint, record string, header string")
    out = {(r.file, r.first_line): (r.unit_id, r.text, r.gender) for r in
           csvs.parse_records(df, columns=("unit_id", "text", "gender", "handle"), width=3,
                              required=("text", "gender")).collect()}
    assert out == {("a", 2): ("1", "x, y", "male"), ("b", 2): ("2", 'z "q"', "female"),
                   ("b", 3): ("3", None, "male")}
    bad = spark.createDataFrame([("c", 2, "1,a", "unit_id,text")], df.schema)
    with pytest.raises(Exception, match="lacks used columns"):
        csvs.parse_records(bad, width=2, required=("gender",)).collect()


def test_multi_line_csv_read(spark, scratch):
    from plumage.sources import csv as csvs
    path = os.path.join(scratch, "raw.csv")
    with open(path, "w", newline="") as fh:
        fh.write('a,b,c\n1,"two\nlines",x\n2,"say ""hi"", ok",y\n')
    rows = csvs.read_csv(spark, path, ("a", "b", "c"), header=True, multi_line=True).collect()
    assert [tuple(r) for r in rows] == [("1", "two\nlines", "x"), ("2", 'say "hi", ok', "y")]


def test_file_names_are_kept_apart(spark, scratch):
    folder = os.path.join(scratch, "a folder+")
    os.makedirs(folder)
    names = ["a+b.csv", "a b.csv", "a%20b.csv", "a[b].csv"]
    for name in names:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(name + "\n")
    rows = scan.read_lines(spark, folder).collect()
    assert sorted((r.file, r.line_no, r.line) for r in rows) == sorted((n, 1, n) for n in names)
    some = scan.read_lines(spark, folder, files=[os.path.join(folder, n) for n in names[::3]]).collect()
    assert sorted(r.file for r in some) == sorted(names[::3])
