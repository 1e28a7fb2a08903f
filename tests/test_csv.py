"""Parsing of export records that strain CSV readers; all records are made up."""

import pytest

from plumage.plans.export import clean_parsed
from plumage.schema import EXPORT_COLUMNS
from plumage.sources import csv as csvs

RECORDS = {
    'a,"b, c",d': ["a", "b, c", "d"],
    'a, "b, c",d': ["a", ' "b, c"', "d"],
    'a,"say ""hi"", ok",': ["a", 'say "hi", ok', None],
    'a,"",""""': ["a", None, '"'],
    'a,"b\rc",d\r': ["a", "b\rc", "d\r"],
    'a,"never, closed': ["a", "never, closed"],
    "": [None],
}


def test_fields(spark):
    df = spark.createDataFrame([(r,) for r in RECORDS], "record string")
    assert [r.f for r in df.select(csvs.fields("record").alias("f")).collect()] == list(RECORDS.values())


def test_record_of_very_many_fields(spark):
    df = spark.createDataFrame([(",".join(map(str, range(25_000))),)], "record string")
    assert df.select(csvs.fields("record").alias("f")).first().f == [str(i) for i in range(26)]


def test_header_check_survives_later_projections(spark):
    header = ",".join(c for c in EXPORT_COLUMNS if c != "text")
    df = spark.createDataFrame([("f", 2, "1,2", header)],
                               "file string, first_line bigint, record string, header string")
    with pytest.raises(Exception, match="lacks used columns: text"):
        clean_parsed(csvs.parse_records(df)).collect()


def test_types_are_inferred_from_all_records(spark, scratch):
    path = f"{scratch}/records"
    spark.createDataFrame([("1,x",), ("2,007,1.5,true",), ("30000000000,y,2",)], "value string").write.text(path)
    df = csvs.infer_types(csvs.read_records(spark, path, ("a", "b", "c", "d", "e")))
    assert dict(df.dtypes) == {"a": "bigint", "b": "string", "c": "double", "d": "boolean", "e": "string"}
    assert df.where("c = 1.5 and b = '007'").count() == 1
