"""Scans and sinks: CSV header / inferred / declared reads, text lines with
every line ending, schema as data."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from quarry.sinks import write_csv, write_text
from quarry.sources import read_csv_declared, read_csv_header, read_csv_inferred, read_lines, schema_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trips(spark):
    # made-up rows with a comma and quotes inside values, a blank-padded value and a missing one
    src = spark.createDataFrame(
        [(1, 'Heathrow, London', 51.4775), (2, 'say "hi"', None), (3, ' padded ', 40.0)],
        "id int, name string, lat double",
    )
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(src, path)
    header = read_csv_header(spark, path)
    assert [f.dataType for f in header.schema.fields] == [T.StringType()] * 3
    inferred = read_csv_inferred(spark, path, escape='"')
    assert [f.dataType for f in inferred.schema.fields] == [T.IntegerType(), T.StringType(), T.DoubleType()]
    declared = read_csv_declared(spark, path, src.schema, escape='"')
    assert _rows(declared) == _rows(src)


def test_line_scan_splits_every_line_ending(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("one\rtwo\r\nthree\n\nfour")
    assert [r["line"] for r in read_lines(spark, folder).collect()] == ["one", "two", "three", "", "four"]


def test_text_sink_writes_one_column(spark):
    df = spark.createDataFrame([("a, b",), ("",), ("é",)], "value string")
    path = os.path.join(tempfile.mkdtemp(prefix="text-"), "out")
    write_text(df, "value", path)
    assert _rows(read_lines(spark, path, "value")) == _rows(df)


def test_schema_rows(spark):
    df = spark.createDataFrame([(1, "x")], "id bigint, name string")
    assert [tuple(r) for r in schema_rows(df).collect()] == [(1, "id", "bigint", True), (2, "name", "string", True)]
