"""Loads and batches that are cut off and run again, day reloads, and log results as text."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry import sinks
from quarry.plans import access_logs
from quarry.session import work_dir
from quarry.sinks import read_written, write_table
from quarry.streaming import jobs
from quarry.streaming.sinks import read_versioned, versioned_writer

HEADER = access_logs.HEADER_LINE


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def cut_off(self, name, load):
    raise OSError("cut off")


def test_a_load_that_is_cut_off_leaves_the_table_and_can_be_rerun(spark, monkeypatch):
    path = work_dir(spark, "test-load")
    old, new = spark.range(5), spark.range(10, 12)
    for table, want in ((old, None), (new, old)):
        with monkeypatch.context() as broken:
            broken.setattr(sinks._Folder, "finish", cut_off)
            with pytest.raises(OSError):
                write_table(table, path)
        if want is None:
            with pytest.raises(FileNotFoundError):
                read_written(spark, path)
        else:
            assert rows_of(read_written(spark, path)) == rows_of(want)
        write_table(table, path)
        assert rows_of(read_written(spark, path)) == rows_of(table)


def test_a_batch_that_is_cut_off_is_replayed_once(spark, monkeypatch):
    path = work_dir(spark, "test-batches")
    write = versioned_writer(path, ["word"])
    first, second = (spark.createDataFrame(rows, "word string, n long") for rows in ([("a", 1), ("b", 1)], [("a", 2)]))
    write(first, 0)
    with monkeypatch.context() as broken:
        broken.setattr(sinks._Folder, "finish", cut_off)
        with pytest.raises(OSError):
            write(second, 1)
    assert rows_of(read_versioned(spark, path, ["word"], first.schema)) == [("a", 1), ("b", 1)]
    write(second, 1)
    write(first, 0)
    assert rows_of(read_versioned(spark, path, ["word"], first.schema)) == [("a", 2), ("b", 1)]


def log_folder(spark, lines: list[tuple[str, str]]) -> str:
    folder = work_dir(spark, "test-logs")
    rows = [(f"access_{day}.tsv", day, line) for day, line in lines]
    spark.createDataFrame(rows, "source_file string, day string, line string").select(
        "source_file", F.col("day").cast("date").alias("log_date"), "line").write.parquet(f"{folder}/access_logs.parquet")
    return folder


def request(host: str, second: int) -> str:
    return f"{host}\t-\t{second}\tGET\t/\t200\t10"


def test_a_corrected_day_leaves_no_old_rows(spark):
    a, b = "2025-07-01", "2025-07-02"
    before = log_folder(spark, [(a, HEADER), (a, request("x", 1751328000)), (a, "broken"), (b, request("y", 1751414400)), (b, "bad")])
    after = log_folder(spark, [(a, HEADER), (a, request("z", 1751328000)), (a, request("z", 1751328001))])
    table, quarantine = work_dir(spark, "test-requests"), work_dir(spark, "test-quarantine")
    access_logs.load_access_logs(spark, before, table, quarantine)
    report = access_logs.load_access_logs(spark, after, table, quarantine, days=[a])
    assert rows_of(read_written(spark, table).select("host")) == [("y",), ("z",), ("z",)]
    assert rows_of(read_written(spark, quarantine).select("line")) == [("bad",)]
    assert [row["valid"] for row in report.collect()] == [2]
    access_logs.load_access_logs(spark, after, table, quarantine, days=[b])
    assert rows_of(read_written(spark, table).select("host")) == [("z",), ("z",)]


def test_the_stream_continues_a_table_of_the_batch_load(spark):
    day = "2025-07-01"
    lines = [(day, request("x", 1751328000)), (day, request("y", 1751331600))]
    table, checkpoint, output = (work_dir(spark, f"test-{name}") for name in ("requests", "checkpoint", "hours"))
    access_logs.load_access_logs(spark, log_folder(spark, lines[:1]), table, work_dir(spark, "test-quarantine"))
    both = log_folder(spark, lines)
    got = jobs.stream_access_log_ingest(spark, both, table=table, checkpoint=checkpoint)
    assert rows_of(got.select("host")) == [("x",), ("y",)]
    fresh = jobs.stream_hourly_traffic(spark, both, output=output)
    assert rows_of(fresh) == rows_of(access_logs.hourly_traffic(spark, both).select("hour", "requests", "total_bytes"))


def test_log_results_are_written_as_text_once(spark, sf001):
    for write, rows, column in (
        (access_logs.write_union_log_days, access_logs.union_log_days, "line"),
        (access_logs.write_union_log_sample, access_logs.union_log_sample, "line"),
        (access_logs.write_same_hosts, access_logs.same_hosts_both_days, "host"),
    ):
        out = os.path.join(work_dir(spark, "test-text"), "out")
        write(spark, sf001, out)
        written = spark.read.text(out, lineSep="\n")
        assert rows_of(written) == rows_of(rows(spark, sf001).select(column))
        with pytest.raises(Exception, match="exist"):
            write(spark, sf001, out)
