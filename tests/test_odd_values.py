"""Single odd input values must not abort a job; expected rows are written by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.fields import quoted_fields
from quarry.functions.text import blank_tokens
from quarry.plans.access_logs import requests_from_lines
from quarry.plans.airports import airports
from quarry.plans.numbers import number_summary, sum_of_numbers
from quarry.plans.survey import survey_csv_roundtrip
from quarry.sources.tables import read_table


def _write(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


def test_numbers_before_line_ends_and_sums_beyond_bigint(spark, tmp_path):
    high = "999999999999999999"
    lines = ["1 2\r", "3 4 ", " ".join([high] * 10), " ".join(["-" + high] * 10)]
    _write(spark.createDataFrame([(line,) for line in lines], "line string"), tmp_path, "number_lines")
    assert tuple(sum_of_numbers(spark, str(tmp_path)).first()) == (4, 22, 2)
    assert number_summary(spark, str(tmp_path)).first()["total"] == 4


def test_blanks_before_a_carriage_return_are_kept(spark):
    df = spark.createDataFrame([("a \r",), ("a  ",), ("  ",)], "line string")
    assert [row[0] for row in df.select(blank_tokens("line")).collect()] == [["a", "\r"], ["a"], []]


def test_fields_of_a_line_with_many_quotes(spark):
    many = ",".join(['"a,b"'] * 20_000)
    df = spark.createDataFrame([(many,), ('1,"x, y",,',), ('a,"b,c',)], "line string")
    rows = [row[0] for row in df.select(quoted_fields("line")).collect()]
    assert rows == [['"a,b"'] * 20_000, ["1", '"x, y"', "", ""], ['a,"b', "c"]]


def test_altitude_beyond_int_is_missing(spark, tmp_path):
    line = '7,"Field","Town","Land","","",1.5,2.5,3000000000,0,"E","Zone"'
    _write(spark.createDataFrame([(line,)], "line string"), tmp_path, "airport_lines")
    row = airports(spark, str(tmp_path)).first()
    assert (row["id"], row["altitude"]) == (7, None)


def test_time_beyond_the_calendar_is_missing(spark):
    lines = [f"host\t-\t{time}\tGET\t/a\t200\t5" for time in ("12345678901234567", "60")]
    raw = spark.createDataFrame([("f.tsv", dt.date(2025, 7, 1), line) for line in lines], "source_file string, log_date date, line string")
    rows = requests_from_lines(raw).select(F.unix_timestamp("ts")).collect()
    assert {row[0] for row in rows} == {None, 60}


def test_csv_round_trip_keeps_line_ends_and_quotes(spark, sf0001, tmp_path):
    jobs = ["a\nb", "a\rb", "a\r\nb", 'say "x", y', "plain"]
    answers = read_table(spark, sf0001, "survey_responses").orderBy("response_id").limit(1).drop("occupation")
    _write(answers.crossJoin(spark.createDataFrame([(job,) for job in jobs], "occupation string")), tmp_path, "survey_responses")
    back = survey_csv_roundtrip(spark, str(tmp_path), print_schema=False)
    assert sorted(row["occupation"] for row in back.select("occupation").collect()) == sorted(jobs)
