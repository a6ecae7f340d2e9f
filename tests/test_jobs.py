"""Job behaviour beyond the rows: approximate answers within their bounds,
loads that write, replace and quarantine, sinks that refuse to overwrite,
schema checks that fail before writing, and the one-pass / cached jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.plans import access_logs, airports, listings, makerspaces, numbers, survey, words
from quarry.sinks import read_written, write_table
from rows import duck, duck_rows


def _new_dir(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="jobs-"), name)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_hosts_estimate_within_5_percent(spark, folder_name):
    from rows import data_root

    folder = os.path.join(data_root(), folder_name)
    exact = {r["log_date"]: r["n"] for r in access_logs.access_log_requests(spark, folder).groupBy("log_date").agg(
        F.count_distinct("host").alias("n")).collect()}
    got = {r["log_date"]: r["hosts_estimate"] for r in access_logs.distinct_hosts_approx(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distinct_words_estimate_within_5_percent(spark, sf001):
    per_file = spark.read.parquet(os.path.join(sf001, "text_lines.parquet")).select(
        "file", F.explode(F.transform(F.regexp_extract_all("line", F.lit(r"[\p{L}\p{N}]+"), 0), F.lower)).alias("w"))
    exact = {r["file"]: (r["d"], r["n"]) for r in per_file.groupBy("file").agg(
        F.count_distinct("w").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    got = {r["file"]: (r["words_estimate"], r["words"]) for r in words.distinct_words_approx(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for f, (d, n) in exact.items():
        assert got[f][1] == n and abs(got[f][0] - d) <= 0.05 * d


def test_median_salary_rank_bound(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "survey_responses.parquet")).filter(
        "country is not null and salary_midpoint is not null").select("country", "salary_midpoint").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["country"], []).append(r["salary_midpoint"])
    got = {r["country"]: (r["median_salary"], r["answers"])
           for r in survey.median_salary_by_country_approx(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for c, values in groups.items():
        values.sort()
        n = len(values)
        m, answers = got[c]
        assert answers == n and m in values
        ranks = [i + 1 for i, v in enumerate(values) if v == m]
        assert any(abs(rank - n / 2) <= 0.01 * n + 1 for rank in ranks)


def test_union_sample_bounds_and_seed(spark, sf001):
    population = access_logs.union_log_days(spark, sf001)
    n = population.count()
    a = access_logs.union_log_sample(spark, sf001, seed=7)
    b = access_logs.union_log_sample(spark, sf001, seed=7)
    size = a.count()
    assert abs(size - 0.1 * n) <= 4 * (0.1 * n) ** 0.5 + 1
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.join(population, ["log_date", "line"], "left_anti").count() == 0


def test_union_of_one_day_twice_doubles_it(spark, sf001):
    one = access_logs.union_log_days(spark, sf001, "2025-07-01", "2025-07-01").count()
    half = access_logs.union_log_days(spark, sf001, "2025-07-01", "2025-07-02").filter(
        F.col("log_date") == F.lit("2025-07-01").cast("date")).count()
    assert one == 2 * half


def test_access_log_load_replaces_days(spark, sf001):
    table, quarantine = _new_dir("requests"), _new_dir("bad")
    report = access_logs.load_access_logs(spark, sf001, table, quarantine)
    full = read_written(spark, table).count()
    access_logs.load_access_logs(spark, sf001, table, quarantine, days=["2025-07-01"])
    assert read_written(spark, table).count() == full
    assert full == report.agg(F.sum(F.col("valid") - F.col("repeats"))).first()[0]
    assert read_written(spark, quarantine).filter("reason is null").count() == 0


def test_log_quality_kinds_sum_to_lines(spark, odd):
    bad = access_logs.log_file_quality(spark, odd).filter(
        F.col("headers") + F.col("empty") + F.col("invalid") + F.col("valid") != F.col("lines"))
    assert bad.count() == 0


def test_text_sinks_refuse_existing_folder(spark, sf001):
    out = _new_dir("usa")
    airports.write_airports_in_usa(spark, sf001, out)
    back = spark.read.text(out).count()
    assert back == airports.airports_in_usa(spark, sf001).count()
    with pytest.raises(Exception):
        airports.write_airports_in_usa(spark, sf001, out)
    single = _new_dir("usa-one")
    airports.write_airports_in_usa(spark, sf001, single, single_file=True)
    assert len([f for f in os.listdir(single) if f.startswith("part-")]) == 1


def test_airport_load_counts_and_conflicts(spark, odd):
    table, quarantine = _new_dir("airports"), _new_dir("airports-bad")
    counts = airports.load_airports(spark, odd, table, quarantine)
    assert counts["airports"] == airports.airports(spark, odd).count()
    assert counts["quarantined_lines"] == airports.airport_rejects(spark, odd).count()
    ids = read_written(spark, table).groupBy("id").count().filter("count > 1").count()
    assert ids == 0


def test_survey_load_fails_on_schema_before_writing(spark, sf001):
    folder = tempfile.mkdtemp(prefix="bad-survey-")
    spark.read.parquet(os.path.join(sf001, "survey_responses.parquet")).withColumn(
        "age_midpoint", F.col("age_midpoint").cast("string")).write.parquet(os.path.join(folder, "survey_responses.parquet"))
    out = _new_dir("answers")
    with pytest.raises(ValueError):
        survey.load_survey(spark, folder, out)
    assert not os.path.exists(out)


def test_survey_load_rerun_replaces(spark, sf001):
    out = _new_dir("answers")
    first = survey.load_survey(spark, sf001, out)
    assert survey.load_survey(spark, sf001, out) == first
    assert read_written(spark, out).select("response_id").distinct().count() == first


def test_listing_batch_applied_in_place_is_idempotent(spark, sf001):
    table, bad = _new_dir("listings"), _new_dir("listings-bad")
    target, batch = listings.listing_change_sets(spark, sf001)
    write_table(target, table)
    once = listings.apply_listing_batch(spark, table, batch, bad)
    rows_once = sorted(map(tuple, read_written(spark, table).collect()), key=repr)
    twice = listings.apply_listing_batch(spark, table, batch, bad)
    assert once == twice
    assert rows_once == sorted(map(tuple, read_written(spark, table).collect()), key=repr)


def test_listing_and_makerspace_loads(spark, odd):
    assert listings.load_listings(spark, odd, _new_dir("l"), _new_dir("lq")) == listings.valid_listings(spark, odd).count()
    assert makerspaces.load_makerspaces(spark, odd, _new_dir("m"), _new_dir("mq")) == \
        makerspaces.makerspaces_clean(spark, odd).count()


def test_word_count_of_text_file(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    path = os.path.join(folder, "words.txt")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("spark hadoop\r\nspark  hive\rpig \n\n")
    got = {r["word"]: r["count"] for r in words.word_count_of_text(spark, path).collect()}
    assert got == {"spark": 2, "hadoop": 1, "": 2, "hive": 1, "pig": 1}


def test_number_jobs_agree(spark, odd):
    summary = numbers.number_summary(spark, odd).first()
    total = numbers.sum_of_numbers(spark, odd).first()
    product = numbers.numbers_count_and_product(spark, odd).first()
    assert summary["numbers"] == total["numbers"] == product["numbers"]
    assert summary["total"] == total["total"]
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == 0


def test_survey_counters_match_sql(spark, sf001):
    from quarry.plans import survey_sql

    got = [tuple(r) for r in survey.survey_quality_counters(spark, sf001).collect()]
    want = duck(sf001).execute(survey_sql.SURVEY_QUALITY_COUNTERS).fetchall()
    assert got == [tuple(w) for w in want]


def test_reports_from_written_request_table_match_raw(spark, odd):
    table, quarantine = _new_dir("requests"), _new_dir("bad")
    access_logs.load_access_logs(spark, odd, table, quarantine)
    reports = access_logs.request_reports(spark, table)
    assert set(reports) == {"requests_by_response", "top_hosts", "top_urls", "hourly_traffic",
                            "daily_response_classes", "late_log_lines", "host_sessions", "distinct_hosts_approx"}
    for name in ["requests_by_response", "top_hosts", "top_urls", "hourly_traffic", "daily_response_classes",
                 "late_log_lines", "host_sessions"]:
        from_table = sorted(map(tuple, reports[name].collect()), key=repr)
        from_raw = sorted(map(tuple, getattr(access_logs, name)(spark, odd).collect()), key=repr)
        assert from_table == from_raw, name


def test_tables_not_written_here_are_never_replaced(spark, sf001):
    foreign = _new_dir("foreign")
    spark.range(3).write.parquet(foreign)
    with pytest.raises(FileExistsError):
        survey.load_survey(spark, sf001, foreign)
    assert spark.read.parquet(foreign).count() == 3


def test_pair_writers_write_comma_blank_lines(spark, odd):
    out = _new_dir("latitude")
    rows = airports.airports_by_latitude(spark, odd)
    airports.write_name_value_pairs(rows, "name", "latitude", out)
    written = sorted(r["value"] for r in spark.read.text(out).collect())
    assert written == sorted(f"{r['name']}, {r['latitude']}" for r in rows.collect())
    with pytest.raises(Exception):
        airports.write_name_value_pairs(rows, "name", "latitude", out)
