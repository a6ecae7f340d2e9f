"""CSV profiles, the public makerspace table, the salary hold-out and medians on rows that the tests build."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

from quarry.operators.medians import group_medians
from quarry.operators.profile import profile_columns, profile_csv
from quarry.plans.makerspace_release import makerspaces_public_release, publish_makerspaces
from quarry.plans.salary_holdout import FEATURES, holdout_report, predict_held_out, salary_model_holdout
from quarry.session import work_dir
from quarry.sinks import read_written, write_csv
from quarry.sources.files import read_csv_inferred


def test_profile_finds_types_gaps_and_values(spark):
    rows = [("1", "5", "1.0", " a", None, "7", "1e3"), ("01", "3000000000", "1", "A", "", "", "-.5"), ("+1", "-5", "1.50", "a, \"b\"\nc", None, "x", "2."),
            (None, "5", "", "a", "", "7", "1000"), ("1", "5", "1.0", " a", None, "7", "1e3")]
    table = spark.createDataFrame(rows, "`a.b` string, big string, price string, town string, nothing string, mixed string, `last one` string")
    want = {
        ("a.b", 1, "int", 4, 1, 1), ("big", 2, "bigint", 5, 0, 3), ("price", 3, "double", 4, 1, 2), ("town", 4, "string", 5, 0, 4),
        ("nothing", 5, "string", 0, 5, 0), ("mixed", 6, "string", 4, 1, 2), ("last one", 7, "double", 5, 0, 3),
    }
    assert {tuple(row) for row in profile_columns(table).collect()} == want
    path = work_dir(spark, "test-profile")
    write_csv(table.repartition(3), path)
    assert {tuple(row) for row in profile_csv(spark, path).collect()} == want
    assert {tuple(row)[2:] for row in profile_columns(table.limit(0)).collect()} == {("string", 0, 0, 0)}


def test_profile_agrees_with_inferred_types(spark, sf001):
    path = work_dir(spark, "test-listings")
    write_csv(spark.read.parquet(f"{sf001}/listings.parquet"), path)
    inferred = {f.name: f.dataType.simpleString() for f in read_csv_inferred(spark, path).schema.fields}
    assert {row["column_name"]: row["type"] for row in profile_csv(spark, path).collect()} == inferred


def test_released_makerspaces_are_never_alone(spark, sf001):
    released = makerspaces_public_release(spark, sf001)
    groups = released.groupBy("district", "region", "size_cluster").count()
    assert groups.filter("count < 5").isEmpty()
    path = work_dir(spark, "test-release")
    for _ in range(2):
        counts = publish_makerspaces(spark, sf001, path)
    assert counts["district"] + counts["region"] == read_written(spark, path).count() == released.count()
    assert sum(counts.values()) == spark.read.parquet(f"{sf001}/makerspaces.parquet").distinct().count()


def test_held_out_salaries_change_no_prediction(spark):
    rng = random.Random(9)
    rows = []
    for i in range(4000):
        country, job = rng.choice(["A", "B", "C", None]), rng.choice(["dev", "ops"])
        salary = {"A": 90_000.0, "B": 30_000.0}.get(country, 60_000.0) + rng.gauss(0, 5000)
        rows.append((i, "only here" if i == 5 else country, job, None, rng.choice(["20-24", None]), None if i % 11 == 0 else salary))
    schema = f"response_id long, {', '.join(f'{name} string' for name in FEATURES)}, salary_midpoint double"
    got = {row["response_id"]: row for row in predict_held_out(spark.createDataFrame(rows, schema)).collect()}
    assert got.keys() == {i for i in range(0, 4000, 5) if i % 11}
    row = got[5]
    assert row["mae"] < 0.5 * row["baseline_mae"]
    changed = [(*r[:-1], r[-1] and r[-1] * 3 if r[0] % 5 == 0 else r[-1]) for r in rows]
    again = {row["response_id"]: row["predicted"] for row in predict_held_out(spark.createDataFrame(changed, schema)).collect()}
    assert all(abs(again[i] - got[i]["predicted"]) < 1e-3 for i in got)
    assert predict_held_out(spark.createDataFrame(rows, schema).filter("response_id % 5 = 0")).collect() == []


def test_salary_error_on_the_survey(spark, sf001):
    report = holdout_report(spark, sf001)
    assert report["held_out"] == salary_model_holdout(spark, sf001).count() > 100
    assert report["mae"] < 1.1 * report["baseline_mae"]


def test_medians_of_large_and_small_groups(spark):
    rng = random.Random(4)
    rows = [("hot", rng.choice([rng.lognormvariate(3, 2), 7.5])) for _ in range(3000)] + [("one", 1.0), ("two", 1.0), ("two", 1e9), ("same", 3.0), ("same", 3.0)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    got = {row["key"]: (row["n"], row["median"]) for row in group_medians(spark.createDataFrame(rows + [("one", None), (None, 2.0)], "key string, value double"), ["key"], "value").collect()}
    assert got == {key: (len(values), statistics.median(values)) for key, values in groups.items()}
