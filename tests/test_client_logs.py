"""Client logs: odd referrers and agents, day reloads, and reports counted by hand on made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.plans import client_logs
from quarry.session import work_dir
from quarry.sinks import read_written

DAY = dt.date(2025, 7, 1)
START = 1751328000


def line(second: int, host="h", url="/", response="200", referrer="-", agent="-") -> str:
    return f"{host}\t-\t{START + second}\tget\t{url}\t{response}\t5\t{referrer}\t{agent}"


def logs(spark, lines, day=DAY):
    return spark.createDataFrame([(f"{day}.tsv", day, text) for text in lines], "source_file string, log_date date, line string")


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("referrer,site", [
    ("HTTPS://WWW.Some.Example:80/a?b", "some.example"), ("x://www.www.a#b", "www.a"), ("a/b://c://d", "c"),
    ("about:blank", None), ("https://", None), ("http://www./", None), ("", None), ("-", None),
])
def test_referring_site(spark, referrer, site):
    [row] = client_logs.client_requests_of(logs(spark, [line(0, referrer=referrer)])).collect()
    assert (row["site"], row["referrer"]) == (site, referrer if referrer not in ("", "-") else None)


@pytest.mark.parametrize("agent,client,version", [
    ("Tool/12.3 (x/4)", "Tool", "12"), (" Tool ", "Tool", None), ("/7", None, "7"), ("Tool/v1", "Tool", None), ("-", None, None), ("Tööl/٣", "Tööl", None),
])
def test_client_and_version(spark, agent, client, version):
    [row] = client_logs.client_requests_of(logs(spark, [line(0, agent=agent) + "\r"])).collect()
    assert (row["client"], row["version"]) == (client, version)


def test_reports(spark):
    requests = client_logs.client_requests_of(logs(spark, [
        line(0, agent="Bot/1", url="/robots.txt"), line(0, agent="Bot/1", url="/robots.txt"), line(9, agent="Bot/2", response="404", url="/old", referrer="x://b"),
        line(1, "k", "/back", "404", "x://b"), line(2, "k", "/back"), line(2, "k", "/back", "404"), line(5000, "k", referrer="x://c"),
        "one\ttwo", "\r", "",
    ]))
    times = [dt.datetime.fromtimestamp(START + second) for second in (0, 1, 9, 5000)]
    assert rows_of(client_logs.client_report_of(requests)) == sorted([
        ("Bot", "1", 1, 1, 0, 5, times[0], times[0], True), ("Bot", "2", 1, 1, 1, 5, times[2], times[2], True), (None, None, 4, 1, 2, 20, times[1], times[3], False),
    ], key=repr)
    assert rows_of(client_logs.broken_links_of(requests)) == [("/old", "x://b", 1, 1, times[2])]
    # The second Bot request has another agent, so it is another visitor.
    assert rows_of(client_logs.traffic_sources_of(requests)) == sorted([("b", 2, 2, 4, 1), ("c", 1, 1, 1, 1), (None, 1, 1, 1, 1)], key=repr)


def test_a_day_is_loaded_again(spark):
    table, quarantine = work_dir(spark, "test-requests"), work_dir(spark, "test-quarantine")
    for lines in ([line(0), "bad"], [line(0), line(1)]):
        folder = work_dir(spark, "test-logs")
        logs(spark, lines).write.parquet(f"{folder}/client_logs.parquet")
        report = client_logs.load_client_logs(spark, folder, table, quarantine, [str(DAY)])
    assert read_written(spark, table).count() == 2 and read_written(spark, quarantine).count() == 0
    assert [row["valid"] for row in report.collect()] == [2]
