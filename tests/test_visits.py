"""Visits merged batch by batch equal those of all requests at once."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quarry import sinks
from quarry.plans.access_logs import host_sessions_of
from quarry.session import work_dir
from quarry.streaming import sinks as stream_sinks
from quarry.streaming.visits import add_requests, current_visits

START = dt.datetime(2025, 7, 1, 23, 0)


def requests(spark, rows):
    """Rows of (host, minute, url)."""
    return spark.createDataFrame([(host, minute if minute is None else START + dt.timedelta(minutes=minute), url) for host, minute, url in rows],
                                 "host string, ts timestamp, url string")


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.select("host", "session_start", "session_end", "requests", "urls").collect()))


def minutes(df) -> list[tuple]:
    return [(host, (a - START).total_seconds() / 60, (b - START).total_seconds() / 60, *rest) for host, a, b, *rest in rows_of(df)]


def test_a_late_request_starts_extends_and_joins_visits(spark):
    out = work_dir(spark, "test-visits")
    tables = f"{out}/visits", f"{out}/pages"
    steps = [
        ([("a", 0, "/x"), ("a", 50, "/x"), ("b", 0, "/"), ("b", None, "/")], [("a", 0, 0, 1, 1), ("a", 50, 50, 1, 1), ("b", 0, 0, 1, 1)]),
        ([("a", 25, "/y")], [("a", 0, 50, 3, 2), ("b", 0, 0, 1, 1)]),  # joins two
        ([("a", -30, "/x"), ("b", 31, "/")], [("a", -30, 50, 4, 2), ("b", 0, 0, 1, 1), ("b", 31, 31, 1, 1)]),  # extends to the front, starts
        ([("a", 10, "/z"), ("a", 10, "/z")], [("a", -30, 50, 6, 3), ("b", 0, 0, 1, 1), ("b", 31, 31, 1, 1)]),  # inside
        ([], [("a", -30, 50, 6, 3), ("b", 0, 0, 1, 1), ("b", 31, 31, 1, 1)]),
    ]
    for number, (rows, want) in enumerate(steps):
        add_requests(requests(spark, rows), *tables, number)
        assert minutes(current_visits(spark, tables[0])) == want


def test_random_batches_with_merged_loads_and_a_cut_off_one(spark, monkeypatch):
    monkeypatch.setattr(stream_sinks, "MERGE_EVERY", 2)
    chance = random.Random(5)
    rows = [(chance.choice("aab"), chance.randrange(2000), f"/{chance.randrange(4)}") for _ in range(120)]
    out = work_dir(spark, "test-visits")
    tables = f"{out}/visits", f"{out}/pages"
    finish = sinks._Folder.finish

    def cut_off(self, name, load):
        if self.path.endswith("visits"):
            raise OSError("cut off")
        finish(self, name, load)

    for number in range(4):
        batch = requests(spark, rows[number::4])
        if number == 2:  # its pages are written, its visits are not
            with monkeypatch.context() as broken:
                broken.setattr(sinks._Folder, "finish", cut_off)
                with pytest.raises(OSError):
                    add_requests(batch, *tables, number)
        add_requests(batch, *tables, number)
    add_requests(batch, *tables, number)  # a replay changes nothing
    assert rows_of(current_visits(spark, tables[0])) == rows_of(host_sessions_of(requests(spark, rows)))
