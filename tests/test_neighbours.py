"""Nearest points and airport groups against comparing all pairs."""

from __future__ import annotations

import math
import random

import pytest

from quarry.operators import nearest
from quarry.operators.nearest import nearest_points
from quarry.plans.airport_neighbours import airport_groups, alternate_airports
from quarry.plans.airports import airports


def distance(a: tuple[float, float], b: tuple[float, float]) -> float:
    la1, lo1, la2, lo2 = map(math.radians, (*a, *b))
    h = math.sin((la1 - la2) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo1 - lo2) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def plain_nearest(points: dict[int, tuple[float, float]], k: int) -> dict[tuple[int, int], tuple[int, float]]:
    found = {}
    for i, a in points.items():
        near = sorted((round(distance(a, b), 3), j) for j, b in points.items() if j != i)
        found |= {(i, n): (j, d) for n, (d, j) in enumerate(near[:k], 1)}
    return found


def check(got: list, points: dict[int, tuple[float, float]], k: int) -> None:
    want = plain_nearest(points, k)
    assert len(got) == len(want)
    for row in got:
        other, km = want[row[0], row[1]]
        assert row[2] == other and abs(row[3] - km) < 0.0015


@pytest.mark.parametrize("k", [1, 4])
def test_nearest_points_of_dense_and_lonely_places(spark, k, monkeypatch):
    monkeypatch.setattr(nearest, "FULL_CELL", 10)
    rng = random.Random(2)
    spots = [(rng.gauss(50, 0.05), rng.gauss(9, 0.05)) for _ in range(200)] + [(50.0, 9.0)] * 30
    spots += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    spots += [(90.0, 5.0), (90.0, -70.0), (-90.0, 0.0), (1.0, 180.0), (1.0, -180.0), (1.0, 179.9), (0.0, -0.0), (0.0, 0.0)]
    points = dict(enumerate(spots))
    rows = spark.createDataFrame([(i, *spot) for i, spot in points.items()], "id long, latitude double, longitude double").repartition(5)
    check([tuple(row) for row in nearest_points(rows, k).collect()], points, k)


def test_fewer_other_points_than_asked_for(spark):
    rows = spark.createDataFrame([(1, 10.0, 10.0), (2, -10.0, -170.0), (3, 10.0, 10.0)], "id long, latitude double, longitude double")
    got = sorted(tuple(row)[:3] for row in nearest_points(rows, 5).collect())
    assert got == [(1, 1, 3), (1, 2, 2), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    assert nearest_points(rows.limit(1), 5).collect() == []
    assert nearest_points(rows.limit(0), 5).collect() == []


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_alternates_and_groups_of_the_airport_table(spark, name, request):
    folder = request.getfixturevalue(name)
    table = {row["id"]: row for row in airports(spark, folder).filter("abs(latitude) <= 90 and abs(longitude) <= 180").collect()}
    points = {i: (row["latitude"], row["longitude"]) for i, row in table.items()}
    got = alternate_airports(spark, folder).collect()
    check([(row["id"], row["position"], row["alternate_id"], row["distance_km"]) for row in got], points, 3)
    assert all(row["alternate_name"] == table[row["alternate_id"]]["name"] for row in got)
    groups = {row["id"]: (row["cluster"], row["airports"]) for row in airport_groups(spark, folder, 200.0).collect()}
    cluster = {}
    for first in sorted(points):
        waiting = [first]
        while waiting:
            at = waiting.pop()
            if at not in cluster:
                cluster[at] = first
                waiting += [i for i in points if i not in cluster and distance(points[at], points[i]) <= 200.0]
    sizes = {c: sum(x == c for x in cluster.values()) for c in set(cluster.values())}
    assert groups == {i: (c, sizes[c]) for i, c in cluster.items()}
