"""Open-ended jobs checked by property and held-out accuracy."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from quarry.plans import geo_clusters, salary_model


def test_every_airport_sits_in_its_nearest_cluster(spark, sf001):
    got = geo_clusters.airport_location_clusters(spark, sf001, k=12).collect()
    centres = {r["cluster"]: (r["centre_latitude"], r["centre_longitude"]) for r in got}

    def dist(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (*a, *b))
        c = math.sin(la1) * math.sin(la2) + math.cos(la1) * math.cos(la2) * math.cos(lo1 - lo2)
        return math.acos(max(-1.0, min(1.0, c))) * 6371.0

    assert len(centres) <= 12
    for r in got:
        p = (r["latitude"], r["longitude"])
        nearest = min(dist(p, c) for c in centres.values())
        assert r["distance_km"] <= nearest + 1.0
    spread = sum(r["distance_km"] for r in got) / len(got)
    assert spread < 3000.0


def test_clusters_are_chains_of_points_within_the_link_distance(spark):
    rng = random.Random(4)
    spots = [(rng.uniform(-3, 3), (rng.uniform(177, 183) + 180) % 360 - 180) for _ in range(150)]
    spots += [(rng.uniform(88, 90), rng.uniform(-180, 180)) for _ in range(30)] + [(10.0, 10.0), (10.0, 10.0), (-90.0, 0.0)]

    def dist(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (*a, *b))
        h = math.sin((la1 - la2) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo1 - lo2) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(h))

    def chains(ids, km):
        cluster = {}
        for first in ids:
            waiting = [first]
            while waiting:
                at = waiting.pop()
                if at not in cluster:
                    cluster[at] = first
                    waiting += [i for i in ids if i not in cluster and dist(spots[at], spots[i]) <= km]
        return cluster

    points = spark.createDataFrame([(i, *spot) for i, spot in enumerate(spots)], "id long, latitude double, longitude double")
    for km in (40.0, 100.0):
        rows = geo_clusters.link_points(points, km).collect()
        assert len(rows) == len(spots)
        assert {r["id"]: r["cluster"] for r in rows} == chains(range(len(spots)), km)
        assert all(abs(r["distance_km"] - dist((r["latitude"], r["longitude"]), (r["centre_latitude"], r["centre_longitude"]))) < 0.01 for r in rows)


def test_dense_points_need_few_links(spark, monkeypatch):
    given = []

    def components(links, find=geo_clusters.connected_components):
        given.append(links.distinct().count())
        return find(links)

    monkeypatch.setattr(geo_clusters, "connected_components", components)
    spots = [(i * 30 + j, 10 + i / 5, 20 + j / 5) for i in range(30) for j in range(30)]
    rows = geo_clusters.link_points(spark.createDataFrame(spots, "id long, latitude double, longitude double")).collect()
    assert {row["cluster"] for row in rows} == {0} and len(rows) == 900
    # Two or three for each point at most; all pairs of cells near each other would be far more.
    assert sum(given) <= 3 * len(rows)


def test_airports_far_apart_never_share_a_cluster(spark, sf001):
    rows = geo_clusters.airport_location_clusters(spark, sf001).collect()
    alone = [r for r in rows if r["cluster"] == r["id"]]
    assert len(alone) == len({r["cluster"] for r in rows})
    sizes = {}
    for r in rows:
        sizes[r["cluster"]] = sizes.get(r["cluster"], 0) + 1
    # The centre of n airports in steps of at most LINK_KM is nearer than n steps.
    assert all(r["distance_km"] <= geo_clusters.LINK_KM * (sizes[r["cluster"]] - 1) + 0.01 for r in rows)


def test_clusters_cover_all_airports_with_coordinates(spark, odd):
    from quarry.plans import airports

    with_coords = airports.airports(spark, odd).filter("latitude is not null and longitude is not null").count()
    assert geo_clusters.airport_location_clusters(spark, odd).count() == with_coords


def test_salary_model_learns_a_signal(spark):
    # made-up answers: salary follows experience and country, plus noise
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        country = rng.choice(["A", "B", "C"])
        exp = rng.choice([0.5, 1.5, 3.5, 8.0, 13.0, None])
        age = rng.choice([22.0, 27.0, 32.0, None])
        base = {"A": 30000, "B": 60000, "C": 90000}[country] + 4000 * (exp or 3.5)
        salary = None if i % 10 == 0 else base + rng.gauss(0, 5000)
        rows.append((i, country, rng.choice(["dev", "ops"]), exp, age, salary))
    df = spark.createDataFrame(rows, "response_id long, country string, occupation string, "
                                     "experience_midpoint double, age_midpoint double, salary_midpoint double")
    known = df.filter("salary_midpoint is not null")
    train, test = known.randomSplit([0.8, 0.2], 1)
    model = salary_model.fit_salary_model(train)
    scored = salary_model.predict_salary(model, test)
    rmse = math.sqrt(scored.select(F.avg((F.col("predicted_salary") - F.col("salary_midpoint")) ** 2)).first()[0])
    mean = train.agg(F.avg("salary_midpoint")).first()[0]
    base = math.sqrt(test.select(F.avg((F.lit(mean) - F.col("salary_midpoint")) ** 2)).first()[0])
    assert rmse < 0.3 * base


def test_salary_model_no_worse_than_mean_on_survey(spark, sf001):
    scores = salary_model.holdout_rmse(spark, sf001)
    assert scores["model_rmse"] <= 1.05 * scores["mean_rmse"]
    out = salary_model.salary_model(spark, sf001)
    missing = spark.read.parquet(f"{sf001}/survey_responses.parquet").filter("salary_midpoint is null") \
        .select("response_id").distinct().count()
    assert out.count() == missing
    assert out.filter("predicted_salary is null or predicted_salary < 0").count() == 0
