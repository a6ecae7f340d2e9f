"""Clusters of nearby airports.

Airports of the airport table with usable coordinates are placed on the unit
sphere (so that longitude wraps around and distances do not shrink toward the
poles). Airports at most LINK_KM apart are linked, and all that hang together
through links are one cluster, so what counts as nearby depends on distance
alone and not on how many airports there are. If a number of clusters is asked
for, they are grouped with k-means instead (Spark ML, distributed: every
iteration is one aggregation over the points). Each airport gets its cluster, the
cluster's centre as latitude/longitude and its great-circle distance to that centre.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.geo import EARTH_RADIUS_KM, chord, unit_vector
from quarry.operators.components import connected_components
from quarry.plans.airports import airports
from quarry.session import ensure_checkpoint_dir

LINK_KM = 50.0


def _with_distance(assigned: DataFrame) -> DataFrame:
    """``distance_km`` from each point (x, y, z) to its centre instead of x, y and z."""
    dot = (F.col("x") * F.cos(F.radians("centre_latitude")) * F.cos(F.radians("centre_longitude"))
           + F.col("y") * F.cos(F.radians("centre_latitude")) * F.sin(F.radians("centre_longitude"))
           + F.col("z") * F.sin(F.radians("centre_latitude")))
    distance = F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), dot))) * F.lit(EARTH_RADIUS_KM)
    return assigned.withColumn("distance_km", distance).drop("x", "y", "z")


def _join_cells(cells: DataFrame, spots: DataFrame, steps: list[tuple[int, int, int]], side: float, reach: float) -> DataFrame:
    """``cells`` (cell, cluster) with clusters joined where cells ``steps`` apart have ``spots`` within ``reach``."""
    def moved(step: tuple[int, int, int]) -> Column:
        return F.struct(*[(F.col("cell")[c] + d).alias(c) for c, d in zip("xyz", step)])

    def on_surface(cell: Column) -> Column:
        # Others are empty. A cell's corners are half the reach from its middle.
        middle = F.sqrt(sum(((cell[c] + 0.5) * side) ** 2 for c in "xyz"))
        return F.abs(middle - 1) <= 0.51 * reach

    asked = cells.select("cell", "cluster", F.explode(F.filter(F.array(*map(moved, steps)), on_surface)).alias("other"))
    others = cells.select(F.col("cell").alias("other"), F.col("cluster").alias("other_cluster"))
    apart = asked.join(others, "other").filter("cluster <> other_cluster")
    there = spots.select(F.col("cell").alias("other"), *[F.col(c).alias(f"other_{c}") for c in "xyz"])
    distance = sum((F.col(c) - F.col(f"other_{c}")) ** 2 for c in "xyz")
    links = apart.join(spots, "cell").join(there, "other").filter(distance <= reach * reach)
    found = connected_components(links.select(F.col("cluster").alias("a"), F.col("other_cluster").alias("b")))
    return cells.join(found, F.col("cluster") == F.col("node"), "left").select(
        "cell", F.coalesce("component", "cluster").alias("cluster")).checkpoint()


def link_points(points: DataFrame, link_km: float = LINK_KM) -> DataFrame:
    """``points`` (with a unique ``id``, ``latitude``, ``longitude``) plus ``cluster``,
    ``centre_latitude``, ``centre_longitude`` and ``distance_km``.

    Points belong together if a chain of points with steps of at most ``link_km``
    joins them; ``cluster`` is the smallest id among them.
    """
    ensure_checkpoint_dir(points.sparkSession)
    reach = chord(link_km)
    # The diagonal of a cell is the reach: points of one cell are always linked,
    # and points further than two cells apart never.
    side = reach / math.sqrt(3)

    placed = points.select("*", *unit_vector(F.col("latitude"), F.col("longitude"))).withColumn(
        "cell", F.struct(*[F.floor(F.col(c) / side).alias(c) for c in "xyz"])).checkpoint()
    spots = placed.select("cell", "x", "y", "z").distinct().checkpoint()
    # A cell's points hang together, so their smallest id stands for them all.
    cells = placed.groupBy("cell").agg(F.min("id").alias("cluster")).checkpoint()
    # Cells with a common side come first: where points are dense, they leave few others to compare.
    # Half of the neighbours are enough, so that each pair of cells meets once.
    around = [step for step in product(range(-2, 3), repeat=3) if step > (0, 0, 0)]
    for steps in ([step for step in around if sum(map(abs, step)) == 1], [step for step in around if sum(map(abs, step)) > 1]):
        cells = _join_cells(cells, spots, steps, side, reach)
    joined = placed.join(cells, "cell").drop("cell")
    centres = joined.groupBy("cluster").agg(*[F.sum(c).alias(f"c{c}") for c in "xyz"]).select(
        "cluster",
        F.degrees(F.atan2("cz", F.hypot("cx", "cy"))).alias("centre_latitude"), F.degrees(F.atan2("cy", "cx")).alias("centre_longitude"),
    )
    return _with_distance(joined.join(centres, "cluster"))


def cluster_points(points: DataFrame, k: int, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """``points`` (with ``latitude``, ``longitude``) plus ``cluster``,
    ``centre_latitude``, ``centre_longitude`` and ``distance_km``."""
    xyz = points.select("*", *unit_vector(F.col("latitude"), F.col("longitude")))
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(xyz)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(features)
    centres = []
    for i, (cx, cy, cz) in enumerate(model.clusterCenters()):
        norm = math.sqrt(cx * cx + cy * cy + cz * cz) or 1.0
        centres.append((i, math.degrees(math.asin(max(-1.0, min(1.0, cz / norm)))), math.degrees(math.atan2(cy, cx))))
    spark = points.sparkSession
    # One row per centre: k rows, which the fitted model already holds on the
    # driver, so the broadcast is bounded by k and not by the airports.
    centre_df = F.broadcast(
        spark.createDataFrame(centres, "cluster int, centre_latitude double, centre_longitude double")
    )
    assigned = model.transform(features).drop("features").join(centre_df, "cluster")
    return _with_distance(assigned)


def airport_location_clusters(spark: SparkSession, folder: str, k: int | None = None, seed: int = 7,
                              link_km: float = LINK_KM) -> DataFrame:
    """Airports with usable coordinates, each with its location cluster.

    Clusters are chains of airports at most ``link_km`` apart (:func:`link_points`),
    or ``k`` k-means clusters if ``k`` is given (:func:`cluster_points`).
    """
    points = airports(spark, folder).filter(
        F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    ).select("id", "name", "country", "latitude", "longitude")
    clustered = link_points(points, link_km) if k is None else cluster_points(points, k, seed)
    return clustered.select(
        "id", "name", "country", "latitude", "longitude", "cluster", "centre_latitude", "centre_longitude",
        "distance_km",
    )
