"""The nearest other points of every point, without comparing all pairs.

Points lie in cells of a grid, and a point is compared with those of its own and
the neighbouring cells. If enough of them are closer than a cell is wide, no
nearer point can exist elsewhere. The points left over try again with cells four
times as wide, until the cells span the globe. They are few wherever points are
dense, so a full cell never meets many of them. Points at one position are
searched for once, and only the first few of them can be anyone's nearest.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.geo import EARTH_RADIUS_KM, chord, distance_km, unit_vector
from quarry.session import ensure_checkpoint_dir

HALF_WAY_ROUND_KM = math.pi * EARTH_RADIUS_KM
WIDER = 4
SCALES = 9
# Positions in the fullest cell of the first search.
FULL_CELL = 100
# Distances are compared as rounded to metres.
METRE = 0.001


def _cell(side: float, step: tuple[int, int, int] = (0, 0, 0)) -> Column:
    return F.struct(*[(F.floor(F.col(c) / side) + d).alias(c) for c, d in zip("xyz", step)])


def _first_radius(spots: DataFrame) -> float:
    """The widest radius whose cells hold few positions each, or else the smallest one."""
    radii = [HALF_WAY_ROUND_KM / WIDER**i for i in range(SCALES)]
    cells = F.array(*[F.struct(F.lit(i).alias("scale"), _cell(chord(radius)).alias("cell")) for i, radius in enumerate(radii)])
    fullest = spots.select(F.explode(cells).alias("at")).groupBy("at").agg(F.count(F.lit(1)).alias("n")).groupBy("at.scale").agg(F.max("n").alias("n"))
    fine = [radii[row["scale"]] for row in fullest.filter(F.col("n") <= FULL_CELL).collect()]
    return max(fine, default=radii[-1])


def nearest_points(points: DataFrame, k: int) -> DataFrame:
    """(id, position, near_id, distance_km) of the ``k`` nearest other points of each of ``points`` (id, latitude, longitude).

    ``id`` is unique and coordinates are usable. Nearest first by the distance rounded to 3 decimals, ties by ``near_id``;
    fewer rows if there are fewer other points.
    """
    ensure_checkpoint_dir(points.sparkSession)
    place = ["latitude", "longitude"]
    by_id = Window.partitionBy(*place).orderBy("id")
    first_ids = points.select("id", *place).withColumn("n", F.row_number().over(by_id)).filter(F.col("n") <= k + 1)
    spots = first_ids.groupBy(*place).agg(F.collect_list("id").alias("ids")).select(
        F.monotonically_increasing_id().alias("spot"), "*", *unit_vector(F.col("latitude"), F.col("longitude"))
    ).checkpoint()
    others = spots.select("ids", F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"), "x", "y", "z")
    distance = F.round(distance_km(F.col("latitude"), F.col("longitude"), F.col("to_latitude"), F.col("to_longitude")), 3)
    order = Window.partitionBy("spot").orderBy("distance_km", "near_id")
    waiting, radius, found = spots, _first_radius(spots), []
    while True:
        side = chord(radius)
        around = [_cell(side, step) for step in product((-1, 0, 1), repeat=3)]
        asked = waiting.select("spot", *place, F.explode(F.array(*around)).alias("cell"))
        met = asked.join(others.select("ids", "to_latitude", "to_longitude", _cell(side).alias("cell")), "cell").select(
            "spot", distance.alias("distance_km"), F.explode("ids").alias("near_id"))
        near = met.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k + 1).groupBy("spot").agg(
            F.sort_array(F.collect_list(F.struct("distance_km", "near_id"))).alias("near"))
        if radius < HALF_WAY_ROUND_KM:
            near = near.filter((F.size("near") > k) & (F.get("near", F.lit(k))["distance_km"] < radius - METRE))
        found.append(near.checkpoint())
        waiting = waiting.join(found[-1], "spot", "left_anti").checkpoint()
        if waiting.isEmpty():
            break
        radius *= WIDER
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    lists = spots.join(every, "spot").select(*place, "near")
    own = F.slice(F.filter("near", lambda other: other["near_id"] != F.col("id")), 1, k)
    return points.select("id", *place).join(lists, place).select("id", F.posexplode(own).alias("at", "other")).select(
        "id", (F.col("at") + 1).alias("position"), "other.near_id", "other.distance_km")
