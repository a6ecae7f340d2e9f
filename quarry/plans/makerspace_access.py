"""How well postcode districts are served with makerspaces within reach."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.geo import chord, distance_km, unit_vector, usable_position
from quarry.functions.postcodes import district_of_clean
from quarry.plans.makerspaces import postcode_lookup
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import read_table


def access_of(districts: DataFrame, spaces: DataFrame, reach_km: float = 20.0) -> DataFrame:
    """Per inhabited district the makerspaces at most ``reach_km`` away, and their number per 100,000 people who share them.

    ``districts`` has district, population, latitude and longitude, ``spaces`` a district for each makerspace. A makerspace
    is shared equally by the people of all districts near its own. A district is near itself, also without a position.
    Makerspaces are counted per district first, and districts meet through cells as wide as the reach.
    """
    ensure_checkpoint_dir(districts.sparkSession)
    side = chord(reach_km)
    known = districts.withColumns({"population": F.coalesce("population", F.lit(0)).cast("bigint"), "placed": usable_position(F.col("latitude"), F.col("longitude"))})
    placed = known.filter("placed").select("*", *unit_vector(F.col("latitude"), F.col("longitude")))

    def cell(step: tuple[int, int, int] = (0, 0, 0)):
        return F.struct(*[(F.floor(F.col(c) / side) + d).alias(c) for c, d in zip("xyz", step)])

    counted = spaces.groupBy("district").agg(F.count(F.lit(1)).alias("n"))
    offers = placed.join(counted, "district").select(
        F.col("district").alias("place"), "n", F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"),
        F.explode(F.array(*[cell(step) for step in product((-1, 0, 1), repeat=3)])).alias("cell"))
    apart = distance_km(F.col("latitude"), F.col("longitude"), F.col("to_latitude"), F.col("to_longitude"))
    near = placed.withColumn("cell", cell()).join(offers, "cell").filter((apart <= reach_km) & (F.col("district") != F.col("place")))
    own = known.join(counted, "district").select("district", "population", F.col("district").alias("place"), "n")
    shared = near.select(own.columns).unionByName(own).checkpoint()
    people = shared.groupBy("place").agg(F.sum("population").alias("people"))
    served = shared.filter("population > 0").join(people, "place").groupBy("district").agg(
        F.sum("n").alias("makerspaces"), F.sum(100_000 * F.col("n") / F.col("people")).alias("per_100k"))
    return known.filter("population > 0").join(served, "district", "left").select(
        "district", "population", F.coalesce("makerspaces", F.lit(0)).cast("bigint").alias("makerspaces"), F.coalesce("per_100k", F.lit(0.0)).alias("per_100k"))


def makerspace_access(spark: SparkSession, folder: str, reach_km: float = 20.0) -> DataFrame:
    """:func:`access_of` over the distinct makerspaces and the latest row of each postcode district."""
    districts = postcode_lookup(spark, folder, ["population", "latitude", "longitude"]).withColumnRenamed("postcode", "district")
    spaces = read_table(spark, folder, "makerspaces").distinct().select(district_of_clean("postcode").alias("district"))
    return access_of(districts.drop("region"), spaces.filter("district is not null"), reach_km)
