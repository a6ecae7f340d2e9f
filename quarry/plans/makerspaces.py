"""Makerspaces and postcode districts: the district-to-region lookup, three
ways of finding a makerspace's region, cleaning, and regional density.

Input tables: ``makerspaces`` (survey rows, all strings, with a ``postcode``)
and ``postcodes`` (district rows in file order ``row_no``; a district may
repeat later in the file, and the later row wins in the lookup).

The three region rules differ on purpose and are kept apart:

* by district (``makerspaces_by_region_outcode``): text before the first
  blank, exactly as written, looked up exactly; absent -> ``Unknown``;
* by shortest prefix (``makerspaces_by_region_prefix``): white space removed,
  the shortest district that begins the postcode; none -> ``Unknow``;
* by blank-terminated prefix join (``makerspaces_by_region_join``): every
  postcode row whose district followed by a blank begins the postcode; a
  postcode matching several rows counts once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.postcodes import clean_postcode, district_before_blank, district_of_clean
from quarry.functions.text import remove_whitespace, strip_whitespace
from quarry.operators.lookup import (
    blank_prefix_join,
    broadcast_if_small,
    exact_lookup,
    last_wins,
    shortest_prefix_lookup,
)
from quarry.operators.quality import split_by_reason
from quarry.sinks import read_written, write_table
from quarry.sources.tables import read_table

# Region given when the district is not in the lookup (district rule).
UNKNOWN_BY_DISTRICT = "Unknown"
# Region given when no district prefix matches (shortest-prefix rule), spelt so.
UNKNOWN_BY_PREFIX = "Unknow"

# Timestamp format of ``submitted_at``: day/month/year hour:minute:second.
SUBMITTED_FORMAT = "dd/MM/yyyy HH:mm:ss"


def _makerspaces(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "makerspaces")


def _postcodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "postcodes")


def postcode_lookup(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    """District -> region (plus ``extra`` columns) from the latest row of each
    district; rows without a district are dropped, the empty district is a key."""
    rows = _postcodes(spark, folder).filter(F.col("postcode").isNotNull())
    return last_wins(rows, "postcode", ["region", *(extra or [])], "row_no")


def _count_by(df: DataFrame, key: Column, name: str) -> DataFrame:
    return df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("_n"))


def _regions_by_district(probes: DataFrame, probe_col: str, lookup: DataFrame) -> DataFrame:
    return exact_lookup(probes, probe_col, lookup, "postcode", "region", "region", UNKNOWN_BY_DISTRICT)


def makerspaces_by_region_outcode(spark: SparkSession, folder: str) -> DataFrame:
    """Makerspaces per region, the region found by the exact district
    (text before the first blank) of the postcode, else ``Unknown``."""
    spaces = _makerspaces(spark, folder).filter(F.col("postcode").isNotNull() & (F.col("postcode") != ""))
    per_district = _count_by(spaces, district_before_blank("postcode"), "district")
    looked = _regions_by_district(per_district, "district", postcode_lookup(spark, folder))
    return looked.groupBy("region").agg(F.sum("_n").cast("bigint").alias("n"))


def _prefix_probe(postcode: Column) -> Column:
    return remove_whitespace(F.coalesce(postcode, F.lit("")))


def makerspaces_by_region_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Makerspaces per region, the region of the shortest district that begins
    the blank-free postcode, else ``Unknow``."""
    per_probe = _count_by(_makerspaces(spark, folder), _prefix_probe(F.col("postcode")), "probe")
    regions = shortest_prefix_lookup(per_probe, "probe", postcode_lookup(spark, folder), "postcode", "region",
                                     "region", UNKNOWN_BY_PREFIX)
    return regions.groupBy("region").agg(F.sum("_n").cast("bigint").alias("n"))


def makerspaces_by_region_join(spark: SparkSession, folder: str) -> DataFrame:
    """Makerspace-postcode rows per region after a left join with every
    postcode row whose district plus one blank begins the postcode."""
    per_postcode = _count_by(_makerspaces(spark, folder), F.col("postcode"), "postcode")
    joined = blank_prefix_join(per_postcode, "postcode", _postcodes(spark, folder), "postcode", ["region"])
    return joined.groupBy("region").agg(F.sum("_n").cast("bigint").alias("n"))


def makerspaces_known_district(spark: SparkSession, folder: str) -> DataFrame:
    """Makerspaces whose district (text before the first blank) is a known
    district; never multiplied by repeated districts (semi join)."""
    spaces = _makerspaces(spark, folder).filter(F.col("postcode").isNotNull() & (F.col("postcode") != ""))
    with_district = spaces.select("name", "postcode", district_before_blank("postcode").alias("district"))
    known = _postcodes(spark, folder).filter(F.col("postcode").isNotNull()).select(
        F.col("postcode").alias("district")
    ).distinct()
    return with_district.join(broadcast_if_small(known), "district", "left_semi").select("name", "postcode", "district")


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    email = strip_whitespace("email")
    submitted = F.try_to_timestamp(F.concat(F.col("submitted_at"), F.lit(" +0000")),
                                   F.lit(SUBMITTED_FORMAT + " Z"))
    return _makerspaces(spark, folder).distinct().select(
        "name",
        submitted.alias("submitted"),
        clean_postcode("postcode").alias("postcode_clean"),
        F.when((email == "") | ~email.contains("@"), F.lit(None).cast("string")).otherwise(email).alias("email"),
        "postcode",
    )


def _no_postcode() -> Column:
    return F.when(F.col("postcode_clean").isNull(), F.lit("no usable postcode"))


def makerspaces_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct makerspace rows with parsed time, normalised postcode and a
    usable e-mail; rows without a usable postcode are left out."""
    good, _ = split_by_reason(_cleaned(spark, folder), _no_postcode())
    return good.select("name", "submitted", "postcode_clean", "email")


def makerspaces_without_postcode(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: distinct makerspace rows without a usable postcode."""
    _, bad = split_by_reason(_cleaned(spark, folder), _no_postcode())
    return bad


def load_makerspaces(spark: SparkSession, folder: str, table_path: str, quarantine_path: str) -> int:
    """Write the cleaned table and the quarantine (both replaced on rerun)."""
    write_table(makerspaces_clean(spark, folder), table_path)
    write_table(makerspaces_without_postcode(spark, folder), quarantine_path)
    return read_written(spark, table_path).count()


# Opening month as surveyed: two-digit month, slash, four-digit year.
OPENED_PATTERN = r"^(0[1-9]|1[0-2])/([0-9]{4})$"


def makerspaces_opened_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct makerspaces per year of opening (``mm/yyyy``; anything else is
    the NULL year), with how many of them report no closing date."""
    spaces = _makerspaces(spark, folder).distinct()
    year = F.when(F.col("opened").rlike(OPENED_PATTERN),
                  F.regexp_extract("opened", OPENED_PATTERN, 2).cast("int"))
    still_open = F.col("closed").isNull() | (strip_whitespace("closed") == "")
    return spaces.groupBy(year.alias("year")).agg(
        F.count(F.lit(1)).alias("makerspaces"), F.count_if(still_open).alias("still_open")
    ).orderBy(F.col("year").asc_nulls_first())


def makerspaces_per_region_population(spark: SparkSession, folder: str) -> DataFrame:
    """Makerspaces per region against the region's population (per 100,000)."""
    lookup = postcode_lookup(spark, folder, ["population"]).filter(
        F.col("region").isNotNull() & (F.col("region") != "")
    )
    population = lookup.groupBy("region").agg(F.sum("population").cast("bigint").alias("population"))
    spaces = _makerspaces(spark, folder).distinct()
    per_district = _count_by(spaces, district_of_clean(F.col("postcode")), "district").filter(
        F.col("district").isNotNull()
    )
    districts = broadcast_if_small(lookup.select(F.col("postcode").alias("district"), "region"))
    per_region = per_district.join(districts, "district", "inner").groupBy("region").agg(
        F.sum("_n").cast("bigint").alias("makerspaces")
    )
    joined = population.join(per_region, "region", "left").withColumn(
        "makerspaces", F.coalesce(F.col("makerspaces"), F.lit(0).cast("bigint"))
    )
    per_100k = F.when(F.col("population").isNull() | (F.col("population") == 0), F.lit(None).cast("double")).otherwise(
        F.col("makerspaces") * F.lit(100000.0) / F.col("population")
    )
    return joined.select("region", "makerspaces", "population", per_100k.alias("per_100k"))


def postcode_region_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct makerspace postcode, the region under each rule, and
    whether the district and shortest-prefix rules disagree."""
    postcodes = _makerspaces(spark, folder).select("postcode").filter(F.col("postcode").isNotNull()).distinct()
    lookup = postcode_lookup(spark, folder)

    by_district = _regions_by_district(
        postcodes.withColumn("district", district_before_blank("postcode")), "district", lookup
    ).select("postcode", F.when(F.col("postcode") == "", F.lit(None).cast("string"))
             .otherwise(F.col("region")).alias("by_outcode"))

    probes = postcodes.withColumn("probe", _prefix_probe(F.col("postcode")))
    by_prefix = shortest_prefix_lookup(probes, "probe", lookup, "postcode", "region", "by_prefix",
                                       UNKNOWN_BY_PREFIX).select("postcode", "by_prefix")

    by_join = blank_prefix_join(postcodes, "postcode", _postcodes(spark, folder), "postcode", ["region"]).groupBy(
        "postcode"
    ).agg(F.array_sort(F.collect_set("region")).alias("by_join"))

    out = by_district.join(by_prefix, "postcode").join(by_join, "postcode")
    return out.select(
        "postcode", "by_outcode", "by_prefix", "by_join",
        (~F.col("by_outcode").eqNullSafe(F.col("by_prefix"))).alias("differs"),
    )
