"""House listings: typed load with validation, average prices per bedroom
count, town and status, relisted numbers, and the merge of a changed batch.

Input table ``listings``: mls, location, price, bedrooms, bathrooms, size,
price_sq_ft, status. Repeated rows count each time unless a job says
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import strip_whitespace
from quarry.operators.medians import group_medians
from quarry.operators.quality import split_by_reason
from quarry.operators.upsert import merge_by_key
from quarry.sinks import read_written, write_table
from quarry.sources.tables import read_table, require_columns

LISTING_SCHEMA = {
    "mls": T.LongType(),
    "location": T.StringType(),
    "price": T.DoubleType(),
    "bedrooms": T.IntegerType(),
    "bathrooms": T.IntegerType(),
    "size": T.IntegerType(),
    "price_sq_ft": T.DoubleType(),
    "status": T.StringType(),
}

# The sale statuses a valid listing may carry, exactly as written.
SALE_STATUSES = ["Regular", "Short Sale", "Foreclosure"]


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings")


def _listing_reason():
    c = F.col
    return (
        F.when(c("mls").isNull() | c("price").isNull() | c("bedrooms").isNull()
               | c("bathrooms").isNull() | c("size").isNull(), F.lit("required value missing"))
        .when(c("price") <= 0, F.lit("price not positive"))
        .when(c("size") <= 0, F.lit("size not positive"))
        .when(c("bedrooms") < 0, F.lit("negative bedrooms"))
        .when(~F.coalesce(c("status").isin(SALE_STATUSES), F.lit(False)), F.lit("unknown status"))
    )


def _typed_listings(spark: SparkSession, folder: str) -> DataFrame:
    raw = _listings(spark, folder)
    require_columns(raw, LISTING_SCHEMA, "listings")
    return raw.select(*LISTING_SCHEMA)


def valid_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct valid input row, location stripped of surrounding
    white space (rows are compared as they came in, before the stripping)."""
    good, _ = split_by_reason(_typed_listings(spark, folder), _listing_reason())
    return good.distinct().withColumn("location", strip_whitespace("location"))


def invalid_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: rows failing validation, with the reason."""
    _, bad = split_by_reason(_typed_listings(spark, folder), _listing_reason())
    return bad


def load_listings(spark: SparkSession, folder: str, table_path: str, quarantine_path: str) -> int:
    """Write the listing table and the quarantine (both replaced on rerun)."""
    write_table(valid_listings(spark, folder), table_path)
    write_table(invalid_listings(spark, folder), quarantine_path)
    return read_written(spark, table_path).count()


def avg_price_by_bedrooms(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and mean price per bedroom count (rows without price skipped;
    missing bedrooms is one group)."""
    priced = _listings(spark, folder).filter(F.col("price").isNotNull())
    return priced.groupBy("bedrooms").agg(
        F.count(F.lit(1)).alias("n"), (F.sum("price") / F.count(F.lit(1))).alias("avg_price")
    )


def avg_price_by_bedrooms_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per bedroom count, ascending bedrooms."""
    priced = _listings(spark, folder).filter(F.col("price").isNotNull() & F.col("bedrooms").isNotNull())
    return priced.groupBy("bedrooms").agg(F.avg("price").alias("avg_price")).orderBy("bedrooms")


def avg_price_sq_ft_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per square foot per town as written, cheapest first, NULL first."""
    return _listings(spark, folder).groupBy("location").agg(
        F.avg("price_sq_ft").alias("avg_price_sq_ft")
    ).orderBy(F.col("avg_price_sq_ft").asc_nulls_first())


def listings_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Listings, mean and top price per sale status (missing status is one group)."""
    return _listings(spark, folder).groupBy("status").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price"), F.max("price").alias("max_price")
    )


def relisted_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listing numbers on two or more rows, with the spread of their prices."""
    return _listings(spark, folder).groupBy("mls").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("price").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).filter(F.col("rows") >= 2)


def listing_change_sets(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(target, batch) taken from the listings: rows with a status are the
    table, rows without one play the batch of changes."""
    rows = _listings(spark, folder).select(*LISTING_SCHEMA)
    return (rows.filter(F.col("status").isNotNull()).distinct(),
            rows.filter(F.col("status").isNull()).distinct())


def listings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The listing table after merging the batch by ``mls``, the batch winning
    where it has exactly one distinct row for the number."""
    target, batch = listing_change_sets(spark, folder)
    merged, _ = merge_by_key(target, batch, "mls")
    return merged


def apply_listing_batch(spark: SparkSession, table_path: str, batch: DataFrame, quarantine_path: str) -> int:
    """Merge ``batch`` into the Parquet table at ``table_path`` in place.

    The merged rows become a new load, so the table stays whole if this is cut off.
    Ambiguous batch rows are written to ``quarantine_path``.
    """
    target = read_written(spark, table_path)
    merged, rejected = merge_by_key(target, batch.select(*target.columns), "mls")
    write_table(rejected, quarantine_path)
    write_table(merged, table_path)
    return read_written(spark, table_path).count()


def underpriced_listings(spark: SparkSession, folder: str, share: float = 0.6, least: int = 5) -> DataFrame:
    """Valid listings whose price per square foot is below ``share`` of the median of comparable ones.

    Comparable are all listings with the same bedrooms in the same town (blanks around it and case ignored), the listing
    itself included; there must be at least ``least``. The rate is worked out from price and size, since the published
    one may be missing or wrong.
    """
    rated = valid_listings(spark, folder).select(
        "mls", "price", "bedrooms", "size", F.lower("location").alias("town"), (F.col("price") / F.col("size")).alias("rate"))
    medians = group_medians(rated, ["bedrooms", "town"], "rate").filter(F.col("n") >= least)
    return rated.join(medians, ["bedrooms", "town"]).filter(F.col("rate") < share * F.col("median")).select(
        "mls", "price", "bedrooms", "size", F.col("n").alias("comparables"), "rate", F.col("median").alias("median_rate"))
