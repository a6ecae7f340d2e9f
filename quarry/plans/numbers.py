"""Numbers in text lines: sum with a report of junk tokens, several
summaries from one parse, and count and product from one cached parse.

Input table ``number_lines`` (``line``). A line is split at runs of blanks and
tabs, empty tokens are dropped, and a token is an integer when it is an
optional sign followed by 1 to 18 ASCII digits (so it always fits a bigint).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import is_integer_token, whitespace_tokens
from quarry.sources.tables import read_table

# Sums may pass the range of bigint on the way to a total that fits it.
TOTAL = "decimal(38,0)"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "number_lines")


def parsed_numbers(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per line, its integer values (``numbers``) and its invalid tokens count."""
    tokens = whitespace_tokens(F.col(line_col))
    return lines.select(
        F.transform(F.filter(tokens, is_integer_token), lambda t: t.cast("bigint")).alias("numbers"),
        F.size(F.filter(tokens, lambda t: ~is_integer_token(t))).alias("invalid"),
    )


def sum_of_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and count of all integer tokens, and the count of invalid tokens."""
    parsed = parsed_numbers(_lines(spark, folder))
    per_line = parsed.select(
        F.aggregate("numbers", F.lit(0).cast(TOTAL), lambda acc, x: (acc + x).cast(TOTAL)).alias("s"),
        F.size("numbers").alias("c"),
        "invalid",
    )
    return per_line.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("numbers"),
        F.coalesce(F.sum("invalid"), F.lit(0)).cast("bigint").alias("invalid_tokens"),
    )


def number_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum, minimum, maximum and distinct count of the integers, and the
    lines holding at least one, all from one parse of the lines.

    ``posexplode`` gives each value its position in its line, so the lines
    with numbers are the values at position 0 and every summary is one
    aggregate over the same exploded rows.
    """
    values = parsed_numbers(_lines(spark, folder)).select(F.posexplode("numbers").alias("pos", "v"))
    return values.agg(
        F.count("v").alias("numbers"),
        F.coalesce(F.sum(F.col("v").cast(TOTAL)), F.lit(0)).cast("bigint").alias("total"),
        F.min("v").alias("smallest"),
        F.max("v").alias("largest"),
        F.count_distinct("v").alias("distinct_numbers"),
        F.count_if(F.col("pos") == 0).alias("lines_with_numbers"),
    )


def numbers_count_and_product(spark: SparkSession, folder: str) -> DataFrame:
    """Count and double-precision product of the integers, both computed from
    one cached parse, the cache released afterwards.

    Any zero makes the product exactly 0 (checked by count, so a partial
    product that overflowed to infinity never meets the zero as NaN); every
    other factor has magnitude >= 1, so the running product can only grow and
    overflows to a signed infinity exactly when the true product does.
    """
    values = parsed_numbers(_lines(spark, folder)).select(F.explode("numbers").alias("v"))
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        count = values.count()
        row = values.agg(
            F.count_if(F.col("v") == 0).alias("zeros"), F.product(F.col("v").cast("double")).alias("p")
        ).first()
    finally:
        values.unpersist()
    if count == 0:
        product = None
    elif row["zeros"] > 0:
        product = 0.0
    else:
        product = float(row["p"])
    return spark.createDataFrame([(count, product)], "numbers bigint, product double")
