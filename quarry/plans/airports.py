"""Airport list: parsing, filters, per-country lists and counts, country joins
with the developer survey, and the text round trip.

Input table ``airport_lines``: one raw line per row,
``id,"name","city","country","IATA","ICAO",latitude,longitude,altitude,timezone,"dst","tz_name"``.
Fields are cut at commas outside double quotes and (unless a job says
otherwise) lose their enclosing quotes. Text comparisons are exact: case and
blanks matter, so ``united states`` is not ``United States``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.fields import field, missing_to_null, quoted_fields, unquote, unquoted_fields
from quarry.functions.numbers import as_float_greater
from quarry.functions.text import strip_whitespace
from quarry.operators.quality import split_by_reason
from quarry.session import work_dir
from quarry.sinks import read_written, write_table, write_text
from quarry.sources.files import read_lines
from quarry.sources.tables import read_table

# The country the USA filters compare with, exactly as written in the file.
UNITED_STATES = "United States"

AIRPORT_COLUMNS = ["id", "name", "city", "country", "iata", "icao", "latitude", "longitude",
                   "altitude", "timezone", "dst", "tz_name"]

AIRPORT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("iata", T.StringType()),
    T.StructField("icao", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("timezone", T.DoubleType()),
    T.StructField("dst", T.StringType()),
    T.StructField("tz_name", T.StringType()),
])

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airport_lines").select("line")


def _with_fields(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, folder).withColumn("f", unquoted_fields("line"))


def _numeric_or_missing(value: Column) -> Column:
    return value.isNull() | value.rlike(_DECIMAL)


def _airport_reason(f: Column) -> Column:
    def v(i: int) -> Column:
        return missing_to_null(field(f, i))

    return (
        F.when(F.size(f) != 12, F.lit("field count is not 12"))
        .when(~F.coalesce(v(1).rlike(_INTEGER) & v(1).try_cast("bigint").isNotNull(), F.lit(False)),
              F.lit("id is not an integer"))
        .when(~(_numeric_or_missing(v(7)) & _numeric_or_missing(v(8))
                & _numeric_or_missing(v(9)) & _numeric_or_missing(v(10))),
              F.lit("coordinate, altitude or timezone is not a number"))
    )


def _typed_airport(f: Column) -> list[Column]:
    def v(i: int) -> Column:
        return missing_to_null(field(f, i))

    return [
        v(1).cast("bigint").alias("id"),
        v(2).alias("name"),
        v(3).alias("city"),
        v(4).alias("country"),
        v(5).alias("iata"),
        v(6).alias("icao"),
        v(7).cast("double").alias("latitude"),
        v(8).cast("double").alias("longitude"),
        v(9).cast("double").try_cast("int").alias("altitude"),
        v(10).cast("double").alias("timezone"),
        v(11).alias("dst"),
        v(12).alias("tz_name"),
    ]


def _airport_candidates(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows of the distinct valid lines, distinct invalid lines with a reason)."""
    lines = _lines(spark, folder).distinct().withColumn("f", unquoted_fields("line"))
    valid, invalid = split_by_reason(lines, _airport_reason(F.col("f")))
    typed = valid.select("line", *_typed_airport(F.col("f")))
    return typed, invalid.select("line", "reason")


def airports(spark: SparkSession, folder: str) -> DataFrame:
    """The airport table: one row per id whose valid lines all agree.

    Identical repeated lines count once; an id found on valid lines that
    differ is left out (see :func:`airport_rejects`).
    """
    typed, _ = _airport_candidates(spark, folder)
    per_id = typed.groupBy("id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.any_value(F.struct(*AIRPORT_COLUMNS[1:])).alias("_a"),
    )
    return per_id.filter(F.col("_lines") == 1).select("id", *[F.col(f"_a.{c}").alias(c) for c in AIRPORT_COLUMNS[1:]])


def airport_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: invalid lines, and every line of an id with conflicting lines."""
    typed, invalid = _airport_candidates(spark, folder)
    conflicting_ids = typed.groupBy("id").agg(F.count(F.lit(1)).alias("_lines")).filter(F.col("_lines") > 1)
    conflicts = typed.join(conflicting_ids.select("id"), "id", "left_semi").select(
        "line", F.lit("id occurs on lines that differ").alias("reason")
    )
    return invalid.unionByName(conflicts)


def load_airports(spark: SparkSession, folder: str, table_path: str, quarantine_path: str) -> dict[str, int]:
    """Write the airport table and the quarantine; return the line counts."""
    table = airports(spark, folder)
    rejects = airport_rejects(spark, folder)
    write_table(table.select([F.col(f.name).cast(f.dataType) for f in AIRPORT_SCHEMA.fields]), table_path)
    write_table(rejects, quarantine_path)
    written = read_written(spark, table_path)
    set_aside = read_written(spark, quarantine_path)
    return {"airports": written.count(), "quarantined_lines": set_aside.count()}


def airports_in_usa(spark: SparkSession, folder: str) -> DataFrame:
    """Name and city of every line whose country field is exactly United States."""
    f = F.col("f")
    return _with_fields(spark, folder).filter(
        (F.size(f) >= 4) & (field(f, 4) == UNITED_STATES)
    ).select(field(f, 2).alias("name"), field(f, 3).alias("city"))


def name_city_text(df: DataFrame) -> DataFrame:
    """One text value per row: name and city joined by a comma and a blank."""
    return df.select(F.concat_ws(", ", "name", "city").alias("value"))


def write_airports_in_usa(spark: SparkSession, folder: str, out_path: str, single_file: bool = False) -> None:
    """Write ``name, city`` lines into the new folder ``out_path`` (fails if it exists)."""
    write_text(name_city_text(airports_in_usa(spark, folder)), "value", out_path, single_file)


def text_sink_roundtrip(spark: SparkSession, folder: str, single_file: bool = False) -> DataFrame:
    """Write the US airports as text into a new folder and read the folder back."""
    out = work_dir(spark, "us-airports-text")
    write_airports_in_usa(spark, folder, out, single_file)
    return read_lines(spark, out, column="value")


def airports_by_latitude(spark: SparkSession, folder: str, threshold: float = 40.0) -> DataFrame:
    """Airports whose latitude, read as a 32-bit float, is above ``threshold``.

    The latitude is returned as written; 40.0000001 is 40 in single precision
    and does not qualify.
    """
    f = quoted_fields("line")
    lat = field(f, 7)
    return _lines(spark, folder).filter(
        lat.rlike(_DECIMAL) & as_float_greater(lat, threshold)
    ).select(unquote(field(f, 2)).alias("name"), lat.alias("latitude"))


def write_name_value_pairs(df: DataFrame, left: str, right: str, out_path: str) -> None:
    """Write ``left, right`` text lines into the new folder ``out_path``."""
    write_text(df.select(F.concat_ws(", ", left, right).alias("value")), "value", out_path)


def airports_not_in_usa(spark: SparkSession, folder: str) -> DataFrame:
    """(name, country) for every line whose country is not exactly United States."""
    f = F.col("f")
    return _with_fields(spark, folder).filter(
        (F.size(f) >= 4) & (field(f, 4) != UNITED_STATES)
    ).select(field(f, 2).alias("name"), field(f, 4).alias("country"))


def airports_uppercase_country(spark: SparkSession, folder: str) -> DataFrame:
    """(name, country in upper case) for every line with at least 4 fields."""
    f = F.col("f")
    return _with_fields(spark, folder).filter(F.size(f) >= 4).select(
        field(f, 2).alias("name"), F.upper(field(f, 4)).alias("country")
    )


def airports_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact country field, the names of its lines sorted in binary order,
    repeated lines giving repeated names.

    Names are first counted per (country, name), so repeats collapse before
    the shuffle and the per-country list is sorted over distinct names; the
    list of one country is still one result value built in one task.
    """
    f = F.col("f")
    per_name = _with_fields(spark, folder).filter(F.size(f) >= 4).groupBy(
        field(f, 4).alias("country"), field(f, 2).alias("name")
    ).agg(F.count(F.lit(1)).alias("n"))
    sorted_names = F.array_sort(F.collect_list(F.struct("name", "n")))
    return per_name.groupBy("country").agg(
        F.flatten(F.transform(sorted_names, lambda x: F.array_repeat(x["name"], x["n"].cast("int")))).alias("names")
    )


def airport_counts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct airport ids per country, country trimmed and upper-cased."""
    f = F.col("f")
    id_text = field(f, 1)
    return _with_fields(spark, folder).filter(
        (F.size(f) == 12) & id_text.rlike(_INTEGER) & id_text.try_cast("bigint").isNotNull()
    ).groupBy(F.upper(strip_whitespace(field(f, 4))).alias("country")).agg(
        F.count_distinct(id_text.try_cast("bigint")).alias("airports")
    )


def airports_first_by_id(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` airports with the smallest ids."""
    return airports(spark, folder).orderBy("id").limit(k).select("id", "name", "city", "country")


def _airport_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    f = F.col("f")
    return _with_fields(spark, folder).filter(F.size(f) >= 4).groupBy(
        field(f, 4).alias("country")
    ).agg(F.count(F.lit(1)).alias("airports"))


def _survey_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_responses").filter(F.col("country").isNotNull()).groupBy(
        "country"
    ).agg(F.count(F.lit(1)).alias("answers"))


def _country_join(spark: SparkSession, folder: str, how: str) -> DataFrame:
    a = _airport_country_counts(spark, folder)
    s = _survey_country_counts(spark, folder)
    return a.join(s, "country", how).select("country", "airports", "answers")


def country_join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Countries with both airport lines and survey answers, with both counts."""
    return _country_join(spark, folder, "inner")


def country_join_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every airport country; answers NULL where the survey lacks it."""
    return _country_join(spark, folder, "left")


def country_join_right(spark: SparkSession, folder: str) -> DataFrame:
    """Every survey country; airports NULL where no airport line has it."""
    return _country_join(spark, folder, "right")


def country_join_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every country of either side; the missing side's count is NULL."""
    return _country_join(spark, folder, "full")
