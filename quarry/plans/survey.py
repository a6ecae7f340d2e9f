"""Developer survey answers: typed load, filters, grouped reports, salary
brackets, quality counters, technology counts, the CSV round trip and an
approximate median.

Input table ``survey_responses`` (columns as read from the survey CSV).
Rows that repeat a ``response_id`` are copies of one answer. Unless a job
says otherwise, country and occupation are compared exactly as written, and
repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.numbers import bracket_rounded, bracket_truncated
from quarry.functions.text import strip_whitespace, utf8_bytes
from quarry.operators.quality import count_with_observed
from quarry.operators.ranking import top_k
from quarry.session import work_dir
from quarry.sinks import read_written, write_csv, write_table
from quarry.sources.files import read_csv_declared
from quarry.sources.tables import read_table, require_columns

# The analysis fields of an answer and their declared types.
ANSWER_SCHEMA = {
    "response_id": T.LongType(),
    "country": T.StringType(),
    "age_midpoint": T.DoubleType(),
    "occupation": T.StringType(),
    "salary_midpoint": T.DoubleType(),
}

SALARY_BRACKET = 20000


def _survey(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_responses")


def survey_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed answers, one row per ``response_id``; fails on a schema mismatch.

    The schema check runs on the plan before any row is read.
    """
    raw = _survey(spark, folder)
    require_columns(raw, ANSWER_SCHEMA, "survey_responses")
    return raw.select(*ANSWER_SCHEMA).dropDuplicates(["response_id"])


def load_survey(spark: SparkSession, folder: str, table_path: str) -> int:
    """Write the typed answer table at ``table_path`` (replaced on rerun)."""
    write_table(survey_answers(spark, folder), table_path)
    return read_written(spark, table_path).count()


def _four_fields(df: DataFrame) -> DataFrame:
    return df.select("country", "occupation", "age_midpoint", "salary_midpoint")


def survey_by_country(spark: SparkSession, folder: str, country: str = "Afghanistan") -> DataFrame:
    """Answers whose country is exactly ``country``."""
    return _four_fields(_survey(spark, folder).filter(F.col("country") == country))


def young_respondents(spark: SparkSession, folder: str, below: float = 20.0) -> DataFrame:
    """Answers with an age midpoint below ``below`` (missing ages excluded)."""
    answers = _survey(spark, folder).filter(F.col("age_midpoint").isNotNull() & (F.col("age_midpoint") < below))
    return answers.select("country", "occupation", "age_midpoint", "salary_midpoint")


def occupation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Answers per occupation as written; missing occupation is one group."""
    return _survey(spark, folder).groupBy("occupation").agg(F.count(F.lit(1)).alias("n"))


def top_salaries(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` answers with the highest salary (missing last, ties by id)."""
    order = [F.col("salary_midpoint").desc_nulls_last(), F.col("response_id").asc()]
    ranked = top_k(_survey(spark, folder).select("response_id", "country", "occupation", "salary_midpoint"),
                   k, order, "rank")
    return ranked.select(F.col("rank").cast("int"), "response_id", "country", "occupation", "salary_midpoint")


def avg_salary_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary per country over answers that give one; a country without
    any salary keeps its row with a NULL mean."""
    return _survey(spark, folder).groupBy("country").agg(
        F.avg("salary_midpoint").alias("avg_salary"), F.count(F.lit(1)).alias("answers")
    )


def avg_salary_by_country_known(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary per country after dropping answers without a salary, so a
    country without any salary has no row."""
    return _survey(spark, folder).filter(F.col("salary_midpoint").isNotNull()).groupBy("country").agg(
        F.avg("salary_midpoint").alias("avg_salary"), F.count(F.lit(1)).alias("answers")
    )


def salary_buckets_truncated(spark: SparkSession, folder: str) -> DataFrame:
    """Salary histogram in brackets of 20,000, salaries cut toward zero."""
    bucket = bracket_truncated("salary_midpoint", SALARY_BRACKET).alias("bucket")
    return _survey(spark, folder).groupBy(bucket).agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("bucket").asc_nulls_first()
    )


def salary_buckets_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Salary histogram in brackets of 20,000, salaries rounded (halves up)."""
    bucket = bracket_rounded("salary_midpoint", SALARY_BRACKET).alias("bucket")
    return _survey(spark, folder).groupBy(bucket).agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("bucket").asc_nulls_first()
    )


def survey_quality_counters(spark: SparkSession, folder: str, country: str = "Canada") -> DataFrame:
    """Answers from ``country``, with all answers, answers missing a salary and
    UTF-8 bytes of every text value measured in the same scan."""
    survey = _survey(spark, folder)
    text_columns = [f.name for f in survey.schema.fields if isinstance(f.dataType, T.StringType)]
    text_bytes = sum((utf8_bytes(c) for c in text_columns), F.lit(0).cast("bigint"))
    counters = count_with_observed(
        survey,
        {
            "total": F.count(F.lit(1)),
            "missing_salary": F.count_if(F.col("salary_midpoint").isNull()),
            "text_bytes": F.coalesce(F.sum(text_bytes.cast("bigint")), F.lit(0).cast("bigint")),
        },
        F.coalesce(F.col("country") == country, F.lit(False)),
        "country_answers",
    )
    schema = "total bigint, missing_salary bigint, country_answers bigint, text_bytes bigint"
    row = (counters["total"], counters["missing_salary"], counters["country_answers"], counters["text_bytes"])
    return spark.createDataFrame([row], schema)


def survey_missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Per country group (trimmed, upper case; empty is NULL), distinct answers
    lacking age, occupation or salary."""
    country = F.upper(strip_whitespace("country"))
    group = F.when(country == "", F.lit(None).cast("string")).otherwise(country)
    return _survey(spark, folder).distinct().groupBy(group.alias("country")).agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_if(F.col("age_midpoint").isNull()).alias("no_age"),
        F.count_if(F.col("occupation").isNull() | (F.col("occupation") == "")).alias("no_occupation"),
        F.count_if(F.col("salary_midpoint").isNull()).alias("no_salary"),
    )


def listed_items(list_column: str) -> Column:
    """Distinct non-empty trimmed items of a ';'-separated list (NULL -> none)."""
    items = F.transform(F.split(F.coalesce(F.col(list_column), F.lit("")), ";", -1), strip_whitespace)
    return F.array_distinct(F.filter(items, lambda x: x != ""))


def _tagged(item: Column, used: int, wanted: int) -> Column:
    return F.struct(item.alias("technology"), F.lit(used).alias("u"), F.lit(wanted).alias("w"))


def technology_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Answers naming each technology as used and as wanted (one scan, one shuffle)."""
    tagged = F.concat(
        F.transform(listed_items("tech_do"), lambda t: _tagged(t, used=1, wanted=0)),
        F.transform(listed_items("tech_want"), lambda t: _tagged(t, used=0, wanted=1)),
    )
    exploded = _survey(spark, folder).select(F.explode(tagged).alias("t"))
    return exploded.groupBy(F.col("t.technology").alias("technology")).agg(
        F.sum("t.u").cast("bigint").alias("used"), F.sum("t.w").cast("bigint").alias("wanted")
    )


def median_salary_by_country_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median salary per country (rank error at most 1/``accuracy``
    of the group size); the value is always one of the group's salaries."""
    known = _survey(spark, folder).filter(F.col("country").isNotNull() & F.col("salary_midpoint").isNotNull())
    return known.groupBy("country").agg(
        F.percentile_approx("salary_midpoint", 0.5, accuracy).alias("median_salary"),
        F.count(F.lit(1)).alias("answers"),
    )


def salary_by_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Per experience range as written (missing is one group): answers, answers
    giving a salary and their mean salary, from least to most experience."""
    return _survey(spark, folder).groupBy("experience_range").agg(
        F.min("experience_midpoint").alias("experience_midpoint"),
        F.count(F.lit(1)).alias("answers"),
        F.count("salary_midpoint").alias("with_salary"),
        F.avg("salary_midpoint").alias("avg_salary"),
    ).orderBy(F.col("experience_midpoint").asc_nulls_first(), F.col("experience_range").asc_nulls_first())


def survey_csv_roundtrip(spark: SparkSession, folder: str, print_schema: bool = True) -> DataFrame:
    """Export every answer as a quoted CSV folder with a header, then read it
    back under a declared schema (response_id bigint, midpoints double).

    Values may hold line ends, so each file is read whole by one task; the
    export writes one file for each of its tasks.
    """
    survey = _survey(spark, folder)
    out = work_dir(spark, "survey-csv")
    write_csv(survey, out)
    read_schema = T.StructType([
        T.StructField(f.name, ANSWER_SCHEMA.get(f.name, f.dataType)) for f in survey.schema.fields
    ])
    back = read_csv_declared(spark, out, read_schema, escape='"', multiLine=True, lineSep="\n")
    if print_schema:
        back.printSchema()
    return back.select(*ANSWER_SCHEMA)
