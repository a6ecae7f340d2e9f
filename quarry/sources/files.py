"""File scans: text lines and CSV, with the header rules of the jobs.

* ``read_lines`` is a line scan: one row per line, split on ``\\n``, ``\\r\\n``
  and a bare ``\\r`` (``lineSep`` is left unset on purpose).
* ``read_csv_header`` keeps every column a string; ``read_csv_inferred``
  infers types (two extra passes, fine for exploration); ``read_csv_declared``
  takes a schema and is the form to use at scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Text lines of the file or folder at ``path`` as one string column."""
    return spark.read.text(path).withColumnRenamed("value", column)


def read_csv_header(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV with a header line, every column read as a string."""
    return spark.read.options(**options).csv(path, header=True)


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV with a header line and column types inferred from the data."""
    return spark.read.options(**options).csv(path, header=True, inferSchema=True)


def read_csv_declared(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                      **options) -> DataFrame:
    """CSV read under a declared schema: no inference pass over the data."""
    return spark.read.options(**options).schema(schema).csv(path, header=header)


def skip_header_lines(lines: DataFrame, is_header: Column) -> DataFrame:
    """Drop the lines for which ``is_header`` holds (NULL counts as not a header)."""
    return lines.filter(~F.coalesce(is_header, F.lit(False)))
