"""Profile of a delivered CSV file: what each column holds, found from the values alone.

Every task keeps the narrowest type that fits the values it has seen, and the
widest of these is the column's type, so types, gaps and different values all come
from one pass over the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir
from quarry.sources.files import read_csv_header

# From narrow to wide.
TYPES = ["int", "bigint", "double", "string"]


def _narrowest_type(value: Column) -> Column:
    """Place in TYPES of the first type that holds the text ``value``. A number has no blanks around it."""
    whole = value.rlike(r"\A[+-]?[0-9]+\z")
    number = value.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    return F.when(whole & value.try_cast("int").isNotNull(), 0).when(whole & value.try_cast("bigint").isNotNull(), 1).when(number, 2).otherwise(3)


def profile_columns(rows: DataFrame) -> DataFrame:
    """(column_name, position, type, filled, missing, distinct_values) for every column of ``rows``, all of them strings.

    NULL and the empty string are missing. Different values are compared as numbers in numeric columns and exactly in
    text. A column without values is a string column; a table without rows gives 0 for all counts.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    names = rows.columns
    fields = F.array(*[F.struct(F.lit(i).alias("position"), F.nullif(F.col(f"`{name}`"), F.lit("")).alias("value")) for i, name in enumerate(names, 1)])
    # Repeated values collapse in every task.
    values = rows.select(F.explode(fields).alias("field")).groupBy("field.position", "field.value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    columns = values.groupBy("position").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.max(F.when(F.col("value").isNotNull(), _narrowest_type(F.col("value")))).alias("type"),
    )
    found = {row["position"]: row for row in columns.collect()}  # a row for each column
    type_of = {i: 3 if i not in found or found[i]["type"] is None else found[i]["type"] for i in range(1, len(names) + 1)}
    kind = F.element_at(F.array(*[F.lit(type_of[i]) for i in type_of]), F.col("position"))
    same = F.struct(
        F.when(kind < 2, F.col("value").try_cast("bigint")).alias("whole"), F.when(kind == 2, F.col("value").try_cast("double")).alias("number"),
        F.when(kind == 3, F.col("value")).alias("text"),
    )
    different = values.filter("value is not null").select("position", same.alias("same")).distinct().groupBy("position").agg(F.count(F.lit(1)).alias("distinct_values"))
    header = rows.sparkSession.createDataFrame(
        [(name, i, TYPES[type_of[i]], found[i]["filled"] if i in found else 0, found[i]["missing"] if i in found else 0) for i, name in enumerate(names, 1)],
        "column_name string, position int, type string, filled long, missing long")
    return header.join(F.broadcast(different), "position", "left").select(
        "column_name", "position", "type", "filled", "missing", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))


def profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """:func:`profile_columns` of the CSV files at ``path``, each with a header line; quoted fields may hold line ends."""
    return profile_columns(read_csv_header(spark, path, escape='"', multiLine=True, lineSep="\n"))
