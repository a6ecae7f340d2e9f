"""Readers for the Parquet tables the jobs start from.

Each table is one Parquet file or folder named ``<name>.parquet`` inside a
data folder. Reading goes through ``spark.read.parquet`` so that column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def table_schema(spark: SparkSession, folder: str, name: str) -> T.StructType:
    return read_table(spark, folder, name).schema


def require_columns(df: DataFrame, expected: dict[str, T.DataType], what: str) -> None:
    """Fail unless ``df`` has every column of ``expected`` with that exact type.

    This is the declared-schema check of the load jobs: it runs on the plan's
    schema only, so it fails before any data is read or written.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in expected.items():
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != dtype:
            problems.append(f"column {name} is {have[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise ValueError(f"{what}: input schema differs: " + "; ".join(problems))


def schema_rows(df: DataFrame) -> DataFrame:
    """The schema of ``df`` as data: one row per column (position, name, type, nullable)."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column string, type string, nullable boolean")
