"""Streaming scans of the input tables.

A file stream source watches a folder (or a glob pattern) and reads each new
file exactly once; the files already read are recorded in the query's
checkpoint, so a restarted query continues with the files it has not seen.
A table stored as a single Parquet file is watched through a glob pattern
that matches exactly that file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import table_path


def _watch_path(path: str) -> str:
    if os.path.isdir(path):
        return path
    head, name = os.path.split(path)
    return os.path.join(head, f"[{name[0]}]{name[1:]}")


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` of ``folder`` as a stream (schema taken from the table)."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_watch_path(path))
