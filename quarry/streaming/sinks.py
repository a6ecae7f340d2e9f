"""Exactly-once outputs for streaming queries.

``versioned_writer`` is a ``foreachBatch`` function for aggregations in
update mode: each batch adds the keys it changed, with their new values, as one
load of the output table. A batch replayed after a failure is written only if
its load was not complete, so nothing is counted twice. ``read_versioned``
returns the current table: per key, the row of the latest batch. Every
``MERGE_EVERY`` batches the current rows are written as one load that replaces
those before it, so that readers don't open ever more files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sinks import read_written, write_table


MERGE_EVERY = 50


def merge_due(batch_id: int) -> bool:
    """Whether the loads of a streaming output are to be merged after this batch."""
    return batch_id % MERGE_EVERY == MERGE_EVERY - 1


def versioned_writer(path: str, keys: list[str]):
    """``foreachBatch`` function adding each batch to the table at ``path``, which has one current row per ``keys``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, path, batch=str(batch_id))
        if merge_due(batch_id):
            write_table(read_versioned(batch.sparkSession, path, keys, batch.schema), path)

    return write


def read_versioned(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The current rows of a versioned output: per key, the latest batch's row."""
    values = [f.name for f in schema.fields if f.name not in keys]
    versions = read_table_or_empty(spark, path, T.StructType([*schema.fields, T.StructField("load", T.StringType())]), with_load=True)
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("load")).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType, with_load: bool = False) -> DataFrame:
    """The table at ``path``, or an empty one when nothing was written yet."""
    try:
        return read_written(spark, path, with_load=with_load)
    except FileNotFoundError:
        return spark.createDataFrame([], schema)
