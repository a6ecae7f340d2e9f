"""Incremental versions of the log, word-count and makerspace jobs.

Each job reads its table as a stream, keeps its progress (files read,
aggregation state) in a checkpoint folder and writes an output that a
restarted run continues without losing or repeating a row. Run with the same
``output`` and ``checkpoint`` folders to resume; by default both are new
folders under the shared working folder and the run processes everything
available (``availableNow``) and stops.

* ``stream_word_count`` / ``stream_makerspace_regions``: streaming
  aggregations in update mode into a versioned output (see ``sinks``);
  their state is one row per word or region.
* ``stream_access_log_ingest``: each micro-batch parses its lines, removes
  lines repeated inside one file within the batch and, by an anti join on
  (file, line hash) against the partitions of the request table it touches,
  lines already written by earlier batches or by a replay of this batch, then
  appends. No state grows in the checkpoint; the table itself is the record.
* ``stream_hourly_traffic``: ingests as above, and adds the counts per UTC hour
  of the lines that each batch brought; late lines are counted in their hour
  whenever they arrive.
* ``stream_host_sessions``: ingests as above, and merges the requests of each
  batch into the visits known so far (see ``visits``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans.access_logs import REQUEST_SCHEMA, invalid_lines, requests_from_lines
from quarry.plans.makerspaces import UNKNOWN_BY_DISTRICT, postcode_lookup
from quarry.plans.words import count_tokens
from quarry.functions.postcodes import district_before_blank
from quarry.operators.lookup import exact_lookup
from quarry.session import work_dir
from quarry.sinks import read_written, write_table
from quarry.streaming.sinks import merge_due, read_table_or_empty, read_versioned, versioned_writer
from quarry.streaming.sources import table_stream
from quarry.streaming.visits import add_requests, current_visits

REQUEST_COLUMNS = [f.name for f in REQUEST_SCHEMA.fields]


def _run_available(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_word_count(spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Token counts of ``text_lines`` kept current as lines arrive."""
    output = output or work_dir(spark, "word-count")
    checkpoint = checkpoint or work_dir(spark, "word-count-checkpoint")
    counts = count_tokens(table_stream(spark, folder, "text_lines", max_files_per_trigger))
    _run_available(counts.writeStream.outputMode("update").foreachBatch(versioned_writer(output, ["word"])), checkpoint)
    return read_versioned(spark, output, ["word"], counts.schema)


def stream_makerspace_regions(spark: SparkSession, folder: str, output: str | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Makerspaces per region (district rule, else ``Unknown``) kept current as
    survey rows arrive; the postcode lookup is a fixed table joined to the stream."""
    output = output or work_dir(spark, "makerspace-regions")
    checkpoint = checkpoint or work_dir(spark, "makerspace-regions-checkpoint")
    spaces = table_stream(spark, folder, "makerspaces", max_files_per_trigger).filter(
        F.col("postcode").isNotNull() & (F.col("postcode") != "")
    ).select(district_before_blank("postcode").alias("district"))
    looked = exact_lookup(spaces, "district", postcode_lookup(spark, folder), "postcode", "region", "region",
                          UNKNOWN_BY_DISTRICT)
    counts = looked.groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    _run_available(counts.writeStream.outputMode("update").foreachBatch(versioned_writer(output, ["region"])), checkpoint)
    return read_versioned(spark, output, ["region"], counts.schema)


def _ingest_writer(spark: SparkSession, table: str, quarantine: str, then: Callable[[DataFrame, int], None] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new = requests_from_lines(batch, with_line_key=True)
            # The days of the batch prune the table to their partitions.
            existing = read_table_or_empty(spark, table, new.schema).join(batch.select("log_date").distinct(), "log_date", "left_semi")
            fresh = new.join(existing.select("source_file", "line_key"), ["source_file", "line_key"], "left_anti").select(new.columns)
            name = f"stream-{batch_id}"
            write_table(fresh.sortWithinPartitions("log_date", "source_file"), table, ["log_date"], batch=name)
            write_table(invalid_lines(batch), quarantine, batch=name)
            if then:
                # Given what the batch added, which a replay finds unchanged.
                then(read_written(spark, table, batch=name), batch_id)
        finally:
            batch.unpersist()

    return write


def _hourly_counts(requests: DataFrame) -> DataFrame:
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600).alias("hour")
    return requests.groupBy(hour).agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes")
    )


def ingest_access_logs(spark: SparkSession, folder: str, table: str, quarantine: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, then: Callable[[DataFrame, int], None] | None = None) -> None:
    """Append newly arrived log lines to the request table at ``table``.

    ``then`` gets the requests that each batch added and the batch's number. It may get a batch again after a failure.
    """
    lines = table_stream(spark, folder, "access_logs", max_files_per_trigger).select("source_file", "log_date", "line")
    _run_available(lines.writeStream.foreachBatch(_ingest_writer(spark, table, quarantine, then)), checkpoint)


def stream_access_log_ingest(spark: SparkSession, folder: str, table: str | None = None,
                             quarantine: str | None = None, checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The request table loaded incrementally from the log stream."""
    table = table or work_dir(spark, "requests")
    quarantine = quarantine or work_dir(spark, "requests-quarantine")
    checkpoint = checkpoint or work_dir(spark, "requests-checkpoint")
    ingest_access_logs(spark, folder, table, quarantine, checkpoint, max_files_per_trigger)
    return read_table_or_empty(spark, table, REQUEST_SCHEMA).select(*REQUEST_COLUMNS)


def stream_hourly_traffic(spark: SparkSession, folder: str, table: str | None = None, output: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests and bytes per UTC hour kept current as log lines arrive."""
    output = output or work_dir(spark, "hourly-traffic")
    checkpoint = checkpoint or work_dir(spark, "hourly-traffic-checkpoint")
    table = table or f"{checkpoint}/requests"
    schema = T.StructType.fromDDL("hour timestamp, requests long, total_bytes long")

    def current() -> DataFrame:
        added = read_table_or_empty(spark, output, schema)
        return added.groupBy("hour").agg(F.sum("requests").alias("requests"), F.sum("total_bytes").alias("total_bytes"))

    def count(requests: DataFrame, batch_id: int) -> None:
        write_table(_hourly_counts(requests), output, batch=f"stream-{batch_id}")
        if merge_due(batch_id):
            write_table(current(), output)

    ingest_access_logs(spark, folder, table, f"{checkpoint}/quarantine", f"{checkpoint}/ingest", max_files_per_trigger, count)
    return current()


def stream_host_sessions(spark: SparkSession, folder: str, table: str | None = None, output: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None, gap_seconds: int = 1800) -> DataFrame:
    """Visits per host kept current as log lines arrive, late ones included."""
    output = output or work_dir(spark, "visits")
    checkpoint = checkpoint or work_dir(spark, "visits-checkpoint")
    table = table or f"{checkpoint}/requests"

    def merge(requests: DataFrame, batch_id: int) -> None:
        add_requests(requests, f"{output}/visits", f"{output}/pages", batch_id, gap_seconds)

    ingest_access_logs(spark, folder, table, f"{checkpoint}/quarantine", f"{checkpoint}/ingest", max_files_per_trigger, merge)
    return current_visits(spark, f"{output}/visits")
