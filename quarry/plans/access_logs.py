"""Web-server access logs: parsing raw lines into a request table and the
traffic reports built on it.

Input table ``access_logs``: ``source_file`` (one file per server and day),
``log_date`` (the file's day) and ``line`` (one raw tab-separated line:
host, logname, time, method, url, response, bytes).

Line rules shared by every job here:

* one trailing carriage return is removed;
* the header line (the seven field names joined by tabs) and empty lines are
  skipped;
* a line is valid with exactly 7 tab-separated fields, ``time`` of ASCII
  digits (Unix seconds, UTC), ``response`` of 3 ASCII digits and ``bytes`` of
  ASCII digits or ``-``; other lines are invalid and set aside with a reason;
* a line repeated inside one file counts once; the same line in two files
  counts twice.

Hours and days are computed from Unix seconds, so they are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.fields import tab_fields
from quarry.functions.text import drop_one_trailing_cr
from quarry.operators.ranking import top_k
from quarry.operators.sessions import sessionize
from quarry.operators.sets import intersect_distinct, sample_with_replacement, union_all
from quarry.session import ensure_checkpoint_dir
from quarry.sinks import read_written, write_table, write_text
from quarry.sources.tables import read_table

# The header line that starts every log file: the field names joined by tabs.
HEADER_LINE = "host\tlogname\ttime\tmethod\turl\tresponse\tbytes"

REQUEST_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("log_date", T.DateType()),
    T.StructField("host", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("response", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
])

DEFAULT_DAY_A = "2025-07-01"
DEFAULT_DAY_B = "2025-08-01"


def _log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_logs").select("source_file", "log_date", "line")


# A valid raw line in one pattern: 7 tab-separated fields, time of digits,
# response of 3 digits, bytes of digits or '-', then at most one carriage
# return before the very end (\z, since $ would also match before a final \r).
# Further text fields may stand before the line's end.
VALID_LINE_START = r"^[^\t]*\t[^\t]*\t[0-9]+\t[^\t]*\t[^\t]*\t[0-9]{3}\t(?:[0-9]+|-)"


def _invalid_reason(fields: Column, size: int) -> Column:
    """Why a non-header, non-empty line is invalid; NULL when it is valid."""
    return (
        F.when(F.size(fields) != size, F.lit(f"field count is not {size}"))
        .when(~F.get(fields, 2).rlike("^[0-9]+$"), F.lit("time is not ASCII digits"))
        .when(~F.get(fields, 5).rlike("^[0-9]{3}$"), F.lit("response is not 3 ASCII digits"))
        .when(~F.get(fields, 6).rlike("^([0-9]+|-)$"), F.lit("bytes is not ASCII digits or -"))
        .otherwise(F.lit("malformed line"))
    )


def classify_log_lines(raw: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """``raw`` (source_file, log_date, line) with cleaned line, ``kind`` and ``reason``.

    ``more`` names text fields that follow the seven usual ones.

    The kind is decided on the raw line with plain comparisons and one regular
    expression, so a line is scanned once; the field-by-field reason is only
    worked out for invalid lines.
    """
    line = F.col("line")
    header = "\t".join([HEADER_LINE, *more])
    kind = (
        F.when((line == header) | (line == header + "\r"), F.lit("header"))
        .when((line == "") | (line == "\r"), F.lit("empty"))
        .when(line.rlike(VALID_LINE_START + r"\t[^\t]*" * len(more) + r"\r?\z"), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    lines = raw.withColumn("kind", kind).withColumn("line", drop_one_trailing_cr("line"))
    return lines.withColumn(
        "reason", F.when(F.col("kind") == "invalid", _invalid_reason(tab_fields("line"), 7 + len(more)))
    )


# First second of the year 10000; a later time is read as missing.
END_OF_TIME = 253_402_300_800


def _parse_valid(lines: DataFrame, more: tuple[str, ...]) -> DataFrame:
    fields = tab_fields("line")
    seconds = F.get(fields, 2).try_cast("bigint")
    size = F.get(fields, 6)
    return lines.select(
        "source_file",
        "log_date",
        F.lower(F.get(fields, 0)).alias("host"),
        F.timestamp_seconds(F.when(seconds < END_OF_TIME, seconds)).alias("ts"),
        F.upper(F.get(fields, 3)).alias("method"),
        F.get(fields, 4).alias("url"),
        F.get(fields, 5).cast("int").alias("response"),
        F.when(size == "-", F.lit(None).cast("bigint")).otherwise(size.try_cast("bigint")).alias("bytes"),
        *[F.get(fields, 7 + i).alias(name) for i, name in enumerate(more)],
        *(["line_key"] if "line_key" in lines.columns else []),
    )


def requests_from_lines(raw: DataFrame, with_line_key: bool = False, more: tuple[str, ...] = ()) -> DataFrame:
    """Requests of raw log rows: one row per distinct valid (source_file, line).

    With ``with_line_key`` each row also carries ``line_key``, the SHA-256 of
    its cleaned line, which identifies the line in the written request table
    (so an incremental load can tell lines it already wrote). ``more`` names text
    fields that follow the seven usual ones; each becomes a column as written.
    """
    valid = classify_log_lines(raw, more).filter(F.col("kind") == "valid")
    distinct_lines = valid.groupBy("source_file", "line").agg(F.min("log_date").alias("log_date"))
    parsed = _parse_valid(distinct_lines.withColumn("line_key", F.unhex(F.sha2("line", 256))), more)
    return parsed if with_line_key else parsed.drop("line_key")


def access_log_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request table: one row per distinct valid (source_file, line)."""
    return requests_from_lines(_log_lines(spark, folder))


def invalid_lines(raw: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Quarantine: the invalid lines of raw log rows with their file, day and reason."""
    return classify_log_lines(raw, more).filter(F.col("kind") == "invalid").select("source_file", "log_date", "line", "reason")


def invalid_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`invalid_lines` of the log lines of ``folder``."""
    return invalid_lines(_log_lines(spark, folder))


def log_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`line_quality` of the log lines of ``folder``."""
    return line_quality(_log_lines(spark, folder))


def line_quality(raw: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Per log file: lines read, headers, empty, invalid, valid and repeated valid lines.

    Counted in two aggregation levels: first per (file, kind, valid line) so
    that repeats of one valid line collapse to one row with its count, then
    per file. ``valid - repeats`` is the file's row count in the request table.
    """
    kinds = classify_log_lines(raw, more)
    per_line = kinds.groupBy(
        "source_file", "kind", F.when(F.col("kind") == "valid", F.col("line")).alias("valid_line")
    ).agg(F.count(F.lit(1)).alias("n"))

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("bigint")

    return per_line.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("lines"),
        total("header").alias("headers"),
        total("empty").alias("empty"),
        total("invalid").alias("invalid"),
        total("valid").alias("valid"),
        F.coalesce(F.sum(F.when(F.col("kind") == "valid", F.col("n") - 1)), F.lit(0)).cast("bigint").alias("repeats"),
    )


def load_access_logs(spark: SparkSession, folder: str, table_path: str, quarantine_path: str,
                     days: list[str] | None = None) -> DataFrame:
    """Batch load: write the request table partitioned by ``log_date``.

    The written table has the request columns plus ``line_key`` (see
    :func:`requests_from_lines`), the layout the streaming load appends to.

    With ``days`` only those log days are read and replaced, so rerunning a day
    never doubles its rows, and a day without rows loses its old ones. Invalid
    lines go to ``quarantine_path`` (same rule). Returns the per-file line report
    of the loaded days.
    """
    lines, replace = _log_lines(spark, folder), None
    if days:
        # The filter on the raw lines reaches the scan.
        lines = lines.filter(F.col("log_date").isin([F.lit(day).cast("date") for day in days]))
        replace = {"log_date": days}
    requests = requests_from_lines(lines, with_line_key=True)
    # Files sorted by source file inside each day, so that lookups of a few
    # files (the streaming load) skip most row groups.
    write_table(requests.sortWithinPartitions("log_date", "source_file"), table_path, ["log_date"], replace)
    write_table(invalid_lines(lines), quarantine_path, ["log_date"], replace)
    return line_quality(lines)


def requests_by_response_of(requests: DataFrame) -> DataFrame:
    """Requests and bytes sent per HTTP response code."""
    return requests.groupBy("response").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
    )


def requests_by_response(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`requests_by_response_of` over the requests parsed from the log lines of ``folder``."""
    return requests_by_response_of(access_log_requests(spark, folder))


def top_hosts_of(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with most requests, ties by host, with position 1..k."""
    counts = requests.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    ranked = top_k(counts, k, [F.col("requests").desc(), F.col("host").asc()])
    return ranked.select("host", "requests", F.col("position").cast("int"))


def top_hosts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """:func:`top_hosts_of` over the requests parsed from the log lines of ``folder``."""
    return top_hosts_of(access_log_requests(spark, folder), k=k)


def top_urls_of(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested URLs with their failed (>= 400) requests."""
    counts = requests.groupBy("url").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("response") >= 400).alias("errors"),
    )
    ranked = top_k(counts, k, [F.col("requests").desc(), F.col("url").asc()])
    return ranked.select("url", "requests", "errors", F.col("position").cast("int"))


def top_urls(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """:func:`top_urls_of` over the requests parsed from the log lines of ``folder``."""
    return top_urls_of(access_log_requests(spark, folder), k=k)


def failing_hosts_of(requests: DataFrame, k: int = 20, min_requests: int = 20) -> DataFrame:
    """Hosts with at least ``min_requests`` requests, ranked by their share of
    failed (>= 400) requests, then by failures, then by host; the first ``k``
    with position 1..k."""
    per_host = requests.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("response") >= 400).alias("failures")
    ).filter(F.col("requests") >= min_requests).withColumn(
        "failure_share", F.col("failures") / F.col("requests")
    )
    order = [F.col("failure_share").desc(), F.col("failures").desc(), F.col("host").asc()]
    return top_k(per_host, k, order).select(
        "host", "requests", "failures", "failure_share", F.col("position").cast("int")
    )


def failing_hosts(spark: SparkSession, folder: str, k: int = 20, min_requests: int = 20) -> DataFrame:
    """:func:`failing_hosts_of` over the requests parsed from the log lines of ``folder``."""
    return failing_hosts_of(access_log_requests(spark, folder), k=k, min_requests=min_requests)


def _utc_hour(ts: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def _utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def hourly_traffic_of(requests: DataFrame) -> DataFrame:
    """Requests, distinct hosts and bytes per UTC hour of the request time."""
    return requests.groupBy(_utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("host").alias("hosts"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
    )


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`hourly_traffic_of` over the requests parsed from the log lines of ``folder``."""
    return hourly_traffic_of(access_log_requests(spark, folder))


def daily_response_classes_of(requests: DataFrame) -> DataFrame:
    """Requests and bytes per UTC day of the request and response class (2xx ...)."""
    cls = F.concat(F.substring(F.col("response").cast("string"), 1, 1), F.lit("xx"))
    return requests.groupBy(
        _utc_day(F.col("ts")).alias("day"), cls.alias("class")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
    )


def daily_response_classes(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`daily_response_classes_of` over the requests parsed from the log lines of ``folder``."""
    return daily_response_classes_of(access_log_requests(spark, folder))


def late_log_lines_of(requests: DataFrame) -> DataFrame:
    """Per file day: requests, and those that happened before (late) or after
    (early) that day."""
    day = _utc_day(F.col("ts"))
    return requests.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(day < F.col("log_date")).alias("late"),
        F.count_if(day > F.col("log_date")).alias("early"),
    )


def late_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`late_log_lines_of` over the requests parsed from the log lines of ``folder``."""
    return late_log_lines_of(access_log_requests(spark, folder))


def host_sessions_of(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits per host: requests separated by more than ``gap_seconds`` of silence
    start a new visit."""
    ensure_checkpoint_dir(requests.sparkSession)
    # One row per (host, instant, url) with its request count: computed once,
    # checkpointed, then read by both the session boundaries and the totals.
    triples = requests.groupBy("host", "ts", "url").agg(
        F.count(F.lit(1)).alias("n")
    ).checkpoint(eager=True)
    return sessionize(
        triples, "host", "ts", gap_seconds,
        [F.sum("n").cast("bigint").alias("requests"), F.count_distinct("url").alias("urls")],
    ).select("host", "session_start", "session_end", "requests", "urls")


def host_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """:func:`host_sessions_of` over the requests parsed from the log lines of ``folder``."""
    return host_sessions_of(access_log_requests(spark, folder), gap_seconds=gap_seconds)


def distinct_hosts_approx_of(requests: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct hosts per log day.

    Each task builds a HyperLogLog sketch of 2^``lg_k`` buckets per day and the
    sketches are merged (relative standard error about 1.04 / sqrt(2^lg_k),
    0.8% for the default); no host list is ever shuffled.
    """
    return requests.groupBy("log_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("host", lg_k)).cast("double").alias("hosts_estimate")
    )


def distinct_hosts_approx(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """:func:`distinct_hosts_approx_of` over the requests parsed from the log lines of ``folder``."""
    return distinct_hosts_approx_of(access_log_requests(spark, folder), lg_k=lg_k)


def _day_lines(spark: SparkSession, folder: str, day: str) -> DataFrame:
    return _log_lines(spark, folder).filter(F.col("log_date") == F.lit(day).cast("date"))


def union_log_days(spark: SparkSession, folder: str, day_a: str = DEFAULT_DAY_A,
                   day_b: str = DEFAULT_DAY_B) -> DataFrame:
    """Lines of two days in one collection, header lines removed, every other
    line kept as written (a day given twice appears twice)."""
    def day(d: str) -> DataFrame:
        lines = _day_lines(spark, folder, d).select("log_date", drop_one_trailing_cr("line").alias("line"))
        is_header = F.col("line").startswith("host") & F.col("line").contains("bytes")
        return lines.filter(~is_header)

    return union_all(day(day_a), day(day_b))


def union_log_sample(spark: SparkSession, folder: str, day_a: str = DEFAULT_DAY_A, day_b: str = DEFAULT_DAY_B,
                     fraction: float = 0.1, seed: int = 20250701) -> DataFrame:
    """Sample with replacement of the two days' lines (Poisson, mean ``fraction``)."""
    return sample_with_replacement(union_log_days(spark, folder, day_a, day_b), fraction, seed)


def same_hosts_both_days(spark: SparkSession, folder: str, day_a: str = DEFAULT_DAY_A,
                         day_b: str = DEFAULT_DAY_B) -> DataFrame:
    """Hosts (text before the first tab, as written) seen on both days."""
    def hosts(d: str) -> DataFrame:
        host = F.substring_index(F.col("line"), "\t", 1)
        return _day_lines(spark, folder, d).select(host.alias("host")).filter(
            (F.col("host") != "host") & (F.col("host") != "")
        )

    return intersect_distinct(hosts(day_a), hosts(day_b))


def request_reports(spark: SparkSession, table_path: str) -> dict[str, DataFrame]:
    """The traffic reports over a request table written by :func:`load_access_logs`.

    The expensive part of every report is parsing and de-duplicating the raw
    lines; a pipeline that loads the request table once and reads it here
    pays for it once, and each report reads only the columns it needs.
    """
    requests = read_written(spark, table_path).select([f.name for f in REQUEST_SCHEMA.fields])
    return {
        "requests_by_response": requests_by_response_of(requests),
        "top_hosts": top_hosts_of(requests),
        "top_urls": top_urls_of(requests),
        "hourly_traffic": hourly_traffic_of(requests),
        "daily_response_classes": daily_response_classes_of(requests),
        "late_log_lines": late_log_lines_of(requests),
        "host_sessions": host_sessions_of(requests),
        "distinct_hosts_approx": distinct_hosts_approx_of(requests),
    }


def write_union_log_days(spark: SparkSession, folder: str, out_path: str, day_a: str = DEFAULT_DAY_A, day_b: str = DEFAULT_DAY_B) -> None:
    """Write the lines of two days as text into the new folder ``out_path`` (fails if it exists)."""
    write_text(union_log_days(spark, folder, day_a, day_b), "line", out_path)


def write_union_log_sample(spark: SparkSession, folder: str, out_path: str, day_a: str = DEFAULT_DAY_A, day_b: str = DEFAULT_DAY_B,
                           fraction: float = 0.1, seed: int = 20250701) -> None:
    """Write a sample of the lines of two days as text into the new folder ``out_path`` (fails if it exists)."""
    write_text(union_log_sample(spark, folder, day_a, day_b, fraction, seed), "line", out_path)


def write_same_hosts(spark: SparkSession, folder: str, out_path: str, day_a: str = DEFAULT_DAY_A, day_b: str = DEFAULT_DAY_B) -> None:
    """Write the hosts seen on both days as text into the new folder ``out_path`` (fails if it exists)."""
    write_text(same_hosts_both_days(spark, folder, day_a, day_b), "host", out_path)
