"""Access logs that also name the referrer and the client program.

Input table ``client_logs``: as ``access_logs`` (see there for the rules of lines),
with two more fields in every line: ``referrer``, the address of the page whose
link was followed, and ``agent``, the client program as ``Name/version (details)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import strip_whitespace
from quarry.operators.sessions import sessionize
from quarry.plans.access_logs import invalid_lines, line_quality, requests_from_lines
from quarry.session import ensure_checkpoint_dir
from quarry.sinks import write_table
from quarry.sources.tables import read_table

MORE_FIELDS = ("referrer", "agent")
GONE = 404
CRAWLER_URL = "/robots.txt"


def client_requests_of(raw: DataFrame) -> DataFrame:
    """Requests of raw log rows, one per distinct valid line of a file, with referring site, client and version.

    ``site`` is the host name of the referrer in lower case without port and leading ``www.``. ``client`` is the agent up
    to its first ``/``, and ``version`` the digits right after it. What is missing, empty or ``-`` is NULL.
    """
    requests = requests_from_lines(raw, more=MORE_FIELDS)
    written = {name: F.when(~F.col(name).isin("", "-"), F.col(name)) for name in MORE_FIELDS}
    site = F.regexp_replace(F.lower(F.regexp_extract("referrer", r"(?s)\A.*?://([^/?#:]*)", 1)), r"\Awww\.", "")
    client = strip_whitespace(F.substring_index("agent", "/", 1))
    version = F.regexp_extract("agent", r"\A[^/]*/([0-9]+)", 1)
    found = requests.withColumns(written).withColumns({"site": F.nullif(site, F.lit("")), "client": F.nullif(client, F.lit("")), "version": F.nullif(version, F.lit(""))})
    return found.select(*requests.columns[:8], "referrer", "site", "agent", "client", "version")


def client_requests(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`client_requests_of` over the client logs of ``folder``."""
    return client_requests_of(read_table(spark, folder, "client_logs"))


def load_client_logs(spark: SparkSession, folder: str, table_path: str, quarantine_path: str, days: list[str] | None = None) -> DataFrame:
    """Write the request table and the invalid lines, both partitioned by ``log_date``; returns the line report per file.

    With ``days`` only these log days are read and replaced, so that a day can be loaded again.
    """
    lines, replace = read_table(spark, folder, "client_logs"), None
    if days:
        lines = lines.filter(F.col("log_date").isin([F.lit(day).cast("date") for day in days]))
        replace = {"log_date": days}
    write_table(client_requests_of(lines), table_path, ["log_date"], replace)
    write_table(invalid_lines(lines, MORE_FIELDS), quarantine_path, ["log_date"], replace)
    return line_quality(lines, MORE_FIELDS)


def client_report_of(requests: DataFrame) -> DataFrame:
    """Use and failures of each client and version, and whether the client is a crawler: one that asks for robots.txt."""
    versions = requests.groupBy("client", "version").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("host").alias("hosts"),
        F.count_if(F.col("response") >= 400).alias("failed"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.coalesce(F.max(F.col("url") == CRAWLER_URL), F.lit(False)).alias("crawler"),
    )
    return versions.withColumn("crawler", F.max("crawler").over(Window.partitionBy("client")))


def client_report(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`client_report_of` over the client logs."""
    return client_report_of(client_requests(spark, folder))


def broken_links_of(requests: DataFrame) -> DataFrame:
    """Pages whose links led to a URL that is gone: all its latest requests, at one instant, got a 404.

    Requests are counted per link first, so a URL that everyone asks for is spread over the pages that link to it.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    missed = F.col("response") == GONE
    links = requests.groupBy("url", "referrer").agg(
        F.max(F.struct("ts", (~missed).alias("found"))).alias("latest"),
        F.count_if(missed).alias("requests"),
        F.count_distinct(F.when(missed, F.col("host"))).alias("hosts"),
        F.max(F.when(missed, F.col("ts"))).alias("last_followed"),
    ).checkpoint()
    gone = links.groupBy("url").agg(F.max("latest").alias("latest")).filter("not latest.found").select("url")
    return links.filter("referrer is not null and requests > 0").join(gone, "url").select("url", "referrer", "requests", "hosts", "last_followed")


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`broken_links_of` over the client logs."""
    return broken_links_of(client_requests(spark, folder))


def traffic_sources_of(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per referring site: the visits that began there, their visitors and requests, and visits of a single request.

    A visitor is a host with one agent. The site of a visit is that of its first request; of several at the same instant,
    the smallest site. Requests without a time belong to no visit.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    # Neither part can hold a tab, and an agent is never empty.
    visitor = F.concat_ws("\t", "host", F.coalesce("agent", F.lit("")))
    instants = requests.groupBy(visitor.alias("visitor"), "ts").agg(F.count(F.lit(1)).alias("n"), F.min("site").alias("site")).checkpoint()
    visits = sessionize(instants, "visitor", "ts", gap_seconds, [F.sum("n").alias("n"), F.min_by("site", "ts").alias("source")])
    # First per visitor, so that distinct visitors need no second pass.
    per_visitor = visits.groupBy("source", "visitor").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("n").alias("requests"), F.count_if(F.col("n") == 1).alias("single_visits"))
    return per_visitor.groupBy("source").agg(
        F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("visitors"), F.sum("requests").alias("requests"), F.sum("single_visits").alias("single_visits"))


def traffic_sources(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`traffic_sources_of` over the client logs."""
    return traffic_sources_of(client_requests(spark, folder))
