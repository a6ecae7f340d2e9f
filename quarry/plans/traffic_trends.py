"""Traffic over days and weeks: hours out of the ordinary, hosts that come back, and the most visits at once.

All read the request table of the access logs; hours, days and weeks are in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.access_logs import access_log_requests, host_sessions
from quarry.sources.tables import read_table

HOUR = 3600
DAY = 24 * HOUR
WEEKS_BEFORE = 4
LEAST_WEEKS = 2
# An hour is unusual if it differs by more than this many standard deviations of a random count.
DEVIATIONS = 3


def unusual_hours_of(requests: DataFrame, days: DataFrame) -> DataFrame:
    """Hours of ``days`` (log_date) whose number of ``requests`` (ts) is far from that of the same hour in earlier weeks.

    The calendar holds every hour of every day, so an hour without requests counts as 0 and an outage shows. Earlier
    weeks count only if their day is in ``days``, and an hour with fewer than two of them isn't judged.
    """
    counts = requests.filter("ts is not null").groupBy((F.floor(F.unix_seconds("ts") / HOUR) * HOUR).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    midnight = F.unix_date("log_date").cast("bigint") * DAY
    hours = days.filter("log_date is not null").distinct().select(F.explode(F.sequence(midnight, midnight + DAY - HOUR, F.lit(HOUR).cast("bigint"))).alias("at"))
    calendar = hours.join(counts, "at", "left").select("at", F.coalesce("n", F.lit(0)).cast("bigint").alias("requests"))
    later = F.array(*[F.col("at") + week * 7 * DAY for week in range(1, WEEKS_BEFORE + 1)])
    baseline = calendar.select(F.explode(later).alias("at"), "requests").groupBy("at").agg(
        F.avg("requests").alias("expected"), F.count(F.lit(1)).alias("weeks")
    ).filter(F.col("weeks") >= LEAST_WEEKS)
    apart = F.col("requests") - F.col("expected")
    return calendar.join(baseline, "at").filter(F.abs(apart) > DEVIATIONS * F.sqrt(F.greatest("expected", F.lit(1.0)))).select(
        F.timestamp_seconds("at").alias("hour"), "requests", "expected", F.when(apart > 0, "high").otherwise("low").alias("direction")
    )


def unusual_traffic_hours(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`unusual_hours_of` over the access logs, for every day that has a log file."""
    return unusual_hours_of(access_log_requests(spark, folder), read_table(spark, folder, "access_logs").select("log_date"))


def _monday(week: Column) -> Column:
    return F.date_from_unix_date((week * 7 - 3).cast("int"))


def host_retention_of(requests: DataFrame) -> DataFrame:
    """Per week of hosts' first request, how many of these hosts came in each later week.

    A host's weeks are gathered as a set, which holds one number for each week, however many requests the host makes.
    """
    # 1970-01-01 was a Thursday.
    week = F.floor((F.floor(F.unix_seconds("ts") / DAY) + 3) / 7)
    hosts = requests.filter("ts is not null").groupBy("host").agg(F.collect_set(week).alias("weeks"))
    visits = hosts.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week")).groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("hosts"))
    all_hosts = F.max(F.when(F.col("week") == F.col("cohort"), F.col("hosts"))).over(Window.partitionBy("cohort"))
    return visits.withColumn("cohort_hosts", all_hosts).select(
        _monday(F.col("cohort")).alias("cohort_week"), (F.col("week") - F.col("cohort")).cast("int").alias("weeks_later"), "hosts", "cohort_hosts",
        (F.col("hosts") / F.col("cohort_hosts")).alias("share"),
    )


def host_retention_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`host_retention_of` over the access logs."""
    return host_retention_of(access_log_requests(spark, folder))


def peak_visits_of(visits: DataFrame) -> DataFrame:
    """Per UTC day the highest number of ``visits`` (session_start, session_end) open in one second, and when it was reached first.

    Visits are cut at midnight. A day's changes are added up per second before they are put in order, so a task orders at
    most as many rows as a day has seconds.
    """
    first, last = F.unix_seconds("session_start"), F.unix_seconds("session_end")
    days = F.sequence(F.floor(first / DAY), F.floor(last / DAY))
    parts = visits.select(first.alias("first"), last.alias("last"), F.explode(days).alias("day"))
    opened = F.greatest("first", F.col("day") * DAY)
    closed = F.least(F.col("last") + 1, (F.col("day") + 1) * DAY)
    steps = F.array(F.struct(opened.alias("at"), F.lit(1).alias("step")), F.struct(closed.alias("at"), F.lit(-1).alias("step")))
    changes = parts.select("day", F.explode(steps).alias("c")).groupBy("day", "c.at").agg(
        F.sum("c.step").alias("change"), F.count_if(F.col("c.step") > 0).alias("opened"))
    in_order = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_visits = changes.withColumn("open", F.sum("change").over(in_order))
    top = F.max(F.struct("open", (-F.col("at")).alias("before")))
    return open_visits.groupBy("day").agg(top.alias("top"), F.sum("opened").alias("visits")).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("top.open").alias("peak"),
        F.timestamp_seconds(-F.col("top.before")).alias("peak_at"), "visits")


def peak_concurrent_visits(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`peak_visits_of` over the visits of the access logs."""
    return peak_visits_of(host_sessions(spark, folder))
