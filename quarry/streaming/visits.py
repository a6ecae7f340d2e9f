"""Visits of hosts, kept current while requests arrive in any order.

A batch of requests is first cut into visits of its own. These are then merged
with the host's known visits: whatever lies within the gap of each other becomes
one visit. A late request can so start a visit, extend one or join two. Visits of
a host are at least the gap apart, so a host has few of them however many
requests it sends, and only they are ordered together.

Two tables hold the state. ``visits`` is a versioned output: a batch adds the
visits that it changed, and a row without an end for each visit that became part
of an earlier one. ``pages`` lists the URLs of each visit, so that distinct ones
can be counted without reading requests again. It is written first, and a
repeated URL in it changes nothing, so a batch that is cut off can be replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.sessions import session_starts
from quarry.session import ensure_checkpoint_dir
from quarry.sinks import write_table
from quarry.streaming.sinks import merge_due, read_table_or_empty, read_versioned

VISITS = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("requests", T.LongType()),
    T.StructField("urls", T.LongType()),
])
PAGES = T.StructType([*VISITS.fields[:2], T.StructField("url", T.StringType())])


def current_visits(spark: SparkSession, visits: str) -> DataFrame:
    """The visits known so far, one row each."""
    return read_versioned(spark, visits, ["host", "session_start"], VISITS).filter("session_end is not null")


def add_requests(requests: DataFrame, visits: str, pages: str, batch_id: int, gap_seconds: int = 1800) -> None:
    """Bring the tables at ``visits`` and ``pages`` up to date with new ``requests`` (host, ts, url).

    Requests without a time belong to no visit.
    """
    spark = requests.sparkSession
    ensure_checkpoint_dir(spark)
    instants = requests.filter("ts is not null").groupBy("host", "ts", "url").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    seen = instants.join(session_starts(instants, "host", "ts", gap_seconds), ["host", "ts"]).groupBy("host", "session_start", "url").agg(
        F.max("ts").alias("session_end"), F.sum("n").alias("requests")).checkpoint()
    new = seen.groupBy("host", "session_start").agg(F.max("session_end").alias("session_end"), F.sum("requests").alias("requests"))
    known = current_visits(spark, visits).drop("urls").join(new.select("host").distinct(), "host", "left_semi")

    both = known.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    in_order = Window.partitionBy("host").orderBy("session_start", "new")
    end_before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = end_before.isNull() | (F.unix_micros("session_start") - F.unix_micros(end_before) > gap_seconds * 1_000_000)
    parts = both.withColumn("apart", apart).withColumn(
        "visit", F.max(F.when(F.col("apart"), F.col("session_start"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("changed", F.max("new").over(Window.partitionBy("host", "visit"))).filter("changed").checkpoint()

    moved = ~F.col("new") & (F.col("session_start") != F.col("visit"))
    places = parts.select("host", "session_start", "visit", "new", moved.alias("moved"))
    old_pages = read_table_or_empty(spark, pages, PAGES).join(places.filter("not new"), ["host", "session_start"])
    new_pages = seen.select("host", "session_start", "url").join(places.filter("new"), ["host", "session_start"])
    all_pages = old_pages.unionByName(new_pages).groupBy("host", "visit", "url").agg(F.max(F.col("new") | F.col("moved")).alias("unlisted")).checkpoint()

    changed = parts.groupBy("host", "visit").agg(F.max("session_end").alias("session_end"), F.sum("requests").alias("requests")).join(
        all_pages.groupBy("host", "visit").agg(F.count(F.lit(1)).alias("urls")), ["host", "visit"]
    ).withColumnRenamed("visit", "session_start")
    none = [F.lit(None).cast(field.dataType).alias(field.name) for field in VISITS.fields[2:]]
    gone = parts.filter(moved).select("host", "session_start", *none)

    write_table(all_pages.filter("unlisted").select("host", F.col("visit").alias("session_start"), "url"), pages, batch=str(batch_id))
    write_table(changed.select(VISITS.names).unionByName(gone), visits, batch=str(batch_id))
    if merge_due(batch_id):
        kept = current_visits(spark, visits)
        write_table(read_table_or_empty(spark, pages, PAGES).join(kept, ["host", "session_start"], "left_semi").distinct(), pages)
        write_table(kept, visits)
