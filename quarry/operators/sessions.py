"""Sessions: split each key's events into visits separated by silence.

A new session starts at a key's first event and at every event that comes more
than ``gap`` after the previous event of the same key; events at the same
instant share a session.

Session boundaries depend only on the distinct instants of a key, and no
single task ever orders all instants of a key, so a key holding a third of all
events is split across many tasks:

1. distinct ``(key, instant)`` pairs are cut into time chunks (one day by
   default) and sessions are found inside each ``(key, chunk)`` with a window
   (at most one chunk of instants per window partition);
2. one summary row per ``(key, chunk)`` (first and last instant, start of the
   chunk's last local session) is ordered per key (one row per active chunk,
   so tiny) to decide which chunks continue the previous chunk's last session
   and to carry the true session start across chains of such chunks;
3. each instant's local start is replaced by the true start where its session
   began in an earlier chunk.

The events are then joined to their session start by ``(key, instant)`` and
aggregated per session with ordinary partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

DAY_SECONDS = 86400


def session_starts(events: DataFrame, key: str, ts: str, gap_seconds: int,
                   chunk_seconds: int = DAY_SECONDS) -> DataFrame:
    """``(key, ts, session_start)`` for every distinct ``(key, ts)`` of ``events``."""
    gap = F.lit(gap_seconds * 1_000_000)
    instants = events.select(key, ts).distinct().withColumn("_us", F.unix_micros(F.col(ts))).withColumn(
        "_chunk", F.floor(F.col("_us") / F.lit(chunk_seconds * 1_000_000))
    )

    in_chunk = Window.partitionBy(key, "_chunk").orderBy("_us")
    prev = F.lag("_us").over(in_chunk)
    ensure_checkpoint_dir(events.sparkSession)
    # Checkpointed: the local sessions feed both the chunk summaries and the
    # final mapping, and must not be recomputed (distinct + window) for each.
    local = instants.withColumn("_new", prev.isNull() | (F.col("_us") - prev > gap)).withColumn(
        "_local_start",
        F.max(F.when(F.col("_new"), F.col("_us"))).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)),
    ).select(key, ts, "_us", "_chunk", "_local_start").checkpoint(eager=True)

    summary = local.groupBy(key, "_chunk").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.max("_local_start").alias("_last_local")
    )
    chunks = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.lag("_last").over(chunks)
    summary = summary.withColumn("_continues", prev_last.isNotNull() & (F.col("_first") - prev_last <= gap))
    # A chunk whose only session continues the previous chunk's last session
    # passes that session's start on; every other chunk starts a fresh value.
    anchor = ~((F.col("_last_local") == F.col("_first")) & F.col("_continues"))
    summary = summary.withColumn(
        "_true_last",
        F.last(F.when(anchor, F.col("_last_local")), ignorenulls=True).over(
            chunks.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    summary = summary.withColumn(
        "_first_start", F.when(F.col("_continues"), F.lag("_true_last").over(chunks)).otherwise(F.col("_first"))
    ).select(key, "_chunk", "_first", "_first_start")

    starts = local.join(summary, [key, "_chunk"], "inner")
    starts_here = F.col("_local_start") == F.col("_first")
    true_start = F.when(starts_here, F.col("_first_start")).otherwise(F.col("_local_start"))
    return starts.select(key, ts, F.timestamp_micros(true_start).alias("session_start"))


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int, aggregates: list[Column],
               chunk_seconds: int = DAY_SECONDS) -> DataFrame:
    """One row per session: ``key, session_start, session_end`` and ``aggregates``."""
    starts = session_starts(events, key, ts, gap_seconds, chunk_seconds)
    tagged = events.join(starts, [key, ts], "inner")
    return tagged.groupBy(key, "session_start").agg(F.max(ts).alias("session_end"), *aggregates)
