"""Lookup operators: size-checked broadcast, last-row-wins maps, exact and
shortest-prefix lookups, and the blank-terminated prefix join.

Lookups are joins, never per-row code: the probe side is first reduced to its
distinct probe values with their multiplicity (partial aggregation, so a probe
value that holds a third of all rows costs one row per task), the small lookup
is broadcast only after its row count has been checked, and results are joined
back by probe value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.postcodes import leading_prefixes, prefixes_before_blanks

# Largest lookup broadcast to every executor, in rows and in bytes; above
# either bound the join shuffles both sides instead.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def lookup_size(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[int, int]:
    """(rows, bytes) of ``df``, reading at most ``max_rows + 1`` rows.

    Bytes are the length of each row written as JSON, an overestimate of the
    row's size in a broadcast hash table for the short text keys and values
    of lookups; past ``max_rows`` the figures are partial but already too big.
    """
    # Row sizes are worked out before the limit, in every task; the limit then
    # gathers at most max_rows + 1 numbers for the count and the sum.
    sizes = df.select(F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns]))).alias("_bytes"))
    got = sizes.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("_bytes"), F.lit(0)).alias("bytes")
    ).first()
    return int(got["rows"]), int(got["bytes"])


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES,
                       size: tuple[int, int] | None = None) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows and
    ``max_bytes`` bytes.

    The check (:func:`lookup_size`) reads at most ``max_rows + 1`` rows, or
    ``size`` is taken when the caller already measured it; a larger side is
    returned unmarked, so the join falls back to a shuffled (sort-merge) join.
    """
    rows, nbytes = lookup_size(df, max_rows) if size is None else size
    return F.broadcast(df) if rows <= max_rows and nbytes <= max_bytes else df


def last_wins(df: DataFrame, key: str, value_cols: list[str], order_col: str) -> DataFrame:
    """One row per ``key``: the values of the row with the largest ``order_col``.

    NULL keys are kept as one key; drop them first where they are not keys.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(order_col)).alias("latest")
    return df.groupBy(key).agg(latest).select(key, *[F.col(f"latest.{c}").alias(c) for c in value_cols])


def exact_lookup(probes: DataFrame, probe_col: str, lookup: DataFrame, key_col: str, value_col: str,
                 out_col: str, default: str | None) -> DataFrame:
    """``probes`` with ``out_col`` = the lookup value of ``probe_col``.

    A probe absent from the lookup gets ``default``; a key present with a NULL
    value keeps NULL. ``lookup`` must hold one row per key.
    """
    side = lookup.select(F.col(key_col).alias("_key"), F.col(value_col).alias("_value"), F.lit(True).alias("_hit"))
    joined = probes.join(broadcast_if_small(side), F.col(probe_col) == F.col("_key"), "left")
    return joined.withColumn(
        out_col, F.when(F.col("_hit"), F.col("_value")).otherwise(F.lit(default))
    ).drop("_key", "_value", "_hit")


def shortest_prefix_lookup(probes: DataFrame, probe_col: str, lookup: DataFrame, key_col: str, value_col: str,
                           out_col: str, default: str | None) -> DataFrame:
    """``probes`` with ``out_col`` = the value of the shortest lookup key that
    is a prefix of ``probe_col`` (prefixes tried from length 1 up), else
    ``default``; a matched key with a NULL value gives NULL.

    Matching runs once per distinct probe value. Prefixes longer than the
    longest key cannot match, so only prefixes up to that length are
    generated; this bounds the explode without losing a match.
    """
    keys = lookup.select(F.col(key_col).alias("_key"), F.col(value_col).alias("_value")).filter(
        F.col("_key").isNotNull()
    )
    row_bytes = F.octet_length(F.to_json(F.struct("_key", "_value")))
    stats = keys.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes"),
        F.max(F.length("_key")).alias("longest"),
    ).first()
    max_len = stats["longest"] or 0
    candidates = probes.select(probe_col).distinct().select(
        probe_col, F.explode(leading_prefixes(F.col(probe_col), int(max_len))).alias("_cand")
    ).select(probe_col, F.col("_cand.len").alias("_len"), F.col("_cand.prefix").alias("_prefix"))
    hits = candidates.join(broadcast_if_small(keys, size=(stats["n"], stats["bytes"])), F.col("_prefix") == F.col("_key"), "inner")
    best = hits.groupBy(probe_col).agg(
        F.min_by(F.struct(F.col("_value").alias("v")), F.col("_len")).alias("_best")
    )
    return probes.join(best, probe_col, "left").withColumn(
        out_col, F.when(F.col("_best").isNotNull(), F.col("_best.v")).otherwise(F.lit(default))
    ).drop("_best")


def blank_prefix_join(probes: DataFrame, probe_col: str, lookup: DataFrame, key_col: str,
                      value_cols: list[str]) -> DataFrame:
    """Left outer join of ``probes`` with every ``lookup`` row whose key
    followed by one blank begins the probe (a NULL key acts as the empty key).

    Equivalent to the theta join ``startswith(probe, concat(coalesce(key, ''), ' '))``
    but planned as an equi-join: the only keys that can match are the prefixes
    of the probe that end right before one of its blanks, so those are exploded
    and joined by equality. Every matching lookup row gives one output row
    (repeated lookup rows multiply); a probe without a match, or a NULL probe,
    gives one row with NULL values.
    """
    side = lookup.select(F.coalesce(F.col(key_col), F.lit("")).alias("_key"), *value_cols)
    distinct_probes = probes.select(probe_col).distinct().filter(F.col(probe_col).isNotNull())
    cands = distinct_probes.select(probe_col, F.explode(prefixes_before_blanks(F.col(probe_col))).alias("_cand"))
    matches = cands.join(broadcast_if_small(side), F.col("_cand") == F.col("_key"), "inner").select(
        probe_col, *value_cols
    )
    return probes.join(matches, probe_col, "left")
