"""Operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.operators import (
    blank_prefix_join,
    broadcast_if_small,
    count_with_observed,
    exact_lookup,
    intersect_distinct,
    last_wins,
    lookup_size,
    merge_by_key,
    sample_with_replacement,
    sessionize,
    shortest_prefix_lookup,
    top_k,
    with_position,
)

# Made-up district keys: prefixes of each other, an empty key, a NULL key, a
# key with an inner blank, a repeated key, lower case.
LOOKUP_ROWS = [
    (1, "SE1", "south"), (2, "SE15", "south-east"), (3, "", "blank"), (4, None, "none"),
    (5, "AB 1", "inner"), (6, "SE1", "south-later"), (7, "kv1", "lower"), (8, "LA2", None),
]
PROBES = ["SE15 3SN", "SE1 2AA", " LA2 6ND", "LA2 6ND", "AB 1 XY", "AB 12", "kv1 2ab", "KV1 2AB", "", None,
          "SE15", "SE1  X", "  two"]


def _lookup(spark):
    return spark.createDataFrame(LOOKUP_ROWS, "row_no int, postcode string, region string")


def test_last_wins_takes_latest_row(spark):
    got = {r["postcode"]: r["region"] for r in last_wins(_lookup(spark), "postcode", ["region"], "row_no").collect()}
    assert got["SE1"] == "south-later" and got["LA2"] is None and got[None] == "none"


def test_exact_lookup_default_and_null_value(spark):
    probes = spark.createDataFrame([(p,) for p in ["SE1", "LA2", "ZZ9", None]], "k string")
    lookup = last_wins(_lookup(spark).filter("postcode is not null"), "postcode", ["region"], "row_no")
    got = {r["k"]: r["r"] for r in exact_lookup(probes, "k", lookup, "postcode", "region", "r", "Unknown").collect()}
    assert got == {"SE1": "south-later", "LA2": None, "ZZ9": "Unknown", None: "Unknown"}


def test_shortest_prefix_matches_loop(spark):
    lookup_rows = [r for r in LOOKUP_ROWS if r[1] is not None]
    latest = {}
    for row_no, key, region in sorted(lookup_rows):
        latest[key] = region
    probes = [("".join((p or "").split()),) for p in PROBES]

    def loop(probe):
        for i in range(1, len(probe) + 1):
            if probe[:i] in latest:
                return latest[probe[:i]]
        return "Unknow"

    lookup = last_wins(_lookup(spark).filter("postcode is not null"), "postcode", ["region"], "row_no")
    df = spark.createDataFrame(probes, "probe string")
    got = {r["probe"]: r["region"] for r in
           shortest_prefix_lookup(df, "probe", lookup, "postcode", "region", "region", "Unknow").collect()}
    assert got == {p: loop(p) for (p,) in probes}


def test_blank_prefix_join_matches_theta_join(spark):
    probes = spark.createDataFrame([(p, i) for i, p in enumerate(PROBES)], "postcode string, id int")
    lookup = _lookup(spark)
    got = sorted((r["id"], r["region"] or "") for r in
                 blank_prefix_join(probes, "postcode", lookup, "postcode", ["region"]).collect())
    theta = probes.alias("p").join(
        lookup.alias("l"),
        F.startswith(F.col("p.postcode"), F.concat(F.coalesce(F.col("l.postcode"), F.lit("")), F.lit(" "))),
        "left",
    )
    want = sorted((r["id"], r["region"] or "") for r in theta.select("p.id", "l.region").collect())
    assert got == want


def test_broadcast_if_small_checks_size(spark):
    small = spark.range(10)
    big = spark.range(100)
    joined = spark.range(1000).join(broadcast_if_small(small, max_rows=10), "id")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert broadcast_if_small(big, max_rows=10) is big


def test_broadcast_if_small_checks_bytes(spark):
    wide = spark.createDataFrame([(i, "x" * 1000) for i in range(20)], "id long, v string")
    rows, nbytes = lookup_size(wide)
    assert rows == 20 and 20 * 1000 < nbytes < 20 * 1100
    assert broadcast_if_small(wide, max_bytes=10_000) is wide
    joined = spark.range(100).join(broadcast_if_small(wide, max_bytes=100_000), "id")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert lookup_size(wide.filter("id < 0")) == (0, 0)


def test_top_k_positions_and_ties(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "w string, n int")
    got = [tuple(r) for r in top_k(df, 3, [F.col("n").desc(), F.col("w")]).collect()]
    assert got == [("c", 5, 1), ("a", 3, 2), ("b", 3, 3)]


def test_with_position_is_gap_free_and_ordered(spark):
    rng = random.Random(7)
    rows = [(f"w{i}", rng.randint(1, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "w string, n int").repartition(7)
    got = [tuple(r) for r in with_position(df, [F.col("n").desc(), F.col("w")]).collect()]
    want = [(w, n, i + 1) for i, (w, n) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    assert got == want


def test_sessions_match_python(spark):
    base = dt.datetime(2025, 7, 1)
    offsets = {"h1": [0, 10, 1800, 3601, 3601, 9000], "h2": [5], "h3": [0, 1801, 1801]}
    rows = [(h, base + dt.timedelta(seconds=s), f"/u{s % 3}") for h, ss in offsets.items() for s in ss]
    df = spark.createDataFrame(rows, "host string, ts timestamp, url string")
    got = sorted(tuple(r) for r in sessionize(
        df, "host", "ts", 1800, [F.count(F.lit(1)).alias("requests"), F.count_distinct("url").alias("urls")]
    ).select("host", "session_start", "session_end", "requests", "urls").collect())

    want = []
    for h, ss in offsets.items():
        sessions, prev = [], None
        for s in sorted(ss):
            if prev is None or s - prev > 1800:
                sessions.append([])
            sessions[-1].append(s)
            prev = s
        for sess in sessions:
            want.append((h, base + dt.timedelta(seconds=sess[0]), base + dt.timedelta(seconds=sess[-1]),
                         len(sess), len({f"/u{s % 3}" for s in sess})))
    assert got == sorted(want)


def test_merge_by_key(spark):
    cols = "mls long, price double"
    target = spark.createDataFrame([(1, 10.0), (1, 11.0), (2, 20.0), (3, 30.0)], cols)
    batch = spark.createDataFrame([(1, 12.0), (2, 21.0), (2, 22.0), (4, 40.0), (4, 40.0)], cols)
    merged, rejected = merge_by_key(target, batch, "mls")
    assert sorted(tuple(r) for r in merged.collect()) == [(1, 12.0), (2, 20.0), (3, 30.0), (4, 40.0)]
    assert sorted(r["price"] for r in rejected.collect()) == [21.0, 22.0]
    again, _ = merge_by_key(merged, batch, "mls")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


def test_observed_counters_cover_every_row(spark):
    df = spark.range(1000).withColumn("g", F.col("id") % 10)
    got = count_with_observed(df, {"total": F.count(F.lit(1)), "big": F.count_if(F.col("id") >= 500)},
                              F.col("g") == 3)
    assert got == {"total": 1000, "big": 500, "kept": 100}


def test_intersection_is_distinct(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "h string")
    b = spark.createDataFrame([("x",), ("z",), (None,)], "h string")
    assert sorted((r["h"] or "") for r in intersect_distinct(a, b).collect()) == ["", "x"]


def test_sample_with_replacement_size_and_repeats(spark):
    df = spark.range(20000).repartition(4)
    s = sample_with_replacement(df, 0.1, 42)
    n = s.count()
    assert abs(n - 2000) <= 4 * 2000 ** 0.5 + 1
    assert s.join(df, "id", "left_anti").count() == 0
    assert s.groupBy("id").count().filter("count > 1").count() > 0
    assert sorted(r["id"] for r in s.collect()) == sorted(r["id"] for r in sample_with_replacement(df, 0.1, 42).collect())


def _python_sessions(offsets, gap):
    out = []
    for h, ss in offsets.items():
        sessions, prev = [], None
        for s in sorted(ss):
            if prev is None or s - prev > gap:
                sessions.append([])
            sessions[-1].append(s)
            prev = s
        out.extend((h, sess[0], sess[-1], len(sess)) for sess in sessions)
    return sorted(out)


def test_sessions_across_chunks_match_python(spark):
    base = dt.datetime(2025, 7, 1)
    rng = random.Random(11)
    offsets = {
        # a host active without a break over many chunks: one session chained through them
        "steady": list(range(0, 2000, 25)),
        # sessions ending exactly at a chunk edge and gaps of exactly the limit
        "edges": [0, 30, 99, 100, 130, 161, 199, 200, 230, 500, 530, 531],
        "random": sorted(rng.randint(0, 3000) for _ in range(300)),
        "single": [42],
    }
    rows = [(h, base + dt.timedelta(seconds=s)) for h, ss in offsets.items() for s in ss]
    df = spark.createDataFrame(rows, "host string, ts timestamp")
    want = [(h, base + dt.timedelta(seconds=a), base + dt.timedelta(seconds=b), n)
            for h, a, b, n in _python_sessions({h: ss for h, ss in offsets.items()}, 30)]
    for chunk in (100, 7, 86400):
        got = sorted(tuple(r) for r in sessionize(
            df, "host", "ts", 30, [F.count(F.lit(1)).alias("requests")], chunk_seconds=chunk
        ).select("host", "session_start", "session_end", "requests").collect())
        assert got == want, chunk


def test_prefix_operators_match_brute_force_on_random_rows(spark):
    # made-up keys and probes from a tiny alphabet, so prefixes, blanks, empty
    # strings and repeats collide often
    rng = random.Random(5)
    alphabet = "AB1 "

    def word(n):
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, n)))

    keys = [(i, rng.choice([word(3), None]) if i % 9 == 0 else word(3), f"r{i % 4}") for i in range(60)]
    probes = [word(7) for _ in range(200)] + [None]
    lookup = spark.createDataFrame(keys, "row_no int, postcode string, region string")
    probe_df = spark.createDataFrame([(p, i) for i, p in enumerate(probes)], "postcode string, id int")

    joined = sorted((r["id"], r["region"] or "") for r in
                    blank_prefix_join(probe_df, "postcode", lookup, "postcode", ["region"]).collect())
    want = []
    for i, p in enumerate(probes):
        hits = [reg for _, k, reg in keys if p is not None and p.startswith((k or "") + " ")]
        if hits:
            want.extend((i, reg) for reg in hits)
        else:
            want.append((i, ""))
    assert joined == sorted(want)

    latest = {}
    for row_no, k, reg in sorted((r for r in keys if r[1] is not None), key=lambda r: r[0]):
        latest[k] = reg
    table = last_wins(lookup.filter("postcode is not null"), "postcode", ["region"], "row_no")
    stripped = [("".join((p or "").split()),) for p in probes]
    got = {r["probe"]: r["region"] for r in shortest_prefix_lookup(
        spark.createDataFrame(stripped, "probe string"), "probe", table, "postcode", "region", "region", "Unknow"
    ).collect()}

    def loop(p):
        for n in range(1, len(p) + 1):
            if p[:n] in latest:
                return latest[p[:n]]
        return "Unknow"

    assert got == {p: loop(p) for (p,) in stripped}
