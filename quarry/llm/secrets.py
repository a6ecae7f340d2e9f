"""Secret scan with multipart credential linking.

Some secrets show by themselves: an assignment to a password-like name, an access
key id, a long hexadecimal run. Others are weak: a short id, a random-looking
string or a service address means nothing alone, but an id, its secret and its
endpoint close together are a credential. Weak parts are joined with the
complementary parts that overlap them or lie at most SCOPE characters away, from
the end of the earlier part to the start of the later one, and reported only if
they find one.

The join is a running maximum of ends and minimum of starts for each role over
each text's parts in order of position, so parts never form pairs. Only texts
with parts are shuffled, without their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE = 200
# Patterns that are secrets by themselves: kind, pattern, group to measure, its least length.
STRONG = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
# Parts of credentials that count only together with a part of another role.
WEAK = (
    ("id", r"(?i:client_?id|user(?:name)?|login|account)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@_.-]{3,}", 0, 1),
    ("key", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}={0,2}", 0, 20),
    ("endpoint", r"(?i:https?|jdbc:[a-z]+|postgres|mysql|redis|amqp|s3)://[^\s\"'<>]+", 0, 1),
)
# What each kind is in a credential.
ROLES = {"assign": "secret", "access": "id", "hex": "secret", "id": "id", "key": "secret", "endpoint": "endpoint"}
KINDS = [kind for kind, *_ in (*STRONG, *WEAK)]
# A quick test that a text can hold the pattern at all.
HINTS = {"assign": r"(?i:passw|secret|token|api_?key)", "access": "AKIA", "hex": "[0-9a-f]{32}",
         "id": r"(?i:client_?id|user(?:name)?|login|account)[\"']?\x20*[:=]", "key": r"[A-Za-z0-9+/_-]{20}", "endpoint": "://"}


def matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """The leftmost non-overlapping matches in order: (kind, at, gap, size, enough).

    ``gap`` is the number of code points between the match before and this one, ``size`` its own, and ``enough`` tells
    whether its ``group`` has ``least`` of them.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    measured = found if group == 0 else F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    pieces = F.slice(F.arrays_zip(between.alias("gap"), found.alias("size"), measured.alias("part")), 1, F.size(found))
    numbered = F.transform(pieces, lambda piece, at: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), at.alias("at"), piece["gap"].alias("gap"), piece["size"].alias("size"), (piece["part"] >= least).alias("enough")))
    none = F.array().cast("array<struct<kind:int,at:int,gap:int,size:int,enough:boolean>>")
    return F.when(F.regexp_like(text, F.lit(HINTS[kind])), numbered).otherwise(none)


def _parts(docs: DataFrame) -> DataFrame:
    """(doc_id, row, part) for every part of a credential, ``part`` being (start, end, kind); one row with NULL for the others.

    Positions count code points; ``end`` is exclusive. They are running sums of the gaps and sizes of a kind's matches.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*[matches(text, *rule) for rule in (*STRONG, *WEAK)])
    # Row numbers only tell rows apart within this one shuffle, which all later steps share.
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), found.alias("found"))
    each = rows.select("doc_id", "row", F.explode_outer("found").alias("m")).repartition("row")
    so_far = Window.partitionBy("row", "m.kind").orderBy("m.at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(so_far).cast("int")
    part = F.when(F.col("m.enough"), F.struct((end - F.col("m.size")).alias("start"), end.alias("end"), F.col("m.kind").alias("kind")))
    return each.select("doc_id", "row", part.alias("part"))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The secrets of every document: (doc_id, spans), spans an array of (start, end, kind) in order of start.

    ``kind`` is a number in KINDS. The strong kinds are always reported, the weak
    ones if a part of another role ends at most ``scope`` characters before them or
    starts at most as far after them, and they overlap no strong one. NULL text is empty. Repeated rows each get a row,
    and an empty table gives none.
    """
    rows = _parts(docs)
    role = F.element_at(F.array(*[F.lit(ROLES[kind]) for kind in KINDS]), F.col("part.kind") + 1)
    # Both frames run from the start of their order, so each part is added once.
    before = Window.partitionBy("row").orderBy("part.start", F.desc("part.end"), "part.kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy(F.desc("part.start"), "part.end", F.desc("part.kind")).rowsBetween(Window.unboundedPreceding, -1)
    strong = F.col("part.kind") < len(STRONG)
    roles = sorted(set(ROLES.values()))
    linked = rows.withColumn("role", role).withColumns({
        "taken_to": F.max(F.when(strong, F.col("part.end"))).over(before),
        **{f"{name}_to": F.max(F.when(F.col("role") == name, F.col("part.end"))).over(before) for name in roles},
        "taken_from": F.min(F.when(strong, F.col("part.start"))).over(after),
        **{f"{name}_from": F.min(F.when(F.col("role") == name, F.col("part.start"))).over(after) for name in roles},
    })
    near = F.lit(False)
    for name in roles:
        ends = F.coalesce(F.col(f"{name}_to") >= F.col("part.start") - scope, F.lit(False))
        starts = F.coalesce(F.col(f"{name}_from") <= F.col("part.end") + scope, F.lit(False))
        near |= (F.col("role") != name) & (ends | starts)
    free = (F.coalesce("taken_to", F.lit(-1)) <= F.col("part.start")) & F.coalesce(F.col("taken_from") >= F.col("part.end"), F.lit(True))
    kept = F.when(strong | (near & free), F.col("part"))
    return linked.withColumn("kept", kept).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.array_sort(F.collect_list("kept"), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])).alias("spans"),
    ).select("doc_id", "spans")


def secrets_report(docs: DataFrame) -> DataFrame:
    """Per document the number of strong spans of each kind, their digest, and all spans as text."""
    names = F.array(*[F.lit(kind) for kind in KINDS])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")

    strong = F.filter("spans", lambda s: s["kind"] < len(STRONG))
    counts = [number(kind).alias(f"n_{kind}") for kind, *_ in STRONG]
    return find_secrets(docs).select("doc_id", *counts, F.sha2(written(strong), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
