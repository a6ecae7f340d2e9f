"""Mixing document sources to target weights by weighted fair queueing.

Each source sends its documents in shuffled order, again from the start once it
has sent them all. A document's virtual finish time is the number of words its
source has sent by then divided by the source's target, so every source reaches
its target at virtual time 1. The mix is the stream of all sources in order of
virtual finish time, cut off when the word budget is used up.

The budget is the sum of the targets, so every document that finishes by time 1
fits. Only the documents under way at time 1, one for each source, still have to
be sorted by finish time and cut off at the budget. A source's share of the mix
is therefore a number of whole passes plus the documents up to one hash of the
shuffled order, and the mix is applied to documents by looking up one row per
source: texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.running import running_totals
from quarry.llm.words import word_count
from quarry.operators.lookup import broadcast_if_small
from quarry.session import ensure_checkpoint_dir

SOURCE_WEIGHTS = (5, 2, 1)


def _source_key(source: Column) -> Column:
    """A key that is never NULL and keeps the order of sources, NULL last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def _shuffle_hash(docs: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """Target words of each source: (key, source_size, target).

    ``sizes`` has one row per source (key, source_size). Sources take the
    ``weights`` in turn in order of their key and share ``share`` of all words.
    No target exceeds ``max_repeats`` times the source's size; what a capped
    source leaves is shared by weight among the others.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rank = F.row_number().over(Window.orderBy("key")) - 1
    weighted = sizes.withColumn("weight", F.element_at(cycle, (rank % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    everyone = Window.partitionBy()
    fuller = Window.orderBy("fill", "key").rowsBetween(Window.unboundedPreceding, -1)
    # Sources reach their limits in the order of limit / weight. `level` is the words per unit of
    # weight if exactly the sources before this one are at their limit; it is highest where that is so.
    filled = (
        weighted.withColumn("limit", limit)
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everyone) * F.lit(float(share)))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0)))
                    / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))))
        .withColumn("common", F.max(F.when(F.col("level") < F.col("fill"), F.col("level"))).over(everyone))
    )
    target = F.least(F.col("limit"), F.coalesce(F.col("common") * F.col("weight"), F.col("limit")))
    return filled.select("key", "source_size", target.alias("target"))


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, share: float = 1.0, max_repeats: int = 3,
             seed: int = 1) -> DataFrame:
    """What the mix takes of each source: (key, source_size, target, passes, last_hash).

    Every document of the source is taken ``passes`` times, those whose shuffle
    hash is at most ``last_hash`` once more.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        _source_key(docs["source"]).alias("key"), _shuffle_hash(docs, seed).alias("order"),
        word_count(docs["text"]).alias("size"),
    ).checkpoint()
    sizes = sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_repeats)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    plan = targets.withColumn("passes", passes.cast("int")).withColumn("rest", F.greatest(rest, F.lit(0.0))).checkpoint()
    sent = running_totals(sized, "key", "order", "size", sized.count())
    queued = sent.join(broadcast_if_small(plan), "key")
    done = F.col("before") + F.col("size")
    fits = (done <= F.col("rest")) & (F.col("rest") > 0)
    under_way = (F.col("before") < F.col("rest")) & (done > F.col("rest"))
    per_source = queued.groupBy("key").agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.first("passes").alias("passes"), F.first("rest").alias("rest"),
        F.max(F.when(fits, F.col("order"))).alias("last_hash"),
        F.coalesce(F.sum(F.when(fits, F.col("size"))), F.lit(0)).alias("taken"),
        F.max(F.when(under_way, F.struct("order", "size", done.alias("done")))).alias("next"),
    )
    finish = (F.col("passes") * F.col("source_size") + F.col("next.done")) / F.col("target")
    by_finish = Window.orderBy(F.col("finish").asc_nulls_last(), "key").rowsBetween(Window.unboundedPreceding, 0)
    left = F.sum(F.col("rest") - F.col("taken")).over(Window.partitionBy())
    in_budget = F.sum("next.size").over(by_finish) <= left
    cut = per_source.withColumn("finish", finish).withColumn("in_budget", in_budget)
    last = F.when(F.col("next").isNotNull() & F.col("in_budget"), F.col("next.order")).otherwise(F.col("last_hash"))
    return cut.select("key", "source_size", "target", "passes", last.alias("last_hash")).checkpoint()


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 1) -> DataFrame:
    """(doc: struct of the document's columns, copies, source_size, target) for every document."""
    key, order = _source_key(docs["source"]), _shuffle_hash(docs, seed)
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"), order.alias("order"))
    again = F.coalesce(F.col("order") <= F.col("last_hash"), F.lit(False)).cast("int")
    return rows.join(broadcast_if_small(plan), "key", "left").select(
        "doc", (F.col("passes") + again).alias("copies"), "source_size", "target"
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, share: float = 1.0,
                max_repeats: int = 3) -> DataFrame:
    """The mixed documents: the columns of ``docs``, one row for each time a document is taken.

    ``docs`` needs doc_id, text and source. A NULL source is a source of its
    own and comes last. Documents without words weigh nothing and go along with
    their source. Rows that repeat a document whole are taken or left together.
    An empty table gives an empty mix.
    """
    chosen = with_copies(docs, mix_plan(docs, weights, share, max_repeats))
    return chosen.filter(F.col("copies") > 0).select(
        "doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("doc.*")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words the mix takes of it."""
    size = word_count(F.col("doc.text"))
    return with_copies(docs, mix_plan(docs)).select(
        F.col("doc.doc_id").alias("doc_id"), size.alias("size"), "source_size", "target",
        (size * F.col("copies")).alias("taken"),
    )
