"""Rare words that are probably slips of much more frequent ones, in scanned or typed texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import words
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import read_table

LEAST_LETTERS = 4


def _shortened(word: Column) -> Column:
    """The word itself (``at`` 0), and without each of its characters: (left, at, letter)."""
    without = F.transform(F.sequence(F.lit(1), F.length(word)), lambda at: F.struct(
        F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.length(word))).alias("left"),
        at.alias("at"), F.substring(word, at, F.lit(1)).alias("letter")))
    return F.concat(F.array(F.struct(word.alias("left"), F.lit(0).alias("at"), F.lit("").alias("letter"))), without)


def likely_misspellings_of(counts: DataFrame, ratio: int = 50) -> DataFrame:
    """Words of ``counts`` (word, count) with another word one slip away that is at least ``ratio`` times as frequent.

    A slip adds, removes or replaces one character or swaps two neighbours. Two words one slip apart are equal after
    removing at most one character from each, so they meet in a join on what is left, and the places and letters removed
    tell which slip it is. The most frequent such word is suggested, the first in binary order of equals.
    """
    rare, often = (counts.select("word", "count", F.explode(_shortened(F.col("word"))).alias("s")).select("word", "count", "s.*") for _ in range(2))
    a, b = rare.alias("a"), often.filter(F.col("count") >= ratio).alias("b")
    at_a, at_b, same_letter = F.col("a.at"), F.col("b.at"), F.col("a.letter") == F.col("b.letter")
    one_removed = (at_a == 0) != (at_b == 0)
    replaced = (at_a == at_b) & ~same_letter
    swapped = (at_a > 0) & (at_b > 0) & (F.abs(at_a - at_b) == 1) & same_letter
    close = a.join(b, F.col("a.left") == F.col("b.left")).filter(
        (F.col("b.count") >= ratio * F.col("a.count")) & (F.col("a.word") != F.col("b.word")) & (one_removed | replaced | swapped))
    best = F.min(F.struct((-F.col("b.count")).alias("order"), F.col("b.word").alias("word")))
    return close.groupBy(F.col("a.word").alias("word"), F.col("a.count").alias("count")).agg(best.alias("best")).select(
        "word", "count", F.col("best.word").alias("suggestion"), (-F.col("best.order")).alias("suggestion_count"))


def likely_misspellings(spark: SparkSession, folder: str, ratio: int = 50) -> DataFrame:
    """:func:`likely_misspellings_of` over the words of all text lines; words with a digit or under 4 letters are left out."""
    ensure_checkpoint_dir(spark)
    found = read_table(spark, folder, "text_lines").select(F.explode(words("line")).alias("word"))
    counts = found.filter((F.length("word") >= LEAST_LETTERS) & ~F.col("word").rlike(r"\p{N}")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return likely_misspellings_of(counts.checkpoint(), ratio)
