"""Word counts over text lines.

Input table ``text_lines`` (``file``, ``line``), or any text file/folder via
:func:`word_count_of_text`.

Two notions of word:

* token (``word_count`` and friends): a line split at every single blank,
  trailing empty tokens dropped, nothing trimmed or folded - the exact
  token rule of a Java-style ``split(" ")``;
* reader's word (``word_frequencies_normalized``, ``distinct_words_approx``):
  a maximal run of Unicode letters and digits, lower-cased.

Counting is ``explode`` + ``groupBy``: each task pre-aggregates its own
words (partial aggregation), so a word as frequent as ``the`` costs one row
per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import blank_tokens, words
from quarry.operators.ranking import with_position
from quarry.session import ensure_checkpoint_dir
from quarry.sources.files import read_lines
from quarry.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def count_tokens(lines: DataFrame, line_col: str = "line", by: list[str] | None = None) -> DataFrame:
    """Occurrences of each blank-separated token of ``lines`` (per ``by`` columns)."""
    keys = by or []
    tokens = lines.select(*keys, F.explode(blank_tokens(F.col(line_col))).alias("word"))
    return tokens.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token over all text lines."""
    return count_tokens(_lines(spark, folder))


def word_count_of_text(spark: SparkSession, path: str) -> DataFrame:
    """Occurrences of every token of the text file or folder at ``path``."""
    return count_tokens(read_lines(spark, path))


def word_count_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts from most to least frequent (ties by word in binary order)
    with a gap-free position, delivered in position order."""
    return with_position(word_count(spark, folder), [F.col("count").desc(), F.col("word").asc()])


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token per text file."""
    return count_tokens(_lines(spark, folder), by=["file"]).select("file", "word", "count")


def word_count_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Per token, the size of its grouped occurrences side by side with the sum
    of one per occurrence; both must agree.

    Occurrences are gathered in lists for each line and token and the list sizes
    added up, so no list is longer than a line, however frequent the token.
    """
    occurrences = _lines(spark, folder).select(
        F.monotonically_increasing_id().alias("line_no"), F.explode(blank_tokens(F.col("line"))).alias("word"), F.lit(1).alias("one")
    )
    per_line = occurrences.groupBy("line_no", "word").agg(
        F.size(F.collect_list("one")).alias("gathered"), F.sum("one").alias("ones")
    )
    return per_line.groupBy("word").agg(F.sum("gathered").alias("by_group"), F.sum("ones").alias("by_sum"))


def word_frequencies_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Reader's words (letters and digits, lower-cased) with count and share of all words."""
    ensure_checkpoint_dir(spark)
    # The counts are checkpointed so that the total is summed from them
    # instead of counting the words of the text a second time.
    counts = _lines(spark, folder).select(F.explode(words("line")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    ).checkpoint(eager=True)
    total = counts.select(F.sum("count")).scalar()
    return counts.select("word", "count", (F.col("count") / total).cast("double").alias("share"))


def distinct_words_approx(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reader's words per file (mergeable HyperLogLog
    sketches of 2^``lg_k`` buckets, about 0.8% relative standard error) and the
    exact number of word occurrences."""
    per_word = _lines(spark, folder).select("file", F.explode(words("line")).alias("word"))
    return per_word.groupBy("file").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double").alias("words_estimate"),
        F.count(F.lit(1)).alias("words"),
    )


def file_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each file apart: count * ln(files / files with the word), best first, ties by word.

    Words that every file holds say nothing about any of them and are left out.
    """
    ensure_checkpoint_dir(spark)
    counts = _lines(spark, folder).select("file", F.explode(words("line")).alias("word")).groupBy("file", "word").agg(
        F.count(F.lit(1)).alias("count")
    ).checkpoint()
    files = counts.select("file").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holders")).filter(F.col("holders") < files)
    score = F.round(F.col("count") * F.log(F.lit(float(files)) / F.col("holders")), 6)
    order = Window.partitionBy("file").orderBy(F.desc("score"), "word")
    # Spark keeps the first k of each file in every task before it gathers them.
    return counts.join(spread, "word").withColumn("score", score).withColumn("position", F.row_number().over(order)).filter(
        F.col("position") <= k).select("file", "position", "word", "count", "score")
