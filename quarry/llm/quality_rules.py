"""Quality rules: repetition rules and divergence from the language's usual text.

A document's histograms of character classes and of its language's most common
words are compared with those of all documents of the language by Jensen-Shannon
distance. Text of symbols, capitals or lists stands far from its language, however
its single counts look. In short documents the histogram of words is mostly noise,
so only their characters are judged. Everything is DataFrame expressions on one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import BLANKS, words_of
from quarry.operators.lookup import broadcast_if_small
from quarry.session import ensure_checkpoint_dir

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CHARACTER_CLASSES = 6
COMMON_WORDS = 16
# Largest accepted distances (0 to 1). Shorter documents hold too few common words to be judged by these.
MAX_CLASS_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.45
MIN_JUDGED_WORDS = 100


def _sum(values: Column, zero: str = "double") -> Column:
    return F.aggregate(values, F.lit(0).cast(zero), lambda total, x: total + x)


def shares(counts: Column) -> Column:
    """``counts`` divided by their sum."""
    return F.transform(counts, lambda n: n / F.greatest(_sum(F.transform(counts, lambda x: x.cast("double"))), F.lit(1.0)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of shares."""
    def term(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    return F.sqrt(F.greatest(_sum(F.zip_with(p, q, lambda a, b: (term(a, b) + term(b, a)) / 2)), F.lit(0.0)))


def _class_counts(text: Column) -> Column:
    """Characters of ``text`` by class: blanks, capitals, digits, punctuation, symbols, all others."""
    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("bigint")

    length = F.char_length(text).cast("bigint")
    some = [length - F.col("word_chars"), count(r"\p{Lu}"), count("[0-9]"), count(r"[.,;:!?'\"()/-]"), F.col("n_symbols")]
    total = some[0]
    for column in some[1:]:
        total = total + column
    return F.array(*some, length - total)


def window_hashes(words: Column) -> Column:
    """Hashes of all 3-word windows of ``words`` in order."""
    hashes = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def repeat_words(windows: str = "windows", grams: str = "grams", spots: str = "spots") -> tuple[Column, Column, Column]:
    """Three steps that count the words inside 3-word windows found more than once.

    The first gives ``grams``, the sorted (hash, start) of all ``windows`` if any is repeated; the second,
    from it, ``spots``, the sorted starts of repeated windows; the third their number of words.
    """
    hashes, found, starts = F.col(windows), F.col(grams), F.col(spots)
    in_order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Most texts repeat no window and need no sort.
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    sorted_grams = F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), in_order).otherwise(none)

    def twin(gram: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get(found, k - 1)["h"])
        return F.coalesce(before == gram["h"], F.lit(False)) | F.coalesce(F.get(found, k + 1)["h"] == gram["h"], F.lit(False))

    repeated = F.sort_array(F.transform(F.filter(found, twin), lambda gram: gram["i"]))
    new = F.transform(starts, lambda start, k: F.least(F.coalesce(F.get(starts, k + 1) - start, F.lit(3)), F.lit(3)))
    return sorted_grams, repeated, _sum(new.cast("array<bigint>"), "bigint")


def _measured(docs: DataFrame) -> DataFrame:
    """(doc_id, text, lang, words, word_chars, n_symbols); NULL text is empty, NULL lang its own language."""
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.coalesce("lang", F.lit("")).alias("lang"))
    return texts.withColumn("words", words_of(F.col("text"))).withColumns({
        "word_chars": F.char_length(F.array_join("words", "")).cast("bigint"),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint"),
    })


def common_words(docs: DataFrame) -> DataFrame:
    """Per language over all its documents: (lang, common, usual_words, longest).

    ``common`` are its most common words as written, ties in binary order, and ``usual_words`` their
    shares of all words with the share of all other words first. ``longest`` is
    the length of the longest common word. Languages without words have no row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.explode(words_of(F.col("text"))).alias("word"))
    counts = texts.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("count")).checkpoint()
    # Each task keeps its own most common words before any are sent to the task of their language.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    first = counts.withColumn("place", place).filter(F.col("place") <= COMMON_WORDS)
    tops = first.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", F.col("word").alias("item"), "count"))).alias("top"))
    words = tops.join(counts.groupBy("lang").agg(F.sum("count").alias("n_words")), "lang")
    known = F.transform("top", lambda x: x["count"])
    other = F.greatest(F.col("n_words") - _sum(known, "bigint"), F.lit(0).cast("bigint"))
    return words.select(
        "lang", F.transform("top", lambda x: x["item"]).alias("common"),
        shares(F.concat(F.array(other), known)).alias("usual_words"),
        F.coalesce(F.array_max(F.transform("top", lambda x: F.length(x["item"]))), F.lit(0)).alias("longest"),
    )


def usual_classes(counted: DataFrame) -> DataFrame:
    """Per language of ``counted`` (lang, classes): the shares of the character classes over all documents."""
    total = F.array(*[F.sum(F.col("classes")[i]) for i in range(CHARACTER_CLASSES)])
    return counted.groupBy("lang").agg(total.alias("total")).select("lang", shares(F.col("total")).alias("usual_classes"))


def _common_counts(words: Column, common: Column, longest: Column) -> Column:
    """How many of ``words`` are none of ``common`` (of up to ``longest`` characters), and how many are each of them."""
    places = F.transform(
        words, lambda word: F.when(F.length(word) <= longest, F.array_position(common, word)).otherwise(F.lit(0).cast("bigint"))
    )
    # With every place 1 .. n+1 added once, the sorted places start each run of equals exactly once.
    every = F.sequence(F.lit(1).cast("bigint"), F.size(common).cast("bigint") + 1)
    in_order = F.sort_array(F.concat(F.array_remove(places, F.lit(0).cast("bigint")), every))
    counts = F.transform(F.array(in_order), lambda found: F.concat(
        F.array((F.size(words) + F.size(every) - F.size(found)).cast("bigint")),
        F.transform(F.slice(every, 1, F.size(common)), lambda k: F.array_position(found, k + 1) - F.array_position(found, k) - 1),
    ))
    return F.element_at(counts, 1)


def quality_rules(docs: DataFrame, max_class_distance: float = MAX_CLASS_DISTANCE,
                  max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """Counts and verdict of every document: (doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, class_distance, word_distance).

    ``docs`` needs doc_id, text and lang. A document fails the base rules with
    fewer than 50 words, or if more than half of its words lie in 3-word windows
    that the text repeats. NULL text has no words. Repeated rows are judged alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    common = broadcast_if_small(common_words(docs).checkpoint())
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    grams, spots, n_repeat = repeat_words()
    measured = (
        _measured(docs).join(common, "lang", "left")
        .withColumn("windows", window_hashes(F.col("words")))
        .withColumns({"grams": grams, "lines": lines, "n_words": F.size("words").cast("bigint"),
                      "classes": _class_counts(F.col("text")), "found": _common_counts(F.col("words"), F.col("common"), F.col("longest"))})
        .withColumns({"spots": spots, "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint")})
        .withColumns({"n_repeat_words": n_repeat, "word_distance": js_distance(shares(F.col("found")), F.col("usual_words"))})
    )
    # Texts are measured once: a few numbers of each document are kept until its language's shares are known.
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counted = measured.select("doc_id", "lang", *counts, "classes", "word_distance").checkpoint()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    usual_words = (F.col("n_words") < MIN_JUDGED_WORDS) | (F.col("word_distance") <= max_word_distance)
    judged = counted.join(broadcast_if_small(usual_classes(counted)), "lang").withColumn(
        "class_distance", js_distance(shares(F.col("classes")), F.col("usual_classes"))
    )
    return judged.select(
        "doc_id", *counts, failed.alias("base_failed"),
        (~failed & (F.col("class_distance") <= max_class_distance) & usual_words).alias("kept"), "class_distance", "word_distance",
    )
