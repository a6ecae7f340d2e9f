"""Collocations: phrases whose words occur together far more often than each part alone.

A phrase's score is the squared count of the phrase over the counts of its two
parts, for the cut that gives the least. Counting every phrase of every length is
wasteful, since few can be among the best. Phrases therefore grow word by word, best
first: no phrase that starts with the words "a b" can score above
count("a b") / count("a") or occur more often than "a b". Only prefixes whose bound
reaches the least score in question are grown, and that level is lowered until
enough surviving phrases of each language lie above it. So the result is exact.

Words and pairs are counted in one pass, pairs by a hash. A bitmap of the frequent
hashes (of fixed size) then tells the tasks which phrases to count by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.bitmaps import in_bitmap, key_bitmap
from quarry.session import ensure_checkpoint_dir

PER_LANGUAGE = 2000
LEAST_COUNT = 10
# A phrase is dropped if a longer one makes up this part of its occurrences.
LONGER_PERCENT = 50
SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"
# Words counted together in a worker, and text cut into words at once.
COUNTED_WORDS = 1_000_000
CUT_BYTES = 1_000_000

# Phrases don't go past these; a byte that UTF-8 never uses stands for them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK = b"\xff"
CLEANED = bytes.maketrans(BREAKS + b"\t" + bytes(range(0x41, 0x5B)), BREAK * len(BREAKS) + b" " + bytes(range(0x61, 0x7B)))
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Codes(dict):
    """word -> number in order of appearance; BREAK is 0."""

    def __init__(self):
        super().__init__({BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


Count = Callable[[str, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]


def _counted(batches: Iterator[pa.RecordBatch], count: Count) -> Iterator[pa.RecordBatch]:
    """``count(lang, words, codes)`` for bounded parts of each language's texts (lang, text).

    ``words`` are the different words, ``codes`` the text as indexes of them, with 0 between pieces.
    """
    codes, parts, held = _Codes(), {}, 0

    def finish() -> Iterator[pa.RecordBatch]:
        words = np.array([*codes], object)
        for lang, some in parts.items():
            yield from count(lang, words, np.concatenate(some))

    for batch in batches:
        waiting: dict[str, list[bytes]] = {}
        size = 0

        def cut() -> int:
            n = 0
            for lang, texts in waiting.items():
                words = (BREAK.join(texts) + BREAK).translate(CLEANED).replace(BREAK, b" \xff ").split()
                parts.setdefault(lang, []).append(np.fromiter(map(codes.__getitem__, words), np.int32, len(words)))
                n += len(words)
            waiting.clear()
            return n

        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            data = text.as_py().encode()
            waiting.setdefault(lang, []).append(data)
            size += len(data)
            if size >= CUT_BYTES:
                held += cut()
                size = 0
            if held >= COUNTED_WORDS:
                yield from finish()
                codes, parts, held = _Codes(), {}, 0
        held += cut()
    yield from finish()


def _word_hashes(lang: str, words: np.ndarray) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))


def _pair_keys(hashes: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (hashes[first] * MULTIPLIER ^ hashes[second]) * MULTIPLIER
    return mixed ^ mixed >> np.uint64(32)


def _count_words_and_pairs(lang: str, words: np.ndarray, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of words by text, of pairs by hash, and of all words (neither text nor hash)."""
    used = np.bincount(codes, minlength=len(words))
    used[0] = 0
    known = np.flatnonzero(used)
    yield _rows(lang, words[known].tolist(), None, used[known])
    yield _rows(lang, None, None, np.array([used.sum()]))
    pairs = codes[:-1].astype(np.int64) * len(words) + codes[1:]
    pairs, n = np.unique(pairs[(codes[:-1] > 0) & (codes[1:] > 0)], return_counts=True)
    yield _rows(lang, None, _pair_keys(_word_hashes(lang, words), pairs // len(words), pairs % len(words)), n)


def _rows(lang: str, phrases: list[bytes] | None, keys: np.ndarray | None, n: np.ndarray) -> pa.RecordBatch:
    text = pa.nulls(len(n), pa.string()) if phrases is None else pa.array(phrases, pa.binary()).cast(pa.string())
    key = pa.nulls(len(n), pa.int64()) if keys is None else pa.array(keys.view(np.int64))
    same = pa.DictionaryArray.from_arrays(np.zeros(len(n), np.int32), [lang]).cast(pa.string())
    return pa.RecordBatch.from_arrays([same, text, key, pa.array(n, pa.int64())], ["lang", "phrase", "key", "n"])


def _count(texts: DataFrame, count: Count) -> DataFrame:
    """(lang, phrase, key, n) summed over all ``texts``."""
    counted = texts.mapInArrow(lambda batches: _counted(batches, count), "lang string, phrase string, key long, n long")
    return counted.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))


def count_phrases(texts: DataFrame, size: int, pairs: np.ndarray) -> DataFrame:
    """(lang, phrase, key, n) of the phrases of 2 or 3 words that hold a pair of the bitmap ``pairs``; key is a pair's hash."""

    def count(lang: str, words: np.ndarray, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        inside = (codes[:-1] > 0) & (codes[1:] > 0)
        asked = np.zeros(len(inside), bool)
        keys = _pair_keys(_word_hashes(lang, words), codes[:-1][inside], codes[1:][inside])
        asked[inside] = in_bitmap(keys, pairs)
        if size == 3:
            asked = (asked[:-1] | asked[1:]) & inside[:-1] & inside[1:]
        at = np.flatnonzero(asked)
        pair, code = np.unique(codes[at].astype(np.int64) * len(words) + codes[at + 1], return_inverse=True)
        third = codes[at + 2].astype(np.int64) if size == 3 else 0
        whole, n = np.unique(code.reshape(-1) * len(words) + third, return_counts=True)
        first, second = pair[whole // len(words)] // len(words), pair[whole // len(words)] % len(words)
        parts = [words[first], words[second]] + [words[whole % len(words)]] * (size == 3)
        keys = _pair_keys(_word_hashes(lang, words), first, second) if size == 2 else None
        yield _rows(lang, [b" ".join(some) for some in zip(*parts)], keys, n)

    return _count(texts, count)


def _score(a: str, left: str, right: str) -> Column:
    """SCALE * a * a / (left * right), cut down to an integer, without rounding on the way."""
    return F.expr(f"({SCALE}BD * cast({a} AS decimal(15,0)) * cast({a} AS decimal(15,0))) div (cast({left} AS decimal(18,0)) * cast({right} AS decimal(18,0)))")


def _words_of(phrase: str, first: int, count: int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " ", -1), first, count), " ")


def _part(counts: DataFrame, name: str) -> DataFrame:
    """``counts`` (lang, phrase, n) to look up the part ``name`` of phrases: its count becomes ``n_<name>``."""
    return counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(f"n_{name}"))


def _score_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, phrase, key, a, l, r, score, bound) of each pair; no phrase that starts with it scores above ``bound``."""
    cut = pairs.withColumns({"head": _words_of("phrase", 1, 1), "tail": _words_of("phrase", 2, 1)})
    return cut.join(_part(words, "head"), ["lang", "head"]).join(_part(words, "tail"), ["lang", "tail"]).select(
        "lang", "phrase", "key", F.col("n").alias("a"), F.col("n_head").alias("l"), F.col("n_tail").alias("r"),
        _score("n", "n_head", "n_tail").alias("score"), F.expr(f"({SCALE} * n) div n_head").alias("bound"),
    )


def _score_triples(triples: DataFrame, pairs: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, phrase, front, back, a, l, r, score) of phrases of three words, for the cut with the least score."""
    pairs = pairs.select("lang", "phrase", F.col("a").alias("n"))
    cut = triples.withColumns({
        "head": _words_of("phrase", 1, 1), "tail": _words_of("phrase", 3, 1), "front": _words_of("phrase", 1, 2), "back": _words_of("phrase", 2, 2),
    })
    for name, counts in (("head", words), ("tail", words), ("front", pairs), ("back", pairs)):
        cut = cut.join(_part(counts, name), ["lang", name])
    early = F.struct(_score("n", "n_head", "n_back").alias("score"), F.col("n_head").alias("l"), F.col("n_back").alias("r"))
    late = F.struct(_score("n", "n_front", "n_tail").alias("score"), F.col("n_front").alias("l"), F.col("n_tail").alias("r"))
    least = F.when(late["score"] < early["score"], late).otherwise(early)
    return cut.withColumn("least", least).select("lang", "phrase", "front", "back", F.col("n").alias("a"), "least.l", "least.r", "least.score")


def _grown(texts: DataFrame, pairs: DataFrame, words: DataFrame, wanted: int, least_count: int) -> DataFrame:
    """Surviving phrases (lang, phrase, a, l, r, score, whole) at or above each language's level: the score and count of
    its ``wanted``-th best pair. ``whole`` marks languages with fewer pairs, of which all phrases are here."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    level = pairs.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= wanted).groupBy("lang").agg(
        (F.max("place") < wanted).alias("whole"), F.min(F.struct("score", "a")).alias("level")
    )
    leveled = pairs.join(level, "lang")
    frontier = leveled.filter(F.col("whole") | (F.struct(F.col("bound").alias("score"), "a") >= F.col("level")))
    triples = count_phrases(texts, 3, key_bitmap(frontier)).filter(F.col("n") >= least_count)
    scored = _score_triples(triples, pairs, words).checkpoint()
    longer = scored.select("lang", F.explode(F.array("front", "back")).alias("phrase"), F.col("a").alias("n")).groupBy("lang", "phrase").agg(
        F.max("n").alias("longer")
    )
    kept = leveled.join(longer, ["lang", "phrase"], "left").filter(100 * F.coalesce("longer", F.lit(0)) < LONGER_PERCENT * F.col("a"))
    columns = ["lang", "phrase", "a", "l", "r", "score", "whole", "level"]
    every = kept.select(*columns).union(scored.join(level, "lang").select(*columns))
    return every.filter(F.col("whole") | (F.struct("score", "a") >= F.col("level"))).drop("level")


def collocations(docs: DataFrame, per_language: int = PER_LANGUAGE, least_count: int = LEAST_COUNT) -> DataFrame:
    """The ``per_language`` best phrases of two or three words of each language: (lang, rank, phrase, a, l, r, n, score).

    ``docs`` needs text and lang. Words are parted by blanks and tabs, phrases end at line ends and at . , ; : ! ?, and
    A-Z count as a-z. ``a`` is how often the phrase occurs (at least ``least_count``), ``l`` and ``r`` its parts at the
    cut with the least score (ties: the earlier cut), ``n`` all words of the language, and score 1,000,000 a a / (l r),
    cut down to an integer. A pair is left out if one longer phrase has at least half of its occurrences. The order is
    by score, then count, both descending, then phrase. NULL lang is ``und``; NULL and empty texts have no words, rows
    that repeat count each time, and a table without frequent phrases gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.filter("text is not null").select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    total = F.col("phrase").isNull() & F.col("key").isNull()
    counts = _count(texts, _count_words_and_pairs).filter(total | (F.col("n") >= least_count)).checkpoint()
    words = counts.filter("phrase is not null")
    frequent = count_phrases(texts, 2, key_bitmap(counts)).filter(F.col("n") >= least_count)
    pairs = _score_pairs(frequent, words).checkpoint()
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    settled, open_pairs, wanted = None, pairs, 2 * per_language
    while True:
        found = _grown(texts, open_pairs, words, wanted, least_count).withColumn("rank", F.row_number().over(order)).filter(
            F.col("rank") <= per_language).checkpoint()
        enough = found.groupBy("lang").agg((F.bool_or("whole") | (F.max("rank") == per_language)).alias("enough")).filter("enough")
        done = found.join(enough, "lang", "left_semi")
        settled = done if settled is None else settled.union(done)
        open_pairs = open_pairs.join(enough, "lang", "left_anti").checkpoint()
        if open_pairs.isEmpty():
            break
        texts = texts.join(open_pairs.select("lang").distinct(), "lang", "left_semi")
        wanted *= 8
    totals = counts.filter(total).select("lang", F.col("n").alias("n"))
    return settled.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
