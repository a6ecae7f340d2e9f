"""Groups of spelling variants: words that differ from a much more frequent word by one letter.

Comparing all words is out of the question, and so is looking up every possible
misspelling over a whole alphabet. Letters are therefore reduced to a few symbols
first. A word's reduced form has few neighbours at one edit, which can all be
written down; words one edit apart have reduced forms that are equal or one edit
apart. So each word's neighbourhood is joined with the reduced vocabulary, and only
what meets there is compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bitmaps import in_bitmap, key_bitmap
from quarry.session import ensure_checkpoint_dir

LEAST_LETTERS = 5
LEAST_COUNT = 3
# A form is this many times as frequent as its variant.
FREQUENCY_RATIO = 2
SYMBOLS = 8
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# Different words counted in a worker before they are handed on.
COUNTED_WORDS = 200_000
# Neighbours worked out at once.
NEIGHBOURS = 1_000_000

# Letters A-Z, a-z and U+00C0 to U+00FF in UTF-8, after lower-casing A-Z.
RUN = re.compile(rb"(?:[a-z]+|(?:\xc3[\x80-\xbf])+)+")
# Everything in ASCII that is no letter parts words.
PARTED = bytes.maketrans(bytes(range(0x61)) + bytes(range(0x7B, 0x80)), b" " * (0x61 + 5))


def letter_runs(text: str) -> list[bytes]:
    """The maximal runs of letters of ``text`` as UTF-8, with A-Z lower-cased."""
    tokens = text.encode().lower().translate(PARTED).split()
    if text.isascii():
        return tokens
    runs = []
    for token in tokens:
        if token.isalpha():
            runs.append(token)
        else:
            runs += RUN.findall(token)
    return runs


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.binary()).cast(pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"]
        )

    for batch in batches:
        for text in batch["text"]:
            seen.update(letter_runs(text.as_py()))
            if len(seen) >= COUNTED_WORDS:
                yield counted()
                seen.clear()
    yield counted()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each run of letters occurs in the texts of ``docs``; NULL text has none."""
    counted = docs.select("text").filter("text is not null").mapInArrow(_count_runs, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def reduce_words(words: list[str]) -> np.ndarray:
    """Symbols 1 .. SYMBOLS of ``words`` of one length, a row for each word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return (letters % SYMBOLS + 1).astype(np.uint64)


def _sums(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE, and the hash of each word's first 0, 1, ... symbols."""
    powers = np.append(np.uint64(1), np.multiply.accumulate(np.full(symbols.shape[1], BASE)))
    sums = np.zeros((len(symbols), symbols.shape[1] + 1), np.uint64)
    np.cumsum(symbols * powers[:-1], axis=1, out=sums[:, 1:])
    return powers, sums


def reduced_keys(symbols: np.ndarray) -> np.ndarray:
    """One hash for each reduced word."""
    return _sums(symbols)[1][:, -1]


def neighbour_keys(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, hash) of every reduced word that is equal or one edit away, each once for each row of ``symbols``."""
    n_words, length = symbols.shape
    powers, sums = _sums(symbols)
    whole = sums[:, -1]
    yield np.arange(n_words), whole
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    step = max(1, NEIGHBOURS // (n_words * SYMBOLS))
    for start in range(0, length + 1, step):
        at = np.arange(start, min(start + step, length))
        here = symbols[:, at]
        # Dropping any symbol of a run of equal ones gives the same word: only the first is dropped.
        first = np.where(at > 0, here != symbols[:, at - 1], True)
        row, i = np.nonzero(first)
        yield row, sums[row, at[i]] + (whole[row] - sums[row, at[i] + 1]) * BASE_INVERSE
        row, i, s = np.nonzero(here[:, :, None] != every)
        yield row, whole[row] + (every[s] - here[row, i]) * powers[at[i]]
        # A symbol put anywhere in a run of its own kind gives the same word: it goes before the run.
        at = np.arange(start, min(start + step, length + 1))
        before = np.where(at > 0, symbols[:, at - 1], np.uint64(0))
        row, i, s = np.nonzero(before[:, :, None] != every)
        yield row, sums[row, at[i]] + every[s] * powers[at[i]] + (whole[row] - sums[row, at[i]]) * BASE


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, symbols) of the words of each length, a bounded number of letters at once."""
    words = batch["word"].to_pylist()
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, NEIGHBOURS // (int(length) * SYMBOLS))
        for start in range(0, len(rows), step):
            some = rows[start : start + step]
            yield some, reduce_words([words[i] for i in some])


def _add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.zeros(batch.num_rows, np.uint64)
        for rows, symbols in _by_length(batch):
            keys[rows] = reduced_keys(symbols)
        yield batch.append_column("key", pa.array(keys.view(np.int64)))


def near_words(words: DataFrame) -> DataFrame:
    """(id, near, near_n) for every two words of ``words`` (id, word, n, key) that one edit turns into each other, both ways."""
    bitmap = key_bitmap(words)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["id"])
            for rows, symbols in _by_length(batch):
                for row, keys in neighbour_keys(symbols):
                    known = in_bitmap(keys, bitmap)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[rows[row[known]]]), pa.array(keys[known].view(np.int64))], ["id", "key"]
                    )

    asked = words.select("id", "word").mapInArrow(neighbours, "id long, key long")
    known = words.select("key", F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = asked.join(known, "key").filter("id <> near_id").drop("key", "near_id")
    return met.join(words.select("id", "word"), "id").filter(F.levenshtein("word", "near", 1) == 1).select("id", "near", "near_n")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the last word reached from form to form.

    Forms lead to ever more frequent words, so they never go round in a circle. Each
    round doubles the steps taken.
    """
    ensure_checkpoint_dir(forms.sparkSession)
    found = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = found.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).checkpoint()
        if found.filter("moved").isEmpty():
            return found.drop("moved")
        found = found.drop("moved")


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Every word of the texts with the more frequent word that it may be a variant of: (word, form, root, n, n_near, form_n).

    A word is a run of letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased, of at least ``least_letters``
    letters that occurs at least ``least_count`` times (``n``). Two words are near if one inserted, deleted or replaced
    letter turns one into the other; ``n_near`` counts them. ``form`` is the most frequent near word (ties: the
    smallest) if it is at least twice as frequent, else NULL, and ``root`` the last word reached by following forms, or
    the word itself. NULL and empty texts have no words, rows that repeat count each time, and a table without words
    gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = word_counts(docs).filter((F.col("n") >= least_count) & (F.char_length("word") >= least_letters))
    # The ids hold once they are written.
    words = counted.mapInArrow(_add_keys, "word string, n long, key long").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(words).groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    likely = -F.col("best.less") >= FREQUENCY_RATIO * F.col("n")
    formed = words.join(near, "id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(likely, F.col("best.word")).alias("form"), F.when(likely, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = follow_forms(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
