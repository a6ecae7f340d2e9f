"""Likely misspellings against comparing all words."""

from __future__ import annotations

import random

from quarry.plans.spelling_slips import likely_misspellings, likely_misspellings_of
from quarry.session import work_dir


def one_slip(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]]
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])


def plain(counts: dict[str, int], ratio: int) -> list[tuple]:
    found = []
    for word, n in counts.items():
        near = [(-m, other.encode(), other) for other, m in counts.items() if other != word and m >= ratio * n and one_slip(word, other)]
        if near:
            found.append((word, n, min(near)[2], -min(near)[0]))
    return sorted(found)


def test_slips_of_random_words(spark):
    chance = random.Random(4)
    counts = {"".join(chance.choice("aabé😀") for _ in range(chance.randrange(4, 7))): chance.choice([1, 2, 3, 9, 40]) for _ in range(400)}
    got = likely_misspellings_of(spark.createDataFrame(list(counts.items()), "word string, count long"), 3)
    assert sorted(map(tuple, got.collect())) == plain(counts, 3)


def test_words_of_text_lines(spark):
    folder = work_dir(spark, "test-texts")
    # Made-up lines: a swap, a digit, a short word and an accent.
    lines = ["House house HOUSE, house.", "huose hous3 ouse", "the the the the teh", "Häuser"]
    spark.createDataFrame([("f", line) for line in lines], "file string, line string").write.parquet(f"{folder}/text_lines.parquet")
    got = sorted(map(tuple, likely_misspellings(spark, folder, 4).collect()))
    assert got == [("huose", 1, "house", 4), ("ouse", 1, "house", 4)]
