"""Overlap with a benchmark against plain search in small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from corpus_rows import odd_documents, prose
from quarry.llm import decontamination
from quarry.llm.decontamination import contamination_report, remove_contaminated, with_overlap


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_overlap(text: str | None, items: list[tuple[int | None, str | None]]) -> tuple:
    words = words_of(text)
    hit, found, longest = set(), set(), 0
    for name, test in items:
        wanted = words_of(test)
        size = min(10, len(wanted))
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add("" if name is None else str(name))
                for k in range(len(wanted)):
                    same = 0
                    while k + same < len(wanted) and i + same < len(words) and wanted[k + same] == words[i + same]:
                        same += 1
                    longest = max(longest, same)
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit), longest or None


@pytest.fixture(scope="module")
def items() -> list[tuple[int | None, str | None]]:
    rng = random.Random(11)
    long = prose(rng, 60)
    return [(1, long), (2, prose(rng, 10)), (3, "Seven, small! Tables?"), (4, "unseen"), (10, "Überall"), (5, ""), (6, None), (7, long[30:]),
            (None, prose(rng, 25)), (1, prose(rng, 12)), (8, prose(rng, 15) + " " + prose(rng, 15))]


@pytest.fixture(scope="module")
def texts(items) -> list[str | None]:
    rng = random.Random(12)
    made = [None, "", "...", "überall ÜBERALL Überall", "seven-small_tables seven small tables"]
    for _, test in items:
        words = (test or "").split()
        for _ in range(4):
            a = rng.randint(0, max(0, len(words) - 5))
            part = " ".join(words[a : a + rng.randint(5, 40)])
            made.append(prose(rng, rng.randint(0, 30)) + " " + part.upper() + "; " + prose(rng, 5) + " " + part)
    return made + [made[-1], prose(rng, 20_000)]


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 100])
def test_overlap_equals_plain_search(spark, items, texts, block_bytes, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    docs = odd_documents(spark, texts).withColumnRenamed("key", "overlap")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(tuple(row)[1:6] + (row["longest"] and row["longest"]["words"],) for row in contamination_report(docs, benchmark).collect())
    want = sorted(plain_overlap(row["text"], items) for row in docs.collect())
    assert [row[:5] for row in got] == [row[:5] for row in want]
    assert sorted(str(row) for row in got) == sorted(str(row) for row in want)
    assert sum(row[4] for row in want) > 10


def test_longest_passage_is_where_it_says(spark, items, texts):
    docs = odd_documents(spark, texts)
    for row in with_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).filter("overlap.longest is not null").collect():
        longest = row["overlap"]["longest"]
        passage = " ".join(words_of(row["text"])[longest["start"] : longest["start"] + longest["words"]])
        assert any(passage in " ".join(words_of(test)) for name, test in items if ("" if name is None else str(name)) == longest["item"])


def test_contaminated_documents_go_and_others_keep_their_columns(spark, items, texts):
    docs = odd_documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(str(row) for row in docs.collect() if not plain_overlap(row["text"], items)[4])


def test_empty_tables_share_nothing(spark, items):
    docs = odd_documents(spark)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert contamination_report(docs.limit(0), benchmark).collect() == []
    assert remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()
