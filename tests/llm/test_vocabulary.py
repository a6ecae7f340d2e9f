"""Spelling variants and collocations against plain Python over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from corpus_rows import odd_documents, prose
from quarry.llm.collocations import collocations
from quarry.llm.spelling import follow_forms, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts: list[str | None]) -> set[tuple]:
    runs = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
        runs.update(re.findall("[a-zÀ-ÿ]+", lowered))
    words = {word: n for word, n in runs.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best is not None and words[best] >= 2 * words[word] else None
    rows = set()
    for word, n in words.items():
        root = word
        while form[root] is not None:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return rows


def misspelt(rng: random.Random, word: str) -> str:
    at = rng.randrange(len(word))
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abeéßz") + word[at:], word[:at] + rng.choice("abeéßz") + word[at + 1 :]])


@pytest.fixture(scope="module")
def typing() -> list[str | None]:
    # Made up for the test: words with invented typing errors, and errors made of errors.
    rng = random.Random(3)
    words = ["garden", "bread", "summer", "Überfluß", "aaaaaaa", "l" * 3000, "planting", "ganz÷klar"]
    first = [misspelt(rng, word) for word in words for _ in range(12)]
    second = [misspelt(rng, word) for word in first if len(word) > 4]
    pool = words * 40 + first * 7 + second * 3
    rng.shuffle(pool)
    texts = [" ".join(pool[i : i + 50]) for i in range(0, len(pool), 50)]
    return [None, "", "12 34 ..", "Garden GARDEN-bread", *texts, texts[0]]


def test_spelling_variants_equal_comparing_all_words(spark, typing):
    got = {tuple(row) for row in spelling_variants(odd_documents(spark, typing).filter("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    want = plain_variants(typing)
    assert got == want
    assert sum(row[1] is not None for row in want) > 20
    assert any(row[1] != row[2] for row in want if row[1])  # some roots are more than one step away


def test_spelling_variants_of_odd_and_missing_documents(spark):
    docs = odd_documents(spark)
    texts = [row["text"] for row in docs.select("text").collect()]
    assert {tuple(row) for row in spelling_variants(docs).collect()} == plain_variants(texts)
    assert spelling_variants(docs.limit(0)).collect() == []


def test_forms_are_followed_to_the_end(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(11)], "word string, form string")
    assert {row["root"] for row in follow_forms(chain).collect()} == {"w11"}


def plain_collocations(rows: list[tuple[str | None, str | None]], per_language: int, least: int) -> set[tuple]:
    count = defaultdict(Counter)
    total = Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                count[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in count.items():
        longer = Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= least:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        ranked = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and not (len(phrase) == 2 and 100 * longer[phrase] >= 50 * a):
                score, _, left, right = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:per_language], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return found


@pytest.mark.parametrize("per_language", [3, 40, 2000])
def test_collocations_equal_counting_every_phrase(spark, per_language):
    rng = random.Random(8)
    fixed = ["New York City", "strong tea", "in spite of", "naïve\tcafé", "a b a b a"]
    rows = [(lang, ". ".join(prose(rng, rng.randint(1, 9)) + " " + rng.choice(fixed) for _ in range(rng.randint(1, 12))))
            for lang in ["en", "en", "de", None, "und"] * 40]
    rows += [("xx", None), ("xx", ""), (None, None), rows[0], rows[0], ("en", "Qua zip\x0bqua zip\x0c" * 12)]
    docs = spark.createDataFrame([(text, lang, 1, "k", 2) for lang, text in rows], "text string, lang string, n long, key string, score int").repartition(3)
    got = [tuple(row) for row in collocations(docs, per_language).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_collocations(rows, per_language, 10)


def test_collocations_of_odd_and_missing_documents(spark):
    docs = odd_documents(spark)
    rows = [(row["lang"], row["text"]) for row in docs.collect()]
    assert {tuple(row) for row in collocations(docs, 50).collect()} == plain_collocations(rows, 50, 10)
    assert collocations(docs.limit(0)).collect() == []
