"""Small made-up documents with the odd rows that every corpus operator has to take."""

from __future__ import annotations

import random

WORDS = "river stone light over under walk green seven cloud paper winter small table bread garden".split()
# The extra columns carry names that operators might use for themselves.
SCHEMA = "doc_id long, text string, lang string, source string, key string, row int, part int, doc string, size long"


def prose(rng: random.Random, n: int, words: list[str] = WORDS) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Missing, empty, blank, very long and unusual texts, and some that repeat."""
    rng = random.Random(5)
    long = prose(rng, 30_000)
    return [
        None, None, "", "", " \t\r\n ", "one", "two words", "  a  b   c\n\n\td ", "same text", "same text", "same text",
        "naïve café 日本語 テキスト \U0001f600\U0001f600 ok", "it's 12345 don't STOP<|endoftext|> now", "a b c　d \x00 e",
        long, long + " end", "x" * 50_000, *[prose(rng, rng.randint(1, 400)) for _ in range(60)],
    ]


def odd_documents(spark, texts=None):
    """``odd_texts`` as documents, with missing and repeated ids, sources and languages."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", "b", None][i % 4], "k", 1, 2, "d", 3) for i, t in enumerate(texts)]
    if rows:
        rows += [rows[-1], rows[-1], (None, "no id", None, None, None, None, None, None, None), (None, "no id", None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)
