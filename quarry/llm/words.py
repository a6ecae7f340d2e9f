"""Words of documents: maximal runs of characters other than blank, tab and line ends."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = " \t\n\x0b\x0c\r"


def words_of(text: Column) -> Column:
    """All words of ``text`` in order (an empty array for NULL)."""
    # Splitting is several times faster than extracting matches; it needs no blanks at the ends.
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(inner != "", F.split(inner, r"[\x20\x09-\x0D]+", -1)).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Words of ``text`` (0 for NULL) as bigint."""
    return F.size(words_of(text)).cast("bigint")
