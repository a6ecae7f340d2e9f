"""Column helpers for lines and tokens.

All helpers return Column expressions, so they stay inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word in the reader's sense: a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"

# Integer token: optional sign, 1 to 18 ASCII digits (always fits a bigint).
INTEGER_TOKEN_PATTERN = r"\A[+-]?[0-9]{1,18}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_one_trailing_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return, if it has one."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def blank_tokens(line: Column | str) -> Column:
    """Tokens of a line split at every single blank (U+0020).

    Trailing empty tokens are dropped while leading and inner ones stay: an
    empty line gives one empty token, a line of blanks gives none, and
    ``"a  b "`` gives ``["a", "", "b"]``. Tabs and punctuation belong to the
    token; nothing is trimmed or case folded.
    """
    line = _col(line)
    return F.when(line.rlike(r"\A +\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(line, r" +\z", ""), " ", -1)
    )


def whitespace_tokens(line: Column | str) -> Column:
    """Non-empty tokens of a line split at runs of blanks and tabs."""
    parts = F.split(_col(line), "[ \t]+", -1)
    return F.filter(parts, lambda t: t != "")


def words(line: Column | str) -> Column:
    """Maximal runs of Unicode letters and digits, lower-cased (full mapping)."""
    return F.transform(F.regexp_extract_all(_col(line), F.lit(WORD_PATTERN), 0), lambda w: F.lower(w))


def is_integer_token(token: Column) -> Column:
    return token.rlike(INTEGER_TOKEN_PATTERN)


def strip_whitespace(c: Column | str) -> Column:
    """Leading and trailing white space (blanks, tabs, line ends) removed."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def remove_whitespace(c: Column | str) -> Column:
    """All white space removed."""
    return F.regexp_replace(_col(c), r"\s+", "")


def utf8_bytes(c: Column | str) -> Column:
    """UTF-8 byte length; NULL counts as 0."""
    return F.coalesce(F.octet_length(_col(c)), F.lit(0))
