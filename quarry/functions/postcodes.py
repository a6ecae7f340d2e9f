"""Postcode helpers: district part, cleaned form, candidate prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import remove_whitespace


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def district_before_blank(postcode: Column | str) -> Column:
    """Text before the first blank (U+0020), exactly as written; whole value if none."""
    return F.substring_index(_col(postcode), " ", 1)


def compact_postcode(postcode: Column | str) -> Column:
    """Upper case with all white space removed."""
    return remove_whitespace(F.upper(_col(postcode)))


def clean_postcode(postcode: Column | str) -> Column:
    """Normalised postcode: upper case, white space removed, one blank before
    the last three characters when 5 to 7 characters long; NULL when empty."""
    compact = compact_postcode(postcode)
    n = F.length(compact)
    spaced = F.concat(compact.substr(F.lit(1), n - 3), F.lit(" "), F.substring(compact, -3, 3))
    return (
        F.when(compact.isNull() | (n == 0), F.lit(None).cast("string"))
        .when((n >= 5) & (n <= 7), spaced)
        .otherwise(compact)
    )


def district_of_clean(postcode: Column | str, min_len: int = 2) -> Column:
    """District of a postcode: compact form minus its last three characters,
    NULL unless at least ``min_len`` characters remain."""
    compact = compact_postcode(postcode)
    n = F.length(compact)
    return F.when(n - 3 >= min_len, compact.substr(F.lit(1), n - 3))


def leading_prefixes(probe: Column | str, max_len: Column | int) -> Column:
    """Prefixes of length 1 .. min(length, max_len), shortest first, as
    structs (len, prefix). Empty for an empty or NULL probe."""
    probe = _col(probe)
    top = F.least(F.length(probe), max_len if isinstance(max_len, Column) else F.lit(max_len))
    return F.when(
        probe.isNotNull() & (top >= 1),
        F.transform(
            F.sequence(F.lit(1), top),
            lambda i: F.struct(i.alias("len"), probe.substr(F.lit(1), i).alias("prefix")),
        ),
    ).otherwise(F.array().cast("array<struct<len:int,prefix:string>>"))


def prefixes_before_blanks(postcode: Column | str) -> Column:
    """Every prefix that ends right before a blank: for ``'AB 1 X'`` these are
    ``'AB'`` and ``'AB 1'``; a leading blank gives the empty prefix."""
    parts = F.split(_col(postcode), " ", -1)
    n = F.size(parts)
    return F.when(
        _col(postcode).isNotNull() & (n >= 2),
        F.transform(F.sequence(F.lit(1), n - 1), lambda j: F.array_join(F.slice(parts, 1, j), " ")),
    ).otherwise(F.array().cast("array<string>"))
