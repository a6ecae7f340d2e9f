"""Cutting delimited lines into fields.

``quoted_fields`` cuts at commas outside double quotes (a comma is outside when
an even number of quote marks follows it on the line) and keeps every field,
trailing empty ones included. ``unquote`` then removes a field's enclosing
quote marks. Both are Column expressions evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands for a comma outside quotes while a line is cut; a noncharacter, which text never holds.
CUT = "\uffff"
# Marker of a missing value in the airport file.
MISSING_MARKER = "\\N"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted_fields(line: Column | str) -> Column:
    """Fields of a comma-separated line, quote marks kept, empty fields kept."""
    # Seen from the end of the line, every other part between quote marks is outside quotes.
    parts = F.reverse(F.split(_col(line), '"', -1))
    marked = F.transform(parts, lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", CUT)).otherwise(part))
    return F.split(F.array_join(F.reverse(marked), '"'), CUT, -1)


def unquote(field: Column) -> Column:
    """The field without its enclosing double quotes, if it has both."""
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def unquoted_fields(line: Column | str) -> Column:
    """Fields cut at commas outside quotes, each without its enclosing quotes."""
    return F.transform(quoted_fields(line), unquote)


def field(fields: Column, position: int) -> Column:
    """Field at 1-based ``position``; NULL when the line is shorter."""
    return F.get(fields, position - 1)


def missing_to_null(value: Column) -> Column:
    """NULL for the missing marker ``\\N`` and for the empty string."""
    return F.when((value == MISSING_MARKER) | (value == ""), F.lit(None)).otherwise(value)


def tab_fields(line: Column | str) -> Column:
    """Fields of a tab-separated line, empty fields kept."""
    return F.split(_col(line), "\t", -1)


def split_pair(line: Column | str, separator: str = " ") -> Column:
    """(key, value) struct from a line cut at the first ``separator``; the
    value is NULL when the separator is absent."""
    parts = F.split(_col(line), separator, 2)
    return F.struct(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))
