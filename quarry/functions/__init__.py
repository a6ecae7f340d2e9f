"""Column -> Column helpers used by the jobs."""

from quarry.functions.fields import (
    field,
    missing_to_null,
    quoted_fields,
    split_pair,
    tab_fields,
    unquote,
    unquoted_fields,
)
from quarry.functions.numbers import as_float_greater, bracket_rounded, bracket_truncated
from quarry.functions.postcodes import (
    clean_postcode,
    compact_postcode,
    district_before_blank,
    district_of_clean,
    leading_prefixes,
    prefixes_before_blanks,
)
from quarry.functions.text import (
    blank_tokens,
    drop_one_trailing_cr,
    is_integer_token,
    remove_whitespace,
    strip_whitespace,
    utf8_bytes,
    whitespace_tokens,
    words,
)

__all__ = [
    "field",
    "missing_to_null",
    "quoted_fields",
    "split_pair",
    "tab_fields",
    "unquote",
    "unquoted_fields",
    "as_float_greater",
    "bracket_rounded",
    "bracket_truncated",
    "clean_postcode",
    "compact_postcode",
    "district_before_blank",
    "district_of_clean",
    "leading_prefixes",
    "prefixes_before_blanks",
    "blank_tokens",
    "drop_one_trailing_cr",
    "is_integer_token",
    "remove_whitespace",
    "strip_whitespace",
    "utf8_bytes",
    "whitespace_tokens",
    "words",
]
