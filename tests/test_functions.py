"""Column helpers against plain-Python versions of the same rules, on small
made-up rows that include the awkward cases."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions import (
    as_float_greater,
    blank_tokens,
    bracket_rounded,
    bracket_truncated,
    clean_postcode,
    district_before_blank,
    prefixes_before_blanks,
    unquoted_fields,
    whitespace_tokens,
    words,
)


def java_split_blank(line: str) -> list[str]:
    """Python form of splitting at single blanks and dropping trailing empties."""
    parts = line.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


def one(spark, rows, expr, schema="s string"):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_blank_tokens_edge_rows(spark):
    rows = ["", "  ", "a  b ", " lead", "tab\tinside word", "café –", "x"]
    got = one(spark, rows, blank_tokens("s"))
    assert got == [[""], [], ["a", "", "b"], ["", "lead"], ["tab\tinside", "word"], ["café", "–"], ["x"]]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t", max_size=8), min_size=1, max_size=20))
def test_blank_tokens_match_python_rule(spark, lines):
    got = one(spark, lines, blank_tokens("s"))
    assert got == [java_split_blank(line) for line in lines]


def test_whitespace_tokens(spark):
    got = one(spark, ["  1 2\t\t3 ", "", "\t", "12a -"], whitespace_tokens("s"))
    assert got == [["1", "2", "3"], [], [], ["12a", "-"]]


def test_unicode_words_lower_cased(spark):
    got = one(spark, ["The THE the", "café,日本 x2", "--", "İstanbul"], words("s"))
    assert got == [["the", "the", "the"], ["café", "日本", "x2"], [], ["i̇stanbul"]]


def test_quoted_fields_keep_commas_inside_quotes(spark):
    # made-up airport-style lines
    rows = ['507,"Heathrow, London","London","United Kingdom",51.4775,,',
            '1,"A","B"', '', '"",x']
    got = one(spark, rows, unquoted_fields("s"))
    assert got == [["507", "Heathrow, London", "London", "United Kingdom", "51.4775", "", ""],
                   ["1", "A", "B"], [""], ["", "x"]]


def test_float_threshold_is_single_precision(spark):
    got = one(spark, ["40.0000001", "40.0", "40.01", "abc", None], as_float_greater("s", 40.0))
    assert got == [False, False, True, None, None]


def test_brackets(spark):
    df = spark.createDataFrame([(10000.0,), (30000.0,), (39999.0,), (29999.0,), (None,), (-10000.0,)], "v double")
    got = df.select(bracket_truncated("v", 20000), bracket_rounded("v", 20000)).collect()
    assert [tuple(r) for r in got] == [(0, 20000), (20000, 40000), (20000, 40000), (20000, 20000),
                                       (None, None), (0, 0)]


def test_postcode_helpers(spark):
    rows = ["KV15 3SN", " LA2 6ND", "kv1 2ab", "AG162UT", "WN38", "", None, "AB 1 XY"]
    assert one(spark, rows, district_before_blank("s")) == ["KV15", "", "kv1", "AG162UT", "WN38", "", None, "AB"]
    assert one(spark, rows, clean_postcode("s")) == ["KV15 3SN", "LA2 6ND", "KV1 2AB", "AG16 2UT", "WN38",
                                                     None, None, "AB 1XY"]
    assert one(spark, rows, prefixes_before_blanks("s")) == [["KV15"], ["", " LA2"], ["kv1"], [], [], [], [],
                                                             ["AB", "AB 1"]]


@pytest.mark.parametrize("text", ["a  b ", "  ", ""])
def test_python_rule_matches_java_regex_split(text):
    # java's String.split(" ") drops trailing empty strings; emulate with re
    parts = re.split(" ", text)
    while parts and parts[-1] == "":
        parts.pop()
    expected = parts if text != "" else [""]
    assert java_split_blank(text) == expected
