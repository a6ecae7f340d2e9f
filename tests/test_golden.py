"""Word, number and pair rules on lines short enough to count by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions import split_pair
from quarry.plans.numbers import parsed_numbers
from quarry.plans.words import count_tokens


def test_repeated_words_of_a_line_are_counted(spark):
    lines = spark.createDataFrame([("tide pool tide crab kelp",), ("kelp tide",)], "line string")
    got = {r["word"]: r["count"] for r in count_tokens(lines).collect()}
    assert got == {"tide": 3, "kelp": 2, "pool": 1, "crab": 1}


def test_product_and_count_of_parsed_numbers(spark):
    values = parsed_numbers(spark.createDataFrame([("-2 7",), ("x 10",)], "line string")).select(F.explode("numbers").alias("v"))
    row = values.agg(F.count("v").alias("n"), F.product("v").alias("p")).first()
    assert (row["n"], row["p"]) == (3, -140.0)


def test_pairs_from_delimited_lines(spark):
    df = spark.createDataFrame([("oak 312",), ("yew 90",), ("fir",)], "line string")
    got = [tuple(r["p"]) for r in df.select(split_pair("line").alias("p")).collect()]
    assert got == [("oak", "312"), ("yew", "90"), ("fir", None)]
