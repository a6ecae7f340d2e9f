"""Technologies that survey respondents use: which go together, and what their users earn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strip_whitespace
from quarry.operators.lookup import broadcast_if_small
from quarry.plans.survey import listed_items
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import read_table


def technology_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents who use both of two technologies, and how many times more they are than chance would give (``lift``).

    Each pair comes once, in binary order. Answers with the same technologies are counted before their pairs are made, so
    that a popular combination is taken apart once.
    """
    ensure_checkpoint_dir(spark)
    answers = read_table(spark, folder, "survey_responses").dropDuplicates(["response_id"])
    used = F.array_sort(listed_items("tech_do"))
    sets = answers.select(used.alias("used")).filter(F.size("used") > 0).groupBy("used").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = sets.agg(F.sum("n")).first()[0] or 0
    users = broadcast_if_small(sets.select(F.explode("used").alias("technology"), "n").groupBy("technology").agg(F.sum("n").alias("users")))
    pairs = F.flatten(F.transform("used", lambda a, i: F.transform(
        F.slice("used", i + 2, F.size("used")), lambda b: F.struct(a.alias("technology_a"), b.alias("technology_b")))))
    both = sets.select(F.explode(pairs).alias("pair"), "n").groupBy("pair.technology_a", "pair.technology_b").agg(F.sum("n").alias("both"))
    counted = both
    for side in "ab":
        counted = counted.join(users.select(F.col("technology").alias(f"technology_{side}"), F.col("users").alias(f"users_{side}")), f"technology_{side}")
    lift = F.col("both") * F.lit(float(total)) / (F.col("users_a").cast("double") * F.col("users_b"))
    return counted.select("technology_a", "technology_b", "both", "users_a", "users_b", lift.alias("lift"))


def technology_salary_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary of each technology's users, and that of comparable respondents who don't use it.

    Comparable are those of the same country and experience. Each user is compared with the mean of the non-users of their
    group, which follows from the sums of the group and of its users; groups without non-users don't count.
    """
    ensure_checkpoint_dir(spark)
    answers = read_table(spark, folder, "survey_responses").dropDuplicates(["response_id"]).select(
        F.upper(strip_whitespace("country")).alias("country"), "experience_range", F.col("salary_midpoint").cast("double").alias("salary"),
        listed_items("tech_do").alias("used"),
    ).filter("country is not null and experience_range is not null and salary is not null and size(used) > 0")
    group = ["country", "experience_range"]
    # Respondents with the same technologies in one group are added up before their technologies are taken apart.
    alike = answers.groupBy(*group, "used").agg(F.count(F.lit(1)).alias("n"), F.sum("salary").alias("total")).checkpoint()
    everyone = alike.groupBy(*group).agg(F.sum("n").alias("all_n"), F.sum("total").alias("all_total"))
    users = alike.select(*group, F.explode("used").alias("technology"), "n", "total").groupBy(*group, "technology").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
    others = (F.col("all_total") - F.col("total")) / (F.col("all_n") - F.col("n"))
    compared = users.join(everyone, group).filter("all_n > n").groupBy("technology").agg(
        F.sum("n").alias("users"), (F.sum("total") / F.sum("n")).alias("users_salary"), (F.sum(F.col("n") * others) / F.sum("n")).alias("others_salary"))
    return compared.withColumn("ratio", F.try_divide("users_salary", "others_salary"))
