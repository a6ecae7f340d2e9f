"""How well salaries can be predicted for answers the model hasn't seen.

The split is fixed by the answer's number, so builds can be compared. Country, occupation and the other features are
hashed into a vector of fixed length: no vocabulary is gathered, and a value that training never saw, or a missing one,
simply adds nothing. The penalty is chosen on a fixed part of the training answers.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import read_table

FEATURES = ["country", "occupation", "experience_range", "age_range"]
HASHED_FEATURES = 1024
HELD_OUT = 5  # one answer in so many
PENALTIES = (1.0, 100.0, 1e4, 1e6)


def _error(predicted: Column) -> Column:
    return F.avg(F.abs(predicted - F.col("actual")))


def predict_held_out(answers: DataFrame) -> DataFrame:
    """(response_id, actual, predicted, mae, baseline_mae) of the held-out ``answers`` (response_id, FEATURES, salary_midpoint).

    ``baseline_mae`` is the error of predicting the training answers' mean salary for all. Without training answers
    there are no rows.
    """
    ensure_checkpoint_dir(answers.sparkSession)
    known = answers.filter("salary_midpoint is not null").withColumnRenamed("salary_midpoint", "actual")
    hashed = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=HASHED_FEATURES).transform(known).select(
        "response_id", "actual", "features").checkpoint()
    held_out = F.col("response_id") % HELD_OUT == 0
    training, unseen = hashed.filter(~held_out), hashed.filter(held_out)
    mean = training.agg(F.avg("actual")).first()[0]
    if mean is None:
        return answers.sparkSession.createDataFrame([], "response_id long, actual double, predicted double, mae double, baseline_mae double")
    tuning = F.pmod(F.xxhash64("response_id"), F.lit(5)) == 0
    errors = {None: training.filter(tuning).agg(_error(F.lit(mean))).first()[0] or 0.0}
    if not training.filter(~tuning).isEmpty():
        for penalty in PENALTIES:
            model = LinearRegression(labelCol="actual", regParam=penalty).fit(training.filter(~tuning))
            error = model.transform(training.filter(tuning)).agg(_error(F.col("prediction"))).first()[0]
            errors[penalty] = float("inf") if error is None else error
    best = min(errors, key=errors.get)
    predicted = unseen.withColumn("prediction", F.lit(mean)) if best is None else LinearRegression(labelCol="actual", regParam=best).fit(training).transform(unseen)
    scored = predicted.select("response_id", "actual", F.col("prediction").alias("predicted")).checkpoint()
    mae, baseline = scored.agg(_error(F.col("predicted")), _error(F.lit(mean))).first()
    return scored.withColumns({"mae": F.lit(mae).cast("double"), "baseline_mae": F.lit(baseline).cast("double")})


def salary_model_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`predict_held_out` over the survey, one answer for each ``response_id``."""
    answers = read_table(spark, folder, "survey_responses").select("response_id", *FEATURES, "salary_midpoint")
    return predict_held_out(answers.dropDuplicates(["response_id"]))


def holdout_report(spark: SparkSession, folder: str) -> dict[str, float]:
    """Training and held-out answers, with both errors."""
    known = read_table(spark, folder, "survey_responses").dropDuplicates(["response_id"]).filter("salary_midpoint is not null")
    counts = known.agg(F.count_if(F.col("response_id") % HELD_OUT != 0), F.count_if(F.col("response_id") % HELD_OUT == 0)).first()
    row = salary_model_holdout(spark, folder).first()
    return {"training": counts[0], "held_out": counts[1], "mae": row and row["mae"], "baseline_mae": row and row["baseline_mae"]}
