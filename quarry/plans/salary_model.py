"""Salary model: learn the salary midpoint from country, occupation,
experience and age, and predict it for answers that withheld it.

A Spark ML pipeline, trained and applied in a distributed way:
country and occupation are indexed and one-hot encoded (unseen or missing
values get their own slot), missing experience and age are filled with the
training median, and a ridge regression is fitted whose penalty is chosen on
a held-out part of the training answers (``TrainValidationSplit``): where the
inputs carry no signal the strongest penalty wins and the model falls back to
the mean salary instead of chasing noise. One row per answer (copies of one
``response_id`` count once).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

FEATURE_COLUMNS = ["country", "occupation", "experience_midpoint", "age_midpoint"]

# Ridge penalties tried (salary in dollars, standardised features).
PENALTIES = [0.0, 1e2, 1e3, 1e4, 1e5, 1e6]


def salary_answers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per answer with the model's inputs and the salary (may be NULL)."""
    return read_table(spark, folder, "survey_responses").select(
        "response_id", *FEATURE_COLUMNS, "salary_midpoint"
    ).dropDuplicates(["response_id"])


def salary_pipeline() -> tuple[Pipeline, LinearRegression]:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in ("country", "occupation")]
    encoder = OneHotEncoder(inputCols=["country_ix", "occupation_ix"], outputCols=["country_vec", "occupation_vec"],
                            handleInvalid="keep")
    imputer = Imputer(inputCols=["experience_midpoint", "age_midpoint"], outputCols=["experience_f", "age_f"],
                      strategy="median")
    assembler = VectorAssembler(inputCols=["country_vec", "occupation_vec", "experience_f", "age_f"],
                                outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="salary_midpoint",
                                  predictionCol="prediction", elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, regression]), regression


def fit_salary_model(known: DataFrame, seed: int = 5) -> PipelineModel:
    """Fit the pipeline on answers that give a salary, penalty chosen on a
    20% validation split of them."""
    pipeline, regression = salary_pipeline()
    grid = ParamGridBuilder().addGrid(regression.regParam, PENALTIES).build()
    evaluator = RegressionEvaluator(labelCol="salary_midpoint", predictionCol="prediction", metricName="rmse")
    tuner = TrainValidationSplit(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                                 trainRatio=0.8, seed=seed)
    return tuner.fit(known.filter(F.col("salary_midpoint").isNotNull())).bestModel


def predict_salary(model: PipelineModel, answers: DataFrame) -> DataFrame:
    """``answers`` with ``predicted_salary`` (never negative)."""
    scored = model.transform(answers)
    return scored.withColumn("predicted_salary", F.greatest(F.col("prediction"), F.lit(0.0)))


def holdout_rmse(spark: SparkSession, folder: str, test_fraction: float = 0.2, seed: int = 11) -> dict[str, float]:
    """Held-out error of the model and of predicting the training mean."""
    known = salary_answers(spark, folder).filter(F.col("salary_midpoint").isNotNull())
    train, test = known.randomSplit([1 - test_fraction, test_fraction], seed)
    model = fit_salary_model(train)
    scored = predict_salary(model, test)
    mean = train.agg(F.avg("salary_midpoint")).first()[0]
    evaluator = RegressionEvaluator(labelCol="salary_midpoint", predictionCol="predicted_salary", metricName="rmse")
    baseline = test.withColumn("predicted_salary", F.lit(mean))
    return {"model_rmse": evaluator.evaluate(scored), "mean_rmse": evaluator.evaluate(baseline)}


def salary_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted salary for every answer that withheld it."""
    answers = salary_answers(spark, folder)
    model = fit_salary_model(answers)
    missing = answers.filter(F.col("salary_midpoint").isNull())
    return predict_salary(model, missing).select("response_id", *FEATURE_COLUMNS, "predicted_salary")
