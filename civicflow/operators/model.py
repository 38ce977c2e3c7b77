"""Predicting days to close from request type, place and time of year.

Training uses closed requests (latest version of each) with a duration of
zero days or more, so placeholder close dates do not teach the model.
Evaluation holds out every request created on or after a cut-off date,
which is how the model is used: on requests newer than its training data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions import days_between, ntz_literal, type_key

CATEGORICAL = ["type_ix", "borough_ix", "month_ix", "weekday_ix"]
FEATURES = [f"{c}_vec" for c in CATEGORICAL] + ["hour", "has_position"]


def _label(c):
    """Category labels must be non-empty text; blanks and NULL share one label."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("(none)"))


def _features(rows: DataFrame) -> list:
    """Type, borough, month, weekday, hour and whether a position is known."""
    return [
        "unique_key",
        "created_date",
        _label(type_key("complaint_type")).alias("type"),
        _label(F.upper(F.trim("borough"))).alias("borough_key"),
        F.month("created_date").cast("double").alias("month_ix"),
        F.dayofweek("created_date").cast("double").alias("weekday_ix"),
        F.hour("created_date").cast("double").alias("hour"),
        F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), 1.0).otherwise(0.0).alias("has_position"),
    ]


def open_request_features(latest: DataFrame) -> DataFrame:
    """Feature rows of requests still open (no close date), to be forecast."""
    return latest.where(F.col("complaint_type").isNotNull() & F.col("closed_date").isNull()).select(*_features(latest))


def close_time_examples(latest: DataFrame) -> DataFrame:
    """Feature rows and the label ``days`` from the latest request versions."""
    closed = latest.where(F.col("complaint_type").isNotNull() & F.col("closed_date").isNotNull())
    days = days_between("created_date", "closed_date").cast("double").alias("days")
    return (
        closed.select(*_features(closed), days)
        .where(F.col("days") >= 0)
        .withColumn("log_days", F.log1p("days"))
    )


def close_time_pipeline(reg: float = 1e-3) -> Pipeline:
    """One-hot type, borough, month and weekday; a linear model of log1p(days).

    The log scale suits the long tail of close times: the fitted value back
    on the day scale sits near the conditional median, which is what an
    absolute-error forecast wants. Normal equations fit in one pass.
    """
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=["type", "borough_key"], outputCols=["type_ix", "borough_ix"], handleInvalid="keep"
            ),
            OneHotEncoder(
                inputCols=CATEGORICAL, outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
            ),
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LinearRegression(
                featuresCol="features", labelCol="log_days", predictionCol="log_prediction",
                solver="normal", regParam=reg,
            ),
        ]
    )


def predict_days(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``prediction``: forecast days to close, never below zero."""
    scored = model.transform(rows)
    return scored.withColumn("prediction", F.greatest(F.expm1("log_prediction"), F.lit(0.0)))


def split_by_time(examples: DataFrame, test_from: str) -> tuple[DataFrame, DataFrame]:
    cut = ntz_literal(test_from)
    return examples.where(F.col("created_date") < cut), examples.where(F.col("created_date") >= cut)


def evaluate(model: PipelineModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """Held-out absolute and squared error of the model and of two constant
    baselines fitted on the training rows: the overall median and the
    per-type median."""
    spark = test.sparkSession
    overall = train.agg(F.percentile_approx("days", 0.5, 10_000).alias("m")).first().m
    per_type = train.groupBy("type").agg(F.percentile_approx("days", 0.5, 10_000).alias("type_median"))
    scored = (
        predict_days(model, test)
        .join(per_type, "type", "left")
        .select(
            "days",
            F.col("prediction").alias("model"),
            F.lit(float(overall or 0.0)).alias("overall_median"),
            F.coalesce(F.col("type_median").cast("double"), F.lit(float(overall or 0.0))).alias("type_median"),
        )
    )
    names = ["model", "overall_median", "type_median"]
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.abs(F.col(n) - F.col("days"))).alias(f"mae_{n}") for n in names],
        *[F.sqrt(F.avg(F.pow(F.col(n) - F.col("days"), 2))).alias(f"rmse_{n}") for n in names],
    )
    rows = agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("predictor"),
                        F.col("n").alias("test_rows"),
                        F.col(f"mae_{n}").alias("mae_days"),
                        F.col(f"rmse_{n}").alias("rmse_days"),
                    )
                    for n in names
                ]
            )
        ).alias("r")
    ).select("r.*")
    return rows
