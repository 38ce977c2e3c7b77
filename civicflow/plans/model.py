"""Close-time model job: train, save and evaluate on held-out newer requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import model as M
from civicflow.operators.versions import latest_versions
from civicflow.plans.common import DEFAULT, Params, extract, output_dir
from civicflow.sources.tables import table_replace

_USED = ["unique_key", "updated_at", "created_date", "closed_date", "complaint_type", "borough", "latitude", "longitude"]


def close_time_model(
    spark: SparkSession, tables_dir: str, p: Params = DEFAULT, test_from: str = "2024-07-01 00:00:00"
) -> DataFrame:
    """Learn days to close from type, place and time of year.

    Trains on requests created before ``test_from``, saves the fitted
    pipeline, writes a forecast for every request still open, and returns
    held-out error for the model and two baselines.
    """
    out = output_dir(spark, tables_dir, "close_time_model")
    latest = latest_versions(extract(spark, tables_dir).select(*_USED))
    examples = table_replace(M.close_time_examples(latest), f"{out}/examples")
    train, test = M.split_by_time(examples, test_from)
    fitted = M.close_time_pipeline().fit(train)
    fitted.write().overwrite().save(f"{out}/pipeline")
    forecasts = M.predict_days(fitted, M.open_request_features(latest)).select(
        "unique_key", "created_date", "type", F.col("prediction").alias("forecast_days")
    )
    table_replace(forecasts, f"{out}/open_forecasts")
    return M.evaluate(fitted, train, test)
