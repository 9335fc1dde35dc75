"""Model jobs: dormancy risk scores and the daily activity forecast."""

from pyspark.sql import DataFrame, SparkSession

from lifespark.operators import models
from lifespark.session import work_path
from lifespark.sources import tables as tb

# Days forecast past the end of the log.
FORECAST_HORIZON_DAYS = 14


def dormancy_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn risk of every user whom the log shows active at the latest
    archived date: ``(user_id, risk)``, learned from earlier dates."""
    return models.dormancy_risk(
        tb.snapshots(spark, data_dir), tb.play_log(spark, data_dir), work_path(spark, "dormancy_examples")
    )


def daily_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct daily users forecast for two weeks after the log ends:
    ``(dt, n_users_forecast)``."""
    return models.activity_forecast(tb.play_log(spark, data_dir), FORECAST_HORIZON_DAYS)
