"""Learned models over the lifecycle data, trained with Spark MLlib.

* Dormancy risk: at every archived snapshot date, learn from the play log
  (and the archived state) which active users turn dormant or leave by the
  next date, then score the users active at the latest date.
* Daily activity forecast: fit a trend plus day-of-week model to daily
  distinct users and extend it past the end of the log.

Features are built with joins and grouped aggregates; training runs in
MLlib's distributed optimisers, so nothing is collected to the driver but
the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifespark.operators.runs import valid_days

# Look-back spans of the activity features, in days before a snapshot date.
SHORT_DAYS = 7
LONG_DAYS = 28
RISK_FEATURES = ["short_days", "short_rows", "long_days", "play_share", "idle_days", "archived_active"]


def _lookback_days(dates: DataFrame, span: int) -> DataFrame:
    """``(day, as_of, lag)``: every day within ``span`` days before each
    snapshot date (the date itself excluded)."""
    days = F.sequence(F.date_sub("as_of", span - 1), F.date_sub("as_of", 1))
    return dates.select("as_of", F.explode(days).alias("day")).select(
        "day", "as_of", F.datediff("as_of", "day").alias("lag")
    )


def risk_examples(snaps: DataFrame, log: DataFrame, min_days: int = 3) -> DataFrame:
    """One row per (snapshot date, user Active there): features from the
    log before that date and, where a next snapshot date exists, the label
    ``churned`` (1 when the user is Dormant or gone at the next date).

    Dates are the archived snapshot dates. Activity states are recomputed
    from the log with the registry-free rule (Active with at least
    ``min_days`` distinct days in the trailing window), because archived
    states written by other systems need not follow the log; whether the
    archive also had the user Active is kept as a feature.
    """
    dates = snaps.select("as_of").distinct()
    next_date = dates.select("as_of", F.lead("as_of").over(Window.orderBy("as_of")).alias("next_as_of"))
    rows = valid_days(log, "code").where(F.col("user_id").isNotNull())
    per_day = rows.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("code") == "P", 1)).alias("n_play")
    )
    lookback = _lookback_days(dates, LONG_DAYS)
    short = F.col("lag") < SHORT_DAYS
    feats = (
        per_day.join(lookback, "day")
        .groupBy("as_of", "user_id")
        .agg(
            F.count(F.when(short, 1)).cast("double").alias("short_days"),
            F.sum(F.when(short, F.col("n")).otherwise(0)).cast("double").alias("short_rows"),
            F.count(F.lit(1)).cast("double").alias("long_days"),
            (F.sum("n_play") / F.sum("n")).alias("play_share"),
            F.min("lag").cast("double").alias("idle_days"),
        )
    )
    active = F.col("short_days") >= int(min_days)
    stays = feats.where(active).select(F.col("as_of").alias("next_as_of"), "user_id", F.lit(1).alias("stays"))
    archived = (
        snaps.where(F.col("user_id").isNotNull() & (F.col("state") == "A"))
        .select("as_of", "user_id", F.lit(1.0).alias("archived_active"))
        .distinct()
    )
    examples = (
        feats.where(active)
        .join(next_date, "as_of")
        .join(stays, ["next_as_of", "user_id"], "left")
        .join(archived, ["as_of", "user_id"], "left")
    )
    label = F.when(F.col("next_as_of").isNull(), F.lit(None).cast("double")).otherwise(
        F.when(F.col("stays").isNull(), 1.0).otherwise(0.0)
    )
    return examples.select(
        "as_of", "user_id", *[c for c in RISK_FEATURES if c != "archived_active"],
        F.coalesce("archived_active", F.lit(0.0)).alias("archived_active"), label.alias("churned"),
    )


def fit_risk_model(examples: DataFrame, reg_param: float = 0.01):
    """Logistic regression on the standardised features of labelled
    examples."""
    assembler = VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="churned", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[assembler, scaler, lr]).fit(examples.where(F.col("churned").isNotNull()))


def score_risk(model, examples: DataFrame) -> DataFrame:
    """``(as_of, user_id, risk)``: the model's churn probability."""
    scored = model.transform(examples)
    return scored.select("as_of", "user_id", vector_to_array("probability")[1].alias("risk"))


def dormancy_risk(snaps: DataFrame, log: DataFrame, examples_path: str) -> DataFrame:
    """Train on every labelled snapshot date and score the users active at
    the latest date: ``(user_id, risk)``. The examples, which training
    reads many times, are written to ``examples_path``."""
    risk_examples(snaps, log).write.parquet(examples_path)
    examples = snaps.sparkSession.read.parquet(examples_path)
    model = fit_risk_model(examples)
    latest = examples.where(F.col("churned").isNull())
    return score_risk(model, latest).select("user_id", "risk")


def daily_series(log: DataFrame) -> DataFrame:
    """``(dt, n_users)`` distinct non-null users per day.

    A row's day can lie neither after its own arrival nor before the first
    arrival of the log; rows that claim so are errors and are left out, while
    every other day stays, however quiet."""
    arrived = F.to_date("arrived")
    start = log.agg(F.min(arrived)).scalar()
    rows = valid_days(log, "arrived").where((F.col("day") <= arrived) & (F.col("day") >= start))
    return rows.groupBy(F.col("day").alias("dt")).agg(F.count_distinct("user_id").alias("n_users"))


def _design(df: DataFrame, origin) -> DataFrame:
    return df.withColumn("t", F.datediff("dt", F.lit(origin)).cast("double")).withColumn(
        "weekday", (F.dayofweek("dt") - 1).cast("double")
    )


def fit_forecast(history: DataFrame, origin):
    """Linear trend plus day-of-week effects for ``n_users``."""
    encoder = OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], dropLast=True)
    assembler = VectorAssembler(inputCols=["t", "weekday_vec"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="n_users", regParam=0.0)
    return Pipeline(stages=[encoder, assembler, lr]).fit(_design(history, origin))


def forecast_days(model, origin, days: DataFrame) -> DataFrame:
    """Predicted distinct users for the dates in ``days`` (column ``dt``)."""
    return model.transform(_design(days, origin)).select(
        "dt", F.greatest(F.col("prediction"), F.lit(0.0)).alias("n_users_forecast")
    )


def activity_forecast(log: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast ``(dt, n_users_forecast)`` for the ``horizon_days`` days
    after the last day of the series."""
    history = daily_series(log).persist()
    first, last = history.agg(F.min("dt"), F.max("dt")).first()
    model = fit_forecast(history, first)
    history.unpersist()
    ahead = F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), int(horizon_days)))
    return forecast_days(model, first, log.sparkSession.range(1).select(F.explode(ahead).alias("dt")))
