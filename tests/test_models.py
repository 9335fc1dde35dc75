"""Held-out accuracy of the learned models on the sample tables."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lifespark.operators import models
from lifespark.sources import tables as tb


def test_risk_model_ranks_held_out_churn(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    examples = models.risk_examples(tb.snapshots(spark, data_dir), tb.play_log(spark, data_dir))
    labelled = examples.where(F.col("churned").isNotNull()).persist()
    last = labelled.agg(F.max("as_of")).first()[0]
    model = models.fit_risk_model(labelled.where(F.col("as_of") < F.lit(last)))
    held_out = model.transform(labelled.where(F.col("as_of") == F.lit(last)))
    auc = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction").evaluate(held_out)
    assert auc > 0.75


def test_risk_scores_cover_the_latest_active_users(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    scores = models.dormancy_risk(tb.snapshots(spark, data_dir), tb.play_log(spark, data_dir), f"{scratch}/examples")
    rows = scores.collect()
    assert rows and all(0.0 <= r.risk <= 1.0 for r in rows)
    assert scores.columns == ["user_id", "risk"]
    assert len({r.user_id for r in rows}) == len(rows)


def test_forecast_beats_the_recent_mean_on_held_out_days(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    history = models.daily_series(tb.play_log(spark, data_dir)).orderBy("dt").collect()
    train, test = history[:-14], history[-14:]
    origin = history[0].dt
    model = models.fit_forecast(spark.createDataFrame(train), origin)
    days = spark.createDataFrame([(r.dt,) for r in test], "dt date")
    pred = {r.dt: r.n_users_forecast for r in models.forecast_days(model, origin, days).collect()}
    mape = sum(abs(pred[r.dt] - r.n_users) / r.n_users for r in test) / len(test)
    recent = sum(r.n_users for r in train[-28:]) / 28
    naive = sum(abs(recent - r.n_users) / r.n_users for r in test) / len(test)
    assert mape < naive and mape < 0.15


def test_forecast_starts_after_the_last_day_however_quiet(spark):
    """A made-up log: four busy weeks, a nearly idle one, and two rows whose
    day can't be right (after their arrival, and before the log begins)."""
    import datetime as dt

    start, rows = dt.date(2015, 3, 1), []
    for i in range(35):
        day = start + dt.timedelta(days=i)
        at = dt.datetime(day.year, day.month, day.day, 20)
        rows += [(int(f"{day:%Y%m%d}"), f"u{k}", "P", None, at) for k in range(40 if i < 28 else 1)]
    rows += [(20190101, "u1", "P", None, dt.datetime(2015, 3, 9)), (20100101, "u1", "P", None, dt.datetime(2015, 3, 9))]
    log = spark.createDataFrame(rows, "dt int, user_id string, code string, device string, arrived timestamp")
    assert models.daily_series(log).count() == 35
    days = sorted(r.dt for r in models.activity_forecast(log, 3).collect())
    assert days == [start + dt.timedelta(days=35 + i) for i in range(3)]
