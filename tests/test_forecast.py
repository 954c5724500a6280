"""Volatility forecasts: what they may know, their error, and small inputs."""

from __future__ import annotations

import datetime as dt
import os
import statistics
import tempfile

from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.plans import forecast as V
from tickflow.sources import tables as src


def test_forecasts_beat_repeating_the_last_volatility(spark, sf001):
    out = tempfile.mkdtemp(prefix="forecast-", dir="/tmp")
    rows = V.volatility_forecast(spark, sf001, out)
    report = spark.read.parquet(os.path.join(out, "errors")).first()
    assert report.rows == rows.count() >= 200
    assert report.model_error <= 0.9 * report.repeat_error
    assert rows.where("forecast is null or forecast < 0 or isnan(forecast)").isEmpty()
    # The saved model gives the same forecasts without training.
    features = V.with_features(V.volatilities(V.priced(src.trades(spark, sf001))))
    again = V.forecast(features, os.path.join(out, "model")).select("symbol", "time", F.col("forecast").alias("again"))
    assert rows.join(again, ["symbol", "time"]).where("abs(forecast - again) <= 1e-9").count() == report.rows


def test_a_forecast_does_not_know_its_own_bucket(spark):
    """Made-up trades; changing the last bucket changes no input of its forecast."""
    start = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    rows = [("A", 1.0 + (i * 7 % 5), 1.0, 0, start + dt.timedelta(minutes=i), i) for i in range(30)]
    inputs = []
    for factor in (1, 9):
        changed = [(s, p * (factor if i >= 25 and i % 2 else 1), q, m, t, i) for s, p, q, m, t, i in rows]
        known = V.with_features(V.volatilities(spark.createDataFrame(changed, schemas.TRADES))).orderBy("time").collect()
        inputs.append([(r.previous, r.last, r.recent, r.level, r.market) for r in known])
        prices = [p for _, p, *_ in changed[25:]]
        assert abs(known[-1].volatility - statistics.stdev(prices) / statistics.mean(prices)) < 1e-12
    assert len(inputs[0]) == 5 and inputs[0] == inputs[1]


def test_tables_too_small_to_learn_from(spark):
    folder = tempfile.mkdtemp(prefix="forecast-", dir="/tmp")
    spark.createDataFrame([], schemas.TRADES).write.parquet(os.path.join(folder, "trades.parquet"))
    assert V.volatility_forecast(spark, folder).columns == ["symbol", "time", "volatility", "forecast"]
