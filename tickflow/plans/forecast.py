"""Forecasts of each symbol's volatility in the next five minutes.

Volatility is the deviation of a symbol's prices in a five-minute bucket over
their mean.  A linear model of its logarithm learns from the symbol's last bucket,
its recent and long-run level, and the whole market's last bucket.  The logarithm
makes it aim at the middle of what is likely, not at rare jumps.
"""

from __future__ import annotations

import os

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions import json as J
from tickflow.functions import time as TM
from tickflow.session import path_exists, run_folder, saved
from tickflow.sources import tables as src

BUCKET_SECONDS = 300

#: Added to volatilities before taking logarithms, so that quiet buckets with a single price count too.
FLOOR = 1e-6

_FEATURES = ["last", "recent", "level", "market"]


def priced(trades: DataFrame) -> DataFrame:
    """Trades with a usable price and a symbol; ``UNKNOWN`` mixes markets."""
    return trades.where(J.finite(F.col("price")) & (F.col("price") > 0) & (F.col("symbol") != "UNKNOWN"))


def volatilities(trades: DataFrame) -> DataFrame:
    """Volatility of each symbol and bucket with two trades or more."""
    buckets = trades.groupBy("symbol", TM.bucket_start(F.col("timestamp"), BUCKET_SECONDS).alias("time")).agg(
        F.count("*").alias("n"), (F.stddev_samp("price") / F.avg("price")).alias("volatility"))
    return buckets.where("n > 1").drop("n")


def with_features(volatility: DataFrame) -> DataFrame:
    """Add ``previous``, the symbol's last volatility, and the model's inputs, all known before the bucket starts.

    Buckets that follow no other of their symbol are left out.  A symbol has at
    most 105,120 buckets a year, however many trades it has.
    """
    rows = volatility.withColumn("_log", F.log(F.col("volatility") + FLOOR))
    by_time = Window.partitionBy("symbol").orderBy("time")
    market = rows.groupBy("time").agg(F.avg("_log").alias("_market"))
    # The market's last bucket with any volatility is the one before, in time, of those there are.
    market = market.select("time", F.lag("_market").over(Window.orderBy("time")).alias("market"))
    known = rows.select(
        "symbol", "time", "volatility", "_log", F.lag("volatility").over(by_time).alias("previous"), F.lag("_log").over(by_time).alias("last"),
        F.avg("_log").over(by_time.rowsBetween(-12, -1)).alias("recent"),
        F.avg("_log").over(by_time.rowsBetween(Window.unboundedPreceding, -1)).alias("level"))
    return known.where(F.col("last").isNotNull()).join(market, "time")


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(rows)


def train(rows: DataFrame, path: str) -> None:
    """Fit the model on rows of :func:`with_features` and save it at ``path``; without rows there is none."""
    if not rows.isEmpty():
        fitted = LinearRegression(labelCol="_log", regParam=1e-4).fit(_assembled(rows))
        fitted.write().overwrite().save(path)


def forecast(rows: DataFrame, path: str) -> DataFrame:
    """Add ``forecast`` by the model saved at ``path``; without one, the last volatility is repeated."""
    if not path_exists(rows.sparkSession, path):
        return rows.withColumn("forecast", F.col("previous"))
    model = LinearRegressionModel.load(path)
    return model.transform(_assembled(rows)).withColumn("forecast", F.greatest(F.exp("prediction") - FLOOR, F.lit(0.0)))


def errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecasts and of repeating the last volatility."""
    def error(guess: str) -> Column:
        return F.avg(F.abs(F.col(guess) - F.col("volatility")))

    return forecasts.agg(F.count("*").alias("rows"), error("forecast").alias("model_error"), error("previous").alias("repeat_error"))


def volatility_forecast(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Learn from the first four fifths of the stored trades' time and forecast every bucket of the last fifth.

    The model is saved at ``<out>/model`` for later runs of :func:`forecast`, and
    its error beside that of repeating the last volatility at ``<out>/errors``.
    """
    out = out or run_folder(spark, "forecast")
    trades = priced(src.trades(spark, root))
    time = F.unix_micros("timestamp")
    ends = trades.agg(F.min(time).alias("first"), F.max(time).alias("last")).first()
    border = (ends.first or 0) + ((ends.last or 0) - (ends.first or 0)) * 4 // 5
    rows = saved(with_features(volatilities(trades)))
    start = F.unix_micros("time")
    train(rows.where(start + BUCKET_SECONDS * 1_000_000 <= border), os.path.join(out, "model"))
    forecasts = saved(forecast(rows.where(start >= border), os.path.join(out, "model"))
                      .select("symbol", "time", "volatility", "forecast", "previous"))
    errors(forecasts).coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "errors"))
    return forecasts.drop("previous")
