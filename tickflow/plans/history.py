"""Trade history that stays small: old days as one-minute candles, recent days trade by trade.

A history is a folder with the recent trades, in two versions that take turns
(:mod:`tickflow.sources.versions`), and the candles, partitioned by UTC day.  A
run gives the days that it changes new candles in the day's other slot, then
writes the trades that stay, and last of all declares both finished.  Until then
readers see the history as it was; a run that stops halfway leaves nothing behind
that a later one could count.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.functions import json as J
from tickflow.functions import time as TM
from tickflow.session import run_folder, saved
from tickflow.sources import sinks, versions
from tickflow.sources import tables as src

CANDLE_COLUMNS = ["symbol", "time", "open", "high", "low", "close", "trades", "volume", "buy_volume"]

_TICK = "struct<timestamp: timestamp, trade_id: bigint, price: double>"
#: Candles as stored: the first and last tick are kept whole, so that late trades can still take their place.
_STORED = (f"symbol string, time timestamp, first {_TICK}, last {_TICK}, high double, low double, trades long, "
           "volume double, buy_volume double, run string, trade_date string, slot int")
_DAYS = "trade_date string, slot int, run string"


def _partial(trades: DataFrame) -> DataFrame:
    """One row per symbol and minute of ``trades``, in the form that :func:`_merged` adds up."""
    priced = J.finite(F.col("price")) & (F.col("price") > 0)
    tick = F.when(priced, F.struct("timestamp", "trade_id", "price"))
    price = F.when(priced, F.col("price"))
    return trades.groupBy("symbol", TM.bucket_start(F.col("timestamp"), 60).alias("time")).agg(
        F.min(tick).alias("first"), F.max(tick).alias("last"), F.max(price).alias("high"), F.min(price).alias("low"),
        F.count("*").alias("trades"), F.sum("quantity").alias("volume"),
        F.sum(F.when(F.col("is_buyer_maker") == 1, F.col("quantity")).otherwise(0.0)).alias("buy_volume"))


def _merged(parts: DataFrame) -> DataFrame:
    """Rows of the same symbol and minute as one."""
    return parts.groupBy("symbol", "time").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        *[F.sum(c).alias(c) for c in ("trades", "volume", "buy_volume")])


def _current_days(spark: SparkSession, folder: str) -> DataFrame:
    """Which slot and run hold the candles of each day."""
    current = versions.current(spark, folder)
    return spark.read.schema(_DAYS).parquet(os.path.join(current, "days")) if current else spark.createDataFrame([], _DAYS)


def _stored_candles(spark: SparkSession, folder: str, days: DataFrame) -> DataFrame:
    if days.isEmpty():
        return spark.createDataFrame([], _STORED)
    # The table of days has a row per day; the planner checks its size before it broadcasts it.
    return spark.read.schema(_STORED).parquet(os.path.join(folder, "candles")).join(days, ["trade_date", "slot", "run"], "left_semi")


def recent_trades(spark: SparkSession, folder: str) -> DataFrame:
    """The trades that a history keeps one by one."""
    current = versions.current(spark, folder)
    if current is None:
        return spark.createDataFrame([], schemas.TRADES)
    return spark.read.schema(schemas.TRADES).parquet(os.path.join(current, "trades")).select(*schemas.TRADES.fieldNames())


def candles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per symbol and UTC minute of the days that a history keeps as candles."""
    rows = _stored_candles(spark, folder, _current_days(spark, folder))
    return rows.withColumns({"open": F.col("first.price"), "close": F.col("last.price")}).select(*CANDLE_COLUMNS)


def add_to_history(trades: DataFrame, folder: str, keep_days: int = 1) -> None:
    """Add ``trades`` to the history at ``folder`` and turn days that have become old into candles.

    The UTC day of the newest trade and the ``keep_days - 1`` days before it stay
    trade by trade.  Late trades of older days go into the candles there are, so
    it does not matter in how many runs the trades come.
    """
    spark = trades.sparkSession
    day = F.to_date(TM.ts_date_string(F.col("timestamp")))
    every = recent_trades(spark, folder).union(trades.select(*schemas.TRADES.fieldNames())).withColumn("_day", day)
    newest = every.agg(F.max("_day").alias("day")).first().day
    is_old = F.col("_day") <= F.date_sub(F.lit(newest), keep_days)
    days = saved(_current_days(spark, folder))

    fresh = _partial(every.where(is_old)).withColumn("trade_date", TM.ts_date_string(F.col("time")))
    fresh = saved(fresh)
    changed = fresh.select("trade_date").distinct()
    before = _stored_candles(spark, folder, days).join(changed, "trade_date", "left_semi").select(*fresh.columns)
    run = uuid.uuid4().hex
    slots = saved(changed.join(days, "trade_date", "left").select(
        "trade_date", F.coalesce(1 - F.col("slot"), F.lit(0)).alias("slot"), F.lit(run).alias("run")))
    rows = _merged(before.union(fresh)).withColumn("trade_date", TM.ts_date_string(F.col("time"))).join(slots, "trade_date")
    (rows.hint("rebalance", "trade_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trade_date", "slot").parquet(os.path.join(folder, "candles")))

    def write(version: str) -> None:
        kept = every.where(~is_old | F.col("_day").isNull()).withColumn("trade_date", TM.ts_date_string(F.col("timestamp"))).drop("_day")
        sinks.write_partitioned(kept, os.path.join(version, "trades"), "trade_date")
        days.join(changed, "trade_date", "left_anti").union(slots).coalesce(1).write.mode("overwrite").parquet(os.path.join(version, "days"))

    versions.replace(spark, folder, write)


def downsample_history(spark: SparkSession, root: str, folder: str | None = None, keep_days: int = 1) -> DataFrame:
    """Turn the old days of the stored trades into one-minute candles and return these.

    ``folder`` must be new or hold no trade of the table yet.
    """
    folder = folder or run_folder(spark, "history")
    add_to_history(src.trades(spark, root), folder, keep_days)
    return candles(spark, folder)
