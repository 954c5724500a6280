"""Rebuild everything derived from the raw frames: log, trade table, indicators and alerts."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.functions import time as TM
from tickflow.operators import coerce as C
from tickflow.operators import frames as FR
from tickflow.operators import log as L
from tickflow.operators import scoring as S
from tickflow.plans.batch import SCORE_INPUT, SCORER_GROUP, WRITER_GROUP
from tickflow.plans.jobs import ALERT_COLUMNS
from tickflow.session import run_folder
from tickflow.sources import sinks, versions
from tickflow.sources import tables as src

COUNTS = ["records", "stored", "scored", "alerts", "critical"]


def ordered(frames: DataFrame) -> DataFrame:
    """Frames with an ``offset`` that rises with landing time, then with the text.

    Copies that agree in both are spread over tasks by their place in the input.
    """
    width = int(frames.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["landed_at", "value", "_place"]
    rows = frames.withColumn("_place", F.monotonically_increasing_id()).repartitionByRange(width, *order).sortWithinPartitions(*order)
    return rows.drop("_place").withColumn("offset", F.monotonically_increasing_id())


def rebuild(frames: DataFrame, subscriptions: DataFrame, folder: str) -> None:
    """Write all tables derived from ``frames`` below ``folder``.

    Frames are parsed once, into a log in the layout of ``trade_log`` with a folder
    per topic; refused frames are in the topic of their own.  All other tables are
    read from that log and carry its topic.
    """
    spark = frames.sparkSession
    path = lambda name: os.path.join(folder, name)
    records = FR.published(ordered(frames))
    sinks.write_log_files(records.select("key", "value", "topic", F.lit(0).alias("partition"), "offset",
                                         F.col("landed_at").alias("timestamp"), F.lit(0).alias("timestampType")), path("log"))
    log = spark.read.schema(schemas.TRADE_LOG).parquet(path("log"))

    # Published records hold every key, so no trade time is ever filled in.
    stored = C.accepted(C.outcomes(L.for_group(log, subscriptions, WRITER_GROUP), now_ms=0))
    sinks.write_partitioned(stored.select("topic", *schemas.TRADE_TABLE.fieldNames()), path("trades"), "trade_date")

    features = L.features(L.for_group(log, subscriptions, SCORER_GROUP), dedupe=False).select(*SCORE_INPUT)
    scored = S.score(features, dedupe=False).select("topic", *schemas.INDICATORS.fieldNames(), F.col("symbol").alias(sinks.SYMBOL_FOLDER))
    sinks.write_partitioned(scored, path("indicators"), sinks.SYMBOL_FOLDER)
    indicators = spark.read.schema(scored.schema).parquet(path("indicators"))
    alerts = S.alerts(indicators.withColumn("row_date", TM.ms_to_date_string(F.col("trade_time"))))
    sinks.write_partitioned(alerts.select("topic", *ALERT_COLUMNS), path("alerts"))


def topic_account(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each topic in every table below ``folder``."""
    def rows(table: str, **counts) -> DataFrame:
        columns = [counts.get(c, F.lit(0)).cast("long").alias(c) for c in COUNTS]
        return spark.read.parquet(os.path.join(folder, table)).select(F.col("topic").cast("string"), *columns)

    one = F.lit(1)
    parts = [rows("log", records=one), rows("trades", stored=one), rows("indicators", scored=one),
             rows("alerts", alerts=one, critical=(F.col("risk_level") == S.CRITICAL).cast("int"))]
    every = reduce(DataFrame.union, parts).where(F.col("topic") != FR.REJECTS_TOPIC)
    return every.groupBy("topic").agg(*[F.sum(c).alias(c) for c in COUNTS])


def replay_frames(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the log, trade table, indicators and alerts from all landed frames.

    The tables of an earlier run at ``out`` are replaced together once all new
    ones are written; find them with :func:`tickflow.sources.versions.current`.
    Returns how many rows each topic has in each table.
    """
    out = out or run_folder(spark, "replay")
    frames, subscriptions = src.exchange_frames(spark, root), src.subscriptions(spark, root)
    return topic_account(spark, versions.replace(spark, out, lambda folder: rebuild(frames, subscriptions, folder)))
