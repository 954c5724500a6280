"""Repair of the indicator archive after late trades.

The live scorer drops trades behind its watermark.  They lack scores, and the
trades after them were scored without them.  A repair adds the dropped trades and
corrects the scores that depend on one; all other rows stay as they were.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow import schemas
from tickflow.functions import time as TM
from tickflow.operators import lateness as LT
from tickflow.operators import log as L
from tickflow.operators import scoring as S
from tickflow.plans.batch import SCORE_KEY, SCORER_GROUP
from tickflow.session import run_folder, saved
from tickflow.sources import sinks, versions
from tickflow.sources import tables as src

_SCORES = ["z_score", "risk_score", "dynamic_threshold"]

#: Indicators with the log position that identifies each one.
ARCHIVE = T.StructType([*[schemas.TRADE_LOG[c] for c in L.RECORD_KEY], *schemas.INDICATORS])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The current archive at ``path``."""
    return sinks.read_back(spark, versions.current(spark, path), ARCHIVE)


def _write(rows: DataFrame, folder: str) -> None:
    (rows.select(*ARCHIVE.fieldNames(), F.col("symbol").alias(sinks.SYMBOL_FOLDER)).hint("rebalance", sinks.SYMBOL_FOLDER)
     .write.mode("overwrite").partitionBy(sinks.SYMBOL_FOLDER).parquet(folder))


def archive_on_time(spark: SparkSession, root: str, path: str, delay_seconds: float = 1) -> DataFrame:
    """Archive what a live scorer keeps of the log, read record by record; returns the late trades it drops."""
    log = L.for_group(src.trade_log(spark, root), src.subscriptions(spark, root), SCORER_GROUP)
    features = saved(L.features(log, with_log_time=True).select(*SCORE_KEY, "event_time", "log_timestamp"))
    late = saved(LT.late_rows(features, delay_seconds).select(*L.RECORD_KEY))
    features = features.drop("log_timestamp")
    scored = S.score(features.join(late, L.RECORD_KEY, "left_anti"), dedupe=False)
    versions.replace(spark, path, lambda folder: _write(scored, folder))
    return features.join(late, L.RECORD_KEY, "left_semi")


def repair_archive(spark: SparkSession, path: str, late: DataFrame) -> DataFrame:
    """Add ``late`` trades to the archive and correct the scores of up to 150 trades after each.

    Readers see the old archive until the new one is complete.  Returns the rows
    that were added or scored again, with old and new values.  Late trades that the
    archive holds already are ignored, so repeating a repair changes nothing.
    """
    archive = read_archive(spark, path)
    missing = saved(late.select(*SCORE_KEY).distinct().join(archive.select(*L.RECORD_KEY), L.RECORD_KEY, "left_anti"))
    old = [F.col(c).alias("old_" + c) for c in _SCORES]
    rows = archive.select(*SCORE_KEY, *old, F.lit(False).alias("late")).unionByName(
        missing.withColumn("late", F.lit(True)), allowMissingColumns=True)
    timed = rows.withColumn("event_time", TM.ms_to_second(F.col("trade_time")))
    scored = saved(S.score(timed, dedupe=False, mark="late"))
    if not missing.isEmpty():
        valid = {c: F.when(F.col("depends"), F.col(c)).otherwise(F.col("old_" + c)) for c in _SCORES}
        versions.replace(spark, path, lambda folder: _write(scored.withColumns(valid), folder))
    return scored.where("depends").select(
        *L.RECORD_KEY, "symbol", "trade_time", "late", "old_risk_score", F.col("old_dynamic_threshold").alias("old_threshold"),
        "risk_score", "dynamic_threshold")


def rescore_late_trades(spark: SparkSession, root: str, path: str | None = None, delay_seconds: float = 1) -> DataFrame:
    """Archive the log as the live scorer would, then repair that archive; returns the repaired rows."""
    path = path or os.path.join(run_folder(spark, "repair"), "archive")
    return repair_archive(spark, path, archive_on_time(spark, root, path, delay_seconds))
