"""Event-time lateness of decoded trades, replayed over the log's append order.

A trade is late when its event time is at or below the watermark, the
largest event time of all earlier records (any symbol) minus a delay.

The running maximum over the whole log is computed in two levels so no
single task sees every row: the rows are range-partitioned on the append
order (so a burst of appends is split too), each partition keeps a running
maximum, and a prefix maximum over the small table of per-partition maxima
carries it across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

APPEND_ORDER = ["log_timestamp", "topic", "partition", "offset"]


def late_rows(features: DataFrame, delay_seconds: float = 1.0) -> DataFrame:
    """Late trades with the watermark they fell behind and the lag in milliseconds.

    ``features`` needs ``log_timestamp`` (the record's append time) besides the
    usual feature columns, one row per distinct record.  The range-partitioned
    rows are written once to the checkpoint folder, so the per-partition
    maxima and the rows come from the same partitioning.
    """
    from tickflow.session import saved

    spark = features.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) for c in APPEND_ORDER]
    ranged = features.select("topic", "partition", "offset", "symbol", "event_time", "log_timestamp")
    ranged = ranged.repartitionByRange(width, *order).withColumn("_pid", F.spark_partition_id())
    ranged = saved(ranged)

    before = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = ranged.withColumn("_inner", F.max("event_time").over(before))
    per_part = ranged.groupBy("_pid").agg(F.max("event_time").alias("_pmax"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_part.select("_pid", F.max("_pmax").over(earlier).alias("_prefix"))

    delay_us = int(round(delay_seconds * 1_000_000))
    m = F.greatest(F.col("_prefix"), F.col("_inner"))
    joined = inner.join(prefix, "_pid").withColumn("_m", m)
    watermark = F.timestamp_micros(F.unix_micros(F.col("_m")) - F.lit(delay_us))
    late = joined.where(F.col("_m").isNotNull() & (F.col("event_time") <= watermark))
    return late.select(
        "topic", "partition", "offset", "symbol", "event_time",
        watermark.alias("watermark"),
        (F.unix_millis(F.col("_m")) - F.unix_millis(F.col("event_time"))).alias("lag_ms"),
    )
