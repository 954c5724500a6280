"""Sinks: the indicator archive, the trade table, the log, alerts and line protocol.

Batch writes commit atomically at job end and overwrite their target, so a
rerun after a failure neither loses nor repeats rows.  Streaming writes use
Spark's file sink, whose commit log under the checkpoint gives exactly-once
output; reading a streamed folder back goes through that log, so files of an
unfinished batch are never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow import schemas

# Spark's Kafka sink options for a durable, batched, compressed producer.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.linger.ms": "5",
    "kafka.compression.type": "gzip",
}


#: Partition column of tables with a folder per symbol.
SYMBOL_FOLDER = "by_symbol"


def write_partitioned(df: DataFrame, path: str, partition_by: str | None = None, fmt: str = "parquet") -> None:
    """Overwrite ``path`` with ``df``, optionally one folder per value of ``partition_by``.

    A partitioned write is rebalanced on its partition column first: adaptive
    execution packs small folders into few files and splits a hot folder (a
    symbol or topic holding a large share of rows) over several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", partition_by)
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.save(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None) -> DataFrame:
    """Read a written folder with its declared schema (partition columns included)."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or schema.fieldNames()))


def write_indicators(df: DataFrame, path: str) -> None:
    """Archive indicator rows as Parquet, one folder per symbol.

    The files keep the symbol too: a folder name cannot tell an empty symbol
    from a missing one.
    """
    rows = df.select(*schemas.INDICATORS.fieldNames(), F.col("symbol").alias(SYMBOL_FOLDER))
    write_partitioned(rows, path, SYMBOL_FOLDER)


def write_log_files(df: DataFrame, path: str) -> None:
    """Write keyed log records as Parquet, one folder per topic."""
    write_partitioned(df, path, "topic")


def write_lines(df: DataFrame, path: str) -> None:
    """Write one text line per row of the single string column ``line``."""
    df.select("line").write.mode("overwrite").text(path)


def to_kafka(df: DataFrame, servers: str, options: dict | None = None):
    """Publish ``topic, key, value`` rows to Kafka (batch).

    Needs Spark's Kafka connector on the classpath.  Per-record topics route
    each record to its symbol's topic.
    """
    w = df.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
    for k, v in {**KAFKA_PRODUCER_OPTIONS, **(options or {})}.items():
        w = w.option(k, v)
    return w.save()


def kafka_stream_source(spark: SparkSession, servers: str, topics: list[str], starting: str = "latest"):
    """The log as a Kafka stream of the given topics, starting from ``starting`` offsets.

    Needs Spark's Kafka connector on the classpath.  The columns match the
    file-backed log (``key, value, topic, partition, offset, timestamp,
    timestampType``), so every operator runs on either.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .load()
    )
