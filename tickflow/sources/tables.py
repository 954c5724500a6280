"""Batch and stream readers for the trade log, trade table, frames and settings.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
All reads use the explicit schemas of :mod:`tickflow.schemas`, so Parquet
scans prune columns and push filters down from the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickflow import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "trade_log": schemas.TRADE_LOG,
    "trades": schemas.TRADES,
    "exchange_frames": schemas.EXCHANGE_FRAMES,
    "topics": schemas.TOPICS,
    "subscriptions": schemas.SUBSCRIPTIONS,
    "band_steps": schemas.BAND_STEPS,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, name + ".parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table from ``root`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def trade_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_log")


def trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trades")


def exchange_frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "exchange_frames")


def topics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topics")


def subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subscriptions")


def band_steps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "band_steps")


def frames_from_text(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Raw frames landed as JSON-lines text files, one frame per line.

    ``landed_at`` is the modification time of the file that holds the line,
    the closest landing time plain text keeps.  With ``stream`` the folder is
    read as a stream of new files.
    """
    from pyspark.sql import functions as F

    reader = spark.readStream if stream else spark.read
    lines = reader.format("text").load(path)
    return lines.select(F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value"))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_files(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` stored at ``path`` (one file or a folder of files) as a stream."""
    if is_directory(spark, path):
        return stream_table(spark, path, name, max_files_per_trigger)
    folder, base = os.path.split(path)
    return stream_table(spark, folder, name, max_files_per_trigger, glob=base)


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None,
                 glob: str | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch.  ``glob`` restricts which files of the folder are read.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)
