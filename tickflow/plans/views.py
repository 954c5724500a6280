"""Named views over each stage of the pipeline, for SQL access.

``register_views`` makes the tables and every derived stage queryable with
``spark.sql``: the raw tables under their own names, then ``trades_features``,
``ml_expert_state`` (rolling statistics), ``ml_expert_inference`` (scores),
``ml_risk_analysis`` (levels) and ``ml_final_alerts`` (alerts).  Registering runs
the scorer's numbering job once; ``chunk_rows=None`` keeps all views lazy, at
the price of one task per symbol.

``named_tables`` also keeps the trade table in the catalog, under a name that
outlasts the session.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import time as TM
from tickflow.operators import log as L
from tickflow.operators import scoring as S
from tickflow.session import path_exists
from tickflow.sources import sinks
from tickflow.sources import tables as src

TABLES = ("trade_log", "trades", "exchange_frames", "topics", "subscriptions", "band_steps")
STAGES = ("trades_features", "ml_expert_state", "ml_expert_inference", "ml_risk_analysis", "ml_final_alerts")


def register_stages(spark: SparkSession, root: str, chunk_rows: int | None = S.DEFAULT_CHUNK_ROWS) -> list[str]:
    """Register the scoring stages over the whole trade log as temporary views; return their names."""
    features = L.features(src.trade_log(spark, root))
    scored = S.score(features, chunk_rows=chunk_rows, dedupe=False)
    state = scored.drop("z_score", "risk_score", "dynamic_threshold", "mean_abs_z")
    for name, rows in zip(STAGES, (features, state, scored, S.classify(scored), S.alerts(scored))):
        rows.createOrReplaceTempView(name)
    return list(STAGES)


def register_views(spark: SparkSession, root: str, chunk_rows: int | None = S.DEFAULT_CHUNK_ROWS) -> list[str]:
    """Register the tables under ``root`` and the scoring stages as temporary views; return their names."""
    for name in TABLES:
        src.read_table(spark, root, name).createOrReplaceTempView(name)
    return [*TABLES, *register_stages(spark, root, chunk_rows)]


def market_database(root: str) -> str:
    """The name of the database for the tables under ``root``."""
    return "market_" + hashlib.sha256(root.encode()).hexdigest()[:12]


def create_trade_table(spark: SparkSession, root: str, database: str | None = None) -> str:
    """Make the stored trades a catalog table partitioned by UTC day, if it is not one yet; return its name.

    The data lies below ``spark.sql.warehouse.dir``.  A catalog that has forgotten
    the table, as Spark's own does when the application ends, gets it back from
    there.  With a Hive metastore the name itself lasts.
    """
    database = database or market_database(root)
    name = f"{database}.trades"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(name):
        return name
    folder = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), f"{database}-trades")
    if not path_exists(spark, os.path.join(folder, "_SUCCESS")):
        trades = src.trades(spark, root)
        sinks.write_partitioned(trades.withColumn("trade_date", TM.ts_date_string(F.col("timestamp"))), folder, "trade_date")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in src.TABLE_SCHEMAS["trades"])
    place = folder.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, trade_date STRING) USING parquet PARTITIONED BY (trade_date) LOCATION '{place}'")
    spark.catalog.recoverPartitions(name)
    return name


def named_tables(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Offer the trade table and the scoring stages to SQL by name, and count the rows of each symbol in them."""
    names = {"trades": create_trade_table(spark, root, database)} | {stage: stage for stage in register_stages(spark, root)}
    return reduce(DataFrame.union, [
        spark.sql(f"SELECT '{relation}' AS relation, symbol, count(*) AS rows FROM {name} GROUP BY symbol")
        for relation, name in names.items()])
