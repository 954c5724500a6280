"""Jobs that write: log production, indicator and alert archives, the trade
table, line-protocol export and the dashboard refresh.

Each job reads the tables under ``root``, writes its outputs below the
session's checkpoint folder (or the path given), and returns what it wrote,
read back from storage.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow import schemas
from tickflow.functions import text as TX
from tickflow.functions import time as TM
from tickflow.operators import coerce as C
from tickflow.operators import frames as FR
from tickflow.operators import log as L
from tickflow.operators import market as M
from tickflow.operators import scoring as S
from tickflow.operators.backfill import missing_trades
from tickflow.plans.batch import SCORE_INPUT, SCORER_GROUP, WRITER_GROUP
from tickflow.session import path_exists, run_folder, saved
from tickflow.sources import line_protocol, sinks
from tickflow.sources import tables as src

LOG_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("landed_at", T.TimestampType()),
])

ALERT_COLUMNS = ["symbol", "row_date", "window_start", "alert_type", "risk_level", "description", "trade_id"]

ALERTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("row_date", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("trade_id", T.LongType()),
])


def frames_to_log(spark: SparkSession, root: str, out: str | None = None, prefix: str = FR.TOPIC_PREFIX) -> DataFrame:
    """Turn raw frames into keyed log records routed per symbol.

    Accepted frames go to ``<out>/records`` (one folder per topic), rejected
    frames with their reason to ``<out>/rejects``.  The accepted and rejected
    counts are observed while the records are written, at no extra pass, and
    kept in ``<out>/counts``.  Returns the records read back.
    """
    out = out or run_folder(spark, "frames_to_log")
    frames = src.exchange_frames(spark, root)
    seen = Observation("frame_outcomes")
    parsed = FR.parsed(frames).observe(
        seen,
        F.count(F.lit(1)).alias("frames"),
        *[F.count(F.when(F.coalesce(F.col("reject_reason"), F.lit("accepted")) == o, 1)).alias(o)
          for o in FR.OUTCOMES],
    )
    records = FR.to_log_from_parsed(parsed, prefix)
    sinks.write_log_files(records, os.path.join(out, "records"))
    sinks.write_partitioned(FR.rejects(frames), os.path.join(out, "rejects"))
    counts = seen.get
    spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "outcome string, frames long") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "counts"))
    return sinks.read_back(spark, os.path.join(out, "records"), LOG_RECORD)


def _scored_log(spark: SparkSession, root: str, chunk_rows: int | None) -> DataFrame:
    log = L.for_group(src.trade_log(spark, root), src.subscriptions(spark, root), SCORER_GROUP)
    return S.score(L.features(log, dedupe=False).select(*SCORE_INPUT), chunk_rows=chunk_rows)


def log_to_indicators(spark: SparkSession, root: str, out: str | None = None,
                      chunk_rows: int | None = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Score the scoring job's subscribed topics and archive the indicators by symbol.

    Undecodable records are dropped before the window, so they take no
    frame slot.  The archive is written in one atomic job and overwritten on
    a rerun.  Returns the archive read back.
    """
    out = out or run_folder(spark, "indicators")
    sinks.write_indicators(_scored_log(spark, root, chunk_rows), out)
    return sinks.read_back(spark, out, schemas.INDICATORS)


def log_to_alerts(spark: SparkSession, root: str, out: str | None = None,
                  chunk_rows: int | None = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Raise alerts for the scoring job's subscribed topics and write them to their own table."""
    out = out or run_folder(spark, "alerts")
    alerts = S.alerts(_scored_log(spark, root, chunk_rows)).select(*ALERT_COLUMNS)
    sinks.write_partitioned(alerts, out)
    return sinks.read_back(spark, out, ALERTS)


def log_to_trade_table(spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None,
                       now_ms: int | None = None) -> DataFrame:
    """Coerce the table writer's subscribed records into the day-partitioned trade table.

    Runs as an incremental job over the log files: the first run creates the
    table, each run appends only records not seen before, and a rerun with
    the same checkpoint appends nothing.  Returns the table read back.
    """
    from tickflow.streaming import jobs as stream_jobs

    base = run_folder(spark, "trade_table")
    table = table or os.path.join(base, "table")
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    log = src.stream_files(spark, src.table_path(root, "trade_log"), "trade_log")
    subs = src.subscriptions(spark, root)
    stream_jobs.run_to_end(stream_jobs.start_trade_table(log, subs, table, checkpoint, now_ms=now_ms, available_now=True))
    return sinks.read_back(spark, table, schemas.TRADE_TABLE)


def _writer_lines(spark: SparkSession, root: str, now_ms: int | None) -> DataFrame:
    """Every accepted record of the table writer as one line; one that cannot be rendered fails the job."""
    log = L.for_group(src.trade_log(spark, root), src.subscriptions(spark, root), WRITER_GROUP)
    line = TX.line_protocol(F.col("symbol"), F.col("price"), F.col("quantity"), F.col("is_buyer_maker"),
                            F.col("trade_time").cast("decimal(20)") * F.lit(1_000_000))
    return C.coerced_trades(log, now_ms).select(line.alias("line")).select(
        F.when(F.col("line").isNotNull(), F.col("line"))
        .otherwise(F.raise_error(F.lit("trade could not be rendered as line protocol"))).alias("line")
    )


def log_to_line_protocol(spark: SparkSession, root: str, out: str | None = None,
                         now_ms: int | None = None) -> DataFrame:
    """Export the table writer's subscribed, coerced trades as line-protocol text.

    Every accepted record gives one line; a line that cannot be rendered
    fails the job rather than being dropped.  Returns the lines read back.
    """
    out = out or run_folder(spark, "line_protocol")
    sinks.write_lines(_writer_lines(spark, root, now_ms), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def send_line_protocol(spark: SparkSession, root: str, endpoint: str | None = None, per_request: int = 5000,
                       timeout: float = 5, retries: int = 5, now_ms: int | None = None) -> DataFrame:
    """Send the writer's trades to a time-series store, and account for what it acknowledged.

    Without an ``endpoint`` the requests are only kept, as a store would take
    them.  The result is read from the acknowledged requests themselves.
    """
    send = line_protocol.http_sender(endpoint, timeout) if endpoint else line_protocol.keep
    requests = line_protocol.deliver(_writer_lines(spark, root, now_ms), send, per_request, retries)
    return line_protocol.received(requests).groupBy("symbol").agg(
        F.count("*").alias("lines"), F.sum("is_buyer_maker").cast("long").alias("maker_lines"), F.sum("quantity").alias("volume"))


def trade_table_backfill(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Append the log's trades that the stored table lacks; returns the rows appended by this run.

    ``table`` is a folder partitioned by ``trade_date`` that adds to ``trades``,
    such as the live writer's.  Both count as stored, so a second run appends
    nothing, and a run that failed halfway is completed by the next.  Records
    without a trade time are left out, as nothing tells when they were stored.
    """
    table = table or run_folder(spark, "backfill")
    stored = src.trades(spark, root)
    if path_exists(spark, table):
        stored = stored.union(spark.read.schema(schemas.TRADE_TABLE).parquet(table).select(*stored.columns))
    log = L.for_group(src.trade_log(spark, root), src.subscriptions(spark, root), WRITER_GROUP)
    # A time that no record has marks those that were given the default.
    accepted = C.accepted(C.outcomes(log, now_ms=TM.FIRST_MS)).where(F.col("trade_time") != TM.FIRST_MS)
    missing = saved(missing_trades(accepted, stored))
    missing.hint("rebalance", "trade_date").write.mode("append").partitionBy("trade_date").parquet(table)
    return missing


# ---------------------------------------------------------------- dashboard

DASHBOARD_SYMBOLS = ("BTCUSDT", "ETHUSDT")


def _reduce(df: DataFrame, panel: str, value: str, reductions: list[str], order: str = "time") -> DataFrame:
    """Legend reductions of one result series per symbol, in long form."""
    v = F.col(value)
    exprs = {
        "last": F.max_by(v, F.col(order)),
        "min": F.min(v),
        "max": F.max(v),
        "mean": F.avg(v),
        "sum": F.sum(v),
        "count": F.count(F.lit(1)).cast("double"),
    }
    wide = df.groupBy("symbol").agg(*[exprs[r].cast("double").alias(r) for r in reductions])
    pairs = ", ".join(f"'{r}', `{r}`" for r in reductions)
    return wide.selectExpr(f"'{panel}' AS panel", "symbol", f"stack({len(reductions)}, {pairs}) AS (reduction, value)")


def dashboard_refresh(spark: SparkSession, root: str, start=None, end=None,
                      symbols=DASHBOARD_SYMBOLS, last_minutes: float | None = None) -> DataFrame:
    """All fourteen dashboard panel queries, reduced to their legend values.

    One row per ``(panel, symbol, reduction)`` with the value and, where the
    dashboard colours the panel, its band.  Per-symbol panels are computed
    for ``symbols`` in one pass each, not once per symbol.  ``last_minutes``
    sets the range to that many minutes ending at the newest stored trade
    (the dashboard shows the last 30); the latest-price panels ignore it.
    """
    import datetime as _dt

    trades = src.trades(spark, root)
    if last_minutes is not None and start is None and end is None:
        newest = trades.agg(F.unix_micros(F.max("timestamp"))).first()[0]
        if newest is not None:
            end = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=newest)
            start = end - _dt.timedelta(minutes=last_minutes)
    steps = src.band_steps(spark, root)
    # One scan of the range feeds all panels; the second finds the newest prices of the whole table.
    minutes = saved(M.panel_minutes(trades, start, end))
    syms = list(symbols)
    mine = minutes.where(F.col("symbol").isin(syms))
    series = mine.groupBy("symbol").agg(
        F.max("newest").alias("n"), F.min("price_min").alias("low"), F.max("price_max").alias("high"),
        F.max("quantity_max").alias("most")).selectExpr(
        "symbol", "stack(5, 'price', 'last', n.price, 'price', 'min', low, 'price', 'max', high, "
                  "'quantity', 'last', n.quantity, 'quantity', 'max', most) AS (panel, reduction, value)")

    def volume(seconds: int) -> DataFrame:
        return mine.groupBy("symbol", TM.bucket_start(F.col("time"), seconds).alias("time")).agg(F.sum("volume").alias("volume"))

    parts = [
        series.select("panel", "symbol", "reduction", "value"),
        _reduce(mine, "volatility", "volatility", ["mean", "max", "last"]),
        _reduce(mine, "buy_volume", "buy_volume", ["sum", "last"]),
        _reduce(mine, "sell_volume", "sell_volume", ["sum", "last"]),
        _reduce(volume(300), "volume_5m", "volume", ["mean", "max", "last"]),
        _reduce(volume(3600), "volume_1h", "volume", ["mean", "max", "last"]),
        M.latest_price(trades.where(F.col("symbol").isin(syms))).selectExpr(
            "'last_price' AS panel", "symbol", "'last' AS reduction", "CAST(price AS DOUBLE) AS value"),
        minutes.agg(F.sum("trades").cast("double").alias("trades"), F.coalesce(F.sum("whales"), F.lit(0)).cast("double").alias("whales"))
        .selectExpr("stack(2, 'trades', 'sum', trades, 'whales', 'count', whales) AS (panel, reduction, value)")
        .selectExpr("panel", "CAST(NULL AS STRING) AS symbol", "reduction", "value"),
    ]
    out = reduce(DataFrame.unionByName, parts)
    vol_steps = M.band_lookup(steps, "volatility").withColumn("_panel", F.lit("volatility"))
    price_steps = M.band_lookup(steps, "last_price").withColumn("_panel", F.lit("last_price"))
    lookup = vol_steps.unionByName(price_steps)
    banded = out.join(lookup, (out.symbol == lookup.symbol) & (out.panel == lookup._panel), "left")
    coloured = (F.col("panel") == "last_price") | ((F.col("panel") == "volatility") & (F.col("reduction") == "last"))
    return banded.select(
        "panel", out.symbol, "reduction", "value",
        F.when(coloured, M.band_of(F.col("value"))).alias("band"),
    )
