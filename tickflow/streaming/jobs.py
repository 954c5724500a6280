"""Structured Streaming jobs: frames to log, scoring, the trade table and live metrics.

Every job takes a streaming DataFrame (a file source or Kafka, same columns)
plus output and checkpoint folders, and returns the started query.

Exactly-once output comes in two forms:

* append-only outputs use Spark's file sink, whose commit log under the
  checkpoint hides files of unfinished batches;
* jobs with several outputs, or with changing aggregates, use
  ``foreachBatch`` and overwrite the folders that belong to the batch's number,
  so a batch replayed after a failure replaces its own earlier attempt.
  Appended outputs merge their small files (:mod:`tickflow.streaming.archive`),
  live aggregates keep only current values (:func:`current_values_writer`).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow import schemas
from tickflow.functions import time as TM
from tickflow.operators import coerce as C
from tickflow.operators import frames as FR
from tickflow.operators import log as L
from tickflow.operators import market as M
from tickflow.operators import scoring as S
from tickflow.session import path_exists
from tickflow.sources.sinks import KAFKA_PRODUCER_OPTIONS, SYMBOL_FOLDER
from tickflow.streaming import archive
from tickflow.streaming.handled import RANGES, joined, not_handled, ranges_of
from tickflow.streaming.scorer import score_stream

SCORER_GROUP = "risk-scorer"
WRITER_GROUP = "tick-table-writer"
REFRESH = "5 seconds"
CHECKPOINT_INTERVAL = "10 seconds"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def run_to_end(query) -> list[dict]:
    """Wait for an ``availableNow`` query to finish; raise its error; return its progress."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return [p for p in query.recentProgress]


def batch_writer(outputs):
    """A ``foreachBatch`` function that appends to several outputs, each with its own small files merged.

    ``outputs`` is a list of ``(transform, path, partition_columns)``; each
    transform maps the micro-batch to the rows of one output.  The batch is
    cached while several outputs are written.  Read them with
    :func:`tickflow.streaming.archive.read`.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        many = len(outputs) > 1
        if many:
            df.persist()
        try:
            for transform, path, parts in outputs:
                archive.append(transform(df), path, batch_id, parts)
        finally:
            if many:
                df.unpersist()

    return write


_PLACE = [T.StructField("batch_id", T.LongType()), T.StructField("hour", T.LongType()), T.StructField("slot", T.IntegerType())]


def _current(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest version of each hour, of batches before ``before`` only."""
    full = T.StructType([*schema.fields, *_PLACE])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).parquet(path)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    return rows.join(rows.groupBy("hour").agg(F.max("batch_id").alias("batch_id")), ["hour", "batch_id"])


def current_values_writer(path: str, schema: T.StructType, keys: list[str], time: str | None = None):
    """A ``foreachBatch`` function that keeps the current value of every key at ``path``.

    A refresh rewrites the hours of column ``time`` that it changes (everything,
    without ``time``).  Each hour has two slots that take turns, so readers never
    meet half a refresh, a replayed batch finds what it found before, and neither
    the files nor the time to read them grow with the number of refreshes.
    """
    hour = F.expr(f"unix_seconds({time}) div 3600") if time else F.lit(0)

    def write(df: DataFrame, batch_id: int) -> None:
        changes = df.select(*schema.fieldNames(), hour.cast("long").alias("hour")).persist()
        try:
            # The steps below start together; without this, each executor would update the aggregate's state for its own step.
            changes.count()
            old = _current(df.sparkSession, path, schema, batch_id).join(changes.select("hour").distinct(), "hour", "left_semi")
            turns = old.groupBy("hour").agg((1 - F.max("slot")).alias("slot"))
            kept = old.join(changes.select(*keys), keys, "left_anti").select(*changes.columns)
            rows = changes.union(kept).join(turns, "hour", "left").fillna(0, "slot").withColumn("batch_id", F.lit(batch_id).cast("long"))
            # An hour has at most as many keys as symbols times minutes, so one task writes it.
            (rows.repartition("hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("hour", "slot").parquet(path))
        finally:
            changes.unpersist()

    return write


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current value of every key that a live aggregate keeps at ``path``."""
    return _current(spark, path, schema).select(*schema.fieldNames())


# ---------------------------------------------------------------- frames to log


def start_frames_to_log(frames: DataFrame, out: str, checkpoint: str, prefix: str = FR.TOPIC_PREFIX,
                        available_now: bool = False):
    """Continuously route landed frames to keyed log records; rejects go to quarantine.

    Records land under ``<out>/records`` partitioned by topic, rejects under
    ``<out>/rejects``.  Each frame is parsed once.
    """
    write = batch_writer([
        (lambda d: FR.to_log_from_parsed(d, prefix), os.path.join(out, "records"), ["topic"]),
        (FR.rejects_from_parsed, os.path.join(out, "rejects"), []),
    ])
    w = FR.parsed(frames).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, CHECKPOINT_INTERVAL).start()


PUBLISHED = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("landed_at", T.TimestampType()),
])


def start_publishing(frames: DataFrame, checkpoint: str, out: str | None = None, servers: str | None = None,
                     prefix: str = FR.TOPIC_PREFIX, options: dict | None = None, available_now: bool = False):
    """Continuously publish every landed frame to its topic, refused ones to a topic of their own.

    With ``servers`` the records go to Kafka, acknowledged by all replicas, batched
    and compressed; this needs Spark's Kafka connector.  Kafka may get a record
    twice when a batch is repeated after a failure.  Without a broker they go to
    a folder per topic under ``out``, each exactly once; read that with
    :func:`published_log`.
    """
    records = FR.published(frames, prefix)
    if servers:
        w = records.select("topic", "key", "value").writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
        w = w.options(**{**KAFKA_PRODUCER_OPTIONS, **(options or {})})
    else:
        w = records.writeStream.format("parquet").option("path", out).partitionBy("topic")
    return _trigger(w.option("checkpointLocation", checkpoint), available_now, CHECKPOINT_INTERVAL).start()


def published_log(spark: SparkSession, out: str) -> DataFrame:
    """The records that :func:`start_publishing` writes to ``out``, as a stream in the log's columns.

    Files have no offsets; Spark's file log delivers each record once.
    """
    rows = spark.readStream.schema(PUBLISHED).parquet(out)
    return rows.select("key", "value", "topic", F.lit(0).alias("partition"), F.lit(None).cast("long").alias("offset"),
                       F.col("landed_at").alias("timestamp"), F.lit(0).alias("timestampType"))


# ---------------------------------------------------------------- scoring


def _indicator_rows(scored: DataFrame) -> DataFrame:
    return scored.select(*schemas.INDICATORS.fieldNames(), F.col("symbol").alias(SYMBOL_FOLDER))


def scored_columns(scored: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``row_date`` to the state function's output."""
    return scored.withColumn("event_time", F.timestamp_millis("event_time_ms")).withColumn(
        "row_date", TM.ms_to_date_string(F.col("event_time_ms"))
    )


def start_indicators(log: DataFrame, subscriptions: DataFrame, out: str, checkpoint: str,
                     delay: str = "1 second", available_now: bool = False, group: str = SCORER_GROUP,
                     **params):
    """Continuously score the group's topics and append indicators and alerts.

    Indicators land under ``<out>/indicators`` (partitioned by symbol) and
    alerts under ``<out>/alerts``.  Rows dropped as late are counted in each
    batch's ``numRowsDroppedByWatermark``.
    """
    feats = L.features(L.for_group(log, subscriptions, group), dedupe=False)
    scored = scored_columns(score_stream(feats, delay, **params))
    write = batch_writer([
        (_indicator_rows, os.path.join(out, "indicators"), [SYMBOL_FOLDER]),
        (lambda d: S.alerts(d).select("symbol", "row_date", "window_start", "alert_type", "risk_level",
                                      "description", "trade_id"), os.path.join(out, "alerts"), []),
    ])
    w = scored.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(w, available_now, CHECKPOINT_INTERVAL).start()


ALERTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("row_date", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("trade_id", T.LongType()),
])


def read_indicators(spark: SparkSession, out: str) -> DataFrame:
    return archive.read(spark, os.path.join(out, "indicators"), schemas.INDICATORS).select(
        *schemas.INDICATORS.fieldNames())


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return archive.read(spark, os.path.join(out, "alerts"), ALERTS).select(*ALERTS.fieldNames())


ALERT_COUNTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("row_date", T.StringType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("alerts", T.LongType()),
    T.StructField("max_risk_score", T.DoubleType()),
])


def read_alert_counts(spark: SparkSession, out: str) -> DataFrame:
    """Alerts per symbol, day and level that a running chunked scorer has raised so far."""
    batches = archive.read(spark, os.path.join(out, "alert_counts"), ALERT_COUNTS)
    return batches.groupBy("symbol", "row_date", "risk_level").agg(
        F.sum("alerts").alias("alerts"), F.max("max_risk_score").alias("max_risk_score"))


def dropped_as_late(progress: list[dict]) -> int:
    """Rows the stateful operator dropped behind the watermark, over all batches."""
    return sum(op.get("numRowsDroppedByWatermark", 0) for p in progress for op in p.get("stateOperators", []))


LATE_ROWS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("watermark", T.TimestampType()),
    T.StructField("lag_ms", T.LongType()),
])


_SLOT_STATE = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("max_now", T.TimestampType()),
    T.StructField("max_before", T.TimestampType()),
])


def read_late_rows(spark: SparkSession, out: str) -> DataFrame:
    rows = archive.read(spark, os.path.join(out, "late"), LATE_ROWS)
    return rows.dropDuplicates(L.RECORD_KEY).select(*LATE_ROWS.fieldNames())


# ---------------------------------------------------------------- trade table


INGEST_COUNTS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("records", T.LongType()),
])


def _slot(folder: str, batch_id: int) -> str:
    return os.path.join(folder, f"slot={batch_id % 2}")


def read_slot(spark: SparkSession, folder: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """What batch ``batch_id`` left in ``folder``; nothing when it is the one before the first.

    Batches take turns with two slots, so a replayed batch finds what it found
    before, and the number of files does not grow with the number of batches.
    """
    path = _slot(folder, batch_id)
    if batch_id < 0 or not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_slot(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Leave the state of ``batch_id`` for the next batch."""
    rows.write.mode("overwrite").parquet(_slot(folder, batch_id))


def _count_outcomes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("topic", F.coalesce("reject_reason", F.lit("accepted")).alias("outcome")).agg(
        F.count("*").alias("records"))


def _add_to_state(fresh: DataFrame, checkpoint: str, batch_id: int) -> None:
    """Add the records of a batch to the handled ranges and to the counts."""
    spark, handled, counts = fresh.sparkSession, os.path.join(checkpoint, "handled"), os.path.join(checkpoint, "counts")
    ranges = read_slot(spark, handled, RANGES, batch_id - 1).union(ranges_of(fresh.where("offset is not null")))
    write_slot(joined(ranges).coalesce(1), handled, batch_id)
    total = read_slot(spark, counts, INGEST_COUNTS, batch_id - 1).union(_count_outcomes(fresh))
    write_slot(total.groupBy("topic", "outcome").agg(F.sum("records").alias("records")).coalesce(1), counts, batch_id)


def start_trade_table(log: DataFrame, subscriptions: DataFrame | None, table: str, checkpoint: str,
                      now_ms: int | None = None, available_now: bool = False, group: str = WRITER_GROUP):
    """Continuously coerce the writer's topics and append accepted rows to the trade table.

    The table is Parquet partitioned by ``trade_date`` and then by batch, and is
    created by the first batch.  Every record is stored once, whatever its trade
    or append time and however often it was landed: the checkpoint remembers the
    handled records as ranges of offsets (:func:`read_handled_ranges`), beside
    the counts of accepted and rejected ones (:func:`read_ingest_counts`).
    Records without an offset are taken as delivered once.
    """
    src = L.for_group(log, subscriptions, group) if subscriptions is not None else log
    rows = C.outcomes(src, now_ms).drop("value")

    def write(df: DataFrame, batch_id: int) -> None:
        handled = read_slot(df.sparkSession, os.path.join(checkpoint, "handled"), RANGES, batch_id - 1)
        # One use of the batch only: Spark decodes its records again for every other.
        fresh = not_handled(df, handled, with_stretch=True).persist()
        try:
            stored = C.accepted(fresh).select(*schemas.TRADE_TABLE.fieldNames())
            (stored.hint("rebalance", "trade_date").withColumn("batch_id", F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("trade_date", "batch_id").parquet(table))
            _add_to_state(fresh, checkpoint, batch_id)
        finally:
            fresh.unpersist()

    w = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, CHECKPOINT_INTERVAL).start()


def start_ingest_counts(log: DataFrame, checkpoint: str, now_ms: int | None = None, available_now: bool = False):
    """Running accepted and rejected counts per topic and reason, without storing the trades."""
    rows = C.outcomes(log, now_ms).select(*L.RECORD_KEY, "reject_reason")

    def write(df: DataFrame, batch_id: int) -> None:
        handled = read_slot(df.sparkSession, os.path.join(checkpoint, "handled"), RANGES, batch_id - 1)
        fresh = not_handled(df.where("offset is not null"), handled, with_stretch=True).persist()
        try:
            _add_to_state(fresh, checkpoint, batch_id)
        finally:
            fresh.unpersist()

    w = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, REFRESH).start()


def _both_slots(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return read_slot(spark, folder, schema, 0).union(read_slot(spark, folder, schema, 1))


def read_ingest_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Records per topic and outcome over all batches of a writer or counter with this checkpoint."""
    # Counts only grow, so the larger one is the newer.
    counts = _both_slots(spark, os.path.join(checkpoint, "counts"), INGEST_COUNTS)
    return counts.groupBy("topic", "outcome").agg(F.max("records").alias("records"))


def read_handled_ranges(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The unbroken ranges of offsets that a writer or counter with this checkpoint has handled."""
    # The newer slot covers all that the older one does.
    ranges = joined(_both_slots(spark, os.path.join(checkpoint, "handled"), RANGES))
    return ranges.withColumn("records", F.col("last_offset") - F.col("first_offset") + 1)


# ---------------------------------------------------------------- live dashboard

MINUTE_METRICS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("trades", T.LongType()),
    T.StructField("volatility", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("buy_volume", T.DoubleType()),
    T.StructField("sell_volume", T.DoubleType()),
])

LATEST_PRICE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
])

WHALES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("notional", T.DoubleType()),
])


def start_minute_metrics(trades: DataFrame, out: str, checkpoint: str, refresh: str = REFRESH,
                         available_now: bool = False, late_limit: str | None = None):
    """Per-minute metrics per symbol, updated as rows arrive; changed buckets each refresh.

    Late rows update their bucket.  With ``late_limit`` the state of minutes
    older than the watermark is dropped (and rows behind it ignored), which
    bounds state on endless streams; without it every row counts.
    """
    src = trades.withWatermark("timestamp", late_limit) if late_limit else trades
    metrics = M.minute_market_metrics(src)
    write = current_values_writer(out, MINUTE_METRICS, ["symbol", "time"], "time")
    w = metrics.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update")
    return _trigger(w, available_now, refresh).start()


def start_latest_price(trades: DataFrame, out: str, checkpoint: str, refresh: str = REFRESH,
                       available_now: bool = False):
    """Each symbol's latest price, updated as rows arrive; a late row never replaces a newer one."""
    latest = M.flatten_newest(M.newest_by_symbol(trades))
    write = current_values_writer(out, LATEST_PRICE, ["symbol"])
    w = latest.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update")
    return _trigger(w, available_now, refresh).start()


def start_whales(trades: DataFrame, out: str, checkpoint: str, min_notional: float = 50_000.0,
                 available_now: bool = False):
    """Whale trades as they arrive, appended to Parquet with exactly-once commits."""
    whales = M.whale_trades(trades, min_notional=min_notional, ordered=False)
    w = whales.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, REFRESH).start()


def rows_per_symbol(outputs: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows of each symbol in several live outputs and their newest time, as a reader finds them now.

    ``outputs`` maps a name to a DataFrame and its time column.
    """
    return reduce(DataFrame.union, [
        rows.groupBy("symbol").agg(F.count("*").alias("rows"), F.max(time).alias("last_time"))
        .select(F.lit(name).alias("output"), "symbol", "rows", "last_time") for name, (rows, time) in outputs.items()])


# ---------------------------------------------------------------- scoring at scale

_FEATURES = ["topic", "partition", "offset", "symbol", "trade_id", "trade_time", "price", "event_time"]


def start_indicators_chunked(log: DataFrame, subscriptions: DataFrame, out: str, checkpoint: str,
                             delay_seconds: float = 1.0, available_now: bool = False, group: str = SCORER_GROUP,
                             chunk_rows: int = S.DEFAULT_CHUNK_ROWS, **params):
    """Score the group's topics per micro-batch with the chunked batch scorer.

    Same release order and values as :func:`start_indicators`, but a symbol
    holding most of a micro-batch is spread over many tasks: each batch
    scores its released rows together with every symbol's last
    ``preceding + threshold_preceding`` rows, using the range-partitioned
    chunked windows of :func:`tickflow.operators.scoring.score`.

    A row is dropped as late when its event time is at or below the largest
    event time read in earlier batches minus the delay.  Rows wait until the
    watermark of everything read so far passes them, so no later row can
    precede a released one.  (Spark's stateful operator applies the watermark
    one batch later; this job does not depend on it.)

    State lives in two table slots under ``<out>/_state`` (``batch_id`` mod 2):
    pending rows, each symbol's recent rows, and the largest event time read.
    Batch ``N`` reads slot ``N-1`` and overwrites slot ``N``, so a replayed
    batch reads the same state again.  Outputs are ``<out>/indicators``,
    ``<out>/alerts``, ``<out>/alert_counts`` and ``<out>/late``.
    """
    feats = L.features(L.for_group(log, subscriptions, group), dedupe=False).select(*_FEATURES)
    spark = log.sparkSession
    keep_rows = params.get("preceding", 100) + params.get("threshold_preceding", 50)
    delay_us = int(round(delay_seconds * 1_000_000))
    state = os.path.join(out, "_state")
    feature_schema = T.StructType([f for f in feats.schema.fields])

    def state_of(name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        return read_slot(spark, os.path.join(state, name), schema, batch_id)

    def watermark(ts):
        """Null, and so before every row, as long as nothing was read."""
        return F.timestamp_micros(F.unix_micros(F.lit(ts).cast("timestamp")) - F.lit(delay_us))

    def step(df: DataFrame, batch_id: int) -> None:
        prev = state_of("max", _SLOT_STATE, batch_id - 1).where(F.col("batch") == batch_id - 1).first()
        max_prev = prev.max_now if prev else None
        df = df.persist()
        try:
            seen = df.agg(F.max("event_time").alias("m")).first().m
            max_now = max([t for t in (max_prev, seen) if t is not None], default=None)
            late_wm = watermark(max_prev)
            late = df.where(F.col("event_time") <= late_wm)
            batch_writer([(lambda d: d.select("topic", "partition", "offset", "symbol", "event_time",
                                              late_wm.alias("watermark"),
                                              (F.unix_millis(late_wm) + F.lit(int(delay_seconds * 1000))
                                               - F.unix_millis("event_time")).alias("lag_ms")),
                           os.path.join(out, "late"), [])])(late, batch_id)
            fresh = df.where(late_wm.isNull() | (F.col("event_time") > late_wm))
            pending = state_of("pending", feature_schema, batch_id - 1)
            history = state_of("history", feature_schema, batch_id - 1)
            # Copies are equal in every column; with the symbol as a key only fixed-width columns are left to aggregate, by hash.
            pool = pending.unionByName(fresh).dropDuplicates(["symbol", *L.RECORD_KEY]).persist()
            release_wm = watermark(max_now)
            ready = pool.where(F.col("event_time") <= release_wm)
            waiting = pool.where(F.col("event_time") > release_wm)
            frame_input = history.withColumn("_hist", F.lit(True)).unionByName(ready.withColumn("_hist", F.lit(False)))
            scored = S.score(frame_input, chunk_rows=chunk_rows, dedupe=False, **params)
            scored = scored.where(~F.col("_hist")).withColumn("row_date", TM.ms_to_date_string(F.col("trade_time")))
            scored = scored.persist()
            batch_writer([
                (_indicator_rows, os.path.join(out, "indicators"), [SYMBOL_FOLDER]),
                (lambda d: S.alert_counts(S.alerts(d)), os.path.join(out, "alert_counts"), []),
                (lambda d: S.alerts(d).select("symbol", "row_date", "window_start", "alert_type", "risk_level",
                                              "description", "trade_id"), os.path.join(out, "alerts"), []),
            ])(scored, batch_id)
            scored.unpersist()
            recent = frame_input.drop("_hist")
            newest = Window.partitionBy("symbol").orderBy(
                F.col("trade_time").desc(), F.col("trade_id").desc_nulls_last(), F.col("topic").desc(),
                F.col("partition").desc(), F.col("offset").desc())
            kept = recent.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= keep_rows).drop("_r")
            write_slot(kept, os.path.join(state, "history"), batch_id)
            write_slot(waiting, os.path.join(state, "pending"), batch_id)
            write_slot(spark.createDataFrame([(batch_id, max_now, max_prev)], _SLOT_STATE).coalesce(1), os.path.join(state, "max"), batch_id)
            pool.unpersist()
        finally:
            df.unpersist()

    w = feats.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, CHECKPOINT_INTERVAL).start()
