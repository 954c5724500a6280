"""Market insights that look across neighbouring trades: price lines, silences, incidents and delays.

Steps that need a symbol's rows in order first reduce them to one row per time
bucket, so a symbol with a third of all trades never fills one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import json as J
from tickflow.functions import time as TM
from tickflow.functions.rows import keep_where
from tickflow.operators.log import RECORD_KEY, with_json
from tickflow.operators.scoring import CRITICAL


def vwap_per_minute(trades: DataFrame, start=None, end=None) -> DataFrame:
    """Volume-weighted average price per symbol and UTC minute, over trades with a price."""
    notional = F.col("price") * F.col("quantity")
    rows = trades.where(TM.in_range(F.col("timestamp"), start, end) & (F.col("price") > 0) & J.finite(notional))
    return (rows.groupBy("symbol", TM.bucket_start(F.col("timestamp"), 60).alias("time"))
            .agg(F.count("*").alias("trades"), F.sum("quantity").alias("volume"), F.sum(notional).alias("_notional"))
            .select("symbol", "time", "trades", "volume",
                    F.when(F.col("volume") != 0, F.col("_notional") / F.col("volume")).alias("vwap")))


def _rows_before(trades: DataFrame, points: DataFrame, width: int) -> DataFrame:
    """For each time ``at`` in ``points`` (microseconds): trades before it, and trades up to and including it.

    Trades are counted per time bucket; only the order inside a point's own
    bucket needs single times.
    """
    bucket = TM.floor_div(F.col("at"), width)
    times = trades.groupBy(F.unix_micros("timestamp").alias("at")).agg(F.count("*").alias("n"))
    both = (times.withColumn("asked", F.lit(False)).union(points.select("at", F.lit(0).cast("long"), F.lit(True)))
            .withColumn("bucket", bucket))
    totals = both.groupBy("bucket").agg(F.sum("n").alias("all"))
    earlier = totals.select("bucket", F.coalesce(
        F.sum("all").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("bucket").orderBy("at")
    counted = both.withColumn("upto", F.sum("n").over(inside.rangeBetween(Window.unboundedPreceding, 0))).withColumn(
        "under", F.coalesce(F.sum("n").over(inside.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return counted.where("asked").join(earlier, "bucket").select(
        "at", (F.col("earlier") + F.col("under")).alias("before"), (F.col("earlier") + F.col("upto")).alias("upto"))


def trading_gaps(trades: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Intervals of more than ``threshold_seconds`` in which a symbol had no trade.

    The table's first and last time bound every symbol, so silence before its
    first trade and after its last counts.  ``market_trades`` counts all
    symbols' trades strictly inside the gap: 0 means that the whole feed was silent.
    """
    width = threshold_seconds * 1_000_000
    at = F.unix_micros("timestamp")
    # Two times in one bucket of the threshold's width are never further apart than it.
    spans = trades.groupBy("symbol", TM.floor_div(at, width).alias("bucket")).agg(F.min(at).alias("low"), F.max(at).alias("high"))
    whole = spans.agg(F.min("low").alias("first"), F.max("high").alias("last"))
    ends = spans.select("symbol").distinct().join(F.broadcast(whole))
    spans = (spans.select("symbol", "low", "high").union(ends.select("symbol", "first", "first"))
             .union(ends.select("symbol", "last", "last")))
    order = Window.partitionBy("symbol").orderBy("low", "high")
    gaps = (spans.withColumn("since", F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1)))
            .where(F.col("low") - F.col("since") > width).select("symbol", "since", F.col("low").alias("until")))
    points = gaps.select(F.col("since").alias("at")).union(gaps.select("until")).distinct()
    ranks = _rows_before(trades, points, width)
    return (gaps.join(ranks.select(F.col("at").alias("since"), "upto"), "since")
            .join(ranks.select(F.col("at").alias("until"), "before"), "until")
            .select("symbol", F.timestamp_micros("since").alias("gap_start"), F.timestamp_micros("until").alias("gap_end"),
                    ((F.col("until") - F.col("since")) / 1e6).alias("seconds"), (F.col("before") - F.col("upto")).alias("market_trades")))


def alert_incidents(alerts: DataFrame, quiet_seconds: int = 60) -> DataFrame:
    """Critical alerts of a symbol, merged while each follows the one before within ``quiet_seconds``."""
    quiet = quiet_seconds * 1000
    spans = (alerts.where(F.col("risk_level") == CRITICAL).groupBy("symbol", TM.floor_div(F.col("trade_time"), quiet).alias("bucket"))
             .agg(F.min("trade_time").alias("low"), F.max("trade_time").alias("high"), F.count("*").alias("n"),
                  F.max("risk_score").alias("risk")))
    order = Window.partitionBy("symbol").orderBy("bucket")
    starts = F.coalesce((F.col("low") - F.lag("high").over(order) > quiet).cast("int"), F.lit(1))
    return (spans.withColumn("_new", starts).withColumn("_incident", F.sum("_new").over(order))
            .groupBy("symbol", "_incident")
            .agg(F.min("low").alias("first_trade_time"), F.max("high").alias("last_trade_time"), F.sum("n").alias("alerts"),
                 F.max("risk").alias("max_risk_score"))
            .drop("_incident"))


def delivery_delay(log: DataFrame, limit_ms: int = 1000) -> DataFrame:
    """Delay between a trade's execution and its append to the log, per topic and hour of the append."""
    parsed = with_json(log.select(*RECORD_KEY, "timestamp", "value"), ["trade_time"])
    typed = parsed.select(*RECORD_KEY, "timestamp", J.is_object_kind(F.col("_kind")).alias("_object"), J.long_of("trade_time").alias("trade_time"))
    rows = keep_where(typed, F.col("_object") & (F.col("trade_time") > 0)).distinct()
    delay = F.unix_millis("timestamp") - F.col("trade_time")
    return (rows.select("topic", TM.bucket_start(F.col("timestamp"), 3600).alias("hour"), delay.alias("delay"))
            .groupBy("topic", "hour")
            .agg(F.count("*").alias("records"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").cast("long").alias("p50_ms"),
                 F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY delay)").cast("long").alias("p99_ms"),
                 F.max("delay").alias("max_ms"), F.count(F.when(F.col("delay") > limit_ms, 1)).alias("slow")))


#: Trade ids that one task puts in order.
ID_STRETCH = 1_000_000


def lost_trades(log: DataFrame) -> DataFrame:
    """Runs of trade ids that are absent between two present ones of their symbol.

    An exchange numbers each symbol's trades one by one, so such a trade never
    reached the log.  ``time_before`` and ``time_after`` are the trade times
    around the run, to fetch it again.  Ids are put in order within stretches of
    ``ID_STRETCH``; across stretches only their ends are left to compare.
    """
    parsed = with_json(log.select("value"), ["symbol", "trade_id", "trade_time"])
    typed = parsed.select(J.is_object_kind(F.col("_kind")).alias("_object"), F.upper(J.string_of("symbol")).alias("symbol"),
                          J.long_of("trade_id").alias("id"), J.long_of("trade_time").alias("time"))
    rows = keep_where(typed, F.col("_object") & F.col("symbol").isNotNull() & F.col("id").isNotNull())
    present = (rows.groupBy("symbol", "id").agg(F.min("time").alias("time"))
               .withColumn("stretch", F.expr(f"id div {ID_STRETCH}")).withColumn("here", F.struct("id", "time")))

    def gaps(ordered: DataFrame, before: str, after: str) -> DataFrame:
        return ordered.where(F.col(f"{after}.id") - 1 > F.col(f"{before}.id")).select(
            "symbol", (F.col(f"{before}.id") + 1).alias("first_trade_id"), (F.col(f"{after}.id") - 1).alias("last_trade_id"),
            F.try_subtract(F.col(f"{after}.id") - 1, F.col(f"{before}.id")).alias("lost"),
            F.col(f"{before}.time").alias("time_before"), F.col(f"{after}.time").alias("time_after"))

    inside = present.withColumn("before", F.lag("here").over(Window.partitionBy("symbol", "stretch").orderBy("id")))
    ends = present.groupBy("symbol", "stretch").agg(F.min("here").alias("low"), F.max("here").alias("high"))
    across = ends.withColumn("before", F.lag("high").over(Window.partitionBy("symbol").orderBy("low")))
    return gaps(inside, "before", "here").union(gaps(across, "before", "low"))
