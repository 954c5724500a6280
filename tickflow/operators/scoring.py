"""Rolling z-score anomaly scoring per symbol.

For each trade, in per-symbol order ``(trade_time, trade_id nulls first,
topic, partition, offset)``:

* ``adapted_mean`` / ``adapted_std`` — mean and sample deviation of price over
  the trade and up to ``preceding`` (100) trades before it;
* ``z_score = (price - adapted_mean) / adapted_std`` — null when the deviation
  is null or exactly zero;
* ``risk_score = risk_scale (20) * |z|``, uncapped;
* ``dynamic_threshold = multiplier (3) * mean(|z|)`` over the trade and up to
  ``threshold_preceding`` (50) trades before it; null z values take a slot but
  are skipped in the mean.

There is no warm-up: partial frames are scored.  Note that the alert rule
compares ``20·|z|`` with ``3·mean|z|``, two different scales, so most trades
alert with the defaults; a multiplier of 60 reads as "three times the usual z".

**Scale.**  A plain ``Window.partitionBy("symbol")`` sends all rows of a symbol
to one task, and one hot symbol, minute or group of copies can hold a third
of all trades.  The scorer therefore removes copies map-side, range-partitions
the rows on the full scoring order (so no symbol or minute stays in one task),
numbers each symbol's rows exactly from their sorted positions and a small
table of per-partition counts, cuts them into chunks of ``chunk_rows`` rows,
copies the last ``preceding + threshold_preceding`` rows of each chunk into
the next one, and windows by ``(symbol, chunk)``.  Every kept row sees exactly
the rows it would see in the plain window, in the same order, so the results
are bit-identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import time as TM


def scoring_order() -> list[Column]:
    """Per-symbol scoring order: trade time, trade id (nulls first), then log position."""
    return [F.col("trade_time"), F.col("trade_id").asc_nulls_first(), F.col("topic"), F.col("partition"),
            F.col("offset")]


DEDUP_KEY = ["topic", "partition", "offset"]

CRITICAL = "CRITICAL: Market Outlier"
WARNING = "WARNING: Unusual Volatility"
NORMAL = "NORMAL"
ALERT_TYPE = "EXPERT_ONLINE_ML_ANOMALY"

#: Rows of one symbol that one task scores: a few seconds of work, of which the rows copied between chunks are 0.15%.
DEFAULT_CHUNK_ROWS = 100_000


def _frames(df: DataFrame, partition_cols: list[str], order: list[Column], preceding: int,
            threshold_preceding: int, risk_scale: float, multiplier: float, mark: str | None = None) -> DataFrame:
    """Apply the two stacked row frames over one partitioning and order (one sort)."""
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    stats = w.rowsBetween(-preceding, Window.currentRow)
    thr = w.rowsBetween(-threshold_preceding, Window.currentRow)
    out = (
        df.withColumn("adapted_mean", F.avg("price").over(stats))
        .withColumn("adapted_std", F.stddev_samp("price").over(stats))
        .withColumn("z_score", (F.col("price") - F.col("adapted_mean")) / F.nullif(F.col("adapted_std"), F.lit(0.0)))
        .withColumn("risk_score", F.abs(F.col("z_score")) * F.lit(float(risk_scale)))
        .withColumn("mean_abs_z", F.avg(F.abs(F.col("z_score"))).over(thr))
        .withColumn("dynamic_threshold", F.col("mean_abs_z") * F.lit(float(multiplier)))
    )
    if mark:
        out = out.withColumn("depends", F.max(mark).over(w.rowsBetween(-preceding - threshold_preceding, Window.currentRow)))
    return out


def score(features: DataFrame, preceding: int = 100, threshold_preceding: int = 50, risk_scale: float = 20.0,
          multiplier: float = 3.0, chunk_rows: int | None = DEFAULT_CHUNK_ROWS,
          dedupe: bool = True, mark: str | None = None) -> DataFrame:
    """Score trade features; adds the rolling statistics, z, risk and threshold columns.

    ``features`` needs ``symbol, trade_id, trade_time, price, topic, partition,
    offset``.  With ``dedupe`` the landed copies of a record are removed on
    the same shuffle that numbers the rows.  ``chunk_rows=None`` uses the
    plain per-symbol window (one task per symbol).  With ``mark``, the name of a
    boolean column, ``depends`` tells whether it holds for the row or any earlier
    one that its scores depend on.

    The chunked path writes the range-partitioned rows once to the session's
    checkpoint folder and reads them back: the positions and partition totals
    must come from one and the same partitioning, the totals and the window
    then share one decode of the input, and a lost executor recomputes from
    that table rather than from the raw log.  This runs a job when the
    function is called.
    """
    if chunk_rows is None:
        base = features.dropDuplicates(DEDUP_KEY) if dedupe else features
        return _frames(base, ["symbol"], scoring_order(), preceding, threshold_preceding, risk_scale, multiplier, mark)

    halo = preceding + threshold_preceding
    if chunk_rows < halo:
        raise ValueError(f"chunk_rows must be at least {halo}")
    spark = features.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))

    derived = [c for c in ("event_time", "row_date") if c in features.columns]
    f = features.drop(*derived)
    if dedupe:
        # Keying on the symbol too keeps every other column fixed-width, so the
        # copies collapse in a map-side hash aggregate before any shuffle.
        f = f.dropDuplicates(["symbol", *DEDUP_KEY])

    # Range partitioning on the full scoring order splits any hot symbol or
    # time bucket over many tasks; within a partition, rows are numbered in
    # sorted order by their position.
    order = [F.col("symbol")] + scoring_order()
    ranged = f.repartitionByRange(width, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    from tickflow.session import saved

    ranged = saved(ranged)

    # Per (symbol, partition): first position and row count; a running total
    # over partitions gives each symbol's rows their global numbers.
    spans = ranged.groupBy("symbol", "_pid").agg(F.min("_pos").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("symbol").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("symbol", "_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))

    rn = ranged.join(spans, ["symbol", "_pid"]).withColumn("_rn", F.col("_base") + F.col("_pos") - F.col("_first") + 1)
    pos = F.col("_rn") - 1
    chunk = TM.floor_div(pos, chunk_rows)
    in_tail = F.pmod(pos, F.lit(chunk_rows)) >= F.lit(chunk_rows - halo)
    copies = rn.withColumn("_home", chunk).withColumn(
        "_chunk", F.explode(F.when(in_tail, F.array(chunk, chunk + 1)).otherwise(F.array(chunk)))
    )
    # Row frames cost ~150 aggregate updates per row, so this shuffle keeps the
    # session's configured parallelism instead of being merged by byte size.
    copies = copies.repartition(width, "symbol", "_chunk")
    scored = _frames(copies, ["symbol", "_chunk"], [F.col("_rn")], preceding, threshold_preceding,
                     risk_scale, multiplier, mark)
    kept = scored.where(F.col("_chunk") == F.col("_home")).drop(
        "_pid", "_pos", "_first", "_base", "_rn", "_home", "_chunk")
    if "event_time" in derived:
        kept = kept.withColumn("event_time", TM.ms_to_second(F.col("trade_time")))
    if "row_date" in derived:
        kept = kept.withColumn("row_date", TM.ms_to_date_string(F.col("trade_time")))
    return kept


def classify(scored: DataFrame, critical: float = 100.0) -> DataFrame:
    """Three-level risk label: critical above ``critical``, warning above the threshold, else normal."""
    level = (
        F.when(F.col("risk_score") > F.lit(float(critical)), F.lit(CRITICAL))
        .when(F.col("risk_score") > F.col("dynamic_threshold"), F.lit(WARNING))
        .otherwise(F.lit(NORMAL))
    )
    return scored.withColumn("risk_level", level)


def alerts(scored: DataFrame, critical: float = 100.0) -> DataFrame:
    """Rows whose risk exceeds the dynamic threshold, as alert records.

    ``window_start`` is the trade's whole-second event time; the description
    reads ``Risk=<risk>, Z=<z>``.
    """
    fired = scored.where(F.col("risk_score") > F.col("dynamic_threshold"))
    return fired.select(
        "*",
        F.col("event_time").alias("window_start"),
        F.lit(ALERT_TYPE).alias("alert_type"),
        F.when(F.col("risk_score") > F.lit(float(critical)), F.lit(CRITICAL)).otherwise(F.lit(WARNING)).alias("risk_level"),
        F.concat(
            F.lit("Risk="), F.col("risk_score").cast("string"), F.lit(", Z="), F.col("z_score").cast("string")
        ).alias("description"),
    )


def alert_counts(alert_rows: DataFrame) -> DataFrame:
    """Alerts per symbol, day and level, with the largest risk score."""
    return alert_rows.groupBy("symbol", "row_date", "risk_level").agg(
        F.count("*").alias("alerts"), F.max("risk_score").alias("max_risk_score")
    )


def alert_rate_by_multiplier(scored: DataFrame, multipliers=(3.0, 60.0)) -> DataFrame:
    """Alert counts and rates per symbol for several threshold multipliers.

    All multipliers are evaluated in one aggregation pass, then unpivoted.
    """
    ms = [float(m) for m in multipliers]
    aggs = [F.count("*").alias("scored")]
    for i, m in enumerate(ms):
        fired = F.col("risk_score") > F.col("mean_abs_z") * F.lit(m)
        aggs.append(F.count(F.when(fired, F.lit(1))).alias(f"_a{i}"))
    wide = scored.groupBy("symbol").agg(*aggs)
    pairs = ", ".join(f"cast({m!r} as double), _a{i}" for i, m in enumerate(ms))
    long = wide.selectExpr("symbol", "scored", f"stack({len(ms)}, {pairs}) as (multiplier, alerts)")
    return long.select(
        "symbol", "multiplier", "scored", F.col("alerts").cast("long").alias("alerts"),
        (F.col("alerts") / F.col("scored")).alias("alert_rate"),
    )
