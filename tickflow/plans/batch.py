"""Batch queries over a folder of tables, one function per query.

Each function takes a session and the folder that holds the tables
(``trade_log``, ``trades``, ``exchange_frames``, ``topics``,
``subscriptions``, ``band_steps``) and returns a DataFrame.  Parameters
default to the dashboard's and scoring job's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import coerce as C
from tickflow.operators import frames as FR
from tickflow.operators import insights as I
from tickflow.operators import lateness as LT
from tickflow.operators import log as L
from tickflow.operators import market as M
from tickflow.operators import outcomes as O
from tickflow.operators import scoring as S
from tickflow.operators.correlation import return_correlations as return_pairs
from tickflow.functions import time as TM
from tickflow.sources import tables as src

SCORER_GROUP = "risk-scorer"
WRITER_GROUP = "tick-table-writer"

SCORE_KEY = ["topic", "partition", "offset", "symbol", "trade_id", "trade_time", "price"]

# The feature columns the scorer reads; the rest of the record is never decoded for scoring.
SCORE_INPUT = [*SCORE_KEY, "event_time", "row_date"]


# ------------------------------------------------------------------ frames


def frame_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return FR.envelopes(src.exchange_frames(spark, root))


def frame_rejects(spark: SparkSession, root: str) -> DataFrame:
    return FR.rejects(src.exchange_frames(spark, root))


def frame_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    return FR.reject_counts(src.exchange_frames(spark, root))


def frame_field_history(spark: SparkSession, root: str) -> DataFrame:
    """When each payload field appeared, vanished or changed its type."""
    return FR.field_history(src.exchange_frames(spark, root))


def normalized_trades(spark: SparkSession, root: str) -> DataFrame:
    return FR.normalize(src.exchange_frames(spark, root))


def routed_topic_counts(spark: SparkSession, root: str) -> DataFrame:
    return FR.routed_topic_counts(src.exchange_frames(spark, root))


def duplicate_frames(spark: SparkSession, root: str) -> DataFrame:
    return FR.duplicate_frames(src.exchange_frames(spark, root))


# ------------------------------------------------------------------ log


def log_decode(spark: SparkSession, root: str) -> DataFrame:
    return L.decode(src.trade_log(spark, root))


def subscribed_records(spark: SparkSession, root: str) -> DataFrame:
    return L.subscribed_records(src.trade_log(spark, root), src.subscriptions(spark, root))


def unread_topics(spark: SparkSession, root: str) -> DataFrame:
    return L.unread_topics(src.trade_log(spark, root), src.subscriptions(spark, root))


def topic_message_counts(spark: SparkSession, root: str) -> DataFrame:
    return L.topic_message_counts(src.trade_log(spark, root), src.topics(spark, root))


def topic_head(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return L.topic_head(src.trade_log(spark, root), n)


def coerced_trades(spark: SparkSession, root: str, now_ms: int | None = None) -> DataFrame:
    return C.coerced_trades(src.trade_log(spark, root), now_ms)


def coerce_rejects(spark: SparkSession, root: str, now_ms: int | None = None) -> DataFrame:
    return C.coerce_rejects(src.trade_log(spark, root), now_ms)


def ingest_counts(spark: SparkSession, root: str, now_ms: int | None = None) -> DataFrame:
    return C.ingest_counts(src.trade_log(spark, root), now_ms)


def dedup_log_trades(spark: SparkSession, root: str, now_ms: int | None = None) -> DataFrame:
    return C.dedup_log_trades(src.trade_log(spark, root), now_ms)


def log_table_reconciliation(spark: SparkSession, root: str, now_ms: int | None = None) -> DataFrame:
    """Per symbol and day, trades the writer would store from the log against the stored table."""
    log = L.for_group(src.trade_log(spark, root), src.subscriptions(spark, root), WRITER_GROUP)
    from_log = C.coerced_trades(log, now_ms).groupBy("symbol", "trade_date").agg(F.count("*").alias("log_rows"))
    table = src.trades(spark, root)
    from_table = table.groupBy("symbol", TM.ts_date_string(F.col("timestamp")).alias("trade_date")).agg(
        F.count("*").alias("table_rows")
    )
    j = from_log.join(from_table, ["symbol", "trade_date"], "full_outer")
    lr, tr = F.coalesce("log_rows", F.lit(0)), F.coalesce("table_rows", F.lit(0))
    return j.select("symbol", "trade_date", lr.alias("log_rows"), tr.alias("table_rows"), (lr - tr).alias("difference"))


def approx_distinct_orders(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyer and seller order ids per symbol and trade day."""
    d = L.decode(src.trade_log(spark, root)).where(F.col("trade_time").isNotNull() & F.col("symbol").isNotNull())
    d = d.withColumn("symbol", F.upper("symbol")).withColumn("trade_date", TM.ms_to_date_string(F.col("trade_time")))
    return d.groupBy("symbol", "trade_date").agg(
        F.count("*").alias("records"),
        F.approx_count_distinct("buyer_id", rsd).alias("buyers"),
        F.approx_count_distinct("seller_id", rsd).alias("sellers"),
    )


# ------------------------------------------------------------------ scoring


def trade_features(spark: SparkSession, root: str) -> DataFrame:
    f = L.features(src.trade_log(spark, root))
    return f.select("topic", "partition", "offset", "symbol", "trade_id", "trade_time", "price", "quantity",
                    "is_buyer_maker", "event_time", "row_date")


def scored(spark: SparkSession, root: str, group: str | None = None, chunk_rows: int | None = S.DEFAULT_CHUNK_ROWS,
           **params) -> DataFrame:
    """All scoring columns for every decoded trade (of ``group``'s topics when given)."""
    log = src.trade_log(spark, root)
    if group is not None:
        log = L.for_group(log, src.subscriptions(spark, root), group)
    return S.score(L.features(log, dedupe=False).select(*SCORE_INPUT), chunk_rows=chunk_rows, **params)


def rolling_price_stats(spark: SparkSession, root: str) -> DataFrame:
    return scored(spark, root).select(*SCORE_KEY, "adapted_mean", "adapted_std")


def z_scores(spark: SparkSession, root: str) -> DataFrame:
    return scored(spark, root).select(*SCORE_KEY, "adapted_mean", "adapted_std", "z_score")


def risk_indicators(spark: SparkSession, root: str) -> DataFrame:
    return scored(spark, root).select(*SCORE_KEY, "z_score", "risk_score", "dynamic_threshold", "event_time", "row_date")


def risk_levels(spark: SparkSession, root: str) -> DataFrame:
    return S.classify(scored(spark, root)).select(
        *SCORE_KEY, "risk_score", "dynamic_threshold", "event_time", "risk_level"
    )


def anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    return S.alerts(scored(spark, root)).select(
        "topic", "partition", "offset", "symbol", "trade_id", "row_date", "window_start", "alert_type",
        "risk_level", "description",
    )


def alert_counts(spark: SparkSession, root: str) -> DataFrame:
    return S.alert_counts(S.alerts(scored(spark, root)))


def alert_rate_by_multiplier(spark: SparkSession, root: str, multipliers=(3.0, 60.0)) -> DataFrame:
    return S.alert_rate_by_multiplier(scored(spark, root), multipliers)


def approx_risk_quantiles(spark: SparkSession, root: str) -> DataFrame:
    s = scored(spark, root).where(F.col("risk_score").isNotNull())
    return M.approx_quantiles(s, ["symbol"], F.col("risk_score"), "scored")


def late_trade_rows(spark: SparkSession, root: str, delay_seconds: float = 1.0) -> DataFrame:
    f = L.features(src.trade_log(spark, root), with_log_time=True)
    return LT.late_rows(f, delay_seconds)


# ------------------------------------------------------------------ dashboard


def price_series(spark: SparkSession, root: str, start=None, end=None, symbols=None) -> DataFrame:
    return M.price_series(src.trades(spark, root), start, end, symbols)


def quantity_series(spark: SparkSession, root: str, start=None, end=None, symbols=None) -> DataFrame:
    return M.quantity_series(src.trades(spark, root), start, end, symbols)


def latest_price(spark: SparkSession, root: str) -> DataFrame:
    return M.latest_price(src.trades(spark, root))


def latest_trades(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return M.latest_trades(src.trades(spark, root), n)


def trades_per_minute(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return M.trades_per_minute(src.trades(spark, root), start, end)


def trades_in_range(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return M.trades_in_range(src.trades(spark, root), start, end)


def volatility_per_minute(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return M.volatility_per_minute(src.trades(spark, root), start, end)


def volatility_bands(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return M.volatility_bands(src.trades(spark, root), src.band_steps(spark, root), start, end)


def last_price_bands(spark: SparkSession, root: str) -> DataFrame:
    return M.last_price_bands(src.trades(spark, root), src.band_steps(spark, root))


def volatility_band_minutes(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return M.volatility_band_minutes(src.trades(spark, root), src.band_steps(spark, root), start, end)


def buy_sell_pressure(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return M.buy_sell_pressure(src.trades(spark, root), start, end)


def minute_market_metrics(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return M.minute_market_metrics(src.trades(spark, root), start, end)


def volume_5m(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return M.volume_5m(src.trades(spark, root), start, end)


def volume_1h(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return M.volume_1h(src.trades(spark, root), start, end)


def volume_5m_vs_hourly(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return M.volume_5m_vs_hourly(src.trades(spark, root), start, end)


def trades_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    return M.trades_per_symbol(src.trades(spark, root))


def whale_trades(spark: SparkSession, root: str, start=None, end=None, min_notional: float = 50_000.0) -> DataFrame:
    return M.whale_trades(src.trades(spark, root), start, end, min_notional)


def whale_counts(spark: SparkSession, root: str, start=None, end=None, min_notional: float = 50_000.0) -> DataFrame:
    return M.whale_counts(src.trades(spark, root), start, end, min_notional)


def series_summary(spark: SparkSession, root: str, start=None, end=None, symbols=None) -> DataFrame:
    return M.series_summary(src.trades(spark, root), start, end, symbols)


def price_summary_by_day(spark: SparkSession, root: str) -> DataFrame:
    return M.price_summary_by_day(src.trades(spark, root))


def pressure_imbalance(spark: SparkSession, root: str) -> DataFrame:
    return M.pressure_imbalance(src.trades(spark, root))


def top_symbols_by_notional(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return M.top_symbols_by_notional(src.trades(spark, root), k)


def trade_table_partitions(spark: SparkSession, root: str) -> DataFrame:
    return M.trade_table_partitions(src.trades(spark, root))


def table_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return M.table_duplicates(src.trades(spark, root))


def line_protocol_lines(spark: SparkSession, root: str) -> DataFrame:
    return M.line_protocol_lines(src.trades(spark, root))


def approx_notional_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_notional_quantiles(src.trades(spark, root))


def approx_volatility_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_volatility_quantiles(src.trades(spark, root))


# ------------------------------------------------------------------ insights


def vwap_per_minute(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return I.vwap_per_minute(src.trades(spark, root), start, end)


def trading_gaps(spark: SparkSession, root: str, threshold_seconds: int = 300) -> DataFrame:
    return I.trading_gaps(src.trades(spark, root), threshold_seconds)


def alert_incidents(spark: SparkSession, root: str, quiet_seconds: int = 60) -> DataFrame:
    return I.alert_incidents(S.alerts(scored(spark, root)), quiet_seconds)


def delivery_delay(spark: SparkSession, root: str, limit_ms: int = 1000) -> DataFrame:
    return I.delivery_delay(src.trade_log(spark, root), limit_ms)


def lost_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades that never reached the log, as runs of missing ids to fetch again."""
    return I.lost_trades(src.trade_log(spark, root))


def alert_outcomes(spark: SparkSession, root: str, horizon_seconds: float = 300) -> DataFrame:
    """How far prices moved after trades of each risk level, to judge whether alerts mean anything."""
    return O.alert_outcomes(risk_levels(spark, root), horizon_seconds)


def return_correlations(spark: SparkSession, root: str, seconds: int = 300) -> DataFrame:
    """How closely each pair of symbols moves together."""
    return return_pairs(src.trades(spark, root), seconds)
