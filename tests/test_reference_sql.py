"""Each batch query against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import re

import pytest

from tests.compare import assert_same, duck, spark_rows
from tickflow.plans import batch as B
from tickflow.plans import reference_sql as R

CASES = {
    "trade_features": (B.trade_features, R.TRADE_FEATURES_SQL),
    "rolling_price_stats": (B.rolling_price_stats, R.ROLLING_PRICE_STATS_SQL),
    "z_scores": (B.z_scores, R.Z_SCORES_SQL),
    "risk_indicators": (B.risk_indicators, R.RISK_INDICATORS_SQL),
    "risk_levels": (B.risk_levels, R.RISK_LEVELS_SQL),
    "alert_counts": (B.alert_counts, R.ALERT_COUNTS_SQL),
    "alert_rate_by_multiplier": (B.alert_rate_by_multiplier, R.ALERT_RATE_BY_MULTIPLIER_SQL),
    "late_trade_rows": (B.late_trade_rows, R.LATE_TRADE_ROWS_SQL),
    "coerced_trades": (lambda s, r: B.coerced_trades(s, r, R.REFERENCE_NOW_MS), R.COERCED_TRADES_SQL),
    "coerce_rejects": (lambda s, r: B.coerce_rejects(s, r, R.REFERENCE_NOW_MS), R.COERCE_REJECTS_SQL),
    "ingest_counts": (lambda s, r: B.ingest_counts(s, r, R.REFERENCE_NOW_MS), R.INGEST_COUNTS_SQL),
    "dedup_log_trades": (lambda s, r: B.dedup_log_trades(s, r, R.REFERENCE_NOW_MS), R.DEDUP_LOG_TRADES_SQL),
    "log_table_reconciliation": (lambda s, r: B.log_table_reconciliation(s, r, R.REFERENCE_NOW_MS),
                                 R.LOG_TABLE_RECONCILIATION_SQL),
    "topic_message_counts": (B.topic_message_counts, R.TOPIC_MESSAGE_COUNTS_SQL),
    "unread_topics": (B.unread_topics, R.UNREAD_TOPICS_SQL),
    "subscribed_records": (B.subscribed_records, R.SUBSCRIBED_RECORDS_SQL),
    "topic_head": (B.topic_head, R.TOPIC_HEAD_SQL),
    "trades_per_symbol": (B.trades_per_symbol, R.TRADES_PER_SYMBOL_SQL),
    "trades_per_minute": (B.trades_per_minute, R.TRADES_PER_MINUTE_SQL),
    "trades_in_range": (B.trades_in_range, R.TRADES_IN_RANGE_SQL),
    "volatility_per_minute": (B.volatility_per_minute, R.VOLATILITY_PER_MINUTE_SQL),
    "minute_market_metrics": (B.minute_market_metrics, R.MINUTE_MARKET_METRICS_SQL),
    "buy_sell_pressure": (B.buy_sell_pressure, R.BUY_SELL_PRESSURE_SQL),
    "volume_5m": (B.volume_5m, R.VOLUME_5M_SQL),
    "volume_1h": (B.volume_1h, R.VOLUME_1H_SQL),
    "volume_5m_vs_hourly": (B.volume_5m_vs_hourly, R.VOLUME_5M_VS_HOURLY_SQL),
    "whale_counts": (B.whale_counts, R.WHALE_COUNTS_SQL),
    "latest_price": (B.latest_price, R.LATEST_PRICE_SQL),
    "trade_table_partitions": (B.trade_table_partitions, R.TRADE_TABLE_PARTITIONS_SQL),
    "table_duplicates": (B.table_duplicates, R.TABLE_DUPLICATES_SQL),
    "price_summary_by_day": (B.price_summary_by_day, R.PRICE_SUMMARY_BY_DAY_SQL),
    "pressure_imbalance": (B.pressure_imbalance, R.PRESSURE_IMBALANCE_SQL),
    "top_symbols_by_notional": (B.top_symbols_by_notional, R.TOP_SYMBOLS_BY_NOTIONAL_SQL),
    "series_summary": (B.series_summary, R.SERIES_SUMMARY_SQL),
    "volatility_bands": (B.volatility_bands, R.VOLATILITY_BANDS_SQL),
    "volatility_band_minutes": (B.volatility_band_minutes, R.VOLATILITY_BAND_MINUTES_SQL),
    "last_price_bands": (B.last_price_bands, R.LAST_PRICE_BANDS_SQL),
    "duplicate_frames": (B.duplicate_frames, R.DUPLICATE_FRAMES_SQL),
}

ORDERED = {
    "whale_trades": (B.whale_trades, R.WHALE_TRADES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert_same(spark_rows(query(spark, sf001)), duck(sf001, sql), rel=1e-7)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_matches_reference_sql(spark, sf001, name):
    query, sql = ORDERED[name]
    assert_same(spark_rows(query(spark, sf001)), duck(sf001, sql), ordered=True)


def _description_numbers(rows, col):
    out = []
    for r in rows:
        d = dict(r)
        m = re.fullmatch(r"Risk=(\S+), Z=(\S+)", d.pop(col))
        out.append(tuple(d.values()) + (float(m.group(1)), float(m.group(2))))
    return out


def test_anomaly_alerts_match_reference_sql(spark, sf001):
    df = B.anomaly_alerts(spark, sf001)
    cols, want = duck(sf001, R.ANOMALY_ALERTS_SQL)
    got = [r.asDict() for r in df.collect()]
    want = [dict(zip(cols, r)) for r in want]
    keep = [c for c in cols if c != "description"] + ["risk", "z"]
    assert_same((keep, _description_numbers(got, "description")),
                (keep, _description_numbers(want, "description")), rel=1e-7)


def test_price_series_is_ordered(spark, sf001):
    df = B.price_series(spark, sf001)
    rows = df.collect()
    keys = [(r.symbol, r.time, -1 if r.trade_id is None else r.trade_id) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == spark.read.parquet(f"{sf001}/trades.parquet").count()
