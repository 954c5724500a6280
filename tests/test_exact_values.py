"""Exact reading of made-up JSON records, odd times and symbols, and rows of plain series."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tickflow.operators import coerce as C
from tickflow.operators import frames as FR
from tickflow.operators import insights as I
from tickflow.operators import log as L
from tickflow.operators import market as M
from tickflow.sources import sinks


def _log(spark, values):
    rows = [("t", 0, i, bytearray(v.encode())) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, value binary").withColumn(
        "timestamp", F.timestamp_seconds(F.lit(1_700_000_000)))


def _frames(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string").withColumn("landed_at", F.timestamp_seconds(F.lit(0)))


GOOD = '{"stream":"a@trade","data":{"s":"AUSDT","p":"1.50","q":"2","T":1700000000000}}'


@pytest.mark.parametrize("text, reason", [
    (GOOD, None), (GOOD + " ", None), (GOOD + "garbage", "malformed_json"), (GOOD + GOOD, "malformed_json"), (GOOD + "]", "malformed_json"),
    (GOOD + ',"~end~"', "malformed_json"), ("", "malformed_json"), ("null", "not_envelope"), (GOOD[:-2] + ',"p":"1.50"}}', None)])
def test_only_one_whole_json_value_is_valid(spark, text, reason):
    assert [r.reject_reason for r in FR.parsed(_frames(spark, [text])).select("reject_reason").collect()] == [reason]


def test_number_text_comes_from_its_own_key(spark):
    values = ['{"note":"\\"price\\": 8","meta":{"price":9},"price":2.50,"quantity":1e2}', '{"price":"x","price":3.10}']
    got = {r.offset: r for r in L.decode(_log(spark, values)).collect()}
    assert (got[0].price, got[0].quantity, got[1].price) == ("2.50", "1e2", "3.10")
    frame = '{"stream":"a","q":5,"data":{"s":"A","p":7.0,"q":7,"T":1}}'
    row = FR.normalize(_frames(spark, [frame])).first()
    assert (row.price, row.quantity) == ("7.0", "7")


def test_log_values_keep_very_large_numbers(spark):
    big = "123456789012345678901234567890123456789012345"
    frame = '{"stream":"a","data":{"s":"A","p":1e400,"q":' + big + ',"T":1}}'
    value = bytes(FR.to_log(_frames(spark, [frame])).first().value).decode()
    assert '"price":1e400' in value and f'"quantity":{big}' in value


def test_one_impossible_time_rejects_one_record(spark):
    record = lambda t: json.dumps({"symbol": "A", "price": "1", "quantity": "1", "trade_time": t, "is_buyer_maker": True})
    log = _log(spark, [record(1_700_000_000_000), record(1_700_000_000_000_000_000), record(-(2**63)), record(5)])
    assert sorted(r.offset for r in L.features(log).collect()) == [0, 3]
    assert {r.offset: r.reject_reason for r in C.coerce_rejects(log, 0).collect()} == {1: "bad_number", 2: "bad_number"}
    assert C.coerced_trades(log, 0).count() == 2


def test_archive_tells_empty_symbols_from_missing_ones(spark, tmp_path):
    schema = "symbol string, trade_id long, trade_time long, price double, z_score double, risk_score double, dynamic_threshold double, event_time timestamp"
    df = spark.createDataFrame([("", 1, 1, 1.0, None, None, None, None), (None, 2, 1, 1.0, None, None, None, None), ("A", 3, 1, 1.0, None, None, None, None)], schema)
    sinks.write_indicators(df, str(tmp_path / "x"))
    back = sinks.read_back(spark, str(tmp_path / "x"), df.schema)
    assert {r.trade_id: r.symbol for r in back.collect()} == {1: "", 2: None, 3: "A"}


def _trades(spark, rows):
    df = spark.createDataFrame(rows, "symbol string, ms long, price double, quantity double, trade_id long")
    return df.select("symbol", "price", "quantity", F.lit(1).alias("is_buyer_maker"), F.timestamp_millis("ms").alias("timestamp"), "trade_id")


def test_series_rows(spark):
    trades = _trades(spark, [("B", 2000, 1.0, 5.0, 1), ("A", 3000, 2.0, 6.0, 2), ("A", 1000, 3.0, 7.0, 3)])
    assert [(r.symbol, r.trade_id, r.quantity) for r in M.quantity_series(trades).orderBy("symbol", "time").collect()] == [("A", 3, 7.0), ("A", 2, 6.0), ("B", 1, 5.0)]
    assert [(r.position, r.trade_id) for r in M.latest_trades(trades, 2).orderBy("position").collect()] == [(1, 2), (2, 1)]


def test_vwap_skips_trades_without_a_price(spark):
    nan = float("nan")
    trades = _trades(spark, [("A", 1000, 2.0, 1.0, 1), ("A", 59_999, 4.0, 3.0, 2), ("A", 2000, 0.0, 9.0, 3), ("A", 2000, nan, 9.0, 4), ("A", 60_000, 5.0, 0.0, 5)])
    got = [(r.trades, r.volume, r.vwap) for r in I.vwap_per_minute(trades).orderBy("time").collect()]
    assert got == [(2, 4.0, 3.5), (1, 0.0, None)]


def test_gaps_and_the_trades_inside_them(spark):
    minute = 60_000
    times = {"A": [0, 4 * minute, 10 * minute, 15 * minute], "B": [2 * minute, 9 * minute, 9 * minute, 20 * minute]}
    trades = _trades(spark, [(s, t, 1.0, 1.0, None) for s, own in times.items() for t in own])
    got = {(r.symbol, r.a, r.b): (r.seconds, r.market_trades) for r in
           I.trading_gaps(trades).withColumns({"a": F.unix_millis("gap_start"), "b": F.unix_millis("gap_end")}).collect()}
    assert got == {("A", 4 * minute, 10 * minute): (360.0, 2), ("B", 2 * minute, 9 * minute): (420.0, 1), ("B", 9 * minute, 20 * minute): (660.0, 2)}


def test_incidents_end_after_a_quiet_minute(spark):
    level = "CRITICAL: Market Outlier"
    rows = [("A", t, level, float(t % 7)) for t in (0, 60_000, 120_001, 180_001, 181_000, 500_000)] + [("A", 300_000, "other", 9.0), ("B", 5, level, 1.0)]
    got = I.alert_incidents(spark.createDataFrame(rows, "symbol string, trade_time long, risk_level string, risk_score double"))
    assert sorted((r.symbol, r.first_trade_time, r.last_trade_time, r.alerts) for r in got.collect()) == [
        ("A", 0, 60_000, 2), ("A", 120_001, 181_000, 3), ("A", 500_000, 500_000, 1), ("B", 5, 5, 1)]


def test_delays_per_hour(spark):
    at = 1_700_000_000_000
    log = _log(spark, [json.dumps({"trade_time": at - d}) for d in (5, 10, 2000)] + ['{"trade_time": 0}', "[]"])
    row = I.delivery_delay(log.union(log)).first()
    assert (row.records, row.p50_ms, row.p99_ms, row.max_ms, row.slow) == (3, 10, 2000, 2000, 1)
