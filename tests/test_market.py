"""Dashboard queries on small made-up trade tables, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tickflow.functions import text as TX
from tickflow.operators import market as M

SCHEMA = "symbol string, price double, quantity double, is_buyer_maker int, timestamp timestamp, trade_id long"
T0 = dt.datetime(2026, 5, 4, 23, 59, 10)


def _t(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def _trades(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_whale_boundary_and_non_finite(spark):
    rows = [("A", 50_000.0, 1.0, 0, _t(0), 1), ("A", 50_000.5, 1.0, 0, _t(1), 2), ("B", float("nan"), 1.0, 1, _t(2), 3),
            ("B", 1.0, float("inf"), 1, _t(3), 4), ("C", 100_000.0, 1.0, 1, _t(4), None)]
    got = [(r.symbol, r.trade_id) for r in M.whale_trades(_trades(spark, rows)).collect()]
    assert got == [("A", 2), ("C", None)]


def test_volatility_single_trade_and_nan(spark):
    rows = [("A", 10.0, 1.0, 0, _t(0), 1), ("B", 10.0, 1.0, 0, _t(0), 2), ("B", 12.0, 1.0, 1, _t(1), 3),
            ("C", float("nan"), 1.0, 0, _t(0), 4), ("C", 1.0, 1.0, 0, _t(1), 5)]
    v = {r.symbol: r for r in M.volatility_per_minute(_trades(spark, rows)).collect()}
    assert v["A"].volatility is None and v["A"].trades == 1
    assert math.isclose(v["B"].volatility, math.sqrt(2))
    assert math.isnan(v["C"].volatility)


def test_pressure_missing_side_is_null_and_buckets_cross_midnight(spark):
    rows = [("A", 1.0, 2.0, 1, _t(0), 1), ("A", 1.0, 3.0, 1, _t(55), 2), ("A", 1.0, 4.0, 0, _t(60), 3),
            ("A", 1.0, 5.0, 0, _t(120), 4)]
    got = sorted((r.time, r.buy_volume, r.sell_volume) for r in M.buy_sell_pressure(_trades(spark, rows)).collect())
    assert got == [(dt.datetime(2026, 5, 4, 23, 59), 2.0, None), (dt.datetime(2026, 5, 5, 0, 0), 3.0, -4.0),
                   (dt.datetime(2026, 5, 5, 0, 1), None, -5.0)]


def test_range_is_inclusive(spark):
    rows = [("A", 1.0, 1.0, 0, _t(i), i) for i in range(5)]
    n = M.trades_in_range(_trades(spark, rows), _t(1), _t(3)).first().trades
    assert n == 3
    assert M.trades_in_range(_trades(spark, rows), _t(10), _t(20)).first().trades == 0


def test_latest_price_ties(spark):
    rows = [("A", 1.0, 1.0, 0, _t(5), None), ("A", 2.0, 1.0, 0, _t(5), 7), ("A", 3.0, 1.0, 0, _t(1), 9),
            ("B", float("nan"), 1.0, 0, _t(2), 1), ("B", 5.0, 1.0, 0, _t(2), 1)]
    got = {r.symbol: (r.trade_id, r.price) for r in M.latest_price(_trades(spark, rows)).collect()}
    assert got["A"] == (7, 2.0)
    assert got["B"][0] == 1 and math.isnan(got["B"][1])


def test_band_lookup_boundaries(spark):
    steps = spark.createDataFrame(
        [("volatility", "A", "green", None), ("volatility", "A", "yellow", 20.0), ("volatility", "A", "red", 100.0)],
        "panel string, symbol string, color string, value double")
    vals = spark.createDataFrame([("A", 19.99), ("A", 20.0), ("A", 150.0), ("A", None), ("A", float("nan")),
                                  ("Z", 30.0)], "symbol string, v double")
    got = [(r.v, r.band) for r in M.with_band(vals, steps, "volatility", "v").collect()]
    bands = {(None if v is None else ("nan" if math.isnan(v) else v), s): b for (v, b), s in
             zip(got, [r.symbol for r in M.with_band(vals, steps, "volatility", "v").collect()])}
    assert bands[(19.99, "A")] == "green" and bands[(20.0, "A")] == "yellow" and bands[(150.0, "A")] == "red"
    assert bands[(None, "A")] is None and bands[("nan", "A")] is None and bands[(30.0, "Z")] is None


def test_plain_decimal_reads_back(spark):
    values = [0.00012952, 1375656.0, 20853000.0, 67012.31, 1e-4, 123456789012.5, 1.0, -2.5e-7, 1e22, 0.1 + 0.2,
              5e-324, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", TX.plain_decimal(F.col("x")).alias("s")).collect():
        assert "E" not in r.s and "e" not in r.s
        assert float(r.s) == r.x


def test_line_protocol_escapes_tags(spark):
    rows = [("A B,C=D", 1.5, 2e-5, 1, dt.datetime(2026, 1, 1), 1)]
    line = M.line_protocol_lines(_trades(spark, rows)).first().line
    assert line == r"trades,symbol=A\ B\,C\=D price=1.5,quantity=0.000020,is_buyer_maker=1i 1767225600000000000"


def test_volume_vs_hourly_ratio(spark):
    rows = [("A", 1.0, 6.0, 0, _t(0), 1), ("A", 1.0, 6.0, 0, _t(400), 2)]
    got = {r.time: r for r in M.volume_5m_vs_hourly(_trades(spark, rows)).collect()}
    assert all(r.hourly_per_5m == 0.5 or r.hourly_per_5m == 1.0 for r in got.values())
    zero = [("B", 1.0, 0.0, 0, _t(0), 1)]
    assert M.volume_5m_vs_hourly(_trades(spark, zero)).first().ratio is None


def test_views_answer_sql(spark, sf0001):
    from tickflow.plans.views import register_views

    names = register_views(spark, sf0001)
    shown = {r.tableName for r in spark.sql("SHOW TABLES").collect()}
    assert set(names) <= shown
    n = spark.sql("SELECT count(*) AS n FROM ml_final_alerts WHERE risk_score > dynamic_threshold").first().n
    assert n == spark.sql("SELECT count(*) AS n FROM ml_final_alerts").first().n > 0


def test_frames_from_text(spark, tmp_path):
    from tickflow.sources.tables import frames_from_text

    # Made-up frames written as text lines for the test.
    (tmp_path / "a.txt").write_text('{"stream":"x","data":{"s":"A","p":"1","q":"1","T":1}}\n{bad\n')
    rows = frames_from_text(spark, str(tmp_path)).collect()
    assert len(rows) == 2 and all(r.landed_at is not None for r in rows)


def test_dashboard_refresh_agrees_with_panel_queries(spark, sf001):
    from tickflow.plans import batch as B
    from tickflow.plans import jobs as JB

    rows = {(r.panel, r.symbol, r.reduction): (r.value, r.band) for r in JB.dashboard_refresh(spark, sf001).collect()}
    summary = {(r.symbol, r.series): r for r in B.series_summary(spark, sf001, symbols=["BTCUSDT"]).collect()}
    btc = summary[("BTCUSDT", "price")]
    assert rows[("price", "BTCUSDT", "last")][0] == btc.last
    assert rows[("price", "BTCUSDT", "max")][0] == btc.max
    assert rows[("quantity", "BTCUSDT", "max")][0] == summary[("BTCUSDT", "quantity")].max
    assert rows[("trades", None, "sum")][0] == B.trades_in_range(spark, sf001).first().trades
    assert rows[("whales", None, "count")][0] == B.whale_trades(spark, sf001).count()
    latest = {r.symbol: r for r in B.last_price_bands(spark, sf001).collect()}
    assert rows[("last_price", "ETHUSDT", "last")] == (latest["ETHUSDT"].price, latest["ETHUSDT"].band)
    vol = B.volatility_per_minute(spark, sf001).where("symbol = 'BTCUSDT'").agg(F.max("volatility")).first()[0]
    assert math.isclose(rows[("volatility", "BTCUSDT", "max")][0], vol)
    assert rows[("volatility", "BTCUSDT", "last")][1] is not None or rows[("volatility", "BTCUSDT", "last")][0] is None


def test_plain_decimal_round_trips_any_finite_double(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = []

    @settings(max_examples=300, database=None)
    @given(st.floats(allow_nan=False, allow_infinity=False))
    def collect(x):
        values.append(x)

    collect()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", TX.plain_decimal(F.col("x")).alias("s")).collect():
        assert "E" not in r.s and float(r.s) == r.x, (r.x, r.s)


def test_dashboard_last_minutes_window(spark, sf001):
    from tickflow.plans import batch as B
    from tickflow.plans import jobs as JB

    rows = {(r.panel, r.symbol, r.reduction): r.value
            for r in JB.dashboard_refresh(spark, sf001, last_minutes=30).collect()}
    newest = spark.read.parquet(f"{sf001}/trades.parquet").agg(F.max("timestamp")).first()[0]
    start = newest - dt.timedelta(minutes=30)
    assert rows[("trades", None, "sum")] == B.trades_in_range(spark, sf001, start, newest).first().trades
    assert rows[("trades", None, "sum")] < B.trades_in_range(spark, sf001).first().trades
