"""Scoring: golden vectors, chunked against plain windows, and the stream kernel."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickflow.operators import scoring as S
from tickflow.plans import batch as B
from tickflow.streaming.scorer import score_rows

FEATURE_SCHEMA = "topic string, partition int, offset long, symbol string, trade_id long, trade_time long, price double"


def _features(spark, prices, symbol="TESTUSDT"):
    from pyspark.sql import functions as F

    rows = [("t", 0, i, symbol, i, 1_000_000 + 1000 * i, float(p)) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, FEATURE_SCHEMA)
    return df.withColumn("event_time", F.timestamp_millis("trade_time"))


def _last(spark, prices, chunk_rows):
    df = S.score(_features(spark, prices), chunk_rows=chunk_rows)
    return df.orderBy("trade_time").collect()


def _approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=tol)


SHORT = [100, 102, 101, 101, 110]
SHORT_Z = [None, 0.707107, 0.0, 0.0, 1.761872]
SHORT_THR = [None, 2.121320, 1.060660, 0.707107, 1.851734]

LONG_CASES = [
    ([100] * 25 + [200], 4.902903, 98.058068, 14.708710),
    ([100] * 26 + [200], 5.003702, 100.074047, 15.011107),
    ([100] * 100 + [200], 9.950372, 199.007438, 29.851116),
    ([200] + [100] * 100, -0.099504, 1.990074, 0.349220),
    ([200] + [100] * 101, None, None, 0.347802),
    ([67125.63] * 300, None, None, None),
]


@pytest.mark.parametrize("chunk_rows", [None, 150, S.DEFAULT_CHUNK_ROWS])
def test_short_series(spark, chunk_rows):
    rows = _last(spark, SHORT, chunk_rows)
    for r, z, thr in zip(rows, SHORT_Z, SHORT_THR):
        assert _approx(r.z_score, z)
        assert _approx(r.dynamic_threshold, thr)
        assert _approx(r.risk_score, None if z is None else 20 * abs(z), 1e-5)


@pytest.mark.parametrize("prices,z,risk,thr", LONG_CASES)
def test_long_series_last_row(spark, prices, z, risk, thr):
    last = _last(spark, prices, 150)[-1]
    assert _approx(last.z_score, z)
    assert _approx(last.risk_score, risk)
    assert _approx(last.dynamic_threshold, thr)


def test_critical_needs_26_prior_rows(spark):
    warn = S.alerts(S.score(_features(spark, [100] * 25 + [200]), chunk_rows=None)).orderBy("trade_time").collect()
    crit = S.alerts(S.score(_features(spark, [100] * 26 + [200]), chunk_rows=None)).orderBy("trade_time").collect()
    assert warn[-1].risk_level == S.WARNING
    assert crit[-1].risk_level == S.CRITICAL


def test_flat_prices_give_exactly_zero_deviation(spark):
    rows = _last(spark, [67125.63] * 300, None)
    assert all(r.adapted_std == 0.0 for r in rows[1:])
    assert rows[0].adapted_std is None


def test_ties_order_by_trade_id_nulls_first(spark):
    rows = [("t", 0, 1, "X", 5, 1000, 100.0), ("t", 0, 2, "X", None, 1000, 200.0), ("t", 0, 3, "X", 1, 1000, 300.0)]
    df = S.score(spark.createDataFrame(rows, FEATURE_SCHEMA), chunk_rows=150).collect()
    means = {r.offset: r.adapted_mean for r in df}
    assert means == {2: 200.0, 3: 250.0, 1: 200.0}


def test_chunked_scoring_equals_plain_window(spark, sf001):
    plain = B.scored(spark, sf001, chunk_rows=None)
    chunked = B.scored(spark, sf001, chunk_rows=150)
    cols = ["topic", "partition", "offset", "adapted_mean", "adapted_std", "z_score", "risk_score", "dynamic_threshold"]
    a = sorted(tuple(r) for r in plain.select(*cols).collect())
    b = sorted(tuple(r) for r in chunked.select(*cols).collect())
    assert len(a) == len(b) > 0
    assert a == b


def _kernel(prices, split):
    """Score ``prices`` through the stream kernel in pieces of ``split`` rows."""
    hist_p, hist_z = np.empty(0), np.empty(0)
    zs, thrs = [], []
    for start in range(0, len(prices), split):
        part = pd.DataFrame({"price": prices[start:start + split]})
        z, _, thr, hist_p, hist_z = score_rows(hist_p, hist_z, part, 100, 50, 20.0, 3.0)
        zs.extend(z)
        thrs.extend(thr)
    return zs, thrs


@pytest.mark.parametrize("split", [1, 3, 1000])
def test_stream_kernel_golden_vectors(split):
    zs, thrs = _kernel([float(p) for p in SHORT], split)
    for got, want in zip(zs, SHORT_Z):
        assert (np.isnan(got) and want is None) or _approx(float(got), want)
    for got, want in zip(thrs, SHORT_THR):
        assert (np.isnan(got) and want is None) or _approx(float(got), want)
    for prices, z, _, thr in LONG_CASES:
        zs, thrs = _kernel([float(p) for p in prices], split)
        assert (np.isnan(zs[-1]) and z is None) or _approx(float(zs[-1]), z)
        assert (np.isnan(thrs[-1]) and thr is None) or _approx(float(thrs[-1]), thr)


def test_stream_kernel_split_independent():
    rng = np.random.default_rng(7)
    prices = list(100 + rng.standard_normal(700).cumsum())
    whole = _kernel(prices, 10_000)
    for split in (1, 7, 150):
        part = _kernel(prices, split)
        assert np.allclose(np.array(whole[0], dtype=float), np.array(part[0], dtype=float), equal_nan=True, rtol=0,
                           atol=0)
        assert np.allclose(np.array(whole[1], dtype=float), np.array(part[1], dtype=float), equal_nan=True, rtol=0,
                           atol=0)


def test_a_hot_symbol_is_scored_by_several_tasks(spark):
    rows = spark.range(210_000).select(
        F.lit("HOTUSDT").alias("symbol"), F.col("id").alias("trade_id"), F.col("id").alias("trade_time"), F.lit(1.0).alias("price"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    tasks = S.score(rows, dedupe=False).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(t["count"] for t in tasks) == 210_000
