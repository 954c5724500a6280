"""Approximate aggregates stay inside their stated error bounds."""

from __future__ import annotations

import bisect
import collections
import math

from pyspark.sql import functions as F

from tickflow.functions import time as TM
from tickflow.plans import batch as B


def _rank_ok(values, v, q):
    """Whether ``v`` is a value of ``values`` with a rank within 1% of ``q * n``.

    A small group cannot always meet 1%: with 15 values the median rank 7.5
    is half a rank from any value.  The bound is therefore at least one rank.
    """
    n = len(values)
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    if lo > hi:
        return False
    target = q * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= max(0.01 * n, 1.0)


def test_notional_quantiles_within_rank_bound(spark, sf001):
    trades = spark.read.parquet(f"{sf001}/trades.parquet")
    rows = trades.select("symbol", TM.ts_date_string(F.col("timestamp")).alias("d"),
                         (F.col("price") * F.col("quantity")).alias("n")).collect()
    groups = collections.defaultdict(list)
    for r in rows:
        if r.n is not None and math.isfinite(r.n):
            groups[(r.symbol, r.d)].append(r.n)
    for vals in groups.values():
        vals.sort()
    got = B.approx_notional_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.symbol, r.trade_date)]
        assert r.trades == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.symbol, q, v)


def test_distinct_orders_within_five_percent(spark, sf001):
    d = B.log_decode(spark, sf001).where(F.col("trade_time").isNotNull() & F.col("symbol").isNotNull())
    d = d.withColumn("symbol", F.upper("symbol")).withColumn("trade_date", TM.ms_to_date_string(F.col("trade_time")))
    exact = {(r.symbol, r.trade_date): r for r in d.groupBy("symbol", "trade_date").agg(
        F.count("*").alias("records"), F.countDistinct("buyer_id").alias("b"), F.countDistinct("seller_id").alias("s")
    ).collect()}
    for r in B.approx_distinct_orders(spark, sf001).collect():
        e = exact[(r.symbol, r.trade_date)]
        assert r.records == e.records
        for got, want in ((r.buyers, e.b), (r.sellers, e.s)):
            assert (want == 0 and got == 0) or abs(got - want) <= 0.05 * want
