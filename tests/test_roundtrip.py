"""Exact round trips: written outputs read back give the rows they were made from."""

from __future__ import annotations

import collections
import re

from pyspark.sql import functions as F

from tickflow.operators import coerce as C
from tickflow.operators import log as L
from tickflow.plans import batch as B
from tickflow.plans import jobs as JB
from tickflow.sources import tables as src

NOW = 1_777_000_000_000
LINE = re.compile(r"trades,symbol=((?:[^\\ ,=]|\\.)+) price=(\S+),quantity=(\S+),is_buyer_maker=(\d)i (\d+)")


def _unescape(tag):
    return re.sub(r"\\(.)", r"\1", tag)


def test_line_protocol_reads_back_to_the_coerced_rows(spark, sf001):
    lines = [r.line for r in JB.log_to_line_protocol(spark, sf001, now_ms=NOW).collect()]
    got = collections.Counter()
    for line in lines:
        m = LINE.fullmatch(line)
        assert m, line
        sym, p, q, flag, ns = m.groups()
        assert "E" not in p and "E" not in q
        got[(_unescape(sym), float(p), float(q), int(flag), int(ns))] += 1
    log = L.for_group(src.trade_log(spark, sf001), src.subscriptions(spark, sf001), "tick-table-writer")
    want = collections.Counter(
        (r.symbol, r.price, r.quantity, r.is_buyer_maker, r.trade_time * 1_000_000)
        for r in C.coerced_trades(log, NOW).collect())
    assert got == want and sum(got.values()) > 0


def test_frames_to_log_decodes_back_to_the_normalized_frames(spark, sf001):
    records = JB.frames_to_log(spark, sf001)
    as_log = records.select(
        "key", "value", "topic", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.col("landed_at").alias("timestamp"),
        F.lit(0).alias("timestampType"))
    fields = ["event_type", "timestamp", "symbol", "trade_id", "price", "quantity", "buyer_id", "seller_id",
              "trade_time", "is_buyer_maker"]
    decoded = collections.Counter(tuple(r) for r in L.decode(as_log).select(*fields).collect())
    normalized = B.normalized_trades(spark, sf001).select(*fields).collect()

    def canon(row):
        out = list(row)
        for i in (4, 5):
            if out[i] is not None:
                try:
                    out[i] = float(out[i])
                except ValueError:
                    pass
        return tuple(out)

    assert collections.Counter(canon(r) for r in decoded.elements()) == collections.Counter(canon(tuple(r))
                                                                                          for r in normalized)
