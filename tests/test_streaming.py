"""Streaming jobs: late rows, stream against batch, restarts and live aggregates."""

from __future__ import annotations

import collections
import glob
import json
import math
import os
import random
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tickflow.operators import coerce as C
from tickflow.operators import log as L
from tickflow.operators import market as M
from tickflow.operators import scoring as S
from tickflow.sources import tables as src
from tickflow.streaming import handled as H
from tickflow.streaming import jobs as SJ

LOG_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
TOPIC = "crypto_trades_testusdt"


def _land(spark, frames, folder, start=0):
    """Write each DataFrame as one Parquet file, in order of modification time."""
    os.makedirs(folder, exist_ok=True)
    for i, df in enumerate(frames, start=start):
        part = tempfile.mkdtemp(prefix="part-", dir="/tmp")
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(part, "x"))
        for f in glob.glob(os.path.join(part, "x", "part-*.parquet")):
            target = os.path.join(folder, f"f{i:04d}.parquet")
            shutil.move(f, target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _record(spark, rows, symbol="TESTUSDT"):
    """Made-up log records ``(offset, trade_time_ms, price)`` for one test symbol."""
    out = []
    for off, t, p in rows:
        body = {"event_type": "trade", "symbol": symbol, "trade_id": off, "price": str(p), "quantity": "1",
                "trade_time": t, "is_buyer_maker": True}
        out.append((b"testusdt", json.dumps(body).encode(), TOPIC, 0, off, None, 0))
    return spark.createDataFrame(out, LOG_SCHEMA).withColumn("timestamp", F.timestamp_millis(F.lit(0)))


def _subs(spark):
    return spark.createDataFrame([("risk-scorer", TOPIC)], "group_id string, topic string")


def _run_scorer(spark, folder, out):
    log = src.stream_table(spark, folder, "trade_log", max_files_per_trigger=1)
    q = SJ.start_indicators(log, _subs(spark), out, os.path.join(out, "_cp"), available_now=True)
    return SJ.run_to_end(q)


def test_late_rows_are_dropped_and_reported(spark):
    """A row is late when it is at or below the largest time of earlier batches minus a second."""
    work = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    batches = [[(0, 0, 100), (1, 10_000_000, 101)],
               [(2, 5_000_000, 102), (3, 20_000_000, 103), (4, 9_999_000, 104), (5, 10_000_000, 105)],
               [(6, 8_000_000, 106), (7, 30_000_000, 107)],
               [(8, 90_000_000, 1)]]
    _land(spark, [_record(spark, b) for b in batches], os.path.join(work, "in"))
    log = src.stream_table(spark, os.path.join(work, "in"), "trade_log", max_files_per_trigger=1)
    out = os.path.join(work, "out")
    SJ.run_to_end(SJ.start_indicators_chunked(log, _subs(spark), out, os.path.join(out, "_cp"), available_now=True))
    assert sorted(r.offset for r in SJ.read_late_rows(spark, out).collect()) == [2, 4, 6]
    assert sorted(r.trade_id for r in SJ.read_indicators(spark, out).collect()) == [0, 1, 3, 5, 7]


def _landed_log(spark, root, folder, files=4):
    log = src.trade_log(spark, root).withColumn("_o", F.unix_micros("timestamp"))
    bounds = log.approxQuantile("_o", [i / files for i in range(1, files)], 0.0)
    slices = []
    lo = None
    for b in bounds + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_o") > lo)
        if b is not None:
            cond = cond & (F.col("_o") <= b)
        slices.append(log.where(cond).drop("_o"))
        lo = b
    last = log.agg(F.max("timestamp").alias("t")).first().t
    topic = src.subscriptions(spark, root).where("group_id = 'risk-scorer'").agg(F.min("topic")).first()[0]
    # A made-up record far in the future releases every real row from the scorer's state.
    tail = spark.createDataFrame([(b"s", json.dumps({"symbol": "ZZSENTINEL", "price": "1", "trade_time": 4_000_000_000_000})
                                   .encode(), topic, 0, 2**62, last, 0)], LOG_SCHEMA)
    return slices, tail


def test_trade_table_restart_appends_nothing_twice(spark, sf0001):
    work = tempfile.mkdtemp(prefix="table-", dir="/tmp")
    slices, _ = _landed_log(spark, sf0001, None)
    folder = os.path.join(work, "in")
    _land(spark, slices[:2], folder)
    subs = src.subscriptions(spark, sf0001)
    table, cp = os.path.join(work, "table"), os.path.join(work, "cp")

    def run():
        log = src.stream_table(spark, folder, "trade_log", max_files_per_trigger=1)
        return SJ.run_to_end(SJ.start_trade_table(log, subs, table, cp, now_ms=1_777_000_000_000, available_now=True))

    run()
    _land(spark, slices[2:], folder, start=2)
    run()
    run()
    from tickflow import schemas
    stored = spark.read.schema(schemas.TRADE_TABLE).parquet(table)
    want = C.coerced_trades(L.for_group(src.trade_log(spark, sf0001), subs, "tick-table-writer"), 1_777_000_000_000)
    cols = ["symbol", "price", "quantity", "is_buyer_maker", "timestamp", "trade_id", "trade_date"]
    assert sorted(map(tuple, stored.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_late_appends_are_stored_and_counted_once(spark):
    """Six made-up files with append times hours out of order, copies across files, and a restart."""
    work = tempfile.mkdtemp(prefix="appends-", dir="/tmp")
    folder, table, cp = (os.path.join(work, n) for n in ("in", "table", "cp"))
    hours = [30, 2, 50, 1, 26, 3]
    files = [_record(spark, [(10 * i + k, 1_700_000_000_000 + k, 100 + k) for k in range(5)])
             .withColumn("timestamp", F.timestamp_seconds(F.lit(1_700_000_000 + 3600 * h))) for i, h in enumerate(hours)]
    files[4] = files[4].union(files[0]).union(files[4].limit(2))
    bad = files[5].limit(1).withColumn("value", F.encode(F.lit("{"), "UTF-8")).withColumn("offset", F.lit(999).cast("long"))
    files[5] = files[5].union(bad)

    def run():
        log = src.stream_table(spark, folder, "trade_log", max_files_per_trigger=1)
        SJ.run_to_end(SJ.start_trade_table(log, None, table, cp, now_ms=0, available_now=True))

    _land(spark, files[:3], folder)
    run()
    _land(spark, files[3:], folder, start=3)
    run()
    run()
    assert spark.read.parquet(table).count() == 30
    counts = {r.outcome: r.records for r in SJ.read_ingest_counts(spark, cp).collect()}
    assert counts == {"accepted": 30, "malformed_json": 1}


def _plain_runs(records: set) -> set:
    """Unbroken runs of offsets, one record at a time."""
    runs: list = []
    for topic, partition, offset in sorted(records):
        if runs and runs[-1][:2] == [topic, partition] and runs[-1][3] == offset - 1:
            runs[-1][3] = offset
        else:
            runs.append([topic, partition, offset, offset])
    return {tuple(r) for r in runs}


def test_handled_ranges_skip_and_join_like_a_set(spark):
    """Random batches with gaps, copies and late appends, over a few stretches of offsets."""
    rng = random.Random(3)
    handled, seen = spark.createDataFrame([], H.RANGES), set()
    for _ in range(4):
        base = rng.choice([0, H.STRETCH - 15, 5 * H.STRETCH - 3])
        batch = [(rng.choice("ab"), rng.randrange(2), base + rng.randrange(30), "x") for _ in range(60)]
        rows = spark.createDataFrame(batch, "topic string, partition int, offset long, note string")
        fresh = H.not_handled(rows, handled)
        got = [tuple(r)[:3] for r in fresh.collect()]
        assert sorted(got) == sorted({b[:3] for b in batch} - seen)
        assert fresh.columns == rows.columns
        seen |= set(got)
        ranges = [tuple(r) for r in H.joined(handled.union(H.ranges_of(fresh))).collect()]
        assert len(ranges) == len(set(ranges)) and set(ranges) == _plain_runs(seen)
        handled = spark.createDataFrame(ranges, H.RANGES)


def test_state_of_the_trade_table_does_not_grow_with_batches(spark):
    work = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    folder, table, cp = (os.path.join(work, n) for n in ("in", "table", "cp"))
    _land(spark, [_record(spark, [(k, 1_700_000_000_000, 1)]) for k in (0, 1, 3, 2, 9, 3)], folder)
    SJ.run_to_end(SJ.start_trade_table(src.stream_table(spark, folder, "trade_log", max_files_per_trigger=1), None, table, cp,
                                       now_ms=0, available_now=True))
    assert [tuple(r)[2:] for r in SJ.read_handled_ranges(spark, cp).orderBy("first_offset").collect()] == [(0, 3, 4), (9, 9, 1)]
    assert len(glob.glob(os.path.join(cp, "handled", "*", "part-*"))) == 2
    assert spark.read.parquet(table).count() == 5


def test_counts_cover_every_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="counts-", dir="/tmp")
    slices, _ = _landed_log(spark, sf0001, None, files=5)
    _land(spark, slices, os.path.join(work, "in"))
    before = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        log = src.stream_table(spark, os.path.join(work, "in"), "trade_log", max_files_per_trigger=1)
        SJ.run_to_end(SJ.start_ingest_counts(log, os.path.join(work, "cp"), now_ms=0, available_now=True))
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", before)
    got = {(r.topic, r.outcome): r.records for r in SJ.read_ingest_counts(spark, os.path.join(work, "cp")).collect()}
    want = {(r.topic, r.outcome): r.records for r in C.ingest_counts(src.trade_log(spark, sf0001), 0).collect()}
    assert got == want


@pytest.mark.parametrize("files", [1, 4])
def test_live_metrics_equal_batch(spark, sf0001, files):
    work = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    trades = src.trades(spark, sf0001).withColumn("_i", F.monotonically_increasing_id())
    n = trades.count()
    parts = [trades.where((F.col("_i") % files) == k).drop("_i") for k in range(files)]
    _land(spark, parts, os.path.join(work, "in"))
    stream = src.stream_table(spark, os.path.join(work, "in"), "trades", max_files_per_trigger=1)
    SJ.run_to_end(SJ.start_minute_metrics(stream, os.path.join(work, "m"), os.path.join(work, "mcp"), available_now=True))
    stream = src.stream_table(spark, os.path.join(work, "in"), "trades", max_files_per_trigger=1)
    SJ.run_to_end(SJ.start_latest_price(stream, os.path.join(work, "p"), os.path.join(work, "pcp"), available_now=True))
    live = SJ.read_latest(spark, os.path.join(work, "m"), SJ.MINUTE_METRICS)
    batch = M.minute_market_metrics(src.trades(spark, sf0001))
    assert live.count() == batch.count() > 0
    assert live.agg(F.sum("trades")).first()[0] == n
    a = {(r.symbol, r.time): r for r in live.collect()}
    for r in batch.collect():
        x = a[(r.symbol, r.time)]
        assert x.trades == r.trades
        for c in ("volume", "buy_volume", "sell_volume", "volatility"):
            u, v = getattr(x, c), getattr(r, c)
            assert (u is None and v is None) or (math.isnan(u) and math.isnan(v)) or math.isclose(u, v, rel_tol=1e-9)
    hours = {r.hour for r in live.select(F.expr("unix_seconds(time) div 3600 AS hour")).collect()}
    assert len(glob.glob(os.path.join(work, "m", "*", "*", "part-*"))) <= 2 * len(hours)
    lp = SJ.read_latest(spark, os.path.join(work, "p"), SJ.LATEST_PRICE)
    want = M.latest_price(src.trades(spark, sf0001))
    key = ["symbol", "time", "trade_id"]
    assert sorted(map(tuple, lp.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))


def test_chunked_stream_scorer_equals_batch_over_kept_rows(spark, sf001):
    work = tempfile.mkdtemp(prefix="chunked-", dir="/tmp")
    slices, tail = _landed_log(spark, sf001, None, files=5)
    folder = os.path.join(work, "in")
    _land(spark, slices + [tail], folder)
    subs = src.subscriptions(spark, sf001)
    stream = src.stream_table(spark, folder, "trade_log", max_files_per_trigger=1)
    SJ.run_to_end(SJ.start_indicators_chunked(stream, subs, os.path.join(work, "b"), os.path.join(work, "bcp"),
                                              available_now=True, chunk_rows=150))
    late = SJ.read_late_rows(spark, os.path.join(work, "b"))
    levels = SJ.read_alerts(spark, os.path.join(work, "b")).groupBy("symbol", "row_date", "risk_level").count()
    counted = SJ.read_alert_counts(spark, os.path.join(work, "b")).select("symbol", "row_date", "risk_level", "alerts")
    assert sorted(map(tuple, levels.collect())) == sorted(map(tuple, counted.collect()))
    log = L.for_group(src.trade_log(spark, sf001), subs, "risk-scorer").join(
        late.select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_anti")
    key = ["symbol", "trade_id", "trade_time", "price"]

    def rows(df):
        out = collections.defaultdict(list)
        for r in df.collect():
            out[tuple(getattr(r, k) for k in key)].append(
                tuple(-1.0 if getattr(r, c) is None else getattr(r, c) for c in ("z_score", "dynamic_threshold")))
        return {k: sorted(v) for k, v in out.items()}

    ra = rows(S.score(L.features(log, dedupe=False), chunk_rows=None).where(F.col("symbol") != "ZZSENTINEL"))
    rb = rows(SJ.read_indicators(spark, os.path.join(work, "b")))
    assert set(ra) == set(rb) and sum(map(len, ra.values())) == sum(map(len, rb.values()))
    for k in ra:
        for x, y in zip(ra[k], rb[k]):
            assert all(math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-12) for p, q in zip(x, y)), (k, x, y)


def test_chunked_stream_scorer_restart_changes_nothing(spark, sf0001):
    work = tempfile.mkdtemp(prefix="chunked-restart-", dir="/tmp")
    slices, tail = _landed_log(spark, sf0001, None, files=4)
    subs = src.subscriptions(spark, sf0001)

    def run(folder, out):
        stream = src.stream_table(spark, folder, "trade_log", max_files_per_trigger=1)
        SJ.run_to_end(SJ.start_indicators_chunked(stream, subs, out, out + "_cp", available_now=True, chunk_rows=150))

    whole = os.path.join(work, "whole")
    _land(spark, slices + [tail], whole)
    run(whole, os.path.join(work, "once"))
    split = os.path.join(work, "split")
    _land(spark, slices[:2], split)
    run(split, os.path.join(work, "twice"))
    _land(spark, slices[2:] + [tail], split, start=2)
    run(split, os.path.join(work, "twice"))
    run(split, os.path.join(work, "twice"))
    cols = ["symbol", "trade_id", "trade_time", "price", "z_score", "risk_score", "dynamic_threshold"]
    once = sorted(map(tuple, SJ.read_indicators(spark, os.path.join(work, "once")).select(*cols).collect()),
                  key=lambda r: tuple("" if x is None else str(x) for x in r))
    twice = sorted(map(tuple, SJ.read_indicators(spark, os.path.join(work, "twice")).select(*cols).collect()),
                   key=lambda r: tuple("" if x is None else str(x) for x in r))
    assert once == twice and len(once) > 0


def test_quiet_symbol_is_released_and_keeps_its_history(spark):
    work = tempfile.mkdtemp(prefix="quiet-", dir="/tmp")
    s = 1000
    files = [
        _record(spark, [(0, 10 * s, 100), (1, 11 * s, 101)], "AAAUSDT").unionByName(
            _record(spark, [(2, 10 * s, 50), (3, 12 * s, 52)], "BBBUSDT")),
        _record(spark, [(4, 20 * s, 102), (5, 30 * s, 103)], "AAAUSDT"),
        _record(spark, [(6, 40 * s, 104), (7, 50 * s, 105)], "AAAUSDT"),
        _record(spark, [(8, 60 * s, 51), (9, 61 * s, 53)], "BBBUSDT"),
        _record(spark, [(10, 900 * s, 1)], "ZZSENTINEL"),
    ]
    _land(spark, files, os.path.join(work, "in"))
    _run_scorer(spark, os.path.join(work, "in"), os.path.join(work, "out"))
    got = {r.trade_id: r for r in SJ.read_indicators(spark, os.path.join(work, "out")).collect()}
    assert set(got) == set(range(10))
    prices = [50.0, 52.0, 51.0, 53.0]
    mean = sum(prices) / 4
    std = (sum((p - mean) ** 2 for p in prices) / 3) ** 0.5
    assert math.isclose(got[9].z_score, (53.0 - mean) / std, rel_tol=1e-9)
