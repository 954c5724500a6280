"""Outcomes, correlations, backfill, replay, named tables and the live path against plain versions.

All trades and frames here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import os
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.operators import coerce as C
from tickflow.operators import frames as FR
from tickflow.operators import log as L
from tickflow.operators import scoring as S
from tickflow.operators.backfill import missing_trades
from tickflow.operators.correlation import return_correlations
from tickflow.operators.outcomes import alert_outcomes
from tickflow.plans import batch, jobs, repair, replay, views
from tickflow.sources import line_protocol as LP
from tickflow.sources import tables as src
from tickflow.sources import sinks, versions
from tickflow.streaming import jobs as SJ

START = dt.datetime(2026, 5, 4, 23, 50, tzinfo=dt.timezone.utc)


def _close(a, b) -> bool:
    return a is b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


def test_alert_outcomes_equal_plain_search(spark):
    rng = random.Random(4)
    step = 300_000
    times = [0, 1, 5 * step - 1, 5 * step, 5 * step + 1, 6 * step, 6 * step + 1, -1, -step, 40 * step]
    rows = [(s, rng.choice(times) if rng.random() < 0.5 else rng.randrange(-step, 12 * step), rng.choice([1.0, 2.5, 3.0, 0.0, -1.0]), rng.choice("xyz"))
            for s in ("A", "a") for _ in range(120)]
    rows += rows[:20]
    want = defaultdict(lambda: [0, []])
    kept = [r for r in rows if r[2] > 0]
    for symbol, time, price, level in kept:
        moves = [abs(p / price - 1) for s, t, p, _ in kept if s == symbol and time < t <= time + step]
        want[symbol, level][0] += 1
        want[symbol, level][1] += [max(moves)] if moves else []
    got = alert_outcomes(spark.createDataFrame(rows, "symbol string, trade_time long, price double, risk_level string")).collect()
    assert {(r.symbol, r.risk_level) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        trades, moves = want[r.symbol, r.risk_level]
        assert (r.trades, r.followed) == (trades, len(moves))
        assert _close(r.mean_move, sum(moves) / len(moves) if moves else None) and _close(r.max_move, max(moves, default=None))


def _plain_correlations(rows: list[tuple], seconds: int) -> dict:
    """Every pair bucket by bucket."""
    last: dict = {}
    for symbol, price, time, trade_id in rows:
        if price > 0 and math.isfinite(price):
            key = int(time.timestamp() // seconds), symbol
            row = time, -1 if trade_id is None else trade_id, price
            last[key] = max(last.get(key, row), row)
    buckets, symbols = sorted({b for b, _ in last}), sorted({s for _, s in last}, key=str.encode)
    returns: dict = {s: {} for s in symbols}
    for s in symbols:
        price = None
        for b in buckets:
            new = last[b, s][2] if (b, s) in last else price
            if price is not None:
                returns[s][b] = math.log(new / price)
            price = new
    out = {}
    for i, a in enumerate(symbols):
        for b in symbols[i + 1:]:
            both = sorted(returns[a].keys() & returns[b].keys())
            if both:
                x, y = [returns[a][k] for k in both], [returns[b][k] for k in both]
                mx, my = sum(x) / len(x), sum(y) / len(y)
                value = None
                if len(set(x)) > 1 and len(set(y)) > 1:
                    value = sum((p - mx) * (q - my) for p, q in zip(x, y)) / math.sqrt(sum((p - mx) ** 2 for p in x) * sum((q - my) ** 2 for q in y))
                out[a, b] = len(both), value
    return out


@pytest.mark.parametrize("tile", [(512, 2048), (3, 4)])
def test_correlations_equal_plain_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr("tickflow.operators.correlation.SYMBOLS", tile[0])
    monkeypatch.setattr("tickflow.operators.correlation.BUCKETS", tile[1])
    rng = random.Random(9)
    at = lambda k: START + dt.timedelta(seconds=300 * k + rng.randrange(300))
    rows = [(s, rng.choice([1.0, 1.5, 2.0, 4.0]), at(rng.randrange(n)), rng.choice([None, 1, 2])) for s, n in
            zip(["AAA", "BBB", "aaa", "Ünit", "CCC", "DDD"], [30, 12, 25, 3, 1, 40]) for _ in range(25)]
    rows += [("FLAT", 7.0, at(k), k) for k in (0, 9, 20)] + [("LATE", 3.0, at(39), 1), ("NAN", float("nan"), at(5), 1), ("ZERO", 0.0, at(5), 1)]
    rows += rows[:10]
    trades = spark.createDataFrame(rows, "symbol string, price double, timestamp timestamp, trade_id long")
    got = {(r.symbol_a, r.symbol_b): (r.buckets, r.correlation) for r in return_correlations(trades).collect()}
    want = _plain_correlations(rows, 300)
    assert got.keys() == want.keys()
    for pair, (n, value) in want.items():
        assert got[pair][0] == n and _close(got[pair][1], value), (pair, got[pair], n, value)
    assert return_correlations(trades.limit(0)).isEmpty()


def test_missing_trades_equal_plain_search(spark):
    rng = random.Random(6)
    trade = lambda: ("S", rng.choice([1.0, 2.0]), rng.choice([0.0, 5.0]), rng.randrange(2), START + dt.timedelta(hours=rng.randrange(3)), rng.choice([None, 1, 2]))
    stored, log = [trade() for _ in range(25)], [trade() for _ in range(120)]
    same = lambda a, b: a[:5] == b[:5] and (a[5] == b[5] or None in (a[5], b[5]))
    want = {r for r in log if not any(same(r, s) for s in stored)}
    columns = "symbol string, price double, quantity double, is_buyer_maker int, timestamp timestamp, trade_id long"
    got = missing_trades(spark.createDataFrame([(*r, "d") for r in log], columns + ", trade_date string"), spark.createDataFrame(stored, columns)).collect()
    utc = lambda r: (*r[:4], r[4].astimezone(dt.timezone.utc), r[5])
    assert len(got) == len(want) > 0 and {utc(r) for r in got} == want


def test_second_backfill_appends_nothing(spark, sf0001):
    table = os.path.join(tempfile.mkdtemp(prefix="backfill-"), "table")
    added = jobs.trade_table_backfill(spark, sf0001, table).count()
    assert added > 0 and spark.read.parquet(table).count() == added
    assert jobs.trade_table_backfill(spark, sf0001, table).isEmpty()
    assert spark.read.parquet(table).count() == added


def test_trade_table_answers_by_name_in_another_session(spark, sf0001):
    counts = {(r.relation, r.symbol): r.rows for r in views.named_tables(spark, sf0001).collect()}
    name = views.create_trade_table(spark.newSession(), sf0001)
    rows = {("trades", r.symbol): r.n for r in spark.newSession().sql(f"SELECT symbol, count(*) AS n FROM {name} GROUP BY symbol").collect()}
    assert rows == {k: n for k, n in counts.items() if k[0] == "trades"} and sum(rows.values()) == src.trades(spark, sf0001).count()
    stage = lambda relation: {s: n for (r, s), n in counts.items() if r == relation}
    assert stage("trades_features") == stage("ml_expert_state") == stage("ml_expert_inference") == stage("ml_risk_analysis")
    assert sum(stage("ml_final_alerts").values()) == batch.anomaly_alerts(spark, sf0001).count()
    # A catalog that lost the table finds its data again.
    spark.sql(f"DROP TABLE {name}")
    assert spark.table(views.create_trade_table(spark, sf0001)).count() == sum(rows.values())


def _stored_from_frames(spark, root):
    """The trade table as batch operators make it from the frames."""
    log = FR.to_log(src.exchange_frames(spark, root)).select("topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "value")
    return C.accepted(C.outcomes(L.for_group(log, src.subscriptions(spark, root), "tick-table-writer"), 0)).select(*schemas.TRADE_TABLE.fieldNames())


def _rows(df) -> list[str]:
    return sorted(str(tuple(r)) for r in df.collect())


def test_replay_replaces_its_tables_together(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="replay-"), "out")
    first = _rows(replay.replay_frames(spark, sf0001, out))
    folder = versions.current(spark, out)
    trades = spark.read.schema(schemas.TRADE_TABLE).parquet(os.path.join(folder, "trades"))
    assert _rows(trades) == _rows(_stored_from_frames(spark, sf0001))
    rejects = spark.read.parquet(os.path.join(folder, "log")).where(F.col("topic") == FR.REJECTS_TOPIC).select(F.col("key").cast("string").alias("reason"))
    assert _rows(rejects) == _rows(FR.rejects(src.exchange_frames(spark, sf0001)).select("reject_reason"))

    def fail(_):
        raise OSError("made up for this test")

    with pytest.raises(OSError):
        versions.replace(spark, out, fail)
    assert versions.current(spark, out) == folder
    assert _rows(replay.replay_frames(spark, sf0001, out)) == first
    assert versions.current(spark, out) != folder


def test_live_path_equals_batch_after_restarts(spark, sf0001):
    work = tempfile.mkdtemp(prefix="live-path-")
    landed, log, table = (os.path.join(work, n) for n in ("frames", "log", "table"))
    subs = src.subscriptions(spark, sf0001)
    for part in src.exchange_frames(spark, sf0001).randomSplit([1.0, 2.0], seed=1):
        part.write.mode("append").parquet(landed)
        SJ.run_to_end(SJ.start_publishing(src.stream_table(spark, landed, "exchange_frames"), work + "/p", log, available_now=True))
        SJ.run_to_end(SJ.start_trade_table(SJ.published_log(spark, log), subs, table, work + "/t", now_ms=0, available_now=True))
    assert _rows(sinks.read_back(spark, table, schemas.TRADE_TABLE)) == _rows(_stored_from_frames(spark, sf0001))
    read = spark.read.parquet(log).join(subs.where("group_id = 'tick-table-writer'"), "topic", "left_semi").count()
    assert sum(r.records for r in SJ.read_ingest_counts(spark, work + "/t").collect()) == read


def test_repaired_archive_equals_a_full_rescore(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="repair-"), "archive")
    late = repair.archive_on_time(spark, sf0001, path, delay_seconds=1)
    before = {tuple(r[:3]): r for r in repair.read_archive(spark, path).collect()}
    changes = {tuple(r[:3]): r for r in repair.repair_archive(spark, path, late).collect()}
    after = {tuple(r[:3]): r for r in repair.read_archive(spark, path).collect()}

    log = L.for_group(src.trade_log(spark, sf0001), src.subscriptions(spark, sf0001), "risk-scorer")
    whole = {tuple(r[:3]): r for r in S.score(L.features(log), chunk_rows=None, dedupe=False).collect()}
    assert after.keys() == whole.keys() and len(before) < len(after)
    for key, row in after.items():
        assert _close(row.risk_score, whole[key].risk_score) and _close(row.dynamic_threshold, whole[key].dynamic_threshold)

    in_order = defaultdict(list)
    for key, r in whole.items():
        in_order[r.symbol].append(((r.trade_time, -1 if r.trade_id is None else r.trade_id, *key), key))
    want = set()
    for rows in in_order.values():
        keys = [key for _, key in sorted(rows)]
        want |= {k for n, k in enumerate(keys) if any(near not in before for near in keys[max(0, n - 150):n + 1])}
    assert changes.keys() == want
    for key, row in changes.items():
        assert row.late == (key not in before)
        assert (row.old_risk_score, row.old_threshold) == ((None, None) if row.late else (before[key].risk_score, before[key].dynamic_threshold))
    assert repair.repair_archive(spark, path, late).isEmpty()


def test_requests_are_repeated_until_acknowledged(spark):
    lines = spark.range(0, 25, 1, 2).selectExpr("concat('line ', id) AS line")
    with tempfile.TemporaryDirectory() as folder:
        def unsteady(body: bytes) -> int:
            """Made-up store that refuses every request once and loses the next answer."""
            name = os.path.join(folder, hashlib.sha256(body).hexdigest())
            tries = os.path.getsize(name) if os.path.exists(name) else 0
            with open(name, "ab") as f:
                f.write(b"x")
            if tries == 1:
                raise TimeoutError
            return 204 if tries else 503

        requests = LP.deliver(lines, unsteady, per_request=10, wait=0).collect()
    assert sorted(r.body.decode().count("\n") for r in requests) == [2, 3, 10, 10]
    assert sorted("".join(r.body.decode() for r in requests).splitlines()) == sorted(f"line {i}" for i in range(25))
    with pytest.raises(Exception, match="not acknowledged"):
        LP.deliver(lines, lambda body: 500, per_request=10, retries=2, wait=0)


def test_delivery_accounts_for_every_trade(spark, sf0001):
    got = {r.symbol: (r.lines, r.maker_lines, r.volume) for r in jobs.send_line_protocol(spark, sf0001, now_ms=0).collect()}
    log = L.for_group(src.trade_log(spark, sf0001), src.subscriptions(spark, sf0001), "tick-table-writer")
    want = C.coerced_trades(log, 0).groupBy("symbol").agg(F.count("*"), F.sum("is_buyer_maker"), F.sum("quantity")).collect()
    assert got.keys() == {r[0] for r in want}
    assert all(got[s][:2] == (n, m) and _close(got[s][2], q) for s, n, m, q in want)
    odd = LP.received(spark.createDataFrame([(b"trades,symbol=A\\,\\ \\=B price=1.0,quantity=2.5,is_buyer_maker=1i 5\n",)], "body binary"))
    assert [tuple(r) for r in odd.collect()] == [("A, =B", 2.5, 1)]


def test_archives_hold_the_scores_of_the_subscribed_trades(spark, sf0001):
    log = L.for_group(src.trade_log(spark, sf0001), src.subscriptions(spark, sf0001), "risk-scorer")
    scored = S.score(L.features(log), chunk_rows=None, dedupe=False)
    assert _rows(jobs.log_to_indicators(spark, sf0001)) == _rows(scored.select(*schemas.INDICATORS.fieldNames()))
    assert _rows(jobs.log_to_alerts(spark, sf0001)) == _rows(S.alerts(scored).select(*jobs.ALERT_COLUMNS))


def test_invalid_text_after_a_value_rejects_the_frame(spark):
    good = json.dumps({"stream": "x", "data": {"s": "X", "p": "1", "q": "1", "T": 1}})
    frames = [good, good + " ", good + ',"~end~"]garbage', good + ',"~end~"', good + "x", '{"~end~": 1}', '"~end~"', "[1]", "[1],2"]
    reasons = [r.reject_reason for r in FR.parsed(spark.createDataFrame([(None, f) for f in frames], "landed_at timestamp, value string")).collect()]
    assert reasons == [None, None, *["malformed_json"] * 3, *["not_envelope"] * 3, "malformed_json"]
