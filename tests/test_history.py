"""Candles of old days, lost trades and changes of frame fields against plain versions.

All trades, records and frames here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.operators import frames as FR
from tickflow.operators import insights as I
from tickflow.plans import history
from tickflow.sources import versions

UTC = dt.timezone.utc
FIRST = dt.datetime(2026, 5, 1, 23, 58, tzinfo=UTC)


def _trades(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(rng.choice(["A", "a", "B"]), rng.choice([1.0, 2.5, 3.0, 0.0, math.nan, math.inf]), float(rng.randrange(4)), rng.randrange(2),
             FIRST + dt.timedelta(seconds=rng.randrange(240) + 86_400 * rng.randrange(3)), rng.choice([None, 1, 2, 3])) for _ in range(n)]
    return rows + rows[:9]


def _plain_candles(rows: list[tuple]) -> dict:
    newest = max(r[4] for r in rows).date()
    minutes = defaultdict(list)
    for r in rows:
        if r[4].date() < newest:
            minutes[r[0], r[4].replace(second=0)].append(r)
    out = {}
    for key, group in minutes.items():
        ticks = sorted((t, i is not None, i or 0, p) for _, p, _, _, t, i in group if math.isfinite(p) and p > 0)
        prices = [t[3] for t in ticks] or [None]
        out[key] = (prices[0], max(prices) if ticks else None, min(prices) if ticks else None, prices[-1], len(group),
                    sum(r[2] for r in group), sum(r[2] for r in group if r[3] == 1))
    return out


def _candles(spark, folder) -> dict:
    rows = history.candles(spark, folder).withColumn("time", F.unix_seconds("time")).collect()
    assert len({r[:2] for r in rows}) == len(rows)
    return {(r.symbol, dt.datetime.fromtimestamp(r.time, UTC)): tuple(r)[2:] for r in rows}


def test_candles_do_not_depend_on_the_runs(spark, monkeypatch):
    rows = _trades(400, 3)
    frame = lambda part: spark.createDataFrame(part, schemas.TRADES)
    folder = tempfile.mkdtemp(prefix="history-", dir="/tmp")
    by_day = sorted(rows[:300], key=lambda r: r[4])
    replace = versions.replace

    def stopped(*_):
        raise OSError("made up for the test")

    # Two runs in order of time, then one with late trades of every day, stopped once before its end.
    history.add_to_history(frame(by_day[:150]), folder)
    history.add_to_history(frame(by_day[150:]), folder)
    seen = _candles(spark, folder)
    monkeypatch.setattr(versions, "replace", stopped)
    with pytest.raises(OSError):
        history.add_to_history(frame(rows[300:]), folder)
    assert _candles(spark, folder) == seen
    monkeypatch.setattr(versions, "replace", replace)
    history.add_to_history(frame(rows[300:]), folder)

    want = _plain_candles(rows)
    assert _candles(spark, folder) == want
    kept = history.recent_trades(spark, folder)
    assert kept.count() + sum(c[4] for c in want.values()) == len(rows)
    history.add_to_history(frame([]), folder)
    assert _candles(spark, folder) == want


def test_an_empty_history_has_no_candles(spark):
    folder = tempfile.mkdtemp(prefix="history-", dir="/tmp")
    history.add_to_history(spark.createDataFrame([], schemas.TRADES), folder)
    assert history.candles(spark, folder).count() == 0


def test_lost_trades_are_runs_of_missing_ids(spark, monkeypatch):
    monkeypatch.setattr(I, "ID_STRETCH", 10)
    rng = random.Random(5)
    records = [({"symbol": rng.choice(["ab", "AB", "c"]), "trade_id": rng.randrange(-60, 60), "trade_time": rng.choice([None, rng.randrange(99)]),
                 "price": "abc"}) for _ in range(70)] + [{"symbol": "AB", "trade_id": 500, "trade_time": 7}, {"symbol": None, "trade_id": 70}, {"trade_id": 71}]
    values = [json.dumps(r).encode() for r in records] + [b'{"symbol": "C", "trade_id": 90', b"[]", None]
    present: dict = defaultdict(dict)
    for r in records:
        if r.get("symbol"):
            times = present[r["symbol"].upper()]
            times[r["trade_id"]] = min([t for t in (times.get(r["trade_id"]), r["trade_time"]) if t is not None], default=None)
    want = {(s, a + 1, b - 1, b - a - 1, times[a], times[b])
            for s, times in present.items() for a, b in zip(sorted(times), sorted(times)[1:]) if b > a + 1}
    got = I.lost_trades(spark.createDataFrame([(v,) for v in values], "value binary")).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_field_history_names_each_type(spark):
    at = lambda s: dt.datetime(2026, 5, 1, tzinfo=UTC) + dt.timedelta(seconds=s)
    texts = ['{"data": {"e": 1, "E": "x", " e": null, "n": {"inner": 1}}}', '{"data": {"e": 1.5, "E": "y", "l": [1], "b": true}, "stream": 1}',
             '{"data": {"e": "1", "e": 1e300}}', '{"data": []}', '{"data": {"e": 1}', "[]", '{"Data": {"z": 1}}', '{"data": {}}', '{"data": {"": {}}}']
    got = FR.field_history(spark.createDataFrame([(at(i), t) for i, t in enumerate(texts)], schemas.EXCHANGE_FRAMES))
    seconds = [F.unix_seconds(c) - int(at(0).timestamp()) for c in ("first_landed_at", "last_landed_at")]
    assert {tuple(r) for r in got.select("field", "json_type", "frames", *seconds).collect()} == {
        ("e", "number", 3, 0, 2), ("E", "string", 2, 0, 1), (" e", "null", 1, 0, 0), ("n", "object", 1, 0, 0),
        ("l", "array", 1, 1, 1), ("b", "boolean", 1, 1, 1), ("", "object", 1, 8, 8)}
