"""Frame queries against a brute-force Python reading of every frame (json.loads)."""

from __future__ import annotations

import collections
import json
import pytest

from tickflow.plans import batch as B
from tickflow.plans import jobs as JB

KEYS = {"event_type": "e", "timestamp": "E", "symbol": "s", "trade_id": "t", "price": "p", "quantity": "q",
        "buyer_id": "b", "seller_id": "a", "trade_time": "T", "is_buyer_maker": "m"}


def _outcome(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed_json", None
    if not isinstance(obj, dict) or "stream" not in obj or "data" not in obj:
        return "not_envelope", None
    d = obj["data"]
    if not isinstance(d, dict) or ("s" in d and not isinstance(d["s"], str)):
        return "bad_payload", None
    if not all(k in d for k in ("p", "q", "T")):
        return "missing_field", None
    return None, d


@pytest.fixture(scope="module")
def frames(spark, sf001):
    return [(r.landed_at, r.value) for r in spark.read.parquet(f"{sf001}/exchange_frames.parquet").collect()]


def test_rejects_and_counts(spark, sf001, frames):
    want = sorted((t, v, _outcome(v)[0]) for t, v in frames if _outcome(v)[0])
    got = sorted((r.landed_at, r.value, r.reject_reason) for r in B.frame_rejects(spark, sf001).collect())
    assert got == want
    counts = collections.Counter(_outcome(v)[0] or "accepted" for _, v in frames)
    assert {r.outcome: r.frames for r in B.frame_reject_counts(spark, sf001).collect()} == dict(counts)


def _typed(d, name):
    key = KEYS[name]
    if key not in d:
        return None
    v = d[key]
    if name in ("event_type", "symbol"):
        return v if isinstance(v, str) else None
    if name in ("price", "quantity"):
        if isinstance(v, str):
            return v
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v)
        return None
    if name == "is_buyer_maker":
        return v if isinstance(v, bool) else None
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def test_normalized_trades(spark, sf001, frames):
    want = []
    for t, v in frames:
        reason, d = _outcome(v)
        if reason is None:
            want.append((t,) + tuple(_typed(d, n) for n in KEYS))
    got = [tuple([r.landed_at] + [getattr(r, n) for n in KEYS]) for r in B.normalized_trades(spark, sf001).collect()]

    def key(row):
        return tuple("" if x is None else str(x) for x in row)

    g = sorted(got, key=key)
    w = sorted(want, key=key)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        for n, x, y in zip(["landed_at", *KEYS], a, b):
            if n in ("price", "quantity") and isinstance(y, float):
                assert float(x) == y, (n, x, y)
            else:
                assert x == y, (n, x, y, a, b)


def test_log_records_and_routing(spark, sf001, frames):
    want = collections.Counter()
    bodies = collections.Counter()
    for t, v in frames:
        reason, d = _outcome(v)
        if reason is None:
            key = d["s"].lower() if "s" in d else "unknown"
            want[("crypto_trades_" + key, key)] += 1
            bodies[json.dumps({n: d.get(k) for n, k in KEYS.items()}, sort_keys=True)] += 1
    got = {(r.topic, r.key): r.frames for r in B.routed_topic_counts(spark, sf001).collect()}
    assert got == dict(want)
    recs = JB.frames_to_log(spark, sf001).collect()
    assert collections.Counter(json.dumps(json.loads(bytes(r.value).decode()), sort_keys=True) for r in recs) == bodies
    assert all(r.topic == "crypto_trades_" + bytes(r.key).decode() for r in recs)


def test_envelopes(spark, sf001, frames):
    want = collections.Counter()
    for t, v in frames:
        try:
            obj = json.loads(v)
        except ValueError:
            continue
        if isinstance(obj, dict) and "stream" in obj and "data" in obj:
            s = obj["stream"] if isinstance(obj["stream"], str) else None
            d = None if obj["data"] is None else json.dumps(obj["data"], sort_keys=True)
            want[(t, s, d)] += 1
    got = collections.Counter(
        (r.landed_at, r.stream, None if r.data is None else json.dumps(json.loads(r.data), sort_keys=True))
        for r in B.frame_envelopes(spark, sf001).collect())
    assert got == want


RECORD_STRINGS = ("event_type", "symbol")


def _record_field(obj, name, text):
    if name not in obj:
        return None
    v = obj[name]
    if name in RECORD_STRINGS:
        return v if isinstance(v, str) else None
    if name in ("price", "quantity"):
        if isinstance(v, str):
            return v
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v)
        return None
    if name == "is_buyer_maker":
        return v if isinstance(v, bool) else None
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None


def test_log_decode(spark, sf001):
    want = {}
    for r in spark.read.parquet(f"{sf001}/trade_log.parquet").collect():
        try:
            obj = json.loads(bytes(r.value).decode("utf-8")) if r.value is not None else None
        except (ValueError, UnicodeDecodeError):
            continue
        if isinstance(obj, dict):
            want[(r.topic, r.partition, r.offset)] = tuple(_record_field(obj, n, None) for n in KEYS)
    got = {(r.topic, r.partition, r.offset): tuple(getattr(r, n) for n in KEYS) for r in B.log_decode(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for n, x, y in zip(KEYS, got[k], w):
            if n in ("price", "quantity") and isinstance(y, float):
                assert float(x) == y, (k, n, x, y)
            else:
                assert x == y, (k, n, x, y)
