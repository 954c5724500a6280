"""Frame validation, log decoding and table-writer coercion on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from tickflow.operators import coerce as C
from tickflow.operators import frames as FR
from tickflow.operators import log as L

LANDED = dt.datetime(2026, 1, 1, 12, 0, 0)

# Made-up frames for the test, one per rule, in the order the rules are checked.
FRAMES = {
    "truncated": ('{"stream":"btcusdt@trade","data":{"e":"trade","p":"1', "malformed_json"),
    "reply": ('{"result":null,"id":1}', "not_envelope"),
    "list": ("[1, 2]", "not_envelope"),
    "data_string": ('{"stream":"x","data":"oops"}', "bad_payload"),
    "data_null": ('{"stream":"x","data":null}', "bad_payload"),
    "symbol_null": ('{"stream":"x","data":{"s":null,"p":"1","q":"1","T":1}}', "bad_payload"),
    "symbol_number": ('{"stream":"x","data":{"s":5,"p":"1","q":"1","T":1}}', "bad_payload"),
    "no_price": ('{"stream":"x","data":{"s":"BTCUSDT","q":"1","T":1}}', "missing_field"),
    "null_price": ('{"stream":"x","data":{"s":"BTCUSDT","p":null,"q":"1","T":1}}', None),
    "no_symbol": ('{"stream":"x","data":{"p":"1","q":"2","T":3}}', None),
    "full": ('{"stream":"btcusdt@trade","data":{"e":"trade","E":11,"s":"BtcUsdt","t":7,"p":"66988.80",'
             '"q":0.5,"b":1,"a":2,"T":10,"m":true,"M":true,"x":"extra"}}', None),
}


def _frames(spark):
    rows = [(LANDED, v) for v, _ in FRAMES.values()]
    return spark.createDataFrame(rows, "landed_at timestamp, value string")


def test_each_frame_gets_one_outcome(spark):
    got = sorted((r.value, r.reject_reason) for r in FR.rejects(_frames(spark)).collect())
    want = sorted((v, reason) for v, reason in FRAMES.values() if reason)
    assert got == want
    counts = {r.outcome: r.frames for r in FR.reject_counts(_frames(spark)).collect()}
    assert sum(counts.values()) == len(FRAMES)
    assert counts["accepted"] == 3


def test_normalize_keeps_case_sensitive_keys(spark):
    rows = {r.symbol: r for r in FR.normalize(_frames(spark)).collect()}
    full = rows["BtcUsdt"]
    assert (full.event_type, full.timestamp, full.trade_id, full.trade_time) == ("trade", 11, 7, 10)
    assert (full.price, full.quantity, full.buyer_id, full.seller_id, full.is_buyer_maker) == ("66988.80", "0.5", 1, 2, True)
    assert rows[None].price == "1"


def test_to_log_routes_and_keeps_types(spark):
    recs = {r.topic: r for r in FR.to_log(_frames(spark)).collect()}
    assert set(recs) == {"crypto_trades_btcusdt", "crypto_trades_unknown"}
    full = [r for r in FR.to_log(_frames(spark)).collect() if r.value and b"66988.80" in r.value][0]
    body = json.loads(bytes(full.value).decode())
    assert list(body) == ["event_type", "timestamp", "symbol", "trade_id", "price", "quantity", "buyer_id",
                          "seller_id", "trade_time", "is_buyer_maker"]
    assert body["price"] == "66988.80" and body["quantity"] == 0.5 and body["is_buyer_maker"] is True
    assert bytes(full.key) == b"btcusdt"
    null_price = [json.loads(bytes(r.value).decode()) for r in FR.to_log(_frames(spark)).collect()]
    assert any(b["price"] is None for b in null_price)


# Made-up log values for the test, with the outcome the writer gives each.
RECORDS = [
    (b'{"symbol":"btcusdt","price":"1.5","quantity":"2","trade_time":1000,"is_buyer_maker":"false"}', None),
    (b'{"symbol":"ETHUSDT","price":" 12.5 ","quantity":3,"trade_time":"2000","is_buyer_maker":"TRUE"}', None),
    (b'{"price":"1","quantity":"1","trade_time":1,"is_buyer_maker":1}', None),
    (b'{"symbol":"X","trade_time":5}', None),
    (b'{"symbol":null,"price":"1","quantity":"1","trade_time":1}', "bad_symbol"),
    (b'{"symbol":"X","price":"abc","quantity":"1","trade_time":1}', "bad_number"),
    (b'{"symbol":"X","price":"NaN","quantity":"1","trade_time":1}', "bad_number"),
    (b'{"symbol":"X","price":"1,234.50","quantity":"1","trade_time":1}', "bad_number"),
    (b'{"symbol":"X","price":"1","quantity":"Infinity","trade_time":1}', "bad_number"),
    (b'{"symbol":"X","price":"1","quantity":"1","trade_time":"12.5"}', "bad_number"),
    (b'{"symbol":"X","price":"1","quantity":"1","trade_time":null}', "bad_number"),
    (b'{"symbol":"X","price":"1","quantity":"1","trade_time":1,"is_buyer_maker":"yes"}', "bad_flag"),
    (b'{"symbol":"X","price":"1","quantity":"1","trade_time":1,"is_buyer_maker":2}', "bad_flag"),
    (b'[1,2]', "malformed_json"),
    (b'{"symbol":"X","pri', "malformed_json"),
    (b"\xc3\x28", "malformed_json"),
    (b"", "malformed_json"),
    (None, "malformed_json"),
]

LOG_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _log(spark, records, copies=1):
    rows = []
    for i, (v, _) in enumerate(records):
        for _ in range(copies):
            rows.append((b"k", v, "crypto_trades_x", 0, i, LANDED, 0))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_coercion_outcomes(spark):
    now = 1_777_000_000_000
    log = _log(spark, RECORDS, copies=2)
    acc = {r.offset: r for r in C.coerced_trades(log, now).collect()}
    rej = {r.offset: r.reject_reason for r in C.coerce_rejects(log, now).collect()}
    assert set(acc) | set(rej) == set(range(len(RECORDS))) and not set(acc) & set(rej)
    for i, (_, reason) in enumerate(RECORDS):
        assert rej.get(i) == reason, (i, RECORDS[i])
    assert (acc[0].symbol, acc[0].price, acc[0].is_buyer_maker, acc[0].trade_date) == ("BTCUSDT", 1.5, 0, "1970-01-01")
    assert (acc[1].price, acc[1].quantity, acc[1].trade_time, acc[1].is_buyer_maker) == (12.5, 3.0, 2000, 1)
    assert (acc[2].symbol, acc[2].is_buyer_maker) == ("UNKNOWN", 1)
    assert (acc[3].price, acc[3].quantity, acc[3].is_buyer_maker) == (0.0, 0.0, 0)
    counts = {r.outcome: r.records for r in C.ingest_counts(log, now).collect()}
    assert sum(counts.values()) == len(RECORDS)


def test_absent_trade_time_takes_now(spark):
    log = _log(spark, [(b'{"symbol":"X","price":"1","quantity":"1"}', None)])
    row = C.coerced_trades(log, 1_777_000_000_123).first()
    assert row.trade_time == 1_777_000_000_123 and row.trade_date == "2026-04-24"


def test_decode_types_and_copies(spark):
    records = [
        (b'{"event_type":"trade","timestamp":5,"symbol":"X","trade_id":"7","price":66988.80,"quantity":"0.1",'
         b'"buyer_id":null,"trade_time":9,"is_buyer_maker":"true"}', None),
        (b'"just a string"', None),
    ]
    rows = L.decode(_log(spark, records, copies=3)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.timestamp, r.trade_id, r.price, r.quantity, r.buyer_id, r.is_buyer_maker) == (5, None, "66988.80", "0.1",
                                                                                           None, None)


def test_features_keep_only_scorable_records(spark):
    records = [
        (b'{"symbol":"X","price":"1.0","trade_time":1500}', None),
        (b'{"symbol":"X","price":"abc","trade_time":1500}', None),
        (b'{"symbol":"X","price":"1.0","trade_time":"1500"}', None),
        (b'{"symbol":5,"price":"1.0","trade_time":1500}', None),
        (b'{"symbol":"x","price":2,"quantity":"bad","trade_time":2500,"trade_id":3}', None),
    ]
    rows = sorted(L.features(_log(spark, records)).collect(), key=lambda r: r.offset)
    assert [r.offset for r in rows] == [0, 4]
    assert rows[1].symbol == "x" and rows[1].quantity is None and rows[1].price == 2.0
    assert rows[0].event_time == dt.datetime(1970, 1, 1, 0, 0, 1) and rows[0].row_date == "1970-01-01"
