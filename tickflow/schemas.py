"""Explicit schemas for every source, record and sink.

Sources are always read with these schemas, never inferred, so a malformed
file fails fast and streams can be started before any data lands.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRADE_LOG = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TRADES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("is_buyer_maker", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("trade_id", T.LongType()),
])

EXCHANGE_FRAMES = T.StructType([
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TOPICS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("partitions", T.IntegerType()),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
])

BAND_STEPS = T.StructType([
    T.StructField("panel", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

# Exchange payload keys, in record order, for each named record field.
FRAME_KEYS = {
    "event_type": "e",
    "timestamp": "E",
    "symbol": "s",
    "trade_id": "t",
    "price": "p",
    "quantity": "q",
    "buyer_id": "b",
    "seller_id": "a",
    "trade_time": "T",
    "is_buyer_maker": "m",
}

INDICATORS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("trade_time", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("dynamic_threshold", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
])

TRADE_TABLE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("is_buyer_maker", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("trade_date", T.StringType()),
])
