"""Operators over the keyed trade log: decoding, subscriptions and topic views.

The log is the largest input.  Every operator here narrows it (drops the raw
value as soon as it has been decoded) before any shuffle, and removes landed
copies of a record — rows equal in ``(topic, partition, offset)`` — on that
narrow form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import json as J
from tickflow.functions.rows import keep_where
from tickflow.functions import time as TM

RECORD_KEY = ["topic", "partition", "offset"]

def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per ``(topic, partition, offset)``.

    Rows equal in those keys are landed copies of one record, identical in
    every column, so removing duplicate rows keeps exactly one per record.
    Grouping on all columns keeps the aggregate hash-based (no sort) and
    collapses copies map-side before the shuffle.
    """
    return df.distinct()


RECORD_FIELDS = ["event_type", "timestamp", "symbol", "trade_id", "price", "quantity", "buyer_id", "seller_id",
                 "trade_time", "is_buyer_maker"]
_STRING_FIELDS = {"event_type", "symbol"}
_TEXT_FIELDS = {"price", "quantity"}


def with_json(log: DataFrame, keys=RECORD_FIELDS) -> DataFrame:
    """Add ``_text`` (the value as UTF-8 text, or null), ``_kind`` (its JSON
    type) and each key's value and type, read without copying the record."""
    t = log.withColumn("_text", J.utf8_text(F.col("value")))
    return J.extract(J.with_value(t, "_text"), "_whole", keys, at=J.VALUE).drop("_whole")


def typed_field(name: str, raw: Column) -> Column:
    """One record field, null unless its JSON type fits the declared type."""
    if name in _STRING_FIELDS:
        return J.string_of(name)
    if name in _TEXT_FIELDS:
        return J.text_of(name, raw)
    if name == "is_buyer_maker":
        return J.boolean_of(name)
    return J.long_of(name)


def decode(log: DataFrame) -> DataFrame:
    """Log records as the ten-field typed trade record.

    One row per distinct record whose value is UTF-8 JSON text of an object;
    a field that is absent, null or of another JSON type is null.
    """
    parsed = with_json(log.select(*RECORD_KEY, "value"))
    typed = parsed.select(
        *RECORD_KEY, J.is_object_kind(F.col("_kind")).alias("_object"),
        *[typed_field(n, F.col("_text")).alias(n) for n in RECORD_FIELDS],
    )
    out = keep_where(typed, F.col("_object")).drop("_object")
    return distinct_records(out)


def features(log: DataFrame, dedupe: bool = True, with_log_time: bool = False) -> DataFrame:
    """Decode log records into scoring features.

    A record is kept when its value is a JSON object whose ``symbol`` is a
    string, whose ``price`` is a finite number (a JSON number or decimal text)
    and whose ``trade_time`` is a JSON integer of the years 1 to 9999 in
    milliseconds.  ``event_time`` is the trade
    time cut to the whole second; ``row_date`` is its UTC date.

    ``dedupe=False`` leaves landed copies in, for callers that remove them on
    a shuffle they need anyway; ``with_log_time`` keeps the record's append
    time as ``log_timestamp``.
    """
    extra = ["timestamp"] if with_log_time else []
    parsed = with_json(log.select(*RECORD_KEY, "value", *extra),
                       ["symbol", "trade_id", "trade_time", "price", "quantity", "is_buyer_maker"])
    typed = parsed.select(
        *RECORD_KEY,
        J.string_of("symbol").alias("symbol"),
        J.long_of("trade_id").alias("trade_id"),
        J.long_of("trade_time").alias("trade_time"),
        J.double_of("price").alias("_price"),
        J.double_of("quantity").alias("_quantity"),
        J.boolean_of("is_buyer_maker").alias("is_buyer_maker"),
        *[F.col(c).alias("log_timestamp") for c in extra],
    )
    typed = typed.select(
        *RECORD_KEY, "symbol", "trade_id", TM.calendar_ms(F.col("trade_time")).alias("trade_time"),
        J.only_finite(F.col("_price")).alias("price"),
        J.only_finite(F.col("_quantity")).alias("quantity"),
        "is_buyer_maker", *(["log_timestamp"] if extra else []),
    )
    kept = keep_where(typed, F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("trade_time").isNotNull())
    out = kept.withColumn("event_time", TM.ms_to_second(F.col("trade_time"))).withColumn(
        "row_date", TM.ms_to_date_string(F.col("trade_time"))
    )
    return distinct_records(out) if dedupe else out


def for_group(log: DataFrame, subscriptions: DataFrame, group_id: str) -> DataFrame:
    """Only the log records of the topics ``group_id`` subscribes to.

    The planner broadcasts the topics when their measured size is small.
    """
    topics = subscriptions.where(F.col("group_id") == group_id).select("topic").distinct()
    return log.join(topics, "topic", "left_semi").select(log.columns)


def subscribed_records(log: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each distinct record once per consumer group subscribed to its topic.

    The subscription table is small, so the planner broadcasts it by its
    measured size; the log is never shuffled for the join.
    """
    subs = subscriptions.select("group_id", "topic").distinct()
    read = log.join(subs.select("topic").distinct(), "topic", "left_semi")
    recs = distinct_records(read.select(*RECORD_KEY, "key", "value"))
    return recs.join(subs, "topic").select("group_id", *RECORD_KEY, "key", "value")


def topic_message_counts(log: DataFrame, topics: DataFrame) -> DataFrame:
    """Every topic named in ``topics`` or present in the log, with its message count."""
    counts = distinct_records(log.select(*RECORD_KEY)).groupBy("topic").agg(F.count("*").alias("messages"))
    named = topics.select("topic").distinct()
    return (
        named.join(counts, "topic", "full_outer")
        .select("topic", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"))
    )


def unread_topics(log: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Topics holding records that no consumer group reads."""
    subs = subscriptions.select("topic").distinct()
    unread = log.select(*RECORD_KEY, "timestamp").join(subs, "topic", "left_anti")
    return distinct_records(unread).groupBy("topic").agg(
        F.count("*").alias("records"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def topic_head(log: DataFrame, n: int = 5) -> DataFrame:
    """Each topic's first ``n`` records by ``(offset, partition)``.

    Landed copies tie in ``dense_rank``, so the filter keeps at most ``n``
    distinct records per topic.  Spark applies the rank limit inside each map
    task before the shuffle, so a hot topic ships only ``n`` rows per task.
    """
    w = Window.partitionBy("topic").orderBy("offset", "partition")
    ranked = log.select(*RECORD_KEY, "key", "value").withColumn("position", F.dense_rank().over(w))
    head = ranked.where(F.col("position") <= n)
    return distinct_records(head).select(
        "topic", F.col("position").cast("int").alias("position"), "partition", "offset", "key", "value"
    )
