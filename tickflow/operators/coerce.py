"""Coercion of log records into trade-table rows, as the table writer does it.

Each distinct record gets either a full trade row or exactly one reject
reason, checked in this order:

1. ``malformed_json`` — the value is not UTF-8 JSON text of an object;
2. ``bad_symbol`` — ``symbol`` is present but not a string (absent gives ``UNKNOWN``);
3. ``bad_number`` — ``price`` or ``quantity`` is present but not a finite number
   or decimal text (absent gives 0.0), or ``trade_time`` is present but not a
   JSON integer or integer text (absent gives the ``now`` argument) or lies
   outside the years 1 to 9999 in milliseconds;
4. ``bad_flag`` — ``is_buyer_maker`` is not true/false, 1/0 or the text
   true/false in any case (absent or null gives 0).

The writer's quirks are fixed here on purpose: the text ``"false"`` is 0,
not 1, and a null symbol or a non-finite number is rejected instead of being
stored or silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import json as J
from tickflow.functions import time as TM
from tickflow.functions.rows import keep_where
from tickflow.operators.log import RECORD_KEY, distinct_records, with_json

REASONS = ("malformed_json", "bad_symbol", "bad_number", "bad_flag")


def _flag(text: Column) -> Column:
    """Maker flag as 0/1; -1 marks a value that cannot be read.  ``text`` is the value as lower-case text."""
    key = "is_buyer_maker"
    return (
        F.when(~J.present(key) | J.is_null(key), F.lit(0))
        .when(text == F.when(J.is_integer(key), "1").otherwise("true"), F.lit(1))
        .when(text == F.when(J.is_integer(key), "0").otherwise("false"), F.lit(0))
        .otherwise(F.lit(-1))
    )


def outcomes(log: DataFrame, now_ms: int | None = None, keep=()) -> DataFrame:
    """Every record with its coerced fields and ``reject_reason`` (null if accepted).

    ``now_ms`` replaces an absent trade time; it defaults to the wall clock,
    read once when the plan is built so every row and every retry agree.
    Landed copies are not removed here; callers do it on the narrowest form.
    Columns named in ``keep`` are passed through unchanged.
    """
    keep = list(keep)
    now = TM.now_ms() if now_ms is None else int(now_ms)
    parsed = with_json(log.select(*RECORD_KEY, "value", *keep),
                       ["symbol", "price", "quantity", "trade_time", "is_buyer_maker", "trade_id"])
    parsed = parsed.withColumn("_maker", F.lower(J.any_text_of("is_buyer_maker")))
    symbol = F.when(~J.present("symbol"), F.lit("UNKNOWN")).otherwise(J.string_of("symbol"))
    staged = parsed.select(
        *RECORD_KEY,
        "value",
        *keep,
        J.is_object_kind(F.col("_kind")).alias("_object"),
        symbol.alias("symbol"),
        F.when(~J.present("price"), F.lit(0.0)).otherwise(J.double_of("price")).alias("_price"),
        F.when(~J.present("quantity"), F.lit(0.0)).otherwise(J.double_of("quantity")).alias("_quantity"),
        F.when(~J.present("trade_time"), F.lit(now).cast("long")).otherwise(J.integer_of("trade_time")).alias("_trade_time"),
        _flag(F.col("_maker")).alias("_flag"),
        J.long_of("trade_id").alias("trade_id"),
    )
    staged = staged.select(
        "*", J.only_finite(F.col("_price")).alias("price"), J.only_finite(F.col("_quantity")).alias("quantity"),
        TM.calendar_ms(F.col("_trade_time")).alias("trade_time"),
    )
    reason = (
        F.when(~F.col("_object"), F.lit("malformed_json"))
        .when(F.col("symbol").isNull(), F.lit("bad_symbol"))
        .when(F.col("price").isNull() | F.col("quantity").isNull() | F.col("trade_time").isNull(), F.lit("bad_number"))
        .when(F.col("_flag") < 0, F.lit("bad_flag"))
    )
    return staged.select(
        *RECORD_KEY,
        "value",
        *keep,
        F.upper("symbol").alias("symbol"),
        "price",
        "quantity",
        F.col("_flag").alias("is_buyer_maker"),
        "trade_time",
        TM.ms_to_timestamp(F.col("trade_time")).alias("timestamp"),
        "trade_id",
        TM.ms_to_date_string(F.col("trade_time")).alias("trade_date"),
        reason.alias("reject_reason"),
    )


def accepted(outcome: DataFrame) -> DataFrame:
    """Accepted records as trade-table rows, keyed by their log position."""
    return keep_where(outcome, F.col("reject_reason").isNull()).select(
        *RECORD_KEY, "symbol", "price", "quantity", "is_buyer_maker", "trade_time", "timestamp", "trade_id", "trade_date"
    )


def rejected(outcome: DataFrame) -> DataFrame:
    """Rejected records with their raw value and single reason."""
    return keep_where(outcome, F.col("reject_reason").isNotNull()).select(*RECORD_KEY, "value", "reject_reason")


def coerced_trades(log: DataFrame, now_ms: int | None = None) -> DataFrame:
    """Accepted trade rows of every distinct log record."""
    return distinct_records(accepted(outcomes(log, now_ms)))


def coerce_rejects(log: DataFrame, now_ms: int | None = None) -> DataFrame:
    """Records the table writer cannot coerce, each with one reason."""
    return distinct_records(rejected(outcomes(log, now_ms)))


def ingest_counts(log: DataFrame, now_ms: int | None = None) -> DataFrame:
    """Per topic, the number of distinct records accepted and rejected by reason."""
    o = distinct_records(outcomes(log, now_ms).select(*RECORD_KEY, "reject_reason"))
    return o.groupBy("topic", F.coalesce("reject_reason", F.lit("accepted")).alias("outcome")).agg(
        F.count("*").alias("records")
    )


def dedup_log_trades(log: DataFrame, now_ms: int | None = None) -> DataFrame:
    """One row per ``(symbol, trade_id)`` for trades the producer published more than once.

    Values come from the copy at the smallest ``(topic, partition, offset)``;
    ``copies`` counts the distinct accepted records of the pair.  Both steps
    aggregate map-side before their shuffle, so a trade retried many times
    (or a record landed many times) never gathers its rows in one task.
    """
    acc = accepted(outcomes(log, now_ms)).where(F.col("trade_id").isNotNull())
    pos = F.struct(*RECORD_KEY)
    per_record = acc.groupBy("symbol", "trade_id", *RECORD_KEY).agg(
        F.min(F.struct("price", "quantity", "is_buyer_maker", "timestamp")).alias("v")
    )
    return per_record.groupBy("symbol", "trade_id").agg(
        F.min_by("v", pos).alias("v"), F.count("*").alias("copies")
    ).select("symbol", "trade_id", "v.price", "v.quantity", "v.is_buyer_maker", "v.timestamp", "copies")
