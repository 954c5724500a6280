"""Raw exchange frames: validation, normalisation and routing to the trade log.

A frame is accepted when its text parses as a JSON object holding both
``stream`` and ``data``, ``data`` is an object, its symbol ``s`` is absent or
a string, and the keys ``p``, ``q`` and ``T`` are present (a null value
passes).  Every other frame gets exactly one reason, the first that applies:

1. ``malformed_json`` — not valid JSON;
2. ``not_envelope`` — valid JSON, but not an object with both ``stream`` and ``data``;
3. ``bad_payload`` — ``data`` is not an object, or ``s`` is present but null or not a string;
4. ``missing_field`` — ``p``, ``q`` or ``T`` is absent.

Accepted frames are renamed from the exchange's one-letter keys to the ten
named record fields and routed to topic ``prefix + lower(symbol)``, or
``prefix + "unknown"`` when the frame had no symbol.  All of it is a single
narrow stage: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import json as J
from tickflow.functions.rows import keep_where
from tickflow.schemas import FRAME_KEYS

TOPIC_PREFIX = "crypto_trades_"
UNKNOWN_KEY = "unknown"

#: Topic of refused frames in a published log; it does not begin with the prefix of trade topics.
REJECTS_TOPIC = "rejected_frames"
OUTCOMES = ("accepted", "malformed_json", "not_envelope", "bad_payload", "missing_field")

_STRING_FIELDS = ("event_type", "symbol")
_TEXT_FIELDS = ("price", "quantity")
_BOOLEAN_FIELDS = ("is_buyer_maker",)


PAYLOAD_KEYS = list(FRAME_KEYS.values())


def parsed(frames: DataFrame) -> DataFrame:
    """Add the frame parse, its payload fields and ``reject_reason``.

    Adds ``_json`` and ``_kind`` (the frame), ``_v_/_k_stream`` and
    ``_v_/_k_data`` (the envelope), ``_dkind`` (the payload's type) and
    ``_v_d_<key>`` / ``_k_d_<key>`` for each payload key.
    """
    p = J.extract(J.with_parsed(frames, "value"), "_json", ["stream", "data"])
    p = p.withColumn("_dkind", F.col(J.kind_col("data")))
    p = J.extract(p, J.value_col("data"), PAYLOAD_KEYS, prefix="d_")
    envelope = J.is_object_kind(F.col("_kind")) & J.present("stream") & J.present("data")
    payload_ok = J.is_object_kind(F.col("_dkind")) & (~J.present("s", "d_") | J.is_string("s", "d_"))
    fields_ok = J.present("p", "d_") & J.present("q", "d_") & J.present("T", "d_")
    reason = (
        F.when(F.col("_json").isNull(), F.lit("malformed_json"))
        .when(~envelope, F.lit("not_envelope"))
        .when(~payload_ok, F.lit("bad_payload"))
        .when(~fields_ok, F.lit("missing_field"))
    )
    return p.withColumn("reject_reason", reason)


def envelopes(frames: DataFrame) -> DataFrame:
    """Frames that are JSON objects with both ``stream`` and ``data``, both parts exposed."""
    p = J.extract(J.with_parsed(frames, "value"), "_json", ["stream", "data"])
    keep = J.is_object_kind(F.col("_kind")) & J.present("stream") & J.present("data")
    out = p.select(
        "landed_at",
        J.string_of("stream").alias("stream"),
        F.when(~J.is_null("data"), F.to_json(F.col(J.value_col("data")))).alias("data"),
        keep.alias("_keep"),
    )
    return keep_where(out, F.col("_keep")).drop("_keep")


def rejects(frames: DataFrame) -> DataFrame:
    """Frames the ingest job refuses, each with its single reason."""
    return rejects_from_parsed(parsed(frames))


def rejects_from_parsed(parsed_frames: DataFrame) -> DataFrame:
    """Refused frames from frames already passed through :func:`parsed`."""
    return keep_where(parsed_frames.select("landed_at", "value", "reject_reason"), F.col("reject_reason").isNotNull())


def reject_counts(frames: DataFrame) -> DataFrame:
    """Frames per outcome: ``accepted`` or a reject reason."""
    p = parsed(frames)
    return p.groupBy(F.coalesce("reject_reason", F.lit("accepted")).alias("outcome")).agg(F.count("*").alias("frames"))


def accepted(frames: DataFrame) -> DataFrame:
    """Accepted frames, still carrying their parsed payload columns."""
    return keep_where(parsed(frames), F.col("reject_reason").isNull())


def _field(raw: Column, name: str) -> Column:
    key = FRAME_KEYS[name]
    if name in _STRING_FIELDS:
        return J.string_of(key, "d_")
    if name in _TEXT_FIELDS:
        return J.text_of(key, raw, "d_", ("data",))
    if name in _BOOLEAN_FIELDS:
        return J.boolean_of(key, "d_")
    return J.long_of(key, "d_")


def normalize(frames: DataFrame) -> DataFrame:
    """Accepted frames as the ten named, typed record fields (``M`` and extra keys dropped)."""
    a = accepted(frames)
    return a.select("landed_at", *[_field(F.col("value"), name).alias(name) for name in FRAME_KEYS])


def routing_key() -> Column:
    """Lower-case symbol, or ``unknown`` when the frame had none."""
    return F.coalesce(F.lower(J.string_of("s", "d_")), F.lit(UNKNOWN_KEY))


def record_json() -> Column:
    """The log value: a JSON object of exactly the ten record keys.

    Values keep their JSON type and content; an absent key is written as null.
    """
    parts = []
    for i, (name, key) in enumerate(FRAME_KEYS.items()):
        parts.append(F.lit(("{" if i == 0 else ",") + '"' + name + '":'))
        parts.append(J.json_of(key, F.col("value"), "d_", ("data",)))
    parts.append(F.lit("}"))
    return F.concat(*parts)


def to_log(frames: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Accepted frames as keyed log records ``(topic, key, value, landed_at)``."""
    return to_log_from_parsed(parsed(frames), prefix)


def to_log_from_parsed(parsed_frames: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Log records from frames already passed through :func:`parsed`."""
    a = keep_where(parsed_frames, F.col("reject_reason").isNull()).withColumn("_key", routing_key())
    k = F.col("_key")
    return a.select(
        F.concat(F.lit(prefix), k).alias("topic"),
        F.encode(k, "UTF-8").alias("key"),
        F.encode(record_json(), "UTF-8").alias("value"),
        "landed_at",
    )


def published(frames: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Every frame as one log record ``(topic, key, value, landed_at)``.

    Accepted frames go to their symbol's topic.  Refused ones go to
    ``REJECTS_TOPIC`` as they came, with their reason as key, so that one write
    covers both.  Other columns of ``frames`` pass through.
    """
    own = [c for c in frames.columns if c not in ("value", "landed_at")]
    accepted = F.col("reject_reason").isNull()
    rows = parsed(frames).withColumn("_key", F.coalesce("reject_reason", routing_key()))
    return rows.select(
        F.when(accepted, F.concat(F.lit(prefix), F.col("_key"))).otherwise(F.lit(REJECTS_TOPIC)).alias("topic"),
        F.encode("_key", "UTF-8").alias("key"),
        F.encode(F.when(accepted, record_json()).otherwise(F.col("value")), "UTF-8").alias("value"),
        "landed_at", *own)


def routed_topic_counts(frames: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Accepted frames per destination topic and routing key."""
    a = accepted(frames).withColumn("_key", routing_key())
    k = F.col("_key")
    return a.groupBy(F.concat(F.lit(prefix), k).alias("topic"), k.alias("key")).agg(F.count("*").alias("frames"))


def duplicate_frames(frames: DataFrame) -> DataFrame:
    """Frame texts landed more than once, with their copy count and landing bounds."""
    return (
        frames.groupBy("value")
        .agg(F.count("*").alias("copies"), F.min("landed_at").alias("first_landed_at"),
             F.max("landed_at").alias("last_landed_at"))
        .where(F.col("copies") >= 2)
    )


def field_history(frames: DataFrame) -> DataFrame:
    """Each field of the frames' payloads with every JSON type it had, how often, and when first and last.

    Shows when the exchange adds, drops or retypes a field.  Frames whose payload
    is an object count, accepted or not.  Of a field written twice, the last counts.
    """
    payload = J.extract(J.with_parsed(frames.select("landed_at", "value"), "value"), "_json", ["data"])
    typed = payload.select("landed_at", F.col(J.value_col("data")).alias("data"),
                           (J.is_object_kind(F.col("_kind")) & J.is_object_kind(F.col(J.kind_col("data")))).alias("_object"))
    fields = keep_where(typed, F.col("_object")).select(
        "landed_at", F.explode(F.try_variant_get("data", "$", "map<string,variant>")).alias("field", "_value"))
    named = fields.select("landed_at", "field", J.kind(F.col("_value")).alias("_kind")).select(
        "landed_at", "field", J.json_type(F.col("_kind")).alias("json_type"))
    return named.groupBy("field", "json_type").agg(
        F.count("*").alias("frames"), F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
