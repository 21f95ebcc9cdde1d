"""Decoding queue messages into typed rows, with undecodable ones set aside.

Every message table has the envelope ``seq, part_no, msg_offset, msg_time,
msg_key, value``; ``value`` is the payload text.  A decoder returns a
:class:`Decoded` pair: ``valid`` rows (typed, one per good message,
redelivered copies included) and ``invalid`` rows (``seq``, raw ``value``,
``reason``) for a quarantine table.  Both come from one parse of the payload.

Payload rules:

* sensor readings are comma-separated ``sensorId,value,timestamp``; quotes
  mean nothing, fields after the third are ignored, the value may carry
  spaces around it and may be ``NaN``, the timestamp is an integer of digits.
* user events, orders and customers are JSON objects; required fields must
  be present, non-null and of the right JSON type (a quoted number is not a
  number), other keys are ignored.

Decoders take the names of envelope columns to ``keep`` beside the decoded fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderly.functions.time import millis_to_timestamp

# A decimal number, optionally signed, with an optional exponent, or NaN / Infinity.
DOUBLE_TEXT = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
# An optionally signed integer of digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

USER_EVENT_FIELDS = {"userId": "string", "eventType": "string", "timestamp": "long"}
ORDER_FIELDS = {"orderId": "string", "customerId": "string", "amount": "double", "timestamp": "long"}
CUSTOMER_FIELDS = {"customerId": "string", "name": "string", "email": "string", "timestamp": "long"}


class Decoded(NamedTuple):
    valid: DataFrame
    invalid: DataFrame


def once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    A filter on a projected column is normally pushed beneath the projection
    with the expression copied into it, so a parse used by a validity test
    and by several output fields would run once per use.  Producing the value
    through a generator (``explode`` of a one-element array) keeps later
    filters above it, so the parse runs once.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _split(parsed: DataFrame, reason: Column, valid_cols: list[Column]) -> Decoded:
    tagged = parsed.withColumn("__reason", reason)
    valid = tagged.where(F.col("__reason").isNull()).select(*valid_cols)
    invalid = tagged.where(F.col("__reason").isNotNull()).select(
        "seq", "value", F.col("__reason").alias("reason"))
    return Decoded(valid, invalid)


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failed check, or NULL when all pass."""
    e = None
    for ok, why in reversed(checks):
        e = F.when(~F.coalesce(ok, F.lit(False)), F.lit(why)).otherwise(e if e is not None else F.lit(None))
    return e


def decode_sensor_readings(messages: DataFrame, keep: Sequence[str] = ()) -> Decoded:
    """``seq, sensor_id, value double, ts_ms bigint`` from comma-separated payloads."""
    fields = once(messages.select("seq", "value", *keep), F.split(F.col("value"), ",", -1), "__parts")
    parts = F.col("__parts")
    raw_value = F.trim(F.get(parts, 1), F.lit(" "))
    raw_ts = F.get(parts, 2)
    typed = F.struct(
        F.get(parts, 0).alias("id"),
        F.when(raw_value.rlike(DOUBLE_TEXT), raw_value.try_cast("double")).alias("v"),
        F.when(raw_ts.rlike(INTEGER_TEXT), raw_ts.try_cast("bigint")).alias("t"),
        F.size(parts).alias("n"))
    parsed = once(fields, typed, "__r")
    reason = _first_failure(
        (F.col("value").isNotNull(), "null"),
        (F.col("__r.n") >= 3, "fields"),
        (F.col("__r.v").isNotNull(), "value"),
        (F.col("__r.t").isNotNull(), "timestamp"),
    )
    return _split(parsed, reason, [
        F.col("seq"), *map(F.col, keep), F.col("__r.id").alias("sensor_id"), F.col("__r.v").alias("value"),
        F.col("__r.t").alias("ts_ms")])


def _json_object(messages: DataFrame, keep: Sequence[str] = (), **fields: str) -> DataFrame:
    """``seq``, ``value``, the columns ``keep`` and ``__j``: the named fields of a payload that is one JSON object.

    A field is NULL unless it has the JSON type given for it, and ``__j`` is NULL unless the
    payload is one object.  The parser stops at the end of the first value, so the payload is
    parsed as the only element of an array, where text behind it is an error or a second element.
    Only text that begins with ``]`` would end the array unnoticed; such payloads, rare ones,
    must also parse as the field of an object.
    """
    value = F.col("value")
    closes = value.contains("]") & value.rlike(r"\}\s*\]") & F.try_parse_json(F.concat(F.lit('{"a":'), value, F.lit("}"))).isNull()
    parsed = once(messages.select("seq", "value", *keep), F.when(~closes, F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))), "__v")

    def at(path: str, kind: str = "variant") -> Column:
        return F.try_variant_get("__v", path, kind)

    def field(name: str, kind: str) -> Column:
        own = F.schema_of_variant(at(f"$[0].{name}"))
        fits = {"string": own == "STRING", "long": own == "BIGINT", "double": own.isin("BIGINT", "DOUBLE", "FLOAT") | own.startswith("DECIMAL")}
        return F.when(fits[kind], at(f"$[0].{name}", kind)).alias(name)

    one = F.ltrim(value, F.lit(" \t\r\n")).startswith("{") & F.col("__v").isNotNull() & at("$[1]").isNull()
    return once(parsed, F.when(one, F.struct(*(field(name, kind) for name, kind in fields.items()))), "__j").drop("__v")


def _json_reason(parsed_ok: Column, required: list[tuple[Column, str]]) -> Column:
    return _first_failure(
        (F.col("value").isNotNull(), "null"),
        (parsed_ok, "unparsable"),
        *required)


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def decode_user_events(messages: DataFrame, keep: Sequence[str] = ()) -> Decoded:
    """``seq, user_id, event_type, ts_ms, event_time`` from JSON user events."""
    parsed = _json_object(messages, keep, **USER_EVENT_FIELDS)
    ok = F.col("__j").isNotNull()
    reason = _json_reason(ok, [
        (F.col("__j.userId").isNotNull(), "userId"),
        (F.col("__j.eventType").isNotNull(), "eventType"),
        (F.col("__j.timestamp").isNotNull(), "timestamp"),
    ])
    return _split(parsed, reason, [
        F.col("seq"), *map(F.col, keep), F.col("__j.userId").alias("user_id"), F.col("__j.eventType").alias("event_type"),
        F.col("__j.timestamp").alias("ts_ms"), millis_to_timestamp(F.col("__j.timestamp")).alias("event_time")])


def decode_orders(messages: DataFrame, keep: Sequence[str] = ()) -> Decoded:
    """``seq, order_id, customer_id, amount double, ts_ms`` from JSON orders."""
    parsed = _json_object(messages, keep, **ORDER_FIELDS)
    ok = F.col("__j").isNotNull()
    reason = _json_reason(ok, [
        (F.col("__j.orderId").isNotNull(), "orderId"),
        (F.col("__j.customerId").isNotNull(), "customerId"),
        (F.col("__j.amount").isNotNull() & _finite(F.col("__j.amount")), "amount"),
        (F.col("__j.timestamp").isNotNull(), "timestamp"),
    ])
    return _split(parsed, reason, [
        F.col("seq"), *map(F.col, keep), F.col("__j.orderId").alias("order_id"), F.col("__j.customerId").alias("customer_id"),
        F.col("__j.amount").alias("amount"), F.col("__j.timestamp").alias("ts_ms")])


def decode_customer_updates(messages: DataFrame, keep: Sequence[str] = ()) -> Decoded:
    """``seq, customer_id, name, email, ts_ms`` from JSON customer records."""
    parsed = _json_object(messages, keep, **CUSTOMER_FIELDS)
    ok = F.col("__j").isNotNull()
    reason = _json_reason(ok, [
        (F.col("__j.customerId").isNotNull(), "customerId"),
        (F.col("__j.timestamp").isNotNull(), "timestamp"),
    ])
    return _split(parsed, reason, [
        F.col("seq"), *map(F.col, keep), F.col("__j.customerId").alias("customer_id"), F.col("__j.name").alias("name"),
        F.col("__j.email").alias("email"), F.col("__j.timestamp").alias("ts_ms")])


def payload_time(records: DataFrame, topic: str = "topic") -> DataFrame:
    """Add ``payload_ms``: the payload's time if the record is valid for its topic, else NULL.

    For streams that carry several topics; ``value`` is the payload text.
    """
    text = F.col("value")
    parts = F.split(text, ",", -1)
    reading, at = F.trim(F.get(parts, 1), F.lit(" ")), F.get(parts, 2)
    from_text = F.when(reading.rlike(DOUBLE_TEXT) & at.rlike(INTEGER_TEXT), at.try_cast("bigint"))
    others = [c for c in records.columns if c not in ("seq", "value")]
    parsed = _json_object(records if "seq" in records.columns else records.withColumn("seq", F.lit(None).cast("long")), others,
                          **(USER_EVENT_FIELDS | ORDER_FIELDS))
    required = {"user_event_messages": ["userId", "eventType"], "order_messages": ["orderId", "customerId", "amount"], "customer_messages": ["customerId"]}
    by_topic = F.when(F.col(topic) == "sensor_messages", from_text)
    for name, fields in required.items():
        complete = F.col(f"__j.{fields[0]}").isNotNull()
        for field in fields[1:]:
            complete &= F.col(f"__j.{field}").isNotNull()
        by_topic = by_topic.when((F.col(topic) == name) & complete, F.col("__j.timestamp"))
    return parsed.select(*records.columns, by_topic.alias("payload_ms"))


DECODERS = {
    "sensor_messages": decode_sensor_readings,
    "user_event_messages": decode_user_events,
    "order_messages": decode_orders,
    "customer_messages": decode_customer_updates,
}
