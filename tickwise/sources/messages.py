"""JSON message codecs for tick and prediction topics.

Decoding reads each value with ``from_json`` as text and doubles, which is all that a message
without faults needs. Any other value is parsed again into a struct whose fields are
VARIANT, so every field keeps its JSON type: a number, a string such as "101.5", a
boolean, an object or a JSON null can be told apart, and bare NaN / Infinity
survive as doubles. From that parse come both the typed fields and the reason a
message is rejected. All of it is Spark SQL on the executors; the same functions
work on batch tables and on streams.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.schemas import (PREDICTION_NUMBER_FIELDS, PREDICTION_TEXT_FIELDS, TICK_FIELDS,
                              TICK_NUMBER_FIELDS, TICK_TEXT_FIELDS)

UNREADABLE = "unreadable"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"
NOT_FINITE = "not_finite"
STATED_TIME = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?$"
SURELY_TEXT = r'^(?![\[{"]|(true|false|[-+]?([0-9][0-9.eE+-]*|NaN|Infinity|INF))$)'
REASONS = [UNREADABLE, MISSING_FIELD, BAD_TYPE, NOT_FINITE]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_plain_fields(value: Column, text_fields: list[str], number_fields: list[str]) -> Column:
    """UTF-8 JSON text or bytes read as text and doubles: the list ``found``, and ``error`` unless every field fits."""
    types = [f"`{f}`: STRING" for f in text_fields] + [f"`{f}`: DOUBLE" for f in number_fields]
    text = F.concat(F.lit('{"found": ['), value.cast("string"), F.lit("]}"))
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "error"}
    return F.from_json(text, f"found ARRAY<STRUCT<{', '.join(types)}>>, error STRING", options)


def is_plain(value: Column, parsed: Column, found: Column, text_fields: list[str], number_fields: list[str]) -> Column:
    """Whether ``parse_plain_fields`` has read a whole message into ``found``: texts sent as JSON strings, and finite numbers.

    Text that may have been a number, a boolean, a list or an object in the message does not count.
    """
    plain = parsed["error"].isNull() & (F.size(parsed["found"]) == 1) & ~F.contains(value.cast("string"), F.lit("]"))
    for f in text_fields:
        plain = plain & found[f].rlike(SURELY_TEXT)
    for f in number_fields:
        plain = plain & (F.abs(found[f]) < F.lit(float("inf")))  # NaN is above infinity
    return F.coalesce(plain, F.lit(False))


def parse_json_fields(value: Column, fields: list[str]) -> Column:
    """The fields of UTF-8 JSON text or bytes as a struct of VARIANTs; null unless it is exactly one object.

    The text is read as the only element of a list, so anything beside the object is an error.
    """
    schema = "ARRAY<STRUCT<" + ", ".join(f"`{f}`: VARIANT" for f in fields) + ">>"
    found = F.from_json(F.concat(F.lit("["), value.cast("string"), F.lit("]")), schema, {"allowSingleQuotes": "false"})
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)))


NUMBER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def _type_name(v: Column) -> Column:
    """Variant type name of a field: 'ABSENT', 'VOID' (JSON null), 'STRING', 'BIGINT', 'DECIMAL(p,s)'..."""
    return F.when(v.isNull(), F.lit("ABSENT")).otherwise(F.schema_of_variant(v))


def _kind(t: Column) -> Column:
    """JSON kind from a type name: 'absent', 'null', 'number', 'string', 'other'."""
    return (
        F.when(t == "ABSENT", F.lit("absent"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit("number"))
        .otherwise(F.lit("other"))
    )


def _number_text(value: Column, field: str) -> Column:
    """The number of a field as it is written in the message, such as 7.10."""
    return F.regexp_extract(value, rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)


def decode_json_fields(df: DataFrame, value_col: str, text_fields: list[str], number_fields: list[str],
                       with_reason: bool = False) -> DataFrame:
    """Add typed columns for the JSON fields of ``value_col`` (and a ``reason`` column).

    Text fields: JSON strings as sent, JSON numbers as their text in the message. Number fields:
    doubles from JSON numbers (integers included), NaN and infinities kept. A missing
    field, a null or a value of another type gives null for that field only. A value
    that is null, empty, not JSON or not an object gives all fields null.

    ``reason`` (null when valid) is the first of: 'unreadable'; 'missing_field' (a field
    absent or null); 'bad_type' (a number field not a number, a text field neither a
    string nor a number); 'not_finite'.

    Most messages are plain: they hold strings and finite numbers where they should. Only the
    others are parsed again for the JSON type of each field.
    """
    value, fields = F.col(value_col), text_fields + number_fields

    def decoded(parsed: Column, found: Column) -> Column:
        numbers = [(found[f] + F.lit(0.0)).alias(f) for f in number_fields]  # -0.0 is 0.0
        whole = F.struct(*[found[f].alias(f) for f in text_fields], *numbers, F.lit(None).cast("string").alias("reason"))
        return F.when(is_plain(value, parsed, found, text_fields, number_fields), whole).otherwise(
            _checked_fields(value, text_fields, number_fields))

    # A filter on the outputs of a generator stays above it, so that no message is decoded twice.
    row = _once(parse_plain_fields(value, text_fields, number_fields), lambda parsed: _once(
        F.get(parsed["found"], F.lit(0)), lambda found: decoded(parsed, found)))
    values = df.select(*df.columns, F.inline(F.array(row)))
    return values if with_reason else values.select(*df.columns, *fields)


def _checked_fields(value: Column, text_fields: list[str], number_fields: list[str]) -> Column:
    """The typed fields and the ``reason`` of any value, from the JSON type of each field."""
    fields = text_fields + number_fields

    def typed(p: Column, kind: Column) -> Column:
        columns = []
        for f in text_fields:
            text = F.try_variant_get(p[f], "$", "string")
            written = _number_text(value.cast("string"), f)
            same = (kind[f] == "number") & (written.try_cast("double") == text.try_cast("double"))
            columns.append(F.when(kind[f].isin("string", "number"), F.when(same, written).otherwise(text)).alias(f))
        for f in number_fields:
            columns.append(F.when(kind[f] == "number", F.try_variant_get(p[f], "$", "double")).alias(f))
        return F.struct(*columns)

    def with_reason(p: Column, kind: Column, found: Column) -> Column:
        missing = bad = nonfinite = F.lit(False)
        for f in fields:
            missing = missing | kind[f].isin("absent", "null")
        for f in text_fields:
            bad = bad | (kind[f] == "other")
        for f in number_fields:
            bad = bad | kind[f].isin("string", "other")
            nonfinite = nonfinite | F.coalesce(F.isnan(found[f]) | (F.abs(found[f]) == F.lit(float("inf"))), F.lit(False))
        reason = (
            F.when(p.isNull(), F.lit(UNREADABLE))
            .when(missing, F.lit(MISSING_FIELD))
            .when(bad, F.lit(BAD_TYPE))
            .when(nonfinite, F.lit(NOT_FINITE))
        )
        return F.struct(*[found[f].alias(f) for f in fields], reason.alias("reason"))

    def from_types(p: Column, types: Column) -> Column:
        kinds = F.struct(*[_kind(types[f]).alias(f) for f in fields])
        return _once(kinds, lambda kind: _once(typed(p, kind), lambda found: with_reason(p, kind, found)))

    return _once(parse_json_fields(value, fields), lambda p: _once(
        F.struct(*[_type_name(p[f]).alias(f) for f in fields]), lambda types: from_types(p, types)))


def decode_ticks(messages: DataFrame, value_col: str = "msg_value", with_reason: bool = False) -> DataFrame:
    """Message rows plus the 14 typed tick fields (and ``reason`` when asked)."""
    return decode_json_fields(messages, value_col, TICK_TEXT_FIELDS, TICK_NUMBER_FIELDS, with_reason)


def split_valid_ticks(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Decoded ticks with ``reason``: null for a valid tick, else why it is rejected."""
    return decode_ticks(messages, value_col, with_reason=True)


def valid_ticks(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Decoded ticks that pass every check."""
    return split_valid_ticks(messages, value_col).filter(F.col("reason").isNull()).drop("reason")


def rejected_ticks(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Messages that fail a check, with their raw value and reason."""
    return split_valid_ticks(messages, value_col).filter(F.col("reason").isNotNull())


def decode_predictions(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Message rows plus timestamp, stock_symbol, predicted_price and actual_price."""
    return decode_json_fields(messages, value_col, PREDICTION_TEXT_FIELDS, PREDICTION_NUMBER_FIELDS)


def stated_time(text: Column) -> Column:
    """The time that a message's timestamp text states; null if it states none."""
    return F.when(text.rlike(STATED_TIME), text.try_cast("timestamp_ntz"))


def _json_number(c: Column) -> Column:
    """A double as JSON wants it: null when NaN or infinite."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def encode_predictions(predictions: DataFrame) -> DataFrame:
    """One compact JSON ``value`` per prediction: timestamp, stock_symbol, predicted_price, actual_price."""
    body = F.struct(
        F.col("timestamp").cast("string").alias("timestamp"),
        F.col("stock_symbol").cast("string").alias("stock_symbol"),
        _json_number(F.col("predicted_price").cast("double")).alias("predicted_price"),
        _json_number(F.col("actual_price").cast("double")).alias("actual_price"),
    )
    return predictions.select(F.to_json(body).alias("value"))


def encode_ticks(bars: DataFrame) -> DataFrame:
    """Tick messages (key null, value JSON) from bars that carry the 14 tick fields.

    The bar time is written as yyyy-MM-dd HH:mm:ss, as the clock showed it in any time zone;
    non-finite numbers are left out.
    """
    fields = []
    for f in TICK_FIELDS:
        if f == "timestamp":
            fields.append(F.substring(F.col(f).cast("string"), 1, 19).alias(f))
        elif f == "stock_symbol":
            fields.append(F.col(f).cast("string").alias(f))
        else:
            fields.append(_json_number(F.col(f).cast("double")).alias(f))
    return bars.select(F.lit(None).cast("binary").alias("key"), F.to_json(F.struct(*fields)).alias("value"))


def prediction_records(scored: DataFrame, prediction: str = "prediction", keep: list[str] | None = None) -> DataFrame:
    """The four-field prediction record of scored ticks: the message's own time, symbol
    and close (as actual_price, the close at t), and the forecast for the next tick."""
    keep = keep or []
    return scored.select(*keep, F.col("timestamp"), F.col("stock_symbol"),
                         F.col(prediction).alias("predicted_price"), F.col("close").alias("actual_price"))


__all__ = ["REASONS", "decode_ticks", "split_valid_ticks", "valid_ticks", "rejected_ticks",
           "decode_predictions", "encode_predictions", "encode_ticks", "prediction_records", "TICK_FIELDS"]
