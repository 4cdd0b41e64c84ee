"""Serialize events to JSON messages and deserialize them. All transformations are stateless."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, to_json

from playlog.functions.clock import to_local_timestamp
from playlog.functions.documents import (
    as_integer,
    as_text,
    as_text_array,
    exceeds_max_depth,
    may_lose_formatting,
    decode_utf8,
)
from playlog.operators.parsing import with_parsed_json, with_number_literals
from playlog.operators.polls import TOO_DEEP
from playlog.schemas import (
    EVENT_SCHEMA,
    EVENT_COLUMNS,
    LONG,
    POSITION_COLUMNS,
    STRING,
    STRING_ARRAY,
)

OK = "ok"
INCOMPLETE = "incomplete"
CORRUPT = "corrupt"

_MESSAGE_SCHEMA = (
    "struct<" + ", ".join(f"{name}: variant" for name in EVENT_COLUMNS) + ">"
)


def event_to_json() -> Column:
    """Serialize the event columns to a JSON object, including null fields."""
    event = expr(f"struct({', '.join(EVENT_COLUMNS)})")
    return to_json(event, {"ignoreNullFields": "false"})


def header(column: str) -> Column:
    """Build a message header from a column's name and its value as text."""
    return expr(f"struct('{column}' AS key, binary(string({column})) AS value)")


def get_int_header(name: str) -> Column:
    """Return the named message header as an integer, or null if it is missing or invalid."""
    header_expr = f"get(filter(msg_headers, header -> header.key = '{name}'), 0)"
    return expr(f"try_cast(string({header_expr}.value) AS BIGINT)")


def encode_events(events: DataFrame, *header_columns: str) -> DataFrame:
    """Encode each event as a keyless UTF-8 message, ready to publish.

    The value contains only the event. A header carries the source poll id, so a message can be
    traced, and deduplicated if the broker redelivers it. ``header_columns`` are added as extra
    headers.
    """
    return events.select(
        event_to_json().cast("binary").alias("msg_value"),
        array(*map(header, ("poll_id", *header_columns))).alias("msg_headers"),
    )


def source_poll_id() -> Column:
    """Return the source poll id from a message's headers."""
    return get_int_header("poll_id")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the event fields and a ``status`` to every message; no message is dropped.

    A value that is not a UTF-8 JSON object is ``corrupt`` and all its fields are null. If a key is
    missing, or the timestamp or an artist list has the wrong type, only that field is null and
    the message is ``incomplete``.
    """
    event_exprs, error_conditions = [], []
    for field in EVENT_SCHEMA:
        field_path = f"document.{field.name}"
        if field.dataType == LONG:
            cast_expr = value_expr = as_integer(field_path)
        elif field.dataType == STRING_ARRAY:
            cast_expr = f"try_cast({field_path} AS ARRAY<VARIANT>)"
            value_expr = as_text_array(field_path, f"written.{field.name}")
        else:
            cast_expr = None
            value_expr = as_text(field_path, f"written.{field.name}")
        event_exprs.append(f"{value_expr} AS {field.name}")
        error_conditions.append(f"{field_path} IS NULL")
        if cast_expr:
            error_conditions.append(
                f"({cast_expr} IS NULL AND NOT is_variant_null({field_path}))"
            )
    status_expr = f"""CASE WHEN document IS NULL THEN '{CORRUPT}'
        WHEN {" OR ".join(error_conditions)} THEN '{INCOMPLETE}' ELSE '{OK}' END"""
    json_expr = decode_utf8("msg_value")
    parsed = with_parsed_json(messages, json_expr, _MESSAGE_SCHEMA)
    string_fields, array_fields = (
        [f.name for f in EVENT_SCHEMA if f.dataType == dtype]
        for dtype in (STRING, STRING_ARRAY)
    )
    parsed = with_number_literals(
        parsed,
        json_expr,
        EVENT_SCHEMA.simpleString(),
        may_lose_formatting(json_expr, string_fields, array_fields),
    )
    return parsed.selectExpr(
        *messages.columns, *event_exprs, f"{status_expr} AS status"
    )


def corruption_reason() -> Column:
    """Return ``too_deep`` if a corrupt message exceeds the nesting limit, else ``corrupt``."""
    return expr(
        f"if({exceeds_max_depth(decode_utf8('msg_value'))}, '{TOO_DEEP}', '{CORRUPT}')"
    )


def is_corrupt() -> Column:
    """Check whether a decoded message failed to parse as a JSON object."""
    return col("status") == CORRUPT


def has_valid_play_key() -> Column:
    """Check whether a decoded message has a song id and a timestamp in the years 1 to 9999."""
    return col("song_id").isNotNull() & to_local_timestamp("timestamp").isNotNull()


def select_rejected_messages(messages: DataFrame, reason: Column) -> DataFrame:
    """Return the position, raw bytes and reason of each message whose ``reason`` is not null."""
    return messages.select(
        *POSITION_COLUMNS, "msg_value", reason.alias("reason")
    ).filter(col("reason").isNotNull())
