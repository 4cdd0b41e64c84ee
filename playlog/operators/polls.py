"""Parse the music service's raw responses into flat track events.

Parsing and filtering are stateless, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from playlog.functions.documents import (
    as_integer,
    as_string,
    as_text,
    as_text_array,
    is_empty_document,
    exceeds_max_depth,
    may_lose_formatting,
)
from playlog.operators.parsing import with_parsed_json, with_number_literals
from playlog.schemas import EVENT_COLUMNS, POLL_COLUMNS

TRACK = "track"
DEFAULT_LINK_KEY = "web"

IDLE = "idle"
UNREADABLE = "unreadable"
NOT_TRACK = "not_track"
VALID = "valid"
BAD_LINE = "bad_line"
TOO_DEEP = "too_deep"


def payload_schema(link_key: str = DEFAULT_LINK_KEY) -> str:
    """Return the schema of the response fields used in events. ``link_key`` is the URL's key."""
    return f"""struct<
        currently_playing_type: string,
        timestamp: variant,
        device: struct<name: variant, type: variant>,
        context: struct<external_urls: struct<`{link_key}`: variant>>,
        item: struct<
            id: variant,
            name: variant,
            artists: array<struct<id: variant, name: variant>>,
            album: struct<name: variant, images: array<struct<url: variant>>>>>"""


def _text_field_paths(link_key: str, root: str) -> dict[str, str]:
    """Map each text field of an event to its path in the parsed response column ``root``."""
    return {
        "device_name": f"{root}.device.name",
        "device_type": f"{root}.device.type",
        "url": f"{root}.context.external_urls.`{link_key}`",
        "album_name": f"{root}.item.album.name",
        "album_picture": f"get({root}.item.album.images, 0).url",
        "song_name": f"{root}.item.name",
        "song_id": f"{root}.item.id",
    }


def parse_polls(polls: DataFrame, link_key: str = DEFAULT_LINK_KEY) -> DataFrame:
    """Add the ``outcome`` and event fields to each poll, parsing the payload once.

    A poll is ``idle`` if nothing is playing, ``unreadable`` if the payload is not a JSON object,
    and ``not_track`` for episodes, adverts and the like. A track gets the first matching outcome of
    ``bad_device``, ``bad_context``, ``bad_item``, ``bad_timestamp`` and ``valid``. A section is bad
    if a required path cannot be resolved; a JSON null at the leaf is allowed. The event fields are
    complete only for valid polls. Artist lists preserve order, duplicates and nulls. An input row
    missing its ids or poll time is a ``bad_line``.
    """
    paths = _text_field_paths(link_key, "document")
    literal_paths = _text_field_paths(link_key, "written")
    artists_path = "document.item.artists"
    event_exprs = {
        **{name: as_text(path, literal_paths[name]) for name, path in paths.items()},
        "artists_name": as_text_array(
            f"{artists_path}.name", "written.item.artists.name"
        ),
        "artists_id": as_text_array(f"{artists_path}.id", "written.item.artists.id"),
        "timestamp": as_integer("document.timestamp"),
        "playing_type": "document.currently_playing_type",
    }

    def any_missing(*names: str) -> str:
        return " OR ".join(f"{paths[name]} IS NULL" for name in names)

    outcome_expr = f"""CASE
        WHEN {" OR ".join(f"{name} IS NULL" for name in POLL_COLUMNS)} THEN '{BAD_LINE}'
        WHEN {event_exprs["playing_type"]} = '{TRACK}' THEN CASE
            WHEN {any_missing("device_name", "device_type")} THEN 'bad_device'
            WHEN {any_missing("url")} THEN 'bad_context'
            WHEN {any_missing("album_name", "album_picture", "song_name", "song_id")}
                OR {artists_path} IS NULL
                OR exists({artists_path}, artist -> artist.id IS NULL OR artist.name IS NULL)
                THEN 'bad_item'
            WHEN {event_exprs["timestamp"]} IS NULL THEN 'bad_timestamp'
            ELSE '{VALID}' END
        WHEN {is_empty_document("payload")} THEN '{IDLE}'
        WHEN document IS NULL THEN '{UNREADABLE}'
        ELSE '{NOT_TRACK}' END"""
    needs_reparse = may_lose_formatting(
        "payload", ("id", "name", "type", "url", link_key)
    )
    schema = payload_schema(link_key)
    parsed = with_parsed_json(polls, "payload", schema)
    string_schema = schema.replace(": variant", ": string")
    return with_number_literals(
        parsed, "payload", string_schema, needs_reparse
    ).selectExpr(
        *polls.columns,
        f"{outcome_expr} AS outcome",
        *(f"{event_exprs[name]} AS {name}" for name in EVENT_COLUMNS),
    )


def with_play_identity(polls: DataFrame) -> DataFrame:
    """Add ``play``, the song id and start time of any track poll that has both, valid or not."""
    schema = "struct<currently_playing_type: string, timestamp: variant, item: struct<id: variant>>"
    song_id = as_string("document.item.id")
    timestamp = as_integer("document.timestamp")
    play_expr = f"""if(document.currently_playing_type = '{TRACK}'
        AND {song_id} IS NOT NULL AND {timestamp} IS NOT NULL,
        struct({song_id} AS song_id, {timestamp} AS timestamp), NULL)"""
    return with_parsed_json(polls, "payload", schema).selectExpr(
        *polls.columns, f"{play_expr} AS play"
    )


def _outcome_not_in(*outcomes: str) -> Column:
    return expr(f"outcome NOT IN {outcomes}")


def has_response() -> Column:
    """Check whether a parsed poll contains a non-empty JSON object."""
    return _outcome_not_in(BAD_LINE, IDLE, UNREADABLE)


def is_track() -> Column:
    """Check whether a parsed poll describes a track, even a malformed one."""
    return _outcome_not_in(BAD_LINE, IDLE, UNREADABLE, NOT_TRACK)


def is_valid() -> Column:
    """Check whether a parsed poll produces a valid event."""
    return expr(f"outcome = '{VALID}'")


def should_quarantine() -> Column:
    """Check whether a parsed poll indicates an error in the service or the poller."""
    return _outcome_not_in(IDLE, NOT_TRACK, VALID)


def clear_unneeded_payloads(parsed: DataFrame) -> DataFrame:
    """Set the raw payload to null for polls that will not be quarantined."""
    return parsed.withColumn("payload", when(should_quarantine(), col("payload")))


def valid_events(parsed: DataFrame) -> DataFrame:
    """Return the valid polls as flat events. Polls delivered twice are not deduplicated."""
    return parsed.filter(is_valid()).selectExpr(*POLL_COLUMNS, *EVENT_COLUMNS)


def select_rejected_polls(parsed: DataFrame) -> DataFrame:
    """Return the distinct unreadable or malformed polls with their raw payload and ``reason``.

    The reason is the outcome, or ``too_deep`` if the parser's nesting limit may be the only cause.
    """
    reason_expr = f"if(outcome = '{UNREADABLE}' AND {exceeds_max_depth('payload')}, '{TOO_DEEP}', outcome)"
    return (
        parsed.filter(should_quarantine())
        .selectExpr(*POLL_COLUMNS, "payload", f"{reason_expr} AS reason")
        .distinct()
    )
