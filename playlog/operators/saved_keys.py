"""Convert deduplication keys to and from the string format used by key stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, regexp_extract, when

from playlog.functions.keys import KEY_MARKER, NO_SONG, play_key

_KEY_PATTERN = r"(?s)\A(.*):(-?[0-9]{1,16}\.[0-9]{1,3})\z"


def parse_saved_keys(saved_keys: DataFrame) -> DataFrame:
    """Parse saved keys into ``song_id``, ``timestamp`` and ``expires_at_ms``.

    Keys that do not exactly match the play key format belong to another application and are
    dropped. The placeholder for a null song id could also be a real id, so it yields both rows.
    """
    song_id, seconds = (
        regexp_extract("dedup_key", _KEY_PATTERN, group) for group in (1, 2)
    )
    candidate_ids = when(song_id == NO_SONG, array(song_id, lit(None))).otherwise(
        array(song_id)
    )
    return (
        saved_keys.withColumn(
            "timestamp", (seconds.try_cast("decimal(19,3)") * 1000).try_cast("bigint")
        )
        .withColumn("song_id", explode(candidate_ids))
        .filter(play_key(col("song_id"), col("timestamp")) == col("dedup_key"))
        .select("song_id", "timestamp", "expires_at_ms")
    )


def format_saved_keys(active_keys: DataFrame) -> DataFrame:
    """Format each ``song_id`` and ``timestamp`` as a saved key."""
    return active_keys.select(
        play_key(col("song_id"), col("timestamp")).alias("dedup_key"),
        lit(KEY_MARKER).alias("marker"),
        "expires_at_ms",
    )
