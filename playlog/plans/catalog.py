"""Song catalog table, maintained incrementally by upserting batches of plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from playlog.sources.replay import write_waves
from playlog.sources.tables import read_plays
from playlog.sources.versioned import VersionedTable
from playlog.workspace import new_staging_path

METADATA_COLUMNS = (
    "song_name",
    "album_name",
    "album_picture",
    "artists_name",
    "artists_id",
)

_SONG_SCHEMA = """song_id string, song_name string, album_name string, album_picture string,
    artists_name array<string>, artists_id array<string>, plays bigint, first_played string,
    last_played string, latest_id bigint"""


def _merge_songs(songs: DataFrame) -> DataFrame:
    latest = F.max(struct("last_played", "latest_id", *METADATA_COLUMNS))
    return (
        songs.groupBy("song_id")
        .agg(
            latest.alias("latest"),
            F.sum("plays").alias("plays"),
            F.min("first_played").alias("first_played"),
        )
        .select("song_id", "latest.*", "plays", "first_played")
    )


class SongCatalog:
    """Stores each song's metadata from its latest play, regardless of load order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, _SONG_SCHEMA, _merge_songs)

    def upsert(self, plays: DataFrame, load_id: str) -> None:
        """Upsert a batch of plays, skipping it if ``load_id`` has already been merged."""
        songs = plays.filter("song_id IS NOT NULL").selectExpr(
            "song_id",
            *METADATA_COLUMNS,
            "1L AS plays",
            "timestamp AS first_played",
            "timestamp AS last_played",
            "id AS latest_id",
        )
        self._table.add(songs, load_id)

    def read(self) -> DataFrame:
        """Return the catalog with one row per song."""
        songs = self._table.read()
        return songs.select(
            "song_id", *METADATA_COLUMNS, "plays", "first_played", "last_played"
        )


def song_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song catalog by upserting the play table in batches, one per id range."""
    catalog = SongCatalog(spark, new_staging_path(spark, "songs"))
    plays = read_plays(spark, data_dir).select(
        "id", "song_id", "timestamp", *METADATA_COLUMNS
    )
    for batch_id, batch_dir in enumerate(write_waves(plays, col("id"))):
        catalog.upsert(
            spark.read.schema(plays.schema).parquet(batch_dir), f"ids-{batch_id}"
        )
    return catalog.read()
