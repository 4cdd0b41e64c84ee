"""Star schema for the play table: a narrow fact table plus device, context and track dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StructField, StructType

from playlog.functions.clock import parse_stored_time
from playlog.operators.joins import join_lookup
from playlog.operators.ranking import with_global_row_number
from playlog.schemas import LONG, STORED_PLAY_SCHEMA
from playlog.sources.replay import write_waves
from playlog.sources.tables import read_plays
from playlog.sources.versioned import VersionedTable
from playlog.workspace import new_staging_path, stage

# Maps each dimension's surrogate key to the columns that form its natural key.
DIMENSIONS = {
    "device_key": ("device_name", "device_type"),
    "context_key": ("url",),
    "track_key": (
        "song_id",
        "song_name",
        "album_name",
        "album_picture",
        "artists_name",
        "artists_id",
    ),
}

_FACT_SCHEMA = """id bigint, device_key bigint, context_key bigint, track_key bigint, played_at_ms bigint,
    playing_type string"""


class PlayStarSchema:
    """A fact table and three dimension tables stored under one directory.

    Dimensions are append-only, so their surrogate keys never change.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.facts = VersionedTable(spark, f"{path}/plays", _FACT_SCHEMA)
        self.dimensions = {
            key: VersionedTable(
                spark,
                f"{path}/{key.removesuffix('_key')}s",
                StructType(
                    [
                        StructField(key, LONG),
                        *(STORED_PLAY_SCHEMA[name] for name in columns),
                    ]
                ),
            )
            for key, columns in DIMENSIONS.items()
        }

    def merge(self, plays: DataFrame, batch_id: str) -> None:
        """Append a batch's new dimension rows, then its facts. Idempotent per ``batch_id``."""
        if self.facts.has(batch_id):
            return
        epoch_seconds_sql = (
            "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', time)"
        )
        facts = plays.withColumn("time", parse_stored_time("timestamp"))
        facts = facts.withColumn("played_at_ms", expr(epoch_seconds_sql) * 1_000)
        for key, columns in DIMENSIONS.items():
            self._extend(key, plays, batch_id)
            natural_key = struct(*columns)
            key_lookup = (
                self.dimensions[key]
                .read()
                .select(key, natural_key.alias("combination"))
            )
            facts = facts.withColumn("combination", natural_key).drop(*columns)
            facts = join_lookup(facts, key_lookup, "combination", spread_by="id")
        facts = stage(facts.select(*self.facts.schema.names), "facts")
        matched = facts.dropna(subset=[*DIMENSIONS])
        if not plays.count() == facts.count() == matched.count():
            raise RuntimeError(
                f"not every play of {batch_id} finds exactly one row in each dimension"
            )
        self.facts.add(facts, batch_id)

    def read(self) -> DataFrame:
        """Return the fact table joined to all dimensions."""
        denormalized = self.facts.read()
        for key, dimension in self.dimensions.items():
            denormalized = denormalized.join(dimension.read(), key)
        dimension_columns = (
            name for columns in DIMENSIONS.values() for name in columns
        )
        return denormalized.select(*self.facts.schema.names, *dimension_columns)

    def _extend(self, key: str, plays: DataFrame, batch_id: str) -> None:
        dimension = self.dimensions[key]
        existing = dimension.read()
        natural_key = struct(*DIMENSIONS[key]).alias("combination")
        incoming = plays.select(natural_key).distinct()
        new_rows = incoming.join(
            existing.select(natural_key), "combination", "left_anti"
        )
        next_key = 1 if dimension.is_new() else existing.agg(F.max(key)).first()[0] + 1
        numbered = with_global_row_number(new_rows, ["combination"])
        dimension.add(
            numbered.select((col("number") + next_key).alias(key), "combination.*"),
            batch_id,
        )


def load_play_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the play table into a new star schema in batches and return the denormalized rows."""
    star = PlayStarSchema(spark, new_staging_path(spark, "star"))
    for index, batch_path in enumerate(
        write_waves(read_plays(spark, data_dir), col("id"))
    ):
        star.merge(
            spark.read.schema(STORED_PLAY_SCHEMA).parquet(batch_path), f"load-{index}"
        )
    return star.read()
