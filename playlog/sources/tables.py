"""Readers for a data directory containing one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from playlog import schemas

# Micro-batch size limits: bytes for file sources, messages for Kafka topics.
BATCH_BYTES_SETTING = "spark.playlog.batchBytes"
BATCH_MESSAGES_SETTING = "spark.playlog.batchMessages"

_DEFAULT_BATCH_BYTES = 64 * 2**30
_MIN_ROWS_PER_TASK = 10_000


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions so expensive per-row work uses more cores.

    JSON compresses so well that one small file can take minutes to parse. Large inputs already
    have enough partitions and are returned unchanged, without triggering a count.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions * 2 > cores:
        return df
    target_partitions = min(cores, df.count() // _MIN_ROWS_PER_TASK + 1)
    return (
        df.repartition(target_partitions) if target_partitions > num_partitions else df
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that limits the bytes read per micro-batch."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def read_landed_polls(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    file_format: str,
    *extra_exprs: str,
) -> DataFrame:
    """Read polls from a landing directory as a batch or stream, appending any ``extra_exprs``.

    A malformed JSON line, such as a truncated one, becomes a row with null IDs and the raw line as
    its payload, so it is quarantined without blocking the pipeline.
    """
    if file_format != "json":
        return (
            reader.schema(schemas.POLL_SCHEMA)
            .format(file_format)
            .load(path)
            .selectExpr("*", *extra_exprs)
        )
    json_schema = StructType(
        [*schemas.POLL_SCHEMA, StructField("line", schemas.STRING)]
    )
    raw_polls = reader.schema(json_schema).json(path, columnNameOfCorruptRecord="line")
    id_exprs = (
        f"if(line IS NULL, {name}, NULL) AS {name}" for name in schemas.POLL_COLUMNS
    )
    return raw_polls.selectExpr(
        *id_exprs, "coalesce(line, payload) AS payload", *extra_exprs
    )


def _read(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(get_table_path(data_dir, table))


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the music service's raw responses, one row per landed poll."""
    return _read(spark, data_dir, "playback_polls", schemas.POLL_SCHEMA)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened track polls, before deduplication."""
    return _read(spark, data_dir, "playback_events", schemas.POLLED_EVENT_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages retained in the topic."""
    return _read(spark, data_dir, "track_messages", schemas.MESSAGE_SCHEMA)


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the play table."""
    return _read(spark, data_dir, "stored_plays", schemas.STORED_PLAY_SCHEMA)


def read_dedup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplication keys saved by a previous ingest."""
    return _read(spark, data_dir, "dedup_keys", schemas.DEDUP_KEY_SCHEMA)


def read_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the polled accounts and their time zones."""
    return _read(spark, data_dir, "listeners", schemas.LISTENER_SCHEMA)


def read_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing log, one row per poll arrival."""
    return _read(spark, data_dir, "poll_landings", schemas.LANDING_SCHEMA)
