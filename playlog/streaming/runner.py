"""Start ``foreachBatch`` queries whose micro-batches may be retried after a failure."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playlog.sources import files

# Processing-time trigger interval, such as "1 minute". If unset, micro-batches run back to back.
INTERVAL_SETTING = "spark.playlog.batchInterval"


def _get_or_create_stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """Return a stream ID that is stable for the lifetime of the checkpoint.

    Batch IDs restart with every new checkpoint. Without a stream ID, a new stream writing to an
    existing topic or table would treat its batches as already committed.
    """
    marker_dir = f"{checkpoint_dir}/stream_name"
    if not files.list_directory(spark, marker_dir):
        files.create_marker(spark, f"{marker_dir}/{uuid.uuid4().hex}")
    return files.list_directory(spark, marker_dir)[0]


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    *,
    drain: bool,
    is_written: Callable[[str], bool] = lambda load_id: False,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and a load ID that is stable across retries.

    An error in ``write_batch`` stops the query before the batch is checkpointed, so the batch is
    retried on restart. With ``drain``, the query ends after processing all available input;
    otherwise it runs until stopped. ``stream_df`` must be stateless: ``write_batch`` persists any
    state it needs in tables.
    """
    stream_id = _get_or_create_stream_id(stream_df.sparkSession, checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"{stream_id}-{batch_id}"
        if not is_written(load_id):
            write_batch(batch_df, load_id)

    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    if drain:
        writer = writer.trigger(availableNow=True)
    elif interval := stream_df.sparkSession.conf.get(INTERVAL_SETTING, None):
        writer = writer.trigger(processingTime=interval)
    return writer.foreachBatch(process_batch).start()
