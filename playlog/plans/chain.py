"""End-to-end pipeline from raw polls to daily play counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.operators.daily import SONG_DAY_KEY, count_daily_plays
from playlog.plans.ingest import BACKFILL, ingest, trial_settings
from playlog.settings import IngestSettings, LoadSettings
from playlog.sources.play_tables import open_play_table
from playlog.streaming.load import start_load


def run_pipeline(
    spark: SparkSession,
    ingest_cfg: IngestSettings,
    load_cfg: LoadSettings,
    load_id: str = BACKFILL,
) -> DataFrame:
    """Ingest the polls, drain the topic into the play table and count plays per song and day.

    Every stage checkpoints its progress, so a retry with the same ``load_id`` resumes from the
    point of failure.
    """
    if ingest_cfg.topic != load_cfg.topic:
        raise ValueError("the load must read the topic that the ingest writes")
    load_cfg.check(spark)
    ingest(spark, ingest_cfg, load_id)
    start_load(spark, load_cfg, drain=True).awaitTermination()
    plays = open_play_table(spark, load_cfg.table).read().dropna(subset=SONG_DAY_KEY)
    return count_daily_plays(plays).select(
        "song_id", "year", "month", "day", "times_played"
    )


def polls_to_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily play counts per song from the raw polls."""
    ingest_cfg = trial_settings(spark, data_dir)
    state_dir = ingest_cfg.state_dir
    return run_pipeline(
        spark,
        ingest_cfg,
        LoadSettings(ingest_cfg.topic, f"{state_dir}/plays", state_dir),
    )
