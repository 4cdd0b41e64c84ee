"""Test that storage stays consistent across failures and retries."""

from __future__ import annotations

import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, raise_error, when

from playlog import workspace
from playlog.schemas import MESSAGE_SCHEMA, STORED_PLAY_SCHEMA
from playlog.sources.versioned import VersionedTable
from tests.rows import play, values

JOB_FAILURE_ERRORS = (PySparkException, Py4JJavaError)

PLAYS = [
    play(1),
    play(2),
    play(
        3, song_name="\U0001f3a7" * 100, artists_id=[None, "", 'a"b'], artists_name=[]
    ),
    play(-(2**63), song_name="", artists_id=None),
    {"id": 2**63 - 1},
    play(2**48 + 5, month=13),
]


def failing(df, condition: str):
    """Return a single-partition DataFrame that raises on the first row matching ``condition``."""
    return df.coalesce(1).filter(when(expr(condition), raise_error("lost")).isNull())


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().collect() == []
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    with pytest.raises(JOB_FAILURE_ERRORS):
        table.replace(failing(spark.range(9), "id = 5"))
    assert values(VersionedTable(spark, str(tmp_path), "id bigint").read(), "id") == [
        0,
        1,
        2,
    ]


def test_upserts_are_idempotent_before_and_after_compaction(spark, tmp_path):
    def open_table():
        total = F.sum("n").alias("n")
        schema = "id bigint, n bigint"
        return VersionedTable(
            spark, str(tmp_path), schema, lambda df: df.groupBy("id").agg(total), 2
        )

    for load_id in ("a", "b", "a", "c", "b", "d"):
        open_table().add(spark.range(2).withColumn("n", lit(1)), load_id)
    assert sorted(open_table().read().collect()) == [(0, 4), (1, 4)]
    assert len(open_table().superseded_folders()) == 3
    with pytest.raises(ValueError):
        open_table().add(spark.range(1), "../elsewhere")


def test_cluster_requires_configured_shared_dir(spark, tmp_path, monkeypatch):
    staged_df = workspace.stage(spark.range(3), "numbers")
    assert all(
        workspace.get_shared_dir(spark) in path for path in staged_df.inputFiles()
    )

    monkeypatch.setattr(spark.conf, "get", lambda name, default=None: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(spark)
