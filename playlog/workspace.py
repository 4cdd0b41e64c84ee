"""Stage intermediate results in the cluster's shared directory.

Executors can be lost, so results that are reused or that truncate a long lineage are written under
``spark.checkpoint.dir``. Lazy DataFrames may still reference those files, so only a step's own
scratch directories are deleted. Configure a retention policy on the shared directory.
"""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playlog.sources import files

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="playlog-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique staging path under the shared directory."""
    return f"{get_shared_dir(spark)}/playlog/{purpose}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back, so the result survives executor loss."""
    spark = rows.sparkSession
    path = new_staging_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_partitions(
    rows: DataFrame, partition_col: str, purpose: str
) -> Iterator[DataFrame]:
    """Stage ``rows`` and return one DataFrame per integer ``partition_col`` value, ascending."""
    spark = rows.sparkSession
    staging_dir = new_staging_path(rows.sparkSession, purpose)
    rows.write.parquet(staging_dir, partitionBy=partition_col)
    partition_dirs = sorted(
        files.list_directory(spark, staging_dir),
        key=lambda name: int(name.partition("=")[2]),
    )
    return (
        spark.read.schema(rows.drop(partition_col).schema).parquet(
            f"{staging_dir}/{name}"
        )
        for name in partition_dirs
    )


def stage_with_shuffle_cleanup(rows: DataFrame, purpose: str) -> DataFrame:
    """Stage ``rows`` and delete the shuffle files immediately, without waiting for JVM GC."""
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return stage(rows, purpose)


@contextmanager
def scratch(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``stage_with_shuffle_cleanup`` for large temporary tables.

    The tables go to a dedicated directory that is deleted on exit, so do not read them afterwards.
    """
    scratch_dir = new_staging_path(spark, purpose)
    table_ids = itertools.count()

    def stage_temp_table(rows: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    files.create_directory(spark, scratch_dir)
    try:
        yield stage_temp_table
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session config within the block and restore it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across a batch's writes. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
