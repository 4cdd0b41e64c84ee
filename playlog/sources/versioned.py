"""A versioned Parquet table with atomic commits."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from playlog.sources import files
from playlog.sources.ranges import (
    get_partition_ids,
    compute_key_ranges,
    build_range_predicate,
)

_SNAPSHOT = "whole"
_DELTA = "added"
_COMPACTED = "folded"
_PAGE_ROWS = 2_000


def validate_load_name(load: str) -> str:
    """Return ``load`` if it is safe to use in a file name; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9_-]+", load):
        raise ValueError(
            f"a load name may hold letters, digits, '_' and '-' only, not {load!r}"
        )
    return load


class _Layer(NamedTuple):
    """An active data directory and its compaction level (``folds``).

    Snapshots are never compacted and have a level of ``None``.
    """

    folder: str
    folds: int | None


class VersionedTable:
    """A table that writes each change to a new directory and commits it with a marker file.

    Partial writes are never read, and existing files are never modified or deleted. Each write has
    a ``load`` name and is skipped if that name is already committed, which makes retries
    idempotent. Only one writer is supported at a time. An instance sees its own commits and those
    made before it was opened.

    With ``merge``, adding rows is a merge-on-read upsert that writes only the incoming rows.
    ``merge`` reduces rows to one per key and must be associative and commutative, like sum, min
    and max. When a compaction level exceeds ``compact_after`` directories, they are compacted into
    one at the next level, so each row is rewritten a logarithmic number of times.

    With ``part``, an integer column derived from the row key, each write is range-partitioned into
    one directory per ``part_size`` values, with files sorted by that column. :meth:`read_like` can
    then use partition pruning and Parquet page skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = 20,
        part: str | None = None,
        part_size: int = 1,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge
        self._compact_after = compact_after
        self._part = part
        self._part_size = part_size
        self._live: list[_Layer] = []
        self._superseded: list[str] = []
        self._loads: set[str] = set()
        for marker in files.list_directory(spark, f"{self.path}/commits"):
            self._note(*marker.split(".")[1:])

    def is_new(self) -> bool:
        """Return whether the table has no commits."""
        return not self._live

    def has(self, load: str) -> bool:
        """Return whether a write named ``load`` has been committed."""
        return validate_load_name(load) in self._loads

    def read(self) -> DataFrame:
        """Return the committed rows, or an empty DataFrame if there are no commits."""
        return self._read([layer.folder for layer in self._live])

    def read_like(self, df: DataFrame, reach: int = 0) -> DataFrame:
        """Read the committed rows whose ``part`` value is within ``reach`` of any in ``df``.

        Pruning is approximate, so the result may include additional rows.
        """
        if self._part is None or self.is_new():
            return self.read()
        ranges = compute_key_ranges(df, self._part, self._part_size, reach)
        partition_names = {
            f"part={part}" for part in get_partition_ids(ranges, self._part_size)
        }
        folders = [
            f"{layer.folder}/{name}"
            for layer in self._live
            for name in files.list_directory(self.spark, layer.folder)
            if name in partition_names
        ]
        return self._read(folders, build_range_predicate(self._part, ranges))

    def replace(self, df: DataFrame, load: str | None = None) -> None:
        """Overwrite the table with ``df``."""
        load = load or uuid.uuid4().hex
        if not self.has(load):
            self._write(df, _SNAPSHOT, load)

    def add(self, df: DataFrame, load: str) -> None:
        """Append ``df``, or upsert it if ``merge`` is set. Empty input creates no commit."""
        if self.has(load) or df.isEmpty():
            return
        self._write(self._merge(df) if self._merge else df, _DELTA, load)
        while len(candidates := self._newest_peers()) > self._compact_after:
            compacted_df = self._read([layer.folder for layer in candidates])
            self._write(
                compacted_df, f"{_COMPACTED}{len(candidates)}", uuid.uuid4().hex
            )

    def superseded_folders(self) -> list[str]:
        """Return the data directories that new readers no longer use, for a retention job to expire."""
        return list(self._superseded)

    def _newest_peers(self) -> list[_Layer]:
        return [layer for layer in self._live if layer.folds == self._live[-1].folds]

    def _read(self, folders: Sequence[str], predicate: str = "true") -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )
        df = df.filter(predicate)
        return self._merge(df) if self._merge and len(self._live) > 1 else df

    def _note(self, commit_type: str, folder: str, load: str) -> None:
        if commit_type == _DELTA:
            num_retained, level = len(self._live), 0
        elif commit_type == _SNAPSHOT:
            num_retained, level = 0, None
        else:
            num_retained = len(self._live) - int(commit_type.removeprefix(_COMPACTED))
            level = self._live[-1].folds + 1
        self._superseded += [layer.folder for layer in self._live[num_retained:]]
        self._live[num_retained:] = [_Layer(f"{self.path}/data/{folder}", level)]
        self._loads.add(load)

    def _write(self, df: DataFrame, commit_type: str, load: str) -> None:
        folder = uuid.uuid4().hex
        df = df.select(*self.schema.names)
        if self._part is None:
            writer = df.write
        else:
            writer = (
                df.withColumn("part", expr(f"{self._part} div {self._part_size}"))
                .hint("rebalance", "part")
                .sortWithinPartitions("part", self._part)
                .write.partitionBy("part")
                .option("parquet.page.row.count.limit", _PAGE_ROWS)
            )
        writer.parquet(f"{self.path}/data/{folder}")
        version = len(self._live) + len(self._superseded)
        files.create_marker(
            self.spark,
            f"{self.path}/commits/{version:012d}.{commit_type}.{folder}.{load}",
        )
        self._note(commit_type, folder, load)
