"""Helpers for comparing Spark results with DuckDB reference SQL or ground truth."""

from __future__ import annotations

import contextlib
import io
import math
import os
from collections import Counter

import duckdb
import numpy as np
from pyspark.sql import DataFrame

TABLES = (
    "playback_polls",
    "playback_events",
    "track_messages",
    "stored_plays",
    "dedup_keys",
    "listeners",
    "poll_landings",
)


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for ``scale`` under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = f"{data_dir}/{table}.parquet"
            if os.path.exists(path):
                connection.read_parquet(path).create_view(table)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values."""
    return sorted(
        map(tuple, rows), key=lambda row: repr([v for v in row if type(v) is not float])
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df.collect(), expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def compute_auc(rows, label_col: str) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, with ties as 0.5."""
    positive_scores, negative_scores = (
        [r.probability for r in rows if r[label_col] == y] for y in (True, False)
    )
    return (
        float(np.mean(np.sign(np.subtract.outer(positive_scores, negative_scores))) + 1)
        / 2
    )


def modularity(edges, community_by_node: dict) -> float:
    """Compute modularity: the fraction of intra-community edges minus that expected by chance."""
    community_degrees = Counter(
        community_by_node[node] for edge in edges for node in edge
    )
    intra_fraction = sum(
        community_by_node[a] == community_by_node[b] for a, b in edges
    ) / len(edges)
    return intra_fraction - sum(
        (degree / (2 * len(edges))) ** 2 for degree in community_degrees.values()
    )
