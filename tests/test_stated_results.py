"""Check that every query with reference SQL returns exactly the same result as DuckDB."""

from __future__ import annotations

import importlib
import importlib.util

import pytest
from pyspark.sql import DataFrameWriter

from playlog.cli import discover_queries
from tests.comparing import assert_matches_sql, get_physical_plan

NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def _find_queries_with_reference_sql():
    for name, query in discover_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(sql_module_name):
            sql = getattr(importlib.import_module(sql_module_name), name.upper(), None)
            if sql:
                yield pytest.param(query, sql, id=name)


QUERIES_WITH_REFERENCE_SQL = list(_find_queries_with_reference_sql())


def test_reference_sql_is_discovered():
    assert len(QUERIES_WITH_REFERENCE_SQL) >= 65


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, awkward_data, monkeypatch, query, sql):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result = query(spark, awkward_data)
    assert_matches_sql(result, awkward_data, sql)
    plans.append(get_physical_plan(result))
    assert not [
        operator
        for operator in NON_SCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]
