"""Strict parsing of JSON string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playlog.functions.documents import quote_json_numbers


def with_pushdown_barrier(expression: str) -> str:
    """Wrap an expensive SQL expression so downstream filters and lambdas do not recompute it.

    Catalyst inlines an expression into every predicate that it pushes below a projection, but it
    does not push a predicate below the generator that produces the column.
    """
    return f"explode(array({expression}))"


def with_parsed_json(df: DataFrame, json_expr: str, schema: str) -> DataFrame:
    """Parse the SQL expression ``json_expr`` into a ``document`` column of struct type ``schema``.

    The column is null unless the input is exactly one JSON object. Keys are case-sensitive, and a
    nested value of the wrong type becomes null without affecting other fields. For duplicate keys
    the last value is kept, which Spark only supports through a session-level setting.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    input is wrapped in an array with its hash as the second element: the array parses to exactly
    those two elements only if the input is a single value.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_expr = (
        "try_parse_json(concat('[', json_text, ',', string(xxhash64(json_text)), ']'))"
    )
    document_expr = f"""CASE WHEN try_variant_get(sealed, '$[1]', 'bigint') = xxhash64(json_text)
        AND try_variant_get(sealed, '$[2]') IS NULL
        THEN try_variant_get(sealed, '$[0]', '{schema}') END"""
    return (
        df.selectExpr("*", f"{json_expr} AS json_text")
        .selectExpr("*", f"{wrapped_expr} AS sealed")
        .selectExpr(*df.columns, f"{with_pushdown_barrier(document_expr)} AS document")
    )


def with_number_literals(
    parsed: DataFrame, json_expr: str, schema: str, condition: str
) -> DataFrame:
    """Add ``written``, the JSON reparsed with its numbers quoted to preserve their formatting.

    Only the few rows that match ``condition`` are reparsed; the column is null for the rest.
    """
    reparsed_expr = (
        f"if({condition}, from_json({quote_json_numbers(json_expr)}, '{schema}'), NULL)"
    )
    return parsed.selectExpr("*", f"{with_pushdown_barrier(reparsed_expr)} AS written")
