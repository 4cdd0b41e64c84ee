"""Audit what each filter in a cleaning pipeline removes, under every ordering of the filters.

The texts are scanned once, and the ids that fail each filter are materialized. The documents that
pass a prefix of the pipeline depend only on which filters it contains, so prefixes are encoded as
bitmasks and all orderings share one set of anti and semi joins. Those joins all use the id as the
join key, so only ids are shuffled, never text.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    unhex,
)

from playlog.llm.documents import read_table, sanitized_text
from playlog.operators.joins import prepare_for_skew_join
from playlog.workspace import stage

# Maps each loss metric to the label column that makes a removed document count towards it.
LOSS_LABEL_COLUMNS = {"good_lost": "quality", "toxic_lost": "toxic"}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_STEP_SCHEMA = """filter_order string, step int, filter string,
    bit long, prefix long, after long, others long"""


def flagged(noted: DataFrame) -> DataFrame:
    """Return the documents whose ``evidence`` is true. A null value passes the filter."""
    return noted.filter("evidence")


def later_copies(noted: DataFrame) -> DataFrame:
    """Return the duplicates: documents with the same ``evidence`` as one with a smaller ``doc_id``.

    A null id never counts as smaller.
    """
    min_ids_df = noted.groupBy("evidence").agg(F.min("doc_id").alias("first"))
    return noted.join(
        prepare_for_skew_join(min_ids_df).hint("merge"), "evidence"
    ).filter("doc_id > first")


@dataclass(frozen=True)
class DocumentFilter:
    """A filter that evaluates ``evidence`` per document, then selects failures with ``failing``."""

    name: str
    evidence: Column
    failing: Callable[[DataFrame], DataFrame] = flagged


@dataclass(frozen=True)
class FilterFailures:
    """The ``id``, ``part`` and loss flags of every document, and the ids that fail each filter."""

    population: DataFrame
    failing: dict[str, DataFrame]
    losses: tuple[str, ...]


def materialize_failures(
    docs: DataFrame,
    filters: Sequence[DocumentFilter],
    group_col: Column,
    labels: DataFrame,
    loss_labels: Mapping[str, str] = LOSS_LABEL_COLUMNS,
) -> FilterFailures:
    """Apply each filter to all ``docs`` and materialize the ``id`` and ``doc_id`` of its failures.

    Each row gets a surrogate ``id``, so duplicate rows and rows without a ``doc_id`` count like any
    other. ``group_col`` becomes the ``part`` column, with nulls replaced by the empty string. A
    document has a label if any of its rows in ``labels`` is 1; null and missing labels do not count
    towards any loss.
    """
    evidence_df = docs.select(
        monotonically_increasing_id().alias("id"),
        "doc_id",
        coalesce(group_col.cast("string"), lit("")).alias("part"),
        *(
            doc_filter.evidence.alias(f"evidence_{index}")
            for index, doc_filter in enumerate(filters)
        ),
    )
    evidence_df = stage(evidence_df, "filter-evidence")
    failed_ids = {}
    for index, doc_filter in enumerate(filters):
        filter_input_df = evidence_df.select(
            "id", "doc_id", col(f"evidence_{index}").alias("evidence")
        )
        failed_ids[doc_filter.name] = stage(
            doc_filter.failing(filter_input_df).select("id", "doc_id"), "failing-ids"
        )
    label_flags_df = labels.groupBy("doc_id").agg(
        count("*"),
        *(bool_or(col(label) == 1).alias(loss) for loss, label in loss_labels.items()),
    )
    population_df = evidence_df.join(
        label_flags_df.hint("merge"), "doc_id", "left"
    ).select("id", "part", *loss_labels)
    return FilterFailures(
        stage(population_df, "audited-documents"), failed_ids, tuple(loss_labels)
    )


def _explode_values(name: str, values: Iterable[int]) -> Column:
    return explode(lit(sorted(values)).cast("array<long>")).alias(name)


def _failure_join_args(failed_df: DataFrame, mask_col: str) -> tuple[DataFrame, Column]:
    """Return the right side and condition of a join on failing any filter in ``mask_col``."""
    return failed_df.hint("shuffle_hash"), expr(
        f"id = failed_id AND {mask_col} & failed_bit != 0"
    )


def _count_prefixes(
    failures: FilterFailures, filter_bits: Mapping[str, int], prefixes: set[int]
) -> DataFrame:
    """Count, per ``part``, the effect of running the filter ``bit`` after each ``prefix``.

    Rows with ``bit`` 0 count the documents that pass the prefix.
    """
    failure_dfs = [
        ids_df.select(
            col("id").alias("failed_id"), lit(filter_bits[name]).alias("failed_bit")
        )
        for name, ids_df in failures.failing.items()
    ]
    failed_df = reduce(DataFrame.union, failure_dfs)
    # Explode only after this shuffle, so the extra rows stream through the joins into the counts.
    docs_df = failures.population.repartition("id")
    group_keys = ["part", "prefix", "bit"]
    prefix_col = _explode_values("prefix", prefixes)
    bit_col = _explode_values("bit", filter_bits.values())

    passing_df = docs_df.select("*", prefix_col)
    passing_df = passing_df.join(*_failure_join_args(failed_df, "prefix"), "left_anti")
    removed_df = (
        passing_df.select("*", bit_col)
        .filter("prefix & bit = 0")
        .join(*_failure_join_args(failed_df, "bit"), "left_semi")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("removed"),
            *(count_if(loss).alias(loss) for loss in failures.losses),
        )
    )
    redundant_df = (
        docs_df.select("*", bit_col)
        .join(*_failure_join_args(failed_df, "bit"), "left_semi")
        .select("*", prefix_col)
        .filter("prefix & bit = 0")
        .join(*_failure_join_args(failed_df, "prefix"), "left_semi")
        .groupBy(*group_keys)
        .agg(count("*").alias("redundant"))
    )
    kept_df = (
        passing_df.withColumn("bit", lit(0))
        .groupBy(*group_keys)
        .agg(count("*").alias("kept"))
    )
    counts_df = reduce(
        lambda acc, df: acc.unionByName(df, True), [kept_df, removed_df, redundant_df]
    )
    metric_cols = ["kept", "removed", "redundant", *failures.losses]
    return stage(
        counts_df.groupBy(*group_keys).agg(*(F.sum(c).alias(c) for c in metric_cols)),
        "prefix-counts",
    )


def _iter_steps(
    order: Sequence[str], filter_bits: Mapping[str, int], separator: str
) -> Iterator[dict]:
    """Yield one record per filter in ``order``.

    Each has bitmasks of the preceding filters (``prefix``), those plus the filter itself
    (``after``), and all filters except itself (``others``).
    """
    prefix = 0
    for step, name in enumerate(order, start=1):
        yield {
            "filter_order": separator.join(order),
            "step": step,
            "filter": name,
            "bit": filter_bits[name],
            "prefix": prefix,
            "after": prefix | filter_bits[name],
            "others": sum(filter_bits.values()) - filter_bits[name],
        }
        prefix |= filter_bits[name]


def audit_filter_orders(
    failures: FilterFailures,
    orders: Iterable[Sequence[str]] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return audit metrics with one row per ``part``, ``filter_order`` and ``step``.

    Rows with zero counts are included. The result is empty if there are no documents.

    ``kept`` counts the documents remaining after the step and ``removed`` those it drops. Each loss
    counts the removed documents that have its label. ``redundant`` counts documents that fail the
    step's filter but were dropped earlier, and ``unique_fails`` those that fail only this filter.
    ``shapley`` sums the filter's removals over all ``orders``. With the default of all
    permutations, this is the Shapley value times the number of permutations.
    """
    filter_bits = {name: 1 << index for index, name in enumerate(failures.failing)}
    orders = permutations(filter_bits) if orders is None else orders
    steps = [
        step for order in orders for step in _iter_steps(order, filter_bits, separator)
    ]
    prefixes = {step[name] for step in steps for name in ("prefix", "after", "others")}
    counts_df = _count_prefixes(failures, filter_bits, prefixes)

    exploded_steps = inline(
        from_json(lit(json.dumps(steps)), f"array<struct<{_STEP_SCHEMA}>>")
    )
    grid_df = (
        failures.population.select("part").distinct().select("part", exploded_steps)
    )
    kept_df = counts_df.filter("bit = 0").selectExpr("part", "prefix AS after", "kept")
    unique_fails_df = counts_df.selectExpr(
        "part", "prefix AS others", "bit", "removed AS unique_fails"
    )
    metric_cols = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *failures.losses,
        "shapley",
    ]
    return (
        grid_df.join(counts_df.drop("kept"), ["part", "prefix", "bit"], "left")
        .join(kept_df, ["part", "after"], "left")
        .join(unique_fails_df, ["part", "others", "bit"], "left")
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit")))
        .select("part", "filter_order", "step", *metric_cols, "filter")
        .fillna(0, metric_cols)
    )


def quality_filters() -> list[DocumentFilter]:
    """Return filters for short (A), repetitive (B), uppercase-heavy (C), markup (D) and duplicate (E) texts."""
    text = sanitized_text()
    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    n_words, n_distinct = (
        size(array_col).cast("long") for array_col in (words, array_distinct(words))
    )
    n_uppercase = regexp_count(text, lit("[A-Z]")).cast("long")
    return [
        DocumentFilter("A", n_words < 100),
        DocumentFilter("B", 100 * n_distinct < 80 * n_words),
        DocumentFilter("C", 10 * n_uppercase > length(text)),
        DocumentFilter("D", text.rlike("[#$%&*|]")),
        DocumentFilter("E", unhex(sha2(text, 256)), later_copies),
    ]


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what the five quality filters remove at each step of every ordering."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return audit_filter_orders(
        materialize_failures(docs, quality_filters(), col("lang"), labels)
    )
