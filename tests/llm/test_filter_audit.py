"""Test the filter audit against a reference that applies the filters in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql.functions import col, lit

from playlog.llm import filter_audit
from playlog.llm.filter_audit import (
    DocumentFilter,
    audit_filter_orders,
    materialize_failures,
)
from playlog.llm.filter_audit_sql import FILTER_INTERACTIONS
from tests.comparing import get_sample_data_dir
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
    add_conflicting_columns,
    write_documents,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def reference_failed_filters(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    duplicate_ids = [
        other_id
        for other_id, other_text, *_ in rows
        if (other_text or "") == text and other_id is not None
    ]
    conditions = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": doc_id is not None and min(duplicate_ids) < doc_id,
    }
    return {filter_name for filter_name, failed in conditions.items() if failed}


def reference_audit(rows, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[n] == 1} - {None} for n in (1, 2)
    )
    evaluated = [
        (row[2] or "", row[0], reference_failed_filters(row[0], row[1] or "", rows))
        for row in rows
    ]
    for lang in {lang for lang, _, _ in evaluated}:
        docs, steps, shapley = (
            [doc[1:] for doc in evaluated if doc[0] == lang],
            [],
            Counter(),
        )
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = docs, []
            for step, filter_name in enumerate(order, start=1):
                removed = [doc for doc in remaining if filter_name in doc[1]]
                remaining = [doc for doc in remaining if filter_name not in doc[1]]
                counts = [
                    len(remaining),
                    len(removed),
                    sum(filter_name in failures for _, failures in already_removed),
                    sum(failures == {filter_name} for _, failures in docs),
                    *(
                        sum(doc_id in labeled_ids for doc_id, _ in removed)
                        for labeled_ids in (good_ids, toxic_ids)
                    ),
                ]
                steps.append((filter_name, (lang, order, step, *counts)))
                already_removed, shapley[filter_name] = (
                    already_removed + removed,
                    shapley[filter_name] + len(removed),
                )
        yield from (
            (*row, shapley[filter_name], filter_name) for filter_name, row in steps
        )


def test_all_filter_orders_match_reference(spark, tmp_path):
    rng = random.Random(12)
    vocab = [f"w{n}" for n in range(100)]
    texts = [" ".join(vocab[:size] + ["w0"] * (100 - size)) for size in (79, 80, 100)]
    texts += [" ".join(vocab[:99]), "A" + "é" * 9, "A" + "🙂" * 8, "É" * 5]
    for _ in range(60):
        text = " ".join(rng.sample(vocab * 2, rng.choice([20, 110])))
        text = rng.choice([text, " ".join(vocab), generate_text(rng, 100)])
        texts.append(rng.choice([text, text.upper()]) + rng.choice(["", "", " |"]))
    rows = [(*row, None) for row in make_edge_case_rows()] + [
        (None, texts[0], "en"),
        (100, texts[1], ""),
    ]
    rows += [
        (n, text, rng.choice(["en", "de", None])) for n, text in enumerate(texts, 100)
    ]
    labels = [
        (n, rng.choice([0, 1, None]), rng.choice([0, 1])) for n in range(0, 170, 2)
    ]
    labels += [(100, 1, 1), (100, 1, 1), (None, 1, 1)]
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = add_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS id", "1 AS part"
    )
    result_df = filter_audit.filter_interactions(spark, write_documents(docs, tmp_path))
    assert_rows_equal(result_df.collect(), reference_audit(rows, labels))


def test_sample_corpus_audit_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.001")
    result_df = filter_audit.filter_interactions(spark, data_dir)
    expected_columns, expected_rows = run_corpus_sql(data_dir, FILTER_INTERACTIONS)
    assert result_df.columns == expected_columns
    assert_rows_equal(result_df.collect(), expected_rows)


def test_custom_filters_materialize_failing_ids_and_support_explicit_orders(spark):
    docs = documents(spark, [(1, "ab"), (2, "a"), (3, "b"), (4, "c"), (5, None)])
    filters = [
        DocumentFilter(f"has_{letter}", col("text").contains(letter)) for letter in "ab"
    ]
    labels = spark.createDataFrame([(1, 1, 0)], LABEL_SCHEMA)
    failures = materialize_failures(
        docs, filters, lit("all"), labels, {"good_lost": "quality"}
    )
    assert sorted(row.doc_id for row in failures.failing["has_b"].collect()) == [1, 3]
    assert_rows_equal(
        audit_filter_orders(failures, [["has_b", "has_a"]], separator=">").collect(),
        [
            ("all", "has_b>has_a", 1, 3, 2, 0, 1, 1, 2, "has_b"),
            ("all", "has_b>has_a", 2, 2, 1, 1, 1, 0, 1, "has_a"),
        ],
    )
