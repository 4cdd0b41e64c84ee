"""Tests for the pipeline stages and for queries on empty tables. All credentials are fake."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from playlog.llm import (
    language,
    packing,
)
from playlog.llm.documents import resolve_tokenizer_path
from playlog.workspace import stage
from tests.llm.corpus import (
    documents,
    generate_text,
    add_conflicting_columns,
    write_documents,
)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(11)
    clean_rows = [
        (n, generate_text(rng, 80, lang), lang, "web")
        for n, lang in enumerate(["en", "de"] * 20)
    ]
    long_text = generate_text(rng, 30_000)
    edge_case_rows = [
        (100, None, "en"),
        (101, "1234 !!", "en"),
        (102, clean_rows[0][1].replace(" ", "\n ")),
        (103, long_text),
        (104, f"{long_text} the"),
        (105, f"{generate_text(rng, 60)} token=m4deUpValue9 the end"),
        (None, generate_text(rng, 50)),
        clean_rows[1],
    ]
    docs = add_conflicting_columns(documents(spark, clean_rows + edge_case_rows))
    input_dtypes = docs.dtypes
    clean_ids = list(range(40))
    extra_ids_by_stage = [
        [1, 102, 103, 104, 105, None],
        [103, 104, 105, None],
        [103, 105, None],
        [103, 105, None],
    ]
    for (name, transform), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        docs = stage(transform(spark, docs, "unused"), name)
        assert docs.dtypes == input_dtypes
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            clean_ids + extra_ids, key=str
        )
    assert docs.filter("doc_id = 105").first().text.endswith(" token=[SECRET] the end")
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, "unused").collect()
    assert {row.doc_id for row in chunks} == {*clean_ids, 103, 105, None}
    assert max(row.offset + row.length for row in chunks) == 1024


def test_written_sequences_decode_to_retained_texts(spark, tmp_path):
    rng = random.Random(24)
    languages = enumerate(["en", "de"] * 15)
    clean_rows = [
        (n, generate_text(rng, 30 * n + 20, lang), lang) for n, lang in languages
    ]
    digest = "0123456789abcdef" * 2
    secret_context = generate_text(rng, 60)
    clean_rows.append(
        (
            50,
            f"{generate_text(rng, 90)} commit {digest}; token = get_next_token();",
            "en",
        )
    )
    edge_case_rows = [
        (100, clean_rows[3][1], "de"),
        (101, "Сегодня очень хорошая погода, пойдём гулять в парк.", None),
        (102, f'{secret_context} token = "{digest[::-1]}"', "en"),
    ]
    data_dir = write_documents(documents(spark, clean_rows + edge_case_rows), tmp_path)
    corpus_pipeline.write_sequences(spark, data_dir, f"{data_dir}/sequences")

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(packing.VOCABULARY_FILE))
    actual = []
    for row in spark.read.parquet(f"{data_dir}/sequences").collect():
        token_ids = np.frombuffer(row.ids, "<u4")
        assert len(token_ids) <= 1024
        actual += zip(
            row.doc_ids,
            (chunk.tolist() for chunk in np.split(token_ids, row.offsets[1:])),
        )
    expected_texts = {doc_id: text for doc_id, text, _ in clean_rows} | {
        102: f'{secret_context} token = "[SECRET]"'
    }
    expected = []
    for doc_id, text in expected_texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert tokenizer.decode(token_ids[:-1]) == text
        expected += [
            (doc_id, token_ids[max(0, end - 1024) : end])
            for end in range(len(token_ids), 0, -1024)
        ]
    assert sorted(actual) == sorted(expected)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    vectors.write.parquet(f"{data_dir}/embeddings.parquet")
    return write_documents(documents(spark, []), data_dir)
