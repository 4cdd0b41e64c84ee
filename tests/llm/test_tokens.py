"""Test tokenization and sequence packing against the tokenizer libraries run on whole texts."""

from __future__ import annotations

import hashlib
import json
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playlog.llm import packing, sentence_pieces
from playlog.llm.bin_search import best_fit_decreasing, improve_packing
from playlog.llm.byte_pairs import load_encoder
from playlog.llm.chunks import ChunkCache
from playlog.llm.documents import resolve_tokenizer_path
from playlog.llm.word_table import encode_by_words
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    assert_rows_equal,
    add_conflicting_columns,
    write_documents,
)

SENTENCEPIECE_MODEL_PATH = resolve_tokenizer_path(sentence_pieces.MODEL_FILE)
VOCABULARY_PATH = resolve_tokenizer_path(packing.VOCABULARY_FILE)


def generate_random_texts(count):
    rng = random.Random(5)
    parts = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x1f",
        "▁",
        " ",
        " ",
        "\u0085",
        "'s",
        "a",
        "the",
        "1",
    ]
    parts += [".", ".", ",", "\n", "é", "日", "🙂", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(count)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_matches_sentencepiece(spark, tmp_path):
    rows = make_edge_case_rows(500_000) + list(
        enumerate(generate_random_texts(3_000), 100)
    )
    tokenizer = SentencePieceProcessor(model_file=SENTENCEPIECE_MODEL_PATH)
    assert sentence_pieces.keeps_words_apart(tokenizer)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids) if ids else ""),
        )
        for doc_id, text in rows
        for ids in [tokenizer.encode(text or "")]
    ]
    data_dir = write_documents(
        add_conflicting_columns(documents(spark, rows)), tmp_path
    )
    assert_rows_equal(
        sentence_pieces.piece_round_trip(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize("fan_out", [3, 512])
def test_each_distinct_word_is_segmented_once_across_blocks_and_shards(
    spark, monkeypatch, fan_out
):
    monkeypatch.delattr(DataFrameWriter, "saveAsTable")
    segmented_count = spark.sparkContext.accumulator(0)

    def segment(words):
        segmented_count.add(len(words))
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    rows = [(doc_id, f" the w{doc_id % 40} the é{doc_id % 7}") for doc_id in range(300)]
    documents_df = documents(spark, rows + rows[:5], partitions=5)
    encoded_df = encode_by_words(
        documents_df, lambda: segment, None, 200, shard_words=50, fan_out=fan_out
    )
    assert_rows_equal(
        encoded_df.collect(),
        [(doc_id, list(text.encode())) for doc_id, text in rows + rows[:5]],
    )
    assert segmented_count.value == 1 + 40 + 7


def test_encodes_whole_texts_when_tokens_cross_word_boundaries(spark, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "keeps_words_apart", lambda processor: False)
    rows = make_edge_case_rows(100)
    tokenizer = SentencePieceProcessor(model_file=SENTENCEPIECE_MODEL_PATH)
    encoded_df = sentence_pieces.encode_pieces(
        documents(spark, rows), SENTENCEPIECE_MODEL_PATH, decode=True
    )
    expected = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in rows]
    assert_rows_equal(
        encoded_df.collect(),
        [(doc_id, ids, tokenizer.decode(ids) or "") for doc_id, ids in expected],
    )


def test_null_ids_decode_to_empty_string(spark):
    df = spark.createDataFrame([(None,), ([],), ([None],)], "ids array<int>")
    assert [
        row.decoded
        for row in sentence_pieces.decode_pieces(df, SENTENCEPIECE_MODEL_PATH).collect()
    ] == [""] * 3


def test_chunk_is_segmented_once_until_cache_is_full():
    cache_misses = []

    def segment(chunks):
        cache_misses.extend(chunks.to_pylist())
        return pa.array(
            [[len(chunk)] for chunk in chunks.to_pylist()], pa.list_(pa.int32())
        )

    texts = pa.array(["a bb bb", "", "a  ccc bb"])
    for cache, expected_misses in (
        (ChunkCache(segment), 3),
        (ChunkCache(segment, table_bytes=0), 6),
    ):
        cache_misses.clear()
        for _ in range(2):
            assert cache.encode(texts).to_pylist() == [[1, 3, 3], [], [1, 5, 3]]
        assert len(cache_misses) == expected_misses


def test_bpe_matches_tokenizers_library_with_and_without_chunking():
    texts = generate_random_texts(3_000)
    config = json.loads(Path(VOCABULARY_PATH).read_text(encoding="utf-8"))
    for overrides in (
        {},
        {"normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}},
    ):
        config_json = json.dumps(config | overrides)
        expected = Tokenizer.from_str(config_json).encode_batch(
            texts, add_special_tokens=False
        )
        assert load_encoder(config_json)(pa.array(texts)).to_pylist() == [
            encoding.ids for encoding in expected
        ]


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    assert len(best_fit_decreasing(lengths, 10)) == 3
    assert len(improve_packing(best_fit_decreasing(lengths, 10), lengths, 10)) == 2
    triples = [n for a in range(260, 330) for n in (a, 700 - a, 324)]
    assert len(
        improve_packing(best_fit_decreasing(triples, 1024), triples, 1024)
    ) < len(best_fit_decreasing(triples, 1024))


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_local_search_preserves_items_and_never_adds_bins(lengths):
    initial_bins = best_fit_decreasing(lengths, 20)
    bins = improve_packing(initial_bins, lengths, 20)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(0 < sum(lengths[item] for item in items) <= 20 for items in bins)
    assert len(bins) <= len(initial_bins)


def brute_force_min_bins(lengths, capacity, bin_loads=()):
    """Return the minimum number of bins by trying each item in each bin."""
    if not lengths:
        return len(bin_loads)
    next_states = {
        tuple(sorted([*bin_loads[:i], load + lengths[0], *bin_loads[i + 1 :]]))
        for i, load in enumerate([*bin_loads, 0])
        if load + lengths[0] <= capacity
    }
    return min(
        brute_force_min_bins(lengths[1:], capacity, state) for state in next_states
    )


def test_packing_is_near_optimal_on_small_inputs():
    rng, extra_bins = random.Random(16), []
    for _ in range(200):
        lengths = [rng.randint(4, 12) for _ in range(9)]
        bins = improve_packing(best_fit_decreasing(lengths, 20), lengths, 20)
        extra_bins.append(
            len(bins) - brute_force_min_bins(sorted(lengths, reverse=True), 20)
        )
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= 4


def test_packed_sequences_preserve_every_document(spark):
    tokenizer = Tokenizer.from_file(VOCABULARY_PATH)
    rows = make_edge_case_rows(3_000) + [
        (100 + n, " a" * n) for n in (62, 63, 64, 127, *range(5, 60))
    ]
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        starts = sorted({0, *range(len(ids) % 64, len(ids), 64)})
        for piece_index, (start, end) in enumerate(
            zip(starts, [*starts[1:], len(ids)])
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )

    pieces_df = packing.tokenize_into_pieces(
        add_conflicting_columns(documents(spark, rows)), VOCABULARY_PATH, capacity=64
    )
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "1 AS offset", "1 AS number"), 64, group_pieces=40
    )
    packed_rows = packed_df.collect()
    assert_rows_equal([(*row[:4], bytes(row.ids)) for row in packed_rows], expected)
    sequences = defaultdict(bytes)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert len(sequences[row.sequence_id]) == 4 * row.offset
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= sum(row.length for row in packed_rows) / 64 + 4
    assembled_rows = packing.assemble_sequences(packed_df).collect()
    assert {row.sequence_id: bytes(row.ids) for row in assembled_rows} == sequences


def test_packing_plan_includes_piece_checksum(spark):
    (piece,) = packing.plan_sequences(
        documents(spark, [(1, None)]), VOCABULARY_PATH
    ).collect()
    assert (piece.length, piece.offset, piece.ids_crc32) == (
        1,
        0,
        zlib.crc32(b"\2\0\0\0"),
    )


def test_packs_document_directory_into_full_sequences(spark, tmp_path):
    data_dir = write_documents(
        documents(spark, [(1, " a" * 1_499), (2, " a" * 547)]), tmp_path
    )
    pieces = packing.packed_pieces(spark, data_dir).orderBy("doc_id", "piece").collect()
    assert [row[:4] for row in pieces] == [
        (1, 0, 0, 476),
        (1, 1, 476, 1024),
        (2, 0, 0, 548),
    ]
    assert pieces[0].sequence_id == pieces[2].sequence_id != pieces[1].sequence_id
