"""SentencePiece encoding via a lookup table of distinct words, and decoding back to text."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    sha2,
    size,
)
from sentencepiece import SentencePieceProcessor

from playlog.llm.batches import sliced_udf
from playlog.llm.chunks import WORD_START_MARKER, Segmenter
from playlog.llm.documents import read_table, resolve_tokenizer_path, sanitized_text
from playlog.llm.word_table import Decoder, encode_by_words

MODEL_FILE = "piece_bpe_32k.model"

_IDS = pa.list_(pa.int32())


def keeps_words_apart(processor: SentencePieceProcessor) -> bool:
    """Return whether the model can tokenize each word independently.

    Normalization must only turn spaces into word-start markers, and no piece may span two words.
    """
    probe = " a  \ufb01\t\u00a0\u200b e\u0301 "
    if processor.normalize(probe) != f" {probe}".replace(" ", WORD_START_MARKER):
        return False
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    return not any(
        WORD_START_MARKER in piece.lstrip(WORD_START_MARKER) for piece in pieces
    )


def _load_text_segmenter(model: bytes) -> Segmenter:
    processor = SentencePieceProcessor(model_proto=model)
    return lambda texts: pa.array(
        processor.encode(texts.to_pylist(), num_threads=1), _IDS
    )


def _load_word_segmenter(model: bytes) -> Segmenter:
    """Load a segmenter that strips each word's leading space, as SentencePiece adds its own."""
    segment = _load_text_segmenter(model)
    return lambda words: segment(pc.utf8_slice_codeunits(words, 1))


def _load_decoder(model: bytes) -> Decoder:
    processor = SentencePieceProcessor(model_proto=model)

    def decode(token_ids: pa.ListArray) -> pa.Array:
        id_lists = (ids.values.drop_null().to_numpy().tolist() for ids in token_ids)
        return pa.array(
            [processor.decode(ids) if ids else "" for ids in id_lists], pa.string()
        )

    return decode


def encode_pieces(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """Return each row's ``doc_id`` and SentencePiece ``ids``, without BOS/EOS tokens or sampling.

    Each distinct word in the corpus is tokenized once, and its ids are joined back by position. If
    the model has pieces that span words or normalizes its input, each text is tokenized whole
    instead. Null and empty texts produce no ids, and duplicate rows are preserved. ``decode`` adds
    the same column as :func:`decode_pieces`, without a second Python worker per task.
    """
    model = Path(model_path).read_bytes()
    if not keeps_words_apart(SentencePieceProcessor(model_proto=model)):
        segment_udf = sliced_udf(partial(_load_text_segmenter, model), "array<int>")
        encoded = docs.select("doc_id", segment_udf(sanitized_text()).alias("ids"))
        return decode_pieces(encoded, model_path) if decode else encoded
    # Prepend a space so the first word gets a word-start marker like every other word.
    prefixed = docs.select("doc_id", concat(lit(" "), sanitized_text()).alias("text"))
    decoder_factory = partial(_load_decoder, model) if decode else None
    return encode_by_words(
        prefixed, partial(_load_word_segmenter, model), decoder_factory
    )


def decode_pieces(rows: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``. A null array decodes to an empty string."""
    decode_udf = sliced_udf(
        partial(_load_decoder, Path(model_path).read_bytes()), "string"
    )
    return rows.withColumn(
        "decoded", decode_udf(coalesce("ids", array().cast("array<int>")))
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(docs, resolve_tokenizer_path(MODEL_FILE), decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
