"""Encode text to token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from playlog.llm.batches import lengths_to_offsets, from_utf8_buffer, to_utf8_buffer
from playlog.llm.chunks import ChunkCache, word_ends

_CHUNKS_PER_CALL = 64
_BOUNDARY_CHARS = " \n.,"


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the text can be split without breaking a token.

    These are word ends, newlines after visible ASCII, and periods or commas after an ASCII letter.
    """
    is_end, next_bytes = word_ends(data), data[1:]
    positions = np.flatnonzero(
        (next_bytes == ord("\n")) | (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_visible = (data[positions] > 0x20) & (data[positions] < 0x7F)
    is_letter = np.strings.isalpha(data[positions].view("S1"))
    is_end[positions + 1] = is_visible & (
        is_letter | (next_bytes[positions] == ord("\n"))
    )
    return is_end


def _is_word_bounded_bpe(config: dict) -> bool:
    """Check whether the tokenizer is plain byte-level BPE, whose tokens never cross a word end."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            set(token["content"]) & set(_BOUNDARY_CHARS)
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in config["added_tokens"]
        )
    )


def load_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts to token ids from the contents of a vocabulary file.

    No special tokens are added. If the tokenizer allows it, each distinct word is encoded once
    and cached.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: list[str]) -> list[list[int]]:
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        return [encoded.ids for (encoded,) in encodings]

    if not _is_word_bounded_bpe(json.loads(tokenizer_json)):
        return lambda texts: pa.array(
            encode_texts(texts.to_pylist()), pa.list_(pa.int32())
        )

    vocabulary = tokenizer.get_vocab()
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_byte_lengths[token_id] = len(token.content.encode())

    def encode_chunks(chunks: pa.Array) -> pa.ListArray:
        # Call overhead exceeds the cost of encoding a word, so concatenate the chunks and split
        # the resulting ids by byte offset.
        data, chunk_offsets = to_utf8_buffer(chunks)
        is_break = ~_find_token_boundaries(data)[chunk_offsets]
        is_break[::_CHUNKS_PER_CALL] = True
        joined_chunks = from_utf8_buffer(data, chunk_offsets[is_break]).to_pylist()
        ids = np.fromiter(chain.from_iterable(encode_texts(joined_chunks)), np.int32)
        id_offsets = np.searchsorted(
            lengths_to_offsets(token_byte_lengths[ids]), chunk_offsets
        )
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    return ChunkCache(encode_chunks, _find_token_boundaries).encode
