"""Vectorized sentence splitting and word hashing that avoids per-item Python objects."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coinassay.llm.arrays import (
    BYTE_MASKS,
    HASH_MULTIPLIER,
    sizes_to_offsets,
    sliding_uint64,
    flatten_bytes,
    mix_hash,
    concat_ranges,
)

# Matches characters of unspaced scripts, which each count as a word, or non-ASCII punctuation.
_STANDALONE_CHAR_REGEX = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\p{L}\p{N}\p{M}\x00-\x7f]"
)

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_IS_SENTENCE_END_BYTE = np.array([chr(byte) in ".!?" for byte in range(256)])


class WordBatch(NamedTuple):
    """The words of a batch of texts as flat arrays, with per-text offsets in `bounds`."""

    hashes: np.ndarray
    heads: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Return the hash, first eight bytes and byte length of each lowercased alphanumeric word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _STANDALONE_CHAR_REGEX, r" \1 "
    )
    empty = pa.scalar("", normalized.type)
    space = pa.scalar(" ", normalized.type)
    data, text_offsets = flatten_bytes(
        pc.binary_join_element_wise(normalized, empty, space)
    )
    boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE.take(data), prepend=False))
    starts = boundaries[::2].copy()
    sizes = boundaries[1::2] - boundaries[::2]
    blocks = sliding_uint64(data)
    heads = blocks[starts] & BYTE_MASKS.take(sizes, mode="clip")
    hashes = mix_hash(heads)

    long_idx = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, tail_counts)
    tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tails = blocks[starts[word_idx] + tail_offsets] & BYTE_MASKS.take(
        sizes[word_idx] - tail_offsets, mode="clip"
    )
    tail_hashes = mix_hash(tails + tail_offsets.view(np.uint64) * HASH_MULTIPLIER)
    hashes[long_idx] = mix_hash(
        hashes[long_idx]
        + np.add.reduceat(tail_hashes, sizes_to_offsets(tail_counts)[:-1])
    )
    return WordBatch(hashes, heads, sizes, np.searchsorted(starts, text_offsets))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for every word n-gram, including those that cross text boundaries."""
    count = max(0, len(hashes) - n + 1)
    ngrams = hashes[:count].copy()
    for offset in range(1, n):
        ngrams *= HASH_MULTIPLIER
        ngrams += hashes[offset : offset + count]
    return ngrams


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning a flat array of sentences and per-text offsets into it.

    A sentence ends with a line feed, or with the space after `.`, `!` or `?`.
    """
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[2:] |= (
        _IS_SENTENCE_END_BYTE.take(data[:-1])
        & (data[1:] == ord(" "))
        & ~is_boundary[1:-1]
    )
    is_boundary[1:] |= data == ord("\n")
    boundaries = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *buffers
    ), np.searchsorted(boundaries, text_offsets)
