"""Compact feature vectors of character, word and repetition statistics, computed over full texts."""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from coinassay.llm.arrays import (
    to_list_array,
    flatten_bytes,
    offsets_to_segment_ids,
    segment_sums,
    count_unique,
)
from coinassay.llm.words import ngram_hashes, split_words

# ASCII character classes. Two more classes cover the remaining ASCII bytes and non-ASCII bytes.
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, " \t", "\n", ".", ",", "!?")
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            len(_CHAR_CLASSES) + byte // 128,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_BUCKET_BITS = 6

NUM_STATISTICS = _NUM_CHAR_CLASSES + 5
PROFILE_WIDTH = NUM_STATISTICS + (1 << _BUCKET_BITS)


def text_profiles(texts: pa.Array) -> pa.ListArray:
    """Return `NUM_STATISTICS` statistics per text, then square roots of hashed word frequencies.

    The statistics are the fraction of bytes in each character class, the log word count, the mean
    word length, and the ratios of distinct words, distinct trigrams and consecutively repeated
    words to the word count.
    """
    data, byte_offsets = flatten_bytes(texts)
    words = split_words(texts)
    word_counts = np.diff(words.bounds).clip(min=1)
    text_ids = offsets_to_segment_ids(words.bounds)
    is_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    buckets = (words.hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.uint8)
    profiles = np.column_stack(
        [
            _relative_frequencies(
                _BYTE_TO_CHAR_CLASS.take(data), byte_offsets, _NUM_CHAR_CLASSES
            ),
            np.log(word_counts),
            segment_sums(words.sizes, words.bounds) / word_counts,
            _count_distinct_ngrams(words.hashes, text_ids, 1, len(texts)) / word_counts,
            _count_distinct_ngrams(words.hashes, text_ids, 3, len(texts)) / word_counts,
            np.bincount(text_ids[1:][is_repeat], minlength=len(texts)) / word_counts,
            np.sqrt(_relative_frequencies(buckets, words.bounds, 1 << _BUCKET_BITS)),
        ]
    )
    # Three decimals are precise enough, and the lower cardinality makes stored tables much smaller.
    values = profiles.round(3).astype(np.float32).ravel()
    return to_list_array(values, PROFILE_WIDTH * np.arange(len(texts) + 1))


def _relative_frequencies(
    categories: np.ndarray, offsets: np.ndarray, num_categories: int
) -> np.ndarray:
    sizes = np.diff(offsets)
    flat_indices = np.repeat(num_categories * np.arange(len(sizes)), sizes)
    flat_indices += categories
    counts = np.bincount(flat_indices, minlength=num_categories * len(sizes)).reshape(
        -1, num_categories
    )
    return counts / sizes.clip(min=1)[:, None]


def _count_distinct_ngrams(
    hashes: np.ndarray, text_ids: np.ndarray, n: int, texts: int
) -> np.ndarray:
    ngrams = (ngram_hashes(hashes, n) >> np.uint64(32)).view(np.int64)
    start_text_ids = text_ids[: len(ngrams)]
    distinct_keys, _ = count_unique(
        (start_text_ids << 32 | ngrams)[start_text_ids == text_ids[n - 1 :]]
    )
    return np.bincount(distinct_keys >> 32, minlength=texts)
