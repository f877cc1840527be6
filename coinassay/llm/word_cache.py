"""Word-level token cache that avoids repeatedly tokenizing common words.

The cache is a fixed-size hash table with vectorized NumPy lookups over a whole batch. Each slot
stores the word's actual bytes rather than a hash, so a collision only causes a cache miss.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coinassay.llm.arrays import (
    BYTE_MASKS,
    sizes_to_offsets,
    sliding_uint64,
    flatten_bytes,
    mix_hash,
    concat_ranges,
)

# Each of these characters starts a new word when it follows an ASCII letter or digit.
TRAILING_PUNCTUATION = '!"#$%&()*+,-./:;=?@[]{}'

_SLOT_BITS = 21
_MAX_WORD_BYTES = 16
_MAX_IDS_PER_WORD = 7

_BLANK, _OTHER, _LETTER, _MARK = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = _BLANK
_BYTE_CLASSES[[byte for byte in range(128) if chr(byte).isalnum()]] = _LETTER
_BYTE_CLASSES[list(TRAILING_PUNCTUATION.encode())] = _MARK


class WordCache:
    """Cache of token IDs for short words. Uses 64 MB with 16-bit IDs."""

    def __init__(self, dtype: np.dtype):
        # Words are padded with a byte that UTF-8 never uses. The last value is the token count.
        self._words = np.full((1 << _SLOT_BITS, 2), BYTE_MASKS[8])
        self._values = np.zeros((1 << _SLOT_BITS, _MAX_IDS_PER_WORD + 1), dtype)

    def encode(
        self,
        texts: pa.Array,
        tokenize: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs and per-text offsets, running `tokenize` only on cache misses."""
        data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        starts, sizes = _find_words(data)
        blocks = sliding_uint64(data)
        heads = blocks[starts] | ~BYTE_MASKS.take(sizes, mode="clip")
        tails = blocks[starts + sizes.clip(max=8)] | ~BYTE_MASKS.take(
            sizes - 8, mode="clip"
        )
        slots = (mix_hash(heads + mix_hash(tails)) >> np.uint64(64 - _SLOT_BITS)).view(
            np.int64
        )
        keys = self._words.take(slots, axis=0)
        values = self._values.take(slots, axis=0)
        misses = np.flatnonzero(
            (keys[:, 0] != heads) | (keys[:, 1] != tails) | (sizes > _MAX_WORD_BYTES)
        )

        buffers = (
            sizes_to_offsets(sizes[misses]),
            data[concat_ranges(starts[misses], sizes[misses])],
        )
        missed_words = pa.LargeStringArray.from_buffers(
            len(misses), *map(pa.py_buffer, buffers)
        )
        dict_encoded = missed_words.dictionary_encode()
        new_ids, new_offsets = tokenize(dict_encoded.dictionary)
        dict_idx = dict_encoded.indices.to_numpy()

        id_pool = np.concatenate([values.ravel(), new_ids])
        id_starts = np.arange(0, values.size, _MAX_IDS_PER_WORD + 1)
        counts = values[:, -1].astype(np.int64)
        id_starts[misses], counts[misses] = (
            values.size + new_offsets[dict_idx],
            np.diff(new_offsets)[dict_idx],
        )

        cacheable = misses[
            (sizes[misses] <= _MAX_WORD_BYTES) & (counts[misses] <= _MAX_IDS_PER_WORD)
        ]
        write_slots, first_idx = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_idx]
        self._words[write_slots] = np.column_stack([heads[to_cache], tails[to_cache]])
        self._values[write_slots, :-1] = id_pool.take(
            id_starts[to_cache, None] + np.arange(_MAX_IDS_PER_WORD), mode="clip"
        )
        self._values[write_slots, -1] = counts[to_cache]
        return (
            id_pool.take(concat_ranges(id_starts, counts)),
            sizes_to_offsets(counts)[np.searchsorted(starts, text_offsets)],
        )


def _find_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and byte length of each word. `data` must end with whitespace."""
    classes = _BYTE_CLASSES.take(data)
    in_word = classes != _BLANK
    is_boundary = (
        ~in_word[:-1]
        | ~in_word[1:]
        | ((classes[:-1] == _LETTER) & (classes[1:] == _MARK))
    )
    starts = np.flatnonzero(in_word & np.concatenate([[True], is_boundary]))
    return starts, np.flatnonzero(in_word[:-1] & is_boundary) + 1 - starts
