"""NumPy helpers for batches of texts concatenated into flat arrays.

`offsets` always means the n + 1 ascending positions that split a flat array into n segments.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# 2 ** 64 divided by the golden ratio: an odd multiplier that spreads small differences over all bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings or binaries, and their offsets."""
    large_binary = values.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte position, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= HASH_MULTIPLIER
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + sizes[i])` for every i."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the float64 sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all `keys`."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and their counts."""
    sorted_values = np.sort(values)
    run_offsets = find_run_offsets(sorted_values)
    return sorted_values[run_offsets[:-1]], np.diff(run_offsets)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most `limit`. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a flat array to an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(lists), width)


class HashIndex:
    """Binary search over sorted unique hashes, with a leading-bits prefilter that rejects most misses."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = max(18, len(hashes).bit_length() + 3)
        self.hashes = hashes
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching probes, and their positions in `hashes`."""
        candidates = np.flatnonzero(
            self._occupied.take((probes >> self._shift).view(np.int64))
        )
        positions = np.searchsorted(self.hashes, probes[candidates]).clip(
            max=len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == probes[candidates]
        return candidates[is_match], positions[is_match]
