"""Fuzzy hashing of 23-bit segments with the perfect binary Golay code.

Every segment is within Hamming distance 3 of exactly one of the 4,096 codewords. Decoding a segment
and its 23 one-bit neighbours gives either one codeword or six. Two segments that differ in at most
two bits have a neighbour in common, and so share one of these codewords.
"""

from itertools import combinations

import numpy as np

SEGMENT_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = SEGMENT_BITS - INDEX_BITS
_NUM_NEARBY_CODEWORDS = 6

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _compute_syndromes(segments: np.ndarray) -> np.ndarray:
    remainders = segments.astype(np.int64)
    for shift in reversed(range(INDEX_BITS)):
        remainders ^= (remainders >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return remainders


def _build_correction_table() -> np.ndarray:
    """Return, for each syndrome, the six XOR masks that map a segment to its nearby codewords."""
    bit_masks = [1 << position for position in range(SEGMENT_BITS)]
    error_patterns = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    error_patterns = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    flips = np.array([0, *bit_masks])
    corrections = (
        flips
        ^ error_patterns[
            np.arange(len(error_patterns))[:, None] ^ _compute_syndromes(flips)
        ]
    )
    return np.array(
        [
            (sorted(set(row)) * _NUM_NEARBY_CODEWORDS)[:_NUM_NEARBY_CODEWORDS]
            for row in corrections.tolist()
        ]
    )


_CORRECTIONS = (_build_correction_table() >> _CHECK_BITS).astype(np.int16)


def nearby_indices(segments: np.ndarray) -> np.ndarray:
    """Return six 12-bit codeword indices per segment, either all distinct or all identical."""
    leading_bits = segments.astype(np.int64) >> _CHECK_BITS
    return leading_bits[:, None] ^ _CORRECTIONS[_compute_syndromes(segments)]
