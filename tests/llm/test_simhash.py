"""Test Golay keys exhaustively, and fingerprints and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from coinassay.llm.golay import nearby_indices
from coinassay.llm.queries import near_duplicate_groups, read_table
from coinassay.llm.simhash import (
    drop_near_duplicates,
    simhash_fingerprint,
    fuzzy_keys,
    assign_components,
    near_duplicates,
)
from tests.llm.corpus import collect_by_doc_id, make_documents, generate_text


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(" ".join(words[s : s + shingle_size]), 42) for s in starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints: dict[int, int]) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        frontier = [] if root in components else [root]
        components.setdefault(root, root)
        for node in frontier:
            for candidate in fingerprints.keys() - components.keys():
                if (fingerprints[node] ^ fingerprints[candidate]).bit_count() <= 3:
                    components[candidate] = root
                    frontier.append(candidate)
    return components


def bit_flip_masks(num_bits: int, max_flips: int) -> np.ndarray:
    single_bit_masks = [1 << bit for bit in range(num_bits)]
    return np.array(
        [
            sum(c)
            for n in range(max_flips + 1)
            for c in combinations(single_bit_masks, n)
        ],
        np.uint64,
    )


def test_segments_within_hamming_distance_two_share_a_codeword():
    segments = np.random.default_rng(0).integers(0, 1 << 23, 2_000).astype(np.uint64)
    codeword_indices = nearby_indices(segments)
    assert {len(set(row)) for row in codeword_indices.tolist()} == {1, 6}
    for mask in bit_flip_masks(23, 2):
        assert (
            (codeword_indices[:, :, None] == nearby_indices(segments ^ mask)[:, None])
            .any((1, 2))
            .all()
        )


def test_fingerprints_within_hamming_distance_three_share_a_key():
    masks = bit_flip_masks(64, 3)
    for fingerprint in np.random.default_rng(0).integers(0, 1 << 64, 12, np.uint64):
        keys, row_indices = fuzzy_keys(fingerprint ^ masks)
        assert np.bincount(row_indices).max() <= 24
        assert np.bincount(row_indices, np.isin(keys, keys[row_indices == 0])).all()


@pytest.mark.parametrize("words", [1, 3, 5])
def test_fingerprints_match_reference(spark, words):
    texts = [
        None,
        "",
        " \x0b",
        "One",
        "a  B",
        "É é\u00a0x\x1cy\rZ",
        "a b a b a b",
        generate_text(1, 300),
    ]
    docs = make_documents(spark, list(enumerate(texts)))
    actual = dict(docs.select("doc_id", simhash_fingerprint("text", words)).collect())
    assert [actual[doc_id] % 2**64 for doc_id in range(8)] == [
        reference_fingerprint(t, words) for t in texts
    ]


@pytest.mark.parametrize("tile_rows", [2_000, 16])
def test_components_match_brute_force_for_chains_clusters_and_duplicates(
    spark, many_partitions, tile_rows
):
    rng, values = random.Random(3), [0] * 30
    for _ in range(6):
        values.append(rng.getrandbits(64))
        for _ in range(25):
            flipped_bits = rng.sample(range(64), rng.choice([3, 3, 3, 3, 4]))
            values.append(values[-1] ^ sum(1 << bit for bit in flipped_bits))
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 18)
    values += [
        centre ^ sum(1 << b for b in variable_bits if rng.random() < 0.3)
        for _ in range(200)
    ]
    rng.shuffle(values)
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        enumerate(signed_values), "doc_id long, fingerprint long"
    )
    actual_df = assign_components(fingerprints_df, tile_rows=tile_rows).select(
        "doc_id", "component_id"
    )
    assert sorted(actual_df.collect()) == sorted(
        reference_components(dict(enumerate(values))).items()
    )


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in docs}
    components = reference_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(near_duplicate_groups(spark, sample_dir).collect()) == expected


def test_handles_edge_case_rows_and_empty_tables(spark, odd):
    groups = {
        doc_id: (row.component_id, row.n_rows)
        for doc_id, row in collect_by_doc_id(near_duplicates(odd)).items()
    }
    blank_text_groups = {doc_id: (1, 1) for doc_id in (1, 2, 3)}
    assert groups == blank_text_groups | {
        4: (4, 1),
        5: (5, 1),
        6: (6, 2),
        7: (6, 1),
        -8: (-8, 1),
    }
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.dtypes == odd.dtypes
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        -8,
        0,
        1,
        4,
        5,
        6,
    ]
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 3 bits"):
        assign_components(make_documents(spark, []), max_distance=4)
