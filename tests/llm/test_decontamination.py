"""Test greedy string tiling against brute force, and decontamination on injected passages."""

import random

import numpy as np
import pytest

from coinassay.llm.arrays import mix_hash
from coinassay.llm.decontamination import (
    TilingConfig,
    detect_contamination,
    drop_contaminated,
    find_leaks,
    greedy_string_tiling,
)
from coinassay.llm.queries import benchmark_contamination, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_benchmark,
    collect_by_doc_id,
    make_documents,
    generate_text,
)


def reference_tiles(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while (
                    i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]
                ):
                    n += 1
                if n > best[2]:
                    best = (i, j, n)
        i, j, n = best
        if n < min_match:
            return tiles
        item[i : i + n], doc[j : j + n] = ["item mark"] * n, ["doc mark"] * n
        tiles.append(best)


@pytest.mark.parametrize("min_match", [1, 2, 4])
def test_tiling_matches_brute_force(min_match):
    rng = random.Random(min_match)
    for _ in range(300):
        vocabulary = range(1, rng.randint(2, 5))
        item, doc = (rng.choices(vocabulary, k=rng.randint(0, 40)) for _ in range(2))
        hashed = (mix_hash(np.array(tokens, np.uint64)) for tokens in (item, doc))
        assert greedy_string_tiling(*hashed, min_match) == reference_tiles(
            item, doc, min_match
        )


def test_seed_join_finds_all_pairs_across_blocks(spark):
    rng = random.Random(1)
    items = [rng.choices("abcd", k=rng.randint(1, 14)) for _ in range(25)]
    texts = [rng.choices("abcd", k=rng.randint(0, 40)) for _ in range(60)]
    expected = set()
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            coverage = sum(tile[2] for tile in reference_tiles(item, text, 3)) / len(
                item
            )
            if coverage >= 0.7:
                expected.add((doc_id, item_id, coverage))
    leaks = find_leaks(
        make_documents(spark, list(enumerate(map(" ".join, texts)))),
        make_benchmark(spark, list(enumerate(map(" ".join, items)))),
        TilingConfig(min_match=3, threshold=0.7, block_bytes=200),
    )
    assert len(expected) > 50
    assert sorted(row[:3] for row in leaks.collect()) == sorted(expected)


def test_flags_reordered_and_reformatted_passages_but_not_short_quotes(spark):
    item = generate_text(1, 40)
    sentences = item.split(". ")
    reordered = " ".join(
        f"{sentence} {generate_text(n, 7, 'bb')}"
        for n, sentence in enumerate(sentences[::-1])
    )
    reformatted = item.upper().replace(" ", " — ")
    texts = [
        f"{generate_text(2, 5, 'bb')} {item}",
        reordered,
        reformatted,
        sentences[0],
    ]
    docs = make_documents(spark, list(enumerate([*texts, generate_text(3, 500)])))
    results = collect_by_doc_id(
        detect_contamination(
            docs, make_benchmark(spark, [(8, item), (7, item), (7, item)])
        )
    )
    assert [results[n].contaminated for n in range(5)] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert results[0][2:] == (1.0, 2, 7, [(0, 5, 40)])
    assert results[1].tiles == [(0, 51, 10), (10, 34, 10), (20, 17, 10), (30, 0, 10)]
    assert results[3][2:] == (0.0, 0, None, None)


def test_long_repeated_token_run_yields_one_tile():
    repeated_tokens = np.full(200_000, 77, np.uint64)
    assert greedy_string_tiling(
        np.append(repeated_tokens[:50], np.uint64(5)), repeated_tokens, 4
    ) == [(0, 0, 50)]


def test_handles_edge_cases_and_empty_tables(spark, odd):
    suffix = " ".join(EDGE_CASE_ROWS[4][1].split()[-30:])
    items = make_benchmark(
        spark,
        [(None, suffix), (1, None), (2, ""), (3, "46"), (4, generate_text(9, 40))],
    )
    results = detect_contamination(odd, items).collect()
    assert len(results) == len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in results if row.contaminated} == {5, None}
    clean_docs = drop_contaminated(odd, items)
    assert clean_docs.columns == odd.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [
        -8,
        1,
        2,
        3,
        4,
        6,
        6,
        7,
    ]
    assert drop_contaminated(odd, make_benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert detect_contamination(make_documents(spark, []), items).count() == 0


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        row.text.split() for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    docs = read_table(spark, sample_dir, "documents").collect()
    texts = {row.doc_id: " ".join(row.text.split()) for row in docs}
    full_match_ids = {
        n for n, text in texts.items() if any(" ".join(item) in text for item in items)
    }
    fragments = [" ".join(words) for item in items for words in (item[:7], item[-7:])]
    partial_match_ids = {
        n
        for n, text in texts.items()
        if any(fragment in text for fragment in fragments)
    }
    results = benchmark_contamination(spark, sample_dir).collect()
    assert len(results) == len(docs)
    assert (
        set()
        < full_match_ids
        <= {row.doc_id for row in results if row.contaminated}
        <= partial_match_ids
    )
