"""Test sequence packing: lossless token round trips, BM25 scoring and grouping by topic."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from coinassay.llm.packing import PackingConfig, pack_documents, assemble_sequences
from coinassay.llm.queries import packed_pieces, read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text

TOPICS = [
    "ship sail harbour anchor wave captain deck storm",
    "bread flour oven yeast butter baker crust dough",
    "violin piano melody rhythm concert chord singer drum",
]


def group_pieces(pieces: list, key: str, order: str) -> dict:
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order]):
        groups[piece[key]].append(piece)
    return groups


def sequence_sizes(pieces: list) -> list[int]:
    sizes = []
    for sequence_pieces in group_pieces(pieces, "sequence_id", "offset").values():
        end_offsets = np.cumsum([piece.length for piece in sequence_pieces]).tolist()
        assert [piece.offset for piece in sequence_pieces] == [0, *end_offsets[:-1]]
        sizes.append(end_offsets[-1])
    return sizes


def test_packs_each_token_once_with_at_most_one_short_sequence_per_shard(
    spark, encoder, plain_ids
):
    texts = [generate_text(n % 150, 1 + n * 7 % 90) for n in range(200)] + [
        generate_text(1, 30)
    ] * 100
    docs = make_documents(spark, list(enumerate(texts)))
    pieces = pack_documents(
        docs, encoder, PackingConfig(window=64, shard_tokens=4_000)
    ).collect()
    for doc_id, doc_pieces in group_pieces(pieces, "doc_id", "start").items():
        token_ids = np.frombuffer(
            b"".join(doc_piece.ids for doc_piece in doc_pieces), "<u4"
        )
        assert token_ids.tolist() == plain_ids(texts[doc_id])
        assert {doc_piece.doc_tokens for doc_piece in doc_pieces} == {len(token_ids)}
    sizes = sequence_sizes(pieces)
    tokens_per_shard = Counter()
    for piece in pieces:
        tokens_per_shard[piece.sequence_id >> 32] += piece.length
    assert sum(sizes) == sum(len(plain_ids(text)) for text in texts)
    assert max(sizes) == 64 and sum(size < 64 for size in sizes) <= len(
        tokens_per_shard
    )
    assert len(tokens_per_shard) > 3 and max(tokens_per_shard.values()) < 6_000


def test_neighbours_are_ranked_by_bm25(spark, encoder, plain_ids):
    texts = [generate_text(n, 20 + n) for n in range(12)]
    all_terms_config = PackingConfig(query_terms=10_000)
    pieces = pack_documents(
        make_documents(spark, list(enumerate(texts))), encoder, all_terms_config
    ).collect()
    term_counts = [Counter(plain_ids(text)) for text in texts]
    avg_doc_length = np.mean([counts.total() for counts in term_counts])

    def bm25(counts: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length)
        doc_freqs = {
            term: sum(term in other for other in term_counts) for term in term_counts[0]
        }
        return sum(
            math.log(1 + (12 - n + 0.5) / (n + 0.5))
            * counts[term]
            * 2.2
            / (counts[term] + length_norm)
            for term, n in doc_freqs.items()
        )

    ranked_ids = sorted(range(1, 12), key=lambda n: -bm25(term_counts[n]))
    seed, *neighbours = sorted(pieces, key=lambda piece: piece.offset)
    assert (seed.doc_id, seed.relevance) == (0, None)
    assert [piece.doc_id for piece in neighbours] == ranked_ids
    scores = [bm25(term_counts[n]) for n in ranked_ids]
    assert [piece.relevance for piece in neighbours] == pytest.approx(scores, rel=1e-5)


def test_groups_documents_by_topic_and_pads_last_sequence(spark, encoder, plain_ids):
    assert {len(plain_ids(topic)) for topic in TOPICS} == {9}
    docs = make_documents(spark, [(n, TOPICS[n % 3]) for n in range(11)])
    rows = sorted(
        assemble_sequences(
            pack_documents(docs, encoder, PackingConfig(window=36)), 7, window=36
        ).collect()
    )
    assert [row.doc_ids for row in rows] == [[0, 3, 6, 9], [1, 4, 7, 10], [2, 5, 8]]
    assert (
        np.frombuffer(rows[2].ids, "<u4").tolist() == plain_ids(TOPICS[2]) * 3 + [7] * 9
    )


def test_handles_edge_cases_and_empty_tables(spark, odd, encoder, plain_ids):
    pieces = pack_documents(odd, encoder).drop("ids").collect()
    actual = Counter()
    expected = Counter()
    for piece in pieces:
        actual[piece.doc_id] += piece.length
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        expected[doc_id] += len(plain_ids(text))
    assert actual == expected
    assert max(sequence_sizes(pieces)) == 4096
    assert pack_documents(make_documents(spark, []), encoder).count() == 0


def test_query_checksums_token_ids_per_piece(spark, data_root, plain_ids):
    folder = str(data_root / "sf0.001")
    tokens_by_doc = {
        r.doc_id: plain_ids(r.text)
        for r in read_table(spark, folder, "documents").collect()
    }
    pieces = packed_pieces(spark, folder).collect()
    for piece in pieces:
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_tokens, "<u4").tobytes())
    assert len(sequence_sizes(pieces)) == math.ceil(
        sum(map(len, tokens_by_doc.values())) / 4096
    )
