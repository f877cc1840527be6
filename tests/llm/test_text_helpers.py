"""Test batched text splitting and tokenization against reference implementations on random text."""

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinassay.llm import word_cache
from coinassay.llm.arrays import HashIndex, mix_hash, chunk_slices
from coinassay.llm.queries import VOCABULARY_FILE
from coinassay.llm.sampling import sample_rows, sample_texts
from coinassay.llm.tasks import (
    ARROW_BATCH_BYTES_KEY,
    sanitize_utf8,
    limit_arrow_batch_size,
)
from coinassay.llm.tokens import Encoder, resolve_tokenizer_path
from coinassay.llm.words import split_sentences, split_words
from tests.llm.corpus import make_documents, generate_text

CHARACTERS = "aBé ß.,!-_*<'\n\t\x0b\x1c\x85\u00a0\u0301\u030cJΣ漢7—"
FRAGMENTS = [*CHARACTERS, "'s", "<|endoftext|>", "longword" * 3]
TEXT_BATCHES = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)
PROPERTY_TEST_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    encoded = encoder.encode(pa.array(["cut off", *texts], pa.string())[1:]).to_pylist()
    return [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoded]


@PROPERTY_TEST_SETTINGS
@given(TEXT_BATCHES)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()))
    pattern = regex.compile(r"\p{Han}|[[\p{L}\p{N}\p{M}]--\p{Han}]+", regex.V1)
    expected = [pattern.findall("".join(map(str.lower, text))) for text in texts]
    assert np.diff(words.bounds).tolist() == [len(matches) for matches in expected]
    word_hash_pairs = set(zip(sum(expected, []), words.hashes.tolist()))
    assert (
        len(word_hash_pairs)
        == len(dict(word_hash_pairs))
        == len(set(words.hashes.tolist()))
    )


@PROPERTY_TEST_SETTINGS
@given(TEXT_BATCHES)
def test_sentence_splitting_is_independent_of_adjacent_texts(texts):
    sentences, offsets = split_sentences(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        expected = [part for part in regex.split(r"(?<=\n|[.!?] )", text) if part]
        assert sentences[start:stop].to_pylist() == expected


@PROPERTY_TEST_SETTINGS
@given(texts=TEXT_BATCHES | st.lists(st.text(max_size=40), max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_to_lists(encoder, texts) == [plain_ids(text) for text in texts]


def test_full_cache_does_not_change_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "_SLOT_BITS", 4)
    encoder = Encoder(resolve_tokenizer_path(VOCABULARY_FILE), end_id=2)
    for seed in range(5):
        assert encode_to_lists(encoder, [generate_text(seed, 200)]) == [
            plain_ids(generate_text(seed, 200))
        ]


@pytest.mark.parametrize("end_id", [50_256, 70_000])
def test_whitespace_preserving_tokenizer_encodes_full_texts(end_id):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces\n\nand a tail "
    expected_ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_to_lists(Encoder(path, end_id), [text, ""]) == [
        [*expected_ids, end_id],
        [end_id],
    ]


def test_hash_index_finds_members_only():
    hashes = mix_hash(np.arange(100_000, dtype=np.uint64))
    members = np.sort(hashes[::7])
    probe_indices, member_indices = HashIndex(members).find(hashes)
    assert probe_indices.tolist() == list(range(0, 100_000, 7))
    assert (members[member_indices] == hashes[::7]).all()
    assert len(HashIndex(members[:0]).find(hashes)[0]) == 0


def test_chunks_cover_all_items_and_isolate_oversized_items():
    chunks = chunk_slices(np.array([1, 2, 9, 0, 3, 2, 0]), limit=4)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 7),
    ]


def test_sample_respects_byte_limit_without_truncating_texts(spark):
    texts = [generate_text(seed, 100) for seed in range(200)]
    docs = make_documents(spark, list(enumerate(texts)))
    sampled_ids = sample_rows(docs.select("doc_id"), 150)
    sample = [row.text for row in sample_texts(docs, sampled_ids, 20_000).collect()]
    assert 19_000 < sum(map(len, sample)) <= 20_000
    assert set(sample) <= set(texts)


def test_limits_arrow_batch_size_unless_already_configured(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    for session in (default_session, tuned_session):
        limit_arrow_batch_size(session)
    assert (
        default_session.conf.get(ARROW_BATCH_BYTES_KEY),
        tuned_session.conf.get(ARROW_BATCH_BYTES_KEY),
    ) == (str(4 << 20), "32m")


def test_sanitize_utf8_replaces_invalid_bytes(spark):
    # Deliberately corrupted for the test.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert invalid_df.select(sanitize_utf8("text")).first()[0] == "a\ufffdb"
