"""Test the token store: lossless round trips, Zstandard compatibility and validation errors."""

import hashlib
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from coinassay.llm.queries import read_table, stored_token_ids
from coinassay.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text

ROWS = [(n * 37 % 1_009, generate_text(n, 12)) for n in range(1_000)]


def collect_token_rows(df) -> list[tuple]:
    return [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in sorted(df.collect(), key=lambda row: row.start)
    ]


def expected_token_rows(rows: list[tuple], plain_ids) -> list[tuple]:
    expected, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        expected.append((doc_id, start, len(plain_ids(text)), plain_ids(text)))
        start += len(plain_ids(text))
    return expected


@pytest.fixture(scope="module")
def folder(spark, encoder, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("token store")
    write_token_store(make_documents(spark, ROWS), str(store_dir), encoder)
    return store_dir


def test_reads_all_or_selected_documents_in_order(spark, folder, plain_ids):
    # Simulate an orphaned file from a lost executor; the index does not reference it.
    (folder / "frames" / "000003-abandoned.zst").write_bytes(b"half a frame")
    store = TokenStore(spark, str(folder))
    expected = expected_token_rows(ROWS, plain_ids)
    assert collect_token_rows(store.read()) == expected
    requested_df = make_documents(
        spark, [(0,), (37,), (38,), (38,), (900,), (5_000,), (None,)]
    )
    assert collect_token_rows(store.read(requested_df)) == [
        row for row in expected if row[0] in (0, 37, 38, 900)
    ]
    assert store.manifest["documents"] == len(ROWS)
    assert store.manifest["tokens"] == sum(row[2] for row in expected)


def test_frames_are_standard_zstd_and_dictionary_improves_compression(
    spark, folder, plain_ids
):
    store = TokenStore(spark, str(folder))
    dictionary_bytes = (folder / "dictionary.zstd").read_bytes()
    entry = store.index().filter("doc_id = 74").first()
    frame = (folder / "frames" / entry.file).read_bytes()[entry.offset :][: entry.size]
    compression_dict = zstandard.ZstdCompressionDict(dictionary_bytes)
    ids = zstandard.ZstdDecompressor(compression_dict).decompress(frame)
    assert np.frombuffer(ids, "<u2").tolist() == plain_ids(ROWS[2][1])
    assert compression_dict.dict_id() != 0
    assert (
        store.manifest["dictionary_sha256"]
        == hashlib.sha256(dictionary_bytes).hexdigest()
    )
    baseline_compressor = zstandard.ZstdCompressor(write_checksum=True)
    token_buffers = [np.array(plain_ids(text), "<u2").tobytes() for _, text in ROWS]
    assert store.manifest["frame_bytes"] < 0.95 * sum(
        len(baseline_compressor.compress(ids)) for ids in token_buffers
    )


def test_rejects_overwrite_and_mismatched_dictionary_or_frame_file(
    spark, encoder, tmp_path
):
    docs = make_documents(spark, ROWS[:1])
    store = write_token_store(docs, str(tmp_path), encoder)
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), encoder)
    # Both files are deliberately corrupted for the test.
    (frame_file,) = (tmp_path / "frames").glob("*.zst")
    frame_file.write_bytes(b"\0" * 40 + frame_file.read_bytes()[40:])
    with pytest.raises(PythonException, match="another dictionary"):
        store.read().collect()
    (tmp_path / "dictionary.zstd").write_bytes(b"something else")
    with pytest.raises(ValueError, match="not the one"):
        TokenStore(spark, str(tmp_path))


def test_handles_edge_case_rows_and_empty_tables(
    spark, odd, encoder, plain_ids, tmp_path
):
    store = write_token_store(odd, str(tmp_path / "odd"), encoder)
    assert collect_token_rows(store.read()) == expected_token_rows(
        EDGE_CASE_ROWS, plain_ids
    )
    empty_store = write_token_store(
        make_documents(spark, []), str(tmp_path / "empty"), encoder
    )
    assert (empty_store.read().count(), empty_store.manifest["tokens"]) == (0, 0)


def test_skewed_id_is_spread_across_files(spark, encoder, plain_ids, tmp_path):
    rows = [(500 if n % 2 else doc_id, text) for n, (doc_id, text) in enumerate(ROWS)]
    store = write_token_store(make_documents(spark, rows), str(tmp_path), encoder)
    doc_ids, starts, token_counts, token_ids = zip(*collect_token_rows(store.read()))
    assert list(doc_ids) == sorted(doc_id for doc_id, _ in rows)
    assert list(starts) == [0, *np.cumsum(token_counts)[:-1]]
    assert sorted(zip(doc_ids, token_ids)) == sorted(
        (doc_id, plain_ids(text)) for doc_id, text in rows
    )
    assert (
        max(count for _, count in store.index().groupBy("file").count().collect()) < 250
    )


def test_query_returns_checksums_of_stored_token_ids(spark, data_root, plain_ids):
    data_dir = str(data_root / "sf0.001")
    rows = read_table(spark, data_dir, "documents").collect()
    expected = [
        (doc_id, start, count, zlib.crc32(np.array([*ids[:-1], 1], "<u4").tobytes()))
        for doc_id, start, count, ids in expected_token_rows(rows, plain_ids)
    ]
    assert sorted(stored_token_ids(spark, data_dir).collect()) == expected
