"""Test corpus queries on edge-case input tables and after the loss of all executors."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from coinassay.llm import queries
from tests.llm.corpus import CONFLICTING_COLUMNS

TABLES = ("documents", "labels", "benchmark", "embeddings")
ID_COLUMNS = ("doc_id", "item_id", "vec_id")
NUM_ROWS = 60

# Expected row counts per query: (only ID columns populated, every row duplicated).
EXPECTED_ROW_COUNTS = {
    queries.benchmark_contamination: (NUM_ROWS, 2 * NUM_ROWS),
    queries.near_duplicate_groups: (NUM_ROWS, NUM_ROWS),
    queries.document_languages: (NUM_ROWS, 2 * NUM_ROWS),
    queries.document_quality: (NUM_ROWS, 2 * NUM_ROWS),
    queries.document_toxicity: (NUM_ROWS, 2 * NUM_ROWS),
    queries.packed_pieces: (NUM_ROWS, None),
    queries.similar_embeddings: (0, 10),
    queries.stored_token_ids: (NUM_ROWS, 2 * NUM_ROWS),
    queries.shard_assignments: (NUM_ROWS, 2 * NUM_ROWS),
    corpus_pipeline.run: (1, None),
}


def only_ids(rows: pa.Table) -> pa.Table:
    columns = [
        rows[f.name] if f.name in ID_COLUMNS else pa.nulls(len(rows), f.type)
        for f in rows.schema
    ]
    return pa.table(columns, rows.column_names)


def doubled_and_cluttered(rows: pa.Table) -> pa.Table:
    rows = pa.concat_tables([rows, rows])
    conflicting_names = {
        *CONFLICTING_COLUMNS,
        *ID_COLUMNS,
        "text",
        "toxic",
        "held_out",
        "id",
        "vector",
    }
    for name in sorted(conflicting_names.difference(rows.column_names)):
        rows = rows.append_column(name, pa.repeat("mine", len(rows)))
    return rows


def run_all_queries(spark, data_root, folder, transform) -> dict:
    for name in TABLES:
        rows = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")[:NUM_ROWS]
        pq.write_table(transform(rows), folder / f"{name}.parquet")
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                EXPECTED_ROW_COUNTS,
                pool.map(lambda query: query(spark, str(folder)), EXPECTED_ROW_COUNTS),
            )
        )


def test_queries_handle_nulls_in_all_non_id_columns(spark, data_root, tmp_path):
    for query, result_df in run_all_queries(
        spark, data_root, tmp_path, only_ids
    ).items():
        assert len(result_df.collect()) == EXPECTED_ROW_COUNTS[query][0], query.__name__


@pytest.mark.usefixtures("many_partitions")
def test_results_with_duplicates_and_conflicting_columns_are_stable_after_executor_loss(
    spark, data_root, tmp_path
):
    spark_env = spark.sparkContext._jsc.sc().env()
    for query, result_df in run_all_queries(
        spark, data_root, tmp_path, doubled_and_cluttered
    ).items():
        before = sorted(result_df.collect(), key=repr)
        assert before and EXPECTED_ROW_COUNTS[query][1] in (
            None,
            len(before),
        ), query.__name__
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert sorted(result_df.collect(), key=repr) == before, query.__name__
