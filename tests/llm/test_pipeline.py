"""Test the corpus pipeline on injected rows, edge cases and empty input. The insult is synthetic."""

import pytest

import corpus_pipeline
from coinassay.sources.scratch import stage_to_scratch
from tests.llm.corpus import make_benchmark, make_documents, labels, generate_text

BENCHMARK_ITEM = generate_text(900, 40)
CLEAN_ROWS = [
    (n, generate_text(n, 120, lang), lang)
    for n, lang in enumerate(["aa", "bb"] * 30, start=100)
]
TOXIC_ROWS = [
    (n, f"{generate_text(n, 60)} grubworm {generate_text(-n, 60)}", "aa")
    for n in range(200, 230)
]
INJECTED_ROWS = [
    (300, generate_text(300, 3_000), "aa"),
    (301, generate_text(300, 3_000).upper() + " kalo", "aa"),
    (
        302,
        f"{generate_text(302, 50)} {'. '.join(reversed(BENCHMARK_ITEM.split('. ')))}",
        "aa",
    ),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    label_rows = [(row[0], 0) for row in CLEAN_ROWS] + [
        (row[0], 1) for row in TOXIC_ROWS[:25]
    ]
    labels(spark, label_rows, "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    make_benchmark(spark, [(1, BENCHMARK_ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, odd, folder):
    docs = odd.unionByName(
        make_documents(spark, CLEAN_ROWS + TOXIC_ROWS + INJECTED_ROWS),
        allowMissingColumns=True,
    )
    dropped_by_stage = {}
    input_ids = {row.doc_id for row in docs.select("doc_id").collect()}
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == odd.dtypes
        docs = stage_to_scratch(stage_fn(spark, docs, folder), name)
        output_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        dropped_by_stage[name], input_ids = input_ids - output_ids, output_ids
    assert dropped_by_stage == {
        "toxicity": {row[0] for row in TOXIC_ROWS},
        "language_id": {1, 2, 3, 4},
        "near_duplicates": {7, 301},
        "decontamination": {302},
        "packing": set(),
    }
    assert docs.filter("doc_id = 6 AND start = 0").count() == 1


def test_handles_empty_input(spark, folder):
    make_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.count() == 0
    assert {"doc_id", "sequence_id", "ids"} <= set(pieces.columns)
