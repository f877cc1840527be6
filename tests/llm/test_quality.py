"""Test co-training: pseudo-labelling across views, calibration and held-out accuracy."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from coinassay.llm.quality import (
    CoTrainingConfig,
    co_train,
    extract_quality_features,
    score_quality,
)
from coinassay.llm.queries import document_quality, read_table
from coinassay.llm.text_profile import NUM_STATISTICS, text_profiles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
    labels,
    generate_text,
)


def test_text_profile_matches_expected_values_regardless_of_adjacent_rows():
    profile = text_profiles(pa.array(["Go go", "Go go go 42!", "42", ""]))[1].as_py()
    char_ratios = np.array([5, 1, 2, 3, 0, 0, 0, 1, 0, 0]) / 12
    expected = [*char_ratios, np.log(4), 2, 2 / 4, 2 / 4, 2 / 4]
    assert profile[:NUM_STATISTICS] == pytest.approx(expected, abs=1e-3)


def test_metadata_view_learns_unlabelled_sources_from_text_pseudo_labels(spark):
    def make_row(n: int) -> tuple:
        text = (
            generate_text(n, 80)
            if n % 2
            else generate_text(n, 80).upper().replace(" ", "!! ")
        )
        return n, text, "aa", f"{'old' if n < 200 else 'new'}-{n % 2}", 500

    features = extract_quality_features(
        make_documents(spark, [make_row(n) for n in range(600)])
    )
    seed_labels = labels(spark, [(n, n % 2) for n in range(200)], "quality")
    config = CoTrainingConfig(confidence=0.9)

    baseline_model = co_train(features, seed_labels, replace(config, rounds=0))
    before = collect_by_doc_id(score_quality(features, baseline_model))
    assert before[300].metadata_score == pytest.approx(before[301].metadata_score)

    co_trained_model = co_train(features, seed_labels, config)
    after = collect_by_doc_id(score_quality(features, co_trained_model))
    assert min(co_trained_model.pseudo_labels.values()) > 100
    assert after[300].metadata_score < 0.1 and after[301].metadata_score > 0.9
    assert all(row.predicted == n % 2 for n, row in after.items())


@pytest.mark.parametrize(
    "marks", [[(6, 1)], [(1, 0), (2, 0), (5, 1), (6, 0), (6, 1), (7, None)]]
)
def test_edge_case_rows_get_finite_scores(spark, odd, marks):
    features = extract_quality_features(odd)
    model = co_train(
        features, labels(spark, marks, "quality"), CoTrainingConfig(rounds=1)
    )
    scored = score_quality(features, model).collect()
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert all(0 < row.score < 1 for row in scored)
    assert len({row for row in scored if row.doc_id == 6}) == 1


def test_handles_empty_labels_and_documents(spark, odd):
    empty_features = extract_quality_features(make_documents(spark, []))
    model = co_train(
        empty_features, labels(spark, [], "quality"), CoTrainingConfig(rounds=1)
    )
    assert score_quality(empty_features, model).count() == 0
    assert {
        row[1:3]
        for row in score_quality(extract_quality_features(odd), model).collect()
    } == {(0.5, 1)}


def test_held_out_accuracy_and_calibration(spark, large_dir):
    ground_truth = read_table(spark, large_dir, "labels")
    held_out = (
        document_quality(spark, large_dir)
        .where("held_out")
        .join(ground_truth, "doc_id")
        .toPandas()
    )
    assert (held_out["predicted"] == held_out["quality"]).mean() > 0.97
    for column in ("score", "content_score", "metadata_score"):
        assert held_out[column].mean() == pytest.approx(
            held_out["quality"].mean(), abs=0.04
        )
