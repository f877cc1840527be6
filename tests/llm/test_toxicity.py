"""Test learning sentence-level toxicity from document labels. The insults are synthetic."""

import math
import random

import numpy as np
import pytest

from coinassay.llm.queries import document_toxicity, read_table
from coinassay.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
    labels,
    generate_text,
)

INSULTS = ["grubworm", "dolt", "numbskull"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    doc_rows = []
    label_rows = []
    for doc_id in range(400):
        sentences = generate_text(doc_id, rng.randint(20, 200)).split(". ")
        if doc_id % 5 == 0:
            sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}"
        doc_rows.append((doc_id, ". ".join(sentences)))
        label_rows.append((doc_id, int(doc_id % 5 == 0)))
    noisy_labels = [(0, 0), (1, None), (None, 1), (999, 1), (2, 7)]
    return train_toxicity_model(
        make_documents(spark, doc_rows),
        labels(spark, label_rows + noisy_labels, "toxic"),
    )


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(spark, model):
    text = "Grüße 🙂 kalo. You DOLT! Mira so.\nA grubworm\nTiva ze."
    row = score_toxicity(make_documents(spark, [(1, text)]), model).first()
    assert [text[s.start : s.start + s.length] for s in row.sentences] == [
        "You DOLT! ",
        "A grubworm\n",
    ]
    non_toxic_prob = (1 - model.leak) * math.prod(
        1 - sentence.score for sentence in row.sentences
    )
    assert (row.score, row.predicted) == (pytest.approx(1 - non_toxic_prob), 1)


def test_long_documents_cause_no_false_positives_or_negatives(spark, model):
    long_text = generate_text(1_000, 300_000)
    results = collect_by_doc_id(
        score_toxicity(
            make_documents(spark, [(1, long_text), (2, long_text + " numbskull")]),
            model,
        )
    )
    assert (results[1].predicted, results[1].sentences) == (0, [])
    assert (results[2].predicted, results[2].sentences[0].start) == (
        1,
        len(long_text) + 1,
    )


def test_handles_edge_case_rows_and_empty_tables(spark, odd, model):
    scored_rows = score_toxicity(odd, model).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert [row.score for row in scored_rows] == pytest.approx(
        [model.leak] * len(scored_rows)
    )
    with_toxic_df = odd.unionByName(
        make_documents(spark, [(50, "dolt"), (None, "dolt")]), True
    )
    filtered_df = drop_toxic(with_toxic_df, model)
    assert (filtered_df.dtypes, filtered_df.count()) == (
        odd.dtypes,
        len(EDGE_CASE_ROWS),
    )
    assert score_toxicity(make_documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "marks", [[], [(6, 1)], [(1, 1), (2, 0)], [(6, 1), (7, 0), (5, 0), (3, 1)]]
)
def test_model_trained_on_uninformative_labels_drops_no_rows(spark, odd, marks):
    uninformative_model = train_toxicity_model(odd, labels(spark, marks, "toxic"))
    assert drop_toxic(odd, uninformative_model).count() == len(EDGE_CASE_ROWS)


def test_held_out_precision_and_recall(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    held_out_rows = (
        document_toxicity(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    # Recall is limited because 5% of documents labelled toxic are junk with no toxic words left.
    assert np.mean([row.predicted for row in held_out_rows if row.toxic]) > 0.9
    assert np.mean([row.toxic for row in held_out_rows if row.predicted]) > 0.95
