"""Test PPM code lengths against a reference coder, and language identification on held-out texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from coinassay.llm import language
from coinassay.llm.language import (
    LanguageTrainingConfig,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from coinassay.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_doc_id,
    make_documents,
    generate_text,
)

ROWS = [
    (n, generate_text(n, 60, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 8)
]


def reference_bits(training_texts: list[str], text: str, order: int) -> float:
    def iter_contexts(text: str):
        data = b"\xff" * order + text.encode()
        for end in range(order, len(data)):
            yield [data[end - length : end] for length in range(order, -1, -1)], data[
                end
            ]

    next_byte_counts = defaultdict(Counter)
    for training_text in training_texts:
        for contexts, byte in iter_contexts(training_text):
            for context in contexts:
                next_byte_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in (
            next_byte_counts[context]
            for context in contexts
            if context in next_byte_counts
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_documents(spark, ROWS))


@pytest.mark.parametrize("order", [0, 2, 7])
def test_code_lengths_match_reference_coder(spark, order, monkeypatch):
    monkeypatch.setattr(language, "PORTION_BYTES", 50)
    model = train_language_model(
        make_documents(spark, ROWS), LanguageTrainingConfig(order=order)
    )
    texts = [
        "",
        "k",
        generate_text(90, 30, "bb"),
        "Unseen: 漢字 🙂 " + generate_text(91, 9, "cc"),
        "",
    ]
    expected = [
        [
            reference_bits([row[1] for row in ROWS if row[2] == lang], text, order)
            for lang in SYLLABLES
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(
        np.array(expected), abs=1e-8
    )


@pytest.mark.parametrize("context", [b"kalo", b"\xff" * 4, b"zzka", b"????"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    assert np.exp2(
        -model.trees["aa"].bits(np.array(ngrams, np.uint64))
    ).sum() == pytest.approx(1)


def test_model_respects_node_and_language_limits(spark):
    config = LanguageTrainingConfig(max_nodes=400, max_languages=2)
    model = train_language_model(
        make_documents(spark, [*ROWS, (99, generate_text(1, 9, "cc"), "cc")]), config
    )
    assert list(model.trees) == ["aa", "cc"]
    assert all(0 < len(tree.levels[4].grams) <= 200 for tree in model.trees.values())


def test_language_ties_break_alphabetically(spark):
    model = train_language_model(
        make_documents(spark, [(1, "same", "zz"), (2, "same", "yy")])
    )
    assert identify_languages(make_documents(spark, [(3, "some")]), model).first()[
        1:3
    ] == ("yy", 0.5)
    assert filter_by_language(make_documents(spark, [(3, "some")]), model).count() == 0


def test_rejects_unseen_language(spark, model):
    docs = make_documents(
        spark, [(1, "これは誰も教えなかった言葉です"), (2, generate_text(77, 8))]
    )
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [2]


def test_long_text_is_not_truncated(spark, model):
    text = generate_text(1, 2_000, "aa") + generate_text(2, 20_000, "bb")
    assert (
        identify_languages(make_documents(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_handles_edge_cases_and_empty_tables(spark, odd):
    model = train_language_model(odd)
    predictions = identify_languages(odd, model)
    predictions_by_id = collect_by_doc_id(predictions)
    assert predictions.count() == len(EDGE_CASE_ROWS)
    assert {predictions_by_id[n][1:] for n in (1, 2, 3, 4)} == {("und", 0.0, None)}
    assert [predictions_by_id[n].lang_pred for n in (5, 6, 7, None)] == [
        "aa",
        "bb",
        "bb",
        "aa",
    ]
    filtered_docs = filter_by_language(odd, model, wanted=["bb"])
    assert filtered_docs.dtypes == odd.dtypes
    assert sorted(row.doc_id for row in filtered_docs.collect()) == [6, 6, 7]

    empty_docs = make_documents(spark, [])
    empty_model = train_language_model(empty_docs)
    assert identify_languages(empty_docs, model).count() == 0
    assert {
        row.lang_pred for row in identify_languages(odd, empty_model).collect()
    } == {"und"}
    assert filter_by_language(odd, empty_model).count() == len(EDGE_CASE_ROWS)
    assert not train_language_model(
        make_documents(spark, [(1, None, "aa"), (2, "", "bb")])
    ).trees


def test_held_out_accuracy(spark, sample_dir):
    ground_truth = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    held_out = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth, "doc_id")
        .collect()
    )
    assert len(held_out) > 250
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.97
