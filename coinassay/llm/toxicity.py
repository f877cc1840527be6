"""Toxicity classification by multiple-instance learning: document labels train a sentence scorer.

A sentence's toxicity probability is a logistic function of the weights of its cues, which are
selected word and word-prefix features. A document is toxic if any sentence is, so its score is the
noisy-OR of the sentence probabilities. The loss uses only document scores, so training learns
which sentences explain the labels.

A sentence without a cue scores 0, so length alone never makes a document toxic. Labels that no
sentence explains are absorbed by the leak term, a small baseline probability for every document.

Texts stay on the executors. The driver fits the model on the cue indices of the sampled sentences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinassay.functions.numbers import total
from coinassay.llm.arrays import (
    BYTE_MASKS,
    HashIndex,
    to_list_array,
    sizes_to_offsets,
    mix_hash,
    offsets_to_segment_ids,
    find_run_offsets,
    count_unique,
)
from coinassay.llm.sampling import clean_binary_labels, sample_rows, sample_texts
from coinassay.llm.tasks import (
    BroadcastModel,
    split_batches_by_bytes,
    sanitize_utf8,
    make_text_udf,
    limit_arrow_batch_size,
)
from coinassay.llm.words import WordBatch, split_sentences, split_words
from coinassay.sources.scratch import stage_to_scratch

THRESHOLD = 0.5

# Word prefixes of these byte lengths are also features, so rare forms of a word share evidence.
_STEM_BYTES = (4, 5, 6, 7)

_PREDICTION_SCHEMA = (
    "score double, sentences array<struct<start long, length long, score double>>"
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sampling limits and hyperparameters for training the toxicity model.

    documents_per_label: maximum number of documents sampled per label.
    sample_bytes: maximum total text size of the sample. Documents are never truncated.
    max_cues: maximum number of cues to select, ranked by evidence.
    min_evidence: minimum log-likelihood ratio by which a cue must favour toxic documents.
    doubt: evidence at which a cue's L1 penalty is 1; weaker cues are penalized far more.
    ridge: L2 penalty, which spreads weight across co-occurring cues.
    steps: number of gradient steps.
    """

    documents_per_label: int = 5_000
    sample_bytes: int = 24 << 20
    max_cues: int = 5_000
    min_evidence: float = 4.0
    doubt: float = 8.0
    ridge: float = 0.02
    steps: int = 400


class _Instances(NamedTuple):
    """Sentences containing a cue: their document indices and sparse (sentence, cue) pairs."""

    docs: np.ndarray
    pair_sentences: np.ndarray
    pair_cues: np.ndarray

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the log-odds that each sentence is toxic."""
        return bias + np.bincount(
            self.pair_sentences, weights[self.pair_cues], len(self.docs)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted noisy-OR model: sorted cue hashes, weights, sentence bias and leak probability."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.cues)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the `score` and the flagged `sentences` of each text."""
        instances, starts, lengths = _extract_instances(texts, self._index)
        hazards = np.logaddexp(0, instances.logits(self.weights, self.bias))
        scores = 1 - (1 - self.leak) * np.exp(
            -np.bincount(instances.docs, hazards, len(texts))
        )
        probs = -np.expm1(-hazards)
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, instances.docs, probs)
        thresholds = np.where(
            scores >= THRESHOLD, np.minimum(max_probs, THRESHOLD), THRESHOLD
        )
        is_flagged = probs >= thresholds[instances.docs]
        spans = pa.StructArray.from_arrays(
            [starts[is_flagged], lengths[is_flagged], probs[is_flagged]],
            ["start", "length", "score"],
        )
        spans_by_doc = to_list_array(
            spans,
            np.searchsorted(instances.docs[is_flagged], np.arange(len(texts) + 1)),
        )
        return pa.StructArray.from_arrays(
            [pa.array(scores), spans_by_doc], ["score", "sentences"]
        )

    def verdict(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct column that applies `predict` to `text`."""
        limit_arrow_batch_size(spark)
        model = BroadcastModel(spark, self)
        return make_text_udf(
            lambda texts: model.value.predict(texts), _PREDICTION_SCHEMA
        )(sanitize_utf8(text))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit the model on a bounded sample of the documents labelled 0 or 1 in `labels.toxic`.

    Null labels and labels of unknown documents are ignored; conflicting labels resolve to 1.
    Duplicate texts count once. If either class has no examples, the model flags nothing as toxic.
    """
    valid_labels = clean_binary_labels(labels, "toxic").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = stage_to_scratch(valid_labels, "labels")
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    clean, toxic = (
        sample_rows(
            valid_labels.where(F.col("label") == label), config.documents_per_label
        )
        for label in (0, 1)
    )
    sample = sample_texts(docs, clean.union(toxic), config.sample_bytes)
    cues, evidence = _select_cues(sample, config)
    instances, targets = _collect_sample_instances(sample, cues)
    sample_counts = np.bincount(targets, minlength=2)
    if not sample_counts.all():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), bias=0.0, leak=0.0)

    # The rare class may be oversampled, so reweight the sample to restore the true class priors.
    class_priors = np.array([label_counts[0], label_counts[1]]) / sum(
        label_counts.values()
    )
    sample_weights = (class_priors * len(targets) / sample_counts)[targets]
    weights, bias, leak = _fit_noisy_or(
        instances, targets, sample_weights, evidence, config
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias, leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of each row, returning `doc_id`, `score`, `predicted` and `sentences`.

    `sentences` gives the zero-based character `start` and `length` of each sentence scoring at
    least 0.5. If a document is toxic only in aggregate, it holds the top-scoring sentence,
    including ties. Null and empty texts get the leak probability as their score. IDs are passed
    through unchanged, including nulls and duplicates.
    """
    scored = docs.select("doc_id", model.verdict(docs.sparkSession).alias("verdict"))
    predicted = (F.col("verdict.score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", "verdict.score", predicted, "verdict.sentences")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring below `threshold`, with all their columns. Requires no shuffle."""
    return docs.where(model.verdict(docs.sparkSession)["score"] < threshold)


def _extract_features(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and word prefixes, and the source text index of each."""
    word_text_ids = offsets_to_segment_ids(words.bounds, np.int32)
    hashes, text_ids = [words.hashes], [word_text_ids]
    for size in _STEM_BYTES:
        longer_idx = np.flatnonzero(words.sizes > size)
        hashes.append(mix_hash(words.heads[longer_idx] | ~BYTE_MASKS[size]))
        text_ids.append(word_text_ids[longer_idx])
    return np.concatenate(hashes), np.concatenate(text_ids)


def _extract_instances(
    texts: pa.Array, cues: HashIndex
) -> tuple[_Instances, np.ndarray, np.ndarray]:
    """Return the sentences containing a cue, with the start and length of each within its text."""
    sentences, doc_offsets = split_sentences(texts)
    hashes, sentence_ids = _extract_features(split_words(sentences))
    match_idx, cue_ids = cues.find(hashes)
    pairs, _ = count_unique(sentence_ids[match_idx].astype(np.int64) << 32 | cue_ids)
    pair_offsets = find_run_offsets(pairs >> 32)
    matched_ids = pairs[pair_offsets[:-1]] >> 32
    doc_idx = np.searchsorted(doc_offsets, matched_ids, "right") - 1
    char_offsets = sizes_to_offsets(pc.utf8_length(sentences).to_numpy())
    starts = char_offsets[matched_ids] - char_offsets[doc_offsets[doc_idx]]
    lengths = np.diff(char_offsets)[matched_ids]
    return (
        _Instances(doc_idx, offsets_to_segment_ids(pair_offsets), pairs & 0xFFFFFFFF),
        starts,
        lengths,
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency in the toxic and clean classes, per batch."""
    for batch in split_batches_by_bytes(batches, "text"):
        hashes, doc_idx = _extract_features(split_words(batch["text"]))
        feature_ids, features = pd.factorize(hashes.view(np.int64))
        pairs, _ = count_unique(feature_ids << 32 | doc_idx)
        is_toxic = batch["label"].to_numpy()[pairs & 0xFFFFFFFF] == 1
        counts = (
            np.bincount(pairs[mask] >> 32, None, len(features))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch([features, *counts], ["feature", "toxic", "clean"])


def _select_cues(
    sample: DataFrame, config: ToxicityTrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and evidence of features overrepresented in toxic documents."""
    partial_counts = sample.mapInArrow(
        _count_features, "feature long, toxic long, clean long"
    )
    sums = total("toxic").alias("toxic"), total("clean").alias("clean")
    counts = stage_to_scratch(partial_counts.groupBy("feature").agg(*sums), "features")
    total_toxic, total_clean = counts.agg(*sums).first()
    expected = (total_toxic + 1) / (total_toxic + total_clean + 2)

    toxic, clean = F.col("toxic"), F.col("clean")
    observed = toxic / (toxic + clean)
    clean_term = F.when(
        clean > 0, clean * F.ln((1 - observed) / (1 - expected))
    ).otherwise(0)
    evidence = toxic * F.ln(observed / expected) + clean_term
    candidates = counts.where((observed > expected) & (evidence >= config.min_evidence))
    top_features = candidates.orderBy(evidence.desc(), "feature").limit(config.max_cues)
    features, evidence = map(
        np.asarray, top_features.select("feature", evidence).toArrow().columns
    )
    sort_order = np.argsort(features.view(np.uint64))
    return features.view(np.uint64)[sort_order], evidence[sort_order]


def _cues_by_sentence(texts: pa.Array, cues: HashIndex) -> pa.ListArray:
    instances, _, _ = _extract_instances(texts, cues)
    sentences = to_list_array(
        instances.pair_cues.astype(np.int32), find_run_offsets(instances.pair_sentences)
    )
    return to_list_array(
        sentences, np.searchsorted(instances.docs, np.arange(len(texts) + 1))
    )


def _collect_sample_instances(
    sample: DataFrame, cues: np.ndarray
) -> tuple[_Instances, np.ndarray]:
    """Collect the sample's cue-containing sentences and document labels to the driver."""
    cues_udf = make_text_udf(
        partial(_cues_by_sentence, cues=HashIndex(cues)), "array<array<int>>"
    )
    bags = (
        sample.select("turn", "label", cues_udf("text").alias("bag"))
        .toArrow()
        .sort_by("turn")
    )
    sentences = pc.list_flatten(bags["bag"])
    doc_idx = pc.list_parent_indices(bags["bag"])
    pair_sentences = pc.list_parent_indices(sentences)
    columns = doc_idx, pair_sentences, pc.list_flatten(sentences)
    return _Instances(*map(np.asarray, columns)), bags["label"].to_numpy()


def _fit_noisy_or(
    instances: _Instances,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    evidence: np.ndarray,
    config: ToxicityTrainingConfig,
) -> tuple[np.ndarray, float, float]:
    """Fit the cue weights, bias and leak by maximizing the penalized likelihood with Adam.

    Expressing each probability as a hazard, -log(1 - p), turns the noisy-OR into a sum. Weights
    are constrained to be non-negative.
    """
    params = np.concatenate([np.ones(len(evidence)), [-4.0, -4.0]])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, config.steps + 1):
        hazards = np.logaddexp(0, instances.logits(params[:-2], params[-2]))
        leak_hazard = np.logaddexp(0, params[-1])
        doc_hazards = leak_hazard + np.bincount(instances.docs, hazards, len(targets))
        doc_grad = sample_weights * (1 + targets / np.expm1(-doc_hazards))
        sentence_grad = doc_grad[instances.docs] * -np.expm1(-hazards)
        cue_grad = np.bincount(
            instances.pair_cues, sentence_grad[instances.pair_sentences], len(evidence)
        )
        bias_leak_grad = sentence_grad.sum(), doc_grad.sum() * -np.expm1(-leak_hazard)
        penalty_grad = (config.doubt / evidence) ** 3 + config.ridge * params[:-2]
        grad = np.concatenate([cue_grad + penalty_grad, bias_leak_grad])
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        # A large epsilon keeps small gradients' steps small, so strong but redundant cues survive.
        denom = np.sqrt(second_moment / (1 - 0.95**step)) + 1.0
        params -= 0.1 * first_moment / (1 - 0.9**step) / denom
        params[:-2] = params[:-2].clip(min=0)
        params[-2:] = params[-2:].clip(-12, -2)
    return params[:-2], float(params[-2]), float(1 / (1 + np.exp(-params[-1])))
