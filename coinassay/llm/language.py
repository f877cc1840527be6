"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language
whose model compresses it best. The code lengths are exact for PPM with escape method C and
exclusions (Moffat, "Implementing the PPM Data Compression Scheme", 1990), using static counts that
are not updated while a text is scored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinassay.functions.numbers import array_literal
from coinassay.llm.arrays import (
    BYTE_MASKS,
    sliding_uint64,
    flatten_bytes,
    segment_sums,
    count_unique,
)
from coinassay.llm.tasks import (
    PORTION_BYTES,
    BroadcastModel,
    sanitize_utf8,
    make_text_udf,
    limit_arrow_batch_size,
)
from coinassay.sources.scratch import stage_to_scratch

UNDETERMINED = "und"

# Pads the context before the first byte of a text. This byte never occurs in valid UTF-8.
_START_MARKER = b"\xff"


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Model size and training data limits.

    order: maximum context length, 0 to 7 bytes.
    documents_per_language: approximate number of whole labelled documents sampled per language.
    max_nodes: maximum number of highest-order n-grams across all trees; the rarest are pruned first.
    max_languages: maximum number of languages; those with the most documents are kept.
    """

    order: int = 4
    documents_per_language: int = 5_000
    max_nodes: int = 2_000_000
    max_languages: int = 256

    def __post_init__(self):
        if not 0 <= self.order <= 7:
            raise ValueError("A context has 0 to 7 bytes")


class _ContextLevel(NamedTuple):
    """Counts for one context length. An n-gram packs context and next byte as a little-endian integer."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    # Total count of each context's next bytes in the context one byte shorter, for PPM exclusion.
    excluded: np.ndarray


class ContextTree:
    """Static PPM statistics for one language, built from counts of (`order` + 1)-byte n-grams."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_idx = np.argsort(ngrams)
        ngrams = ngrams[sort_idx]
        counts = counts[sort_idx]
        self.levels: dict[int, _ContextLevel] = {}
        for length in range(order, -1, -1):
            contexts, context_idx = np.unique(
                ngrams & BYTE_MASKS[length], return_inverse=True
            )
            suffixes, suffix_idx = np.unique(
                ngrams >> np.uint64(8), return_inverse=True
            )
            suffix_counts = np.bincount(suffix_idx, counts)
            self.levels[length] = _ContextLevel(
                ngrams,
                counts,
                contexts,
                totals=np.bincount(context_idx, counts),
                escapes=np.bincount(context_idx),
                excluded=np.bincount(context_idx, suffix_counts[suffix_idx]),
            )
            ngrams, counts = suffixes, suffix_counts

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escape costs."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in self.levels.items():
            context_idx, has_context = _search_sorted(
                level.contexts, ngrams & BYTE_MASKS[length]
            )
            ngram_idx, has_ngram = _search_sorted(level.grams, ngrams)
            denominator = (
                level.totals[context_idx] - excluded + level.escapes[context_idx]
            )
            numerator = np.where(
                has_ngram, level.counts[ngram_idx], level.escapes[context_idx]
            )
            bits[pending] += has_context * np.log2(denominator / numerator)
            excluded = (has_context * level.excluded[context_idx])[~has_ngram]
            pending = pending[~has_ngram]
            ngrams = ngrams[~has_ngram] >> np.uint64(8)
        bits[pending] += np.log2(256 - len(self.levels[0].grams))
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model with one context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language (column)."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_byte_ngrams(texts, self.order):
            inverse_idx, unique_ngrams = pd.factorize(ngrams)
            sort_idx = np.argsort(unique_ngrams)
            bits = np.empty(len(unique_ngrams))
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[sort_idx] = tree.bits(unique_ngrams[sort_idx])
                lengths[:, lang_idx] += segment_sums(bits.take(inverse_idx), offsets)
        return lengths

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `lang_pred`, `score` and `bits_per_byte` for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.trees:
            lengths = self.code_lengths(texts)[has_letter]
            min_lengths = lengths.min(axis=1)
            languages[has_letter] = np.array(list(self.trees), object)[
                lengths.argmin(axis=1)
            ]
            scores[has_letter] = 1 / np.exp2(min_lengths[:, None] - lengths).sum(axis=1)
            bits_per_byte[has_letter] = (
                min_lengths / pc.binary_length(texts).to_numpy()[has_letter]
            )
        columns = (
            pa.array(languages, pa.string()),
            pa.array(scores),
            pa.array(bits_per_byte, from_pandas=True),
        )
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )

    def verdict(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct column that applies `predict` to `text`."""
        limit_arrow_batch_size(spark)
        broadcast_model = BroadcastModel(spark, self)
        schema = "lang_pred string, score double, bits_per_byte double"
        return make_text_udf(
            lambda texts: broadcast_model.value.predict(texts), schema
        )(sanitize_utf8(text))


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model from distributed byte n-gram counts of `text` per `lang`.

    `doc_id` is used only for sampling. Rows with a null language or empty text contribute no
    n-grams, and duplicate rows are counted each time they occur.
    """
    labelled_df = docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull())
    lang_counts_df = (
        labelled_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    doc_counts = dict(sorted(lang_counts_df.take(config.max_languages)))
    if not doc_counts:
        return LanguageModel(config.order, {})

    lang_idx_col = (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    sample_bucket = F.pmod(
        F.xxhash64("doc_id"),
        F.get(array_literal(doc_counts.values(), "long"), lang_idx_col),
    )
    sample_df = labelled_df.where(sample_bucket < config.documents_per_language).select(
        lang_idx_col.alias("language"), sanitize_utf8("text").alias("text")
    )
    partial_counts_df = sample_df.mapInArrow(
        partial(_count_ngrams, order=config.order), "language int, gram long, n long"
    )
    counts_df = stage_to_scratch(
        partial_counts_df.groupBy("language", "gram").agg(F.sum("n").alias("n")),
        "contexts",
    )
    top_ngrams = _select_top_ngrams(
        counts_df, len(doc_counts), config.max_nodes // len(doc_counts)
    ).toArrow()
    trees = {}
    for lang_idx, lang in enumerate(doc_counts):
        if lang_ngrams := top_ngrams.filter(pc.equal(top_ngrams["language"], lang_idx)):
            ngrams = lang_ngrams["gram"].to_numpy().view(np.uint64)
            trees[lang] = ContextTree(ngrams, lang_ngrams["n"].to_numpy(), config.order)
    return LanguageModel(config.order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `bits_per_byte` per row, scoring the full text.

    The score is the language's posterior probability under a uniform prior. Ties are broken
    alphabetically. Texts that are null or contain no letters get `und` with score 0, as do all
    texts if the model has no languages. IDs are passed through, including nulls and duplicates.
    """
    prediction = model.verdict(docs.sparkSession)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: list[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows in a `wanted` language with a score of at least `min_score`, preserving all columns.

    `wanted` defaults to all of the model's languages. In that case a text is dropped only if it has
    no letters, scores below `min_score`, or cannot be compressed by any tree (8 or more bits per
    byte). If the model has no languages, the input is returned unfiltered.
    """
    if not model.trees:
        return docs
    prediction = model.verdict(docs.sparkSession)
    scored_df = docs.select(F.struct("*").alias("row"), prediction.alias("verdict"))
    is_wanted = F.col("verdict.lang_pred").isin(
        list(model.trees) if wanted is None else wanted
    )
    is_confident = (F.col("verdict.score") >= min_score) & (
        F.col("verdict.bits_per_byte") < 8
    )
    return scored_df.where(is_wanted & is_confident).select("row.*")


def _search_sorted(
    ascending: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(ascending, wanted).clip(max=len(ascending) - 1)
    return indices, ascending[indices] == wanted


def _iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of n-grams (each byte and the `order` bytes before it) with per-text offsets."""
    padded = pc.binary_join_element_wise(
        _START_MARKER * order, texts.cast(pa.binary()), b""
    )
    data, offsets = flatten_bytes(padded)
    offsets = offsets - order * np.arange(len(offsets))
    for start in range(0, len(data) - order, PORTION_BYTES):
        chunk = data[start : start + order + PORTION_BYTES]
        ngrams = sliding_uint64(chunk)[: len(chunk) - order] & BYTE_MASKS[order + 1]
        ngrams = ngrams[chunk[order:] != _START_MARKER[0]]
        yield ngrams, offsets.clip(0, len(ngrams))
        offsets = offsets - len(ngrams)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang_idx in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], lang_idx))
            for chunk, _ in _iter_byte_ngrams(texts, order):
                ngrams, counts = count_unique(chunk)
                columns = [
                    pa.repeat(lang_idx, len(ngrams)),
                    ngrams.view(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, ["language", "gram", "n"])


def _select_top_ngrams(
    counts: DataFrame, num_languages: int, max_ngrams: int
) -> DataFrame:
    """Keep each language's n-grams above the lowest count cutoff that leaves at most `max_ngrams`."""
    histogram = counts.groupBy("language", "n").count().toArrow().to_pandas()
    histogram = histogram.sort_values("n", ascending=False)
    over_limit = histogram[histogram.groupby("language")["count"].cumsum() > max_ngrams]
    cutoffs = (
        over_limit.groupby("language")["n"]
        .max()
        .reindex(range(num_languages), fill_value=0)
    )
    return counts.where(
        F.col("n") > array_literal(cutoffs.tolist(), "long")[F.col("language")]
    )
