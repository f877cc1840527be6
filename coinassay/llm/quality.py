"""Document quality scoring by co-training a text classifier and a page metadata classifier.

Both are first trained on a bounded sample of labelled documents. In each round they score all
unlabelled documents, and each is retrained with a sample of the other's confident predictions (Blum
and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training", 1998). A labelled holdout set
is then used to calibrate the two views and fit their ensemble weights.

Texts are read once. Training rounds and scoring use a staged feature table.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay.llm.arrays import to_matrix
from coinassay.llm.sampling import clean_binary_labels, sample_rows
from coinassay.llm.tasks import sanitize_utf8, make_text_udf, limit_arrow_batch_size
from coinassay.llm.text_profile import PROFILE_WIDTH, NUM_STATISTICS, text_profiles
from coinassay.sources.scratch import stage_to_scratch

_METADATA_HASH_BUCKETS = 256
_CALIBRATION_EVERY = 4
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class CoTrainingConfig:
    """Metadata features, labelled sample size and pseudo-labelling parameters.

    categories, sizes: categorical and numeric metadata columns. Sizes are bucketed on a log scale.
    labelled_rows: maximum number of labelled documents. A quarter are held out for calibration.
    rounds, rows_per_round: number of pseudo-labelling rounds, and maximum documents per round.
    confidence: minimum predicted probability for a view to assign a pseudo-label.
    """

    categories: tuple[str, ...] = ("source", "lang")
    sizes: tuple[str, ...] = ("n_chars",)
    labelled_rows: int = 10_000
    rounds: int = 3
    rows_per_round: int = 1_000
    confidence: float = 0.95


@dataclass(frozen=True)
class ViewClassifier:
    """Logistic regression on one feature column, calibrated by scaling and shifting its log-odds."""

    design: Callable[[pa.Array], np.ndarray]
    weights: np.ndarray
    calibration: tuple[float, float] = (1.0, 0.0)

    def logits(self, features: pa.Array) -> np.ndarray:
        """Return the log-odds that each document is of good quality."""
        scale, shift = self.calibration
        return (
            scale * (self.design(features) @ self.weights[:-1] + self.weights[-1])
            + shift
        )


@dataclass(frozen=True)
class QualityModel:
    """Calibrated views by name, their ensemble weights and intercept, and pseudo-label counts per view."""

    views: dict[str, ViewClassifier]
    blend: np.ndarray
    pseudo_labels: dict[str, int]


def extract_quality_features(
    docs: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Compute and stage each row's `content` and `metadata` features along with its `doc_id`.

    The full text is used, and null text is treated as empty. Null metadata is treated as its own
    category.
    """
    limit_arrow_batch_size(docs.sparkSession)
    metadata_cols = {name: F.col(name) for name in config.categories}
    metadata_cols |= {
        name: F.floor(F.log2(F.col(name).cast("double") + 1)) for name in config.sizes
    }
    hash_buckets = [
        F.pmod(F.xxhash64(F.lit(name), value), F.lit(_METADATA_HASH_BUCKETS))
        for name, value in metadata_cols.items()
    ]
    content = make_text_udf(text_profiles, "array<float>")(sanitize_utf8("text"))
    metadata = F.array(*hash_buckets).cast("array<int>")
    return stage_to_scratch(
        docs.select("doc_id", content.alias("content"), metadata.alias("metadata")),
        "features",
    )


def co_train(
    features: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Fit both views on `labels.quality` (0 or 1) and on each other's confident pseudo-labels.

    Documents with a null label are treated as unlabelled, and conflicting labels resolve to 1. If
    there are no labels, every document scores 0.5.
    """
    labels_df = stage_to_scratch(clean_binary_labels(labels, "quality"), "labels")
    matched_labels_df = labels_df.join(features.select("doc_id"), "doc_id", "left_semi")
    labelled_df = features.join(
        F.broadcast(sample_rows(matched_labels_df, config.labelled_rows)), "doc_id"
    )
    sample = sample_rows(labelled_df, config.labelled_rows).toArrow()
    is_holdout = np.arange(1, len(sample) + 1) % _CALIBRATION_EVERY == 0
    train_set = sample.filter(~is_holdout)
    calibration_set = sample.filter(is_holdout)

    design_fns = {
        "content": _make_content_design_fn(train_set["content"]),
        "metadata": _build_metadata_design,
    }
    train_batches = {
        name: [(train_set[name], train_set["label"].to_numpy())] for name in design_fns
    }

    def fit_views() -> dict[str, ViewClassifier]:
        return {
            name: _fit_view(design_fns[name], train_batches[name])
            for name in design_fns
        }

    views = fit_views()
    unlabelled_df = stage_to_scratch(
        features.join(labels_df, "doc_id", "left_anti"), "unlabelled"
    )
    for round_idx in range(config.rounds):
        pseudo_labelled_df = _generate_pseudo_labels(
            unlabelled_df, views, config.confidence
        )
        round_sample = sample_rows(
            pseudo_labelled_df,
            min(config.rows_per_round, len(train_set)),
            seed=round_idx + 1,
        ).toArrow()
        for name in design_fns:
            batch = round_sample.select([name, f"for_{name}"]).drop_null()
            train_batches[name].append((batch[name], batch[f"for_{name}"].to_numpy()))
        views = fit_views()

    targets = calibration_set["label"].to_numpy()
    views = {
        name: _calibrate_view(view, calibration_set[name], targets)
        for name, view in views.items()
    }
    logits = np.column_stack(
        [view.logits(calibration_set[name]) for name, view in views.items()]
    )
    # Regularize towards conditionally independent views: the sum of their log-odds minus the prior.
    prior_logit = np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    ensemble_weights = _fit_logistic_regression(
        logits, targets, np.array([1, 1, -prior_logit])
    )
    pseudo_label_counts = {
        name: sum(len(pseudo_labels) for _, pseudo_labels in train_batches[name][1:])
        for name in design_fns
    }
    return QualityModel(views, ensemble_weights, pseudo_label_counts)


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score`, `predicted`, `content_score` and `metadata_score` for each row.

    Scores are probabilities of good quality. `predicted` is 1 if `score` >= 0.5, so a tie counts as
    good. IDs are passed through, including nulls and duplicates.
    """
    logits_df = features.select("doc_id", _predict_logits(model.views).alias("logits"))
    content_logit = F.col("logits.content")
    metadata_logit = F.col("logits.metadata")
    content_weight, metadata_weight, intercept = model.blend.tolist()
    score = _sigmoid(
        content_weight * content_logit + metadata_weight * metadata_logit + intercept
    )
    return logits_df.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        _sigmoid(content_logit).alias("content_score"),
        _sigmoid(metadata_logit).alias("metadata_score"),
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _predict_logits(views: dict[str, ViewClassifier]) -> Column:
    @F.arrow_udf("content double, metadata double")
    def logits_udf(content: pa.Array, metadata: pa.Array) -> pa.Array:
        logits = views["content"].logits(content), views["metadata"].logits(metadata)
        return pa.StructArray.from_arrays(logits, ["content", "metadata"])

    return logits_udf.asNondeterministic()("content", "metadata")


def _generate_pseudo_labels(
    df: DataFrame, views: dict[str, ViewClassifier], confidence: float
) -> DataFrame:
    """Return rows that a confident view pseudo-labels for the other view, dropping conflicts."""
    logit_threshold = float(np.log(confidence / (1 - confidence)))

    def predict_if_confident(view_name: str) -> Column:
        logit = F.col("logits")[view_name]
        return F.when(F.abs(logit) >= logit_threshold, (logit > 0).cast("int"))

    pseudo_labelled_df = df.withColumn("logits", _predict_logits(views)).withColumns(
        {
            "for_content": predict_if_confident("metadata"),
            "for_metadata": predict_if_confident("content"),
        }
    )
    label_cols = "for_content", "for_metadata"
    return pseudo_labelled_df.filter(F.least(*label_cols) == F.greatest(*label_cols))


def _make_content_design_fn(
    profiles: pa.ChunkedArray,
) -> Callable[[pa.Array], np.ndarray]:
    """Return a design matrix builder with piecewise-linear quantile encoding to fit nonlinear effects."""
    statistics = to_matrix(profiles, PROFILE_WIDTH)[:, :NUM_STATISTICS]
    quantiles = [0, 0.01, 0.03, 0.1, 0.5, 0.9, 0.97, 0.99, 1]
    knots = np.quantile(
        statistics if len(profiles) else np.zeros((1, NUM_STATISTICS)),
        quantiles,
        axis=0,
    )
    lower_bounds = knots[:-1]
    widths = np.diff(knots, axis=0) + 1e-6

    def build_design_matrix(features: pa.Array) -> np.ndarray:
        values = to_matrix(features, PROFILE_WIDTH)
        basis = ((values[:, None, :NUM_STATISTICS] - lower_bounds) / widths).clip(0, 1)
        return np.hstack(
            [basis.reshape(len(values), lower_bounds.size), values[:, NUM_STATISTICS:]]
        )

    return build_design_matrix


def _build_metadata_design(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    hash_buckets = (
        features.combine_chunks() if isinstance(features, pa.ChunkedArray) else features
    )
    design_matrix = np.zeros((len(hash_buckets), _METADATA_HASH_BUCKETS))
    design_matrix[
        hash_buckets.value_parent_indices().to_numpy(),
        hash_buckets.flatten().to_numpy(),
    ] = 1
    return design_matrix


def _fit_view(
    design_fn: Callable, train_batches: list[tuple[pa.ChunkedArray, np.ndarray]]
) -> ViewClassifier:
    design_matrix = np.vstack([design_fn(features) for features, _ in train_batches])
    targets = np.concatenate([targets for _, targets in train_batches])
    is_active = np.append(design_matrix.any(axis=0), True)
    weights = np.zeros(len(is_active))
    weights[is_active] = _fit_logistic_regression(
        design_matrix[:, is_active[:-1]], targets, weights[is_active]
    )
    return ViewClassifier(design_fn, weights)


def _calibrate_view(
    view: ViewClassifier, features: pa.ChunkedArray, targets: np.ndarray
) -> ViewClassifier:
    """Apply Platt scaling, regularized towards the identity so a view is unchanged without labels."""
    scale, shift = _fit_logistic_regression(
        view.logits(features)[:, None], targets, np.array([1.0, 0.0])
    )
    return ViewClassifier(view.design, view.weights, (scale, shift))


def _fit_logistic_regression(
    design_matrix: np.ndarray, targets: np.ndarray, prior_weights: np.ndarray
) -> np.ndarray:
    """Fit weights (intercept last) by damped Newton steps, L2-regularized towards `prior_weights`."""
    design_matrix = np.column_stack([design_matrix, np.ones(len(design_matrix))])

    def compute_loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        deviation = weights - prior_weights
        return (
            np.logaddexp(0, logits).sum()
            - targets @ logits
            + _L2_PENALTY / 2 * deviation @ deviation
        )

    weights = prior_weights.astype(float)
    for _ in range(50):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = design_matrix.T @ (probs - targets) + _L2_PENALTY * (
            weights - prior_weights
        )
        weighted_design = design_matrix * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + _L2_PENALTY * np.eye(len(weights)),
            gradient,
        )
        if gradient @ step < 1e-6:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
