"""Fitting and applying the logistic model that the three predictors share."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay.sources.scratch import materialize

TRAIN = "train"
TEST = "test"

# A light penalty keeps the weights finite when the classes can be separated completely.
_REG_PARAM = 0.01
_TOLERANCE = 1e-4


def fit_and_score(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the `features` columns by `score`, the estimated chance that `label` is 1.

    Only rows whose `split` is `train` shape the model. A null feature counts as 0. If those rows
    do not hold both labels there is nothing to learn, and every row gets their smoothed base rate.
    """
    rows = materialize(examples.fillna(0, subset=list(features)))
    return rows.withColumn(
        "score", _fit_score_expression(rows.filter(F.col("split") == TRAIN), features)
    ).drop(*features)


def _fit_score_expression(train: DataFrame, features: Sequence[str]) -> Column:
    """The fitted model as a plain expression, so that scoring stays in generated code."""
    n_rows, n_positive = train.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_rows):
        return F.lit((n_positive + 1) / (n_rows + 2))
    vectors = train.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=_REG_PARAM, tol=_TOLERANCE).fit(vectors)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
