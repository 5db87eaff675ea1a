"""Logistic regression as an interpretable baseline for purchase prediction."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from forecourt.layout import LEADS
from forecourt.models.inputs import Standardiser, training_vectors
from forecourt.session import create_small_dataframe

RIDGE_PENALTY = 0.005


def odds_ratios(examples: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Compute the purchase odds ratio for a one-standard-deviation increase in each feature.

    The fit minimises the mean log loss of the weighted ``examples`` plus ``penalty`` times the sum
    of the squared coefficients. The ``intercept`` term gives the odds for the average example.
    The result is empty unless both labels are present.
    """
    terms = []
    label_counts = dict(examples.groupBy("label").count().collect())
    if len(label_counts) == 2:
        scaled = Standardiser.fit(examples, LEADS.features, "weight").apply(examples)
        # MLlib halves its L2 penalty, and by default applies it after its own standardisation.
        estimator = LogisticRegression(
            regParam=2 * penalty,
            standardization=False,
            weightCol="weight",
            tol=1e-9,
            maxIter=300,
        )
        count = sum(label_counts.values())
        model = estimator.fit(
            training_vectors(scaled, count, LEADS.features, "label", "weight")
        )
        terms = [
            *zip(LEADS.features, model.coefficients.toArray()),
            ("intercept", model.intercept),
        ]
    ratios = [(term, math.exp(coefficient)) for term, coefficient in terms]
    return create_small_dataframe(
        examples.sparkSession, ratios, "term string, odds_ratio double"
    )
