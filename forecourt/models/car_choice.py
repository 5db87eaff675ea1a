"""Predict which car model a lead would choose."""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, get, lit

from forecourt.layout import LEADS, SALES
from forecourt.models.inputs import training_vectors, with_feature_vector
from forecourt.operators.encoding import to_features, to_items
from forecourt.operators.ordered import latest_per_customer

CAR_MODELS = list(SALES.codes["model"])


def build_choice_examples(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Join the features of each buyer's latest valid lead to the latest known model they bought."""
    sales_with_model = to_items(sales).filter("model IS NOT NULL")
    choices = latest_per_customer(
        sales_with_model.selectExpr("customer_id", "row_seq", "model AS bought_model")
    )
    customers = latest_per_customer(to_features(leads, LEADS))
    return customers.join(choices, "customer_id").drop("row_seq")


def fit_choice_model(examples: DataFrame) -> RandomForestClassificationModel | None:
    """Fit a random forest, which needs no feature scaling. Return None if there are no examples."""
    count = examples.count()
    if not count:
        return None
    label = (array_position(lit(CAR_MODELS), col("bought_model")) - 1).cast("double")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(CAR_MODELS)}}
    labelled = examples.select("*", label.alias("label", metadata=label_metadata))
    estimator = RandomForestClassifier(
        numTrees=20,
        maxDepth=6,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=10,
        seed=1,
    )
    return estimator.fit(training_vectors(labelled, count, LEADS.features, "label"))


def with_predicted_choice(
    model: RandomForestClassificationModel | None, df: DataFrame
) -> DataFrame:
    """Add the most likely car, ``predicted_model``, and its ``probability`` to feature rows."""
    if model is None:
        return df.limit(0).selectExpr("*", "'' AS predicted_model", "0D AS probability")
    return model.transform(with_feature_vector(df, LEADS.features)).select(
        *df.columns,
        get(lit(CAR_MODELS), col("prediction").cast("int")).alias("predicted_model"),
        array_max(vector_to_array("probability")).alias("probability"),
    )
