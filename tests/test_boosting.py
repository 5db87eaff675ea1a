"""Tests comparing gradient boosting on packed blocks with MLlib on the same data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier

from forecourt.jobs.propensity import save_model_and_get_nodes
from forecourt.layout import LEADS
from forecourt.models import binning, boosting
from forecourt.models.boosting import GradientBoosting
from forecourt.plans import live
from tests.support import (
    hours_after_start,
    lead,
    sale,
    collect_sorted_tuples,
    write_tables,
)


def force_packed_training(monkeypatch):
    monkeypatch.setattr(boosting, "MAX_UNPACKED_ROWS", 0)
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("the rows were not packed")
    )


def test_packed_training_matches_mllib_and_shares_passes_across_depths(
    spark, monkeypatch, output
):
    rng, num_rows = np.random.default_rng(1), 24_000
    columns = {name: rng.integers(-1, 9, num_rows) * 1.0 for name in LEADS.features}
    columns |= {"site_time": rng.normal(size=num_rows), "gender": np.zeros(num_rows)}
    label = (
        columns["site_time"] + columns["age"] / 4 > rng.normal(1, 3, num_rows)
    ) * 1.0
    columns |= {"label": label, "weight": rng.integers(1, 300, num_rows)}
    training_df = spark.createDataFrame(pa.table(columns))
    estimator = GradientBoosting(rounds=3)
    mllib_models = estimator.fit_depths(training_df, LEADS.features, [2, 4])

    passes, original_total = [], boosting._total
    force_packed_training(monkeypatch)
    monkeypatch.setattr(
        boosting, "_total", lambda sums: passes.append(sums) or original_total(sums)
    )
    packed_models = estimator.fit_depths(
        training_df.repartition(3), LEADS.features, [2, 4]
    )

    assert len(passes) == 3 * (4 + 1)
    for packed_model, mllib_model in zip(packed_models, mllib_models, strict=True):
        packed_nodes, mllib_nodes = (
            save_model_and_get_nodes(spark, model, output)
            for model in (packed_model, mllib_model)
        )
        for packed_node, mllib_node in zip(packed_nodes, mllib_nodes, strict=True):
            assert vars(packed_node) == pytest.approx(vars(mllib_node), abs=1e-8)
        np.testing.assert_allclose(
            packed_model.featureImportances, mllib_model.featureImportances, atol=1e-8
        )
        assert packed_model.getMaxDepth() == mllib_model.getMaxDepth()


def test_packed_training_on_one_row_produces_single_leaf_trees(spark, monkeypatch):
    force_packed_training(monkeypatch)
    model = GradientBoosting(rounds=2).fit(
        spark.sql("SELECT 3D AS age, 1D AS label, 7L AS weight"), ["age"]
    )
    assert [tree.numNodes for tree in model.trees] == [1, 1]


def test_streaming_retraining_packs_examples_from_parquet(
    spark, monkeypatch, tmp_path, output
):
    input_files = []
    force_packed_training(monkeypatch)
    monkeypatch.setattr(binning, "ROWS_FOR_BORDERS", 30)
    monkeypatch.setattr(
        boosting,
        "pack",
        lambda df, *args: input_files.append(df.inputFiles())
        or binning.pack(df, *args),
    )
    folder = write_tables(
        tmp_path,
        past_leads=[lead(n, str(n), age=str(20 + n % 2 * 40)) for n in range(60)],
        past_sales=[sale(n, str(n)) for n in range(0, 60, 2)],
        new_sales=[sale(100, "0", booked_at=hours_after_start(1))],
    )
    history_df = live.stream_retrain_buyer_model(spark, folder, output)
    assert collect_sorted_tuples(
        history_df, "version", "area_roc", "rival_area_roc"
    ) == [(0, 1.0, None), (1, 1.0, 1.0)]
    assert len(input_files) == 2 and all(input_files)
