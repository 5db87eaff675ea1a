"""Persist fitted models atomically so that a partially written model is never loaded."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import SparkSession

from forecourt.sources.commits import CommitLog

M = TypeVar("M", bound=Model)


def save_model(spark: SparkSession, model: Model, path: str, settings: str = "") -> str:
    """Save ``model`` as the latest version under ``path`` and return that version's folder."""
    with CommitLog(spark, path).begin(settings=settings) as version_path:
        model.save(version_path)
    return version_path


def load_model(spark: SparkSession, model_class: type[M], path: str) -> M | None:
    """Load the latest model saved under ``path``, or return None if there is none."""
    versions = CommitLog(spark, path).current()
    return model_class.load(versions[-1]) if versions else None


def load_or_fit(
    spark: SparkSession,
    model_class: type[M],
    path: str,
    fit: Callable[[], M | None],
    refit: bool = False,
    settings: str = "",
) -> M | None:
    """Load the latest model if its ``settings`` match and ``refit`` is false; otherwise fit and save one.

    ``fit`` returns None when there is no training data, in which case nothing is saved.
    """
    if not refit and CommitLog(spark, path).latest().notes.get("settings") == settings:
        return load_model(spark, model_class, path)
    if (model := fit()) is not None:
        save_model(spark, model, path, settings)
    return model
