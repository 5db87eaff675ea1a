"""Language identification using averaged subword embeddings, with rejection of low-confidence predictions."""

from __future__ import annotations

import itertools
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.frames import Kernel, append_columns, column
from forecourt.llm.subword_model import (
    SubwordPredictor,
    InferenceResult,
    SubwordModel,
    TrainingConfig,
    softmax,
)
from forecourt.llm.subwords import SubwordHasher
from forecourt.llm.training import fit_on_sample

UNDETERMINED = "und"
TRAINING_CONFIG = TrainingConfig(
    SubwordHasher(shortest=2, longest=4, bits=21, digits=False), embedding_rate=3.0
)
MAX_SAMPLE_BYTES = 8 << 20
MIN_SCORE = 0.5

_EXCERPT_WORD_COUNTS = (1, 2, 4, 8, 16)
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 8, 32, 25)
_HALF_CONFIDENCE_LETTER_COUNTS = (1, 4, 16, 64)
_READ_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """A calibrated classifier over ``languages``, with minimum score and coverage thresholds."""

    languages: list[str]
    model: SubwordModel
    temperature: float = 1.0
    # Averaging few subwords is noisy, so logits are scaled down for short texts: by half at this letter count.
    half_trusted_letters: int = 1
    least_score: float = MIN_SCORE
    least_coverage: float = 0.0

    def chances(self, result: InferenceResult) -> np.ndarray:
        length_weight = result.n_letters / (
            result.n_letters + self.half_trusted_letters
        )
        return softmax(result.logits * (length_weight / self.temperature)[:, None])

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Classify each full text and append ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

        Rejected texts still get their most likely language. Texts that are null or contain no letters
        are labelled ``und``, scored 0 and rejected, as are all texts if the training set was empty.
        Duplicate rows are preserved, and ties go to the language that sorts first. Empty input gives
        empty output, and existing columns with these names are overwritten.
        """
        identifier_broadcast = docs.sparkSession.sparkContext.broadcast(self)

        def create_kernel() -> Kernel:
            identifier = identifier_broadcast.value
            predictor = SubwordPredictor(identifier.model)
            names = pa.array([*identifier.languages, UNDETERMINED])

            def identify_batch(texts: pa.Array) -> tuple:
                result = predictor.read(texts)
                is_scorable = (result.n_letters > 0) & bool(identifier.languages)
                score = identifier.chances(result).max(axis=1) * is_scorable
                below_threshold = (score < identifier.least_score) | (
                    result.coverage < identifier.least_coverage
                )
                predictions = np.where(
                    is_scorable, result.logits.argmax(axis=1), len(names) - 1
                )
                return names.take(predictions), score, below_threshold | ~is_scorable

            return identify_batch

        schema = "lang_pred string, score double, rejected boolean"
        return append_columns(
            docs, [column(text).cast("string")], create_kernel, schema, _READ_BYTES
        )


def _augment_with_excerpts(
    texts: pa.Array, labels: np.ndarray, seed: int
) -> tuple[pa.Array, np.ndarray]:
    """Append short random excerpts of each text, to cover inputs where the model may be uncertain."""
    rng, excerpts = np.random.default_rng(seed), []
    for text in texts.to_pylist():
        words = text.split()
        starts = rng.integers(
            np.maximum(len(words) - np.array(_EXCERPT_WORD_COUNTS), 0) + 1
        )
        excerpts += [
            b" ".join(words[start : start + size])
            for start, size in zip(starts, _EXCERPT_WORD_COUNTS)
        ]
    excerpt_labels = labels.repeat(len(_EXCERPT_WORD_COUNTS))
    return pa.concat_arrays([texts, pa.array(excerpts, texts.type)]), np.append(
        labels, excerpt_labels
    )


def _calibrate(
    identifier: LanguageIdentifier, texts: pa.Array, labels: np.ndarray
) -> LanguageIdentifier:
    """Fit the calibration parameters and the coverage threshold on held-out examples."""
    result = SubwordPredictor(identifier.model).read(texts)
    has_letters = result.n_letters > 0
    if not has_letters.any():
        return identifier
    result, labels = (
        InferenceResult(*(values[has_letters] for values in result)),
        labels[has_letters],
    )

    def log_loss(candidate: LanguageIdentifier) -> float:
        return -np.log(
            candidate.chances(result)[np.arange(len(labels)), labels] + 1e-12
        ).mean()

    grid = itertools.product(_TEMPERATURES, _HALF_CONFIDENCE_LETTER_COUNTS)
    best = min(
        (replace(identifier, temperature=t, half_trusted_letters=n) for t, n in grid),
        key=log_loss,
    )
    return replace(best, least_coverage=np.median(result.coverage) / 4)


def fit_language_identifier(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    least_score: float = MIN_SCORE,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
    training: TrainingConfig = TRAINING_CONFIG,
) -> LanguageIdentifier:
    """Train a classifier for ``lang`` on a class-balanced sample of about ``max_sample_bytes`` of text.

    One fifth of the sample is held out and augmented with short excerpts for calibration. This fits a
    length-dependent softmax temperature, so that a score is the probability of a correct prediction. A
    text is rejected if its score is below ``least_score``, or if its known-subword coverage is below a
    quarter of the median, as happens with an unseen script.

    Rows with a null text or language are ignored, and texts are deduplicated.
    """

    def train(
        texts: pa.Array, labels: np.ndarray, rates: dict[str, float]
    ) -> LanguageIdentifier:
        is_holdout = np.zeros(len(labels), bool)
        for label in range(len(rates)):
            is_holdout[
                np.flatnonzero(labels == label)[
                    _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
                ]
            ] = True
        train_set = _augment_with_excerpts(
            texts.filter(~is_holdout), labels[~is_holdout], training.seed
        )
        holdout_set = _augment_with_excerpts(
            texts.filter(is_holdout), labels[is_holdout], training.seed
        )
        model = SubwordModel.train(*train_set, max(len(rates), 1), training)
        return _calibrate(
            LanguageIdentifier(list(rates), model, least_score=least_score),
            *holdout_set,
        )

    examples_df = docs.select(column(lang).alias("label"), column(text).alias("text"))
    return fit_on_sample(examples_df, max_sample_bytes, train)
