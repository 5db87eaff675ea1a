"""Toxicity scoring using averaged subword embeddings.

A misspelt or elongated insult shares most of its character n-grams with the spelling seen in
training, so the two have similar embeddings.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from forecourt.functions.splits import is_sampled
from forecourt.llm.frames import (
    Kernel,
    append_columns,
    column,
    select_id_and_text,
    stored,
)
from forecourt.llm.subword_model import (
    SubwordPredictor,
    SubwordModel,
    TrainingConfig,
    softmax,
)
from forecourt.llm.subwords import SubwordHasher
from forecourt.llm.training import fit_on_sample

TRAINING_CONFIG = TrainingConfig(
    SubwordHasher(shortest=3, longest=5, bits=20, digits=True),
    embedding_rate=500.0,
    dimensions=8,
)
MAX_ROWS_PER_LABEL = 8_000
MAX_SAMPLE_BYTES = 32 << 20
THRESHOLD = 0.3

_READ_BYTES = 4 << 20
# Logit penalty for a label with no training examples.
_UNSEEN_LABEL_LOGIT = 30.0


@dataclass(frozen=True)
class ToxicityModel:
    model: SubwordModel

    def score(
        self, docs: DataFrame, text: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Append each full text's toxicity ``score`` and ``predicted`` (1 if ``score >= threshold``).

        Null and empty texts score the same as a text with no informative words. Duplicate rows are each
        scored, empty input produces an empty result, and existing columns with these names are replaced.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.model)

        def create_kernel() -> Kernel:
            predictor = SubwordPredictor(broadcast_model.value)
            return lambda texts: (softmax(predictor.read(texts).logits)[:, 1],)

        scored_df = append_columns(
            docs,
            [column(text).cast("string")],
            create_kernel,
            "score double",
            _READ_BYTES,
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    max_rows_per_label: int = MAX_ROWS_PER_LABEL,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
    training: TrainingConfig = TRAINING_CONFIG,
) -> ToxicityModel:
    """Fit a classifier on ``docs``, using the ``toxic`` column of ``labels`` (1 or 0) as the target.

    Training uses a hash-based sample of at most ``max_rows_per_label`` ids per class and about
    ``max_sample_bytes`` of text. Scores are corrected to match the class prior before sampling.

    Null or invalid labels, null ids and null texts are ignored. Duplicates count once, and a document
    with both labels is an example of each class. With no toxic examples, all scores are close to 0.
    """
    valid_labels = labels.select(
        column(doc_id).cast("long"), column(toxic).cast("int")
    ).toDF("doc_id", "label")
    valid_labels = stored(
        valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").distinct()
    )
    label_counts = dict(valid_labels.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        # Downsample to about twice the row limit before sorting.
        in_sample = is_sampled(
            "doc_id", chance=min(1, 2 * max_rows_per_label / label_counts.get(label, 1))
        )
        candidates = valid_labels.filter((col("label") == label) & in_sample)
        return candidates.orderBy(xxhash64("doc_id")).limit(max_rows_per_label)

    examples = select_id_and_text(docs, doc_id, text).join(
        broadcast(sample_class(0).union(sample_class(1))), "doc_id"
    )

    def train(
        texts: pa.Array, label_indices: np.ndarray, sampling_rates: dict[str, float]
    ) -> ToxicityModel:
        observed_labels = np.array(list(sampling_rates), int)
        model = SubwordModel.train(texts, observed_labels[label_indices], 2, training)
        prior_correction = np.array([-_UNSEEN_LABEL_LOGIT, -2 * _UNSEEN_LABEL_LOGIT])
        for label, rate in zip(observed_labels, sampling_rates.values()):
            prior_correction[label] = -np.log(
                rate * min(1, max_rows_per_label / label_counts[label])
            )
        return ToxicityModel(replace(model, bias=model.bias + prior_correction))

    return fit_on_sample(stored(examples), max_sample_bytes, train)
