"""A NumPy text classifier: mean-pooled subword embeddings followed by a linear softmax layer."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import reduce_segments
from forecourt.llm.frames import iter_array_chunks
from forecourt.llm.subwords import SubwordHasher, split_tokens
from forecourt.llm.words import WordCache

# Evidence of association with the labels, in nats, that a bucket needs for its embedding to be trained.
MIN_EVIDENCE = 5.0
MAX_REMEMBERED_BYTES = 32 << 20
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class TrainingConfig:
    subwords: SubwordHasher
    embedding_rate: float
    dimensions: int = 16
    epochs: int = 3
    output_rate: float = 0.05
    bias_rate: float = 0.5
    seed: int = 1


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _iter_subword_bags(
    texts: pa.Array, hasher: SubwordHasher
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in iter_array_chunks(texts, _CHUNK_BYTES):
        rows, buckets, freqs = hasher.bags(texts[chunk])
        boundaries = np.searchsorted(rows, np.arange(1, chunk.stop - chunk.start))
        yield from zip(np.split(buckets, boundaries), np.split(freqs, boundaries))


def _compute_step_sizes(
    texts: pa.Array, labels: np.ndarray, hasher: SubwordHasher
) -> np.ndarray:
    """Return a learning rate multiplier in [0, 1] per bucket, based on its association with the labels.

    A single predictive word in a long text barely affects the mean, so its embedding has to grow large.
    Using such large steps for every bucket would overfit to rare words in the training texts.
    """
    doc_freq, evidence = np.zeros((2, 1 << hasher.bits))
    for label in np.unique(labels):
        counts = np.zeros_like(doc_freq)
        for buckets, _ in _iter_subword_bags(texts.filter(labels == label), hasher):
            counts[buckets] += 1
        observed = np.flatnonzero(counts)
        evidence[observed] += counts[observed] * np.log(counts[observed] / counts.sum())
        doc_freq += counts
    observed = np.flatnonzero(doc_freq)
    evidence[observed] -= doc_freq[observed] * np.log(
        doc_freq[observed] / doc_freq.sum()
    )
    strength = np.maximum(evidence - min(MIN_EVIDENCE, evidence.max() / 4), 0) / (
        doc_freq + 2
    )
    return strength / strength.max() if strength.any() else np.sign(doc_freq)


@dataclass(frozen=True)
class SubwordModel:
    """Stores ``embeddings`` for the trained ``buckets`` only; all other embeddings are zero."""

    subwords: SubwordHasher
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        num_classes: int,
        config: TrainingConfig,
    ) -> SubwordModel:
        """Fit the embeddings and softmax layer jointly, using stochastic gradient descent with AdaGrad."""
        step_sizes = _compute_step_sizes(texts, labels, config.subwords)
        trainable = step_sizes > 0
        bucket_to_row = (np.cumsum(trainable) - 1).astype(np.int32)
        examples = [
            (bucket_to_row[b[trainable[b]]], freqs[trainable[b]])
            for b, freqs in _iter_subword_bags(texts, config.subwords)
        ]
        step_sizes = (config.embedding_rate * step_sizes[trainable]).astype(np.float32)

        rng = np.random.default_rng(config.seed)
        embeddings = np.zeros((len(step_sizes), config.dimensions), np.float32)
        output = rng.normal(
            0, config.dimensions**-0.5, (config.dimensions, num_classes)
        )
        bias = np.log(np.bincount(labels, minlength=num_classes) + 0.5)
        embedding_grad_sq = np.full(len(step_sizes), 1e-12, np.float32)
        output_grad_sq = 1e-6
        bias_grad_sq = 1e-6
        for _ in range(config.epochs):
            for idx in rng.permutation(len(examples)):
                rows, freqs = examples[idx]
                vectors = embeddings.take(rows, axis=0)
                mean = freqs @ vectors
                error = softmax(mean @ output + bias)
                error[labels[idx]] -= 1

                hidden_grad = (output @ error).astype(np.float32)
                embedding_grad_sq[rows] += freqs**2 * (hidden_grad @ hidden_grad)
                scaled_steps = (
                    step_sizes[rows] * freqs / np.sqrt(embedding_grad_sq[rows])
                )
                embeddings[rows] = vectors - np.outer(scaled_steps, hidden_grad)
                output_grad_sq += (mean @ mean) * (error @ error)
                output -= (
                    config.output_rate * np.outer(mean, error) / np.sqrt(output_grad_sq)
                )
                bias_grad_sq += error @ error
                bias -= config.bias_rate * error / np.sqrt(bias_grad_sq)
        return cls(config.subwords, np.flatnonzero(trainable), embeddings, output, bias)


class InferenceResult(NamedTuple):
    logits: np.ndarray
    n_letters: np.ndarray
    # Fraction of a text's subwords that have an embedding.
    coverage: np.ndarray


class SubwordPredictor:
    """Runs inference on full texts, caching the subword sums of each distinct token."""

    def __init__(self, model: SubwordModel) -> None:
        self.model = model
        # The output layer is linear, so apply it before pooling when that reduces the dimensionality.
        dimensions, num_classes = model.output.shape
        projection = np.eye(dimensions)
        self._after = model.output
        if num_classes < dimensions:
            projection = model.output
            self._after = np.eye(num_classes)
        self._vectors = np.vstack(
            [np.zeros(projection.shape[1]), model.embeddings @ projection]
        ).astype(np.float32)
        self._row_of = np.zeros(1 << model.subwords.bits, np.int32)
        self._row_of[model.buckets] = np.arange(len(model.buckets)) + 1
        self._forget()

    def _forget(self) -> None:
        self._seen = WordCache()
        self._sums = np.zeros((self._vectors.shape[1] + 3, 0), np.float32)

    def _token_sums(self, tokens: pa.Array) -> np.ndarray:
        offsets, buckets, n_letters = self.model.subwords.of_tokens(tokens)
        rows = self._row_of.take(buckets)
        known_idx = np.flatnonzero(rows)
        known_offsets = np.searchsorted(known_idx, offsets)
        sums = reduce_segments(
            np.add, self._vectors.take(rows[known_idx], axis=0), known_offsets
        )
        return np.vstack(
            [sums.T, np.diff(offsets), np.diff(known_offsets), n_letters]
        ).astype(np.float32)

    def read(self, texts: pa.Array) -> InferenceResult:
        if self._seen.words.nbytes + self._sums.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        offsets, tokens = split_tokens(texts)
        token_ids, uncached = self._seen.number(tokens)
        new_sums = [
            self._token_sums(uncached[chunk])
            for chunk in iter_array_chunks(uncached, _CHUNK_BYTES)
        ]
        self._sums = np.hstack([self._sums, *new_sums])
        *vectors, n_subwords, n_known, n_letters = (
            reduce_segments(np.add, row.take(token_ids).astype(float), offsets)
            for row in self._sums
        )
        n_subwords = np.maximum(n_subwords, 1)
        return InferenceResult(
            (np.stack(vectors) / n_subwords).T @ self._after + self.model.bias,
            n_letters,
            n_known / n_subwords,
        )
