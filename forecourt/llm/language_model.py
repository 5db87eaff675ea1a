"""An n-gram language model that is built and queried as a distributed Elias-Fano trie.

The model grows with the corpus, so no task ever loads all of it. The unpruned n-grams are
range-partitioned into balanced slices, which also splits the most frequent contexts. Each slice is
stored as a pair of files. Scoring routes the n-grams in a block of documents to their slices, looks
up their quantised probabilities, and interpolates them. Each shuffled row batches all n-grams for
one (block, slice) pair, packed into a few bytes per n-gram.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.arrays import lengths_to_offsets, ranges, reduce_segments
from forecourt.llm.frames import select_id_and_text, map_batches, rows_of
from forecourt.llm.ngram_batches import (
    WordKeyEncoder,
    partition_by_slice,
    pack_rows,
    iter_text_blocks,
    unpack_rows,
    iter_unpacked_batches,
)
from forecourt.llm.ngram_trie import Trie, dequantise, read_parts, unseen
from forecourt.sources.folders import ArrowFolder

BLOCK_BYTES = 4 << 20
SLICE_COLUMNS = "slice int, structure string, values string"
SUMMARY_COLUMNS = "order int, n_tokens long, n_distinct long, keys string"

_MESSAGE_COLUMNS = "block long, packed array<binary>, documents array<binary>"
_SCORE_COLUMNS = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def _encode_request(ngrams: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Stack ``positions`` on their n-grams. Positions and first words mostly increase, so are delta-encoded."""
    first_words, *other_words = ngrams.take(positions, axis=1)
    return np.stack(
        [
            np.diff(positions, prepend=0) % ngrams.shape[1],
            np.diff(first_words, prepend=0),
            *other_words,
        ]
    )


def _decode_request_ngrams(requests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    first_words = np.concatenate(
        [np.cumsum(deltas) for deltas in np.split(requests[1], offsets[1:-1])]
    )
    return np.vstack([first_words, requests[2:]])


def _compute_text_scores(
    lookups: np.ndarray, lengths: np.ndarray, denominator: int
) -> list[np.ndarray]:
    """Compute ``n_known``, ``base_score`` and ``score`` per text from per-position ``Trie.look_up`` results."""
    positions = ranges(0, lengths)
    unigram_probs = (lookups[0] + 1) / denominator
    probs = unigram_probs.copy()
    for lag in range(1, (len(lookups) + 1) // 2):
        backoff, ngram_probs = dequantise(lookups[2 * lag - 1 : 2 * lag + 1, :-lag])
        probs[lag:] = np.where(
            positions[lag:] >= lag, ngram_probs + backoff * probs[lag:], probs[lag:]
        )
    metrics = np.sign(lookups[0]), np.log10(unigram_probs), np.log10(probs)
    return [
        reduce_segments(np.add, values[positions > 0], lengths_to_offsets(lengths - 1))
        for values in metrics
    ]


class LanguageModel:
    """An n-gram model loaded from the ``folder`` written by ``fit_language_model``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.files = ArrowFolder.at(spark, folder)
        summary_df = spark.read.schema(SUMMARY_COLUMNS).parquet(f"{folder}/summary")
        self.order, self.n_tokens, self.n_distinct, keys_file = summary_df.first()
        parts = read_parts(self.files.open(keys_file))
        self.keys = WordKeyEncoder(parts["common"].view(np.int64))
        self.borders = parts["borders"].view(np.int64).reshape(self.order, -1).copy()
        slices = spark.read.schema(SLICE_COLUMNS).parquet(f"{folder}/slices").collect()
        self.slice_files = {slice_id: file_names for slice_id, *file_names in slices}

    def score(
        self,
        docs: DataFrame,
        *,
        doc_id: str = "doc_id",
        text: str = "text",
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (known tokens), ``base_score`` and ``score`` per row.

        ``score`` is the log10 probability of the full text, including its end token, and ``base_score``
        is the unigram equivalent. ``base_score`` is exact, while each stored factor in ``score`` has a
        quantisation error of at most 6%. A null or empty text has one token. Null and duplicate ids are
        passed through.
        """
        # Sort so that a retried task builds the same blocks, even if its rows arrive in a different order.
        texts_df = select_id_and_text(docs, doc_id, text).sortWithinPartitions(
            "doc_id", "text"
        )
        requests_df = (
            self._ask(texts_df, block_bytes)
            .hint("rebalance", "slice")
            .sortWithinPartitions("slice")
        )
        return self._interpolate(
            self._answer(requests_df).repartition("block").sortWithinPartitions("block")
        )

    def _ask(self, texts_df: DataFrame, block_bytes: int) -> DataFrame:
        """Build one lookup request per (block, slice). A block's first request carries its document metadata."""
        encoder_broadcast = self.spark.sparkContext.broadcast(self.keys)
        boundaries = self.borders

        def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            first_block_id = TaskContext.get().partitionId() << 32
            for block_id, block in enumerate(
                iter_text_blocks(batches, block_bytes), first_block_id
            ):
                offsets, ngrams = encoder_broadcast.value.grams(
                    block["text"], len(boundaries)
                )
                slice_ids, positions_by_slice = partition_by_slice(ngrams, boundaries)
                packed = [
                    pack_rows(_encode_request(ngrams, positions))
                    for positions in positions_by_slice
                ]
                ids = block["doc_id"]
                doc_metadata = pack_rows(
                    np.stack([np.diff(offsets), ids.fill_null(0), ids.is_null()])
                )
                yield slice_ids, [block_id] * len(slice_ids), packed, [doc_metadata] + [
                    None
                ] * (len(slice_ids) - 1)

        return map_batches(texts_df, build_requests, f"slice int, {_MESSAGE_COLUMNS}")

    def _answer(self, requests_df: DataFrame) -> DataFrame:
        """Replace each request's n-grams with their lookup results from the matching trie slice."""
        files = self.files
        slice_files_broadcast = self.spark.sparkContext.broadcast(self.slice_files)

        def look_up_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for slice_id, messages in itertools.groupby(
                rows_of(batches), lambda message: message["slice"]
            ):
                parts = [
                    read_parts(files.open(name))
                    for name in slice_files_broadcast.value.get(slice_id, ())
                ]
                look_up = Trie(parts[0] | parts[1]).look_up if parts else unseen
                for rows, offsets, requests in iter_unpacked_batches(messages):
                    lookups = look_up(_decode_request_ngrams(requests, offsets))
                    responses = np.split(
                        np.vstack([requests[0], lookups]), offsets[1:-1], axis=1
                    )
                    block_ids, doc_metadata = (
                        [row[name] for row in rows] for name in ("block", "documents")
                    )
                    yield block_ids, list(map(pack_rows, responses)), doc_metadata

        return map_batches(requests_df, look_up_requests, _MESSAGE_COLUMNS)

    def _interpolate(self, responses_df: DataFrame) -> DataFrame:
        order = self.order
        denominator = self.n_tokens + self.n_distinct + 1

        def interpolate(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for _, group in itertools.groupby(
                rows_of(batches), lambda message: message["block"]
            ):
                messages = list(group)
                lengths, ids, null_mask = unpack_rows(
                    next(m["documents"] for m in messages if m["documents"])
                )
                lookups = np.empty((2 * order - 1, lengths.sum()), np.int64)
                for message in messages:
                    response = unpack_rows(message["packed"])
                    lookups[:, np.cumsum(response[0]) % lookups.shape[1]] = response[1:]
                yield pa.array(
                    ids, mask=null_mask > 0
                ), lengths - 1, *_compute_text_scores(lookups, lengths, denominator)

        return map_batches(responses_df, interpolate, _SCORE_COLUMNS)
