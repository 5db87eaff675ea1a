"""Exact top-k inner product search using histogram-based radix selection.

Every query is scored against every vector, but the score matrix is never stored or shuffled. For
each query, a pass builds a histogram of the next digit of the scores that match the prefix found so
far. The merged histogram gives the next digit of the k-th highest score. Once all digits are known,
a final pass selects the candidates at or above that threshold.

Corpus vectors are never shuffled. The queries and their prefixes are stored as a table in the shared
folder and streamed in blocks by each task, so the number of queries is not limited by memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    collect_list,
    desc,
    floor,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    struct,
    transform,
)

from forecourt.llm.arrays import from_list_array, lengths_to_segment_ids, ranges
from forecourt.llm.frames import column, iter_array_chunks, map_batches
from forecourt.session import resolve_output_folder
from forecourt.sources.folders import ArrowFolder, list_names

SCALE = 256
DIGIT_BITS = 10
MAX_SCORE = (1 << 62) - 1
QUERIES_PER_BLOCK = 128
_COMPONENTS_PER_BLOCK = 1 << 22
_EXACT_DOUBLE_LIMIT = 2.0**52


def _quantise_vectors(
    df: DataFrame, vec_id: str, vector: str, scale: float
) -> DataFrame:
    def is_finite(x: Column) -> Column:
        return coalesce(F.abs(x) < math.inf, lit(False))

    def quantise(x: Column) -> Column:
        return floor(
            least(greatest(x * scale, lit(-float(MAX_SCORE))), lit(float(MAX_SCORE)))
        )

    typed_df = df.select(
        column(vec_id).cast("long"), column(vector).cast("array<double>")
    ).toDF("id", "x")
    valid_df = typed_df.filter(F.col("id").isNotNull() & forall("x", is_finite))
    return valid_df.select("id", transform("x", quantise).alias("vector"))


@dataclass(frozen=True)
class _VectorBlock:
    ids: np.ndarray
    integers: np.ndarray
    doubles: np.ndarray
    large: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _VectorBlock:
        offsets, values = from_list_array(batch["vector"])
        lengths = np.diff(offsets)
        integers = np.zeros((len(batch), lengths.max(initial=0)), np.int64)
        integers[lengths_to_segment_ids(lengths), ranges(0, lengths)] = values
        doubles = integers.astype(np.float64)
        return cls(
            batch["id"].to_numpy(),
            integers,
            doubles,
            (doubles**2).sum(axis=1) >= _EXACT_DOUBLE_LIMIT,
        )

    def scores(self, other: _VectorBlock) -> np.ndarray:
        """Compute pairwise inner products, using doubles where exact and Python integers otherwise."""
        n_dims = min(self.integers.shape[1], other.integers.shape[1])
        products = self.doubles[:, :n_dims] @ other.doubles[:, :n_dims].T
        products[self.large] = products[:, other.large] = 0
        scores = products.astype(np.int64)
        for rows, columns in ((self.large, slice(None)), (slice(None), other.large)):
            if scores[rows, columns].size:
                exact = (
                    self.integers[rows, :n_dims].astype(object)
                    @ other.integers[columns, :n_dims].T
                )
                scores[rows, columns] = exact.clip(-MAX_SCORE, MAX_SCORE)
        return scores


@dataclass(frozen=True)
class _QueryState:
    """Persisted queries. Each threshold is the ``need``-th highest score in a range starting at ``low``."""

    path: str
    folder: ArrowFolder
    files: list[str]

    @classmethod
    def store(cls, queries: DataFrame) -> _QueryState:
        spark = queries.sparkSession
        path = resolve_output_folder(spark, None)
        queries.write.parquet(path)
        files = [name for name in list_names(spark, path) if name.endswith(".parquet")]
        return cls(path, ArrowFolder.at(spark, path), files)

    def _blocks(self) -> Iterator[pa.RecordBatch]:
        for name in self.files:
            with self.folder.open(name) as source:
                yield from pq.ParquetFile(source).iter_batches(
                    QUERIES_PER_BLOCK, use_threads=False
                )

    def against(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield the queries, ascending vector ids and scores minus ``low`` for each pair of blocks.

        Self-matches are given a negative relative score to exclude them.
        """
        for batch in batches:
            for chunk in iter_array_chunks(batch["vector"], _COMPONENTS_PER_BLOCK):
                vectors = _VectorBlock.of(batch[chunk].sort_by("id"))
                for queries in self._blocks():
                    query_block = _VectorBlock.of(queries)
                    relative_scores = (
                        query_block.scores(vectors) - queries["low"].to_numpy()[:, None]
                    )
                    relative_scores[query_block.ids[:, None] == vectors.ids] = -1
                    yield queries, vectors.ids, relative_scores


def _refine_score_ranges(
    vectors: DataFrame, state: _QueryState, range_bits: int
) -> _QueryState:
    """Narrow each query's range of ``2 ** range_bits`` scores to the bin containing its threshold."""
    shift = max(range_bits - DIGIT_BITS, 0)
    n_bins = 1 << range_bits - shift

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for queries, _, relative_scores in state.against(batches):
            # Scores above or below the range go into an overflow bin, which is then dropped.
            bin_indices = np.minimum(
                (relative_scores >> shift).view(np.uint64), n_bins
            ).view(np.int64)
            bin_indices += np.arange(len(queries))[:, None] * (n_bins + 1)
            counts = np.bincount(
                bin_indices.ravel(), minlength=len(queries) * (n_bins + 1)
            )
            counts = counts.reshape(-1, n_bins + 1)[:, :n_bins]
            n_higher = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
            # Prune bins that already fall past the target rank within this block alone.
            row, digit = np.nonzero(
                (counts > 0) & (n_higher < queries["need"].to_numpy()[:, None])
            )
            yield queries["key"].take(row), digit, counts[row, digit]

    partial_counts = map_batches(
        vectors, build_histograms, "key long, digit long, n long"
    )
    histograms = partial_counts.groupBy("key", "digit").agg(F.sum("n").alias("n"))
    n_higher = F.sum("n").over(
        Window.partitionBy("key").orderBy(desc("digit"))
    ) - F.col("n")
    bin_list = collect_list(struct("digit", "higher")).alias("steps")
    bins_by_query = (
        histograms.withColumn("higher", n_higher).groupBy("key").agg(bin_list)
    )
    target_bin = array_min(F.filter("steps", lambda x: x.higher < F.col("need")))
    updates = {
        "low": F.col("low") + shiftleft(target_bin.digit, shift),
        "need": F.col("need") - target_bin.higher,
    }
    queries = vectors.sparkSession.read.parquet(state.path)
    return _QueryState.store(
        queries.join(bins_by_query, "key").withColumns(updates).drop("steps")
    )


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    scale: float = SCALE,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Components are quantised to ``floor(scale * x)``. The score is the exact inner product of the
    quantised vectors, clamped to ``[-MAX_SCORE, MAX_SCORE]``. Ties are broken by ascending id. Rows of
    ``corpus`` with the query's own id are excluded. If fewer than ``k`` candidates remain, all are returned.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. The shorter of
    two vectors is treated as zero-padded. Duplicate corpus rows are separate candidates, and duplicate
    queries each get their own results. Empty input produces an empty result, and other columns are
    ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries, vectors = (
        _quantise_vectors(df, vec_id, vector, scale) for df in (queries, corpus)
    )

    # The maximum squared norm bounds every inner product.
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    score_bound = queries.union(vectors).agg(F.max(squared_norm)).first()[0] or 0
    range_bits = min(int(score_bound * 1.001), MAX_SCORE).bit_length() + 1
    initial_range = {
        "low": lit(-(1 << range_bits - 1)).cast("long"),
        "need": lit(k).cast("long"),
    }
    state = _QueryState.store(
        queries.hint("rebalance")
        .withColumn("key", monotonically_increasing_id())
        .withColumns(initial_range)
    )
    for remaining_bits in range(range_bits, 0, -DIGIT_BITS):
        state = _refine_score_ranges(vectors, state, remaining_bits)

    def select_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for query_batch, vector_ids, relative_scores in state.against(batches):
            is_tied = relative_scores == 0
            first_ties = is_tied & (
                is_tied.cumsum(axis=1, dtype=np.int32)
                <= query_batch["need"].to_numpy()[:, None]
            )
            row, col = np.nonzero((relative_scores > 0) | first_ties)
            scores = relative_scores[row, col] + query_batch["low"].to_numpy()[row]
            yield query_batch["key"].take(row), query_batch["id"].take(row), vector_ids[
                col
            ], scores

    rank = row_number().over(Window.partitionBy("key").orderBy(desc("score"), "vec_id"))
    candidates = map_batches(
        vectors, select_candidates, "key long, query_id long, vec_id long, score long"
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
