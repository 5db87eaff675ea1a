"""Count the n-grams of a corpus and build the sliced trie described in ``language_model``."""

from __future__ import annotations

import itertools
import math
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log,
    octet_length,
    rand,
)

from forecourt.llm.arrays import to_list_array, from_list_array
from forecourt.llm.frames import column, map_batches, rows_of, stored
from forecourt.llm.language_model import (
    BLOCK_BYTES,
    SLICE_COLUMNS,
    SUMMARY_COLUMNS,
    LanguageModel,
)
from forecourt.llm.ngram_batches import (
    WordKeyEncoder,
    partition_by_slice,
    fingerprints,
    pack_rows,
    sum_counts,
    iter_text_blocks,
    iter_unpacked_batches,
)
from forecourt.llm.ngram_trie import Trie, read_parts, compute_sort_keys, write_parts
from forecourt.llm.words import WHITESPACE_TRANSLATION, WordBatch
from forecourt.session import with_shuffle_cleanup, create_small_dataframe
from forecourt.sources.folders import ArrowFolder

ORDER = 3
DISCOUNT = 0.75
NGRAMS_PER_SLICE = 1 << 20
# Up to this many of the most frequent words are broadcast and given short keys. This only saves space.
MAX_RANKED_WORDS = 1 << 21

_SAMPLES_PER_SLICE = 64
_PARTIAL_TOTALS_TYPE = (
    "struct<context: array<long>, occurrences: long, followers: long>"
)
_STRUCTURE_COLUMNS = (
    f"slice int, structure string, shares array<{_PARTIAL_TOTALS_TYPE}>"
)


def _write(
    arrow_folder: ArrowFolder, prefix: str, parts: Mapping[str, np.ndarray]
) -> str:
    """Write ``parts`` under a unique file name, so that task retries never overwrite each other's output."""
    file_name = f"{prefix}-{uuid.uuid4().hex}.arrow"
    write_parts(arrow_folder.create(file_name), parts)
    return file_name


def _count_words(texts: DataFrame, max_ranked: int) -> tuple[int, int, np.ndarray]:
    """Return the total and distinct token counts, and the top words' fingerprints by descending frequency."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
            yield np.unique(
                fingerprints(WordBatch.split(block["text"], WHITESPACE_TRANSLATION)),
                return_counts=True,
            )
            yield [None], [len(block)]

    counts = stored(
        map_batches(texts, count_partition, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    frequency_bin = floor(log(1.05, "n"))
    histogram = sorted(
        counts.groupBy(frequency_bin).agg(count("*"), F.sum("n")).collect(),
        reverse=True,
    )
    vocab_sizes = itertools.accumulate(n_words for _, n_words, _ in histogram)
    min_bin = min(
        (row[0] for row, size in zip(histogram, vocab_sizes) if size <= max_ranked),
        default=math.inf,
    )
    common_words = counts.filter(
        (frequency_bin >= min_bin) & col("word").isNotNull()
    ).toArrow()
    common_words = common_words.sort_by([("n", "descending"), ("word", "ascending")])[
        "word"
    ].to_numpy()
    return (
        sum(n_tokens for _, _, n_tokens in histogram),
        sum(n_words for _, n_words, _ in histogram),
        common_words,
    )


def _sample_slice_boundaries(
    texts: DataFrame, encoder: Broadcast, order: int, n_slices: int, fraction: float
) -> np.ndarray:
    """Sample about ``fraction`` of the n-grams to pick range boundaries that give evenly sized slices."""
    if n_slices <= 1:
        return np.zeros((order, 0), np.int64)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            offsets, grams = encoder.value.grams(block["text"], order)
            gram_probabilities = np.repeat(
                fraction / block["chance"].to_numpy(), np.diff(offsets)
            )
            sampled_grams = grams[
                :, rng.random(len(gram_probabilities)) < gram_probabilities
            ].T
            yield (
                to_list_array(
                    np.arange(len(sampled_grams) + 1) * order, sampled_grams.ravel()
                ),
            )

    # Longer texts are more likely to be selected, so their n-grams are sampled at a lower rate.
    text_probability = least(
        lit(1.0), (coalesce(octet_length("text"), lit(0)) + 2) * fraction
    )
    selected = texts.withColumn("chance", text_probability).filter(
        rand(1) < col("chance")
    )
    sample = (
        from_list_array(
            map_batches(selected, sample_partition, "gram array<long>").toArrow()[
                "gram"
            ]
        )[1]
        .reshape(-1, order)
        .T
    )
    sort_keys = compute_sort_keys(sample)
    split_indices = (
        np.argsort(sort_keys)[np.arange(1, n_slices) * len(sort_keys) // n_slices]
        if len(sort_keys)
        else []
    )
    return sample[:, split_indices][
        :, np.unique(sort_keys[split_indices], return_index=True)[1]
    ]


def _compute_boundary_totals(
    trie: Trie, boundaries: np.ndarray, slice_id: int
) -> list[tuple]:
    """Return the slice's partial totals for the contexts that span its lower or upper boundary."""
    partial_totals = {}
    for boundary_index in range(
        max(slice_id - 1, 0), min(slice_id + 1, boundaries.shape[1])
    ):
        for length in range(1, len(boundaries)):
            context = tuple(boundaries[:length, boundary_index].tolist())
            occurrences, n_successors = trie.totals(context)
            # Exclude the successor on the upper boundary, which the next slice counts.
            partial_totals[context] = (
                context,
                occurrences,
                n_successors - (boundary_index == slice_id),
            )
    return list(partial_totals.values())


def _build_slices(
    texts: DataFrame,
    encoder: Broadcast,
    boundaries: np.ndarray,
    arrow_folder: ArrowFolder,
    block_bytes: int,
) -> list[Row]:
    """Build and write each slice's trie structure, and collect one metadata row per slice."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block in iter_text_blocks(batches, block_bytes):
            _, grams = encoder.value.grams(block["text"], len(boundaries))
            gram_counts = sum_counts(np.vstack([grams, np.ones_like(grams[0])]))
            slice_ids, indices_by_slice = partition_by_slice(
                gram_counts[:-1], boundaries
            )
            yield slice_ids, [
                pack_rows(gram_counts.take(indices, axis=1))
                for indices in indices_by_slice
            ]

    def build_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for slice_id, records in itertools.groupby(
            rows_of(batches), lambda record: record["slice"]
        ):
            # Add the next slice's first n-gram with count 0, so this slice has every context looked up in it.
            upper_boundary = boundaries[:, slice_id : slice_id + 1]
            gram_counts = np.vstack([upper_boundary, np.zeros_like(upper_boundary[0])])
            for *_, batch_counts in iter_unpacked_batches(records):
                gram_counts = sum_counts(
                    np.concatenate([gram_counts, batch_counts], axis=1)
                )
            trie = Trie.build(gram_counts[:-1], gram_counts[-1])
            yield [slice_id], [_write(arrow_folder, "structure", trie.parts)], [
                _compute_boundary_totals(trie, boundaries, slice_id)
            ]

    packed_counts = map_batches(texts, count_ngrams, "slice int, packed array<binary>")
    partitioned_counts = packed_counts.repartitionById(
        boundaries.shape[1] + 1, "slice"
    ).sortWithinPartitions("slice")
    return with_shuffle_cleanup(
        map_batches(partitioned_counts, build_tries, _STRUCTURE_COLUMNS)
    ).collect()


def _smooth_slices(
    spark: SparkSession,
    slice_rows: list[Row],
    arrow_folder: ArrowFolder,
    discount: float,
) -> DataFrame:
    """Sum partial context totals across slices, then write each slice's smoothed, quantised values."""
    totals = defaultdict(lambda: np.zeros(2, np.int64))
    for context, *partial in (entry for row in slice_rows for entry in row.shares):
        totals[tuple(context)] += partial

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in rows_of(batches):
            shared_totals = {
                tuple(s["context"]): (s["occurrences"], s["followers"])
                for s in row["shares"]
            }
            trie = Trie(read_parts(arrow_folder.open(row["structure"])))
            yield (
                [row["slice"]],
                [row["structure"]],
                [
                    _write(
                        arrow_folder, "values", trie.smoothed(discount, shared_totals)
                    )
                ],
            )

    task_rows = [
        (
            slice_id,
            structure_file,
            [
                (context, *totals[tuple(context)].tolist())
                for context, *_ in partial_totals
            ],
        )
        for slice_id, structure_file, partial_totals in slice_rows
    ]
    n_partitions = max(1, min(len(task_rows), spark.sparkContext.defaultParallelism))
    return map_batches(
        create_small_dataframe(spark, task_rows, _STRUCTURE_COLUMNS).repartition(
            n_partitions
        ),
        smooth_partition,
        SLICE_COLUMNS,
    )


def fit_language_model(
    docs: DataFrame,
    folder: str,
    order: int = ORDER,
    discount: float = DISCOUNT,
    *,
    text: str = "text",
    grams_per_slice: int = NGRAMS_PER_SLICE,
    block_bytes: int = BLOCK_BYTES,
    max_ranked_words: int = MAX_RANKED_WORDS,
) -> LanguageModel:
    """Count every n-gram in ``docs`` and write the model to ``folder``, which must not already contain one.

    Each text is tokenised on ASCII whitespace, with A-Z lowercased and an end token appended. Words
    are identified by 62-bit fingerprints. Unigrams use add-one smoothing, with one extra entry for
    all out-of-vocabulary words; higher-order n-grams use interpolated absolute discounting.

    The last three parameters trade task memory against the size of shuffled rows and do not affect
    scores; increase them for larger corpora. A null or empty text produces only the end token, and
    duplicate rows are counted each time. Empty input gives a model that scores every text as 0.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            f"need an order from 2 and a discount between 0 and 1, not {order} and {discount}"
        )
    spark = docs.sparkSession
    texts = docs.select(column(text).cast("string").alias("text"))
    arrow_folder = ArrowFolder.at(spark, folder)

    n_tokens, n_distinct, common_words = _count_words(texts, max_ranked_words)
    encoder = spark.sparkContext.broadcast(WordKeyEncoder(common_words))
    n_slices = math.ceil(n_tokens / grams_per_slice)
    sample_fraction = min(1.0, _SAMPLES_PER_SLICE / grams_per_slice)
    boundaries = _sample_slice_boundaries(
        texts, encoder, order, n_slices, sample_fraction
    )
    slice_rows = _build_slices(texts, encoder, boundaries, arrow_folder, block_bytes)
    _smooth_slices(spark, slice_rows, arrow_folder, discount).write.parquet(
        f"{folder}/slices"
    )
    encoder.destroy()

    keys_file = _write(
        arrow_folder,
        "keys",
        {
            "common": common_words.view(np.uint8),
            "borders": boundaries.ravel().view(np.uint8),
        },
    )
    summary = create_small_dataframe(
        spark, [(order, n_tokens, n_distinct, keys_file)], SUMMARY_COLUMNS
    )
    summary.write.parquet(f"{folder}/summary")
    return LanguageModel(spark, folder)
