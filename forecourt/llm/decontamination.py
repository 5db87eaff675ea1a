"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from forecourt.llm.arrays import (
    to_list_array,
    lengths_to_segment_ids,
    ranges,
    mark_run_starts,
)
from forecourt.llm.frames import append_columns, column, make_temp_column_name
from forecourt.llm.words import PUNCTUATION_TRANSLATION, WordBatch
from forecourt.llm.wu_manber import WuManber
from forecourt.session import materialise

WINDOW_WORDS = 10
MAX_SHARD_BYTES = 16 << 20


class BenchmarkWindowIndex:
    """A search index of distinct word windows (n-grams) and the benchmark items that contain each one."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_size: int) -> None:
        self.item_ids = item_ids
        words = WordBatch.split(texts, PUNCTUATION_TRANSLATION)
        window_counts = np.maximum(words.counts - window_size + 1, words.counts > 0)
        item_idx, starts = lengths_to_segment_ids(window_counts), ranges(
            words.offsets[:-1], window_counts
        )
        lengths = np.minimum(words.counts, window_size)[item_idx]

        # Deduplicate windows: refine their IDs one word at a time so only identical windows share an ID.
        word_ids = words.spelled().dictionary_encode().indices.to_numpy()
        window_ids = lengths
        for position in range(window_size):
            word_id = word_ids[starts + np.minimum(position, lengths - 1)]
            window_ids = np.unique(
                window_ids * len(word_ids) + word_id, return_inverse=True
            )[1]
        order = np.argsort(window_ids)
        run_starts = np.flatnonzero(mark_run_starts(window_ids[order]))
        self.items = item_idx[order]
        self.item_offsets = np.append(run_starts, len(order))
        starts, self.lengths = starts[order[run_starts]], lengths[order[run_starts]]

        # Build separate tables per length bucket so one short item does not limit every shift distance.
        buckets = np.where(
            self.lengths == window_size, -1, np.log2(self.lengths).astype(int)
        )
        groups = [np.flatnonzero(buckets == bucket) for bucket in np.unique(buckets)]
        self.searches = [
            (group, WuManber(words, starts[group], self.lengths[group]))
            for group in groups
        ]

    def find(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
        """Return the word count, matched word spans and matching item IDs for each text."""
        words = WordBatch.split(texts, PUNCTUATION_TRANSLATION)
        matches = [np.zeros((2, 0), np.int64)]
        for group, matcher in self.searches:
            matches += [
                np.stack([starts, group[pattern_idx]])
                for starts, pattern_idx in matcher.search(words)
            ]
        starts, pattern_idx = np.concatenate(matches, axis=1)
        order = np.argsort(starts)
        starts, pattern_idx = starts[order], pattern_idx[order]
        row_idx = np.searchsorted(words.offsets, starts, "right") - 1
        row_bounds = np.arange(len(texts) + 1)

        max_ends = np.maximum.accumulate(starts + self.lengths[pattern_idx])
        is_span_start = mark_run_starts(row_idx)
        is_span_start[1:] |= starts[1:] > max_ends[:-1]
        row_offsets = words.offsets[row_idx[is_span_start]]
        span_bounds = [
            starts[is_span_start] - row_offsets,
            max_ends[np.roll(is_span_start, -1)] - row_offsets,
        ]
        spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])

        hit_rows, pattern_idx = np.divmod(
            np.unique(row_idx << 32 | pattern_idx), 1 << 32
        )
        item_counts = (
            self.item_offsets[pattern_idx + 1] - self.item_offsets[pattern_idx]
        )
        item_idx = self.items[ranges(self.item_offsets[pattern_idx], item_counts)]
        hit_rows, item_idx = np.divmod(
            np.unique(np.repeat(hit_rows, item_counts) << 32 | item_idx), 1 << 32
        )
        return (
            words.counts,
            to_list_array(np.searchsorted(row_idx[is_span_start], row_bounds), spans),
            to_list_array(
                np.searchsorted(hit_rows, row_bounds), self.item_ids.take(item_idx)
            ),
        )


def _search_shard(
    docs: DataFrame, text_col: str, items: DataFrame, window_size: int
) -> DataFrame:
    """Append ``n_words``, ``hit_spans`` and ``item_ids`` for one shard of the benchmark."""
    ids, texts = (values.combine_chunks() for values in items.toArrow().columns)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        BenchmarkWindowIndex(ids, texts, window_size)
    )
    schema_ddl = "n_words long, hit_spans array<struct<start: long, end: long>>, item_ids array<string>"
    return append_columns(
        docs,
        [column(text_col).cast("string")],
        lambda: broadcast_index.value.find,
        schema_ddl,
    )


def _merge_hits(
    result: DataFrame, text_col: str, other_results: list[DataFrame]
) -> DataFrame:
    """Merge other shards' matches for the same documents into ``result``, joining on the text hash."""
    digest = sha2(column(text_col).cast("string"), 256)
    temp_col = make_temp_column_name()
    shard_hits = [
        materialise(
            df.filter("size(hit_spans) > 0").select(
                digest.alias("digest"), "hit_spans", "item_ids"
            )
        )
        for df in other_results
    ]
    hits_by_digest = (
        reduce(DataFrame.union, shard_hits)
        .groupBy("digest")
        .agg(
            *[
                flatten(collect_set(name)).alias(name)
                for name in ("hit_spans", "item_ids")
            ]
        )
    )
    joined = result.join(
        materialise(hits_by_digest.select(struct("*").alias(temp_col))),
        digest == col(temp_col)["digest"],
        "left",
    )
    merged = {
        name: coalesce(concat(name, col(temp_col)[name]), name)
        for name in ("hit_spans", "item_ids")
    }
    return joined.withColumns(merged).drop(temp_col)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Append columns describing each document's overlap with the items in ``benchmark``.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
    An item's windows are its n-grams of ``window_size`` words, or the whole item if it is shorter.
    A document word is matched if it falls within an occurrence of a window. The new columns are:

    - ``n_words`` and ``n_hit``: total and matched word counts, plus ``contaminated`` if any word matches;
    - ``hit_spans``: sorted, end-exclusive ranges of word indices whose union is the matched words;
    - ``item_ids``: the IDs of items with a matching window, as sorted distinct strings.

    A benchmark of up to ``max_shard_bytes`` is broadcast and needs no shuffle. A larger one is
    split at item boundaries into shards of about that size, each requiring its own document scan.

    Null and empty texts have no words in either table. Items with a null ID match but are not listed.
    Duplicate items count once, and duplicate documents each get a result. An empty benchmark matches
    nothing. Texts are searched whole regardless of length. Input columns with these names are replaced.
    """
    if window_size < 1:
        raise ValueError(f"a window needs at least one word, not {window_size}")
    items = benchmark.select(
        column(item_id).cast("string").alias("item_id"),
        column(item_text).cast("string").alias("text"),
    )
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")) + 1)).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / max_shard_bytes)
    shard = pmod(xxhash64("item_id", "text"), lit(num_shards))
    result, *other_results = [
        _search_shard(docs, text, items.filter(shard == i), window_size)
        for i in range(num_shards)
    ]
    if other_results:
        result = _merge_hits(result, text, other_results)

    def accumulate_coverage(acc, span):
        max_end = greatest(acc.reach, span.end)
        hit_count = acc.hit + max_end - greatest(acc.reach, span.start)
        return struct(hit_count.alias("hit"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    n_hit = aggregate(
        "hit_spans", struct(zero.alias("hit"), zero.alias("reach")), accumulate_coverage
    )["hit"]
    return (
        result.withColumn("hit_spans", sort_array("hit_spans"))
        .withColumn("item_ids", sort_array(array_distinct(array_compact("item_ids"))))
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", col("n_hit") > 0)
    )
