"""Encode texts as n-gram matrices (one n-gram per column) and compress them for shuffling."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

from forecourt.llm.arrays import lengths_to_offsets, ranges, mark_run_starts
from forecourt.llm.frames import iter_array_chunks
from forecourt.llm.ngram_trie import MIN_RARE_KEY, compute_sort_keys
from forecourt.llm.words import WHITESPACE_TRANSLATION, WordBatch

# Reserved keys for the start-of-text, end-of-text and trailing padding tokens.
BEGIN, END, BEYOND = range(3)
_FIRST_WORD_KEY = 3
_NGRAMS_PER_STEP = 1 << 19
_BUFFERS_PER_ROW = 5
# Packed bytes have skewed frequencies and long runs, but few short matches worth searching for.
_ENTROPY_CODING = zstandard.ZstdCompressionParameters.from_level(
    1, min_match=7, hash_log=8
)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_array_chunks(batch["text"], block_bytes):
            yield batch[chunk]


def fingerprints(words: WordBatch) -> np.ndarray:
    """Return positive 62-bit word hashes, offset to be greater than any common word's key."""
    return (words.fingerprints() >> np.uint64(2)).view(np.int64) | MIN_RARE_KEY


class WordKeyEncoder:
    """Encodes common words by frequency rank, which compresses well, and all others by fingerprint."""

    def __init__(self, ranked_fingerprints: np.ndarray) -> None:
        ranks = np.argsort(ranked_fingerprints)
        self._keys = np.append(ranks + _FIRST_WORD_KEY, 0).astype(np.int32)
        self._sorted = np.append(
            ranked_fingerprints[ranks].view(np.uint64), np.uint64(1 << 63)
        )
        self._shift = 62 - len(ranks).bit_length()
        bucket_bounds = np.arange(1 << 62 - self._shift) << self._shift | MIN_RARE_KEY
        self._starts = np.searchsorted(
            self._sorted, bucket_bounds.view(np.uint64)
        ).astype(np.int32)

    def _of(self, hashes: np.ndarray) -> np.ndarray:
        """Map word fingerprints to keys.

        Fingerprints are uniformly distributed, so their leading bits give their sorted position to
        within one or two probes.
        """
        positions = self._starts.take((hashes - MIN_RARE_KEY) >> self._shift)
        targets = hashes.view(np.uint64)
        pending = np.flatnonzero(self._sorted.take(positions) < targets)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._sorted.take(positions[pending]) < targets[pending]]
        return np.where(
            self._sorted.take(positions) == targets, self._keys.take(positions), hashes
        )

    def grams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the n-grams as columns, one starting at each word, BEGIN and END."""
        words = WordBatch.split(texts, WHITESPACE_TRANSLATION)
        offsets = lengths_to_offsets(words.counts + 2)
        grams = np.full((order, offsets[-1]), BEGIN, np.int64)
        grams[0, ranges(offsets[:-1] + 1, words.counts)] = self._of(fingerprints(words))
        grams[0, offsets[1:] - 1] = END
        for prev_row, row in itertools.pairwise(grams):
            row[:-1] = prev_row[1:]
            row[offsets[1:] - 1] = BEYOND
        return offsets, grams


def sum_counts(gram_counts: np.ndarray) -> np.ndarray:
    """Sort n-gram columns and sum the counts of duplicates. The last row holds the counts."""
    sort_keys = compute_sort_keys(gram_counts[:-1])
    sort_order = np.argsort(sort_keys)
    run_starts = np.flatnonzero(mark_run_starts(sort_keys[sort_order]))
    aggregated = gram_counts.take(sort_order[run_starts], axis=1)
    aggregated[-1] = np.add.reduceat(gram_counts[-1][sort_order], run_starts)
    return aggregated


def partition_by_slice(
    grams: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Range-partition n-grams, returning the non-empty slice ids and the column indices for each.

    Each boundary is the inclusive lower bound of the next slice. Indices are ordered by first word and
    then by position, because runs of the same first word, and of its lookup results, compress well.
    """
    sort_keys = compute_sort_keys(np.concatenate([boundaries, grams], axis=1))
    n_boundaries = boundaries.shape[1]
    slice_ids = np.searchsorted(
        sort_keys[:n_boundaries], sort_keys[n_boundaries:], "right"
    )
    group_keys = slice_ids + np.minimum(grams[0], 1 << 24)
    indices = np.sort(group_keys << 32 | np.arange(len(slice_ids))) & 0xFFFFFFFF
    run_starts = np.flatnonzero(mark_run_starts(slice_ids[indices]))
    return slice_ids[indices[run_starts]], np.split(indices, run_starts[1:])


def _pack_row(row: np.ndarray, compress: Callable[[np.ndarray], bytes]) -> list[bytes]:
    """Compress a row, grouping its values by width: one, two, three or eight bytes.

    The width codes and each group's high bytes are compressed separately from the remaining bytes,
    which are nearly random. A row of single-byte values uses only one buffer.
    """
    row = row.astype("<u8")
    if row.max() < 1 << 8:
        return [compress(row.astype(np.uint8)), b"", b"", b"", b""]
    width_codes = sum((row >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    sorted_by_width = row.take(np.argsort(width_codes, kind="stable"))
    end1, end2, end3, _ = np.bincount(width_codes, minlength=4).cumsum()
    planes = sorted_by_width.view(np.uint8).reshape(-1, 8)
    high_bytes = planes[:end1, 0], planes[end1:end2, 1], planes[end2:end3, 2]
    remaining = np.concatenate(
        [planes[end1:end3, 0], planes[end2:end3, 1], planes[end3:].ravel()]
    )
    return [
        compress(np.ascontiguousarray(buffer))
        for buffer in (width_codes, *high_bytes, remaining)
    ]


def _unpack_row(
    buffers: list[bytes], decompress: Callable[[bytes], bytes]
) -> np.ndarray:
    if not buffers[1]:
        return np.frombuffer(decompress(buffers[0]), np.uint8)
    width_codes, high1, high2, high3, remaining = (
        np.frombuffer(decompress(buffer), np.uint8) for buffer in buffers
    )
    end1, end2, end3 = itertools.accumulate(map(len, (high1, high2, high3)))
    planes = np.zeros((len(width_codes), 8), np.uint8)
    planes[:end1, 0], planes[end1:end2, 1], planes[end2:end3, 2] = high1, high2, high3
    for view in (planes[end1:end3, 0], planes[end2:end3, 1], planes[end3:].ravel()):
        view[:], remaining = remaining[: len(view)], remaining[len(view) :]
    row = np.empty(len(width_codes), np.int64)
    row[np.argsort(width_codes, kind="stable")] = planes.view("<i8").ravel()
    return row


def pack_rows(rows: np.ndarray) -> list[bytes]:
    """Compress a matrix of 64-bit integers that are mostly small."""
    compress = zstandard.ZstdCompressor(compression_params=_ENTROPY_CODING).compress
    return [buffer for row in rows for buffer in _pack_row(row, compress)]


def unpack_rows(buffers: list[bytes]) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    row_starts = range(0, len(buffers), _BUFFERS_PER_ROW)
    return np.array(
        [
            _unpack_row(buffers[i : i + _BUFFERS_PER_ROW], decompress)
            for i in row_starts
        ],
        np.int64,
    )


def iter_unpacked_batches(
    records: Iterable[dict],
) -> Iterator[tuple[list[dict], np.ndarray, np.ndarray]]:
    """Unpack the records' ``packed`` fields in bounded batches, yielding (records, column offsets, matrix)."""
    records = iter(records)
    for first_record in records:
        batch, matrices, offsets = [], [], [0]
        for record in itertools.chain([first_record], records):
            batch.append(record)
            matrices.append(unpack_rows(record.pop("packed")))
            offsets.append(offsets[-1] + matrices[-1].shape[1])
            if offsets[-1] >= _NGRAMS_PER_STEP:
                break
        yield batch, np.array(offsets), np.concatenate(matrices, axis=1)
