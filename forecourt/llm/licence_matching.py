"""Match text passages to licence templates by sparse TF-IDF cosine similarity.

Terms are word unigrams and bigrams, with IDF computed across licences. A notice can appear anywhere
in a long text, where unrelated words would dilute its score, so similarity is computed per passage.
Passages are spans of closely spaced template bigrams, plus the paragraphs and lines in those spans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    iter_chunk_slices,
    find_sorted,
    from_bytes,
    mix64,
    lengths_to_segment_ids,
    ranges,
    mark_run_starts,
)
from forecourt.llm.licence_templates import ALL_RIGHTS_RESERVED
from forecourt.llm.words import PUNCTUATION_TRANSLATION, WordBatch

MAX_GAP_WORDS = 8
_FILTER_BITS = 22
_PRODUCTS_PER_STEP = 1 << 21


def _hash_terms(words: WordBatch) -> np.ndarray:
    """Return interleaved unigram and bigram hashes, one pair per word."""
    unigrams = words.fingerprints()
    return np.stack(
        [unigrams, mix64(unigrams * GOLDEN_GAMMA + np.roll(unigrams, -1))], axis=1
    ).ravel()


def _compute_term_frequencies(
    terms: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the passage id, hash and sublinear TF of each distinct term in words ``first`` to ``last``."""
    sizes = 2 * (last - first) + 1
    unique_terms, term_ids = np.unique(
        terms[ranges(2 * first, sizes)], return_inverse=True
    )
    packed_keys, counts = np.unique(
        lengths_to_segment_ids(sizes) << 32 | term_ids, return_counts=True
    )
    return packed_keys >> 32, unique_terms[packed_keys & 0xFFFFFFFF], 1 + np.log(counts)


def _get_line_numbers(
    texts: pa.Array, words: WordBatch, word_indices: np.ndarray
) -> np.ndarray:
    row = np.searchsorted(words.offsets, word_indices, "right")
    return np.searchsorted(
        np.flatnonzero(from_bytes(texts)[1] == ord("\n")),
        words.starts[word_indices] - row,
    )


class TemplateIndex:
    """An inverted index of L2-normalised template vectors. Each licence's SPDX tag is also a template."""

    def __init__(self, templates: Mapping[str, Sequence[str]]) -> None:
        entries = [
            (name, text)
            for name in sorted(templates)
            for text in (*templates[name], f"SPDX-License-Identifier: {name}")
        ]
        self.licences = pa.array([name for name, _ in entries], pa.string())
        self._only_reserves = np.array(
            [name == ALL_RIGHTS_RESERVED for name, _ in entries]
        )
        words = WordBatch.split(
            pa.array([text for _, text in entries], pa.string()),
            PUNCTUATION_TRANSLATION,
        )
        if not entries or words.counts.min() < 2:
            raise ValueError("there must be templates, each of two words or more")
        template_ids, terms, tf = _compute_term_frequencies(
            _hash_terms(words), words.offsets[:-1], words.offsets[1:] - 1
        )

        self.terms, term_ids = np.unique(terms, return_inverse=True)
        licence_ids = self.licences.dictionary_encode().indices.to_numpy()[template_ids]
        doc_freq = np.bincount(np.unique(term_ids << 32 | licence_ids) >> 32)
        # The last entry is for out-of-vocabulary terms.
        self.idf = 1 + np.log((len(templates) + 1) / (np.append(doc_freq, 0) + 1))
        weights = tf * self.idf[term_ids]
        weights /= np.sqrt(np.bincount(template_ids, weights**2))[template_ids]

        order = np.argsort(term_ids, kind="stable")
        self.postings = np.searchsorted(term_ids[order], np.arange(len(self.terms) + 1))
        self.posted_templates = template_ids[order]
        self.posted_weights = weights[order]
        self._may_have = np.zeros(1 << _FILTER_BITS, bool)
        self._may_have[self._slots(self.terms)] = True

    @staticmethod
    def _slots(terms: np.ndarray) -> np.ndarray:
        return (terms >> np.uint64(64 - _FILTER_BITS)).view(np.int64)

    def _passages(
        self, texts: pa.Array, words: WordBatch, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each candidate passage."""
        candidates = np.flatnonzero(self._may_have[self._slots(terms[1::2])])
        row = np.searchsorted(words.offsets, candidates, "right")
        is_match = (find_sorted(self.terms, terms[1::2][candidates]) >= 0) & (
            candidates + 1 < words.offsets[row]
        )
        matched_words = np.union1d(candidates[is_match], candidates[is_match] + 1)
        is_span_start = mark_run_starts(
            np.searchsorted(words.offsets, matched_words, "right")
        )
        is_span_start[1:] |= np.diff(matched_words) > MAX_GAP_WORDS + 1
        line_deltas = np.diff(_get_line_numbers(texts, words, matched_words), prepend=0)
        start_masks = (
            is_span_start,
            is_span_start | (line_deltas > 1),
            is_span_start | (line_deltas > 0),
        )
        spans = [
            matched_words[mask] << 32 | matched_words[np.roll(mask, -1)]
            for mask in start_masks
        ]
        first, last = np.divmod(np.unique(np.concatenate(spans)), 1 << 32)
        return first[first < last], last[first < last]

    def _nearest(
        self, terms: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return each passage's nearest template, their cosine similarity, and the passage's L2 norm."""
        passage_ids, passage_terms, tf = _compute_term_frequencies(terms, first, last)
        term_ids = find_sorted(self.terms, passage_terms)
        weights = tf * self.idf[term_ids]
        norms = np.sqrt(np.bincount(passage_ids, weights**2))
        passage_ids = passage_ids[term_ids >= 0]
        weights = weights[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        sizes = self.postings[term_ids + 1] - self.postings[term_ids]
        posting_indices = ranges(self.postings[term_ids], sizes)
        flat_indices = (
            np.repeat(passage_ids, sizes) * len(self.licences)
            + self.posted_templates[posting_indices]
        )
        term_products = np.repeat(weights, sizes) * self.posted_weights[posting_indices]
        dot_products = np.bincount(
            flat_indices, term_products, len(first) * len(self.licences)
        )
        similarities = (dot_products.reshape(len(first), -1) / norms[:, None]).round(9)
        return np.stack([similarities.argmax(axis=1), similarities.max(axis=1), norms])

    def match(self, texts: pa.Array, threshold: float) -> tuple[pa.Array, pa.Array]:
        """Return each text's licence and cosine similarity, or nulls if no passage meets ``threshold``.

        Qualifying passages are ranked by similarity times vector norm, with ``ALL_RIGHTS_RESERVED`` last.
        """
        words = WordBatch.split(texts, PUNCTUATION_TRANSLATION)
        terms = _hash_terms(words)
        first, last = self._passages(texts, words, terms)
        chunks = iter_chunk_slices(
            (last - first + 1) * len(self.licences), _PRODUCTS_PER_STEP
        )
        nearest = [self._nearest(terms, first[chunk], last[chunk]) for chunk in chunks]
        template_ids, similarities, norms = np.hstack([np.zeros((3, 0)), *nearest])

        row = np.searchsorted(words.offsets, first, "right") - 1
        template_ids = template_ids.astype(int)
        ranked = np.lexsort(
            (
                template_ids,
                -similarities * norms,
                self._only_reserves[template_ids],
                row,
            )
        )
        ranked = ranked[similarities[ranked] >= threshold]
        best = ranked[mark_run_starts(row[ranked])]
        selected = np.full(len(texts), -1)
        selected[row[best]] = best
        selected = pa.array(selected, mask=selected < 0)
        return self.licences.take(pa.array(template_ids).take(selected)), pa.array(
            similarities
        ).take(selected)
