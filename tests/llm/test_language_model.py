import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import elias_fano
from forecourt.llm.language_model import LanguageModel
from forecourt.llm.ngram_batches import pack_rows, unpack_rows
from forecourt.llm.ngram_fitting import DISCOUNT, fit_language_model
from forecourt.llm.ngram_trie import dequantise, quantise
from forecourt.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    is_held_out,
    generate_text,
    read_docs,
    extract_words,
)

BEGIN, END = " begin", " end"


class ReferenceModel:
    """Dictionary-based n-gram model using interpolated absolute discounting, with exact or quantised factors."""

    def __init__(self, docs, order, rounded=True):
        self.order = order
        self.counts = Counter()
        self.followers = Counter()
        self.store = (
            (lambda x: 10 ** (round(20 * math.log10(x)) / 20) if x else 0)
            if rounded
            else float
        )
        for _, text in docs:
            tokens = (BEGIN, *extract_words(text), END)
            for size in range(1, order + 1):
                self.counts.update(
                    tokens[i : i + size] for i in range(len(tokens) - size + 1)
                )
        self.followers.update(ngram[:-1] for ngram in self.counts)
        unigram_counts = [
            count
            for ngram, count in self.counts.items()
            if len(ngram) == 1 and ngram != (BEGIN,)
        ]
        self.n_tokens = sum(unigram_counts)
        self.slots = sum(unigram_counts) + len(unigram_counts) + 1

    def chance(self, context, token):
        if not context:
            return (self.counts[token,] + 1) / self.slots
        backoff_prob = self.chance(context[1:], token)
        context_count = self.counts[context]
        if not context_count:
            return backoff_prob
        discounted_prob = (
            max(self.counts[*context, token] - DISCOUNT, 0) / context_count
        )
        return (
            self.store(discounted_prob)
            + self.store(DISCOUNT * self.followers[context] / context_count)
            * backoff_prob
        )

    def score(self, doc_id, text):
        tokens = (BEGIN, *extract_words(text), END)
        positions = range(1, len(tokens))
        return (
            doc_id,
            len(positions),
            sum(self.counts[tokens[i],] > 0 for i in positions),
            sum(math.log10(self.chance((), tokens[i])) for i in positions),
            sum(
                math.log10(
                    self.chance(tokens[max(i - self.order + 1, 0) : i], tokens[i])
                )
                for i in positions
            ),
        )


def assert_scores(rows, reference, docs):
    def sort_key(row):
        return repr(row[0]), row[1], round(row[3], 3)

    for actual, expected in zip(
        sorted(rows, key=sort_key),
        sorted((reference.score(*doc) for doc in docs), key=sort_key),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=1e-9)


@settings(deadline=None)
@given(
    st.lists(st.one_of(st.integers(0, 300), st.integers(0, (1 << 63) - 1))),
    st.lists(st.integers(0, 400)),
)
def test_elias_fano_round_trip_and_successor_lookup(values, extra_targets):
    values = np.array(sorted(values), np.int64)
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    targets = np.array([*values, *extra_targets, (1 << 63) - 1])
    positions, is_exact_match = encoded.successor(targets)
    assert encoded.decode().tolist() == values.tolist()
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.random.default_rng(1).integers(0, 512, 10_000).cumsum()
    assert 8 * len(elias_fano.encode(values)) / len(values) < 8 + 2.1


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(-(1 << 63), (1 << 63) - 1)), min_size=1
    )
)
def test_pack_rows_round_trip(columns):
    rows = np.array(columns, np.int64).T
    assert np.array_equal(unpack_rows(pack_rows(rows)), rows)


def test_quantisation_error_is_under_six_percent():
    probabilities = np.geomspace(1e-12, 1, 10_000)
    assert dequantise(quantise(probabilities)) == pytest.approx(probabilities, rel=0.06)


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceModel([(1, "a b a c"), (2, "b a b")], 3, rounded=False)
    for context in [(BEGIN,), ("a", "b"), ("c", "a"), ("x", "y")]:
        assert sum(
            reference.chance(context, token)
            for token in ("a", "b", "c", END, "unknown")
        ) == pytest.approx(1)


@pytest.mark.together
@pytest.mark.parametrize(
    "order, sizes",
    [
        (3, {}),
        (2, {"grams_per_slice": 900}),
        (3, {"grams_per_slice": 300, "max_ranked_words": 20}),
        (5, {"grams_per_slice": 2_000, "block_bytes": 900}),
    ],
)
def test_scores_match_reference_regardless_of_trie_slicing(spark, output, order, sizes):
    # Skew the data: one word pair prefixes a third of all n-grams, so its context spans many slices.
    skewed_docs = [
        (100 + n, " ".join(f"of the {word}" for word in generate_text(n, 300).split()))
        for n in range(6)
    ]
    train_docs = (
        [(n, generate_text(n, 40 * n)) for n in range(12)]
        + skewed_docs
        + EDGE_CASE_DOCS[:6]
        + EDGE_CASE_DOCS[7:]
    )
    docs = (
        train_docs
        + EDGE_CASE_DOCS
        + [(200, "of the never seen of the of of the " + generate_text(77, 200))]
    )
    fit_language_model(
        make_docs_df(spark, train_docs, "slice", "n"), output, order, **sizes
    )
    scored_df = LanguageModel(spark, output).score(
        make_docs_df(spark, docs, "score", "block"), block_bytes=3_000
    )
    assert_scores(scored_df.collect(), ReferenceModel(train_docs, order), docs)
    assert (
        len(LanguageModel(spark, output).slice_files)
        >= 8_000 // sizes.get("grams_per_slice", 8_000) * 0.7
    )


@pytest.mark.together
def test_model_fitted_on_empty_input_returns_zero_scores(spark, output):
    model = fit_language_model(make_docs_df(spark, []), output)
    assert model.score(make_docs_df(spark, [(1, "two words")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(make_docs_df(spark, [])).isEmpty()


@pytest.mark.together
def test_report_fits_on_training_split_and_beats_unigram_baseline(spark, small):
    docs = read_docs(small)
    rows = language_model_scores(spark, small).collect()
    reference = ReferenceModel([doc for doc in docs if not is_held_out(doc[0], 7)], 3)
    assert_scores(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in rows],
        reference,
        docs,
    )
    assert all(
        (row.held_out, row.train_tokens)
        == (is_held_out(row.doc_id, 7), reference.n_tokens)
        for row in rows
    )
    assert all(row.score > row.base_score for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
