import math

import numpy as np
import pytest

from forecourt.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from forecourt.llm.top_k import MAX_SCORE, top_k_search
from forecourt.session import create_small_dataframe
from tests.llm.corpora import to_sorted_tuples, query_tables

pytestmark = pytest.mark.together


def make_vectors_df(spark, rows):
    schema = "vec_id long, embedding array<double>, score string, key string"
    return create_small_dataframe(
        spark, [(*row, "a", "b") for row in rows], schema
    ).repartition(3)


def reference_search(queries, corpus, k):
    def quantise_valid_vectors(rows):
        non_null_rows = [
            (i, x) for i, x in rows if i is not None and x is not None and None not in x
        ]
        return [
            (i, [math.floor(256 * c) for c in x])
            for i, x in non_null_rows
            if all(map(math.isfinite, x))
        ]

    corpus = quantise_valid_vectors(corpus)
    for query_id, query in quantise_valid_vectors(queries):
        exact_scores = [
            (sum(a * b for a, b in zip(query, x)), i)
            for i, x in corpus
            if i != query_id
        ]
        ranked = sorted(
            (-max(min(score, MAX_SCORE), -MAX_SCORE), i) for score, i in exact_scores
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        )


def assert_matches_reference(spark, queries, corpus, k):
    actual = top_k_search(
        make_vectors_df(spark, queries), make_vectors_df(spark, corpus), k
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_search(queries, corpus, k)
    )


@pytest.mark.parametrize("k", [1, 7, 1_000])
def test_breaks_ties_by_smaller_id_with_many_duplicate_vectors(spark, k):
    rng = np.random.default_rng(k)
    rows = [
        (n, [0.5, 0.5, -0.25] if n % 3 == 0 else (rng.integers(-3, 4, 3) / 4).tolist())
        for n in range(300)
    ]
    assert_matches_reference(spark, rows[::2], rows, k)


def test_invalid_and_edge_case_rows_match_reference(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    edge_case_rows = [
        (5, []),
        (6, [0.0, 0.0]),
        (7, [-0.001]),
        (8, [1.0, 2.0, 3.0]),
        (9, [1.0, 1.0]),
        (9, [1.0, 1.0]),
        (9, [-1.0, 0.3]),
    ]
    assert_matches_reference(
        spark, invalid_rows + edge_case_rows, invalid_rows + edge_case_rows, 4
    )


def test_scores_beyond_double_precision_stay_exact(spark):
    rows = [(n, [2e6 + n / 256, 3e6 - n / 256, n % 3]) for n in range(20)] + [
        (20, [1e15, 0.0]),
        (21, [-1e15, 0.0]),
        (22, [0.01, 0.0]),
    ]
    assert_matches_reference(spark, rows, rows, 22)


@pytest.mark.parametrize(
    "queries, corpus",
    [([], []), ([(1, [1.0])], []), ([], [(1, [1.0])]), ([(1, [1.0])], [(1, [1.0])])],
)
def test_returns_no_rows_without_queries_or_candidates(spark, queries, corpus):
    assert_matches_reference(spark, queries, corpus, 5)


def test_report_matches_reference_sql(spark, small):
    expected = query_tables(small, NEAREST_EMBEDDINGS_SQL, "embeddings")
    assert (
        to_sorted_tuples(nearest_embeddings(spark, small).collect())
        == to_sorted_tuples(expected)
        and expected
    )
