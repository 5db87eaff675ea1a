import itertools
import random

import numpy as np
import pytest

from forecourt.llm.components import connected_components
from forecourt.llm.minhash import MinHash
from forecourt.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from forecourt.llm.queries import near_duplicate_components
from forecourt.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    to_sorted_tuples,
    generate_text,
    read_docs,
    to_string_array,
    extract_words,
)


def reference_connected_components(edges):
    parents = {}

    def find_root(node):
        while parents.get(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return find_root


def reference_duplicate_groups(docs, shingle_size):
    def extract_shingles(text):
        words = extract_words(text)
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingled_docs = [(doc_id, extract_shingles(text)) for doc_id, text in docs]
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in shingled_docs
        if doc_id is not None and shingles
    ]
    candidate_pairs = (
        (x, y)
        for x, y in itertools.combinations(valid_docs, 2)
        if 0.5 < len(x[1]) / len(y[1]) < 2
    )
    find_root = reference_connected_components(
        (i, j) for (i, a), (j, b) in candidate_pairs if 5 * len(a & b) >= 4 * len(a | b)
    )
    return [
        (doc_id, len(shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingles in shingled_docs
    ]


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def make_adversarial_corpus():
    """Build a corpus of hard cases for near-duplicate detection.

    It contains copies near the similarity threshold, near-duplicate pairs dissimilar to any pivot,
    a chain of cumulative edits, and documents that share a common passage.
    """
    base_text = generate_text(1, 120)
    shared_passage = generate_text(2, 80)
    rng = random.Random(1)
    texts = [
        apply_random_edits(base_text, n, rng.randint(1, 9)) for n in range(150)
    ] + [base_text] * 30
    texts += [
        apply_random_edits(apply_random_edits(base_text, 200 + n // 2, 8), 300 + n, 1)
        for n in range(40)
    ]
    texts += itertools.accumulate(
        range(30),
        lambda text, n: apply_random_edits(text, 400 + n, 4),
        initial=generate_text(3, 100),
    )
    texts += [
        f"{shared_passage} {generate_text(500 + n, rng.randint(4, 60))}"
        for n in range(120)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    pairs = [
        [" ".join(f"w{n}x{i}" for i in span) for span in (range(90), range(10, 100))]
        for n in range(200)
    ]
    signatures = minhash.minima(
        *minhash.shingles(to_string_array(*itertools.chain(*pairs)))
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / signatures.shape[1]), rel=0.2
    )


@pytest.mark.together
@pytest.mark.parametrize("size, block_size", [(2, 1 << 18), (2, 2_000), (5, 5_000)])
def test_groups_match_all_pairs_reference(spark, size, block_size):
    docs = (
        make_adversarial_corpus()
        + EDGE_CASE_DOCS
        + [
            (950, "THE same\trow twice"),
            (951, "two different texts"),
            (952, None),
            (953, "x" * 5_000),
        ]
    )
    groups_df = find_near_duplicate_groups(
        make_docs_df(spark, docs, "digest", "kept"),
        MinHash(size),
        block_size=block_size,
    )
    assert to_sorted_tuples(groups_df.collect()) == to_sorted_tuples(
        reference_duplicate_groups(docs, size)
    )


@pytest.mark.together
def test_groups_pairs_at_threshold_but_not_below(spark):
    docs = [
        (1, "a b c d e"),
        (2, "a b c d e f"),
        (3, " ".join(map(str, range(80)))),
        (4, " ".join(map(str, range(100)))),
    ]
    groups = find_near_duplicate_groups(make_docs_df(spark, docs), MinHash(2)).collect()
    assert {row.doc_id: row.component_id for row in groups} == {1: 1, 2: 1, 3: 3, 4: 4}


@pytest.mark.together
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = [
        *EDGE_CASE_DOCS,
        (3, generate_text(1, 200)),
        (2, generate_text(1, 201)),
        (3, generate_text(1, 200)),
    ]
    actual = drop_near_duplicates(make_docs_df(spark, docs, "id", "kept")).collect()
    expected = set(docs) - {(3, generate_text(1, 200)), (908, "one id with")}
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*doc, "id", "kept") for doc in expected
    )


@pytest.mark.together
def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).isEmpty()


@pytest.mark.together
def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(1_000), 60)
    edges = [
        *itertools.pairwise(chain),
        *[(5_000, n) for n in range(2_000, 2_500)],
        (-1, -2),
        (-2, -1),
        (7_000, 7_000),
    ]
    actual = connected_components(
        create_small_dataframe(spark, [*edges, (None, 8_000)], "a long, b long")
    ).collect()
    find_root = reference_connected_components(edges)
    assert sorted(actual) == sorted(
        (node, find_root(node))
        for node in set(itertools.chain(*edges))
        if find_root(node) != node
    )


@pytest.mark.together
def test_report_matches_all_pairs_reference(spark, small):
    expected = reference_duplicate_groups(read_docs(small), 2)
    assert to_sorted_tuples(
        near_duplicate_components(spark, small).collect()
    ) == to_sorted_tuples(expected)
