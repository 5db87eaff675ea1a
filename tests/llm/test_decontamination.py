import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.decontamination import BenchmarkWindowIndex, find_contamination
from forecourt.llm.queries import benchmark_overlap
from forecourt.llm.words import WordBatch
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    to_sorted_tuples,
    generate_text,
    read_docs,
    to_string_array,
    extract_words,
)
from tests.support import get_query_plan

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_search(docs, items, window_size):
    """Yield each document's ID, word count, matched word positions and matching benchmark item IDs."""
    window_index = {}
    for item_id, text in items:
        words = extract_words(text, WORD_PATTERN)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            window_index.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    sizes = set(map(len, window_index))
    for doc_id, text in docs:
        words, hit_positions, matched_ids = (
            extract_words(text, WORD_PATTERN),
            set(),
            set(),
        )
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := window_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), hit_positions, sorted(
            str(item) for item in matched_ids - {None}
        )


SENTENCES = st.lists(
    st.lists(
        st.sampled_from(["a", "B", "b,", "é", "longer-than-eight"]), max_size=30
    ).map(" ".join),
    max_size=6,
)


@settings(deadline=None, max_examples=200)
@given(SENTENCES, SENTENCES, st.integers(1, 6))
def test_index_search_matches_brute_force(docs, items, window_size):
    item_ids = pa.array(map(str, range(len(items))), pa.string())
    word_counts, spans, matched_ids = BenchmarkWindowIndex(
        item_ids, to_string_array(*items), window_size
    ).find(to_string_array(*docs))
    hits = [
        {pos for span in row for pos in range(span["start"], span["end"])}
        for row in spans.to_pylist()
    ]
    expected = list(reference_search(enumerate(docs), enumerate(items), window_size))
    assert (
        list(zip(range(len(docs)), word_counts, hits, matched_ids.to_pylist()))
        == expected
    )


def test_search_skips_fingerprinting_most_words_of_clean_text(monkeypatch):
    index = BenchmarkWindowIndex(
        to_string_array("1"),
        to_string_array(generate_text(1, 100, ["zu", "xe", "qi", "wo"])),
        10,
    )
    hashed_positions = []
    original_fingerprints = WordBatch.fingerprints
    monkeypatch.setattr(
        WordBatch,
        "fingerprints",
        lambda batch, positions: hashed_positions.extend(positions)
        or original_fingerprints(batch, positions),
    )
    index.find(to_string_array(generate_text(2, 20_000)))
    assert len(hashed_positions) < 0.3 * 20_000


@pytest.mark.together
@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_edge_case_rows_match_reference_with_and_without_sharding(spark, shard_bytes):
    item_text = generate_text(5, 30)
    items = [
        (1, item_text),
        (1, item_text),
        (10, item_text),
        (2, "Same ROW"),
        (None, "without an id"),
        (3, None),
        (4, "..."),
        (5, EDGE_CASE_DOCS[6][1][-200:]),
    ]
    docs = [
        *EDGE_CASE_DOCS,
        (1, f"before {item_text.upper().replace(' ', ', ')} after"),
        (2, " ".join(item_text.split()[:9])),
        (3, " ".join(item_text.split()[9:14])),
    ]
    benchmark_df = make_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")
    result_df = find_contamination(
        make_docs_df(spark, docs, "n_hit", "digest", "a.b"),
        benchmark_df,
        max_shard_bytes=shard_bytes,
    )
    rows = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "digest", "`a.b`"
    ).collect()
    expected = [
        (doc_id, num_words, len(hits), ids, bool(hits), "digest", "a.b")
        for doc_id, num_words, hits, ids in reference_search(docs, items, 10)
    ]
    assert to_sorted_tuples(rows) == to_sorted_tuples(expected)


@pytest.mark.together
def test_handles_empty_documents_or_benchmark(spark):
    docs_df = make_docs_df(spark, [(1, "some words")])
    empty_df = make_docs_df(spark, [])
    assert find_contamination(docs_df, empty_df, item_id="doc_id").select(
        "n_words", "n_hit"
    ).collect() == [(2, 0)]
    assert find_contamination(empty_df, docs_df, item_id="doc_id").isEmpty()


@pytest.mark.together
def test_report_matches_reference_without_shuffle(spark, medium):
    report_df = benchmark_overlap(spark, medium)
    expected = [
        (
            doc_id,
            num_words,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, num_words, hits, ids in reference_search(
            read_docs(medium), read_docs(medium, "benchmark"), 10
        )
    ]
    assert "Exchange" not in get_query_plan(report_df)
    assert to_sorted_tuples(report_df.collect()) == to_sorted_tuples(expected) and any(
        row[-1] for row in expected
    )
