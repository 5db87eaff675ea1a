import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.gumbel_search import GumbelSearch
from forecourt.llm.piece_lattice import LatticeBuilder, PieceVocabulary
from forecourt.llm.queries import PIECE_MODEL, sampled_segmentations
from forecourt.llm.segmentations import decode_pieces, sample_segmentations
from forecourt.llm.tokenising import resolve_tokenizer_path
from forecourt.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    to_sorted_tuples,
    generate_text,
    read_docs,
    to_string_array,
)

TOKENIZER_PATH = resolve_tokenizer_path(PIECE_MODEL)
VOCABULARY = PieceVocabulary(TOKENIZER_PATH.read_bytes())
REFERENCE_TOKENIZER = VOCABULARY.processor


def all_segmentations(text, alpha):
    """Return the probability of every segmentation of ``text``, which must not require byte fallback."""

    def enumerate_segmentations(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if (
                piece_id := REFERENCE_TOKENIZER.piece_to_id(suffix[:end])
            ) != REFERENCE_TOKENIZER.unk_id():
                yield from (
                    (piece_id, *tail) for tail in enumerate_segmentations(suffix[end:])
                )

    weights = {
        ids: math.exp(alpha * VOCABULARY.weights[list(ids)].sum())
        for ids in enumerate_segmentations(REFERENCE_TOKENIZER.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw_samples(texts, count, alpha, seeds=None, builder=None):
    """Return each text's samples as (piece ids, log probability, log inclusion probability) tuples."""
    lattice = (builder or LatticeBuilder(VOCABULARY, alpha)).build(
        to_string_array(*texts)
    )
    search = GumbelSearch(
        lattice, np.arange(len(texts)) if seeds is None else np.array(seeds)
    )
    samples = [[] for _ in texts]
    for log_inclusion, paths in zip(search.run(count), search.paths):
        for row, ids in enumerate(
            np.split(lattice.piece[paths.edges], paths.offsets[1:-1])
        ):
            if paths.found[row]:
                samples[row].append(
                    (tuple(ids.tolist()), paths.log_prob[row], log_inclusion[row])
                )
    return samples


def test_oversampling_returns_each_segmentation_once():
    expected = all_segmentations("the cat", 0.3)
    (samples,) = draw_samples(["the cat"], len(expected) + 3, 0.3)
    assert len(samples) == len(expected) > 30
    assert {ids: math.exp(log_prob) for ids, log_prob, _ in samples} == pytest.approx(
        expected, rel=1e-4
    )
    assert all(log_inclusion == 0 for *_, log_inclusion in samples)


def test_samples_without_replacement_with_unbiased_inclusion_scores():
    probabilities = all_segmentations("to be", 0.1)
    trials = 40_000
    trial_samples = draw_samples(["to be"] * trials, 4, 0.1)
    pair_counts = Counter((first[0], second[0]) for first, second, *_ in trial_samples)
    for (first, second), count in pair_counts.most_common(25):
        expected = (
            trials
            * probabilities[first]
            * probabilities[second]
            / (1 - probabilities[first])
        )
        assert abs(count - expected) < 4.5 * math.sqrt(expected)
    estimates = Counter()
    for ids, log_prob, log_inclusion in (
        sample for samples in trial_samples for sample in samples
    ):
        estimates[ids] += math.exp(log_prob - log_inclusion) / trials
    assert estimates == pytest.approx(probabilities, abs=0.004)


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(exclude_characters="▁", exclude_categories=["Cs"])),
        min_size=1,
        max_size=4,
    )
)
def test_samples_are_distinct_and_decode_to_original_text(texts):
    for text, samples in zip(texts, draw_samples(texts, 3, 0.5)):
        assert len({ids for ids, *_ in samples}) == len(samples) >= 1
        assert all(
            REFERENCE_TOKENIZER.decode(list(ids)) == text for ids, *_ in samples if ids
        )


def test_samples_are_independent_of_cache_state_and_batch_contents():
    text = generate_text(1, 50)
    small_cache_builder = LatticeBuilder(VOCABULARY, 0.5, max_remembered_bytes=100)
    (unbatched,) = draw_samples([text], 3, 0.5, [7])
    draw_samples([generate_text(2, 80)], 3, 0.5, builder=small_cache_builder)
    _, _, batched, reseeded = draw_samples(
        [generate_text(3, 9), None, text, text],
        3,
        0.5,
        [1, 2, 7, 8],
        small_cache_builder,
    )
    assert unbatched == batched != reseeded


def test_unigram_segmentations_match_sentencepiece_nbest():
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    for index, piece in enumerate(["▁", "a", "é", "aé", "▁a", "éa", "▁aéa"]):
        model.pieces.add(piece=piece, score=-1.5 - index / 3)
    vocabulary = PieceVocabulary(model.SerializeToString())
    text = " aéa  a😀é"
    (samples,) = draw_samples([text], 100, 0.7, builder=LatticeBuilder(vocabulary, 0.7))
    nbest = vocabulary.processor.nbest_encode(text, nbest_size=100)
    scores = 0.7 * np.array([sum(vocabulary.processor.get_score(ids)) for ids in nbest])
    expected = dict(zip(map(tuple, nbest), scores - np.logaddexp.reduce(scores)))
    assert {ids: log_prob for ids, log_prob, _ in samples} == pytest.approx(
        expected, abs=1e-4
    )


def test_long_word_fallback_gives_same_samples_as_short_word_path(monkeypatch):
    text = f"so {generate_text(1, 150).replace(' ', 'é')} long"
    (fallback_samples,) = draw_samples([text], 3, 0.5)
    for module in ("piece_lattice", "gumbel_search"):
        monkeypatch.setattr(f"forecourt.llm.{module}.MAX_IN_STEP", 10_000)
    for actual, expected in zip(
        fallback_samples, *draw_samples([text], 3, 0.5), strict=True
    ):
        assert actual[0] == expected[0] and actual[1:] == pytest.approx(expected[1:])


@pytest.mark.together
def test_edge_case_docs_round_trip_regardless_of_partitioning(spark):
    docs_df = make_docs_df(
        spark, [*EDGE_CASE_DOCS, (1, "a literal ▁ reads as a space")], "seed", "sample"
    )
    sampled = decode_pieces(
        sample_segmentations(docs_df, TOKENIZER_PATH), TOKENIZER_PATH
    ).collect()
    assert to_sorted_tuples(row[:-1] for row in sampled) == to_sorted_tuples(
        sample_segmentations(docs_df.coalesce(1), TOKENIZER_PATH).collect()
    )
    assert {row.doc_id for row in sampled if not row.round_trip} == {1}
    expected = [
        (i, sample, text or "")
        for i, text in EDGE_CASE_DOCS
        for sample in ((1, 2) if text else (1,))
    ]
    assert to_sorted_tuples(
        (r.doc_id, r.sample, r.decoded) for r in sampled if r.doc_id != 1
    ) == to_sorted_tuples(expected)
    assert sample_segmentations(make_docs_df(spark, []), TOKENIZER_PATH).isEmpty()


@pytest.mark.together
def test_decoding_matches_sentencepiece_and_handles_invalid_ids(spark):
    valid_ids = [1, *REFERENCE_TOKENIZER.encode("  Two\nlines 😀"), 2]
    unknown_text = REFERENCE_TOKENIZER.decode([0])
    cases = [
        (valid_ids, REFERENCE_TOKENIZER.decode(valid_ids)),
        (None, ""),
        ([], ""),
        ([None, -1, 99_999], unknown_text * 3),
        ([3 + 0xFF], "�"),
    ]
    rows = decode_pieces(
        create_small_dataframe(spark, cases, "piece_ids array<int>, wanted string"),
        TOKENIZER_PATH,
    ).collect()
    assert [row.decoded for row in rows] == [row.wanted for row in rows]


@pytest.mark.together
def test_report_has_two_distinct_segmentations_per_document(spark, small):
    docs = dict(read_docs(small))
    rows = sampled_segmentations(spark, small).collect()
    assert len({(row.doc_id, tuple(row.piece_ids)) for row in rows}) == 2 * len(docs)
    assert all(
        row.round_trip and REFERENCE_TOKENIZER.decode(row.piece_ids) == docs[row.doc_id]
        for row in rows
    )
