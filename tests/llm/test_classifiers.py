"""The languages and insults in this module are synthetic test data."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from forecourt.llm.languages import fit_language_identifier
from forecourt.llm.queries import document_languages, toxicity_scores
from forecourt.llm.subword_model import SubwordPredictor, SubwordModel, TrainingConfig
from forecourt.llm.subwords import SubwordHasher
from forecourt.llm.toxicity import fit_toxicity_model
from forecourt.llm.training import fit_on_sample
from forecourt.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    to_sorted_tuples,
    is_held_out,
    generate_text,
    to_string_array,
)
from tests.support import ranking_area

SYLLABLES = {
    "aa": "ka lo mi ne tu en".split(),
    "bb": "schü berg zwo pf ach en".split(),
    "cc": "é eau oi qu ier en".split(),
}
INSULTS = ["blockskull", "dunderpate", "grubnose"]


def test_subwords_include_word_and_ngrams_ignoring_case_and_punctuation():
    hasher = SubwordHasher(3, 4, 24, digits=False)
    rows, buckets, weights = hasher.bags(to_string_array("éab", "«ÉAB», 12 éab…", None))
    assert rows.tolist() == [0] * 6 + [1] * 6
    assert buckets[:6].tolist() == buckets[6:].tolist() and weights == pytest.approx(
        1 / 6
    )


def test_predictor_logits_match_projection_of_mean_embedding():
    for num_classes in (2, 20):
        examples = to_string_array(
            *[
                generate_text(n, 30, SYLLABLES["bb" if n % 2 else "aa"])
                for n in range(40)
            ]
        )
        model = SubwordModel.train(
            examples,
            np.arange(40) % num_classes,
            num_classes,
            TrainingConfig(SubwordHasher(2, 4, 16, True), 3.0),
        )
        embedding_table = np.zeros((1 << 16, model.embeddings.shape[1]))
        embedding_table[model.buckets] = model.embeddings
        _, buckets, weights = model.subwords.bags(examples[3:4])
        assert SubwordPredictor(model).read(examples).logits[3] == pytest.approx(
            weights @ embedding_table[buckets] @ model.output + model.bias, abs=1e-3
        )


@pytest.mark.together
def test_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    rows = (
        [("common", generate_text(n, 100)) for n in range(900)]
        + [("common", "copied")] * 900
        + [("rare", "one"), (None, "x"), ("rare", None)]
    )
    examples_df = create_small_dataframe(spark, rows, "label string, text string")
    first, second = (
        fit_on_sample(
            examples_df.repartition(n),
            100_000,
            lambda texts, labels, _: list(zip(texts.to_pylist(), labels)),
        )
        for n in (1, 5)
    )
    assert first == second and (b"one", 1) in first and len(set(first)) == len(first)
    assert 10_000 < sum(len(text) for text, _ in first) < 100_000


@pytest.mark.together
def test_identifies_languages_and_rejects_low_confidence_texts(spark):
    rows = [
        (generate_text(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(80)
    ] + [(None, "dd"), ("ka lo", None)]
    identifier = fit_language_identifier(
        create_small_dataframe(spark, rows, "text string, lang string")
    )
    docs = [
        *EDGE_CASE_DOCS,
        *[
            (n, generate_text(500, 12, syllables).upper())
            for n, syllables in enumerate(SYLLABLES.values())
        ],
        (3, "en"),
        (4, "Совсем другой язык и алфавит"),
    ]
    rows = identifier.identify(make_docs_df(spark, docs, "score", "lang")).collect()
    predictions = {row.doc_id: (row.lang_pred, row.rejected) for row in rows}
    assert [predictions[n] for n in (0, 1, 2, 906)] == [
        ("aa", False),
        ("bb", False),
        ("cc", False),
        ("aa", False),
    ]
    assert all(predictions[n] == ("und", True) for n in (900, 901, 902, 903))
    assert all(
        predictions[n][0] in SYLLABLES and predictions[n][1] for n in (3, 4, 905)
    )
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(docs) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert identifier.identify(make_docs_df(spark, [])).isEmpty()


@pytest.mark.together
def test_language_identifier_tolerates_mixed_language_and_mislabelled_training_data(
    spark,
):
    def make_mixed_text(n, main_lang):
        return f"{generate_text(n, 60, SYLLABLES[main_lang])} {generate_text(1, n % 4 * 15, SYLLABLES['cc'])}"

    rows = [
        (make_mixed_text(n, lang), lang if n % 20 else "bb")
        for lang in SYLLABLES
        for n in range(200)
    ]
    identifier = fit_language_identifier(
        create_small_dataframe(spark, rows, "text string, lang string")
    )
    clean_rows = [
        (generate_text(900 + n, 20 + 40 * n, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(9)
    ]
    predictions = identifier.identify(
        create_small_dataframe(spark, clean_rows, "text string, lang string")
    ).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in predictions)


@pytest.mark.together
@pytest.mark.parametrize(
    "training, wanted",
    [([], ("und", 0.0, True)), ([(1, "only one")], ("lang", 1.0, False))],
)
def test_language_identifier_fits_empty_or_single_language_data(
    spark, training, wanted
):
    predictions_df = fit_language_identifier(
        make_docs_df(spark, training, "lang")
    ).identify(make_docs_df(spark, [(1, "one")]))
    assert predictions_df.select("lang_pred", "score", "rejected").collect() == [wanted]


@pytest.mark.together
def test_identifies_language_of_held_out_documents(spark, medium):
    labels = (
        pq.read_table(f"{medium}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .lang
    )
    rows = document_languages(spark, medium).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(
        row.held_out == is_held_out(row.doc_id, 4) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id] and not row.rejected
                for row in held_out
            ]
        )
        > 0.99
    )
    assert np.mean([row.score for row in held_out]) > 0.95


@pytest.mark.together
def test_toxicity_model_detects_unseen_misspellings(spark):
    rng = random.Random(1)
    train_docs = [
        (
            n,
            f"{generate_text(n, 40)} {rng.choice(INSULTS) if n % 5 == 0 else ''} {generate_text(-n, 20)}",
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (900, 1),
        (5_000, 0),
    ]
    model = fit_toxicity_model(
        make_docs_df(spark, train_docs + EDGE_CASE_DOCS, "label"),
        create_small_dataframe(spark, labels, "doc_id long, toxic int"),
    )
    misspelt_docs = [
        (n, f"{generate_text(700 + n, 30)} {word}")
        for n, word in enumerate(["BLOKSKULL", "dund3rpate", "grubnoses"])
    ]
    rows = model.score(
        make_docs_df(
            spark,
            [*EDGE_CASE_DOCS, *misspelt_docs, (3, generate_text(800, 30))],
            "predicted",
        )
    ).collect()
    assert {row.doc_id for row in rows if row.predicted} == {0, 1, 2}
    assert len(rows) == len(EDGE_CASE_DOCS) + 4 and all(
        0 <= row.score <= 1 for row in rows
    )


@pytest.mark.together
@pytest.mark.parametrize(
    "training, label, wanted",
    [([], 1, 0), (EDGE_CASE_DOCS, 0, 0), (EDGE_CASE_DOCS, 1, 1)],
)
def test_toxicity_model_fits_empty_or_single_class_data(spark, training, label, wanted):
    docs_df = make_docs_df(spark, training)
    model = fit_toxicity_model(docs_df, docs_df.withColumn("toxic", lit(label)))
    assert (
        model.score(make_docs_df(spark, [(1, "any words")])).first().predicted == wanted
    )
    assert model.score(make_docs_df(spark, [])).isEmpty()


@pytest.mark.together
def test_held_out_toxicity_has_high_recall_and_low_false_positive_rate(spark, large):
    labels = (
        pq.read_table(f"{large}/labels.parquet").to_pandas().set_index("doc_id").toxic
    )
    scores = toxicity_scores(spark, large).toPandas().set_index("doc_id")
    held_out = scores[scores.held_out].join(labels, how="inner")
    assert (scores.predicted == (scores.score >= 0.3)).all()
    assert ranking_area(held_out.score, held_out.toxic) > 0.95
    assert (
        held_out[held_out.toxic == 1].predicted.mean() > 0.85
        and held_out[held_out.toxic == 0].predicted.mean() < 0.01
    )
