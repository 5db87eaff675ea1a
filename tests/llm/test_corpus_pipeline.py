"""The documents and the password in this module are synthetic test data."""

import pytest

import corpus_pipeline
from forecourt.llm.queries import PIECE_MODEL
from forecourt.llm.segmentations import decode_pieces
from forecourt.llm.tokenising import resolve_tokenizer_path
from forecourt.session import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_DOCS, to_sorted_tuples, generate_text

pytestmark = pytest.mark.together

OTHER_LANGUAGE_SYLLABLES = "schü berg zwo pf ach".split()
EXTRA_COLUMNS = [
    "row",
    "score",
    "rejected",
    "kept",
    "contaminated",
    "secrets",
    "sample",
]
DOCS_SCHEMA = ", ".join(
    [
        "doc_id long, text string, lang string, source string, n_chars long",
        *[f"{name} string" for name in EXTRA_COLUMNS],
    ]
)
BENCHMARK_ITEM = generate_text(-1, 15)


def documents(spark, docs):
    rows = [
        (
            doc_id,
            text,
            "bb" if "berg" in (text or "") else "aa",
            None,
            text and len(text) or 0,
            *EXTRA_COLUMNS,
        )
        for doc_id, text in docs
    ]
    return create_small_dataframe(spark, rows, DOCS_SCHEMA)


def write_tables(spark, data_dir, docs):
    documents(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage_and_retains_clean_documents(
    spark, tmp_path, output
):
    clean_docs = {
        n: (
            generate_text(n + 10, 80, OTHER_LANGUAGE_SYLLABLES)
            if n % 2
            else generate_text(n + 10, 80)
        )
        for n in range(60)
    }
    dirty_docs = {
        100: "12345 !!!",
        101: None,
        102: clean_docs[0],
        103: f"{clean_docs[2]} ka",
        104: f"{generate_text(104, 40)} {BENCHMARK_ITEM}",
        105: f"{generate_text(105, 60)} password: hunter22",
    }
    data_dir = write_tables(
        spark, tmp_path, [*clean_docs.items(), *dirty_docs.items(), (4, clean_docs[4])]
    )
    result_df = corpus_pipeline.run(spark, data_dir, output)

    stage_outputs = [
        spark.read.parquet(f"{output}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [
        sorted({row.doc_id for row in rows} - set(clean_docs)) for rows in stage_outputs
    ] == [[102, 103, 104, 105], [104, 105], [105], [105]]
    expected = [*clean_docs.items(), (105, f"{generate_text(105, 60)} [REDACTED]")]
    assert to_sorted_tuples(stage_outputs[-1]) == to_sorted_tuples(
        documents(spark, expected).collect()
    )
    decoded = (
        decode_pieces(result_df, resolve_tokenizer_path(PIECE_MODEL))
        .select("doc_id", "decoded")
        .collect()
    )
    assert to_sorted_tuples(decoded) == to_sorted_tuples(expected * 2)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_keeps_or_drops_edge_case_rows_without_modifying_them(
    spark, tmp_path, stage
):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    result_df = stage(spark, docs_df, write_tables(spark, tmp_path, []))
    rows = result_df.collect()
    assert (
        result_df.dtypes == docs_df.dtypes
        and set(rows) <= set(docs_df.collect())
        and 906 in {row.doc_id for row in rows}
    )


def test_pipeline_handles_empty_input(spark, tmp_path, output):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, []), output
    ).isEmpty()
