"""Convert raw documents to token IDs: filter by language, deduplicate, decontaminate, redact and tokenize.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, regardless of column names or null values.
Texts are never truncated, and every stage supports empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from forecourt.llm.decontamination import find_contamination
from forecourt.llm.languages import fit_language_identifier
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.queries import PIECE_MODEL
from forecourt.llm.secrets import redact_secrets, scan_secrets
from forecourt.llm.segmentations import sample_segmentations
from forecourt.llm.tokenising import resolve_tokenizer_path
from forecourt.session import build_session, resolve_output_folder
from forecourt.sources.tables import Tables


def _wrap_source_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all source columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang`` and drop rejected rows, including null or letterless texts."""
    return (
        fit_language_identifier(docs)
        .identify(_wrap_source_row(docs))
        .filter("NOT rejected")
        .select("row.*")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the lowest ID per near-duplicate group. Texts with no words are retained."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null texts are retained.
    """
    benchmark = Tables(spark, sf_dir).read("benchmark")
    return (
        find_contamination(_wrap_source_row(docs), benchmark)
        .filter("NOT contaminated")
        .select("row.*")
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for affected rows. Drop documents too compressed to scan."""
    redacted = redact_secrets(
        scan_secrets(_wrap_source_row(docs)).filter("scan_complete")
    )
    updated_row = col("row").withField("text", col("text"))
    updated_row = updated_row.withField("n_chars", length("text").cast("long"))
    row = when(size("secrets") > 0, updated_row).otherwise(col("row"))
    return redacted.select(row.alias("row")).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return distinct sampled segmentations of each text, in the ``sample_segmentations`` output schema."""
    return sample_segmentations(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``. Each writes Parquet under ``output`` for the next one to read."""
    output = resolve_output_folder(spark, output)
    docs = Tables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder with the tables documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder to keep each stage's result in"
    )
    options = parser.parse_args()
    run(build_session(), options.input, options.output)
