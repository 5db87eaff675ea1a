"""Queries over a folder with the Parquet tables ``documents``, ``benchmark``, ``labels``, ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from forecourt.llm.decontamination import find_contamination
from forecourt.llm.languages import fit_language_identifier
from forecourt.llm.minhash import MinHash
from forecourt.llm.near_duplicates import find_near_duplicate_groups
from forecourt.llm.ngram_fitting import fit_language_model
from forecourt.llm.packed_tokens import checksum_packed_tokens, write_packed_tokens
from forecourt.llm.secrets import RULES, scan_secrets
from forecourt.llm.segmentations import sample_segmentations
from forecourt.llm.tokenising import resolve_tokenizer_path
from forecourt.llm.top_k import top_k_search
from forecourt.llm.toxicity import fit_toxicity_model
from forecourt.session import resolve_output_folder
from forecourt.sources.tables import Tables

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def _sha256_of_list(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)


def _is_held_out(num_buckets: int) -> Column:
    """Flag about 1 in ``num_buckets`` documents as held out from training, using a checksum of the id."""
    return (crc32(col("doc_id").cast("string")) % num_buckets).eqNullSafe(2)


def language_model_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each document's trigram and unigram log10 probabilities, training on 6/7 of the documents."""
    docs_df = Tables(spark, folder).read("documents")
    model = fit_language_model(
        docs_df.filter(~_is_held_out(7)), resolve_output_folder(spark, output)
    )
    return model.score(docs_df).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching items."""
    tables = Tables(spark, folder)
    return find_contamination(
        tables.read("documents"), tables.read("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256_of_list(col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents."""
    docs_df = Tables(spark, folder).read("documents")
    predictions_df = fit_language_identifier(docs_df.filter(~_is_held_out(4))).identify(
        docs_df
    )
    return predictions_df.select(
        "doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score", "rejected"
    )


def packed_token_index(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as packed token ids, then read back each one's location and checksum."""
    output = resolve_output_folder(spark, output)
    docs_df = Tables(spark, folder).read("documents")
    write_packed_tokens(
        docs_df, output, resolve_tokenizer_path(BYTE_BPE, tokenizers), END_ID
    )
    return checksum_packed_tokens(spark, output)


def sampled_segmentations(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Sample two distinct SentencePiece segmentations per document, with their inclusion probabilities."""
    docs_df = Tables(spark, folder).read("documents")
    return sample_segmentations(
        docs_df, resolve_tokenizer_path(PIECE_MODEL, tokenizers)
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's plaintext secrets by kind, and list the spans of plaintext and encoded secrets."""

    def format_spans(secrets: Column) -> Column:
        return transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )

    def count_by_kind(kind: str) -> Column:
        return (
            size(F.filter(plaintext_secrets, lambda secret: secret.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_secrets = F.filter("secrets", lambda secret: size(secret.layers) == 0)
    return scan_secrets(Tables(spark, folder).read("documents")).select(
        "doc_id",
        *map(count_by_kind, RULES),
        _sha256_of_list(format_spans(plaintext_secrets)).alias("base_sha256"),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
        "scan_complete",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, training on 75% of the labels."""
    tables = Tables(spark, folder)
    docs_df = tables.read("documents")
    scored_df = fit_toxicity_model(
        docs_df, tables.read("labels").filter(~_is_held_out(4))
    ).score(docs_df)
    return scored_df.select(
        "doc_id", _is_held_out(4).alias("held_out"), "score", "predicted"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicate_groups(
        Tables(spark, folder).read("documents"), MinHash(shingle_words=2)
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours by inner product for each embedding whose id is divisible by 50."""
    embeddings_df = Tables(spark, folder).read("embeddings")
    return top_k_search(embeddings_df.filter(col("vec_id") % 50 == 0), embeddings_df, 5)


# DuckDB SQL equivalent of ``nearest_embeddings``.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""
