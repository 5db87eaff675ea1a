"""Sample distinct SentencePiece segmentations of texts, and decode them back to text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from forecourt.llm.arrays import to_list_array, from_list_array
from forecourt.llm.frames import (
    append_columns,
    column,
    select_id_and_text,
    iter_array_chunks,
    map_batches,
)
from forecourt.llm.gumbel_search import GumbelSearch
from forecourt.llm.piece_lattice import LatticeBuilder, PieceVocabulary

NUM_SAMPLES = 2
ALPHA = 0.5

_CHUNK_BYTES = 1 << 18
_COLUMNS = "doc_id long, sample int, piece_ids array<int>, log_prob double, log_inclusion double, round_trip boolean"


@lru_cache(maxsize=1)
def _load_vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


def sample_segmentations(
    docs_df: DataFrame,
    model_path: str | Path,
    num_samples: int = NUM_SAMPLES,
    alpha: float = ALPHA,
    seed: int = 1,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample ``num_samples`` segmentations of each full text without replacement. Requires no shuffle.

    A segmentation's probability is proportional to the product of its piece weights to the power
    ``alpha``; lower values give more diverse samples. Returns one row per sample, with these columns:

    - ``doc_id``, and ``sample``, the 1-based index in sampling order;
    - ``piece_ids`` and their ``log_prob``;
    - ``log_inclusion``: the log inclusion probability. Weighting samples by
      ``exp(log_prob - log_inclusion)`` gives unbiased estimates of sums over all segmentations;
    - ``round_trip``: whether the ids decode to the original text. True unless the model's
      normalisation changes the text, or the model has no byte fallback for an unknown character.

    Sampling depends only on ``seed``, the id and the text, so retries and duplicate rows give identical
    results; a null id is a valid key. If a text has fewer segmentations than requested, all are
    returned, and a null or empty text has one empty segmentation. Empty input gives empty output,
    and other columns are ignored.
    """
    if num_samples < 1 or alpha < 0:
        raise ValueError(
            f"need at least one sample and an alpha of 0 or more, not {num_samples} and {alpha}"
        )
    model_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        vocabulary = _load_vocabulary(model_broadcast.value)
        builder = LatticeBuilder(vocabulary, alpha)
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_array_chunks(batch["text"], _CHUNK_BYTES)
        ):
            search = GumbelSearch(builder.build(rows["text"]), rows["seed"].to_numpy())
            originals = rows["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
            for sample_id, (log_inclusion, paths) in enumerate(
                zip(search.run(num_samples), search.paths), 1
            ):
                ids = search.lattice.piece[paths.edges]
                round_trip = [
                    a.encode() == b
                    for a, b in zip(vocabulary.decode(paths.offsets, ids), originals)
                ]
                sample_ids = np.full(len(rows), sample_id)
                id_lists = to_list_array(paths.offsets, ids)
                columns = [
                    sample_ids,
                    id_lists,
                    paths.log_prob,
                    log_inclusion,
                    round_trip,
                ]
                yield [
                    pa.array(values).filter(paths.found)
                    for values in (rows["doc_id"], *columns)
                ]

    seeded_df = select_id_and_text(docs_df, doc_id, text).withColumn(
        "seed", xxhash64(lit(seed), "doc_id")
    )
    return map_batches(seeded_df, sample_partition, _COLUMNS)


def decode_pieces(
    df: DataFrame, model_path: str | Path, piece_ids: str = "piece_ids"
) -> DataFrame:
    """Decode each list of piece ids and append the text as a ``decoded`` column.

    A null or empty list gives an empty string. Control pieces are skipped, null or out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes become replacement characters.
    """
    model_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def decode_batch(id_lists: pa.Array) -> tuple:
        return (
            _load_vocabulary(model_broadcast.value).decode(*from_list_array(id_lists)),
        )

    return append_columns(
        df, [column(piece_ids)], lambda: decode_batch, "decoded string"
    )
