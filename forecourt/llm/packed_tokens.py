"""Store a corpus as a single token id sequence in bit-packed files, written and read in parallel."""

from __future__ import annotations

import itertools
import uuid
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, xxhash64
from tokenizers import Tokenizer

from forecourt.llm.arrays import to_list_array, iter_chunk_slices
from forecourt.llm.frames import (
    select_id_and_text,
    iter_array_chunks,
    map_batches,
    rows_of,
)
from forecourt.llm.token_files import TokenFile, TokenFileWriter, bits_per_id
from forecourt.llm.tokenising import TextEncoder, worker_encoder
from forecourt.session import (
    shuffle_partitions,
    with_shuffle_cleanup,
    create_small_dataframe,
)
from forecourt.sources.folders import ArrowFolder

IDS_PER_BLOCK = 1 << 16
IDS_PER_FILE = 1 << 28
_ENCODED_BYTES = 2 << 20
_IDS_PER_READ = 1 << 19

_FILE_COLUMNS = "file string, n_docs long, n_tokens long"
_MANIFEST_COLUMNS = f"{_FILE_COLUMNS}, start long"


def _blocks(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, eos_id: int
) -> Iterator[tuple]:
    for batch in batches:
        for chunk in iter_array_chunks(batch["text"], _ENCODED_BYTES):
            offsets, token_ids = encoder.encode(batch["text"][chunk])
            token_ids = np.insert(token_ids, offsets[1:], eos_id)
            offsets += np.arange(len(offsets))
            doc_ids = batch["doc_id"][chunk]
            lengths = np.diff(offsets)
            for doc_slice in iter_chunk_slices(lengths, IDS_PER_BLOCK):
                yield doc_ids[doc_slice], lengths[doc_slice], token_ids[
                    offsets[doc_slice.start] : offsets[doc_slice.stop]
                ]


def write_packed_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    eos_id: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    ids_per_file: int = IDS_PER_FILE,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and write the token ids to ``folder`` by ascending ``doc_id``.

    Texts are range-partitioned by document id in a single shuffle, and each task writes files of about
    ``ids_per_file`` token ids in the ``token_files`` format. The ``manifest`` Parquet table, which is
    also returned, lists each ``file`` with its ``n_docs``, ``n_tokens`` and ``start`` offset in the
    sequence. It is written last and only lists files from successful tasks, so retries create no
    duplicates. The folder must not already contain a manifest.

    A null or empty text produces only ``eos_id``. Rows with a null id sort first, and rows with the
    same id are all kept, ordered by text hash. Empty input gives an empty manifest. Long texts are
    never truncated or split across files, and other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    bit_width = bits_per_id(
        max(eos_id, *Tokenizer.from_str(tokenizer_json.value).get_vocab().values()) + 1
    )
    arrow_folder = ArrowFolder.at(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        blocks = _blocks(batches, worker_encoder(tokenizer_json.value), eos_id)
        for first_block in blocks:
            file_name = f"tokens-{uuid.uuid4().hex}.bin"
            writer = TokenFileWriter(arrow_folder.create(file_name), bit_width)
            for block in itertools.chain([first_block], blocks):
                writer.add_block(*block)
                if writer.n_tokens >= ids_per_file:
                    break
            writer.close()
            yield [file_name], [writer.n_docs], [writer.n_tokens]

    sorted_docs = (
        select_id_and_text(docs, doc_id, text)
        .repartitionByRange(shuffle_partitions(spark), "doc_id", xxhash64("text"))
        .sortWithinPartitions("doc_id", xxhash64("text"))
    )
    written_files = map_batches(sorted_docs, write_partition, _FILE_COLUMNS).select(
        monotonically_increasing_id(), "*"
    )
    entries = [row[1:] for row in sorted(with_shuffle_cleanup(written_files).collect())]
    offsets = itertools.accumulate((n_tokens for _, _, n_tokens in entries), initial=0)
    manifest = create_small_dataframe(
        spark,
        [(*row, start) for row, start in zip(entries, offsets)],
        _MANIFEST_COLUMNS,
    )
    manifest.write.parquet(f"{folder}/manifest")
    return manifest


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_COLUMNS).parquet(f"{folder}/manifest")


def _read_documents(
    spark: SparkSession, folder: str, transform: Callable[..., tuple], schema: str
) -> DataFrame:
    """Return ``doc_id``, ``start`` and the ``schema`` columns computed by ``transform(offsets, token_ids)``."""
    arrow_folder = ArrowFolder.at(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for entry in rows_of(batches):
            with arrow_folder.open(entry["file"]) as source:
                token_file = TokenFile(source)
                for doc_slice in iter_chunk_slices(
                    np.diff(token_file.doc_starts), _IDS_PER_READ
                ):
                    offsets = token_file.doc_starts[
                        doc_slice.start : doc_slice.stop + 1
                    ]
                    output_columns = transform(
                        offsets - offsets[0], token_file.ids(offsets[0], offsets[-1])
                    )
                    yield token_file.doc_ids[doc_slice], entry["start"] + offsets[
                        :-1
                    ], *output_columns

    manifest = _read_manifest(spark, folder).repartition(shuffle_partitions(spark))
    return map_batches(manifest, read_partition, f"doc_id long, start long, {schema}")


def read_packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the full sequence, and ``token_ids``."""
    return _read_documents(
        spark,
        folder,
        lambda offsets, ids: (to_list_array(offsets, ids),),
        "token_ids array<int>",
    )


def checksum_packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack every document and return its ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum is computed over the token ids as little-endian unsigned 32-bit integers, so it can be
    compared with a copy of the corpus in any other format.
    """

    def compute_checksums(offsets: np.ndarray, token_ids: np.ndarray) -> tuple:
        return np.diff(offsets), [
            zlib.crc32(doc) for doc in np.split(token_ids.astype("<u4"), offsets[1:-1])
        ]

    return _read_documents(
        spark, folder, compute_checksums, "n_tokens long, ids_crc32 long"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> np.ndarray:
    """Read the token ids at offsets ``[start, end)`` of the full sequence, such as one training window."""
    overlapping_files = _read_manifest(spark, folder).filter(
        f"start < {end:d} AND start + n_tokens > {start:d}"
    )
    chunks = [np.zeros(0, np.int32)]
    for entry in sorted(overlapping_files.collect(), key=lambda entry: entry.start):
        with ArrowFolder.at(spark, folder).open(entry.file) as source:
            chunks.append(
                TokenFile(source).ids(max(start - entry.start, 0), end - entry.start)
            )
    return np.concatenate(chunks)
