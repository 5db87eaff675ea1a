"""A binary file format for token ids, bit-packed to the minimum width for the vocabulary.

The file contains blocks of packed ids, followed by an index of little-endian 64-bit integers.
Documents never span blocks. The index layout is:

==================  ==============  ===========================================
Section             Length          Description
==================  ==============  ===========================================
block offsets       blocks + 1      byte offset of each block
block starts        blocks + 1      token offset of each block
document starts     documents + 1   token offset of each document
document ids        documents       document id, or 0 if null
document flags      documents       1 if the document id is not null
trailer             4               bits per id, blocks, documents, ``MAGIC``
==================  ==============  ===========================================
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from forecourt.llm import bits
from forecourt.llm.arrays import lengths_to_offsets

MAGIC = int.from_bytes(b"TOKBITS1", "little")
_TRAILER_BYTES = 32


def bits_per_id(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


class TokenFileWriter:
    """Streams blocks to a token file, buffering only the index until ``close`` is called."""

    def __init__(self, out: pa.NativeFile, width: int) -> None:
        self.out, self.width = out, width
        self.n_docs = self.n_tokens = 0
        self._blocks: list[tuple[int, int]] = []
        self._documents: list[np.ndarray] = []

    def add_block(
        self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray
    ) -> None:
        """Append a block of documents, given their ``lengths`` and concatenated token ``ids``."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << self.width:
            raise ValueError(
                f"ids from {ids.min()} to {ids.max()} do not fit {self.width} bits"
            )
        self._blocks.append((self.out.write(bits.pack(ids, self.width)), len(ids)))
        self._documents.append(
            np.stack([lengths, doc_ids.fill_null(0), doc_ids.is_valid()])
        )
        self.n_docs += len(lengths)
        self.n_tokens += len(ids)

    def close(self) -> None:
        block_sizes, token_counts = np.array(self._blocks, np.int64).reshape(-1, 2).T
        lengths, doc_ids, flags = np.concatenate(
            [np.zeros((3, 0), np.int64), *self._documents], axis=1
        )
        trailer = [self.width, len(block_sizes), len(lengths), MAGIC]
        index = [
            lengths_to_offsets(block_sizes),
            lengths_to_offsets(token_counts),
            lengths_to_offsets(lengths),
            doc_ids,
            flags,
            trailer,
        ]
        self.out.write(np.concatenate(index).astype("<i8").tobytes())
        self.out.close()


class TokenFile:
    """Random-access reader for a token file. Only the index is loaded on open."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        trailer_offset = source.size() - _TRAILER_BYTES
        self.width, n_blocks, n_docs, magic = (
            self._integers(trailer_offset, 4).tolist()
            if trailer_offset >= 0
            else [0] * 4
        )
        if magic != MAGIC:
            raise ValueError("not a complete token file")
        section_offsets = lengths_to_offsets(
            np.array([n_blocks + 1, n_blocks + 1, n_docs + 1, n_docs, n_docs])
        )
        index = np.split(
            self._integers(
                trailer_offset - 8 * section_offsets[-1], section_offsets[-1]
            ),
            section_offsets[1:-1],
        )
        self.block_offsets, self.block_starts, self.doc_starts, doc_ids, flags = index
        self.doc_ids = pa.array(doc_ids, mask=flags == 0)

    def _integers(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self.source.read_at(8 * count, offset), "<i8")

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the required bytes."""
        chunks = [np.zeros(0, np.int64)]
        first_block = np.searchsorted(self.block_starts, start, "right") - 1
        for block in range(first_block, np.searchsorted(self.block_starts[:-1], end)):
            block_start, block_end = self.block_starts[block : block + 2]
            local_start = max(start, block_start) - block_start
            local_end = min(end, block_end) - block_start
            aligned_start = local_start // 8 * 8
            offset = self.block_offsets[block] + aligned_start * self.width // 8
            data = self.source.read_at(
                bits.packed_size(local_end - aligned_start, self.width), offset
            )
            indices = np.arange(local_start, local_end) - aligned_start
            chunks.append(
                bits.unpack(np.frombuffer(data, np.uint8), self.width, indices)
            )
        return np.concatenate(chunks).astype(np.int32)

    def document(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at ``doc_index``."""
        return self.ids(*self.doc_starts[doc_index : doc_index + 2])
