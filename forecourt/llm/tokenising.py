"""Text encoding with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from forecourt.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_bytes,
    from_list_array,
    lengths_to_offsets,
)
from forecourt.llm.frames import iter_array_chunks
from forecourt.llm.words import WordCache

MAX_REMEMBERED_BYTES = 24 << 20
_LIBRARY_CHUNK_BYTES = 1 << 13

# Covers the leading UTF-8 byte of every whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of vocabulary file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether a word's token ids are always independent of the surrounding words."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(model.token_to_id, pre_tokenizer.alphabet())
        and all(
            re.fullmatch(r"[\w<|/>]+", token.content, re.ASCII)
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


class TextEncoder:
    """Caching encoder that matches the library's ids for full texts, without adding special tokens.

    A byte-level tokenizer always starts a new token at the last space or line feed before a word,
    and at a comma or full stop after a letter. Texts are split at these boundaries, and only cache
    misses are sent to the library. Other tokenizers receive unsplit texts.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _encodes_words_independently(self.tokenizer)
        # Like trailing whitespace, whitespace before an added token must not be split.
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self._starts_word = ~_MAY_BE_SPACE
        self._starts_word[[token.content.encode()[0] for token in added_tokens]] = False
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self.seen = WordCache()
        self.word_ids = pa.array([], pa.list_(pa.int32()))

    def _by_library(self, words: pa.Array) -> pa.ListArray:
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        if not self.by_word:
            encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return pa.array([encoding.ids for encoding in encoded], self.word_ids.type)
        # Encoding one sequence is much cheaper than one per word. Token lengths give the word boundaries.
        (encoded,) = self.tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, np.int32)
        return to_list_array(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), from_bytes(words)[0]
            ),
            ids,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the flattened token ids. Null texts produce no tokens."""
        if self.seen.words.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        text_offsets, data = from_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.by_word:
            space_offsets = np.flatnonzero(
                (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
            )
            space_offsets = space_offsets[
                self._starts_word[data[space_offsets + 1]]
                & ~is_boundary[space_offsets + 1]
            ]
            is_boundary[space_offsets] = True
            is_boundary[space_offsets[data[space_offsets] == ord("\n")] + 1] = True
            before_punctuation = np.flatnonzero(
                (data[1:] == ord(",")) | (data[1:] == ord("."))
            )
            is_boundary[
                before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1
            ] = True
        word_offsets = np.flatnonzero(is_boundary)
        word_indices, new_words = self.seen.number(to_binary_array(word_offsets, data))
        encoded_chunks = [
            self._by_library(new_words[chunk])
            for chunk in iter_array_chunks(new_words, _LIBRARY_CHUNK_BYTES)
        ]
        self.word_ids = pa.concat_arrays([self.word_ids, *encoded_chunks])
        id_offsets, ids = from_list_array(self.word_ids.take(word_indices))
        return id_offsets[np.searchsorted(word_offsets, text_offsets)], ids


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return one encoder per Python worker, so that its tasks share the word cache."""
    return TextEncoder(definition)
