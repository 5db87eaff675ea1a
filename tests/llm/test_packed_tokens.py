import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm import bits, tokenising
from forecourt.llm.packed_tokens import (
    read_packed_tokens,
    read_token_range,
    write_packed_tokens,
)
from forecourt.llm.queries import BYTE_BPE, packed_token_index
from forecourt.llm.token_files import TokenFile, TokenFileWriter, bits_per_id
from forecourt.llm.tokenising import TextEncoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    to_sorted_tuples,
    generate_text,
    read_docs,
    to_string_array,
)

TOKENIZER_PATH = resolve_tokenizer_path(BYTE_BPE)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
ENCODER = TextEncoder(TOKENIZER_PATH.read_text(encoding="utf-8"))


def library_ids(text, tokenizer=REFERENCE_TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encoded(encoder, *texts):
    offsets, ids = encoder.encode(to_string_array(*texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("width", [0, 1, 3, 8, 15, 16, 17, 31, 32, 33, bits.MAX_WIDTH])
def test_bit_packing_round_trip(width):
    for count in (0, 1, 63, 64, 65, 1_000):
        values = np.random.default_rng(count).integers(0, 1 << width, count)
        assert np.array_equal(
            bits.unpack(bits.pack(values, width), width, np.arange(count)), values
        )


def test_bits_per_id_returns_minimum_width():
    assert [
        bits_per_id(vocab_size)
        for vocab_size in (1, 2, 3, 32_000, 50_257, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 16, 17]


def test_token_file_supports_range_reads_and_rejects_overflow_and_truncation(tmp_path):
    ids = np.random.default_rng(1).integers(0, 1 << 13, 300)
    path = str(tmp_path / "tokens")
    writer = TokenFileWriter(pa.OSFile(path, "w"), 13)
    writer.add_block(pa.array([5, None]), np.array([30, 71]), ids[:101])
    writer.add_block(pa.array([7]), np.array([199]), ids[101:])
    with pytest.raises(ValueError, match="do not fit"):
        writer.add_block(pa.array([8]), np.array([1]), np.array([1 << 13]))
    writer.close()

    token_file = TokenFile(pa.memory_map(path))
    assert token_file.doc_ids.to_pylist() == [5, None, 7] and np.array_equal(
        token_file.document(1), ids[30:101]
    )
    for start in range(0, 300, 7):
        for end in range(start, 320, 11):
            assert np.array_equal(token_file.ids(start, end), ids[start:end])
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.PythonFile(io.BytesIO(Path(path).read_bytes()[:-5]), "r"))


TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "a",
    "Word",
    "'s",
    "'",
    "1",
    ".",
    ",",
    "é",
    "—",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.one_of(
            st.none(), st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
        ),
        min_size=1,
    )
)
@example(["\n\n<|endoftext|>", "a \xa0 <|endoftext|> b\n\n<c"])
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encoded(ENCODER, *texts) == list(map(library_ids, texts))


def test_other_tokenizers_fall_back_to_full_text_encoding_with_bounded_cache(
    monkeypatch,
):
    monkeypatch.setattr(tokenising, "MAX_REMEMBERED_BYTES", 100)
    path = resolve_tokenizer_path("word_bpe_49k.json")
    encoder = TextEncoder(path.read_text(encoding="utf-8"))
    reference_tokenizer = Tokenizer.from_file(str(path))
    for text in (generate_text(1, 50), "Two  Words\n", generate_text(1, 50)):
        assert encoded(encoder, text) == [library_ids(text, reference_tokenizer)]
    assert not encoder.by_word


@pytest.mark.together
def test_edge_case_rows_round_trip_in_order_across_files(spark, output):
    docs = [*EDGE_CASE_DOCS, *[(n, generate_text(n, 900)) for n in range(200, 0, -1)]]
    manifest = write_packed_tokens(
        make_docs_df(spark, docs, "start", "file"),
        output,
        TOKENIZER_PATH,
        2,
        ids_per_file=50_000,
    ).collect()
    # An orphan file from a failed task must not be read as part of the corpus.
    Path(output, "tokens-abandoned.bin").write_bytes(b"half a file")

    rows = sorted(
        read_packed_tokens(spark, output).collect(), key=lambda row: row.start
    )
    assert to_sorted_tuples(
        (row.doc_id, row.token_ids) for row in rows
    ) == to_sorted_tuples((doc_id, [*library_ids(text), 2]) for doc_id, text in docs)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in docs if doc_id is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.token_ids) for row in rows[:-1]),
    ]

    all_token_ids = [token_id for row in rows for token_id in row.token_ids]
    assert (
        read_token_range(spark, output, 1_001, 300_001).tolist()
        == all_token_ids[1_001:300_001]
    )
    assert len(manifest) > 8 and sum(
        Path(output, row.file).stat().st_size for row in manifest
    ) < 2.05 * len(all_token_ids)


@pytest.mark.together
def test_empty_input_writes_empty_corpus(spark, output):
    assert write_packed_tokens(
        make_docs_df(spark, []), output, TOKENIZER_PATH, 2
    ).isEmpty()
    assert read_packed_tokens(spark, output).isEmpty()


@pytest.mark.together
def test_report_matches_reference_tokenizer(spark, small):
    expected, start = [], 0
    for doc_id, text in sorted(read_docs(small)):
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(packed_token_index(spark, small).collect()) == expected
