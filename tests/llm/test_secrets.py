"""All passwords, tokens and keys in this module are synthetic test data."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import secrets
from forecourt.llm.queries import secret_spans
from forecourt.llm.secrets import redact_secrets, scan_secrets, scan_text
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df, to_sorted_tuples, read_docs

SECRET = "password=not-a-real-one"
KEY = "AKIA" + "MADEUP00" * 2


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def b64(data):
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


ENCODED_SECRETS = {
    "url": quote(SECRET),
    "url url url": quote(quote(quote(SECRET))),
    "unicode": "".join(f"\\u{ord(c):04x}" for c in SECRET),
    "unicode ": "&#112;&#x61;\\x73" + SECRET[3:],
    "unicode  ": "ｐａｓｓ​" + SECRET[4:],
    "base64": b64(SECRET),
    "base64 base64 base64": b64(b64(b64(SECRET))),
    "base64 url": b64(quote(SECRET)),
    "base64 unicode": b64(SECRET.encode("utf-16-be")),
    "base64 gzip": b64(gzip.compress(SECRET.encode(), mtime=0)),
    "base64 zlib": b64(zlib.compress(SECRET.encode())),
    "base64 bzip2": b64(bz2.compress(SECRET.encode())),
    "base64 xz": b64(lzma.compress(SECRET.encode() * 9)),
    "base64 zstd": b64(zstandard.compress(b"pass-" * 50 + SECRET.encode())),
    "url base64 gzip base64": "".join(
        f"%{c:02X}"
        for c in base64.b64encode(gzip.compress(b64(SECRET).encode(), mtime=0))
    ),
}


@pytest.mark.parametrize("layers", ENCODED_SECRETS)
def test_encoded_secret_maps_to_source_span(layers):
    text = f"😀 é %41 {ENCODED_SECRETS[layers]} and so on"
    (finding,), scan_complete = scan_text(text.encode())
    assert scan_complete and (finding.kind, list(finding.layers)) == (
        "assign",
        layers.split(),
    )
    assert text[finding.start : finding.end] in (
        ENCODED_SECRETS[layers][: len(ENCODED_SECRETS[layers]) - num_trimmed]
        for num_trimmed in range(7)
    )


def test_span_covers_only_the_secret_in_wrapped_or_misaligned_base64():
    content = f"{'harmless words ' * 20} {KEY} {'harmless words ' * 20}".encode()
    for text in (
        base64.encodebytes(content),
        b"https://example.com/x/" + base64.urlsafe_b64encode(content),
    ):
        (finding,), _ = scan_text(text)
        assert finding.kind == "access" and finding.end - finding.start <= 30
        assert scan_text(
            text[: finding.start]
            + b"A" * (finding.end - finding.start)
            + text[finding.end :]
        ) == ([], True)


TEXT_FRAGMENTS = [
    "token",
    "ToKeN",
    "api_key",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "abc",
    "abcdef12",
    "AKIA",
    "ABCDEF12",
    "é",
    "😀",
    "%3D",
    "\n",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_plaintext_secrets_match_reference_patterns(text):
    assert [
        secret[:3] for secret in scan_text(text.encode())[0] if not secret.layers
    ] == reference_spans(text)


def test_detects_cycle_when_stream_decompresses_to_itself(monkeypatch):
    monkeypatch.setattr(
        secrets, "_decompress", lambda stream, encoding, limit: bytes(stream)
    )
    findings, scan_complete = scan_text(b64(b"\x1f\x8b\x08 " + KEY.encode()).encode())
    assert scan_complete and {secret.layers for secret in findings} == {("base64",)}


@pytest.mark.parametrize(
    "compress", [gzip.compress, bz2.compress, lzma.compress, zstandard.compress]
)
def test_decompression_bomb_marks_scan_incomplete(compress):
    findings, scan_complete = scan_text(
        f"{b64(compress(b' ' * 3_000_000))} {KEY}".encode(), max_decoded_bytes=100_000
    )
    assert not scan_complete and [secret.kind for secret in findings] == ["access"]


@pytest.mark.together
def test_redacts_secrets_and_preserves_edge_case_rows(spark):
    encoded_docs = [
        (n, f"é {text} é") for n, text in enumerate(ENCODED_SECRETS.values())
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *encoded_docs,
        (50, f'{KEY} 😀 token = "{"0f" * 20}", {KEY}'),
    ]
    rows = redact_secrets(
        scan_secrets(make_docs_df(spark, docs, "secrets", "kind"))
    ).collect()
    assert to_sorted_tuples(
        row[:2] for row in rows if not row.secrets
    ) == to_sorted_tuples(EDGE_CASE_DOCS)
    redacted = {row.doc_id: row.text for row in rows if row.secrets}
    assert redacted.pop(50) == '[REDACTED] 😀 [REDACTED]", [REDACTED]'
    assert all(
        re.fullmatch(r"é \[REDACTED\].{0,6} é", text) for text in redacted.values()
    )
    assert all(row.scan_complete and row.kind == "kind" for row in rows)
    assert scan_secrets(make_docs_df(spark, [])).isEmpty()


@pytest.mark.together
def test_report_matches_reference_patterns(spark, medium):
    expected = []
    for doc_id, text in read_docs(medium):
        spans = reference_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
                True,
            )
        )
    assert to_sorted_tuples(secret_spans(spark, medium).collect()) == to_sorted_tuples(
        expected
    )
