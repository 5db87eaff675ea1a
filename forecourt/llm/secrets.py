"""Detect credentials in text, including those inside nested encodings.

A worklist starts with the original text. Each layer taken from it is scanned and then decoded: URL
and Unicode escapes are replaced in place, and every base64 run or compressed stream becomes a new
layer. The scan ends when no new layers are produced. Each layer tracks the source offsets of its
bytes, so a secret found at any depth is reported as a span of the original text.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    lit,
    struct,
    substr,
    substring,
    when,
)

from forecourt.llm.frames import append_columns, column

# Detection rules: an assignment to a sensitive name, a cloud access key, a long hex string.
# A match counts only if its last group has at least the given length.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
MAX_DECODED_BYTES = 32 << 20
MAX_EXPANSION = 64

SCAN_COLUMNS = (
    "secrets array<struct<kind: string, start: long, end: long, layers: array<string>>>, "
    "scan_complete boolean"
)

_URL_ESCAPE = r"%([0-9A-Fa-f]{2})"
# Matches, in order: hexadecimal or decimal code point escapes, full-width ASCII and invisible
# characters in UTF-8, and ASCII encoded as UTF-16.
_UNICODE_ESCAPE = (
    r"[\\%]u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})|&#[xX]([0-9A-Fa-f]{1,6});"
    r"|&#([0-9]{1,7});"
    r"|(\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e])|(\xc2\xad|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf)"
    r"|\x00([\t-~])"
)
_DECIMAL = 5
_FULL_WIDTH = 6
_INVISIBLE = 7
_WIDE = 8
# The shortest secret encodes to 16 base64 digits. A line of 60 or more may wrap onto the next one.
_BASE64_DIGIT = r"[A-Za-z0-9+/_-]"
_BASE64_RUN = re.compile(
    rf"{_BASE64_DIGIT}{{16,}}(?:(?<={_BASE64_DIGIT}{{60}})\r?\n{_BASE64_DIGIT}+)*".encode()
)
_URL_SAFE_DIGITS = bytes.maketrans(b"-_", b"+/")
# Magic bytes of each compression format.
_COMPRESSION_HEADERS = {
    "gzip": r"\x1f\x8b\x08",
    "zlib": r"\x78[\x01\x5e\x9c\xda]",
    "bzip2": r"BZh[1-9]1AY&SY",
    "xz": r"\xfd7zXZ\x00",
    "zstd": r"\x28\xb5\x2f\xfd",
}
_COMPRESSION_HEADER_REGEX = re.compile(
    "|".join(
        f"(?P<{name}>{header})" for name, header in _COMPRESSION_HEADERS.items()
    ).encode()
)
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _ in RULES.values()),
        _URL_ESCAPE,
        _UNICODE_ESCAPE,
        f"{_BASE64_DIGIT}{{16}}",
    ]
    + list(_COMPRESSION_HEADERS.values())
)
_PREFILTER_REGEX = re.compile(_PREFILTER_PATTERN.encode())
_PATTERNS = {
    kind: (re.compile(pattern.encode()), min_length)
    for kind, (pattern, min_length) in RULES.items()
}

Span = tuple[int, int]


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


@dataclass(frozen=True)
class _LayerSource:
    """A layer's encoding and the mapping of its spans to the parent layer, which ``outer`` describes."""

    encoding: str
    outward: Callable[[int, int], Span]
    outer: _LayerSource | None


def _resolve_original_span(
    source: _LayerSource | None, start: int, end: int
) -> tuple[Span, tuple[str, ...]]:
    """Map a layer's span to a byte span of the original text, and list the encodings, outermost first."""
    encodings = []
    while source:
        start, end = source.outward(start, end)
        encodings.append(source.encoding)
        source = source.outer
    return (start, end), tuple(reversed(encodings))


def _decode_unicode_escape(match: re.Match) -> bytes:
    captured = match[match.lastindex]
    if match.lastindex == _WIDE:
        return captured
    if match.lastindex == _INVISIBLE:
        return b""
    if match.lastindex == _FULL_WIDTH:
        return bytes([ord(captured.decode()) - ord("！") + ord("!")])
    code_point = int(captured, 10 if match.lastindex == _DECIMAL else 16)
    return (
        bytes([code_point])
        if code_point < 256
        else chr(min(code_point, 0x10FFFF)).encode(errors="replace")
    )


_ESCAPES = {
    "url": (
        re.compile(_URL_ESCAPE.encode()),
        lambda match: binascii.unhexlify(match[1]),
    ),
    "unicode": (re.compile(_UNICODE_ESCAPE.encode()), _decode_unicode_escape),
}


def _unescape(data: bytes, encoding: str) -> tuple[bytes, Callable[[int, int], Span]]:
    pattern, decode = _ESCAPES[encoding]
    # Each replacement's span in the output and in ``data``. The first entry is an empty sentinel.
    edits = [(0, 0, 0, 0)]

    def replace(match: re.Match) -> bytes:
        decoded = decode(match)
        start = edits[-1][1] + match.start() - edits[-1][3]
        edits.append((start, start + len(decoded), *match.span()))
        return decoded

    def to_parent_span(position: int) -> Span:
        _, end, parent_start, parent_end = edits[
            bisect_right(edits, position, key=lambda edit: edit[0]) - 1
        ]
        parent_position = parent_end + position - end
        return (
            (parent_start, parent_end)
            if position < end
            else (parent_position, parent_position + 1)
        )

    return pattern.sub(replace, data), lambda start, end: (
        to_parent_span(start)[0],
        to_parent_span(end - 1)[1],
    )


def _decode_base64(
    encoded: bytes, offset: int, skip: int
) -> tuple[bytes, Callable[[int, int], Span]]:
    """Decode the base64 run found at ``offset``, ignoring its first ``skip`` digits."""
    digits = encoded.translate(_URL_SAFE_DIGITS, b"\r\n")[skip:]

    def to_parent_span(start: int, end: int) -> Span:
        first = skip + start * 4 // 3
        last = skip + (end * 4 - 1) // 3
        if len(digits) + skip < len(encoded):
            first, last = np.flatnonzero(np.frombuffer(encoded, np.uint8) > ord("\r"))[
                [first, last]
            ].tolist()
        return offset + first, offset + last + 1

    return (
        binascii.a2b_base64(digits[: len(digits) - (len(digits) % 4 == 1)] + b"=="),
        to_parent_span,
    )


def _decompress(stream: memoryview, encoding: str, limit: int) -> bytes:
    """Decompress until the output reaches ``limit`` bytes. Return empty bytes if the stream is invalid."""
    try:
        if encoding == "zstd":
            chunks, size = [], 0
            for chunk in zstandard.ZstdDecompressor().read_to_iter(stream):
                chunks.append(chunk)
                if (size := size + len(chunk)) >= limit:
                    break
            return b"".join(chunks)
        if encoding == "bzip2":
            return bz2.BZ2Decompressor().decompress(stream, limit)
        if encoding == "xz":
            return lzma.LZMADecompressor().decompress(stream, limit)
        return zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(stream, limit)
    except (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
        return b""


def _decode_child_layers(
    data: bytes, source: _LayerSource | None, limit: int
) -> Iterator[tuple[bytes, _LayerSource]]:
    """Yield the layers produced by decoding ``data`` one level."""
    for encoding in _ESCAPES:
        decoded, to_parent_span = _unescape(data, encoding)
        if decoded != data:
            yield decoded, _LayerSource(encoding, to_parent_span, source)
    for match in _BASE64_RUN.finditer(data):
        # The match may begin with unrelated text, such as a URL path, so try every alignment.
        for skip in range(4):
            decoded, to_parent_span = _decode_base64(match[0], match.start(), skip)
            yield decoded, _LayerSource("base64", to_parent_span, source)
    for header in _COMPRESSION_HEADER_REGEX.finditer(data):
        decoded = _decompress(
            memoryview(data)[header.start() :], header.lastgroup, limit
        )
        yield decoded, _LayerSource(
            header.lastgroup, lambda *_, span=(header.start(), len(data)): span, source
        )


def scan_text(
    text: bytes, max_decoded_bytes: int = MAX_DECODED_BYTES
) -> tuple[list[Secret], bool]:
    """Return the secrets in a UTF-8 text, and whether all layers were decoded within the size limit."""
    budget = max_decoded_bytes + MAX_EXPANSION * len(text)
    findings: dict[tuple[Span, str], tuple[str, ...]] = {}
    seen = set()
    worklist: deque[tuple[bytes, _LayerSource | None]] = deque([(text, None)])
    while worklist:
        data, source = worklist.popleft()
        for kind, (pattern, min_length) in _PATTERNS.items():
            for match in pattern.finditer(data):
                if len(match[match.lastindex]) >= min_length:
                    span, layers = _resolve_original_span(source, *match.span())
                    findings.setdefault((span, kind), layers)
        for child, child_source in (
            _decode_child_layers(data, source, budget + 1) if budget >= 0 else ()
        ):
            budget -= len(child)
            if budget < 0:
                break
            if _PREFILTER_REGEX.search(child):
                # Deduplicate by source span and content to skip cycles and layers reached by another path.
                dedup_key = (
                    _resolve_original_span(child_source, 0, len(child))[0],
                    hashlib.blake2b(child).digest(),
                )
                if dedup_key not in seen:
                    seen.add(dedup_key)
                    worklist.append((child, child_source))
    if not findings:
        return [], budget >= 0
    char_starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    secrets = [
        Secret(kind, *np.searchsorted(char_starts, span).tolist(), layers)
        for (span, kind), layers in findings.items()
    ]
    return (
        sorted(secrets, key=lambda s: (s.start, list(RULES).index(s.kind), s.end)),
        budget >= 0,
    )


def scan_secrets(
    docs_df: DataFrame, text: str = "text", max_decoded_bytes: int = MAX_DECODED_BYTES
) -> DataFrame:
    """Scan each text and append ``secrets`` and ``scan_complete`` columns, without a shuffle.

    A secret has a ``kind`` from ``RULES``, the ``start`` and exclusive ``end`` of the whole match in
    code points of the text, and its encoding ``layers``, outermost first (empty for a plaintext
    secret). Secrets are ordered by start, then kind in ``RULES`` order, then end.

    Layers may nest to any depth. To guard against decompression bombs, a text's total decoded size is
    capped at ``max_decoded_bytes`` plus ``MAX_EXPANSION`` times its own size. Beyond that, partial
    results are returned with ``scan_complete`` false; the original text is always scanned in full.

    A null or empty text has no secrets. Duplicate rows are preserved, empty input gives empty
    output, and existing columns with the output names are replaced.
    """

    def scan_batch(texts: pa.Array) -> tuple:
        texts = texts.cast(pa.large_binary())
        results = [([], True)] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            results[row] = scan_text(texts[row].as_py(), max_decoded_bytes)
        return tuple(zip(*results))

    return append_columns(
        docs_df, [column(text).cast("string")], lambda: scan_batch, SCAN_COLUMNS
    )


def redact_secrets(
    scanned_df: DataFrame, text: str = "text", placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace the spans from ``scan_secrets`` with ``placeholder``, merging overlaps. Nulls are preserved."""
    original = column(text)

    def redact_span(acc, secret):
        gap = substring(original, acc.done + 1, secret.start - acc.done)
        appended = concat(acc.kept, gap, lit(placeholder))
        redacted_prefix = when(secret.start >= acc.done, appended).otherwise(acc.kept)
        return struct(
            redacted_prefix.alias("kept"), greatest(acc.done, secret.end).alias("done")
        )

    def append_suffix(acc):
        return concat(acc.kept, substr(original, acc.done + 1))

    initial_acc = struct(lit("").alias("kept"), lit(0).cast("long").alias("done"))
    redacted = aggregate("secrets", initial_acc, redact_span, append_suffix)
    return scanned_df.withColumn(
        text, when(F.size("secrets") > 0, redacted).otherwise(original)
    )
