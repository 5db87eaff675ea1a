"""Encode categorical labels as codes and features, and decode features back to labels."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, expr, get, lit

from forecourt.functions.sql_text import literal, map_literal, quoted

# Trim every character up to and including U+0020. No-break spaces are not trimmed.
_TRIM_CHARS = literal("".join(map(chr, range(0x21))))


def trim_cell(col_name: str) -> Column:
    return expr(f"btrim({quoted(col_name)}, {_TRIM_CHARS})")


def _lookup_label(col_name: str, mapping: Mapping, default: str | float) -> Column:
    """Look up a label in ``mapping``, trimming only after a miss because nearly all values are clean."""
    col_sql = quoted(col_name)
    map_sql = map_literal(mapping)
    return expr(
        f"coalesce({map_sql}[{col_sql}], {map_sql}[btrim({col_sql}, {_TRIM_CHARS})], {literal(default)})"
    )


def encode_label(col_name: str, codes: Mapping[str, str]) -> Column:
    """Map the trimmed label to its string code, case-sensitively. Unknown labels map to ``0``."""
    return _lookup_label(col_name, codes, "0")


def encode_label_as_feature(col_name: str, codes: Mapping[str, str]) -> Column:
    """Map the label to its code, parsed as a single decimal number."""
    return _lookup_label(
        col_name, {label: float(code) for label, code in codes.items()}, 0.0
    )


def _build_decode_map_sql(codes: Mapping[str, str]) -> str:
    return map_literal({float(code): label for label, code in codes.items()})


def decode_label(col_name: str, codes: Mapping[str, str]) -> Column:
    """Decode a feature value to its label in ``codes``, or null if there is no match."""
    return expr(f"{_build_decode_map_sql(codes)}[{quoted(col_name)}]")


def decode_attribute(
    feature_col: str, value_col: str, encodings: Mapping[str, Mapping[str, str]]
) -> Column:
    """Decode long-format values like ``decode_label``, with ``feature_col`` naming each row's feature."""
    entries = ", ".join(
        f"{literal(name)}, {_build_decode_map_sql(codes)}"
        for name, codes in encodings.items()
    )
    return expr(f"map({entries})[{quoted(feature_col)}][{quoted(value_col)}]")


def encode_label_combination(encodings: Mapping[str, Mapping[str, str]]) -> Column:
    """Return the index of a row's decoded labels among all label combinations, treating null as a label."""
    combination_index = lit(0)
    for name, codes in encodings.items():
        label_index = coalesce(array_position(lit(list(codes)), col(name)), lit(0))
        combination_index = combination_index * (len(codes) + 1) + label_index
    return combination_index


def decode_label_combination(
    index_col: str, encodings: Mapping[str, Mapping[str, str]]
) -> list[Column]:
    """Decode an index from ``encode_label_combination`` back into label columns."""
    columns = zip(*product(*[[None, *codes] for codes in encodings.values()]))
    return [
        get(lit(list(labels)), index_col).alias(name)
        for name, labels in zip(encodings, columns)
    ]
