"""Strict CSV parsing for file contents held in a string column.

Spark's CSV parser repairs stray and unclosed quotes, but these errors must be reported to dealers.
All regex quantifiers are possessive, so matching time is linear in the line length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = rf'"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^",]*+)"?+,'


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, keeping empty lines."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip enclosing quotes. Return null if the quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), fields
    )


def extract_field(fields_col: str, index: int | str) -> Column:
    """Extract a field from a ``split_fields`` array, unescaping doubled quotes. Empty fields become null."""
    return expr(f"""nullif(replace(get({fields_col}, {index}), '""', '"'), '')""")
