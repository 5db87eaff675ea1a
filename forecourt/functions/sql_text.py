"""Quote identifiers and literals for SQL expression strings.

Expressions that span all features of a table are passed to Spark as a single SQL string, because
building them with the Column API costs a JVM call for each of several hundred nodes.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

_NEEDS_ESCAPE = re.compile(r"[\x00-\x1f'\\$]")


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float) -> str:
    """Format a string or a double as an SQL literal."""
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    number = float(value)
    return f"{number!r}D" if math.isfinite(number) else f"double('{number}')"


def array_literal(values: Iterable[str | float]) -> str:
    """Format strings or doubles as an SQL array."""
    return "array(" + ", ".join(map(literal, values)) + ")"


def map_literal(entries: Mapping) -> str:
    """Format a mapping of strings and doubles as an SQL map."""
    return (
        "map("
        + ", ".join(f"{literal(k)}, {literal(v)}" for k, v in entries.items())
        + ")"
    )
