"""Parse ids and numbers from string columns.

A numeric cell that is null, empty or exactly ``NA`` is *missing* and parses as 0. Any other value must be
a finite decimal number, with optional padding, sign and exponent; otherwise it is *invalid*.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.sql_text import quoted

# Detect Java type suffixes (2d, 2f) and hexadecimal notation (0x1p3), which a cast would accept.
_NON_DECIMAL_PATTERN = "[dDfFxX]"


def replace_na_with_zero(col_name: str) -> Column:
    """Replace the exact string ``NA`` with ``0`` and empty strings with null."""
    col_sql = quoted(col_name)
    return F.expr(
        f"CASE {col_sql} WHEN 'NA' THEN '0' WHEN '' THEN NULL ELSE {col_sql} END"
    )


def customer_id() -> Column:
    """Return the string join key for leads and sales. ``007`` differs from ``7``, but ``NA`` becomes ``0``."""
    return replace_na_with_zero("customer_id").alias("customer_id")


def is_missing(col_name: str) -> Column:
    return F.expr(f"coalesce({quoted(col_name)}, '') IN ('', 'NA')")


def _cast_to_double_sql(col_name: str) -> str:
    col_sql = quoted(col_name)
    return (
        f"try_cast(IF({col_sql} <> '' AND {col_sql} <> 'NA', {col_sql}, '0') AS DOUBLE)"
    )


def _all_finite_expr(sql_exprs: Sequence[str]) -> Column:
    # Multiplying by zero gives zero for finite values, NaN for infinity or NaN, and null for null.
    return F.expr(
        " + ".join(["0D", *(f"{expr} * 0D" for expr in sql_exprs)]) + " <=> 0D"
    )


def to_number(col_name: str) -> Column:
    """Parse a valid or missing numeric cell as a double, normalising -0 to 0. Unparseable text gives NaN."""
    return F.expr(f"coalesce({_cast_to_double_sql(col_name)}, double('NaN')) + 0D")


def all_finite(col_names: Sequence[str]) -> Column:
    """Check that none of the given double columns is null, NaN or infinite."""
    return _all_finite_expr([quoted(name) for name in col_names])


def all_decimal(col_names: Sequence[str]) -> Column:
    """Check that none of the given columns uses a non-decimal notation that a cast would accept."""
    concat_args = ", ".join(["''", *map(quoted, col_names)])
    return F.expr(f"NOT concat_ws({concat_args}) RLIKE '{_NON_DECIMAL_PATTERN}'")


def all_numeric_or_missing(col_names: Sequence[str]) -> Column:
    """Check that each given column holds a valid number or is missing. The result is never null."""
    return all_decimal(col_names) & _all_finite_expr(
        [_cast_to_double_sql(name) for name in col_names]
    )
