"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, weekday

from forecourt.functions.sql_text import quoted

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_utc_date(col_name: str) -> Column:
    micros = f"unix_micros({quoted(col_name)})"
    midnight_micros = f"({micros} - pmod({micros}, {MICROS_PER_DAY}))"
    return expr(f"date_from_unix_date(int({midnight_micros} DIV {MICROS_PER_DAY}))")


def to_utc_week_start(col_name: str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    utc_date = to_utc_date(col_name)
    return date_sub(utc_date, weekday(utc_date))
