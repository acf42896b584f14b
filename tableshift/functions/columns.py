"""Column expressions used by the table mappings.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The legacy database stored UTC wall-clock times; the new shop expects
# China Standard Time, which is a fixed eight hours ahead.
SHIFT_HOURS = 8


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_hours(c: str | Column, hours: int = SHIFT_HOURS) -> Column:
    """Add a fixed number of hours to a ``TIMESTAMP_NTZ`` value; NULL stays NULL.

    The arithmetic is on wall-clock values without a zone, so no daylight-saving
    rule or session zone can change the result.
    """
    return _col(c) + F.make_dt_interval(F.lit(0), F.lit(hours))


def fill_null(c: str | Column, value) -> Column:
    """``coalesce(c, value)``: replace NULL by a literal default."""
    return F.coalesce(_col(c), F.lit(value))


def recode_nullable_enum(c: str | Column) -> Column:
    """Shift a code up by one to make room for "none": NULL -> 0, n -> n + 1."""
    return F.lit(1) + F.coalesce(_col(c).cast("int"), F.lit(-1))


def invert_flag(c: str | Column) -> Column:
    """``|c - 1|``: 0 -> 1, 1 -> 0, 2 -> 1, NULL -> NULL (arithmetic, not boolean)."""
    return F.abs(_col(c).cast("int") - F.lit(1))


def timestamp_text(c: str | Column) -> Column:
    """A timestamp as ``'YYYY-MM-DD HH:MM:SS'`` text, without any zone conversion."""
    return F.substring(_col(c).cast("string"), 1, 19)


def decimal_text(c: str | Column) -> Column:
    """A decimal as text with its declared scale, e.g. ``12.50``."""
    return _col(c).cast("string")


def floor_half(c: str | Column) -> Column:
    """``floor(c / 2)`` rounding toward negative infinity, as integer division
    in the legacy scripts did (Spark's ``div`` truncates toward zero instead)."""
    return F.floor(_col(c) / F.lit(2))
