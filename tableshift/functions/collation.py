"""Text comparison keys that mimic the legacy database's default collation.

The legacy database compared text ignoring letter case and trailing spaces. A
comparison key reproduces that: trailing spaces are removed, then every letter
is lower-cased with the Unicode *simple* case mapping (one code point to one
code point, no context rules). Equal keys mean "equal to the database".

The mapping table is derived at import time from the Unicode character database
that ships with Python, so it is a rule, not a hand-written list. It is applied
with Spark's built-in ``translate``, which stays on the JVM side.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Simple lowercase mappings that differ from what str.lower() gives for a single
# code point: capital I with dot above maps to plain i under the simple mapping.
_SIMPLE_LOWER_OVERRIDES = {"İ": "i"}


def _simple_lower_table() -> tuple[str, str]:
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        low = _SIMPLE_LOWER_OVERRIDES.get(ch, ch.lower())
        if len(low) == 1 and low != ch:
            src.append(ch)
            dst.append(low)
    return "".join(src), "".join(dst)


_UPPER, _LOWER = _simple_lower_table()


def simple_lower(c: str | Column) -> Column:
    """Lower-case with the Unicode simple case mapping."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, _UPPER, _LOWER)


def ci_key(c: str | Column) -> Column:
    """Case- and trailing-space-insensitive comparison key; NULL stays NULL.

    Only trailing U+0020 spaces are removed; leading spaces still matter.
    """
    col = F.col(c) if isinstance(c, str) else c
    return simple_lower(F.rtrim(col))
