"""Text and number cleaning used by every ingest step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_trim(c: Column | str) -> Column:
    """Trimmed, lower-cased text; empty text becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.lower(F.trim(c))
    return F.when(t == "", None).otherwise(t)


def upper_trim(c: Column | str) -> Column:
    """Trimmed, upper-cased text; empty text becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.upper(F.trim(c))
    return F.when(t == "", None).otherwise(t)


def nan_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), None).otherwise(c)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)
