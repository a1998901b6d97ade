"""Lenient numeric casts of raw texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number texts, white space around them allowed (Spark's casts
# trim it themselves).
INTEGER_TEXT_PATTERN = r"^\s*[+-]?\d+\s*$"
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def safe_bigint(c) -> Column:
    """Signed decimal digits within 64 bits, else NULL ('12.0' gives NULL)."""
    t = F.col(c) if isinstance(c, str) else c
    return F.when(t.rlike(INTEGER_TEXT_PATTERN), t.try_cast("bigint"))


def safe_double(c) -> Column:
    """A decimal number with optional sign, fraction and exponent, else NULL."""
    t = F.col(c) if isinstance(c, str) else c
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), t.try_cast("double"))
