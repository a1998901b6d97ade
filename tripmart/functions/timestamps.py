"""Lenient time parsing: a text that does not parse becomes NULL, never an error."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.config import CURRENT_TIME_FORMAT, LEGACY_TIME_FORMATS

# ISO-8601-like text accepted by the ISO parse: a date, an optional time with
# an optional fraction of up to six digits, and an optional 'Z' or +HH:mm /
# -HH:mm offset; white space around it is allowed (the cast trims it).
ISO_TEXT_PATTERN = (
    r"^\s*\d{4}-\d{2}-\d{2}"
    r"([T ]\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?\s*$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_shape(fmt: str) -> str:
    """A regex every text the datetime pattern ``fmt`` accepts must match.

    A single pattern letter takes one or two digits, a repeated one as many as it
    has letters, a fraction any number; other characters stay literal;
    the regex is never stricter than the pattern, so it only spares parse
    attempts that would fail (each failed attempt costs an exception)."""
    out, i = [], 0
    while i < len(fmt):
        ch = fmt[i]
        if ch.isalpha():
            start = i
            while i < len(fmt) and fmt[i] == ch:
                i += 1
            out.append(r"\d+" if ch == "S" else r"\d{1,2}" if i - start == 1 else rf"\d{{{i - start}}}")
            continue
        if ch == "'":
            j = fmt.index("'", i + 1)
            out.append(re.escape(fmt[i + 1:j]))
            i = j + 1
            continue
        out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"


def _try_format(c: Column, fmt: str) -> Column:
    return F.when(c.rlike(format_shape(fmt)), F.try_to_timestamp(c, F.lit(fmt)))


def parse_timestamp_any(c, formats: tuple[str, ...] = LEGACY_TIME_FORMATS) -> Column:
    """First of ``formats`` that matches the whole text, else NULL."""
    c = _col(c)
    return F.coalesce(*[_try_format(c, fmt) for fmt in formats])


def parse_timestamp_millis(c, fmt: str = CURRENT_TIME_FORMAT) -> Column:
    """The text read with a fraction of 1-3 digits, else NULL."""
    return _try_format(_col(c), fmt)


def parse_timestamp_iso(c) -> Column:
    """ISO-8601-like text with optional fraction and offset, as a UTC instant."""
    t = _col(c)
    return F.when(t.rlike(ISO_TEXT_PATTERN), F.try_to_timestamp(t))


def duration_seconds(start_text, end_text) -> Column:
    """Whole seconds between two ISO texts: second boundaries crossed."""
    return (F.unix_seconds(parse_timestamp_iso(end_text))
            - F.unix_seconds(parse_timestamp_iso(start_text)))
