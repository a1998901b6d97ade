"""Text handling of landed CSV lines: decoding, field splitting, headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# One CSV field, anchored at a field start: a quoted field (a doubled quote
# inside is one quote, text after the closing quote is kept), or plain text
# up to the next comma. Possessive repeats keep long fields off the stack.
CSV_FIELD_PATTERN = r'(?<=^|,)(?:"[^"]*+(?:""[^"]*+)*+"?[^,]*+|[^,]*+)'


def decode_utf8(line_bytes) -> Column:
    """Bytes decoded as UTF-8; invalid bytes become U+FFFD."""
    b = F.col(line_bytes) if isinstance(line_bytes, str) else line_bytes
    return F.make_valid_utf8(b.cast("string"))


def is_valid_utf8_bytes(line_bytes) -> Column:
    b = F.col(line_bytes) if isinstance(line_bytes, str) else line_bytes
    return F.is_valid_utf8(b.cast("string"))


def drop_final_cr(text) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(t, r"\r\z", "")


def drop_leading_bom(text) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(t, "^" + BOM, "")


def _unquote_field(f: Column) -> Column:
    quoted = F.regexp_extract(f, r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$', 1)
    trailer = F.regexp_extract(f, r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$', 2)
    return F.when(f.startswith('"'),
                  F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), trailer)).otherwise(f)


def split_csv_fields(text) -> Column:
    """Fields of one CSV line; an empty line has no fields."""
    t = F.col(text) if isinstance(text, str) else text
    raw = F.regexp_extract_all(t, F.lit(CSV_FIELD_PATTERN), 0)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(
        F.transform(raw, _unquote_field))


def normalize_header_tokens(header_text) -> Column:
    """Comparable tokens of a header: split at commas, trim, unquote, lower-case,
    drop spaces and underscores.  Token order and count are kept."""
    t = F.col(header_text) if isinstance(header_text, str) else header_text
    pieces = F.split(t, ",", -1)
    return F.transform(
        pieces,
        lambda p: F.translate(
            F.lower(F.regexp_replace(F.regexp_replace(p, r"^\s+|\s+$", ""), r'^"+|"+$', "")),
            " _", ""),
    )


def expected_header_tokens(columns) -> list[str]:
    """Tokens a correct header of ``columns`` normalises to."""
    return [c.lower().replace(" ", "").replace("_", "") for c in columns]
