"""Text codecs for message bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four characters JSON treats as white space (RFC 8259, section 2).
JSON_WHITESPACE = " \t\n\r"


def decode_utf8(data: Column) -> Column:
    """Bytes to text; each maximal invalid UTF-8 subsequence becomes U+FFFD.

    A byte-order mark is kept as U+FEFF and empty bytes give the empty text.
    """
    return F.make_valid_utf8(data.cast("string"))


def had_invalid_utf8(data: Column) -> Column:
    """True when decoding ``data`` needs at least one replacement character."""
    return ~F.is_valid_utf8(data.cast("string"))


def strip_json_whitespace(text: Column) -> Column:
    """Remove surrounding JSON white space (space, tab, line feed, return)."""
    return F.trim(text, F.lit(JSON_WHITESPACE))


def utf8_length(text: Column) -> Column:
    """Length in bytes of the UTF-8 encoding of ``text``."""
    return F.octet_length(text)


def upper_text(text: Column) -> Column:
    """Full Unicode upper-casing of the whole text (``ß`` becomes ``SS``)."""
    return F.upper(text)
