"""Column helpers for the padded, raw text the ERP and shop hand over."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters counted as white space when trimming, by code point: tab, line
# feed, vertical tab, form feed, carriage return, space, no-break space, ogham
# space mark, the spaces U+2000 to U+200A, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic
# space and the byte-order mark.
WHITE_SPACE_CODE_POINTS = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xA0, 0x1680, *range(0x2000, 0x200B),
                           0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF]
WHITE_SPACE_CHARS = "".join(chr(c) for c in WHITE_SPACE_CODE_POINTS)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim white space of every kind from both ends (Spark's ``trim`` only drops spaces)."""
    return F.btrim(col(c), F.lit(WHITE_SPACE_CHARS))


def trim_spaces(c: str | Column) -> Column:
    """Trim blanks from both ends, as fixed-width ERP text needs."""
    return F.trim(col(c))


def rtrim_spaces(c: str | Column) -> Column:
    """Drop trailing blanks: the ERP compares text ignoring them."""
    return F.rtrim(col(c))


def empty_to_null(c: str | Column) -> Column:
    return F.nullif(col(c), F.lit(""))


def sku_key(c: str | Column) -> Column:
    """The SKU as compared across systems: text trimmed of white space, null when blank."""
    return empty_to_null(strip_ws(c))


def digits_only(c: str | Column) -> Column:
    return F.regexp_replace(col(c), r"[^0-9]", "")


def is_plain_decimal(c: str | Column) -> Column:
    """True for text such as ``12``, ``-3.5`` or ``.50``: an optional sign, digits, an optional fraction."""
    return col(c).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def text_or_empty(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(""))


def text_differs(a: Column, b: Column, collation: str | None = None) -> Column:
    """ERP change test for text: null as '', trailing blanks ignored, case-sensitive.

    ``collation`` (for example ``UTF8_LCASE_RTRIM``) compares under a Spark
    collation instead, for databases whose comparisons ignore case.
    """
    if collation:
        return F.collate(text_or_empty(a), collation) != F.collate(text_or_empty(b), collation)
    return F.rtrim(text_or_empty(a)) != F.rtrim(text_or_empty(b))
