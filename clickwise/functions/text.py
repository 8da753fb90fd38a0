"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020 (control characters and the space): the set that
# account ids are trimmed of at both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def strip_control(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, newlines, NUL...)."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def page_kind(page: Column) -> Column:
    """Kind of a shop page from its case-sensitive path prefix; null pages are 'other'."""
    return (
        F.when(page.startswith("/categories/"), F.lit("category"))
        .when(page.startswith("/productDetails/"), F.lit("product"))
        .when(page.startswith("/blog/"), F.lit("blog"))
        .when(page.startswith("/search?"), F.lit("search"))
        .otherwise(F.lit("other"))
    )


def percent_decode(text: Column) -> Column:
    """Decode %XX escapes as UTF-8, leaving '+' as it is; undecodable text is kept unchanged."""
    protected = F.replace(text, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(protected), text)


def utf8_length(text: Column) -> Column:
    """Number of bytes of the text encoded as UTF-8."""
    return F.octet_length(text)
