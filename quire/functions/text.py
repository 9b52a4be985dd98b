"""Title text functions. All are native column expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that a Python-style strip() removes from both ends of a title:
# tab to CR, U+001C to space, U+0085, U+00A0, U+1680, U+2000 to U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
EDGE_SPACE_CLASS = (
    "[\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)

# The ASCII white space that compress_whitespace collapses: space, tab, LF,
# vertical tab, form feed and CR.
ASCII_SPACE_RUN = "[ \\t\\n\\x{0b}\\f\\r]+"

# Characters a normalised title keeps: ASCII letters, digits, space, tab, LF.
NOT_KEPT = "[^A-Za-z0-9 \\t\\n]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove white space (Unicode, as Python's str.strip) from both ends."""
    pattern = f"\\A{EDGE_SPACE_CLASS}+|{EDGE_SPACE_CLASS}+\\z"
    return F.regexp_replace(_col(c), pattern, "")


def compress_whitespace(c: Column | str) -> Column:
    """Collapse every run of ASCII white space to one space, without trimming."""
    return F.regexp_replace(_col(c), ASCII_SPACE_RUN, " ")


def strip_punctuation(c: Column | str) -> Column:
    """Delete all but ASCII letters, digits, space, tab and LF."""
    return F.regexp_replace(_col(c), NOT_KEPT, "")


def normalize_title(c: Column | str) -> Column:
    """The natural-key form of a title: strip, delete punctuation, collapse, lowercase.

    Stripping happens before punctuation is deleted, so a key may keep an edge
    space ('Why ?' gives 'why '); no final trim is applied.
    """
    return F.lower(compress_whitespace(strip_punctuation(strip_edges(c))))


def terms(c: Column | str) -> Column:
    """The search terms of a text in order: runs of letters and decimal digits, in lower case; none for NULL."""
    return F.transform(F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def truncate_quote(c: Column) -> Column:
    """Text quoted in an error message: over 20 characters become 17 plus '...'."""
    return F.when(F.length(c) > 20, F.concat(F.substring(c, 1, 17), F.lit("..."))).otherwise(c)
