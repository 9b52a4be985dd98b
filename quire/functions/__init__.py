"""Column functions: title normalisation, cell coercion, legacy conversions."""

from quire.functions.coerce import coerce_boolean, coerce_integer
from quire.functions.text import (
    compress_whitespace,
    normalize_title,
    strip_edges,
    strip_punctuation,
)

__all__ = [
    "coerce_boolean",
    "coerce_integer",
    "compress_whitespace",
    "normalize_title",
    "strip_edges",
    "strip_punctuation",
]
