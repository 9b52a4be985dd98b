"""Typed-cell coercions used by the importer.

A sheet cell is ``struct<kind, text>``; ``kind`` is int, float, bool, string
or other. Each coercion returns ``struct<value, error>`` with exactly one of
the two set, so a bad cell becomes a row error instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.text import EDGE_SPACE_CLASS, strip_edges, truncate_quote

TRUE_WORDS = ["y", "yes", "true", "t"]
FALSE_WORDS = ["", "n", "no", "false", "f"]

FLOAT_PRECISION_ERROR = (
    "Cannot convert floating-point number to integer - it would lose precision"
)

_INTEGER_TEXT = f"\\A{EDGE_SPACE_CLASS}*[+-]?[0-9]+{EDGE_SPACE_CLASS}*\\z"


def _result(value: Column, error: Column, value_type: str) -> Column:
    return F.struct(value.cast(value_type).alias("value"), error.alias("error"))


def coerce_boolean(cell: Column) -> Column:
    """Cell to boolean: numbers are true when non-zero, words by a fixed list.

    Strings are stripped and lowercased; 'y yes true t' are true and
    "'' n no false f" false. Anything else, including the string '1', is an
    error naming the (quoted, shortened) text.
    """
    kind = cell["kind"]
    text = cell["text"]
    number = text.try_cast("double")
    word = F.lower(strip_edges(text))
    value = (
        F.when(kind.isin("int", "float"), number != 0)
        .when(kind == "bool", text == "true")
        .when((kind == "string") & word.isin(TRUE_WORDS), F.lit(True))
        .when((kind == "string") & word.isin(FALSE_WORDS), F.lit(False))
    )
    error = (
        F.when(cell.isNull() | kind.isNull(), F.lit("Cannot convert a missing cell to a boolean"))
        .when(kind.isin("int", "float") & number.isNull(),
              F.concat(F.lit('Cannot convert value "'), truncate_quote(F.coalesce(text, F.lit(""))), F.lit('" to a boolean')))
        .when(kind.isin("int", "float", "bool"), F.lit(None))
        .when(kind == "string",
              F.when(word.isin(TRUE_WORDS + FALSE_WORDS), F.lit(None)).otherwise(
                  F.concat(F.lit('Cannot convert value "'), truncate_quote(word), F.lit('" to a boolean'))))
        .otherwise(F.concat(F.lit("Cannot convert value of type "), kind, F.lit(" to a boolean")))
    )
    return _result(F.when(error.isNull(), value), error, "boolean")


def coerce_integer(cell: Column) -> Column:
    """Cell to bigint: ints as they are, whole floats, booleans as 1/0, integer text.

    '1.5'-like floats, '', '1.0' and words are errors, as is a missing cell.
    """
    kind = cell["kind"]
    text = cell["text"]
    number = text.try_cast("double")
    whole = number.isNotNull() & (number == F.floor(number)) & (F.abs(number) < 9.2e18)
    integer_text = text.rlike(_INTEGER_TEXT)
    parsed = strip_edges(text).try_cast("bigint")
    value = (
        F.when(kind == "int", F.coalesce(text.try_cast("bigint"), F.when(whole, number.cast("bigint"))))
        .when(kind == "bool", F.when(text == "true", F.lit(1)).otherwise(F.lit(0)))
        .when((kind == "float") & whole, number.cast("bigint"))
        .when((kind == "string") & integer_text, parsed)
    )
    quoted = F.concat(F.lit('Cannot convert "'), truncate_quote(F.coalesce(text, F.lit(""))), F.lit('" to an integer'))
    error = (
        F.when(cell.isNull() | kind.isNull(), F.lit("Cannot convert a missing cell to an integer"))
        .when(value.isNotNull(), F.lit(None))
        .when(kind == "float", F.lit(FLOAT_PRECISION_ERROR))
        .when(kind.isin("string", "int"), quoted)
        .otherwise(F.concat(F.lit("Cannot convert value of type "), kind, F.lit(" to an integer")))
    )
    return _result(F.when(error.isNull(), value), error, "bigint")
