"""Catalog criteria: one constraint per column, combined with AND.

A criterion value is a literal (equality), a list or tuple (membership),
``None`` (IS NULL), a ``Constraint`` instance, or any callable mapping a column
to a boolean column (a user predicate). Literals are checked against the
table schema before any row is read, so a typo or a wrong type raises
``ValueError`` at once instead of failing inside a job.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import functools
import operator
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.session import ntz_literal

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


def literal_for(field: T.StructField, value: Any) -> Column:
    """A literal for ``value`` compared with column ``field``; raises on a bad type.

    Literals are int, float, datetime or str and must fit the column's type;
    True and False are accepted only against a boolean column.
    """
    dtype = field.dataType
    if isinstance(value, bool) and isinstance(dtype, T.BooleanType):
        return F.lit(value)
    if isinstance(value, bool) or not isinstance(value, (int, float, str, _dt.datetime)):
        raise ValueError(
            f"illegal literal {value!r} of type {type(value).__name__} for column {field.name}"
        )
    if isinstance(value, _dt.datetime):
        if not isinstance(dtype, _TIMESTAMPS):
            raise ValueError(f"timestamp literal does not fit column {field.name} ({dtype.simpleString()})")
        lit = ntz_literal(value)
        return lit if isinstance(dtype, T.TimestampNTZType) else lit.cast("timestamp")
    if isinstance(value, str):
        if not isinstance(dtype, T.StringType):
            raise ValueError(f"string literal does not fit column {field.name} ({dtype.simpleString()})")
        return F.lit(value)
    if not isinstance(dtype, _NUMERIC):
        raise ValueError(f"numeric literal does not fit column {field.name} ({dtype.simpleString()})")
    if isinstance(value, int) and isinstance(dtype, _INTEGRAL):
        return F.lit(value).cast("bigint")
    return F.lit(value)


class Constraint:
    """A test on one column; subclasses build the boolean column."""

    def to_column(self, column: Column, field: T.StructField) -> Column:
        raise NotImplementedError


@dataclasses.dataclass(frozen=True)
class GreaterThan(Constraint):
    value: Any

    def to_column(self, column, field):
        return column > literal_for(field, self.value)


@dataclasses.dataclass(frozen=True)
class GreaterEqual(Constraint):
    value: Any

    def to_column(self, column, field):
        return column >= literal_for(field, self.value)


@dataclasses.dataclass(frozen=True)
class LessThan(Constraint):
    value: Any

    def to_column(self, column, field):
        return column < literal_for(field, self.value)


@dataclasses.dataclass(frozen=True)
class LessEqual(Constraint):
    value: Any

    def to_column(self, column, field):
        return column <= literal_for(field, self.value)


@dataclasses.dataclass(frozen=True)
class InRange(Constraint):
    """``low <= c < high`` by default; either end can be made exclusive or inclusive."""

    low: Any
    high: Any
    low_exclusive: bool = False
    high_exclusive: bool = True

    def to_column(self, column, field):
        low, high = literal_for(field, self.low), literal_for(field, self.high)
        above = column > low if self.low_exclusive else column >= low
        below = column < high if self.high_exclusive else column <= high
        return above & below


@dataclasses.dataclass(frozen=True)
class IsNull(Constraint):
    def to_column(self, column, field):
        return column.isNull()


@dataclasses.dataclass(frozen=True)
class NotNull(Constraint):
    def to_column(self, column, field):
        return column.isNotNull()


@dataclasses.dataclass(frozen=True)
class Predicate(Constraint):
    """A user predicate: any function from a column to a boolean column."""

    test: Callable[[Column], Column]

    def to_column(self, column, field):
        return self.test(column)


def constraint_column(df: DataFrame, name: str, value: Any) -> Column:
    """The boolean column for one criterion on column ``name`` of ``df``."""
    fields = {f.name: f for f in df.schema.fields}
    if name not in fields:
        raise ValueError(f"unknown column {name!r}; columns are {sorted(fields)}")
    field = fields[name]
    column = df[name]
    if value is None:
        return column.isNull()
    if isinstance(value, Constraint):
        return value.to_column(column, field)
    if isinstance(value, (list, tuple, set, frozenset)):
        literals = [literal_for(field, v) for v in value if v is not None]
        if not literals:
            return F.lit(False)
        return column.isin(*literals)
    if callable(value):
        return value(column)
    return column == literal_for(field, value)


def criteria_column(df: DataFrame, criteria: Mapping[str, Any]) -> Column:
    """AND of one constraint per column; no criteria is TRUE (every row)."""
    tests = [constraint_column(df, name, value) for name, value in criteria.items()]
    return functools.reduce(operator.and_, tests, F.lit(True))


def retrieve(df: DataFrame, **criteria: Any) -> DataFrame:
    """Rows of ``df`` for which every criterion is true (NULL fails a test)."""
    return df.filter(criteria_column(df, criteria))


def count_where(df: DataFrame, **criteria: Any) -> DataFrame:
    """One-row ``n``: how many rows match; 0 when none do."""
    return df.filter(criteria_column(df, criteria)).agg(F.count(F.lit(1)).alias("n"))


def project_columns(df: DataFrame, columns: Iterable[str] = ("id",)) -> DataFrame:
    """Only the named columns, values unchanged, repeats kept."""
    columns = list(columns)
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns {unknown}; columns are {df.columns}")
    return df.select(*columns)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows that remain after deleting those where ``predicate`` is true.

    A row whose predicate is NULL (unknown) stays.
    """
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def update_where(df: DataFrame, predicate: Column, values: Mapping[str, Any]) -> DataFrame:
    """Set constants (or column expressions) on every row where ``predicate`` holds.

    All new values are computed from the old row in one projection, so the
    predicate sees the values before the update.
    """
    fields = {f.name: f for f in df.schema.fields}
    changes = {}
    for name, value in values.items():
        if name not in fields:
            raise ValueError(f"unknown column {name!r}")
        new = value if isinstance(value, Column) else (
            F.lit(None).cast(fields[name].dataType) if value is None else literal_for(fields[name], value)
        )
        changes[name] = F.when(F.coalesce(predicate, F.lit(False)), new).otherwise(df[name]).cast(fields[name].dataType)
    return df.withColumns(changes)
