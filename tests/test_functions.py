"""Column functions on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.functions import (
    coerce_boolean,
    coerce_integer,
    compress_whitespace,
    normalize_title,
    strip_punctuation,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("title,key", [
    (" k-Means  Clustering Algorithms.  ", "kmeans clustering algorithms"),
    ("Why ?", "why "),
    ("a - b", "a b"),
    ("a\rb", "ab"),
    ("Naïve Bayes", "nave bayes"),
    ("深度", ""),
    ("\tTabbed\n", "tabbed"),
    ("No Break", "nobreak"),
    ("　Ideographic space　", "ideographic space"),
    ("It's  O'Brien's", "its obriens"),
    ("", ""),
])
def test_normalize_title(spark, title, key):
    assert one_column(spark, [title], normalize_title) == [key]


def test_compress_keeps_edges_and_unicode_spaces(spark):
    got = one_column(spark, ["  a \t\n b\x0b\x0cc\r ", "x  y"], compress_whitespace)
    assert got == [" a b c ", "x  y"]


def test_strip_punctuation(spark):
    got = one_column(spark, ["Naïve, Bayes!\r\n\t", "深度学习", None], strip_punctuation)
    assert got == ["Nave Bayes\n\t", "", None]


def cells(spark, pairs):
    return spark.createDataFrame([((k, t),) if k is not None else (None,) for k, t in pairs],
                                 "c struct<kind:string,text:string>")


def test_coerce_boolean(spark):
    pairs = [("int", "1"), ("float", "0.0"), ("bool", "true"), ("bool", "false"), ("string", " Yes "),
             ("string", "T"), ("string", ""), ("string", "no"), ("string", "1"), ("string", "maybe"),
             ("string", "this value is far too long"), ("other", "x"), (None, None)]
    got = [tuple(r) for r in cells(spark, pairs).select(coerce_boolean(F.col("c")).alias("r")).select("r.*").collect()]
    assert [g[0] for g in got] == [True, False, True, False, True, True, False, False, None, None, None, None, None]
    assert got[8][1] == 'Cannot convert value "1" to a boolean'
    assert got[10][1] == 'Cannot convert value "this value is far..." to a boolean'
    assert all(g[1] is not None for g in got[8:])
    assert all(g[1] is None for g in got[:8])


def test_coerce_integer(spark):
    pairs = [("int", "5"), ("string", "100"), ("string", " -7 "), ("float", "1.0"), ("bool", "true"),
             ("string", "bad"), ("float", "1.5"), ("string", "1.0"), ("string", ""), (None, None), ("other", "x")]
    got = [tuple(r) for r in cells(spark, pairs).select(coerce_integer(F.col("c")).alias("r")).select("r.*").collect()]
    assert [g[0] for g in got] == [5, 100, -7, 1, 1, None, None, None, None, None, None]
    assert got[5][1] == 'Cannot convert "bad" to an integer'
    assert got[6][1] == "Cannot convert floating-point number to integer - it would lose precision"
    assert all((g[0] is None) == (g[1] is not None) for g in got)
