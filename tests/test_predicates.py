"""Criteria, member filters and bulk predicates on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.operators.predicates import (
    GreaterEqual,
    GreaterThan,
    InRange,
    IsNull,
    LessEqual,
    LessThan,
    NotNull,
    Predicate,
    count_where,
    delete_where,
    project_columns,
    retrieve,
    update_where,
)
from quire.operators.query import Member, filter_articles, need_reindexing

ROWS = [
    (1, "O'Brien", 2018, 9, False, dt.datetime(2018, 10, 12, 3, 22, 19), dt.datetime(2018, 10, 12, 4, 1), 1, 1),
    (2, "b", 2017, 11, True, dt.datetime(2017, 10, 8, 9, 10, 11), dt.datetime(2017, 10, 8, 9, 10, 11), 2, 3),
    (3, "c", 2018, 5, False, dt.datetime(2018, 6, 3, 15, 34, 19), dt.datetime(2018, 6, 2, 12), 1, 3),
    (4, "d", 2016, 3, True, dt.datetime(2018, 7, 1, 19, 15, 13), None, 3, 2),
    (5, "e", None, None, None, dt.datetime(2019, 1, 1), None, None, None),
]
SCHEMA = ("id bigint, title string, year int, priority bigint, is_read boolean, last_updated_at timestamp_ntz, "
          "last_indexed_at timestamp_ntz, article_type_id bigint, venue_id bigint")


@pytest.fixture(scope="module")
def arts(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_no_criteria_returns_all(arts):
    assert ids(retrieve(arts)) == [1, 2, 3, 4, 5]


def test_equality_list_null(arts):
    assert ids(retrieve(arts, title="O'Brien")) == [1]
    assert ids(retrieve(arts, venue_id=[3, 3, None])) == [2, 3]
    assert ids(retrieve(arts, venue_id=[])) == []
    assert ids(retrieve(arts, priority=None)) == [5]
    assert ids(retrieve(arts, priority=IsNull())) == [5]
    assert ids(retrieve(arts, last_indexed_at=NotNull())) == [1, 2, 3]


def test_bounds(arts):
    assert ids(retrieve(arts, priority=GreaterThan(5))) == [1, 2]
    assert ids(retrieve(arts, priority=GreaterEqual(5))) == [1, 2, 3]
    assert ids(retrieve(arts, year=LessThan(2017))) == [4]
    assert ids(retrieve(arts, year=LessEqual(2017))) == [2, 4]
    assert ids(retrieve(arts, year=InRange(2017, 2018))) == [2]
    assert ids(retrieve(arts, year=InRange(2017, 2018, high_exclusive=False))) == [1, 2, 3]
    assert ids(retrieve(arts, year=InRange(2017, 2018, low_exclusive=True, high_exclusive=False))) == [1, 3]
    assert ids(retrieve(arts, last_indexed_at=GreaterEqual(dt.datetime(2018, 9, 1)))) == [1]


def test_user_predicate_joins_the_and(arts):
    long_title = Predicate(lambda c: F.length(c) > 3)
    assert ids(retrieve(arts, title=long_title, year=2018)) == [1]


@pytest.mark.parametrize("criteria", [
    {"nope": 1}, {"year": "2018"}, {"title": 3}, {"year": True}, {"year": dt.date(2018, 1, 1)},
    {"last_updated_at": 5},
])
def test_bad_criteria_raise_before_running(arts, criteria):
    with pytest.raises(ValueError):
        retrieve(arts, **criteria)


def test_member_filters(arts, spark):
    assert ids(filter_articles(arts, article_type=[Member(1, "Oral"), Member(3, "Spotlight")])) == [1, 3, 4]
    members = spark.createDataFrame([(2, "Poster")], "id bigint, name string")
    assert ids(filter_articles(arts, article_type=members)) == [2]
    assert ids(filter_articles(arts, is_read=False)) == [1, 3]
    with pytest.raises(ValueError):
        filter_articles(arts, article_type=Member(1, "Oral"), article_type_id=1)
    for bad in (None, 1, "Oral"):
        with pytest.raises(ValueError):
            filter_articles(arts, venue=bad)


def test_counts_and_staleness(arts):
    assert count_where(arts, is_read=True).first().n == 2
    assert count_where(arts, priority=GreaterThan(100)).first().n == 0
    assert ids(need_reindexing(arts)) == [3, 4, 5]


def test_project_columns(arts):
    assert project_columns(arts).columns == ["id"]
    with pytest.raises(ValueError):
        project_columns(arts, ["id", "missing"])


def test_delete_keeps_unknown(arts):
    left = delete_where(arts, (F.col("priority") > 10) | (F.col("year") < 2017))
    assert ids(left) == [1, 3, 5]


def test_update_where_sees_old_values(arts):
    now = dt.datetime(2030, 1, 1)
    stale = F.col("last_indexed_at").isNull() | (F.col("last_updated_at") > F.col("last_indexed_at"))
    out = update_where(arts, stale, {"last_indexed_at": now})
    assert ids(need_reindexing(out)) == []
    assert {r.id: r.last_indexed_at for r in out.collect()}[1] == dt.datetime(2018, 10, 12, 4, 1)
