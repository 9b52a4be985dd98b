"""Catalog queries: member filters, hydration, counts, lookups, staleness."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from quire.operators.predicates import criteria_column


# Dimension argument name -> (foreign key column, member struct fields).
DIMENSIONS = {
    "article_type": ("article_type_id", ["id", "name"]),
    "category": ("category_id", ["id", "name"]),
    "venue": ("venue_id", ["id", "name", "abbreviation"]),
}

HYDRATED_COLUMNS = [
    "id", "title", "abstract", "content", "year", "priority", "downloaded_as",
    "pdf_file", "summary", "is_read", "created_at", "last_updated_at",
    "last_indexed_at",
]


@dataclasses.dataclass(frozen=True)
class Member:
    """A dimension member as a value: id, name and (for venues) abbreviation."""

    id: int
    name: str
    abbreviation: str | None = None


def _member_id(value: Any, dimension: str) -> int:
    member_id = getattr(value, "id", None)
    if member_id is None and hasattr(value, "asDict"):
        member_id = value.asDict().get("id")
    if isinstance(value, (str, bytes, int, float)) or value is None or member_id is None:
        raise ValueError(f"{dimension} must be a member (or members), got {value!r}")
    return int(member_id)


def filter_articles(articles: DataFrame, **criteria: Any) -> DataFrame:
    """Articles matching every criterion.

    ``article_type``, ``category`` and ``venue`` take members rather than ids:
    a ``Member`` (or Row with an ``id``), a list of them, or a DataFrame of
    members, which becomes a semi-join. Giving a member criterion together with
    the id criterion of the same dimension is an error. ``is_read`` takes a
    boolean. Every other key is a column criterion (see ``predicates``).
    """
    plain = dict(criteria)
    member_joins: list[tuple[str, DataFrame]] = []
    member_tests: list[Column] = []
    for dimension, (key, _) in DIMENSIONS.items():
        if dimension not in plain:
            continue
        value = plain.pop(dimension)
        if key in plain:
            raise ValueError(f"give either {dimension} or {key}, not both")
        if isinstance(value, DataFrame):
            member_joins.append((key, value.select(F.col("id").alias(key)).distinct()))
            continue
        values = value if isinstance(value, (list, tuple, set, frozenset)) else [value]
        ids = [_member_id(v, dimension) for v in values]
        member_tests.append(F.col(key).isin(ids) if ids else F.lit(False))
    if "is_read" in plain:
        flag = plain.pop("is_read")
        if not isinstance(flag, bool):
            raise ValueError(f"is_read must be True or False, got {flag!r}")
        member_tests.append(F.col("is_read") == F.lit(flag))
    condition = criteria_column(articles, plain)
    for test in member_tests:
        condition = condition & test
    result = articles.filter(condition)
    for key, ids in member_joins:
        result = result.join(ids, key, "left_semi")
    return result


def member_structs(dimension: DataFrame, dimension_name: str) -> DataFrame:
    """Dimension as (foreign key, member struct), ready to join onto articles."""
    key, fields = DIMENSIONS[dimension_name]
    return dimension.select(F.col("id").alias(key), F.struct(*fields).alias(dimension_name))


def hydrate_articles(articles: DataFrame, article_types: DataFrame, categories: DataFrame,
                     venues: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace the three foreign keys by member structs.

    Each dimension is joined on id with a left join, so a NULL or dangling key
    gives a NULL struct and keeps the row. The struct is built before the join,
    so a miss is a NULL struct rather than a struct of NULLs.
    """
    columns = columns or HYDRATED_COLUMNS
    result = articles
    for name, dim in (("article_type", article_types), ("category", categories), ("venue", venues)):
        result = result.join(member_structs(dim, name), DIMENSIONS[name][0], "left")
    return result.select(*columns, "article_type", "category", "venue")


def need_reindexing(articles: DataFrame) -> DataFrame:
    """Ids never indexed or updated after their last indexing; equal times are fresh."""
    stale = F.col("last_indexed_at").isNull() | (F.col("last_updated_at") > F.col("last_indexed_at"))
    return articles.filter(stale).select("id")


def stale_condition() -> Column:
    return F.col("last_indexed_at").isNull() | (F.col("last_updated_at") > F.col("last_indexed_at"))


def lookup_by_id(articles: DataFrame, ids: DataFrame, columns: list[str]) -> DataFrame:
    """Rows for many requested ids at once: zero or one row per distinct id."""
    wanted = ids.select(F.col(ids.columns[0]).cast("bigint").alias("id"))
    return articles.join(wanted, "id", "left_semi").select(*columns)


def lookup_dimension(names: DataFrame, dimension: DataFrame, name_column: str = "name",
                     id_alias: str = "member_id") -> DataFrame:
    """Each distinct name with the id of the member named exactly so (the lowest of several), else NULL."""
    members = dimension.groupBy(F.col("name").alias(name_column)).agg(F.min("id").alias(id_alias))
    distinct_names = names.select(name_column).where(F.col(name_column).isNotNull()).distinct()
    return distinct_names.join(members, name_column, "left")


def lookup_venues(requests: DataFrame, venues: DataFrame) -> DataFrame:
    """The venue that each request (by, value) names, as a struct; NULL when there is none.

    ``by`` is 'id' or 'abbreviation' and ``value`` the id or abbreviation as text, which must match
    exactly. Of several venues with one abbreviation the lowest id is found.
    """
    member = F.struct(*DIMENSIONS["venue"][1])
    by_id = venues.select(F.lit("id").alias("by"), F.col("id").cast("string").alias("value"), member.alias("venue"))
    by_abbreviation = venues.where("abbreviation is not null").groupBy(F.col("abbreviation").alias("value")).agg(
        F.min_by(member, "id").alias("venue")).select(F.lit("abbreviation").alias("by"), "value", "venue")
    return requests.select("by", "value").distinct().join(by_id.unionByName(by_abbreviation), ["by", "value"], "left")


def count_references(articles: DataFrame, dimensions: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """For every member of every dimension, how many articles refer to it (0 included).

    ``dimensions`` maps a table name to (dimension, foreign key column). The
    foreign keys are unpivoted in one scan of the fact table and counted per
    (table, id) with partial aggregation, so only one small row per
    referenced member meets the dimensions.
    """
    refs = F.explode(F.array(*[F.struct(F.lit(t).alias("table_name"), F.col(k).alias("id"))
                               for t, (_, k) in dimensions.items()])).alias("ref")
    counts = (articles.select(refs).select("ref.*").where(F.col("id").isNotNull())
              .groupBy("table_name", "id").agg(F.count(F.lit(1)).alias("n")))
    members = None
    for table_name, (dim, _) in dimensions.items():
        part = dim.select(F.lit(table_name).alias("table_name"), "id", "name")
        members = part if members is None else members.unionByName(part)
    return members.join(counts, ["table_name", "id"], "left").select(
        "table_name", "id", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def count_criteria(df: DataFrame, criteria: Mapping[str, Column]) -> DataFrame:
    """One row per named criterion with its match count, all from a single scan."""
    counts = df.agg(*[F.count_if(F.coalesce(test, F.lit(False))).alias(f"c{i}") for i, test in enumerate(criteria.values())])
    pairs = ", ".join(f"'{name}', c{i}" for i, name in enumerate(criteria))
    return counts.selectExpr(f"stack({len(criteria)}, {pairs}) as (criterion, n)").select(
        "criterion", F.col("n").cast("bigint").alias("n"))


def dangling_references(articles: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """(article id, column, value) for each non-NULL foreign key naming no member.

    ``dimensions`` maps a foreign key column to its dimension. The keys are
    unpivoted in one scan and anti-joined against the member ids.
    """
    keys = list(dimensions)
    unpivoted = articles.select(
        "id",
        F.explode(F.array(*[F.struct(F.lit(k).alias("column"), F.col(k).alias("value")) for k in keys])).alias("ref"),
    ).select("id", "ref.column", "ref.value").where(F.col("value").isNotNull())
    members = None
    for key, dim in dimensions.items():
        part = dim.select(F.lit(key).alias("column"), F.col("id").alias("value"))
        members = part if members is None else members.unionByName(part)
    return unpivoted.join(members, ["column", "value"], "left_anti").select("id", "column", "value")


def venue_year_overview(articles: DataFrame, venues: DataFrame) -> DataFrame:
    """Per (venue, year): article count, how many are read and how many need reindexing.

    One scan of the fact table aggregated per partition key (partial
    aggregation first, so a crowded venue and year costs no more than any
    other); the small venue dimension is joined to the aggregate afterwards.
    NULL venue or year form their own groups.
    """
    counts = articles.groupBy("venue_id", "year").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.coalesce(F.col("is_read"), F.lit(False))).alias("read"),
        F.count_if(stale_condition()).alias("stale"),
    )
    names = venues.select(F.col("id").alias("venue_id"), "abbreviation")
    joined = counts.join(names, "venue_id", "left")
    return joined.select(
        "venue_id", "abbreviation", "year",
        *[F.col(c).cast("bigint").alias(c) for c in ("articles", "read", "stale")],
        (F.col("read") / F.col("articles")).alias("read_share"),
        (F.col("stale") / F.col("articles")).alias("stale_share"),
    )
