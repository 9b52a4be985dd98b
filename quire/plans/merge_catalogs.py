"""Merging a second catalog, which numbers its members its own way, into the first."""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.catalog import Catalog
from quire.operators.dimensions import grow_members
from quire.operators.merge import upsert_articles
from quire.schemas import ARTICLE_USER_FIELDS

# The members' table of each reference of an article.
MEMBER_TABLES = {"article_type_id": "article_types", "category_id": "categories", "venue_id": "venues"}


@dataclasses.dataclass(frozen=True)
class CatalogMerge:
    catalog: Catalog
    outcomes: DataFrame
    touched: DataFrame


def merge_catalogs(catalog: Catalog, other: Catalog, now: _dt.datetime) -> CatalogMerge:
    """Members of ``other`` are found by their exact name or added, then its articles merge on the natural key.

    New members follow the order of their old ids and keep their other columns. An
    article's references follow its members; those that name none become NULL. Outcomes
    hold one row per article of ``other``: its id as source_id, status and article_id as in
    ``upsert_articles``, and the references it has now.
    """
    articles = other.articles.select(F.col("id").alias("source_id"), *ARTICLE_USER_FIELDS)
    for key, name in MEMBER_TABLES.items():
        members = other.tables()[name].withColumnRenamed("id", "old_id")
        grown = grow_members(catalog.tables()[name], catalog.id_counters, name, members, ["old_id"])
        catalog = catalog.replace(**{name: grown.members, "id_counters": grown.id_counters})
        ids = grown.members.groupBy("name").agg(F.min("id").alias("_new"))
        moved = members.join(ids, "name").select(F.col("old_id").alias(key), "_new")
        articles = articles.join(moved, key, "left").drop(key).withColumnRenamed("_new", key)
    merged = upsert_articles(catalog.articles, catalog.id_counters, articles, ["source_id"], now, tags=["source_id", *MEMBER_TABLES])
    outcomes = merged.outcomes.select("source_id", "status", "article_id", *MEMBER_TABLES)
    return CatalogMerge(catalog.replace(articles=merged.articles, id_counters=merged.id_counters), outcomes, merged.touched)
