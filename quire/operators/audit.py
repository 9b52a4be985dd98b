"""Catalog health reports: duplicate natural keys and empty title keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import normalize_title


def find_duplicate_keys(articles: DataFrame) -> DataFrame:
    """Natural keys (stored normalized_title, year, venue_id) held by 2+ articles.

    Rows with a NULL year or venue_id form no key. ``ids`` lists the holders in
    ascending order; ``collect_list`` aggregates partially per task first.
    """
    keyed = articles.where(F.col("year").isNotNull() & F.col("venue_id").isNotNull())
    grouped = keyed.groupBy("normalized_title", "year", "venue_id").agg(
        F.count(F.lit(1)).alias("n"), F.collect_list("id").alias("ids"))
    return grouped.where(F.col("n") >= 2).select(
        "normalized_title", "year", "venue_id", "n", F.array_sort("ids").alias("ids"))


def empty_key_titles(articles: DataFrame) -> DataFrame:
    """Articles whose title normalises to '' and how many share their year and venue.

    NULL year or venue_id form a group of their own, as in GROUP BY.
    """
    empty = articles.where(normalize_title("title") == "").select("id", "title", "year", "venue_id")
    sizes = empty.groupBy("year", "venue_id").agg(F.count(F.lit(1)).alias("colliding"))
    cond = empty["year"].eqNullSafe(sizes["year"]) & empty["venue_id"].eqNullSafe(sizes["venue_id"])
    return empty.join(sizes, cond, "inner").select(empty["id"], empty["title"], F.col("colliding").cast("bigint"))
