"""The catalog as spreadsheets that can be edited and imported again: one workbook per venue and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.catalog import Catalog
from quire.operators.ids import number_rows
from quire.plans.specs import MIN_YEAR

SHEET = "Papers"
HEADER = ["TITLE", "PRIORITY", "DOWNLOADED_AS", "TYPE", "AREA", "IS_READ", "ABSTRACT", "SUMMARY"]


def _cell(text: Column | str, kind: str = "string", default: str = "") -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.struct(F.lit(kind).alias("kind"), F.coalesce(text.cast("string"), F.lit(default)).alias("text"))


def export_articles(catalog: Catalog) -> DataFrame:
    """(id, workbook, row_index, cells) for every article; rows are numbered from 2 in order of id.

    NULL values and unknown members become what the importer takes for a missing cell: 0, false or ''. An
    article that no import would accept, for want of a title, a year or a venue with an
    abbreviation, has no workbook, row or cells.
    """
    venues = catalog.venues.select(F.col("id").alias("venue_id"), "abbreviation")
    types = catalog.article_types.select(F.col("id").alias("article_type_id"), F.col("name").alias("type_name"))
    areas = catalog.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    workbook = F.concat("abbreviation", F.lit("_"), F.col("year").cast("string"), F.lit(".ods"))
    accepted = catalog.articles.where((F.col("title") != "") & (F.col("year") >= MIN_YEAR)).join(venues, "venue_id")
    places = number_rows(accepted.select("id", workbook.alias("workbook")).where("workbook is not null"),
                         ["id"], 2, "row_index", within=["workbook"])
    cells = F.array(_cell("title"), _cell("priority", "int", "0"), _cell("downloaded_as"), _cell("type_name"), _cell("category_name"),
                    _cell("is_read", "bool", "false"), _cell("abstract"), _cell("summary"))
    rows = catalog.articles.join(types, "article_type_id", "left").join(areas, "category_id", "left").select("id", cells.alias("cells"))
    return rows.join(places, "id", "left").select(
        "id", "workbook", F.col("row_index").cast("int").alias("row_index"), F.when(F.col("workbook").isNotNull(), F.col("cells")).alias("cells"))


def as_sheet_rows(exported: DataFrame) -> DataFrame:
    """The exported rows that have a workbook, in the form in which decoded sheets arrive."""
    return exported.where("workbook is not null").select(
        "workbook", F.lit(SHEET).alias("sheet"), F.lit(0).alias("sheet_index"), "row_index",
        F.array(*[F.lit(name) for name in HEADER]).alias("header"), "cells")
