"""From import specs and delivered sheet rows to mapped, checked article rows.

An import group names a workbook, its papers sheet (and optionally a
summaries sheet), a venue, a year, content directories searched in order and
an abstracts listing. Each distinct data row of a papers sheet becomes one
mapped row. Everything here is joins on small keys plus per-row expressions.

A group may say where its fields come from, in an array ``field_sources`` of (field,
kind, value): a sheet COLUMN under another header, a CONSTANT, a LINE of the document, or,
for the summary, the summaries sheet's ROW at the same position. Fields it does not
name come from their usual headers. All groups are mapped in one plan whatever their sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.coerce import coerce_boolean, coerce_integer
from quire.functions.convert import pdf_file_name
from quire.functions.text import normalize_title
from quire.operators.ids import number_rows
from quire.sources.abstracts import dedupe_abstracts, read_abstracts
from quire.sources.documents import extract_documents, latest_bodies
from quire.sources.sheets import cell, cell_text, data_rows
from quire.session import checkpoint

GROUP_KEY = ["batch_id", "group_rank"]
ROW_KEY = ["batch_id", "group_rank", "row_index"]
IMPORT_ORDER = ["batch_received_at", "batch_id", "group_rank", "row_index"]

COLUMN, CONSTANT, LINE, ROW = "column", "constant", "line", "row"
FIELD_SOURCES = "array<struct<field:string,kind:string,value:string>>"


def distinct_groups(import_groups: DataFrame) -> DataFrame:
    """One row per (batch_id, group_rank), with the batch's arrival time.

    Repeated deliveries of a group are exact copies, so any one is kept. A
    batch arrives when its first group does.
    """
    groups = import_groups.dropDuplicates(GROUP_KEY)
    if "field_sources" not in groups.columns:
        groups = groups.withColumn("field_sources", F.lit(None).cast(FIELD_SOURCES))
    arrivals = groups.groupBy("batch_id").agg(F.min("received_at").alias("batch_received_at"))
    return groups.join(arrivals, "batch_id")


def _sheet_rows_of(groups: DataFrame, sheet_rows: DataFrame, sheet_column: str) -> DataFrame:
    wanted = groups.where(F.col(sheet_column).isNotNull()).select(
        *GROUP_KEY, "workbook", F.col(sheet_column).alias("sheet"))
    delivered = sheet_rows.join(wanted.select("workbook", "sheet").distinct(), ["workbook", "sheet"], "left_semi")
    return data_rows(delivered).join(wanted, ["workbook", "sheet"])


def paper_rows(groups: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Distinct data rows of each group's papers sheet, tagged with the group."""
    rows = _sheet_rows_of(groups, sheet_rows, "papers_sheet")
    return rows.join(groups.drop("workbook"), GROUP_KEY)


def union_groups(groups: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Rows of all groups of each batch stacked, numbered by (group_rank, row_index)."""
    rows = paper_rows(groups, sheet_rows).select(*ROW_KEY, cell_text("TITLE").alias("title"))
    numbered = number_rows(rows, ["group_rank", "row_index"], 1, id_col="order_in_batch", within=["batch_id"])
    return numbered.select(*ROW_KEY, "order_in_batch", "title")


def field_source(field: str) -> Column:
    """The group's own source of a field; NULL where it names none."""
    return F.get(F.filter("field_sources", lambda s: s["field"] == field), F.lit(0))


def source_value(field: str, kind: str) -> Column:
    """What the group's source of a field names, if it is of this kind; else NULL."""
    source = field_source(field)
    return F.when(source["kind"] == kind, source["value"])


def sourced_cell(field: str, header: str | None = None) -> Column:
    """A field's cell: the group's constant as a text cell, or the cell under its own or the usual header."""
    constant = source_value(field, CONSTANT)
    return F.when(constant.isNotNull(), F.struct(F.lit("string").alias("kind"), constant.alias("text"))).otherwise(
        cell(F.coalesce(source_value(field, COLUMN), F.lit(header))))


def given_text(field: str) -> Column:
    """A text that the group takes from a constant or a sheet column ('' where a row has none); else NULL."""
    return F.when(field_source(field)["kind"].isin(CONSTANT, COLUMN), F.coalesce(sourced_cell(field)["text"], F.lit("")))


def base_fields(rows: DataFrame, keep_cells: bool = False) -> DataFrame:
    """Raw field values of each paper row, with the row's ``header`` and ``cells`` if they are to be kept.

    ``given_abstract`` and ``given_summary`` are those that the group takes from the sheet itself.
    """
    downloaded = sourced_cell("downloaded_as", "DOWNLOADED_AS")["text"]
    return rows.select(
        *ROW_KEY, "sheet", "batch_received_at", "workbook", "year", "venue_abbreviation", "content_dirs",
        "abstracts_path", "field_sources", *(["header", "cells"] if keep_cells else []),
        sourced_cell("title", "TITLE")["text"].alias("title"),
        sourced_cell("priority", "PRIORITY").alias("priority"),
        F.when(downloaded != "", downloaded).alias("downloaded_as"),
        F.coalesce(sourced_cell("type_name", "TYPE")["text"], F.lit("")).alias("type_name"),
        F.coalesce(sourced_cell("category_name", "AREA")["text"], F.lit("")).alias("category_name"),
        sourced_cell("is_read", "IS_READ").alias("is_read"),
        given_text("abstract").alias("given_abstract"),
        given_text("summary").alias("given_summary"),
    )


def listing_records(groups: DataFrame, abstract_files: DataFrame) -> DataFrame:
    """Parsed records of every listing some group names (files are read once)."""
    listings = groups.where(F.col("abstracts_path").isNotNull()).select(F.col("abstracts_path").alias("path")).distinct()
    return read_abstracts(abstract_files.join(listings, "path", "left_semi"))


def with_abstracts(rows: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``abstract``, the deduplicated listing body whose key equals the title's key, and ``abstract_matched``."""
    bodies = dedupe_abstracts(records).select(
        F.col("path").alias("abstracts_path"), F.col("normalized_title").alias("_key"), F.col("body").alias("_body"),
        F.lit(True).alias("_found"))
    joined = rows.withColumn("_key", normalize_title("title")).join(bodies, ["abstracts_path", "_key"], "left")
    return joined.withColumns({"abstract": F.coalesce("_body", F.lit("")),
                               "abstract_matched": F.coalesce("_found", F.lit(False))}).drop("_key", "_body", "_found")


def abstract_matches(base: DataFrame, abstract_files: DataFrame) -> DataFrame:
    """Per row: its abstract, and whether the listing has its title."""
    found = with_abstracts(base, listing_records(base, abstract_files))
    return found.select(*ROW_KEY, "abstract", F.col("abstract_matched").alias("matched"))


def with_summaries(rows: DataFrame, groups: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Add ``summary``, that of the highest summary-sheet row whose title key matches, and ``summary_matched``."""
    summaries = _sheet_rows_of(groups, sheet_rows, "summaries_sheet").select(
        *GROUP_KEY, "row_index", normalize_title(cell_text("TITLE")).alias("_key"), cell_text("SUMMARY").alias("_summary"))
    best = summaries.where(F.col("_key").isNotNull()).groupBy(*GROUP_KEY, "_key").agg(
        F.max_by("_summary", "row_index").alias("_summary"), F.lit(True).alias("_found"))
    joined = rows.withColumn("_key", normalize_title("title")).join(best, [*GROUP_KEY, "_key"], "left")
    return joined.withColumns({"summary": F.coalesce("_summary", F.lit("")),
                               "summary_matched": F.coalesce("_found", F.lit(False))}).drop("_key", "_summary", "_found")


def summaries_by_row(rows: DataFrame, groups: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Add ``summary_at_row``: the text in the summaries sheet's row of the same number, for groups that ask for it."""
    asking = groups.where(field_source("summary")["kind"] == ROW)
    found = _sheet_rows_of(asking, sheet_rows, "summaries_sheet").select(*ROW_KEY, cell_text("SUMMARY").alias("summary_at_row"))
    return rows.join(found, ROW_KEY, "left")


def summary_matches(base: DataFrame, groups: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Per row: its summary, and whether the summaries sheet has its title."""
    found = with_summaries(base, groups, sheet_rows)
    return found.select(*ROW_KEY, "summary", F.col("summary_matched").alias("matched"))


def with_files(rows: DataFrame, document_files: DataFrame) -> DataFrame:
    """Add ``file_name``, from the stem, and ``pdf_file``, its path in the first content directory that holds it.

    A row is tried once for each of its directories and comes back as one, so
    nothing is joined back to it.
    """
    stem = F.col("downloaded_as")
    name = F.when(stem != "", pdf_file_name(stem))
    tries = rows.withColumn("file_name", name).select("*", F.posexplode_outer(F.when(
        F.col("file_name").isNotNull(), F.col("content_dirs"))).alias("_rank", "_dir"))
    tries = _spread(tries.withColumn("_path", F.concat("_dir", F.lit("/"), "file_name")), "_path")
    present = document_files.select(F.col("path").alias("_path"), F.lit(False).alias("_spread")).distinct().withColumn("_present", F.lit(True))
    tries = tries.join(present, ["_path", "_spread"], "left")
    others = [c for c in [*rows.columns, "file_name"] if c not in ROW_KEY]
    found = tries.groupBy(*ROW_KEY).agg(F.first(F.struct(*others)).alias("_row"),
                                        F.min(F.when(F.col("_present"), F.struct("_rank", "_path"))).alias("_best"))
    return found.select(*ROW_KEY, "_row.*", F.col("_best._path").alias("pdf_file"))


def _spread(rows: DataFrame, key: str) -> DataFrame:
    """Put the row's own key where ``key`` is NULL, marked by ``_spread``, so that such rows do not meet in one task of a join."""
    return rows.withColumn("_spread", F.col(key).isNull()).withColumn(key, F.coalesce(key, F.concat_ws(" ", *ROW_KEY)))


def file_matches(base: DataFrame, document_files: DataFrame) -> DataFrame:
    """Per row: file name from the stem and the first content directory holding it."""
    rows = base.select(*ROW_KEY, "downloaded_as", "content_dirs")
    return with_files(rows, document_files).select(*ROW_KEY, "file_name", "pdf_file", "content_dirs")


def map_fields(groups: DataFrame, sheet_rows: DataFrame, abstract_files: DataFrame, document_files: DataFrame,
               extractor=None, records: DataFrame | None = None, keep_cells: bool = False) -> DataFrame:
    """Every paper row with its raw fields, abstract, summary, file and content.

    Everything is looked up on the rows themselves. They are materialised once, with their
    files, so that only documents which some row names are extracted.
    """
    base = checkpoint(with_files(base_fields(paper_rows(groups, sheet_rows), keep_cells), document_files))
    if records is None:
        records = listing_records(base, abstract_files)
    wanted = base.where(F.col("pdf_file").isNotNull()).select(F.col("pdf_file").alias("path")).distinct()
    landed = document_files.join(wanted, "path", "left_semi")
    bodies = latest_bodies(extract_documents(landed, extractor)).select(
        F.col("path").alias("_file"), F.lit(False).alias("_spread"), F.col("body").alias("content"))
    described = with_summaries(with_abstracts(base, records), groups, sheet_rows)
    described = _spread(summaries_by_row(described, groups, sheet_rows).withColumn("_file", F.col("pdf_file")), "_file")
    mapped = described.join(bodies, ["_file", "_spread"], "left").withColumn("content", F.coalesce("content", F.lit("")))
    return mapped.withColumns(_final_texts()).drop(
        "_file", "_spread", "abstract_matched", "summary_matched", "given_abstract", "given_summary", "summary_at_row")


def _final_texts() -> dict[str, Column]:
    """Title, abstract and summary from the group's own sources, where it names any."""

    def line(field: str) -> Column:
        number = source_value(field, LINE).cast("int")
        return F.when(number.isNotNull(), F.coalesce(F.get(F.split("content", "\n", -1), number - 1), F.lit("")))

    at_row = F.when(field_source("summary")["kind"] == ROW, F.coalesce("summary_at_row", F.lit("")))
    return {"title": F.coalesce(line("title"), "title"),
            "abstract": F.coalesce(line("abstract"), "given_abstract", "abstract"),
            "summary": F.coalesce(at_row, line("summary"), "given_summary", "summary")}


def with_fields(mapped: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Fill article fields from user expressions over the mapped row.

    Each expression may use every mapped column, the document (``content``, ``pdf_file``) and,
    if the rows were mapped with ``keep_cells``, the sheet row (``header``, ``cells``). All are
    evaluated against the row before any of them is applied. For values to be set
    only when an article is written without them, see ``stamp_for_write``.
    """
    return mapped.withColumns(fields)


MAPPED_COLUMNS = ["batch_id", "group_rank", "row_index", "title", "priority", "downloaded_as", "type_name",
                  "category_name", "is_read", "abstract", "summary", "pdf_file", "content"]


def with_venue(mapped: DataFrame, venues: DataFrame) -> DataFrame:
    """Attach the id of the venue whose abbreviation equals the group's exactly."""
    ids = venues.where(F.col("abbreviation").isNotNull()).groupBy(
        F.col("abbreviation").alias("venue_abbreviation")).agg(F.min("id").alias("venue_id"))
    return mapped.join(ids, "venue_abbreviation", "left")


def missing_required() -> Column:
    """Names of the missing required fields (NULL, '' or 0), in order title, year, venue."""
    title = F.col("title")
    return F.array_compact(F.array(
        F.when(title.isNull() | (title == ""), F.lit("title")),
        F.when(F.coalesce(F.col("year"), F.lit(0)) == 0, F.lit("year")),
        F.when(F.coalesce(F.col("venue_id"), F.lit(0)) == 0, F.lit("venue")),
    ))


def checked_rows(mapped_with_venue: DataFrame) -> DataFrame:
    """Add coerced priority and is_read and the first failing check, if any.

    Checks run in order priority, is_read, required; ``field`` and ``reason``
    name the first failure (NULL when the row passes).
    """
    df = mapped_with_venue.withColumns({
        "_priority": coerce_integer(F.col("priority")),
        "_is_read": coerce_boolean(F.col("is_read")),
        "missing": missing_required(),
    })
    field = (F.when(F.col("_priority.error").isNotNull(), F.lit("priority"))
             .when(F.col("_is_read.error").isNotNull(), F.lit("is_read"))
             .when(F.size("missing") > 0, F.lit("required")))
    reason = (F.when(F.col("_priority.error").isNotNull(), F.col("_priority.error"))
              .when(F.col("_is_read.error").isNotNull(), F.col("_is_read.error"))
              .when(F.size("missing") > 0, F.array_join("missing", ", ")))
    return df.withColumns({"field": field, "reason": reason})
