"""Decoded spreadsheet rows: distinct data rows, cells by name, sheet layouts.

A delivered row carries its sheet's header, so every lookup below is a
per-row array expression: no join, no shuffle beyond de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_KEY = ["workbook", "sheet_index", "row_index"]


def data_rows(sheet_rows: DataFrame) -> DataFrame:
    """Distinct data rows (row 1 is the header, so data starts at row 2).

    Deliveries that repeat a (workbook, sheet_index, row_index) are exact
    copies, so keeping any one of them is deterministic.
    """
    return sheet_rows.where(F.col("row_index") >= 2).dropDuplicates(ROW_KEY)


def header_position(name: str | Column, header: str = "header") -> Column:
    """0-based position of the last header equal to ``name``; NULL if absent."""
    name_col = F.lit(name) if isinstance(name, str) else name
    from_end = F.array_position(F.reverse(F.col(header)), name_col)
    return F.when(from_end > 0, (F.size(F.col(header)) - from_end).cast("int"))


def cell(name: str | Column, cells: str = "cells", header: str = "header") -> Column:
    """The cell under header ``name`` (last duplicate wins); NULL for a short row."""
    return F.get(F.col(cells), header_position(name, header))


def cell_text(name: str) -> Column:
    return cell(name)["text"]


def cell_at(position: int, cells: str = "cells") -> Column:
    """Cell by 0-based position; negative positions count from the end."""
    index = F.lit(position) if position >= 0 else F.size(F.col(cells)) + F.lit(position)
    return F.when(index >= 0, F.get(F.col(cells), index.cast("int")))


def rows_as_maps(sheet_rows: DataFrame) -> DataFrame:
    """One record per data row with ``fields`` and ``kinds`` maps keyed by header name.

    For a repeated header name the last position wins, a short row gives NULL
    for the missing names and cells beyond the header are dropped.
    """
    names = F.array_distinct(F.filter(F.col("header"), lambda h: h.isNotNull()))

    def values(part: str) -> Column:
        return F.transform(names, lambda n: F.get(F.col("cells"), header_position(n))[part])

    return data_rows(sheet_rows).select(
        "workbook", "sheet", "sheet_index", "row_index",
        F.map_from_arrays(names, values("text")).alias("fields"),
        F.map_from_arrays(names, values("kind")).alias("kinds"),
    )


def describe_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Layout of every delivered sheet: name, header, width, data rows, duplicates."""
    per_sheet = sheet_rows.groupBy("workbook", "sheet_index").agg(
        F.min_by("sheet", "row_index").alias("sheet"),
        F.min_by("header", "row_index").alias("header"),
        F.count_distinct("row_index").alias("num_rows"),
    )
    repeated = F.filter(F.col("header"), lambda h: F.size(F.filter(F.col("header"), lambda x: x == h)) > 1)
    # A workbook has a handful of sheets, so this window's groups stay small.
    per_workbook = Window.partitionBy("workbook")
    return per_sheet.select(
        "workbook",
        "sheet_index",
        "sheet",
        "header",
        F.size("header").alias("num_columns"),
        F.col("num_rows").cast("bigint").alias("num_rows"),
        F.array_sort(F.array_distinct(repeated)).alias("duplicate_headers"),
        F.count(F.lit(1)).over(per_workbook).cast("int").alias("workbook_sheets"),
    )


def select_cells(sheet_rows: DataFrame, name: str = "TITLE") -> DataFrame:
    """Per distinct row: the cell under ``name`` and the first cell, unchanged."""
    return data_rows(sheet_rows).select(
        "workbook", "sheet_index", "row_index",
        cell(name).alias("title"),
        cell_at(0).alias("first"),
    )
