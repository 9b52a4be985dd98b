"""Listings, sheet rows and documents built here, with odd rows."""

from __future__ import annotations

import datetime as dt

from quire.sources import abstracts, sheets

# A made-up listing for the test, in the usual layout.
LISTING = (
    "\n  \n#101 [Poster] A Title\n  First Author · Second Author\n  First body line.\n    Second body line.\n\n"
    "#102 A Title Without A Tag\n  Only Author\n  One body line.\n"
    "#103 [Oral]Squeezed  \r\n  Someone\r\n  Body with CR\r\n"
)


def records(spark, files):
    df = spark.createDataFrame(files, "path string, text string")
    return sorted((tuple(r) for r in abstracts.read_abstracts(df).collect()), key=lambda r: (r[0], r[1]))


def test_listing_records(spark):
    got = records(spark, [("a.txt", LISTING)])
    assert got == [
        ("a.txt", 3, "A Title", [], "First body line.\n    Second body line.", None),
        ("a.txt", 8, "A Title Without A Tag", [], "One body line.", None),
        ("a.txt", 11, "Squeezed", [], "Body with CR", None),
    ]


def test_empty_and_blank_listings_give_nothing(spark):
    assert records(spark, [("e.txt", ""), ("b.txt", "\n   \n\n")]) == []


def test_malformed_title_stops_the_file(spark):
    text = "#1 Good\n  authors\n  body\nNo hash here\n  x\n#3 Never read\n  y\n"
    got = records(spark, [("m.txt", text)])
    assert got[0][:3] == ("m.txt", 1, "Good")
    assert got[1][0:2] == ("m.txt", 4) and got[1][2] is None and got[1][4] is None
    assert got[1][5] == "Error on line 4 of m.txt: Abstract title is missing"
    assert len(got) == 2


def test_empty_title_is_an_error(spark):
    got = records(spark, [("t.txt", "#7 [tag]   \n  a\n")])
    assert got[0][5] is not None and got[0][2] is None


def test_dedupe_keeps_last_record_per_key(spark):
    text = "#1 Deep Nets\n  a\n  first\n#2 deep  nets!\n  b\n  second\n#3 Other\n  c\n  third\n"
    df = spark.createDataFrame([("d.txt", text)], "path string, text string")
    got = sorted(tuple(r) for r in abstracts.dedupe_abstracts(abstracts.read_abstracts(df)).collect())
    assert got == [("d.txt", "deep nets", 4, "second"), ("d.txt", "other", 7, "third")]


def sheet(spark, rows):
    return spark.createDataFrame(rows, "workbook string, sheet string, sheet_index int, row_index int, "
                                       "header array<string>, cells array<struct<kind:string,text:string>>")


HEADER = ["TITLE", "PRIORITY", "TITLE"]
ROWS = [
    ("w", "Papers", 0, 2, HEADER, [("string", "first"), ("int", "3"), ("string", "second")]),
    ("w", "Papers", 0, 2, HEADER, [("string", "first"), ("int", "3"), ("string", "second")]),
    ("w", "Papers", 0, 3, HEADER, [("string", "short")]),
    ("w", "Papers", 0, 4, HEADER, [("string", "a"), ("int", "1"), ("string", "b"), ("string", "extra")]),
    ("w", "Other", 1, 2, ["X"], [("string", "1")]),
]


def test_rows_as_maps(spark):
    got = {r.row_index: (r.fields, r.kinds) for r in sheets.rows_as_maps(sheet(spark, ROWS)).collect()
           if r.sheet == "Papers"}
    assert got[2][0] == {"TITLE": "second", "PRIORITY": "3"}
    assert got[3][0] == {"TITLE": None, "PRIORITY": None}
    assert got[4][0] == {"TITLE": "b", "PRIORITY": "1"}
    assert got[2][1] == {"TITLE": "string", "PRIORITY": "int"}


def test_describe_sheets(spark):
    got = {r.sheet: r for r in sheets.describe_sheets(sheet(spark, ROWS)).collect()}
    assert got["Papers"].num_rows == 3 and got["Papers"].num_columns == 3
    assert got["Papers"].duplicate_headers == ["TITLE"] and got["Other"].duplicate_headers == []
    assert got["Papers"].workbook_sheets == 2


def test_select_cells(spark):
    got = {r.row_index: (r.title, r.first) for r in sheets.select_cells(sheet(spark, ROWS)).collect()
           if r.sheet_index == 0}
    assert tuple(got[2][0]) == ("string", "second") and tuple(got[2][1]) == ("string", "first")
    assert got[3][0] is None
