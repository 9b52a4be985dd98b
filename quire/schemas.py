"""Declared schemas of the catalog tables and of the raw import inputs.

Every reader in the package applies these schemas explicitly, so an empty table
still loads with its columns and partition columns keep their declared types.
"""

from __future__ import annotations

from pyspark.sql import types as T

CELL = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

ARTICLES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("normalized_title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("priority", T.LongType()),
        T.StructField("downloaded_as", T.StringType()),
        T.StructField("pdf_file", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("is_read", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("last_updated_at", T.TimestampNTZType()),
        T.StructField("last_indexed_at", T.TimestampNTZType()),
        T.StructField("article_type_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("venue_id", T.LongType()),
    ]
)

# The fields an import or an update replaces; id and the audit stamps are managed.
ARTICLE_USER_FIELDS = [
    "title",
    "abstract",
    "content",
    "year",
    "priority",
    "downloaded_as",
    "pdf_file",
    "summary",
    "is_read",
    "article_type_id",
    "category_id",
    "venue_id",
]

ARTICLE_TYPES = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
)

CATEGORIES = ARTICLE_TYPES

VENUES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("abbreviation", T.StringType()),
    ]
)

ID_COUNTERS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("next_id", T.LongType()),
    ]
)

IMPORT_GROUPS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("group_rank", T.IntegerType()),
        T.StructField("workbook", T.StringType()),
        T.StructField("papers_sheet", T.StringType()),
        T.StructField("summaries_sheet", T.StringType()),
        T.StructField("venue_abbreviation", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("content_dirs", T.ArrayType(T.StringType())),
        T.StructField("abstracts_path", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

SHEET_ROWS = T.StructType(
    [
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("sheet_index", T.IntegerType()),
        T.StructField("row_index", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("cells", T.ArrayType(CELL)),
    ]
)

ABSTRACT_FILES = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("text", T.StringType())]
)

DOCUMENT_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("content_dir", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

ABSTRACT_RECORDS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("authors", T.ArrayType(T.StringType())),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

EXTRACTED_DOCUMENTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("title", T.StringType()),
        T.StructField("authors", T.ArrayType(T.StringType())),
        T.StructField("abstract", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

CATALOG_TABLES = {
    "articles": ARTICLES,
    "article_types": ARTICLE_TYPES,
    "categories": CATEGORIES,
    "venues": VENUES,
    "id_counters": ID_COUNTERS,
}

IMPORT_TABLES = {
    "import_groups": IMPORT_GROUPS,
    "sheet_rows": SHEET_ROWS,
    "abstract_files": ABSTRACT_FILES,
    "document_files": DOCUMENT_FILES,
}

ALL_TABLES = {**CATALOG_TABLES, **IMPORT_TABLES}
