"""Import jobs: each function takes (spark, tables_dir) and returns a DataFrame.

They read the raw import inputs (``import_groups``, ``sheet_rows``,
``abstract_files``, ``document_files``) and the catalog tables from
``tables_dir``. Jobs that change the catalog write the new tables to a fresh
folder below the session's shared work folder and return their report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.catalog import load_catalog, read_table, save_catalog
from quire.functions import coerce_boolean, coerce_integer, normalize_title
from quire.jobs.catalog_jobs import EDGE, RUN_TIME, normalize_sql
from quire.operators import query
from quire.operators.dimensions import grow_members
from quire.operators.ids import counter_value, number_rows
from quire.plans import mapping
from quire.plans.importer import (
    ImportInputs,
    check_rows,
    import_batches,
    import_counts,
    member_uses,
    quarantine_summary,
)
from quire.plans.leftovers import unused_material
from quire.plans.specs import validate_import_specs
from quire.session import checkpoint, fresh_dir
from quire.sources import abstracts, documents, sheets


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def import_inputs(spark: SparkSession, tables_dir: str) -> ImportInputs:
    return ImportInputs(*(_table(spark, tables_dir, n) for n in
                          ("import_groups", "sheet_rows", "abstract_files", "document_files")))


def _groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mapping.distinct_groups(_table(spark, tables_dir, "import_groups"))


def _paper_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct data rows of every sheet some group names as its papers sheet."""
    papers = _table(spark, tables_dir, "import_groups").select(
        "workbook", F.col("papers_sheet").alias("sheet")).distinct()
    rows = sheets.data_rows(_table(spark, tables_dir, "sheet_rows"))
    return rows.join(papers, ["workbook", "sheet"], "left_semi")


def sheet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.rows_as_maps(_table(spark, tables_dir, "sheet_rows"))


def sheet_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.describe_sheets(_table(spark, tables_dir, "sheet_rows"))


def title_and_first_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.select_cells(_table(spark, tables_dir, "sheet_rows"))


def abstract_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return abstracts.read_abstracts(_table(spark, tables_dir, "abstract_files"))


def deduplicated_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = abstracts.read_abstracts(_table(spark, tables_dir, "abstract_files"))
    return abstracts.dedupe_abstracts(records).select("path", "normalized_title", "start", "body")


def extracted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.extract_documents(_table(spark, tables_dir, "document_files"))


EXTRACT_DOCUMENTS_SQL = """
SELECT path, modified_at, '' AS title, []::VARCHAR[] AS authors, '' AS abstract,
       CASE WHEN octet_length(content) > 0 THEN coalesce(try(decode(content)), '') ELSE '' END AS body,
       CASE WHEN octet_length(content) = 0 THEN 'empty file'
            WHEN try(decode(content)) IS NULL THEN 'not valid UTF-8 text' END AS error
FROM document_files
"""


def headed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents through a user extractor that also finds a title and abstract."""
    files = _table(spark, tables_dir, "document_files")
    return documents.extract_documents(files, documents.heading_extractor)


def normalized_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key of every distinct title in sheets (TITLE cells) and listings."""
    sheet_titles = sheets.data_rows(_table(spark, tables_dir, "sheet_rows")).select(sheets.cell_text("TITLE").alias("title"))
    listing_titles = abstracts.read_abstracts(_table(spark, tables_dir, "abstract_files")).select("title")
    titles = sheet_titles.unionByName(listing_titles).where(F.col("title").isNotNull()).distinct()
    return titles.select("title", normalize_title("title").alias("normalized_title"))


def read_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _paper_sheet_rows(spark, tables_dir)
    return rows.select(*sheets.ROW_KEY, coerce_boolean(sheets.cell("IS_READ")).alias("_v")).select(
        *sheets.ROW_KEY, "_v.value", "_v.error")


def priorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _paper_sheet_rows(spark, tables_dir)
    return rows.select(*sheets.ROW_KEY, coerce_integer(sheets.cell("PRIORITY")).alias("_v")).select(
        *sheets.ROW_KEY, "_v.value", "_v.error")


def type_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every TYPE name used in paper sheets with its exact-match member id."""
    names = _paper_sheet_rows(spark, tables_dir).select(sheets.cell_text("TYPE").alias("name"))
    return query.lookup_dimension(names, _table(spark, tables_dir, "article_types"), "name", "type_id")


def aligned_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paper and summary titles side by side by row position, per group."""
    groups = _groups(spark, tables_dir).where(F.col("summaries_sheet").isNotNull())
    rows = _table(spark, tables_dir, "sheet_rows")
    papers = mapping._sheet_rows_of(groups, rows, "papers_sheet").select(
        *mapping.GROUP_KEY, "row_index", sheets.cell_text("TITLE").alias("paper_title"))
    summaries = mapping._sheet_rows_of(groups, rows, "summaries_sheet").select(
        *mapping.GROUP_KEY, "row_index", sheets.cell_text("TITLE").alias("summary_title"))
    return papers.join(summaries, mapping.ROW_KEY, "full").select(*mapping.ROW_KEY, "paper_title", "summary_title")


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mapping.base_fields(mapping.paper_rows(_groups(spark, tables_dir), _table(spark, tables_dir, "sheet_rows")))


def resolved_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = mapping.file_matches(_base(spark, tables_dir), _table(spark, tables_dir, "document_files"))
    return found.select(*mapping.ROW_KEY, "file_name", "pdf_file")


def missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = mapping.file_matches(_base(spark, tables_dir), _table(spark, tables_dir, "document_files"))
    return found.where(F.col("file_name").isNotNull() & F.col("pdf_file").isNull()).select(
        *mapping.ROW_KEY, "file_name", F.col("content_dirs").alias("searched"))


def attached_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mapping.abstract_matches(_base(spark, tables_dir), _table(spark, tables_dir, "abstract_files"))


def attached_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    groups = _groups(spark, tables_dir)
    return mapping.summary_matches(_base(spark, tables_dir), groups, _table(spark, tables_dir, "sheet_rows"))


def mapped_fields(spark: SparkSession, tables_dir: str, extractor=None) -> DataFrame:
    inputs = import_inputs(spark, tables_dir)
    mapped = mapping.map_fields(mapping.distinct_groups(inputs.import_groups), inputs.sheet_rows,
                                inputs.abstract_files, inputs.document_files, extractor)
    return mapped.select(*mapping.MAPPED_COLUMNS)


def documented_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped rows with user-supplied fields computed from the sheet row and document.

    Two examples of custom fields: an abstract that falls back to the
    document's first 300 characters when the listing has none, and a
    ``word_count`` of the document body. ``remarks`` shows a field taken from the sheet row itself: the
    texts of all cells beyond the header, which no named field holds.
    """
    inputs = import_inputs(spark, tables_dir)
    mapped = mapping.map_fields(mapping.distinct_groups(inputs.import_groups), inputs.sheet_rows,
                                inputs.abstract_files, inputs.document_files, keep_cells=True)
    beyond = F.slice("cells", F.size("header") + 1, F.greatest(F.size("cells") - F.size("header"), F.lit(0)))
    custom = {
        "remarks": F.array_join(F.transform(beyond, lambda c: c["text"]), " "),
        "abstract": F.when(F.col("abstract") == "", F.substring("content", 1, 300)).otherwise(F.col("abstract")),
        "word_count": F.size(F.filter(F.split(F.col("content"), "\\s+"), lambda w: w != "")),
    }
    return mapping.with_fields(mapped, custom).select(*mapping.ROW_KEY, "title", "abstract", "word_count", "remarks", "pdf_file")


def required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog_venues = _table(spark, tables_dir, "venues")
    base = mapping.with_venue(_base(spark, tables_dir), catalog_venues)
    missing = base.withColumn("missing", mapping.missing_required())
    return missing.select(*mapping.ROW_KEY, "missing", (F.size("missing") == 0).alias("valid"))


def stacked_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mapping.union_groups(_groups(spark, tables_dir), _table(spark, tables_dir, "sheet_rows"))


def unused_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries, abstracts and document files that were delivered but that no paper row uses."""
    return unused_material(import_inputs(spark, tables_dir))


def spec_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_import_specs(_table(spark, tables_dir, "import_groups"), _table(spark, tables_dir, "venues"),
                                 _table(spark, tables_dir, "abstract_files"))


def quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of valid batches that fail a check; writes the quarantine table."""
    catalog = load_catalog(spark, tables_dir)
    rows = check_rows(catalog, import_inputs(spark, tables_dir))
    quarantine = rows.where(F.col("_batch_valid") & F.col("field").isNotNull()).select(
        "batch_id", "group_rank", "sheet", "row_index", "field", "reason")
    target = fresh_dir(spark, "quarantine")
    quarantine.write.parquet(target)
    return spark.read.parquet(target)


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected import rows counted per venue, year, failing field and reason.

    Shows at a glance which deliveries need fixing and why, without reading
    the rows one by one.
    """
    catalog = load_catalog(spark, tables_dir)
    return quarantine_summary(check_rows(catalog, import_inputs(spark, tables_dir)))


def grown_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and category members after adding every unseen name the import uses."""
    catalog = load_catalog(spark, tables_dir)
    rows = checkpoint(check_rows(catalog, import_inputs(spark, tables_dir)))
    types = grow_members(catalog.article_types, catalog.id_counters, "article_types",
                         member_uses(rows, "type_name"), mapping.IMPORT_ORDER)
    categories = grow_members(catalog.categories, types.id_counters, "categories",
                              member_uses(rows, "category_name"), mapping.IMPORT_ORDER)
    target = fresh_dir(spark, "members")
    save_catalog(catalog.replace(article_types=types.members, categories=categories.members,
                                 id_counters=categories.id_counters),
                 target, source=tables_dir, changed=catalog.articles.limit(0))
    return types.outcomes.select(F.lit("article_types").alias("table_name"), "id", "name", "new").unionByName(
        categories.outcomes.select(F.lit("categories").alias("table_name"), "id", "name", "new"))


def import_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive ids for every distinct paper row in import order."""
    groups = _groups(spark, tables_dir)
    rows = mapping.paper_rows(groups, _table(spark, tables_dir, "sheet_rows")).select(*mapping.IMPORT_ORDER)
    counters = _table(spark, tables_dir, "id_counters")
    start = counter_value(counters, "articles")
    numbered = checkpoint(number_rows(rows, mapping.IMPORT_ORDER, start, id_col="id"))
    total = numbered.count()
    return numbered.select(*mapping.ROW_KEY, "id", F.lit(start + total).cast("bigint").alias("new_next_id"))


def run_import(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    """Run every batch; write catalog, outcomes, quarantine and counts to a new folder."""
    catalog = load_catalog(spark, tables_dir)
    result = import_batches(catalog, import_inputs(spark, tables_dir), RUN_TIME)
    target = fresh_dir(spark, "import")
    outcomes = checkpoint(result.outcomes)
    save_catalog(result.catalog, target, source=tables_dir, changed=result.touched)
    outcomes.write.parquet(f"{target}/outcomes.parquet")
    result.quarantine.write.parquet(f"{target}/quarantine.parquet")
    import_counts(outcomes).write.parquet(f"{target}/import_counts.parquet")
    return target, spark.read.parquet(f"{target}/outcomes.parquet")


def imported_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_import(spark, tables_dir)[1]


def import_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, _ = run_import(spark, tables_dir)
    return spark.read.parquet(f"{target}/import_counts.parquet")



# Reference SQL for the sheet-level jobs. Shared building blocks: distinct
# groups, distinct data rows, and the cell under a header (last one wins).
_GROUPS_SQL = "SELECT DISTINCT ON (batch_id, group_rank) * FROM import_groups"
_ROWS_SQL = "SELECT DISTINCT ON (workbook, sheet_index, row_index) * FROM sheet_rows WHERE row_index >= 2"


def _cell_sql(name: str, row: str = "r") -> str:
    return f"{row}.cells[len({row}.header) - list_position(list_reverse({row}.header), '{name}') + 1]"


_PAPERS_SQL = f"""
g AS ({_GROUPS_SQL}),
r AS ({_ROWS_SQL}),
p AS (SELECT g.batch_id, g.group_rank, r.row_index, g.content_dirs, g.year, g.venue_abbreviation, g.abstracts_path,
             min(g.received_at) OVER (PARTITION BY g.batch_id) AS batch_received_at,
             {_cell_sql('TITLE')}.text AS title,
             nullif({_cell_sql('DOWNLOADED_AS')}.text, '') AS stem
      FROM g JOIN r ON r.workbook = g.workbook AND r.sheet = g.papers_sheet)
"""

SELECT_CELL_SQL = f"""
WITH r AS ({_ROWS_SQL})
SELECT workbook, sheet_index, row_index, {_cell_sql('TITLE')} AS title, r.cells[1] AS first FROM r
"""

DESCRIBE_SHEETS_SQL = """
WITH s AS (SELECT workbook, sheet_index, arg_min(sheet, row_index) AS sheet, arg_min(header, row_index) AS header,
                  count(DISTINCT row_index) AS num_rows
           FROM sheet_rows GROUP BY workbook, sheet_index)
SELECT workbook, sheet_index, sheet, header, len(header) AS num_columns, num_rows,
       list_sort(list_distinct(list_filter(header, lambda h: len(list_filter(header, lambda x: x = h)) > 1))) AS duplicate_headers,
       count(*) OVER (PARTITION BY workbook) AS workbook_sheets
FROM s
"""

LOOKUP_DIMENSION_SQL = f"""
WITH p AS (SELECT DISTINCT workbook, papers_sheet AS sheet FROM import_groups),
r AS (SELECT x.* FROM ({_ROWS_SQL}) x JOIN p USING (workbook, sheet)),
n AS (SELECT DISTINCT {_cell_sql('TYPE')}.text AS name FROM r)
SELECT n.name, t.id AS type_id FROM n LEFT JOIN article_types t ON t.name = n.name WHERE n.name IS NOT NULL
"""

RESOLVE_FILES_SQL = f"""
WITH {_PAPERS_SQL},
f AS (SELECT *, CASE WHEN stem IS NULL THEN NULL WHEN stem LIKE '%.pdf' THEN stem ELSE stem || '.pdf' END AS file_name
      FROM p),
c AS (SELECT batch_id, group_rank, row_index, file_name, unnest(content_dirs) AS d,
             generate_subscripts(content_dirs, 1) AS k FROM f WHERE file_name IS NOT NULL),
m AS (SELECT batch_id, group_rank, row_index, arg_min(d || '/' || file_name, k) AS pdf_file FROM c
      WHERE d || '/' || file_name IN (SELECT path FROM document_files) GROUP BY ALL)
SELECT f.batch_id, f.group_rank, f.row_index, f.file_name, m.pdf_file
FROM f LEFT JOIN m USING (batch_id, group_rank, row_index)
"""

MISSING_FILES_REPORT_SQL = f"""
WITH {_PAPERS_SQL},
f AS (SELECT *, CASE WHEN stem IS NULL THEN NULL WHEN stem LIKE '%.pdf' THEN stem ELSE stem || '.pdf' END AS file_name
      FROM p)
SELECT batch_id, group_rank, row_index, file_name, content_dirs AS searched FROM f
WHERE file_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM document_files d WHERE list_contains(list_transform(f.content_dirs, lambda x: x || '/' || f.file_name), d.path))
"""

VALIDATE_REQUIRED_SQL = f"""
WITH {_PAPERS_SQL},
v AS (SELECT p.*, (SELECT id FROM venues WHERE abbreviation = p.venue_abbreviation) AS venue_id FROM p),
m AS (SELECT batch_id, group_rank, row_index,
             list_filter([CASE WHEN title IS NULL OR title = '' THEN 'title' END,
                          CASE WHEN coalesce(year, 0) = 0 THEN 'year' END,
                          CASE WHEN coalesce(venue_id, 0) = 0 THEN 'venue' END], lambda x: x IS NOT NULL) AS missing
      FROM v)
SELECT batch_id, group_rank, row_index, missing, len(missing) = 0 AS valid FROM m
"""

UNION_GROUPS_SQL = f"""
WITH {_PAPERS_SQL}
SELECT batch_id, group_rank, row_index,
       row_number() OVER (PARTITION BY batch_id ORDER BY group_rank, row_index) AS order_in_batch, title
FROM p
"""

ASSIGN_IDS_SQL = f"""
WITH {_PAPERS_SQL},
c AS (SELECT next_id FROM id_counters WHERE table_name = 'articles')
SELECT batch_id, group_rank, row_index,
       (SELECT next_id FROM c) - 1 + row_number() OVER (ORDER BY batch_received_at, batch_id, group_rank, row_index) AS id,
       (SELECT next_id FROM c) + count(*) OVER () AS new_next_id
FROM p
"""

ALIGN_SHEETS_SQL = f"""
WITH g AS ({_GROUPS_SQL}),
r AS ({_ROWS_SQL}),
a AS (SELECT g.batch_id, g.group_rank, r.row_index, {_cell_sql('TITLE')}.text AS paper_title
      FROM g JOIN r ON r.workbook = g.workbook AND r.sheet = g.papers_sheet WHERE g.summaries_sheet IS NOT NULL),
b AS (SELECT g.batch_id, g.group_rank, r.row_index, {_cell_sql('TITLE')}.text AS summary_title
      FROM g JOIN r ON r.workbook = g.workbook AND r.sheet = g.summaries_sheet)
SELECT coalesce(a.batch_id, b.batch_id), coalesce(a.group_rank, b.group_rank), coalesce(a.row_index, b.row_index),
       a.paper_title, b.summary_title
FROM a FULL JOIN b ON a.batch_id = b.batch_id AND a.group_rank = b.group_rank AND a.row_index = b.row_index
"""

ATTACH_SUMMARIES_SQL = f"""
WITH {_PAPERS_SQL},
r2 AS ({_ROWS_SQL}),
s AS (SELECT g.batch_id, g.group_rank, r2.row_index, {normalize_sql(_cell_sql('TITLE', 'r2') + '.text')} AS k,
             {_cell_sql('SUMMARY', 'r2')}.text AS summary
      FROM g JOIN r2 ON r2.workbook = g.workbook AND r2.sheet = g.summaries_sheet),
best AS (SELECT batch_id, group_rank, k, arg_max(summary, row_index) AS summary FROM s WHERE k IS NOT NULL GROUP BY ALL)
SELECT p.batch_id, p.group_rank, p.row_index, coalesce(best.summary, '') AS summary, best.k IS NOT NULL AS matched
FROM p LEFT JOIN best ON best.batch_id = p.batch_id AND best.group_rank = p.group_rank
                     AND best.k = {normalize_sql('p.title')}
"""

# Distinct data rows of every sheet some group names as its papers sheet.
_PAPER_SHEET_ROWS_SQL = """
SELECT DISTINCT ON (workbook, sheet_index, row_index) r.*
FROM sheet_rows r JOIN (SELECT DISTINCT workbook, papers_sheet AS sheet FROM import_groups) p USING (workbook, sheet)
WHERE r.row_index >= 2
"""


def _quote_sql(expr: str) -> str:
    return f"CASE WHEN length({expr}) > 20 THEN left({expr}, 17) || '...' ELSE {expr} END"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '\\A{EDGE}+|{EDGE}+\\z', '', 'g')"


_TRUE_WORDS_SQL = "('y', 'yes', 'true', 't')"
_FALSE_WORDS_SQL = "('', 'n', 'no', 'false', 'f')"


def _boolean_sql(c: str) -> tuple[str, str]:
    """(value, error) of a cell coerced to boolean, as SQL expressions over cell ``c``."""
    word = f"lower({strip_sql(f'{c}.text')})"
    num = f"TRY_CAST({c}.text AS DOUBLE)"
    error = f"""CASE WHEN {c} IS NULL OR {c}.kind IS NULL THEN 'Cannot convert a missing cell to a boolean'
             WHEN {c}.kind IN ('int', 'float') AND {num} IS NULL
                  THEN 'Cannot convert value "' || {_quote_sql(f"coalesce({c}.text, '')")} || '" to a boolean'
             WHEN {c}.kind IN ('int', 'float', 'bool') THEN NULL
             WHEN {c}.kind = 'string' THEN CASE WHEN {word} IN {_TRUE_WORDS_SQL} OR {word} IN {_FALSE_WORDS_SQL} THEN NULL
                  ELSE 'Cannot convert value "' || {_quote_sql(word)} || '" to a boolean' END
             ELSE 'Cannot convert value of type ' || {c}.kind || ' to a boolean' END"""
    value = f"""CASE WHEN {c}.kind IN ('int', 'float') THEN {num} <> 0
             WHEN {c}.kind = 'bool' THEN {c}.text = 'true'
             WHEN {c}.kind = 'string' AND {word} IN {_TRUE_WORDS_SQL} THEN true
             WHEN {c}.kind = 'string' AND {word} IN {_FALSE_WORDS_SQL} THEN false END"""
    return f"CASE WHEN ({error}) IS NULL THEN {value} END", error


def _integer_sql(c: str) -> tuple[str, str]:
    """(value, error) of a cell coerced to an integer, as SQL expressions over cell ``c``."""
    num = f"TRY_CAST({c}.text AS DOUBLE)"
    value = f"""CASE WHEN {c}.kind = 'int' THEN coalesce(TRY_CAST({c}.text AS BIGINT),
                                                  CASE WHEN {num} = floor({num}) THEN CAST({num} AS BIGINT) END)
             WHEN {c}.kind = 'bool' THEN CASE WHEN {c}.text = 'true' THEN 1 ELSE 0 END
             WHEN {c}.kind = 'float' AND {num} = floor({num}) THEN CAST({num} AS BIGINT)
             WHEN {c}.kind = 'string' AND regexp_matches({c}.text, '\\A{EDGE}*[+-]?[0-9]+{EDGE}*\\z')
                  THEN TRY_CAST({strip_sql(f'{c}.text')} AS BIGINT) END"""
    error = f"""CASE WHEN {c} IS NULL OR {c}.kind IS NULL THEN 'Cannot convert a missing cell to an integer'
             WHEN ({value}) IS NOT NULL THEN NULL
             WHEN {c}.kind = 'float' THEN 'Cannot convert floating-point number to integer - it would lose precision'
             WHEN {c}.kind IN ('string', 'int') THEN 'Cannot convert "' || {_quote_sql(f"coalesce({c}.text, '')")} || '" to an integer'
             ELSE 'Cannot convert value of type ' || {c}.kind || ' to an integer' END"""
    return f"CASE WHEN ({error}) IS NULL THEN {value} END", error


COERCE_BOOLEAN_SQL = f"""
WITH r AS ({_PAPER_SHEET_ROWS_SQL}),
c AS (SELECT workbook, sheet_index, row_index, {_cell_sql('IS_READ')} AS c FROM r)
SELECT workbook, sheet_index, row_index, {_boolean_sql('c')[0]} AS value, {_boolean_sql('c')[1]} AS error FROM c
"""

COERCE_INTEGER_SQL = f"""
WITH r AS ({_PAPER_SHEET_ROWS_SQL}),
c AS (SELECT workbook, sheet_index, row_index, {_cell_sql('PRIORITY')} AS c FROM r)
SELECT workbook, sheet_index, row_index, {_integer_sql('c')[0]} AS value, {_integer_sql('c')[1]} AS error FROM c
"""


# Listing records: lines split on LF (a trailing CR removed), a record at the
# first non-blank line and at every later line not starting with white space.
_ASCII_SPACE_SQL = "[ \\t\\n\\r\\f\\x{0b}]"
_TITLE_LINE_SQL = f"^#[0-9]+{_ASCII_SPACE_SQL}+(?:\\[[^\\]]*\\])?{_ASCII_SPACE_SQL}*(.*)$"

RECORDS_SQL = f"""
lines AS (SELECT path, regexp_replace(unnest(string_split(text, chr(10))), '\\r\\z', '') AS line,
                 unnest(range(1, len(string_split(text, chr(10))) + 1)) AS i
          FROM abstract_files),
firsts AS (SELECT path, min(i) FILTER (WHERE NOT regexp_full_match(line, '{EDGE}*')) AS first, max(i) AS n
           FROM lines GROUP BY path),
heads AS (SELECT l.path, l.i AS start, l.line, f.n FROM lines l JOIN firsts f USING (path)
          WHERE f.first IS NOT NULL
            AND (l.i = f.first OR (l.i > f.first AND regexp_matches(l.line, '^[^{EDGE[1:-1]}]')))),
spans AS (SELECT *, coalesce(lead(start) OVER (PARTITION BY path ORDER BY start), n + 1) AS stop,
                 regexp_matches(line, '{_TITLE_LINE_SQL}') AS matched,
                 {strip_sql(f"regexp_extract(line, '{_TITLE_LINE_SQL}', 1)")} AS title
          FROM heads),
checked AS (SELECT *, NOT matched OR title = '' AS bad FROM spans),
records AS (
  SELECT c.path, c.start::INT AS start, CASE WHEN NOT c.bad THEN c.title END AS title,
         CASE WHEN NOT c.bad THEN {strip_sql("coalesce((SELECT string_agg(x.line, chr(10) ORDER BY x.i) FROM lines x WHERE x.path = c.path AND x.i >= c.start + 2 AND x.i < c.stop), '')")} END AS body,
         CASE WHEN c.bad THEN 'Error on line ' || c.start || ' of ' || c.path || ': Abstract title is missing' END AS error
  FROM checked c
  WHERE c.start <= coalesce((SELECT min(y.start) FROM checked y WHERE y.path = c.path AND y.bad), c.start))
"""

READ_ABSTRACTS_SQL = f"""
WITH {RECORDS_SQL}
SELECT path, start, title, []::VARCHAR[] AS authors, body, error FROM records
"""

DEDUPE_ABSTRACTS_SQL = f"""
WITH {RECORDS_SQL}
SELECT path, {normalize_sql('title')} AS normalized_title, max(start) AS start, arg_max(body, start) AS body
FROM records WHERE error IS NULL GROUP BY ALL
"""

NORMALIZE_TITLE_SQL = f"""
WITH {RECORDS_SQL},
r AS ({_ROWS_SQL}),
t AS (SELECT {_cell_sql('TITLE')}.text AS title FROM r UNION SELECT title FROM records)
SELECT title, {normalize_sql('title')} AS normalized_title FROM t WHERE title IS NOT NULL
"""

ATTACH_ABSTRACTS_SQL = f"""
WITH {RECORDS_SQL},
{_PAPERS_SQL},
best AS (SELECT path, {normalize_sql('title')} AS k, arg_max(body, start) AS body
         FROM records WHERE error IS NULL GROUP BY ALL)
SELECT p.batch_id, p.group_rank, p.row_index, coalesce(best.body, '') AS abstract, best.k IS NOT NULL AS matched
FROM p LEFT JOIN best ON best.path = p.abstracts_path AND best.k = {normalize_sql('p.title')}
"""

# Per batch: the first failing spec check (NULL when all pass) and the venue id.
_SPEC_VERDICT_SQL = """
gr AS (SELECT i.batch_id, i.group_rank, i.year, v.id AS vid,
              i.abstracts_path IS NOT NULL AND i.abstracts_path NOT IN (SELECT path FROM abstract_files) AS missing,
              i.abstracts_path IN (SELECT path FROM records WHERE error IS NOT NULL) AS broken
       FROM import_groups i LEFT JOIN venues v ON v.abbreviation = i.venue_abbreviation),
per AS (SELECT batch_id, bool_or(vid IS NULL) AS unknown_venue, bool_or(coalesce(year, 0) < 1500) AS bad_year,
               bool_or(coalesce(group_rank, 0) <= 0) AS bad_rank, bool_or(coalesce(missing, false)) AS missing_listing,
               bool_or(coalesce(broken, false)) AS bad_listing, min(vid) AS venue_id
        FROM gr GROUP BY batch_id),
variants AS (SELECT batch_id, group_rank, count(*) AS n FROM (SELECT DISTINCT * FROM import_groups) GROUP BY ALL),
clash AS (SELECT batch_id, bool_or(n > 1) AS twice FROM variants GROUP BY batch_id),
verdict AS (SELECT per.batch_id, per.venue_id,
                   CASE WHEN unknown_venue THEN 'unknown venue' WHEN bad_year THEN 'bad year'
                        WHEN bad_rank OR twice THEN 'bad group' WHEN missing_listing THEN 'missing listing'
                        WHEN bad_listing THEN 'bad listing' END AS reason
            FROM per JOIN clash USING (batch_id))
"""

VALIDATE_IMPORT_SPECS_SQL = f"""
WITH {RECORDS_SQL}, {_SPEC_VERDICT_SQL}
SELECT batch_id, reason IS NULL AS valid, reason, venue_id FROM verdict
"""


# Every paper row with its raw fields, abstract, summary, file and content.
_MAPPED_SQL = f"""
{RECORDS_SQL},
{_PAPERS_SQL},
cells AS (SELECT g.batch_id, g.group_rank, r.row_index, {_cell_sql('TITLE')}.text AS title,
                 {_cell_sql('PRIORITY')} AS priority, nullif({_cell_sql('DOWNLOADED_AS')}.text, '') AS downloaded_as,
                 coalesce({_cell_sql('TYPE')}.text, '') AS type_name, coalesce({_cell_sql('AREA')}.text, '') AS category_name,
                 {_cell_sql('IS_READ')} AS is_read, g.papers_sheet AS sheet, g.year, g.venue_abbreviation,
                 (SELECT min(x.received_at) FROM g x WHERE x.batch_id = g.batch_id) AS batch_received_at
          FROM g JOIN r ON r.workbook = g.workbook AND r.sheet = g.papers_sheet),
abstract_best AS (SELECT path, {normalize_sql('title')} AS k, arg_max(body, start) AS body
                  FROM records WHERE error IS NULL GROUP BY ALL),
abstracts AS (SELECT p.batch_id, p.group_rank, p.row_index, coalesce(b.body, '') AS abstract
              FROM p LEFT JOIN abstract_best b ON b.path = p.abstracts_path AND b.k = {normalize_sql('p.title')}),
r2 AS ({_ROWS_SQL}),
summary_rows AS (SELECT g.batch_id, g.group_rank, r2.row_index, {normalize_sql(_cell_sql('TITLE', 'r2') + '.text')} AS k,
                        {_cell_sql('SUMMARY', 'r2')}.text AS summary
                 FROM g JOIN r2 ON r2.workbook = g.workbook AND r2.sheet = g.summaries_sheet),
summary_best AS (SELECT batch_id, group_rank, k, arg_max(summary, row_index) AS summary
                 FROM summary_rows WHERE k IS NOT NULL GROUP BY ALL),
summaries AS (SELECT p.batch_id, p.group_rank, p.row_index, coalesce(b.summary, '') AS summary
              FROM p LEFT JOIN summary_best b ON b.batch_id = p.batch_id AND b.group_rank = p.group_rank
                                             AND b.k = {normalize_sql('p.title')}),
named AS (SELECT *, CASE WHEN stem LIKE '%.pdf' THEN stem ELSE stem || '.pdf' END AS file_name FROM p),
tries AS (SELECT batch_id, group_rank, row_index, unnest(content_dirs) || '/' || file_name AS path,
                 unnest(range(len(content_dirs))) AS k
          FROM named WHERE file_name IS NOT NULL),
files AS (SELECT batch_id, group_rank, row_index, arg_min(path, k) AS pdf_file FROM tries
          WHERE path IN (SELECT path FROM document_files) GROUP BY ALL),
bodies AS (SELECT path, arg_max(CASE WHEN octet_length(content) > 0 THEN coalesce(try(decode(content)), '') ELSE '' END,
                                modified_at) AS body
           FROM document_files GROUP BY path),
mapped AS (SELECT c.*, a.abstract, s.summary, f.pdf_file, coalesce(b.body, '') AS content
           FROM cells c
           JOIN abstracts a USING (batch_id, group_rank, row_index)
           JOIN summaries s USING (batch_id, group_rank, row_index)
           LEFT JOIN files f USING (batch_id, group_rank, row_index)
           LEFT JOIN bodies b ON b.path = f.pdf_file)
"""

MAP_FIELDS_SQL = f"""
WITH {_MAPPED_SQL}
SELECT batch_id, group_rank, row_index, title, priority, downloaded_as, type_name, category_name, is_read,
       abstract, summary, pdf_file, content
FROM mapped
"""

# Rows of valid batches failing a check, with the first failing field and its reason.
_QUARANTINED_SQL = f"""
{_MAPPED_SQL}, {_SPEC_VERDICT_SQL},
checks AS (
  SELECT m.batch_id, m.group_rank, m.sheet, m.row_index, m.venue_abbreviation, m.year,
         {_integer_sql('m.priority')[1]} AS priority_error,
         {_boolean_sql('m.is_read')[1]} AS is_read_error,
         list_filter([CASE WHEN m.title IS NULL OR m.title = '' THEN 'title' END,
                      CASE WHEN coalesce(m.year, 0) = 0 THEN 'year' END,
                      CASE WHEN coalesce(v.id, 0) = 0 THEN 'venue' END], lambda x: x IS NOT NULL) AS missing
  FROM mapped m JOIN verdict b USING (batch_id)
  LEFT JOIN venues v ON v.abbreviation = m.venue_abbreviation
  WHERE b.reason IS NULL),
quarantined AS (
  SELECT *,
         CASE WHEN priority_error IS NOT NULL THEN 'priority' WHEN is_read_error IS NOT NULL THEN 'is_read'
              ELSE 'required' END AS field,
         CASE WHEN priority_error IS NOT NULL THEN priority_error WHEN is_read_error IS NOT NULL THEN is_read_error
              ELSE array_to_string(missing, ', ') END AS reason
  FROM checks
  WHERE priority_error IS NOT NULL OR is_read_error IS NOT NULL OR len(missing) > 0)
"""

QUARANTINE_ROWS_SQL = f"""
WITH {_QUARANTINED_SQL}
SELECT batch_id, group_rank, sheet, row_index, field, reason FROM quarantined
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH {_QUARANTINED_SQL}
SELECT venue_abbreviation, year, field, reason, count(*) AS rows FROM quarantined GROUP BY ALL
"""


def _grown_sql(table: str, column: str) -> str:
    """Members of ``table`` after adding the unseen names of ``column``, numbered by first use."""
    return f"""
SELECT '{table}' AS table_name, id, name, false AS new FROM {table}
UNION ALL
SELECT '{table}', (SELECT next_id FROM id_counters WHERE table_name = '{table}') - 1
                  + row_number() OVER (ORDER BY batch_received_at, batch_id, group_rank, row_index), name, true
FROM (SELECT {column} AS name, batch_received_at, batch_id, group_rank, row_index,
             row_number() OVER (PARTITION BY {column} ORDER BY batch_received_at, batch_id, group_rank, row_index) AS n
      FROM uses WHERE {column} IS NOT NULL)
WHERE n = 1 AND name NOT IN (SELECT name FROM {table})
"""


GET_OR_CREATE_MEMBERS_SQL = f"""
WITH {_MAPPED_SQL}, {_SPEC_VERDICT_SQL},
uses AS (SELECT m.* FROM mapped m JOIN verdict b USING (batch_id)
         WHERE b.reason IS NULL AND m.title IS NOT NULL AND m.title <> ''
           AND ({_integer_sql('m.priority')[1]}) IS NULL)
{_grown_sql('article_types', 'type_name')}
UNION ALL
{_grown_sql('categories', 'category_name')}
"""


# The outcome of every paper row of a whole import, batch after batch. Keys
# never interact, so per natural key: two or more stored matches leave every
# row ambiguous; one is updated by every row; with none the key's first batch
# inserts one article (ids in order of each new key's first row) and later
# batches update it.
_OUTCOMES_SQL = f"""
{_MAPPED_SQL}, {_SPEC_VERDICT_SQL},
row_checks AS (
  SELECT m.*, b.reason AS batch_reason, v.id AS venue_id,
         {_integer_sql('m.priority')[1]} AS priority_error,
         {_boolean_sql('m.is_read')[1]} AS is_read_error,
         list_filter([CASE WHEN m.title IS NULL OR m.title = '' THEN 'title' END,
                      CASE WHEN coalesce(m.year, 0) = 0 THEN 'year' END,
                      CASE WHEN coalesce(v.id, 0) = 0 THEN 'venue' END], lambda x: x IS NOT NULL) AS missing
  FROM mapped m JOIN verdict b USING (batch_id)
  LEFT JOIN venues v ON v.abbreviation = m.venue_abbreviation),
accepted AS (SELECT *, {normalize_sql('title')} AS k FROM row_checks
             WHERE batch_reason IS NULL AND priority_error IS NULL AND is_read_error IS NULL AND len(missing) = 0),
key_firsts AS (SELECT * FROM (SELECT k, year, venue_id, batch_received_at, batch_id, group_rank, row_index,
                                 row_number() OVER (PARTITION BY k, year, venue_id
                                                    ORDER BY batch_received_at, batch_id, group_rank, row_index) AS n
                          FROM accepted) WHERE n = 1),
stored_keys AS (SELECT normalized_title AS k, year, venue_id, count(*) AS matches, min(id) AS old_id FROM articles GROUP BY ALL),
keyed AS (SELECT f.*, coalesce(s.matches, 0) AS matches, s.old_id
          FROM key_firsts f LEFT JOIN stored_keys s
            ON s.k = f.k AND s.year IS NOT DISTINCT FROM f.year AND s.venue_id IS NOT DISTINCT FROM f.venue_id),
numbered AS (SELECT *, (SELECT coalesce(max(next_id), 1) FROM id_counters WHERE table_name = 'articles') - 1
                       + row_number() OVER (PARTITION BY matches = 0
                                            ORDER BY batch_received_at, batch_id, group_rank, row_index) AS new_id
             FROM keyed),
outcomes AS (
  SELECT batch_id, group_rank, row_index, 'failed_batch' AS status, NULL::BIGINT AS article_id, batch_reason AS reason
  FROM row_checks WHERE batch_reason IS NOT NULL
  UNION ALL
  SELECT batch_id, group_rank, row_index, 'rejected', NULL,
         coalesce(priority_error, is_read_error, array_to_string(missing, ', '))
  FROM row_checks WHERE batch_reason IS NULL AND NOT (priority_error IS NULL AND is_read_error IS NULL AND len(missing) = 0)
  UNION ALL
  SELECT a.batch_id, a.group_rank, a.row_index,
         CASE WHEN n.matches >= 2 THEN 'ambiguous' WHEN n.matches = 1 THEN 'updated'
              WHEN a.batch_id = n.batch_id THEN 'inserted' ELSE 'updated' END,
         CASE WHEN n.matches = 1 THEN n.old_id WHEN n.matches = 0 THEN n.new_id END,
         NULL
  FROM accepted a JOIN numbered n
    ON n.k = a.k AND n.year IS NOT DISTINCT FROM a.year AND n.venue_id IS NOT DISTINCT FROM a.venue_id)
"""

IMPORT_ARTICLES_SQL = f"""
WITH {_OUTCOMES_SQL}
SELECT batch_id, group_rank, row_index, status, article_id, reason FROM outcomes
"""

IMPORT_COUNTS_SQL = f"""
WITH {_OUTCOMES_SQL}
SELECT batch_id, group_rank, count(*) FILTER (WHERE status IN ('inserted', 'updated')) AS imported,
       count(*) FILTER (WHERE status = 'ambiguous') AS ambiguous,
       count(*) FILTER (WHERE status IN ('rejected', 'failed_batch')) AS failed
FROM outcomes GROUP BY ROLLUP (batch_id, group_rank)
"""


def _row_map_sql(part: str) -> str:
    name_cell = "cells[len(header) - list_position(list_reverse(header), n) + 1]"
    return (f"map_from_entries(list_transform(list_filter(list_distinct(header), lambda n: n IS NOT NULL), "
            f"lambda n: {{'key': n, 'value': {name_cell}.{part}}}))")


READ_SHEET_ROWS_SQL = f"""
WITH r AS ({_ROWS_SQL})
SELECT workbook, sheet, sheet_index, row_index, {_row_map_sql('text')} AS fields, {_row_map_sql('kind')} AS kinds FROM r
"""

UNUSED_MATERIAL_SQL = f"""
WITH {RECORDS_SQL},
r AS ({_ROWS_SQL}),
t AS (SELECT DISTINCT workbook, sheet, {normalize_sql(_cell_sql('TITLE') + '.text')} AS item FROM r
      WHERE {_cell_sql('TITLE')}.text IS NOT NULL),
resolved AS ({RESOLVE_FILES_SQL})
SELECT DISTINCT 'summary' AS kind, t.workbook || '#' || t.sheet AS source, t.item
FROM t JOIN import_groups g ON g.workbook = t.workbook AND g.summaries_sheet = t.sheet
WHERE NOT EXISTS (SELECT 1 FROM import_groups h JOIN t p ON p.workbook = h.workbook AND p.sheet = h.papers_sheet
                  WHERE h.workbook = t.workbook AND h.summaries_sheet = t.sheet AND p.item = t.item)
UNION ALL
SELECT DISTINCT 'abstract', a.path, a.item
FROM (SELECT path, {normalize_sql('title')} AS item FROM records WHERE error IS NULL) a
WHERE NOT EXISTS (SELECT 1 FROM import_groups h JOIN t p ON p.workbook = h.workbook AND p.sheet = h.papers_sheet
                  WHERE h.abstracts_path = a.path AND p.item = a.item)
UNION ALL
SELECT DISTINCT 'file', content_dir, path FROM document_files
WHERE path NOT IN (SELECT pdf_file FROM resolved WHERE pdf_file IS NOT NULL)
"""
