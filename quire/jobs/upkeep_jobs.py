"""Jobs around a catalog in use: its files, missing categories, spreadsheets for editing, and the authors behind its papers.

Each function takes (spark, tables_dir) and returns a DataFrame; those that change or
write tables put them in a fresh folder below the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.catalog import load_catalog, read_table, save_catalog, table_path
from quire.jobs.catalog_jobs import INDEX_SQL, RUN_TIME, normalize_sql
from quire.jobs.import_jobs import RECORDS_SQL, strip_sql
from quire.operators.authors import author_network
from quire.operators.classify import suggest_categories
from quire.plans.export import as_sheet_rows, export_articles
from quire.plans.refresh import refresh_documents
from quire.session import fresh_dir, save_table
from quire.sources.abstracts import read_abstracts


def listed_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every author in the abstract listings, with papers, coauthors and community."""
    return author_network(read_abstracts(read_table(spark, tables_dir, "abstract_files"), with_authors=True))


AUTHOR_NETWORK_SQL = f"""
WITH RECURSIVE {RECORDS_SQL},
parts AS (SELECT r.path, r.start, {normalize_sql('r.title')} AS paper, unnest(string_split(l.line, chr(183))) AS part
          FROM records r JOIN spans s ON s.path = r.path AND s.start = r.start
          JOIN lines l ON l.path = r.path AND l.i = r.start + 1 AND l.i < s.stop
          WHERE r.error IS NULL),
named AS (SELECT DISTINCT path, start, paper, {strip_sql('part')} AS author FROM parts WHERE {strip_sql('part')} <> ''),
pairs AS (SELECT DISTINCT a.author, b.author AS other FROM named a JOIN named b USING (path, start)),
reached AS (SELECT author, other FROM pairs UNION SELECT r.author, p.other FROM reached r JOIN pairs p ON p.author = r.other),
communities AS (SELECT author, min(other) AS community, count(*) AS members FROM reached GROUP BY author)
SELECT author, (SELECT count(DISTINCT paper) FROM named n WHERE n.author = c.author) AS papers,
       (SELECT count(*) - 1 FROM pairs p WHERE p.author = c.author) AS coauthors, community, members
FROM communities c
"""


def exported_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article's row in the workbooks written for editing; articles that no workbook holds have NULLs."""
    rows = save_table(export_articles(load_catalog(spark, tables_dir)), "exported")
    as_sheet_rows(rows).write.parquet(table_path(fresh_dir(spark, "sheets"), "sheet_rows"))
    return rows


EXPORT_SHEETS_SQL = """
WITH rows AS (
  SELECT a.id, CASE WHEN a.title <> '' AND a.year >= 1500 THEN v.abbreviation || '_' || a.year || '.ods' END AS workbook,
         [{'kind': 'string', 'text': a.title},
          {'kind': 'int', 'text': coalesce(a.priority, 0)::VARCHAR},
          {'kind': 'string', 'text': coalesce(a.downloaded_as, '')},
          {'kind': 'string', 'text': coalesce(t.name, '')},
          {'kind': 'string', 'text': coalesce(c.name, '')},
          {'kind': 'bool', 'text': coalesce(a.is_read, false)::VARCHAR},
          {'kind': 'string', 'text': coalesce(a.abstract, '')},
          {'kind': 'string', 'text': coalesce(a.summary, '')}] AS cells
  FROM articles a LEFT JOIN venues v ON v.id = a.venue_id LEFT JOIN article_types t ON t.id = a.article_type_id
  LEFT JOIN categories c ON c.id = a.category_id)
SELECT id, workbook, CASE WHEN workbook IS NOT NULL THEN 1 + row_number() OVER (PARTITION BY workbook ORDER BY id) END AS row_index,
       CASE WHEN workbook IS NOT NULL THEN cells END AS cells
FROM rows
"""


def refreshed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles that took over a document file found late or a newer version of its text; writes the catalog."""
    catalog = load_catalog(spark, tables_dir)
    report, articles = refresh_documents(catalog.articles, read_table(spark, tables_dir, "document_files"), RUN_TIME)
    changed = catalog.articles.join(report.select("id"), "id", "left_semi")
    save_catalog(catalog.replace(articles=articles), fresh_dir(spark, "refreshed"), source=tables_dir, changed=changed)
    return report


REFRESH_DOCUMENTS_SQL = """
WITH readable AS (SELECT path, modified_at, try(decode(content)) AS body FROM document_files
                  WHERE octet_length(content) > 0 AND try(decode(content)) IS NOT NULL),
followed AS (
  SELECT a.id, a.pdf_file AS held_path, a.content AS held, r.*
  FROM articles a JOIN readable r ON CASE
    WHEN a.pdf_file IS NOT NULL THEN r.path = a.pdf_file
    ELSE a.downloaded_as <> '' AND regexp_extract(r.path, '[^/]*$') = a.downloaded_as || CASE WHEN a.downloaded_as LIKE '%.pdf' THEN '' ELSE '.pdf' END END
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY r.modified_at DESC NULLS LAST, r.path, body) = 1)
SELECT id, CASE WHEN held_path IS NULL THEN 'attached' ELSE 'replaced' END AS change, path AS pdf_file, body AS content
FROM followed WHERE held_path IS DISTINCT FROM path OR held IS DISTINCT FROM body
"""


def suggested_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A category for every article without one, learned from the others' texts."""
    catalog = load_catalog(spark, tables_dir)
    return suggest_categories(catalog.articles, catalog.categories)


SUGGEST_CATEGORIES_SQL = f"""
WITH {INDEX_SQL},
examples AS (SELECT a.id, a.category_id FROM articles a JOIN categories c ON c.id = a.category_id WHERE c.name <> ''),
counts AS (SELECT category_id, term, sum(n) AS n FROM postings JOIN examples USING (id) GROUP BY ALL),
vocabulary AS (SELECT DISTINCT term FROM counts),
classes AS (SELECT category_id, count(*) AS examples, coalesce((SELECT sum(n) FROM counts k WHERE k.category_id = e.category_id), 0) AS held
            FROM examples e GROUP BY category_id),
sums AS (SELECT p.id, c.category_id, sum(p.n * ln((coalesce(k.n, 0) + 1) / (c.held + (SELECT count(*) FROM vocabulary)))) AS part
         FROM postings p JOIN vocabulary USING (term) CROSS JOIN classes c
         LEFT JOIN counts k ON k.term = p.term AND k.category_id = c.category_id
         WHERE p.id NOT IN (SELECT id FROM examples) GROUP BY ALL)
SELECT a.id, c.category_id, round(ln(c.examples / (SELECT count(*) FROM examples)) + coalesce(s.part, 0), 6) AS score
FROM articles a CROSS JOIN classes c LEFT JOIN sums s ON s.id = a.id AND s.category_id = c.category_id
WHERE a.id NOT IN (SELECT id FROM examples)
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY score DESC, c.category_id) = 1
"""
