"""Catalog jobs: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one Parquet dataset per table (``<name>.parquet``).
Constants ending in ``_SQL`` state the same results in plain SQL over views
named after the tables; the test suite runs them in DuckDB as a reference.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.catalog import load_catalog, read_table, save_catalog
from quire.functions import (
    compress_whitespace,
    decode_flag,
    encode_flag,
    from_epoch_seconds,
    pdf_file_name,
    strip_punctuation,
    to_epoch_seconds,
)
from quire.operators import query
from quire.operators.audit import empty_key_titles, find_duplicate_keys
from quire.operators.maintain import refresh_normalized_titles, stamp_for_write
from quire.operators.merge import merge_duplicate_articles
from quire.operators.predicates import (
    GreaterEqual,
    GreaterThan,
    InRange,
    LessEqual,
    LessThan,
    NotNull,
    Predicate,
    delete_where,
    project_columns,
    retrieve,
    update_where,
)
from quire.operators.search import rising_terms
from quire.session import fresh_dir, ntz_literal

# The run time every stamping job uses, so results are reproducible.
RUN_TIME = _dt.datetime(2030, 1, 1, 0, 0, 0)

# Normalisation of a title in SQL (strip edges, delete punctuation, collapse
# ASCII white space, lowercase), for the reference queries below.
EDGE = "[\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


def normalize_sql(expr: str) -> str:
    stripped = f"regexp_replace({expr}, '\\A{EDGE}+|{EDGE}+\\z', '', 'g')"
    kept = f"regexp_replace({stripped}, '[^A-Za-z0-9 \\t\\n]', '', 'g')"
    return f"lower(regexp_replace({kept}, '[ \\t\\n\\x{{0b}}\\f\\r]+', ' ', 'g'))"


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "articles")


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows and columns of articles with the declared types."""
    return articles(spark, tables_dir)


SCAN_TABLE_SQL = "SELECT * FROM articles"


def project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id, venue_id and year of every article (repeats kept)."""
    return project_columns(articles(spark, tables_dir), ["id", "venue_id", "year"])


PROJECT_COLUMNS_SQL = "SELECT id, venue_id, year FROM articles"


def unread_recent_priority_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unread MOSI or WORD articles from 2016 up to 2019 with priority >= 5, hydrated."""
    catalog = load_catalog(spark, tables_dir)
    venues = catalog.venues.where(F.col("abbreviation").isin("MOSI", "WORD"))
    found = query.filter_articles(
        catalog.articles, is_read=False, year=InRange(2016, 2019), priority=GreaterEqual(5), venue=venues)
    hydrated = query.hydrate_articles(found, catalog.article_types, catalog.categories, catalog.venues)
    return hydrated.select("id", "title", "year", "priority", "is_read", "venue", "article_type", "category")


RETRIEVE_ARTICLES_SQL = """
SELECT a.id, a.title, a.year, a.priority, a.is_read,
       CASE WHEN v.id IS NULL THEN NULL ELSE {'id': v.id, 'name': v.name, 'abbreviation': v.abbreviation} END AS venue,
       CASE WHEN t.id IS NULL THEN NULL ELSE {'id': t.id, 'name': t.name} END AS article_type,
       CASE WHEN c.id IS NULL THEN NULL ELSE {'id': c.id, 'name': c.name} END AS category
FROM articles a
LEFT JOIN venues v ON v.id = a.venue_id
LEFT JOIN article_types t ON t.id = a.article_type_id
LEFT JOIN categories c ON c.id = a.category_id
WHERE a.is_read = false AND a.year >= 2016 AND a.year < 2019 AND a.priority >= 5
  AND a.venue_id IN (SELECT id FROM venues WHERE abbreviation IN ('MOSI', 'WORD'))
"""


def _ids(df: DataFrame) -> DataFrame:
    return df.select("id")


def untitled_2019(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles whose stored key is exactly 'untitled', from 2019."""
    return _ids(retrieve(articles(spark, tables_dir), normalized_title="untitled", year=2019))


FILTER_EQUAL_SQL = "SELECT id FROM articles WHERE normalized_title = 'untitled' AND year = 2019"


def venues_one_three_five(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles of venue 1, 3 or 5 (a NULL list element matches nothing)."""
    return _ids(retrieve(articles(spark, tables_dir), venue_id=[1, 3, 5, None]))


FILTER_IN_SQL = "SELECT id FROM articles WHERE venue_id IN (1, 3, 5)"


def priority_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ids(retrieve(articles(spark, tables_dir), priority=None))


FILTER_IS_NULL_SQL = "SELECT id FROM articles WHERE priority IS NULL"


def ever_indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ids(retrieve(articles(spark, tables_dir), last_indexed_at=NotNull()))


FILTER_NOT_NULL_SQL = "SELECT id FROM articles WHERE last_indexed_at IS NOT NULL"


def priority_above_five(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ids(retrieve(articles(spark, tables_dir), priority=GreaterThan(5)))


FILTER_GREATER_THAN_SQL = "SELECT id FROM articles WHERE priority > 5"


def indexed_since_september_2018(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ids(retrieve(articles(spark, tables_dir), last_indexed_at=GreaterEqual(_dt.datetime(2018, 9, 1))))


FILTER_GREATER_EQUAL_SQL = "SELECT id FROM articles WHERE last_indexed_at >= TIMESTAMP '2018-09-01 00:00:00'"


def before_2017(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ids(retrieve(articles(spark, tables_dir), year=LessThan(2017)))


FILTER_LESS_THAN_SQL = "SELECT id FROM articles WHERE year < 2017"


def created_by_mid_2020(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ids(retrieve(articles(spark, tables_dir), created_at=LessEqual(_dt.datetime(2020, 6, 30, 23, 59, 59))))


FILTER_LESS_EQUAL_SQL = "SELECT id FROM articles WHERE created_at <= TIMESTAMP '2020-06-30 23:59:59'"


def updated_in_2018(spark: SparkSession, tables_dir: str) -> DataFrame:
    window = InRange(_dt.datetime(2018, 1, 1), _dt.datetime(2019, 1, 1))
    return _ids(retrieve(articles(spark, tables_dir), last_updated_at=window))


FILTER_IN_RANGE_SQL = """
SELECT id FROM articles
WHERE last_updated_at >= TIMESTAMP '2018-01-01 00:00:00' AND last_updated_at < TIMESTAMP '2019-01-01 00:00:00'
"""


def oral_or_spotlight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles of the type members named Oral or Spotlight, given as members."""
    catalog = load_catalog(spark, tables_dir)
    members = catalog.article_types.where(F.col("name").isin("Oral", "Spotlight"))
    return _ids(query.filter_articles(catalog.articles, article_type=members))


FILTER_BY_DIMENSION_SQL = """
SELECT id FROM articles
WHERE article_type_id IN (SELECT id FROM article_types WHERE name IN ('Oral', 'Spotlight'))
"""


def unread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ids(query.filter_articles(articles(spark, tables_dir), is_read=False))


FILTER_IS_READ_SQL = "SELECT id FROM articles WHERE is_read = false"


def long_content_at_venue_three(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user predicate (content longer than 10,000 characters) AND venue_id = 3."""
    long_text = Predicate(lambda c: F.length(c) > 10000)
    return _ids(retrieve(articles(spark, tables_dir), content=long_text, venue_id=3))


CUSTOM_PREDICATE_SQL = "SELECT id FROM articles WHERE length(content) > 10000 AND venue_id = 3"


def criteria_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts for several named criteria, all from one scan of articles."""
    catalog = load_catalog(spark, tables_dir)
    oral_ids = catalog.article_types.where(F.col("name").isin("Oral", "Spotlight")).select(
        F.col("id").alias("article_type_id"), F.lit(True).alias("_oral"))
    flagged = catalog.articles.join(oral_ids, "article_type_id", "left")
    criteria = {
        "read": F.col("is_read") == F.lit(True),
        "oral_or_spotlight": F.col("_oral"),
        "indexed_since_2018_09": F.col("last_indexed_at") >= ntz_literal(_dt.datetime(2018, 9, 1)),
        "never_indexed": F.col("last_indexed_at").isNull(),
        "priority_null": F.col("priority").isNull(),
        "stale": query.stale_condition(),
        "all": F.lit(True),
    }
    return query.count_criteria(flagged, criteria)


COUNT_WHERE_SQL = """
SELECT 'read' AS criterion, count(*) FILTER (WHERE is_read) AS n FROM articles
UNION ALL SELECT 'oral_or_spotlight', count(*) FILTER (WHERE article_type_id IN (SELECT id FROM article_types WHERE name IN ('Oral', 'Spotlight'))) FROM articles
UNION ALL SELECT 'indexed_since_2018_09', count(*) FILTER (WHERE last_indexed_at >= TIMESTAMP '2018-09-01 00:00:00') FROM articles
UNION ALL SELECT 'never_indexed', count(*) FILTER (WHERE last_indexed_at IS NULL) FROM articles
UNION ALL SELECT 'priority_null', count(*) FILTER (WHERE priority IS NULL) FROM articles
UNION ALL SELECT 'stale', count(*) FILTER (WHERE last_indexed_at IS NULL OR last_updated_at > last_indexed_at) FROM articles
UNION ALL SELECT 'all', count(*) FROM articles
"""


def member_reference_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = load_catalog(spark, tables_dir)
    return query.count_references(catalog.articles, {
        "article_types": (catalog.article_types, "article_type_id"),
        "categories": (catalog.categories, "category_id"),
        "venues": (catalog.venues, "venue_id"),
    })


COUNT_REFERENCES_SQL = """
SELECT 'article_types' AS table_name, t.id, t.name, (SELECT count(*) FROM articles a WHERE a.article_type_id = t.id) AS n FROM article_types t
UNION ALL
SELECT 'categories', c.id, c.name, (SELECT count(*) FROM articles a WHERE a.category_id = c.id) FROM categories c
UNION ALL
SELECT 'venues', v.id, v.name, (SELECT count(*) FROM articles a WHERE a.venue_id = v.id) FROM venues v
"""


def stale_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return query.need_reindexing(articles(spark, tables_dir))


NEED_REINDEXING_SQL = "SELECT id FROM articles WHERE last_indexed_at IS NULL OR last_updated_at > last_indexed_at"


def venue_year_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full, how read and how stale the catalog is per venue and year."""
    catalog = load_catalog(spark, tables_dir)
    return query.venue_year_overview(catalog.articles, catalog.venues)


VENUE_YEAR_OVERVIEW_SQL = """
SELECT a.venue_id, v.abbreviation, a.year, count(*) AS articles,
       count(*) FILTER (WHERE coalesce(a.is_read, false)) AS read,
       count(*) FILTER (WHERE a.last_indexed_at IS NULL OR a.last_updated_at > a.last_indexed_at) AS stale,
       read / articles AS read_share, stale / articles AS stale_share
FROM articles a LEFT JOIN venues v ON v.id = a.venue_id
GROUP BY a.venue_id, v.abbreviation, a.year
"""


def hydrated_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = load_catalog(spark, tables_dir)
    return query.hydrate_articles(catalog.articles, catalog.article_types, catalog.categories, catalog.venues)


HYDRATE_ARTICLES_SQL = """
SELECT a.id, a.title, a.abstract, a.content, a.year, a.priority, a.downloaded_as, a.pdf_file, a.summary, a.is_read,
       a.created_at, a.last_updated_at, a.last_indexed_at,
       CASE WHEN t.id IS NULL THEN NULL ELSE {'id': t.id, 'name': t.name} END AS article_type,
       CASE WHEN c.id IS NULL THEN NULL ELSE {'id': c.id, 'name': c.name} END AS category,
       CASE WHEN v.id IS NULL THEN NULL ELSE {'id': v.id, 'name': v.name, 'abbreviation': v.abbreviation} END AS venue
FROM articles a
LEFT JOIN article_types t ON t.id = a.article_type_id
LEFT JOIN categories c ON c.id = a.category_id
LEFT JOIN venues v ON v.id = a.venue_id
"""


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = load_catalog(spark, tables_dir)
    return query.display_labels(catalog.articles, catalog.article_types, catalog.categories, catalog.venues)


DISPLAY_LABELS_SQL = """
SELECT a.id,
       'Article(' || a.title || ', ' || v.abbreviation || ' ' || CAST(a.year AS VARCHAR) || ')' AS label,
       t.name AS type_label, c.name AS category_label, v.abbreviation AS venue_label
FROM articles a
LEFT JOIN article_types t ON t.id = a.article_type_id
LEFT JOIN categories c ON c.id = a.category_id
LEFT JOIN venues v ON v.id = a.venue_id
"""


def mark_stale_indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set last_indexed_at to the run time on every stale article, judged on old values."""
    updated = update_where(articles(spark, tables_dir), query.stale_condition(), {"last_indexed_at": RUN_TIME})
    return updated.select("id", "last_indexed_at", "last_updated_at")


MARK_INDEXED_SQL = """
SELECT id,
       CASE WHEN last_indexed_at IS NULL OR last_updated_at > last_indexed_at THEN TIMESTAMP '2030-01-01 00:00:00'
            ELSE last_indexed_at END AS last_indexed_at,
       last_updated_at
FROM articles
"""


def delete_high_priority_or_old(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remaining ids after deleting rows where priority > 50 or year < 2016 is true."""
    a = articles(spark, tables_dir)
    return delete_where(a, (F.col("priority") > 50) | (F.col("year") < 2016)).select("id")


DELETE_ROWS_SQL = "SELECT id FROM articles WHERE NOT coalesce(priority > 50 OR year < 2016, false)"


def stamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = stamp_for_write(articles(spark, tables_dir), RUN_TIME)
    return out.select("id", "normalized_title", "created_at", "last_updated_at")


STAMP_FOR_WRITE_SQL = f"""
SELECT id, {normalize_sql('title')} AS normalized_title,
       coalesce(created_at, TIMESTAMP '2030-01-01 00:00:00') AS created_at,
       TIMESTAMP '2030-01-01 00:00:00' AS last_updated_at
FROM articles
"""


def compressed_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles(spark, tables_dir).select("id", compress_whitespace("title").alias("value"))


COMPRESS_WHITESPACE_SQL = "SELECT id, regexp_replace(title, '[ \\t\\n\\x{0b}\\f\\r]+', ' ', 'g') AS value FROM articles"


def punctuation_stripped_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles(spark, tables_dir).select("id", strip_punctuation("title").alias("value"))


STRIP_PUNCTUATION_SQL = "SELECT id, regexp_replace(title, '[^A-Za-z0-9 \\t\\n]', '', 'g') AS value FROM articles"


def file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles(spark, tables_dir).select("id", pdf_file_name("downloaded_as").alias("file_name"))


PDF_FILE_NAME_SQL = """
SELECT id, CASE WHEN downloaded_as LIKE '%.pdf' THEN downloaded_as ELSE downloaded_as || '.pdf' END AS file_name
FROM articles
"""


def epoch_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy epoch-seconds layout of the three timestamps, and back."""
    legacy = articles(spark, tables_dir).select(
        "id",
        to_epoch_seconds("created_at").alias("created_s"),
        to_epoch_seconds("last_updated_at").alias("updated_s"),
        to_epoch_seconds("last_indexed_at").alias("indexed_s"),
    )
    return legacy.select(
        "id", "created_s", "updated_s", "indexed_s",
        from_epoch_seconds("created_s").alias("created_back"),
        from_epoch_seconds("updated_s").alias("updated_back"),
        from_epoch_seconds("indexed_s").alias("indexed_back"),
    )


CONVERT_EPOCH_SQL = """
SELECT id,
       epoch_us(created_at) / 1e6 AS created_s,
       epoch_us(last_updated_at) / 1e6 AS updated_s,
       epoch_us(last_indexed_at) / 1e6 AS indexed_s,
       created_at AS created_back, last_updated_at AS updated_back, last_indexed_at AS indexed_back
FROM articles
"""


def flag_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = articles(spark, tables_dir).select("id", encode_flag("is_read").alias("flag"))
    return flagged.select("id", "flag", decode_flag("flag").alias("back"))


CONVERT_FLAG_SQL = """
SELECT id, CASE WHEN is_read THEN 'Y' ELSE 'N' END AS flag, coalesce(is_read, false) AS back FROM articles
"""


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys held by two or more articles, with their ids ascending."""
    return find_duplicate_keys(articles(spark, tables_dir))


FIND_DUPLICATE_KEYS_SQL = """
SELECT normalized_title, year, venue_id, count(*) AS n, list(id ORDER BY id) AS ids
FROM articles WHERE year IS NOT NULL AND venue_id IS NOT NULL
GROUP BY normalized_title, year, venue_id HAVING count(*) >= 2
"""


def dangling(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = load_catalog(spark, tables_dir)
    return query.dangling_references(catalog.articles, {
        "article_type_id": catalog.article_types,
        "category_id": catalog.categories,
        "venue_id": catalog.venues,
    })


DANGLING_REFERENCES_SQL = """
SELECT id, 'article_type_id' AS "column", article_type_id AS value FROM articles
 WHERE article_type_id IS NOT NULL AND article_type_id NOT IN (SELECT id FROM article_types)
UNION ALL
SELECT id, 'category_id', category_id FROM articles
 WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories)
UNION ALL
SELECT id, 'venue_id', venue_id FROM articles
 WHERE venue_id IS NOT NULL AND venue_id NOT IN (SELECT id FROM venues)
"""


def empty_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return empty_key_titles(articles(spark, tables_dir))


EMPTY_KEY_TITLES_SQL = f"""
WITH e AS (SELECT id, title, year, venue_id FROM articles WHERE {normalize_sql('title')} = '')
SELECT id, title, count(*) OVER (PARTITION BY year, venue_id) AS colliding FROM e
"""


def refreshed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles whose stored key disagrees with the rule; writes the refreshed table."""
    catalog = load_catalog(spark, tables_dir)
    report, rewritten = refresh_normalized_titles(catalog.articles)
    changed = catalog.articles.join(report.select("id"), "id", "left_semi")
    save_catalog(catalog.replace(articles=rewritten), fresh_dir(spark, "refreshed"), source=tables_dir, changed=changed)
    return report


REFRESH_NORMALIZED_TITLES_SQL = f"""
SELECT id, normalized_title AS stored, {normalize_sql('title')} AS fresh
FROM articles WHERE normalized_title IS DISTINCT FROM {normalize_sql('title')}
"""


def saved_catalog_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the five catalog tables to a new folder, reload them, count rows."""
    catalog = load_catalog(spark, tables_dir)
    target = fresh_dir(spark, "catalog")
    save_catalog(catalog, target, source=tables_dir)
    reloaded = load_catalog(spark, target)
    counts = None
    for name, df in reloaded.tables().items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


SAVE_CATALOG_SQL = """
SELECT 'articles' AS table_name, count(*) AS row_count FROM articles
UNION ALL SELECT 'article_types', count(*) FROM article_types
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'venues', count(*) FROM venues
UNION ALL SELECT 'id_counters', count(*) FROM id_counters
"""



def requested_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The venue behind every id that articles use and every abbreviation that import groups use."""
    ids = articles(spark, tables_dir).where("venue_id is not null").select(F.lit("id").alias("by"), F.col("venue_id").cast("string").alias("value"))
    names = read_table(spark, tables_dir, "import_groups").select(F.lit("abbreviation").alias("by"), F.col("venue_abbreviation").alias("value"))
    return query.lookup_venues(ids.unionByName(names), read_table(spark, tables_dir, "venues"))


LOOKUP_VENUES_SQL = """
WITH requests AS (SELECT DISTINCT 'id' AS by, CAST(venue_id AS VARCHAR) AS value FROM articles WHERE venue_id IS NOT NULL
                  UNION SELECT DISTINCT 'abbreviation', venue_abbreviation FROM import_groups)
SELECT r.by, r.value,
       (SELECT {'id': v.id, 'name': v.name, 'abbreviation': v.abbreviation} FROM venues v
        WHERE CASE WHEN r.by = 'id' THEN CAST(v.id AS VARCHAR) ELSE v.abbreviation END = r.value ORDER BY v.id LIMIT 1) AS venue
FROM requests r
"""


def merged_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article that shares its natural key, with the one that stays and the one whose fields it takes; writes the catalog."""
    catalog = load_catalog(spark, tables_dir)
    report, merged = merge_duplicate_articles(catalog.articles, RUN_TIME)
    changed = catalog.articles.join(report.select("id"), "id", "left_semi")
    save_catalog(catalog.replace(articles=merged), fresh_dir(spark, "deduplicated"), source=tables_dir, changed=changed)
    return report


MERGE_DUPLICATE_ARTICLES_SQL = f"""
WITH keyed AS (SELECT id, last_updated_at, year, venue_id, {normalize_sql('title')} AS k FROM articles
               WHERE year IS NOT NULL AND venue_id IS NOT NULL AND {normalize_sql('title')} <> '')
SELECT id, min(id) OVER key AS kept_id, first_value(id) OVER latest AS source_id
FROM keyed
WINDOW key AS (PARTITION BY k, year, venue_id),
       latest AS (PARTITION BY k, year, venue_id ORDER BY last_updated_at DESC, id DESC)
QUALIFY count(*) OVER key > 1
"""


def yearly_rising_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty terms of each year whose share of articles rose most clearly over the year before."""
    return rising_terms(articles(spark, tables_dir))


# Every term of every article, and how often the article holds it.
INDEX_SQL = """
words AS (SELECT id, year, unnest(list_transform(regexp_extract_all(
              coalesce(title, '') || ' ' || coalesce(abstract, '') || ' ' || coalesce(content, '') || ' ' || coalesce(summary, ''),
              '[\\p{L}\\p{Nd}]+'), lambda t: lower(t))) AS term FROM articles),
postings AS (SELECT term, id, count(*) AS n FROM words GROUP BY ALL)
"""

RISING_TERMS_SQL = f"""
WITH {INDEX_SQL},
totals AS (SELECT year, count(*) AS total FROM articles WHERE year IS NOT NULL GROUP BY year),
held AS (SELECT year, term, count(DISTINCT id) AS n FROM words WHERE year IS NOT NULL GROUP BY ALL),
met AS (SELECT h.year, h.term, h.n, t.total, coalesce(e.n, 0) AS m, b.total AS before
         FROM held h JOIN totals t USING (year) JOIN totals b ON b.year = h.year - 1
         LEFT JOIN held e ON e.year = h.year - 1 AND e.term = h.term),
grown AS (SELECT *, round((n / total - m / before)
                          / sqrt((n + m) / (total + before) * (1 - (n + m) / (total + before)) * (1 / total + 1 / before)), 6) AS growth
          FROM met WHERE n / total > m / before)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY growth DESC, term) AS rank, term, n AS articles, m AS before, growth
FROM grown QUALIFY rank <= 20
"""
