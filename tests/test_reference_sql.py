"""Each catalog job equals its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from quire.jobs import catalog_jobs as cj
from quire.jobs import import_jobs as ij
from quire.jobs import resume_jobs as rj
from quire.jobs import upkeep_jobs as uj
from tests.helpers import duckdb_rows, spark_rows

CASES = [
    (cj.project, cj.PROJECT_COLUMNS_SQL),
    (cj.unread_recent_priority_articles, cj.RETRIEVE_ARTICLES_SQL),
    (cj.untitled_2019, cj.FILTER_EQUAL_SQL),
    (cj.venues_one_three_five, cj.FILTER_IN_SQL),
    (cj.priority_missing, cj.FILTER_IS_NULL_SQL),
    (cj.ever_indexed, cj.FILTER_NOT_NULL_SQL),
    (cj.priority_above_five, cj.FILTER_GREATER_THAN_SQL),
    (cj.indexed_since_september_2018, cj.FILTER_GREATER_EQUAL_SQL),
    (cj.before_2017, cj.FILTER_LESS_THAN_SQL),
    (cj.created_by_mid_2020, cj.FILTER_LESS_EQUAL_SQL),
    (cj.updated_in_2018, cj.FILTER_IN_RANGE_SQL),
    (cj.oral_or_spotlight, cj.FILTER_BY_DIMENSION_SQL),
    (cj.unread, cj.FILTER_IS_READ_SQL),
    (cj.long_content_at_venue_three, cj.CUSTOM_PREDICATE_SQL),
    (cj.criteria_counts, cj.COUNT_WHERE_SQL),
    (cj.member_reference_counts, cj.COUNT_REFERENCES_SQL),
    (cj.stale_articles, cj.NEED_REINDEXING_SQL),
    (cj.hydrated_articles, cj.HYDRATE_ARTICLES_SQL),
    (cj.labels, cj.DISPLAY_LABELS_SQL),
    (cj.mark_stale_indexed, cj.MARK_INDEXED_SQL),
    (cj.delete_high_priority_or_old, cj.DELETE_ROWS_SQL),
    (cj.stamped, cj.STAMP_FOR_WRITE_SQL),
    (cj.compressed_titles, cj.COMPRESS_WHITESPACE_SQL),
    (cj.punctuation_stripped_titles, cj.STRIP_PUNCTUATION_SQL),
    (cj.file_names, cj.PDF_FILE_NAME_SQL),
    (cj.epoch_round_trip, cj.CONVERT_EPOCH_SQL),
    (cj.flag_round_trip, cj.CONVERT_FLAG_SQL),
    (cj.duplicate_keys, cj.FIND_DUPLICATE_KEYS_SQL),
    (cj.dangling, cj.DANGLING_REFERENCES_SQL),
    (cj.empty_keys, cj.EMPTY_KEY_TITLES_SQL),
    (cj.refreshed_keys, cj.REFRESH_NORMALIZED_TITLES_SQL),
    (cj.saved_catalog_counts, cj.SAVE_CATALOG_SQL),
    (cj.scan_table, cj.SCAN_TABLE_SQL),
    (ij.extracted_documents, ij.EXTRACT_DOCUMENTS_SQL),
    (ij.title_and_first_cells, ij.SELECT_CELL_SQL),
    (ij.sheet_layouts, ij.DESCRIBE_SHEETS_SQL),
    (ij.type_names, ij.LOOKUP_DIMENSION_SQL),
    (ij.resolved_files, ij.RESOLVE_FILES_SQL),
    (ij.missing_files, ij.MISSING_FILES_REPORT_SQL),
    (ij.required_fields, ij.VALIDATE_REQUIRED_SQL),
    (ij.stacked_groups, ij.UNION_GROUPS_SQL),
    (ij.import_row_ids, ij.ASSIGN_IDS_SQL),
    (ij.aligned_sheets, ij.ALIGN_SHEETS_SQL),
    (ij.attached_summaries, ij.ATTACH_SUMMARIES_SQL),
    (ij.read_flags, ij.COERCE_BOOLEAN_SQL),
    (ij.priorities, ij.COERCE_INTEGER_SQL),
    (ij.abstract_records, ij.READ_ABSTRACTS_SQL),
    (ij.deduplicated_abstracts, ij.DEDUPE_ABSTRACTS_SQL),
    (ij.normalized_titles, ij.NORMALIZE_TITLE_SQL),
    (ij.attached_abstracts, ij.ATTACH_ABSTRACTS_SQL),
    (ij.spec_checks, ij.VALIDATE_IMPORT_SPECS_SQL),
    (ij.mapped_fields, ij.MAP_FIELDS_SQL),
    (ij.quarantined_rows, ij.QUARANTINE_ROWS_SQL),
    (ij.grown_members, ij.GET_OR_CREATE_MEMBERS_SQL),
    (ij.imported_articles, ij.IMPORT_ARTICLES_SQL),
    (ij.import_report, ij.IMPORT_COUNTS_SQL),
    (rj.streamed_import, rj.STREAMED_IMPORT_SQL),
    (ij.sheet_records, ij.READ_SHEET_ROWS_SQL),
    (cj.venue_year_report, cj.VENUE_YEAR_OVERVIEW_SQL),
    (ij.quarantine_report, ij.QUARANTINE_SUMMARY_SQL),
    (cj.merged_duplicates, cj.MERGE_DUPLICATE_ARTICLES_SQL),
    (cj.requested_venues, cj.LOOKUP_VENUES_SQL),
    (cj.yearly_rising_terms, cj.RISING_TERMS_SQL),
    (ij.unused_deliveries, ij.UNUSED_MATERIAL_SQL),
    (uj.listed_authors, uj.AUTHOR_NETWORK_SQL),
    (uj.exported_sheets, uj.EXPORT_SHEETS_SQL),
    (uj.refreshed_documents, uj.REFRESH_DOCUMENTS_SQL),
    (uj.suggested_categories, uj.SUGGEST_CATEGORIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert spark_rows(job(spark, tables_dir)) == duckdb_rows(tables_dir, sql)
