"""Matching, searching, comparing, merging and compacting catalogs, against plain Python on rows made up for these tests."""

from __future__ import annotations

import datetime as _dt
import random

import pytest
from pyspark.sql import functions as F

from quire.catalog import compact_catalog, load_catalog, save_catalog
from quire.functions import normalize_title
from quire.operators import search
from quire.operators.dimensions import update_members
from quire.operators.maintain import as_articles, stamp_for_write
from quire.operators.matching import suggest_matches
from quire.operators.merge import merge_duplicate_articles
from quire.operators.query import lookup_venues
from quire.operators.search import index_articles, search_index, update_index
from quire.operators.versions import diff_tables
from quire.schemas import ARTICLES
from quire.session import fresh_dir, save_table
from quire.sources.abstracts import read_with, tab_separated_reader
from tests.helpers import planned, spark_rows

NOW = _dt.datetime(2030, 1, 1)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggested_matches_equal_all_pairs(spark):
    draw = random.Random(4)
    words = ["on", "the", "learning", "of", "graphs", "deep", "a", "x", "proceedings"]
    stored = [" ".join(draw.choices(words, k=draw.randint(1, 14))) for _ in range(150)] + ["", "proceedings of the " * 12]

    def edited(text: str) -> str:
        for _ in range(draw.randint(0, 1 + len(text) // 9)):
            at = draw.randrange(len(text) + 1)
            text = text[:at] + draw.choice(["", "q", "e"]) + text[at + draw.randint(0, 1):]
        return text

    sought = [edited(draw.choice(stored)) for _ in range(300)]
    schema = "id long, venue int, key string"
    left = [(k, k % 2 if k % 50 else None, text) for k, text in enumerate(sought)]
    right = [(k, k % 2 if k % 40 else None, text) for k, text in enumerate(stored)]
    want = {}
    for k, venue, text in left:
        near = [(distance(text, other), j) for j, v, other in right if venue is not None and v == venue and text and other]
        near = [(d, j) for d, j in near if 10 * d <= max(len(text), len(stored[j]))]
        if near and min(near)[0]:
            want[k] = min(near)
    found = suggest_matches(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["venue"])
    assert {r.source_id: (r.distance, r.match_id) for r in found.collect()} == want and len(want) > 50


def test_matches_of_keys_about_as_long_as_two_pieces(spark):
    """Such keys are cut into short or long pieces, and may match keys that are cut the other way."""
    draw = random.Random(5)
    stored = ["".join(draw.choices("abcdefgh", k=9 + k % 7)) for k in range(70)]
    left = [(7, venue, key[:at] + extra + key[at + gone:]) for key in stored for venue in (1, None)
            for at, extra, gone in ((0, "", 1), (len(key) // 2, "z", 0), (len(key) - 1, "z", 1))]
    left = [(k, *row[1:]) for k, row in enumerate(left)]
    schema = "id long, venue int, key string"
    right = [(k, 1, key) for k, key in enumerate(stored)] * 2 + [(99, None, stored[0]), (98, 1, None), (97, 1, "")]
    want = []
    for k, venue, text in left + left[:3] + [(900, 1, ""), (901, 1, None)]:
        near = [(distance(text, other), j) for j, other in enumerate(stored) if venue and text]
        want += [(k, j, d) for d, j in [min(near, default=(0, 0))] if d and 10 * d <= max(len(text), len(stored[j]))]
    incoming = spark.createDataFrame(left + left[:3] + [(900, 1, ""), (901, 1, None)], schema)
    found = suggest_matches(incoming, spark.createDataFrame(right, schema), ["venue"])
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 100


def test_keys_to_match_are_made_once(spark):
    rows = spark.createDataFrame([(1, 1, "Deep Learning of Graphs"), (2, 1, "Deep Laerning of Graphs")], "id long, venue int, title string")
    keys = rows.select("id", "venue", normalize_title("title").alias("key"))
    found = suggest_matches(keys.where("id = 2"), keys.where("id = 1"), ["venue"])
    assert [tuple(r) for r in found.collect()] == [(2, 1, 2)]
    assert "regexp_replace" in planned(keys) and "regexp_replace" not in planned(found)


def made_articles(spark, rows):
    """Articles from dictionaries; fields that are not given are NULL."""
    return as_articles(spark.createDataFrame([tuple(row.get(f) for f in ARTICLES.fieldNames()) for row in rows], ARTICLES))


def test_index_follows_changes(spark):
    day = _dt.timedelta(days=1)
    old = [{"id": k, "title": f"Word{k} Été 12 word", "content": "word, WORD_x", "last_updated_at": NOW, "last_indexed_at": NOW} for k in range(5)]
    new = [*old[:3], {**old[3], "title": "changed", "last_updated_at": NOW + day}, {"id": 9, "title": "!!!", "last_updated_at": NOW}, {"id": 10}]
    index, articles = update_index(index_articles(made_articles(spark, old)), made_articles(spark, new), NOW + 2 * day)
    assert spark_rows(index) == spark_rows(index_articles(made_articles(spark, new)))
    assert {r.id: r.last_indexed_at for r in articles.collect()} == {0: NOW, 1: NOW, 2: NOW, **{k: NOW + 2 * day for k in (3, 9, 10)}}
    assert ("été", 1, 1, 7) in {tuple(r) for r in index.collect()} and ("word", 1, 3, 7) in {tuple(r) for r in index.collect()}


@pytest.mark.parametrize("few", [0, 100])
def test_update_does_not_sort_the_index(spark, monkeypatch, few):
    monkeypatch.setattr(search, "FEW_IDS", few)
    old = [{"id": k, "title": f"word{k} word", "last_updated_at": NOW, "last_indexed_at": NOW} for k in range(20)]
    new = made_articles(spark, [{**row, "title": "changed", "last_indexed_at": None} if row["id"] % 3 else row for row in old[:15]])
    index, _ = update_index(index_articles(made_articles(spark, old)), new, NOW)
    assert "LeftAnti" in planned(index) and "SortMergeJoin" not in planned(index)
    assert spark_rows(index) == spark_rows(index_articles(new))


def test_search_leaves_the_index_in_place(spark):
    articles = made_articles(spark, [{"id": k, "title": "graph " * (k % 4) + "tree"} for k in range(40)])
    queries = spark.createDataFrame([(1, "graph"), (2, "tree")], "query_id long, text string")
    found = search_index(save_table(index_articles(articles), "index"), 40, queries)
    assert "BroadcastHashJoin" in planned(found) and "SortMergeJoin" not in planned(found)
    assert {(r.query_id, r.id % 4) for r in found.where("rank = 1").collect()} == {(1, 3), (2, 0)}


def test_search_ignores_case_order_and_repeats(spark):
    articles = made_articles(spark, [{"id": k, "title": "graph " * (k % 4) + "tree " * (k % 3), "abstract": "x " * k} for k in range(40)])
    queries = spark.createDataFrame([(1, "tree GRAPH"), (2, "Graph graph, tree!"), (3, "unknown"), (4, None), (5, "?")], "query_id long, text string")
    found = search_index(index_articles(articles), 40, queries).collect()
    first, second = ([(r.rank, r.id, r.score) for r in found if r.query_id == q] for q in (1, 2))
    assert sorted(first) == sorted(second) and len(first) == 10 and {r.query_id for r in found} == {1, 2}
    assert search_index(index_articles(articles.limit(0)), 0, queries).count() == 0


def test_differences_and_their_reverse(spark):
    long = "x" * 100
    before = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, long, 1), (4, "same", None)], "id long, name string, n int")
    after = spark.createDataFrame([(1, "a", 1), (3, long + " ", 2), (4, "same", None), (5, "new", 1)], "id long, name string, n int")
    forth = {r.id: (r.change, r.columns) for r in diff_tables(before, after).collect()}
    assert forth == {1: ("changed", ["n"]), 2: ("removed", []), 3: ("changed", ["name", "n"]), 5: ("added", [])}
    back = {r.id: (r.change, r.columns) for r in diff_tables(after, before).collect()}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert back == {k: (swapped[change], columns) for k, (change, columns) in forth.items()}
    assert diff_tables(before, before).count() == 0


def test_merging_duplicates_twice_changes_nothing(spark, sf001):
    articles = load_catalog(spark, sf001).articles
    report, merged = merge_duplicate_articles(articles, NOW)
    merged.write.parquet(target := fresh_dir(spark, "merged"))
    merged = spark.read.schema(ARTICLES).parquet(target)
    gone = {r.id for r in report.collect() if r.id != r.kept_id}
    assert merge_duplicate_articles(merged, NOW)[0].count() == 0
    assert {r.id for r in merged.select("id").collect()} == {r.id for r in articles.select("id").collect()} - gone
    one = report.where("kept_id <> source_id and id = kept_id").first()
    kept, old, source = (table.where(F.col("id") == k).first() for table, k in
                         ((merged, one.kept_id), (articles, one.kept_id), (articles, one.source_id)))
    assert (kept.title, kept.content, kept.created_at, kept.last_updated_at) == (source.title, source.content, old.created_at, NOW)


def test_compacted_catalog_needs_no_other_folder(spark, odd):
    catalog = load_catalog(spark, odd)
    base, later, compact = (fresh_dir(spark, "compacting") for _ in range(3))
    save_catalog(catalog, base, source=odd)
    changed = catalog.articles.where("year = 2019")
    save_catalog(catalog.replace(articles=catalog.articles.where("year is null or year <> 2019")), later, source=base, changed=changed)
    report = compact_catalog(spark, later, compact)
    assert all(r.rows_before == r.rows_after for r in report.collect())
    assert spark_rows(spark.read.schema(ARTICLES).parquet(f"{compact}/articles.parquet").select(*ARTICLES.fieldNames())) == \
        spark_rows(catalog.articles.where("year is null or year <> 2019"))


def test_one_outcome_per_change_when_members_share_a_name(spark):
    members = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "id long, name string")
    changes = spark.createDataFrame([(1, 1, "b"), (2, 1, "c"), (3, 2, "b")], "position int, id long, name string")
    found = sorted((r.position, r.status, r.name) for r in update_members(members, changes).outcomes.collect())
    assert found == [(1, "rejected", "c"), (2, "renamed", "c"), (3, "rejected", "b")]


def test_venues_by_id_and_abbreviation(spark):
    venues = spark.createDataFrame([(1, "One", "A"), (2, "Two", "A"), (3, "Three", None)], "id long, name string, abbreviation string")
    requests = spark.createDataFrame([("id", "3"), ("id", "9"), ("abbreviation", "A"), ("abbreviation", "a"), ("abbreviation", None), ("id", "3")],
                                     "by string, value string")
    found = {(r.by, r.value): r.venue and r.venue.name for r in lookup_venues(requests, venues).collect()}
    assert found == {("id", "3"): "Three", ("id", "9"): None, ("abbreviation", "A"): "One", ("abbreviation", "a"): None, ("abbreviation", None): None}


def test_write_defaults_fill_only_missing_fields(spark):
    rows = made_articles(spark, [{"id": 1, "title": "One", "priority": 3}, {"id": 2, "title": "Two", "content": "four"}])
    stamped = stamp_for_write(rows, NOW, {"priority": F.length("content").cast("long"), "summary": F.upper("title")})
    assert {r.id: (r.priority, r.summary) for r in stamped.collect()} == {1: (3, "ONE"), 2: (4, "TWO")}


def test_custom_abstract_reader(spark):
    # A listing made up in the other format: number, title and body between tabs.
    files = spark.createDataFrame([("a.txt", "1\t First \tBody\twith tab\r\n\n2\tonly title\n"), ("b.txt", "")], "path string, text string")
    found = sorted((r.path, r.start, r.title, r.body, r.error is None) for r in read_with(files, tab_separated_reader).collect())
    assert found == [("a.txt", 1, "First", "Body\twith tab", True), ("a.txt", 3, None, None, False)]
    with pytest.raises(ValueError, match="lacks columns"):
        read_with(files, lambda f: f.select("path"))
