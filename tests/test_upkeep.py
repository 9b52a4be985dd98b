"""Authors, spreadsheets for editing, late document files and suggested categories, on rows made up for these tests."""

from __future__ import annotations

import collections
import datetime as _dt
import math
import random

from quire.catalog import load_catalog
from quire.functions import coerce_boolean, coerce_integer
from quire.operators import authors, components
from quire.operators.authors import author_network
from quire.operators.classify import suggest_categories
from quire.plans.export import as_sheet_rows, export_articles
from quire.schemas import ABSTRACT_FILES, ARTICLES, CATEGORIES
from quire.session import save_table
from quire.sources.abstracts import read_abstracts
from quire.sources.sheets import cell, cell_text, data_rows
from tests.helpers import planned

NOW = _dt.datetime(2030, 1, 1)


def articles(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(row.get(name) for name in ARTICLES.fieldNames()) for row in rows], ARTICLES)


def test_authors_of_listings(spark):
    listing = ("#1 One\n  Bo · Al· · Bo\n  Body\n#2 [Oral] one!\n  Al · Bo\n#3 Two\n#4 Three\n  Cy · Al\n"
               "#5 Four\n  al\nno title line\n  Di · Al\n")
    files = spark.createDataFrame([("a", listing), ("b", ""), ("c", None)], ABSTRACT_FILES)
    found = author_network(read_abstracts(files, with_authors=True))
    assert sorted(map(tuple, found.collect())) == [
        ("Al", 2, 2, "Al", 3), ("Bo", 1, 1, "Al", 3), ("Cy", 1, 1, "Al", 3), ("al", 1, 0, "al", 1)]


def test_communities_reach_along_long_chains(spark):
    chain = [(f"paper {k}", [f"a{k + 1:03}", f"a{k:03}"]) for k in range(200)] + [("alone", ["b"]), ("nobody", []), ("nobody", None)]
    found = author_network(spark.createDataFrame(chain, "title string, authors array<string>")).collect()
    assert {(r.community, r.members) for r in found} == {("a000", 201), ("b", 1)} and len(found) == 202


def test_author_names_stay_off_the_driver(spark, monkeypatch):
    plans = []

    def save_and_note(df, name):
        plans.append(planned(df))
        return save_table(df, name)

    monkeypatch.setattr(authors, "save_table", save_and_note)
    monkeypatch.setattr(components, "save_table", save_and_note)
    papers = spark.createDataFrame([("one", ["a", "b"]), ("two", ["b", "c"]), ("three", ["d"])], "title string, authors array<string>")
    found = author_network(papers)
    plans.append(planned(found))
    assert sum("SortMergeJoin" in plan for plan in plans) > 2 and not [plan for plan in plans if "Broadcast" in plan]
    assert {(r.author, r.coauthors, r.community, r.members) for r in found.collect()} == {
        ("a", 1, "a", 3), ("b", 2, "a", 3), ("c", 1, "a", 3), ("d", 0, "d", 1)}


def test_exported_rows_read_back_as_the_articles(spark, odd):
    catalog = load_catalog(spark, odd)
    exported = export_articles(catalog)
    rows = data_rows(as_sheet_rows(exported))
    priority = coerce_integer(cell("PRIORITY"))
    back = rows.select("workbook", "row_index", cell_text("TITLE").alias("title"), priority.alias("priority"),
                       coerce_boolean(cell("IS_READ")).alias("is_read"), cell_text("SUMMARY").alias("summary"))
    found = {r.id: r for r in exported.where("workbook is not null").select("id", "workbook", "row_index").join(back, ["workbook", "row_index"]).collect()}
    held = catalog.articles.collect()
    assert exported.count() == len(held) and 0 < len(found) < len(held)
    for row in held:
        if row.id in found:
            other = found[row.id]
            assert (other.title, other.summary) == (row.title, row.summary or "")
            assert (other.priority.value, other.is_read.value) == (row.priority or 0, bool(row.is_read))


def test_articles_without_a_workbook_keep_their_row(spark, sf0001):
    catalog = load_catalog(spark, sf0001)
    venue = catalog.venues.where("abbreviation is not null").first()
    nameless = catalog.venues.where("abbreviation is null").first().id
    rows = [dict(id=9, title="t", year=2019, venue_id=venue.id), dict(id=4, title=" ", year=2019, venue_id=venue.id),
            dict(id=1, title="", year=2019, venue_id=venue.id), dict(id=2, title="t", year=1499, venue_id=venue.id),
            dict(id=3, title="t", year=2019, venue_id=nameless), dict(id=5, title="t", year=2019), dict(id=6)]
    found = {r.id: (r.workbook, r.row_index) for r in export_articles(catalog.replace(articles=articles(spark, rows))).collect()}
    book = f"{venue.abbreviation}_2019.ods"
    assert found == {9: (book, 3), 4: (book, 2), **{k: (None, None) for k in (1, 2, 3, 5, 6)}}


def test_suggested_categories_equal_a_plain_loop(spark):
    draw = random.Random(3)
    words = [f"w{k}" for k in range(30)]
    rows = [dict(id=k, title=" ".join(draw.choices(words[k % 4 * 5 :][:12], k=draw.randint(0, 9))), content="Unseen" if k > 95 else None,
                 category_id=draw.choice([k % 4, k % 4, None, 9])) for k in range(100)]
    categories = [(0, ""), (1, "x"), (2, "X"), (3, "y"), (4, "unused")]
    texts = {row["id"]: f"{row['title']} {row['content'] or ''}".lower().split() for row in rows}
    held = collections.defaultdict(list)
    for row in rows:
        if row["category_id"] in (1, 2, 3):
            held[row["category_id"]].append(texts[row["id"]])
    counts = {c: collections.Counter(w for text in examples for w in text) for c, examples in held.items()}
    known = set().union(*counts.values())
    want = {}
    for row in rows:
        if row["category_id"] not in (1, 2, 3):
            scores = [(-round(math.log(len(held[c]) / sum(map(len, held.values()))) + sum(
                math.log((counts[c][w] + 1) / (counts[c].total() + len(known))) for w in texts[row["id"]] if w in known), 6), c) for c in held]
            want[row["id"]] = min(scores)
    table = spark.createDataFrame(categories, CATEGORIES)
    found = {r.id: (-r.score, r.category_id) for r in suggest_categories(articles(spark, rows), table).collect()}
    assert found.keys() == want.keys() and all(found[k][1] == want[k][1] and abs(found[k][0] - want[k][0]) < 2e-6 for k in want)
    assert suggest_categories(articles(spark, rows), table.where("id = 0")).count() == 0
