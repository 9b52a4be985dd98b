"""Cases in which changes influence each other, names repeat, titles hold odd characters, or a save stops."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quire.catalog import load_catalog, save_catalog
from quire.operators.dimensions import update_members
from quire.operators.query import lookup_dimension
from quire.session import fresh_dir, work_dir
from quire.sources.abstracts import read_abstracts


def rename_one_by_one(members: dict[int, str], changes: list[tuple[int, int, str]]) -> list[tuple[int, str]]:
    names, out = dict(members), []
    for position, member, name in changes:
        if any(n == name for m, n in names.items() if m != member):
            out.append((position, "rejected"))
        else:
            out.append((position, "unchanged" if names[member] == name else "renamed"))
            names[member] = name
    return out


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_renames_equal_one_at_a_time(spark, seed):
    draw = random.Random(seed)
    members = {1: "A", 2: "X", 3: "B"}
    changes = ([(1, 1, "Z"), (2, 1, "X"), (3, 2, "Y")] if seed == 0 else
               [(k, draw.randint(1, 3), draw.choice("ABXY")) for k in range(1, 8)])
    result = update_members(spark.createDataFrame(list(members.items()), "id bigint, name string"),
                            spark.createDataFrame(changes, "position int, id bigint, name string"))
    got = sorted((r.position, r.status) for r in result.outcomes.collect())
    assert got == rename_one_by_one(members, changes)


def test_repeated_member_name_gives_one_row(spark):
    members = spark.createDataFrame([(4, "Oral"), (2, "Oral")], "id bigint, name string")
    names = spark.createDataFrame([("Oral",), ("Poster",)], "name string")
    got = {tuple(r) for r in lookup_dimension(names, members).collect()}
    assert got == {("Oral", 2), ("Poster", None)}


def test_titles_keep_odd_line_characters(spark):
    title = "One two\u0085three\rfour"
    files = spark.createDataFrame([("list.txt", f"#1 {title}\nSomebody\n  Body.\n")], "path string, text string")
    row = read_abstracts(files).first()
    assert (row["title"], row["error"]) == (title, None)


def test_stopped_save_cannot_be_opened(spark, sf0001):
    base, target = fresh_dir(spark, "base"), fresh_dir(spark, "stopped")
    catalog = load_catalog(spark, sf0001)
    save_catalog(catalog, base)
    stored = load_catalog(spark, base)
    changed = stored.articles.where("venue_id = 3").select("venue_id", "year").distinct()
    broken = stored.replace(articles=stored.articles.withColumn("title", F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        save_catalog(broken, target, source=base, changed=changed)
    with pytest.raises(AnalysisException):
        load_catalog(spark, target).articles.count()


def test_work_folder_without_setting(spark):
    fresh = spark.newSession()
    fresh.conf.unset("spark.checkpoint.dir") if fresh.conf.isModifiable("spark.checkpoint.dir") else None
    assert work_dir(fresh)


def test_new_members_leave_article_files_alone(spark, sf0001, tmp_path):
    catalog = load_catalog(spark, sf0001)
    target = str(tmp_path / "catalog")
    venues = catalog.venues.where("id = 1")
    save_catalog(catalog.replace(venues=venues), target, source=sf0001, changed=catalog.articles.limit(0))
    assert not list((tmp_path / "catalog" / "articles.parquet").rglob("*.parquet"))
    saved = load_catalog(spark, target)
    assert saved.venues.count() == 1
    assert sorted(r.id for r in saved.articles.select("id").collect()) == sorted(r.id for r in catalog.articles.select("id").collect())
