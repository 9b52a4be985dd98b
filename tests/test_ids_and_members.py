"""Dense ids, member maintenance and the merge, against small sequential models."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from quire.operators import dimensions, merge
from quire.operators.ids import number_rows
from quire.schemas import ARTICLES

NOW = dt.datetime(2030, 1, 1, 12, 0, 0, 500)


def test_number_rows_ignores_partitioning(spark):
    rows = [(b, r) for b in (3, 1, 2) for r in random.Random(b).sample(range(2, 9000), 300)]
    df = spark.createDataFrame(rows, "batch bigint, row int")
    expected = {k: i + 100 for i, k in enumerate(sorted(rows))}
    for parts in (1, 7):
        got = number_rows(df.repartition(parts), ["batch", "row"], 100).collect()
        assert {(r.batch, r.row): r.id for r in got} == expected


def test_number_rows_within_groups(spark):
    df = spark.createDataFrame([(1, 5), (1, 2), (2, 9), (2, 1), (2, 4)], "g bigint, r int")
    got = {(r.g, r.r): r.n for r in number_rows(df, ["r"], 1, id_col="n", within=["g"]).collect()}
    assert got == {(1, 2): 1, (1, 5): 2, (2, 1): 1, (2, 4): 2, (2, 9): 3}


def venues(spark):
    return spark.createDataFrame([(1, "ICML", "ICML"), (2, "NIPS", "NIPS"), (3, "Open", None)],
                                 "id bigint, name string, abbreviation string")


def counters(spark, table, next_id):
    return spark.createDataFrame([(table, next_id)], "table_name string, next_id bigint")


def test_add_members_sequential_rules(spark):
    candidates = spark.createDataFrame([
        (1, None, "ICML II", "ICML2"),
        (2, None, "New", "ICML2"),      # abbreviation taken by candidate 1
        (3, None, "New", "NEW"),        # candidate 2 was rejected, so the name is free
        (4, 7, "Preset", "PRE"),        # preset id
        (5, None, "NIPS", "X"),         # existing name
        (6, None, "Another", None),     # NULL abbreviation never clashes
        (7, None, "Third", None),
    ], "position int, id bigint, name string, abbreviation string")
    out = dimensions.add_members(venues(spark), counters(spark, "venues", 10), "venues", candidates,
                                 unique=["name", "abbreviation"])
    got = {r.position: (r.status, r.id) for r in out.outcomes.collect()}
    assert got == {1: ("added", 10), 2: ("rejected", None), 3: ("added", 11), 4: ("rejected", None),
                   5: ("rejected", None), 6: ("added", 12), 7: ("added", 13)}
    assert out.id_counters.first().next_id == 14


def test_update_members_sees_earlier_renames(spark):
    cats = spark.createDataFrame([(1, "Retrieval"), (2, "retrieval"), (3, "A"), (4, "B")], "id bigint, name string")
    changes = spark.createDataFrame([
        (1, 1, "RETRIEVAL"), (2, 2, "RETRIEVAL"), (3, 3, "B"), (4, 4, "C"), (5, 3, "B"), (6, 3, "A"),
        (7, None, "X"), (8, 99, "Y"),
    ], "position int, id bigint, name string")
    got = {r.position: r.status for r in dimensions.update_members(cats, changes).outcomes.collect()}
    # 3 -> B clashes (B held by 4); 4 -> C frees B; then 3 -> B succeeds; 3 -> A renames back.
    assert got == {1: "renamed", 2: "rejected", 3: "rejected", 4: "renamed", 5: "renamed", 6: "renamed",
                   7: "rejected", 8: "rejected"}


def test_delete_members_reasons(spark):
    cats = spark.createDataFrame([(1, "Used"), (2, "Free")], "id bigint, name string")
    arts = spark.createDataFrame([(10, 1), (11, None)], "id bigint, category_id bigint")
    reqs = spark.createDataFrame([(1, 1, "Used"), (2, 2, "Free"), (3, None, "x"), (4, 9, "x"), (5, 2, "free")],
                                 "position int, id bigint, name string")
    out = dimensions.delete_members(cats, arts, "category_id", reqs)
    got = {r.position: (r.status, r.reason) for r in out.outcomes.collect()}
    assert got == {1: ("rejected", "referenced"), 2: ("deleted", None), 3: ("rejected", "missing id"),
                   4: ("rejected", "unknown id"), 5: ("rejected", "name mismatch")}
    assert [r.id for r in out.members.collect()] == [1]


def article(spark, rows):
    full = []
    for r in rows:
        base = {f: None for f in ARTICLES.fieldNames()}
        base.update(r)
        full.append(tuple(base[f] for f in ARTICLES.fieldNames()))
    return spark.createDataFrame(full, ARTICLES)


def test_merge_cases_and_repeat(spark):
    t0 = dt.datetime(2020, 1, 1)
    stored = article(spark, [
        {"id": 1, "title": "Solo", "normalized_title": "solo", "year": 2020, "venue_id": 1, "created_at": t0,
         "last_updated_at": t0, "last_indexed_at": t0},
        {"id": 2, "title": "Twin", "normalized_title": "twin", "year": 2020, "venue_id": 1, "created_at": t0,
         "last_updated_at": t0},
        {"id": 3, "title": "Twin!", "normalized_title": "twin", "year": 2020, "venue_id": 1, "created_at": t0,
         "last_updated_at": t0},
    ])
    incoming = spark.createDataFrame([
        (1, "SOLO", 2020, 1, 5), (2, "twin", 2020, 1, 6), (3, "Fresh", 2020, 1, 7), (4, "fresh.", 2020, 1, 8),
        (5, "Nowhere", 2021, None, 9),
    ], "seq bigint, title string, year int, venue_id bigint, priority bigint")
    for c in ["abstract", "content", "downloaded_as", "pdf_file", "summary"]:
        incoming = incoming.withColumn(c, F.lit(""))
    incoming = incoming.withColumns({"is_read": F.lit(False), "article_type_id": F.lit(1).cast("bigint"),
                                     "category_id": F.lit(1).cast("bigint")})
    out = merge.upsert_articles(stored, counters(spark, "articles", 50), incoming, ["seq"], NOW, tags=["seq"])
    got = {r.seq: (r.status, r.article_id) for r in out.outcomes.collect()}
    assert got == {1: ("updated", 1), 2: ("ambiguous", None), 3: ("inserted", 50), 4: ("inserted", 50),
                   5: ("inserted", 51)}
    rows = {r.id: r for r in out.articles.collect()}
    assert rows[1].title == "SOLO" and rows[1].last_indexed_at == t0 and rows[1].created_at == t0
    assert rows[1].last_updated_at == dt.datetime(2030, 1, 1, 12, 0, 0)
    assert rows[50].title == "fresh." and rows[50].priority == 8 and rows[50].created_at == rows[50].last_updated_at
    again = merge.upsert_articles(out.articles, out.id_counters, incoming, ["seq"], NOW, tags=["seq"])
    assert again.inserted == 0
    assert again.articles.count() == out.articles.count()
