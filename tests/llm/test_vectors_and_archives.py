"""Vector operators and the archive against plain Python versions, on small rows made up for these tests."""

from __future__ import annotations

import base64
import datetime as _dt
import glob
import gzip
import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from quire.llm import jobs
from quire.llm.clusters import cluster_vectors
from quire.llm.vector_codes import compress_vectors
from quire.llm.warc import header_value, read_archive, record_text, write_archive
from quire.session import fresh_dir

NOW = _dt.datetime(2030, 1, 1)
BAD = [None, [], [1.0] * 63, [1.0] * 63 + [None], [1.0] * 63 + [float("nan")], [1.0] * 63 + [float("-inf")]]


def made_vectors(count: int) -> list[list[float]]:
    """Vectors around a few centres, a third of them equal, and some with many ties."""
    draw = random.Random(5)
    centres = [[draw.gauss(0, 0.2) for _ in range(64)] for _ in range(5)]
    near = [[x + draw.gauss(0, 0.05) for x in draw.choice(centres)] for _ in range(count // 3)]
    return near + [centres[0]] * (count // 3) + [[draw.choice([-0.25, 0.0, 0.25]) for _ in range(64)] for _ in range(count // 3)]


def embedding_rows(spark, vectors):
    data = [(k, v, k % 3 if k % 4 else None, "kept") for k, v in enumerate([*vectors, *BAD])]
    return spark.createDataFrame(data, "vec_id long, embedding array<float>, label int, place string").repartition(3)


def whole(vectors, scale):
    return [[math.floor(scale * float(np.float32(x))) for x in v] for v in vectors]


def nearest(point, entries):
    distances = [sum((a - b) ** 2 for a, b in zip(point, entry)) for entry in entries]
    return distances.index(min(distances)), min(distances)


def moved(points, chosen, entries):
    out = []
    for number, entry in enumerate(entries):
        own = [p for p, c in zip(points, chosen) if c == number]
        out.append([sum(column) // len(own) for column in zip(*own)] if own else entry)
    return out


@pytest.mark.parametrize("count", [3, 300])
def test_clusters_equal_plain_rounds(spark, count):
    vectors = made_vectors(count)
    points = whole(vectors, 64)
    order = sorted(range(len(points)), key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())
    centroids = [points[k] for k in order[:16]]
    for _ in range(3):
        centroids = moved(points, [nearest(p, centroids)[0] for p in points], centroids)
    found = cluster_vectors(embedding_rows(spark, vectors), "vec_id", "embedding", clusters=16, rounds=3)
    assert found.centroids.tolist() == centroids
    got = {r.vec_id: (r.cluster, r.distance, r.place) for r in found.rows.collect()}
    assert got == {k: (*nearest(p, centroids), "kept") for k, p in enumerate(points)}


@pytest.mark.parametrize("count", [3, 600])
def test_codes_equal_plain_rounds(spark, count):
    vectors = made_vectors(count)
    parts = [[p[4 * k : 4 * k + 4] for p in whole(vectors, 256)] for k in range(16)]
    books = [part[:64] for part in parts]
    for _ in range(2):
        books = [moved(part, [nearest(p, book)[0] for p in part], book) for part, book in zip(parts, books)]
    found = compress_vectors(embedding_rows(spark, vectors), "vec_id", "embedding")
    assert found.codebooks.tolist() == books
    got = {r.vec_id: (list(r.code), r.error, r.label, r.place) for r in found.rows.collect()}
    for k in range(len(vectors)):
        chosen = [nearest(part[k], book) for part, book in zip(parts, books)]
        assert got.pop(k) == ([c for c, _ in chosen], sum(d for _, d in chosen), k % 3 if k % 4 else None, "kept")
    assert not got


def test_no_vectors_give_no_rows(spark):
    rows = embedding_rows(spark, [])
    assert cluster_vectors(rows, "vec_id", "embedding", 16, 3).rows.count() == 0
    assert compress_vectors(rows, "vec_id", "embedding").rows.count() == 0


def test_components_out_of_range_stop_the_job(spark):
    with pytest.raises(PySparkException, match="out of range"):
        cluster_vectors(embedding_rows(spark, [[1e30] * 64]), "vec_id", "embedding", 16, 3)


PAGES = [(4, "http://a.example/", "<p>one</p>"), (2, "http://b.example/", "<p>one</p>"), (9, None, "<p>one</p>"), (5, "http://c.example/", ""),
         (6, "http://d.example/x\r\nWARC-Type: none", None), (7, "http://e.example/", "é\r\n\r\nWARC/1.1\r\n" * 3), (7, "http://e.example/", "other"),
         (None, "http://f.example/", "<p>one</p>"), (8, "http://g.example/", "x" * 3_000_000)]


def archive(spark, pages, **options):
    folder = fresh_dir(spark, "test-archive")
    write_archive(spark.createDataFrame(pages, "id long, url string, html string"), folder, "id", "url", "html", NOW, **options)
    return folder


def test_archive_returns_every_record(spark):
    rows = read_archive(spark, archive(spark, PAGES)).select(
        header_value("header", "WARC-Record-ID").alias("id"), header_value("header", "WARC-Type").alias("type"), "payload",
        header_value("header", "WARC-Refers-To").alias("to"), header_value("header", "WARC-Target-URI").alias("url"),
        header_value("header", "WARC-Payload-Digest").alias("digest")).collect()
    assert sorted((r.id, r.payload) for r in rows) == sorted(("" if k is None else str(k), html or "") for k, _, html in PAGES)
    assert all(r.digest == "sha1:" + base64.b32encode(hashlib.sha1(r.payload.encode()).digest()).decode() for r in rows)
    assert {(r.id, r.to) for r in rows if r.type == "revisit"} == {("4", "2"), ("9", "2"), ("", "2"), ("6", "5")}
    assert all((r.type == "revisit") == (r.to is not None) for r in rows)
    assert {r.id: r.url for r in rows}["9"] is None and {r.id: r.url for r in rows}["6"].endswith("x%0D%0AWARC-Type: none")


def test_small_payloads_are_responses(spark):
    rows = read_archive(spark, archive(spark, PAGES, least_bytes=1)).where(header_value("header", "WARC-Type") == "revisit")
    assert {r.id for r in rows.select(header_value("header", "WARC-Record-ID").alias("id")).collect()} == {"4", "9", ""}
    assert read_archive(spark, archive(spark, [])).count() == 0


def test_records_make_up_valid_files(spark):
    target = fresh_dir(spark, "test-files")
    records = read_archive(spark, archive(spark, PAGES)).select(record_text("header", "payload"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(target)
    found = 0
    for name in glob.glob(os.path.join(target, "*.gz")):
        with gzip.open(name) as file:
            while line := file.readline():
                assert line == b"WARC/1.1\r\n"
                lines = dict(iter(lambda: tuple(file.readline().rstrip(b"\r\n").split(b": ", 1)), (b"",)))
                block = file.read(int(lines[b"Content-Length"]))
                assert block.startswith(b"HTTP/1.1 200 OK\r\n") and file.read(4) == b"\r\n\r\n"
                found += 1
    assert found == len(PAGES)


def test_damaged_payloads_are_noticed(spark):
    folder, damaged = archive(spark, PAGES), fresh_dir(spark, "test-damaged")
    spark.read.parquet(f"{folder}/records").write.parquet(f"{damaged}/records")
    spark.read.parquet(f"{folder}/payloads").replace("other", "changed", ["payload"]).write.parquet(f"{damaged}/payloads")
    with pytest.raises(PySparkException, match="damaged payload"):
        read_archive(spark, damaged).collect()


@pytest.mark.parametrize("job,table", [(jobs.vector_codes, "embeddings"), (jobs.vector_clusters, "embeddings"), (jobs.archived_pages, "pages")])
def test_jobs_take_odd_tables(spark, odd, job, table):
    rows = spark.read.parquet(f"{odd}/{table}.parquet")
    assert job(spark, odd).count() == (rows.where("embedding is not null") if table == "embeddings" else rows).count()
