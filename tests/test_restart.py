"""Stopping and resuming an import, streaming it, and saving a catalog are lossless."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from quire.catalog import load_catalog, partition_filter, save_catalog
from quire.jobs.import_jobs import imported_articles
from quire.jobs.resume_jobs import streamed_import
from quire.plans.mapping import distinct_groups
from quire.session import MERGE_PERSISTED, checkpoint, fresh_dir
from tests.helpers import spark_rows


def catalog_rows(catalog):
    return {name: spark_rows(df) for name, df in catalog.tables().items()}


def test_stream_equals_batch_import(spark, sf001):
    assert spark_rows(streamed_import(spark, sf001)) == spark_rows(imported_articles(spark, sf001))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_save_and_reload_is_lossless(spark, request, folder):
    tables = request.getfixturevalue(folder)
    catalog = load_catalog(spark, tables)
    target = fresh_dir(spark, "save-test")
    save_catalog(catalog, target, source=tables)
    reloaded = load_catalog(spark, target)
    for name, df in catalog.tables().items():
        assert reloaded.tables()[name].schema == df.schema
    assert catalog_rows(reloaded) == catalog_rows(catalog)
    assert os.path.isdir(os.path.join(target, "articles.parquet"))


def test_save_refuses_source_folder(spark, sf001):
    with pytest.raises(ValueError):
        save_catalog(load_catalog(spark, sf001), sf001, source=sf001)


def test_empty_catalog_round_trip(spark, sf001):
    catalog = load_catalog(spark, sf001)
    empty = catalog.replace(articles=catalog.articles.limit(0))
    target = fresh_dir(spark, "empty-test")
    save_catalog(empty, target)
    reloaded = load_catalog(spark, target)
    assert reloaded.articles.count() == 0 and reloaded.articles.schema == catalog.articles.schema


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_saving_changed_partitions_shares_the_rest(spark, request, folder):
    tables = request.getfixturevalue(folder)
    base = fresh_dir(spark, "base")
    save_catalog(load_catalog(spark, tables), base, source=tables)
    catalog = load_catalog(spark, base)
    hot = (F.col("venue_id") == 3) & (F.col("year") == 2019)
    bumped = catalog.articles.withColumn("priority", F.when(hot, F.col("priority") + 1).otherwise(F.col("priority")))
    target = fresh_dir(spark, "shared")
    changed = spark.createDataFrame([(3, 2019)], "venue_id bigint, year int")
    save_catalog(catalog.replace(articles=bumped), target, source=base, changed=changed)
    written = os.path.join(target, "articles.parquet")
    assert [d for d in os.listdir(written) if d.startswith("venue_id=")] == ["venue_id=3"]
    assert [d for d in os.listdir(os.path.join(written, "venue_id=3")) if d.startswith("year=")] == ["year=2019"]
    assert spark_rows(load_catalog(spark, target).articles) == spark_rows(bumped)

    # A third catalog on top rewrites the NULL-venue, NULL-year partition and
    # still shares the others, some of them two catalogs back.
    nulls = (F.col("venue_id").isNull()) & (F.col("year").isNull())
    again = load_catalog(spark, target).articles
    again = again.withColumn("title", F.when(nulls, F.concat("title", F.lit("!"))).otherwise(F.col("title")))
    third = fresh_dir(spark, "third")
    save_catalog(load_catalog(spark, target).replace(articles=again), third, source=target,
                 changed=spark.createDataFrame([(None, None)], "venue_id bigint, year int"))
    assert spark_rows(load_catalog(spark, third).articles) == spark_rows(again)
    assert load_catalog(spark, third).articles.schema == catalog.articles.schema


def test_a_save_reads_only_changed_partitions(spark, odd):
    base, second, third = (fresh_dir(spark, "partly-read") for _ in range(3))
    save_catalog(load_catalog(spark, odd), base, source=odd)
    catalog = load_catalog(spark, base)
    save_catalog(catalog, second, source=base, changed=catalog.articles.limit(0))
    catalog = load_catalog(spark, second)
    pairs = catalog.articles.select("venue_id", "year").distinct()
    one, other = pairs.where("venue_id is not null and year is not null").orderBy("venue_id", "year").limit(2).collect()
    for path in glob.glob(f"{base}/articles.parquet/venue_id={other.venue_id}/year={other.year}/*.parquet"):
        with open(path, "wb") as file:
            file.write(b"made up for this test: not a Parquet file")
    save_catalog(catalog, third, source=second, changed=spark.createDataFrame([tuple(one)], "venue_id bigint, year int"))
    assert os.listdir(f"{third}/articles.parquet/venue_id={one.venue_id}") == [f"year={one.year}"]


def test_partition_filter_tells_nulls_apart(spark):
    pairs = [(v, y) for v in (1, 2, None) for y in (2018, 2019, None)]
    rows = spark.createDataFrame(pairs, "venue_id bigint, year int")
    for wanted in ([], [(1, 2018)], [(1, None), (None, 2019)], [(None, None), (2, 2018), (2, 2019)], pairs):
        assert {tuple(r) for r in rows.where(partition_filter(wanted)).collect()} == set(wanted)
        assert {tuple(r) for r in rows.where(~partition_filter(wanted)).collect()} == set(pairs) - set(wanted)


def test_checkpoint_merges_small_partitions(spark):
    counts = spark.range(100).groupBy((F.col("id") % 10).alias("k")).count()
    before = spark.conf.get(MERGE_PERSISTED)
    kept = checkpoint(counts)
    assert kept.rdd.getNumPartitions() == 1 and spark_rows(kept) == [[k, 10] for k in range(10)]
    assert spark.conf.get(MERGE_PERSISTED) == before and not counts.is_cached
