"""The catalog: four tables and an id counter, read and saved as Parquet.

A catalog is immutable. Every maintenance operator returns a new ``Catalog``;
saving it to a new folder is the commit and dropping it the rollback.
"""

from __future__ import annotations

import dataclasses
import functools
import os
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire import schemas
from quire.session import checkpoint

# Articles are laid out by venue and year, the columns most queries filter on.
ARTICLE_PARTITIONS = ["venue_id", "year"]

# A catalog saved on top of another one rewrites only the article partitions
# that changed and lists, per partition it did not rewrite, the folder whose
# files it shares. ``folder`` NULL means the partition lives in this catalog.
PARTITION_MANIFEST = "article_partitions"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("venue_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("folder", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema; no order is promised."""
    schema = schema or schemas.ALL_TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return df.select(*schema.fieldNames())


@dataclasses.dataclass(frozen=True)
class Catalog:
    articles: DataFrame
    article_types: DataFrame
    categories: DataFrame
    venues: DataFrame
    id_counters: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.CATALOG_TABLES}

    def replace(self, **tables: DataFrame) -> "Catalog":
        return dataclasses.replace(self, **tables)

    def next_id(self, table_name: str) -> DataFrame:
        """One-row DataFrame with the next id to hand out for ``table_name``."""
        return self.id_counters.filter(F.col("table_name") == table_name).select("next_id")


def partition_filter(pairs: list[tuple[int | None, int | None]]) -> Column:
    """True on rows whose (venue_id, year) is one of ``pairs``; never NULL.

    Only partition columns are referenced, so the filter prunes whole
    partition folders at planning time.
    """
    years: dict[int | None, list[int | None]] = {}
    for venue, year in pairs:
        years.setdefault(venue, []).append(year)
    tests = ["false"]
    for venue, of_venue in years.items():
        known = ", ".join(str(year) for year in of_venue if year is not None)
        either = [f"year in ({known})"] * bool(known) + ["year is null"] * (None in of_venue)
        tests.append(f"({'venue_id is null' if venue is None else f'venue_id = {venue}'}) and ({' or '.join(either)})")
    # One text for all pairs: as columns, each of them would take a dozen calls into the JVM.
    return F.expr(f"coalesce({' or '.join(tests)}, false)")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame | None:
    """The partition manifest of the catalog in ``folder``, or None if it has none."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(table_path(folder, PARTITION_MANIFEST))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles of ``folder``, plus the unchanged partitions it shares with older catalogs.

    The manifest has one small row per partition, so it is read on the
    driver; each sharing folder becomes one partition-pruned scan.
    """
    own = read_table(spark, folder, "articles")
    manifest = read_manifest(spark, folder)
    if manifest is None:
        return own
    shared: dict[str, list[tuple[int | None, int | None]]] = {}
    for row in manifest.where(F.col("folder").isNotNull()).collect():
        shared.setdefault(row["folder"], []).append((row["venue_id"], row["year"]))
    result = own
    for other, pairs in sorted(shared.items()):
        result = result.unionByName(read_table(spark, other, "articles").where(partition_filter(pairs)))
    return result


def load_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Open the five catalog tables stored below ``folder``."""
    tables = {name: read_table(spark, folder, name) for name in schemas.CATALOG_TABLES if name != "articles"}
    return Catalog(articles=read_articles(spark, folder), **tables)


def _normalise(path: str) -> str:
    parsed = urlparse(path)
    local = parsed.path if parsed.scheme in ("", "file") else path
    return os.path.normpath(local).rstrip("/")


def partition_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Every article partition of the catalog in ``folder`` and the folder holding its files."""
    manifest = read_manifest(spark, folder)
    if manifest is None:
        own = read_table(spark, folder, "articles").select(*ARTICLE_PARTITIONS).distinct()
        return own.withColumn("folder", F.lit(folder))
    return manifest.withColumn("folder", F.coalesce(F.col("folder"), F.lit(folder)))


def save_catalog(catalog: Catalog, folder: str, source: str | None = None, changed: DataFrame | None = None) -> None:
    """Write all five tables to a new ``folder``.

    Articles are partitioned by venue and year. The target must not be the
    source folder, nor lie inside it, and must not exist yet: writing over the
    tables being read would destroy them mid-job.

    With ``changed`` (the (venue_id, year) pairs whose rows differ from the
    catalog in ``source``), only those partitions are written; the others are
    listed in the partition manifest as shared with the folders already holding
    them, so a small merge into a large catalog writes little. No pairs at all
    mean that only the other tables are new.
    """
    if source is not None:
        target, origin = _normalise(folder), _normalise(source)
        if target == origin or target.startswith(origin + "/"):
            raise ValueError(f"refusing to write the catalog over its source folder {source}")
    articles = catalog.articles
    if changed is not None and source is not None:
        # Named on the driver, as the manifest is, so that only the changed partitions are read to be written anew.
        pairs = [tuple(row) for row in changed.select(*ARTICLE_PARTITIONS).distinct().collect()]
        held = partition_locations(articles.sparkSession, source)
        manifest = held.where(~partition_filter(pairs)).select(*MANIFEST_SCHEMA.fieldNames()).unionByName(
            articles.sparkSession.createDataFrame([(*pair, None) for pair in pairs], MANIFEST_SCHEMA))
        # Written first, as one small file: a save that stops later lacks tables and so cannot be opened.
        manifest.coalesce(1).write.mode("errorifexists").parquet(table_path(folder, PARTITION_MANIFEST))
        articles = articles.where(partition_filter(pairs))
    for name, df in catalog.replace(articles=articles).tables().items():
        rows = df.select(*schemas.CATALOG_TABLES[name].fieldNames())
        writer = rows.write.mode("errorifexists")
        if name == "articles":
            # Rows of a partition meet before the write, in as many tasks as their size needs.
            writer = rows.hint("rebalance", *ARTICLE_PARTITIONS).write.mode("errorifexists").partitionBy(*ARTICLE_PARTITIONS)
        writer.parquet(table_path(folder, name))


def compact_catalog(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write the catalog in ``folder`` to the new folder ``target`` so that it shares no files with others.

    Afterwards ``target`` can be read alone, and older folders may go once no other
    catalog names them; they are left as they are. Returns table_name, rows_before and rows_after.
    """
    before = load_catalog(spark, folder)
    save_catalog(before, target, source=folder)
    counts = [_row_count(rows, name, "rows_before").join(_row_count(read_table(spark, target, name), name, "rows_after"), "table_name")
              for name, rows in before.tables().items()]
    return checkpoint(functools.reduce(DataFrame.unionByName, counts))


def _row_count(rows: DataFrame, table_name: str, column: str) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias(column)).select(F.lit(table_name).alias("table_name"), column)
