"""Restartable and streaming import jobs: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.jobs.catalog_jobs import RUN_TIME
from quire.jobs.import_jobs import IMPORT_ARTICLES_SQL, import_inputs
from quire.plans.commits import CatalogRoot
from quire.session import fresh_dir
from quire.streaming.import_stream import start_import_stream


def streamed_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``import_groups`` from ``tables_dir`` and import each arriving batch.

    Returns the outcome rows of every committed batch once the stream has
    processed all available groups.
    """
    root = CatalogRoot(spark, fresh_dir(spark, "streamed-catalog"), tables_dir)
    query = start_import_stream(spark, f"{tables_dir}/import_groups.parquet*", import_inputs(spark, tables_dir), root, RUN_TIME,
                                checkpoint_location=f"{root.root}/_stream_checkpoint")
    query.awaitTermination()
    return root.outcomes()


# Once every landed group is processed, the stream has produced exactly the
# outcome rows of one whole import of the same groups.
STREAMED_IMPORT_SQL = IMPORT_ARTICLES_SQL
