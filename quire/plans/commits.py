"""Restartable imports: catalog versions plus a commit log of applied batches.

A catalog root holds ``versions/<version>/`` folders, each a complete catalog
with the outcome rows of the batches it applied, and a ``commit_log``
dataset listing (batch_id, version, run_index). A run first writes its new
version folder in full and only then appends its log rows, so the log entry
is the commit: a run stopped before it leaves an orphan folder that no reader
ever opens, and its batches stay pending. The newest logged version is the
current catalog.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.catalog import Catalog, load_catalog, save_catalog
from quire.plans.importer import OUTCOME_COLUMNS, ImportInputs, import_batches
from quire.session import checkpoint

LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("run_index", T.IntegerType()),
])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("group_rank", T.IntegerType()),
    T.StructField("row_index", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])


@dataclasses.dataclass(frozen=True)
class CatalogRoot:
    spark: SparkSession
    root: str
    initial: str

    @property
    def log_path(self) -> str:
        return f"{self.root}/commit_log"

    def version_path(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def log(self) -> DataFrame:
        """Committed batches; empty before the first commit."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def versions(self) -> list[str]:
        """Committed versions, oldest first (one small row per commit)."""
        rows = self.log().select("version").distinct().collect()
        return sorted(r["version"] for r in rows)

    def current_folder(self) -> str:
        """Folder of the newest committed catalog (the initial one before any commit)."""
        versions = self.versions()
        return self.version_path(versions[-1]) if versions else self.initial

    def current(self) -> Catalog:
        return load_catalog(self.spark, self.current_folder())

    def outcomes(self) -> DataFrame:
        """Outcome rows of every committed batch."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], OUTCOME_SCHEMA)
        paths = [f"{self.version_path(v)}/outcomes.parquet" for v in versions]
        return self.spark.read.schema(OUTCOME_SCHEMA).parquet(*paths)

    def last_run(self) -> int:
        row = self.log().agg(F.max("run_index").alias("r")).first()
        return int(row["r"]) if row and row["r"] is not None else 0


def pending_batches(root: CatalogRoot, import_groups: DataFrame) -> DataFrame:
    """Batch ids of ``import_groups`` not yet in the commit log."""
    done = root.log().select("batch_id")
    return import_groups.select("batch_id").distinct().join(done, "batch_id", "left_anti")


def apply_and_commit(root: CatalogRoot, inputs: ImportInputs, now: _dt.datetime, run_index: int,
                     only: DataFrame | None = None) -> int:
    """Apply every pending batch (optionally only those in ``only``) and commit them.

    All applied batches commit together with their log entries. Returns the
    number of batches committed (0 when nothing was pending).
    """
    pending = pending_batches(root, inputs.import_groups)
    if only is not None:
        pending = pending.join(only.select("batch_id").distinct(), "batch_id", "left_semi")
    pending = checkpoint(pending)
    count = pending.count()
    if count == 0:
        return 0
    base = root.current_folder()
    catalog = load_catalog(root.spark, base)
    result = import_batches(catalog, inputs.only_batches(pending), now)
    version = f"v{len(root.versions()) + 1:06d}-{uuid.uuid4().hex[:8]}"
    target = root.version_path(version)
    outcomes = checkpoint(result.outcomes.select(*OUTCOME_COLUMNS))
    save_catalog(result.catalog, target, source=base, changed=result.touched)
    outcomes.write.parquet(f"{target}/outcomes.parquet")
    result.quarantine.write.parquet(f"{target}/quarantine.parquet")
    entries = pending.select(F.col("batch_id").cast("bigint"), F.lit(version).alias("version"),
                             F.lit(run_index).cast("int").alias("run_index"))
    # One row per applied batch, written as a single file: committing it is
    # one rename, so a stop can never leave part of a run's entries behind.
    entries.coalesce(1).write.mode("append").parquet(root.log_path)
    return count

