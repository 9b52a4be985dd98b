"""Session-level helpers: the shared work folder, saved tables, run-time literals."""

from __future__ import annotations

import datetime as _dt
import gc
import sys
import tempfile
import uuid
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Private work folders of local sessions that name none, by application id.
_PRIVATE: dict[str, str] = {}

# Whether adaptive execution may merge the partitions of a plan that is persisted.
MERGE_PERSISTED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only a
    local-mode session without the setting gets a private folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    context = spark.sparkContext
    if not (context.master or "").startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    if context.applicationId not in _PRIVATE:
        _PRIVATE[context.applicationId] = tempfile.mkdtemp(prefix="quire-work-")
    return _PRIVATE[context.applicationId]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared work folder."""
    folder = work_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{folder}/checkpoints")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage.

    The input is persisted while the checkpoint is written. Its size is then known, so
    that a small one can be broadcast in later joins. Small shuffle partitions are merged first:
    otherwise each would become a partition of the checkpoint, and a task of every step that reads it.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(MERGE_PERSISTED)
    spark.conf.set(MERGE_PERSISTED, "true")
    try:
        df.persist()
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
        spark.conf.set(MERGE_PERSISTED, before)


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the work folder and read it back.

    Like a checkpoint this cuts the lineage and survives lost executors, but the
    rows are computed once and stored as compressed columns.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so when the driver's garbage collector finds them unused, which by
    itself may take half an hour; call this after a step that shuffled much.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def ship_package() -> None:
    """Make functions of this package usable in Python workers that lack it.

    They are then pickled with their code, not by name, so that executors need
    no installed copy and no shared archive.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


class _Packed:
    """A value that broadcasts carry with the code of its class, where plain pickling would only name the class."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast ``value``, which may be of a class of this package, to workers that lack the package."""
    ship_package()
    return spark.sparkContext.broadcast(_Packed(value))


def whole_seconds(now: _dt.datetime) -> _dt.datetime:
    """A run time cut to whole seconds, as every write stamp is."""
    return now.replace(microsecond=0)


def ntz_literal(value: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on any time zone setting."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
