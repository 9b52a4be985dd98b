"""Import batches as import groups arrive on a stream.

``import_groups`` files landing in a folder are read with Structured
Streaming. Each micro-batch is handed to ``foreachBatch``, which applies the
batches it contains (in received_at order, on top of every batch applied
before) and commits them to the catalog root's log. The streaming checkpoint
records which files were consumed; the commit log makes re-delivery of a
group, or a replayed micro-batch after a restart, a no-op.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quire import schemas
from quire.plans.commits import CatalogRoot, apply_and_commit
from quire.plans.importer import ImportInputs


def start_import_stream(spark: SparkSession, landing: str, inputs: ImportInputs, root: CatalogRoot,
                        now: _dt.datetime, checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream over the files of ``landing``, a path or pattern; ``inputs.import_groups`` is ignored in favour of the stream.

    ``available_now`` processes what has landed and stops (a scheduled job);
    set it to False to keep the query running and poll for new files.
    """
    # All files that have landed are taken together, since a batch's groups may lie in several of them.
    groups = spark.readStream.schema(schemas.IMPORT_GROUPS).parquet(landing)

    def apply(micro_batch: DataFrame, epoch_id: int) -> None:
        arrived = ImportInputs(micro_batch, inputs.sheet_rows, inputs.abstract_files, inputs.document_files)
        apply_and_commit(root, arrived, now, run_index=int(epoch_id) + 1)

    writer = groups.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
