"""Dense surrogate ids in a given order, continuing a table's id counter.

A global ``row_number()`` would pull every row into one task. Instead rows are
partitioned by range of the order and numbered inside their partition; the
driver only adds up one row count per partition. The result depends only on the
order, never on the partitioning.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import save_table


def counter_value(id_counters: DataFrame, table_name: str) -> int:
    """The next id to hand out for ``table_name`` (1 when the counter is absent)."""
    row = id_counters.filter(F.col("table_name") == table_name).agg(F.max("next_id").alias("n")).first()
    return int(row["n"]) if row is not None and row["n"] is not None else 1


def number_rows(df: DataFrame, order: Sequence[str], start: int, id_col: str = "id",
                within: Sequence[str] = ()) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... following ``order`` (ascending, NULLs first).

    ``order`` must be a total order (unique per row) for the ids to be
    reproducible. With ``within``, numbering restarts at ``start`` for every
    distinct value of those columns. The rows are saved on the way, so pass the
    keys alone when they are wide.
    """
    keys = [*within, *order]
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = save_table(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                        .withColumns({"_partition": F.spark_partition_id(), "_place": place}), "numbered")
    sizes = sorted(placed.groupBy("_partition").count().collect())
    offsets, total = [], start
    for partition, rows in sizes:
        offsets.append((partition, total))
        total += rows
    offset_rows = df.sparkSession.createDataFrame(offsets, "_partition int, _offset bigint")
    numbered = (placed.join(F.broadcast(offset_rows), "_partition")
                .withColumn(id_col, F.col("_offset") + F.col("_place")).drop("_partition", "_place", "_offset"))
    if not within:
        return numbered
    firsts = numbered.groupBy(*[F.col(c).alias(f"_r{c}") for c in within]).agg(F.min(id_col).alias("_first"))
    same = functools.reduce(operator.and_, [numbered[c].eqNullSafe(firsts[f"_r{c}"]) for c in within])
    return (numbered.join(firsts, same).withColumn(id_col, F.col(id_col) - F.col("_first") + start)
            .drop("_first", *[f"_r{c}" for c in within]))


def advance_counter(id_counters: DataFrame, table_name: str, next_id: int) -> DataFrame:
    """The counter table with ``table_name`` moved to ``next_id`` (never backwards).

    A table without a counter row gets one. Nothing is computed until the
    result is used.
    """
    moved = id_counters.withColumn(
        "next_id",
        F.when(F.col("table_name") == table_name, F.greatest(F.col("next_id"), F.lit(next_id).cast("bigint")))
        .otherwise(F.col("next_id")),
    )
    added = id_counters.sparkSession.createDataFrame([(table_name, next_id)], id_counters.schema)
    added = added.join(id_counters.select("table_name"), "table_name", "left_anti")
    return moved.unionByName(added)
