"""Even shards by best-fit-decreasing packing of indivisible groups.

Every shard has the same fixed capacity. Groups enter in order of falling size,
each into the shard with the least room that still takes it. Large groups are
few by their share of all bytes and are packed first, in one list; the others are
packed side by side in blocks, each block filling its part of the room left.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.hotkeys import join_counted
from quire.session import save_table

# A group is large from this share of all bytes on, so that there are at most 1 / LARGE_SHARE of them.
LARGE_SHARE = 1 / 20_000

# Small groups are packed in blocks of about this many.
BLOCK_GROUPS = 200_000


def best_fit(sizes: Iterable[int], room: list[float]) -> list[int]:
    """The bin of each size, given in falling order, updating ``room``.

    Bins are kept ordered by the room they have left. When no bin can take a
    size, the emptiest one does and its room becomes negative.
    """
    ordered = sorted((left, number) for number, left in enumerate(room))
    chosen = []
    for size in sizes:
        at = min(bisect_left(ordered, (size, -1)), len(ordered) - 1)
        left, number = ordered.pop(at)
        insort(ordered, (left - size, number))
        chosen.append(number)
    for left, number in ordered:
        room[number] = left
    return chosen


def place_rows(rows: DataFrame, group: list[str], shards: int, size: str = "size", row: str = "row_number") -> DataFrame:
    """``rows`` with their ``shard``, so that all shards have nearly equal sizes.

    Rows of a group stay together unless the group exceeds a shard's capacity;
    then its rows are dealt over parts of about a quarter of that capacity, by the
    column ``row``. NULL group columns are not allowed; an empty input gives no rows, and
    repeated rows each count. A column ``shard`` is replaced, all others stay.
    """
    kept = [c for c in rows.columns if c != "shard"]
    named = rows.select(F.struct(*kept).alias("own"), *[F.col(c).alias(f"group_{k}") for k, c in enumerate(group)],
                        F.col(size).alias("size"), F.col(row).alias("row_number"))
    key = [f"group_{k}" for k in range(len(group))]
    groups = save_table(named.groupBy(*key).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")), "groups")
    total, count = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count("*")).first()
    capacity = max(1.0, total / shards)
    # Fewer groups than shards can exceed a shard, so these are broadcast whatever the number of rows.
    parts = F.least(F.ceil(F.col("bytes") * 4 / capacity), F.col("rows")).cast("int")
    split = F.broadcast(groups.where(F.col("bytes") > capacity).select(*key, parts.alias("parts")))
    dealt = named.join(split, key, "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("row_number"), F.col("parts")).cast("int"), F.lit(0)))
    pieces = groups.where(F.col("bytes") <= capacity).select(*key, F.lit(0).alias("part"), "bytes", "rows").unionByName(
        dealt.where("parts is not null").groupBy(*key, "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")))
    packed = save_table(pack_pieces(save_table(pieces, "pieces"), key, total, count, shards), "packed")
    placed = join_counted(dealt.drop("parts", "size", "row_number"), packed.drop("bytes"), [*key, "part"], "rows")
    return placed.select("own.*", "shard")


def pack_pieces(pieces: DataFrame, key: list[str], total: int, count: int, shards: int) -> DataFrame:
    """``pieces`` (key, part, bytes, rows) with the shard of each."""
    large = F.col("bytes") > total * LARGE_SHARE
    first = pieces.where(large).orderBy(F.desc("bytes"), *key, "part").toPandas()
    room = [max(1.0, total / shards)] * shards
    first["shard"] = best_fit(first["bytes"].tolist(), room)
    room_left = sum(max(0.0, r) for r in room) or 1.0
    shares = [max(0.0, r) / room_left for r in room]
    fields = T.StructType([*pieces.schema, T.StructField("shard", T.IntegerType())])

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["bytes", *key, "part"], ascending=[False, *[True] * (len(key) + 1)])
        own = [share * float(block["bytes"].sum()) for share in shares]
        return block.drop(columns="block").assign(shard=best_fit(block["bytes"].tolist(), own))

    blocks = int(count // BLOCK_GROUPS) + 1
    rest = (pieces.where(~large).withColumn("block", F.pmod(F.xxhash64(*key, "part"), F.lit(blocks)))
            .groupBy("block").applyInPandas(pack, fields))
    return rest.unionByName(pieces.sparkSession.createDataFrame(first, fields))
