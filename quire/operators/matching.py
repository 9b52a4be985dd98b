"""Keys that differ by a few characters: an edit-distance join inside groups.

A key of ``n`` characters can match only keys within ``n / 9`` edits. It is cut into
pieces of six characters, or of four if it is short. An edit destroys at most one piece, so
of any ``n / 9 + 1`` pieces one occurs unchanged in every match, shifted by no more places
than there are edits. The rarest pieces are taken, which keeps common phrases from pairing
everything.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import save_table

# Keys match when their distance is at most the longer one's length divided by this.
LENGTH_PER_EDIT = 10

# Long pieces are shared by fewer unrelated keys. They need keys that hold one more of them than there may be edits.
SHORT_PIECE, LONG_PIECE = 4, 6
LEAST_FOR_LONG = 2 * LONG_PIECE


def _most_edits(key: str) -> Column:
    """The most edits between a key and any match: a match may be longer by as many characters."""
    return F.floor(F.length(key) / (LENGTH_PER_EDIT - 1)).cast("int")


def _all_present(columns: Sequence[str]) -> Column:
    return functools.reduce(operator.and_, [F.col(c).isNotNull() for c in columns], F.lit(True))


def suggest_matches(incoming: DataFrame, stored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """For each incoming row without an equal stored key, the nearest stored one: source_id, match_id and distance.

    Both sides hold ``id``, ``key`` and the ``groups`` columns, which must be equal. Rows with a
    NULL group or an empty key match nothing. Keys match within a tenth of the
    longer one's length; of equally near ones the lowest id is given.
    """
    groups = list(groups)
    present = _all_present(groups)
    long_enough = F.length("key") >= LENGTH_PER_EDIT - 1
    # Both sides feed several steps; they are saved so that keys made from titles are made once.
    given = save_table(incoming.where(present).select(F.col("id").alias("source_id"), *groups, "key"), "given-keys").where(long_enough)
    stored_keys = save_table(stored.where(present).groupBy(*groups, "key").agg(F.min("id").alias("match_id")), "stored-keys").where(long_enough)

    size = F.when(F.length("key") < LEAST_FOR_LONG, SHORT_PIECE).otherwise(LONG_PIECE)
    starts = F.sequence(F.lit(0), F.floor(F.length("key") / size).cast("int") - 1)
    cut = stored_keys.select(*groups, "key", "match_id", F.explode(F.transform(
        starts, lambda k: F.struct((k * size).alias("place"), F.substring("key", k * size + 1, size).alias("piece")))).alias("cut"))
    cut = cut.select(*groups, "key", "match_id", "cut.*")
    common = cut.groupBy(*groups, "piece").agg(F.count("*").alias("holders"))
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("holders", "place", "piece"))), F.lit(1), _most_edits("key") + 1)
    # Planned sizes are those of the saved files and leave out how many pieces a key is cut into, so nothing is broadcast by them.
    pieces = (cut.join(common.hint("merge"), [*groups, "piece"]).groupBy(*groups, "key", "match_id").agg(rarest.alias("pieces"))
              .select(*groups, F.col("key").alias("stored_key"), "match_id", F.explode("pieces").alias("rare"))
              .select(*groups, "stored_key", "match_id", F.col("rare.place").alias("stored_place"), "rare.piece"))

    sought = given.select(*groups, "key").distinct().join(stored_keys, [*groups, "key"], "left_anti")
    # Keys about as long as the limit may match stored keys on either side of it.
    sizes = (F.when(F.length("key") < LEAST_FOR_LONG - 1, F.array(F.lit(SHORT_PIECE)))
             .when(F.length("key") > LEAST_FOR_LONG, F.array(F.lit(LONG_PIECE)))
             .otherwise(F.array(F.lit(SHORT_PIECE), F.lit(LONG_PIECE))))
    sought = (sought.select(*groups, "key", F.explode(sizes).alias("size"))
              .select(*groups, "key", "size", F.explode(F.sequence(F.lit(0), F.length("key") - F.col("size"))).alias("place"))
              .select(*groups, "key", "place", F.substring("key", F.col("place") + 1, F.col("size")).alias("piece")))
    longer = F.greatest(F.length("key"), F.length("stored_key"))
    met = sought.join(pieces.hint("merge"), [*groups, "piece"]).withColumn("edits", F.floor(longer / LENGTH_PER_EDIT).cast("int"))
    near = met.where((F.abs(F.col("place") - F.col("stored_place")) <= F.col("edits"))
                     & (F.abs(F.length("key") - F.length("stored_key")) <= F.col("edits")))
    near = near.withColumn("distance", F.expr("levenshtein(key, stored_key, edits)")).where("distance >= 0")
    best = near.groupBy(*groups, "key").agg(F.min(F.struct("distance", "match_id")).alias("best"))
    return given.join(best, [*groups, "key"]).select("source_id", "best.match_id", "best.distance")
